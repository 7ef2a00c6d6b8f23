"""Tests for CSV files, snapshots, date-partitioned tables, stored tables and source tables."""

import csv
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from callscope.errors import MissingInputError, SettingError
from callscope.operators.calls import extract_calls
from callscope.operators.transactions import extract_executions
from callscope.session import (
    CHECKPOINT_SETTING,
    new_scratch_path,
    stage,
    temporary_stages,
)
from callscope.sources import folders
from callscope.sources.csv_files import read_external_csv, read_report, write_csv
from callscope.sources.periods import overwrite_date_partitions
from callscope.sources.registry import (
    BATCH,
    INFRASTRUCTURE,
    AddressRegistry,
    mainnet_entries,
)
from callscope.sources.snapshots import (
    read_latest_snapshot,
    save_snapshot,
    list_snapshot_timestamps,
)
from callscope.sources.stored_tables import AppendTable, KeyedTable, Sections
from callscope.sources.tables import Tables
from tests.builders import moment
from tests.comparing import sort_rows, rows_of, read_report_rows
from tests.hostile import EDGE_CASE_TEXTS
from tests.stopping import Stopped, inject_failure


def test_report_round_trips_exactly(spark, tmp_path):
    rows = [
        (value, i, value)
        for i, value in enumerate((None, "x" * 300_000, *EDGE_CASE_TEXTS))
    ]
    path = str(tmp_path / "report")
    write_csv(
        spark.createDataFrame(
            rows, "first string, interaction_count bigint, last string"
        ),
        path,
    )
    assert rows_of(read_report(spark, path)) == sort_rows(rows)


def test_write_csv_overwrites_report_with_standard_csv_and_preserves_order(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    write_csv(spark.range(999), str(tmp_path / "report"))
    df = spark.range(40).selectExpr(
        "id", """'a,"b"' AS `odd.name`""", "X'AB' AS bytes", "array(1) AS nested"
    )
    write_csv(df.orderBy(F.desc("id")), str(tmp_path / "report"))
    expected = [
        {"id": str(n), "odd.name": 'a,"b"', "bytes": "0xab", "nested": "[1]"}
        for n in reversed(range(40))
    ]
    assert read_report_rows(tmp_path / "report") == expected


def test_read_report_raises_on_missing_report_or_column(spark, tmp_path):
    with pytest.raises(MissingInputError, match="not found"):
        read_report(spark, str(tmp_path / "absent"))
    with pytest.raises(MissingInputError, match="no CSV file"):
        read_report(spark, str(tmp_path))
    write_csv(spark.range(0), str(tmp_path / "report"))
    with pytest.raises(MissingInputError, match="lacks the column label"):
        read_report(spark, str(tmp_path / "report"), ["id", "label"])


def test_read_external_csv_uses_per_file_headers(spark, tmp_path):
    files = {
        "first one.csv": [["a", "b"], ["1", "two\nlines"], ["", " 2 "]],
        "second[1].csv": [["extra", "b", "a"], ["x", 'say "3"', "4"]],
        "nothing.csv": [],
    }
    for name, lines in files.items():
        with open(
            tmp_path / name, "w", newline="", encoding="utf-8-sig" if lines else "utf-8"
        ) as file:
            csv.writer(file).writerows(lines)
    assert rows_of(read_external_csv(spark, str(tmp_path), ["a", "b"])) == [
        (None, " 2 "),
        ("1", "two\nlines"),
        ("4", 'say "3"'),
    ]
    with pytest.raises(MissingInputError, match="first one.csv lacks the column extra"):
        read_external_csv(spark, str(tmp_path), ["a", "extra"])


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_read_external_csv_preserves_line_breaks_in_quoted_fields(
    spark, tmp_path, line_end
):
    lines = ["a,b", '"dos\r\nlines",1', '2,"two\nlines"', '"bare\rreturn",', ""]
    (tmp_path / "file.csv").write_bytes(line_end.join(lines).encode())
    assert rows_of(read_external_csv(spark, str(tmp_path), ["a", "b"])) == [
        ("2", "two\nlines"),
        ("bare\rreturn", None),
        ("dos\r\nlines", "1"),
    ]


def test_read_latest_snapshot_returns_completed_snapshot_with_max_timestamp(
    spark, tmp_path
):
    path, (early, middle, late) = str(tmp_path), map(
        moment, ("2025-06-01", "2025-06-15 12:00:00.5", "2025-06-30")
    )
    with pytest.raises(MissingInputError, match="no result has been saved"):
        read_latest_snapshot(spark, path)
    for as_of, row_count in ((middle, 5), (middle, 1), (early, 2)):
        save_snapshot(spark.range(row_count), path, as_of)
    with pytest.raises(PySparkException):
        save_snapshot(
            spark.range(3).selectExpr("if(id < 2, id, raise_error('stopped')) AS id"),
            path,
            late,
        )
    assert list_snapshot_timestamps(spark, path) == [early, middle]
    assert rows_of(read_latest_snapshot(spark, path)) == [
        (middle.replace(tzinfo=None), 0)
    ]


def test_overwrite_clears_stale_partitions_in_range_and_preserves_others(
    spark, tmp_path
):
    def create_df(version, *days):
        return spark.createDataFrame(
            [(version, date(2025, 6, day)) for day in days], "version string, day date"
        )

    overwrite_date_partitions(create_df("old", 1, 2, 3, 4), str(tmp_path), "day")
    overwrite_date_partitions(
        create_df("new", 2),
        str(tmp_path),
        "day",
        first=date(2025, 6, 2),
        last=date(2025, 6, 3),
    )
    assert rows_of(spark.read.parquet(str(tmp_path))) == rows_of(
        create_df("new", 2).union(create_df("old", 1, 4))
    )


def test_append_is_idempotent_and_atomic(spark, tmp_path):
    def open_table():
        return AppendTable(
            spark, str(tmp_path), "id bigint, day date", Sections.by_month("day")
        )

    df = spark.range(3).selectExpr("id", "make_date(2025, id + 1, 9) AS day")
    assert rows_of(open_table().read()) == []
    open_table().append("first", df)
    assert rows_of(open_table().append("first", df.limit(1))) == rows_of(df)
    with pytest.raises(PySparkException):
        open_table().append(
            "second",
            df.withColumn("id", F.expr("if(id < 2, id, raise_error('stopped'))")),
        )
    assert (open_table().loads, rows_of(open_table().read())) == (
        ["first"],
        rows_of(df),
    )
    open_table().append("second", df)
    assert rows_of(open_table().read([date(2025, 2, 1)]), "id") == [(1,), (1,)]
    months = [date(2025, 2, 1), date(2025, 3, 1), date(2025, 3, 1)]
    assert rows_of(open_table().read(months), "id") == [(1,), (1,), (2,), (2,)]
    with pytest.raises(SettingError, match="load's name"):
        open_table().append("../elsewhere", df)


def test_keyed_table_preserves_latest_rows_after_compaction(spark, tmp_path):
    schema, expected = "key int, value int", {}
    for load in range(8):
        table = KeyedTable(spark, str(tmp_path), schema, ["key"], compact_after=3)
        updates, deleted_key = {load % 4: load, 9: load}, (load + 2) % 4
        table.upsert(
            f"load-{load}",
            spark.createDataFrame(updates.items(), schema),
            spark.createDataFrame([(deleted_key, 0)], schema),
        )
        table.upsert(f"load-{load}", spark.createDataFrame([(9, -1)], schema))
        expected = {
            key: value
            for key, value in (expected | updates).items()
            if key != deleted_key
        }
        assert dict(rows_of(table.read())) == expected
    assert len(table.superseded_folders()) == 6
    assert rows_of(
        table.read(matching=spark.createDataFrame([(9,), (9,), (5,)], "key int"))
    ) == [(9, 7)]


def test_compaction_is_tiered_and_skips_inactive_partitions(spark, tmp_path):
    def open_table():
        return AppendTable(
            spark,
            str(tmp_path),
            "id int, day date",
            Sections.by_month("day"),
            compact_after=2,
        )

    inactive_month = date(2024, 1, 1)
    active_month = date(2025, 6, 1)
    open_table().append(
        "old", spark.createDataFrame([(-1, inactive_month)], "id int, day date")
    )
    original_files = open_table().read([inactive_month]).inputFiles()
    for load in range(7):
        open_table().append(
            f"load-{load}",
            spark.createDataFrame([(load, active_month)], "id int, day date"),
        )
    open_table().replace(
        "load-6", spark.createDataFrame([(60, active_month)], "id int, day date")
    )
    assert rows_of(open_table().read(), "id") == [
        (row_id,) for row_id in (-1, 0, 1, 2, 3, 4, 5, 60)
    ]
    assert open_table().read([inactive_month]).inputFiles() == original_files
    parts = {
        file.split("/")[-3] for file in open_table().read([active_month]).inputFiles()
    }
    assert sorted(part.split(".")[1] for part in parts) == ["0", "1", "2"]
    assert rows_of(open_table().rows_of("load-0"), "id") == [(0,)]
    with pytest.raises(SettingError, match="only the latest"):
        open_table().replace("load-0", spark.range(0))


def test_failure_between_compaction_levels_loses_no_rows(spark, tmp_path):
    def append_load(load_id, month):
        table = AppendTable(
            spark,
            str(tmp_path),
            "id int, day date",
            Sections.by_month("day"),
            compact_after=2,
        )
        table.append(
            f"load-{load_id}",
            spark.createDataFrame(
                [(load_id, date(2025, month, 1))], "id int, day date"
            ),
        )
        return table

    for load_id in range(4):
        append_load(load_id, 1)
    with inject_failure(
        AppendTable, "_commit", when=lambda table, load, level, df: level == 2
    ), pytest.raises(Stopped):
        append_load(4, 1)
    for load_id, month in ((4, 1), (5, 2), (6, 2), (7, 2)):
        table = append_load(load_id, month)
    assert rows_of(table.read(), "id") == [(load_id,) for load_id in range(8)]


def test_temporary_stages_are_deleted_on_context_exit(spark):
    with temporary_stages(spark):
        temporary_df = stage(spark.range(3))
        (file, *_), retained_df = temporary_df.inputFiles(), stage(
            temporary_df, lasting=True
        )
    assert retained_df.count() == 3 and not folders.exists(spark, file)


def test_registry_above_inline_limit_returns_same_calls(spark, hostile_source):
    tables = Tables(spark, hostile_source)
    entries_df = tables.read("address_registry")
    join_registry = AddressRegistry(entries_df.union(entries_df), inline_limit=2)
    executions_df = extract_executions(tables.transactions)
    assert rows_of(extract_calls(executions_df, join_registry)) == rows_of(
        extract_calls(executions_df, tables.registry)
    )


def test_mainnet_lists_share_four_addresses(spark):
    entries = rows_of(mainnet_entries(spark), "address", "list_kind")
    batch, infrastructure = (
        {address for address, kind in entries if kind == list_kind}
        for list_kind in (BATCH, INFRASTRUCTURE)
    )
    assert (len(batch), len(infrastructure), len(batch & infrastructure)) == (5, 14, 4)


def test_reads_tables_from_catalog(spark, hostile_source):
    wallets_df = Tables(spark, hostile_source).read("wallets")
    wallets_df.selectExpr(
        "1 AS extra", *reversed(wallets_df.columns)
    ).createOrReplaceGlobalTempView("wallets")
    catalog_tables = Tables(spark, "catalog:global_temp")
    assert rows_of(catalog_tables.read("wallets")) == rows_of(wallets_df)
    with pytest.raises(MissingInputError, match="lacks the table token_labels"):
        catalog_tables.read("token_labels")


def test_scratch_path_is_under_session_checkpoint_dir(spark):
    path = new_scratch_path(spark, "anything")
    assert path.startswith(
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
