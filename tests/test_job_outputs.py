"""What the batch jobs leave in their output folders, and how they rerun, resume and refuse."""

import json

import pytest
from pyspark.sql import DataFrameReader

from callscope.crosscheck import build_duckdb_sql
from callscope.errors import JobError, MissingInputError, SettingError
from callscope.plans import (
    adhoc,
    calldata,
    combining,
    enrichment,
    preparation,
    protocol_reports,
    rankings,
    warehouse,
)
from callscope.sources.outputs import Output
from callscope.sources.snapshots import list_snapshot_timestamps
from callscope.sources.stored_tables import AppendTable, KeyedTable
from callscope.sources.tables import Tables
from callscope.streaming import feeds
from tests import builders as build
from tests.builders import (
    address,
    batch_input,
    exec_input,
    moment,
    record,
    text,
    transaction,
)
from tests.comparing import assert_matches_sql, rows_of, read_report_rows
from tests.stopping import Stopped, inject_failure

WALLET = address(1)
COIN = address(0xC0)
VAULT = address(0xD0)
POOL = address(0xE0)
INTERACTION_COUNT_COLUMN = "amount_of_times_interacted_with"


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return build.write_source(
        tmp_path_factory.mktemp("small"),
        wallet_transactions=[
            transaction(WALLET, exec_input(POOL), "2025-05-31 11:59:59"),
            transaction(WALLET, exec_input(POOL), "2025-05-31 12:00:00"),
            transaction(WALLET, exec_input(COIN), "2025-07-04"),
            transaction(WALLET, exec_input(build.ZERO)),
            transaction(WALLET, exec_input(VAULT), success=False),
            transaction(WALLET, batch_input(record(COIN), record(COIN), record(VAULT))),
            transaction(
                WALLET, batch_input(record(POOL), b"stub"), tx_hash=b"\xbb" * 32
            ),
        ],
        explorer_responses=[
            build.lookup(COIN, body=build.explorer_response("Coin", build.TOKEN_ABI)),
            build.lookup(VAULT, body=build.explorer_response("Vault")),
        ],
        symbol_responses=[
            build.lookup(COIN, return_data=build.word(32) + build.encode_bytes(b"CN"))
        ],
        account_labels=[
            {"ordinal": 1, "address": text(VAULT), "label": 'the "old",\nvault'}
        ],
    )


def read_output_column(folder, name):
    return [line[name] for line in read_report_rows(folder)]


def test_the_main_job_saves_its_ranking_and_the_skipped_batches(
    spark, source, tmp_path
):
    (tmp_path / "notes.txt").write_text("not the job's")
    combining.combined_interactions(spark, source, tmp_path, days=900)
    combining.combined_interactions(
        spark, source, tmp_path, as_of="2025-06-30T14:00:00+02:00"
    )
    assert read_report_rows(tmp_path / "combined_interactions") == [
        {"address": text(contract), INTERACTION_COUNT_COLUMN: total}
        for contract, total in ((COIN, "3"), (VAULT, "1"), (POOL, "1"))
    ]
    (skipped,) = read_report_rows(tmp_path / "skipped_batches")
    assert (skipped["hash"], skipped["reason_code"]) == (
        "0x" + "bb" * 32,
        "decode_error",
    )
    assert json.loads((tmp_path / "combined_totals.json").read_text()) == {
        "addresses": 3,
        "calls": 5,
        "skipped_batches": 1,
    }
    assert (tmp_path / "notes.txt").exists()


def test_the_date_window_starts_half_a_day_before_the_time_window(spark, source):
    by_date, by_time = (
        dict(rows_of(job(spark, source), "destination_contract", "interaction_count"))[
            "0x" + POOL.hex().upper()
        ]
        for job in (rankings.top_contracts_recent, rankings.direct_contracts_recent)
    )
    assert (by_date, by_time) == (2, 1)


def test_jobs_chain_through_their_files(spark, source, tmp_path):
    def saved(name):
        return str(tmp_path / name)

    rankings.multisend_transactions_recent(spark, source, tmp_path)
    rankings.direct_contracts_recent(spark, source, tmp_path)
    calldata.decode_forwarded_calls(
        spark, source, tmp_path, export=saved("multisend_transactions_recent")
    )
    combining.merge_report_files(
        spark, saved("direct_contracts_recent"), saved("forwarded_calls"), tmp_path
    )
    enrichment.apply_custom_labels(
        spark, source, tmp_path, report=saved("combined_interactions")
    )
    enrichment.enrich_contract_info(spark, source, tmp_path, report=saved("labelled"))
    enrichment.enrich_token_symbols(spark, source, tmp_path, report=saved("classified"))
    enrichment.exclude_token_contracts(
        spark, source, tmp_path, report=saved("with_symbols")
    )
    assert read_output_column(tmp_path / "skipped_lines", "reason") == [
        "A decoding error occurred"
    ]
    assert [
        list(line.values()) for line in read_report_rows(tmp_path / "without_tokens")
    ] == [
        [text(VAULT), "1", 'the "old",\nvault', "Vault", "Other Contract", "N/A"],
        [text(POOL), "1", "", "API Request Error", "API Request Error", "N/A"],
    ]
    assert json.loads((tmp_path / "token_filter.json").read_text()) == {
        "initial_rows": 3,
        "removed_rows": 1,
        "final_rows": 2,
    }


@pytest.mark.parametrize(
    "job",
    [
        enrichment.enrich_contract_info,
        enrichment.enrich_token_symbols,
        enrichment.exclude_token_contracts,
    ],
)
def test_a_missing_report_stops_the_job(spark, source, tmp_path, job):
    with pytest.raises(MissingInputError, match="report not found"):
        job(spark, source, report=str(tmp_path / "absent"))


@pytest.mark.parametrize(
    "settings",
    [
        {"reports": ["unknown"]},
        {"reports": []},
        {"as_of": None},
        {"as_of": "yesterday"},
        {"days": -1},
    ],
)
def test_unusable_settings_stop_the_export_before_it_saves_anything(
    spark, source, tmp_path, settings
):
    with pytest.raises(SettingError, match=next(iter(settings))):
        rankings.export_recent_reports(spark, source, tmp_path, **settings)
    assert not list(tmp_path.iterdir())


def test_an_export_replaces_only_its_own_moment(spark, source, tmp_path):
    name = "multisend_transactions_recent"
    moments = [moment("2025-06-30"), moment("2026-01-01")]
    summaries = [
        rankings.export_recent_reports(
            spark, source, tmp_path, as_of, reports=[name]
        ).first()
        for as_of in moments * 2
    ]
    assert [summary.row_count for summary in summaries] == [2, 0, 2, 0]
    assert list_snapshot_timestamps(spark, str(tmp_path / name)) == moments


def test_the_latest_ranking_is_served_from_storage_alone(spark, source, tmp_path):
    with pytest.raises(MissingInputError, match="no result has been saved"):
        rankings.publish_latest_ranking(spark, tmp_path)
    for as_of in ("2025-08-01", "2025-06-01"):
        rankings.save_ranking(spark, source, tmp_path, as_of)
    assert all(
        "saved_rankings" in file
        for file in rankings.publish_latest_ranking(spark, tmp_path).inputFiles()
    )
    assert read_output_column(
        tmp_path / "latest_saved_ranking", "interaction_count"
    ) == ["2", "1"]


@pytest.mark.parametrize(
    "job",
    [
        protocol_reports.protocol_report_recent,
        protocol_reports.protocol_report_all_time,
    ],
)
def test_a_stopped_report_continues_and_a_finished_one_starts_over(
    spark, source, tmp_path, job
):
    stages = tmp_path / job.__name__

    def files_of(stage):
        return sorted((stages / stage).iterdir())

    with inject_failure(
        Output, "write_report", when=lambda out, name, *_: name == "with_symbols"
    ), pytest.raises(Stopped):
        job(spark, source, tmp_path)
    finished = files_of("classified")
    assert_matches_sql(
        job(spark, source, tmp_path), source, build_duckdb_sql(job.__name__)
    )
    assert files_of("classified") == finished
    assert "CN" in read_output_column(stages / "with_symbols", "token_symbol")
    assert json.loads((stages / "token_filter.json").read_text())["removed_rows"] == 1
    job(spark, source, tmp_path)
    assert files_of("classified") != finished


def test_a_stage_report_that_fails_holds_back_the_final_one(spark, source, tmp_path):
    stages = tmp_path / "protocol_report_recent"
    with inject_failure(
        Output, "write_report", when=lambda out, name, *_: name == "skipped_lines"
    ), pytest.raises(Stopped):
        protocol_reports.protocol_report_recent(spark, source, tmp_path)
    assert not (stages / "protocol_report").exists()
    with inject_failure(Output, "write_table", when=lambda *_: True):
        protocol_reports.protocol_report_recent(spark, source, tmp_path)
    assert read_output_column(stages / "skipped_lines", "hash") == ["0x" + "bb" * 32]
    assert read_output_column(stages / "protocol_report", "address") == [
        text(VAULT),
        text(POOL),
    ]


def test_the_recent_report_reads_none_of_its_csv_files_back(spark, source, tmp_path):
    with inject_failure(DataFrameReader, "csv", when=lambda *_: True):
        protocol_reports.protocol_report_recent(spark, source, tmp_path)
    stages = tmp_path / "protocol_report_recent"
    assert sorted(
        read_output_column(stages / "forwarded_calls", "forwarded_to_address")
    ) == [text(COIN), text(COIN), text(VAULT)]
    assert read_output_column(stages / "skipped_lines", "hash") == ["0x" + "bb" * 32]
    assert read_output_column(stages / "direct_contracts", "interaction_count") == [
        "1",
        "1",
    ]
    assert (
        read_output_column(stages / "multisend_transactions", "address")
        == [text(WALLET)] * 2
    )
    assert read_output_column(stages / "protocol_report", "address") == [
        text(VAULT),
        text(POOL),
    ]


def test_other_settings_do_not_continue_a_stopped_report(spark, source, tmp_path):
    with inject_failure(
        Output, "write_report", when=lambda out, name, *_: name == "classified"
    ), pytest.raises(Stopped):
        protocol_reports.protocol_report_all_time(spark, source, tmp_path, top=1)
    protocol_reports.protocol_report_all_time(spark, source, tmp_path, top=2)
    assert (
        len(read_report_rows(tmp_path / "protocol_report_all_time" / "classified")) == 2
    )


def test_a_report_names_all_missing_tables_before_it_starts(spark, tmp_path):
    build.add_file(tmp_path, "wallet_transactions", [])
    with pytest.raises(MissingInputError, match="address_registry, account_labels"):
        protocol_reports.protocol_report_recent(spark, str(tmp_path))


def test_a_source_can_be_given_its_registry_and_label_lists(spark, tmp_path):
    (tmp_path / "lists").mkdir()
    (tmp_path / "lists" / "a.csv").write_text("address,label\n0xb,first\n0xa,second\n")
    (tmp_path / "lists" / "b.csv").write_text(
        "chain,label,address\n" + "1,later,0xB\n" * 3
    )
    preparation.import_label_list(
        spark, str(tmp_path / "lists"), "token_labels", tmp_path
    )
    preparation.write_mainnet_registry(spark, tmp_path)
    tables = Tables(spark, str(tmp_path))
    later = [(ordinal, "0xB", "later") for ordinal in (3, 4, 5)]
    assert rows_of(tables.read("token_labels")) == [
        (1, "0xb", "first"),
        (2, "0xa", "second"),
        *later,
    ]
    assert tables.read("address_registry").count() == 19


def test_label_files_count_in_the_order_of_their_names_and_cells_stay_as_they_are(
    spark, tmp_path
):
    files = {
        "a~.csv": "label,address\nlate,0XA\n,\n",
        "a b.csv": "label,address\n,0xa\n",
    }
    files |= {
        "b.csv": 'label,address\n"dos\r\nN/A", 0xa\n',
        "a!.csv": "label,address\n0012,0xB\n",
    }
    (tmp_path / "lists").mkdir()
    for name, content in files.items():
        (tmp_path / "lists" / name).write_bytes(content.encode())
    assert rows_of(
        preparation.import_label_list(
            spark, str(tmp_path / "lists"), "account_labels", tmp_path
        )
    ) == [
        ("accounts", 1, "0xa", None, True),
        ("accounts", 2, "0xB", "0012", True),
        ("accounts", 3, "0XA", "late", False),
        ("accounts", 4, None, None, False),
        ("accounts", 5, " 0xa", "dos\r\nN/A", True),
    ]


@pytest.mark.parametrize(
    "job", [rankings.multisend_transactions_recent, feeds.stream_dedupe_transactions]
)
def test_a_source_table_may_be_partitioned(spark, source, tmp_path, job):
    build.add_file(tmp_path, "address_registry", build.REGISTRY)
    transactions = Tables(spark, source).transactions
    transactions.write.partitionBy("block_date").parquet(
        str(tmp_path / "wallet_transactions.parquet")
    )
    assert_matches_sql(
        job(spark, str(tmp_path)), source, build_duckdb_sql(job.__name__)
    )


def test_any_query_can_be_asked_of_the_source(spark, source, tmp_path):
    adhoc.run_adhoc_sql(
        spark,
        source,
        tmp_path,
        "SELECT address, count(*) FROM wallet_transactions GROUP BY address",
    )
    assert read_report_rows(tmp_path / "answer") == [
        {"address": text(WALLET), "count(1)": "7"}
    ]


def test_repeated_names_nulls_and_intervals_are_saved(spark, source, tmp_path):
    joined = "SELECT * FROM wallet_transactions a JOIN wallet_transactions b ON a.tx_hash = b.tx_hash"
    assert adhoc.run_adhoc_sql(spark, source, tmp_path, joined).count() == 7
    assert all(
        line["input"] == line["input_2"] != ""
        for line in read_report_rows(tmp_path / "answer")
    )
    odd = "SELECT NULL x, 1 X, 2 x_2, INTERVAL 36 HOURS span, make_interval(1, 2) period, array(NULL) a"
    adhoc.run_adhoc_sql(spark, source, tmp_path, odd)
    assert read_report_rows(tmp_path / "answer") == [
        {
            "x": "",
            "X_3": "1",
            "x_2": "2",
            "span": "INTERVAL '36' HOUR",
            "period": "1 years 2 months",
            "a": "[null]",
        }
    ]


def test_rebuilding_a_month_of_calls_replaces_it_and_its_quarantine(
    spark, source, tmp_path
):
    def stored():
        table = spark.read.parquet(str(tmp_path / "call_table"))
        return rows_of(
            table.selectExpr(
                "kind", "month(month) AS month", "target", "rejection.reason_code"
            )
        )

    warehouse.build_call_table(spark, source, tmp_path)
    assert ("quarantine", 6, None, "decode_error") in stored()
    corrected = build.write_source(
        tmp_path,
        wallet_transactions=[
            transaction(WALLET, exec_input(VAULT), at)
            for at in ("2025-06-01", "2025-06-30", "2025-07-01")
        ],
    )
    assert (
        warehouse.build_call_table(
            spark, corrected, tmp_path, "2025-06-15", "2025-06-15"
        ).count()
        == 2
    )
    assert stored() == [
        ("calls", month, target, None)
        for month, target in ((5, POOL), (5, POOL), (6, VAULT), (6, VAULT), (7, COIN))
    ]


def test_loading_downloads_types_good_lines_and_quarantines_bad_ones(spark, tmp_path):
    wallet, tx_hash = "AB" * 20, "0x" + "cd" * 32
    (tmp_path / "download.csv").write_text(
        "input,success,method,block_time,block_date,tx_hash,address,line_id\n"
        f'0x0A,TRUE,"a,b",2025-03-09 02:30:00.250 UTC,2024-02-29,{tx_hash},{wallet},1\n'
        f"0xZZ,maybe,,2025-06-01 09:30:00.000 UTC,2025-02-29,{tx_hash},{wallet},2\n"
    )
    for _ in range(2):
        lines = warehouse.load_transaction_files(
            spark, str(tmp_path / "download.csv"), tmp_path
        )
    assert rows_of(lines, "line_id", "reject_reason", "address") == [
        (1, None, "0x" + "ab" * 20),
        (2, "block_date", None),
    ]
    day = moment("2024-02-29").date()
    at = moment("2025-03-09 02:30:00.250").replace(tzinfo=None)
    typed = rows_of(spark.read.parquet(str(tmp_path / "loaded_transactions")))
    assert typed == [(1, b"\xab" * 20, b"\xcd" * 32, day, at, "a,b", True, b"\x0a")]
    (rejected,) = read_report_rows(tmp_path / "rejected_lines")
    assert (rejected["reject_reason"], rejected["input"], rejected["address"]) == (
        "block_date",
        "0xZZ",
        wallet,
    )


def test_a_stopped_merge_changes_nothing_and_a_repeated_one_inserts_nothing(
    spark, hostile_source, tmp_path
):
    def merge():
        return warehouse.merge_transaction_exports(spark, hostile_source, tmp_path)

    with inject_failure(
        AppendTable, "append", when=lambda table, load, rows: load != "source"
    ), pytest.raises(Stopped):
        merge()
    source_rows = rows_of(Tables(spark, hostile_source).transactions)
    assert (
        rows_of(
            warehouse.merged_transactions(spark, tmp_path).read().drop("fingerprint")
        )
        == source_rows
    )
    assert_matches_sql(
        merge(), hostile_source, build_duckdb_sql("merge_transaction_exports")
    )
    merged = rows_of(warehouse.merged_transactions(spark, tmp_path).read())
    assert len(merged) > len(source_rows)
    assert set(rows_of(merge(), "inserted_rows")) == {(0,)}
    assert rows_of(warehouse.merged_transactions(spark, tmp_path).read()) == merged


@pytest.mark.parametrize(
    ("job", "table", "arrival"),
    [
        (warehouse.upsert_daily_contract_stats, "wallet_transactions", "loaded_at"),
        (warehouse.upsert_contract_directory, "explorer_responses", "fetched_at"),
    ],
)
def test_upserts_survive_stops_replays_and_later_arrivals(
    spark, hostile_source, tmp_path, job, table, arrival
):
    rows = build.read_rows(hostile_source, table)
    cut = moment("2025-06-25")
    source = build.write_source(
        tmp_path, **{table: [row for row in rows if row[arrival] < cut]}
    )
    with inject_failure(
        KeyedTable, "upsert", when=lambda stored, *_: len(stored.loads) == 1
    ), pytest.raises(Stopped):
        job(spark, source, tmp_path, load_ends=["2025-06-01"])
    build.add_file(source, table, [row for row in rows if row[arrival] >= cut])
    for _ in range(2):
        assert_matches_sql(
            job(spark, source, tmp_path, load_ends=["2025-06-01", "2025-07-01"]),
            source,
            build_duckdb_sql(job.__name__),
        )


@pytest.mark.parametrize(
    ("job", "table", "row"),
    [
        (
            warehouse.upsert_daily_contract_stats,
            "wallet_transactions",
            lambda to, at: build.call(WALLET, to, at),
        ),
        (warehouse.upsert_contract_directory, "explorer_responses", build.lookup),
    ],
)
def test_a_new_file_counts_whatever_times_its_rows_carry(
    spark, tmp_path, job, table, row
):
    source = build.write_source(tmp_path, **{table: [row(COIN, "2025-06-15")]})
    job(spark, source, tmp_path)
    build.add_file(
        source,
        table,
        [row(VAULT, "2025-06-15"), row(POOL, "2024-01-01"), row(COIN, "2025-06-15")],
    )
    rerun = rows_of(job(spark, source, tmp_path))
    assert len(rerun) == 3 and rerun == rows_of(job(spark, source))
    with pytest.raises(JobError, match="changed or gone"):
        job(
            spark,
            build.write_source(
                tmp_path / "rewritten", **{table: [row(COIN, "2025-06-15")]}
            ),
            tmp_path,
        )


def test_the_directory_does_not_depend_on_the_order_of_its_loads(
    spark, hostile_source, tmp_path
):
    responses = Tables(spark, hostile_source).explorer_responses
    directory = warehouse.ContractDirectory(spark, tmp_path)
    for part in (1, 0, 1):
        directory.apply(f"part-{part}", responses.filter(f"lookup_id % 2 = {part}"))
    assert_matches_sql(
        directory.read(), hostile_source, build_duckdb_sql("upsert_contract_directory")
    )
