"""Tests that final streaming output is independent of arrival order, micro-batch boundaries and restarts."""

import time
from datetime import timedelta
from unittest import mock

import pytest
from pyspark import InheritableThread
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from callscope.crosscheck import build_duckdb_sql
from callscope.session import get_shared_folder
from callscope.sources import folders
from callscope.sources.stored_tables import AppendTable, KeyedTable
from callscope.streaming import activation, contracts, feeds, sessions
from callscope.streaming.runner import Schedule
from tests import builders as build
from tests import hostile
from tests.builders import address, exec_input, transaction
from tests.comparing import assert_matches_sql, query_duckdb, rows_of
from tests.stopping import inject_failure

ONE_FILE_PER_TRIGGER = Schedule(max_files=1)
STREAMING_TABLES = ("wallet_transactions", "wallets")


@pytest.fixture
def deliveries(tmp_path):
    """Return the edge-case source with two thirds of its streaming rows written, and a function to add the rest."""
    tables = hostile.generate_tables()
    source = build.write_source(
        tmp_path, **tables | {name: tables[name][0::3] for name in STREAMING_TABLES}
    )

    def add_files(offset=2):
        for name in STREAMING_TABLES:
            build.add_file(source, name, tables[name][offset::3])

    add_files(1)
    return source, add_files


@pytest.mark.parametrize(
    "job",
    [
        contracts.stream_contract_stats,
        contracts.stream_combined_interactions,
        contracts.stream_new_contracts,
        contracts.stream_protocol_windows,
        feeds.stream_dedupe_transactions,
        sessions.stream_wallet_sessions,
        activation.stream_wallet_activation,
    ],
)
def test_output_is_exactly_once_with_failures_before_and_after_write(
    spark, deliveries, tmp_path, job
):
    source, add_remaining_files = deliveries
    final_write = (
        (AppendTable, "append")
        if job is feeds.stream_dedupe_transactions
        else (KeyedTable, "upsert")
    )
    for fail_after_write in (False, True):
        with inject_failure(
            *final_write,
            when=lambda table, load, *_: load == "increment-1",
            after=fail_after_write,
        ):
            with pytest.raises(StreamingQueryException, match="Stopped"):
                job(spark, source, tmp_path, ONE_FILE_PER_TRIGGER)
    add_remaining_files()
    assert_matches_sql(
        job(spark, source, tmp_path, ONE_FILE_PER_TRIGGER),
        source,
        build_duckdb_sql(job.__name__),
    )


def test_each_multisend_batch_is_decoded_or_quarantined_exactly_once(
    spark, deliveries, tmp_path
):
    source, add_remaining_files = deliveries
    feeds.stream_decode_forwarded(spark, source, tmp_path, ONE_FILE_PER_TRIGGER)
    add_remaining_files()
    decoded_df = feeds.stream_decode_forwarded(
        spark, source, tmp_path, ONE_FILE_PER_TRIGGER
    )
    assert_matches_sql(decoded_df, source, build_duckdb_sql("stream_decode_forwarded"))
    funnel = rows_of(
        query_duckdb(source, build_duckdb_sql("transaction_filter_funnel")),
        "outcome",
        "row_count",
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "forwarded")).filter(
        "kind = 'quarantine' AND rejection IS NOT NULL"
    )
    assert quarantined_df.count() == sum(
        count for outcome, count in funnel if outcome in ("bad_batch", "empty_batch")
    )


def test_processing_time_trigger_keeps_ingesting_new_files(spark, deliveries, tmp_path):
    source, add_remaining_files = deliveries
    thread = InheritableThread(
        lambda: contracts.stream_contract_stats(
            spark, source, tmp_path, Schedule("1 second")
        )
    )
    thread.start()
    while thread.is_alive() and not spark.streams.active:
        time.sleep(0.1)
    (query,) = spark.streams.active
    try:
        query.processAllAvailable()
        add_remaining_files()
        query.processAllAvailable()
    finally:
        query.stop()
        thread.join()
    loads = sorted((tmp_path / "contract_stats" / "loads").iterdir())
    result_df = contracts.stream_contract_stats(spark, source, tmp_path)
    assert sorted((tmp_path / "contract_stats" / "loads").iterdir()) == loads
    assert_matches_sql(result_df, source, build_duckdb_sql("stream_contract_stats"))


def test_late_row_merges_two_sessions(spark, tmp_path):
    def build_transactions(*times):
        return [
            transaction(
                address(1), exec_input(address(i % 2)), f"2025-05-31 {event_time}"
            )
            for i, event_time in enumerate(times)
        ]

    def collect_sessions():
        rows = rows_of(sessions.stream_wallet_sessions(spark, source, tmp_path))
        return [
            (f"{start:%H:%M}", f"{end:%H:%M}", *counts)
            for _, start, end, *counts in rows
        ]

    source = build.write_source(
        tmp_path,
        wallet_transactions=build_transactions("10:00", "11:00", "11:30:00.000001"),
    )
    assert collect_sessions() == [
        ("10:00", "10:00", 1, 1),
        ("11:00", "11:00", 1, 1),
        ("11:30", "11:30", 1, 1),
    ]
    build.add_file(source, "wallet_transactions", build_transactions("10:30", "09:45"))
    assert collect_sessions() == [("09:45", "11:00", 4, 2), ("11:30", "11:30", 1, 1)]


def test_session_spanning_multiple_months_can_be_extended_at_both_ends(spark, tmp_path):
    base_time = build.moment("2025-01-31 20:00")
    calls = [
        build.call(address(1), address(2), base_time + timedelta(minutes=30 * step))
        for step in range(1_500)
    ]
    source = build.write_source(tmp_path, wallet_transactions=calls[1:-1])
    sessions.stream_wallet_sessions(spark, source, tmp_path)
    for row in (calls[-1], calls[0]):
        build.add_file(source, "wallet_transactions", [row])
    sessions_df = sessions.stream_wallet_sessions(
        spark, source, tmp_path, ONE_FILE_PER_TRIGGER
    )
    assert [
        (f"{start:%m-%d}", f"{end:%m-%d}", count)
        for _, start, end, count, _ in rows_of(sessions_df)
    ] == [("01-31", "03-04", 1_500)]


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (contracts.stream_contract_stats, 2),
        (sessions.stream_wallet_sessions, 2),
        (activation.stream_wallet_activation, 1),
    ],
)
def test_late_row_reads_one_partition_per_table_and_leaves_no_staging_files(
    spark, tmp_path, job, tables
):
    days = [f"2024-{month:02d}-15" for month in range(1, 13)]
    source = build.write_source(
        tmp_path,
        wallet_transactions=[
            build.call(address(1), address(100 + i), day) for i, day in enumerate(days)
        ],
        wallets=[
            {"address": address(1), "created_at": build.moment(day)} for day in days
        ],
    )
    job(spark, source, tmp_path)
    build.add_file(
        source,
        "wallet_transactions",
        [build.call(address(1), address(103), "2024-04-15 00:10")],
    )
    staging_paths = folders.glob_paths(
        spark, f"{get_shared_folder(spark)}/{{stage,temporary}}-*"
    )
    with mock.patch.object(
        DataFrameReader, "parquet", autospec=True, side_effect=DataFrameReader.parquet
    ) as read_spy:
        result_df = job(spark, source, tmp_path)
    paths = [
        path.split("/")
        for call in read_spy.call_args_list[:-1]
        for path in call.args[1:]
    ]
    partitions = {
        (path[-4], path[-1])
        for path in paths
        if path[-1].startswith(("month=", "bucket="))
    }
    assert len(partitions) == len(dict(partitions)) == tables
    assert (
        folders.glob_paths(spark, f"{get_shared_folder(spark)}/{{stage,temporary}}-*")
        == staging_paths
    )
    assert_matches_sql(result_df, source, build_duckdb_sql(job.__name__))
