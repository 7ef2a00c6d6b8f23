"""Streaming aggregations per contract and per protocol."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions.dates import utc_date, utc_midnight
from callscope.functions.sqltext import binary
from callscope.functions.words import ZERO_ADDRESS
from callscope.operators.calls import extract_calls, count_calls
from callscope.operators.columns import bytes_as_hex, with_sql_columns
from callscope.operators.interactions import (
    DESTINATION_CONTRACT,
    STATS_MEASURES,
    TOTAL_COLUMN,
    interaction_totals,
    join_by_address,
)
from callscope.operators.joins import filter_new_rows
from callscope.operators.labels import custom_labels
from callscope.operators.protocols import count_protocol_calls
from callscope.operators.transactions import (
    extract_executions,
    select_external_executions,
)
from callscope.session import stage_with_metrics
from callscope.settings import RECENT_DAYS, require_int_at_least
from callscope.sources.outputs import Output
from callscope.sources.stored_tables import AppendTable, KeyedTable, Sections
from callscope.sources.tables import Tables
from callscope.streaming.runner import (
    Schedule,
    read_source_stream,
    run_loads,
    run_upserts,
)


def stream_contract_stats(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Maintain all-time statistics for every non-infrastructure destination.

    Distinct wallet counts are exact without keeping a set per destination: a table stores each distinct
    (destination, wallet) pair, and each micro-batch increments the counts by its number of new pairs.
    """
    tables = Tables(spark, source)
    out = Output(spark, output)
    pair_partitioning = Sections.by_hash("destination", "wallet")
    seen_pairs_table = AppendTable(
        spark,
        out.path("contract_wallets"),
        "destination binary, wallet binary",
        pair_partitioning,
    )
    stats_table = KeyedTable(
        spark,
        out.path("contract_stats"),
        "destination binary, interaction_count bigint, unique_safe_wallets bigint, "
        "first_interaction_date date, last_interaction_date date",
        key=["destination"],
        sections=Sections.by_hash("destination"),
    )

    def process_batch(load_id: str, batch_df: DataFrame) -> None:
        pairs_df, metrics = stage_with_metrics(
            batch_df.groupBy(*seen_pairs_table.columns).agg(
                F.count("*").alias("interaction_count"),
                F.min("block_date").alias("first_interaction_date"),
                F.max("block_date").alias("last_interaction_date"),
            ),
            buckets=pair_partitioning.touched(),
        )
        new_pairs_df = seen_pairs_table.append(
            load_id,
            filter_new_rows(
                pairs_df,
                seen_pairs_table.read(metrics["buckets"]),
                seen_pairs_table.columns,
            ),
        )
        stats_table.accumulate(
            load_id,
            pairs_df.unionByName(
                with_sql_columns(new_pairs_df, unique_safe_wallets="1L"),
                allowMissingColumns=True,
            ),
            interaction_count=F.sum("interaction_count"),
            unique_safe_wallets=F.sum("unique_safe_wallets"),
            first_interaction_date=F.min("first_interaction_date"),
            last_interaction_date=F.max("last_interaction_date"),
        )

    stream_df = select_external_executions(
        read_source_stream(tables, schedule), tables.registry
    )
    run_loads(
        stream_df.select("destination", "wallet", "block_date"),
        process_batch,
        stats_table.path,
        schedule,
    )
    return stats_table.read().selectExpr(DESTINATION_CONTRACT, *STATS_MEASURES)


def stream_combined_interactions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Maintain the labelled report of direct plus batched calls per address."""
    tables = Tables(spark, source)
    out = Output(spark, output)
    labels_df = out.write_table("custom_labels", custom_labels(*tables.label_lists))
    report_table = KeyedTable(
        spark,
        out.path("labelled_interactions"),
        f"address string, {TOTAL_COLUMN} bigint, custom_label string",
        key=["address"],
        sections=Sections.by_hash("address"),
    )
    totals_df = interaction_totals(
        count_calls(_read_call_stream(tables, schedule), "target")
    )
    run_upserts(
        totals_df,
        report_table,
        schedule,
        finish=lambda updates_df: join_by_address(updates_df, labels_df),
    )
    return report_table.read()


def stream_new_contracts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Queue each called address that has never been looked up, with the time and wallet of its first call."""
    tables = Tables(spark, source)
    out = Output(spark, output)
    response_addresses_df = tables.read("explorer_responses").selectExpr(
        "lower(address) AS target"
    )
    looked_up_df = out.write_table(
        "looked_up_addresses", response_addresses_df.distinct()
    )
    queue_table = KeyedTable(
        spark,
        out.path("lookup_queue"),
        "target string, first_seen timestamp, first_wallet string",
        key=["target"],
        sections=Sections.by_hash("target"),
    )
    first_calls_df = (
        _read_call_stream(tables, schedule)
        .filter(f"target <> {binary(ZERO_ADDRESS)}")
        .groupBy("target")
        .agg(
            F.expr(
                "min(struct(block_time AS first_seen, wallet AS first_wallet)) AS first"
            )
        )
        .select("target", "first.*")
    )
    run_upserts(
        bytes_as_hex(first_calls_df),
        queue_table,
        schedule,
        finish=lambda updates_df: filter_new_rows(updates_df, looked_up_df, ["target"]),
    )
    return queue_table.read()


def stream_protocol_windows(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    schedule: Schedule = Schedule(),
    days: int = RECENT_DAYS,
) -> DataFrame:
    """Maintain call counts per protocol over sliding windows of `days` days, starting at every UTC midnight.

    Each micro-batch is pre-aggregated by protocol and day, so daily totals rather than individual calls
    are replicated across the overlapping windows.
    """
    tables = Tables(spark, source)
    window_duration = f"{require_int_at_least(days, 1, 'days')} days"
    protocol_contracts_df = tables.read("protocol_contracts")
    windows_table = KeyedTable(
        spark,
        Output(spark, output).path(f"protocol_windows_{days}_days"),
        "window_start timestamp, window_end timestamp, protocol string, calls bigint, batched_calls bigint",
        key=["window_start", "window_end", "protocol"],
        sections=Sections.by_month(utc_date("window_start")),
    )

    def process_batch(load_id: str, batch_df: DataFrame) -> None:
        aggregations = {name: F.sum(name) for name in ("calls", "batched_calls")}
        daily_groups = count_protocol_calls(
            batch_df, protocol_contracts_df, "day"
        ).groupBy("protocol", "day")
        windowed_df = daily_groups.agg(
            *[agg_expr.alias(name) for name, agg_expr in aggregations.items()]
        ).withColumn("window", F.window("day", window_duration, "1 day"))
        windows_table.accumulate(
            load_id,
            with_sql_columns(
                windowed_df, window_start="window.start", window_end="window.end"
            ),
            **aggregations,
        )

    day_expr = utc_midnight(utc_date("block_time"))
    stream_df = _read_call_stream(tables, schedule).selectExpr(
        "target", "batched", f"{day_expr} AS day"
    )
    run_loads(stream_df, process_batch, windows_table.path, schedule)
    return windows_table.read()


def _read_call_stream(tables: Tables, schedule: Schedule) -> DataFrame:
    return extract_calls(
        extract_executions(read_source_stream(tables, schedule)), tables.registry
    )
