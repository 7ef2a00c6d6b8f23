"""Wallet activation: whether newly created wallets are used in their first week."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions.dates import MICROS_PER_DAY, time_bucket, utc_date
from callscope.operators.columns import bytes_as_hex, with_sql_columns
from callscope.operators.joins import lookup_join, filter_new_rows
from callscope.operators.ordering import SortedSlices
from callscope.operators.transactions import extract_executions
from callscope.session import stage, stage_with_metrics
from callscope.sources.outputs import Output
from callscope.sources.stored_tables import (
    AppendTable,
    KeyedTable,
    Sections,
    collect_offset_months,
)
from callscope.sources.tables import Tables
from callscope.streaming.runner import Schedule, read_source_stream, run_loads

ACTIVATION_WINDOW_DAYS = 7
_ACTIVATION_WINDOW_MICROS = ACTIVATION_WINDOW_DAYS * MICROS_PER_DAY


def stream_wallet_activation(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Join the wallet creation and transaction streams, regardless of arrival order.

    Each micro-batch joins its new creation events to all activity so far, and its own activity to
    previously stored creation events, so that every match is counted exactly once.
    """
    tables = Tables(spark, source)
    out = Output(spark, output)
    activity_table = AppendTable(
        spark,
        out.path("activation_activity"),
        "wallet binary, block_time timestamp, transactions bigint",
        Sections.by_month(utc_date("block_time")),
    )
    activation_table = KeyedTable(
        spark,
        out.path("wallet_activation"),
        "wallet binary, created_at timestamp, transactions bigint, first_time timestamp",
        key=["wallet", "created_at"],
        sections=Sections.by_month(utc_date("created_at")),
    )

    def process_batch(load_id: str, batch_df: DataFrame) -> None:
        counts_df, months = stage_with_metrics(
            batch_df.groupBy(*batch_df.columns).agg(F.count("*").alias("transactions")),
            first_weeks=collect_offset_months(
                "created_at", 0, _ACTIVATION_WINDOW_MICROS
            ),
            weeks_before=collect_offset_months(
                "block_time", -_ACTIVATION_WINDOW_MICROS, 0
            ),
        )
        new_activity_df = activity_table.append(
            load_id, counts_df.filter("block_time IS NOT NULL")
        )
        candidates_df = activation_table.read(
            months["first_weeks"] + months["weeks_before"],
            counts_df.select("wallet").distinct(),
        )
        known_creations_df = candidates_df.select(*activation_table.key)
        new_creations_df = filter_new_rows(
            counts_df.select(*activation_table.key).dropna(),
            known_creations_df,
            activation_table.key,
        )
        first_week_df = _aggregate_first_week_activity(
            with_sql_columns(new_creations_df, is_new="true").union(
                with_sql_columns(known_creations_df, is_new="false")
            ),
            with_sql_columns(
                activity_table.read(months["first_weeks"]), is_new="true"
            ).union(with_sql_columns(new_activity_df, is_new="false")),
        )
        changes_df = first_week_df.filter("is_new OR transactions > 0")
        activation_table.accumulate(
            load_id,
            changes_df,
            transactions=F.sum("transactions"),
            first_time=F.min("first_time"),
        )

    creations_df = read_source_stream(tables, schedule, "wallets").selectExpr(
        "address AS wallet", "created_at"
    )
    executions_df = extract_executions(read_source_stream(tables, schedule)).select(
        "wallet", "block_time"
    )
    run_loads(
        creations_df.unionByName(executions_df, allowMissingColumns=True),
        process_batch,
        activation_table.path,
        schedule,
    )
    return bytes_as_hex(activation_table.read())


def _aggregate_first_week_activity(
    creations_df: DataFrame, activity_df: DataFrame
) -> DataFrame:
    """Compute first-week `transactions` and `first_time` per creation event, from activity with the same `is_new`.

    A range join would pair each creation event of a wallet with all its nearby activity. Instead, the window
    boundaries are added to the wallet's timeline and a running total is computed in reverse time order. The
    window's transaction count is the running total at its start minus the running total at its end.
    """
    bucket_expr = time_bucket("created_at", _ACTIVATION_WINDOW_MICROS)
    buckets_df = stage(
        creations_df.selectExpr(
            "wallet", f"explode(array({bucket_expr}, {bucket_expr} + 1)) AS slot"
        ).distinct()
    )
    nearby_activity_df = lookup_join(
        with_sql_columns(
            activity_df, slot=time_bucket("block_time", _ACTIVATION_WINDOW_MICROS)
        ),
        buckets_df,
        ["wallet", "slot"],
        "left_semi",
    )

    start_expr = "unix_micros(created_at)"
    boundaries_df = creations_df.selectExpr(
        "*",
        f"stack(2, {start_expr}, true, {start_expr} + {_ACTIVATION_WINDOW_MICROS}, false) AS (at, opens)",
    )
    timeline_df = with_sql_columns(
        nearby_activity_df, at="unix_micros(block_time)"
    ).unionByName(boundaries_df, allowMissingColumns=True)
    # Activity rows have a null `opens`, so they sort before window boundaries with the same timestamp.
    reversed_timeline = SortedSlices(
        timeline_df, ["wallet", "is_new"], [F.desc("at"), "opens"]
    )
    running_totals_df = (
        reversed_timeline.sum_before("onwards", "transactions")
        .max_before("nearest", "-unix_micros(block_time)")
        .rows
    )
    first_week_df = (
        running_totals_df.filter("opens IS NOT NULL")
        .groupBy(*creations_df.columns)
        .agg(
            F.expr("sum(if(opens, onwards, -onwards)) AS transactions"),
            F.max("nearest").alias("nearest"),
        )
    )
    return with_sql_columns(
        first_week_df,
        first_time="if(transactions > 0, timestamp_micros(-nearest), NULL)",
    )
