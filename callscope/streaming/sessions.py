"""Sessionization of wallet transactions. An inactivity gap of more than 30 minutes starts a new session.

Time is divided into buckets (`slot`) the length of that gap. A wallet's rows within one bucket always belong
to the same session, so they are pre-aggregated before sorting. A session is stored in every month partition
that it spans, so a micro-batch reads only the months of its own rows. This also bounds the window partition
size for even the most active wallet.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callscope.functions.dates import (
    MICROS_PER_MINUTE,
    month_start,
    months_spanned,
    time_bucket,
    utc_date,
)
from callscope.operators.columns import bytes_as_hex, with_sql_columns
from callscope.operators.joins import lookup_join
from callscope.operators.transactions import extract_executions
from callscope.session import stage_with_metrics
from callscope.sources.outputs import Output
from callscope.sources.stored_tables import (
    AppendTable,
    KeyedTable,
    Sections,
    collect_offset_months,
)
from callscope.sources.tables import Tables
from callscope.streaming.runner import Schedule, read_source_stream, run_loads

SESSION_GAP_MICROS = 30 * MICROS_PER_MINUTE

_SESSION_MONTHS = months_spanned("first_time", "last_time")


def stream_wallet_sessions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Group each wallet's incoming transactions into sessions. A late row can merge two existing sessions."""
    out = Output(spark, output)
    activity_table = AppendTable(
        spark,
        out.path("session_activity"),
        "wallet binary, slot bigint, destination binary, first_time timestamp, last_time timestamp, "
        "transactions bigint",
        Sections.by_month(utc_date("first_time")),
    )
    sessions_table = KeyedTable(
        spark,
        out.path("wallet_sessions"),
        "wallet binary, first_time timestamp, last_time timestamp, transactions bigint, destinations bigint, "
        "filed_under date",
        key=["wallet", "first_time", "filed_under"],
        sections=Sections.by_month("filed_under"),
    )

    def process_batch(load_id: str, batch_df: DataFrame) -> None:
        new_activity_df = activity_table.append(
            load_id, _aggregate_spans(batch_df, "wallet", "slot", "destination")
        )
        affected_months_expr = collect_offset_months(
            "first_time", -SESSION_GAP_MICROS, 2 * SESSION_GAP_MICROS
        )
        spans_df, span_metrics = stage_with_metrics(
            _aggregate_spans(new_activity_df, "wallet", "slot"),
            months=affected_months_expr,
        )
        stored_sessions_df = (
            sessions_table.read(
                span_metrics["months"], spans_df.select("wallet").distinct()
            )
            .drop("filed_under")
            .distinct()
        )
        merged_df, merged_metrics = stage_with_metrics(
            _merge_sessions(stored_sessions_df, spans_df),
            months=F.expr(f"flatten(collect_set({_SESSION_MONTHS}))"),
        )
        updated_sessions_df = _aggregate_spans(
            merged_df, "wallet", "session_start"
        ).drop("session_start")
        superseded_df = merged_df.filter("NOT is_new AND first_time > session_start")
        upserts_df = _with_destination_counts(
            updated_sessions_df, activity_table.read(merged_metrics["months"])
        )
        partition_expr = f"explode({_SESSION_MONTHS}) AS filed_under"
        sessions_table.upsert(
            load_id,
            upserts_df.selectExpr("*", partition_expr),
            removed=superseded_df.selectExpr("*", partition_expr),
        )

    stream_df = extract_executions(
        read_source_stream(Tables(spark, source), schedule)
    ).selectExpr(
        "wallet",
        f"{time_bucket('block_time', SESSION_GAP_MICROS)} AS slot",
        "destination",
        "block_time AS first_time",
        "block_time AS last_time",
        "1L AS transactions",
    )
    run_loads(stream_df, process_batch, sessions_table.path, schedule)
    deduplicated_df = sessions_table.read().filter(
        f"filed_under = {month_start(utc_date('first_time'))}"
    )
    return bytes_as_hex(deduplicated_df.drop("filed_under"))


def _aggregate_spans(df: DataFrame, *group_columns: str) -> DataFrame:
    return df.groupBy(*group_columns).agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("transactions").alias("transactions"),
    )


def _merge_sessions(
    stored_sessions_df: DataFrame, new_spans_df: DataFrame
) -> DataFrame:
    """Assign a `session_start` to stored sessions and new spans, keeping only the rows of changed sessions."""
    spans_df = with_sql_columns(
        stored_sessions_df.drop("destinations"), is_new="false"
    ).unionByName(with_sql_columns(new_spans_df.drop("slot"), is_new="true"))
    wallet_window = Window.partitionBy("wallet").orderBy("first_time", "is_new")
    previous_end = F.max("last_time").over(
        wallet_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = (
        F.unix_micros("first_time") - F.unix_micros(previous_end) <= SESSION_GAP_MICROS
    )
    with_starts_df = spans_df.withColumn(
        "start", F.when(is_within_gap, None).otherwise(F.col("first_time"))
    )
    sessionized_df = with_starts_df.withColumn(
        "session_start", F.max("start").over(wallet_window)
    ).drop("start")
    has_new_spans = F.bool_or("is_new").over(
        Window.partitionBy("wallet", "session_start")
    )
    return (
        sessionized_df.withColumn("changed", has_new_spans)
        .filter("changed")
        .drop("changed")
    )


def _with_destination_counts(
    sessions_df: DataFrame, activity_df: DataFrame
) -> DataFrame:
    """Add each session's count of distinct `destinations`, computed from the activity in its time buckets."""
    buckets_expr = f"sequence({time_bucket('first_time', SESSION_GAP_MICROS)}, {time_bucket('last_time', SESSION_GAP_MICROS)})"
    session_buckets_df = sessions_df.selectExpr("*", f"explode({buckets_expr}) AS slot")
    session_activity_df = lookup_join(
        activity_df.select("wallet", "slot", "destination"),
        session_buckets_df,
        ["wallet", "slot"],
        "inner",
    )
    return session_activity_df.groupBy(*sessions_df.columns).agg(
        F.countDistinct("destination").alias("destinations")
    )
