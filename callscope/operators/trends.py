"""Ranking comparisons over time, and before and after batches are unpacked."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.operators.calls import with_targets
from callscope.operators.joins import repartition_for_fanout
from callscope.operators.ordering import top_ranked, with_rank
from callscope.operators.transactions import between, drop_zero_destination
from callscope.session import materialize, materialize_with_metrics
from callscope.settings import Lookback
from callscope.sources.registry import AddressRegistry


def rolling_rankings(executions: DataFrame, days: int, top_n: int) -> DataFrame:
    """Return the `top_n` destinations by call count for each window [`report_date` - `days`, `report_date`].

    Windows are computed incrementally. A wallet's calls are added on the date they occur and subtracted
    `days` + 1 days later. The wallet count changes with them, unless the wallet's previous or next active
    date keeps it in the window. A running sum of these deltas gives exact call and distinct wallet counts.
    Both window specs have at most one row per date in each partition, so the date range bounds partition size.
    """
    window_days = days + 1
    daily_counts = executions.groupBy(
        "destination", "wallet", F.unix_date("block_date").alias("day")
    ).count()
    wallet_window = "OVER (PARTITION BY destination, wallet ORDER BY day)"
    wallet_deltas = daily_counts.selectExpr(
        "*",
        f"int((day - lag(day) {wallet_window} <= {window_days}) IS NOT TRUE) AS enters",
        f"int((lead(day) {wallet_window} - day <= {window_days}) IS NOT TRUE) AS leaves",
    ).selectExpr(
        "destination",
        f"stack(2, day, count, enters, day + {window_days}, -count, -leaves) AS (day, calls, wallets)",
    )
    deltas = wallet_deltas.groupBy("destination", "day").agg(
        F.sum("calls").alias("calls"), F.sum("wallets").alias("wallets")
    )
    deltas, metrics = materialize_with_metrics(deltas, last_change=F.max("day"))
    last_day = (metrics["last_change"] or 0) - window_days

    running_window = "OVER (PARTITION BY destination ORDER BY day)"
    running_totals = repartition_for_fanout(deltas, "destination").selectExpr(
        "destination",
        "day",
        f"least(lead(day) {running_window} - 1, {last_day}) AS through",
        f"sum(calls) {running_window} AS interaction_count",
        f"sum(wallets) {running_window} AS unique_safe_wallets",
    )
    daily_totals = running_totals.filter(
        "interaction_count > 0 AND day <= through"
    ).selectExpr(
        "explode(sequence(day, through)) AS day",
        "destination",
        "interaction_count",
        "unique_safe_wallets",
    )
    # Filtering on the rank lets each task shuffle only its local `top_n` rows per date.
    rank_window = Window.partitionBy("day").orderBy(
        F.desc("interaction_count"), "destination"
    )
    ranked = daily_totals.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= top_n
    )
    return ranked.withColumn("report_date", F.date_from_unix_date("day")).drop("day")


def compute_rank_changes(calls: DataFrame, lookback: Lookback, top_n: int) -> DataFrame:
    """Compare the `top_n` targets of the period ending at `as_of` with those of the previous period."""
    both_periods = between(
        calls,
        "block_time",
        lookback.start - timedelta(days=lookback.days),
        lookback.as_of,
    )
    is_current = F.col("block_time") >= lookback.start
    counts = materialize(
        both_periods.groupBy("target").agg(
            F.count_if(is_current).alias("current_calls"),
            F.count_if(~is_current).alias("previous_calls"),
        )
    )
    current, previous = (
        top_ranked(
            counts.filter(f"{period}_calls > 0"),
            top_n,
            [F.desc(f"{period}_calls"), "target"],
            f"{period}_rank",
        )
        for period in ("current", "previous")
    )
    return current.join(previous, counts.columns, "full").selectExpr(
        "*",
        """CASE WHEN previous_rank IS NULL THEN 'entered' WHEN current_rank IS NULL THEN 'left' ELSE 'stayed' END
           AS movement""",
    )


def rank_shift(executions: DataFrame, registry: AddressRegistry) -> DataFrame:
    """Return each address's count and rank as a raw destination and as a target after unpacking batches."""
    exploded_addresses = with_targets(
        drop_zero_destination(executions), registry
    ).selectExpr(
        "posexplode(array_prepend(coalesce(targets, array()), destination)) AS (place, address)"
    )
    ranked = counts = materialize(
        exploded_addresses.groupBy("address").agg(
            F.expr("count_if(place = 0) AS raw_count"),
            F.expr("count_if(place > 0) AS unpacked_count"),
        )
    )
    for prefix in ("raw", "unpacked"):
        ranked = with_rank(ranked, f"{prefix}_count", f"{prefix}_rank")
    return ranked.selectExpr(
        *counts.columns,
        "if(raw_count > 0, raw_rank, NULL) AS raw_rank",
        "if(unpacked_count > 0, unpacked_rank, NULL) AS unpacked_rank",
    )
