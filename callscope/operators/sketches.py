"""Approximate aggregations using Spark's mergeable sketches, whose memory use is bounded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.dates import month_start
from callscope.operators.interactions import DESTINATION_CONTRACT
from callscope.operators.protocols import count_protocol_calls

# 2^14 hashes or registers per sketch, for a standard error of about 0.8%.
LOG_SKETCH_SIZE = 14

# Pre-merge per-task sketches into this many groups to avoid overloading the single final merge task.
MERGE_GROUPS = 256


def estimate_distinct_wallets(executions: DataFrame) -> DataFrame:
    """Return the exact row count and approximate distinct wallet count per destination.

    A theta sketch retains the smallest hashes, so duplicates and row order do not affect the estimate.
    """
    estimate_expr = f"greatest(theta_sketch_estimate(theta_sketch_agg(wallet, {LOG_SKETCH_SIZE})), 1)"
    estimates = executions.groupBy("destination").agg(
        F.count("*").alias("interaction_count"),
        F.expr(estimate_expr).alias("approx_wallets"),
    )
    return estimates.selectExpr(
        DESTINATION_CONTRACT, "interaction_count", "approx_wallets"
    )


def daily_wallet_sketches(calls: DataFrame, protocol_contracts: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` (at most 16 KB) of the calling wallets per protocol and date."""
    wallet_counts = count_protocol_calls(
        calls, protocol_contracts, "block_date", "wallet"
    )
    return wallet_counts.groupBy("protocol", "block_date").agg(
        F.hll_sketch_agg("wallet", LOG_SKETCH_SIZE).alias("sketch")
    )


def rolling_wallet_estimates(daily_sketches: DataFrame, days: int) -> DataFrame:
    """Estimate distinct wallets per protocol and date over the rolling window [date - `days`, date]."""
    rolling_window = (
        Window.partitionBy("protocol")
        .orderBy(F.unix_date("block_date"))
        .rangeBetween(-days, 0)
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch").over(rolling_window))
    return daily_sketches.select(
        "protocol", "block_date", estimate.alias("approx_wallets")
    )


def find_heavy_hitters(calls: DataFrame, min_share: float) -> DataFrame:
    """Return approximate call counts for all targets with at least `min_share` of all calls.

    Targets below half of `min_share` are never returned. A frequent-items sketch with m counters has an
    error of at most 3.5 / m of all calls, regardless of input order. The sketch is sized to keep the error
    below 0.25 * `min_share`, and the reporting threshold is 0.75 * `min_share`.
    """
    num_counters = round(16 / min_share)
    max_items = round(2 / min_share)
    partial_sketches = calls.groupBy(
        (F.spark_partition_id() % MERGE_GROUPS).alias("group")
    ).agg(
        F.expr(f"approx_top_k_accumulate(hex(target), {num_counters}) AS sketch"),
        F.count("*").alias("calls"),
    )
    # Group by a constant so that empty input yields no rows instead of an undefined sketch.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.sum("calls").alias("total_calls"),
    )
    estimates = merged_sketch.selectExpr(
        "total_calls", f"inline(approx_top_k_estimate(sketch, {max_items}))"
    )
    return estimates.filter(f"count >= {0.75 * min_share}D * total_calls").selectExpr(
        "unhex(item) AS target", "count AS approx_calls", "total_calls"
    )


def batch_size_quantiles(
    valid_batches: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate monthly batch size percentiles in calls and bytes, with a rank error of at most 0.1%."""
    quantiles = [percentile / 100 for percentile in percentiles]
    monthly_stats = valid_batches.groupBy(
        F.expr(month_start("block_date")).alias("month")
    ).agg(
        F.count("*").alias("batches"),
        F.percentile_approx(F.size("targets").cast("bigint"), quantiles, 1000).alias(
            "approx_calls"
        ),
        F.percentile_approx(F.col("input_bytes").cast("bigint"), quantiles, 1000).alias(
            "approx_bytes"
        ),
    )
    by_percentile = monthly_stats.withColumn(
        "percent", F.lit(list(percentiles))
    ).selectExpr(
        "month", "batches", "inline(arrays_zip(percent, approx_calls, approx_bytes))"
    )
    return by_percentile.select(
        "month", "percent", "batches", "approx_calls", "approx_bytes"
    )
