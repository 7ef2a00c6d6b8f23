"""Data quality checks and delegate call audits for the transaction feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions import multisend
from callscope.functions.dates import MICROS_PER_DAY, month_start
from callscope.functions.exec_calls import (
    EXEC_SELECTOR,
    decode_arguments,
    decode_operation,
)
from callscope.functions.hextext import hex_digits
from callscope.functions.sqltext import binary
from callscope.functions.words import extract_selector
from callscope.operators.calls import build_decode_steps, with_targets
from callscope.operators.columns import with_sql_columns, with_steps
from callscope.operators.imports import ROW_FINGERPRINT
from callscope.operators.transactions import (
    HAS_DESTINATION,
    IS_EXEC_METHOD,
    IS_ZERO_DESTINATION,
    extract_destination,
    flag_batches,
)
from callscope.sources.registry import BATCH, INFRASTRUCTURE, AddressRegistry


def calldata_sizes(transactions: DataFrame) -> DataFrame:
    """Profile row counts and input sizes by method and selector, exposing mismatches between the two."""
    sizes = transactions.selectExpr(
        "method",
        f"{extract_selector('input')} AS selector",
        "bigint(length(input)) AS size",
    )
    profile = sizes.groupBy("method", "selector").agg(
        F.count("*").alias("row_count"),
        F.expr("count_if(size IS NULL) AS null_inputs"),
        F.min("size").alias("min_bytes"),
        F.max("size").alias("max_bytes"),
        F.expr("coalesce(sum(size), 0) AS total_bytes"),
    )
    return profile.selectExpr(
        "method",
        f"{hex_digits('selector')} AS selector",
        f"selector <=> {binary(EXEC_SELECTOR)} AS is_exec",
        f"selector <=> {binary(multisend.MULTISEND_SELECTOR)} AS is_multisend",
        *profile.columns[2:],
    )


def filter_funnel(transactions: DataFrame, registry: AddressRegistry) -> DataFrame:
    """Count rows and calls by month and outcome, attributing excluded rows to the first filter they fail."""
    exclusion_reason = f"""
        CASE WHEN ({IS_EXEC_METHOD}) IS NOT TRUE THEN 'other_method'
             WHEN success IS NOT TRUE THEN 'unsuccessful'
             WHEN ({HAS_DESTINATION}) IS NOT TRUE THEN 'short_input'
             WHEN {IS_ZERO_DESTINATION} THEN 'zero_destination' END"""
    outcome = """
        CASE WHEN left_out IS NOT NULL THEN left_out
             WHEN NOT batched THEN 'direct'
             WHEN targets IS NULL THEN 'bad_batch'
             WHEN size(targets) = 0 THEN 'empty_batch'
             ELSE 'batch' END"""
    classified = with_targets(
        with_sql_columns(extract_destination(transactions), left_out=exclusion_reason),
        registry,
    ).selectExpr(
        f"{month_start('block_date')} AS month",
        f"{outcome} AS outcome",
        "array_size(targets) AS targets",
    )
    return classified.groupBy("month", "outcome").agg(
        F.count("*").alias("row_count"),
        F.expr("sum(if(outcome IN ('direct', 'batch'), targets, 0)) AS calls"),
    )


def feed_quality(transactions: DataFrame, wallets: DataFrame) -> DataFrame:
    """Count distinct hashes and duplicate, late, incomplete and unknown-wallet rows per date.

    Rows are compared by fingerprint, so calldata is not shuffled and duplicates are combined map-side.
    """
    distinct_rows = transactions.groupBy(
        "block_date", "tx_hash", F.expr(ROW_FINGERPRINT)
    ).agg(
        F.count("*").alias("row_count"),
        F.expr("count(*) - 1 AS repeated_rows"),
        F.expr(
            f"count_if(unix_micros(loaded_at) - unix_micros(block_time) > {MICROS_PER_DAY}) AS late_rows"
        ),
        F.expr(
            "count_if(method IS NULL OR success IS NULL OR input IS NULL) AS incomplete_rows"
        ),
    )
    daily = distinct_rows.groupBy("block_date").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("repeated_rows").alias("repeated_rows"),
        F.countDistinct("tx_hash").alias("distinct_hashes"),
        F.sum("late_rows").alias("late_rows"),
        F.sum("incomplete_rows").alias("incomplete_rows"),
    )
    unknown_wallets = (
        transactions.groupBy("block_date", "address")
        .count()
        .join(wallets.select("address").distinct(), "address", "left_anti")
    )
    unknown_counts = unknown_wallets.groupBy("block_date").agg(
        F.sum("count").alias("unknown_wallet_rows")
    )
    return daily.join(unknown_counts, "block_date", "left").fillna(
        0, ["unknown_wallet_rows"]
    )


def delegate_calls(executions: DataFrame, registry: AddressRegistry) -> DataFrame:
    """Count delegate calls and distinct wallets per target, excluding batch and infrastructure contracts."""
    outer_steps = decode_arguments(
        "_delegating", "input", only_if=f"{decode_operation('input')} > X'00'"
    )
    inner_targets = f"filter({multisend.decode_records('packed')}, _call -> _call.operation = X'01').target"
    targets = f"array_prepend(coalesce(CASE WHEN batched THEN {inner_targets} END, array()), _delegating.to_address)"
    decoded = with_steps(
        flag_batches(executions, registry),
        outer_steps | build_decode_steps(only_if="batched") | {"targets": targets},
    )
    delegated = decoded.selectExpr(
        "wallet", "block_date", "posexplode_outer(targets) AS (place, target)"
    )
    unlisted = registry.exclude(
        delegated.filter("target IS NOT NULL"), "target", BATCH, INFRASTRUCTURE
    )
    return unlisted.groupBy("target").agg(
        F.expr("count_if(place = 0) AS outer_calls"),
        F.expr("count_if(place > 0) AS inner_calls"),
        F.countDistinct("wallet").alias("unique_wallets"),
        F.max("block_date").alias("last_date"),
    )
