"""Approximate aggregation jobs that accept a small, bounded error in exchange for constant memory usage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from callscope.operators import sketches
from callscope.operators.calls import sound_batches
from callscope.operators.columns import bytes_as_hex
from callscope.operators.transactions import (
    extract_executions,
    select_external_executions,
)
from callscope.plans.inputs import read_calls
from callscope.settings import RECENT_DAYS, require_int_at_least, parse_proportion
from callscope.sources.outputs import Output
from callscope.sources.tables import Tables


def approx_unique_wallets(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the distinct wallet count per destination, excluding infrastructure addresses."""
    tables = Tables(spark, source)
    return sketches.estimate_distinct_wallets(
        select_external_executions(tables.transactions, tables.registry)
    )


def approx_rolling_wallets(
    spark: SparkSession, source: str, output: str | None = None, days: int = RECENT_DAYS
) -> DataFrame:
    """Write daily wallet sketches per protocol and use them to estimate rolling distinct wallet counts."""
    tables = Tables(spark, source)
    daily_sketches_df = sketches.daily_wallet_sketches(
        read_calls(tables), tables.read("protocol_contracts")
    )
    saved_sketches_df = Output(spark, output).write_table(
        "daily_wallet_sketches", daily_sketches_df
    )
    return sketches.rolling_wallet_estimates(
        saved_sketches_df, require_int_at_least(days, 0, "days")
    )


def approx_heavy_contracts(
    spark: SparkSession, source: str, share: float = 0.002
) -> DataFrame:
    """Find heavy-hitter contracts that receive at least `share` of all calls, without counting every address."""
    return bytes_as_hex(
        sketches.find_heavy_hitters(
            read_calls(Tables(spark, source)), float(parse_proportion(share, "share"))
        )
    )


def approx_batch_quantiles(
    spark: SparkSession, source: str, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate monthly batch size percentiles, in calls and in bytes."""
    tables = Tables(spark, source)
    return sketches.batch_size_quantiles(
        sound_batches(extract_executions(tables.transactions), tables.registry),
        percents,
    )
