"""Filters that select the transactions to analyze. All of them run in the scan stage."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.exec_calls import (
    DESTINATION_END,
    EXEC_METHOD,
    decode_destination,
)
from callscope.functions.sqltext import binary
from callscope.functions.words import ZERO_ADDRESS
from callscope.settings import Lookback
from callscope.sources.registry import BATCH, INFRASTRUCTURE, AddressRegistry

# Session config key that a source's owner sets to guarantee that `block_date` is the UTC date of `block_time`.
DATES_FOLLOW_TIMES = "spark.callscope.datesFollowTimes"

IS_EXEC_METHOD = f"method = '{EXEC_METHOD}'"
HAS_DESTINATION = f"length(input) >= {DESTINATION_END}"
IS_ZERO_DESTINATION = f"destination = {binary(ZERO_ADDRESS)}"


def filter_successful_exec(transactions: DataFrame) -> DataFrame:
    """Keep successful `execTransaction` rows whose input is long enough to contain a destination."""
    return transactions.filter(f"{IS_EXEC_METHOD} AND success AND {HAS_DESTINATION}")


def extract_destination(transactions: DataFrame) -> DataFrame:
    """Rename `address` to `wallet` and add the `destination` decoded from the input."""
    renamed = transactions.withColumnRenamed("address", "wallet")
    return renamed.withColumn("destination", F.expr(decode_destination("input")))


def extract_executions(transactions: DataFrame) -> DataFrame:
    """Return successful executions with `wallet` and `destination`, the base dataset for all counts.

    Rows are not deduplicated, because transaction hashes are not guaranteed to be unique.
    """
    return extract_destination(filter_successful_exec(transactions))


def drop_zero_destination(df: DataFrame) -> DataFrame:
    """Drop rows whose destination is the zero address."""
    return df.filter(f"NOT ({IS_ZERO_DESTINATION})")


def recent_by_date(df: DataFrame, lookback: Lookback) -> DataFrame:
    """Keep rows whose `block_date` is on or after the lookback start date."""
    return df.filter(F.col("block_date") >= lookback.start.date())


def recent_by_time(df: DataFrame, lookback: Lookback) -> DataFrame:
    """Keep rows whose `block_time` is at or after the lookback start timestamp.

    If `DATES_FOLLOW_TIMES` is enabled, also filter on `block_date` to allow partition pruning.
    """
    if df.sparkSession.conf.get(DATES_FOLLOW_TIMES, "false").lower() == "true":
        df = recent_by_date(df, lookback)
    return between(df, "block_time", lookback.start, None)


def between(
    df: DataFrame, column: str, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Keep rows where `column` is in [`start`, `end`). Pass None to leave either side unbounded."""
    df = df if start is None else df.filter(F.col(column) >= start)
    return df if end is None else df.filter(F.col(column) < end)


def flag_batches(df: DataFrame, registry: AddressRegistry) -> DataFrame:
    """Add a `batched` flag indicating whether the destination is a batch contract."""
    return registry.flag(df, "destination", "batched", BATCH)


def select_multisend(df: DataFrame, registry: AddressRegistry) -> DataFrame:
    """Keep rows sent to a batch contract, whether or not the batch is valid."""
    return registry.keep(df, "destination", BATCH)


def exclude_multisend(df: DataFrame, registry: AddressRegistry) -> DataFrame:
    """Drop rows sent to a batch contract."""
    return registry.exclude(df, "destination", BATCH)


def exclude_infrastructure(df: DataFrame, registry: AddressRegistry) -> DataFrame:
    """Drop rows sent to wallet infrastructure (implementation, factory and library contracts)."""
    return registry.exclude(df, "destination", INFRASTRUCTURE)


def select_external_executions(
    transactions: DataFrame, registry: AddressRegistry
) -> DataFrame:
    """Return executions for all-time statistics, excluding zero-address and infrastructure destinations."""
    return exclude_infrastructure(
        drop_zero_destination(extract_executions(transactions)), registry
    )
