"""Analyses of the contracts that wallets call, with batches unpacked."""

from pyspark.sql import DataFrame, SparkSession

from callscope.operators import assets, graphs, proxies, trends, usage
from callscope.operators.calls import count_calls, extract_nested_calls
from callscope.operators.columns import bytes_as_hex
from callscope.operators.transactions import extract_executions
from callscope.plans.inputs import (
    read_calls,
    read_calls_with_data,
    read_recent_executions,
)
from callscope.settings import (
    AS_OF,
    RECENT_DAYS,
    TOP_CONTRACTS,
    Lookback,
    TimestampLike,
    require_int_at_least,
)
from callscope.sources.tables import Tables


def combined_contract_reach(spark: SparkSession, source: str) -> DataFrame:
    """Compute all-time call and distinct wallet counts per contract, including batch-only wallets."""
    return bytes_as_hex(usage.compute_target_reach(read_calls(Tables(spark, source))))


def contract_wallet_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Measure how concentrated each contract's calls are among its most active wallets."""
    return bytes_as_hex(usage.wallet_concentration(read_calls(Tables(spark, source))))


def contract_function_usage(spark: SparkSession, source: str) -> DataFrame:
    """Count calls per contract and function, with the function signature where known."""
    tables = Tables(spark, source)
    return bytes_as_hex(
        usage.function_usage(
            read_calls_with_data(tables), tables.read("function_signatures")
        )
    )


def lookup_backlog(spark: SparkSession, source: str) -> DataFrame:
    """List called addresses that still need an explorer lookup, prioritized by call count."""
    tables = Tables(spark, source)
    return usage.prioritize_pending_lookups(
        read_calls(tables), tables.explorer_responses
    )


def unmapped_contract_backlog(spark: SparkSession, source: str) -> DataFrame:
    """Rank non-token targets missing from the protocol map by call count, with cumulative coverage once mapped."""
    tables = Tables(spark, source)
    return usage.prioritize_unmapped_targets(
        read_calls(tables), tables.explorer_responses, tables.read("protocol_contracts")
    )


def final_target_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count leaf calls per address after recursively expanding batches and wallet-to-wallet executions."""
    transactions = Tables(spark, source).read("wallet_transactions")
    return bytes_as_hex(
        usage.count_leaf_targets(extract_nested_calls(extract_executions(transactions)))
    )


def implementation_usage_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Attribute each proxy call to the implementation known at the time of the call."""
    tables = Tables(spark, source)
    return proxies.implementation_usage(read_calls(tables), tables.explorer_responses)


def rank_shift_after_unpacking(
    spark: SparkSession,
    source: str,
    as_of: TimestampLike = AS_OF,
    days: int = RECENT_DAYS,
) -> DataFrame:
    """Compare each address's recent call count and rank before and after unpacking batches."""
    tables = Tables(spark, source)
    return bytes_as_hex(
        trends.rank_shift(
            read_recent_executions(tables, Lookback.of(as_of, days)), tables.registry
        )
    )


def ranking_movers(
    spark: SparkSession,
    source: str,
    as_of: TimestampLike = AS_OF,
    days: int = RECENT_DAYS,
    top: int = TOP_CONTRACTS,
) -> DataFrame:
    """Report which targets entered, left or stayed in the top N compared with the previous period."""
    rank_changes = trends.compute_rank_changes(
        read_calls(Tables(spark, source)),
        Lookback.of(as_of, days),
        require_int_at_least(top, 1, "top"),
    )
    return bytes_as_hex(rank_changes)


def address_pagerank(
    spark: SparkSession, source: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score addresses by PageRank over the call graph, so that no single high-volume wallet dominates."""
    non_self_calls = read_calls(Tables(spark, source)).filter("wallet <> target")
    edges = count_calls(non_self_calls, "wallet", "target").toDF(
        "source", "target", "weight"
    )
    scores = graphs.pagerank(
        edges, require_int_at_least(iterations, 1, "iterations"), damping
    )
    return bytes_as_hex(scores.withColumnRenamed("node", "address"))


def asset_outflows(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact wallet outflow totals for the native coin and each token, across direct and batched calls."""
    return assets.aggregate_outflows(read_calls_with_data(Tables(spark, source)))
