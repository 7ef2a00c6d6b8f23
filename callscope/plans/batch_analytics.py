"""Analyses of how wallets use batches."""

from pyspark.sql import DataFrame, SparkSession

from callscope.functions.hextext import to_hex
from callscope.operators import batches
from callscope.operators.calls import sound_batches
from callscope.operators.columns import bytes_as_hex
from callscope.operators.itemsets import find_frequent_itemsets
from callscope.operators.transactions import extract_executions
from callscope.settings import require_int_at_least, parse_proportion
from callscope.sources.tables import Tables


def batch_sizes(spark: SparkSession, source: str) -> DataFrame:
    """List every valid batch with its call count and input size in bytes."""
    tables = Tables(spark, source)
    sizes = sound_batches(
        extract_executions(tables.transactions), tables.registry
    ).selectExpr(
        "wallet",
        "tx_hash",
        "block_time",
        "bigint(size(targets)) AS call_count",
        "bigint(input_bytes) AS input_bytes",
    )
    return bytes_as_hex(sizes)


def batch_contract_adoption(spark: SparkSession, source: str) -> DataFrame:
    """Track monthly usage of each batch contract, including those missing from the registry's batch list."""
    tables = Tables(spark, source)
    return bytes_as_hex(
        batches.monthly_batch_adoption(
            extract_executions(tables.transactions), tables.registry
        )
    )


def batch_call_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Count transitions between consecutive function calls in batches, such as an approval followed by a swap."""
    tables = Tables(spark, source)
    return batches.count_function_transitions(
        extract_executions(tables.transactions), tables.registry
    )


def frequent_contract_sets(
    spark: SparkSession, source: str, min_baskets: int = 5, min_support: float = 0.0005
) -> DataFrame:
    """Find frequent itemsets (pairs and triples) of contracts called in the same batch."""
    tables = Tables(spark, source)
    baskets = sound_batches(
        extract_executions(tables.transactions), tables.registry
    ).selectExpr("targets AS items")
    itemsets = find_frequent_itemsets(
        baskets,
        require_int_at_least(min_baskets, 1, "min_baskets"),
        parse_proportion(min_support, "min_support"),
    )
    return itemsets.selectExpr(
        f"array_join(transform(items, item -> {to_hex('item')}), ',') AS targets",
        "size(items) AS set_size",
        "baskets",
        "support",
    )
