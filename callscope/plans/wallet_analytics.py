"""Wallet-level analytics jobs."""

from pyspark.sql import DataFrame, SparkSession

from callscope.operators import assets, wallets
from callscope.operators.columns import bytes_as_hex
from callscope.operators.overlaps import find_similar_sets
from callscope.operators.transactions import extract_executions
from callscope.plans.inputs import read_calls, read_calls_with_data
from callscope.settings import require_int_at_least, parse_proportion
from callscope.sources.tables import Tables


def wallet_activity_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile each wallet's call activity and most called contract, including inactive wallets."""
    tables = Tables(spark, source)
    profiles_df = wallets.activity_profiles(
        extract_executions(tables.transactions), tables.registry, tables.read("wallets")
    )
    return bytes_as_hex(profiles_df)


def wallet_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Group wallets into cohorts by creation month and count how many are active in later months."""
    tables = Tables(spark, source)
    return wallets.cohort_retention(
        extract_executions(tables.transactions), tables.read("wallets")
    )


def wallet_groups(spark: SparkSession, source: str) -> DataFrame:
    """Find connected components of wallets that fund or operate each other, so an organisation can be counted once."""
    tables = Tables(spark, source)
    return bytes_as_hex(
        wallets.find_wallet_components(read_calls(tables), tables.read("wallets"))
    )


def similar_wallets(
    spark: SparkSession, source: str, min_jaccard: float = 0.7, min_targets: int = 10
) -> DataFrame:
    """Find wallet pairs whose call targets have high Jaccard similarity, such as wallets run by the same script."""
    wallet_targets_df = (
        read_calls(Tables(spark, source))
        .selectExpr("wallet AS set_id", "target AS item")
        .distinct()
    )
    pairs_df = find_similar_sets(
        wallet_targets_df,
        parse_proportion(min_jaccard, "min_jaccard"),
        require_int_at_least(min_targets, 1, "min_targets"),
    )
    return bytes_as_hex(
        pairs_df.toDF("wallet_a", "wallet_b", "shared_targets", "jaccard")
    )


def open_token_approvals(spark: SparkSession, source: str) -> DataFrame:
    """List the spenders that are still authorised, based on each wallet's latest token approvals."""
    return bytes_as_hex(
        assets.get_active_approvals(read_calls_with_data(Tables(spark, source)))
    )
