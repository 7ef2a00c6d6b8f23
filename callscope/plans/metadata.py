"""Metadata jobs that read only the label lists and lookup logs."""

from pyspark.sql import DataFrame, SparkSession

from callscope.functions.replies import abi_type
from callscope.operators import contracts, labels, proxies
from callscope.operators.symbols import decoded_symbols
from callscope.sources.tables import Tables


def checksum_addresses(spark: SparkSession, source: str) -> DataFrame:
    """Convert the addresses in both label lists to checksum case and flag malformed ones."""
    account_labels_df, token_labels_df = Tables(spark, source).label_lists
    return labels.checksum_distinct_addresses(
        account_labels_df.unionByName(token_labels_df)
    )


def dedupe_labels(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate each label list by address, keeping the first entry and reporting conflicts."""
    return labels.get_first_entries(*Tables(spark, source).label_lists)


def parse_contract_responses(spark: SparkSession, source: str) -> DataFrame:
    """Parse each raw explorer response into typed contract metadata or a failure reason."""
    return contracts.parse_responses(Tables(spark, source).explorer_responses).drop(
        "fetched_at"
    )


def classify_abi(spark: SparkSession, source: str) -> DataFrame:
    """Determine whether each contract is a standard token from the names in its fetched ABI."""
    metadata_df = contracts.parse_responses(
        Tables(spark, source).explorer_responses
    ).filter(contracts.IS_LOOKUP_SUCCESSFUL)
    return metadata_df.selectExpr(
        "lookup_id", "address", f"{abi_type('abi')} AS contract_type"
    )


def resolve_proxies(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each contract's effective ABI, using the implementation ABI for proxies."""
    return contracts.resolve_abis(Tables(spark, source).explorer_responses)


def resolve_proxy_chains(spark: SparkSession, source: str) -> DataFrame:
    """Resolve proxy chains of any depth to their final implementation and detect cycles."""
    return proxies.proxy_chains(Tables(spark, source).explorer_responses)


def proxy_upgrade_history(spark: SparkSession, source: str) -> DataFrame:
    """Build each proxy's implementation history with validity intervals."""
    return proxies.upgrade_history(Tables(spark, source).explorer_responses)


def decode_symbols(spark: SparkSession, source: str) -> DataFrame:
    """Decode all raw token symbol responses."""
    return decoded_symbols(Tables(spark, source).read("symbol_responses"))
