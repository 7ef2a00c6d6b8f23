"""Report enrichment from public address label lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.hextext import from_sized_hex
from callscope.functions.keccak import checksum_address
from callscope.functions.words import ADDRESS_BYTES
from callscope.operators.interactions import join_by_address


def union_label_lists(accounts: DataFrame, tokens: DataFrame) -> DataFrame:
    """Union both lists with a `list_name` column, lowercasing addresses and dropping null ones."""
    columns = ("lower(address) AS address", "ordinal", "label")
    combined = accounts.selectExpr("'accounts' AS list_name", *columns).unionByName(
        tokens.selectExpr("'tokens' AS list_name", *columns)
    )
    return combined.filter("address IS NOT NULL")


def get_first_entries(accounts: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return the first entry per list and address, even if unlabelled, with entry and distinct label counts."""
    return (
        union_label_lists(accounts, tokens)
        .groupBy("list_name", "address")
        .agg(
            F.min("ordinal").alias("ordinal"),
            F.min_by("label", "ordinal").alias("label"),
            F.count("*").alias("entries"),
            F.expr("count(DISTINCT nullif(label, '')) AS distinct_labels"),
        )
    )


def custom_labels(accounts: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return each address's label from its first account entry, falling back to its first token entry."""
    account_label, token_label = (
        f"nullif(min_by(label, ordinal) FILTER (WHERE list_name = '{name}'), '')"
        for name in ("accounts", "tokens")
    )
    label_expr = F.expr(f"coalesce({account_label}, {token_label}) AS custom_label")
    return union_label_lists(accounts, tokens).groupBy("address").agg(label_expr)


def with_custom_labels(
    report: DataFrame, accounts: DataFrame, tokens: DataFrame
) -> DataFrame:
    """Add `custom_label`, which is null if neither list has a label. No rows are added or dropped."""
    return join_by_address(report, custom_labels(accounts, tokens))


def checksum_distinct_addresses(addresses: DataFrame) -> DataFrame:
    """Return each distinct `address`, its checksummed form (null if malformed), and whether the two match."""
    distinct_addresses = addresses.select("address").dropna().distinct()
    address_bytes = F.expr(from_sized_hex("address", ADDRESS_BYTES))
    checksummed = distinct_addresses.withColumn(
        "checksum_address", checksum_address(address_bytes)
    )
    return checksummed.selectExpr("*", "address <=> checksum_address AS is_checksummed")
