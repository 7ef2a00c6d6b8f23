"""Aggregation and ranking for the two report schemas: statistics per destination and totals per address."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.errors import MissingInputError
from callscope.functions.hextext import to_hex
from callscope.operators.ordering import first_rows

TOTAL_COLUMN = "amount_of_times_interacted_with"
STATS_MEASURES = (
    "interaction_count",
    "unique_safe_wallets",
    "first_interaction_date",
    "last_interaction_date",
)
STATS_COLUMNS = ("destination_contract", *STATS_MEASURES)
DESTINATION_CONTRACT = f"{to_hex('destination', upper=True)} AS destination_contract"


def address_column(report: DataFrame) -> str:
    """Return the name of the address column for either report schema."""
    return _first_existing_column(report, ("destination_contract", "address"))


def count_column(report: DataFrame) -> str:
    """Return the name of the count column used for ranking in either report schema."""
    return _first_existing_column(
        report, (TOTAL_COLUMN, "total_interaction_count", "interaction_count")
    )


def rank_order(report: DataFrame) -> tuple[Column, Column]:
    """Return the sort order for ranking: call count descending, then address ascending."""
    return F.desc(count_column(report)), F.asc(address_column(report))


def top_k(report: DataFrame, k: int) -> DataFrame:
    """Return the `k` most called addresses in a report, in rank order."""
    return first_rows(report, k, rank_order(report))


def contract_stats(executions: DataFrame) -> DataFrame:
    """Compute the row count, exact distinct wallet count, and first and last date per destination.

    Spark groups by destination and wallet first, which spreads a hot destination across all tasks.
    """
    measures = (
        F.count("*"),
        F.countDistinct("wallet"),
        F.min("block_date"),
        F.max("block_date"),
    )
    stats = executions.groupBy("destination").agg(
        *[m.alias(name) for m, name in zip(measures, STATS_MEASURES)]
    )
    return stats.selectExpr(DESTINATION_CONTRACT, *STATS_MEASURES)


def interaction_totals(call_counts: DataFrame) -> DataFrame:
    """Convert counts of `calls` per `target` to the totals report schema."""
    return call_counts.selectExpr(
        f"{to_hex('target')} AS address", f"calls AS {TOTAL_COLUMN}"
    )


def count_forwarded(forwarded: DataFrame) -> DataFrame:
    """Count batched calls per lowercased `forwarded_to_address`, including duplicates within a batch."""
    addresses = forwarded.selectExpr(
        "lower(forwarded_to_address) AS destination_contract"
    ).dropna()
    return addresses.groupBy("destination_contract").agg(
        F.count("*").alias("multisend_interaction_count")
    )


def merge_counts(direct_stats: DataFrame, forwarded_counts: DataFrame) -> DataFrame:
    """Full outer join direct statistics and batched counts on the lowercased address, and add their total."""
    direct = direct_stats.withColumn(
        "destination_contract", F.lower("destination_contract")
    )
    merged = direct.join(forwarded_counts, "destination_contract", "full")
    filled = merged.fillna(0, ["interaction_count", "multisend_interaction_count"])
    return filled.selectExpr(
        "*",
        "interaction_count + multisend_interaction_count AS total_interaction_count",
    )


def project_report(report: DataFrame) -> DataFrame:
    """Select the address and total columns from any report."""
    return report.selectExpr(
        f"{address_column(report)} AS address",
        f"{count_column(report)} AS {TOTAL_COLUMN}",
    )


def join_by_address(
    report: DataFrame, lookup: DataFrame, how: str = "left"
) -> DataFrame:
    """Add or replace columns from `lookup`, whose `address` must be lowercase. Preserves the report's address case."""
    lookup = lookup.withColumnRenamed("address", "_address")
    keyed = report.drop(*lookup.columns).withColumn(
        "_address", F.lower(address_column(report))
    )
    return keyed.join(lookup, "_address", how).drop("_address")


def report_addresses(report: DataFrame) -> DataFrame:
    """Return the lowercased `address` of each report row."""
    return report.select(F.lower(address_column(report)).alias("address"))


def _first_existing_column(report: DataFrame, names: Sequence[str]) -> str:
    for name in names:
        if name in report.columns:
            return name
    raise MissingInputError(f"the report needs one of the columns {', '.join(names)}")
