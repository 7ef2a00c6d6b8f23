"""Aggregation of calls by the protocols that their targets belong to.

Calls are always pre-aggregated by target before joining the protocol map, so popular tokens do not skew the join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.dates import month_start
from callscope.functions.hextext import address_join_key
from callscope.operators.columns import with_sql_columns
from callscope.operators.interactions import count_column, join_by_address
from callscope.operators.joins import lookup_join
from callscope.operators.ordering import top_ranked, with_rank, with_share
from callscope.operators.overlaps import find_overlapping_sets
from callscope.session import materialize


def protocol_memberships(protocol_contracts: DataFrame) -> DataFrame:
    """Return the distinct (`address`, `protocol`) pairs, with addresses lowercased."""
    return (
        protocol_contracts.selectExpr("lower(address) AS address", "protocol")
        .dropna()
        .distinct()
    )


def count_protocol_calls(
    calls: DataFrame, protocol_contracts: DataFrame, *keys: str
) -> DataFrame:
    """Count `calls` and `batched_calls` by `protocol`, `target` and `keys`. Unmapped targets are dropped."""
    call_counts = calls.groupBy("target", *keys).agg(
        F.count("*").alias("calls"), F.count_if("batched").alias("batched_calls")
    )
    protocol_map = protocol_memberships(protocol_contracts).selectExpr(
        f"{address_join_key('address')} AS target", "protocol"
    )
    return lookup_join(call_counts, protocol_map, "target", "inner")


def top_protocols(
    labelled_report: DataFrame, protocol_contracts: DataFrame, limit: int
) -> DataFrame:
    """Return the `limit` protocols with the most interactions in a top-k report, with their contract labels.

    The report's row count bounds the number of labels collected per protocol.
    """
    totals = (
        join_by_address(
            labelled_report, protocol_memberships(protocol_contracts), "inner"
        )
        .groupBy("protocol")
        .agg(
            F.sum(count_column(labelled_report)).alias("total_interactions"),
            F.array_join(F.sort_array(F.collect_set("label")), ", ").alias(
                "key_contracts"
            ),
        )
    )
    ranked = top_ranked(totals, limit, [F.desc("total_interactions"), "protocol"])
    return ranked.select("rank", *totals.columns)


def aggregate_protocol_totals(
    calls: DataFrame, protocol_contracts: DataFrame
) -> DataFrame:
    """Compute each protocol's call totals, exact distinct wallet count, contracts used and most called contract."""
    usage = materialize(count_protocol_calls(calls, protocol_contracts, "wallet"))
    by_contract = usage.groupBy("protocol", "target").agg(
        F.sum("calls").alias("calls"), F.sum("batched_calls").alias("batched_calls")
    )
    call_totals = by_contract.groupBy("protocol").agg(
        F.sum("calls").alias("total_interactions"),
        F.sum("batched_calls").alias("batched_interactions"),
        F.count("*").alias("contracts_used"),
        F.expr("min_by(target, struct(-calls, target)) AS top_contract"),
    )
    wallet_counts = usage.groupBy("protocol").agg(
        F.countDistinct("wallet").alias("unique_wallets")
    )
    return call_totals.join(wallet_counts, "protocol").select(
        "protocol",
        "total_interactions",
        "batched_interactions",
        "unique_wallets",
        "contracts_used",
        "top_contract",
    )


def monthly_shares(calls: DataFrame, protocol_contracts: DataFrame) -> DataFrame:
    """Compute each protocol's monthly call count, share, rank and change from the previous calendar month."""
    monthly = count_protocol_calls(
        with_sql_columns(calls, month=month_start("block_date")),
        protocol_contracts,
        "month",
    )
    monthly = materialize(
        monthly.groupBy("month", "protocol").agg(F.sum("calls").alias("calls"))
    )
    month_number = F.expr("12 * year(month) + month(month)")
    previous_month = (
        Window.partitionBy("protocol").orderBy(month_number).rangeBetween(-1, -1)
    )
    change = F.col("calls") - F.coalesce(F.sum("calls").over(previous_month), F.lit(0))
    ranked = with_rank(
        with_share(monthly, "calls", "month"), "calls", "rank", ["month"]
    )
    return ranked.withColumn("calls_change", change)


def audience_overlap(
    calls: DataFrame, protocol_contracts: DataFrame, min_shared: int
) -> DataFrame:
    """Return the pairs of protocols that have at least `min_shared` wallets in common."""
    protocol_wallets = count_protocol_calls(
        calls, protocol_contracts, "wallet"
    ).selectExpr("protocol AS set_id", "wallet AS item")
    return find_overlapping_sets(protocol_wallets.distinct(), min_shared).selectExpr(
        "set_a AS protocol_a",
        "set_b AS protocol_b",
        "size_a AS wallets_a",
        "size_b AS wallets_b",
        "shared AS shared_wallets",
        "shared / (size_a + size_b - shared) AS jaccard",
    )
