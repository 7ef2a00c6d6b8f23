"""Wallet-level analytics: activity profiles, cohort retention and connected components."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.dates import month_start, utc_date
from callscope.operators.calls import BATCHED_CALLS, DIRECT_CALLS, extract_calls
from callscope.operators.graphs import connected_components
from callscope.operators.joins import lookup_join
from callscope.sources.registry import AddressRegistry


def activity_profiles(
    executions: DataFrame, registry: AddressRegistry, wallets: DataFrame
) -> DataFrame:
    """Return activity counts and the most called target for each wallet with a setup record or any activity."""
    by_target = (
        extract_calls(executions, registry, keep_rejects=True)
        .groupBy("wallet", "target")
        .agg(
            F.expr("count_if(coalesce(call_number, 0) <= 1) AS transactions"),
            F.expr(DIRECT_CALLS),
            F.expr(BATCHED_CALLS),
            F.max("block_date").alias("last_date"),
        )
    )
    wallet_setups = wallets.selectExpr("address AS wallet", "created_at")
    count_cols = ("transactions", "direct_calls", "batched_calls")
    return (
        by_target.unionByName(wallet_setups, allowMissingColumns=True)
        .groupBy("wallet")
        .agg(
            F.min("created_at").alias("created_at"),
            *[
                F.expr(f"coalesce(sum({column}), 0) AS {column}")
                for column in count_cols
            ],
            F.count("target").alias("distinct_targets"),
            F.max("last_date").alias("last_date"),
            F.expr("""min_by(target, struct(-direct_calls - batched_calls, target))
                   FILTER (WHERE target IS NOT NULL) AS top_target"""),
        )
    )


def cohort_retention(executions: DataFrame, wallets: DataFrame) -> DataFrame:
    """Compute monthly retention from month 0, grouping wallets into cohorts by their first setup month."""
    cohorts = wallets.groupBy(F.col("address").alias("wallet")).agg(
        F.expr(f"{month_start(utc_date('min(created_at)'))} AS cohort_month")
    )
    active_months = executions.selectExpr(
        "wallet", f"{month_start('block_date')} AS month"
    ).distinct()
    cohort_activity = active_months.join(cohorts, "wallet").filter(
        "month >= cohort_month"
    )
    cohort_events = cohort_activity.selectExpr(
        "cohort_month",
        "int(months_between(month, cohort_month)) AS months_since",
        "true AS active",
    ).union(cohorts.selectExpr("cohort_month", "0", "false"))
    counts = cohort_events.groupBy("cohort_month", "months_since").agg(
        F.expr("count_if(NOT active) AS members"),
        F.count_if("active").alias("active_wallets"),
    )
    cohort_stats = counts.withColumn(
        "cohort_size", F.sum("members").over(Window.partitionBy("cohort_month"))
    )
    return cohort_stats.selectExpr(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_wallets",
        "active_wallets / cohort_size AS retention",
    )


def find_wallet_components(wallet_calls: DataFrame, wallets: DataFrame) -> DataFrame:
    """Assign each known wallet to its connected component in the graph of calls between known wallets."""
    known_wallets = wallets.selectExpr("address AS wallet").distinct()
    edges = lookup_join(
        wallet_calls.select("wallet", "target").distinct(),
        known_wallets.toDF("target"),
        "target",
        "left_semi",
    )
    components = connected_components(
        lookup_join(edges, known_wallets, "wallet", "left_semi")
    ).toDF("wallet", "root")
    non_root_counts = components.groupBy(F.col("root").alias("group_id")).count()
    memberships = known_wallets.join(components, "wallet", "left").selectExpr(
        "wallet", "coalesce(root, wallet) AS group_id"
    )
    return lookup_join(memberships, non_root_counts, "group_id").selectExpr(
        "wallet", "group_id", "1 + coalesce(count, 0) AS group_size"
    )
