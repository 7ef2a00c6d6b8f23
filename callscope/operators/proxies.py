"""Proxy upgrade history, chain resolution and call attribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.hextext import address_join_key
from callscope.operators.calls import count_calls
from callscope.operators.contracts import (
    IS_LOOKUP_SUCCESSFUL,
    get_latest_lookups,
    lookups,
)
from callscope.operators.graphs import find_terminal_nodes
from callscope.operators.joins import lookup_join
from callscope.operators.ordering import SortedSlices
from callscope.session import materialize


def get_proxy_lookups(responses: DataFrame) -> DataFrame:
    """Return all successful lookups, with their `implementation`, for addresses that were ever a proxy."""
    successful_lookups = lookups(responses).filter(IS_LOOKUP_SUCCESSFUL)
    lookup_history = materialize(
        successful_lookups.select(
            "address", "fetched_at", "lookup_id", "implementation"
        )
    )
    proxies = (
        lookup_history.filter("implementation IS NOT NULL").select("address").distinct()
    )
    return lookup_join(lookup_history, proxies, "address", "left_semi")


def upgrade_history(responses: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of a proxy's lookups with the same implementation."""
    change_flag = (
        "int(previous IS NULL OR NOT (previous.implementation <=> implementation))"
    )
    versioned_lookups = (
        SortedSlices(
            get_proxy_lookups(responses), ["address"], ["fetched_at", "lookup_id"]
        )
        .max_before("previous", "struct(fetched_at, lookup_id, implementation)")
        .sum_before("earlier_versions", change_flag)
        .rows.selectExpr(
            "*", f"int(earlier_versions + {change_flag}) AS version_number"
        )
    )
    versions = materialize(
        versioned_lookups.groupBy("address", "version_number", "implementation").agg(
            F.min("fetched_at").alias("valid_from"), F.count("*").alias("lookups")
        )
    )
    end_times = versions.selectExpr(
        "address", "version_number - 1 AS version_number", "valid_from AS valid_to"
    )
    return versions.join(end_times, ["address", "version_number"], "left").select(
        "address",
        "version_number",
        "implementation",
        "valid_from",
        "valid_to",
        "lookups",
    )


def proxy_chains(responses: DataFrame) -> DataFrame:
    """Resolve each current proxy to the first non-proxy address in its chain, or mark it as a 'cycle'."""
    successful_lookups = materialize(
        get_latest_lookups(responses).filter(IS_LOOKUP_SUCCESSFUL)
    )
    terminal_nodes = find_terminal_nodes(
        successful_lookups.selectExpr(
            "address AS node", "implementation AS next"
        ).dropna()
    )
    return lookup_join(
        terminal_nodes,
        successful_lookups.selectExpr("address AS last", "true AS known"),
        "last",
    ).selectExpr(
        "node AS address",
        "CASE WHEN last IS NULL THEN 'cycle' WHEN known THEN 'resolved' ELSE 'unknown' END AS outcome",
        "last AS final_address",
        "int(hops) AS hops",
    )


def implementation_usage(calls: DataFrame, responses: DataFrame) -> DataFrame:
    """Aggregate proxy calls by implementation, using the latest lookup at or before each call.

    This as-of join unions calls and lookups into one timeline per target and forward-fills the latest
    lookup. Its cost is linear regardless of how often a heavily used proxy was looked up or upgraded.
    """
    proxy_lookups = materialize(
        get_proxy_lookups(responses).selectExpr(
            f"{address_join_key('address')} AS target",
            "fetched_at AS block_time",
            "struct(fetched_at, lookup_id, implementation) AS sighting",
        )
    ).filter("target IS NOT NULL")
    proxy_calls = lookup_join(
        calls, proxy_lookups.select("target").distinct(), "target", "left_semi"
    )
    timeline = count_calls(proxy_calls, "target", "block_time", "wallet").unionByName(
        proxy_lookups, allowMissingColumns=True
    )
    # Lookups have a null wallet, so they sort before calls with the same timestamp.
    sorted_timeline = SortedSlices(
        timeline, ["target"], ["block_time", "wallet", "sighting.lookup_id"]
    )
    forward_filled = sorted_timeline.max_before("known", "sighting").rows
    return (
        forward_filled.filter("calls IS NOT NULL AND known.implementation IS NOT NULL")
        .groupBy("known.implementation")
        .agg(
            F.sum("calls").alias("calls"),
            F.countDistinct("target").alias("proxies"),
            F.countDistinct("wallet").alias("unique_wallets"),
            F.min("block_time").alias("first_call"),
            F.max("block_time").alias("last_call"),
        )
    )
