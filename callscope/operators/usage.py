"""Contract usage metrics: calling wallets, called functions and metadata coverage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.hextext import hex_digits, to_hex
from callscope.functions.words import extract_selector
from callscope.operators.calls import BATCHED_CALLS, DIRECT_CALLS, count_calls
from callscope.operators.columns import with_sql_columns
from callscope.operators.contracts import (
    get_latest_lookups,
    exclude_tokens,
    with_contract_info,
    with_logic_lookup,
)
from callscope.operators.interactions import count_column, join_by_address
from callscope.operators.ordering import SortedSlices, with_position, with_share
from callscope.operators.protocols import protocol_memberships
from callscope.operators.selectors import with_signatures
from callscope.session import materialize, materialize_with_metrics, stage


def compute_target_reach(calls: DataFrame) -> DataFrame:
    """Compute direct and batched calls, distinct and batch-only wallets, and first and last dates per target."""
    by_wallet = calls.groupBy("target", "wallet").agg(
        F.expr(DIRECT_CALLS),
        F.expr(BATCHED_CALLS),
        F.min("block_date").alias("first_date"),
        F.max("block_date").alias("last_date"),
    )
    return by_wallet.groupBy("target").agg(
        F.sum("direct_calls").alias("direct_calls"),
        F.sum("batched_calls").alias("batched_calls"),
        F.count("*").alias("unique_wallets"),
        F.expr("count_if(direct_calls = 0) AS batch_only_wallets"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def wallet_concentration(calls: DataFrame) -> DataFrame:
    """Measure how concentrated each target's calls are among its most active wallets.

    Wallets are grouped into tiers by call count, and the window runs over tiers to bound partition size.
    A target with n calls has at most sqrt(2n) tiers, regardless of its number of wallets.
    """
    tiers = (
        count_calls(calls, "target", "wallet")
        .groupBy("target", F.col("calls").alias("each"))
        .agg(
            F.count("*").alias("wallets"),
            F.sum("calls").alias("made"),
            F.min("wallet").alias("first_wallet"),
        )
    )
    target_window = Window.partitionBy("target").orderBy(F.desc("each"))
    unbounded_window = target_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tiers_with_totals = tiers.withColumns(
        {
            "calls": F.sum("made").over(unbounded_window),
            "by_busier": F.sum("made").over(target_window) - F.col("made"),
        }
    )
    wallets_needed_expr = "(calls - 2 * by_busier + 2 * each - 1) DIV (2 * each)"
    return tiers_with_totals.groupBy("target", "calls").agg(
        F.sum("wallets").alias("unique_wallets"),
        F.max_by("first_wallet", "each").alias("top_wallet"),
        F.expr("max(each) / calls AS top_share"),
        F.expr("sum(double(made) * each) / calls / calls AS concentration"),
        F.expr(
            f"sum(greatest(0, least(wallets, {wallets_needed_expr}))) AS wallets_for_half"
        ),
    )


def function_usage(calls_with_data: DataFrame, signatures: DataFrame) -> DataFrame:
    """Return the signature, call count and share of the target's calls for each target and selector."""
    selector_calls = with_sql_columns(
        calls_with_data, selector=extract_selector("data")
    ).filter("selector IS NOT NULL")
    counts = materialize(
        with_sql_columns(
            count_calls(selector_calls, "target", "selector"),
            selector=hex_digits("selector"),
        )
    )
    enriched = with_signatures(with_share(counts, "calls", "target"), signatures)
    return enriched.select("target", "selector", "signature", "calls", "share")


def prioritize_pending_lookups(calls: DataFrame, responses: DataFrame) -> DataFrame:
    """Return targets that still need an explorer lookup, with a `reason` and a `priority` by call count."""
    reasons = with_logic_lookup(get_latest_lookups(responses)).selectExpr(
        "address AS target",
        """CASE WHEN failure IS NOT NULL THEN 'failed'
                WHEN logic IS NOT NULL AND logic.failure IS NULL THEN 'none'
                ELSE 'implementation' END AS reason""",
    )
    call_counts = with_sql_columns(
        count_calls(calls, "target"), target=to_hex("target")
    )
    pending = (
        call_counts.join(reasons, "target", "left")
        .fillna("missing", ["reason"])
        .filter("reason <> 'none'")
    )
    return with_position(
        pending.select("target", "reason", "calls"),
        "priority",
        [F.desc("calls"), "target"],
    )


def count_leaf_targets(nested_calls: DataFrame) -> DataFrame:
    """Count leaf calls per target, with a separate count of those nested more than one level deep."""
    return (
        nested_calls.filter("is_leaf")
        .groupBy("target")
        .agg(
            F.count("*").alias("calls"),
            F.expr("count_if(depth > 1) AS deeply_nested_calls"),
            F.countDistinct("wallet").alias("unique_wallets"),
            F.max("depth").alias("max_depth"),
        )
    )


def prioritize_unmapped_targets(
    calls: DataFrame, responses: DataFrame, protocol_contracts: DataFrame
) -> DataFrame:
    """Return non-token targets missing from the protocol map, with a `priority` by call count.

    `coverage_once_mapped` is the share of all non-token calls that the map would cover after adding this
    target and all higher-priority targets.
    """
    call_counts = stage(
        count_calls(calls, "target").selectExpr(
            f"{to_hex('target')} AS address", "calls"
        )
    )
    call_counts, totals = materialize_with_metrics(
        join_by_address(
            exclude_tokens(with_contract_info(call_counts, responses)),
            _mapped_addresses(protocol_contracts),
        ),
        all=F.expr("coalesce(sum(calls), 1)"),
        mapped=F.expr("coalesce(sum(if(mapped, calls, 0)), 0)"),
    )
    unmapped = SortedSlices(
        call_counts.filter("mapped IS NULL"), [], [F.desc("calls"), "address"]
    )
    return (
        unmapped.sum_before("targets_before", "1")
        .sum_before("calls_before", "calls")
        .rows.selectExpr(
            "address AS target",
            "label",
            "contract_type",
            "calls",
            "targets_before + 1 AS priority",
            f"({totals['mapped']} + calls_before + calls) / {totals['all']} AS coverage_once_mapped",
        )
    )


def type_coverage(
    labelled_report: DataFrame, protocol_contracts: DataFrame
) -> DataFrame:
    """Aggregate a classified, labelled report by contract type and append 'ALL' and 'NON_TOKEN' total rows."""
    count_col = count_column(labelled_report)
    by_type = materialize(
        join_by_address(labelled_report, _mapped_addresses(protocol_contracts))
        .groupBy("contract_type")
        .agg(
            F.count("*").alias("addresses"),
            F.sum(count_col).alias("interactions"),
            F.count("custom_label").alias("labelled_addresses"),
            F.expr(
                f"sum(if(custom_label IS NULL, 0, {count_col})) AS labelled_interactions"
            ),
            F.count("mapped").alias("mapped_addresses"),
        )
    )
    sum_exprs = [f"coalesce(sum({measure}), 0)" for measure in by_type.columns[1:]]
    return by_type.union(by_type.selectExpr("'ALL'", *sum_exprs)).union(
        exclude_tokens(by_type).selectExpr("'NON_TOKEN'", *sum_exprs)
    )


def _mapped_addresses(protocol_contracts: DataFrame) -> DataFrame:
    return (
        protocol_memberships(protocol_contracts)
        .selectExpr("address", "true AS mapped")
        .distinct()
    )
