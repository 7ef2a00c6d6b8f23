"""Suggest a protocol for contracts missing from the manually maintained mapping.

The model is a table of rules, each mapping one contract trait (a categorical feature) to a protocol. It is
trained from co-occurrence counts and applied with a join, so it scales to any number of protocols and traits.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callscope.functions.fingerprints import hash_values
from callscope.functions.replies import parse_abi_entries
from callscope.functions.sqltext import named_struct
from callscope.models.logistic import held_out
from callscope.operators.columns import with_sql_columns
from callscope.operators.contracts import (
    IS_LOOKUP_SUCCESSFUL,
    get_latest_lookups,
    with_logic_lookup,
)
from callscope.operators.joins import lookup_join, tiled_join
from callscope.operators.ordering import with_position
from callscope.operators.protocols import protocol_memberships
from callscope.session import (
    materialize,
    materialize_with_metrics,
    stage,
    stage_with_metrics,
    temporary_stages,
)
from callscope.sources.outputs import Output
from callscope.sources.tables import Tables

# Factor by which the number of rules read per trait grows on each search iteration.
_DEPTH_GROWTH_FACTOR = 8

# The fourth power lets one discriminative trait outweigh many traits that are common to all protocols.
# Decimal sums are exact and order-independent, so ties between a bound and a vote total are detected reliably.
_VOTE_WEIGHT = "CAST(pow(precision, 4) AS DECIMAL(25, 24))"
_IS_TRAINING_ROW = "known_protocol IS NOT NULL AND NOT held_out"


def learn_protocol_assignment(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Suggest a protocol for each contract with explorer metadata, based on its names, ABI and implementation.

    Contracts that match no rule default to the most frequent protocol in the training set.
    """
    tables = Tables(spark, source)
    contracts, metrics = materialize_with_metrics(
        _extract_contract_traits(
            tables.explorer_responses, tables.read("protocol_contracts")
        ),
        training=F.expr(f"count_if({_IS_TRAINING_ROW})"),
    )
    traits = contracts.selectExpr(
        "address", "known_protocol", "held_out", "explode(traits) AS trait"
    )
    predictions = predict_protocols(
        traits.select("address", "trait"),
        stage(_learn_rules(traits.filter(_IS_TRAINING_ROW))),
    )

    protocol_counts = (
        contracts.filter(_IS_TRAINING_ROW).groupBy("known_protocol").count()
    )
    majority_protocol, majority_count = protocol_counts.orderBy(
        F.desc("count"), "known_protocol"
    ).first() or (None, 0)
    suggestions = contracts.join(predictions, "address", "left").select(
        "address",
        "known_protocol",
        "held_out",
        F.coalesce("best.protocol", F.lit(majority_protocol)).alias(
            "suggested_protocol"
        ),
        F.coalesce(
            "best.precision", F.lit(majority_count / (metrics["training"] + 1))
        ).alias("confidence"),
    )
    suggestions, holdout_metrics = materialize_with_metrics(
        suggestions,
        contracts=F.expr("count_if(held_out AND known_protocol IS NOT NULL)"),
        accuracy=F.expr(
            "avg(CASE WHEN held_out THEN int(suggested_protocol = known_protocol) END)"
        ),
    )
    Output(spark, output).note("protocol_assignment", {"held_out": holdout_metrics})
    return suggestions


def predict_protocols(traits: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each `address` with `best`, the protocol with the highest vote total over all matching rules.

    A common trait has a weak rule for nearly every protocol, so joining all rules would amount to a cross join of
    contracts and protocols. Each iteration reads only the top rules per trait, and the next goes deeper only where
    the remaining rules could still change the prediction. The result is identical to evaluating all rules.
    """
    with temporary_stages(traits.sparkSession):
        rule_order = [F.desc("precision"), F.desc("protocol")]
        ranked_rules = stage(
            with_sql_columns(
                with_position(rules, "place", rule_order, ["trait"]), vote=_VOTE_WEIGHT
            )
        )
        address_profiles, pending_traits = _build_trait_profiles(
            lookup_join(traits, ranked_rules.filter("place = 1"), "trait", "left_semi")
        )
        resolved_dfs, depth = [], 1
        while True:
            best_candidates, metrics = stage_with_metrics(
                _select_best_candidates(pending_traits, ranked_rules, depth),
                open=F.count_if("is_open"),
            )
            resolved_dfs.append(best_candidates.filter("NOT is_open"))
            if not metrics["open"]:
                predictions = lookup_join(
                    address_profiles,
                    reduce(DataFrame.union, resolved_dfs),
                    "profile",
                    "inner",
                )
                return stage(predictions.select("address", "best"), lasting=True)
            pending_traits = stage(
                lookup_join(
                    pending_traits,
                    best_candidates.filter("is_open"),
                    "profile",
                    "left_semi",
                )
            )
            depth *= _DEPTH_GROWTH_FACTOR


def _build_trait_profiles(traits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate trait sets into profiles, so contracts with identical traits are searched only once.

    Return the `address` to `profile` mapping and the traits of each profile.
    """
    trait_sets = traits.groupBy("address").agg(
        F.expr("sort_array(collect_list(trait)) AS traits")
    )
    trait_sets = stage(
        with_sql_columns(trait_sets, digest=hash_values("to_json(traits)"))
    )
    distinct_sets = trait_sets.select("digest", "traits").dropDuplicates(["digest"])
    profiles = stage(
        distinct_sets.withColumn("profile", F.monotonically_increasing_id())
    )
    address_profiles = lookup_join(
        trait_sets.drop("traits"), profiles.drop("traits"), "digest"
    ).drop("digest")
    return address_profiles, stage(
        profiles.selectExpr("profile", "explode(traits) AS trait")
    )


def _select_best_candidates(
    traits: DataFrame, ranked_rules: DataFrame, depth: int
) -> DataFrame:
    """Score each profile's top `depth` candidates (by upper bound) against all rules and return the `best`.

    `is_open` is true if another protocol could still rank higher.
    """
    rank_window = Window.partitionBy("profile").orderBy(
        F.desc("ceiling"), F.desc("candidate")
    )
    upper_bounds = _candidate_upper_bounds(traits, ranked_rules, depth).withColumn(
        "rank", F.row_number().over(rank_window)
    )
    top_bounds = stage(upper_bounds.filter(f"rank <= {depth + 1}"))
    is_top_candidate = F.expr(f"rank <= {depth} AND candidate IS NOT NULL")
    top_candidates = top_bounds.filter(is_top_candidate).selectExpr(
        "profile", "candidate AS protocol"
    )
    unscored_bounds = (
        top_bounds.filter(~is_top_candidate)
        .groupBy("profile")
        .agg(F.max("ceiling").alias("rival"))
    )

    votes = lookup_join(
        _join_traits(traits, top_candidates, "profile", depth),
        ranked_rules,
        ["trait", "protocol"],
        "inner",
    )
    scored = votes.groupBy("profile", "protocol").agg(
        F.expr(_ranking_key("sum(vote)", "max(precision)", "protocol")).alias(
            "standing"
        )
    )
    best_candidates = (
        scored.groupBy("profile")
        .agg(F.max("standing").alias("best"))
        .join(unscored_bounds, "profile", "left")
    )
    return best_candidates.selectExpr(
        "profile", "best", "coalesce(rival > best, false) AS is_open"
    )


def _candidate_upper_bounds(
    traits: DataFrame, ranked_rules: DataFrame, depth: int
) -> DataFrame:
    """Compute an upper bound (`ceiling`) on the ranking key of each `candidate` protocol per profile.

    Candidates come from the top `depth` rules of each trait. For a protocol outside those rules, the trait
    contributes at most the vote of its next rule. These next rules are aggregated into a null candidate, whose
    bound covers every protocol that appears in none of the top rules.
    """
    next_votes = ranked_rules.filter(f"place = {depth + 1}").selectExpr(
        "trait", "vote AS next_vote"
    )
    top_rules = lookup_join(
        ranked_rules.filter(f"place <= {depth + 1}"), next_votes, "trait"
    ).selectExpr(
        "trait",
        "protocol",
        "precision",
        f"place <= {depth} AS is_named",
        f"if(place <= {depth}, vote - coalesce(next_vote, 0), vote) AS gain",
    )
    matched_rules = _join_traits(traits, top_rules, "trait", depth).repartition(
        "profile"
    )
    candidates = matched_rules.groupBy(
        "profile", F.expr("if(is_named, protocol, NULL) AS candidate")
    ).agg(
        F.sum("gain").alias("gain"),
        F.expr("max(struct(precision, protocol)) AS strongest"),
    )
    candidates = with_sql_columns(
        candidates,
        unread="max(if(candidate IS NULL, struct(gain, strongest), NULL)) OVER (PARTITION BY profile)",
    )
    upper_bound = _ranking_key(
        "gain + coalesce(if(candidate IS NULL, NULL, unread.gain), 0)",
        "greatest(strongest.precision, unread.strongest.precision)",
        "strongest.protocol",
    )
    return candidates.selectExpr("profile", "candidate", f"{upper_bound} AS ceiling")


def _join_traits(
    traits: DataFrame, right_df: DataFrame, join_key: str, depth: int
) -> DataFrame:
    """Join `traits` to `right_df` with a fan-out of about `depth`, using a tiled join when the fan-out is large."""
    return (
        lookup_join(traits, right_df, join_key, "inner")
        if depth <= _DEPTH_GROWTH_FACTOR
        else tiled_join(traits, right_df, join_key)
    )


def _ranking_key(vote_total: str, precision: str, protocol: str) -> str:
    """Build the struct that orders protocols by vote total, then highest rule precision, then name."""
    return named_struct(
        backing=f"double(round({vote_total}, 14))",
        precision=precision,
        protocol=protocol,
    )


def _extract_contract_traits(
    responses: DataFrame, protocol_contracts: DataFrame
) -> DataFrame:
    """Return the `traits` of each contract with explorer metadata, and its `known_protocol` if it has exactly one.

    Traits are the names in the contract's and its implementation's lookups, the words in those names, and
    the logic contract address, which links an implementation to its proxies.
    """
    names = f"array_compact(array_prepend(coalesce({parse_abi_entries('abi')}.name, array()), nullif(contract_name, '')))"
    lookups = with_logic_lookup(
        get_latest_lookups(responses, f"{names} AS names").filter(IS_LOOKUP_SUCCESSFUL)
    )
    all_names = "concat(names, coalesce(logic.names, array()))"
    words = f"regexp_extract_all(array_join({all_names}, ' '), r'\\p{{Lu}}?\\p{{Ll}}+|\\p{{Lu}}+(?!\\p{{Ll}})', 0)"
    traits = f"""array_distinct(concat(transform({all_names}, name -> concat('name ', name)),
                                       transform({words}, word -> concat('word ', lower(word))),
                                       array(concat('logic ', coalesce(implementation, address)))))"""
    labels = (
        protocol_memberships(protocol_contracts)
        .groupBy("address")
        .agg(F.expr("CASE WHEN count(*) = 1 THEN max(protocol) END AS known_protocol"))
    )
    contract_traits = lookups.selectExpr(
        "address", f"{held_out('address')} AS held_out", f"{traits} AS traits"
    )
    return contract_traits.join(labels, "address", "left")


def _learn_rules(training_traits: DataFrame) -> DataFrame:
    """Compute the `precision` of each (`trait`, `protocol`) rule. The +1 in the denominator penalizes low support."""
    pair_counts = materialize(
        training_traits.groupBy(
            "trait", F.col("known_protocol").alias("protocol")
        ).count()
    )
    trait_totals = pair_counts.groupBy("trait").agg(F.sum("count").alias("total"))
    return lookup_join(pair_counts, trait_totals, "trait").selectExpr(
        "trait", "protocol", "count / (total + 1) AS precision"
    )
