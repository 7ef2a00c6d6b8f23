"""Recommend the protocols a wallet is likely to adopt next, using item-based collaborative filtering.

The model covers every (wallet, protocol) pair. A protocol's neighbours are the other protocols its users call, and
a wallet's score for a candidate is the usage-weighted sum of similarities from the protocols it already uses. The
top-k scores are exact, but are found without scoring every wallet against every protocol (Fagin et al., 2003).
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callscope.operators.columns import bytes_as_hex, with_sql_columns
from callscope.operators.joins import lookup_join, repartition_for_fanout, tiled_join
from callscope.operators.ordering import with_position
from callscope.operators.protocols import count_protocol_calls
from callscope.plans.inputs import read_calls
from callscope.session import stage, stage_with_metrics
from callscope.settings import TRAIN_BEFORE, DateLike, require_int_at_least, parse_date
from callscope.sources.outputs import Output
from callscope.sources.tables import Tables

# Added to the similarity denominator to down-weight protocols with little co-occurrence data.
SHRINKAGE = 1.0

# Initial number of neighbours read per protocol, and the factor it grows by on each search iteration.
_DEPTH = 20
_RANKS_PER_ROW = 1_000


def recommend_protocols(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    train_before: DateLike = TRAIN_BEFORE,
    count: int = 5,
) -> DataFrame:
    """Recommend `count` previously unused protocols per wallet, training only on calls before `train_before`.

    The remaining calls are used to evaluate the hit rate against a popularity baseline.
    """
    tables = Tables(spark, source)
    count = require_int_at_least(count, 1, "count")
    calls = with_sql_columns(
        read_calls(tables),
        early=f"block_date < DATE'{parse_date(train_before, 'train_before')}'",
    )
    usage = stage(
        count_protocol_calls(
            calls, tables.read("protocol_contracts"), "wallet", "early"
        )
        .groupBy("wallet", "protocol")
        .agg(F.expr("sum(if(early, calls, 0)) AS calls"))
    )
    training = usage.filter("calls > 0")
    test_pairs = usage.filter("calls = 0")
    wallet_stats = stage(
        training.groupBy("wallet").agg(
            F.count("*").alias("protocols"), F.expr("sum(sqrt(calls)) AS use")
        )
    )

    unused_candidates = _popular_candidates(training, wallet_stats, count).join(
        training, ["wallet", "protocol"], "left_anti"
    )
    popularity_baseline = stage(_top_k_per_wallet(unused_candidates, count))
    seeds = stage(
        with_sql_columns(
            lookup_join(training, wallet_stats, "wallet"), weight="sqrt(calls) / use"
        )
    )
    recommendations = _recommend_from_neighbours(
        seeds, _compute_item_similarities(seeds), popularity_baseline, count
    )
    Output(spark, output).note(
        "recommendations",
        _compute_hit_rates(
            test_pairs, wallet_stats, recommendations, popularity_baseline
        ),
    )
    return bytes_as_hex(recommendations)


def _compute_item_similarities(seeds: DataFrame) -> DataFrame:
    """Compute the similarity (`strength`) and rank (`place`) of each `protocol` that shares a user with a `seed`.

    Wallets that use many protocols are down-weighted, and a tiled join handles the skew from their pairs.
    """
    votes = seeds.selectExpr(
        "wallet", "protocol AS seed", "weight / sqrt(protocols) AS vote"
    )
    pairs = tiled_join(votes, seeds.select("wallet", "protocol"), "wallet").filter(
        "seed <> protocol"
    )
    cooccurrences = stage(
        pairs.groupBy("seed", "protocol").agg(
            F.expr("round(sum(vote), 12) AS evidence")
        )
    )
    seed_totals = cooccurrences.groupBy("seed").agg(F.sum("evidence").alias("total"))
    similarities = with_sql_columns(
        lookup_join(cooccurrences, seed_totals, "seed"),
        strength=f"evidence / (total + {SHRINKAGE})",
    )
    return stage(
        with_position(
            similarities.drop("evidence", "total"),
            "place",
            [F.desc("strength"), "protocol"],
            ["seed"],
        )
    )


def _recommend_from_neighbours(
    seeds: DataFrame, neighbours: DataFrame, popularity_baseline: DataFrame, count: int
) -> DataFrame:
    """Return each wallet's top `count` unused protocols. Popularity only breaks ties and pads short lists.

    Each iteration computes exact scores for the nearest neighbours of the wallet's protocols. The weighted sum of
    the next-ranked similarities is an upper bound on any other protocol's score. Only wallets whose results could
    still change continue to the next iteration.
    """
    seeds = seeds.selectExpr("wallet", "protocol AS seed", "weight")
    resolved_dfs = []
    depth = _DEPTH
    while True:
        used_protocols = seeds.selectExpr("wallet", "seed AS protocol")
        top_neighbours = lookup_join(
            seeds, neighbours.filter(f"place <= {depth}"), "seed", "inner"
        )
        raw_candidates = top_neighbours.selectExpr(
            "wallet", "protocol", "0D AS bonus"
        ).union(popularity_baseline.selectExpr("wallet", "protocol", "1e-6 * score"))
        candidates = raw_candidates.groupBy("wallet", "protocol").agg(
            F.max("bonus").alias("bonus")
        )
        pairs = tiled_join(
            stage(candidates.join(used_protocols, used_protocols.columns, "left_anti")),
            seeds,
            "wallet",
        )
        scored = lookup_join(pairs, neighbours, ["seed", "protocol"]).groupBy(
            "wallet", "protocol"
        )
        scored = scored.agg(
            F.expr(
                "round(coalesce(sum(weight * strength), 0) + max(bonus), 12) AS score"
            )
        )
        next_neighbours = lookup_join(
            seeds, neighbours.filter(f"place = {depth + 1}"), "seed", "inner"
        ).groupBy("wallet")
        top_k = _top_k_per_wallet(scored, count).join(
            next_neighbours.agg(F.expr("sum(weight * strength) AS bound")),
            "wallet",
            "left",
        )
        is_unresolved = f"bound IS NOT NULL AND count_if(score > bound) OVER (PARTITION BY wallet) < {count}"
        top_k, metrics = stage_with_metrics(
            with_sql_columns(top_k, is_open=is_unresolved), open=F.count_if("is_open")
        )
        resolved_dfs.append(top_k.filter("NOT is_open").drop("bound", "is_open"))
        if not metrics["open"]:
            return reduce(DataFrame.union, resolved_dfs)
        seeds = stage(
            lookup_join(seeds, top_k.filter("is_open"), "wallet", "left_semi")
        )
        depth = depth * _DEPTH


def _popular_candidates(
    training: DataFrame, wallet_stats: DataFrame, count: int
) -> DataFrame:
    """Return enough of the most popular protocols per wallet to leave `count` after excluding those it uses."""
    popularity_ranking = with_position(
        training.groupBy("protocol").count(), "place", [F.desc("count"), "protocol"]
    )
    max_rank = f"protocols + {count}"
    rank_ranges = wallet_stats.selectExpr(
        "*", f"explode(sequence(1, {max_rank}, {_RANKS_PER_ROW})) AS first"
    )
    wallet_ranks = repartition_for_fanout(rank_ranges, "wallet", "first").selectExpr(
        "wallet",
        f"explode(sequence(first, least(first + {_RANKS_PER_ROW - 1}, {max_rank}))) AS place",
    )
    return lookup_join(wallet_ranks, popularity_ranking, "place", "inner").selectExpr(
        "wallet", "protocol", "1 / place AS score"
    )


def _top_k_per_wallet(scored: DataFrame, count: int) -> DataFrame:
    """Return each wallet's top `count` protocols with their `rank`. Spark pushes the limit below the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("wallet").orderBy(F.desc("score"), "protocol")
    )
    return scored.select("wallet", rank.alias("rank"), "protocol", "score").filter(
        F.col("rank") <= count
    )


def _compute_hit_rates(
    test_pairs: DataFrame,
    training_wallets: DataFrame,
    recommendations: DataFrame,
    popularity_baseline: DataFrame,
) -> dict:
    """Compute the model and baseline hit rates over training wallets that adopted a protocol in the test period."""
    all_recommendations = recommendations.selectExpr(
        "wallet", "protocol", "true AS learned"
    ).union(popularity_baseline.selectExpr("wallet", "protocol", "false"))
    wallet_hits = (
        test_pairs.join(all_recommendations, ["wallet", "protocol"], "left")
        .groupBy("wallet")
        .agg(
            F.expr("count_if(learned) > 0 AS hit"),
            F.expr("count_if(NOT learned) > 0 AS popular_hit"),
        )
        .join(training_wallets, "wallet", "left_semi")
    )
    hit_rates = wallet_hits.selectExpr(
        "count(*) AS test_wallets",
        "avg(int(hit)) AS hit_rate",
        "avg(int(popular_hit)) AS most_used_hit_rate",
    )
    return hit_rates.first().asDict()
