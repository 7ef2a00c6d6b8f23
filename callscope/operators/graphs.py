"""Iterative graph algorithms. Each pass is staged to shared storage, so losing an executor costs only one pass."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.operators.joins import lookup_join
from callscope.session import materialize, stage, stage_with_metrics

HOPS_PER_PASS = 5


def find_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Return each node's terminal node (`last`) and the number of `hops` to it.

    Expects one outgoing edge (`node`, `next`) per node. Both results are null if the path leads into a cycle.
    Uses pointer jumping: each pass doubles the distance covered by the unresolved nodes. While any acyclic
    path remains, each pass resolves at least one node, so a pass that resolves none leaves only cyclic paths.
    """
    pending = edges.selectExpr("node", "next", "1L AS hops", "false AS finished")
    finished_dfs = []
    while True:
        successors = reduce(DataFrame.unionByName, finished_dfs, pending).selectExpr(
            "node AS next", "struct(*) AS onward"
        )
        advanced = lookup_join(pending, successors, "next").selectExpr(
            "node",
            "coalesce(onward.next, next) AS next",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(onward.finished, true) AS finished",
        )
        advanced, metrics = stage_with_metrics(
            advanced, nodes=F.count("*"), finished=F.count_if("finished")
        )
        finished_dfs.append(advanced.filter("finished"))
        pending = advanced.filter("NOT finished")
        if metrics["finished"] in (0, metrics["nodes"]):
            break
    terminal_nodes = reduce(DataFrame.unionByName, finished_dfs).selectExpr(
        "node", "next AS last", "hops"
    )
    return terminal_nodes.unionByName(pending.select("node"), allowMissingColumns=True)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to the smallest node in its component (`root`), given undirected edges in two columns.

    Root nodes are omitted. Uses the alternating large-star/small-star algorithm (Kiveris et al., 2014):
    the number of passes is polylogarithmic in the path length, the edge count never grows, and
    high-degree nodes are only ever aggregated or looked up.
    """
    src_col, dst_col = edges.columns
    edges = edges.filter(f"{src_col} <> {dst_col}")
    edges = stage(
        edges.selectExpr(
            f"greatest({src_col}, {dst_col}) AS high",
            f"least({src_col}, {dst_col}) AS low",
        ).distinct()
    )
    while True:
        min_neighbors = (
            edges.groupBy("high")
            .agg(F.min("low").alias("lowest"))
            .withColumnRenamed("high", "low")
        )
        large_star = lookup_join(edges, min_neighbors, "low").selectExpr(
            "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
        )
        min_neighbors = large_star.groupBy("high").agg(F.min("low").alias("lowest"))
        small_star = lookup_join(large_star, min_neighbors, "high").selectExpr(
            "if(low = lowest, high, low) AS high",
            "lowest AS low",
            "moved OR low <> lowest AS moved",
        )
        deduplicated = small_star.groupBy("high", "low").agg(
            F.bool_or("moved").alias("moved")
        )
        edges, metrics = stage_with_metrics(deduplicated, moved=F.count_if("moved"))
        edges = edges.drop("moved")
        if not metrics["moved"]:
            return edges.toDF("node", "root")


def pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank `score` per `node` after `iterations`, given distinct (`source`, `target`, `weight`) edges.

    In each iteration, every node gets the same base score: the teleport term plus an equal share of the
    dangling nodes' scores. The rest of its score is propagated from earlier base scores. Propagation is
    linear in the base score, so it is computed once, on the subgraph of non-dangling nodes. Most nodes in
    a call graph are dangling (have no outgoing edges), and only the last step uses the full graph.
    """
    edges = materialize(edges)
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, NULL) AS (node, weight)"
    )
    nodes, metrics = stage_with_metrics(
        endpoints.groupBy("node").agg(F.sum("weight").alias("sent")),
        nodes=F.count("*"),
        senders=F.count("sent"),
    )
    source_nodes = nodes.filter("sent IS NOT NULL").toDF("source", "sent")
    share_expr = f"{damping!r}D * weight / sent"
    transitions = lookup_join(edges, source_nodes, "source").selectExpr(
        "source", "target", f"{share_expr} AS share"
    )
    non_dangling_transitions = stage(
        lookup_join(
            transitions,
            source_nodes.selectExpr("source AS target"),
            "target",
            "left_semi",
        )
    )
    initial_scores = source_nodes.selectExpr("source", "0 AS hops", "1D AS amount")
    propagated, totals = _propagate_scores(
        initial_scores, metrics["senders"], non_dangling_transitions, iterations - 1
    )

    base_scores = [1 / max(metrics["nodes"], 1)]
    for _ in range(iterations):
        non_dangling_mass = sum(
            base_score * total
            for base_score, total in zip(reversed(base_scores), totals)
        )
        base_scores.append((1 - damping * non_dangling_mass) * base_scores[0])
    final_base_score, *base_score_by_hops = reversed(base_scores)

    scores = propagated.groupBy("source").agg(
        F.sum(F.col("amount") * F.get(F.lit(base_score_by_hops), "hops"))
    )
    contributions = lookup_join(
        edges, scores.toDF("source", "score").join(source_nodes, "source"), "source"
    ).selectExpr("target AS node", f"score * {share_expr} AS score")
    base_contributions = nodes.select("node", F.lit(final_base_score))
    return (
        contributions.union(base_contributions)
        .groupBy("node")
        .agg(F.sum("score").alias("score"))
    )


def _propagate_scores(
    initial_scores: DataFrame,
    initial_total: float,
    transitions: DataFrame,
    max_hops: int,
) -> tuple[DataFrame, list[float]]:
    """Propagate scores along `transitions`, returning the `amount` per `source` and `hops`, and the total per hop.

    Hops are staged in batches, and propagation stops early once the total reaches zero.
    """
    # The next hop's join adds this filter. Applying it here too lets both consumers of a hop reuse its shuffle.
    transitions = transitions.filter("target IS NOT NULL")
    score_dfs = [initial_scores]
    totals = [initial_total]
    frontier = initial_scores
    while len(totals) <= max_hops and totals[-1]:
        hop_range = range(len(totals), min(len(totals) + HOPS_PER_PASS, max_hops + 1))
        hop_dfs = []
        for hops in hop_range:
            incoming = lookup_join(transitions, frontier, "source", "inner").groupBy(
                "target"
            )
            frontier = incoming.agg(F.lit(hops), F.expr("sum(amount * share)")).toDF(
                *initial_scores.columns
            )
            hop_dfs.append(frontier)
        sum_exprs = {
            f"after_{hops}": F.expr(f"sum(if(hops = {hops}, amount, 0))")
            for hops in hop_range
        }
        batch_scores, metrics = stage_with_metrics(
            reduce(DataFrame.union, hop_dfs), **sum_exprs
        )
        score_dfs.append(batch_scores)
        totals += [metrics[name] or 0.0 for name in sum_exprs]
        frontier = batch_scores.filter(f"hops = {hop_range[-1]}")
    return reduce(DataFrame.union, score_dfs), totals
