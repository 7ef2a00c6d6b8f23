"""Tests that skew-aware operators return the same results as naive single-task implementations."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from unittest import mock

import pytest
from pyspark.sql import functions as F

from callscope.crosscheck import build_duckdb_sql
from callscope.operators import overlaps
from callscope.operators.graphs import (
    connected_components,
    find_terminal_nodes,
    pagerank,
)
from callscope.operators.itemsets import find_frequent_itemsets
from callscope.operators.joins import lookup_join, tiled_join
from callscope.operators.ordering import SortedSlices, with_position, with_rank
from callscope.operators.overlaps import find_overlapping_sets, find_similar_sets
from callscope.plans import contract_analytics, metadata
from tests.comparing import assert_matches_sql, assert_same_rows, sort_rows, rows_of


@pytest.fixture
def many_slices(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def skewed(spark):
    return spark.range(600).selectExpr(
        "id",
        "if(id % 3 > 0, 5, id % 11) AS key",
        "nullif(pmod(hash(id), 9), 0) AS value",
    )


def create_set_members_df(spark, sets):
    return spark.createDataFrame(
        [(set_id, item) for set_id, items in sets.items() for item in items],
        "set_id int, item int",
    )


def test_running_aggregates_carry_across_partitions(skewed, many_slices):
    slices = (
        SortedSlices(skewed, ["key"], ["id"])
        .sum_before("total", "value")
        .max_before("most", "id * value")
    )
    window = "OVER (PARTITION BY key ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    expected_df = skewed.selectExpr(
        "*",
        f"coalesce(sum(value) {window}, 0) AS total",
        f"max(id * value) {window} AS most",
    )
    assert rows_of(slices.rows) == rows_of(expected_df)


def test_positions_and_ranks_match_window_functions(skewed, many_slices):
    df = skewed.fillna(0)
    ranked_df = with_rank(
        with_position(df, "position", [F.desc("value"), "id"]), "value", "rank", ["key"]
    )
    expected_df = df.selectExpr(
        "*",
        "row_number() OVER (ORDER BY value DESC, id) AS position",
        "rank() OVER (PARTITION BY key ORDER BY value DESC) AS rank",
    )
    assert rows_of(ranked_df) == rows_of(expected_df)


@pytest.mark.parametrize(
    "job",
    [metadata.proxy_upgrade_history, contract_analytics.implementation_usage_as_of],
)
def test_skewed_proxy_key_can_span_partitions(spark, hostile_source, many_slices, job):
    assert_matches_sql(
        job(spark, hostile_source), hostile_source, build_duckdb_sql(job.__name__)
    )


def test_lookup_join_splits_skewed_key_between_aggregations_on_join_key(
    spark, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10kb",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10kb",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    joined_df = (
        lookup_join(df, df.groupBy("key").count(), "key")
        .groupBy("key", "payload")
        .sum("count")
    )
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_tiled_join_matches_inner_join_and_distributes_skewed_key(skewed):
    left_df = skewed.select("key", "id")
    right_df = skewed.filter("id < 300").selectExpr("key", "value")
    joined_df = tiled_join(left_df, right_df, "key", tile_rows=40)
    assert rows_of(joined_df) == rows_of(left_df.join(right_df, "key"))
    partition_sizes = [
        row[1] for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_find_terminal_nodes_resolves_long_chains_and_detects_cycles(spark):
    rng = random.Random(4)
    edges = (
        {n: n + 1 for n in range(130)}
        | {200: 200}
        | {300 + n: 300 + (n + 1) % 16 for n in range(16)}
    )
    edges |= {n: rng.choice([*edges, 999]) for n in range(400, 450)}

    def traverse(start):
        node, visited = start, set()
        while node in edges and node not in visited:
            visited.add(node)
            node = edges[node]
        return (start, None, None) if node in visited else (start, node, len(visited))

    terminals_df = find_terminal_nodes(
        spark.createDataFrame(edges.items(), "node int, next int")
    )
    assert rows_of(terminals_df) == sort_rows(map(traverse, edges))


def test_connected_components_handles_long_paths_hubs_and_sparse_edges(spark):
    rng = random.Random(5)
    path = rng.sample(range(1000), 200)
    edges = [
        *zip(path, path[1:]),
        *[(5000, n) for n in range(1000, 1100)],
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(170)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert rows_of(
        connected_components(spark.createDataFrame(edges, "a int, b int"))
    ) == sort_rows(expected)


@pytest.mark.parametrize("iterations", [1, 5, 8])
def test_pagerank_matches_reference_power_iteration(spark, iterations):
    rng = random.Random(6)
    edges = {
        (rng.randrange(12), rng.randrange(3, 30)): rng.randint(1, 9) for _ in range(70)
    }
    out_weights = Counter(
        source for (source, _), weight in edges.items() for _ in range(weight)
    )
    nodes = {node for edge in edges for node in edge}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes, sum(scores[node] for node in nodes - out_weights.keys()) / len(nodes)
        )
        for (source, target), weight in edges.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {node: 0.2 / len(nodes) + 0.8 * contributions[node] for node in nodes}
    edges_df = spark.createDataFrame(
        [(*edge, weight) for edge, weight in edges.items()],
        "source int, target int, weight bigint",
    )
    assert_same_rows(
        rows_of(pagerank(edges_df, iterations, damping=0.8)), scores.items()
    )


@pytest.mark.parametrize("min_shared", [2, 3])
def test_overlaps_are_exact_with_high_frequency_item(spark, min_shared):
    rng = random.Random(7)
    sets = {
        set_id: set(rng.sample(range(1, 40), rng.randint(1, 7)))
        | ({0} if set_id else set())
        for set_id in range(60)
    }
    pairs = [
        (a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b]))
        for a, b in combinations(sets, 2)
    ]
    assert rows_of(
        find_overlapping_sets(create_set_members_df(spark, sets), min_shared)
    ) == [pair for pair in pairs if pair[4] >= min_shared]


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(7, 10), Fraction(1)])
def test_find_similar_sets_returns_all_pairs_meeting_jaccard_threshold(
    spark, many_slices, threshold
):
    rng = random.Random(8)
    base_sets = [
        rng.sample(range(400), rng.choice((10, 14, 17, 30, 300))) for _ in range(12)
    ]
    sets = {
        set_id: set(
            rng.choice(base_sets)[rng.randint(0, 4) :]
            + rng.sample(range(6), rng.randint(0, 3))
        )
        for set_id in range(150)
    }
    sets |= {
        150: set(range(14)),
        151: set(range(20)),
        152: set(range(9)),
        153: set(range(9)),
    }
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(
            [set_id for set_id, items in sets.items() if len(items) >= 10], 2
        )
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    assert expected
    assert_same_rows(
        rows_of(
            find_similar_sets(
                create_set_members_df(spark, sets), threshold, min_size=10
            )
        ),
        expected,
    )


def test_find_similar_sets_avoids_all_pairs_comparison_when_all_items_are_frequent(
    spark,
):
    rng = random.Random(11)
    sets = {set_id: set(rng.sample(range(50), 12)) for set_id in range(1_000)}
    sets |= {
        1_000 + set_id: set(sorted(sets[set_id])[1:]) | {rng.randrange(50)}
        for set_id in range(100)
    }
    expected = {
        (a, b)
        for a, b in combinations(sets, 2)
        if 10 * len(sets[a] & sets[b]) >= 7 * len(sets[a] | sets[b])
    }
    with mock.patch.object(
        overlaps, "_plausible", wraps=overlaps._plausible
    ) as candidate_filter_spy:
        actual = set(
            rows_of(
                find_similar_sets(
                    create_set_members_df(spark, sets), Fraction(7, 10), 10, crowd=20
                ),
                "set_a",
                "set_b",
            )
        )
    assert actual <= expected and len(actual) >= 0.99 * len(expected) >= 99
    assert (
        candidate_filter_spy.call_args.args[0].filter("kind_a < kind_b").count()
        < 0.01 * len(sets) ** 2 / 2
    )


@pytest.mark.parametrize(
    ("min_support", "needed"), [(Fraction(1, 2000), 5), (Fraction(1, 50), 9)]
)
def test_frequent_itemsets_are_capped_at_size_three_for_duplicate_large_baskets(
    spark, min_support, needed
):
    rng = random.Random(9)
    baskets = [rng.choices(range(25), k=rng.randint(1, 8)) for _ in range(400)] + [
        list(range(10, 55))
    ] * 5
    counts = Counter(
        itemset
        for basket in baskets
        for size in (2, 3)
        for itemset in combinations(sorted(set(basket)), size)
    )
    baskets_df = spark.createDataFrame(
        [(basket,) for basket in [*baskets, []]], "items array<int>"
    )
    expected = [
        (list(itemset), count, count / len(baskets))
        for itemset, count in counts.items()
        if count >= needed
    ]
    assert_same_rows(
        rows_of(find_frequent_itemsets(baskets_df, 5, min_support)), expected
    )
