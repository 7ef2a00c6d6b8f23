"""Frequent itemset mining for pairs and triples."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.operators.joins import lookup_join, repartition_for_fanout
from callscope.session import materialize_with_metrics, stage


def find_frequent_itemsets(
    baskets: DataFrame, min_baskets: int, min_support: Fraction
) -> DataFrame:
    """Return the sorted `items`, `baskets` count and `support` of each frequent pair and triple.

    Expects one `items` array per basket. The search is level-wise (Apriori): only frequent items are paired,
    and only frequent pairs are extended. Identical baskets are deduplicated into one weighted row.
    Collected arrays never exceed one basket, which already fit in one input row, and the number of frequent
    items is bounded by the mean basket size divided by `min_support`, regardless of the basket count.
    FP-growth cannot stop at triples, so a few copies of one large basket would make it enumerate all subsets.
    """
    normalized = baskets.selectExpr(
        "sort_array(array_distinct(items)) AS items"
    ).filter("size(items) > 0")
    weighted = normalized.groupBy("items").agg(F.count("*").alias("weight"))
    weighted, metrics = materialize_with_metrics(
        _with_unique_id(weighted, "basket"), total=F.sum("weight")
    )
    total_baskets = metrics["total"] or 0
    min_count = max(min_baskets, math.ceil(total_baskets * min_support))

    def count_frequent(occurrences: DataFrame, *item_cols: str) -> DataFrame:
        return (
            occurrences.groupBy(*item_cols)
            .agg(F.sum("weight").alias("baskets"))
            .filter(f"baskets >= {min_count}")
        )

    basket_items = weighted.selectExpr("basket", "weight", "explode(items) AS item")
    frequent_items = stage(
        _with_unique_id(count_frequent(basket_items, "item").select("item"), "id")
    )
    pruned_baskets = _collect_sorted_ids(
        lookup_join(basket_items, frequent_items, "item", "inner"),
        "id",
        "basket",
        "weight",
    )

    basket_pairs = stage(_explode_id_pairs(pruned_baskets, "a", "b"))
    frequent_pairs = stage(count_frequent(basket_pairs, "a", "b"))

    prefix_groups = _collect_sorted_ids(
        lookup_join(basket_pairs, frequent_pairs, ["a", "b"], "left_semi"),
        "b",
        "basket",
        "weight",
        "a",
    )
    suffix_pairs = frequent_pairs.selectExpr("a AS b", "b AS c")
    basket_triples = lookup_join(
        _explode_id_pairs(prefix_groups, "b", "c"),
        suffix_pairs,
        ["b", "c"],
        "left_semi",
    )
    frequent_triples = count_frequent(basket_triples, "a", "b", "c")

    itemsets = frequent_pairs.unionByName(frequent_triples, allowMissingColumns=True)
    for id_col in "abc":
        itemsets = lookup_join(
            itemsets,
            frequent_items.selectExpr(f"id AS {id_col}", f"item AS item_{id_col}"),
            id_col,
        )
    return itemsets.selectExpr(
        "sort_array(array_compact(array(item_a, item_b, item_c))) AS items",
        "baskets",
        f"baskets / {max(total_baskets, 1)} AS support",
    )


def _with_unique_id(df: DataFrame, output_col: str) -> DataFrame:
    """Add a unique ID column. The IDs are nondeterministic until the DataFrame is materialized."""
    return df.withColumn(output_col, F.monotonically_increasing_id())


def _collect_sorted_ids(df: DataFrame, id_col: str, *keys: str) -> DataFrame:
    """Collect a sorted `ids` array per key, keeping only keys with at least two IDs."""
    collected = (
        repartition_for_fanout(df, *keys)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(id_col)).alias("ids"))
    )
    return collected.filter("size(ids) > 1")


def _explode_id_pairs(df: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Explode each row's `ids` into pairs, repartitioning by the first ID to spread large baskets across tasks."""
    keys = [*df.drop("ids").columns, first_col]
    heads = df.selectExpr("*", f"posexplode(ids) AS (place, {first_col})").filter(
        "place + 1 < size(ids)"
    )
    tails = heads.selectExpr(*keys, "slice(ids, place + 2, size(ids)) AS later")
    return repartition_for_fanout(tails, *keys).selectExpr(
        *keys, f"explode(later) AS {second_col}"
    )
