"""Set overlap and similarity joins that prune candidates instead of comparing all pairs."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.operators.joins import lookup_join, tiled_join
from callscope.operators.ordering import with_position
from callscope.session import materialize, stage
from callscope.settings import require_int_at_least

MAX_BLOCK_SIZE = 500
MAX_FALSE_NEGATIVE_RATE = 0.002

_PARITY_WORDS = 4
# Approximate probability that a pair exactly at the threshold matches on a given MinHash band.
_BAND_MATCH_PROBABILITY = 0.1
_MAX_BAND_HASHES = 12


def find_overlapping_sets(members: DataFrame, min_shared: int = 2) -> DataFrame:
    """Return overlapping pairs (`set_a` < `set_b`) with their sizes and `shared` item count.

    Expects distinct (`set_id`, `item`) rows. An item present in every set would make the self-join a cross
    product. Sets that share two items must share one that is not the most frequent in either, so each set's
    most frequent item is excluded from the join and checked afterwards for the candidate pairs only.
    """
    require_int_at_least(min_shared, 2, "min_shared")
    members = materialize(members)
    with_frequency = materialize(_with_item_frequency(members))
    set_stats = materialize(
        with_frequency.groupBy("set_id").agg(
            F.count("*").alias("size"),
            F.max(F.struct("frequency", "item")).alias("held"),
        )
    )
    joinable = with_frequency.filter("frequency > 1").join(
        set_stats.select("set_id", "held.item"), ["set_id", "item"], "left_anti"
    )
    joinable = materialize(joinable)

    matches = tiled_join(
        joinable.selectExpr("item", "set_id AS set_a"),
        joinable.selectExpr("item", "set_id AS set_b"),
        "item",
    )
    pairs = (
        matches.filter("set_a < set_b")
        .groupBy("set_a", "set_b")
        .agg(F.count("*").alias("met"))
    )
    for side in "ab":
        pairs = lookup_join(
            pairs,
            set_stats.toDF(f"set_{side}", f"size_{side}", f"held_{side}"),
            f"set_{side}",
        )

    # Of the two excluded items, only the less frequent one can be in both sets.
    probes = pairs.selectExpr(
        "*",
        "least(held_a, held_b).item AS item",
        "if(held_a <= held_b, set_b, set_a) AS set_id",
    )
    probe_results = probes.join(
        members.selectExpr("set_id", "item", "1 AS found"), ["set_id", "item"], "left"
    )
    overlap_counts = probe_results.selectExpr(
        "set_a", "set_b", "size_a", "size_b", "met + coalesce(found, 0) AS shared"
    )
    return overlap_counts.filter(f"shared >= {min_shared}")


def find_similar_sets(
    members: DataFrame, threshold: Fraction, min_size: int, crowd: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Return pairs (`set_a` < `set_b`) with `jaccard` >= `threshold`, given distinct (`set_id`, `item`) rows.

    Every candidate is verified exactly. A pair can be missed, with probability below `MAX_FALSE_NEGATIVE_RATE`,
    only if the sets differ and their rarest shared item is in the prefix (rarest items) of more than `crowd` sets.
    Identical sets are deduplicated to one representative for the search and expanded again at the end.
    """
    members = materialize(members)
    summaries = materialize(_summarize_sets(members).filter(f"size >= {min_size}"))
    distinct_sets = materialize(
        summaries.groupBy("size", "digest", "parity").agg(
            F.min("set_id").alias("set_id"), F.count("*").alias("copies")
        )
    )
    representative_members = materialize(
        lookup_join(members, distinct_sets.select("set_id", "size"), "set_id", "inner")
    )

    candidates = _plausible(
        _generate_candidate_pairs(
            representative_members,
            distinct_sets.select("set_id", "parity"),
            threshold,
            crowd,
        ),
        threshold,
    )
    left_items = lookup_join(
        representative_members.selectExpr("set_id AS kind_a", "item"),
        candidates,
        "kind_a",
        "inner",
    )
    similar_pairs = (
        left_items.join(
            representative_members.selectExpr("set_id AS kind_b", "item"),
            ["kind_b", "item"],
            "left_semi",
        )
        .groupBy("kind_a", "kind_b", "sizes")
        .agg(F.count("*").alias("shared"))
        .filter(
            f"shared * {threshold.denominator} >= (sizes - shared) * {threshold.numerator}"
        )
    )
    identical_pairs = distinct_sets.filter("copies > 1").selectExpr(
        "set_id", "set_id", "2 * size", "size"
    )

    representative_map = lookup_join(
        summaries,
        distinct_sets.selectExpr("size", "digest", "set_id AS kind"),
        ["size", "digest"],
    )
    left_expanded = lookup_join(
        representative_map.selectExpr("kind AS kind_a", "set_id AS a"),
        similar_pairs.union(identical_pairs),
        "kind_a",
        "inner",
    )
    expanded = tiled_join(
        materialize(left_expanded),
        representative_map.selectExpr("kind AS kind_b", "set_id AS b"),
        "kind_b",
    )
    return expanded.filter("kind_a <> kind_b OR a < b").selectExpr(
        "least(a, b) AS set_a",
        "greatest(a, b) AS set_b",
        "shared",
        "shared / (sizes - shared) AS jaccard",
    )


def _with_item_frequency(members: DataFrame) -> DataFrame:
    return lookup_join(
        members, members.groupBy("item").agg(F.count("*").alias("frequency")), "item"
    )


def _summarize_sets(members: DataFrame) -> DataFrame:
    """Compute each set's `size`, 128-bit `digest` and `parity` bitmap, in which every item flips one bit.

    All three are aggregates, so sets of any size can be summarized without collecting their items.
    """
    bit_index = f"pmod(hash(item), {64 * _PARITY_WORDS})"
    parity = ", ".join(
        f"bit_xor(if({bit_index} DIV 64 = {word}, shiftleft(1L, {bit_index} % 64), 0L))"
        for word in range(_PARITY_WORDS)
    )
    return members.groupBy("set_id").agg(
        F.count("*").alias("size"),
        F.expr(
            "struct(bit_xor(xxhash64(1, item)), bit_xor(xxhash64(2, item))) AS digest"
        ),
        F.expr(f"array({parity}) AS parity"),
    )


def _generate_candidate_pairs(
    members: DataFrame, parities: DataFrame, threshold: Fraction, crowd: int
) -> DataFrame:
    """Generate candidate pairs with each side's representative ID (`kind`), `size` and `parity`.

    Uses prefix filtering (Xiao et al., 2008): with items sorted by ascending frequency, similar sets must share
    a prefix item, so the frequent items at the end never trigger a comparison. Sets with only frequent items
    would still all be paired, so blocks of more than `crowd` sets use MinHash LSH bands instead.
    """
    ordered = with_position(
        _with_item_frequency(members), "position", ["frequency", "item"], ["set_id"]
    )

    def build_prefix_filter(min_overlap_ratio: Fraction) -> str:
        return f"(size - position + 1) * {min_overlap_ratio.denominator} >= size * {min_overlap_ratio.numerator}"

    prefixes = ordered.filter(f"frequency > 1 AND {build_prefix_filter(threshold)}")
    prefixes = materialize(lookup_join(prefixes, parities, "set_id"))
    hot_items = stage(
        prefixes.groupBy("item").count().filter(f"count > {crowd}").select("item")
    )
    probe_prefixes = lookup_join(prefixes, hot_items, "item", "left_anti")
    lsh_sets = (
        lookup_join(prefixes, hot_items, "item", "left_semi")
        .select("set_id", "parity")
        .distinct()
    )
    bands = stage(
        _minhash_bands(lookup_join(members, lsh_sets, "set_id", "inner"), threshold)
    )
    index_prefixes = probe_prefixes.filter(
        build_prefix_filter(2 * threshold / (1 + threshold))
    )
    return _join_candidates(index_prefixes, probe_prefixes, "item").union(
        _join_candidates(bands, bands, "band")
    )


def _minhash_bands(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute enough MinHash `band` values per set to keep misses at `threshold` below `MAX_FALSE_NEGATIVE_RATE`."""
    hashes_per_band = max(
        (
            n
            for n in range(1, _MAX_BAND_HASHES + 1)
            if threshold**n >= _BAND_MATCH_PROBABILITY
        ),
        default=1,
    )
    num_bands = math.ceil(
        math.log(MAX_FALSE_NEGATIVE_RATE)
        / math.log(max(1 - threshold**hashes_per_band, MAX_FALSE_NEGATIVE_RATE))
    )
    minhashes = ", ".join(
        f"min(xxhash64(number, {hash_index}, item))"
        for hash_index in range(hashes_per_band)
    )
    exploded = members.selectExpr("*", f"explode(sequence(1, {num_bands})) AS number")
    return exploded.groupBy("set_id", "size", "parity", "number").agg(
        F.expr(f"xxhash64({minhashes}) AS band")
    )


def _join_candidates(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    return tiled_join(
        left.selectExpr(
            key, "set_id AS kind_a", "size AS size_a", "parity AS parity_a"
        ),
        right.selectExpr(
            key, "set_id AS kind_b", "size AS size_b", "parity AS parity_b"
        ),
        key,
    ).drop(key)


def _plausible(meetings: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the distinct candidate pairs that pass the size and parity bitmap filters, with their summed `sizes`."""
    hamming_distance = " + ".join(
        f"bit_count(parity_a[{i}] ^ parity_b[{i}])" for i in range(_PARITY_WORDS)
    )
    max_distance_ratio = (1 - threshold) / (1 + threshold)
    return (
        meetings.filter("size_a < size_b OR (size_a = size_b AND kind_a < kind_b)")
        .filter(f"size_a * {threshold.denominator} >= size_b * {threshold.numerator}")
        .filter(
            f"({hamming_distance}) * {max_distance_ratio.denominator}L <= (size_a + size_b) * {max_distance_ratio.numerator}"
        )
        .selectExpr("kind_a", "kind_b", "size_a + size_b AS sizes")
        .distinct()
    )
