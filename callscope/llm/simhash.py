"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

When split into `max_distance // 2 + 1` segments, two fingerprints within `max_distance` bits have at least one
segment that differs by at most one bit. Each segment is indexed once per bit, with that bit as a wildcard, so such
a pair shares a signature. A self-join on signature generates candidate pairs, which are verified against the full
Hamming distance and clustered into connected components.

Only distinct fingerprints are indexed, so exact duplicates add no join cost. The join emits a spanning forest
instead of all verified pairs, so the number of edges grows linearly with the size of a near-duplicate cluster.
"""

from functools import partial
from itertools import count, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.errors import SettingError
from callscope.llm.arrays import segment_ids, concat_ranges, run_offsets, mix_bits
from callscope.llm.corpus import compute_num_groups, row_key
from callscope.llm.words import LOWER_CASE, TokenizedTexts, map_texts
from callscope.operators.graphs import connected_components
from callscope.operators.joins import lookup_join
from callscope.session import stage, stage_with_metrics

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_ROWS = 20_000

_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_ENTRIES_PER_GROUP = 200_000
_MAX_PAIRWISE_ENTRIES = 128
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


def simhash_fingerprint(
    text: Column | str, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the SimHash of the full text as a long, by bitwise majority vote over its shingles' XXH64 hashes.

    Tied bits are 0. ASCII letters are lowercased and every occurrence of a shingle is counted. A text shorter
    than `shingle_words` is treated as a single shingle. Null texts and texts without words have fingerprint 0.
    """
    if shingle_words < 1:
        raise SettingError("a shingle needs at least one word")
    return map_texts(partial(_compute_fingerprints, shingle_words), "long", text)


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` (the smallest id in the connected component) for each row.

    Texts without words form one group. `component_id` is null only if every id in the group is null.
    Duplicate rows are preserved, and columns other than `doc_id` and `text` are ignored.
    """
    fingerprints, clusters = _cluster_fingerprints(
        documents, shingle_words, max_distance
    )
    representatives = lookup_join(
        clusters.drop("first"), _first_per_root(clusters), "root"
    )
    return lookup_join(fingerprints, representatives, "fingerprint").selectExpr(
        "doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all its columns: the one with the smallest id, nulls last.

    Ties on id are broken by a hash of the text and then by the remaining columns.
    """
    _, clusters = _cluster_fingerprints(documents, shingle_words, max_distance)
    keyed = documents.select(row_key(), F.struct("*").alias("row"))
    deduped = keyed.groupBy("row_key").agg(
        F.min_by("row", F.col("row").dropFields("text").cast("string")).alias("row")
    )
    return deduped.join(
        _first_per_root(clusters).select("first.row_key"), "row_key", "left_semi"
    ).select("row.*")


def build_similarity_edges(
    fingerprints: DataFrame,
    num_fingerprints: int,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges (`one`, `other`) that give the same connected components as all pairs within `max_distance` bits.

    `fingerprints` holds `num_fingerprints` distinct values of `fingerprint`. A skewed signature with more than
    `tile_rows` of them is salted into parts. Each pair of parts is joined in its own tile, so no single task has
    to hold all of the signature's rows.
    """
    if not 0 <= max_distance < _BITS:
        raise SettingError(f"max_distance must lie between 0 and {_BITS - 1}")
    segment_masks, variant_masks = _build_segment_masks(max_distance)
    entries = lookup_join(
        _explode_signatures(fingerprints, variant_masks),
        _find_skewed_signatures(fingerprints, segment_masks, variant_masks, tile_rows),
        ["wildcard", "variant"],
    )
    tiled = entries.selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), coalesce(parts, 1)) AS own",
        "explode(sequence(0L, coalesce(parts, 1) - 1)) AS partner",
    ).filter("parts IS NULL OR own <> partner")
    tile = F.expr("shiftleft(least(own, partner), 32) + greatest(own, partner)")
    num_groups = compute_num_groups(
        fingerprints.sparkSession, num_fingerprints * _BITS, _ENTRIES_PER_GROUP
    )
    group = F.pmod(F.xxhash64("wildcard", "variant", tile), F.lit(num_groups))
    return (
        tiled.select(
            group.alias("group"), "wildcard", tile.alias("tile"), "fingerprint"
        )
        .groupBy("group")
        .applyInArrow(
            lambda rows: _join_signatures(rows, variant_masks, max_distance),
            "one BIGINT, other BIGINT",
        )
    )


def _cluster_fingerprints(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the per-row fingerprints, and the distinct fingerprints with their `first` row and component `root`."""
    fingerprints = stage(
        documents.select(
            "doc_id",
            row_key(),
            simhash_fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    first_row = F.expr(
        "min(struct(doc_id IS NULL AS unnamed, doc_id, row_key)) AS first"
    )
    distinct, metrics = stage_with_metrics(
        fingerprints.groupBy("fingerprint").agg(first_row), total=F.count("*")
    )
    roots = connected_components(
        build_similarity_edges(
            distinct.select("fingerprint"), metrics["total"], max_distance
        )
    )
    clusters = lookup_join(distinct, roots.toDF("fingerprint", "root"), "fingerprint")
    return fingerprints, clusters.withColumn("root", F.coalesce("root", "fingerprint"))


def _first_per_root(clusters: DataFrame) -> DataFrame:
    return clusters.groupBy("root").agg(F.min("first").alias("first"))


def _build_segment_masks(max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each bit's segment mask and its variant mask, which is the segment mask with that bit cleared."""
    bounds = np.linspace(0, _BITS, max_distance // 2 + 2).astype(int).tolist()
    masks = np.array(
        [
            (1 << high) - (1 << low)
            for low, high in pairwise(bounds)
            for _ in range(low, high)
        ],
        np.uint64,
    )
    return masks, masks ^ (1 << np.arange(_BITS, dtype=np.uint64))


def _long_array_literal(masks: np.ndarray) -> str:
    return f"array({', '.join(f'{mask}L' for mask in masks.view(np.int64))})"


def _explode_signatures(df: DataFrame, variant_masks: np.ndarray) -> DataFrame:
    exploded = df.selectExpr(
        "*", f"posexplode({_long_array_literal(variant_masks)}) AS (wildcard, mask)"
    )
    return exploded.selectExpr(*df.columns, "wildcard", "fingerprint & mask AS variant")


def _find_skewed_signatures(
    fingerprints: DataFrame,
    segment_masks: np.ndarray,
    variant_masks: np.ndarray,
    tile_rows: int,
) -> DataFrame:
    """Return the signatures to salt into `parts`. Each covers two segment values, so counting those is enough."""
    segments = fingerprints.selectExpr(
        "fingerprint",
        f"explode({_long_array_literal(np.unique(segment_masks))}) AS segment",
    )
    value_counts = segments.groupBy(
        "segment", F.expr("fingerprint & segment AS fingerprint")
    ).count()
    signatures = _explode_signatures(
        value_counts.filter(F.col("count") > tile_rows), variant_masks
    ).filter("getbit(segment, wildcard) = 1")
    return stage(
        signatures.groupBy("wildcard", "variant").agg(
            F.ceil(F.sum("count") / tile_rows).alias("parts")
        )
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts, LOWER_CASE)
    normalized_text, word_offsets = words.spaced()
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    shingle_starts = concat_ranges(words.bounds[:-1], shingle_counts)
    row_ids = segment_ids(shingle_counts)
    votes = np.zeros((len(texts), _BITS), np.int64)
    for offset in range(0, len(shingle_starts), _SHINGLE_BATCH_SIZE):
        batch_starts, batch_rows = (
            shingle_starts[offset : offset + _SHINGLE_BATCH_SIZE],
            row_ids[offset : offset + _SHINGLE_BATCH_SIZE],
        )
        end_offsets = (
            word_offsets[
                np.minimum(batch_starts + shingle_words, words.bounds[1:][batch_rows])
            ]
            - 1
        )
        shingles = [
            normalized_text[start:end]
            for start, end in zip(
                word_offsets[batch_starts].tolist(), end_offsets.tolist()
            )
        ]
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)),
            "<u8",
            len(shingles),
        )
        votes[batch_rows[0] : batch_rows[-1] + 1] += _bit_counts(
            hashes, batch_rows - batch_rows[0]
        )
    return pa.array(
        np.packbits(2 * votes > shingle_counts[:, None], bitorder="little").view("<i8")
    )


def _bit_counts(hashes: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
    """Count how many hashes have each bit set, for every row from 0 to `row_ids[-1]`."""
    bin_offsets = 256 * row_ids
    num_bins = 256 * (row_ids[-1] + 1)
    histograms = (
        np.bincount(bin_offsets + byte, minlength=num_bins)
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    )
    return np.hstack([counts.reshape(-1, 256) @ _BITS_OF_BYTE for counts in histograms])


def _join_signatures(
    entries: pa.Table, variant_masks: np.ndarray, max_distance: int
) -> pa.Table:
    """Sort-merge self-join on signature and tile, and return a spanning forest of the pairs within `max_distance`."""
    fingerprints, tiles = (
        entries[name].to_numpy().view(np.uint64) for name in ("fingerprint", "tile")
    )
    masks = variant_masks[entries["wildcard"].to_numpy()]
    join_keys, fingerprints = _refine_buckets(
        mix_bits(mix_bits(mix_bits(masks) + tiles) ^ (fingerprints & masks)),
        fingerprints,
        max_distance,
    )
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    bucket_offsets = run_offsets(join_keys)
    left = np.arange(len(join_keys))
    remaining_in_bucket = (
        np.repeat(bucket_offsets[1:], np.diff(bucket_offsets)) - left - 1
    )
    for gap in count(1):
        left = left[remaining_in_bucket[left] >= gap]
        if not len(left):
            break
        matched = left[
            np.bitwise_count(fingerprints[left] ^ fingerprints[left + gap])
            <= max_distance
        ]
        roots = _union_sets(roots, node_ids[matched], node_ids[matched + gap])
    is_child = roots != np.arange(len(nodes))
    return pa.table(
        {
            "one": nodes[is_child].view(np.int64),
            "other": nodes[roots[is_child]].view(np.int64),
        }
    )


def _refine_buckets(
    join_keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Drop singleton buckets, split large ones by extending their join key, and return the entries sorted by key.

    With billions of documents, every signature has random collisions. A matching pair also agrees exactly on one
    of any `max_distance + 1` disjoint bands of bits, so extending the key with each band in turn loses no matches.
    """
    order = np.argsort(join_keys)
    sizes = np.diff(run_offsets(join_keys[order]))
    sizes = np.repeat(sizes, sizes)
    small_bucket_rows = order[(sizes > 1) & (sizes <= _MAX_PAIRWISE_ENTRIES)]
    large_bucket_rows = order[sizes > _MAX_PAIRWISE_ENTRIES]
    num_bands = max_distance + 1
    band_masks = [
        np.uint64(sum(1 << bit for bit in range(band, _BITS, num_bands)))
        for band in range(num_bands)
    ]
    join_keys = np.concatenate(
        [
            join_keys[small_bucket_rows],
            *[
                mix_bits(join_keys[large_bucket_rows] + mask)
                ^ (fingerprints[large_bucket_rows] & mask)
                for mask in band_masks
            ],
        ]
    )
    order = np.argsort(join_keys)
    return (
        join_keys[order],
        fingerprints[
            np.concatenate([small_bucket_rows, *[large_bucket_rows] * num_bands])[order]
        ],
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find on the (`left`, `right`) pairs and return each node's root, the smallest member of its set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
    return roots
