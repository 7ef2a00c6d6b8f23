import random
from itertools import combinations

import pytest
import xxhash

from callscope.llm import queries
from callscope.llm.simhash import (
    drop_near_duplicates,
    simhash_fingerprint,
    build_similarity_edges,
)
from tests.comparing import sort_rows, rows_of
from tests.llm.corpora import (
    ascii_lower,
    create_documents_df,
    generate_text,
    split,
    with_edge_case_rows,
    write_tables,
)


def compute_simhash(text):
    words = split(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_fingerprints_and_components_match_brute_force(spark, tmp_path):
    rng = random.Random(17)
    originals = [generate_text(rng, 400, "bb") for _ in range(12)]
    texts = originals + [
        f"{rng.choice(originals)} {generate_text(rng, rng.randrange(12))}"
        for _ in range(40)
    ]
    rows = with_edge_case_rows(
        [
            *texts,
            originals[3].upper(),
            "A b",
            "a\n\nB",
            "a b c d e",
            generate_text(rng, 20_000),
        ]
    )
    fingerprints = [compute_simhash(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(set(fingerprints), 4)
    )
    assert any(len(component) > 1 for component in components.values())

    def get_min_doc_id(fingerprint):
        ids = [
            doc_id
            for (doc_id, _), other in zip(rows, fingerprints)
            if other in components[fingerprint] and doc_id is not None
        ]
        return min(ids, default=None)

    expected = [
        (doc_id, f"{fingerprint:016x}", get_min_doc_id(fingerprint))
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]
    assert rows_of(
        queries.simhash_components(spark, write_tables(tmp_path, documents=rows))
    ) == sort_rows(expected)


def test_bit_counts_accumulate_across_slices_of_long_texts(spark):
    rng = random.Random(20)
    rows = with_edge_case_rows(
        [
            generate_text(rng, word_count)
            for word_count in (3, 0, 32_770, 0, 2, 70_000, 0, 40)
        ]
    )
    actual = (
        create_documents_df(spark, rows, partitions=1)
        .select("doc_id", simhash_fingerprint("text"))
        .collect()
    )
    expected = [(doc_id, compute_simhash(text)) for doc_id, text in rows]
    assert sort_rows(
        (doc_id, value % 2**64) for doc_id, value in actual
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    ("distance", "tile_rows"), [(4, 20_000), (4, 40), (3, 200), (1, 40)]
)
def test_edges_preserve_components_and_stay_sparse_with_skewed_signatures(
    spark, distance, tile_rows
):
    rng = random.Random(18)

    def flip_bits(value, count, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, count))

    cluster_centre = rng.getrandbits(64)
    isolated_fingerprints = [rng.getrandbits(64) for _ in range(200)]
    fingerprints = {
        *isolated_fingerprints,
        *[
            flip_bits(value, rng.choice((distance, distance + 1)))
            for value in isolated_fingerprints
        ],
    }
    fingerprints |= {flip_bits(cluster_centre, rng.randrange(3)) for _ in range(700)}
    fingerprints |= {
        flip_bits(cluster_centre, rng.randrange(4, 9), range(21, 64))
        for _ in range(300)
    }
    signed_fingerprints = [value - (value >> 63 << 64) for value in fingerprints]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed_fingerprints], "fingerprint long"
    )
    edges = build_similarity_edges(
        fingerprints_df, len(signed_fingerprints), distance, tile_rows
    ).collect()
    pairs = find_near_duplicate_pairs(signed_fingerprints, distance)
    assert find_connected_components(
        signed_fingerprints, edges
    ) == find_connected_components(signed_fingerprints, pairs)
    assert distance < 4 or len(edges) < len(pairs) / 4


def test_deduplication_keeps_one_row_per_component_with_all_columns(spark):
    rng = random.Random(19)
    text = generate_text(rng, 3_000)
    other_text = generate_text(rng, 50)
    rows = [
        (5, text, "b"),
        (5, text, "a"),
        (5, text, "a"),
        (9, f"{text} more"),
        (None, text),
        (5, other_text),
    ]
    rows += [(7, None), (8, ""), (None, "alone"), (None, "alone")]
    documents_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    expected = [
        (5, text, "a"),
        (5, other_text, None),
        (7, None, None),
        (None, "alone", None),
    ]
    assert rows_of(deduplicated_df, "doc_id", "text", "lang", "row_key") == sort_rows(
        (*row, "extra") for row in expected
    )
