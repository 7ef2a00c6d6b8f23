import random
from collections import Counter

import pytest

from callscope.crosscheck import build_duckdb_sql
from callscope.llm import parcels, queries
from callscope.llm.substring_dedup import (
    level_lengths,
    remove_repeated_passages,
    profile_repeat_lengths,
)
from tests.comparing import assert_matches_sql, sort_rows, rows_of
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    split,
    with_edge_case_rows,
)


def brute_force_deduplicate(rows, window):
    tokenized_texts = [split(text) for _, text in rows]
    window_counts = Counter(
        tuple(words[i : i + window])
        for words in tokenized_texts
        for i in range(len(words) - window + 1)
    )
    for (doc_id, _), words in zip(rows, tokenized_texts):
        starts = [
            i
            for i in range(len(words) - window + 1)
            if window_counts[tuple(words[i : i + window])] > 1
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        yield doc_id, " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        ), len(words), len(removed_positions)


@pytest.mark.parametrize("window", [35, 3])
def test_removes_exactly_the_words_in_repeated_windows(spark, monkeypatch, window):
    monkeypatch.setattr(parcels, "BLOCK_BYTES", 2_000)
    rng = random.Random(2)
    passages = [
        generate_text(rng, word_count) for word_count in (9, 18, 34, 35, 36, 80)
    ]
    texts = [
        " ".join(
            rng.choice([*passages, *[generate_text(rng, 30)] * 9]) for _ in range(3)
        )
        for _ in range(40)
    ]
    intra_doc_repeat = generate_text(rng, 40)
    texts += [
        f"{intra_doc_repeat} between {intra_doc_repeat}",
        "la " * 35,
        "lu " * 36,
        f"{generate_text(rng, 70_000)} {passages[-1]}",
    ]
    rows = with_edge_case_rows(texts)
    actual = rows_of(
        remove_repeated_passages(create_documents_df(spark, rows), window),
        "doc_id",
        "text",
        "n_words",
        "n_removed",
    )
    assert sort_rows(
        (doc_id, " ".join(split(text)), *counts) for doc_id, text, *counts in actual
    ) == sort_rows(brute_force_deduplicate(rows, window))


def test_profile_doubles_window_length_until_no_repeats_remain(spark):
    rng = random.Random(4)
    passages = [generate_text(rng, word_count) for word_count in (13, 14, 27, 28, 60)]
    rows = with_edge_case_rows(
        [
            f"{generate_text(rng, 5)} {passage} {generate_text(rng, 5)}"
            for passage in passages * 2
        ]
    )
    expected = [
        (doc_id, window, removed_count)
        for window in (14, 28, 56, 112, 224)
        for doc_id, _, _, removed_count in brute_force_deduplicate(rows, window)
        if removed_count
    ]
    assert {window for _, window, _ in expected} == {14, 28, 56}
    assert rows_of(
        profile_repeat_lengths(create_documents_df(spark, rows), 14)
    ) == sort_rows(expected)
    assert rows_of(profile_repeat_lengths(create_documents_df(spark, []))) == []


def test_windows_do_not_cross_document_boundaries(spark):
    rng = random.Random(3)
    halves = [generate_text(rng, 18), generate_text(rng, 18)]
    deduplicated_df = remove_repeated_passages(
        create_documents_df(spark, list(enumerate(halves * 3)), partitions=1)
    )
    assert rows_of(deduplicated_df, "n_removed") == [(0,)] * 6


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "Title\n\na b c\tend\n"), (2, "a  b\nc"), (3, None)]
    deduplicated_df = remove_repeated_passages(create_documents_df(spark, rows), 3)
    assert sorted(
        (row.doc_id, row.text, [tuple(span) for span in row.removed_spans])
        for row in deduplicated_df.collect()
    ) == [
        (1, "Title\n\nend\n", [(1, 4)]),
        (2, "", [(0, 3)]),
        (3, None, []),
    ]


def test_level_lengths_double_up_to_window_length():
    assert [level_lengths(window) for window in (1, 35, 50)] == [
        [1],
        [9, 18, 35],
        [7, 13, 25, 50],
    ]


def test_repeated_passage_removal_matches_duckdb_sql(spark, data_dir):
    source = str(data_dir / "sf0.001")
    assert_matches_sql(
        queries.repeated_passage_removal(spark, source),
        source,
        build_duckdb_sql("repeated_passage_removal"),
    )
