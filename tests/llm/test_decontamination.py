import random
import re

import pytest

from callscope.crosscheck import build_duckdb_sql
from callscope.llm import decontamination, queries
from callscope.llm.corpus import TABLE_SCHEMAS
from callscope.llm.decontamination import drop_contaminated, find_contamination
from tests.comparing import assert_matches_sql, sort_rows, rows_of
from tests.llm.corpora import (
    ascii_lower,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_decontaminate(rows, items, window):
    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for pos in range(max(len(words) - window + 1, bool(words))):
            ngram_index.setdefault(tuple(words[pos : pos + window]), set()).add(item_id)
    for doc_id, text in rows:
        words = tokenize(text)
        spans = [
            (pos, pos + size)
            for size in set(map(len, ngram_index))
            for pos in range(len(words) - size + 1)
        ]
        spans = [
            (start, end)
            for start, end in spans
            if tuple(words[start:end]) in ngram_index
        ]
        matched_ids = {
            item
            for start, end in spans
            for item in ngram_index[tuple(words[start:end])]
        } - {None}
        yield doc_id, len(words), len(
            {pos for span in spans for pos in range(*span)}
        ), sorted(matched_ids)


def create_benchmark_df(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, TABLE_SCHEMAS["benchmark"])
    )


@pytest.mark.parametrize(
    ("window", "gram", "sieve_bits"), [(10, 6, 27), (10, 2, 6), (4, 4, 27)]
)
def test_find_contamination_matches_brute_force(
    spark, monkeypatch, window, gram, sieve_bits
):
    monkeypatch.setattr(decontamination, "_MAX_SIEVE_BITS", sieve_bits)
    rng = random.Random(20)
    items = [
        (item_id, generate_text(rng, rng.choice((3, 9, 10, 11, 40)), "bb"))
        for item_id in range(30)
    ]
    items += [
        (30, " ".join(rng.choices("xy", k=60))),
        (31, "ha " * 12),
        (32, "one"),
        (33, None),
        (34, "?!"),
    ]
    items += [items[0], (1, items[2][1]), (None, generate_text(rng, 12, "cc"))]

    def sample_excerpt():
        words = tokenize(rng.choice(items)[1])
        return rng.choice((" ", "-", ",\n")).join(
            words[rng.choice((0, 0, 1, 5)) :][: rng.choice((9, 10, 11, 99))]
        )

    texts = [
        f"{generate_text(rng, rng.randrange(9))} {sample_excerpt().title()} {sample_excerpt()}"
        for _ in range(150)
    ]
    texts += [
        " ".join(rng.choices("xy", k=300)),
        "ha " * 50,
        f"{generate_text(rng, 20_000)} {items[4][1]}",
    ]
    rows = with_edge_case_rows(texts)
    result_df = find_contamination(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, items),
        window,
        gram,
    )
    assert rows_of(result_df, "doc_id", "n_words", "n_hit", "item_ids") == sort_rows(
        brute_force_decontaminate(rows, items, window)
    )


def test_drops_only_contaminated_rows(spark):
    rows = [
        (1, "The secret: ANSWER!"),
        (1, "secret answers"),
        (None, "secret answer"),
        (None, None),
    ]
    documents_df = create_documents_df(spark, rows * 2)
    clean_df = drop_contaminated(
        documents_df, create_benchmark_df(spark, [(0, "secret answer")])
    )
    assert clean_df.dtypes == documents_df.dtypes
    assert (
        rows_of(clean_df, "doc_id", "text")
        == [(None, None)] * 2 + [(1, "secret answers")] * 2
    )
    assert drop_contaminated(documents_df, create_benchmark_df(spark, [])).count() == 8


def test_benchmark_overlap_matches_reference_sql(spark, data_dir):
    source = str(data_dir / "sf0.01")
    assert_matches_sql(
        queries.benchmark_overlap(spark, source),
        source,
        build_duckdb_sql("benchmark_overlap"),
    )
