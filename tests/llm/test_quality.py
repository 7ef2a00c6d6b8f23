import math
import random
import re
from collections import Counter, defaultdict

import pytest

from callscope.llm import parcels
from callscope.llm.corpus import row_key
from callscope.llm.kneser_ney import compute_log_perplexities, train_ngram_model
from callscope.llm.quality import (
    STATISTIC_COLUMNS,
    evaluate_quality,
    compute_perplexity_bands,
)
from tests.comparing import sort_rows, rows_of
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    split,
    with_edge_case_rows,
)


class ReferenceKneserNeyModel:
    """Pure-Python reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order, keep_singletons):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(ngram[1:] for ngram in self.counts[n + 1])
        self.discounts = {}
        self.followers = defaultdict(list)
        for n, counts in self.counts.items():
            count_freqs = Counter(counts.values())
            self.discounts[n] = [0, 0.5, 1, 1.5]
            if all(count_freqs[k] for k in (1, 2, 3, 4)):
                estimated = [
                    k
                    - (k + 1)
                    * count_freqs[1]
                    / (count_freqs[1] + 2 * count_freqs[2])
                    * count_freqs[k + 1]
                    / count_freqs[k]
                    for k in (1, 2, 3)
                ]
                self.discounts[n] = (
                    [0, *estimated] if min(estimated) > 0 else self.discounts[n]
                )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]].append(count)
        if not keep_singletons:
            self.discounts[order][1] = 1

    def grams(self, text):
        tokens = [None] * (self.order - 1) + split(text) + [None] * (self.order - 1)
        return list(zip(*[tokens[offset:] for offset in range(self.order)]))

    def chance(self, ngram):
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        successor_counts = self.followers[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        count = self.counts[len(ngram)][ngram]
        if not successor_counts:
            return self.chance(ngram[1:])
        backoff_mass = sum(
            discounts[min(successor_count, 3)] for successor_count in successor_counts
        )
        return (
            count - discounts[min(count, 3)] + backoff_mass * self.chance(ngram[1:])
        ) / sum(successor_counts)

    def log_perplexity(self, text):
        return -sum(math.log(self.chance(ngram)) for ngram in self.grams(text)) / len(
            self.grams(text)
        )


@pytest.mark.parametrize(
    ("order", "keep_singletons", "waves", "head"), [(2, False, 2, 50), (3, True, 1, 0)]
)
def test_perplexities_match_reference_model(
    spark, monkeypatch, order, keep_singletons, waves, head
):
    monkeypatch.setattr(parcels, "BLOCK_BYTES", 3_000)
    rng = random.Random(4)
    training_rows = with_edge_case_rows(
        [generate_text(rng, rng.randrange(200)) for _ in range(50)]
    )
    reference_model = ReferenceKneserNeyModel(
        [text for _, text in training_rows], order, keep_singletons
    )
    vocabulary = [*reference_model.counts[1], ("never seen",)]
    assert sum(
        reference_model.chance(("ka", "ka")[1 - order :] + word) for word in vocabulary
    ) == pytest.approx(1)

    model = train_ngram_model(
        create_documents_df(spark, training_rows), order, keep_singletons, waves
    )
    documents_df = create_documents_df(
        spark,
        [
            *training_rows,
            (900, generate_text(rng, 80)),
            (901, generate_text(rng, 80, "cc")),
        ],
    )
    actual = (
        documents_df.select("text", row_key())
        .join(compute_log_perplexities(documents_df, model, head), "row_key")
        .collect()
    )
    assert len(actual) == len(training_rows) + 2
    for row in actual:
        assert row.log_perplexity == pytest.approx(
            reference_model.log_perplexity(row.text), abs=1e-3
        )


def compute_text_statistics(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    counts = (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return *counts, len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)


def test_rejects_documents_outside_per_language_perplexity_band(spark):
    rng = random.Random(5)
    large_vocab = [f"w{i}" for i in range(3_000)]
    clean = [(1_000 + n, generate_text(rng, 120), "aa") for n in range(300)]
    clean += [
        (2_000 + n, " ".join(rng.choices(large_vocab, k=120)), None) for n in range(150)
    ]
    # Synthetic low-quality documents: one of random characters, one of only the most frequent words.
    gibberish = (3_000, " ".join(rng.randbytes(4).hex() for _ in range(120)), "aa")
    boilerplate = (
        3_001,
        " ".join(rng.choices(["ka", "lo", "mi", "tu", "ne", "sa"], k=50)),
        "aa",
    )
    edge_cases = with_edge_case_rows(
        [
            "a | b\n\na | b\n \na | b\r\n<é> #1",
            "x y z " * 30,
            generate_text(rng, 49),
            generate_text(rng, 20_000, "bb"),
        ]
    )
    rows = [
        *clean,
        gibberish,
        boilerplate,
        *[(*row, "odd") for row in edge_cases],
        (4_000, "short", "bandless"),
    ]
    result = evaluate_quality(create_documents_df(spark, rows)).toArrow()
    expected = [(doc_id, *compute_text_statistics(text)) for doc_id, text, _ in rows]
    assert rows_of(result, "doc_id", *STATISTIC_COLUMNS, "base_failed") == sort_rows(
        expected
    )

    by_id = {row["doc_id"]: row for row in result.to_pylist()}
    assert sum(by_id[doc_id]["kept"] for doc_id, *_ in clean) >= 0.98 * len(clean)
    assert all(row["kept"] is False for row in result.to_pylist() if row["base_failed"])
    too_high = by_id[3_000]
    too_low = by_id[3_001]
    large_vocab_doc = by_id[2_000]
    assert (
        not (too_high["kept"] or too_high["base_failed"])
        and too_high["perplexity"] > too_high["max_perplexity"]
    )
    assert (
        not (too_low["kept"] or too_low["base_failed"])
        and too_low["perplexity"] < too_low["min_perplexity"]
    )
    assert (
        large_vocab_doc["kept"]
        and large_vocab_doc["perplexity"] > too_high["max_perplexity"]
    )


def test_rejects_low_quality_documents_making_up_a_third_of_a_language(spark):
    rng = random.Random(6)
    clean = [
        (generate_text(rng, 120, language), language)
        for language in ("aa", "bb")
        for _ in range(200)
    ]
    # Synthetic low-quality data: two texts of the most frequent words (one heavily duplicated), plus random characters.
    common_word_texts = [
        " ".join(rng.choices(["ka", "lo", "mi", "tu", "ne", "sa"], k=50))
        for _ in range(20)
    ]
    duplicated_text, unique_text, *_ = (
        text for text in common_word_texts if not compute_text_statistics(text)[-1]
    )
    boilerplate = [(duplicated_text, "aa")] * 100 + [(unique_text, "aa")]
    gibberish = [
        (" ".join(rng.randbytes(4).hex() for _ in range(120)), "bb") for _ in range(100)
    ]
    rows = [
        (doc_id, *row) for doc_id, row in enumerate([*clean, *boilerplate, *gibberish])
    ]
    by_id = {
        row.doc_id: row
        for row in evaluate_quality(
            create_documents_df(spark, [*rows, rows[0]])
        ).collect()
    }
    results = [by_id[doc_id] for doc_id in range(len(rows))]
    assert not any(row.base_failed for row in results)
    assert all(
        not row.kept and row.perplexity < row.min_perplexity
        for row in results[len(clean) : -len(gibberish)]
    )
    assert all(
        not row.kept and row.perplexity > row.max_perplexity
        for row in results[-len(gibberish) :]
    )
    assert sum(row.kept for row in results[: len(clean)]) >= 0.98 * len(clean)

    reference_model = ReferenceKneserNeyModel({text for _, text, _ in rows}, 2, False)
    for doc_id, text, _ in (rows[0], rows[1], rows[len(clean)]):
        assert math.log(by_id[doc_id].perplexity) == pytest.approx(
            reference_model.log_perplexity(text), abs=1e-3
        )


def test_perplexity_bands_are_robust_to_outliers_and_duplicates(spark):
    rng = random.Random(7)
    clean = [(i, rng.gauss(4.5, 0.3)) for i in range(400)]
    low_outliers = [(1_000 + i, rng.uniform(0.5, 1.5)) for i in range(400)]
    high_outliers = [(2_000 + i, rng.uniform(8, 12)) for i in range(400)]
    noise_by_language = {
        "none": [],
        "low": low_outliers[:200],
        "high": high_outliers[:200],
        "both": low_outliers + high_outliers,
        "copies": clean[:1] * 5_000,
    }
    rows = [
        (language, *row)
        for language, noise in noise_by_language.items()
        for row in clean + noise
    ]
    bands_df = compute_perplexity_bands(
        spark.createDataFrame(
            rows, "lang string, text_hash long, log_perplexity double"
        )
    )
    first, *others = rows_of(bands_df, "low", "high")
    assert others == [first] * 4 and 3 < first[0] < 4 and 5 < first[1] < 6
