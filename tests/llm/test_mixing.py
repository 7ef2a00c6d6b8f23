import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from callscope.errors import SettingError
from callscope.llm import mixing, topics
from callscope.llm.mixing import calibrate_sampling_rates, mix_documents
from callscope.llm.topics import train_topic_model
from callscope.llm.words import LOWER_CASE_UNPUNCTUATED, TokenizedTexts
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpora import create_documents_df, generate_text, with_edge_case_rows


def create_cells_df(spark, token_counts):
    return spark.createDataFrame(
        [(list(cell), count) for cell, count in token_counts.items()],
        ["cell", "n_tokens"],
    )


def compute_marginal_distribution(weights, dimension):
    totals = Counter()
    for cell, weight in weights:
        totals[cell[dimension]] += weight
    return {
        category: total / sum(totals.values()) for category, total in totals.items()
    }


def test_raking_matches_target_marginals_and_preserves_odds_ratios(spark):
    rng = random.Random(21)
    token_counts = {cell: rng.randint(100, 900) for cell in product("abc", "xy", "01")}
    targets = [{"a": 2, "b": 1, "c": 1}, {"x": 0.3, "y": 0.7}, 0.0]
    rates = {
        tuple(row.cell): row.rate
        for row in calibrate_sampling_rates(
            create_cells_df(spark, token_counts), targets, 0.2
        ).collect()
    }
    raked = [(cell, count * rates[cell]) for cell, count in token_counts.items()]
    assert sum(weight for _, weight in raked) == pytest.approx(
        0.2 * sum(token_counts.values())
    )
    marginals = (
        compute_marginal_distribution(raked, 0)
        | compute_marginal_distribution(raked, 1)
        | compute_marginal_distribution(raked, 2)
    )
    assert marginals == pytest.approx(
        {"a": 0.5, "b": 0.25, "c": 0.25, "x": 0.3, "y": 0.7, "0": 0.5, "1": 0.5},
        abs=1e-4,
    )
    assert rates["a", "x", "0"] * rates["b", "y", "0"] == pytest.approx(
        rates["a", "y", "0"] * rates["b", "x", "0"]
    )


def test_distributed_calibration_matches_local_calibration(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SWEEPS", 3)
    cells_df = create_cells_df(
        spark, {"ax": 900, "ay": 100, "bx": 30, "by": 50, "cy": 0, "dx": 10}
    )
    targets = [{"a": 1, "b": 1, "c": 1}, 0.5]
    assert_same_rows(
        rows_of(calibrate_sampling_rates(cells_df, targets, max_local_cells=2)),
        rows_of(calibrate_sampling_rates(cells_df, targets)),
    )


def test_small_category_is_upsampled_only_when_max_epochs_allows(spark, caplog):
    rows = [
        (doc_id, "some words here", "aa", "big" if doc_id else None)
        for doc_id in range(100)
    ]
    targets = {"source": {"big": 0, None: 1}}
    assert rows_of(
        mix_documents(create_documents_df(spark, rows), targets, 0.03).select(
            "row.doc_id"
        )
    ) == [(0,)]
    assert "allow only 3 of 9 tokens" in caplog.text
    upsampled_df = mix_documents(
        create_documents_df(spark, rows), targets, 0.03, max_epochs=4
    )
    assert rows_of(upsampled_df.select("row.doc_id")) == [(0,)] * 3


def test_sample_matches_targets_regardless_of_partitioning(spark):
    rng, rows = random.Random(22), []
    for doc_id in range(6_000):
        source = rng.choice(["web"] * 4 + ["books", "news"])
        language = "bb" if rng.random() < (0.6 if source == "news" else 0.25) else "aa"
        rows.append(
            (
                doc_id,
                generate_text(rng, 45 if source == "books" else 25, language),
                language,
                source,
            )
        )
    rows += with_edge_case_rows([])
    targets = {"source": {"web": 2, "books": 1, "news": 1}, "lang": {"aa": 1, "bb": 1}}
    targets["topic"] = dict.fromkeys(range(8), 1)
    samples = (
        mix_documents(create_documents_df(spark, rows, num_partitions), targets, 0.35)
        for num_partitions in (1, 4)
    )
    single_partition_rows, multi_partition_rows = (
        rows_of(df.select("row.source", "row.lang", "topic", "n_tokens"))
        for df in samples
    )
    assert single_partition_rows == multi_partition_rows
    weights = [(row[:3], row[3]) for row in single_partition_rows]
    expected = {
        "web": 0.5,
        "books": 0.25,
        "news": 0.25,
        "aa": 0.5,
        "bb": 0.5,
    } | dict.fromkeys(range(8), 1 / 8)
    assert compute_marginal_distribution(weights, 0) | compute_marginal_distribution(
        weights, 1
    ) | compute_marginal_distribution(weights, 2) == pytest.approx(expected, abs=0.03)


def test_topic_model_clusters_by_subject_not_language(spark):
    rng = random.Random(23)
    vocabularies = [
        [f"{subject}{i}" for i in range(12)] for subject in ("planet", "kitchen")
    ]
    rows = [
        (
            doc_id,
            f"{generate_text(rng, 40, language)} {' '.join(rng.choices(vocabularies[doc_id % 2], k=30))}",
            language,
        )
        for doc_id, language in enumerate(["aa", "aa", "cc", "cc"] * 50)
    ]
    df = create_documents_df(spark, rows)
    assignments_df = df.select(
        df.doc_id % 2, train_topic_model(df, topics=2).describe()["topic"]
    )
    assert set(map(tuple, assignments_df.collect())) in (
        {(0, 0), (1, 1)},
        {(0, 1), (1, 0)},
    )


def test_language_means_and_centroids_use_all_documents(spark):
    rng = random.Random(24)
    languages = ["aa"] * 8_000 + [None] * 20 + [f"rare-{i}" for i in range(20)] * 2
    texts = [None, *(generate_text(rng, 30) for _ in languages[1:])]
    model = train_topic_model(
        create_documents_df(spark, list(zip(range(len(texts)), texts, languages))),
        topics=3,
    )

    vectors = topics._vectorize(
        TokenizedTexts(pa.array(texts), LOWER_CASE_UNPUNCTUATED)
    )
    labels = np.array(languages)
    means = {
        language: vectors[labels == language].mean(axis=0)
        for language in set(languages)
    }
    assert model.language_means.keys() == means.keys()
    assert all(
        model.language_means[language] == pytest.approx(means[language], abs=1e-6)
        for language in means
    )
    centred = (vectors - [means[language] for language in languages])[
        vectors.any(axis=1)
    ]
    centroids = topics._l2_normalize(
        np.random.default_rng(0).normal(size=model.centres.shape)
    )
    for _ in range(topics._KMEANS_ITERATIONS):
        np.add.at(centroids, (centred @ centroids.T).argmax(axis=1), centred)
        centroids = topics._l2_normalize(centroids)
    assert model.centres == pytest.approx(centroids, abs=1e-5)


def test_rejects_negative_weights(spark):
    with pytest.raises(SettingError, match="negative"):
        calibrate_sampling_rates(create_cells_df(spark, {"a": 1}), [{"a": -1}])
