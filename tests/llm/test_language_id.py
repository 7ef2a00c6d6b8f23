import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from callscope.llm import language_id, queries
from callscope.llm.corpus import read_table
from callscope.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_language_models,
)
from tests.comparing import rows_of
from tests.llm.corpora import (
    SYLLABLES,
    create_documents_df,
    generate_text,
    with_edge_case_rows,
    write_tables,
)


def contexts(text, order):
    padded = b"\xff" * order + text.encode()
    return [
        (padded[pos - order : pos], padded[pos]) for pos in range(order, len(padded))
    ]


def compute_ppm_code_length(training_texts, text, order):
    """Compute the code length in bits using PPM method C with exclusion, one byte and one context at a time."""
    context_counts, bits = defaultdict(Counter), 0.0
    for context, byte in (
        pair
        for training_text in training_texts
        for pair in contexts(training_text, order)
    ):
        for start in range(order + 1):
            context_counts[context[start:]][byte] += 1
    for context, byte in contexts(text, order):
        excluded = set()
        for byte_counts in filter(
            None, (context_counts.get(context[start:]) for start in range(order + 1))
        ):
            total = sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            bits -= math.log2((byte_counts[byte] or len(byte_counts)) / total)
            if byte_counts[byte]:
                break
            excluded |= byte_counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(9)
    return [
        (doc_id, generate_text(rng, 60, language), language)
        for doc_id, language in enumerate([*SYLLABLES] * 15)
    ]


@pytest.mark.parametrize("order", [0, 4, 5])
def test_code_lengths_match_reference_ppm(spark, labelled, monkeypatch, order):
    models = train_language_models(create_documents_df(spark, labelled), order)
    rng = random.Random(10)
    monkeypatch.setattr(language_id, "_SLICE_BYTES", 100)
    texts = [
        "",
        "k",
        "🦊 unseen",
        *[generate_text(rng, 50, language) for language in SYLLABLES],
        "ka",
    ]
    for text, lengths in zip(texts, models.code_lengths(pa.array(texts))):
        expected = [
            compute_ppm_code_length(
                [row[1] for row in labelled if row[2] == language], text, order
            )
            for language in SYLLABLES
        ]
        assert lengths.tolist() == pytest.approx(expected)


def test_identify_languages_handles_edge_case_rows(spark, labelled):
    rng = random.Random(11)
    mixed_language_text = (
        generate_text(rng, 2_000, "aa") + " " + generate_text(rng, 20_000, "bb")
    )
    rows = with_edge_case_rows([generate_text(rng, 30, "cc"), mixed_language_text])
    models = train_language_models(
        create_documents_df(
            spark, [*labelled, (99, None, "dd"), (98, "", "dd"), (97, "zz", None)]
        )
    )
    predictions = rows_of(
        identify_languages(create_documents_df(spark, rows), models),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert len(predictions) == len(rows)
    assert predictions.count((0, "cc", 1.0)) == 2 and (1, "bb", 1.0) in predictions
    assert [
        doc_id for doc_id, *prediction in predictions if prediction == ["und", 0.0]
    ] == [None, 2, 3, 4, 6]
    assert all(
        language in SYLLABLES and 1 / 3 <= score <= 1
        for _, language, score in predictions
        if language != "und"
    )


def test_tied_prediction_uses_first_language_alphabetically_and_is_filtered_out(spark):
    same_text_df = create_documents_df(
        spark, [(1, "same text", "zz"), (2, "same text", "yy")]
    )
    models = train_language_models(same_text_df)
    assert (
        rows_of(identify_languages(same_text_df, models), "lang_pred", "score")
        == [("yy", 0.5)] * 2
    )
    assert filter_by_language_score(same_text_df, models).count() == 0


def test_language_is_undetermined_without_training_labels(spark):
    unlabelled_df = create_documents_df(spark, [(1, "some text")])
    assert rows_of(
        identify_languages(unlabelled_df, train_language_models(unlabelled_df))
    ) == [(1, "und", 0.0, None)]


def test_training_sample_is_bounded_and_includes_rare_language(spark):
    rng = random.Random(12)
    rows = [(doc_id, generate_text(rng, 40), "aa") for doc_id in range(2_000)] + [
        (-1, generate_text(rng, 40, "bb"), "bb")
    ]
    sample = language_id._sample_training_texts(
        create_documents_df(spark, rows), 10_000
    ).collect()
    assert (
        4_000
        < sum(len(row.text.encode()) for row in sample if row.lang == "aa")
        <= 5_000
    )
    assert [row.text for row in sample if row.lang == "bb"] == [rows[-1][1]]


def test_holdout_accuracy_exceeds_threshold(spark, data_dir):
    source = str(data_dir / "sf0.01")
    predictions_df = queries.document_languages(spark, source).join(
        read_table(spark, source, "documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.93
    )


def test_holdout_labels_do_not_leak_into_training(spark, labelled, tmp_path):
    baseline = rows_of(
        queries.document_languages(spark, write_tables(tmp_path, documents=labelled))
    )
    relabelled = [
        (*row[:2], "leak" if is_holdout else row[2])
        for row, (_, is_holdout, *_) in zip(labelled, baseline)
    ]
    assert relabelled != labelled
    assert (
        rows_of(
            queries.document_languages(
                spark, write_tables(tmp_path, documents=relabelled)
            )
        )
        == baseline
    )
