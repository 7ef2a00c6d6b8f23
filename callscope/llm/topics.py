"""Coarse topic labels and token counts per document, for data mixing when a corpus lacks this metadata."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.llm.arrays import segment_ids, run_offsets
from callscope.llm.corpus import small_arrow_batches
from callscope.llm.parcels import pack, unpack
from callscope.llm.words import LOWER_CASE_UNPUNCTUATED, TokenizedTexts, map_texts
from callscope.session import stage, temporary_stages

NUM_TOPICS = 8

_DIMENSIONS = 128
_MIN_WORD_BYTES = 5
_KMEANS_ITERATIONS = 15
# Vectors are summed in fixed point with this step size, so the sums are exact regardless of partitioning.
_SUM_STEP = 2.0**-24


@dataclass(frozen=True)
class TopicModel:
    """Topic centroids over feature-hashed content words, with document vectors mean-centred per language.

    Without the centring, documents would simply cluster by language.
    """

    language_means: dict[str | None, np.ndarray]
    centres: np.ndarray

    def describe(self) -> Column:
        """Return a struct of `topic` (null if no content words) and `n_tokens` (word count) from `text` and `lang`."""
        return map_texts(
            self._describe, "struct<topic: int, n_tokens: long>", "text", "lang"
        )

    def _describe(self, texts: pa.Array, languages: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts, LOWER_CASE_UNPUNCTUATED)
        vectors = _vectorize(words)
        topics = _nearest_centroid(
            _subtract_language_means(
                vectors, languages.to_pylist(), self.language_means
            ),
            self.centres,
        )
        topics = pa.array(topics, pa.int32(), mask=~vectors.any(axis=1))
        return pa.record_batch(
            {"topic": topics, "n_tokens": words.counts}
        ).to_struct_array()


def train_topic_model(documents: DataFrame, topics: int = NUM_TOPICS) -> TopicModel:
    """Fit per-language means and spherical k-means on the full text of every document.

    The texts are read once and their word counts are staged. The means and each k-means iteration are Spark
    aggregations over the staged counts.
    """
    spark = documents.sparkSession
    with temporary_stages(spark), small_arrow_batches(spark):
        word_counts = stage(
            documents.select(
                "lang", map_texts(_pack_word_counts, "binary", "text").alias("counts")
            )
        )
        language_totals = _sum_vectors_by_key(
            word_counts,
            _key_by_language,
            word_counts.schema["lang"].dataType.simpleString(),
        )
        means = {
            language: vector_sum / count
            for language, (vector_sum, count) in language_totals.items()
        }
        centres = _l2_normalize(
            np.random.default_rng(0).normal(size=(topics, _DIMENSIONS))
        )
        for _ in range(_KMEANS_ITERATIONS):
            for topic, (vector_sum, _count) in _sum_vectors_by_key(
                word_counts, partial(_key_by_topic, means, centres), "bigint"
            ).items():
                centres[topic] += vector_sum
            centres = _l2_normalize(centres)
    return TopicModel(means, centres)


def _sum_vectors_by_key(
    word_counts: DataFrame, assign_keys: Callable, key_type: str
) -> dict:
    """Return the vector sum and row count per key, over the keys and vectors produced by `assign_keys`."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, vectors = assign_keys(
                batch["lang"],
                _l2_normalize(unpack(batch["counts"], (np.int32, _DIMENSIONS))),
            )
            codes = keys.dictionary_encode(null_encoding="encode").indices.to_numpy()
            order = np.argsort(codes)
            group_offsets = run_offsets(codes[order])
            sums = np.add.reduceat(
                np.rint(vectors[order] / _SUM_STEP).astype(np.int64), group_offsets[:-1]
            )
            sums = pa.array(
                np.column_stack([sums, np.diff(group_offsets)]).tolist(),
                pa.list_(pa.int64()),
            )
            yield pa.record_batch(
                {"key": keys.take(order[group_offsets[:-1]]), "sums": sums}
            )

    partial_sums = word_counts.mapInArrow(
        compute_partial_sums, f"key {key_type}, sums ARRAY<BIGINT>"
    ).select("key", F.posexplode("sums"))
    totals = {}
    for key, pos, total in partial_sums.groupBy("key", "pos").sum("col").collect():
        totals.setdefault(key, np.zeros(_DIMENSIONS + 1))[pos] = total
    return {key: (sums[:-1] * _SUM_STEP, sums[-1]) for key, sums in totals.items()}


def _key_by_language(
    languages: pa.Array, vectors: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    return languages, vectors


def _key_by_topic(
    means: dict, centres: np.ndarray, languages: pa.Array, vectors: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    centred = _subtract_language_means(vectors, languages.to_pylist(), means)[
        vectors.any(axis=1)
    ]
    return pa.array(_nearest_centroid(centred, centres)), centred


def _hashed_word_counts(words: TokenizedTexts) -> np.ndarray:
    is_content_word = words.ends - words.starts >= _MIN_WORD_BYTES
    hashes = words.hashes()[is_content_word].view(np.int64)
    flat_indices = segment_ids(words.counts)[is_content_word] * _DIMENSIONS + (
        hashes & (_DIMENSIONS - 1)
    )
    return np.bincount(
        flat_indices, np.sign(hashes), len(words.counts) * _DIMENSIONS
    ).reshape(-1, _DIMENSIONS)


def _vectorize(words: TokenizedTexts) -> np.ndarray:
    return _l2_normalize(_hashed_word_counts(words))


def _pack_word_counts(texts: pa.Array) -> pa.Array:
    return pack(
        _hashed_word_counts(TokenizedTexts(texts, LOWER_CASE_UNPUNCTUATED)).astype(
            np.int32
        ),
        np.arange(len(texts) + 1),
    )


def _subtract_language_means(
    vectors: np.ndarray, languages: list, means: dict
) -> np.ndarray:
    default_mean = np.zeros(_DIMENSIONS)
    return vectors - np.reshape(
        [means.get(language, default_mean) for language in languages], vectors.shape
    )


def _nearest_centroid(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.einsum("nd,kd->nk", vectors, centres).argmax(axis=1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
