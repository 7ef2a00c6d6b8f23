"""Language identification using prediction by partial matching (PPM).

Each language has a byte-level context tree. A byte is encoded in the longest matching context. If it was never
observed in that context, the model encodes an escape and backs off to the next shorter context, excluding the
bytes already ruled out (method C with exclusion, Moffat 1990). The models are not updated during scoring, and
the predicted language is the one with the shortest code length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callscope.errors import SettingError
from callscope.llm.arrays import (
    lengths_to_offsets,
    search_sorted_keys,
    segment_ids,
    run_offsets,
)
from callscope.llm.corpus import broadcast_model, deterministic_rand, text_bytes
from callscope.llm.words import as_bytes, chunks, map_texts

UNDETERMINED = "und"
ORDER = 4
MAX_ORDER = 5
MAX_LANGUAGES = 1_000
SAMPLE_BYTES = 8 << 20
MIN_SCORE = 0.65

_SLICE_BYTES = 2 << 20
# Pads the context at the start of a text. This byte never occurs in valid UTF-8.
_PADDING = 0xFF


@dataclass(frozen=True)
class _TreeLevel:
    """One level of a context tree, stored as sorted keys and their costs in bits.

    An n-gram packs a context and its next byte into a little-endian integer, so a right shift drops the oldest byte.
    """

    grams: np.ndarray
    byte_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


class ContextTree:
    """Static PPM model for one language, built from its sorted highest-order n-grams and their counts.

    An escape excludes exactly the bytes observed in the escaped context. The bits this saves in the shorter
    context can therefore be precomputed and are included in the escape cost.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self._depths: list[_TreeLevel] = []
        prev_ngrams = np.zeros(1, np.uint64)
        prev_probs = np.array([1 / 256])
        for depth in range(order + 1):
            run_starts = run_offsets(truncated := ngrams >> 8 * (order - depth))[:-1]
            level_ngrams = truncated[run_starts]
            level_counts = np.add.reduceat(counts, run_starts)
            contexts, context_ids = np.unique(
                _context_of(level_ngrams, depth), return_inverse=True
            )
            num_successors = np.bincount(context_ids)
            totals = np.bincount(context_ids, level_counts) + num_successors
            excluded_mass = np.bincount(
                context_ids, prev_probs[np.searchsorted(prev_ngrams, level_ngrams >> 8)]
            )
            probs = level_counts / totals[context_ids]
            escape_probs = num_successors / totals / (1 - excluded_mass)
            self._depths.append(
                _TreeLevel(
                    level_ngrams, -np.log2(probs), contexts, -np.log2(escape_probs)
                )
            )
            prev_ngrams, prev_probs = level_ngrams, probs

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of the last byte of each n-gram."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for depth, level in reversed(list(enumerate(self._depths))):
            matched, indices = search_sorted_keys(level.grams, ngrams)
            bits[pending[matched]] += level.byte_bits[indices]
            pending = pending[~matched]
            ngrams = ngrams[~matched]
            escaped, indices = search_sorted_keys(
                level.contexts, _context_of(ngrams, depth)
            )
            bits[pending[escaped]] += level.escape_bits[indices]
            ngrams = ngrams >> 8
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageModels:
    """One context tree per language, sorted by language name."""

    trees: dict[str, ContextTree]
    order: int

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return total code lengths in bits, with one row per text and one column per language."""
        lengths = np.zeros((len(texts), len(self.trees)))
        for ngrams, counts, row_indices in _iter_sorted_ngrams(texts, self.order):
            for lang_index, tree in enumerate(self.trees.values()):
                lengths[:, lang_index] += np.bincount(
                    row_indices, np.repeat(tree.bits(ngrams), counts), len(texts)
                )
        return lengths


def train_language_models(
    train_df: DataFrame, order: int = ORDER, sample_bytes: int = SAMPLE_BYTES
) -> LanguageModels:
    """Train PPM models with contexts of up to `order` bytes on the `text` and `lang` columns.

    Training uses a hash-based sample of distinct, untruncated texts. The `sample_bytes` budget is split evenly
    across languages, which bounds the data collected and broadcast. Rows with no language or no text are
    skipped, as are texts larger than the per-language budget.
    """
    if not 0 <= order <= MAX_ORDER:
        raise SettingError(f"order must lie between 0 and {MAX_ORDER}")
    ngram_counts = (
        _sample_training_texts(train_df, sample_bytes)
        .mapInArrow(
            partial(_count_ngrams, order), "lang STRING, gram BIGINT, count BIGINT"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
        .sort_by("gram")
    )
    trees = {}
    for language in sorted(ngram_counts["lang"].unique().to_pylist()):
        subset = ngram_counts.filter(pc.equal(ngram_counts["lang"], language))
        trees[language] = ContextTree(
            subset["gram"].to_numpy().view(np.uint64), subset["count"].to_numpy(), order
        )
    return LanguageModels(trees, order)


def identify_languages(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Predict each row's language from `text`, returning `doc_id`, `lang_pred`, `score` and `code_bits`.

    The score is the language's posterior probability given the code lengths and a uniform prior. Ties are broken
    by language name. If the text is null or has no letters, or no languages were trained, the result is `und` with
    score 0 and a null code length. Duplicate rows are preserved and other columns are ignored.
    """
    predictions_df = documents.select(
        "doc_id", _prediction_column(documents.sparkSession, models).alias("predicted")
    )
    return predictions_df.select("doc_id", "predicted.*")


def filter_by_language_score(
    documents: DataFrame, models: LanguageModels, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose language is identified with a score of at least `min_score`, preserving all columns."""
    prediction = _prediction_column(documents.sparkSession, models).alias("predicted")
    is_confident = (F.col("predicted.lang_pred") != UNDETERMINED) & (
        F.col("predicted.score") >= min_score
    )
    return (
        documents.select(F.struct("*").alias("row"), prediction)
        .filter(is_confident)
        .select("row.*")
    )


def _sample_training_texts(train_df: DataFrame, sample_bytes: int) -> DataFrame:
    texts_df = train_df.select(
        "lang",
        "text",
        text_bytes().alias("size"),
        deterministic_rand("text").alias("draw"),
    )
    texts_df = texts_df.filter("lang IS NOT NULL AND size > 0")
    lang_stats = (
        texts_df.groupBy("lang")
        .agg(F.approx_count_distinct("draw"), F.avg("size"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_stats) > MAX_LANGUAGES:
        raise SettingError(f"the column lang has more than {MAX_LANGUAGES} values")
    if not lang_stats:
        return texts_df.select("lang", "text")
    lang_budget = sample_bytes // len(lang_stats)
    # Pre-sample with headroom so the window below processes a small multiple of each budget, not the whole corpus.
    rates = {
        language: (2 * lang_budget / avg_size + 20) / max(count, 1)
        for language, count, avg_size in lang_stats
    }
    rate = F.map_from_arrays(F.lit(list(rates)), F.lit(list(rates.values())))[
        F.col("lang")
    ]
    sampled_df = texts_df.filter(
        (F.col("draw") < rate) & (F.col("size") <= lang_budget)
    ).distinct()
    running_bytes = F.sum("size").over(Window.partitionBy("lang").orderBy("draw"))
    return (
        sampled_df.withColumn("so_far", running_bytes)
        .filter(F.col("so_far") <= lang_budget)
        .select("lang", "text")
    )


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for ngrams, counts, _ in _iter_sorted_ngrams(
                batch["text"].filter(pc.equal(batch["lang"], lang)), order
            ):
                columns = {
                    "lang": pa.repeat(lang, len(ngrams)),
                    "gram": ngrams.view(np.int64),
                    "count": counts,
                }
                yield pa.record_batch(columns)


def _prediction_column(spark: SparkSession, models: LanguageModels) -> Column:
    schema = "struct<lang_pred: string, score: double, code_bits: double>"
    if not models.trees:
        return F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.lit(None)).cast(schema)
    bc_models = broadcast_model(spark, models)
    return map_texts(
        lambda texts: _predict(bc_models.value, texts),
        schema,
        "text",
        max_bytes=_SLICE_BYTES * 7 // 8,
    )


def _predict(models: LanguageModels, texts: pa.Array) -> pa.Array:
    lengths = models.code_lengths(texts)
    min_lengths = lengths.min(axis=1)
    has_letter = (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    languages = np.where(
        has_letter,
        np.array(list(models.trees), object)[lengths.argmin(axis=1)],
        UNDETERMINED,
    )
    scores = has_letter / np.exp2(min_lengths[:, None] - lengths).sum(axis=1)
    fields = [
        pa.array(languages, pa.string()),
        pa.array(scores),
        pa.array(min_lengths, mask=~has_letter),
    ]
    return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "code_bits"])


def _context_of(ngrams: np.ndarray, depth: int) -> np.ndarray:
    return ngrams & np.uint64((1 << 8 * depth) - 1)


def _iter_sorted_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each slice's distinct n-grams, their counts and the row index of every occurrence, sorted by n-gram.

    This lets callers score each n-gram once per slice and keeps working memory bounded for texts of any length.
    """
    index_bits = 64 - 8 * (order + 1)
    for row_slice in chunks(texts, _SLICE_BYTES):
        encoded = as_bytes(texts[row_slice])
        data = bytes([_PADDING] * order).join([b"", *encoded, bytes(8)])
        text_offsets = lengths_to_offsets([len(text) + order for text in encoded])
        windows = np.ndarray(text_offsets[-1], "<u8", data, strides=1)
        for start in range(0, len(windows), _SLICE_BYTES):
            packed = windows[start : start + _SLICE_BYTES] << index_bits
            packed |= segment_ids(
                np.diff(np.clip(text_offsets, start, start + _SLICE_BYTES))
            ).view(np.uint64)
            packed.sort()
            packed = packed[: np.searchsorted(packed, np.uint64(_PADDING << 56))]
            ngram_offsets = run_offsets(ngrams := packed >> index_bits)
            packed &= np.uint64((1 << index_bits) - 1)
            packed += np.uint64(row_slice.start)
            yield ngrams[ngram_offsets[:-1]], np.diff(ngram_offsets), packed.view(
                np.int64
            )
