"""Quality filtering with cheap count-based heuristics followed by per-language perplexity bands.

The corpus is scored with an n-gram model trained on its distinct texts. Gibberish falls above its language's band,
and boilerplate or templated text falls below it. Exact duplicates affect neither the model nor the bands. Near
duplicates lower each other's perplexity, so the bands work best after deduplication.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    segment_ids,
    find_duplicates,
    window_hashes,
)
from callscope.llm.corpus import distinct_texts, row_key
from callscope.llm.kneser_ney import (
    NgramModel,
    compute_log_perplexities,
    train_ngram_model,
)
from callscope.llm.words import TokenizedTexts, map_texts
from callscope.operators.joins import lookup_join
from callscope.session import stage

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW_WORDS = 3
FENCE_MULTIPLIER = 3.5
BOILERPLATE_PERPLEXITY = 60

STATISTIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]

_SYMBOLS = b"#*$%&|<>"
# Whitespace and UTF-8 continuation bytes.
_NON_WORD_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))
# Distances in log-perplexity.
_BAND_STEP = 0.005
_INITIAL_RADIUS = 1.0
_MIN_SPREAD = 0.1


def evaluate_quality(
    documents: DataFrame,
    model: NgramModel | None = None,
    fence_multiplier: float = FENCE_MULTIPLIER,
    boilerplate_perplexity: float = BOILERPLATE_PERPLEXITY,
) -> DataFrame:
    """Return `doc_id`, `STATISTIC_COLUMNS`, `base_failed`, `kept`, `perplexity` and the band limits for each row.

    A document fails the base rules if it has fewer than `MIN_WORDS` words or more than `MAX_REPEAT_PERCENT` percent
    of them are in repeated windows. Otherwise it is kept if its perplexity is between the `min_perplexity` and
    `max_perplexity` of its `lang`, inclusive; see `compute_perplexity_bands`. If `model` is omitted, one is trained
    on all distinct texts.

    Null text has zero words and fails. Null and empty languages form one separate group. A language has no band if
    all its documents fail the base rules. Duplicate rows are preserved, ids may be null, and other columns are ignored.
    """
    perplexities_df = compute_log_perplexities(
        documents, model or train_ngram_model(distinct_texts(documents))
    )
    stats_df = documents.select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("lang"),
        row_key(),
        F.xxhash64("text").alias("text_hash"),
        text_statistics("text").alias("statistics"),
    ).select("doc_id", "lang", "row_key", "text_hash", "statistics.*")
    failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    scored_df = stage(
        lookup_join(
            stats_df.withColumn("base_failed", failed), perplexities_df, "row_key"
        ).drop("row_key")
    )
    bands_df = compute_perplexity_bands(
        scored_df.filter("NOT base_failed"), fence_multiplier, boilerplate_perplexity
    )
    return lookup_join(scored_df, stage(bands_df), "lang").selectExpr(
        "doc_id",
        *STATISTIC_COLUMNS,
        "base_failed",
        "NOT base_failed AND log_perplexity BETWEEN low AND high AS kept",
        "exp(log_perplexity) AS perplexity",
        "exp(low) AS min_perplexity",
        "exp(high) AS max_perplexity",
    )


def compute_perplexity_bands(
    df: DataFrame,
    fence_multiplier: float = FENCE_MULTIPLIER,
    boilerplate_perplexity: float = BOILERPLATE_PERPLEXITY,
) -> DataFrame:
    """Compute `low` and `high` bounds on `log_perplexity` per `lang` over all rows, deduplicated by `text_hash`.

    The outlier fences lie `fence_multiplier` spreads beyond the quartiles of the inliers, where the spread is the
    larger median-to-quartile distance. They are refitted iteratively, starting around the language's median.
    Outliers therefore do not affect the fit and any number of rows can fail, provided the median text is typical.

    A single near duplicate can push good prose far below the lower fence, so the lower bound is capped at
    `boilerplate_perplexity`. Perplexities are binned in steps of 0.5%, so the quantiles come from a small
    histogram regardless of corpus size.
    """

    def compute_band(hist: pa.Table) -> pa.Table:
        low, high = _compute_outlier_fences(
            hist["step"].to_numpy() * _BAND_STEP,
            hist["count"].to_numpy(),
            fence_multiplier,
        )
        return pa.table(
            {
                "lang": hist["lang"][:1],
                "low": [min(low, log_boilerplate_perplexity)],
                "high": [high],
            }
        )

    log_boilerplate_perplexity = np.log(boilerplate_perplexity)
    binned_df = df.select(
        "lang", "text_hash", F.round(F.col("log_perplexity") / _BAND_STEP).alias("step")
    ).distinct()
    histograms_df = binned_df.groupBy("lang", "step").count()
    return histograms_df.groupBy("lang").applyInArrow(
        compute_band, "lang STRING, low DOUBLE, high DOUBLE"
    )


def _compute_outlier_fences(
    values: np.ndarray, counts: np.ndarray, fence_multiplier: float
) -> tuple[float, float]:
    def compute_quartiles(low: float, high: float) -> np.ndarray:
        in_range = (values >= low) & (values <= high)
        return np.quantile(
            values[in_range],
            [0.25, 0.5, 0.75],
            weights=counts[in_range],
            method="inverted_cdf",
        )

    median = compute_quartiles(-np.inf, np.inf)[1]
    fences = (median - _INITIAL_RADIUS, median + _INITIAL_RADIUS)
    seen = set()
    while fences not in seen:
        seen.add(fences)
        q1, median, q3 = compute_quartiles(*fences)
        margin = (
            fence_multiplier * max(median - q1, q3 - median, _MIN_SPREAD) + _BAND_STEP
        )
        fences = q1 - margin, q3 + margin
    return fences


def text_statistics(text: Column | str) -> Column:
    """Return a struct of `STATISTIC_COLUMNS` computed over the full text.

    The fields count words, characters in words, common markup symbols, non-blank lines that duplicate an earlier
    line, and words covered by a window of `REPEAT_WINDOW_WORDS` words that occurs more than once in the text.
    """
    return map_texts(
        _compute_statistics,
        f"struct<{', '.join(f'{name}: long' for name in STATISTIC_COLUMNS)}>",
        text,
    )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts)
    columns = [
        words.counts,
        [len(text.translate(None, _NON_WORD_BYTES)) for text in words.texts],
        [len(text) - len(text.translate(None, _SYMBOLS)) for text in words.texts],
        [_count_duplicate_lines(text) for text in words.texts],
        _count_words_in_repeats(words),
    ]
    return pa.StructArray.from_arrays(
        [pa.array(column, pa.int64()) for column in columns], STATISTIC_COLUMNS
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _count_words_in_repeats(words: TokenizedTexts) -> np.ndarray:
    starts, counts = words.windows(REPEAT_WINDOW_WORDS)
    salted_hashes = (
        window_hashes(words.hashes(), REPEAT_WINDOW_WORDS)[starts]
        + segment_ids(counts).view(np.uint64) * HASH_MULTIPLIER
    )
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[
        starts[find_duplicates(salted_hashes)[0], None] + np.arange(REPEAT_WINDOW_WORDS)
    ] = True
    return np.diff(lengths_to_offsets(is_repeated)[words.bounds])
