"""Detect benchmark contamination in training documents by winnowing (Schleimer, Wilkerson and Aiken 2003).

Each sliding window of words is fingerprinted by its minimum-hash n-gram. The choice depends only on the window,
so a window shared by a document and a benchmark item has the same fingerprint in both. The two sides are joined
on fingerprint, and each candidate match is expanded to the full windows containing it. There are no false
negatives, and because the actual words are compared, hash collisions cause no false positives.

The expanded windows are also matched with an equi-join, so a phrase common to many items and many documents
does not produce a Cartesian product.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.errors import SettingError
from callscope.llm.arrays import run_offsets, window_hashes
from callscope.llm.corpus import row_key
from callscope.llm.words import LOWER_CASE_UNPUNCTUATED, TokenizedTexts, map_texts
from callscope.operators.joins import lookup_join
from callscope.session import stage, stage_with_metrics

WINDOW_WORDS = 10
GRAM_WORDS = 6

_MAX_SIEVE_BITS = 27
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_WINNOWED_SCHEMA = """struct<
    n_words: long, fingerprints: array<struct<hash: long, window: long, first: long, surroundings: array<string>>>>"""


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `hit_spans` and `item_ids` for every row of `documents`.

    Tokenization lowercases A to Z and treats ASCII punctuation as a separator. A word is a hit if it is part of a
    match with `window_words` consecutive words of a benchmark item (`item_id`, `text`), or with an entire shorter
    item. The spans are the matching windows, as sorted half-open ranges of word indices.

    Null or empty text on either side has no words and matches nothing. Item ids are deduplicated; an item with
    a null id contributes hits but is omitted from `item_ids`. Duplicate documents are preserved, and extra
    columns are ignored.
    """
    fingerprinted_docs, matches = _find_matching_windows(
        documents, benchmark, window_words, gram_words
    )
    matches_by_doc = matches.groupBy("row_key").agg(
        F.expr("sort_array(collect_set(struct(start, end))) AS hit_spans"),
        F.expr("sort_array(collect_set(item_id)) AS item_ids"),
    )
    hit_count_expr = """aggregate(
        hit_spans,
        named_struct('reach', 0L, 'words', 0L),
        (so_far, span) -> named_struct(
            'reach', greatest(so_far.reach, span.end),
            'words', so_far.words + greatest(span.end - greatest(span.start, so_far.reach), 0L))).words"""
    return lookup_join(
        fingerprinted_docs.drop("fingerprints"), matches_by_doc, "row_key"
    ).selectExpr(
        "doc_id",
        "n_words",
        f"coalesce({hit_count_expr}, 0L) AS n_hit",
        "coalesce(hit_spans, array()) AS hit_spans",
        "coalesce(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Return the rows for which `find_contamination` reports no hits, with all columns unchanged."""
    _, matches = _find_matching_windows(documents, benchmark, window_words, gram_words)
    keyed_docs = documents.select(row_key(), F.struct("*").alias("row"))
    return lookup_join(
        keyed_docs, stage(matches.select("row_key").distinct()), "row_key", "left_anti"
    ).select("row.*")


def _find_matching_windows(
    documents: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> tuple[DataFrame, DataFrame]:
    """Return the fingerprinted documents and the windows (`row_key`, `start`, `end`) that match each `item_id`."""
    if not 1 <= gram <= window:
        raise SettingError(
            "a gram needs at least one word, and no more than a window has"
        )
    winnowed = map_texts(
        lambda texts: _winnow_items(texts, window, gram), _WINNOWED_SCHEMA, "text"
    )
    item_fingerprints = benchmark.select("item_id", winnowed.alias("found")).selectExpr(
        "item_id", "inline(found.fingerprints)"
    )
    item_fingerprints, metrics = stage_with_metrics(
        item_fingerprints, total=F.count("*"), windows=F.collect_set("window")
    )
    windows = sorted({window, *metrics["windows"]})
    bitset = documents.sparkSession.sparkContext.broadcast(
        _build_bitset_filter(item_fingerprints, metrics["total"])
    )

    def winnow_documents(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts, LOWER_CASE_UNPUNCTUATED)
        return _winnow(
            words,
            windows,
            gram,
            lambda hashes, _length, _positions: _might_contain(bitset.value, hashes),
        )

    fingerprinted_docs = documents.select(
        "doc_id",
        row_key(),
        map_texts(winnow_documents, _WINNOWED_SCHEMA, "text").alias("found"),
    )
    fingerprinted_docs = stage(
        fingerprinted_docs.select("doc_id", "row_key", "found.*")
    )
    candidates = lookup_join(
        fingerprinted_docs.selectExpr("row_key", "inline(fingerprints)"),
        item_fingerprints.select("hash"),
        "hash",
        "left_semi",
    )
    item_windows = (
        _expand_to_windows(item_fingerprints)
        .select("hash", "words", "item_id")
        .distinct()
    )
    matches = lookup_join(
        _expand_to_windows(candidates), item_windows, ["hash", "words"], "inner"
    )
    return fingerprinted_docs, matches.selectExpr(
        "row_key", "item_id", "start", "start + window AS end"
    )


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into one row per full window containing its n-gram, adding `start` and `words`."""
    exploded = fingerprints.selectExpr(
        "*", "explode(sequence(0, size(surroundings) - int(window))) AS shift"
    )
    return exploded.selectExpr(
        "*",
        "first + shift AS start",
        "slice(surroundings, shift + 1, int(window)) AS words",
    )


def _build_bitset_filter(item_fingerprints: DataFrame, total: int) -> np.ndarray:
    """Build a bitset of benchmark hash prefixes that filters out most non-matching fingerprints before the join.

    The bitset is capped at 16 MB. A larger benchmark only raises the false positive rate.
    """
    prefix_bits = min(total.bit_length() + 10, _MAX_SIEVE_BITS)
    slots = item_fingerprints.select(
        F.shiftrightunsigned("hash", 64 - prefix_bits).alias("slot")
    )
    bitmasks = (
        slots.groupBy(F.expr("slot div 64"))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))"))
        .toArrow()
    )
    bitset = np.zeros(1 << (prefix_bits - 6), np.int64)
    bitset[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    return bitset.view(np.uint64)


def _might_contain(bitset: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = hashes >> (65 - (64 * len(bitset)).bit_length())
    return (bitset[slots >> 6] >> (slots & 63)) & 1 == 1


def _winnow_items(texts: pa.Array, window: int, gram: int) -> pa.Array:
    words = TokenizedTexts(texts, LOWER_CASE_UNPUNCTUATED)
    window_size_by_word = np.repeat(np.minimum(words.counts, window), words.counts)
    windows = sorted({window, *np.unique(window_size_by_word).tolist()})
    return _winnow(
        words,
        windows,
        gram,
        lambda _hashes, length, positions: window_size_by_word[positions] == length,
    )


def _winnow(
    words: TokenizedTexts,
    windows: list[int],
    gram: int,
    predicate: Callable[..., np.ndarray],
) -> pa.Array:
    """Return each text's fingerprints that satisfy `predicate`, with the surrounding words a window could cover.

    The last of `windows` is the full window size. The others are lengths of short items, each hashed as one n-gram.
    """
    word_hashes, selected = words.hashes(), []
    for window in windows:
        ngram_size = gram if window == windows[-1] else window
        hashes = window_hashes(word_hashes, ngram_size)
        positions = _sliding_argmin(hashes, window - ngram_size + 1)[
            words.windows(window)[0]
        ]
        positions = positions[run_offsets(positions)[:-1]]
        positions = positions[predicate(hashes[positions], window, positions)]
        selected.append(
            np.broadcast_arrays(
                positions, hashes[positions].view(np.int64), window, ngram_size
            )
        )
    selected = np.hstack(selected)
    position, hashes, window, ngram_size = selected[:, np.argsort(selected[0])]
    text_index = np.searchsorted(words.bounds, position, "right") - 1
    context_start = np.maximum(position + ngram_size - window, words.bounds[text_index])
    context_words = words.phrases(
        context_start,
        np.minimum(position + window, words.bounds[text_index + 1]) - context_start,
    )
    fields = {
        "hash": hashes,
        "window": window,
        "first": context_start - words.bounds[text_index],
        "surroundings": context_words,
    }
    list_offsets = np.searchsorted(position, words.bounds).astype(np.int32)
    fingerprints = pa.ListArray.from_arrays(
        list_offsets, pa.record_batch(fields).to_struct_array()
    )
    return pa.record_batch(
        {"n_words": words.counts, "fingerprints": fingerprints}
    ).to_struct_array()


def _sliding_argmin(hashes: np.ndarray, span: int) -> np.ndarray:
    """Return the argmin of each window of `span` hashes, comparing the upper 32 bits and taking the leftmost tie."""
    sort_keys = (hashes & ~_LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    for _ in range(span - 1):
        sort_keys = np.minimum(sort_keys[:-1], sort_keys[1:])
    return (sort_keys & _LOW_32_BITS_MASK).view(np.int64)
