"""Substring deduplication by prefix doubling.

A window can repeat only if both of its halves do, so only short windows are compared across the whole corpus.
Those that repeat are doubled in length and compared again, until the target length is reached or no candidates
remain. A longer window's hash is derived from the hashes of its halves, so the text is read only at the first
level. The halves overlap when the length is odd. Removal can stop at the target length, since any longer repeat
is covered by its windows of that length; `profile_repeat_lengths` keeps doubling until no repeats remain.

Windows are compared by 64-bit hash. Each block of documents deduplicates its hashes before the shuffle, so even
a passage shared by a third of the corpus does not cause skew.
"""

import itertools
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from callscope.errors import SettingError
from callscope.llm.arrays import (
    lengths_to_offsets,
    search_sorted_keys,
    segment_ids,
    find_duplicates,
    run_offsets,
    mix_bits,
    window_hashes,
)
from callscope.llm.corpus import (
    compute_num_groups,
    row_key,
    small_arrow_batches,
    text_bytes,
)
from callscope.llm.parcels import (
    iter_blocks,
    group_round_robin,
    packed_lengths,
    passthrough_group,
    select_keyed_texts,
    pack,
    build_record_batch,
    replace_columns,
    unpack,
)
from callscope.llm.words import TokenizedTexts, map_texts
from callscope.operators.joins import lookup_join
from callscope.session import stage, stage_with_metrics, temporary_stages

WINDOW_WORDS = 35
FIRST_LEVEL_WORDS = 12
WINDOWS_PER_GROUP = 1_500_000

_BYTES_PER_WORD = 6
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
_SPAN_WORD_COUNT_SQL = (
    "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
)
# Each row packs windows from one block as positions and hashes (`names`). Positions are split into `low` and `high`
# because the high half compresses very well. A block's directory row holds its document keys and offsets instead.
_WINDOW_BATCH_SCHEMA = pa.schema(
    {
        "group": pa.int32(),
        "block": pa.int64(),
        "settled": pa.bool_(),
        "low": pa.binary(),
        "high": pa.binary(),
        "names": pa.binary(),
        "row_keys": pa.list_(pa.string()),
        "bounds": pa.binary(),
    }
)


def remove_repeated_passages(
    documents: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each row's `doc_id`, `text` without repeated passages, `n_words`, `n_removed` and `removed_spans`.

    A word is removed if it is part of `window_words` consecutive words that also occur elsewhere in the input,
    including in the same document. All occurrences are removed. Spans are half-open ranges of word indices.
    The remaining text keeps its original whitespace.

    A null text stays null and has no words, and a text shorter than a window is unchanged. A duplicate row counts
    as another occurrence of its text. Ids may be null or duplicated, and other columns are ignored.
    """
    spans = find_repeated_spans(documents, window_words)
    with_spans = lookup_join(
        documents.select("doc_id", "text", row_key()), spans, "row_key"
    )
    with_spans = with_spans.withColumn(
        "spans", F.coalesce("spans", F.array().cast(_SPANS_SCHEMA))
    )
    cleaned = map_texts(
        _remove_spans, "struct<text: string, n_words: long>", "text", "spans"
    )
    return with_spans.select("doc_id", "spans", cleaned.alias("cut")).selectExpr(
        "doc_id",
        "cut.*",
        f"{_SPAN_WORD_COUNT_SQL} AS n_removed",
        "spans AS removed_spans",
    )


def profile_repeat_lengths(
    documents: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return `doc_id`, `window_words` and `n_removed`, the number of words that each window length would remove.

    Lengths start at `window_words` and double until no window repeats. This distinguishes boilerplate from copied
    documents and helps choose a length for removal. A row appears once for each length at which it would lose
    words, so null, short and unique texts are omitted. Ids, duplicate rows and other columns are handled as in
    `remove_repeated_passages`.
    """
    lengths = itertools.chain(
        level_lengths(window_words),
        (window_words << shift for shift in itertools.count(1)),
    )
    with temporary_stages(documents.sparkSession), small_arrow_batches(
        documents.sparkSession
    ):
        levels = [
            spans.selectExpr(
                "row_key",
                f"{length}L AS window_words",
                f"{_SPAN_WORD_COUNT_SQL} AS n_removed",
            )
            for length, spans in _iter_spans_by_level(documents, lengths)
        ]
        profile = stage(
            reduce(DataFrame.union, levels).where(
                F.col("window_words") >= window_words
            ),
            lasting=True,
        )
    return lookup_join(
        documents.select("doc_id", row_key()), profile, "row_key", "inner"
    ).drop("row_key")


def level_lengths(window_words: int) -> list[int]:
    """Return the window length of each level up to `window_words`. Each is double the previous, or one word less."""
    if window_words < 1:
        raise SettingError("a window needs at least one word")
    previous_lengths = (
        level_lengths(-(-window_words // 2)) if window_words > FIRST_LEVEL_WORDS else []
    )
    return [*previous_lengths, window_words]


def find_repeated_spans(
    documents: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return `row_key` and sorted, disjoint `spans`, with one row per document that has a repeated window."""
    with temporary_stages(documents.sparkSession), small_arrow_batches(
        documents.sparkSession
    ):
        *_, (_, spans) = _iter_spans_by_level(documents, level_lengths(window_words))
        return stage(spans, lasting=True)


def _iter_spans_by_level(
    documents: DataFrame, lengths: Iterable[int]
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each length with the spans of its repeated windows, stopping after the first length with no repeats."""
    spark = documents.sparkSession
    lengths = iter(lengths)
    length = next(lengths)
    total_bytes = documents.agg(F.sum(text_bytes())).first()[0] or 0
    groups = compute_num_groups(
        spark, total_bytes // _BYTES_PER_WORD, WINDOWS_PER_GROUP
    )
    candidates = select_keyed_texts(documents).mapInArrow(
        partial(_emit_initial_windows, length, groups),
        from_arrow_schema(_WINDOW_BATCH_SCHEMA),
    )
    repeated, num_repeated = _filter_repeated_windows(candidates, groups)
    directory = repeated.where("row_keys IS NOT NULL")
    yield length, _spans_by_document(repeated, directory, length)
    while num_repeated and (next_length := next(lengths, None)):
        groups = compute_num_groups(spark, num_repeated, WINDOWS_PER_GROUP)
        repeated, num_repeated = _filter_repeated_windows(
            _extend_windows(repeated, next_length - length, groups), groups
        )
        length = next_length
        yield length, _spans_by_document(repeated, directory, length)


def _spans_by_document(
    repeated: DataFrame, directory: DataFrame, length: int
) -> DataFrame:
    by_block = (
        repeated.where("row_keys IS NULL")
        .union(directory)
        .drop("names")
        .groupBy("block")
    )
    spans = by_block.applyInArrow(
        lambda rows: _merge_windows_into_spans(rows, length),
        f"row_key string, spans {_SPANS_SCHEMA}",
    )
    return spans.dropDuplicates(["row_key"])


def _filter_repeated_windows(
    candidates: DataFrame, groups: int
) -> tuple[DataFrame, int]:
    """Return the candidate windows whose hash occurs more than once, and their count."""
    repeated = group_round_robin(candidates, "group", groups).applyInArrow(
        _filter_duplicate_hashes, candidates.schema
    )
    staged, metrics = stage_with_metrics(repeated, size=F.sum(F.length("names")))
    return staged, (metrics["size"] or 0) // 8


def _extend_windows(repeated: DataFrame, step: int, groups: int) -> DataFrame:
    """Extend windows by `step` words, keeping only those whose two halves both repeat."""

    def extend_block(windows: pa.Table) -> pa.Table:
        positions, unique_indices = np.unique(
            _unpack_positions(windows), return_index=True
        )
        hashes = unpack(windows["names"], np.uint64)[unique_indices]
        left_half, right_half = search_sorted_keys(positions, positions + step)
        hashes = mix_bits(mix_bits(hashes[left_half]) + hashes[right_half])
        return pa.Table.from_batches(
            _emit_candidates(
                windows["block"][0].as_py(), positions[left_half], hashes, groups
            ),
            _WINDOW_BATCH_SCHEMA,
        )

    return (
        repeated.where("row_keys IS NULL")
        .groupBy("block")
        .applyInArrow(extend_block, repeated.schema)
    )


def _emit_initial_windows(
    length: int, groups: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block, rows in iter_blocks(batches):
        words = TokenizedTexts(rows["text"])
        window_starts, window_counts = words.windows(length)
        # Skip one position after each document so that halves from different documents are never combined.
        positions = window_starts + segment_ids(window_counts)
        doc_offsets = lengths_to_offsets(words.counts + 1)
        yield from _emit_candidates(
            block,
            positions,
            window_hashes(words.hashes(), length)[window_starts],
            groups,
        )
        directory = {
            "row_keys": [rows["row_key"].to_pylist()],
            "bounds": pack(doc_offsets),
        }
        yield build_record_batch(
            _WINDOW_BATCH_SCHEMA,
            **directory,
            block=block,
            group=passthrough_group(block, groups),
        )


def _emit_candidates(
    block: int, positions: np.ndarray, hashes: np.ndarray, groups: int
) -> Iterator[pa.RecordBatch]:
    """Emit one window per distinct hash, partitioned by hash. Repeats within the block are emitted as `settled`."""
    repeated, unique_indices = find_duplicates(hashes)
    sort_keys = np.sort(
        ((hashes[unique_indices] >> 32) * np.uint64(groups) >> 32 << 32).view(np.int64)
        | unique_indices
    )
    group_offsets = run_offsets(sort_keys >> 32)
    indices = sort_keys & 0xFFFFFFFF
    windows = _pack_windows(positions[indices], hashes[indices], group_offsets)
    yield build_record_batch(
        _WINDOW_BATCH_SCHEMA,
        **windows,
        block=block,
        settled=False,
        group=sort_keys[group_offsets[:-1]] >> 32,
    )
    windows = _pack_windows(positions[repeated], hashes[repeated])
    yield build_record_batch(
        _WINDOW_BATCH_SCHEMA,
        **windows,
        block=block,
        settled=True,
        group=passthrough_group(block, groups),
    )


def _filter_duplicate_hashes(rows: pa.Table) -> pa.Table:
    hashes = unpack(rows["names"], np.uint64)
    lengths = packed_lengths(rows["names"], np.uint64)
    is_known_duplicate = np.repeat(rows["settled"].fill_null(False).to_numpy(), lengths)
    duplicate_indices = np.flatnonzero(find_duplicates(hashes)[0] | is_known_duplicate)
    offsets = np.searchsorted(duplicate_indices, lengths_to_offsets(lengths))
    rows = replace_columns(
        rows,
        **_pack_windows(
            _unpack_positions(rows)[duplicate_indices],
            hashes[duplicate_indices],
            offsets,
        ),
    )
    return rows.filter((np.diff(offsets) > 0) | rows["row_keys"].is_valid().to_numpy())


def _pack_windows(
    positions: np.ndarray, hashes: np.ndarray, offsets: np.ndarray | None = None
) -> dict[str, pa.Array]:
    columns = {
        "low": positions.astype(np.uint16),
        "high": (positions >> 16).astype(np.uint16),
        "names": hashes,
    }
    return {name: pack(values, offsets) for name, values in columns.items()}


def _unpack_positions(windows: pa.Table) -> np.ndarray:
    return unpack(windows["high"], np.uint16).astype(np.int64) << 16 | unpack(
        windows["low"], np.uint16
    )


def _merge_windows_into_spans(rows: pa.Table, window_words: int) -> pa.Table:
    """Merge a block's adjacent or overlapping windows into spans, grouped by document."""
    positions = np.sort(_unpack_positions(rows))
    doc_offsets = unpack(rows["bounds"], np.int64)
    doc_indices = np.searchsorted(doc_offsets, positions, "right") - 1
    is_boundary = np.ones(len(positions) + 1, bool)
    is_boundary[1:-1] = (np.diff(positions) > window_words) | (np.diff(doc_indices) > 0)
    positions = positions - doc_offsets[doc_indices]
    doc_indices = doc_indices[is_boundary[:-1]]
    spans = pa.record_batch(
        {
            "start": positions[is_boundary[:-1]],
            "end": positions[is_boundary[1:]] + window_words,
        }
    )
    span_offsets = run_offsets(doc_indices)
    row_keys = (
        rows["row_keys"].combine_chunks().flatten().take(doc_indices[span_offsets[:-1]])
    )
    return pa.table(
        {
            "row_key": row_keys,
            "spans": pa.ListArray.from_arrays(span_offsets, spans.to_struct_array()),
        }
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove each span and its trailing whitespace."""
    words = TokenizedTexts(texts)
    cleaned = list(words.texts)
    for row, row_spans in enumerate(spans.to_pylist()):
        if row_spans:
            text = cleaned[row]
            word_offsets = np.append(
                words.starts[words.bounds[row] : words.bounds[row + 1]]
                - words.origins[row],
                len(text),
            )
            slice_bounds = [
                0,
                *[word_offsets[bound] for span in row_spans for bound in span.values()],
                len(text),
            ]
            cleaned[row] = b"".join(
                text[start:end]
                for start, end in zip(slice_bounds[::2], slice_bounds[1::2])
            )
    cleaned = pa.array(
        cleaned, pa.binary(), mask=texts.is_null().to_numpy(zero_copy_only=False)
    ).view(pa.string())
    return pa.record_batch({"text": cleaned, "n_words": words.counts}).to_struct_array()
