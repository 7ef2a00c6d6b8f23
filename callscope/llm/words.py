"""Vectorized word tokenization and hashing over Arrow batches, without creating a Python object per word."""

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from callscope.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    concat_ranges,
    mix_bits,
)

CHUNK_BYTES = 1 << 19
CHUNK_ROWS = 1 << 13

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def _build_translation_table(separators: str, lower_case: bool) -> bytes:
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if lower_case else table


# Byte translation tables that map every separator to a space. Lower-casing applies only to ASCII A-Z.
CASE_SENSITIVE = _build_translation_table(string.whitespace, lower_case=False)
LOWER_CASE = _build_translation_table(string.whitespace, lower_case=True)
LOWER_CASE_UNPUNCTUATED = _build_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum()), lower_case=True
)


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of at most `max_bytes` of text to bound memory use. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + CHUNK_ROWS)
        yield slice(start, stop)
        start = stop


def map_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column | str,
    max_bytes: int = CHUNK_BYTES
) -> Column:
    """Apply `func` to chunks of `columns` as an Arrow UDF. The first column must contain the text."""

    def apply_in_chunks(*arrays: pa.Array) -> pa.Array:
        results = [
            func(*[array[row_slice] for array in arrays])
            for row_slice in chunks(arrays[0], max_bytes)
        ]
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so the optimizer does not copy it into a filter and evaluate it twice.
    return F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()(*columns)


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse whitespace runs to a single space and trim the result. Null becomes an empty string."""
    return F.trim(
        F.regexp_replace(
            F.coalesce(text, F.lit("")), r"[\t-\r][ \t-\r]*| [ \t-\r]+", " "
        )
    )


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, or empty bytes for null."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


class TokenizedTexts:
    """A batch of texts split into words, indexed consecutively across the batch. A null text has no words.

    Text `i` has `counts[i]` words, with indices in `[bounds[i], bounds[i + 1])`. `starts` and `ends` are
    byte offsets into a shared buffer, in which that text begins at `origins[i]`.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes = CASE_SENSITIVE):
        self.texts = as_bytes(texts)
        self._data = np.frombuffer(
            b" ".join([b"", *self.texts, b" " * 7]).translate(translation_table),
            np.uint8,
        )
        is_word_byte = self._data != _SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[::2] + 1
        self.ends = boundaries[1::2] + 1
        self.origins = lengths_to_offsets([len(text) + 1 for text in self.texts]) + 1
        self.bounds = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=1)
        lengths = self.ends - self.starts
        hashes = (
            mix_bits(uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * HASH_MULTIPLIER
        )
        long_word_indices = np.flatnonzero(lengths > 8)
        tail_block_counts = (lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, tail_block_counts)
        block_offsets = 8 * concat_ranges(
            np.ones_like(tail_block_counts), tail_block_counts
        )
        tail_blocks = (
            uint64_view[self.starts[word_indices] + block_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - block_offsets, 8)]
        )
        tail_blocks = mix_bits(mix_bits(tail_blocks) + block_offsets.view(np.uint64))
        hashes[long_word_indices] = mix_bits(
            hashes[long_word_indices]
            + np.add.reduceat(tail_blocks, lengths_to_offsets(tail_block_counts)[:-1])
        )
        return hashes

    def windows(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index of each sliding window and the number of windows per text.

        Each window has `window_size` words and never crosses a text boundary.
        """
        window_counts = np.maximum(self.counts - window_size + 1, 0)
        return concat_ranges(self.bounds[:-1], window_counts), window_counts

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return a buffer of all words, each followed by one space, and the word offsets including those spaces."""
        is_word_byte = self._data != _SPACE
        return self._data[1:][
            is_word_byte[1:] | is_word_byte[:-1]
        ].tobytes(), lengths_to_offsets(self.ends - self.starts + 1)

    def phrases(self, start_indices: np.ndarray, word_counts: np.ndarray) -> pa.Array:
        """Return, for each `i`, the list of `word_counts[i]` words beginning at word `start_indices[i]`."""
        word_indices = concat_ranges(start_indices, word_counts)
        lengths = self.ends[word_indices] - self.starts[word_indices]
        offsets = lengths_to_offsets(lengths).astype(np.int32)
        content = self._data[concat_ranges(self.starts[word_indices], lengths)]
        strings = pa.StringArray.from_buffers(
            len(word_indices), pa.py_buffer(offsets), pa.py_buffer(content)
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(word_counts).astype(np.int32), strings
        )
