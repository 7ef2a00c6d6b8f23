"""NumPy helpers for ragged arrays: many short segments stored contiguously in one flat array."""

import numpy as np

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def find_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the values that occur more than once, and one index for each distinct value."""
    sort_indices = np.argsort(values)
    offsets = run_offsets(values[sort_indices])
    run_lengths = np.diff(offsets)
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[sort_indices[np.repeat(run_lengths > 1, run_lengths)]] = True
    return is_duplicate, sort_indices[offsets[:-1]]


def search_sorted_keys(
    keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search sorted `keys`, returning a mask of the `query_keys` found and their indices in `keys`."""
    if not len(keys):
        return np.zeros(len(query_keys), bool), np.zeros(0, np.int64)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    found = keys[indices] == query_keys
    return found, indices[found]


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    values = values ^ (values >> 32)
    values *= HASH_MULTIPLIER
    values ^= values >> 29
    values *= HASH_MULTIPLIER
    values ^= values >> 32
    return values


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each full sliding window of `window_size` consecutive hashes."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        combined = hashes[:-step] * HASH_MULTIPLIER
        combined ^= combined >> 31
        combined += hashes[step:]
        combined *= HASH_MULTIPLIER
        hashes = combined
        current_size = current_size + step
    return hashes
