import random

import numpy as np
import pyarrow as pa

from callscope.llm.arrays import window_hashes
from callscope.llm.parcels import packed_lengths, pack, unpack
from callscope.llm.words import TokenizedTexts, chunks
from tests.llm.corpora import EDGE_CASE_TEXTS, split


def test_word_hashes_are_equal_iff_words_are_equal():
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aaaab\0é \n", k=rng.randrange(60))) for _ in range(2_000)
    ] + EDGE_CASE_TEXTS
    texts += [
        "aaaaaaaabbbbbbbbcccccccc aaaaaaaaccccccccbbbbbbbb bbbbbbbbaaaaaaaacccccccc"
    ]
    tokenized = TokenizedTexts(pa.array(texts))
    expected = [word for text in texts for word in split(text)]
    assert tokenized.counts.tolist() == [len(split(text)) for text in texts]
    assert tokenized.spaced()[0].decode() == "".join(f"{word} " for word in expected)
    hashes = tokenized.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_window_hashes_are_equal_iff_windows_are_equal():
    words = random.Random(1).choices("ab", k=20_000)
    word_hashes = TokenizedTexts(pa.array([" ".join(words)])).hashes()
    for length in (1, 2, 3, 9, 12):
        windows = [
            "".join(words[start : start + length])
            for start in range(len(words) - length + 1)
        ]
        hashes = window_hashes(word_hashes, length).tolist()
        assert (
            len(set(hashes))
            == len(set(windows))
            == len(set(zip(hashes, windows, strict=True)))
        )


def test_chunks_respect_size_limit_unless_single_text_exceeds_it():
    texts = pa.array(["abc", None, "abc", "a" * 50, "", "abcd", "abcd"])
    assert [(chunk.start, chunk.stop) for chunk in chunks(texts, 7)] == [
        (0, 3),
        (3, 4),
        (4, 6),
        (6, 7),
    ]


def test_packed_arrays_round_trip_with_slices_and_nulls():
    packed = pack(np.arange(10), np.array([0, 3, 3, 7, 10]))
    chunked = pa.chunked_array([packed[2:], pa.nulls(2, pa.binary()), packed[:2]])
    assert unpack(chunked, np.int64).tolist() == [3, 4, 5, 6, 7, 8, 9, 0, 1, 2]
    assert packed_lengths(chunked, np.int64).tolist() == [4, 3, 0, 0, 3, 0]
