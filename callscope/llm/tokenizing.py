"""Text encoding with a `tokenizers` model, cached so that each distinct word is tokenized only once."""

import itertools
import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from callscope.llm.arrays import lengths_to_offsets
from callscope.llm.parcels import packed_lengths, pack, unpack
from callscope.llm.words import as_bytes

MAX_REMEMBERED = 1_500_000

_PIECES_PER_SEQUENCE = 256
_SPACE, _LETTER, _NO_LETTER, _VISIBLE = 1, 2, 4, 8
# UTF-8 lead bytes of non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = b"\xc2\xe1\xe2\xe3"


def _classify_byte(byte: int) -> int:
    if byte >= 0x80:
        return 0 if byte in _WIDE_SPACE_LEADS else _VISIBLE
    return (
        (_LETTER if chr(byte).isalpha() else _NO_LETTER)
        | _VISIBLE * (byte > 0x20)
        | _SPACE * (byte == 0x20)
    )


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


class Encoder:
    """Caching encoder that produces the same ids as `Tokenizer.encode` on the full text, without adding special tokens.

    Byte-level BPE never merges across pre-tokenizer boundaries. Texts are split into pieces around special tokens
    and at positions guaranteed to be such boundaries, and the ids of up to `MAX_REMEMBERED` pieces are cached.
    For other tokenizer types, or texts with context-dependent added tokens, it falls back to encoding the full
    text, which uses far more memory.
    """

    def __init__(
        self, tokenizer_json: str, dtype: str, special_tokens_as_text: bool = False
    ):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = special_tokens_as_text
        self._dtype = dtype
        added_tokens = tokenizer.get_added_tokens_decoder()
        self._added = {
            token.content.encode(): np.array([token_id], dtype)
            for token_id, token in added_tokens.items()
        }
        self._contextual = (
            []
            if _are_plain_special_tokens(list(added_tokens.values()))
            else list(self._added)
        )
        delimiters = (
            [] if special_tokens_as_text else sorted(self._added, key=len, reverse=True)
        )
        self._marks = (
            re.compile(b"(%b)" % b"|".join(map(re.escape, delimiters)))
            if delimiters
            else None
        )
        self._cuts_at_words = _is_plain_byte_level(json.loads(tokenizer_json))
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        self._forget()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's token ids as an array of the encoder's dtype. A null text gives an empty array."""
        raw_texts = as_bytes(texts)
        if not self._cuts_at_words:
            return [self._whole(text) for text in raw_texts]
        # After splitting, parts alternate between ordinary text (even indices) and special tokens (odd indices).
        split_texts = [
            self._marks.split(text) if self._marks else [text] for text in raw_texts
        ]
        ordinary_ids = iter(
            self._by_pieces([part for parts in split_texts for part in parts[::2]])
        )
        id_arrays = [
            np.concatenate(
                [
                    self._added[part] if i % 2 else next(ordinary_ids)
                    for i, part in enumerate(parts)
                ]
            )
            for parts in split_texts
        ]
        return [
            (
                self._whole(text)
                if any(token in text for token in self._contextual)
                else ids
            )
            for text, ids in zip(raw_texts, id_arrays)
        ]

    def _by_pieces(self, texts: list[bytes]) -> list[np.ndarray]:
        pieces, text_bounds = _pre_tokenize(texts)
        pieces = pieces.dictionary_encode()
        packed_ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        return np.split(
            unpack(packed_ids, self._dtype),
            lengths_to_offsets(packed_lengths(packed_ids, self._dtype))[
                text_bounds[1:-1]
            ],
        )

    def _whole(self, text: bytes) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text.decode(), add_special_tokens=False).ids,
            self._dtype,
        )

    def _forget(self) -> None:
        self._pieces, self._ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def _ids_of(self, unique_pieces: pa.Array) -> pa.Array:
        if (
            len(self._pieces) > MAX_REMEMBERED
            or self._pieces.nbytes > 32 * MAX_REMEMBERED
        ):
            self._forget()
        input_indices = (
            pc.index_in(self._pieces, unique_pieces).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(unique_pieces), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = unique_pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(
            len(cache_misses)
        )
        self._pieces, self._ids = pa.concat_arrays(
            [self._pieces, cache_misses]
        ), pa.concat_arrays([self._ids, self._ask(cache_misses)])
        return self._ids.take(cache_indices)

    def _ask(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces in batches. Each token character is one input byte, so token lengths give the piece bounds."""
        id_batches = (
            self._tokenizer.encode_batch_fast(
                [sequence], is_pretokenized=True, add_special_tokens=False
            )[0].ids
            for sequence in itertools.batched(pieces.to_pylist(), _PIECES_PER_SEQUENCE)
        )
        ids = np.fromiter(itertools.chain.from_iterable(id_batches), self._dtype)
        return pack(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]),
                lengths_to_offsets(packed_lengths(pieces, np.uint8)),
            ),
        )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
    )


def _are_plain_special_tokens(added_tokens: list[AddedToken]) -> bool:
    """Return whether `tokenizers` matches all the tokens in a single pass, longest first and regardless of context."""
    all_plain = all(
        token.special and not (token.lstrip or token.rstrip or token.single_word)
        for token in added_tokens
    )
    return all_plain and len({token.normalized for token in added_tokens}) < 2


def _pre_tokenize(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split the texts into a flat array of pieces, and return it with each text's bounds in that array.

    A piece starts at a space followed by a visible character, or at an ASCII non-letter following an ASCII letter.
    """
    data = b"".join(texts)
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (byte_classes[:-1] & _SPACE != 0) & (
        byte_classes[1:] & _VISIBLE != 0
    )
    is_boundary[text_offsets[1:] - 1] = False
    is_boundary[1:-1] |= (byte_classes[:-1] & _LETTER != 0) & (
        byte_classes[1:] & _NO_LETTER != 0
    )
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    pieces = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(offsets, text_offsets)
