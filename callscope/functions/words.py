"""SQL expression builders for encoding and decoding the 32-byte ABI words in contract calldata.

Calldata is a 4-byte function selector followed by one head word per argument. For a dynamic `bytes`
argument, the head word is a pointer, relative to the first word, to a length word followed by the data,
zero-padded to a word boundary. All offsets in this module are zero-based.
"""

from callscope.functions.sqltext import Steps, binary, zero_bytes

SELECTOR_BYTES = 4
ADDRESS_BYTES = 20
WORD_BYTES = 32
ZERO_ADDRESS = bytes(ADDRESS_BYTES)

# Cap for pointers and lengths: far larger than any calldata, but three can be summed without INT overflow.
OUT_OF_RANGE = 2**29

Offset = int | str


def bytes_at(data: str, offset: Offset, size: Offset) -> str:
    """Extract `size` bytes starting at `offset`, or fewer if the data ends first."""
    position = offset + 1 if isinstance(offset, int) else f"{offset} + 1"
    return f"substring({data}, {position}, {size})"


def extract_selector(calldata: str) -> str:
    """Extract the 4-byte function selector, or null if the calldata is too short."""
    return f"CASE WHEN length({calldata}) >= {SELECTOR_BYTES} THEN {bytes_at(calldata, 0, SELECTOR_BYTES)} END"


def has_selector(calldata: str, *selectors: bytes) -> str:
    """Check whether the calldata starts with any of the given selectors."""
    return f"{bytes_at(calldata, 0, SELECTOR_BYTES)} IN ({', '.join(map(binary, selectors))})"


def decode_small_uint(data: str) -> str:
    """Decode one to seven big-endian bytes as a BIGINT."""
    return f"bigint(conv(hex({data}), 16, 10))"


def size_at(data: str, offset: Offset) -> str:
    """Decode the pointer or length word at `offset` as an INT, capped at `OUT_OF_RANGE`.

    A truncated word decodes to an arbitrary size. This is harmless because there is no data after it to read.
    """
    low_bytes = decode_small_uint(bytes_at(data, f"{offset} + 28", 4))
    return f"if({bytes_at(data, offset, 28)} = {zero_bytes(28)}, int(least({low_bytes}, {OUT_OF_RANGE})), {OUT_OF_RANGE})"


def extract_argument(calldata: str, index: int, size: int = WORD_BYTES) -> str:
    """Extract the last `size` bytes of the head word of argument `index`."""
    return bytes_at(calldata, SELECTOR_BYTES + WORD_BYTES * (index + 1) - size, size)


def argument_fits(calldata: str, index: int, size: int) -> str:
    """Check whether argument `index` fits in `size` bytes, i.e. all higher-order bytes are zero."""
    padding_size = WORD_BYTES - size
    return f"{bytes_at(calldata, SELECTOR_BYTES + WORD_BYTES * index, padding_size)} = {zero_bytes(padding_size)}"


def decode_bytes_argument(
    output_col: str,
    calldata: str,
    index: int,
    arity: int,
    only_if: str = "true",
    first_word: int = SELECTOR_BYTES,
) -> Steps:
    """Build the steps that decode `bytes` argument `index` of `arity` into `output_col`, or null if malformed.

    The argument is well-formed if its pointer points past the head words, and the length word, the data and
    the all-zero padding are fully present.
    """
    start_col = f"_{output_col}_start"
    size_col = f"_{output_col}_size"
    pointer = size_at(calldata, first_word + WORD_BYTES * index)
    return {
        start_col: f"CASE WHEN {only_if} THEN {pointer} + {first_word + WORD_BYTES} END",
        size_col: size_at(calldata, f"{start_col} + -{WORD_BYTES}"),
        output_col: f"""
            CASE WHEN {start_col} >= {first_word + WORD_BYTES * (arity + 1)}
                  AND {start_col} + {size_col} <= length({calldata})
                  AND {bytes_at(calldata, f"{start_col} + {size_col}", _padding_size(size_col))} = {_padding(size_col)}
            THEN {bytes_at(calldata, start_col, size_col)} END""",
    }


def pad_to_word(data: str) -> str:
    """Left-pad up to 32 bytes with zeros to a full word."""
    return f"lpad({data}, {WORD_BYTES}, X'00')"


def uint_bytes(value: str, size: int = WORD_BYTES) -> str:
    """Encode a non-negative INT or BIGINT as `size` big-endian bytes."""
    return f"lpad(unhex(hex({value})), {size}, X'00')"


def encode_bytes(data: str) -> str:
    """ABI-encode a byte string as a length word followed by the zero-padded data."""
    size = f"length({data})"
    return f"concat({uint_bytes(size)}, {data}, {_padding(size)})"


def _padding_size(size: str) -> str:
    return f"(-{size} & {WORD_BYTES - 1})"


def _padding(size: str) -> str:
    return bytes_at(zero_bytes(WORD_BYTES), 0, _padding_size(size))
