"""Exact arithmetic on 256-bit amounts, which need 78 digits while Spark decimals are limited to 38.

Amounts are stored as 32-byte words, which compare and sort in numeric order. They are converted to
decimal strings only for output or summation.
"""

from collections.abc import Sequence

from callscope.functions.sqltext import binary, let, named_struct, zero_bytes
from callscope.functions.words import (
    WORD_BYTES,
    bytes_at,
    decode_small_uint,
    uint_bytes,
)

MAX_VALUE = 2**256 - 1
MAX_WORD = MAX_VALUE.to_bytes(WORD_BYTES)

# A word is 8 limbs of 4 bytes or 10 limbs of 8 digits. The sum of ten limb products fits in a BIGINT.
_BINARY_LIMBS = (8, 2**32)
_DECIMAL_LIMBS = (10, 10**8)
_PADDED_DIGITS = 80

# At this width, 10^18 chunks can be summed without overflowing a DECIMAL(38).
_DIGITS_PER_CHUNK = 20


def to_decimal_string(word: str) -> str:
    """Convert a word to a decimal string without leading zeros, with fast paths for common magnitudes."""
    low = f"conv(hex({bytes_at(word, 24, 8)}), 16, 10)"
    high = f"conv(hex({bytes_at(word, 17, 7)}), 16, 10)"
    limbs = f"transform(sequence(28, 0, -4), _at -> {decode_small_uint(bytes_at(word, '_at', 4))})"
    padded = _convert_base(limbs, _BINARY_LIMBS, _DECIMAL_LIMBS, "string")
    return f"""
        CASE WHEN {word} = {zero_bytes(WORD_BYTES)} THEN '0'
             WHEN {bytes_at(word, 0, 24)} = {zero_bytes(24)} THEN {low}
             WHEN {bytes_at(word, 0, 17)} = {zero_bytes(17)}
             THEN string(CAST({high} AS DECIMAL(17)) * {2**64} + CAST({low} AS DECIMAL(20)))
             WHEN {word} = {binary(MAX_WORD)} THEN '{MAX_VALUE}'
             WHEN {word} IS NOT NULL THEN trim(LEADING '0' FROM {padded}) END"""


def from_decimal_string(text: str) -> str:
    """Parse one or more ASCII digits into a word. Return null for any other input or for values >= 2^256."""
    padded = f"lpad(_digits, {_PADDED_DIGITS}, '0')"
    limbs = (
        f"transform(sequence(73, 1, -8), _at -> bigint(substring({padded}, _at, 8)))"
    )
    return let(
        _digits=f"""CASE WHEN {text} <> '' AND {text} NOT RLIKE '[^0-9]'
                    THEN trim(LEADING '0' FROM {text}) END""",
        result=f"""
            CASE WHEN length(_digits) <= 18 THEN {uint_bytes("bigint(concat('0', _digits))")}
                 WHEN length(_digits) <= {_PADDED_DIGITS} AND {padded} <= '{MAX_VALUE:0{_PADDED_DIGITS}}'
                 THEN unhex({_convert_base(limbs, _DECIMAL_LIMBS, _BINARY_LIMBS, "hex")}) END""",
    )


def to_decimal(digits: str) -> str:
    """Cast a decimal string to DECIMAL(38). Return null for values >= 10^38."""
    return f"CASE WHEN length({digits}) <= 38 THEN CAST({digits} AS DECIMAL(38)) END"


def split_digit_chunks(digits: str) -> list[str]:
    """Split an amount into 20-digit decimal chunks, least significant first, with null for unused chunks.

    Chunks can be aggregated with a plain `sum`, which supports map-side and multi-stage aggregation.
    """
    width = _DIGITS_PER_CHUNK
    return [
        f"""CASE WHEN length({digits}) > {offset}
            THEN CAST(substring({digits}, -{offset + width}, {width}) AS DECIMAL(38)) END"""
        for offset in range(0, _PADDED_DIGITS, width)
    ]


def combine_chunk_sums(chunk_sums: Sequence[str]) -> str:
    """Combine summed chunks from `split_digit_chunks` into the exact total, as a decimal string."""
    width = _DIGITS_PER_CHUNK
    next_state = let(
        _total=f"lpad(string(_state.carry + coalesce(_run, 0)), {2 * width}, '0')",
        result=named_struct(
            carry=f"CAST(left(_total, {width}) AS DECIMAL(38))",
            text=f"concat(right(_total, {width}), _state.text)",
        ),
    )
    return f"""
        aggregate(array({", ".join(chunk_sums)}), {named_struct(carry="CAST(0 AS DECIMAL(38))", text="''")},
                  (_state, _run) -> {next_state},
                  _state -> regexp_replace(concat(string(_state.carry), _state.text), '^0+(?=.)', ''))"""


def _convert_base(
    limbs: str, source: tuple[int, int], target: tuple[int, int], format_func: str
) -> str:
    """Convert little-endian `source` limbs by long multiplication, emitting 8 characters per `target` limb."""
    (source_count, source_base), (target_count, target_base) = source, target
    place_values = (
        ", ".join(
            f"{source_base**limb // target_base**place % target_base}L"
            for limb in range(source_count)
        )
        for place in range(target_count)
    )
    weights = ", ".join(f"array({values})" for values in place_values)
    dot_product = " + ".join(
        f"_limbs[{limb}] * _weights[{limb}]" for limb in range(source_count)
    )
    next_state = let(
        _total=f"_state.carry + {dot_product}",
        result=named_struct(
            carry=f"_total DIV {target_base}",
            text=f"concat(lpad({format_func}(_total % {target_base}), 8, '0'), _state.text)",
        ),
    )
    initial_state = named_struct(carry="0L", text="''")
    return let(
        _limbs=limbs,
        result=f"aggregate(array({weights}), {initial_state}, (_state, _weights) -> {next_state}).text",
    )
