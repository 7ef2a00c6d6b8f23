"""Encoding and decoding of `multiSend`, which packs multiple calls into one byte string.

The packed bytes are unpadded records: operation (1 byte), target (20), value (32), data length (32) and
the data. An incomplete final record is *truncated* if it has a full target, and a *stub* if it is too
short to contain one. A *valid batch* is an `execTransaction` whose first three arguments are valid and
whose data is a `multiSend` call with a valid argument and no stub.
"""

from callscope.functions.hextext import hex_digits
from callscope.functions.sqltext import Steps, binary, let, named_struct
from callscope.functions.words import (
    ADDRESS_BYTES,
    SELECTOR_BYTES,
    WORD_BYTES,
    decode_bytes_argument,
    bytes_at,
    encode_bytes,
    has_selector,
    size_at,
    uint_bytes,
)

MULTISEND_SELECTOR = bytes.fromhex("8d80ff0a")

# Byte offsets of the fields within a record.
TARGET_AT = 1
VALUE_AT = 21
LENGTH_AT = 53
DATA_AT = 85

# Number of record offsets collected per block when scanning for record boundaries.
_RECORDS_PER_BLOCK = 32

# Rejection messages for batches that yield no calls.
NOT_EXEC_REASON = "Input is not a valid execTransaction call."
NOT_MULTISEND_REASON = "Nested call is not a multiSend. Actual selector: 0x"
DECODE_ERROR_REASON = "A decoding error occurred"


def is_multisend(calldata: str) -> str:
    """Check whether the calldata starts with the `multiSend` selector."""
    return has_selector(calldata, MULTISEND_SELECTOR)


def decode_packed_bytes(name: str, calldata: str) -> Steps:
    """Return steps that bind `name` to the packed bytes of a `multiSend` call with a valid argument, else null."""
    return decode_bytes_argument(
        name, calldata, 0, arity=1, only_if=is_multisend(calldata)
    )


def decode_envelope_unchecked(calldata: str) -> str:
    """Decode a `multiSend` call without validation, to recover partial data from malformed input.

    Returns a struct of `pointer` and `length` (each a word, or null if incomplete) and `packed` (the
    bytes they refer to, truncated at the end of the calldata).
    """

    def read_word_or_null(offset: int | str) -> str:
        word = bytes_at("_payload", offset, WORD_BYTES)
        return f"CASE WHEN {offset} + {WORD_BYTES} <= length(_payload) THEN {word} END"

    fields = named_struct(
        pointer=read_word_or_null(SELECTOR_BYTES),
        length=read_word_or_null("_at"),
        packed=bytes_at("_payload", f"_at + {WORD_BYTES}", size_at("_payload", "_at")),
    )
    return let(
        _payload=calldata,
        _at=f"{SELECTOR_BYTES} + {size_at('_payload', SELECTOR_BYTES)}",
        result=f"CASE WHEN {is_multisend('_payload')} THEN {fields} END",
    )


def decode_record_targets(packed: str, skip_stub: bool = False) -> str:
    """Extract the target of each complete or truncated record. Return null on a stub unless `skip_stub` is set."""
    return _map_records(packed, _record_field(TARGET_AT, ADDRESS_BYTES), skip_stub)


def decode_records(packed: str, skip_stub: bool = False) -> str:
    """Decode each record into a struct of `operation` (one byte), `target`, `value` and `data`.

    Only `target` is populated for a truncated record. A stub makes the result null unless `skip_stub` is set.
    """

    def null_if_truncated(field: str) -> str:
        return f"CASE WHEN _bounds[_index + 1] <= length(_packed) THEN {field} END"

    fields = named_struct(
        operation=null_if_truncated(_record_field(0, 1)),
        target=_record_field(TARGET_AT, ADDRESS_BYTES),
        value=null_if_truncated(_record_field(VALUE_AT, WORD_BYTES)),
        data=null_if_truncated(
            _record_field(DATA_AT, f"_bounds[_index + 1] - _start - {DATA_AT}")
        ),
    )
    return _map_records(packed, fields, skip_stub)


def decode_complete_records(packed: str) -> str:
    """Decode only the complete records, ignoring any malformed trailing bytes."""
    return f"filter({decode_records(packed, skip_stub=True)}, _record -> _record.data IS NOT NULL)"


def rejection_reason(
    is_exec: str, calldata: str, data: str, packed: str, records: str
) -> str:
    """Return `reason_code`, `reason` and `detail` for calldata that yields no batched calls, otherwise null.

    The arguments are the outputs of successive decoding stages, ending with the `records` array.
    """

    def build_rejection(code: str, reason: str, detail: str) -> str:
        return named_struct(
            reason_code=f"'{code}'", reason=reason, detail=f"'{detail}'"
        )

    def build_decode_error(detail: str) -> str:
        return build_rejection("decode_error", f"'{DECODE_ERROR_REASON}'", detail)

    selector_reason = f"concat('{NOT_MULTISEND_REASON}', {hex_digits(bytes_at(data, 0, SELECTOR_BYTES))})"
    return f"""
        CASE WHEN array_size({records}) > 0 THEN NULL
             WHEN ({is_exec}) IS NOT TRUE
             THEN {build_rejection("not_exec", f"'{NOT_EXEC_REASON}'", "no input, or another selector")}
             WHEN {calldata} IS NULL THEN {build_decode_error("the input is not valid hex")}
             WHEN {data} IS NULL THEN {build_decode_error("the first three arguments are not sound")}
             WHEN NOT {is_multisend(data)}
             THEN {build_rejection("not_multisend", selector_reason, "the data argument is another call")}
             WHEN {packed} IS NULL THEN {build_decode_error("the multiSend argument is not sound")}
             WHEN {records} IS NULL THEN {build_decode_error("the packed bytes end inside an address")}
             ELSE {build_rejection("empty_batch", "NULL", "the batch has no records")} END"""


def operation_name(operation: str) -> str:
    """Map a record's operation code to its name."""
    return f"CASE {operation} WHEN 0 THEN 'CALL' WHEN 1 THEN 'DELEGATECALL' ELSE 'UNKNOWN' END"


def encode_record(operation: str, target: str, value: str, data: str) -> str:
    """Encode one packed record. Return null if any field is null."""
    length = uint_bytes(f"length({data})")
    return f"concat({uint_bytes(operation, 1)}, {target}, {value}, {length}, {data})"


def encode_multisend(packed: str) -> str:
    """Encode packed records as canonical `multiSend` calldata."""
    return f"concat({binary(MULTISEND_SELECTOR)}, {uint_bytes(str(WORD_BYTES))}, {encode_bytes(packed)})"


def _record_field(offset: int, size: int | str) -> str:
    return bytes_at("_packed", f"_start + {offset}", size)


def _map_records(packed: str, record_expr: str, skip_stub: bool) -> str:
    """Evaluate `record_expr` for each record, which starts at `_start` and ends at `_bounds[_index + 1]`.

    A record's offset depends on the previous record's length, so the boundaries are computed with a fold.
    Only the last record can be shorter than a header, which bounds the number of iterations. Each
    iteration copies the accumulator array, so an inner fold builds small blocks and an outer fold
    collects them.
    """

    def next_offset(start: str) -> str:
        return f"{start} + {DATA_AT} + {size_at('_packed', f'{start} + {LENGTH_AT}')}"

    block_bytes = DATA_AT * _RECORDS_PER_BLOCK
    block = f"""
        aggregate(
            array_repeat(0, int(least(length(_packed) - _blocks[0][0], {block_bytes}) DIV {DATA_AT})),
            array({next_offset("_blocks[0][0]")}),
            (_found, _step) -> if(_found[0] < length(_packed), concat(array({next_offset("_found[0]")}), _found), _found)
        )"""
    boundaries = f"""
        reverse(flatten(aggregate(
            sequence(0, length(_packed), {block_bytes}), array(array(0)),
            (_blocks, _block) -> if(_blocks[0][0] < length(_packed), concat(array({block}), _blocks), _blocks)
        )))"""
    ends_in_stub = f"length(_packed) - get(_bounds, size(_bounds) - 2) < {VALUE_AT}"
    record_count = (
        f"size(_bounds) - if({ends_in_stub}, {2 if skip_stub else 'NULL'}, 1)"
    )
    mapped = f"transform(slice(_bounds, 1, {record_count}), (_start, _index) -> {record_expr})"
    return let(_packed=packed, _bounds=boundaries, result=mapped)
