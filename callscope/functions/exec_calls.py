"""Encoding and decoding of `execTransaction`, which owners call to execute a transaction from a wallet."""

from callscope.functions.sqltext import Steps, binary, named_struct
from callscope.functions.words import (
    ADDRESS_BYTES,
    SELECTOR_BYTES,
    WORD_BYTES,
    extract_argument,
    argument_fits,
    decode_bytes_argument,
    encode_bytes,
    has_selector,
    pad_to_word,
    decode_small_uint,
    uint_bytes,
)

# Function name, selector and argument indices in ABI order.
EXEC_METHOD = "execTransaction"
EXEC_SELECTOR = bytes.fromhex("6a761202")
EXEC_ARG_COUNT = 10
(
    TO,
    VALUE,
    DATA,
    OPERATION,
    TX_GAS,
    BASE_GAS,
    GAS_PRICE,
    GAS_TOKEN,
    REFUND_RECEIVER,
    SIGNATURES,
) = range(EXEC_ARG_COUNT)

DESTINATION_END = SELECTOR_BYTES + WORD_BYTES


def decode_destination(calldata: str) -> str:
    """Extract the address in the first argument without validating the calldata."""
    return extract_argument(calldata, TO, ADDRESS_BYTES)


def decode_value(calldata: str) -> str:
    """Extract the `value` word. Only meaningful when `decode_data` yields a non-null result."""
    return extract_argument(calldata, VALUE)


def decode_operation(calldata: str) -> str:
    """Extract `operation` as one byte. Nonzero means a delegatecall, which runs with the wallet's permissions."""
    return extract_argument(calldata, OPERATION, 1)


def decode_data(name: str, calldata: str, only_if: str = "true") -> Steps:
    """Return steps that bind `name` to the `data` argument, or null unless the first three arguments are valid.

    Only those three are validated: they define the wallet's action, so a malformed later argument must
    not cause the call to be dropped.
    """
    is_exec = f"{only_if} AND {has_selector(calldata, EXEC_SELECTOR)} AND {argument_fits(calldata, TO, ADDRESS_BYTES)}"
    return decode_bytes_argument(name, calldata, DATA, arity=3, only_if=is_exec)


def decode_arguments(name: str, calldata: str, only_if: str = "true") -> Steps:
    """Return steps that bind `name` to a struct of all ten arguments, or null if any is invalid.

    Amounts remain 32-byte words.
    """
    sizes = {
        TO: ADDRESS_BYTES,
        OPERATION: 1,
        GAS_TOKEN: ADDRESS_BYTES,
        REFUND_RECEIVER: ADDRESS_BYTES,
    }
    size_checks = [
        argument_fits(calldata, index, size) for index, size in sizes.items()
    ]
    is_valid_head = " AND ".join(
        [only_if, has_selector(calldata, EXEC_SELECTOR), *size_checks]
    )
    arguments = named_struct(
        to_address=decode_destination(calldata),
        value=extract_argument(calldata, VALUE),
        data="_data",
        operation=f"int({decode_small_uint(decode_operation(calldata))})",
        safe_tx_gas=extract_argument(calldata, TX_GAS),
        base_gas=extract_argument(calldata, BASE_GAS),
        gas_price=extract_argument(calldata, GAS_PRICE),
        gas_token=extract_argument(calldata, GAS_TOKEN, ADDRESS_BYTES),
        refund_receiver=extract_argument(calldata, REFUND_RECEIVER, ADDRESS_BYTES),
        signatures="_signatures",
    )
    return (
        decode_bytes_argument(
            "_data", calldata, DATA, EXEC_ARG_COUNT, only_if=is_valid_head
        )
        | decode_bytes_argument(
            "_signatures",
            calldata,
            SIGNATURES,
            EXEC_ARG_COUNT,
            only_if="_data IS NOT NULL",
        )
        | {name: f"CASE WHEN _signatures IS NOT NULL THEN {arguments} END"}
    )


def encode_arguments(name: str, arguments: str) -> Steps:
    """Return steps that bind `name` to canonical calldata for a struct with the `decode_arguments` schema."""
    head_size = EXEC_ARG_COUNT * WORD_BYTES
    parts = (
        binary(EXEC_SELECTOR),
        pad_to_word(f"{arguments}.to_address"),
        f"{arguments}.value",
        uint_bytes(str(head_size)),
        uint_bytes(f"{arguments}.operation"),
        f"{arguments}.safe_tx_gas",
        f"{arguments}.base_gas",
        f"{arguments}.gas_price",
        pad_to_word(f"{arguments}.gas_token"),
        pad_to_word(f"{arguments}.refund_receiver"),
        uint_bytes(f"{head_size} + length(_encoded_data)"),
        "_encoded_data",
        encode_bytes(f"{arguments}.signatures"),
    )
    return {
        "_encoded_data": encode_bytes(f"{arguments}.data"),
        name: f"concat({', '.join(parts)})",
    }


def operation_name(operation: str) -> str:
    """Map an `execTransaction` operation code to its name."""
    return f"CASE WHEN {operation} = 0 THEN 'CALL' WHEN {operation} > 0 THEN 'DELEGATE_CALL' END"
