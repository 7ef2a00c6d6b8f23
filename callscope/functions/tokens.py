"""Decoding of ERC-20 token calls and `symbol()` return data."""

from callscope.functions.sqltext import inline_steps
from callscope.functions.words import (
    ADDRESS_BYTES,
    SELECTOR_BYTES,
    WORD_BYTES,
    extract_argument,
    argument_fits,
    decode_bytes_argument,
    has_selector,
)

# ERC-20 selectors for transfer, approve and transferFrom.
TRANSFER_SELECTOR = bytes.fromhex("a9059cbb")
APPROVE_SELECTOR = bytes.fromhex("095ea7b3")
TRANSFER_FROM_SELECTOR = bytes.fromhex("23b872dd")
TOKEN_SELECTORS = (TRANSFER_SELECTOR, APPROVE_SELECTOR, TRANSFER_FROM_SELECTOR)


def is_token_call(calldata: str, selector: bytes) -> str:
    """Check whether `calldata` calls `selector` with two valid arguments: an address and an amount."""
    return f"""({has_selector(calldata, selector)}
                AND length({calldata}) >= {SELECTOR_BYTES + 2 * WORD_BYTES}
                AND {argument_fits(calldata, 0, ADDRESS_BYTES)})"""


def decode_counterparty(calldata: str) -> str:
    """Extract the recipient of a transfer or the spender of an approval."""
    return extract_argument(calldata, 0, ADDRESS_BYTES)


def decode_amount(calldata: str) -> str:
    """Extract the amount of a transfer or approval as a 32-byte word."""
    return extract_argument(calldata, 1)


def decode_symbol(return_data: str, request_error: str) -> str:
    """Decode an ABI-encoded UTF-8 symbol. Return null if the request failed or the data is invalid."""
    steps = decode_bytes_argument(
        "_text",
        return_data,
        0,
        arity=1,
        only_if=f"{request_error} IS NULL",
        first_word=0,
    )
    return f"try_validate_utf8(CAST({inline_steps(steps)} AS STRING))"
