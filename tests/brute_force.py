"""Unoptimized reference implementations of the decoders and hash function, based directly on their specs."""

import re
from functools import cache
from typing import NamedTuple

from tests.builders import EXEC, MULTISEND, ZERO, read_rows


class Call(NamedTuple):
    target: bytes
    value: int | None = None
    data: bytes | None = None


def unhex(hex_string: str | None) -> bytes | None:
    is_valid = hex_string is not None and re.fullmatch(
        r"(0x)?([0-9a-fA-F]{2})*", hex_string
    )
    return bytes.fromhex(hex_string.removeprefix("0x")) if is_valid else None


def decode_bytes_argument(words: bytes, index: int, arity: int) -> bytes | None:
    start = int.from_bytes(words[32 * index : 32 * index + 32]) + 32
    size = int.from_bytes(words[start - 32 : start])
    end = start + size + -size % 32
    is_valid = (
        32 * arity + 32 <= start
        and end <= len(words)
        and not any(words[start + size : end])
    )
    return words[start : start + size] if is_valid else None


def decode_exec_data(calldata: bytes) -> bytes | None:
    return (
        decode_bytes_argument(calldata[4:], 2, 3)
        if calldata.startswith(EXEC + bytes(12))
        else None
    )


def split_records(packed: bytes) -> tuple[list[Call], bool]:
    """Return the complete and truncated records, and whether unparsed trailing bytes remain."""
    calls = []
    while len(packed) >= 21:
        size = 85 + int.from_bytes(packed[53:85])
        value_and_data = (
            (int.from_bytes(packed[21:53]), packed[85:size])
            if size <= len(packed)
            else ()
        )
        calls.append(Call(packed[1:21], *value_and_data))
        packed = packed[size:]
    return calls, bool(packed)


def decode_multisend(data: bytes | None) -> list[Call] | None:
    packed = (
        decode_bytes_argument(data[4:], 0, 1)
        if data and data.startswith(MULTISEND)
        else None
    )
    calls, is_malformed = (None, True) if packed is None else split_records(packed)
    return None if is_malformed else calls


def decode_multisend_lenient(payload: str | None) -> list[Call]:
    data = unhex(payload) or b""
    start = 36 + int.from_bytes(data[4:36])
    packed = data[start:][: int.from_bytes(data[start - 32 : start])]
    return split_records(packed)[0] if data.startswith(MULTISEND) else []


def walk_call_tree(call: Call, path: str = "0"):
    inner_data = decode_exec_data(call.data or b"")
    children = decode_multisend(call.data) or (
        [] if inner_data is None else [Call(call.data[16:36], None, inner_data)]
    )
    yield path, path.count("."), call.target, not children
    for position, child in enumerate(children, start=1):
        yield from walk_call_tree(child, f"{path}.{position}")


def source_calls(source) -> list[tuple[dict, Call]]:
    """Return a (transaction, call) pair for every direct and batched call in the source."""
    batch_contracts = {
        row["address"]
        for row in read_rows(source, "address_registry")
        if row["list_kind"] == "batch"
    }
    calls = []
    for row in read_rows(source, "wallet_transactions"):
        calldata = row["input"] or b""
        if (
            row["method"] != "execTransaction"
            or not row["success"]
            or len(calldata) < 36
        ):
            continue
        destination, data = calldata[16:36], decode_exec_data(calldata)
        if destination in batch_contracts:
            calls += [(row, call) for call in decode_multisend(data) or []]
        elif destination != ZERO:
            calls.append(
                (
                    row,
                    Call(
                        destination,
                        None if data is None else int.from_bytes(calldata[36:68]),
                        data,
                    ),
                )
            )
    return calls


@cache
def keccak(message: bytes, suffix: int = 0x01) -> bytes:
    """Compute the Keccak-256 digest, or the SHA3-256 digest if suffix is 0x06."""

    def rotate_left(lane, bits):
        return (lane << bits % 64 | lane >> -bits % 64) % 2**64

    padded = bytearray(message + bytes([suffix]) + bytes(-(len(message) + 1) % 136))
    padded[-1] |= 0x80
    lanes = {(x, y): 0 for x in range(5) for y in range(5)}
    for start in range(0, len(padded), 136):
        for i in range(17):
            lanes[i % 5, i // 5] ^= int.from_bytes(
                padded[start + 8 * i : start + 8 * i + 8], "little"
            )
        lfsr = 1
        for _ in range(24):
            parity = [
                lanes[x, 0] ^ lanes[x, 1] ^ lanes[x, 2] ^ lanes[x, 3] ^ lanes[x, 4]
                for x in range(5)
            ]
            lanes = {
                (x, y): v ^ parity[x - 1] ^ rotate_left(parity[(x + 1) % 5], 1)
                for (x, y), v in lanes.items()
            }
            permuted, (x, y), bits = dict(lanes), (1, 0), 0
            for step in range(1, 25):
                bits += step
                permuted[y, (2 * x + 3 * y) % 5] = rotate_left(lanes[x, y], bits)
                x, y = y, (2 * x + 3 * y) % 5
            lanes = {
                (x, y): v ^ (~permuted[(x + 1) % 5, y] & permuted[(x + 2) % 5, y])
                for (x, y), v in permuted.items()
            }
            for bit in (0, 1, 3, 7, 15, 31, 63):
                lanes[0, 0] ^= (lfsr & 1) << bit
                lfsr = (lfsr * 2 ^ lfsr // 128 * 0x71) % 256
    return b"".join(lanes[x, 0].to_bytes(8, "little") for x in range(4))


def checksum(address: bytes) -> str:
    pairs = zip(address.hex(), keccak(address.hex().encode()).hex())
    return "0x" + "".join(
        digit.upper() if hash_digit >= "8" else digit for digit, hash_digit in pairs
    )


def selector(signature: str) -> str:
    return keccak(signature.encode())[:4].hex()
