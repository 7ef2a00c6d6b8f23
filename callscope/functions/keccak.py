"""Pandas UDFs for function selectors and checksum addresses. Both need Keccak-256, which Spark lacks.

The hash follows the published specification and is vectorized over each Arrow batch: each lane of the
state is a NumPy array with one element per message. Values are deduplicated within a batch before
hashing, so a hot address needs no extra hashing and no shuffle.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_BYTES = 136
_BLOCK_LANES = _BLOCK_BYTES // 8
_HASH_BATCH_SIZE = 512


def function_selector(signature: Column | str) -> Column:
    """Return the first four bytes of a function signature's hash. The signature is not normalized."""
    return F.pandas_udf(_compute_selectors, "binary")(signature)


def checksum_address(address: Column | str) -> Column:
    """Format a 20-byte address as a mixed-case EIP-55 checksum address."""
    return F.pandas_udf(_compute_checksum_addresses, "string")(address)


def _compute_selectors(signatures: pd.Series) -> pd.Series:
    codes, uniques = pd.factorize(signatures)
    digests = _keccak256([signature.encode() for signature in uniques])
    return _expand_to_rows([digest[:4].tobytes() for digest in digests], codes)


def _compute_checksum_addresses(addresses: pd.Series) -> pd.Series:
    codes, uniques = pd.factorize(addresses)
    hex_addresses = [address.hex().encode() for address in uniques]
    digits = np.frombuffer(b"".join(hex_addresses), np.uint8).reshape(-1, 40)
    uppercase_mask = (
        np.unpackbits(_keccak256(hex_addresses)[:, :20], axis=1)[:, ::4] == 1
    )
    checksummed = np.where(
        uppercase_mask & (digits >= ord("a")), digits - (ord("a") - ord("A")), digits
    )
    return _expand_to_rows(
        ["0x" + row.tobytes().decode() for row in checksummed], codes
    )


def _expand_to_rows(results: list, codes: np.ndarray) -> pd.Series:
    """Map the results for unique values back to the input rows. `factorize` encodes nulls as -1."""
    return pd.Series(np.array([*results, None], dtype=object)[codes])


def _keccak256(messages: list[bytes]) -> np.ndarray:
    """Compute the 32-byte Keccak-256 digests, one row per message."""
    digests = np.zeros((len(messages), 32), np.uint8)
    block_counts = (
        np.fromiter(map(len, messages), np.int64, len(messages)) // _BLOCK_BYTES + 1
    )
    for n_blocks in np.unique(block_counts):
        matching_rows = np.flatnonzero(block_counts == n_blocks)
        for rows in np.array_split(
            matching_rows, len(matching_rows) // _HASH_BATCH_SIZE + 1
        ):
            buffer = bytearray().join(
                (messages[row] + b"\x01").ljust(n_blocks * _BLOCK_BYTES, b"\0")
                for row in rows
            )
            padded = np.frombuffer(buffer, np.uint8).reshape(len(rows), -1)
            padded[:, -1] |= 0x80
            digests[rows] = _sponge(np.hsplit(padded.view("<u8"), n_blocks))
    return digests


def _sponge(blocks: list[np.ndarray]) -> np.ndarray:
    state = np.zeros((25, len(blocks[0])), np.uint64)
    for block in blocks:
        state[:_BLOCK_LANES] ^= block.T
        state = _permute(state)
    return np.ascontiguousarray(state[:4].T, "<u8").view(np.uint8)


def _permute(state: np.ndarray) -> np.ndarray:
    """Apply the Keccak-f[1600] permutation to 25 lanes, where lane (x, y) is row x + 5y."""
    for round_constant in _ROUND_CONSTANTS:
        planes = state.reshape(5, 5, -1)
        parity = np.bitwise_xor.reduce(planes)
        planes ^= np.roll(parity, 1, axis=0) ^ _rotate(
            np.roll(parity, -1, axis=0), np.uint64(1)
        )
        planes = _rotate(state[_LANE_SOURCES], _LANE_ROTATIONS).reshape(5, 5, -1)
        state = (
            planes ^ (~np.roll(planes, -1, axis=1) & np.roll(planes, -2, axis=1))
        ).reshape(25, -1)
        state[0] ^= round_constant
    return state


def _rotate(lanes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return (lanes << bits) | (lanes >> (64 - bits) % 64)


def _build_rho_pi_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of each lane's source index and rotation offset for the rho and pi steps."""
    sources = np.zeros(25, np.intp)
    rotations = np.zeros((25, 1), np.uint64)
    x, y = 1, 0
    for step in range(1, 25):
        source = x + 5 * y
        x, y = y, (2 * x + 3 * y) % 5
        sources[x + 5 * y], rotations[x + 5 * y] = source, step * (step + 1) // 2 % 64
    return sources, rotations


def _build_round_constants() -> np.ndarray:
    """Generate the 24 round constants for the iota step using the specification's LFSR."""
    constants, lfsr = [0] * 24, 1
    for round_index in range(24):
        for power in range(7):
            constants[round_index] |= (lfsr & 1) << (2**power - 1)
            lfsr = (lfsr << 1) ^ (0x171 if lfsr & 0x80 else 0)
    return np.array(constants, np.uint64)


_LANE_SOURCES, _LANE_ROTATIONS = _build_rho_pi_tables()
_ROUND_CONSTANTS = _build_round_constants()
