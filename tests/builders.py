"""Builders for test calldata, responses and source directories. All addresses, hashes and responses are synthetic."""

import json
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from callscope.sources.schemas import SOURCE_TABLES

MAX_UINT = 2**256 - 1
EXEC = bytes.fromhex("6a761202")
MULTISEND = bytes.fromhex("8d80ff0a")
TRANSFER = bytes.fromhex("a9059cbb")
APPROVE = bytes.fromhex("095ea7b3")

_ARROW_TYPES = {
    "binary": pa.binary(),
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_id_counter = count(1)


def address(number: int) -> bytes:
    return number.to_bytes(20)


ZERO = address(0)
BATCHER = address(0xBA1)
SECOND_BATCHER = address(0xBA2 << 148)
FACTORY = address(0xFAC)
REGISTRY = [
    {"address": BATCHER, "list_kind": "batch", "contract_name": "on both lists"},
    {
        "address": BATCHER,
        "list_kind": "infrastructure",
        "contract_name": "on both lists",
    },
    {"address": SECOND_BATCHER, "list_kind": "batch", "contract_name": "batch only"},
    {
        "address": FACTORY,
        "list_kind": "infrastructure",
        "contract_name": "infrastructure only",
    },
]


def text(data: bytes) -> str:
    return "0x" + data.hex()


def moment(iso: str) -> datetime:
    return datetime.fromisoformat(iso).replace(tzinfo=UTC)


def word(value: int | bytes) -> bytes:
    return value.rjust(32, b"\0") if isinstance(value, bytes) else value.to_bytes(32)


def encode_bytes(data: bytes) -> bytes:
    return word(len(data)) + data + bytes(-len(data) % 32)


def replace_word(calldata: bytes, offset: int, value: int) -> bytes:
    return calldata[:offset] + word(value) + calldata[offset + 32 :]


def exec_input(
    to: bytes,
    data: bytes = b"",
    value: int = 0,
    operation: int = 0,
    signatures: bytes = b"",
    gas: int = 0,
):
    words = (
        to,
        value,
        320,
        operation,
        gas,
        gas // 2,
        gas // 3,
        0,
        0,
        320 + len(encode_bytes(data)),
    )
    return (
        EXEC
        + b"".join(map(word, words))
        + encode_bytes(data)
        + encode_bytes(signatures)
    )


def record(
    target: bytes, data: bytes = b"", value: int = 0, operation: int = 0
) -> bytes:
    return bytes([operation]) + target + word(value) + word(len(data)) + data


def multisend(*records: bytes) -> bytes:
    return MULTISEND + word(32) + encode_bytes(b"".join(records))


def batch_input(*records: bytes, to: bytes = BATCHER) -> bytes:
    return exec_input(to, multisend(*records), operation=1)


def transaction(
    wallet: bytes,
    calldata: bytes | None,
    at: str | datetime = "2025-06-15",
    **overrides,
) -> dict:
    at = moment(at) if isinstance(at, str) else at
    row = {
        "address": wallet,
        "tx_hash": word(next(_id_counter)),
        "block_date": at.date(),
        "block_time": at,
    }
    return (
        row
        | {
            "method": "execTransaction",
            "success": True,
            "input": calldata,
            "loaded_at": at,
        }
        | overrides
    )


def call(
    wallet: bytes, target: bytes, at: str | datetime = "2025-06-15", **overrides
) -> dict:
    return transaction(wallet, exec_input(target), at, **overrides)


def abi(functions=(), events=()) -> str:
    entries = [("function", name) for name in functions] + [
        ("event", name) for name in events
    ]
    return json.dumps(
        [
            {"type": entry_type, "name": name, "inputs": []}
            for entry_type, name in entries
        ]
    )


TOKEN_FUNCTIONS = (
    "totalSupply",
    "balanceOf",
    "transfer",
    "transferFrom",
    "approve",
    "allowance",
)
TOKEN_ABI = abi(TOKEN_FUNCTIONS, ("Transfer", "Approval"))


def explorer_response(
    name="Vault", abi_text="[]", implementation="", status="1"
) -> str:
    item = {"ContractName": name, "ABI": abi_text, "Implementation": implementation}
    return json.dumps({"status": status, "result": [item]})


def lookup(contract: bytes | str, at: str | datetime = "2025-01-15", **answer) -> dict:
    address_text = contract if isinstance(contract, str) else text(contract)
    at = moment(at) if isinstance(at, str) else at
    return {
        "lookup_id": next(_id_counter),
        "address": address_text,
        "fetched_at": at,
    } | answer


def add_file(source: Path | str, table: str, rows: list[dict]) -> None:
    """Append one Parquet file to a source table. Columns missing from a row are written as null."""
    columns = [column.split() for column in SOURCE_TABLES[table].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    table_dir = Path(source) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and then rename it, so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / ".arriving")
    (table_dir / ".arriving").rename(
        table_dir / f"file-{next(_id_counter):08d}.parquet"
    )


def write_source(base_dir: Path, **tables: list[dict]) -> str:
    """Write a source with the given tables, the test registry and all other tables empty, and return its path."""
    for name in SOURCE_TABLES:
        add_file(
            base_dir / "source",
            name,
            ({"address_registry": REGISTRY} | tables).get(name, []),
        )
    return str(base_dir / "source")


def read_rows(source: Path | str, table: str) -> list[dict]:
    return pq.read_table(Path(source) / f"{table}.parquet").to_pylist()
