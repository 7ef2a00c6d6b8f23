"""Pack many small numeric values into a few rows to reduce shuffle overhead.

With one row per word, per-row overhead would exceed the payload. Instead, all the data that a block of documents
sends to a group is packed into the binary columns of a single row (a parcel).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData

from callscope.llm.arrays import mix_bits
from callscope.llm.corpus import row_key
from callscope.llm.words import chunks

BLOCK_BYTES = 2 << 20
MAX_TASKS = 200_000


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select `row_key` and `text`, sorted within partitions so that a recomputed task produces the same blocks."""
    return documents.select(row_key(), "text").sortWithinPartitions("row_key")


def iter_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split a partition into blocks of bounded text size, each with an id that is unique across partitions."""
    blocks = (
        batch[rows] for batch in batches for rows in chunks(batch["text"], BLOCK_BYTES)
    )
    return enumerate(blocks, TaskContext.get().partitionId() << 32)


def group_round_robin(rows: DataFrame, group_col: str, num_groups: int) -> GroupedData:
    """Group rows by consecutive ids assigned to partitions round-robin. Hashing so few keys would cause skew."""
    keyed_df = rows.withColumn(group_col, rows[group_col].cast("int"))
    return keyed_df.repartitionById(min(num_groups, MAX_TASKS), group_col).groupBy(
        group_col
    )


def passthrough_group(block: int, num_groups: int) -> int:
    """Return the group id for a block's passthrough rows, which need no processing."""
    return int(mix_bits(np.array([block], np.uint64))[0]) % num_groups


def pack(values: np.ndarray, bounds: np.ndarray | None = None) -> pa.Array:
    """Pack `values` into a binary array with one element per segment of `bounds`, or a single element by default."""
    bounds = np.array([0, len(values)]) if bounds is None else bounds
    offsets = pa.array(
        bounds * values.itemsize * np.prod(values.shape[1:], dtype=int), pa.int32()
    )
    data = pa.py_buffer(np.ascontiguousarray(values).ravel())
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets.buffers()[1], data]
    )


def unpack(cells: pa.Array | pa.ChunkedArray, dtype) -> np.ndarray:
    """Unpack and concatenate the elements of a binary array into a NumPy array of `dtype`."""
    arrays = cells.chunks if isinstance(cells, pa.ChunkedArray) else [cells]
    return np.frombuffer(
        b"".join(_data_buffer(array) for array in arrays if len(array)), dtype
    )


def packed_lengths(cells: pa.Array | pa.ChunkedArray, dtype) -> np.ndarray:
    """Return the number of `dtype` values packed in each binary element."""
    return pc.binary_length(cells).fill_null(0).to_numpy() // np.dtype(dtype).itemsize


def build_record_batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """Build a batch of `schema`, sized by the first column given. Scalars are repeated; missing columns are null."""
    num_rows = len(next(iter(columns.values())))

    def build_column(field: pa.Field) -> pa.Array:
        value = columns.get(field.name)
        is_scalar = value is None or np.isscalar(value)
        return (
            pa.repeat(pa.scalar(value, field.type), num_rows)
            if is_scalar
            else pa.array(value).cast(field.type)
        )

    return pa.record_batch([build_column(field) for field in schema], schema)


def replace_columns(rows: pa.Table, /, **columns: pa.Array) -> pa.Table:
    """Return a new table with the named columns replaced."""
    return pa.table({name: columns.get(name, rows[name]) for name in rows.column_names})


def _data_buffer(cells: pa.Array) -> pa.Buffer | bytes:
    _, offsets, data = cells.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if cells.type == pa.large_binary() else np.int32
    )[cells.offset :]
    return data[int(offsets[0]) : int(offsets[len(cells)])] if data else b""
