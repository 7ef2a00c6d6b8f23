"""Binary storage for token ids, with each document compressed independently using a shared dictionary.

A folder of token files contains:

- `part-*.zst`: concatenated Zstandard frames, one per document, each an array of little-endian token ids;
- `dictionary.zdict`: the dictionary shared by all frames, which lets even short documents compress;
- `index`: a Parquet table with each document's file, byte offset, byte length and token count;
- `manifest.json`: the token id dtype and the SHA-256 of the dictionary and tokenizer, written last.

Each task attempt writes to a unique file name, and the index, which Spark commits, determines which files are valid.
A failed or re-executed task therefore leaves at worst an orphaned file.
"""

import hashlib
import itertools
import json
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from callscope.errors import JobError, SettingError
from callscope.llm.arrays import lengths_to_offsets, run_offsets
from callscope.llm.corpus import deterministic_rand, small_arrow_batches, text_bytes
from callscope.llm.parcels import pack
from callscope.llm.tokenizing import Encoder
from callscope.llm.words import chunks
from callscope.operators.joins import lookup_join
from callscope.sources import folders

DICTIONARY_BYTES = 112_640
SAMPLE_DOCUMENTS = 2_000
SAMPLE_DOCUMENT_BYTES = 4_096
TEXT_BYTES_PER_FILE = 256 << 20
COMPRESSION_LEVEL = 3

_ENCODE_BATCH_BYTES = 6 << 20
_IDS_PER_READ = 1 << 19
_IDS_PER_TASK = 64 << 20
_INDEX_SCHEMA = "doc_id BIGINT, file STRING, offset BIGINT, length BIGINT, start_in_file BIGINT, n_tokens BIGINT"

Serializer = Callable[
    [Iterator[pa.RecordBatch]], Iterator[tuple[pa.Array, list[np.ndarray]]]
]


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    *,
    special_tokens_as_text: bool = False,
    sample_documents: int = SAMPLE_DOCUMENTS,
    text_bytes_per_file: int = TEXT_BYTES_PER_FILE,
) -> "TokenFiles":
    """Tokenize each `text` in full, append `end_id`, and write the token ids to a new `folder`, sorted by `doc_id`.

    The dictionary is trained on the token ids of at most `sample_documents` short documents, and is empty if there
    are too few to train on. Null texts are treated as empty, null document ids sort last, ties are broken by text,
    and duplicate rows are preserved. Other columns are ignored, and empty input produces a folder with no part
    files. Invalid UTF-8 becomes replacement characters. A special token that appears literally in a text is encoded
    as that token, unless `special_tokens_as_text` is set.
    """
    spark = documents.sparkSession
    if folders.glob_paths(spark, f"{folder}/*"):
        raise SettingError(f"{folder} is not empty")
    folder = _qualify_path(spark, folder)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    dtype = (
        "<u2"
        if max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        < 1 << 16
        else "<u4"
    )
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer_json)
    end_token = np.array([end_id], dtype)

    def serialize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(
                tokenizer_broadcast.value, dtype, special_tokens_as_text
            )
            for chunk in chunks(batch["text"], _ENCODE_BATCH_BYTES):
                yield batch["doc_id"][chunk], [
                    np.concatenate([ids, end_token])
                    for ids in encoder.encode(batch["text"][chunk])
                ]
            pa.default_memory_pool().release_unused()

    texts = documents.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    is_short = text_bytes().between(1, SAMPLE_DOCUMENT_BYTES)
    total_bytes, num_short = texts.agg(
        F.sum(text_bytes()), F.count_if(is_short)
    ).first()
    sample = texts.filter(
        is_short
        & (deterministic_rand("doc_id", "text") * num_short < 1.2 * sample_documents)
    )
    dictionary = _train_dictionary(
        sample.orderBy(deterministic_rand("doc_id", "text")).limit(sample_documents),
        serialize,
    )

    order = F.asc_nulls_last("doc_id")
    num_files = max(
        -(-(total_bytes or 0) // text_bytes_per_file),
        spark.sparkContext.defaultParallelism,
    )
    # A text prefix in the partition key is enough to spread the rows of a skewed doc_id across several files.
    ordered = texts.repartitionByRange(
        num_files, order, F.left("text", F.lit(64))
    ).sortWithinPartitions(order, "text")
    index = ordered.mapInArrow(
        partial(_write_part, folder, dictionary, serialize), _INDEX_SCHEMA
    )
    with small_arrow_batches(spark):
        index.write.parquet(f"{folder}/index")
    folders.write_bytes(spark, f"{folder}/dictionary.zdict", dictionary)
    manifest = {
        "dtype": dtype,
        "end_id": end_id,
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "tokenizer_sha256": hashlib.sha256(tokenizer_json.encode()).hexdigest(),
    }
    folders.write_text(spark, f"{folder}/manifest.json", json.dumps(manifest, indent=2))
    return TokenFiles(spark, folder)


class TokenFiles:
    """Reader for a completed folder of token files. Verifies the dictionary checksum on open."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = _qualify_path(spark, folder)
        manifest_path = folders.require(
            spark, f"{self.folder}/manifest.json", "finished token files"
        )
        self.manifest = json.loads(folders.read_text(spark, manifest_path))
        self.dictionary = folders.read_bytes(spark, f"{self.folder}/dictionary.zdict")
        if (
            hashlib.sha256(self.dictionary).hexdigest()
            != self.manifest["dictionary_sha256"]
        ):
            raise JobError(
                f"the dictionary in {folder} is not the one that its documents were compressed with"
            )

    def index(self) -> DataFrame:
        """Return each document's `doc_id`, `file`, `offset`, `length`, `n_tokens` and `start` (global token offset)."""
        index = self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.folder}/index")
        files = index.groupBy("file").agg(F.sum("n_tokens").alias("total"))
        files = files.select(
            "file",
            (F.sum("total").over(Window.orderBy("file")) - F.col("total")).alias(
                "before"
            ),
        )
        return lookup_join(index, files, "file").selectExpr(
            "doc_id",
            "file",
            "offset",
            "length",
            "n_tokens",
            "before + start_in_file AS start",
        )

    def read(self, predicate: Column | str = "true") -> DataFrame:
        """Return `doc_id`, `start`, `n_tokens` and `ids` for the documents whose index rows match `predicate`.

        Only the matching byte ranges are fetched. `ids` is binary: little-endian unsigned 32-bit integers.
        """
        index = self.index().filter(predicate)
        total_tokens = index.agg(F.sum("n_tokens")).first()[0] or 0
        num_partitions = max(
            -(-total_tokens // _IDS_PER_TASK),
            self.spark.sparkContext.defaultParallelism,
        )
        partitioned = index.repartition(
            num_partitions, F.expr(f"start div {_IDS_PER_READ}")
        ).sortWithinPartitions("start")
        read_partition = partial(
            _read_frames, self.folder, self.dictionary, self.manifest["dtype"]
        )
        return partitioned.mapInArrow(
            read_partition, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
        )


def _qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URI, so that Spark and Arrow resolve it identically on every node."""
    file_system, path = folders.get_filesystem_and_path(spark, str(folder))
    return file_system.makeQualified(path).toString()


def _resolve_arrow_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _train_dictionary(sample: DataFrame, serialize: Serializer) -> bytes:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"ids": [ids.tobytes() for ids in id_arrays]})
            for _, id_arrays in serialize(batches)
        )

    encoded = (
        sample.mapInArrow(encode_batches, "ids BINARY").toArrow()["ids"].to_pylist()
    )
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, encoded, k=256, d=6, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _load_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def _write_part(
    folder: str,
    dictionary: bytes,
    serialize: Serializer,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    file_name = f"part-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.zst"
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, _load_dictionary(dictionary), write_checksum=True
    )
    file_system, path = _resolve_arrow_filesystem(folder)
    file_system.create_dir(path)
    bytes_written = tokens_written = 0
    with file_system.open_output_stream(
        f"{path}/{file_name}", compression=None
    ) as stream:
        for doc_ids, id_arrays in serialize(itertools.chain([first_batch], batches)):
            frames = [compressor.compress(ids) for ids in id_arrays]
            stream.write(b"".join(frames))
            byte_offsets, token_offsets = bytes_written + lengths_to_offsets(
                list(map(len, frames))
            ), tokens_written + lengths_to_offsets(list(map(len, id_arrays)))
            bytes_written, tokens_written = byte_offsets[-1], token_offsets[-1]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "file": pa.repeat(file_name, len(frames)),
                    "offset": byte_offsets[:-1],
                    "length": np.diff(byte_offsets),
                    "start_in_file": token_offsets[:-1],
                    "n_tokens": np.diff(token_offsets),
                }
            )


def _read_frames(
    folder: str, dictionary: bytes, dtype: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decompress the documents for sorted index rows, coalescing adjacent frames in a file into a single read."""
    decompressor = zstandard.ZstdDecompressor(_load_dictionary(dictionary))
    file_system, path = _resolve_arrow_filesystem(folder)
    for batch in batches:
        offsets, lengths, starts = (
            batch[name].to_numpy() for name in ("offset", "length", "start")
        )
        coalesce_keys = [
            batch["file"].dictionary_encode().indices,
            offsets - lengths_to_offsets(lengths)[:-1],
            starts // _IDS_PER_READ,
        ]
        read_bounds = np.unique(
            np.concatenate([run_offsets(np.asarray(keys)) for keys in coalesce_keys])
        )
        for start_row, end_row in itertools.pairwise(read_bounds):
            frame_offsets = lengths_to_offsets(lengths[start_row:end_row]).tolist()
            with file_system.open_input_file(
                f"{path}/{batch['file'][start_row]}"
            ) as stream:
                frames = stream.read_at(frame_offsets[-1], offsets[start_row])
            decompressed = [
                decompressor.decompress(frames[low:high])
                for low, high in itertools.pairwise(frame_offsets)
            ]
            ids = np.frombuffer(b"".join(decompressed), dtype)
            token_offsets = (
                lengths_to_offsets(list(map(len, decompressed))) // ids.itemsize
            )
            columns = {
                "n_tokens": np.diff(token_offsets),
                "ids": pack(ids.astype("<u4"), token_offsets),
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][start_row:end_row],
                    "start": starts[start_row:end_row],
                    **columns,
                }
            )
