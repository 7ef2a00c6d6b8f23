"""Corpus table schemas, document join keys, and helpers for distributing work across executors."""

import pickle
from contextlib import AbstractContextManager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.operators.joins import lookup_join
from callscope.session import setting, stage
from callscope.sources import folders

TABLE_SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}


def read_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read `<source>/<table_name>.parquet` and cast it to its declared schema, dropping extra columns."""
    df = spark.read.parquet(
        folders.require(
            spark,
            f"{str(source).rstrip('/')}/{table_name}.parquet",
            f"table {table_name}",
        )
    )
    columns = (column.split() for column in TABLE_SCHEMAS[table_name].split(", "))
    return df.selectExpr(
        *[f"CAST({column} AS {data_type})" for column, data_type in columns]
    )


def row_key() -> Column:
    """Build a non-null key for joining results back to documents, even when `doc_id` is null or duplicated.

    Only rows with the same id and text share a key, so duplicate texts with different ids do not cause skew.
    """
    return F.concat_ws(
        ":", F.col("doc_id").cast("string"), F.hex(F.xxhash64("text"))
    ).alias("row_key")


def distinct_texts(documents: DataFrame) -> DataFrame:
    """Return the distinct `text` values, treating null as an empty string.

    Only texts with a duplicate hash are compared and staged. The rest are re-read from `documents` on each use.
    """
    texts = documents.selectExpr("coalesce(text, '') AS text").withColumn(
        "text_hash", F.xxhash64("text")
    )
    duplicate_hashes = stage(
        texts.groupBy("text_hash").count().filter("count > 1").select("text_hash")
    )
    deduplicated = stage(
        lookup_join(texts, duplicate_hashes, "text_hash", "left_semi")
        .select("text")
        .distinct()
    )
    return (
        lookup_join(texts, duplicate_hashes, "text_hash", "left_anti")
        .select("text")
        .union(deduplicated)
    )


def text_bytes() -> Column:
    """Return the size of `text` in UTF-8 bytes, or 0 for null."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")


def deterministic_rand(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def compute_num_groups(
    spark: SparkSession, total_size: int, target_group_size: int
) -> int:
    """Return how many groups of about `target_group_size` hold `total_size`, with enough to keep every core busy."""
    return max(
        -(-total_size // target_group_size), 2 * spark.sparkContext.defaultParallelism
    )


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit Arrow batches to a few MB, since the JVM and Python each hold several copies of a batch."""
    return setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size together with its class definition."""
    return spark.sparkContext.broadcast(_PickledPayload(cloudpickle.dumps(model)))


class _PickledPayload(bytes):
    """Pickled bytes that deserialize to the original object after another pickle round trip."""

    def __reduce__(self):
        return pickle.loads, (bytes(self),)
