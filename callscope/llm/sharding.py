"""Hilbert curve sharding, which enables data skipping for filters on any of several columns.

Each column is split into quantile buckets with roughly equal row counts. The curve traverses the resulting grid so
that points close on the curve are close in every dimension. Each shard is a contiguous range of the curve.
"""

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.errors import SettingError
from callscope.operators.joins import lookup_join
from callscope.operators.ordering import SortedSlices
from callscope.session import stage, stage_with_metrics

BITS = 8
MAX_BITS = 10

ADDED_COLUMNS = ["curve_index", "shard", "slot"]

_CUT_POINTS_SCHEMA = "array<struct<cell: long, first: {}>>"


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    weight: Column | None = None,
    bits: int = BITS,
) -> DataFrame:
    """Add each row's `curve_index`, zero-based `shard` and `slot` (its zero-based row number within the shard).

    Shard row counts differ by at most one. If an integer `weight` such as a byte size is given, shards are balanced
    by total weight instead; weights that are null or below 1 count as 1. A shard boundary may fall inside a grid
    cell, so a heavily skewed value is spread across as many shards as it needs.

    Nulls sort first in each dimension. Rows within a grid cell are ordered by a hash of all their columns, and
    duplicate rows get adjacent slots. Input columns with the same names as the three added columns are overwritten.
    """
    if (
        num_shards < 1
        or not dimensions
        or not 1 <= bits <= min(MAX_BITS, 63 // len(dimensions))
    ):
        raise SettingError(
            f"sharding needs a shard, a dimension, and 1 to {MAX_BITS} bits each, 63 at most in all"
        )
    base_df = df.drop(*ADDED_COLUMNS)
    cut_points = _compute_cut_points(df, dimensions, bits)
    bucket_cols = [
        _bucketize(F.col(name), cut_points[i]) for i, name in enumerate(dimensions)
    ]

    def compute_curve_index(*columns: pa.Array) -> pa.Array:
        return pa.array(hilbert_index([column.to_numpy() for column in columns], bits))

    row_struct = F.struct(*[base_df[name] for name in base_df.columns])
    curve_index = F.arrow_udf(compute_curve_index, "long")(*bucket_cols)
    weight = F.greatest(F.lit(1) if weight is None else weight, F.lit(1)).cast("long")
    keyed_df = df.select(
        row_struct, curve_index, F.xxhash64(row_struct.cast("string")), weight
    )
    keyed_df, metrics = stage_with_metrics(
        keyed_df.toDF("row", "curve_index", "tie", "weight"), total=F.sum("weight")
    )
    ranked = (
        SortedSlices(keyed_df, [], ["curve_index", "tie"])
        .sum_before("place", "1")
        .sum_before("before", "weight")
    )
    shard = F.expr(
        f"int((CAST(before AS DECIMAL(20)) * 2 + weight) * {num_shards} div {2 * (metrics['total'] or 1)})"
    )
    ranked = ranked.rows.withColumn("shard", shard)
    offsets_df = stage(ranked.groupBy("shard").agg(F.min("place").alias("first")))
    return lookup_join(ranked, offsets_df, "shard").selectExpr(
        "row.*", "curve_index", "shard", "place - first AS slot"
    )


def write_shards(sharded_df: DataFrame, folder: str, dimensions: Sequence[str]) -> None:
    """Write to a new `folder`: data partitioned by shard under `rows`, and per-file min/max stats under `ranges`."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(f"{folder}/rows")
    written_df = sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(
        f"{folder}/rows"
    )
    min_max_cols = [
        F.struct(F.min(name).alias("min"), F.max(name).alias("max")).alias(name)
        for name in dimensions
    ]
    grouped_by_file = written_df.groupBy(
        written_df.metadataColumn("_metadata").file_path.alias("file")
    )
    grouped_by_file.agg(F.struct(*min_max_cols).alias("extent")).write.parquet(
        f"{folder}/ranges"
    )


def find_files_in_range(spark: SparkSession, folder: str, **bounds: tuple) -> DataFrame:
    """Return each `file` whose min/max stats overlap the inclusive (lower, upper) bounds of every given dimension."""
    files_df = spark.read.parquet(f"{folder}/ranges")
    for name, (lower, upper) in bounds.items():
        stats = F.col("extent")[name]
        files_df = files_df.filter((stats["max"] >= lower) & (stats["min"] <= upper))
    return files_df.select("file")


def hilbert_index(coordinates: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute the Hilbert curve index of points with `bits` bits per coordinate (Skilling 2004)."""
    axes = [np.array(axis, np.int64) for axis in coordinates]
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            invert_mask = -((axis >> level) & 1) & low_mask
            swap_mask = (axes[0] ^ axis) & low_mask & ~invert_mask
            axis ^= swap_mask
            axes[0] ^= invert_mask | swap_mask
    index = np.zeros(len(axes[0]), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | ((axis >> level) ^ index) & 1
    return index


def _compute_cut_points(
    df: DataFrame, dimensions: Sequence[str], bits: int
) -> list[Column]:
    """Return one literal array per dimension with the lower bound (`first`) of each of up to `2 ** bits` buckets.

    Values are bucketed by the exact quantile of their midrank. Only distinct values are sorted.
    """
    names = [f"value_{i}" for i in range(len(dimensions))]
    values_df = df.select(*dimensions).toDF(*names)
    counts_df = values_df.groupingSets([[name] for name in names], *names).agg(
        F.grouping_id(), F.count("*")
    )
    counts_df, metrics = stage_with_metrics(
        counts_df.toDF(*names, "dimension", "count"), total=F.sum("count")
    )
    ranked = (
        SortedSlices(counts_df, ["dimension"], names).sum_before("before", "count").rows
    )
    total = (metrics["total"] or 0) // len(names)
    buckets = ranked.groupBy(
        "dimension",
        F.expr(f"(2 * before + count) * {1 << bits} div {max(2 * total, 1)} AS cell"),
    )
    buckets = buckets.agg(*[F.min(name).alias(name) for name in names])
    # Collect as strings so values of any type round-trip regardless of the Python and Spark session time zones.
    bucket_rows = buckets.select(
        "cell", *[F.col(name).cast("string") for name in names]
    ).collect()
    cuts = []
    for name, dtype in values_df.dtypes:
        lower_bounds = sorted(
            (row["cell"], row[name]) for row in bucket_rows if row[name] is not None
        )
        json_col = F.lit(
            json.dumps(
                [{"cell": bucket, "first": lower} for bucket, lower in lower_bounds]
            )
        )
        cuts.append(
            F.from_json(json_col, _CUT_POINTS_SCHEMA.format("string")).cast(
                _CUT_POINTS_SCHEMA.format(dtype)
            )
        )
    return cuts


def _bucketize(value: Column, cuts: Column) -> Column:
    return F.coalesce(
        F.try_element_at(F.filter(cuts, lambda cut: cut["first"] <= value), F.lit(-1))[
            "cell"
        ],
        F.lit(0),
    )
