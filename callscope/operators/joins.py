"""Joins that keep partitions balanced when join keys are skewed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE_ROWS = 1_000


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed `df` to a lookup table with few rows per key. Null keys never match.

    Spark broadcasts `lookup` if it is small enough, and otherwise splits the skewed partitions of `df`. It
    skips that optimization when an operator directly before or after the join shares its partitioning.
    Null-safe equality partitions differently from a groupBy on the same key, so the split always applies.
    """
    key_aliases = {
        key: f"_lookup_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    renamed = lookup.filter(
        " AND ".join(f"{key} IS NOT NULL" for key in key_aliases)
    ).withColumnsRenamed(key_aliases)
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    return df.join(renamed, F.expr(condition), how).drop(*key_aliases.values())


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a salted many-to-many inner join, limiting each task to roughly `tile_rows` squared matches per key.

    The cross product of a hot key is split into a grid of tiles, and each input row is replicated across
    one row or column of that grid. Both sides are read twice and must have no column in common except `key`.
    """
    tagged_keys = left.selectExpr(key, "true AS is_left").unionByName(
        right.selectExpr(key, "false AS is_left")
    )
    hot_keys = (
        tagged_keys.groupBy(key)
        .agg(
            F.expr(f"ceil(count_if(is_left) / {tile_rows}) AS _left_tiles"),
            F.expr(f"ceil(count_if(NOT is_left) / {tile_rows}) AS _right_tiles"),
        )
        .filter("_left_tiles * _right_tiles > 1")
    )

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return lookup_join(df, hot_keys, key).selectExpr(
            *df.columns,
            f"pmod(xxhash64({', '.join(df.columns)}), coalesce(_{side}_tiles, 1)) AS _{side}_tile",
            f"explode(sequence(0L, coalesce(_{other_side}_tiles, 1) - 1)) AS _{other_side}_tile",
        )

    join_keys = [key, "_left_tile", "_right_tile"]
    left_tiles = repartition_for_fanout(assign_tiles(left, "left", "right"), *join_keys)
    return left_tiles.join(
        assign_tiles(right, "right", "left").hint("merge"), join_keys
    ).drop(*join_keys[1:])


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition before a step that increases the row count.

    Adaptive query execution sizes partitions by input bytes, so it would give such a step too few tasks.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def filter_new_rows(df: DataFrame, existing: DataFrame, keys: list[str]) -> DataFrame:
    """Return the rows of `df` whose key is not in `existing`, which may be much larger.

    A plain anti-join would shuffle all of `existing`. Semi-joining it to the incoming keys first needs
    only a scan when those keys are small enough to broadcast. `df` is read twice.
    """
    existing_keys = lookup_join(
        existing.select(*keys), df.select(*keys), keys, "left_semi"
    ).distinct()
    return df.join(existing_keys, keys, "left_anti")
