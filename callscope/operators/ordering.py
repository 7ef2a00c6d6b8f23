"""Ranks, shares and running aggregates that avoid sorting an entire table or hot key in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.operators.joins import lookup_join
from callscope.session import materialize

Order = Sequence[Column | str]

_SLICE_COLUMN = "_slice"


def first_rows(rows: DataFrame, limit: int, order: Order) -> DataFrame:
    """Return the first `limit` rows in the given order. Each task keeps only its local top rows."""
    return rows.orderBy(*order).limit(limit)


def top_ranked(
    rows: DataFrame, limit: int, order: Order, output_col: str = "rank"
) -> DataFrame:
    """Return `first_rows` with a 1-based row number. The window processes at most `limit` rows."""
    return first_rows(rows, limit, order).withColumn(
        output_col, F.row_number().over(Window.orderBy(*order))
    )


def last_per_key(rows: DataFrame, key: str, by: str) -> DataFrame:
    """Return the row with the greatest `by` for each key. Uses an aggregate to allow map-side combining."""
    value_struct = F.struct(*[name for name in rows.columns if name != key])
    return (
        rows.groupBy(key)
        .agg(F.max_by(value_struct, by).alias("_last"))
        .select(key, "_last.*")
    )


def with_rank(
    rows: DataFrame, count_col: str, output_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based rank within its group by descending `count_col`. Ties share a rank and leave gaps.

    The window runs over the distinct counts rather than the rows. Counts that sum to n have at most sqrt(2n)
    distinct values, about a million for a trillion calls. `rows` is read twice.
    """
    tie_counts = rows.groupBy(*group_cols, count_col).agg(F.count("*").alias("_tied"))
    running_total = F.sum("_tied").over(
        Window.partitionBy(*group_cols).orderBy(F.desc(count_col))
    )
    ranks = tie_counts.select(
        *group_cols, count_col, (running_total - F.col("_tied") + 1).alias(output_col)
    )
    return lookup_join(rows, ranks, [*group_cols, count_col]).select(
        *rows.columns, output_col
    )


def with_share(rows: DataFrame, count_col: str, group_col: str) -> DataFrame:
    """Add `share`, the row's `count_col` divided by its group total. `rows` is read twice."""
    totals = rows.groupBy(group_col).agg(F.sum(count_col).alias("_total"))
    return lookup_join(rows, totals, group_col).selectExpr(
        *rows.columns, f"{count_col} / _total AS share"
    )


class SortedSlices:
    """Range-partitioned rows for computing running aggregates over skewed keys.

    A window partitioned by key would put a hot key in a single task. Instead, each window covers one slice
    (range partition), and the aggregate of preceding slices is joined from a table with at most one row per
    slice. The slices are materialized to keep their sampled boundaries stable. Keys must not be null.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str], order: Order):
        self._key, self._order = list(key), list(order)
        self._rows = materialize(
            rows.repartitionByRange(*key, *order).withColumn(
                _SLICE_COLUMN, F.spark_partition_id()
            )
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far."""
        return self._rows.drop(_SLICE_COLUMN)

    def sum_before(self, output_col: str, value_expr: str) -> "SortedSlices":
        """Add the sum of `value_expr` over the key's preceding rows, or 0 if there are none."""
        return self._add(
            output_col,
            F.sum,
            value_expr,
            "coalesce(_within, 0) + coalesce(_carried, 0)",
        )

    def max_before(self, output_col: str, value_expr: str) -> "SortedSlices":
        """Add the maximum of `value_expr` over the key's preceding rows, or null if there are none."""
        return self._add(output_col, F.max, value_expr, "greatest(_within, _carried)")

    def _add(
        self, output_col: str, agg_func, value_expr: str, merge_expr: str
    ) -> "SortedSlices":
        frame = (Window.unboundedPreceding, -1)
        preceding_rows = (
            Window.partitionBy(_SLICE_COLUMN, *self._key)
            .orderBy(*self._order)
            .rowsBetween(*frame)
        )
        preceding_slices = (
            Window.partitionBy(*self._key).orderBy(_SLICE_COLUMN).rowsBetween(*frame)
        )
        # Only a slice's first key can appear in a preceding slice, so this has at most one row per slice.
        carryover = (
            self._rows.groupBy(_SLICE_COLUMN, *self._key)
            .agg(agg_func(F.expr(value_expr)).alias("_total"))
            .select(
                _SLICE_COLUMN,
                *self._key,
                agg_func("_total").over(preceding_slices).alias("_carried"),
            )
            .filter("_carried IS NOT NULL")
        )
        self._rows = (
            self._rows.withColumn(
                "_within", agg_func(F.expr(value_expr)).over(preceding_rows)
            )
            .join(F.broadcast(carryover), [_SLICE_COLUMN, *self._key], "left")
            .selectExpr(*self._rows.columns, f"{merge_expr} AS {output_col}")
        )
        return self


def with_position(
    rows: DataFrame, output_col: str, order: Order, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a consecutive 1-based row number within each group. Scales to groups of any size."""
    numbered = SortedSlices(rows, group_cols, order).sum_before(output_col, "1").rows
    return numbered.withColumn(output_col, F.expr(f"{output_col} + 1"))
