"""Helpers for adding columns from SQL expression strings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.hextext import to_hex
from callscope.functions.sqltext import Steps


def with_sql_columns(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns, given as SQL expressions over the existing ones."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def with_steps(rows: DataFrame, steps: Steps) -> DataFrame:
    """Add one column per step, then drop the intermediate ones, whose names start with an underscore."""
    projected = rows.selectExpr(
        "*", *[f"{expression} AS {name}" for name, expression in steps.items()]
    )
    return projected.drop(*[name for name in steps if name.startswith("_")])


def bytes_as_hex(rows: DataFrame) -> DataFrame:
    """Convert every binary column to a lowercase, `0x`-prefixed hex string."""
    return with_sql_columns(
        rows, **{name: to_hex(name) for name, dtype in rows.dtypes if dtype == "binary"}
    )
