"""Shared input DataFrames derived from the source tables."""

from pyspark.sql import DataFrame

from callscope.operators.calls import (
    extract_calls,
    extract_calls_with_data,
    count_calls,
)
from callscope.operators.interactions import interaction_totals
from callscope.operators.transactions import extract_executions, recent_by_time
from callscope.settings import Lookback
from callscope.sources.tables import Tables


def read_calls(tables: Tables) -> DataFrame:
    """Return all direct and batched calls."""
    return extract_calls(extract_executions(tables.transactions), tables.registry)


def read_calls_with_data(tables: Tables) -> DataFrame:
    """Return all direct and batched calls with their value and calldata."""
    return extract_calls_with_data(
        extract_executions(tables.transactions), tables.registry
    )


def read_recent_executions(tables: Tables, lookback: Lookback) -> DataFrame:
    """Return successful executions from the start of the lookback window onwards."""
    return recent_by_time(extract_executions(tables.transactions), lookback)


def compute_recent_totals(tables: Tables, lookback: Lookback) -> DataFrame:
    """Build the recent report by counting direct and batched calls per address."""
    return interaction_totals(
        count_calls(
            extract_calls(read_recent_executions(tables, lookback), tables.registry),
            "target",
        )
    )
