"""Analyze batch composition and batch contract usage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions import multisend
from callscope.functions.dates import month_start
from callscope.functions.hextext import hex_digits
from callscope.functions.sqltext import let, evaluate_once
from callscope.functions.words import extract_selector
from callscope.operators.calls import build_decode_steps
from callscope.operators.columns import with_steps
from callscope.operators.ordering import with_share
from callscope.operators.transactions import flag_batches, select_multisend
from callscope.session import materialize
from callscope.sources.registry import AddressRegistry


def monthly_batch_adoption(
    executions: DataFrame, registry: AddressRegistry
) -> DataFrame:
    """Aggregate monthly usage of each destination that is a registered batch contract or receives valid batches."""
    count_step = {
        "count": f"CASE WHEN packed IS NOT NULL THEN array_size({multisend.decode_record_targets('packed')}) END"
    }
    batch_sizes = with_steps(
        flag_batches(executions, registry), build_decode_steps() | count_step
    ).selectExpr(
        f"{month_start('block_date')} AS month",
        "destination",
        "batched AS listed",
        "wallet",
        f"{evaluate_once('count')} AS records",
    )
    monthly = (
        batch_sizes.filter("listed OR records IS NOT NULL")
        .groupBy("month", "destination", "listed")
        .agg(
            F.count("*").alias("transactions"),
            F.count("records").alias("sound_batches"),
            F.expr("coalesce(sum(records), 0) AS inner_calls"),
            F.countDistinct("wallet").alias("unique_wallets"),
        )
    )
    return with_share(materialize(monthly), "transactions", "month")


def count_function_transitions(
    executions: DataFrame, registry: AddressRegistry
) -> DataFrame:
    """Count transitions between consecutive functions in valid batches, and the batches containing each.

    Adjacent calls are paired and duplicate pairs are flagged within each row, so no batch ID is needed
    and only the counts are shuffled.
    """
    selector = f"coalesce({hex_digits(extract_selector('_call.data'))}, 'none')"
    complete_records = (
        f"filter({multisend.decode_records('packed')}, _call -> _call.data IS NOT NULL)"
    )
    transitions = let(
        _steps=f"transform({complete_records}, _call -> {selector})",
        _moves="""sort_array(transform(slice(_steps, 2, greatest(size(_steps), 0)),
                                       (_to, _i) -> named_struct('from_step', _steps[_i], 'to_step', _to)))""",
        result="transform(_moves, (_move, _i) -> struct(_move AS move, _move <=> get(_moves, _i - 1) AS again))",
    )
    transition_counts = (
        with_steps(select_multisend(executions, registry), build_decode_steps())
        .selectExpr(f"inline({transitions})")
        .groupBy("move.from_step", "move.to_step")
        .agg(
            F.count("*").alias("transitions"), F.expr("count_if(NOT again) AS batches")
        )
    )
    return with_share(materialize(transition_counts), "transitions", "from_step")
