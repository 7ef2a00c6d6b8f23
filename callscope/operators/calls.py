"""Extract calls from executions: one direct call, or one batched call per record.

A row sent to a batch contract yields its records if the batch is valid, and no calls otherwise. Any other
row with a nonzero destination is one direct call. Nested batches are not expanded. Extraction runs in
the scan stage, so it never shuffles calldata and also supports streaming DataFrames.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions import exec_calls, multisend
from callscope.functions.call_trees import flatten_call_tree
from callscope.functions.sqltext import Steps, evaluate_once, named_struct
from callscope.functions.words import has_selector
from callscope.operators.columns import with_steps
from callscope.operators.transactions import (
    IS_ZERO_DESTINATION,
    flag_batches,
    select_multisend,
)
from callscope.sources.registry import AddressRegistry

ORIGIN_COLUMNS = ("wallet", "tx_hash", "block_date", "block_time")

DIRECT_CALLS = "count_if(NOT batched AND target IS NOT NULL) AS direct_calls"
BATCHED_CALLS = "count_if(batched AND target IS NOT NULL) AS batched_calls"


def build_decode_steps(calldata: str = "input", only_if: str = "true") -> Steps:
    """Build steps that decode `sent` (the data, given a valid ABI head) and `packed` (its records, if a valid `multiSend`)."""
    return exec_calls.decode_data(
        "sent", calldata, only_if
    ) | multisend.decode_packed_bytes("packed", "sent")


def with_targets(executions: DataFrame, registry: AddressRegistry) -> DataFrame:
    """Add `batched` and the array of `targets` that each execution calls, null or empty if none."""
    targets = _batched_or_direct(
        multisend.decode_record_targets("packed"), "destination"
    )
    return with_steps(
        flag_batches(executions, registry),
        build_decode_steps(only_if="batched") | {"targets": targets},
    )


def with_rejection_reason(
    decoded: DataFrame, calls_column: str = "targets"
) -> DataFrame:
    """Add `rejection` to the result of `with_targets`: the reason a batch yields no calls, or null for other rows."""
    reason = multisend.rejection_reason(
        has_selector("input", exec_calls.EXEC_SELECTOR),
        "input",
        "sent",
        "packed",
        calls_column,
    )
    return with_steps(decoded, {"rejection": f"CASE WHEN batched THEN {reason} END"})


def extract_calls(
    executions: DataFrame, registry: AddressRegistry, keep_rejects: bool = False
) -> DataFrame:
    """Return one row per call: `ORIGIN_COLUMNS`, `batched`, `call_number` (0 if direct) and `target`.

    With `keep_rejects`, an execution with no calls is kept as one row with a null target. For batches,
    the added `rejection` column holds the reason.
    """
    return _explode_calls(
        with_targets(executions, registry), "targets", "call AS target", keep_rejects
    )


def extract_calls_with_data(
    executions: DataFrame, registry: AddressRegistry, keep_rejects: bool = False
) -> DataFrame:
    """Like `extract_calls`, plus `operation`, `value` and `data` (all null for a truncated record or invalid ABI head)."""
    direct_call = named_struct(
        operation=f"CASE WHEN sent IS NOT NULL THEN {exec_calls.decode_operation('input')} END",
        target="destination",
        value=f"CASE WHEN sent IS NOT NULL THEN {exec_calls.decode_value('input')} END",
        data="sent",
    )
    steps = build_decode_steps() | {
        "records": _batched_or_direct(multisend.decode_records("packed"), direct_call)
    }
    return _explode_calls(
        with_steps(flag_batches(executions, registry), steps),
        "records",
        "call.*",
        keep_rejects,
    )


def sound_batches(executions: DataFrame, registry: AddressRegistry) -> DataFrame:
    """Return one row per valid batch sent to a batch contract: `ORIGIN_COLUMNS`, `input_bytes` and `targets`."""
    decoded = with_steps(
        select_multisend(executions, registry),
        {"input_bytes": "length(input)"} | build_decode_steps(),
    )
    unpacked = decoded.selectExpr(
        *ORIGIN_COLUMNS,
        "input_bytes",
        f"{evaluate_once(multisend.decode_record_targets('packed'))} AS targets",
    )
    return unpacked.filter("targets IS NOT NULL")


def extract_nested_calls(executions: DataFrame) -> DataFrame:
    """Return one row per call at any depth, regardless of target: `path`, `depth`, `target` and `is_leaf`."""
    trees = with_steps(
        executions,
        exec_calls.decode_data("sent", "input")
        | {"tree": flatten_call_tree("destination", "sent")},
    )
    return trees.selectExpr("wallet", "tx_hash", "inline_outer(tree)").filter(
        "path IS NOT NULL"
    )


def count_calls(calls: DataFrame, *keys: str) -> DataFrame:
    """Count `calls` grouped by `keys`."""
    return calls.groupBy(*keys).agg(F.count("*").alias("calls"))


def _batched_or_direct(batched_expr: str, direct_expr: str) -> str:
    return f"""CASE WHEN batched AND packed IS NOT NULL THEN {batched_expr}
                    WHEN NOT batched AND NOT ({IS_ZERO_DESTINATION}) THEN array({direct_expr}) END"""


def _explode_calls(
    decoded: DataFrame, calls_column: str, select_expr: str, keep_rejects: bool
) -> DataFrame:
    """Explode `calls_column` into one row per element, which `select_expr` references as `call`.

    Always use an outer explode. With an inner explode, the optimizer would infer a filter on the array
    and push it down to the scan, decoding every batch again.
    """
    passthrough_columns = [*ORIGIN_COLUMNS, "batched"]
    if keep_rejects:
        decoded = with_rejection_reason(decoded, calls_column)
        passthrough_columns.append("rejection")
    exploded = decoded.selectExpr(
        *passthrough_columns, f"posexplode_outer({calls_column}) AS (position, call)"
    )
    filtered = exploded if keep_rejects else exploded.filter("position IS NOT NULL")
    return filtered.selectExpr(
        *passthrough_columns,
        "if(batched, position + 1, position) AS call_number",
        select_expr,
    )
