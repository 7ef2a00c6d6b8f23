"""Call tree traversal within a transaction, including nested batches and wallet-to-wallet calls."""

from callscope.functions.exec_calls import (
    EXEC_SELECTOR,
    decode_destination,
    decode_data,
)
from callscope.functions.multisend import (
    DATA_AT,
    MULTISEND_SELECTOR,
    is_multisend,
    decode_packed_bytes,
    decode_records,
)
from callscope.functions.sqltext import inline_steps, let, named_struct
from callscope.functions.words import has_selector


def flatten_call_tree(target: str, data: str) -> str:
    """Flatten a call and its descendants into structs of `path`, `depth`, `target` and `is_leaf`.

    Returns null if `data` is null. The tree is traversed breadth-first within a single row, so no shuffle
    is needed at any depth. Each level occupies more bytes than a record header, which bounds the number
    of iterations.
    """
    child = named_struct(
        path="concat(_call.path, '.', string(_place + 1))",
        target="_child.target",
        data="_child.data",
    )
    node = named_struct(
        path="_call.path",
        depth="_depth",
        target="_call.target",
        is_leaf="size(_below[_number]) = 0",
    )
    next_state = let(
        _below=f"""transform(_walk.level, _call -> coalesce(
                       transform({_child_calls("_call.data")}, (_child, _place) -> {child}), array()))""",
        result=named_struct(
            level="flatten(_below)",
            found=f"concat(_walk.found, transform(_walk.level, (_call, _number) -> {node}))",
        ),
    )
    root = named_struct(path="'0'", target=target, data=data)
    leaf_root = named_struct(path="'0'", depth="0", target=target, is_leaf="true")
    # The zero-length slice creates an empty array with the result's element type.
    initial_state = named_struct(
        level=f"array({root})", found=f"slice(array({leaf_root}), 1, 0)"
    )
    return f"""
        CASE WHEN {has_selector(data, MULTISEND_SELECTOR, EXEC_SELECTOR)}
             THEN aggregate(sequence(0, int(length({data}) DIV {DATA_AT})), {initial_state},
                            (_walk, _depth) -> if(size(_walk.level) = 0, _walk, {next_state})).found
             WHEN {data} IS NOT NULL THEN array({leaf_root}) END"""


def _child_calls(data: str) -> str:
    """Return the direct child calls of `data` using the batch record schema, or null if there are none."""
    exec_record = named_struct(
        operation="NULL",
        target=decode_destination("_parent"),
        value="NULL",
        data="_inner",
    )
    exec_children = let(
        **decode_data("_inner", "_parent"),
        result=f"CASE WHEN _inner IS NOT NULL THEN array({exec_record}) END",
    )
    return let(
        _parent=data,
        result=f"""CASE WHEN {is_multisend("_parent")} THEN {decode_records(inline_steps(decode_packed_bytes("_inside", "_parent")))}
                        WHEN {has_selector("_parent", EXEC_SELECTOR)} THEN {exec_children} END""",
    )
