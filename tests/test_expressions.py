"""Tests for row-level expressions against hand-written cases and a Python reference implementation."""

import random

import pytest

from callscope.functions import exec_calls, multisend, uint256
from callscope.functions.call_trees import flatten_call_tree
from callscope.functions.dates import utc_date
from callscope.functions.fingerprints import hash_values
from callscope.functions.hextext import (
    address_join_key,
    from_hex,
    from_sized_hex,
    to_hex,
)
from callscope.functions.sqltext import zero_bytes
from callscope.functions.words import has_selector
from callscope.operators.calls import build_decode_steps
from callscope.operators.columns import with_steps
from tests import brute_force, hostile
from tests import builders as build
from tests.builders import (
    MAX_UINT,
    address,
    batch_input,
    exec_input,
    record,
    replace_word,
    word,
)

A, B, C = address(0xA), address(0xB), address(0xC)
ROUND_TRIP_EXPRESSIONS = exec_calls.decode_arguments(
    "args", "x"
) | exec_calls.encode_arguments("again", "args")


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(request, spark, configure):
    """Evaluate an expression, or the final step of a sequence, over column `x` with ANSI mode on and off."""
    configure({"spark.sql.ansi.enabled": request.param})

    def run(expression, values, data_type="binary"):
        df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
        result_df = (
            df.selectExpr(expression)
            if isinstance(expression, str)
            else with_steps(df, expression)
        )
        return [row[-1] for row in result_df.collect()]

    return run


def test_hex_parsing_is_strict(evaluate):
    cases = {"0xaB01": b"\xab\x01", "aB01": b"\xab\x01", "0x": b"", "": b""}
    cases |= dict.fromkeys(
        (None, "0xabc", "0Xab", " 0xab", "0xab \n", "0x0xab", "0xzz", "0xé")
    )
    assert evaluate(from_hex("x"), cases, "string") == list(cases.values())
    fixed_size_results = evaluate(
        from_sized_hex("x", 2), ["0xab01", "ab01", "0xab", "ab0102"], "string"
    )
    assert fixed_size_results == [b"\xab\x01", b"\xab\x01", None, None]
    assert evaluate(
        address_join_key("x"), ["0XAB", "0xab", "ab", "0xab "], "string"
    ) == [b"\xab", b"\xab", None, None]
    assert evaluate(f"array({to_hex('x')}, {to_hex('x', upper=True)})", [b"\xab"]) == [
        ["0xab", "0xAB"]
    ]


def test_uint256_decimal_string_round_trip_is_exact(evaluate):
    rng = random.Random(1)
    numbers = [
        boundary + delta
        for boundary in (1, 10**18, 2**63, 2**64, 2**120, 10**38, 10**77, MAX_UINT - 1)
        for delta in (-1, 0, 1)
    ]
    numbers += [rng.getrandbits(bits) for bits in range(1, 257)]
    assert evaluate(uint256.to_decimal_string("x"), [*map(word, numbers), None]) == [
        *map(str, numbers),
        None,
    ]
    padded = [f"00{number}" for number in numbers]
    assert evaluate(uint256.from_decimal_string("x"), padded, "string") == list(
        map(word, numbers)
    )
    invalid = [
        None,
        "",
        "-1",
        "+1",
        "1.0",
        "1e3",
        " 1",
        "1\n",
        "٣",
        str(2**256),
        "1" + "0" * 80,
    ]
    assert evaluate(uint256.from_decimal_string("x"), invalid, "string") == [
        None
    ] * len(invalid)


@pytest.mark.parametrize(
    "numbers",
    [[], [0], [10**20 - 1, 1], [MAX_UINT] * 1500 + [12345], [10**78 - 1] * 999],
)
def test_sums_are_exact_beyond_256_bits(evaluate, numbers):
    sum_expr = uint256.combine_chunk_sums(
        [f"sum({chunk})" for chunk in uint256.split_digit_chunks("x")]
    )
    assert evaluate(sum_expr, [*map(str, numbers), None], "string") == [
        str(sum(numbers))
    ]


@pytest.mark.parametrize(
    ("tail", "strict", "salvaged", "complete"),
    [(0, [A], [A], [A]), (1, None, [A], [A]), (20, None, [A], [A])]
    + [(size, [A, B], [A, B], [A]) for size in (21, 84, 85, 89)]
    + [(90, [A, B], [A, B], [A, B])],
)
def test_truncated_last_record_in_each_decode_mode(
    evaluate, tail, strict, salvaged, complete
):
    decode_exprs = (
        multisend.decode_record_targets("x"),
        multisend.decode_record_targets("x", skip_stub=True),
        f"{multisend.decode_complete_records('x')}.target",
    )
    packed = record(A, b"data") + record(B, b"12345")[:tail]
    assert evaluate(f"array({', '.join(decode_exprs)})", [packed]) == [
        [strict, salvaged, complete]
    ]


def test_rejection_reason_codes_and_messages(evaluate):
    valid_input = batch_input(record(A))
    not_exec = ("not_exec", "Input is not a valid execTransaction call.")
    decode_error = ("decode_error", "A decoding error occurred")
    not_multisend_prefix = "Nested call is not a multiSend. Actual selector: 0x"
    cases = [
        (None, not_exec),
        (build.multisend(record(A)), not_exec),
        (valid_input[:100], decode_error),
        (replace_word(valid_input, 68, MAX_UINT), decode_error),
        (replace_word(valid_input, 4, 2**160), decode_error),
        (
            exec_input(A, build.TRANSFER + word(1)),
            ("not_multisend", not_multisend_prefix + "a9059cbb"),
        ),
        (exec_input(A, b"\x8d\x80"), ("not_multisend", not_multisend_prefix + "8d80")),
        (exec_input(A, build.multisend(record(A))[:-1] + b"\x01"), decode_error),
        (batch_input(record(A), b"\0"), decode_error),
        (batch_input(), ("empty_batch", None)),
        (valid_input, None),
        (replace_word(valid_input, 292, MAX_UINT), None),
        (batch_input(replace_word(record(A), 53, MAX_UINT)), None),
    ]
    reason_expr = multisend.rejection_reason(
        has_selector("x", build.EXEC), "x", "sent", "packed", "targets"
    )
    steps = build_decode_steps("x") | {
        "targets": multisend.decode_record_targets("packed"),
        "why": reason_expr,
    }
    actual = evaluate(steps, [calldata for calldata, _ in cases])
    assert [reason and reason[:2] for reason in actual] == [
        expected for _, expected in cases
    ]


def test_three_empty_calls_encode_to_standard_abi_layout(evaluate):
    empty_call = multisend.encode_record("0", "x", zero_bytes(32), zero_bytes(0))
    packed = f"concat({empty_call}, {empty_call}, {empty_call})"
    (payload,) = evaluate(multisend.encode_multisend(packed), [A])
    assert (len(payload), payload[:68]) == (324, build.MULTISEND + word(32) + word(255))
    reordered_input = (
        build.EXEC
        + b"".join(map(word, (B, 0, 352, 1, 0, 0, 0, 0, 0, 320, 0)))
        + build.encode_bytes(payload)
    )
    (calldata,) = evaluate(ROUND_TRIP_EXPRESSIONS, [reordered_input + b"extra"])
    assert (len(calldata), calldata[68:100], calldata[292:324]) == (
        740,
        word(320),
        word(704),
    )


def test_exec_arguments_round_trip(evaluate):
    sizes = (0, 1, 31, 32, 33)
    inputs = [
        exec_input(A, b"d" * size, MAX_UINT, 255, b"s" * (65 - size), 6)
        for size in sizes
    ]
    decoded = evaluate(exec_calls.decode_arguments("args", "x"), inputs)
    assert list(map(tuple, decoded)) == [
        (
            A,
            word(MAX_UINT),
            b"d" * size,
            255,
            word(6),
            word(3),
            word(2),
            build.ZERO,
            build.ZERO,
            b"s" * (65 - size),
        )
        for size in sizes
    ]
    assert evaluate(ROUND_TRIP_EXPRESSIONS, inputs) == inputs


def test_malformed_calldata_decoding_matches_python_reference(evaluate):
    rng = random.Random(2)
    inputs = [hostile.calldata(rng) for _ in range(1500)] + [
        build.EXEC + rng.randbytes(size) for size in range(200)
    ]
    inputs.append(
        batch_input(*[record(address(n), bytes(n % 70)) for n in range(1500)])
    )
    tree_expr = flatten_call_tree(exec_calls.decode_destination("x"), "sent")
    actual = evaluate(
        build_decode_steps("x")
        | {"both": f"struct({multisend.decode_records('packed')}, {tree_expr})"},
        inputs,
    )
    for calldata, (records, tree) in zip(inputs, actual, strict=True):
        data = brute_force.decode_exec_data(calldata)
        calls = records and [
            (call.target, call.value and int.from_bytes(call.value), call.data)
            for call in records
        ]
        assert calls == brute_force.decode_multisend(data)
        expected = (
            []
            if data is None
            else brute_force.walk_call_tree(
                brute_force.Call(calldata[16:36], None, data)
            )
        )
        assert sorted(map(tuple, tree or [])) == sorted(expected)


def test_call_tree_has_no_depth_limit(evaluate):
    data = b""
    for level in range(300):
        data = (
            exec_input(B, data) if level % 10 == 0 else build.multisend(record(C, data))
        )
    (tree,) = evaluate(flatten_call_tree("X'0A'", "x"), [data])
    assert [(call.depth, call.is_leaf) for call in tree] == [
        (depth, depth == 300) for depth in range(301)
    ]


def test_fingerprints_distinguish_field_boundaries_and_nulls(evaluate):
    pairs = [
        ["ab", ""],
        ["a", "b"],
        ["", "ab"],
        [None, "ab"],
        ["ab", None],
        [None, None],
        ["", ""],
        ["\0", None],
    ]
    fingerprints = evaluate(hash_values("x[0]", "x[1]"), pairs * 2, "array<string>")
    assert len(set(fingerprints)) == len(pairs)


def test_dates_are_in_utc(evaluate):
    timestamps = [
        build.moment(iso)
        for iso in (
            "2025-06-01 00:00",
            "2025-05-31 23:59:59.999999",
            "1969-12-31 23:00",
        )
    ]
    assert evaluate(utc_date("x"), timestamps, "timestamp") == [
        timestamp.date() for timestamp in timestamps
    ]
