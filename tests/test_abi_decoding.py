import json
import random
from callscope.plans.calldata import decode_app_calls, decode_calls_by_abi
from tests import brute_force
from tests import builders as build
from tests.builders import MAX_UINT, address, encode_bytes, text, word
from tests.comparing import rows_of

MARKET = address(0xA)
PROXY = address(0xB)
UNVERIFIED = address(0xC)
PAYEE = address(0xD)
ORDER = {
    "type": "tuple[]",
    "name": "orders",
    "components": [{"type": "int8"}, {"type": "string"}, {"type": "bytes2[2]"}],
}
MARKET_ABI = [
    {"type": "event", "name": "ping", "inputs": [{"type": "bool"}]},
    {"type": "function", "name": "ping"},
    {"type": "function", "name": "broken", "inputs": [{"name": "untyped"}]},
    {
        "type": "function",
        "name": "pay",
        "inputs": [{"name": "to", "type": "address"}, {"name": "", "type": "uint"}],
    },
    {
        "type": "function",
        "name": "fill",
        "inputs": [ORDER, {"name": "memo", "type": "bytes"}],
    },
]


def encode_call(signature: str, *arguments: bytes) -> bytes:
    return bytes.fromhex(brute_force.selector(signature)) + b"".join(arguments)


def test_decodes_calls_with_own_or_implementation_abi(spark, tmp_path):
    pay_signature = "pay(address,uint256)"
    fill_signature = "fill((int8,string,bytes2[2])[],bytes)"
    order = (
        word(MAX_UINT - 127)
        + word(128)
        + b"ab".ljust(32, b"\0")
        + b"cd".ljust(32, b"\0")
        + encode_bytes("é".encode())
    )
    orders = word(1) + word(32) + order
    pay_args = [["to", "address", text(PAYEE)], ["arg1", "uint256", str(MAX_UINT)]]
    fill_args = [
        [
            "orders",
            "(int8,string,bytes2[2])[]",
            '[["-128", "é", ["0x6162", "0x6364"]]]',
        ],
        ["memo", "bytes", "0x01"],
    ]
    cases = [
        (
            MARKET,
            encode_call(pay_signature, word(PAYEE), word(MAX_UINT)),
            ("decoded", "own", pay_signature, pay_args),
        ),
        (
            PROXY,
            encode_call(pay_signature, word(PAYEE), word(MAX_UINT), b"more"),
            ("decoded", "implementation", pay_signature, pay_args),
        ),
        (MARKET, encode_call("ping()"), ("decoded", "own", "ping()", [])),
        (PROXY, encode_call("ping()"), ("decoded", "own", "ping()", [])),
        (
            MARKET,
            encode_call(
                fill_signature,
                word(64),
                word(64 + len(orders)),
                orders,
                encode_bytes(b"\x01"),
            ),
            ("decoded", "own", fill_signature, fill_args),
        ),
        (
            MARKET,
            encode_call(fill_signature, word(64), word(64), word(MAX_UINT)),
            ("bad_arguments", "own", fill_signature, None),
        ),
        (
            MARKET,
            encode_call(pay_signature, word(PAYEE)),
            ("bad_arguments", "own", pay_signature, None),
        ),
        (
            MARKET,
            encode_call(pay_signature, word(2**160), word(1)),
            ("bad_arguments", "own", pay_signature, None),
        ),
        (
            MARKET,
            encode_call("ping(bool)", word(1)),
            ("unknown_function", None, None, None),
        ),
        (UNVERIFIED, encode_call("ping()"), ("unknown_function", None, None, None)),
        (MARKET, b"", ("no_function", None, None, None)),
    ]
    records = [build.record(target, calldata) for target, calldata, _ in cases] + [
        build.record(MARKET)[:30]
    ]
    source = build.write_source(
        tmp_path,
        wallet_transactions=[build.transaction(PAYEE, build.batch_input(*records))],
        explorer_responses=[
            build.lookup(
                MARKET,
                body=build.explorer_response(abi_text=json.dumps(MARKET_ABI * 2)),
            ),
            build.lookup(
                PROXY,
                body=build.explorer_response(
                    "Front", build.abi(["ping"]), text(MARKET)
                ),
            ),
            build.lookup(
                UNVERIFIED,
                body=build.explorer_response(
                    abi_text="Contract source code not verified"
                ),
            ),
        ],
    )
    decoded = rows_of(
        decode_calls_by_abi(spark, source),
        "call_number",
        "status",
        "abi_source",
        "signature",
        "arguments",
    )
    actual = [
        (
            *row[1:4],
            row[4] and [list(argument.values()) for argument in json.loads(row[4])],
        )
        for row in decoded
    ]
    assert actual == [expected for _, _, expected in cases] + [
        ("damaged", None, None, None)
    ]


def test_app_calls_prefer_app_explorer_responses(spark, tmp_path):
    records = [
        build.record(target, encode_call(signature))
        for target in (MARKET, PROXY)
        for signature in ("own()", "main()")
    ]
    source = build.write_source(
        tmp_path,
        app_transactions=[build.transaction(PAYEE, build.batch_input(*records))],
        app_explorer_responses=[
            build.lookup(
                MARKET, body=build.explorer_response(abi_text=build.abi(["own"]))
            )
        ],
        explorer_responses=[
            build.lookup(
                target, body=build.explorer_response(abi_text=build.abi(["main"]))
            )
            for target in (MARKET, PROXY)
        ],
    )
    decoded = rows_of(decode_app_calls(spark, source), "call_number", "signature")
    assert decoded == [(1, "own()"), (2, None), (3, None), (4, "main()")]


def test_returns_exactly_one_row_per_call(spark, any_source):
    expected = sorted(
        (text(row["tx_hash"]), text(call.target))
        for row, call in brute_force.source_calls(any_source)
    )
    assert (
        rows_of(decode_calls_by_abi(spark, any_source), "tx_hash", "target") == expected
    )
