"""Tests for label, contract type and token symbol enrichment, with one handwritten case per rule."""

import json
from unittest import mock

import pytest

from callscope.errors import MissingInputError
from callscope.operators import contracts
from callscope.operators.contracts import exclude_tokens, with_contract_info
from callscope.operators.labels import with_custom_labels
from callscope.operators.symbols import with_token_symbols
from callscope.sources.schemas import SOURCE_TABLES
from tests.builders import (
    TOKEN_ABI,
    TOKEN_FUNCTIONS,
    abi,
    encode_bytes,
    lookup,
    explorer_response,
    word,
)
from tests.comparing import rows_of

REQUEST_ERROR = ("API Request Error",) * 2
PARSE_ERROR = ("Response Parse Error",) * 2

# The responses are synthetic, and some are intentionally malformed.
CLASSIFICATION_CASES = {
    "token": (explorer_response("Coin", TOKEN_ABI), ("Coin", "ERC20 Token")),
    "spaced": (
        ' \n{"result" : [ {"ABI": " [ ] ", "ContractName": "A\\u00e9"}, 5], "status": "1"}\n',
        ("Aé", "Other Contract"),
    ),
    "no_event": (
        explorer_response("Near", abi(TOKEN_FUNCTIONS, ["Transfer"])),
        ("Near", "Other Contract"),
    ),
    "event_as_function": (
        explorer_response("Near", abi([*TOKEN_FUNCTIONS, "Transfer"], ["Approval"])),
        ("Near", "Other Contract"),
    ),
    "wrong_case": (
        explorer_response("Near", TOKEN_ABI.replace("approve", "Approve")),
        ("Near", "Other Contract"),
    ),
    "constructor": (
        explorer_response(abi_text='[{"type": "constructor"}]'),
        ("Vault", "Other Contract"),
    ),
    "unverified": (
        explorer_response("", "Contract source code not verified"),
        ("Label not found", "Not a Verified Contract"),
    ),
    "no_texts": (
        explorer_response(7, ["not text"]),
        ("Label not found", "Not a Verified Contract"),
    ),
    "unnamed_function": (
        explorer_response(abi_text='[{"type": "function", "name": null}]'),
        PARSE_ERROR,
    ),
    "untyped_entry": (
        explorer_response(abi_text='[{"type": 1, "name": "f"}]'),
        PARSE_ERROR,
    ),
    "refused": ('{"status": "0", "result": "Slow down"}', ("Slow down", "API Error")),
    "refused_silently": (
        '{"status": "0", "result": []}',
        ("API Error: No result", "API Error"),
    ),
    "no_status": ('{"result": [{}]}', PARSE_ERROR),
    "numeric_status": (explorer_response(status=1), PARSE_ERROR),
    "no_item": ('{"status": "1", "result": [[]]}', PARSE_ERROR),
    "repeats_in_body": (
        '{"status": "0", "message": 1, "message": 2, "result": "no", '
        + explorer_response("Coin", TOKEN_ABI)[1:],
        ("Coin", "ERC20 Token"),
    ),
    "repeated_status": (
        explorer_response()[:-1] + ', "status": "0"}',
        ("API Error: No result", "API Error"),
    ),
    "repeats_in_item": (
        explorer_response("First")[:-3] + ', "ContractName": "Last"}]}',
        ("Last", "Other Contract"),
    ),
    "repeats_in_entry": (
        explorer_response(
            "Coin",
            TOKEN_ABI.replace(
                '{"type"', '{"name": "other", "x": {"y": 1, "y": 2}, "type"'
            ),
        ),
        ("Coin", "ERC20 Token"),
    ),
    "renamed_entries": (
        explorer_response("Near", TOKEN_ABI.replace("[]}", '[], "name": "x"}')),
        ("Near", "Other Contract"),
    ),
    "proxy": (explorer_response("Front", "[]", "TOKEN"), ("Front", "ERC20 Token")),
    "proxy_to_proxy": (
        explorer_response("Front", TOKEN_ABI, "proxy"),
        ("Front", "Other Contract"),
    ),
    "proxy_to_itself": (
        explorer_response("Front", TOKEN_ABI, "proxy_to_itself"),
        ("Front", "ERC20 Token"),
    ),
    "proxy_to_refused": (
        explorer_response("Front", "[]", "refused"),
        ("Front", "Proxy to Unverified Implementation"),
    ),
    "proxy_to_unverified": (
        explorer_response("Front", "[]", "unverified"),
        ("Front", "Not a Verified Contract"),
    ),
    "proxy_to_unknown": (explorer_response("Front", "[]", "nowhere"), REQUEST_ERROR),
    "proxy_to_failed": (explorer_response("Front", "[]", "bad_body_0"), REQUEST_ERROR),
    "proxy_to_no_status": (explorer_response("Front", "[]", "no_status"), PARSE_ERROR),
    "proxy_to_no_abi": (explorer_response("Front", "[]", "no_texts"), PARSE_ERROR),
}
BAD_BODIES = (
    None,
    "",
    "<html>",
    "[]",
    explorer_response()[:-1],
    explorer_response() + " x",
    explorer_response() + "]",
    explorer_response() + ",1",
    "{'status': '1'}",
    '{"a": NaN}',
)
BAD_ABIS = (
    " ",
    "{}",
    "[1]",
    "[null]",
    "[[]]",
    "[] x",
    "[]]",
    "[],[]",
    "[{},]",
    "[{'type': 'event'}]",
    TOKEN_ABI[:-1],
)
CLASSIFICATION_CASES |= {
    f"bad_body_{n}": (body, REQUEST_ERROR) for n, body in enumerate(BAD_BODIES)
}
CLASSIFICATION_CASES |= {
    f"bad_abi_{n}": (explorer_response(abi_text=text), ("Vault", "ABI Parse Error"))
    for n, text in enumerate(BAD_ABIS)
}


def table(spark, name, rows):
    return spark.createDataFrame(rows, SOURCE_TABLES[name])


@pytest.mark.parametrize("column", ["address", "destination_contract"])
def test_contract_classification_rules(spark, column):
    responses = [
        lookup(name, body=explorer_response("Earlier", TOKEN_ABI))
        for name in (*CLASSIFICATION_CASES, "timed_out")
    ]
    responses += [
        lookup(name.title(), body=body)
        for name, (body, _) in CLASSIFICATION_CASES.items()
    ]
    responses.append(
        lookup("timed_out", body=explorer_response(), request_error="timeout")
    )
    expected = {
        name.upper(): classification
        for name, (_, classification) in CLASSIFICATION_CASES.items()
    }
    expected |= {"timed_out": REQUEST_ERROR, "never_looked_up": REQUEST_ERROR}
    report_df = spark.createDataFrame(
        [(name,) for name in expected], f"{column} string"
    )
    classified_df = with_contract_info(
        report_df, table(spark, "explorer_responses", responses)
    )
    assert {
        name: tuple(classification) for name, *classification in rows_of(classified_df)
    } == expected


def test_parses_only_latest_responses_for_report_addresses_and_implementations(spark):
    responses = [
        lookup(name, body=body)
        for _ in range(2)
        for name, (body, _) in CLASSIFICATION_CASES.items()
    ]
    report_df = spark.createDataFrame([("PROXY",), ("refused",)], "address string")
    with mock.patch.object(
        contracts, "parse_responses", wraps=contracts.parse_responses
    ) as parse_spy:
        with_contract_info(report_df, table(spark, "explorer_responses", responses))
    parsed_addresses = [
        row
        for call in parse_spy.call_args_list
        for row in rows_of(call.args[0], "address")
    ]
    assert parsed_addresses == [("proxy",), ("refused",), ("token",)]


def test_uses_first_entry_per_address_in_each_label_table(spark):
    account_labels = [
        (2, "0xa", "later"),
        (1, "0XA", "first"),
        (3, "0xb", None),
        (4, "0xb", "hidden"),
        (5, "0xc", ""),
    ]
    account_labels += [(6, "0xd", "N/A"), (7, " 0xe", "padded"), (8, None, "nobody")]
    token_labels = [
        (1, "0xa", "token a"),
        (2, "0xB", "token b"),
        (3, "0xc", ""),
        (4, "0xc", "hidden"),
    ]
    report_df = spark.createDataFrame(
        [(f"0x{letter}",) for letter in "ABCDE"], "destination_contract string"
    )
    labelled_df = with_custom_labels(
        report_df,
        table(spark, "account_labels", account_labels),
        table(spark, "token_labels", token_labels),
    )
    assert rows_of(labelled_df) == [
        ("0xA", "first"),
        ("0xB", "token b"),
        ("0xC", None),
        ("0xD", "N/A"),
        ("0xE", None),
    ]


def test_symbol_requires_valid_abi_string_in_latest_response(spark):
    def encode_symbol(symbol: bytes) -> bytes:
        return word(32) + encode_bytes(symbol)

    valid_cases = {
        "plain": (encode_symbol(b" A B "), " A B "),
        "empty": (encode_symbol(b""), ""),
        "longer": (encode_symbol("é".encode() * 20) + b"x", "é" * 20),
    }
    invalid_payloads = (
        None,
        b"",
        b"MKR".ljust(32, b"\0"),
        encode_symbol(b"\xff"),
        encode_symbol(b"A")[:-1],
        encode_symbol(b"A")[:-1] + b"\x01",
        bytes(64),
    )
    cases = valid_cases | {
        f"unreadable_{n}": (data, "Symbol not found")
        for n, data in enumerate(invalid_payloads)
    }
    responses = [
        lookup(name, return_data=encode_symbol(b"OLD"))
        for name in (*cases, "failed", "vault")
    ]
    responses += [
        lookup(name.upper(), return_data=data) for name, (data, _) in cases.items()
    ]
    responses.append(
        lookup("failed", return_data=encode_symbol(b"NEW"), request_error="timeout")
    )
    expected = {name: symbol for name, (_, symbol) in cases.items()} | dict.fromkeys(
        ("failed", "unasked"), "Symbol not found"
    )
    report_rows = [(name, "ERC20 Token") for name in expected] + [
        ("vault", "Other Contract"),
        ("untyped", None),
    ]
    enriched_df = with_token_symbols(
        spark.createDataFrame(report_rows, "address string, contract_type string"),
        table(spark, "symbol_responses", responses),
    )
    assert dict(rows_of(enriched_df, "address", "token_symbol")) == expected | {
        "vault": "N/A",
        "untyped": "N/A",
    }


def test_exclude_tokens_keeps_null_and_error_types(spark):
    report_df = spark.createDataFrame(
        [("ERC20 Token",), ("erc20 token",), ("API Error",), (None,)],
        "contract_type string",
    )
    assert rows_of(exclude_tokens(report_df)) == [
        (None,),
        ("API Error",),
        ("erc20 token",),
    ]


def test_report_without_address_column_raises(spark):
    labels_df = table(spark, "account_labels", [])
    with pytest.raises(MissingInputError, match="destination_contract, address"):
        with_custom_labels(spark.range(1), labels_df, labels_df)


def test_parses_large_abi_without_truncation(spark):
    entries = json.loads(abi([f"f{n}" for n in range(20_000)])) + json.loads(TOKEN_ABI)
    responses_df = table(
        spark,
        "explorer_responses",
        [lookup("big", body=explorer_response("Big", json.dumps(entries)))],
    )
    classified_df = with_contract_info(
        spark.createDataFrame([("big",)], "address string"), responses_df
    )
    assert rows_of(classified_df) == [("big", "Big", "ERC20 Token")]
