"""Tests for selectors, checksum addresses and the jobs that use them, which cannot be expressed in SQL."""

import hashlib
import json
from collections import Counter, defaultdict

from callscope.functions.keccak import checksum_address, function_selector
from callscope.plans import calldata, contract_analytics, metadata
from tests import brute_force
from tests.builders import read_rows, text
from tests.comparing import assert_same_rows, rows_of


def load_signatures_by_selector(source) -> dict[str, list[str]]:
    """Return the distinct signatures for each selector, ordered by `signature_id`."""
    sorted_rows = sorted(
        read_rows(source, "function_signatures"), key=lambda row: row["signature_id"]
    )
    signatures_by_selector = defaultdict(list)
    for signature in dict.fromkeys(row["signature"] for row in sorted_rows):
        signatures_by_selector[brute_force.selector(signature)].append(signature)
    return signatures_by_selector


def test_reference_keccak_with_sha3_padding_matches_hashlib():
    for size in (0, 135, 136, 300):
        assert (
            brute_force.keccak(b"k" * size, suffix=0x06)
            == hashlib.sha3_256(b"k" * size).digest()
        )


def test_function_selector_matches_known_values(spark):
    expected = {
        "": "c5d24601",
        "multiSend(bytes)": "8d80ff0a",
        "approve(address,uint256)": "095ea7b3",
        "execTransaction(address,uint256,bytes,uint8,uint256,uint256,uint256,address,address,bytes)": "6a761202",
        None: None,
    }
    expected |= {
        "é" * size: brute_force.selector("é" * size) for size in (67, 68, 69, 500)
    }
    df = spark.createDataFrame(
        [(signature,) for signature in expected], "signature string"
    )
    actual = df.select(function_selector("signature")).collect()
    assert [selector and selector.hex() for (selector,) in actual] == list(
        expected.values()
    )


def test_checksum_address_matches_eip_55_examples(spark):
    examples = [
        "0x52908400098527886E0F7030069857D2E4169EE7",
        "0xde709f2102306220921060314715629080e2fb77",
        "0x5aAeb6053F3E94C9b9A09f33669435E7Ef1BeAed",
        "0xfB6916095ca1df60bB79Ce92cE3Ea74c37c5d359",
        None,
    ] * 3
    df = spark.createDataFrame(
        [(brute_force.unhex(example),) for example in examples], "address binary"
    )
    assert [
        row[0] for row in df.select(checksum_address("address")).collect()
    ] == examples


def test_forwarded_calls_and_run_totals_match_reference(spark, any_source, tmp_path):
    export_rows = read_rows(any_source, "transaction_exports")
    expected = []
    skipped_count = 0
    for row in export_rows:
        exec_bytes = (row["input"] or "").startswith(
            "0x6a761202"
        ) and brute_force.unhex(row["input"])
        calls = (
            brute_force.decode_multisend(
                brute_force.decode_exec_data(exec_bytes or b"")
            )
            or []
        )
        expected += [
            (row["tx_hash"], brute_force.checksum(call.target)) for call in calls
        ]
        skipped_count += not calls
    assert_same_rows(
        rows_of(calldata.decode_forwarded_calls(spark, any_source, tmp_path)), expected
    )
    totals = json.loads((tmp_path / "decode_totals.json").read_text())
    assert totals == {
        "transactions": len(export_rows),
        "forwarded_calls": len(expected),
        "skipped_transactions": skipped_count,
    }


def test_salvaged_addresses_match_reference(spark, any_source):
    expected = [
        (row["payload_id"], row["tx_hash"], position, brute_force.checksum(call.target))
        for row in read_rows(any_source, "multisend_payloads")
        for position, call in enumerate(
            brute_force.decode_multisend_lenient(row["payload"]), start=1
        )
    ]
    assert_same_rows(rows_of(calldata.salvage_forwarded(spark, any_source)), expected)


def test_label_address_checksums_match_reference(spark, any_source):
    raw_addresses = {
        row["address"]
        for table in ("account_labels", "token_labels")
        for row in read_rows(any_source, table)
    }
    expected = []
    for raw_address in raw_addresses - {None}:
        address_bytes = brute_force.unhex(raw_address) or b""
        checksummed = (
            brute_force.checksum(address_bytes) if len(address_bytes) == 20 else None
        )
        expected.append((raw_address, checksummed, checksummed == raw_address))
    assert_same_rows(rows_of(metadata.checksum_addresses(spark, any_source)), expected)


def test_selector_table_matches_reference(spark, any_source):
    expected = [
        (sig, selector, len(sigs))
        for selector, sigs in load_signatures_by_selector(any_source).items()
        for sig in sigs
    ]
    assert_same_rows(
        rows_of(calldata.build_selector_table(spark, any_source)), expected
    )


def test_hostile_source_contains_selector_collision(hostile_source):
    assert len(load_signatures_by_selector(hostile_source)["a9059cbb"]) == 2


def test_inner_call_names_match_reference(spark, any_source):
    signatures_by_selector = load_signatures_by_selector(any_source)
    expected = []
    for row in read_rows(any_source, "multisend_payloads"):
        for position, call in enumerate(
            brute_force.decode_multisend_lenient(row["payload"]), start=1
        ):
            if len(call.data or b"") >= 4:
                matches = signatures_by_selector[call.data[:4].hex()]
                expected.append(
                    (
                        row["payload_id"],
                        position,
                        call.data[:4].hex(),
                        next(iter(matches), None),
                        len(matches),
                    )
                )
    assert_same_rows(rows_of(calldata.name_inner_calls(spark, any_source)), expected)


def test_function_usage_matches_reference(spark, any_source):
    signatures_by_selector = load_signatures_by_selector(any_source)
    function_calls = [
        (call.target, call.data[:4].hex())
        for _, call in brute_force.source_calls(any_source)
        if len(call.data or b"") >= 4
    ]
    totals = Counter(target for target, _ in function_calls)
    expected = [
        (
            text(target),
            selector,
            next(iter(signatures_by_selector[selector]), None),
            count,
            count / totals[target],
        )
        for (target, selector), count in Counter(function_calls).items()
    ]
    assert_same_rows(
        rows_of(contract_analytics.contract_function_usage(spark, any_source)), expected
    )
