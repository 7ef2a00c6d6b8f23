"""Tests for fetching with a caller-supplied lookup, using fake services that log each request to a file."""

import time
from pathlib import Path

import pytest

from callscope.errors import MissingInputError, SettingError
from callscope.plans.enrichment import enrich_contract_info, enrich_token_symbols
from callscope.plans.fetching import (
    fetch_contract_responses,
    fetch_symbol_responses,
    retry_failed_lookups,
)
from callscope.plans.protocol_reports import (
    publish_reports_from_lookups,
    rank_protocols,
)
from callscope.sources.lookups import LookupService, RateLimit
from callscope.sources.stored_tables import AppendTable
from tests import builders as build
from tests.builders import address, text
from tests.comparing import rows_of, read_report_rows
from tests.stopping import Stopped, inject_failure

CALLED_ADDRESSES = [text(address(n)) for n in range(1, 13)]


@pytest.fixture
def source(tmp_path):
    return build.write_source(
        tmp_path,
        wallet_transactions=[
            build.transaction(address(99), build.exec_input(address(n % 12 + 1)))
            for n in range(30)
        ],
        explorer_responses=[
            build.lookup(token, body=build.explorer_response("Coin", build.TOKEN_ABI))
            for token in CALLED_ADDRESSES[:2]
        ],
    )


def create_fake_lookup(log_path: Path, responses: dict) -> LookupService:
    def handle_request(contract):
        with open(log_path, "a") as file:
            file.write(f"{time.time()} {contract}\n")
        if contract not in responses:
            # This is a dummy API key used only for testing.
            raise ConnectionError("https://explorer.invalid/?key=MADE-UP-KEY")
        return responses[contract], None

    return LookupService(handle_request)


def read_request_log(log_path: Path) -> list[tuple[float, str]]:
    return sorted(
        (float(line.split()[0]), line.split()[1])
        for line in log_path.read_text().splitlines()
    )


def test_resumed_fetch_requests_each_address_once_and_persists_no_secrets(
    spark, source, tmp_path
):
    proxies = {
        CALLED_ADDRESSES[0]: "0xLOGIC",
        CALLED_ADDRESSES[1]: "0xlogic",
        CALLED_ADDRESSES[2]: CALLED_ADDRESSES[3],
        "0xlogic": "0xtoo_far",
    }
    responses = {
        proxy: build.explorer_response(implementation=impl)
        for proxy, impl in proxies.items()
    }
    log_path = tmp_path / "requests"

    def fetch():
        return fetch_contract_responses(
            spark,
            source,
            tmp_path,
            lookup=create_fake_lookup(log_path, responses),
            rate=None,
            save_every=4,
        )

    with inject_failure(
        AppendTable, "append", when=lambda table, *_: len(table.loads) == 2
    ), pytest.raises(Stopped):
        fetch()
    assert 0 < len(read_request_log(log_path)) < len(CALLED_ADDRESSES)
    fetch()
    expected_addresses = [*CALLED_ADDRESSES, "0xlogic"]
    assert rows_of(fetch()) == [
        (
            contract,
            1 if contract in CALLED_ADDRESSES else 2,
            responses.get(contract),
            None if contract in responses else "ConnectionError",
        )
        for contract in expected_addresses
    ]
    assert (
        sorted(contract for _, contract in read_request_log(log_path))
        == expected_addresses
    )


def test_rate_limit_applies_across_all_tasks(spark, source, tmp_path):
    fetch_contract_responses(
        spark, source, lookup=create_fake_lookup(tmp_path / "requests", {})
    )
    request_times = [
        timestamp for timestamp, _ in read_request_log(tmp_path / "requests")
    ]
    assert len(request_times) == len(CALLED_ADDRESSES)
    assert all(
        later - earlier > 0.95
        for earlier, later in zip(request_times, request_times[4:])
    )


def test_fetches_symbols_only_for_tokens(spark, source, tmp_path):
    responses_df = fetch_symbol_responses(
        spark,
        source,
        lookup=create_fake_lookup(tmp_path / "requests", {CALLED_ADDRESSES[0]: b""}),
    )
    assert rows_of(responses_df) == [
        (CALLED_ADDRESSES[0], "0x", None),
        (CALLED_ADDRESSES[1], None, "ConnectionError"),
    ]


def test_enrichment_jobs_use_fetched_responses(spark, source, tmp_path):
    log_path = tmp_path / "requests"
    output_dir = str(tmp_path)
    classified_path = str(tmp_path / "classified")
    with pytest.raises(
        MissingInputError, match="no explorer_responses have been fetched"
    ):
        enrich_contract_info(spark, source, output_dir, fetched=output_dir)
    fetch_contract_responses(
        spark,
        source,
        output_dir,
        lookup=create_fake_lookup(
            log_path,
            {CALLED_ADDRESSES[5]: build.explorer_response("New", build.TOKEN_ABI)},
        ),
    )
    enrich_contract_info(spark, source, output_dir, fetched=output_dir)
    symbols = {CALLED_ADDRESSES[5]: build.word(32) + build.encode_bytes(b"NEW")}
    fetch_symbol_responses(
        spark,
        source,
        output_dir,
        report=classified_path,
        lookup=create_fake_lookup(log_path, symbols),
    )
    enriched_df = enrich_token_symbols(
        spark, source, output_dir, report=classified_path, fetched=output_dir
    )
    assert rows_of(
        enriched_df.filter("token_symbol <> 'N/A'"), "address", "label", "token_symbol"
    ) == [(CALLED_ADDRESSES[5], "New", "NEW")]
    assert rows_of(enrich_token_symbols(spark, source, fetched=output_dir)) == rows_of(
        enriched_df
    )


def test_builds_protocol_ranking_from_source_without_response_tables(spark, tmp_path):
    coin, unknown, old, rare = map(address, (1, 2, 3, 4))
    recent_targets = [coin] * 3 + [unknown] * 2 + [rare]
    rows = [build.call(address(9), target) for target in recent_targets] + [
        build.call(address(9), old, "2024-01-01")
    ] * 4
    source = str(tmp_path / "source")
    output_dir = tmp_path / "out"
    log_path = tmp_path / "requests"
    protocol_rows = [
        {"address": text(contract), "protocol": "Maker"}
        for contract in (old, coin, unknown)
    ]
    build.add_file(source, "wallet_transactions", rows)
    build.add_file(source, "address_registry", build.REGISTRY)
    build.add_file(source, "protocol_contracts", protocol_rows)
    build.add_file(
        source,
        "account_labels",
        [{"ordinal": 1, "address": text(old), "label": "vault"}],
    )
    build.add_file(source, "token_labels", [])
    with pytest.raises(MissingInputError, match="explorer_responses, symbol_responses"):
        publish_reports_from_lookups(spark, source, output_dir)

    responses = {
        text(coin): build.explorer_response("Coin", implementation="0xlogic"),
        text(old): build.explorer_response("Old"),
    }
    explorer = create_fake_lookup(
        log_path,
        responses | {"0xlogic": build.explorer_response("Logic", build.TOKEN_ABI)},
    )
    node = create_fake_lookup(
        log_path, {text(coin): build.word(32) + build.encode_bytes(b"CN")}
    )
    settings = {
        "top": 2,
        "explorer": explorer,
        "node": node,
        "explorer_rate": None,
        "node_rate": None,
    }
    with inject_failure(
        AppendTable, "append", when=lambda table, *_: "symbol" in table.path
    ), pytest.raises(Stopped):
        publish_reports_from_lookups(spark, source, output_dir, **settings)
    assert rows_of(
        publish_reports_from_lookups(spark, source, output_dir, **settings)
    ) == [
        ("all_time", text(coin), 2, 3, "Coin", "ERC20 Token", "CN", None, False, None),
        ("all_time", text(old), 1, 4, "Old", "Other Contract", "N/A", "vault", True, 1),
        ("recent", text(coin), 1, 3, "Coin", "ERC20 Token", "CN", None, False, None),
        (
            "recent",
            text(unknown),
            2,
            2,
            "API Request Error",
            "API Request Error",
            "N/A",
            None,
            True,
            None,
        ),
    ]
    assert sorted(contract for _, contract in read_request_log(log_path)) == [
        text(coin),
        text(coin),
        text(unknown),
        text(old),
        "0xlogic",
    ]
    assert [
        row["protocol"] for row in read_report_rows(output_dir / "protocol_ranking")
    ] == ["Maker"]
    assert rows_of(rank_protocols(spark, source, top=2, fetched=str(output_dir))) == [
        (1, "Maker", 4, "Old")
    ]


def test_retries_only_failed_lookups_once_per_run_and_reports_use_results(
    spark, source, tmp_path
):
    successful = CALLED_ADDRESSES[2:]
    proxy = CALLED_ADDRESSES[0]
    failing = CALLED_ADDRESSES[1]
    log_path = tmp_path / "retries"
    with pytest.raises(SettingError, match="explorer or the node"):
        retry_failed_lookups(spark, tmp_path)
    initial_lookup = create_fake_lookup(
        tmp_path / "requests",
        dict.fromkeys(successful, build.explorer_response()) | {proxy: "<html>"},
    )
    fetch_contract_responses(spark, source, tmp_path, lookup=initial_lookup, rate=None)
    responses = {proxy: build.explorer_response("Front", implementation="0xLOGIC")}
    responses["0xlogic"] = build.explorer_response(
        "Logic", build.TOKEN_ABI, "0xtoo_far"
    )

    def retry():
        status_df = retry_failed_lookups(
            spark, tmp_path, create_fake_lookup(log_path, responses), explorer_rate=None
        )
        return rows_of(
            status_df.filter(~status_df.address.isin(successful)),
            "address",
            "attempts",
            "still_bad",
        )

    with inject_failure(
        AppendTable, "append", when=lambda *_: True, after=True
    ), pytest.raises(Stopped):
        retry()
    assert retry() == [(proxy, 2, False), (failing, 2, True), ("0xlogic", 1, False)]
    assert retry() == [(proxy, 2, False), (failing, 3, True), ("0xlogic", 1, False)]
    assert sorted(contract for _, contract in read_request_log(log_path)) == [
        proxy,
        failing,
        failing,
        "0xlogic",
    ]
    classified_df = enrich_contract_info(spark, source, fetched=str(tmp_path))
    assert rows_of(
        classified_df.filter("contract_type = 'ERC20 Token'"), "address"
    ) == [(proxy,)]


def test_rate_limit_must_be_positive():
    with pytest.raises(SettingError, match="must be positive"):
        RateLimit(rate=0)
