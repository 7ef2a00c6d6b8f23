"""Test jobs against hand-calculated results using small datasets that cover boundary conditions."""

from datetime import date, datetime

import pytest

from callscope.catalog import JOBS
from callscope.operators import encoding
from tests import builders as build
from tests.builders import (
    MAX_UINT,
    address,
    batch_input,
    call,
    exec_input,
    moment,
    record,
    text,
    transaction,
    word,
)
from tests.comparing import assert_same_rows, rows_of

W1, W2, W3 = map(address, (0x11, 0x12, 0x13))
A, B, C = map(address, (0x21, 0x22, 0x23))


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name, transactions, **tables):
        source = build.write_source(
            tmp_path / job_name, wallet_transactions=transactions, **tables
        )
        return rows_of(JOBS[job_name](spark, source))

    return run_job


def build_protocol_label_rows(**protocols):
    return [
        {"address": text(contract), "protocol": name}
        for name, contracts in protocols.items()
        for contract in contracts
    ]


def test_top_contracts_breaks_tie_at_rank_100_by_lowest_address(run):
    rows = [call(W1, address(0x1000 + offset)) for offset in range(102)]
    rows += [
        call(W2, address(0x1000 + 101), "2024-02-29"),
        *[call(W1, build.FACTORY), call(W1, build.ZERO)] * 3,
    ]
    ranked = {
        int(row[0], 16) - 0x1000: row[1:] for row in run("top_contracts_all_time", rows)
    }
    assert list(ranked) == [*range(99), 101]
    assert ranked[101] == (2, 2, date(2024, 2, 29), date(2025, 6, 15))


def test_protocol_ranking_excludes_tokens_counts_shared_contracts_and_breaks_ties_by_name(
    run,
):
    rows = [call(W1, A)] * 2 + [call(W1, B)] + [call(W1, C)] * 5
    responses = [
        build.lookup(A, body=build.explorer_response("Pool")),
        build.lookup(C, body=build.explorer_response("Coin", build.TOKEN_ABI)),
    ]
    tables = {
        "explorer_responses": responses,
        "protocol_contracts": build_protocol_label_rows(
            b=[A, A, C], Z=[A], m=[A, B], tokens=[C]
        ),
    }
    assert run("rank_protocols", rows, **tables) == [
        (1, "m", 3, "API Request Error, Pool"),
        (2, "Z", 2, "Pool"),
        (3, "b", 2, "Pool"),
    ]
    assert run("token_filter_summary", rows, **tables) == [(3, 1, 2)]


def test_rolling_window_spans_31_dates(run):
    rows = [
        call(W1, B, "2025-01-01"),
        call(W2, B, "2025-01-31"),
        call(W1, A, "2025-02-01"),
    ]
    ranked = run("backfill_rolling_rankings", rows)
    assert len(ranked) == 33
    assert ranked[-3:] == [
        (date(2025, 1, 31), 1, text(B), 2, 2),
        (date(2025, 2, 1), 1, text(A), 1, 1),
        (date(2025, 2, 1), 2, text(B), 1, 1),
    ]


def test_outflows_sum_beyond_256_bits_and_count_native_and_token_transfers_in_one_call(
    run,
):
    max_transfer = build.TRANSFER + word(B) + word(MAX_UINT)
    inner_calls = [
        record(A, max_transfer),
        record(A, build.TRANSFER + word(C) + word(0)),
        record(A, max_transfer[:-1]),
    ]
    rows = [
        transaction(W1, exec_input(A, max_transfer, value=7)),
        transaction(W2, batch_input(*inner_calls)),
    ]
    assert run("asset_outflows", rows) == [
        (text(A), 3, 2, 2, str(2**257 - 2), str(MAX_UINT)),
        ("native", 1, 1, 1, "7", "7"),
    ]


def test_selects_latest_approval_by_time_then_hash_then_position_then_amount(run):
    def build_approval_tx(spender, amounts, timestamp="2025-06-15", hash_byte=5):
        records = [
            record(A, build.APPROVE + word(address(spender)) + word(amount))
            for amount in amounts
        ]
        return transaction(
            W1, batch_input(*records), timestamp, tx_hash=bytes([hash_byte] * 32)
        )

    rows = [
        build_approval_tx(1, [9], hash_byte=9),
        build_approval_tx(1, [1], "2025-06-16"),
    ]
    rows += [
        build_approval_tx(2, [8, 9], hash_byte=0x7F),
        build_approval_tx(2, [2], hash_byte=0x80),
        build_approval_tx(3, [9, 3]),
    ]
    rows += [
        build_approval_tx(4, [4]),
        build_approval_tx(4, [MAX_UINT]),
        build_approval_tx(5, [9, 0]),
    ]
    assert [
        (int(row[2], 16), *row[3:5]) for row in run("open_token_approvals", rows)
    ] == [(1, "1", False), (2, "2", False), (3, "3", False), (4, str(MAX_UINT), True)]


def test_delegatecall_requires_nonzero_outer_operation_or_inner_operation_1(run):
    inner_calls = [
        record(A, operation=1),
        record(B, operation=2),
        record(build.FACTORY, operation=1),
    ]
    rows = [
        transaction(W1, exec_input(A, operation=7)),
        transaction(W1, exec_input(C, operation=1)[:-1]),
    ]
    rows.append(
        transaction(
            W2,
            batch_input(*inner_calls, record(C, b"cut", operation=1)[:-1]),
            "2025-06-16",
        )
    )
    assert run("delegatecall_audit", rows) == [(text(A), 1, 1, 2, date(2025, 6, 16))]


def test_quality_audit_counts_rows_as_late_only_after_24_hours(run):
    on_time_row = call(W1, A, loaded_at=moment("2025-06-16"))
    rows = [
        on_time_row,
        on_time_row | {"loaded_at": moment("2025-06-16 00:00:00.000001")},
        *[transaction(W2, None)] * 2,
    ]
    wallets = [{"address": W1, "created_at": moment("2024-01-01")}] * 2
    assert run("source_quality_audit", rows, wallets=wallets) == [
        (date(2025, 6, 15), 4, 2, 2, 1, 2, 2)
    ]


def test_ranking_periods_are_start_inclusive_and_end_exclusive(run):
    rows = [
        call(W1, A, "2025-05-01 12:00"),
        call(W1, A, "2025-06-30 12:00"),
        call(W1, C, "2025-05-01 11:59:59"),
    ]
    rows += [
        call(W1, B, "2025-05-31 11:59:59"),
        call(W1, B, "2025-05-31 12:00"),
        *[call(W1, C)] * 2,
    ]
    assert run("ranking_movers", rows) == [
        (text(A), 0, 1, None, 1, "left"),
        (text(B), 1, 1, 2, 2, "stayed"),
        (text(C), 2, 0, 1, None, "entered"),
    ]


def test_monthly_change_uses_previous_calendar_month(run):
    rows = [
        call(W1, A, "2024-12-31"),
        call(W1, B, "2024-12-01"),
        *[call(W1, A, "2025-01-01")] * 3,
    ]
    rows.append(call(W1, A, "2025-03-01"))
    assert run(
        "monthly_protocol_share",
        rows,
        protocol_contracts=build_protocol_label_rows(a=[A], b=[B]),
    ) == [
        (date(2024, 12, 1), "a", 1, 0.5, 1, 1),
        (date(2024, 12, 1), "b", 1, 0.5, 1, 1),
        (date(2025, 1, 1), "a", 3, 1.0, 1, 2),
        (date(2025, 3, 1), "a", 1, 1.0, 1, 1),
    ]


def test_cohort_is_utc_month_of_earliest_wallet_creation(run):
    creation_events = [
        (W1, "2025-03-09"),
        (W1, "2025-01-01"),
        (W2, "2025-01-31 23:59:59"),
    ]
    rows = [
        call(W1, A, "2024-12-31"),
        call(W1, A, "2025-03-01"),
        call(W1, B, "2025-03-31"),
        call(W3, A, "2025-01-05"),
    ]
    wallets = [
        {"address": wallet, "created_at": moment(timestamp)}
        for wallet, timestamp in creation_events
    ]
    assert run("wallet_cohort_retention", rows, wallets=wallets) == [
        (date(2025, 1, 1), 0, 2, 0, 0.0),
        (date(2025, 1, 1), 2, 2, 1, 0.5),
    ]


def test_wallet_concentration_threshold_is_met_at_exactly_half_of_calls(run):
    rows = [call(wallet, A) for wallet in (W1, W2, W3, W3)] + [
        call(wallet, B) for wallet in (W3, W2, W1)
    ]
    assert_same_rows(
        run("contract_wallet_concentration", rows),
        [
            (text(A), 4, 3, text(W3), 0.5, 0.375, 1),
            (text(B), 3, 3, text(W1), 1 / 3, 1 / 3, 2),
        ],
    )


def test_as_of_join_includes_lookup_at_call_timestamp(run):
    history = [
        ("2025-02-01", "0xold"),
        ("2025-03-01", "0xtied"),
        ("2025-03-01", "0xNEW"),
        ("2025-05-01", ""),
    ]
    responses = [
        build.lookup(A, timestamp, body=build.explorer_response(implementation=impl))
        for timestamp, impl in history
    ]
    responses.append(build.lookup(A, "2025-04-01", request_error="timeout"))
    call_times = (
        "2025-01-31 23:59:59",
        "2025-02-28 23:59:59",
        "2025-03-01",
        "2025-04-02",
        "2025-05-01",
    )
    assert run(
        "implementation_usage_as_of",
        [call(W1, A, timestamp) for timestamp in call_times],
        explorer_responses=responses,
    ) == [
        ("0xnew", 2, 1, 1, datetime(2025, 3, 1), datetime(2025, 4, 2)),
        ("0xold", 1, 1, 1, *[datetime(2025, 2, 28, 23, 59, 59)] * 2),
    ]


def test_activation_window_spans_7_days_with_exclusive_end(run):
    creation_events = [
        (W1, "2025-03-28"),
        (W1, "2025-03-28"),
        (W1, "2025-04-03"),
        (W2, "2025-03-28"),
    ]
    rows = [
        call(W1, A, timestamp)
        for timestamp in (
            "2025-03-27 23:59:59",
            "2025-03-28",
            "2025-04-03 23:59:59",
            "2025-04-04",
        )
    ]
    wallets = [
        {"address": wallet, "created_at": moment(timestamp)}
        for wallet, timestamp in creation_events
    ]
    assert run("stream_wallet_activation", rows, wallets=wallets) == [
        (text(W1), datetime(2025, 3, 28), 2, datetime(2025, 3, 28)),
        (text(W1), datetime(2025, 4, 3), 2, datetime(2025, 4, 3, 23, 59, 59)),
        (text(W2), datetime(2025, 3, 28), 0, None),
    ]


def test_each_call_is_counted_in_30_sliding_windows(run):
    rows = [
        call(W1, A, "2025-01-30 23:59:59"),
        transaction(W1, batch_input(record(A), record(B)), "2025-01-31"),
    ]
    windows = run(
        "stream_protocol_windows",
        rows,
        protocol_contracts=build_protocol_label_rows(a=[A]),
    )
    assert [window[3:] for window in windows] == [(1, 0), *[(2, 1)] * 29, (1, 1)]
    assert windows[0][:3] == (datetime(2025, 1, 1), datetime(2025, 1, 31), "a")


def test_batch_sizes_count_top_level_calls_and_final_targets_resolve_recursively(run):
    nested_batch = batch_input(
        record(A),
        record(build.BATCHER, build.multisend(record(A), record(W3, exec_input(B)))),
    )
    rows = [
        transaction(W1, nested_batch),
        transaction(W2, batch_input(record(A), record(C)[:21])),
        call(W3, A),
    ]
    assert [row[3:] for row in run("batch_sizes", rows)] == [
        (2, len(nested_batch)),
        (2, 612),
    ]
    assert run("final_target_counts", rows[::2]) == [
        (text(A), 3, 1, 2, 2),
        (text(B), 1, 1, 1, 3),
    ]


def test_unmapped_contract_backlog_reports_cumulative_coverage(run):
    token = address(0x24)
    rows = [call(W1, A)] * 5 + [call(W1, C)] * 2 + [call(W1, B)] + [call(W1, token)] * 9
    responses = [
        build.lookup(token, body=build.explorer_response("Coin", build.TOKEN_ABI)),
        build.lookup(C, body=build.explorer_response("Pool")),
    ]
    assert run(
        "unmapped_contract_backlog",
        rows,
        explorer_responses=responses,
        protocol_contracts=build_protocol_label_rows(a=[A]),
    ) == [
        (text(B), "API Request Error", "API Request Error", 1, 2, 1.0),
        (text(C), "Pool", "Other Contract", 2, 1, 0.875),
    ]


def test_oversized_batch_is_flagged_without_failing_other_batches(run, monkeypatch):
    monkeypatch.setattr(encoding, "OUT_OF_RANGE", 200)
    call_specs = [(1, 7, B), (1, 3, A), (2, 1, A), (2, 2, A), (2, 3, A)]
    planned_calls = [
        {"batch_id": batch_id, "call_number": call_number, "to_address": text(target)}
        for batch_id, call_number, target in call_specs
    ]
    assert [
        row[:4]
        for row in run("encode_batch_transactions", [], planned_calls=planned_calls)
    ] == [
        (1, 2, "ok", text(build.multisend(record(A), record(B)))),
        (2, 3, "too_large", None),
    ]
