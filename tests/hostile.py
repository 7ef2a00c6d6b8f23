"""Generators for a small source dataset with corrupt records, duplicates, boundary values and skewed keys.

All data is synthetic, and the corruption is intentional.
"""

import json
import random
from datetime import timedelta

from tests import builders as build

WALLETS = [build.address((0x11 * n << 152) + n) for n in range(1, 15)]
CONTRACTS = [build.address((7 * n << 152) + 0xABCDEF00 + n) for n in range(1, 36)]
AMOUNTS = (
    0,
    0,
    0,
    1,
    10**18,
    2**64 - 1,
    2**64,
    2**120 - 1,
    2**120,
    10**38 - 1,
    10**38,
    3**150,
    build.MAX_UINT,
)
EDGE_CASE_TEXTS = (
    *(
        "",
        " ",
        " padded ",
        "N/A",
        "null",
        "a,b",
        'say "hi"',
        '""',
        '"',
        "back\\slash\\",
        '\\"',
        "#hash",
        "tab\t",
    ),
    *(
        "two\nlines",
        "dos\r\nlines",
        "bare\rreturn",
        "\n",
        "nul\0byte",
        "\N{BOM}mark",
        "trésor",
        "tre\N{COMBINING ACUTE ACCENT}sor",
    ),
    *("🦊", "～"),
)
BOUNDARY_TIMESTAMPS = (
    *(
        "2025-05-01 12:00",
        "2025-05-31 00:00",
        "2025-05-31 12:00",
        "2025-06-01 00:00",
        "2025-06-10 08:00",
    ),
    *(
        "2025-06-20 00:00",
        "2025-06-30 00:00",
        "2025-06-30 12:00",
        "2025-07-01 00:00",
        "2025-03-09 09:45",
    ),
)
TIMESTAMP_OFFSETS = tuple(
    timedelta(minutes=minutes, microseconds=micros)
    for minutes in (0, 30, 60, 7 * 24 * 60)
    for micros in (-1, 0, 1)
)


def corrupt_calldata(rng: random.Random, call: bytes) -> bytes:
    """Apply one random corruption: truncate, append bytes, overwrite a byte or replace an ABI word."""
    byte_offset = rng.randrange(len(call) + 1)
    boundary_value = rng.choice(
        (
            0,
            1,
            31,
            32,
            33,
            64,
            96,
            288,
            320,
            len(call),
            2**29,
            2**31 - 1,
            2**32 - 1,
            2**64,
            build.MAX_UINT,
        )
    )
    word_offset = 4 + 32 * rng.choice((0, 1, 2, 3, 7, 9, 10))
    return rng.choice(
        (
            call[:byte_offset],
            call[:-1],
            call + rng.randbytes(5),
            call[:byte_offset] + b"\x01" + call[byte_offset + 1 :],
            build.replace_word(call, word_offset, boundary_value),
        )
    )


def payload(rng: random.Random, depth: int = 0) -> bytes:
    records = [
        build.record(
            _random_target_address(rng),
            _data(rng, depth + 1),
            rng.choice(AMOUNTS),
            rng.choice((0, 0, 0, 1, 2, 255)),
        )
        for _ in range(rng.choice((0, 1, 2, 3, 3, 5, 9)))
    ]
    tail = build.record(_random_target_address(rng), b"12345")[
        : rng.choice((0,) * 20 + (1, 20, 21, 53, 84, 85, 89))
    ]
    call = build.multisend(*records, tail)
    return corrupt_calldata(rng, call) if rng.random() < 0.15 else call


def calldata(rng: random.Random, depth: int = 0) -> bytes:
    is_batch = rng.random() < 0.4
    call = build.exec_input(
        (
            rng.choice((build.BATCHER,) * 4 + (build.SECOND_BATCHER, CONTRACTS[3]))
            if is_batch
            else _random_target_address(rng)
        ),
        payload(rng, depth) if is_batch else _data(rng, depth + 1),
        value=rng.choice(AMOUNTS),
        operation=rng.choice((0, 0, 1, 7)),
        signatures=rng.randbytes(rng.choice((0, 31, 32, 65))),
        gas=rng.choice(AMOUNTS),
    )
    return corrupt_calldata(rng, call) if rng.random() < 0.2 else call


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    transactions = _generate_transactions(rng)
    label_tables = {
        name: [
            {
                "ordinal": ordinal,
                "address": _format_random_hex_variant(rng, _random_target_address(rng)),
                "label": rng.choice((None, *EDGE_CASE_TEXTS)),
            }
            for ordinal in rng.sample(range(500), 70)
        ]
        for name in ("account_labels", "token_labels")
    }
    signatures = (
        "transfer(address,uint256)",
        "many_msg_babbage(bytes1)",
        "approve(address,uint256)",
        *EDGE_CASE_TEXTS,
    )
    signatures += (
        "multiSend(bytes)",
        "transfer(address,uint256)",
        "x" * 135,
        "x" * 136,
        "é" * 300,
    )
    return label_tables | {
        "wallet_transactions": transactions,
        "wallets": [
            {
                "address": rng.choice(WALLETS[:11] + CONTRACTS[-2:]),
                "created_at": _random_timestamp(rng),
                "wallet_version": version,
            }
            for version in rng.choices((None, "", "r1", "R1"), k=25)
        ],
        "transaction_exports": [
            _generate_export_row(rng, line_id, rng.choice(transactions))
            for line_id in range(200)
        ],
        "multisend_payloads": [
            {
                "payload_id": payload_id,
                "tx_hash": rng.choice((None, "note")),
                "payload": _format_random_hex_variant(rng, payload(rng)),
            }
            for payload_id in range(120)
        ],
        "planned_calls": _generate_planned_calls(rng),
        "explorer_responses": _generate_explorer_log(rng),
        "symbol_responses": [_generate_symbol_lookup(rng) for _ in range(120)],
        "function_signatures": [
            {"signature_id": 99 - n, "signature": text}
            for n, text in enumerate(signatures)
        ],
        "protocol_contracts": [
            {
                "address": _format_random_hex_variant(rng, _random_target_address(rng)),
                "protocol": rng.choice(
                    (None, *EDGE_CASE_TEXTS[:6], *EDGE_CASE_TEXTS[-8:])
                ),
            }
            for _ in range(60)
        ],
    }


def _random_target_address(rng):
    special_addresses = (build.ZERO, build.BATCHER, build.SECOND_BATCHER, build.FACTORY)
    return rng.choice(
        rng.choices(
            ([CONTRACTS[0]], CONTRACTS, WALLETS[8:], special_addresses), (33, 60, 1, 6)
        )[0]
    )


def _random_timestamp(rng):
    return build.moment(rng.choice(BOUNDARY_TIMESTAMPS)) + rng.choice(TIMESTAMP_OFFSETS)


def _data(rng, depth):
    random_value = rng.random()
    if random_value < 0.15 and depth < 4:
        return rng.choice((payload, calldata))(rng, depth)
    if random_value < 0.6:
        arguments = build.word(rng.choice(WALLETS[:3])) + build.word(
            rng.choice(AMOUNTS)
        )
        call = rng.choice((build.TRANSFER, build.APPROVE)) + arguments
        return corrupt_calldata(rng, call) if rng.random() < 0.2 else call
    return rng.choice((b"", b"\x01", b"abc", b"abcd", b"\xff" * 33))


def _format_random_hex_variant(rng, data):
    digits = data.hex()
    edge_cases = (
        None,
        "",
        "0x",
        digits,
        f"0X{digits}",
        f" 0x{digits}",
        f"0x{digits}\n",
        f"0x{digits}0",
        f"0x{digits[:-2]}é",
    )
    return rng.choice(
        edge_cases
        if rng.random() < 0.15
        else (f"0x{digits}", f"0x{digits[:8]}{digits[8:].upper()}")
    )


def _generate_transactions(rng):
    overrides = [
        {"method": None},
        {"method": "exectransaction"},
        {"success": None},
        {"success": False},
    ]
    overrides += [
        {"input": truncated}
        for truncated in (
            None,
            b"",
            build.EXEC + bytes(31),
            build.EXEC + build.word(CONTRACTS[1]),
        )
    ]
    overrides += [{"tx_hash": bytes([0xEE] * 32)}] * 3 + [
        {"block_date": build.moment("2025-04-20").date()}
    ]
    rows = []
    for _ in range(360):
        block_time = _random_timestamp(rng)
        wallet = WALLETS[0] if rng.random() < 1 / 3 else rng.choice(WALLETS)
        row = build.transaction(
            wallet,
            calldata(rng),
            block_time,
            loaded_at=block_time + rng.choice((*TIMESTAMP_OFFSETS, timedelta(days=1))),
        )
        rows.append(row | (rng.choice(overrides) if rng.random() < 0.2 else {}))
    reloaded_rows = [
        row | {"loaded_at": row["loaded_at"] + timedelta(days=rng.choice((0, 20)))}
        for row in rng.sample(rows, 30)
    ]
    duplicate_row = build.transaction(
        WALLETS[1], build.batch_input(*map(build.record, CONTRACTS[:4]))
    )
    rows += reloaded_rows + [duplicate_row] * 200
    rng.shuffle(rows)
    return rows


def _generate_export_row(rng, line_id, row):
    day = row["block_time"].date().isoformat()
    invalid_dates = (
        None,
        "",
        "2025-02-29",
        "2025-6-1",
        f"{day} ",
        f"{day}\n",
        "２０２５-06-01",
    )
    invalid_timestamps = (
        None,
        f"{day} 24:00:00.000 UTC",
        f"{day} 23:59:60.000 UTC",
        f"{day} 09:30:00 UTC",
        f"{day} 09:30:00.000",
    )
    return {
        "line_id": line_id,
        "address": _format_random_hex_variant(rng, row["address"]),
        "tx_hash": _format_random_hex_variant(
            rng, rng.choice((row["tx_hash"], bytes(32)))
        ),
        "block_date": rng.choice(
            invalid_dates if rng.random() < 0.1 else (day, "2024-02-29")
        ),
        "block_time": (
            rng.choice(invalid_timestamps)
            if rng.random() < 0.1
            else f"{day} 02:30:00.123 UTC"
        ),
        "method": rng.choice((None, row["method"], *EDGE_CASE_TEXTS)),
        "success": rng.choice((None, "", "true", "true", "FALSE", "True", "yes")),
        "input": _format_random_hex_variant(
            rng, rng.choice((row["input"] or b"", calldata(rng)))
        ),
    }


def _generate_planned_calls(rng):
    invalid_values = ("", "-1", "1.5", "1e3", " 5", "5\n", "٣", str(2**256), "9" * 81)
    rows = [
        {
            "batch_id": batch_id,
            "call_number": call_number,
            "to_address": _format_random_hex_variant(rng, _random_target_address(rng)),
            "value_wei": rng.choice(
                invalid_values
                if rng.random() < 0.08
                else (None, "0" * 90 + "7", *map(str, AMOUNTS))
            ),
            "call_data": rng.choice((None, _data(rng, 3))),
        }
        for batch_id in range(60)
        for call_number in rng.sample(range(-5, 40), rng.randint(1, 4))
    ]
    return rows + rng.choices(rows, k=30)


def _generate_explorer_log(rng):
    abis = (build.TOKEN_ABI,) * 5 + (
        build.abi(["swap"]),
        build.abi(build.TOKEN_FUNCTIONS),
        "[]",
        "",
        None,
        5,
        "[1]",
    )
    abis += (
        "[null]",
        "{}",
        "[{}]",
        '[{"type": "event", "name": 1}]',
        "[] x",
        "[]]",
        "Contract source code not verified",
    )
    malformed = (
        None,
        "",
        "<html>",
        "[]",
        "null",
        "{}",
        '{"status": "0"}',
        '{"status": "0", "result": ["no"]}',
    )
    malformed += (
        '{"status": "1", "result": []}',
        '{"status": "1", "result": [3]}',
        '{"status": "2", "result": "x"}',
    )
    malformed += (
        build.explorer_response()[:-1],
        build.explorer_response() + "}",
        build.explorer_response() + "," + build.explorer_response(),
        build.explorer_response(status=1),
    )
    rows = []
    for _ in range(190):
        implementation = (
            _format_random_hex_variant(rng, _random_target_address(rng))
            if rng.random() < 0.45
            else ""
        )
        body = build.explorer_response(
            rng.choice((None, 7, *EDGE_CASE_TEXTS)),
            rng.choice(abis),
            implementation,
            rng.choice("1111112"),
        )
        error_response = json.dumps(
            {"status": "0", "result": rng.choice(EDGE_CASE_TEXTS)}
        )
        body = rng.choices((body, rng.choice(malformed), error_response), (16, 3, 1))[0]
        error = "timeout" if rng.random() < 0.04 else None
        rows.append(
            build.lookup(
                _format_random_hex_variant(rng, _random_target_address(rng)) or "?",
                _random_timestamp(rng),
                body=body,
                request_error=error,
            )
        )
    proxy_chain = [build.address(0xC0000 + i) for i in range(12)]
    for proxy, logic_contract in [
        *zip(proxy_chain, proxy_chain[1:]),
        (CONTRACTS[5], CONTRACTS[6]),
        (CONTRACTS[6], CONTRACTS[5]),
    ]:
        rows.append(
            build.lookup(
                proxy,
                body=build.explorer_response(implementation=build.text(logic_contract)),
            )
        )
    rng.shuffle(rows)
    return rows


def _generate_symbol_lookup(rng):
    data = build.word(32) + build.encode_bytes(
        rng.choice(
            (b"\xff\xfe", b"\xed\xa0\x80", b"W" * 70, *map(str.encode, EDGE_CASE_TEXTS))
        )
    )
    data = rng.choices(
        (
            data,
            corrupt_calldata(rng, b"four" + data)[4:],
            None,
            b"",
            b"MKR".ljust(32, b"\0"),
        ),
        (14, 3, 1, 1, 1),
    )[0]
    error = "timeout" if rng.random() < 0.05 else None
    return build.lookup(
        _format_random_hex_variant(rng, _random_target_address(rng)) or "?",
        return_data=data,
        request_error=error,
    )
