"""Decode tables of calldata: wallet transactions, text exports and standalone batch payloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions import exec_calls, multisend, uint256
from callscope.functions.hextext import from_hex, hex_digits
from callscope.functions.keccak import checksum_address
from callscope.functions.sqltext import expand_struct_once, evaluate_once, named_struct
from callscope.functions.words import has_selector, extract_selector, decode_small_uint
from callscope.operators.calls import build_decode_steps
from callscope.operators.columns import with_sql_columns, with_steps

# Exports are matched as strings: the prefix and selector must match exactly, including case.
_IS_EXEC_TEXT = f"startswith(input, '0x{exec_calls.EXEC_SELECTOR.hex()}')"
_EXPORTED_CALLDATA = f"CASE WHEN {_IS_EXEC_TEXT} THEN {from_hex('input')} END"

DECODE_TOTALS = {
    "transactions": "count(*)",
    "forwarded_calls": "coalesce(sum(array_size(targets)), 0)",
    "skipped_transactions": "count(rejection)",
}


def exec_arguments(transactions: DataFrame) -> DataFrame:
    """Decode each row's ten arguments, with amounts as exact decimal strings, or set `reason_code` on failure."""
    steps = exec_calls.decode_arguments("args", "input") | {
        "value_wei": uint256.to_decimal_string("args.value")
    }
    is_exec = has_selector("input", exec_calls.EXEC_SELECTOR)
    return with_steps(transactions, steps).selectExpr(
        "address AS wallet",
        "tx_hash",
        f"CASE WHEN args IS NULL THEN if({is_exec}, 'decode_error', 'not_exec') END AS reason_code",
        "args.to_address",
        "value_wei",
        f"{uint256.to_decimal('value_wei')} AS value_decimal",
        "args.data",
        "args.operation",
        f"{exec_calls.operation_name('args.operation')} AS operation_name",
        *[
            f"{uint256.to_decimal_string(f'args.{field}')} AS {field}"
            for field in ("safe_tx_gas", "base_gas", "gas_price")
        ],
        "args.gas_token",
        "args.refund_receiver",
        "args.signatures",
    )


def canonicalize_inputs(transactions: DataFrame) -> DataFrame:
    """Re-encode the arguments of each decodable row and flag whether the bytes `changed`."""
    decoded = with_steps(
        transactions, exec_calls.decode_arguments("decoded", "input")
    ).selectExpr("address", "tx_hash", "input", f"{evaluate_once('decoded')} AS args")
    decodable = decoded.filter("args IS NOT NULL")
    return with_steps(
        decodable, exec_calls.encode_arguments("canonical_input", "args")
    ).selectExpr(
        "address AS wallet",
        "tx_hash",
        "canonical_input",
        "canonical_input <> input AS changed",
    )


def with_roundtrip_status(exports: DataFrame) -> DataFrame:
    """Replace the hex string `input` with a `status` showing whether a decode/encode round trip preserves it."""
    status = f"""CASE WHEN _rebuilt = _original THEN 'match'
                      WHEN _rebuilt IS NOT NULL THEN 'mismatch'
                      WHEN {_IS_EXEC_TEXT} THEN 'decode_error'
                      ELSE 'wrong_selector' END"""
    steps = {
        "_original": _EXPORTED_CALLDATA,
        **exec_calls.decode_arguments("_args", "_original"),
        **exec_calls.encode_arguments("_rebuilt", "_args"),
        "status": status,
    }
    return with_steps(exports, steps).drop("input")


def unpack_exports(exports: DataFrame) -> DataFrame:
    """Replace the hex string `input` with its batch `targets`, or with a `rejection` if there are none."""
    steps = {
        "calldata": _EXPORTED_CALLDATA,
        **build_decode_steps("calldata"),
        "found": multisend.decode_record_targets("packed"),
    }
    outcome = named_struct(
        targets="found",
        rejection=multisend.rejection_reason(
            _IS_EXEC_TEXT, "calldata", "sent", "packed", "found"
        ),
    )
    return with_steps(exports, steps).selectExpr(
        *exports.drop("input").columns, expand_struct_once(outcome)
    )


def explode_forwarded_addresses(batches: DataFrame) -> DataFrame:
    """Explode `targets` into rows with the batch's `tx_hash` and the checksummed address."""
    targets = batches.selectExpr("tx_hash", "explode(targets) AS target")
    return targets.select(
        "tx_hash", checksum_address("target").alias("forwarded_to_address")
    )


def skipped_lines(unpacked: DataFrame) -> DataFrame:
    """Return the rejected export lines with `hash`, `reason_code`, `reason` and `detail`."""
    skipped = unpacked.filter("rejection IS NOT NULL").withColumnRenamed(
        "tx_hash", "hash"
    )
    return skipped.select("*", "rejection.*").drop("targets", "rejection")


def decode_totals(unpacked: DataFrame) -> DataFrame:
    """Return a single row with counts of lines read, calls forwarded and lines skipped."""
    return unpacked.selectExpr(
        *[f"{total} AS {name}" for name, total in DECODE_TOTALS.items()]
    )


def profile_envelopes(payloads: DataFrame) -> DataFrame:
    """Return each standalone payload's declared offset and length, packed bytes and count of complete calls."""
    decoded = with_sql_columns(
        with_sql_columns(payloads, bytes=from_hex("payload")),
        envelope=multisend.decode_envelope_unchecked("bytes"),
    )
    return decoded.selectExpr(
        "payload_id",
        """CASE WHEN bytes IS NULL THEN 'bad_hex' WHEN envelope IS NULL THEN 'not_multisend' ELSE 'ok' END
           AS status""",
        "bigint(length(bytes)) AS payload_length",
        f"{uint256.to_decimal_string('envelope.pointer')} AS data_offset",
        f"{uint256.to_decimal_string('envelope.length')} AS packed_length",
        "envelope.packed",
        f"bigint(array_size({multisend.decode_complete_records('envelope.packed')})) AS call_count",
    )


def extract_inner_calls(payloads: DataFrame) -> DataFrame:
    """Return one row per complete record in each standalone payload, with all its fields."""
    records = multisend.decode_complete_records(_packed_in_payload())
    exploded = payloads.selectExpr(
        "payload_id", f"posexplode({records}) AS (position, call)"
    )
    return with_sql_columns(
        exploded, operation=f"int({decode_small_uint('call.operation')})"
    ).selectExpr(
        "payload_id",
        "position + 1 AS call_number",
        "operation",
        f"{multisend.operation_name('operation')} AS operation_name",
        "call.target",
        f"{uint256.to_decimal_string('call.value')} AS value_wei",
        "bigint(length(call.data)) AS data_length",
        "call.data",
        f"{hex_digits(extract_selector('call.data'))} AS selector",
    )


def recover_target_addresses(payloads: DataFrame) -> DataFrame:
    """Extract every recoverable target from each standalone payload as a checksummed address."""
    targets = multisend.decode_record_targets(_packed_in_payload(), skip_stub=True)
    exploded = payloads.selectExpr(
        "payload_id", "tx_hash", f"posexplode({targets}) AS (position, target)"
    )
    return exploded.select(
        "payload_id",
        "tx_hash",
        F.expr("position + 1 AS call_number"),
        checksum_address("target").alias("forwarded_to_address"),
    )


def _packed_in_payload() -> str:
    return f"{multisend.decode_envelope_unchecked(from_hex('payload'))}.packed"
