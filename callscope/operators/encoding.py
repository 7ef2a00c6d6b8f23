"""Encode batches of planned calls as wallet calldata."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions import multisend, uint256
from callscope.functions.exec_calls import encode_arguments
from callscope.functions.hextext import from_sized_hex
from callscope.functions.sqltext import binary, named_struct, zero_bytes
from callscope.functions.words import ADDRESS_BYTES, OUT_OF_RANGE, WORD_BYTES
from callscope.operators.columns import with_steps
from callscope.operators.joins import lookup_join
from callscope.session import materialize

CALL, DELEGATE_CALL = 0, 1


def encode_batches(planned_calls: DataFrame, batch_contract: bytes) -> DataFrame:
    """Return `call_count`, `status`, the `multiSend` `payload` and the full wallet `input` per `batch_id`.

    A batch with any invalid address or value is marked 'invalid' and not encoded. Each batch is aggregated
    into one value in a single task, so duplicate rows and invalid batches are filtered out first. Batches of
    512 MB or more are marked 'too_large' and not encoded either, as their hex would not fit in a Spark row.
    """
    packed_call = multisend.encode_record(
        operation=str(CALL),
        target=from_sized_hex("to_address", ADDRESS_BYTES),
        value=uint256.from_decimal_string("coalesce(value_wei, '0')"),
        data="coalesce(call_data, X'')",
    )
    records = materialize(
        planned_calls.distinct().selectExpr(
            "batch_id", "call_number", f"{packed_call} AS record"
        )
    )
    status = f"""
        CASE WHEN count(record) < count(*) THEN 'invalid'
             WHEN sum(length(record)) < {OUT_OF_RANGE} THEN 'ok'
             ELSE 'too_large' END"""
    batches = records.groupBy("batch_id").agg(
        F.count("*").alias("call_count"), F.expr(status).alias("status")
    )

    packed = (
        lookup_join(records, batches.filter("status = 'ok'"), "batch_id", "left_semi")
        .groupBy("batch_id")
        .agg(F.expr("listagg(record) WITHIN GROUP (ORDER BY call_number) AS packed"))
    )
    steps = {
        "payload": multisend.encode_multisend("packed"),
        "_args": _unsigned_batch_arguments(batch_contract, "payload"),
        **encode_arguments("input", "_args"),
    }
    return with_steps(batches.join(packed, "batch_id", "left"), steps).drop("packed")


def _unsigned_batch_arguments(batch_contract: bytes, payload: str) -> str:
    """Build the unsigned wallet arguments for a delegate call to `batch_contract` with `payload`."""
    return named_struct(
        to_address=binary(batch_contract),
        value=zero_bytes(WORD_BYTES),
        data=payload,
        operation=str(DELEGATE_CALL),
        safe_tx_gas=zero_bytes(WORD_BYTES),
        base_gas=zero_bytes(WORD_BYTES),
        gas_price=zero_bytes(WORD_BYTES),
        gas_token=zero_bytes(ADDRESS_BYTES),
        refund_receiver=zero_bytes(ADDRESS_BYTES),
        signatures=zero_bytes(0),
    )
