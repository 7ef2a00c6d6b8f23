"""Extract and aggregate wallets' outgoing transfers and token approvals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions import tokens, uint256
from callscope.functions.hextext import to_hex
from callscope.functions.sqltext import binary, named_struct, zero_bytes
from callscope.functions.words import WORD_BYTES
from callscope.operators.columns import with_sql_columns


def extract_transfers(calls_with_data: DataFrame) -> DataFrame:
    """Return one row per transfer: `token` (null for the native coin), `sender`, `recipient` and `amount`."""
    native = named_struct(token="NULL", recipient="target", amount="value")
    token = named_struct(
        token="target",
        recipient=tokens.decode_counterparty("data"),
        amount=tokens.decode_amount("data"),
    )
    transfers = f"""array(CASE WHEN value > {zero_bytes(WORD_BYTES)} THEN {native} END,
                     CASE WHEN {tokens.is_token_call("data", tokens.TRANSFER_SELECTOR)} THEN {token} END)"""
    return calls_with_data.selectExpr(
        "wallet AS sender", f"inline({transfers})"
    ).filter("amount IS NOT NULL")


def aggregate_outflows(calls_with_data: DataFrame) -> DataFrame:
    """Compute transfer, sender and recipient counts and the exact total and maximum amount per asset.

    Each transfer is unpivoted into a sender row, which holds the amount, and a recipient row. Grouping
    by party first avoids skew on the native coin and gives both exact distinct counts in one pass.
    """
    entries = extract_transfers(calls_with_data).selectExpr(
        "token", "stack(2, sender, amount, recipient, NULL) AS (party, sent)"
    )
    chunks = {
        f"run_{index}": chunk
        for index, chunk in enumerate(uint256.split_digit_chunks("digits"))
    }
    by_party = (
        with_sql_columns(entries, digits=uint256.to_decimal_string("sent"))
        .groupBy("token", "party")
        .agg(
            F.count("sent").alias("transfers"),
            F.expr("bool_or(sent IS NULL) AS receives"),
            *[F.expr(f"sum({chunk}) AS {name}") for name, chunk in chunks.items()],
            F.max("sent").alias("largest"),
        )
    )
    by_token = by_party.groupBy("token").agg(
        F.sum("transfers").alias("transfers"),
        F.expr("count_if(transfers > 0) AS senders"),
        F.count_if("receives").alias("recipients"),
        F.expr(uint256.combine_chunk_sums([f"sum({name})" for name in chunks])).alias(
            "total_amount"
        ),
        F.max("largest").alias("largest"),
    )
    return by_token.selectExpr(
        f"coalesce({to_hex('token')}, 'native') AS asset",
        "transfers",
        "senders",
        "recipients",
        "total_amount",
        f"{uint256.to_decimal_string('largest')} AS max_amount",
    )


def get_active_approvals(calls_with_data: DataFrame) -> DataFrame:
    """Return the latest approval per wallet, token and spender, unless it is a revocation (amount 0)."""
    approvals = calls_with_data.filter(
        tokens.is_token_call("data", tokens.APPROVE_SELECTOR)
    ).selectExpr(
        "wallet",
        "target AS token",
        f"{tokens.decode_counterparty('data')} AS spender",
        f"struct(block_time, tx_hash, call_number, {tokens.decode_amount('data')} AS amount) AS approval",
    )
    latest = approvals.groupBy("wallet", "token", "spender").agg(
        F.max("approval").alias("approval")
    )
    return latest.filter(f"approval.amount > {zero_bytes(WORD_BYTES)}").selectExpr(
        "wallet",
        "token",
        "spender",
        f"{uint256.to_decimal_string('approval.amount')} AS amount",
        f"approval.amount = {binary(uint256.MAX_WORD)} AS unlimited",
        "approval.block_time AS approved_at",
    )
