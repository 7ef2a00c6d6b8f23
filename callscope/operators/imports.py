"""Parsing and validation of downloaded transaction lines, and fingerprints for deduplication."""

from pyspark.sql import DataFrame

from callscope.functions.fingerprints import hash_values
from callscope.functions.hextext import from_hex, from_sized_hex
from callscope.functions.sqltext import evaluate_once, named_struct
from callscope.functions.words import ADDRESS_BYTES, WORD_BYTES
from callscope.operators.columns import with_sql_columns

RAW_COLUMNS = (
    "address",
    "tx_hash",
    "block_date",
    "block_time",
    "method",
    "success",
    "input",
)

# Identifies a transaction regardless of its source.
TRANSACTION_FINGERPRINT = hash_values("address", "tx_hash", "input")

# Identifies a feed row regardless of when it was ingested.
ROW_FINGERPRINT = hash_values(
    "address",
    "tx_hash",
    "string(unix_date(block_date))",
    "string(unix_micros(block_time))",
    "method",
    "string(success)",
    "input",
)

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3} UTC"
_PARSE_EXPRESSIONS = {
    "address": from_sized_hex("address", ADDRESS_BYTES),
    "tx_hash": from_sized_hex("tx_hash", WORD_BYTES),
    "block_date": rf"CASE WHEN block_date RLIKE r'^{_DATE_PATTERN}\z' THEN try_cast(block_date AS DATE) END",
    "block_time": rf"CASE WHEN block_time RLIKE r'^{_DATE_PATTERN} {_TIME_PATTERN}\z' THEN try_cast(block_time AS TIMESTAMP) END",
    "method": "method",
    "success": "CASE lower(success) WHEN 'true' THEN true WHEN 'false' THEN false END",
    "input": from_hex("input"),
}
_REQUIRED_COLUMNS = ("address", "tx_hash", "block_date", "block_time")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed columns, or set `reject_reason` to the name of its first invalid column.

    Rejected lines have null values and keep their raw text in the `cells` struct. Empty strings are treated as null.
    """
    normalized = lines.selectExpr(
        "try_cast(line_id AS BIGINT)",
        *[f"nullif({column}, '') AS {column}" for column in RAW_COLUMNS],
    )
    parsed = normalized.selectExpr(
        "*", f"{evaluate_once(named_struct(**_PARSE_EXPRESSIONS))} AS typed"
    )
    checks = " ".join(
        f"WHEN typed.{column} IS NULL AND ({column in _REQUIRED_COLUMNS} OR {column} IS NOT NULL) THEN '{column}'"
        for column in RAW_COLUMNS
    )
    return with_sql_columns(parsed, reject_reason=f"CASE {checks} END").selectExpr(
        "line_id",
        "reject_reason",
        *[
            f"if(reject_reason IS NULL, typed.{column}, NULL) AS {column}"
            for column in RAW_COLUMNS
        ],
        f"if(reject_reason IS NULL, NULL, struct({', '.join(RAW_COLUMNS)})) AS cells",
    )


def rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the rejected lines with their reject reason and raw values."""
    return validated.filter("reject_reason IS NOT NULL").select(
        "line_id", "reject_reason", "cells.*"
    )
