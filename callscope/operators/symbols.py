"""Token symbol decoding from a log of raw `symbol()` responses."""

from pyspark.sql import DataFrame

from callscope.functions import tokens
from callscope.operators.columns import with_sql_columns
from callscope.operators.contracts import IS_TOKEN
from callscope.operators.interactions import join_by_address
from callscope.operators.ordering import last_per_key

# Report placeholders for non-token contracts and for tokens without a decodable symbol.
NOT_A_TOKEN = "N/A"
SYMBOL_NOT_FOUND = "Symbol not found"


def decoded_symbols(symbol_responses: DataFrame) -> DataFrame:
    """Return each lookup with its lowercase `address` and decoded `symbol` (null if the response has none)."""
    symbol_expr = tokens.decode_symbol("return_data", "request_error")
    return symbol_responses.selectExpr(
        "lookup_id", "lower(address) AS address", f"{symbol_expr} AS symbol"
    )


def with_token_symbols(
    classified_report: DataFrame, symbol_responses: DataFrame
) -> DataFrame:
    """Add a non-null `token_symbol` column using each token's latest lookup, even if that lookup failed."""
    latest_symbols = last_per_key(
        decoded_symbols(symbol_responses), "address", by="lookup_id"
    ).drop("lookup_id")
    symbol_expr = (
        f"if({IS_TOKEN}, coalesce(symbol, '{SYMBOL_NOT_FOUND}'), '{NOT_A_TOKEN}')"
    )
    return with_sql_columns(
        join_by_address(classified_report, latest_symbols), token_symbol=symbol_expr
    ).drop("symbol")
