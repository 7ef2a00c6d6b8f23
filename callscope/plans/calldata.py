"""Jobs that decode, validate and encode calldata."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.errors import MissingInputError
from callscope.operators import decoding, selectors
from callscope.operators.abi_calls import decode_abi_calls
from callscope.operators.calls import extract_calls_with_data, extract_nested_calls
from callscope.operators.columns import bytes_as_hex, with_sql_columns
from callscope.operators.encoding import encode_batches
from callscope.operators.transactions import extract_executions
from callscope.plans.inputs import read_calls_with_data
from callscope.session import materialize_with_metrics
from callscope.sources.csv_files import read_external_csv
from callscope.sources.outputs import Output
from callscope.sources.registry import BATCH
from callscope.sources.tables import Tables


def decode_forwarded_calls(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    export: str | None = None,
) -> DataFrame:
    """Unpack every batch in an export into its forwarded addresses.

    Reads the CSV files at `export` if given, otherwise the source's `transaction_exports` table. Skipped
    lines and run metrics are written alongside the result.
    """
    writer = Output(spark, output)
    metric_exprs = {name: F.expr(expr) for name, expr in decoding.DECODE_TOTALS.items()}
    unpacked, metrics = materialize_with_metrics(
        decoding.unpack_exports(_read_export_lines(spark, source, export)),
        **metric_exprs
    )
    writer.write_report("skipped_lines", decoding.skipped_lines(unpacked))
    writer.note("decode_totals", metrics)
    return writer.publish(
        "forwarded_calls", decoding.explode_forwarded_addresses(unpacked)
    )


def decode_rejects(
    spark: SparkSession, source: str, export: str | None = None
) -> DataFrame:
    """List exported transactions that yield no forwarded address, with the rejection reason."""
    return decoding.skipped_lines(
        decoding.unpack_exports(_read_export_lines(spark, source, export))
    )


def decode_summary(
    spark: SparkSession, source: str, export: str | None = None
) -> DataFrame:
    """Summarize a decoding run: lines read, calls forwarded and lines skipped."""
    return decoding.decode_totals(
        decoding.unpack_exports(_read_export_lines(spark, source, export))
    )


def verify_roundtrip(
    spark: SparkSession, source: str, export: str | None = None
) -> DataFrame:
    """Check whether each exported transaction's calldata is unchanged by a decode/encode round trip."""
    return decoding.with_roundtrip_status(_read_export_lines(spark, source, export))


def decode_exec_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Decode the calldata of every wallet transaction into its ten arguments."""
    return bytes_as_hex(
        decoding.exec_arguments(Tables(spark, source).read("wallet_transactions"))
    )


def encode_exec_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Rebuild canonical calldata from the ten arguments of every decodable transaction."""
    return bytes_as_hex(
        decoding.canonicalize_inputs(Tables(spark, source).read("wallet_transactions"))
    )


def encode_batch_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Encode each list of planned calls as a payload and wallet calldata for the first batch contract by address."""
    tables = Tables(spark, source)
    batch_contract = (
        tables.read("address_registry")
        .filter(F.col("list_kind") == BATCH)
        .orderBy("address")
        .first()
    )
    if batch_contract is None:
        raise MissingInputError(
            "address_registry lists no batch contract to send the batches to"
        )
    return bytes_as_hex(
        encode_batches(tables.read("planned_calls"), batch_contract.address)
    )


def unwrap_multisend(spark: SparkSession, source: str) -> DataFrame:
    """Profile the envelope of every raw batch payload and count its inner calls."""
    return bytes_as_hex(
        decoding.profile_envelopes(Tables(spark, source).read("multisend_payloads"))
    )


def explode_inner_calls(spark: SparkSession, source: str) -> DataFrame:
    """Explode every raw batch payload into one row per inner call, with all call fields."""
    return bytes_as_hex(
        decoding.extract_inner_calls(Tables(spark, source).read("multisend_payloads"))
    )


def salvage_forwarded(spark: SparkSession, source: str) -> DataFrame:
    """Recover forwarded addresses from raw batch payloads, keeping those that precede any malformed data."""
    return decoding.recover_target_addresses(
        Tables(spark, source).read("multisend_payloads")
    )


def name_inner_calls(spark: SparkSession, source: str) -> DataFrame:
    """Look up the function signature of each inner call in the raw batch payloads."""
    tables = Tables(spark, source)
    inner_calls = decoding.extract_inner_calls(
        tables.read("multisend_payloads")
    ).select("payload_id", "call_number", "selector")
    return selectors.with_signatures(
        inner_calls.filter("selector IS NOT NULL"), tables.read("function_signatures")
    )


def build_selector_table(spark: SparkSession, source: str) -> DataFrame:
    """Compute the selector of every known function signature and report collisions."""
    return selectors.selector_table(Tables(spark, source).read("function_signatures"))


def expand_nested_calls(spark: SparkSession, source: str) -> DataFrame:
    """Recursively expand nested batches and wallet-to-wallet executions down to their leaf calls."""
    return bytes_as_hex(
        extract_nested_calls(
            extract_executions(Tables(spark, source).read("wallet_transactions"))
        )
    )


def decode_calls_by_abi(spark: SparkSession, source: str) -> DataFrame:
    """Decode each call into its function and named arguments using the ABI resolved for its target."""
    tables = Tables(spark, source)
    return bytes_as_hex(
        decode_abi_calls(read_calls_with_data(tables), tables.explorer_responses)
    )


def decode_app_calls(spark: SparkSession, source: str) -> DataFrame:
    """Decode calls from the application feed, whose arguments include strings, arrays and tuples.

    The feed's own lookup log takes precedence. Addresses missing from it fall back to the main log.
    """
    tables = Tables(spark, source)
    responses = with_sql_columns(tables.read("app_explorer_responses"), own="1").union(
        with_sql_columns(tables.explorer_responses, own="0")
    )
    calls = extract_calls_with_data(
        extract_executions(tables.read("app_transactions")), tables.registry
    )
    return bytes_as_hex(
        decode_abi_calls(
            calls, with_sql_columns(responses, lookup_id="struct(own, lookup_id)")
        )
    )


def _read_export_lines(
    spark: SparkSession, source: str, export: str | None
) -> DataFrame:
    if export:
        return read_external_csv(spark, export, ["tx_hash", "input"])
    return (
        Tables(spark, source)
        .read("transaction_exports")
        .select("line_id", "tx_hash", "input")
    )
