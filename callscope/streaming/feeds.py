"""Streaming jobs that load the transaction feed into append-only tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.operators.calls import extract_calls
from callscope.operators.columns import bytes_as_hex, with_sql_columns
from callscope.operators.imports import RAW_COLUMNS, ROW_FINGERPRINT
from callscope.operators.joins import lookup_join
from callscope.operators.transactions import extract_executions, select_multisend
from callscope.session import stage, stage_with_metrics
from callscope.sources.outputs import Output
from callscope.sources.schemas import SOURCE_TABLES
from callscope.sources.stored_tables import AppendTable, Sections
from callscope.sources.tables import Tables
from callscope.streaming.runner import Schedule, read_source_stream, run, run_loads


def stream_decode_forwarded(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Decode incoming MultiSend batches, appending their calls to a table and quarantining malformed batches.

    The query is stateless and needs no shuffle. Calls go to `forwarded/kind=calls` and batches with no calls
    to `forwarded/kind=quarantine`, through a single file sink that commits both atomically.
    """
    tables = Tables(spark, source)
    path = Output(spark, output).path("forwarded")
    multisend_df = select_multisend(
        extract_executions(read_source_stream(tables, schedule)), tables.registry
    )
    calls_df = extract_calls(
        multisend_df, tables.registry, keep_rejects=True
    ).selectExpr(
        "wallet",
        "tx_hash",
        "block_time",
        "call_number",
        "target",
        "rejection",
        "if(target IS NULL, 'quarantine', 'calls') AS kind",
    )
    run(
        calls_df.writeStream.format("parquet").partitionBy("kind").option("path", path),
        path,
        schedule,
    )
    stored_df = spark.read.schema(calls_df.schema).parquet(path)
    return bytes_as_hex(stored_df.filter("kind = 'calls'").drop("rejection", "kind"))


def stream_dedupe_transactions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Deduplicate an at-least-once transaction feed into a table.

    The table itself is the deduplication state, so duplicates are detected however late they arrive. Duplicates
    share a hash and date, so a micro-batch reads only the affected month partitions, and never their calldata.
    """
    table = AppendTable(
        spark,
        Output(spark, output).path("distinct_transactions"),
        f"{SOURCE_TABLES['wallet_transactions']}, fingerprint binary",
        Sections.by_month("block_date"),
    )

    def process_batch(load_id: str, batch_df: DataFrame) -> None:
        batch_keys_df, metrics = stage_with_metrics(
            batch_df.select("tx_hash", "block_date").distinct(),
            months=table.sections.touched(),
        )
        candidates_df = lookup_join(
            table.read(metrics["months"]),
            batch_keys_df,
            batch_keys_df.columns,
            "left_semi",
        )
        known_fingerprints_df = stage(candidates_df.select("fingerprint"))
        deduplicated_df = batch_df.groupBy(*RAW_COLUMNS).agg(
            F.min("loaded_at").alias("loaded_at")
        )
        table.append(
            load_id,
            with_sql_columns(deduplicated_df, fingerprint=ROW_FINGERPRINT).join(
                known_fingerprints_df, "fingerprint", "left_anti"
            ),
        )

    run_loads(
        read_source_stream(Tables(spark, source), schedule),
        process_batch,
        table.path,
        schedule,
    )
    result_df = with_sql_columns(
        table.read().select(*RAW_COLUMNS), input_bytes="bigint(length(input))"
    )
    return bytes_as_hex(result_df.drop("input"))
