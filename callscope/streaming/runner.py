"""Helpers for running streaming queries with exactly-once micro-batch writes."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from callscope.session import stage, temporary_stages
from callscope.sources.stored_tables import KeyedTable
from callscope.sources.tables import Tables


@dataclass(frozen=True)
class Schedule:
    """Trigger and micro-batch size settings for a streaming query.

    A micro-batch is limited to `max_files` files if set, and otherwise to `max_bytes`. If `every` is a trigger
    interval such as '5 minutes', the query runs indefinitely; otherwise it stops after processing available data.
    """

    every: str | None = None
    max_files: int | None = None
    max_bytes: int = 256 * 2**30


def read_source_stream(
    tables: Tables, schedule: Schedule, name: str = "wallet_transactions"
) -> DataFrame:
    """Read a source table as a stream with a bounded micro-batch size."""
    if schedule.max_files:
        return tables.read_stream(name, maxFilesPerTrigger=str(schedule.max_files))
    return tables.read_stream(name, maxBytesPerTrigger=str(schedule.max_bytes))


def run(writer: DataStreamWriter, table_path: str, schedule: Schedule) -> None:
    """Run a streaming query that writes to the table at `table_path`, checkpointing alongside that table."""
    trigger = (
        {"processingTime": schedule.every} if schedule.every else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", f"{table_path}_progress")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_loads(
    stream_df: DataFrame,
    process_batch: Callable[[str, DataFrame], None],
    table_path: str,
    schedule: Schedule,
) -> None:
    """Call `process_batch(load_id, batch_df)` for each micro-batch.

    On restart, Spark replays the unfinished micro-batch with the same load ID, and stored tables that already
    committed that load skip it. Data staged during a micro-batch is released when the batch ends.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_stages(batch_df.sparkSession):
            process_batch(f"increment-{batch_id}", batch_df)

    run(
        stream_df.writeStream.outputMode("update").foreachBatch(run_batch),
        table_path,
        schedule,
    )


def run_upserts(
    aggregate_df: DataFrame,
    table: KeyedTable,
    schedule: Schedule,
    finish: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert the changed rows of a streaming aggregate into `table`, after transforming them with `finish`."""

    def upsert_batch(load_id: str, updates_df: DataFrame) -> None:
        # Stage the batch even on a replay, since the state store commits only if the rows are computed.
        updates_df = stage(updates_df)
        table.upsert(load_id, finish(updates_df))

    run_loads(aggregate_df, upsert_batch, table.path, schedule)
