"""Incremental, exactly-once ingestion of new source files into a stored table."""

from collections.abc import Iterator, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.errors import JobError
from callscope.operators.transactions import between
from callscope.session import stage_with_metrics
from callscope.settings import TimestampLike, parse_utc_timestamp
from callscope.sources.stored_tables import AppendTable, KeyedTable

# Spark applies filters on this expression during file listing, so files from earlier deliveries are never opened.
_FILE_FINGERPRINT = "xxhash64(_metadata.file_path, _metadata.file_size)"


def pending_loads(
    source_df: DataFrame,
    arrival_column: str,
    load_ends: Sequence[TimestampLike],
    table: KeyedTable,
) -> Iterator[tuple[str, DataFrame]]:
    """Yield (load ID, DataFrame) pairs for the rows not yet applied to `table`, split by `arrival_column`.

    New data is detected per file, so rows are included regardless of their timestamp. The new files and load
    cutoffs are recorded in a ledger next to the table before any load is applied, and an interrupted delivery
    resumes from that record. Raises `JobError` if previously ingested files have changed or been deleted,
    since their rows would be double-counted.
    """
    cutoffs = [
        end.isoformat()
        for end in sorted({parse_utc_timestamp(end, "load_ends") for end in load_ends})
    ]
    ledger = AppendTable(
        table.spark, f"{table.path}_deliveries", "file bigint, load_ends array<string>"
    )
    if ledger.loads:
        yield from _unfinished_loads(ledger, source_df, arrival_column, table)
    current_files_df = source_df.selectExpr(
        f"{_FILE_FINGERPRINT} AS file", "true AS is_present"
    ).distinct()
    file_status_df, metrics = stage_with_metrics(
        current_files_df.join(ledger.read(), "file", "full"),
        new=F.expr("count_if(load_ends IS NULL)"),
        lost=F.expr("count_if(is_present IS NULL)"),
    )
    if metrics["lost"]:
        raise JobError(
            f"source files behind {table.path} have changed or gone; rebuild it in a new output folder"
        )
    if metrics["new"]:
        new_files_df = file_status_df.filter("load_ends IS NULL").withColumn(
            "load_ends", F.lit(cutoffs).cast("array<string>")
        )
        ledger.append(f"delivery-{len(ledger.loads)}", new_files_df)
        yield from _unfinished_loads(ledger, source_df, arrival_column, table)


def _unfinished_loads(
    ledger: AppendTable, source_df: DataFrame, arrival_column: str, table: KeyedTable
) -> Iterator[tuple[str, DataFrame]]:
    """Yield the loads of the latest delivery that have not been applied yet.

    The collected file list is no larger than the listing Spark already holds for the source.
    """
    delivery_id = ledger.loads[-1]
    fingerprints, cutoffs = (
        ledger.rows_of(delivery_id)
        .selectExpr("listagg(string(file), ', ')", "first(load_ends)")
        .first()
    )
    delivery_df = source_df.filter(f"{_FILE_FINGERPRINT} IN ({fingerprints})")
    for index, (start, end) in enumerate(
        pairwise([None, *map(datetime.fromisoformat, cutoffs), None])
    ):
        if f"{delivery_id}.{index}" not in table.loads:
            yield f"{delivery_id}.{index}", between(
                delivery_df, arrival_column, start, end
            )
