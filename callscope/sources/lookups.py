"""Rate-limited, resumable address lookups against an external service, with responses saved incrementally."""

import math
import sys
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.errors import MissingInputError, SettingError
from callscope.session import materialize_with_metrics, stage
from callscope.sources import folders
from callscope.sources.stored_tables import AppendTable

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SECONDS_PER_SAVE = 60
UNTHROTTLED_ADDRESSES_PER_SAVE = 1_000_000

# Maps each response log to its response column and the schema of the table that replaces it.
_RESPONSE_SCHEMAS = {
    "explorer_responses": (
        "body",
        "address string, lookup_round int, body string, request_error string",
    ),
    "symbol_responses": (
        "return_data",
        "address string, return_data binary, request_error string",
    ),
}


@dataclass(frozen=True)
class LookupService:
    """A caller-supplied lookup service.

    `ask(address)` runs on the executors and returns `(response, request_error)`. If `context` is given, it
    must have at most one row per `address`, and its other columns are passed to `ask` as keyword arguments.
    Only the class name of an exception is stored, because its message may include a URL containing an
    API key.
    """

    ask: Callable[..., tuple[Any, str | None]]
    context: DataFrame | None = None


@dataclass(frozen=True)
class RateLimit:
    """Throttling settings: at most `rate` requests per second overall, or unlimited if `rate` is None.

    The rate is split evenly across `tasks` tasks so that slow requests overlap. Responses are saved about
    once a minute, or after about `save_every` addresses.
    """

    rate: float | None
    tasks: int = 4
    save_every: int | None = None

    def __post_init__(self):
        if any(
            value is not None and value <= 0
            for value in (self.rate, self.tasks, self.save_every)
        ):
            raise SettingError(f"rate, tasks and save_every must be positive: {self}")

    @property
    def chunk_size(self) -> int:
        default_size = (
            math.ceil(self.rate * SECONDS_PER_SAVE)
            if self.rate
            else UNTHROTTLED_ADDRESSES_PER_SAVE
        )
        return self.save_every or default_size


class ResponseStore:
    """Responses stored in a directory and used in place of the `explorer_responses` or `symbol_responses` log.

    `retry_run` is 0 for the initial fetch, otherwise the retry run number. The highest value marks an
    address's latest response.
    """

    def __init__(self, spark: SparkSession, folder: str, log_name: str):
        self.answer_column, schema = _RESPONSE_SCHEMAS[log_name]
        self.table = AppendTable(
            spark, f"{folder}/{log_name}", f"{schema}, retry_run int"
        )
        self._folder, self._log = folder, log_name

    def require(self) -> None:
        """Raise `MissingInputError` unless a fetch job has written to the directory."""
        if not self.table.loads:
            raise MissingInputError(
                f"no {self._log} have been fetched into {self._folder}"
            )

    def as_log(self) -> DataFrame:
        """Return all responses, with the `lookup_id` that classification operators use to select the latest."""
        self.require()
        return self.table.read().withColumn("lookup_id", F.col("retry_run"))

    def latest(self, before_run: int | None = None) -> DataFrame:
        """Return each address's latest response and `attempts` count, optionally as of the start of `before_run`."""
        responses_df = (
            self.table.read()
            if before_run is None
            else self.table.read().where(f"retry_run < {before_run}")
        )
        latest_response = F.max_by(
            F.struct(*responses_df.drop("address", "retry_run").columns), "retry_run"
        ).alias("answer")
        latest_df = responses_df.groupBy("address").agg(
            latest_response, F.expr("int(count(*)) AS attempts")
        )
        return latest_df.select("address", "answer.*", "attempts")

    @contextmanager
    def retry_run(self) -> Iterator[int]:
        """Yield the next retry run number, or resume an interrupted run. Mark the run complete on success."""
        spark = self.table.spark
        marker_dir = f"{self.table.path}/retry_runs"
        run_number = len(folders.glob_paths(spark, f"{marker_dir}/[0-9]*")) + 1
        yield run_number
        folders.write_text(spark, f"{marker_dir}/{run_number}")

    def fetch_missing(
        self,
        addresses_df: DataFrame,
        service: LookupService,
        rate_limit: RateLimit,
        run_number: int = 0,
        **constants: Any,
    ) -> None:
        """Look up each `address` that has no stored response. `constants` are added as literal columns."""
        self._fetch(
            addresses_df,
            self.table.read(),
            service,
            rate_limit,
            constants | {"retry_run": run_number},
        )

    def fetch_again(
        self,
        addresses_df: DataFrame,
        service: LookupService,
        rate_limit: RateLimit,
        run_number: int,
        **constants: Any,
    ) -> None:
        """Look up each `address` that has not yet been fetched in the given retry run."""
        fetched_df = self.table.read().where(f"retry_run = {run_number}")
        self._fetch(
            addresses_df,
            fetched_df,
            service,
            rate_limit,
            constants | {"retry_run": run_number},
        )

    def _fetch(
        self,
        addresses_df: DataFrame,
        fetched_df: DataFrame,
        service: LookupService,
        rate_limit: RateLimit,
        constants: dict,
    ) -> None:
        """Fetch and append responses one chunk at a time.

        Each chunk is committed atomically, so a failed task or interrupted run may repeat some requests but
        never writes duplicate rows.
        """
        pending_df = (
            addresses_df.select("address")
            .distinct()
            .join(fetched_df, "address", "left_anti")
        )
        if service.context is not None:
            pending_df = pending_df.join(service.context, "address", "left")
        schema = fetched_df.select(
            "address", self.answer_column, "request_error"
        ).schema
        fetch_partition = _make_throttled_fetcher(
            service.ask,
            rate_limit.tasks / rate_limit.rate if rate_limit.rate else 0,
            self.answer_column,
        )
        for chunk_df in _iter_chunks(pending_df, rate_limit.chunk_size):
            responses_df = (
                chunk_df.repartition(rate_limit.tasks) if rate_limit.rate else chunk_df
            ).mapInPandas(fetch_partition, schema)
            self.table.append(
                uuid.uuid4().hex,
                responses_df.withColumns(
                    {name: F.lit(v) for name, v in constants.items()}
                ),
            )


def recorded_lookup(recorded_df: DataFrame, response_column: str) -> LookupService:
    """Build a lookup service that replays recorded responses (one row per address) for offline runs."""

    def replay(
        address: str, answer: Any, request_error: str | None, known: bool | None
    ):
        return (answer, request_error) if known else (None, "not found")

    return LookupService(
        replay,
        recorded_df.selectExpr(
            "address", f"{response_column} AS answer", "request_error", "true AS known"
        ),
    )


def _iter_chunks(df: DataFrame, chunk_size: int) -> Iterator[DataFrame]:
    """Yield `df` in chunks of about `chunk_size` rows, staged so that each chunk scans only its own data."""
    df, metrics = materialize_with_metrics(df, rows=F.count("*"))
    num_chunks = math.ceil(metrics["rows"] / chunk_size)
    if num_chunks <= 1:
        yield df
    else:
        chunked_df = stage(
            df.withColumn("chunk", F.pmod(F.xxhash64("address"), num_chunks)).orderBy(
                "chunk"
            )
        )
        yield from (
            chunked_df.where(f"chunk = {chunk_id}").drop("chunk")
            for chunk_id in range(num_chunks)
        )


def _make_throttled_fetcher(
    send_request: Callable, interval: float, response_column: str
) -> Callable:
    """Build a `mapInPandas` function that starts a task's requests at least `interval` seconds apart."""

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        next_request_at = time.monotonic() + interval
        for batch in batches:
            responses = []
            for request in batch.to_dict("records"):
                if interval:
                    time.sleep(max(0.0, next_request_at - time.monotonic()))
                    next_request_at = time.monotonic() + interval
                address = request.pop("address")
                try:
                    response, request_error = send_request(address, **request)
                except Exception as error:
                    response, request_error = None, type(error).__name__
                responses.append((address, response, request_error))
            yield pd.DataFrame(
                responses, columns=["address", response_column, "request_error"]
            )

    return fetch_partition
