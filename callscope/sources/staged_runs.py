"""Checkpointing for multi-stage jobs, so that an interrupted run can resume from its saved outputs."""

import json
import uuid
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from callscope.sources import folders
from callscope.sources.outputs import Output, log

MAX_CONCURRENT_REPORTS = 4


class StagedRun:
    """A resumable job run in its own directory, marked complete when its `with` block exits without an error.

    If the previous run in that directory was interrupted and had the same `settings`, its completed stages
    are reused. If it completed or the settings differ, every stage is recomputed.
    """

    def __init__(self, out: Output, settings: dict):
        self.out = out
        self._writers = ThreadPoolExecutor(MAX_CONCURRENT_REPORTS)
        self._pending: list[Future] = []
        state_path = out.path("_progress/current_run")
        settings_json = json.dumps(settings, default=str, sort_keys=True)
        previous_state = (
            folders.read_text(out.spark, state_path)
            if folders.exists(out.spark, state_path)
            else ""
        )
        self._id, _, previous_settings_json = previous_state.partition("\n")
        if previous_settings_json != settings_json or folders.exists(
            out.spark, self._marker("complete")
        ):
            self._id = uuid.uuid4().hex
            folders.write_text(out.spark, state_path, f"{self._id}\n{settings_json}")

    def __enter__(self) -> "StagedRun":
        return self

    def __exit__(self, exc_type, *_) -> None:
        self._writers.shutdown(cancel_futures=exc_type is not None)
        if exc_type is None:
            self.wait()
            folders.write_text(self.out.spark, self._marker("complete"))

    def table(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Compute an intermediate table and save it as Parquet, or read it if this run already wrote it."""
        if self._is_finished(f"{name}.table", f"tables/{name}"):
            return self.out.spark.read.parquet(self.out.path(f"tables/{name}"))
        df = self.out.write_table(f"tables/{name}", compute())
        folders.write_text(self.out.spark, self._marker(f"{name}.table"))
        return df

    def report(self, name: str, df: DataFrame) -> None:
        """Write a CSV report unless this run already has. The write is asynchronous, since no stage reads it."""

        def write_report() -> None:
            self.out.write_report(name, df)
            folders.write_text(self.out.spark, self._marker(name))

        if not self._is_finished(name, name):
            self._start(write_report)

    def figures(self, name: str, metrics_df: DataFrame) -> None:
        """Record the single row of `metrics_df` asynchronously."""
        self._start(lambda: self.out.note(name, metrics_df.first().asDict()))

    def wait(self) -> None:
        """Block until all pending reports and metrics are saved, raising the first failure in submission order."""
        while self._pending:
            self._pending.pop(0).result()

    def _start(self, task: Callable[[], None]) -> None:
        # Inherit the caller's job group and scheduler pool, unless PySpark's pinned thread mode is disabled.
        decorator = inheritable_thread_target(self.out.spark)
        self._pending.append(
            self._writers.submit(decorator(task) if callable(decorator) else task)
        )

    def _is_finished(self, step: str, output_name: str) -> bool:
        finished = all(
            folders.exists(self.out.spark, path)
            for path in (self._marker(step), self.out.path(output_name))
        )
        if finished:
            log.info("continuing after the finished stage %s", output_name)
        return finished

    def _marker(self, step: str) -> str:
        return self.out.path(f"_progress/{self._id}.{step}")
