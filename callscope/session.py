"""Spark session setup, and helpers to persist intermediate results so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from callscope.errors import SettingError
from callscope.sources import folders

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Results do not depend on these settings, so jobs can also run in an externally created session.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_temporary_folders: ContextVar[tuple[str, ...]] = ContextVar(
    "temporary_folders", default=()
)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session tuned for these jobs. Omit `master` when running under `spark-submit`."""
    builder = SparkSession.builder.appName("callscope").config(
        map=SESSION_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory for intermediate results, which must be accessible to every executor.

    This is the session's `spark.checkpoint.dir`, which is optional only in local mode.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise SettingError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="callscope-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory so the result can be reused without recomputation."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and evaluate the named aggregates in the same pass."""
    observed_df, observation = observe(rows, **metrics)
    return materialize(observed_df), observation.get


def stage(rows: DataFrame, *, lasting: bool = False) -> DataFrame:
    """Write `rows` to a staging table in the shared directory and read it back.

    A checkpoint inherits the plan's size estimate, whereas a table has accurate size statistics. This lets
    Spark broadcast a small result and stops iterative self-joins from squaring the estimate on every pass.
    Upstream shuffle files are cleaned up immediately. With `lasting`, the table outlives the innermost
    `temporary_stages` block.
    """
    spark = rows.sparkSession
    temp_dirs = _temporary_folders.get()[: -1 if lasting else None]
    path = f"{temp_dirs[-1] if temp_dirs else get_shared_folder(spark)}/stage-{uuid.uuid4().hex}"
    with setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Write tables staged within the block to a new temporary directory, which is deleted on exit."""
    temp_dir = new_scratch_path(spark, "temporary")
    token = _temporary_folders.set((*_temporary_folders.get(), temp_dir))
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        fs, hadoop_path = folders.get_filesystem_and_path(spark, temp_dir)
        fs.delete(hadoop_path, True)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring its previous value on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def stage_with_metrics(rows: DataFrame, /, **metrics: Column) -> tuple[DataFrame, dict]:
    """Stage `rows` and evaluate the named aggregates in the same pass."""
    observed_df, observation = observe(rows, **metrics)
    return stage(observed_df), observation.get


def observe(rows: DataFrame, /, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach an observation to `rows` so that the next action also evaluates the named aggregates."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *metric_columns), observation
