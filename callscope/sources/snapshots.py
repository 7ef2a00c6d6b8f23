"""Report snapshots, stored as one Parquet directory per `as_of` timestamp."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.errors import MissingInputError
from callscope.sources import folders

_FOLDER_NAME_FORMAT = "as_of=%Y%m%dT%H%M%S.%fZ"


def save_snapshot(df: DataFrame, path: str, as_of: datetime) -> DataFrame:
    """Write `df` as the snapshot for `as_of`, overwriting only that snapshot, and read it back."""
    snapshot_path = f"{path}/{as_of.astimezone(UTC):{_FOLDER_NAME_FORMAT}}"
    df.write.mode("overwrite").parquet(snapshot_path)
    return df.sparkSession.read.schema(df.schema).parquet(snapshot_path)


def list_snapshot_timestamps(spark: SparkSession, path: str) -> list[datetime]:
    """Return the timestamps of all fully written snapshots, oldest first."""
    success_markers = folders.glob_paths(spark, f"{path}/as_of=*/_SUCCESS")
    return [
        datetime.strptime(marker.split("/")[-2], _FOLDER_NAME_FORMAT).replace(
            tzinfo=UTC
        )
        for marker in success_markers
    ]


def read_latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot, with `as_of` as its first column. Other snapshots are not scanned."""
    timestamps = list_snapshot_timestamps(spark, path)
    if not timestamps:
        raise MissingInputError(f"no result has been saved at {path}")
    snapshot_df = spark.read.parquet(f"{path}/{timestamps[-1]:{_FOLDER_NAME_FORMAT}}")
    return snapshot_df.select(F.lit(timestamps[-1]).alias("as_of"), "*")
