"""The output directory for a job's reports, tables and run metrics."""

import json
import logging

from pyspark.sql import Column, DataFrame, SparkSession

from callscope.session import materialize, new_scratch_path
from callscope.sources import folders
from callscope.sources.csv_files import write_csv

log = logging.getLogger("callscope")


class Output:
    """A job's output directory. Writes affect only the named outputs and leave other contents untouched.

    If no `folder` is given, a new path in the session's shared directory is used.
    """

    def __init__(self, spark: SparkSession, folder: str | None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_scratch_path(spark, "output")
        )

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def write_report(self, name: str, df: DataFrame, *order_by: Column | str) -> str:
        """Write `df` as CSV, sorted by `order_by` if given, and return the path."""
        write_csv(df.orderBy(*order_by) if order_by else df, self.path(name))
        log.info("saved %s", self.path(name))
        return self.path(name)

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` as Parquet, overwriting existing output, and read it back."""
        df.write.mode("overwrite").parquet(self.path(name))
        log.info("saved %s", self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def publish(self, name: str, df: DataFrame, *order_by: Column | str) -> DataFrame:
        """Materialize `df`, write it with `write_report` and return the same rows without recomputing them."""
        df = materialize(df)
        self.write_report(name, df, *order_by)
        return df

    def note(self, name: str, metrics: dict) -> None:
        """Log run metrics and write them to `<name>.json`."""
        metrics_json = json.dumps(metrics, default=str)
        folders.write_text(self.spark, self.path(f"{name}.json"), metrics_json + "\n")
        log.info("%s: %s", name, metrics_json)
