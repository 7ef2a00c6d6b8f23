"""Partition overwrites for date-partitioned Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.session import observe
from callscope.sources import folders


def overwrite_date_partitions(
    df: DataFrame,
    path: str,
    *partition_by: str,
    first: date = date.min,
    last: date = date.max,
) -> None:
    """Overwrite the partitions from `first` to `last` inclusive with `df`, leaving the others untouched.

    The last column of `partition_by` must be a date. Dynamic partition overwrite replaces only partitions
    that receive rows, so stale partitions within the range are truncated afterwards.
    """
    spark = df.sparkSession
    partition_path_expr = F.concat_ws(
        "/", *[F.concat(F.lit(f"{name}="), name) for name in partition_by]
    )
    observed_df, observation = observe(df, written=F.collect_set(partition_path_expr))
    existing_paths = folders.glob_paths(
        spark, "/".join([path, *[f"{name}=*" for name in partition_by]])
    )

    writer = observed_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy(*partition_by).parquet(path)

    existing_partitions = {
        "/".join(existing_path.split("/")[-len(partition_by) :])
        for existing_path in existing_paths
    }
    for partition in sorted(existing_partitions - set(observation.get["written"])):
        if first <= date.fromisoformat(partition.rpartition("=")[2]) <= last:
            df.drop(*partition_by).limit(0).write.mode("overwrite").parquet(
                f"{path}/{partition}"
            )
