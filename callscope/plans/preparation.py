"""Jobs that write reference tables to a source directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.errors import SettingError
from callscope.operators.columns import with_sql_columns
from callscope.operators.joins import lookup_join
from callscope.operators.ordering import with_position
from callscope.session import materialize
from callscope.sources.csv_files import read_external_csv
from callscope.sources.outputs import Output
from callscope.sources.registry import mainnet_entries
from callscope.sources.tables import LABEL_LISTS

LIST_NAMES = dict(zip(LABEL_LISTS, ("accounts", "tokens")))


def write_mainnet_registry(spark: SparkSession, output: str) -> DataFrame:
    """Write the `address_registry` table for Ethereum mainnet to a source directory."""
    return Output(spark, output).write_table(
        "address_registry.parquet", mainnet_entries(spark)
    )


def import_label_list(
    spark: SparkSession, files: str, table: str, output: str
) -> DataFrame:
    """Import CSV files with `address` and `label` columns into a source's `account_labels` or `token_labels` table.

    The first entry per address takes precedence, so rows are numbered by file name and position. Returns every
    record with its `list_name` and a `wins` flag marking the first entry per address (case-insensitive).
    """
    if table not in LABEL_LISTS:
        raise SettingError(f"table must be {' or '.join(LABEL_LISTS)}, not {table!r}")
    raw_df = materialize(
        read_external_csv(spark, files, ["address", "label"], place="place")
    )
    numbered_df = with_position(raw_df, "ordinal", ["place"]).select(
        "ordinal", "address", "label"
    )
    labels_df = with_sql_columns(
        Output(spark, output).write_table(f"{table}.parquet", numbered_df),
        key="lower(address)",
    )
    min_ordinals_df = labels_df.groupBy("key").agg(F.min("ordinal").alias("first"))
    return lookup_join(labels_df, min_ordinals_df, "key").selectExpr(
        f"'{LIST_NAMES[table]}' AS list_name",
        "ordinal",
        "address",
        "label",
        "ordinal <=> first AS wins",
    )
