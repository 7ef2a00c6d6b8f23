"""The source tables, read with their declared schemas from a directory or a catalog."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from callscope.errors import MissingInputError, SettingError
from callscope.sources import folders
from callscope.sources.registry import AddressRegistry
from callscope.sources.schemas import SOURCE_TABLES

CATALOG_PREFIX = "catalog:"
LABEL_LISTS = ("account_labels", "token_labels")


class Tables:
    """Reader for the tables of one data source.

    A source is either a directory containing `<table>.parquet` for each table (a single file or an optionally
    partitioned directory), or `catalog:<namespace>` for tables in the session's catalog.
    """

    def __init__(self, spark: SparkSession, source: str):
        if not source:
            raise SettingError("source must name a folder or catalog:<namespace>")
        self.spark = spark
        self.source = str(source).rstrip("/")

    def has(self, name: str) -> bool:
        """Return whether the table exists in the source."""
        if self._in_catalog:
            return self.spark.catalog.tableExists(self._location(name))
        return folders.exists(self.spark, self._location(name))

    def require(self, *names: str) -> None:
        """Fail fast with `MissingInputError` if any of the tables is missing."""
        missing = [name for name in names if not self.has(name)]
        if missing:
            raise MissingInputError(
                f"source {self.source} lacks the table {', '.join(missing)}"
            )

    def read(self, name: str) -> DataFrame:
        """Read the table as a batch DataFrame."""
        self.require(name)
        if self._in_catalog:
            return _select_declared_columns(
                self.spark.table(self._location(name)), name
            )
        return _select_declared_columns(
            self.spark.read.schema(SOURCE_TABLES[name]).parquet(self._location(name)),
            name,
        )

    def read_stream(self, name: str, **options: str) -> DataFrame:
        """Read the table as a stream that picks up new files as they arrive."""
        self.require(name)
        reader = self.spark.readStream.options(**options)
        location = self._location(name)
        if self._in_catalog:
            return _select_declared_columns(reader.table(location), name)
        if not folders.is_folder(self.spark, location):
            # The file stream source accepts a single file only as a glob, so add braces to make the path one.
            location = f"{self.source}/{name}.{{parquet}}"
        return _select_declared_columns(
            reader.schema(SOURCE_TABLES[name]).parquet(location), name
        )

    @cached_property
    def transactions(self) -> DataFrame:
        return self.read("wallet_transactions")

    @cached_property
    def registry(self) -> AddressRegistry:
        return AddressRegistry(self.read("address_registry"))

    @cached_property
    def explorer_responses(self) -> DataFrame:
        return self.read("explorer_responses")

    @cached_property
    def label_lists(self) -> list[DataFrame]:
        return [self.read(name) for name in LABEL_LISTS]

    @property
    def _in_catalog(self) -> bool:
        return self.source.startswith(CATALOG_PREFIX)

    def _location(self, name: str) -> str:
        if self._in_catalog:
            return f"{self.source.removeprefix(CATALOG_PREFIX)}.{name}"
        return f"{self.source}/{name}.parquet"


def _select_declared_columns(df: DataFrame, name: str) -> DataFrame:
    """Select and cast the declared columns in schema order, regardless of catalog or partition column order."""
    columns = (column.split() for column in SOURCE_TABLES[name].split(", "))
    return df.selectExpr(
        *[f"CAST({column} AS {data_type})" for column, data_type in columns]
    )
