"""CSV readers and writers for user-facing reports and external downloads."""

import csv
import operator
import re
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import count
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from callscope.errors import MissingInputError
from callscope.functions.hextext import to_hex
from callscope.sources import folders
from callscope.sources.schemas import REPORT_COLUMN_TYPES

# RFC 4180, with field values preserved verbatim.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS 'UTC'",
}

# Spark reads a quoted empty field as an empty string only if `nullValue` is set to something else. This
# sentinel consists of Unicode noncharacters.
_SENTINEL_VALUE = "\ufdd0\ufdd1\ufdd2"


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` with a header, overwriting existing output. Binary is encoded as hex and nested values as JSON.

    Sort order is preserved when the part files are read in file name order.
    """
    df = with_unique_column_names(df)
    select_exprs = [
        f"{_format_cell(_quote_identifier(name), dtype)} AS {_quote_identifier(name)}"
        for name, dtype in df.dtypes
    ]
    df.selectExpr(*select_exprs).write.mode("overwrite").options(
        **_CSV_OPTIONS, **_TIMESTAMP_OPTIONS
    ).csv(path)


def with_unique_column_names(df: DataFrame) -> DataFrame:
    """Suffix duplicate column names with `_2`, `_3` and so on, comparing names case-insensitively."""
    original_names = {name.lower() for name in df.columns}
    unique_names = {}
    for name in df.columns:
        if name.lower() in unique_names:
            candidates = (f"{name}_{suffix}" for suffix in count(2))
            name = next(
                candidate
                for candidate in candidates
                if candidate.lower() not in original_names | unique_names.keys()
            )
        unique_names[name.lower()] = name
    return df.toDF(*unique_names.values())


def read_report(
    spark: SparkSession, path: str, required_columns: Iterable[str] = ()
) -> DataFrame:
    """Read a saved report, taking its columns from the header and casting them by name to their declared types."""
    folders.require(spark, path, "report")
    first_line = spark.read.text(path, lineSep="\n").first()
    if first_line is None:
        raise MissingInputError(f"report at {path} holds no CSV file")
    column_names = _parse_header(
        first_line.value, required_columns, f"report at {path}"
    )
    columns = [(name, REPORT_COLUMN_TYPES.get(name, "string")) for name in column_names]
    return read_csv(
        spark, path, columns, line_end=None if first_line.value.endswith("\r") else "\n"
    )


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[tuple[str, str]],
    line_end: str | None = "\n",
) -> DataFrame:
    """Read `write_csv` output using the given (name, type) columns. Binary columns remain hex strings.

    If `line_end` is None, the parser detects the line separator and also normalizes line breaks inside fields.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=_SENTINEL_VALUE, enforceSchema=False
    )
    raw_df = reader.csv(
        path, _string_schema(name for name, _ in columns), lineSep=line_end
    )
    return raw_df.selectExpr(
        *[
            f"CAST({_quote_identifier(name)} AS {dtype.replace('binary', 'string')})"
            for name, dtype in columns
        ]
    )


def read_external_csv(
    spark: SparkSession, path: str, columns: Sequence[str], place: str | None = None
) -> DataFrame:
    """Read the given columns from external CSV files as strings. Empty fields become null.

    Files may differ in column order and have extra columns, so they are grouped by header and each group
    is read separately. Fields can contain line breaks, so files cannot be split across tasks. If given,
    `place` names an extra column that orders the rows by file name and position within the file.
    """
    folders.require(spark, path, "CSV input")
    file_name = F.expr("url_decode(replace(_metadata.file_path, '+', '%2B'))")
    position_columns = (
        [F.struct(file_name, F.monotonically_increasing_id()).alias(place)]
        if place
        else []
    )
    group_dfs = []
    for header, files in _group_files_by_header(spark, path, columns).items():
        schema = _string_schema(_parse_header(header, columns, f"CSV file {files[0]}"))
        glob_escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", file) for file in files]
        line_end = header[len(header.rstrip("\r\n")) :]
        raw_df = spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(
            glob_escaped_paths, schema, lineSep=line_end
        )
        group_dfs.append(raw_df.select(*columns, *position_columns))
    if not group_dfs:
        raise MissingInputError(f"CSV input at {path} holds no file with a header")
    return reduce(DataFrame.unionByName, group_dfs)


def _group_files_by_header(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> dict[str, list[str]]:
    """Group the files under `path` by their first line, including its line ending.

    The collected result is no larger than the file listing Spark already holds on the driver.
    """
    # Blank out lines that contain none of the column names, so the aggregation does not sort the file contents.
    contains_column_name = reduce(
        operator.or_, [F.col("value").contains(name) for name in columns]
    )
    line = F.regexp_extract(F.concat("value", F.lit("\n")), r"^[^\r\n]*\r?\n?", 0)
    header = F.when(contains_column_name, line).otherwise("")
    lines_df = spark.read.text(path, lineSep="\n").filter(
        "_metadata.file_block_start = 0"
    )
    numbered_df = lines_df.select(
        "_metadata.file_path",
        header.alias("header"),
        F.monotonically_increasing_id().alias("n"),
    )
    files_by_header = {}
    for file, first_line in sorted(
        numbered_df.groupBy("file_path").agg(F.min_by("header", "n")).collect()
    ):
        files_by_header.setdefault(first_line, []).append(unquote(file))
    return files_by_header


def _parse_header(
    header: str, required_columns: Iterable[str], description: str
) -> list[str]:
    column_names = next(csv.reader([header]))
    missing_columns = [name for name in required_columns if name not in column_names]
    if missing_columns:
        raise MissingInputError(
            f"{description} lacks the column {', '.join(missing_columns)}"
        )
    return column_names


def _string_schema(column_names: Iterable[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in column_names])


def _format_cell(column: str, dtype: str) -> str:
    if dtype == "binary":
        return to_hex(column)
    if dtype.startswith(("array", "map", "struct", "variant")):
        return f"to_json({column})"
    return column if dtype == "timestamp" else f"CAST({column} AS STRING)"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
