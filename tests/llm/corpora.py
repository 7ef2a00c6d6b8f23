"""Small test corpora. All text is synthetic, and the edge-case rows are intentional."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm.corpus import TABLE_SCHEMAS

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ne", "sa"],
    "bb": ["sch", "ör", "ein", "ung", "zw", "ich"],
    "cc": ["да", "не", "по", "ст", "ра", "ко"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "12 34 !?",
    "nul\0byte\x1fand\N{NO-BREAK SPACE}more 🦊",
    "x" * 70_000,
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """row row_key score lang_pred predicted fingerprint first root topic n_tokens rate cell described draw size
    found spans cut n_words kept statistics weight tie place before count host path rule verdict features label
    probability log live part turn start ids file value_0 dimension""".split()


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    def generate_word() -> str:
        return "".join(
            rng.choices(
                SYLLABLES[language], range(6, 0, -1), k=rng.choice((1, 1, 2, 3, 6))
            )
        )

    return "".join(
        generate_word() + rng.choice([" "] * 12 + [", ", ".\n"])
        for _ in range(num_words)
    ).strip()


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Return (id, text) rows for the given and edge-case texts, plus a duplicate row, duplicate ID and two null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, "another text under a used id"),
        (None, "a text without any id"),
        (None, None),
    ]


def create_documents_df(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, lang[, source]]) rows and add the CONFLICTING_COLUMNS."""
    padded_rows = [(*row, *[None] * (5 - len(row))) for row in rows]
    return with_conflicting_columns(
        spark.createDataFrame(padded_rows, TABLE_SCHEMAS["documents"]).coalesce(
            partitions
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    for name, rows in tables.items():
        columns = [column.split() for column in TABLE_SCHEMAS[name].split(", ")]
        schema = pa.schema(
            {
                column: pa.int64() if dtype == "BIGINT" else pa.string()
                for column, dtype in columns
            }
        )
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
