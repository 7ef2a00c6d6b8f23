"""Convert raw documents to token files: language filtering, near-dedup, decontamination, mixing and tokenization.

Each stage consumes the full output of the previous one. Its result is written as Parquet to the shared directory
and read back, so losing an executor never recomputes an earlier stage. All stages but the last return a subset of
their input rows unchanged, preserving extra columns regardless of name. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from callscope.llm.corpus import read_table
from callscope.llm.decontamination import drop_contaminated
from callscope.llm.language_id import filter_by_language_score, train_language_models
from callscope.llm.mixing import mix_documents
from callscope.llm.queries import write_and_verify_tokens
from callscope.llm.simhash import drop_near_duplicates
from callscope.session import stage


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is confidently identified by models trained on the labelled documents.

    Null texts and texts with no letters are dropped. A missing label is fine unless no document has one.
    """
    return filter_by_language_score(docs, train_language_models(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster, only once even if that row is repeated."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the source's benchmark. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample without replacement to balance sources, languages and topics. Null is its own category."""
    return mix_documents(docs).select("row.*")


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token files and return each row's location and checksum. Null text encodes as just the end token."""
    return write_and_verify_tokens(docs, output)


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the source's `documents`, writing token files to `output` or a new shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        stage_kwargs = {"output": output} if stage_fn is write_tokens else {}
        docs = stage(stage_fn(spark, docs, sf_dir, **stage_kwargs))
    return docs
