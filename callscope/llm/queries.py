"""Jobs that run the operators on the corpus tables in a source directory and return compact, auditable results."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.errors import SettingError
from callscope.llm.chat import (
    replay_events,
    parse_turns,
    render_conversations,
    extract_trained_text,
)
from callscope.llm.corpus import read_table, text_bytes
from callscope.llm.decontamination import find_contamination
from callscope.llm.language_id import identify_languages, train_language_models
from callscope.llm.mixing import mix_documents
from callscope.llm.quality import evaluate_quality
from callscope.llm.sharding import assign_shards
from callscope.llm.simhash import find_near_duplicate_groups
from callscope.llm.substring_dedup import remove_repeated_passages
from callscope.llm.token_files import write_token_files
from callscope.llm.url_filter import (
    ALLOW,
    BLOCK,
    classify_urls,
    label_by_terms,
    train_url_model,
)
from callscope.llm.words import normalize_whitespace
from callscope.session import new_scratch_path

FOLDS = 5
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}
SHARDS = 16
SHARD_DIMENSIONS = ("lang", "source", "size")


def repeated_passage_removal(spark: SparkSession, source: str) -> DataFrame:
    """Remove repeated passages and return each document's word counts and a digest of the remaining text."""
    cleaned_df = remove_repeated_passages(read_table(spark, source, "documents"))
    return cleaned_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalize_whitespace("text"), 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate each document using the base rules and its perplexity under a model trained on the whole corpus."""
    return evaluate_quality(read_table(spark, source, "documents"))


def conversation_digests(events: DataFrame) -> DataFrame:
    """Render conversations from an event log, then extract and hash their turns and the text in their loss spans.

    Each digest covers a whole conversation, so unlike rendering, this aggregates all of its parts into one row.
    """
    rendered_df = render_conversations(replay_events(events))
    parsed_df = rendered_df.select(
        "conv_id",
        "part",
        F.length("text").alias("chars"),
        parse_turns(F.col("text")).alias("turns"),
        extract_trained_text(F.col("text"), F.col("loss_spans")).alias("trained"),
    )
    lines_expr = r"array_join(transform(turns, it -> concat(it.role, '\n', it.text, '\n')), '') AS lines"
    conversations_df = parsed_df.groupBy("conv_id").agg(
        F.expr("sum(size(turns)) AS n_turns"),
        F.expr("sum(length(trained)) AS loss_chars"),
        F.expr("sum(chars) AS formatted_chars"),
        F.expr(
            f"sort_array(collect_list(struct(part, {lines_expr}, trained))) AS parts"
        ),
    )
    return conversations_df.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(array_join(parts.lines, ''), 256) AS turns_sha256",
        "loss_chars",
        "sha2(array_join(parts.trained, ''), 256) AS loss_sha256",
        "formatted_chars",
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict every document's language, training on 80% of them and holding out the rest to measure accuracy.

    Documents with a null id belong to no fold: `held_out` is null and they are excluded from training.
    """
    documents = read_table(spark, source, "documents")
    is_holdout = F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
    predictions_df = identify_languages(
        documents, train_language_models(documents.filter(~is_holdout))
    )
    return predictions_df.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def simhash_components(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_table(spark, source, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, and hash the matching item ids."""
    overlap_df = find_contamination(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )
    return overlap_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def token_file_checksums(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write documents as token ids, then read the files back and return each document's offset and checksum."""
    return write_and_verify_tokens(read_table(spark, source, "documents"), output)


def write_and_verify_tokens(
    documents: DataFrame, output: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and read them back as `doc_id`, `start`, `n_tokens` and `ids_crc32`.

    `output` defaults to a new shared scratch path, and `tokenizer_dir` to the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise SettingError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    output = output or new_scratch_path(documents.sparkSession, "tokens")
    token_files = write_token_files(
        documents, output, os.path.join(tokenizer_dir, TOKENIZER_FILE), END_ID
    )
    return token_files.read().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a tree model trained on the crawl's weak labels."""
    pages = read_table(spark, source, "pages")
    return classify_urls(pages, train_url_model(label_by_terms(pages)), URL_RULES)


def mixed_sample(spark: SparkSession, source: str) -> DataFrame:
    """Return a sample of documents rebalanced across sources, languages and topics."""
    sampled_df = mix_documents(read_table(spark, source, "documents"))
    return sampled_df.selectExpr(
        "row.doc_id",
        "row.source",
        "row.lang",
        "topic",
        "n_tokens",
        "rate AS probability",
    )


def shard_assignment(spark: SparkSession, source: str) -> DataFrame:
    """Assign documents to shards with equal row counts, clustered by language, source and size."""
    metadata_df = read_table(spark, source, "documents").select(
        "doc_id",
        "lang",
        "source",
        (text_bytes() + 1).alias("size"),
        F.expr("crc32(coalesce(text, '')) AS text_crc32"),
    )
    return assign_shards(metadata_df, SHARD_DIMENSIONS, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )
