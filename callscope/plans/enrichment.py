"""Standalone jobs that enrich report addresses with labels, contract metadata and token symbols.

Every job reads the CSV report at `report`, whose address column may be `address` or
`destination_contract`. If omitted, the full recent report is computed from the source. Lookup responses are read
from the source's logs, or from `fetched`, the output directory of a fetch job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.operators import contracts
from callscope.operators.interactions import rank_order
from callscope.operators.labels import with_custom_labels
from callscope.operators.symbols import with_token_symbols
from callscope.operators.usage import type_coverage
from callscope.plans.inputs import compute_recent_totals
from callscope.session import materialize_with_metrics, stage
from callscope.settings import AS_OF, RECENT_DAYS, Lookback, TimestampLike
from callscope.sources.csv_files import read_report
from callscope.sources.lookups import ResponseStore
from callscope.sources.outputs import Output
from callscope.sources.tables import Tables


def apply_custom_labels(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: TimestampLike = AS_OF,
    days: int = RECENT_DAYS,
    report: str | None = None,
) -> DataFrame:
    """Label each report address from the account list, falling back to the token list."""
    tables = Tables(spark, source)
    labelled_df = with_custom_labels(
        load_or_build_report(tables, Lookback.of(as_of, days), report),
        *tables.label_lists
    )
    return Output(spark, output).publish(
        "labelled", labelled_df, *rank_order(labelled_df)
    )


def enrich_contract_info(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: TimestampLike = AS_OF,
    days: int = RECENT_DAYS,
    report: str | None = None,
    fetched: str | None = None,
) -> DataFrame:
    """Add the contract name and type for each report address, resolving proxies."""
    tables = Tables(spark, source)
    report_df = stage(load_or_build_report(tables, Lookback.of(as_of, days), report))
    classified_df = contracts.with_contract_info(
        report_df, read_lookup_log(tables, "explorer_responses", fetched)
    )
    return Output(spark, output).publish(
        "classified", classified_df, *rank_order(classified_df)
    )


def enrich_token_symbols(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: TimestampLike = AS_OF,
    days: int = RECENT_DAYS,
    report: str | None = None,
    fetched: str | None = None,
) -> DataFrame:
    """Add the symbol of every token in a classified report."""
    tables = Tables(spark, source)
    classified_df = load_or_classify_report(
        tables, Lookback.of(as_of, days), report, fetched
    )
    enriched_df = with_token_symbols(
        classified_df, read_lookup_log(tables, "symbol_responses", fetched)
    )
    return Output(spark, output).publish(
        "with_symbols", enriched_df, *rank_order(enriched_df)
    )


def exclude_token_contracts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: TimestampLike = AS_OF,
    days: int = RECENT_DAYS,
    report: str | None = None,
    fetched: str | None = None,
) -> DataFrame:
    """Filter token contracts out of a saved classified report, leaving the protocol contracts."""
    out = Output(spark, output)
    if report is None:
        enrich_contract_info(spark, source, out.folder, as_of, days, fetched=fetched)
    classified_df = read_report(
        spark, report or out.path("classified"), ["contract_type"]
    )
    non_token_df = filter_tokens(classified_df, out)
    out.write_report("without_tokens", non_token_df, *rank_order(non_token_df))
    return non_token_df


def token_filter_summary(
    spark: SparkSession,
    source: str,
    as_of: TimestampLike = AS_OF,
    days: int = RECENT_DAYS,
    report: str | None = None,
) -> DataFrame:
    """Return the token filter's input, removed and remaining row counts for a classified report."""
    return contracts.token_filter_totals(
        load_or_classify_report(Tables(spark, source), Lookback.of(as_of, days), report)
    )


def contract_type_coverage(
    spark: SparkSession,
    source: str,
    as_of: TimestampLike = AS_OF,
    days: int = RECENT_DAYS,
    report: str | None = None,
) -> DataFrame:
    """Summarise a classified report by contract type, including label and protocol mapping coverage."""
    tables = Tables(spark, source)
    labelled_df = with_custom_labels(
        load_or_classify_report(tables, Lookback.of(as_of, days), report),
        *tables.label_lists
    )
    return type_coverage(labelled_df, tables.read("protocol_contracts"))


def filter_tokens(classified_df: DataFrame, out: Output) -> DataFrame:
    """Filter out token contracts and record the input, removed and remaining row counts as metrics."""
    metric_exprs = {
        name: F.expr(sql_expr)
        for name, sql_expr in contracts.TOKEN_FILTER_TOTALS.items()
    }
    classified_df, metrics = materialize_with_metrics(classified_df, **metric_exprs)
    out.note("token_filter", metrics)
    return contracts.exclude_tokens(classified_df)


def load_or_build_report(
    tables: Tables, lookback: Lookback, path: str | None
) -> DataFrame:
    """Read the report at `path` if given; otherwise compute the recent report from the source."""
    return (
        read_report(tables.spark, path)
        if path
        else compute_recent_totals(tables, lookback)
    )


def load_or_classify_report(
    tables: Tables, lookback: Lookback, path: str | None, fetched: str | None = None
) -> DataFrame:
    """Read the classified report at `path` if given; otherwise compute and classify the recent report."""
    if path:
        return read_report(tables.spark, path, ["contract_type"])
    responses_df = read_lookup_log(tables, "explorer_responses", fetched)
    return contracts.with_contract_info(
        stage(compute_recent_totals(tables, lookback)), responses_df
    )


def read_lookup_log(tables: Tables, name: str, fetched: str | None) -> DataFrame:
    """Read the named response log from the `fetched` directory if given, otherwise from the source."""
    return (
        tables.read(name)
        if fetched is None
        else ResponseStore(tables.spark, fetched, name).as_log()
    )
