"""Reports on wallet transaction destinations, without unpacking batches."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.errors import SettingError
from callscope.operators import transactions as tx
from callscope.operators.columns import bytes_as_hex
from callscope.operators.interactions import (
    DESTINATION_CONTRACT,
    contract_stats,
    rank_order,
    top_k,
)
from callscope.operators.joins import repartition_for_fanout
from callscope.operators.trends import rolling_rankings
from callscope.plans.inputs import read_recent_executions
from callscope.session import materialize_with_metrics
from callscope.settings import (
    AS_OF,
    RANKING_TIMESTAMPS,
    RECENT_DAYS,
    TOP_CONTRACTS,
    Lookback,
    TimestampLike,
    require_int_at_least,
    parse_utc_timestamp,
)
from callscope.sources.csv_files import read_csv
from callscope.sources.outputs import Output
from callscope.sources.periods import overwrite_date_partitions
from callscope.sources.snapshots import read_latest_snapshot, save_snapshot
from callscope.sources.tables import Tables

SAVED_RANKINGS = "saved_rankings"


def top_contracts_all_time(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    top: int = TOP_CONTRACTS,
) -> DataFrame:
    """Rank the most called contracts of all time, excluding wallet infrastructure."""
    report_df = all_time_ranking(Tables(spark, source), top)
    return Output(spark, output).publish(
        "top_contracts_all_time", report_df, *rank_order(report_df)
    )


def top_contracts_recent(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: TimestampLike = AS_OF,
    days: int = RECENT_DAYS,
    top: int = TOP_CONTRACTS,
) -> DataFrame:
    """Rank the most called destinations since the lookback start date, including MultiSend contracts."""
    report_df = recent_ranking(Tables(spark, source), Lookback.of(as_of, days), top)
    return Output(spark, output).publish(
        "top_contracts_recent", report_df, *rank_order(report_df)
    )


def direct_contracts_recent(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: TimestampLike = AS_OF,
    days: int = RECENT_DAYS,
) -> DataFrame:
    """Report all destinations of recent direct calls, excluding MultiSend contracts."""
    report_df = direct_stats(Tables(spark, source), Lookback.of(as_of, days))
    return Output(spark, output).publish(
        "direct_contracts_recent", report_df, *rank_order(report_df)
    )


def multisend_transactions_recent(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: TimestampLike = AS_OF,
    days: int = RECENT_DAYS,
) -> DataFrame:
    """Export recent MultiSend transactions as CSV input for the decoder."""
    batches_df = batch_transactions(Tables(spark, source), Lookback.of(as_of, days))
    path = Output(spark, output).write_report(
        "multisend_transactions_recent", batches_df
    )
    return read_csv(spark, path, batches_df.dtypes)


def export_recent_reports(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: TimestampLike = AS_OF,
    days: int = RECENT_DAYS,
    reports: Sequence[str] = (
        "top_contracts_recent",
        "direct_contracts_recent",
        "multisend_transactions_recent",
    ),
) -> DataFrame:
    """Save an `as_of` snapshot of each named recent report and return its row and transaction counts."""
    builders = {
        "top_contracts_recent": recent_ranking,
        "direct_contracts_recent": direct_stats,
        "multisend_transactions_recent": batch_transactions,
    }
    if not reports or not set(reports) <= set(builders):
        raise SettingError(
            f"reports must be one or more of {', '.join(builders)}, not {reports!r}"
        )
    tables = Tables(spark, source)
    out = Output(spark, output)
    lookback = Lookback.of(as_of, days)
    summary_df = None
    for name in dict.fromkeys(reports):
        snapshot_df = save_snapshot(
            bytes_as_hex(builders[name](tables, lookback)),
            out.path(name),
            lookback.as_of,
        )
        tx_count_expr = (
            "interaction_count" if "interaction_count" in snapshot_df.columns else "1"
        )
        report_stats_df = snapshot_df.select(
            F.lit(name).alias("report_name"),
            F.lit(lookback.as_of).alias("as_of"),
            F.count("*").alias("row_count"),
            F.expr(f"coalesce(sum({tx_count_expr}), 0) AS transactions"),
        )
        summary_df = (
            report_stats_df if summary_df is None else summary_df.union(report_stats_df)
        )
    return summary_df


def save_ranking(
    spark: SparkSession,
    source: str,
    output: str,
    as_of: TimestampLike = AS_OF,
    top: int = TOP_CONTRACTS,
) -> DataFrame:
    """Save an `as_of` snapshot of the all-time ranking, using only rows loaded before that timestamp."""
    tables = Tables(spark, source)
    as_of = parse_utc_timestamp(as_of)
    ranking_df = all_time_ranking(
        tables, top, tx.between(tables.transactions, "loaded_at", None, as_of)
    )
    return save_snapshot(ranking_df, Output(spark, output).path(SAVED_RANKINGS), as_of)


def publish_latest_ranking(spark: SparkSession, output: str) -> DataFrame:
    """Publish the ranking snapshot with the latest `as_of`, without recomputing it."""
    out = Output(spark, output)
    latest_df = read_latest_snapshot(spark, out.path(SAVED_RANKINGS))
    out.write_report("latest_saved_ranking", latest_df, *rank_order(latest_df))
    return latest_df


def latest_saved_ranking(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    moments: Sequence[TimestampLike] = RANKING_TIMESTAMPS,
) -> DataFrame:
    """Snapshot the all-time ranking at each timestamp in `moments`, then publish the latest of all stored snapshots."""
    output = Output(spark, output).folder
    for as_of in moments:
        save_ranking(spark, source, output, as_of)
    return publish_latest_ranking(spark, output)


def backfill_rolling_rankings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    days: int = RECENT_DAYS,
    top: int = TOP_CONTRACTS,
) -> DataFrame:
    """Backfill the end-of-day rolling ranking for every past day, partitioned by report date."""
    executions_df = tx.drop_zero_destination(
        tx.extract_executions(Tables(spark, source).transactions)
    )
    rankings_df = rolling_rankings(
        executions_df,
        require_int_at_least(days, 0, "days"),
        require_int_at_least(top, 1, "top"),
    ).selectExpr(
        "report_date",
        "rank",
        DESTINATION_CONTRACT,
        "interaction_count",
        "unique_safe_wallets",
    )
    rankings_df, date_range = materialize_with_metrics(
        rankings_df, first=F.min("report_date"), last=F.max("report_date")
    )
    overwrite_date_partitions(
        repartition_for_fanout(rankings_df, "report_date").sortWithinPartitions(
            "report_date", "rank"
        ),
        Output(spark, output).path("rolling_rankings"),
        "report_date",
        first=date_range["first"] or date.max,
        last=date_range["last"] or date.min,
    )
    return rankings_df


def all_time_ranking(
    tables: Tables, top: int, transactions_df: DataFrame | None = None
) -> DataFrame:
    """Return statistics for the `top` non-infrastructure destinations, using all transactions by default."""
    input_df = tables.transactions if transactions_df is None else transactions_df
    return top_k(
        contract_stats(tx.select_external_executions(input_df, tables.registry)),
        require_int_at_least(top, 1, "top"),
    )


def recent_ranking(
    tables: Tables, lookback: Lookback, top: int = TOP_CONTRACTS
) -> DataFrame:
    """Return statistics for the `top` destinations since the lookback start date, excluding the zero address."""
    recent_df = tx.recent_by_date(tx.extract_executions(tables.transactions), lookback)
    return top_k(
        contract_stats(tx.drop_zero_destination(recent_df)),
        require_int_at_least(top, 1, "top"),
    )


def direct_stats(tables: Tables, lookback: Lookback) -> DataFrame:
    """Return statistics for all recent destinations, excluding the zero address and MultiSend contracts."""
    direct_df = tx.exclude_multisend(
        read_recent_executions(tables, lookback), tables.registry
    )
    return contract_stats(tx.drop_zero_destination(direct_df))


def batch_transactions(tables: Tables, lookback: Lookback) -> DataFrame:
    """Return recent executions sent to a MultiSend contract, with the source table's columns."""
    batches_df = tx.select_multisend(
        read_recent_executions(tables, lookback), tables.registry
    )
    return batches_df.withColumnRenamed("wallet", "address").drop("destination")
