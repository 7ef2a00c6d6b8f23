"""Jobs that aggregate direct and batched call counts per address."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.operators import interactions
from callscope.operators.calls import extract_calls, count_calls, sound_batches
from callscope.operators.columns import with_sql_columns
from callscope.operators.decoding import explode_forwarded_addresses
from callscope.plans.inputs import read_recent_executions
from callscope.plans.rankings import direct_stats
from callscope.session import materialize, materialize_with_metrics
from callscope.settings import AS_OF, RECENT_DAYS, Lookback, TimestampLike
from callscope.sources.csv_files import read_report
from callscope.sources.outputs import Output
from callscope.sources.tables import Tables


def combined_interactions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: TimestampLike = AS_OF,
    days: int = RECENT_DAYS,
) -> DataFrame:
    """Count recent direct and batched calls per address, and report batches that yielded no calls.

    Both reports share one scan and one shuffle: calls are grouped by target, and skipped batches by
    transaction hash and rejection reason.
    """
    tables = Tables(spark, source)
    writer = Output(spark, output)
    calls = extract_calls(
        read_recent_executions(tables, Lookback.of(as_of, days)),
        tables.registry,
        keep_rejects=True,
    )
    keyed_calls = with_sql_columns(
        calls, hash="CASE WHEN rejection IS NOT NULL THEN tx_hash END"
    )
    counts, metrics = materialize_with_metrics(
        count_calls(keyed_calls, "target", "hash", "rejection"),
        addresses=F.count("target"),
        calls=F.expr("coalesce(sum(if(target IS NULL, 0, calls)), 0)"),
        skipped_batches=F.expr("coalesce(sum(if(hash IS NULL, 0, calls)), 0)"),
    )
    skipped = counts.filter("hash IS NOT NULL").selectExpr(
        "hash", "rejection.*", "calls AS transactions"
    )
    writer.write_report("skipped_batches", skipped)
    report = interactions.interaction_totals(counts.filter("target IS NOT NULL"))
    writer.write_report(
        "combined_interactions", report, *interactions.rank_order(report)
    )
    writer.note("combined_totals", metrics)
    return report


def combine_report_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: TimestampLike = AS_OF,
    days: int = RECENT_DAYS,
) -> DataFrame:
    """Write the direct-call report and the list of forwarded addresses to files, then merge them."""
    tables = Tables(spark, source)
    writer = Output(spark, output)
    lookback = Lookback.of(as_of, days)
    forwarded = explode_forwarded_addresses(
        sound_batches(read_recent_executions(tables, lookback), tables.registry)
    )
    return merge_report_files(
        spark,
        direct=writer.write_report("direct_contracts", direct_stats(tables, lookback)),
        forwarded=writer.write_report("forwarded_calls", forwarded),
        output=writer.folder,
    )


def merge_report_files(
    spark: SparkSession, direct: str, forwarded: str, output: str | None = None
) -> DataFrame:
    """Merge saved direct-call and forwarded-address reports, matching addresses case-insensitively."""
    stats = read_report(spark, direct, interactions.STATS_COLUMNS).select(
        *interactions.STATS_COLUMNS
    )
    forwarded_counts = interactions.count_forwarded(
        read_report(spark, forwarded, ["forwarded_to_address"])
    )
    merged = materialize(interactions.merge_counts(stats, forwarded_counts))
    totals = interactions.project_report(merged)
    Output(spark, output).write_report(
        "combined_interactions", totals, *interactions.rank_order(totals)
    )
    return merged
