"""Audits of transaction data quality and wallet delegatecall usage."""

from pyspark.sql import DataFrame, SparkSession

from callscope.operators import audits
from callscope.operators.columns import bytes_as_hex
from callscope.operators.transactions import extract_executions
from callscope.sources.tables import Tables


def calldata_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile calldata sizes by method and selector, showing method/selector mismatches."""
    return audits.calldata_sizes(Tables(spark, source).transactions)


def transaction_filter_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Report the monthly filter funnel: transactions excluded by reason, and calls produced by the rest."""
    tables = Tables(spark, source)
    return audits.filter_funnel(tables.transactions, tables.registry)


def source_quality_audit(spark: SparkSession, source: str) -> DataFrame:
    """Audit the transaction feed per day for duplicates, late rows, missing values and unknown wallets."""
    tables = Tables(spark, source)
    return audits.feed_quality(tables.transactions, tables.read("wallets"))


def delegatecall_audit(spark: SparkSession, source: str) -> DataFrame:
    """List contracts outside the address registry that wallets invoke via delegatecall."""
    tables = Tables(spark, source)
    return bytes_as_hex(
        audits.delegate_calls(extract_executions(tables.transactions), tables.registry)
    )
