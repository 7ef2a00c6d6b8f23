"""Ad hoc queries over the source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.errors import SettingError
from callscope.sources.csv_files import with_unique_column_names
from callscope.sources.outputs import Output
from callscope.sources.schemas import SOURCE_TABLES
from callscope.sources.tables import Tables

WALLETS_BY_VERSION = """
    SELECT wallet_version,
           sum(set_ups) AS num_safes,
           count(*) AS distinct_wallets,
           count(active.address) AS active_wallets
    FROM (SELECT wallet_version, address, count(*) AS set_ups FROM wallets GROUP BY ALL) AS known
    LEFT JOIN (SELECT DISTINCT address FROM wallet_transactions WHERE success) AS active
           ON known.address = active.address
    GROUP BY wallet_version
"""


def wallet_count_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count wallet setup records, including duplicates, and write the total as a CSV report."""
    setup_count = (
        Tables(spark, source).read("wallets").agg(F.count("*").alias("num_safes"))
    )
    return Output(spark, output).publish("wallet_count", setup_count)


def run_adhoc_sql(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    sql: str = WALLETS_BY_VERSION,
) -> DataFrame:
    """Register the source tables as temp views by name, run a Spark SQL query and write the result.

    All column types are supported. Duplicate column names get a numeric suffix.
    """
    if not sql or not sql.strip():
        raise SettingError("sql must hold a query")
    tables = Tables(spark, source)
    for name in filter(tables.has, SOURCE_TABLES):
        tables.read(name).createOrReplaceTempView(name)
    return Output(spark, output).publish(
        "answer", with_unique_column_names(spark.sql(sql))
    )
