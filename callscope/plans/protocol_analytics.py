"""Protocol-level analytics across each protocol's contracts, with batches unpacked and no top-N limit."""

from pyspark.sql import DataFrame, SparkSession

from callscope.operators import protocols
from callscope.operators.columns import bytes_as_hex
from callscope.plans.inputs import read_calls
from callscope.sources.tables import Tables


def protocol_totals(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate call and wallet counts per protocol."""
    tables = Tables(spark, source)
    return bytes_as_hex(
        protocols.aggregate_protocol_totals(
            read_calls(tables), tables.read("protocol_contracts")
        )
    )


def monthly_protocol_share(spark: SparkSession, source: str) -> DataFrame:
    """Compute each protocol's monthly call count, share and rank."""
    tables = Tables(spark, source)
    return protocols.monthly_shares(
        read_calls(tables), tables.read("protocol_contracts")
    )


def protocol_audience_overlap(
    spark: SparkSession, source: str, min_shared: int = 2
) -> DataFrame:
    """Compute the wallet overlap between protocols."""
    tables = Tables(spark, source)
    return protocols.audience_overlap(
        read_calls(tables), tables.read("protocol_contracts"), min_shared
    )
