"""Resolution of function selectors using a signature directory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.keccak import function_selector
from callscope.operators.joins import lookup_join
from callscope.session import materialize


def selector_table(signatures: DataFrame) -> DataFrame:
    """Return each distinct `signature`, its `selector`, and the number of `candidates` sharing that selector."""
    hashed = _hash_signatures(signatures)
    candidate_counts = hashed.groupBy("selector").agg(F.count("*").alias("candidates"))
    return lookup_join(hashed, candidate_counts, "selector").select(
        "signature", "selector", "candidates"
    )


def with_signatures(df: DataFrame, signatures: DataFrame) -> DataFrame:
    """Add the earliest registered `signature` for each row's `selector`, and the number of `candidates`.

    The directory is deduplicated by selector before the join, so collisions never duplicate rows.
    """
    directory = (
        _hash_signatures(signatures)
        .groupBy("selector")
        .agg(
            F.min_by("signature", "signature_id").alias("signature"),
            F.count("*").alias("candidates"),
        )
    )
    enriched = lookup_join(df, directory, "selector")
    return enriched.selectExpr(
        *df.columns, "signature", "coalesce(candidates, 0) AS candidates"
    )


def _hash_signatures(signatures: DataFrame) -> DataFrame:
    """Compute the selector of each distinct signature, materialized so that filters do not recompute the hash."""
    deduplicated = signatures.groupBy("signature").agg(
        F.min("signature_id").alias("signature_id")
    )
    return materialize(
        deduplicated.withColumn(
            "selector", F.lower(F.hex(function_selector("signature")))
        )
    )
