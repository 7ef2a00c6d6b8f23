"""Segment wallets by the kinds of transaction they send."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions.exec_calls import decode_data
from callscope.functions.sqltext import let
from callscope.functions.tokens import TOKEN_SELECTORS
from callscope.functions.words import has_selector
from callscope.operators.columns import bytes_as_hex, with_sql_columns, with_steps
from callscope.operators.transactions import extract_executions, flag_batches
from callscope.session import materialize, materialize_with_metrics
from callscope.settings import require_int_at_least
from callscope.sources.outputs import Output
from callscope.sources.registry import AddressRegistry
from callscope.sources.tables import Tables

EXECUTION_KINDS = ("batch", "self", "plain", "token", "other")
SHARE_COLUMNS = tuple(f"{kind}_share" for kind in EXECUTION_KINDS)


def cluster_wallets(
    spark: SparkSession, source: str, output: str | None = None, segments: int = 5
) -> DataFrame:
    """Cluster wallets into segments using k-means on their share of each transaction kind."""
    tables = Tables(spark, source)
    wallet_shares = materialize(
        compute_kind_shares(extract_executions(tables.transactions), tables.registry)
    )
    centroids = _fit_centroids(
        wallet_shares, require_int_at_least(segments, 2, "segments")
    )
    squared_distances = ", ".join(
        " + ".join(
            f"pow({share_col} - {value!r}D, 2)"
            for share_col, value in zip(SHARE_COLUMNS, centroid)
        )
        for centroid in centroids
    )
    nearest_centroid = let(
        _distances=f"array({squared_distances})",
        result="int(array_position(_distances, array_min(_distances))) - 1",
    )
    segmented = with_sql_columns(wallet_shares, segment=nearest_centroid)

    summary = segmented.groupBy("segment").agg(
        F.count("*").alias("wallets"), *[F.avg(c).alias(c) for c in SHARE_COLUMNS]
    )
    Output(spark, output).note(
        "wallet_segments",
        {"segments": [row.asDict() for row in sorted(summary.collect())]},
    )
    return bytes_as_hex(segmented)


def compute_kind_shares(executions: DataFrame, registry: AddressRegistry) -> DataFrame:
    """Compute the fraction of each wallet's executions in each of the `EXECUTION_KINDS`."""
    kind_expr = f"""CASE WHEN batched THEN 'batch'
                    WHEN destination = wallet THEN 'self'
                    WHEN length(sent) = 0 THEN 'plain'
                    WHEN {has_selector("sent", *TOKEN_SELECTORS)} THEN 'token'
                    ELSE 'other' END"""
    classified = with_steps(
        flag_batches(executions, registry),
        decode_data("sent", "input", "NOT batched") | {"kind": kind_expr},
    )
    share_exprs = [
        F.expr(f"count_if(kind = '{kind}') / count(*) AS {share_col}")
        for kind, share_col in zip(EXECUTION_KINDS, SHARE_COLUMNS)
    ]
    return classified.groupBy("wallet").agg(*share_exprs)


def _fit_centroids(wallet_shares: DataFrame, segments: int) -> list[list[float]]:
    """Return the k-means centroids in sorted order. Wallets with identical shares are fitted as one weighted point."""
    points, metrics = materialize_with_metrics(
        wallet_shares.groupBy(*SHARE_COLUMNS).count(), points=F.count("*")
    )
    if metrics["points"] <= segments:
        return sorted(map(list, points.select(*SHARE_COLUMNS).collect())) or [
            [0.0] * len(SHARE_COLUMNS)
        ]
    vectors = points.select(
        array_to_vector(F.array(*SHARE_COLUMNS)).alias("features"), "count"
    )
    model = KMeans(k=segments, weightCol="count", seed=1, maxIter=20, tol=1e-3).fit(
        vectors
    )
    return sorted(centroid.tolist() for centroid in model.clusterCenters())
