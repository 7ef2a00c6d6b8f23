"""Logistic regression on feature columns, and ROC AUC evaluation."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.operators.ordering import SortedSlices


def held_out(address: str) -> str:
    """Return a SQL predicate that checks whether a hex address is in the 25% holdout set."""
    return f"right({address}, 1) IN ('0', '1', '2', '3')"


@dataclass(frozen=True)
class LogisticModel:
    intercept: float
    weights: dict[str, float]

    @property
    def score(self) -> str:
        """The predicted probability as a SQL expression over the feature columns."""
        terms = [
            f"{self.intercept!r}D",
            *[f"{weight!r}D * {name}" for name, weight in self.weights.items()],
        ]
        return f"1 / (1 + exp(-({' + '.join(terms)})))"


def fit_logistic(
    training: DataFrame,
    feature_cols: Sequence[str],
    label: str,
    rows: int,
    positives: int,
) -> LogisticModel:
    """Fit a model for the boolean column `label`. Fall back to the smoothed base rate if either class is missing."""
    if not 0 < positives < rows:
        return LogisticModel(log((positives + 1) / (rows - positives + 1)), {})
    examples = training.select(
        array_to_vector(
            F.array(*[F.col(name).cast("double") for name in feature_cols])
        ).alias("features"),
        F.col(label).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(examples)
    return LogisticModel(
        model.intercept, dict(zip(feature_cols, model.coefficients.toArray().tolist()))
    )


def compute_roc_auc(scored: DataFrame, label: str) -> dict:
    """Return `positives`, `negatives` and the exact `auc` of column `score`. `auc` is None if a class is missing."""
    counts_by_score = scored.groupBy("score").agg(
        F.count_if(label).alias("ones"), F.count_if(~F.col(label)).alias("zeros")
    )
    cumulative_counts = (
        SortedSlices(counts_by_score, [], ["score"]).sum_before("beaten", "zeros").rows
    )
    return (
        cumulative_counts.selectExpr(
            "coalesce(sum(ones), 0) AS positives",
            "coalesce(sum(zeros), 0) AS negatives",
            "try_divide(sum(ones * (beaten + zeros / 2)), double(sum(ones)) * sum(zeros)) AS auc",
        )
        .first()
        .asDict()
    )
