"""Resample a corpus to target weights using iterative proportional fitting (raking).

Documents with the same category in every dimension, such as source, language and topic, form a stratum (`cell`).
The per-cell sampling rates are scaled to each dimension's token targets in turn until they converge. Each
document is then sampled at its cell's rate.
"""

import logging
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.errors import SettingError
from callscope.llm.corpus import deterministic_rand, row_key
from callscope.llm.topics import train_topic_model
from callscope.operators.joins import lookup_join
from callscope.session import stage, stage_with_metrics

# Per-category weights, or an exponent applied to the current token shares: 1 preserves them, 0 makes them uniform.
Target = Mapping[str | int | None, float] | float

TARGETS: Mapping[str, Target] = {"source": 0.7, "lang": 0.7, "topic": 0.5}
BUDGET_SHARE = 0.6
MAX_SWEEPS = 100
TOLERANCE = 1e-6
MAX_LOCAL_STRATA = 200_000

log = logging.getLogger(__name__)


def mix_documents(
    documents: DataFrame,
    targets: Mapping[str, Target] = TARGETS,
    budget_share: float = BUDGET_SHARE,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Sample documents to match the token `targets`, returning `row` (a struct), `topic`, `n_tokens` and `rate`.

    Keys of `targets` are columns of `documents`, or `topic`, which is always derived from `text` and `lang`. Each
    row is sampled `rate` times on average using a hash of its id, text and `seed`, so duplicate rows are sampled
    together. Rows with no tokens have zero weight but are still sampled at their cell's rate. Extra columns are
    preserved in the struct, and empty input gives empty output. See `calibrate_sampling_rates` for other parameters.
    """
    annotated_df = documents.select(
        row_key(), F.struct("*").alias("row"), train_topic_model(documents).describe()
    )
    annotated_df = stage(
        annotated_df.toDF("row_key", "row", "described").select(
            "row_key", "row", "described.*"
        )
    )
    categories = [
        F.col("topic") if name == "topic" else F.col("row")[name] for name in targets
    ]
    annotated_df = annotated_df.withColumn("cell", stratum_key(*categories))
    rates_df = calibrate_sampling_rates(
        annotated_df, list(targets.values()), budget_share, max_epochs
    )
    num_copies = F.floor(
        F.col("rate") + deterministic_rand("row_key", F.lit(seed))
    ).cast("int")
    joined_df = lookup_join(annotated_df, rates_df.select("cell", "rate"), "cell")
    return joined_df.select(
        "row",
        "topic",
        "n_tokens",
        F.explode(F.array_repeat("rate", num_copies)).alias("rate"),
    )


def stratum_key(*categories: Column) -> Column:
    """Build a row's stratum key as an array of category strings, treating null as the empty string."""
    return F.array(
        *[F.coalesce(category.cast("string"), F.lit("")) for category in categories]
    )


def calibrate_sampling_rates(
    rows: DataFrame,
    targets: list[Target],
    budget_share: float = BUDGET_SHARE,
    max_epochs: float = 1.0,
    max_local_cells: int = MAX_LOCAL_STRATA,
) -> DataFrame:
    """Compute the total `tokens` and sampling `rate` per `cell` from the `cell` and `n_tokens` columns.

    The sample aims for `budget_share` of all tokens, distributed according to each dimension's target. Categories
    missing from a weight mapping get a rate of 0. Rates are capped at `max_epochs`, so a small category may miss
    its target, in which case the shortfall is logged.

    Raking runs on the driver for up to `max_local_cells` cells. Above that, the same algorithm runs as Spark jobs.
    """
    weights = [
        weight
        for target in targets
        if isinstance(target, Mapping)
        for weight in target.values()
    ]
    if not targets or min(budget_share, max_epochs) <= 0 or min(weights, default=0) < 0:
        raise SettingError(
            "mixing needs a target, a positive budget and epochs, and no negative weight"
        )
    cells = rows.groupBy("cell").agg(
        F.expr("double(coalesce(sum(n_tokens), 0)) AS tokens")
    )
    cells, totals = stage_with_metrics(
        cells, cells=F.count("*"), tokens=F.sum("tokens")
    )
    budget = budget_share * (totals["tokens"] or 0)
    cells = _with_token_targets(cells, targets, budget, max_epochs).withColumn(
        "rate", F.lit(1.0)
    )
    rake = _rake_in_memory if totals["cells"] <= max_local_cells else _rake_in_spark
    rates_df, metrics = stage_with_metrics(
        rake(cells, len(targets), max_epochs), tokens=F.expr("sum(tokens * rate)")
    )
    if budget and metrics["tokens"] < 0.99 * budget:
        log.warning(
            "the targets allow only %.0f of %.0f tokens", metrics["tokens"], budget
        )
    return rates_df


def _with_token_targets(
    cells: DataFrame, targets: list[Target], budget: float, max_epochs: float
) -> DataFrame:
    """Add the cell's category (`category_<i>`) and that category's token target (`goal_<i>`) for each dimension."""
    margins = cells.selectExpr(
        "posexplode(cell) AS (dimension, category)", "tokens"
    ).groupBy("dimension", "category")
    margins = margins.agg(F.sum("tokens").alias("tokens"))
    margins = margins.withColumn(
        "weight", F.get(F.array(*map(_category_weight, targets)), "dimension")
    )
    total_exprs = {
        f"total_{i}": F.expr(f"sum(if(dimension = {i}, weight, 0))")
        for i in range(len(targets))
    }
    margins, totals = stage_with_metrics(margins, **total_exprs)
    for i in range(len(targets)):
        target = F.least(
            F.col("weight") * budget / (totals[f"total_{i}"] or 1),
            F.col("tokens") * max_epochs,
        )
        targets_df = (
            margins.filter(f"dimension = {i}")
            .select("category", target)
            .toDF(f"category_{i}", f"goal_{i}")
        )
        cells = lookup_join(
            cells.withColumn(f"category_{i}", F.col("cell")[i]),
            targets_df,
            f"category_{i}",
        )
    return cells


def _category_weight(target: Target) -> Column:
    if isinstance(target, Mapping):
        names = F.lit(["" if name is None else str(name) for name in target]).cast(
            "array<string>"
        )
        weights = F.map_from_arrays(
            names,
            F.lit([float(weight) for weight in target.values()]).cast("array<double>"),
        )
        weight = F.try_element_at(weights, F.col("category"))
    else:
        weight = F.pow("tokens", float(target))
    return F.coalesce(F.when(F.col("tokens") > 0, weight), F.lit(0.0))


def _rake_in_memory(cells: DataFrame, dimensions: int, max_epochs: float) -> DataFrame:
    table = cells.toArrow().sort_by(
        [(f"category_{i}", "ascending") for i in range(dimensions)]
    )
    tokens = table["tokens"].to_numpy()
    rate = table["rate"].to_numpy()
    categories = [
        np.unique(table[f"category_{i}"].to_numpy(), return_inverse=True)[1]
        for i in range(dimensions)
    ]
    for _ in range(MAX_SWEEPS):
        prev_rate = rate
        for i, category_ids in enumerate(categories):
            actual = np.bincount(category_ids, tokens * rate)[category_ids]
            target = table[f"goal_{i}"].to_numpy()
            rate = np.minimum(
                rate
                * np.divide(target, actual, out=np.zeros(len(rate)), where=actual > 0),
                max_epochs,
            )
        if np.abs(rate - prev_rate).max(initial=0) < TOLERANCE:
            break
    rates_table = pa.table({"cell": table["cell"], "tokens": tokens, "rate": rate})
    return cells.sparkSession.createDataFrame(
        rates_table, "cell ARRAY<STRING>, tokens DOUBLE, rate DOUBLE"
    )


def _rake_in_spark(cells: DataFrame, dimensions: int, max_epochs: float) -> DataFrame:
    for _ in range(MAX_SWEEPS):
        cells = cells.withColumn("earlier", F.col("rate"))
        for i in range(dimensions):
            totals_df = cells.groupBy(f"category_{i}").agg(
                F.expr("sum(tokens * rate) AS reached")
            )
            rate = F.least(
                F.expr(f"rate * coalesce(try_divide(goal_{i}, reached), 0)"),
                F.lit(float(max_epochs)),
            )
            scaled_df = (
                lookup_join(cells, totals_df, f"category_{i}")
                .withColumn("rate", rate)
                .drop("reached")
            )
            cells, metrics = stage_with_metrics(
                scaled_df, moved=F.expr("max(abs(rate - earlier))")
            )
        if metrics["moved"] < TOLERANCE:
            break
    return cells.select("cell", "tokens", "rate")
