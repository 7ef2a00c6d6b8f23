"""Predict the probability that a transaction fails, using a model trained on earlier transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions import exec_calls
from callscope.functions.sqltext import zero_bytes
from callscope.functions.words import WORD_BYTES, bytes_at
from callscope.models.logistic import compute_roc_auc, fit_logistic
from callscope.operators.columns import bytes_as_hex, with_steps
from callscope.operators.joins import lookup_join
from callscope.operators.transactions import (
    HAS_DESTINATION,
    IS_EXEC_METHOD,
    extract_destination,
)
from callscope.session import materialize, stage_with_metrics
from callscope.settings import TRAIN_BEFORE, DateLike, parse_date
from callscope.sources.outputs import Output
from callscope.sources.tables import Tables

NUM_FOLDS = 5

# Smoothing weight: a key's own failure rate outweighs the global rate beyond this many transactions.
PRIOR_ROWS = 30

_HISTORY_KEYS = ("wallet", "destination", "function")
_CALLDATA_FEATURES = {
    "log_bytes": "ln(length(input))",
    "delegates": f"int({exec_calls.decode_operation('input')} > X'00')",
    "pays": f"int(data IS NOT NULL AND {exec_calls.decode_value('input')} > {zero_bytes(WORD_BYTES)})",
    "damaged": "int(data IS NULL)",
}


def predict_transaction_failure(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    train_before: DateLike = TRAIN_BEFORE,
) -> DataFrame:
    """Train on transactions before `train_before` and predict the failure probability of the remaining ones.

    Features are calldata properties and the historical failure rates of the wallet, destination and function.
    Outcomes on or after the cutoff are used only for evaluation.
    """
    transactions = Tables(spark, source).transactions.filter(
        f"{IS_EXEC_METHOD} AND success IS NOT NULL AND {HAS_DESTINATION}"
    )
    examples = with_steps(
        extract_destination(transactions), exec_calls.decode_data("data", "input")
    ).selectExpr(
        "wallet",
        "tx_hash",
        "destination",
        f"coalesce({bytes_at('data', 0, 4)}, X'') AS function",
        "NOT success AS failed",
        f"""CASE WHEN block_date < DATE'{parse_date(train_before, "train_before")}'
            THEN pmod(hash(tx_hash), {NUM_FOLDS}) END AS fold""",
        *[f"{expr} AS {name}" for name, expr in _CALLDATA_FEATURES.items()],
    )
    examples, metrics = stage_with_metrics(
        examples,
        rows=F.count("fold"),
        positives=F.expr("count_if(failed AND fold IS NOT NULL)"),
    )
    base_rate = (metrics["positives"] + 1) / (metrics["rows"] + 2)

    features_df = examples
    for key in _HISTORY_KEYS:
        features_df = _with_target_encoding(
            features_df, examples.filter("fold IS NOT NULL"), key, base_rate
        )
    features_df = materialize(features_df)
    feature_cols = [*_CALLDATA_FEATURES, *[f"{key}_risk" for key in _HISTORY_KEYS]]
    model = fit_logistic(
        features_df.filter("fold IS NOT NULL"), feature_cols, "failed", **metrics
    )

    scored = features_df.filter("fold IS NULL").selectExpr(
        "wallet", "tx_hash", "destination", "failed", f"{model.score} AS score"
    )
    Output(spark, output).note(
        "failure_model",
        {"later_rows": compute_roc_auc(scored, "failed"), "model": vars(model)},
    )
    return bytes_as_hex(scored)


def _with_target_encoding(
    df: DataFrame, training: DataFrame, key: str, base_rate: float
) -> DataFrame:
    """Add `<key>_risk`: the log of the key's smoothed failure rate in the training set.

    Training rows are encoded out-of-fold to prevent target leakage.
    """

    def counts_by_fold(condition: str) -> str:
        out_of_fold_counts = [
            f"count_if({condition} AND fold <> {fold})" for fold in range(NUM_FOLDS)
        ]
        return f"array({', '.join(out_of_fold_counts)}, count_if({condition}))"

    key_stats = training.groupBy(key).agg(
        F.expr(counts_by_fold("failed")).alias("failures"),
        F.expr(counts_by_fold("true")).alias("tries"),
    )
    fold_index = f"coalesce(fold, {NUM_FOLDS})"
    failure_count = f"coalesce(failures[{fold_index}], 0)"
    total_count = f"coalesce(tries[{fold_index}], 0)"
    smoothed_rate = f"({failure_count} + {PRIOR_ROWS * base_rate!r}D) / ({total_count} + {PRIOR_ROWS})"
    return lookup_join(df, key_stats, key).selectExpr(
        *df.columns, f"ln({smoothed_rate}) AS {key}_risk"
    )
