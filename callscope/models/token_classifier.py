"""Classify contracts as tokens or non-tokens from their call patterns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions import replies, tokens
from callscope.functions.sqltext import zero_bytes
from callscope.functions.words import WORD_BYTES, has_selector
from callscope.models.logistic import compute_roc_auc, fit_logistic, held_out
from callscope.operators.columns import bytes_as_hex, with_sql_columns
from callscope.operators.contracts import contract_info
from callscope.plans.inputs import read_calls_with_data
from callscope.session import materialize_with_metrics
from callscope.sources.outputs import Output
from callscope.sources.tables import Tables

_IS_TOKEN_CALL = has_selector("data", *tokens.TOKEN_SELECTORS)
_CALL_KINDS = {
    "transfer": has_selector("data", tokens.TRANSFER_SELECTOR),
    "approve": has_selector("data", tokens.APPROVE_SELECTOR),
    "transfer_from": has_selector("data", tokens.TRANSFER_FROM_SELECTOR),
    "other_function": f"length(data) > 0 AND NOT {_IS_TOKEN_CALL}",
    "no_data": "length(data) = 0",
    "paying": f"value > {zero_bytes(WORD_BYTES)}",
    "batched": "batched",
}
FEATURES = {
    f"{kind}_share": f"count_if({condition}) / count(*)"
    for kind, condition in _CALL_KINDS.items()
} | {
    "any_token_call": f"least(count_if({_IS_TOKEN_CALL}), 1)",
    "log_calls": "ln(count(*))",
    "log_data_bytes": "log1p(coalesce(avg(length(data)), 0))",
}


def learn_token_classifier(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Predict the probability that each called address is a token, so unverified tokens can be filtered too.

    The explorer's contract types are used only as labels. Features are derived from the calls alone.
    """
    tables = Tables(spark, source)
    feature_exprs = [F.expr(f"{expr} AS {name}") for name, expr in FEATURES.items()]
    features_df = read_calls_with_data(tables).groupBy("target").agg(*feature_exprs)
    is_token = f"CASE contract_type WHEN '{replies.TOKEN}' THEN true WHEN '{replies.OTHER_CONTRACT}' THEN false END"
    labels = contract_info(tables.explorer_responses).selectExpr(
        "address AS target", f"{is_token} AS is_token"
    )
    is_training_row = "is_token IS NOT NULL AND NOT held_out"
    targets, metrics = materialize_with_metrics(
        with_sql_columns(
            bytes_as_hex(features_df).join(labels, "target", "left"),
            held_out=held_out("target"),
        ),
        rows=F.expr(f"count_if({is_training_row})"),
        positives=F.expr(f"count_if({is_training_row} AND is_token)"),
    )
    model = fit_logistic(
        targets.filter(is_training_row), list(FEATURES), "is_token", **metrics
    )
    scored = targets.selectExpr(
        "target", "is_token", "held_out", f"{model.score} AS score"
    )
    holdout_metrics = compute_roc_auc(scored.filter("held_out"), "is_token")
    Output(spark, output).note(
        "token_classifier", {"held_out": holdout_metrics, "model": vars(model)}
    )
    return scored
