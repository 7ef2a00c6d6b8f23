"""Detect transactions that deviate from their wallet's historical behavior.

Each anomaly is scored by its surprisal in bits: -log2 of the frequency of that behavior in the wallet's
history. A wallet that always calls new addresses is therefore not flagged for calling another. Baselines
are smoothed with a global prior, so every wallet can be scored, even on its first transaction.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions import tokens, uint256
from callscope.functions.dates import MICROS_PER_HOUR, time_bucket
from callscope.functions.sqltext import zero_bytes
from callscope.functions.words import WORD_BYTES
from callscope.operators.calls import extract_calls_with_data
from callscope.operators.columns import bytes_as_hex, with_sql_columns
from callscope.operators.joins import lookup_join
from callscope.operators.transactions import extract_executions
from callscope.session import (
    materialize,
    materialize_with_metrics,
    stage,
    stage_with_metrics,
)
from callscope.settings import TRAIN_BEFORE, DateLike, parse_date
from callscope.sources.outputs import Output
from callscope.sources.tables import Tables

TIME_BUCKETS_PER_DAY = 6

# Weight of the global prior, as an equivalent number of the wallet's own calls.
PRIOR_CALLS = 2

# Lower bound on the standard deviation of amounts, which are compared on a log10 scale.
MIN_STDDEV = 0.5


def _smoothed_mean(wallet_total: str, wallet_count: str, prior: str) -> str:
    return f"((coalesce({wallet_total}, 0) + {PRIOR_CALLS} * {prior}) / (coalesce({wallet_count}, 0) + {PRIOR_CALLS}))"


_STDDEV = f"greatest(sqrt({_smoothed_mean('amounts * own_variance', 'amounts', 'usual_variance')}), {MIN_STDDEV})"
_Z_SCORE = f"(magnitude - {_smoothed_mean('amounts * own_magnitude', 'amounts', 'usual_magnitude')}) / {_STDDEV}"
_ANOMALY_SCORES = {
    "new_target": f"CASE WHEN is_new_target THEN -log2({_smoothed_mean('targets_called_once', 'history', 'usually_new')}) END",
    "odd_amount": f"CASE WHEN {_Z_SCORE} > 2 THEN pow({_Z_SCORE}, 2) / 2 / ln(2) END",
    "unexpected_delegate_call": f"""
        CASE WHEN delegates AND coalesce(delegated_to_target, 0) = 0
        THEN -log2({_smoothed_mean("delegate_targets", "history", "usually_delegates")}) END""",
    "odd_hour": f"""
        CASE WHEN coalesce(by_day_part[day_part] = 0, usual_day_parts[day_part] < 1 / {TIME_BUCKETS_PER_DAY})
        THEN -log2({_smoothed_mean("0", "transactions", "usual_day_parts[day_part]")}) END""",
}


def detect_unusual_wallet_activity(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    train_before: DateLike = TRAIN_BEFORE,
    min_bits: float = 7.0,
) -> DataFrame:
    """Fit per-wallet baselines on data before `train_before` and score the remaining transactions.

    Return one row per transaction with its most anomalous call, that call's `score` in bits and its `reasons`.
    A transaction is `flagged` if it scores at least `min_bits`, or makes a delegate call from a wallet that
    made none in the training period.
    """
    tables = Tables(spark, source)
    calls = extract_calls_with_data(
        extract_executions(tables.transactions), tables.registry, keep_rejects=True
    )
    features = stage(_extract_call_features(calls))
    is_training = F.col("block_date") < parse_date(train_before, "train_before")
    enriched = _with_baselines(
        features.filter(~is_training),
        features.filter(is_training).filter("target IS NOT NULL"),
    )
    scored = with_sql_columns(
        with_sql_columns(enriched, **_ANOMALY_SCORES),
        score="round("
        + " + ".join(f"coalesce({anomaly}, 0)" for anomaly in _ANOMALY_SCORES)
        + ", 3)",
        reasons="concat_ws(',', "
        + ", ".join(
            f"if({anomaly} > 0, '{anomaly}', NULL)" for anomaly in _ANOMALY_SCORES
        )
        + ")",
    )
    flagged = (F.col("score") >= min_bits) | F.expr(
        "delegates AND coalesce(delegate_targets, 0) = 0"
    )
    most_anomalous = F.max(
        F.struct(flagged.alias("flagged"), "score", "call_number", "target", "reasons")
    ).alias("worst")
    transactions = (
        scored.groupBy("wallet", "tx_hash", "block_time")
        .agg(most_anomalous)
        .select("*", "worst.*")
    )
    transactions, metrics = materialize_with_metrics(
        transactions.select(
            "wallet",
            "tx_hash",
            "block_time",
            "call_number",
            "target",
            "reasons",
            "score",
            "flagged",
        ),
        scored_transactions=F.count("*"),
        flagged_transactions=F.count_if("flagged"),
        **{
            anomaly: F.count_if(F.col("flagged") & F.col("reasons").contains(anomaly))
            for anomaly in _ANOMALY_SCORES
        },
    )
    Output(spark, output).note("unusual_activity", metrics)
    return bytes_as_hex(transactions)


def _extract_call_features(calls: DataFrame) -> DataFrame:
    """Extract per-call features: asset, log10 amount, delegate call flag and time-of-day bucket."""
    is_token_transfer = tokens.is_token_call("data", tokens.TRANSFER_SELECTOR)
    calls_with_amounts = with_sql_columns(
        calls,
        asset=f"if({is_token_transfer}, target, X'')",
        amount=f"if({is_token_transfer}, {tokens.decode_amount('data')}, value)",
    )
    return calls_with_amounts.selectExpr(
        "wallet",
        "tx_hash",
        "block_date",
        "block_time",
        "call_number",
        "target",
        "asset",
        f"CASE WHEN amount > {zero_bytes(WORD_BYTES)} THEN log10(double({uint256.to_decimal_string('amount')})) END AS magnitude",
        "coalesce(if(batched, operation = X'01', operation > X'00'), false) AS delegates",
        f"int(pmod({time_bucket('block_time', 24 // TIME_BUCKETS_PER_DAY * MICROS_PER_HOUR)}, {TIME_BUCKETS_PER_DAY})) AS day_part",
    )


def _with_baselines(scoring_calls: DataFrame, training_calls: DataFrame) -> DataFrame:
    """Join `scoring_calls` to the per-wallet and global baselines computed from `training_calls`."""
    by_target = materialize(
        training_calls.groupBy("wallet", "target").agg(
            F.count("*").alias("to_target"),
            F.count_if("delegates").alias("delegated_to_target"),
            *[
                F.expr(
                    f"count_if(call_number <= 1 AND day_part = {bucket}) AS part_{bucket}"
                )
                for bucket in range(TIME_BUCKETS_PER_DAY)
            ],
        )
    )
    bucket_sums = [f"sum(part_{bucket})" for bucket in range(TIME_BUCKETS_PER_DAY)]
    by_wallet = by_target.groupBy("wallet").agg(
        F.sum("to_target").alias("history"),
        F.expr("count_if(to_target = 1) AS targets_called_once"),
        F.expr("count_if(delegated_to_target > 0) AS delegate_targets"),
        F.expr(f"array({', '.join(bucket_sums)}) AS by_day_part"),
        F.expr(f"{' + '.join(bucket_sums)} AS transactions"),
    )
    bucket_shares = [
        _smoothed_global_share(
            f"by_day_part[{bucket}]", "transactions", TIME_BUCKETS_PER_DAY
        )
        for bucket in range(TIME_BUCKETS_PER_DAY)
    ]
    by_wallet, global_priors = stage_with_metrics(
        by_wallet,
        usually_new=_smoothed_global_share("targets_called_once", "history", 2),
        usually_delegates=_smoothed_global_share("delegate_targets", "history", 2),
        usual_day_parts=F.array(*bucket_shares),
    )
    amounts = training_calls.filter("magnitude IS NOT NULL")
    moments = F.avg("magnitude"), F.var_pop("magnitude")
    wallet_asset_stats = amounts.groupBy("wallet", "asset").agg(F.count("*"), *moments)
    asset_stats = (
        amounts.groupBy("asset")
        .agg(*moments)
        .toDF("asset", "usual_magnitude", "usual_variance")
    )
    global_mean, global_variance = amounts.agg(*moments).first()

    enriched = lookup_join(scoring_calls, by_wallet, "wallet")
    enriched = lookup_join(
        enriched,
        by_target.select("wallet", "target", "to_target", "delegated_to_target"),
        ["wallet", "target"],
    )
    wallet_asset_stats = wallet_asset_stats.toDF(
        "wallet", "asset", "amounts", "own_magnitude", "own_variance"
    )
    return lookup_join(
        lookup_join(enriched, wallet_asset_stats, ["wallet", "asset"]),
        asset_stats,
        "asset",
    ).withColumns(
        {
            "is_new_target": F.expr("target IS NOT NULL AND to_target IS NULL"),
            "usual_magnitude": F.coalesce("usual_magnitude", F.lit(global_mean)),
            "usual_variance": F.coalesce("usual_variance", F.lit(global_variance)),
            **{name: F.lit(share) for name, share in global_priors.items()},
        }
    )


def _smoothed_global_share(
    numerator: str, denominator: str, num_outcomes: int
) -> Column:
    """Return an aggregate for a share across all wallets, with Laplace smoothing so it is never 0."""
    return F.expr(
        f"(coalesce(sum({numerator}), 0) + 1) / (coalesce(sum({denominator}), 0) + {num_outcomes})"
    )
