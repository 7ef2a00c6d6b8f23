"""Tests for model quality on holdout data, data leakage, and handling of malformed or empty input."""

import json
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from callscope.crosscheck import build_duckdb_sql
from callscope.models import recommender
from callscope.models.failure_risk import predict_transaction_failure
from callscope.models.protocol_assignment import (
    learn_protocol_assignment,
    predict_protocols,
)
from callscope.models.recommender import recommend_protocols
from callscope.models.segments import SHARE_COLUMNS, cluster_wallets
from callscope.models.token_classifier import learn_token_classifier
from callscope.models.unusual_activity import detect_unusual_wallet_activity
from callscope.sources.schemas import SOURCE_TABLES
from tests import builders as build
from tests.builders import address, exec_input, text, transaction
from tests.comparing import assert_same_rows, query_duckdb, rows_of

CUTOFF_DATE = date(2025, 6, 1)


@pytest.fixture
def large(data_dir):
    return str(data_dir / "sf0.1")


def read_json_output(output_dir, name):
    return json.loads((output_dir / f"{name}.json").read_text())


def compute_roc_auc(rows):
    predictions = pd.DataFrame(rows, columns=["label", "score"])
    positive_ranks = predictions.score.rank()[predictions.label]
    return (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(predictions) - len(positive_ranks)
    )


def split_protocol_usage(source):
    """Return each wallet's protocols before the cutoff date (train) and on or after it (test)."""
    sql = f"""SELECT DISTINCT wallet, protocol, block_date
              FROM ({build_duckdb_sql("calls")}) JOIN ({build_duckdb_sql("memberships")}) USING (target)"""
    train, test = defaultdict(set), defaultdict(set)
    for wallet, protocol, day in rows_of(query_duckdb(source, sql)):
        (train if day < CUTOFF_DATE else test)[wallet].add(protocol)
    return train, test


def test_token_classifier_meets_holdout_auc_threshold(spark, large, tmp_path):
    holdout_df = learn_token_classifier(spark, large, tmp_path).where(
        "held_out AND is_token IS NOT NULL"
    )
    auc = compute_roc_auc(rows_of(holdout_df, "is_token", "score"))
    assert auc >= 0.8
    assert read_json_output(tmp_path, "token_classifier")["held_out"][
        "auc"
    ] == pytest.approx(auc)


def test_protocol_assignment_meets_holdout_accuracy_threshold(spark, large, tmp_path):
    holdout_df = learn_protocol_assignment(spark, large, tmp_path).where(
        "held_out AND known_protocol IS NOT NULL"
    )
    correct = [
        actual == predicted
        for actual, predicted in rows_of(
            holdout_df, "known_protocol", "suggested_protocol"
        )
    ]
    assert sum(correct) >= 0.45 * len(correct) > 45
    assert read_json_output(tmp_path, "protocol_assignment")["held_out"][
        "accuracy"
    ] == pytest.approx(sum(correct) / len(correct))


def test_low_precision_rules_contribute_to_prediction(spark):
    rules = [("name", "A", 0.11), ("other", "C", 0.9), ("rare", "D", 0.01)] + [
        (trait, "B", 0.09) for trait in "xyz"
    ]
    contract_traits = {
        "outvoted": ["name", "x", "y", "z"],
        "settled": ["other", "x"],
        "faint": ["rare"],
        "narrow": ["name", "x"],
    }
    traits_df = spark.createDataFrame(
        [(name, trait) for name in contract_traits for trait in contract_traits[name]],
        ["address", "trait"],
    )
    predictions_df = predict_protocols(
        traits_df, spark.createDataFrame(rules, ["trait", "protocol", "precision"])
    )
    assert rows_of(predictions_df.select("address", "best.protocol")) == [
        ("faint", "D"),
        ("narrow", "A"),
        ("outvoted", "B"),
        ("settled", "C"),
    ]


def find_best_rules_by_search(spark, contract_traits, rules):
    traits_df = spark.createDataFrame(
        [(name, trait) for name in contract_traits for trait in contract_traits[name]],
        ["address", "trait"],
    )
    predictions_df = predict_protocols(
        traits_df, spark.createDataFrame(rules, ["trait", "protocol", "precision"])
    )
    return rows_of(predictions_df.select("address", "best.precision", "best.protocol"))


def find_best_rules_by_brute_force(contract_traits, rules):
    best_rules = []
    for name, traits in contract_traits.items():
        precisions = defaultdict(list)
        for trait, protocol, precision in rules:
            if trait in traits:
                precisions[protocol].append(precision)
        candidates = [
            (round(sum(p**4 for p in values), 14), max(values), protocol)
            for protocol, values in precisions.items()
        ]
        if candidates:
            best_rules.append((name, *max(candidates)[1:]))
    return sorted(best_rules)


def test_common_traits_do_not_cause_join_explosion(spark, monkeypatch):
    size = 400
    dataframe_cls = type(spark.range(0))
    join_row_counts = []
    original_join = dataframe_cls.join

    def spy_join(*args, **kwargs):
        joined_df = original_join(*args, **kwargs)
        join_row_counts.append(joined_df.count())
        return joined_df

    rules = [("even", f"P{i}", 1 / (size + 1)) for i in range(size)]
    rules += [("falling", f"P{i}", 0.08 / (i + 1)) for i in range(size)]
    rules += [(f"own {i}", f"P{i}", 0.001) for i in range(size)]
    contract_traits = {
        str(i): ["even", f"own {i}"] + ["falling"] * (i % 2) for i in range(size)
    }
    contract_traits |= {f"clone {i}": ["even"] for i in range(size)}
    monkeypatch.setattr(dataframe_cls, "join", spy_join)
    assert find_best_rules_by_search(
        spark, contract_traits, rules
    ) == find_best_rules_by_brute_force(contract_traits, rules)
    assert max(join_row_counts) <= 10 * size


def test_rule_search_matches_brute_force_for_low_ranked_tied_and_low_precision_rules(
    spark,
):
    rng = random.Random(7)
    protocols = [f"P{i}" for i in range(120)]
    precision_levels = [
        (0.008,),
        (0.004, 0.005),
        (0.001, 0.002, 0.008),
        (1e-5, 2e-4, 3e-4),
    ] * 4
    rules = [
        (str(trait), protocol, rng.choice(precisions))
        for trait, precisions in enumerate(precision_levels)
        for protocol in rng.sample(protocols, rng.choice((1, 2, 9, 40, 100)))
    ]
    contract_traits = {
        str(i): [str(trait) for trait in rng.sample(range(18), rng.randint(1, 6))]
        for i in range(300)
    }
    rules += [(trait, f"{trait}{i}", 0.011) for trait in "xy" for i in range(70)]
    rules += [(trait, "last in both", 0.01) for trait in "xy"]
    contract_traits |= {"deep": ["x", "y"], "tied": ["x"], "no rule": ["z"]}
    actual = find_best_rules_by_search(spark, contract_traits, rules)
    assert actual == find_best_rules_by_brute_force(contract_traits, rules)
    assert actual[-2:] == [("deep", 0.01, "last in both"), ("tied", 0.011, "x9")]


def test_recommendations_match_brute_force_with_small_search_depth(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(recommender, "_DEPTH", 4)
    call_counts = np.random.default_rng(12).poisson(
        np.outer(np.linspace(0.2, 3, 40), np.linspace(0.1, 0.6, 45))
    )
    calls = [
        (wallet, target)
        for (wallet, target), count in np.ndenumerate(call_counts)
        for _ in range(count)
    ]
    source = build.write_source(
        tmp_path,
        wallet_transactions=[
            build.call(address(wallet), address(100 + target), "2025-01-01")
            for wallet, target in calls
        ],
        protocol_contracts=[
            {"address": text(address(100 + i)), "protocol": str(i)} for i in range(45)
        ],
    )
    used = call_counts > 0
    weights = np.sqrt(call_counts) / np.sqrt(call_counts).sum(axis=1, keepdims=True)
    cooccurrence = (
        weights.T @ (used / np.sqrt(used.sum(axis=1, keepdims=True))) * (1 - np.eye(45))
    )
    scores = weights @ (
        cooccurrence / (cooccurrence.sum(axis=1, keepdims=True) + recommender.SHRINKAGE)
    )
    expected = [
        score
        for wallet_scores, used_mask in zip(scores, used)
        for score in sorted(wallet_scores[~used_mask], reverse=True)[:5]
    ]
    assert [
        row[-1] for row in rows_of(recommend_protocols(spark, source))
    ] == pytest.approx(expected, abs=2e-6)


def test_failure_model_meets_holdout_auc_threshold(spark, large, tmp_path):
    auc = compute_roc_auc(
        rows_of(predict_transaction_failure(spark, large, tmp_path), "failed", "score")
    )
    assert auc >= 0.62
    assert read_json_output(tmp_path, "failure_model")["later_rows"][
        "auc"
    ] == pytest.approx(auc)


def test_recommendations_outperform_popularity_baseline(spark, large, tmp_path):
    train, test = split_protocol_usage(large)
    wallet_counts = Counter(protocol for used in train.values() for protocol in used)
    popular = sorted(
        wallet_counts, key=lambda protocol: (-wallet_counts[protocol], protocol)
    )
    new_protocols = {
        wallet: test[wallet] - used
        for wallet, used in train.items()
        if test[wallet] - used
    }
    recommended = rows_of(
        recommend_protocols(spark, large, tmp_path), "wallet", "protocol"
    )
    hits = len(
        {
            wallet
            for wallet, protocol in recommended
            if protocol in new_protocols.get(wallet, ())
        }
    )
    baseline_hits = sum(
        bool(
            new_protocols[wallet]
            & set([p for p in popular if p not in train[wallet]][:5])
        )
        for wallet in new_protocols
    )
    assert hits > baseline_hits
    assert read_json_output(tmp_path, "recommendations") == pytest.approx(
        {
            "test_wallets": len(new_protocols),
            "hit_rate": hits / len(new_protocols),
            "most_used_hit_rate": baseline_hits / len(new_protocols),
        }
    )


def test_every_training_wallet_gets_top_k_unused_protocols(spark, any_source):
    train, _ = split_protocol_usage(any_source)
    known_protocols = set().union(*train.values())
    recommendations = defaultdict(list)
    for wallet, *entry in rows_of(recommend_protocols(spark, any_source)):
        recommendations[wallet].append(entry)
    assert recommendations.keys() == {
        wallet for wallet, used in train.items() if known_protocols - used
    }
    for wallet, entries in recommendations.items():
        ranks, protocols, scores = zip(*entries)
        assert list(ranks) == list(
            range(1, min(5, len(known_protocols - train[wallet])) + 1)
        )
        assert len(set(protocols) & (known_protocols - train[wallet])) == len(ranks)
        assert list(scores) == sorted(scores, reverse=True)


def test_segments_explain_at_least_half_of_variance(spark, large, tmp_path):
    wallets = cluster_wallets(spark, large, tmp_path).toArrow().to_pandas()
    shares = wallets[list(SHARE_COLUMNS)]
    inertia = (
        ((shares - shares.groupby(wallets.segment).transform("mean")) ** 2).sum().sum()
    )
    assert inertia <= ((shares - shares.mean()) ** 2).sum().sum() / 2
    assert wallets.groupby(list(SHARE_COLUMNS)).segment.nunique().max() == 1
    sizes = {
        entry["segment"]: entry["wallets"]
        for entry in read_json_output(tmp_path, "wallet_segments")["segments"]
    }
    assert sizes == Counter(wallets.segment) and sorted(sizes) == [0, 1, 2, 3, 4]


def test_transactions_are_assigned_first_matching_category(spark, tmp_path):
    wallet, target = address(1), address(2)
    inputs = [
        exec_input(build.BATCHER),
        exec_input(wallet, build.TRANSFER),
        exec_input(build.ZERO),
        exec_input(target),
    ]
    inputs += [
        exec_input(target, build.APPROVE),
        exec_input(target, b"abc"),
        exec_input(target)[:99],
        exec_input(target, b"abcd"),
    ]
    source = build.write_source(
        tmp_path,
        wallet_transactions=[transaction(wallet, calldata) for calldata in inputs],
    )
    assert rows_of(cluster_wallets(spark, source)) == [
        (text(wallet), 1 / 8, 1 / 8, 2 / 8, 1 / 8, 3 / 8, 0)
    ]


def is_held_out(row):
    return (row["address"] or "").endswith(("0", "1", "2", "3"))


@pytest.mark.parametrize(
    ("job", "table", "is_unseen", "change", "learned"),
    [
        (
            learn_protocol_assignment,
            "protocol_contracts",
            is_held_out,
            {"protocol": "leak"},
            ("address", "suggested_protocol", "confidence"),
        ),
        (
            predict_transaction_failure,
            "wallet_transactions",
            lambda row: row["block_date"] >= CUTOFF_DATE and row["success"],
            {"success": False},
            ("tx_hash", "destination", "score"),
        ),
        (
            recommend_protocols,
            "wallet_transactions",
            lambda row: row["block_date"] >= CUTOFF_DATE,
            {"address": address(1)},
            ("wallet", "rank", "protocol", "score"),
        ),
    ],
)
def test_holdout_rows_do_not_leak_into_training(
    spark, data_dir, tmp_path, job, table, is_unseen, change, learned
):
    tables = {
        name: build.read_rows(data_dir / "sf0.001", name) for name in SOURCE_TABLES
    }
    modified_tables = tables | {
        table: [row | change if is_unseen(row) else row for row in tables[table]]
    }
    assert modified_tables != tables
    expected = rows_of(job(spark, str(data_dir / "sf0.001")), *learned)
    assert_same_rows(
        rows_of(job(spark, build.write_source(tmp_path, **modified_tables)), *learned),
        expected,
    )


def test_holdout_labels_do_not_leak_into_token_classifier(spark, tmp_path):
    calls, responses = [], []
    for i in range(16, 400):
        in_holdout = i % 16 < 4
        receives_transfers = i % 2 == 0
        if in_holdout or i < 32:
            calls.append(
                transaction(
                    address(1),
                    exec_input(
                        address(i), build.TRANSFER if receives_transfers else b"swap"
                    ),
                )
            )
            responses.append(
                build.lookup(
                    address(i),
                    body=build.explorer_response(
                        abi_text=(
                            build.TOKEN_ABI
                            if receives_transfers != in_holdout
                            else "[]"
                        )
                    ),
                )
            )
    predictions_df = learn_token_classifier(
        spark,
        build.write_source(
            tmp_path, wallet_transactions=calls, explorer_responses=responses
        ),
    )
    assert (
        compute_roc_auc(
            rows_of(predictions_df.where("NOT held_out"), "is_token", "score")
        )
        == 1
    )
    assert (
        compute_roc_auc(rows_of(predictions_df.where("held_out"), "is_token", "score"))
        == 0
    )


def test_flags_only_deviations_from_wallet_history(spark, tmp_path):
    rng, (payroll_wallet, varied_target_wallet, new_wallet), payee = (
        random.Random(10),
        map(address, (1, 2, 3)),
        address(0x100),
    )
    history = []
    for day in range(300):
        timestamp = build.moment("2024-08-01 10:00") + timedelta(days=day)
        history.append(
            transaction(
                payroll_wallet,
                exec_input(payee, value=rng.randrange(10**17, 10**18)),
                timestamp,
            )
        )
        history.append(
            transaction(
                varied_target_wallet, exec_input(address(0x1000 + day)), timestamp
            )
        )
    anomalies = {
        "odd_amount": transaction(
            payroll_wallet, exec_input(payee, value=10**22), "2025-06-02 10:00"
        ),
        "new_target": transaction(
            payroll_wallet, exec_input(address(0x666)), "2025-06-03 10:00"
        ),
        "unexpected_delegate_call": transaction(
            payroll_wallet,
            build.batch_input(build.record(payee, operation=1)),
            "2025-06-04 10:00",
        ),
        "new_target,unexpected_delegate_call": transaction(
            new_wallet, exec_input(payee, operation=1), "2025-06-04 10"
        ),
        "odd_hour": transaction(
            payroll_wallet, exec_input(payee, value=10**17), "2025-06-05 03:00"
        ),
    }
    normal_rows = [
        transaction(
            payroll_wallet, exec_input(payee, value=10**18), "2025-06-06 10:00"
        ),
        transaction(
            varied_target_wallet, exec_input(address(0x777)), "2025-06-06 10:00"
        ),
        transaction(address(4), exec_input(payee, value=10**18), "2025-06-06 10:00"),
        transaction(payroll_wallet, build.batch_input(b"stub"), "2025-06-06 10:00"),
    ]
    scored_df = detect_unusual_wallet_activity(
        spark,
        build.write_source(
            tmp_path, wallet_transactions=[*history, *anomalies.values(), *normal_rows]
        ),
    )
    assert rows_of(scored_df, "tx_hash") == sorted(
        (text(row["tx_hash"]),) for row in [*anomalies.values(), *normal_rows]
    )
    assert rows_of(scored_df.where("flagged"), "reasons", "tx_hash") == sorted(
        (reason, text(row["tx_hash"])) for reason, row in anomalies.items()
    )


@pytest.mark.parametrize(
    ("job", "is_valid"),
    [
        (learn_token_classifier, "score BETWEEN 0 AND 1"),
        (
            learn_protocol_assignment,
            "confidence BETWEEN 0 AND 1 AND suggested_protocol IS NOT NULL",
        ),
        (predict_transaction_failure, "score BETWEEN 0 AND 1"),
        (cluster_wallets, "segment BETWEEN 0 AND 4"),
        (
            detect_unusual_wallet_activity,
            "score >= 0 AND if(flagged, reasons <> '', score < 7)",
        ),
    ],
)
def test_models_handle_malformed_rows_and_empty_tables(
    spark, hostile_source, empty_source, job, is_valid
):
    assert set(rows_of(job(spark, hostile_source).selectExpr(is_valid))) == {(True,)}
    assert job(spark, empty_source).count() == 0
