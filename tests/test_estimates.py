"""Tests that estimates stay within their error bounds, including when the sketches are too small to be exact."""

from collections import Counter, defaultdict

import pytest

from callscope.crosscheck import build_duckdb_sql
from callscope.operators import sketches
from callscope.plans import estimates
from tests.comparing import query_duckdb, rows_of


def query_exact_rows(source, query_name, *columns):
    return rows_of(query_duckdb(source, build_duckdb_sql(query_name)), *columns)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def assert_heavy_hitter_bounds(heavy_hitters, exact_counts: Counter):
    total = exact_counts.total()
    assert {
        target for target, calls in exact_counts.items() if calls >= 0.002 * total
    } <= {row[0] for row in heavy_hitters}
    for target, estimate, total_calls in heavy_hitters:
        assert total_calls == total
        assert exact_counts[target] >= 0.001 * total
        assert abs(estimate - exact_counts[target]) <= 0.001 * total


def test_approx_unique_wallets_within_tolerance(spark, any_source):
    expected = query_exact_rows(
        any_source,
        "outside_stats",
        "destination_contract",
        "interaction_count",
        "unique_safe_wallets",
    )
    assert rows_of(estimates.approx_unique_wallets(spark, any_source)) == [
        (*row[:2], approx_count(row[2])) for row in expected
    ]


def test_high_cardinality_estimate_ignores_row_order_and_duplicates(spark):
    df = spark.range(0, 200_000, 1, 1).selectExpr(
        "X'01' AS destination", "unhex(md5(string(id))) AS wallet"
    )
    estimate = sketches.estimate_distinct_wallets(df).first().approx_wallets
    assert estimate == approx_count(200_000)
    assert (
        sketches.estimate_distinct_wallets(df.union(df).repartition(13))
        .first()
        .approx_wallets
        == estimate
    )


def test_approx_rolling_wallets_within_tolerance(spark, any_source):
    protocols_by_target = defaultdict(list)
    daily_wallets = defaultdict(set)
    for target, protocol in query_exact_rows(any_source, "memberships"):
        protocols_by_target[target].append(protocol)
    for target, day, wallet in query_exact_rows(
        any_source, "calls", "target", "block_date", "wallet"
    ):
        for protocol in protocols_by_target[target]:
            daily_wallets[protocol, day.toordinal()].add(wallet)
    expected = {
        (protocol, day): approx_count(
            len(
                set().union(
                    *[daily_wallets.get((protocol, day - lag), ()) for lag in range(31)]
                )
            )
        )
        for protocol, day in daily_wallets
    }
    estimated = rows_of(estimates.approx_rolling_wallets(spark, any_source))
    assert {
        (protocol, day.toordinal()): wallets for protocol, day, wallets in estimated
    } == expected


def test_approx_heavy_contracts_within_bounds(spark, any_source):
    exact_counts = Counter(
        target for (target,) in query_exact_rows(any_source, "calls", "target")
    )
    assert_heavy_hitter_bounds(
        rows_of(estimates.approx_heavy_contracts(spark, any_source)), exact_counts
    )


def test_heavy_hitters_within_bounds_when_cardinality_exceeds_sketch_size(spark):
    target_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 3 = 1 THEN bigint(sqrt(id) / 3) ELSE id END"
    calls_df = spark.range(0, 300_000, 1, 4).selectExpr(
        f"unhex(hex({target_expr})) AS target"
    )
    heavy_hitters = rows_of(sketches.find_heavy_hitters(calls_df, 0.002))
    assert len(heavy_hitters) > 50
    assert_heavy_hitter_bounds(
        heavy_hitters, Counter(calls_df.toArrow()["target"].to_pylist())
    )


def test_approx_batch_quantiles_within_rank_error(spark, any_source):
    sizes_by_month = defaultdict(list)
    for is_batched, day, record_count, hex_digits in query_exact_rows(
        any_source, "sound_batches", "batched", "block_date", "records", "digits"
    ):
        if is_batched:
            sizes_by_month[day.replace(day=1)].append(
                (record_count, len(hex_digits) // 2)
            )
    estimated = rows_of(estimates.approx_batch_quantiles(spark, any_source))
    assert [row[:3] for row in estimated] == [
        (month, p, len(sizes_by_month[month]))
        for month in sorted(sizes_by_month)
        for p in (50, 90, 99)
    ]
    for month, percentile, count, *values in estimated:
        for value, observed_sizes in zip(
            values, zip(*sizes_by_month[month]), strict=True
        ):
            ranks = [
                rank
                for rank, size in enumerate(sorted(observed_sizes), start=1)
                if size == value
            ]
            assert (
                min(abs(rank - count * percentile / 100) for rank in ranks)
                <= 0.005 * count + 1
            )
