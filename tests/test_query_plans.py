"""Tests for the physical plan properties that determine whether jobs scale."""

import re
import time

import pytest
from pyspark.sql import functions as F

from callscope.functions import multisend
from callscope.operators.contracts import get_latest_lookups
from callscope.operators.transactions import DATES_FOLLOW_TIMES, extract_executions
from callscope.operators.trends import rolling_rankings
from callscope.plans import audits, calldata, contract_analytics, inputs, rankings
from callscope.settings import Lookback
from callscope.sources.tables import Tables
from tests.builders import address, record


def get_query_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def find_plan_nodes(plan: str, name: str) -> list[str]:
    """Return the description of each plan node with the given name."""
    return re.findall(rf"^\(\d+\) {name}\b.*?(?=\n\n)", plan, re.MULTILINE | re.DOTALL)


@pytest.fixture
def tables(spark, hostile_source):
    return Tables(spark, hostile_source)


def test_recent_totals_use_one_pruned_scan_and_one_shuffle_of_partial_counts(tables):
    plan = get_query_plan(inputs.compute_recent_totals(tables, Lookback.of()))
    (scan,), (shuffle,) = find_plan_nodes(plan, "Scan"), find_plan_nodes(
        plan, "Exchange"
    )
    assert all(
        predicate in scan
        for predicate in (
            "EqualTo(method,",
            "EqualTo(success,true)",
            "GreaterThanOrEqual(block_time,",
        )
    )
    assert (
        "ReadSchema: struct<block_time:timestamp,method:string,success:boolean,input:binary>"
        in scan
    )
    assert re.search(r"Input \[2\]: \[target#\d+, count#\d+L\]", shuffle)
    assert "Python" not in plan


def test_responses_are_deduplicated_in_one_scan_and_one_shuffle_before_parsing(tables):
    plan = get_query_plan(get_latest_lookups(tables.explorer_responses))
    (_,), (shuffle,), (parse,) = (
        find_plan_nodes(plan, "Scan"),
        find_plan_nodes(plan, "Exchange"),
        find_plan_nodes(plan, "Generate"),
    )
    assert "parseJson" in parse
    assert plan.index("partial_max_by") < plan.index(shuffle) < plan.index(parse)


def test_block_date_filter_is_pushed_down_only_when_enabled(spark, tables):
    assert "GreaterThanOrEqual(block_date," not in get_query_plan(
        inputs.compute_recent_totals(tables, Lookback.of())
    )
    session = spark.newSession()
    session.conf.set(DATES_FOLLOW_TIMES, "true")
    totals_df = inputs.compute_recent_totals(
        Tables(session, tables.source), Lookback.of()
    )
    assert "GreaterThanOrEqual(block_date,2025-05-31)" in get_query_plan(totals_df)


def test_python_udf_runs_only_on_calls_with_nested_arguments(spark, hostile_source):
    plan = (
        calldata.decode_calls_by_abi(spark, hostile_source)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("ArrowEvalPython") == 1
    assert re.search(
        r"ArrowEvalPython.*Filter isnotnull\(nested_inputs", plan, re.DOTALL
    )


def test_decode_time_scales_linearly_with_batch_size(spark):
    def measure_decode_seconds(batch_size: int) -> float:
        packed = F.lit(record(address(1)) * batch_size)
        batches_df = spark.range(0, 80_000 // batch_size, 1, 1).select(
            F.when(F.col("id") >= 0, packed).alias("packed")
        )
        start_time = time.perf_counter()
        assert (
            batches_df.selectExpr(
                f"sum(size({multisend.decode_record_targets('packed')}))"
            ).first()[0]
            == 80_000
        )
        return time.perf_counter() - start_time

    small_batch_times, large_batch_times = zip(
        *[
            (measure_decode_seconds(10), measure_decode_seconds(20_000))
            for _ in range(3)
        ]
    )
    assert min(large_batch_times) < 3 * min(small_batch_times)


def test_top_n_ranking_avoids_global_sort(tables):
    plan = get_query_plan(rankings.all_time_ranking(tables, 100))
    assert (
        find_plan_nodes(plan, "TakeOrderedAndProject")
        and "rangepartitioning" not in plan
    )


def test_rolling_rankings_apply_window_group_limit_before_shuffle(tables):
    plan = get_query_plan(
        rolling_rankings(extract_executions(tables.transactions), 30, 100)
    )
    assert any("Partial" in node for node in find_plan_nodes(plan, "WindowGroupLimit"))


@pytest.mark.parametrize(
    "job",
    [
        calldata.decode_exec_transactions,
        calldata.encode_exec_transactions,
        calldata.expand_nested_calls,
        calldata.explode_inner_calls,
        calldata.verify_roundtrip,
        calldata.decode_rejects,
    ],
)
def test_decoders_avoid_python_udfs_and_shuffles(spark, hostile_source, job):
    plan = get_query_plan(job(spark, hostile_source))
    assert "Python" not in plan and not find_plan_nodes(plan, "Exchange")


@pytest.mark.parametrize(
    "job",
    [
        audits.transaction_filter_funnel,
        audits.source_quality_audit,
        audits.delegatecall_audit,
        contract_analytics.combined_contract_reach,
        contract_analytics.contract_wallet_concentration,
        contract_analytics.asset_outflows,
    ],
)
def test_calldata_is_parsed_at_most_once_and_never_shuffled(spark, hostile_source, job):
    plan = get_query_plan(job(spark, hostile_source))
    assert len(re.findall(r"aggregate\(sequence\(0, length\(lambda _packed", plan)) <= 1
    assert not any(
        re.search(r"\b(input|data)#", shuffle)
        for shuffle in find_plan_nodes(plan, "Exchange")
    )
    assert "Cartesian" not in plan and "NestedLoop" not in plan
