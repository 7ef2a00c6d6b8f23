"""Tests that every job expressible in SQL returns the same rows as its DuckDB reference query."""

import pytest

from callscope.catalog import JOBS
from callscope.crosscheck import build_duckdb_sql, list_query_names
from tests.comparing import assert_matches_sql


@pytest.mark.parametrize("name", sorted(JOBS.keys() & list_query_names()))
def test_job_matches_reference_query(spark, any_source, name):
    assert_matches_sql(
        JOBS[name](spark, any_source), any_source, build_duckdb_sql(name)
    )


@pytest.mark.parametrize(
    "name",
    [
        "combined_interactions",
        "enrich_token_symbols",
        "protocol_report_recent",
        "protocol_report_all_time",
        "rank_protocols",
        "build_call_table",
        "similar_wallets",
    ],
)
def test_main_jobs_match_reference_query_when_data_exceeds_top_n_limits(
    spark, data_dir, name
):
    source = str(data_dir / "sf0.01")
    assert_matches_sql(JOBS[name](spark, source), source, build_duckdb_sql(name))
