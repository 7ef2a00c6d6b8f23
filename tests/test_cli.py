from unittest import mock

import pytest

from callscope import cli
from callscope.catalog import JOBS
from tests.comparing import read_report_rows


@pytest.fixture
def run(spark, hostile_source, tmp_path):
    def run_cli(job, *options):
        with mock.patch.object(cli, "build_session", return_value=spark):
            return cli.main(
                [job, "--source", hostile_source, "--output", str(tmp_path), *options]
            )

    return run_cli


def test_passes_options_to_job(run, tmp_path):
    assert (
        run(
            "top_contracts_recent",
            "--as-of",
            "2025-06-30T12:00",
            "--days",
            "400",
            "--top",
            "3",
        )
        == 0
    )
    assert len(read_report_rows(tmp_path / "top_contracts_recent")) == 3


def test_writes_analysis_result_under_job_name(run, spark, tmp_path):
    assert (
        run("approx_batch_quantiles", "--percents", "25", "75", "--format", "csv") == 0
    )
    assert {
        row["percent"] for row in read_report_rows(tmp_path / "approx_batch_quantiles")
    } == {"25", "75"}
    assert run("decode_summary") == 0
    assert spark.read.parquet(str(tmp_path / "decode_summary")).count() == 1


def test_streaming_job_accepts_trigger_options(run, tmp_path):
    assert run("stream_decode_forwarded", "--max-files", "1") == 0
    assert (tmp_path / "forwarded" / "kind=calls").is_dir()


def test_job_error_prints_message_and_returns_nonzero_exit_code(run, capsys):
    assert run("export_recent_reports", "--as-of", "now", "--reports", "unknown") == 1
    assert capsys.readouterr().err.startswith(
        "callscope export_recent_reports: reports must be"
    )


def test_recent_report_requires_as_of_option(run, capsys):
    with pytest.raises(SystemExit):
        run("combined_interactions")
    assert "--as-of" in capsys.readouterr().err


def test_every_job_prints_help(capsys):
    for name in JOBS:
        with pytest.raises(SystemExit):
            cli.main([name, "--help"])
        assert "--output" in capsys.readouterr().out
