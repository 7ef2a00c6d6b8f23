import random
from unittest import mock

import pytest

import corpus_pipeline
from callscope import cli
from callscope.llm import queries
from callscope.llm.__main__ import JOBS
from callscope.session import stage
from tests.comparing import rows_of
from tests.llm.corpora import create_documents_df, generate_text, write_tables


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    rng = random.Random(25)
    question = generate_text(rng, 20, "bb")
    clean = [
        (n, generate_text(rng, 80, language), language, f"s{n % 3}")
        for n, language in enumerate(["aa", "aa", "bb"] * 40)
    ]
    clean += [
        (200, generate_text(rng, 30_000), None, None),
        (None, generate_text(rng, 80), "aa", "s0"),
    ]
    non_alphabetic = [
        (300, None, "aa", "s0"),
        (301, "", None, None),
        (302, "12 34", "bb", "s1"),
    ]
    duplicates = [
        clean[0],
        (400, clean[1][1], "aa", "s2"),
        (401, clean[-2][1] + " ka", "aa", "s0"),
    ]
    contaminated = [(500, f"{generate_text(rng, 60, 'bb')} {question}", "bb", "s1")]
    source = write_tables(tmp_path, benchmark=[(1, question)])
    documents_df = create_documents_df(
        spark, clean + non_alphabetic + duplicates + contaminated
    )

    stage_dfs = [documents_df]
    for _, transform in corpus_pipeline.STAGES:
        stage_dfs.append(stage(transform(spark, stage_dfs[-1], source)))
    assert all(df.dtypes == documents_df.dtypes for df in stage_dfs[:-1])
    _, language_filtered, deduplicated, decontaminated, mixed, written = (
        rows_of(df, "doc_id") for df in stage_dfs
    )
    assert language_filtered == rows_of(
        create_documents_df(spark, clean + duplicates + contaminated), "doc_id"
    )
    assert deduplicated == rows_of(
        create_documents_df(spark, clean + contaminated), "doc_id"
    )
    assert rows_of(stage_dfs[3]) == rows_of(create_documents_df(spark, clean))
    assert (
        set(mixed) < set(decontaminated)
        and len(set(mixed)) == len(mixed) > len(clean) / 3
    )
    assert written == mixed


@pytest.mark.parametrize(
    "job",
    [
        queries.repeated_passage_removal,
        queries.quality_verdicts,
        queries.document_languages,
        queries.url_verdicts,
        queries.simhash_components,
        queries.mixed_sample,
        queries.benchmark_overlap,
        queries.token_file_checksums,
        queries.shard_assignment,
        corpus_pipeline.run,
    ],
)
def test_job_returns_no_rows_for_empty_tables(spark, tmp_path, job):
    assert (
        job(spark, write_tables(tmp_path, documents=[], benchmark=[], pages=[])).count()
        == 0
    )


def test_cli_runs_job(spark, tmp_path):
    source = write_tables(tmp_path, documents=[(1, "some text", "aa", "s0")])
    with mock.patch.object(cli, "build_session", return_value=spark):
        assert (
            cli.main(
                [
                    "shard_assignment",
                    "--source",
                    source,
                    "--output",
                    str(tmp_path / "out"),
                ],
                JOBS,
            )
            == 0
        )
    assert spark.read.parquet(str(tmp_path / "out" / "shard_assignment")).count() == 1
