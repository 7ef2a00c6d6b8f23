"""Tests for URL filtering. All URLs are synthetic."""

import math
import random

import pytest

from callscope.errors import SettingError
from callscope.llm import queries, url_filter
from callscope.llm.url_filter import classify_urls, train_url_model
from tests.comparing import sort_rows, rows_of
from tests.llm.corpora import generate_text, with_conflicting_columns


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string")
    )


def create_labelled_urls_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "url string, blocked boolean")
    )


def generate_labelled_url(rng):
    name = generate_text(rng, 1).strip(".,")
    pattern_index = rng.randrange(6)
    blocked = [
        f"http://{rng.randbytes(9).hex()}.test/{name}",
        f"https://{name}.test/go?"
        + "&".join(f"p{n}={rng.randrange(99)}" for n in range(rng.randint(4, 7))),
        f"https://{name}.invalid/{name}/page.html",
    ]
    allowed = [f"https://{name}.test/{name}", f"http://www.{name}.test/a?p=1"]
    allowed.append(f"https://{name}.example/{name}/page.html")
    return [*blocked, *allowed][pattern_index], pattern_index < 3


def test_model_generalizes_patterns_and_suffixes_to_unseen_urls(spark):
    rng = random.Random(16)
    training_rows = [generate_labelled_url(rng) for _ in range(900)]
    holdout_rows = [
        row
        for row in (generate_labelled_url(rng) for _ in range(400))
        if row not in training_rows
    ]
    model = train_url_model(
        create_labelled_urls_df(spark, [*training_rows, (None, True), ("x", None)]),
        sample_urls=300,
        trees=4,
    )
    edge_cases = [None, "", "://", "https://🦊.test/" + "é/" * 30_000]
    predictions = rows_of(
        classify_urls(
            create_pages_df(
                spark, list(enumerate([url for url, _ in holdout_rows] + edge_cases))
            ),
            model,
        )
    )
    assert sum(
        (row[4] == "block") == blocked
        for row, (_, blocked) in zip(predictions, holdout_rows)
    ) > 0.95 * len(holdout_rows)
    assert len(predictions) == len(holdout_rows) + len(edge_cases) and all(
        0 <= row[5] <= 1 for row in predictions
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "HTTP://Sub.Example.NET/en/A?x=/de/#y",
            "sub.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("https://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("https://example.net", "example.net", "", None, "block"),
        ("https://example.net?/en/", "example.net", "", None, "block"),
        ("https://internet/", "internet", "/", None, "block"),
        ("x://org/fr/a://b\nc", "org", "/fr/a://b\nc", "org/fr/", "allow"),
        ("https://É.org:80/fr/", "É.org:80", "/fr/", None, "block"),
        ("example.org/fr/", "", "", None, "block"),
        (None, "", "", None, "block"),
    ]
    block_all_model = train_url_model(
        create_labelled_urls_df(spark, [("https://only.test/", True)])
    )
    classified_df = classify_urls(
        create_pages_df(spark, [(None, case[0]) for case in cases * 2]),
        block_all_model,
        queries.URL_RULES,
    )
    assert rows_of(classified_df, "host", "path", "rule", "verdict") == sort_rows(
        case[1:] for case in cases * 2
    )
    with pytest.raises(SettingError, match="a rule maps"):
        classify_urls(create_pages_df(spark, []), block_all_model, {"net": "block"})


def test_features_match_hand_computed_values(spark):
    url_parts_df = url_filter._with_url_parts(
        spark.createDataFrame([("http://aa-1.b/x//y?p=1&q#7",)], "url string")
    )
    features = url_parts_df.selectExpr(
        *[f"{expression} AS {name}" for name, expression in url_filter.FEATURES.items()]
    ).first()
    assert (
        features["length"],
        features.host_depth,
        features.path_depth,
        features.parameters,
    ) == (26, 1, 2, 2)
    assert features.digit_ratio == pytest.approx(3 / 26)
    assert features.host_entropy == pytest.approx(
        math.log2(3) / 3 + 4 * math.log2(6) / 6
    )


def test_job_blocks_spam_hosts_and_allows_others(spark, data_dir):
    unmatched_df = queries.url_verdicts(spark, str(data_dir / "sf0.01")).filter(
        "rule IS NULL"
    )
    verdicts = set(
        rows_of(
            unmatched_df.selectExpr(
                "host RLIKE 'casino|bets|pills|ads-' AS spam", "verdict"
            )
        )
    )
    assert verdicts == {(True, "block"), (False, "allow")}
