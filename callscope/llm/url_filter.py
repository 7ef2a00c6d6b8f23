"""Classify URLs with hand-written rules, falling back to gradient-boosted trees on lexical features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.errors import SettingError
from callscope.llm.corpus import deterministic_rand
from callscope.operators.joins import lookup_join
from callscope.session import stage, stage_with_metrics

ALLOW, BLOCK = "allow", "block"
SAMPLE_URLS = 50_000
NUM_TREES = 15
TREE_DEPTH = 4
THRESHOLD = 0.5

# Hostname tokens that indicate gambling, drug, adult and tracking sites.
SPAM_TERMS = (
    "ads",
    "bet",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "tracker",
    "viagra",
    "xxx",
)

_SMOOTHING = 10
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SUFFIXES = {
    "host_suffix": "substring_index(host, '.', -1)",
    "path_suffix": r"regexp_extract(path, r'\.(\w{1,8})\z')",
}


def _count_chars(text: str, characters: str) -> str:
    return f"(length({text}) - length(translate({text}, '{characters}', '')))"


def _digit_ratio(text: str) -> str:
    return f"{_count_chars(text, '0123456789')} / greatest(length({text}), 1)"


def _entropy(text: str) -> str:
    char_frequencies = f"""transform(array_remove(array_distinct(split({text}, '')), ''),
        letter -> 1 - length(replace({text}, letter)) / length({text}))"""
    return f"aggregate({char_frequencies}, 0D, (bits, share) -> bits - coalesce(share * log2(share), 0))"


FEATURES = {
    "length": "length(address)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "query_length": "length(query)",
    "host_depth": _count_chars("host", "."),
    "path_depth": "size(array_remove(split(path, '/'), ''))",
    "host_hyphens": _count_chars("host", "-"),
    "unusual_characters": _count_chars("address", "@%_~"),
    "digit_ratio": _digit_ratio("address"),
    "host_digit_ratio": _digit_ratio("host"),
    "entropy": _entropy("address"),
    "host_entropy": _entropy("host"),
    "parameters": "size(array_remove(split(query, '&'), ''))",
    "parameter_values": _count_chars("query", "="),
}


@dataclass(frozen=True)
class UrlModel:
    """The fitted GBT model, statistics for each suffix type, and the fraction of training URLs that are blocked.

    `trees` is None unless the training data contains both classes; every URL then scores `blocked_share`.
    """

    trees: GBTClassificationModel | None
    suffixes: dict[str, DataFrame]
    blocked_share: float


def label_by_terms(pages: DataFrame, terms: Sequence[str] = SPAM_TERMS) -> DataFrame:
    """Generate weak labels (`url`, `blocked`) for an unlabelled crawl: blocked if any host token is in `terms`.

    The terms are not model features. The model learns the lexical patterns of these URLs and generalizes to
    other hosts.
    """
    is_blocked = F.arrays_overlap(
        F.split("host", "[^a-z]+"), F.lit(list(terms)).cast("array<string>")
    )
    return _with_url_parts(pages.select("url")).select(
        "url", is_blocked.alias("blocked")
    )


def train_url_model(
    labelled_urls: DataFrame,
    sample_urls: int = SAMPLE_URLS,
    trees: int = NUM_TREES,
    max_depth: int = TREE_DEPTH,
) -> UrlModel:
    """Train the GBT model on at most `sample_urls` distinct (`url`, `blocked`) rows, sampled by URL hash.

    Rows with a null in either column are dropped, and a URL with both labels counts once per label.
    """
    distinct_df = (
        labelled_urls.selectExpr("url", "double(blocked) AS label")
        .dropna()
        .distinct()
        .withColumn("draw", deterministic_rand("url"))
    )
    sampled_urls = (
        distinct_df.filter(F.col("draw") * distinct_df.count() < 1.2 * sample_urls)
        .orderBy("draw", "label")
        .limit(sample_urls)
    )
    sample, metrics = stage_with_metrics(
        _with_url_parts(sampled_urls), blocked_share=F.avg("label")
    )
    base_rate = metrics["blocked_share"] or 0.0
    suffix_stats = {}
    if base_rate in (0.0, 1.0):
        return UrlModel(None, suffix_stats, base_rate)
    for suffix in _SUFFIXES:
        smoothed_rate = (F.sum("label") + _SMOOTHING * base_rate) / (
            F.count("*") + _SMOOTHING
        )
        stats_df = sample.groupBy(suffix).agg(F.count("*"), smoothed_rate)
        suffix_stats[suffix] = stage(
            stats_df.toDF(suffix, f"{suffix}_seen", f"{suffix}_blocked")
        )
    examples = _with_features(sample, suffix_stats, base_rate).select(
        "draw", "label", "features"
    )
    # The sample size is bounded, and a single sorted partition makes training reproducible across clusters.
    examples = stage(examples.repartition(1).sortWithinPartitions("draw", "label"))
    gbt_model = GBTClassifier(
        maxIter=trees, maxDepth=max_depth, stepSize=0.3, minInstancesPerNode=2, seed=0
    ).fit(examples)
    return UrlModel(gbt_model, suffix_stats, base_rate)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Mapping[str, str] | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the matching `rule`, `verdict` and `block_score` for each row.

    `rules` maps a host and path prefix, such as `example.org/news/`, to `allow` or `block`. Rules also match
    subdomains. The longest matching rule takes precedence, with ties broken by the longer host. If no rule
    matches, a URL is blocked when its model score exceeds `threshold`.

    A null URL, or one without `://`, has an empty host and path and is still scored. Duplicate rows are
    preserved, ids may be null, and other columns are ignored.
    """
    rules = dict(rules or {})
    if any(
        "/" not in rule[1:] or verdict not in (ALLOW, BLOCK)
        for rule, verdict in rules.items()
    ):
        raise SettingError(f"a rule maps host/path to {ALLOW} or {BLOCK}")
    scored = _with_url_parts(pages.select("page_id", "url")).withColumn(
        "block_score", F.lit(model.blocked_share)
    )
    if model.trees:
        scored = model.trees.transform(
            _with_features(scored, model.suffixes, model.blocked_share)
        )
        scored = scored.withColumn(
            "block_score", vector_to_array(F.col("probability"))[1]
        )
    model_verdict = F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumn("fit", _longest_matching_rule(rules)).select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        F.coalesce("fit.verdict", model_verdict).alias("verdict"),
        "block_score",
    )


def _with_url_parts(df: DataFrame) -> DataFrame:
    url_pattern = r"r'://([^/?#]*)([^?#]*)\??([^#]*)'"
    parsed = df.selectExpr("*", "coalesce(url, '') AS address").selectExpr(
        "*",
        f"translate(regexp_extract(address, {url_pattern}, 1), '{_UPPER}', '{_UPPER.lower()}') AS host",
        f"regexp_extract(address, {url_pattern}, 2) AS path",
        f"regexp_extract(address, {url_pattern}, 3) AS query",
    )
    return parsed.withColumns({name: F.expr(expr) for name, expr in _SUFFIXES.items()})


def _with_features(
    df: DataFrame, suffix_stats: dict[str, DataFrame], base_rate: float
) -> DataFrame:
    feature_exprs = list(FEATURES.values())
    for suffix, stats_df in suffix_stats.items():
        df = lookup_join(df, stats_df, suffix)
        feature_exprs += [
            f"coalesce({suffix}_seen, 0)",
            f"coalesce({suffix}_blocked, {base_rate}D)",
        ]
    return df.withColumn(
        "features",
        array_to_vector(
            F.array(*[F.expr(f"double({expr})") for expr in feature_exprs])
        ),
    )


def _longest_matching_rule(rules: dict[str, str]) -> Column:
    matches = [F.lit(None).cast("struct<rule: string, verdict: string>")]
    for rule in sorted(
        rules, key=lambda rule: (len(rule), rule.index("/")), reverse=True
    ):
        host, _, path = rule.partition("/")
        is_host_match = F.concat(F.lit("."), "host").endswith(f".{host.lower()}")
        decision = F.struct(
            F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict")
        )
        matches.append(
            F.when(is_host_match & F.col("path").startswith(f"/{path}"), decision)
        )
    return F.coalesce(*matches)
