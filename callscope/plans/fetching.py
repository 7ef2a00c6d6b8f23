"""Jobs that fetch explorer and node responses for the addresses in a report.

The caller supplies the `lookup`, so this module holds no clients or credentials. If omitted, the job replays the
source's response log without rate limiting, since no service is called. Responses are saved incrementally,
and a rerun in the same output directory fetches only addresses with no stored response. Pass that directory
to the enrichment and report jobs as `fetched`. Stored failures are only retried by `retry_failed_lookups`.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from callscope.errors import SettingError
from callscope.operators import contracts
from callscope.operators.columns import bytes_as_hex, with_sql_columns
from callscope.operators.interactions import report_addresses
from callscope.plans.enrichment import load_or_classify_report, load_or_build_report
from callscope.session import materialize
from callscope.settings import (
    AS_OF,
    EXPLORER_RATE_LIMIT,
    NODE_RATE_LIMIT,
    RECENT_DAYS,
    Lookback,
    TimestampLike,
)
from callscope.sources.lookups import (
    LookupService,
    RateLimit,
    ResponseStore,
    recorded_lookup,
)
from callscope.sources.outputs import Output
from callscope.sources.tables import Tables


def fetch_contract_responses(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: TimestampLike = AS_OF,
    days: int = RECENT_DAYS,
    report: str | None = None,
    lookup: LookupService | None = None,
    rate: float | None = EXPLORER_RATE_LIMIT,
    save_every: int | None = None,
) -> DataFrame:
    """Fetch explorer responses for each report address, then for each proxy's implementation."""
    tables = Tables(spark, source)
    output_dir = Output(spark, output).folder
    addresses_df = materialize(
        report_addresses(load_or_build_report(tables, Lookback.of(as_of, days), report))
    )
    return (
        fetch_explorer_responses(
            tables,
            output_dir,
            addresses_df,
            lookup,
            RateLimit(rate, save_every=save_every),
        )
        .latest()
        .drop("attempts")
    )


def fetch_symbol_responses(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: TimestampLike = AS_OF,
    days: int = RECENT_DAYS,
    report: str | None = None,
    lookup: LookupService | None = None,
    rate: float | None = NODE_RATE_LIMIT,
    save_every: int | None = None,
    fetched: str | None = None,
) -> DataFrame:
    """Query the node for the symbol of each token in a classified report.

    If `report` is omitted, the recent report is classified first, using the explorer responses in `fetched` if given.
    """
    tables = Tables(spark, source)
    output_dir = Output(spark, output).folder
    classified_df = load_or_classify_report(
        tables, Lookback.of(as_of, days), report, fetched
    )
    store = fetch_node_responses(
        tables,
        output_dir,
        classified_df,
        lookup,
        RateLimit(rate, save_every=save_every),
    )
    return bytes_as_hex(store.latest().drop("attempts"))


def retry_failed_lookups(
    spark: SparkSession,
    output: str,
    explorer: LookupService | None = None,
    node: LookupService | None = None,
    explorer_rate: float | None = EXPLORER_RATE_LIMIT,
    node_rate: float | None = NODE_RATE_LIMIT,
    save_every: int | None = None,
) -> DataFrame:
    """Make one retry for each address whose latest lookup failed, for the services provided.

    An explorer lookup fails if it returns no contract metadata; a node lookup fails on a request error. If a retry
    identifies a proxy, its implementation is also fetched unless already stored. An interrupted run resumes on the
    next call. Returns every stored address with its `attempts`, latest response and `still_bad` failure flag.
    """
    if not (explorer or node):
        raise SettingError("give the explorer or the node that is to be asked again")
    output_dir = Output(spark, output).folder
    status_dfs = []
    if explorer:
        store = ResponseStore(spark, output_dir, "explorer_responses")
        rate_limit = RateLimit(explorer_rate, save_every=save_every)
        store.require()
        with store.retry_run() as run:
            failed_df = materialize(
                _explorer_state(store.latest(run)).filter("still_bad").select("address")
            )
            store.fetch_again(failed_df, explorer, rate_limit, run, lookup_round=1)
            store.fetch_missing(
                _implementation_addresses(store, failed_df),
                explorer,
                rate_limit,
                run,
                lookup_round=2,
            )
        status_dfs.append(_explorer_state(store.latest()))
    if node:
        store = ResponseStore(spark, output_dir, "symbol_responses")
        rate_limit = RateLimit(node_rate, save_every=save_every)
        store.require()
        with store.retry_run() as run:
            store.fetch_again(
                _node_state(store.latest(run)).filter("still_bad"),
                node,
                rate_limit,
                run,
            )
        status_dfs.append(_node_state(store.latest()))
    return reduce(DataFrame.union, status_dfs)


def fetch_explorer_responses(
    tables: Tables,
    output_dir: str,
    addresses_df: DataFrame,
    lookup: LookupService | None,
    rate_limit: RateLimit,
) -> ResponseStore:
    """Fetch and store explorer responses for each address and its implementation, skipping those already stored."""
    store = ResponseStore(tables.spark, output_dir, "explorer_responses")
    lookup_args = (
        (lookup, rate_limit)
        if lookup
        else _build_replay_lookup(tables.read("explorer_responses"), store, rate_limit)
    )
    store.fetch_missing(addresses_df, *lookup_args, lookup_round=1)
    store.fetch_missing(
        _implementation_addresses(store, addresses_df), *lookup_args, lookup_round=2
    )
    return store


def fetch_node_responses(
    tables: Tables,
    output_dir: str,
    classified_df: DataFrame,
    lookup: LookupService | None,
    rate_limit: RateLimit,
) -> ResponseStore:
    """Fetch and store a symbol response for each token in a classified report, skipping those already stored."""
    store = ResponseStore(tables.spark, output_dir, "symbol_responses")
    lookup_args = (
        (lookup, rate_limit)
        if lookup
        else _build_replay_lookup(tables.read("symbol_responses"), store, rate_limit)
    )
    store.fetch_missing(
        report_addresses(classified_df.filter(contracts.IS_TOKEN)), *lookup_args
    )
    return store


def _build_replay_lookup(
    log_df: DataFrame, store: ResponseStore, rate_limit: RateLimit
) -> tuple[LookupService, RateLimit]:
    responses_df = contracts.get_latest_responses(log_df, store.answer_column)
    return recorded_lookup(responses_df, store.answer_column), RateLimit(
        None, save_every=rate_limit.save_every
    )


def _implementation_addresses(
    store: ResponseStore, addresses_df: DataFrame
) -> DataFrame:
    latest_df = contracts.get_latest_lookups(store.as_log(), addresses=addresses_df)
    return latest_df.selectExpr("implementation AS address").dropna()


def _explorer_state(latest_df: DataFrame) -> DataFrame:
    return contracts.lookups(
        with_sql_columns(latest_df, saved="struct(body AS answer, request_error)")
    ).selectExpr(
        "'explorer' AS service",
        "address",
        "attempts",
        "saved.*",
        "failure IS NOT NULL AS still_bad",
    )


def _node_state(latest_df: DataFrame) -> DataFrame:
    return bytes_as_hex(with_sql_columns(latest_df, answer="return_data")).selectExpr(
        "'node' AS service",
        "address",
        "attempts",
        "answer",
        "request_error",
        "request_error IS NOT NULL AS still_bad",
    )
