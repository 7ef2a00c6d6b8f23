"""End-to-end pipelines that report the most called non-token contracts from raw transactions.

Each staged job writes to a directory named after the job. Every stage writes a CSV report, ending with
`protocol_report`, and passes its rows to the next stage as Parquet. Lookup responses are read from the source's
logs, or from `fetched`, the output directory of the fetch jobs.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.operators import contracts, decoding, interactions
from callscope.operators.calls import count_calls, with_rejection_reason, with_targets
from callscope.operators.columns import bytes_as_hex, with_sql_columns
from callscope.operators.interactions import (
    join_by_address,
    rank_order,
    report_addresses,
    top_k,
)
from callscope.operators.labels import with_custom_labels
from callscope.operators.ordering import top_ranked
from callscope.operators.protocols import protocol_memberships, top_protocols
from callscope.operators.symbols import NOT_A_TOKEN, with_token_symbols
from callscope.operators.transactions import drop_zero_destination
from callscope.plans.enrichment import read_lookup_log
from callscope.plans.fetching import fetch_explorer_responses, fetch_node_responses
from callscope.plans.inputs import read_recent_executions
from callscope.plans.rankings import all_time_ranking
from callscope.session import stage
from callscope.settings import (
    AS_OF,
    EXPLORER_RATE_LIMIT,
    NODE_RATE_LIMIT,
    RECENT_DAYS,
    TOP_CONTRACTS,
    TOP_PROTOCOLS,
    Lookback,
    TimestampLike,
    require_int_at_least,
)
from callscope.sources.lookups import LookupService, RateLimit
from callscope.sources.outputs import Output
from callscope.sources.staged_runs import StagedRun
from callscope.sources.tables import LABEL_LISTS, Tables

_INPUTS = ("wallet_transactions", "address_registry", *LABEL_LISTS)
_LOGS = ("explorer_responses", "symbol_responses")


def protocol_report_recent(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: TimestampLike = AS_OF,
    days: int = RECENT_DAYS,
    top: int = TOP_CONTRACTS,
    fetched: str | None = None,
) -> DataFrame:
    """Export, decode and aggregate recent calls, then label and classify the top contracts and exclude tokens.

    The `top` limit is applied before the token filter, so fewer rows may remain. Every stage saves its
    report, and an interrupted run resumes after the last completed stage.
    """
    report = _RecentReport(
        Tables(spark, source),
        Output(spark, output),
        top,
        fetched,
        Lookback.of(as_of, days),
    )
    with report.run:
        return report.without_tokens(report.described(report.ranked()))


def protocol_report_all_time(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    top: int = TOP_CONTRACTS,
    fetched: str | None = None,
) -> DataFrame:
    """Rank, classify and label the most called contracts of all time, then exclude tokens.

    Every stage saves its report, and an interrupted run resumes after the last completed stage.
    """
    report = _AllTimeReport(Tables(spark, source), Output(spark, output), top, fetched)
    with report.run:
        return report.without_tokens(report.described(report.ranked()))


def rank_protocols(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    top: int = TOP_CONTRACTS,
    protocols: int = TOP_PROTOCOLS,
    fetched: str | None = None,
) -> DataFrame:
    """Publish a protocol ranking from the most called non-token contracts, listing those contracts per protocol."""
    tables = Tables(spark, source)
    responses_df = read_lookup_log(tables, "explorer_responses", fetched)
    classified_df = contracts.with_contract_info(
        stage(all_time_ranking(tables, top)), responses_df
    )
    return _publish_ranking(
        contracts.exclude_tokens(classified_df),
        tables,
        Output(spark, output),
        protocols,
    )


def publish_reports_from_lookups(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: TimestampLike = AS_OF,
    days: int = RECENT_DAYS,
    top: int = TOP_CONTRACTS,
    protocols: int = TOP_PROTOCOLS,
    explorer: LookupService | None = None,
    node: LookupService | None = None,
    explorer_rate: float | None = EXPLORER_RATE_LIMIT,
    node_rate: float | None = NODE_RATE_LIMIT,
    save_every: int | None = None,
) -> DataFrame:
    """Publish both final reports and the protocol ranking, fetching explorer and node responses as needed.

    Lookups cover only the contracts in the two top-N lists, their implementations and their tokens, once each.
    Responses are stored in `output` in the fetch jobs' format. An omitted service is replayed from the source's
    log. Returns both top-N lists before token filtering, with a `kept` flag and the protocol rank for each row.
    """
    tables = Tables(spark, source)
    out = Output(spark, output)
    tables.require(
        *_INPUTS,
        "protocol_contracts",
        *[
            log_name
            for log_name, service in zip(_LOGS, (explorer, node))
            if not service
        ],
    )
    require_int_at_least(protocols, 1, "protocols")
    explorer_limit = RateLimit(explorer_rate, save_every=save_every)
    node_limit = RateLimit(node_rate, save_every=save_every)
    recent_report = _RecentReport(
        tables, out, top, out.folder, Lookback.of(as_of, days)
    )
    all_time_report = _AllTimeReport(tables, out, top, out.folder)

    with recent_report.run, all_time_report.run:
        recent_top_df, all_time_top_df = (
            recent_report.ranked(),
            all_time_report.ranked(),
        )
        addresses_df = stage(
            report_addresses(recent_top_df).union(report_addresses(all_time_top_df))
        )
        responses_df = fetch_explorer_responses(
            tables, out.folder, addresses_df, explorer, explorer_limit
        ).as_log()
        fetch_node_responses(
            tables,
            out.folder,
            contracts.contract_info(responses_df, addresses_df),
            node,
            node_limit,
        )

        recent_top_df, all_time_top_df = recent_report.described(
            recent_top_df
        ), all_time_report.described(all_time_top_df)
        recent_report.without_tokens(recent_top_df)
        ranking_df = _publish_ranking(
            all_time_report.without_tokens(all_time_top_df), tables, out, protocols
        )

    memberships_df = protocol_memberships(tables.read("protocol_contracts")).join(
        ranking_df, "protocol"
    )
    best_ranks_df = memberships_df.groupBy("address").agg(
        F.min("rank").alias("protocol_rank")
    )
    combined_df = join_by_address(
        recent_report.overview(recent_top_df).union(
            all_time_report.overview(all_time_top_df)
        ),
        best_ranks_df,
    )
    return with_sql_columns(
        combined_df,
        protocol_rank="CASE WHEN kept AND report_name = 'all_time' THEN protocol_rank END",
    )


class _BaseReport:
    """Stages shared by both reports. Once the top-N limit is applied, `top_k` only restores rank order."""

    def __init__(
        self,
        name: str,
        tables: Tables,
        out: Output,
        top: int,
        fetched: str | None,
        **settings: object,
    ):
        tables.require(*_INPUTS, *(() if fetched else _LOGS))
        self._name = name
        self._tables = tables
        self._top = require_int_at_least(top, 1, "top")
        self._fetched = fetched
        settings |= {"source": tables.source, "top": top, "fetched": fetched}
        self.run = StagedRun(
            Output(tables.spark, out.path(f"protocol_report_{name}")), settings
        )

    def without_tokens(self, enriched_df: DataFrame) -> DataFrame:
        """Exclude tokens and write the final report, with an empty symbol column, after all other writes finish."""
        self.run.figures("token_filter", contracts.token_filter_totals(enriched_df))
        non_token_df = with_sql_columns(
            contracts.exclude_tokens(enriched_df),
            token_symbol=f"nullif(token_symbol, '{NOT_A_TOKEN}')",
        )
        self.run.wait()
        self.run.report("protocol_report", top_k(non_token_df, self._top))
        return non_token_df

    def overview(self, enriched_df: DataFrame) -> DataFrame:
        """Project either report's enriched top-N list onto a common schema."""
        return top_ranked(enriched_df, self._top, rank_order(enriched_df)).selectExpr(
            f"'{self._name}' AS report_name",
            f"lower({interactions.address_column(enriched_df)}) AS address",
            "rank",
            f"{interactions.count_column(enriched_df)} AS interactions",
            "label",
            "contract_type",
            "token_symbol",
            "custom_label",
            f"NOT ({contracts.IS_TOKEN}) AS kept",
        )

    def _labelled(self, df: DataFrame) -> DataFrame:
        return self._stage(
            "labelled", lambda: with_custom_labels(df, *self._tables.label_lists)
        )

    def _classified(self, df: DataFrame) -> DataFrame:
        responses_df = read_lookup_log(
            self._tables, "explorer_responses", self._fetched
        )
        return self._stage(
            "classified", lambda: contracts.with_contract_info(df, responses_df)
        )

    def _with_symbols(self, df: DataFrame) -> DataFrame:
        responses_df = read_lookup_log(self._tables, "symbol_responses", self._fetched)
        return self._stage("with_symbols", lambda: with_token_symbols(df, responses_df))

    def _stage(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        df = self.run.table(name, compute)
        self.run.report(name, top_k(df, self._top))
        return df


class _RecentReport(_BaseReport):
    def __init__(
        self,
        tables: Tables,
        out: Output,
        top: int,
        fetched: str | None,
        lookback: Lookback,
    ):
        super().__init__("recent", tables, out, top, fetched, lookback=lookback)
        self._lookback = lookback

    def ranked(self) -> DataFrame:
        """Return the top-N contracts. Recent transactions are decoded in one scan and counted by binary target."""
        run = self.run
        decoded_df = self.run.table("recent_transactions", self._opened)
        batches_df = decoded_df.filter("batched")
        source_columns = self._tables.transactions.columns
        run.report(
            "multisend_transactions",
            batches_df.withColumnRenamed("wallet", "address").select(*source_columns),
        )
        forwarded_calls_df = bytes_as_hex(
            batches_df.selectExpr("tx_hash", "explode(targets) AS forwarded_to_address")
        )
        run.report("forwarded_calls", forwarded_calls_df)
        run.report(
            "skipped_lines",
            decoding.skipped_lines(batches_df.select("tx_hash", "rejection")),
        )
        run.figures("decode_totals", decoding.decode_totals(batches_df))
        run.report(
            "direct_contracts",
            interactions.contract_stats(
                drop_zero_destination(decoded_df.filter("NOT batched"))
            ),
        )

        call_counts_df = count_calls(
            decoded_df.selectExpr("explode(targets) AS target"), "target"
        )
        combined_df = run.table(
            "combined_interactions",
            lambda: interactions.interaction_totals(call_counts_df),
        )
        run.report(
            "combined_interactions", combined_df.orderBy(*rank_order(combined_df))
        )
        return top_k(combined_df, self._top)

    def described(self, ranked_df: DataFrame) -> DataFrame:
        return self._with_symbols(self._classified(self._labelled(ranked_df)))

    def _opened(self) -> DataFrame:
        decoded_df = with_rejection_reason(
            with_targets(
                read_recent_executions(self._tables, self._lookback),
                self._tables.registry,
            )
        )
        return with_sql_columns(
            decoded_df, input="CASE WHEN batched THEN input END"
        ).drop("sent", "packed")


class _AllTimeReport(_BaseReport):
    def __init__(self, tables: Tables, out: Output, top: int, fetched: str | None):
        super().__init__("all_time", tables, out, top, fetched)

    def ranked(self) -> DataFrame:
        return self._stage(
            "top_contracts_all_time", lambda: all_time_ranking(self._tables, self._top)
        )

    def described(self, ranked_df: DataFrame) -> DataFrame:
        return self._labelled(self._with_symbols(self._classified(ranked_df)))


def _publish_ranking(
    non_token_df: DataFrame, tables: Tables, out: Output, protocols: int
) -> DataFrame:
    ranking_df = top_protocols(
        non_token_df,
        tables.read("protocol_contracts"),
        require_int_at_least(protocols, 1, "protocols"),
    )
    return out.publish("protocol_ranking", ranking_df, "rank")
