"""Resolve each contract's name, type and ABI from a log of block explorer lookups."""

from pyspark.sql import DataFrame

from callscope.functions import replies
from callscope.functions.sqltext import expand_struct_once
from callscope.operators.columns import with_sql_columns
from callscope.operators.interactions import join_by_address, report_addresses
from callscope.operators.joins import lookup_join
from callscope.operators.ordering import last_per_key
from callscope.session import materialize, stage

IS_LOOKUP_SUCCESSFUL = "failure IS NULL"
IS_TOKEN = f"contract_type <=> '{replies.TOKEN}'"

TOKEN_FILTER_TOTALS = {
    "initial_rows": "count(*)",
    "removed_rows": f"count_if({IS_TOKEN})",
    "final_rows": f"count_if(NOT ({IS_TOKEN}))",
}


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace `body` and `request_error` with the parsed response fields, and lowercase `address`."""
    replies.allow_duplicate_json_keys(responses.sparkSession)
    parsed = responses.selectExpr(
        "*", expand_struct_once(replies.parse_response("body", "request_error"))
    )
    return with_sql_columns(parsed, address="lower(address)").drop(
        "body", "request_error"
    )


def lookups(responses: DataFrame) -> DataFrame:
    """Like `parse_responses`, but `implementation` is null unless the contract is a proxy."""
    return with_sql_columns(
        parse_responses(responses), implementation="nullif(implementation, '')"
    )


def get_latest_rows(
    lookup_log: DataFrame, addresses: DataFrame | None = None
) -> DataFrame:
    """Return the latest row per address, optionally restricted to the given lowercase `addresses`.

    The log is scanned once, and each task shuffles only its latest row per requested address. Superseded
    and unrequested responses are dropped before parsing.
    """
    lookup_log = with_sql_columns(lookup_log, address="lower(address)")
    if addresses is not None:
        lookup_log = lookup_join(lookup_log, addresses, "address", "left_semi")
    return last_per_key(lookup_log, "address", by="lookup_id")


def get_latest_lookups(
    responses: DataFrame, *fields: str, addresses: DataFrame | None = None
) -> DataFrame:
    """Return `failure`, `implementation` and any extra `fields` for the lookups selected by `get_latest_rows`."""
    return lookups(get_latest_rows(responses, addresses)).selectExpr(
        "address", "failure", "implementation", *fields
    )


def get_latest_responses(lookup_log: DataFrame, response_column: str) -> DataFrame:
    """Return the latest raw response and `request_error` per address from any service's lookup log."""
    return get_latest_rows(
        lookup_log.select("address", "lookup_id", response_column, "request_error")
    ).drop("lookup_id")


def with_logic_lookup(latest_lookups: DataFrame) -> DataFrame:
    """Add `logic`: the latest lookup of the row's logic contract, or null if there is none.

    The logic contract is the implementation for a proxy, and the contract itself otherwise. The join never
    broadcasts, because responses compress so well that on-disk size is a poor estimate of in-memory size.
    """
    latest_lookups = materialize(latest_lookups)
    logic_lookups = latest_lookups.selectExpr(
        "address AS logic_address", "struct(*) AS logic"
    ).hint("merge")
    return lookup_join(
        with_sql_columns(
            latest_lookups, logic_address="coalesce(implementation, address)"
        ),
        logic_lookups,
        "logic_address",
    )


def resolve_abis(responses: DataFrame) -> DataFrame:
    """Resolve the ABI of each successfully looked-up contract. Proxies use their implementation's ABI (one hop only)."""
    joined = with_logic_lookup(
        get_latest_lookups(responses, "contract_name", "abi").filter(
            IS_LOOKUP_SUCCESSFUL
        )
    )
    return joined.selectExpr(
        "address",
        "contract_name",
        "implementation",
        """CASE WHEN implementation IS NULL THEN 'own'
                WHEN logic IS NULL THEN 'unresolved'
                ELSE 'implementation' END AS abi_source""",
        "logic.abi",
    )


def contract_info(
    responses: DataFrame, addresses: DataFrame | None = None
) -> DataFrame:
    """Return `label` and `contract_type` for each address in the log, optionally restricted to `addresses`.

    Bad responses map to error values. A proxy keeps its own name and takes its implementation's type (one
    hop only). Only the latest responses for the requested addresses and their implementations are parsed.
    """
    fields = (
        "status",
        "abi IS NOT NULL AS has_abi",
        f"{replies.abi_type('abi')} AS abi_type",
    )
    contracts = stage(
        get_latest_lookups(
            responses, *fields, "error_text", "contract_name", addresses=addresses
        )
    )
    logic_lookups = contracts.drop("error_text", "contract_name")
    if addresses is not None:
        missing_implementations = (
            contracts.selectExpr("implementation AS address")
            .dropna()
            .distinct()
            .join(contracts, "address", "left_anti")
        )
        logic_lookups = logic_lookups.union(
            get_latest_lookups(responses, *fields, addresses=missing_implementations)
        )
    logic_lookups = logic_lookups.selectExpr(
        "address AS implementation",
        "struct(failure, status, has_abi, abi_type) AS logic",
    )
    contract_type = f"""
        CASE WHEN failure = 'request_error' THEN '{replies.API_REQUEST_ERROR}'
             WHEN failure = 'api_error' THEN '{replies.API_ERROR}'
             WHEN failure = 'parse_error' THEN '{replies.RESPONSE_PARSE_ERROR}'
             WHEN implementation IS NULL THEN abi_type
             WHEN logic IS NULL OR logic.failure = 'request_error' THEN '{replies.API_REQUEST_ERROR}'
             WHEN logic.status <> '1' THEN '{replies.UNVERIFIED_IMPLEMENTATION}'
             WHEN NOT logic.has_abi THEN '{replies.RESPONSE_PARSE_ERROR}'
             ELSE logic.abi_type END"""
    label = f"""
        CASE WHEN contract_type IN ('{replies.API_REQUEST_ERROR}', '{replies.RESPONSE_PARSE_ERROR}')
             THEN contract_type
             WHEN failure = 'api_error' THEN coalesce(error_text, '{replies.NO_RESULT_LABEL}')
             ELSE coalesce(nullif(contract_name, ''), '{replies.NO_NAME_LABEL}') END"""
    classified = with_sql_columns(
        lookup_join(contracts, logic_lookups, "implementation"),
        contract_type=contract_type,
    )
    return classified.selectExpr("address", f"{label} AS label", "contract_type")


def with_contract_info(report: DataFrame, responses: DataFrame) -> DataFrame:
    """Add `label` and `contract_type`. An address that was never looked up counts as a failed request.

    `report` is read twice.
    """
    joined = join_by_address(report, contract_info(responses, report_addresses(report)))
    return joined.fillna(replies.API_REQUEST_ERROR, ["label", "contract_type"])


def exclude_tokens(report: DataFrame) -> DataFrame:
    """Filter out standard tokens, keeping error types, unverified contracts and null types."""
    return report.filter(f"NOT ({IS_TOKEN})")


def token_filter_totals(report: DataFrame) -> DataFrame:
    """Return a single row with the initial, removed and final row counts for `exclude_tokens`."""
    return report.selectExpr(
        *[f"{total} AS {name}" for name, total in TOKEN_FILTER_TOTALS.items()]
    )
