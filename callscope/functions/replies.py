"""Parsing of block explorer API responses and the ABI JSON they contain."""

from pyspark.sql import SparkSession

from callscope.functions.sqltext import let, named_struct

# Contract types and placeholder labels used in reports.
TOKEN = "ERC20 Token"
OTHER_CONTRACT = "Other Contract"
NOT_VERIFIED = "Not a Verified Contract"
UNVERIFIED_IMPLEMENTATION = "Proxy to Unverified Implementation"
ABI_PARSE_ERROR = "ABI Parse Error"
RESPONSE_PARSE_ERROR = "Response Parse Error"
API_ERROR = "API Error"
API_REQUEST_ERROR = "API Request Error"
NO_RESULT_LABEL = "API Error: No result"
NO_NAME_LABEL = "Label not found"

# Placeholder the explorer returns instead of an ABI when the contract's source is unverified.
UNVERIFIED_ABI = "Contract source code not verified"

# Functions and events required by the ERC-20 standard.
TOKEN_FUNCTIONS = (
    "totalSupply",
    "balanceOf",
    "transfer",
    "transferFrom",
    "approve",
    "allowance",
)
TOKEN_EVENTS = ("Transfer", "Approval")


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in JSON objects, keeping the last value, as this module's expressions require.

    Spark only exposes this as a session config and reads it at execution time, so it must stay enabled.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_strict(text: str, schema: str) -> str:
    """Parse `text` as `schema`. Return null unless it is exactly one JSON value matching that schema.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an
    array followed by its own hash, and is accepted only if that hash is parsed as the second element.
    """
    return let(
        _text=text,
        _seal="string(xxhash64(_text))",
        _json="""try_parse_json(concat('[', _text, ',"', _seal, '"]'))""",
        result=f"""CASE WHEN try_variant_get(_json, '$[1]', 'string') = _seal
                   THEN try_variant_get(_json, '$[0]', '{schema}') END""",
    )


def extract_json_string(value: str) -> str:
    """Return the value of a JSON string, or null for any other JSON type."""
    return f"CASE WHEN schema_of_variant({value}) = 'STRING' THEN CAST({value} AS STRING) END"


def parse_response(body: str, request_error: str) -> str:
    """Parse a response into `failure`, `status`, `error_text`, `contract_name`, `implementation` and `abi`.

    `failure` is null if and only if the response describes a contract.
    """
    item_schema = "struct<ContractName: variant, Implementation: variant, ABI: variant>"
    successful_body = f"CASE WHEN {request_error} IS NULL THEN {body} END"
    return let(
        _reply=parse_json_strict(
            successful_body, "struct<status: variant, result: variant>"
        ),
        _status=extract_json_string("_reply.status"),
        _item=f"CASE WHEN _status <> '0' THEN try_variant_get(_reply.result, '$[0]', '{item_schema}') END",
        result=named_struct(
            failure="""CASE WHEN _reply IS NULL THEN 'request_error'
                            WHEN _status = '0' THEN 'api_error'
                            WHEN _item IS NULL THEN 'parse_error' END""",
            status="_status",
            error_text=f"CASE WHEN _status = '0' THEN {extract_json_string('_reply.result')} END",
            contract_name=extract_json_string("_item.ContractName"),
            implementation=f"lower({extract_json_string('_item.Implementation')})",
            abi=extract_json_string("_item.ABI"),
        ),
    )


def parse_abi_entries(abi: str) -> str:
    """Extract each top-level entry's `type` and `name`. Return null unless the ABI is an array of objects."""
    entry = named_struct(
        type=extract_json_string("_entry.type"), name=extract_json_string("_entry.name")
    )
    return let(
        _objects=parse_json_strict(abi, "array<struct<type: variant, name: variant>>"),
        result=f"""CASE WHEN forall(_objects, _entry -> _entry IS NOT NULL)
                   THEN transform(_objects, _entry -> {entry}) END""",
    )


def abi_type(abi: str) -> str:
    """Classify a contract using only the function and event names in its ABI."""

    def declares_all(entry_type: str, names: tuple[str, ...]) -> str:
        required = ", ".join(f"'{name}'" for name in names)
        declared = f"filter(_entries, _entry -> _entry.type = '{entry_type}').name"
        return f"size(array_except(array({required}), {declared})) = 0"

    is_incomplete = "_entry.type IS NULL OR (_entry.type IN ('function', 'event') AND _entry.name IS NULL)"
    contract_type = let(
        _entries=parse_abi_entries(abi),
        result=f"""
            CASE WHEN _entries IS NULL THEN '{ABI_PARSE_ERROR}'
                 WHEN exists(_entries, _entry -> {is_incomplete}) THEN '{RESPONSE_PARSE_ERROR}'
                 WHEN {declares_all("function", TOKEN_FUNCTIONS)} AND {declares_all("event", TOKEN_EVENTS)}
                 THEN '{TOKEN}'
                 ELSE '{OTHER_CONTRACT}' END""",
    )
    return f"if(coalesce({abi}, '') IN ('', '{UNVERIFIED_ABI}'), '{NOT_VERIFIED}', {contract_type})"
