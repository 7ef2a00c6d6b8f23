"""Schemas for the source tables and for the reports passed between jobs."""

SOURCE_TABLES = {
    "wallet_transactions": (
        "address binary, tx_hash binary, block_date date, block_time timestamp, method string, "
        "success boolean, input binary, loaded_at timestamp"
    ),
    "wallets": "address binary, created_at timestamp, wallet_version string",
    "address_registry": "address binary, list_kind string, contract_name string",
    "transaction_exports": (
        "line_id bigint, address string, tx_hash string, block_date string, block_time string, "
        "method string, success string, input string"
    ),
    "multisend_payloads": "payload_id bigint, tx_hash string, payload string",
    "planned_calls": (
        "batch_id bigint, call_number bigint, to_address string, value_wei string, call_data binary"
    ),
    "account_labels": "ordinal bigint, address string, label string",
    "token_labels": "ordinal bigint, address string, label string",
    "explorer_responses": (
        "lookup_id bigint, address string, fetched_at timestamp, body string, request_error string"
    ),
    "symbol_responses": (
        "lookup_id bigint, address string, fetched_at timestamp, return_data binary, request_error string"
    ),
    "function_signatures": "signature_id bigint, signature string",
    "protocol_contracts": "address string, protocol string",
}
# A second feed, for transactions sent to applications, with its own lookup log.
SOURCE_TABLES["app_transactions"] = SOURCE_TABLES["wallet_transactions"]
SOURCE_TABLES["app_explorer_responses"] = SOURCE_TABLES["explorer_responses"]

# Data types of all non-string report columns.
REPORT_COLUMN_TYPES = {
    "amount_of_times_interacted_with": "bigint",
    "interaction_count": "bigint",
    "unique_safe_wallets": "bigint",
    "first_interaction_date": "date",
    "last_interaction_date": "date",
}
