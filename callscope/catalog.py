"""Registry of all jobs, keyed by name, for the CLI and schedulers."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from callscope.models import (
    failure_risk,
    protocol_assignment,
    recommender,
    segments,
    token_classifier,
    unusual_activity,
)
from callscope.plans import (
    adhoc,
    audits,
    batch_analytics,
    calldata,
    combining,
    contract_analytics,
    enrichment,
    estimates,
    fetching,
    metadata,
    preparation,
    protocol_analytics,
    protocol_reports,
    rankings,
    wallet_analytics,
    warehouse,
)
from callscope.streaming import activation, contracts, feeds, sessions

_JOBS = (
    rankings.top_contracts_all_time,
    rankings.top_contracts_recent,
    rankings.direct_contracts_recent,
    rankings.multisend_transactions_recent,
    rankings.export_recent_reports,
    rankings.save_ranking,
    rankings.publish_latest_ranking,
    rankings.latest_saved_ranking,
    rankings.backfill_rolling_rankings,
    combining.combined_interactions,
    combining.combine_report_files,
    combining.merge_report_files,
    enrichment.apply_custom_labels,
    enrichment.enrich_contract_info,
    enrichment.enrich_token_symbols,
    enrichment.exclude_token_contracts,
    enrichment.token_filter_summary,
    enrichment.contract_type_coverage,
    protocol_reports.protocol_report_recent,
    protocol_reports.protocol_report_all_time,
    protocol_reports.rank_protocols,
    protocol_reports.publish_reports_from_lookups,
    fetching.fetch_contract_responses,
    fetching.fetch_symbol_responses,
    fetching.retry_failed_lookups,
    adhoc.wallet_count_export,
    adhoc.run_adhoc_sql,
    calldata.decode_forwarded_calls,
    calldata.decode_rejects,
    calldata.decode_summary,
    calldata.verify_roundtrip,
    calldata.decode_exec_transactions,
    calldata.encode_exec_transactions,
    calldata.encode_batch_transactions,
    calldata.unwrap_multisend,
    calldata.explode_inner_calls,
    calldata.salvage_forwarded,
    calldata.name_inner_calls,
    calldata.build_selector_table,
    calldata.expand_nested_calls,
    calldata.decode_calls_by_abi,
    calldata.decode_app_calls,
    metadata.checksum_addresses,
    metadata.dedupe_labels,
    metadata.parse_contract_responses,
    metadata.classify_abi,
    metadata.resolve_proxies,
    metadata.resolve_proxy_chains,
    metadata.proxy_upgrade_history,
    metadata.decode_symbols,
    preparation.write_mainnet_registry,
    preparation.import_label_list,
    warehouse.build_call_table,
    warehouse.load_transaction_files,
    warehouse.merge_transaction_exports,
    warehouse.upsert_daily_contract_stats,
    warehouse.upsert_contract_directory,
    audits.calldata_profile,
    audits.transaction_filter_funnel,
    audits.source_quality_audit,
    audits.delegatecall_audit,
    contract_analytics.combined_contract_reach,
    contract_analytics.contract_wallet_concentration,
    contract_analytics.contract_function_usage,
    contract_analytics.lookup_backlog,
    contract_analytics.unmapped_contract_backlog,
    contract_analytics.final_target_counts,
    contract_analytics.implementation_usage_as_of,
    contract_analytics.rank_shift_after_unpacking,
    contract_analytics.ranking_movers,
    contract_analytics.address_pagerank,
    contract_analytics.asset_outflows,
    protocol_analytics.protocol_totals,
    protocol_analytics.monthly_protocol_share,
    protocol_analytics.protocol_audience_overlap,
    wallet_analytics.wallet_activity_profile,
    wallet_analytics.wallet_cohort_retention,
    wallet_analytics.wallet_groups,
    wallet_analytics.similar_wallets,
    wallet_analytics.open_token_approvals,
    batch_analytics.batch_sizes,
    batch_analytics.batch_contract_adoption,
    batch_analytics.batch_call_transitions,
    batch_analytics.frequent_contract_sets,
    estimates.approx_unique_wallets,
    estimates.approx_rolling_wallets,
    estimates.approx_heavy_contracts,
    estimates.approx_batch_quantiles,
    contracts.stream_contract_stats,
    contracts.stream_combined_interactions,
    contracts.stream_new_contracts,
    contracts.stream_protocol_windows,
    feeds.stream_decode_forwarded,
    feeds.stream_dedupe_transactions,
    sessions.stream_wallet_sessions,
    activation.stream_wallet_activation,
    token_classifier.learn_token_classifier,
    protocol_assignment.learn_protocol_assignment,
    recommender.recommend_protocols,
    segments.cluster_wallets,
    failure_risk.predict_transaction_failure,
    unusual_activity.detect_unusual_wallet_activity,
)

JOBS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _JOBS}
