"""Batch job entry points.

Each job takes a SparkSession and the input table locations and returns a DataFrame.
Jobs that publish tables also take an ``output`` directory.
"""

from commitloom.plans.audits import (
    audit_balances,
    audit_commit_durability,
    audit_lost_updates,
    serialization_cycles,
    store_total_timeline,
    trace_tainted_accounts,
    unbalanced_transactions,
)
from commitloom.plans.callers import (
    correlate_responses,
    host_service_levels,
    ignored_responses,
    load_metrics_report,
    outage_intervals,
    retry_chains,
)
from commitloom.plans.contention import (
    conflict_blockers,
    key_contention,
    replay_outcome_rates,
    stale_read_report,
    transaction_durations,
)
from commitloom.plans.delivery import client_sequence_gaps, repeated_requests
from commitloom.plans.estimates import (
    approx_active_keys,
    approx_call_latency,
    approx_store_lag,
)
from commitloom.plans.ingestion import ingest_request_frames, ingest_request_lines
from commitloom.plans.intake import (
    lookup_reads,
    lookup_reads_asof,
    merge_resolved_requests,
    normalize_requests,
    route_requests,
)
from commitloom.plans.late_requests import (
    backfill_late_requests,
    lateness_profile,
    reconcile_late_commits,
)
from commitloom.plans.reconciliation import (
    double_applied_transfers,
    transfer_fates,
    unexplained_balances,
)
from commitloom.plans.repair import repair_store
from commitloom.plans.replay import (
    build_responses,
    check_conservation,
    replay_hour,
    replay_hourly_increments,
    replay_transaction_log,
    replayed_reads,
)
from commitloom.plans.sharding import assign_key_shards, independent_key_groups
from commitloom.plans.store import (
    balance_history,
    check_monotone_versions,
    check_unique_keys,
    compact_store_versions,
    restore_balances_asof,
    upsert_store_writes,
)
from commitloom.plans.transactions import (
    abandoned_transactions,
    gather_transactions,
    open_transaction_peaks,
    transaction_access_sets,
)
from commitloom.plans.transfers import (
    parse_client_addresses,
    running_balances,
    settle_transfers,
    transfers_to_requests,
)
from commitloom.plans.validation import (
    commit_verdicts,
    committed_writes,
    last_writes,
    versioned_verdicts,
)

__all__ = [
    "abandoned_transactions",
    "approx_active_keys",
    "approx_call_latency",
    "approx_store_lag",
    "assign_key_shards",
    "audit_balances",
    "audit_commit_durability",
    "audit_lost_updates",
    "backfill_late_requests",
    "balance_history",
    "build_responses",
    "check_conservation",
    "check_monotone_versions",
    "check_unique_keys",
    "client_sequence_gaps",
    "commit_verdicts",
    "committed_writes",
    "compact_store_versions",
    "conflict_blockers",
    "correlate_responses",
    "double_applied_transfers",
    "gather_transactions",
    "host_service_levels",
    "ignored_responses",
    "independent_key_groups",
    "ingest_request_frames",
    "ingest_request_lines",
    "key_contention",
    "last_writes",
    "lateness_profile",
    "load_metrics_report",
    "lookup_reads",
    "lookup_reads_asof",
    "merge_resolved_requests",
    "normalize_requests",
    "open_transaction_peaks",
    "outage_intervals",
    "parse_client_addresses",
    "reconcile_late_commits",
    "repeated_requests",
    "replay_hour",
    "replay_hourly_increments",
    "replay_outcome_rates",
    "replay_transaction_log",
    "replayed_reads",
    "restore_balances_asof",
    "retry_chains",
    "route_requests",
    "running_balances",
    "serialization_cycles",
    "settle_transfers",
    "stale_read_report",
    "store_total_timeline",
    "trace_tainted_accounts",
    "transaction_access_sets",
    "transaction_durations",
    "transfer_fates",
    "transfers_to_requests",
    "unbalanced_transactions",
    "unexplained_balances",
    "upsert_store_writes",
    "versioned_verdicts",
]
