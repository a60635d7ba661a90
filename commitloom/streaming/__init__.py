"""The Structured Streaming jobs.

Each job streams the files of its input tables, maintains its result tables under ``output``, and
returns its result once it stops. When restarted with the same folders, it resumes where it left off.
"""

from commitloom.streaming.callers import (
    stream_correlate_responses,
    stream_load_metrics,
    stream_outcome_rates,
)
from commitloom.streaming.runner import StreamOptions
from commitloom.streaming.service import (
    stream_commit_verdicts,
    stream_live_service,
    stream_transaction_service,
    stream_versioned_verdicts,
)
from commitloom.streaming.store import stream_answer_reads, stream_upsert_balances
from commitloom.streaming.traffic import (
    stream_count_requests,
    stream_hot_keys,
    stream_land_requests,
)
from commitloom.streaming.transactions import (
    stream_expire_transactions,
    stream_gather_transactions,
)

__all__ = [
    "StreamOptions",
    "stream_answer_reads",
    "stream_commit_verdicts",
    "stream_correlate_responses",
    "stream_count_requests",
    "stream_expire_transactions",
    "stream_gather_transactions",
    "stream_hot_keys",
    "stream_land_requests",
    "stream_load_metrics",
    "stream_outcome_rates",
    "stream_transaction_service",
    "stream_upsert_balances",
    "stream_versioned_verdicts",
]
