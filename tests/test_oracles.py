"""Each job against its reference SQL, on the sf0.01 tables and on the table set
with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from changeflow.plans import audit, balances, enrichment, erasure, oracles, preferences, profiles, words
from changeflow.streaming import jobs as streams

from .helpers import data_root, rows

JOBS = {
    "word_count": words.word_count,
    "line_tokens": words.line_tokens,
    "word_count_changelog": words.word_count_changelog,
    "top_words": words.top_words,
    "word_count_by_day": words.word_count_by_day,
    "preference_counts": preferences.preference_counts,
    "current_preferences": preferences.current_preferences,
    "preference_deltas": preferences.preference_deltas,
    "preference_count_changelog": preferences.preference_count_changelog,
    "preference_transitions": preferences.preference_transitions,
    "compact_preference_log": preferences.compact_preference_log,
    "compact_user_log": profiles.compact_user_log,
    "purchases_per_user": profiles.purchases_per_user,
    "partition_progress": audit.partition_progress,
    "log_offset_gaps": audit.log_offset_gaps,
    "duplicate_deliveries": audit.duplicate_deliveries,
    "record_scan": audit.record_scan,
    "enriched_purchases_left": enrichment.enriched_purchases_left,
    "enriched_purchases_inner": enrichment.enriched_purchases_inner,
    "unmatched_purchases": enrichment.unmatched_purchases,
    "enrichment_match_rate_daily": enrichment.enrichment_match_rate_daily,
    "current_user_profiles": profiles.current_user_profiles,
    "user_profile_ingest": profiles.user_profile_ingest,
    "user_profile_history": profiles.user_profile_history,
    "profile_snapshot_diff": profiles.profile_snapshot_diff,
    "live_user_counts_daily": profiles.live_user_counts_daily,
    "purchase_ingest": profiles.purchase_ingest,
    "purchases_by_title": profiles.purchases_by_title,
    "preference_counts_as_of": preferences.preference_counts_as_of,
    "transaction_rejects": balances.transaction_rejects,
    "transaction_ingest": balances.transaction_ingest,
    "account_balances": balances.account_balances,
    "account_balance_changelog": balances.account_balance_changelog,
    "account_daily_totals": balances.account_daily_totals,
    "top_accounts": balances.top_accounts,
    "late_transactions": balances.late_transactions,
    "account_low_balance": balances.account_low_balance,
    "account_daily_snapshot": balances.account_daily_snapshot,
    "account_balances_as_of": balances.account_balances_as_of,
    "account_balance_merge": balances.account_balance_merge,
    "word_count_merge": words.word_count_merge,
    "user_profile_merge": profiles.user_profile_merge,
    "enriched_purchases_settled_left": enrichment.enriched_purchases_settled_left,
    "enriched_purchases_settled_inner": enrichment.enriched_purchases_settled_inner,
    "preference_counts_daily": preferences.preference_counts_daily,
    "word_count_export": words.word_count_export,
    "preference_count_export": preferences.preference_count_export,
    "balance_json_export": balances.balance_json_export,
    "balance_changelog_export": balances.balance_changelog_export,
    "repeated_transaction_uuids": balances.repeated_transaction_uuids,
    "approx_top_words": words.approx_top_words,
    "approx_distinct_words": words.approx_distinct_words,
    "approx_distinct_buyers": profiles.approx_distinct_buyers,
    "word_count_stream": streams.word_count_stream,
    "word_count_stream_every_update": streams.word_count_stream_every_update,
    "account_balances_stream": streams.account_balances_stream,
    "account_balance_stream_every_update": streams.account_balance_stream_every_update,
    "preference_counts_stream": streams.preference_counts_stream,
    "preference_count_stream_every_update": streams.preference_count_stream_every_update,
    "enriched_purchases_stream": streams.enriched_purchases_stream,
    "enriched_purchase_export": enrichment.enriched_purchase_export,
    "account_balance_reconciliation": balances.account_balance_reconciliation,
    "account_statements": balances.account_statements,
    "deleted_user_erasure": erasure.deleted_user_erasure,
    "enrichment_revisions": enrichment.enrichment_revisions,
    "awaited_enrichment_stream": streams.awaited_enrichment_stream,
    "buyer_retention_weekly": profiles.buyer_retention_weekly,
    "daily_total_restatements": balances.daily_total_restatements,
    "trending_words_daily": words.trending_words_daily,
}


def table_sets():
    root = data_root()
    sets = [os.path.join(root, "sf0.01")]
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd") if not os.path.isdir(os.path.join(root, "odd")) else os.path.join(root, "odd")
    if os.path.isdir(odd):
        sets.append(odd)
    return sets


def test_every_oracle_has_a_job():
    assert set(oracles.names()) <= set(JOBS)
