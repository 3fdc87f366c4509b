"""Days, cuts and rendered times do not depend on the session time zone."""

from __future__ import annotations

import os

import pytest

from changeflow.plans import balances, preferences, profiles, words

from .helpers import data_root, rows

JOBS = [
    words.word_count_by_day,
    balances.account_daily_totals,
    balances.account_daily_snapshot,
    balances.balance_json_export,
    balances.account_balances_as_of,
    preferences.preference_counts_daily,
    profiles.live_user_counts_daily,
    profiles.approx_distinct_buyers,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_result_in_another_session_zone(spark, job):
    tables = os.path.join(data_root(), "sf0.001")
    utc = rows(job(spark, tables).collect())
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        other = rows(job(spark, tables).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
