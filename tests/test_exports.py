"""Published records: each log of records equals the job whose output it carries, in order per key."""

from __future__ import annotations

import json
import os

import pytest

from changeflow.functions.codec import bytes8_to_long
from changeflow.plans import balances, enrichment, preferences, words
from changeflow.streaming import jobs

from .helpers import data_root, rows


def test_running_and_final_word_counts(spark):
    tables = os.path.join(data_root(), "sf0.001")
    out = words.word_count_changelog_export(spark, tables)
    plain = out.select("partition", "offset", "pos", out["key"].cast("string"), bytes8_to_long(out["value"]))
    assert rows(plain.collect()) == rows(words.word_count_changelog(spark, tables).collect())
    assert rows(words.word_count_compact_export(spark, tables).collect()) == rows(words.word_count_export(spark, tables).collect())


def test_running_colour_counts(spark):
    tables = os.path.join(data_root(), "sf0.001")
    out = preferences.preference_count_changelog_export(spark, tables)
    plain = out.select("partition", "offset", "step", out["key"].cast("string"), bytes8_to_long(out["value"]))
    assert rows(plain.collect()) == rows(preferences.preference_count_changelog(spark, tables).collect())


@pytest.mark.parametrize("job", [words.word_count_export, balances.balance_json_export, balances.balance_changelog_export, enrichment.enriched_purchase_export])
def test_exports_write_what_they_return(spark, scratch, job):
    out = os.path.join(scratch, "out")
    returned = job(spark, os.path.join(data_root(), "sf0.001"), out=out)
    written = spark.read.parquet(out)
    assert written.columns == returned.columns and written.count() > 0 and rows(written.collect()) == rows(returned.collect())


def test_last_balances(spark):
    tables = os.path.join(data_root(), "sf0.001")
    got, want = ({r.key: json.loads(r.value) for r in f(spark, tables).collect()} for f in (balances.balance_changelog_compact, balances.balance_json_export))
    assert got == want


def test_enrichment_records_and_lag(spark):
    tables = os.path.join(data_root(), "sf0.001")
    everything = {(r.partition, r.offset): r for r in enrichment.enriched_purchase_export(spark, tables).collect()}
    lags = {(r.partition, r.offset): r.lag_ms for r in enrichment.enrichment_lag(spark, tables).collect()}
    inner = {(r.partition, r.offset): r for r in enrichment.enriched_purchase_inner_export(spark, tables).collect()}
    assert lags.keys() == everything.keys() and {k for k, lag in lags.items() if lag is not None} == inner.keys()
    assert all(r == everything[k] for k, r in inner.items()) and min(lag for lag in lags.values() if lag is not None) >= 0


def test_streamed_rejects(spark, scratch):
    tables = os.path.join(data_root(), "sf0.001")
    want = rows(balances.transaction_rejects(spark, tables).collect())
    assert rows(jobs.transaction_rejects_stream(spark, tables, root=scratch).collect()) == want
    assert rows(jobs.transaction_rejects_stream(spark, tables, root=scratch).collect()) == want  # nothing is appended again
