"""Jobs that write their output: rows, records, rejects, and complete logs that other jobs read."""

from __future__ import annotations

import os
import random

from changeflow.functions.codec import bytes8_to_long
from changeflow.plans import balances, enrichment, preferences, profiles, words
from changeflow.sources.logs import read_table_log
from pyspark.sql import functions as F

from .helpers import data_root
from .logs import record, write_log


def same(a, b):
    assert sorted(map(str, a.collect())) == sorted(map(str, b.select(*a.columns).collect()))


def test_rows_are_returned_as_written_with_their_records(spark, scratch):
    tables = os.path.join(data_root(), "sf0.001")
    pairs = [
        (words.published_word_count, words.word_count, "word"),
        (words.published_word_changes, words.word_count_changelog, "word"),
        (preferences.published_preference_counts, preferences.preference_counts, "color"),
        (preferences.published_preference_changes, preferences.preference_count_changelog, "color"),
        (balances.published_balances, balances.account_balances, "name"),
        (balances.published_balance_changes, balances.account_balance_changelog, "name"),
        (enrichment.published_enriched, enrichment.enriched_purchases_left, "key"),
        (enrichment.published_matched, enrichment.enriched_purchases_inner, "key"),
    ]
    for job, plain, key in pairs:
        out = os.path.join(scratch, job.__name__)
        same(job(spark, tables, out=out), plain(spark, tables))
        written = spark.read.parquet(out)
        assert written.where(F.col("record_key") != F.col(key).cast("binary")).count() == 0
        if "count" in written.columns and key != "name":
            assert written.where(bytes8_to_long(F.col("record_value")) != F.col("count")).count() == 0


def test_changes_of_a_key_are_written_in_order(spark, scratch):
    write_log(scratch, "line_log", [record(i, None, "a b a", seconds=i) for i in range(40)])
    out = os.path.join(scratch, "out")
    words.published_word_changes(spark, scratch, out=out)
    for file in os.listdir(out):
        if file.endswith(".parquet"):
            rows = [(r["word"], r["count"]) for r in spark.read.parquet(os.path.join(out, file)).collect()]
            assert rows == sorted(rows)


def test_valid_and_rejected_records_come_from_one_write(spark, scratch):
    # Made-up transactions; the second and third are deliberately malformed.
    values = ['{"name": "a", "amount": 1, "time": 5}', "{bad", '{"name": "a", "amount": "1", "time": 5}', None]
    write_log(scratch, "txn_log", [record(i, None, v) for i, v in enumerate(values)])
    out = os.path.join(scratch, "out")
    assert [r["offset"] for r in balances.transaction_ingest(spark, scratch, out=out).collect()] == [0]
    stored = spark.read.parquet(out)
    assert sorted((r["offset"], r["rejected"], r["value"]) for r in stored.collect()) == [(0, 0, None), (1, 1, values[1]), (2, 1, values[2])]
    assert sorted(map(tuple, balances.transaction_rejects(spark, scratch).collect())) == [(0, 1, values[1], "not_object"), (0, 2, values[2], "bad_amount")]


def murmur2(data: bytes) -> int:
    """The published hash, byte by byte."""
    m, mask = 0x5BD1E995, 0xFFFFFFFF
    h = 0x9747B28C ^ len(data)
    while len(data) >= 4:
        k = int.from_bytes(data[:4], "little") * m & mask
        h = h * m & mask ^ (k ^ k >> 24) * m & mask
        data = data[4:]
    if data:
        h = (h ^ int.from_bytes(data, "little")) * m & mask
    h = (h ^ h >> 13) * m & mask
    return (h ^ h >> 15) & 0x7FFFFFFF


def test_a_log_keyed_by_account_serves_the_same_balances(spark, scratch):
    rng = random.Random(6)
    # Made-up transactions of a busy account and others; a clock steps back, and one value is malformed.
    rows = [record(3 * i, "old", f'{{"name": "{rng.choice(["hot", "hot", "b", "é"])}", "amount": {i}, "time": 1772000000}}', partition=i % 3, seconds=40 * i - 90 * (i % 7 == 0)) for i in range(1, 120)]
    rows += [rows[5], record(999, None, "{bad", partition=1, seconds=1)]
    write_log(scratch, "txn_log", rows)
    out = os.path.join(scratch, "out")
    log = balances.transactions_by_account_log(spark, scratch, out=out).collect()
    assert len(log) == 119 and {r["topic"] for r in log} == {"txn_log"}
    places = {}
    for r in log:
        places.setdefault(r["partition"], []).append(r["offset"])
        assert r["partition"] == murmur2(bytes(r["key"])) % 3
    assert all(sorted(found) == list(range(len(found))) for found in places.values())
    same(balances.account_balances(spark, out), balances.account_balances(spark, scratch))
    before = {r["name"]: r["min_balance"] for r in balances.account_low_balance(spark, scratch).collect()}
    assert before == {r["name"]: r["min_balance"] for r in balances.account_low_balance(spark, out).collect()}


def test_daily_position_follows_from_the_published_changes(spark, scratch):
    # Made-up transactions over five days, the third of them quiet.
    rng = random.Random(7)
    rows = [record(i, None, f'{{"name": "{rng.choice("abc")}", "amount": {rng.randint(-20, 20)}, "time": 1772000000}}', seconds=86400 * day + i) for i, day in enumerate(sorted([0, 1, 3, 4] * 9))]
    write_log(scratch, "txn_log", rows)
    held, expected = {}, {}
    for r in sorted(balances.account_balance_changelog(spark, scratch).collect(), key=lambda r: r["offset"]):
        held[r["name"]] = r["balance"]
        day = sorted([0, 1, 3, 4] * 9)[r["offset"]]
        expected[day] = (len(held), sum(b < 0 for b in held.values()), sum(b for b in held.values() if b > 0), sum(b for b in held.values() if b < 0))
    expected[2] = expected[1]
    found = balances.bank_position_daily(spark, scratch).orderBy("day").collect()
    assert [tuple(r)[1:] for r in found] == [expected[d] for d in range(5)]


def test_snapshot_changes_are_a_log_that_user_jobs_read(spark, scratch):
    tables = os.path.join(data_root(), "sf0.001")
    out = os.path.join(scratch, "out")
    changes = {r["key"]: r["value"] for r in profiles.profile_snapshot_diff(spark, tables, out=out).collect()}
    assert changes and {r["key"] for r in profiles.current_user_profiles(spark, out).collect()} == {k for k, v in changes.items() if v is not None}
    assert read_table_log(spark, out, "user_log").where("value is null").count() == sum(v is None for v in changes.values())
