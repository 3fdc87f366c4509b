"""Streaming jobs equal their batch counterparts for any batching and across a restart.

Input is a folder of files read one per batch; the stream is run over some of
them, stopped, and resumed over the rest from the same checkpoints.  Later
records come first, so no result may depend on the order of arrival.
"""

from __future__ import annotations

import json
import os
import random
import tempfile
import threading
import time

import pytest
from pyspark.errors import StreamingQueryException

from changeflow.plans import balances, enrichment, preferences, words
from changeflow.streaming import jobs
from changeflow.streaming.commits import Commits

from .logs import record, write_log

WORDS = ["the", "the", "the", "a", "Kafka", "ΟΔΟΣ", "x,", ""]


def lines_log(n=60):
    rng = random.Random(7)
    rows = []
    for i in range(n):
        text = None if i % 17 == 5 else " ".join(rng.choice(WORDS) for _ in range(rng.randint(0, 6)))
        rows.append(record(100 + i, None, text, partition=i % 2, seconds=i))
        if i % 11 == 3:
            rows.append(record(100 + i, None, text, partition=i % 2, seconds=i))  # a re-delivered copy
    return rows


def txn_log(n=60):
    rng = random.Random(8)
    rows = []
    for i in range(n):
        name = rng.choice(["hot", "hot", "hot", "b", "c", None])
        # Made-up transactions, some late and one malformed.
        value = json.dumps({"uuid": str(i), "name": name, "amount": rng.randint(-50, 100), "time": 1772000000 + rng.randint(-100, 100) * 60})
        if i == 9:
            value = '{"name": "b", "amount": "12"'
        rows.append(record(100 + i, None, value, partition=i % 3, seconds=i))
    return rows


def pref_log(n=60):
    rng = random.Random(9)
    rows = []
    for i in range(n):
        user = rng.choice(["u1", "u1", "u2", "u3", "u4"])
        colour = rng.choice(["blue", "Blue", "red", None, ""])
        rows.append(record(100 + i, user, colour, partition=int(user[1]) % 2, seconds=i))
    return rows


def deliver(folder, name, rows, parts, files, times=None):
    """Add the given ``files`` of a log cut into ``parts`` to the log folder, with chosen modification times."""
    pieces = tempfile.mkdtemp(dir=folder)
    write_log(pieces, name, rows, parts=parts)
    log = os.path.join(folder, f"{name}.parquet")
    os.makedirs(log, exist_ok=True)
    for i, f in enumerate(sorted(os.listdir(pieces))):
        if i in files:
            os.link(os.path.join(pieces, f), os.path.join(log, f))
            os.utime(os.path.join(log, f), times and (times[i], times[i]))


def resume(spark, scratch, name, rows, run, parts=4, first=(0, 1)):
    """Run ``run`` over some files of a log, newest records first, then again after the rest arrive."""
    live, whole, root = (os.path.join(scratch, d) for d in ("live", "whole", "state"))
    write_log(whole, name, rows)
    os.makedirs(live)
    write_log(live, f"{name}_old", rows[:5])  # a neighbour that must not be read
    times = [1_700_000_000 - 100 * i for i in range(parts)]
    deliver(live, name, rows, parts, first, times)
    run(spark, live, root=root, max_files_per_trigger=1)
    deliver(live, name, rows, parts, set(range(parts)) - set(first), times)
    return run(spark, live, root=root, max_files_per_trigger=1), whole


def same(a, b):
    cols = a.columns
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.select(*cols).collect()))


def test_word_count_stream(spark, scratch):
    out, whole = resume(spark, scratch, "line_log", lines_log(), jobs.word_count_stream)
    same(out, words.word_count(spark, whole))


def test_word_count_every_update(spark, scratch):
    out, whole = resume(spark, scratch, "line_log", lines_log(), jobs.word_count_stream_every_update)
    same(out, words.word_count_changelog(spark, whole))


def test_balances_stream(spark, scratch):
    out, whole = resume(spark, scratch, "txn_log", txn_log(), jobs.account_balances_stream)
    same(out, balances.account_balances(spark, whole))
    rejects = jobs.transaction_rejects_stream(spark, os.path.join(scratch, "live"), root=os.path.join(scratch, "state"))
    assert [r.reason for r in rejects.collect()] == ["not_object"]


def test_balances_every_update(spark, scratch):
    out, whole = resume(spark, scratch, "txn_log", txn_log(), jobs.account_balance_stream_every_update)
    same(out, balances.account_balance_changelog(spark, whole))


def test_overdraft_alerts(spark, scratch):
    out, whole = resume(spark, scratch, "txn_log", txn_log(), jobs.overdraft_alerts_stream, parts=2, first=(1,))
    # Replay the changelog: an alert is due wherever an account's balance crosses zero downwards.
    held, due = {}, []
    for r in sorted(balances.account_balance_changelog(spark, whole).collect(), key=lambda r: (r["name"], r["count"])):
        if r["balance"] < 0 <= held.get(r["name"], 0):
            due.append((r["partition"], r["offset"], r["name"], r["balance"] - held.get(r["name"], 0), r["balance"]))
        held[r["name"]] = r["balance"]
    assert due and sorted(map(tuple, out.collect())) == sorted(due)


def test_preference_counts_stream(spark, scratch):
    out, whole = resume(spark, scratch, "pref_log", pref_log(), jobs.preference_counts_stream)
    same(out, preferences.preference_counts(spark, whole))


def test_preference_every_update(spark, scratch):
    out, whole = resume(spark, scratch, "pref_log", pref_log(), jobs.preference_count_stream_every_update)
    same(out, preferences.preference_count_changelog(spark, whole))


def test_enrichment_stream(spark, scratch):
    rng = random.Random(10)
    users, buys = [], []
    for i in range(40):
        key = rng.choice(["1", "2", "3"])
        if i % 3 == 0:
            value = rng.choice([json.dumps({"firstName": f"n{i}"}), None, "{}"])
            users.append(record(100 + i, key, value, partition=int(key) % 2, seconds=i, topic="users"))
        else:
            # Made-up purchases; some values are deliberately malformed.
            value = rng.choice([json.dumps({"title": f"t{i}"}), "{bad"])
            buys.append(record(100 + i, rng.choice([key, "9"]), value, partition=int(key) % 2, seconds=i, topic="buys"))
    whole = os.path.join(scratch, "whole")
    write_log(whole, "user_log", users)
    write_log(whole, "purchase_log", buys)
    live, root = os.path.join(scratch, "live"), os.path.join(scratch, "state")
    os.makedirs(live)
    # Purchases are read one run before their users' earlier records.
    deliver(live, "user_log", users, 2, [1])
    deliver(live, "purchase_log", buys, 2, [0, 1])
    jobs.enriched_purchases_stream(spark, live, root=root, max_files_per_trigger=1)
    deliver(live, "user_log", users, 2, [0])
    out = jobs.enriched_purchases_stream(spark, live, root=root, max_files_per_trigger=1)
    same(out.where("join = 'left'").drop("join"), enrichment.enriched_purchases_left(spark, whole))
    same(out.where("join = 'inner'").drop("join"), enrichment.enriched_purchases_inner(spark, whole))


@pytest.mark.parametrize("after", [False, True])
@pytest.mark.parametrize("job, name, rows, batch", [
    (jobs.word_count_stream, "line_log", lines_log, words.word_count),
    (jobs.preference_count_stream_every_update, "pref_log", pref_log, preferences.preference_count_changelog),
])
def test_a_crash_around_the_commit_loses_and_repeats_nothing(spark, scratch, monkeypatch, job, name, rows, batch, after):
    """The second batch fails just before or just after its results are committed; the job is then started again."""
    live, whole, root = (os.path.join(scratch, d) for d in ("live", "whole", "state"))
    os.makedirs(live)
    deliver(live, name, rows(), 3, range(3))
    write_log(whole, name, rows())
    commit, calls = Commits.commit, []

    def failing(self, number, parts):
        calls.append(number)
        if len(calls) == 2 and not after:
            raise RuntimeError("made-up failure before the commit")
        commit(self, number, parts)
        if len(calls) == 2:
            raise RuntimeError("made-up failure after the commit")

    monkeypatch.setattr(Commits, "commit", failing)
    with pytest.raises(StreamingQueryException):
        job(spark, live, root=root, max_files_per_trigger=1)
    same(job(spark, live, root=root, max_files_per_trigger=1), batch(spark, whole))


@pytest.mark.parametrize("job, name", [
    (jobs.word_count_stream, "line_log"), (jobs.account_balances_stream, "txn_log"), (jobs.transaction_rejects_stream, "txn_log"),
    (jobs.preference_counts_stream_incremental, "pref_log"), (jobs.account_balance_stream_every_update, "txn_log"),
])
def test_a_log_without_files_gives_no_rows(spark, scratch, job, name):
    os.makedirs(os.path.join(scratch, f"{name}.parquet"))
    assert job(spark, scratch).collect() == []


def test_a_job_keeps_running_until_it_is_stopped(spark, scratch):
    rows, root = lines_log(), os.path.join(scratch, "state")
    live, whole = os.path.join(scratch, "live"), os.path.join(scratch, "whole")
    os.makedirs(os.path.join(live, "line_log.parquet"))
    write_log(whole, "line_log", rows)
    found = []
    job = threading.Thread(target=lambda: found.append(jobs.word_count_stream(spark, live, root=root, every="1 second")))
    job.start()
    store = Commits(spark, os.path.join(root, "counts"))

    def wait(ready):
        for _ in range(600):
            if ready():
                return
            time.sleep(0.1)
        raise TimeoutError

    for number, file in enumerate([0, 1]):  # the second file comes while the job is at work
        deliver(live, "line_log", rows, 2, [file])
        wait(lambda number=number: store.head()["number"] >= number)
    wait(lambda: spark.streams.active and not spark.streams.active[0].status["isTriggerActive"])
    spark.streams.active[0].stop()
    job.join()
    same(found[0], words.word_count(spark, whole))


def test_streams_follow_the_batch_jobs_when_later_files_come_first(spark, scratch):
    out, whole = resume(spark, scratch, "pref_log", pref_log(), jobs.preference_count_stream_every_update, first=(2, 3))
    same(out, preferences.preference_count_changelog(spark, whole))


def test_copies_delivered_many_batches_later_are_ignored(spark, scratch):
    from changeflow.streaming.deliveries import RANGE_BITS

    far = 3 << RANGE_BITS  # offsets in another range of the same partition
    once = [record(offset, None, "a b a", seconds=i) for i, offset in enumerate([7, 8, 15, far + 7, far + 8])]
    live, root = os.path.join(scratch, "live"), os.path.join(scratch, "state")
    os.makedirs(live)
    deliver(live, "line_log", once + once[::-1] + once[:2], 6, range(4))
    jobs.word_count_stream(spark, live, root=root, max_files_per_trigger=1)
    deliver(live, "line_log", once + once[::-1] + once[:2], 6, [4, 5])
    out = jobs.word_count_stream(spark, live, root=root, max_files_per_trigger=1)
    assert {r["word"]: r["count"] for r in out.collect()} == {"a": 10, "b": 5}


def test_planning_a_job_starts_no_spark_job(spark, scratch):
    write_log(scratch, "line_log", lines_log())
    write_log(scratch, "txn_log", txn_log())
    spark.sparkContext.setJobGroup("planning", "")
    words.word_count(spark, scratch), balances.account_balances(spark, scratch)
    started = spark.sparkContext.statusTracker().getJobIdsForGroup("planning")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not started
