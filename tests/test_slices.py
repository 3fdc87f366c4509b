"""Results kept by slices of log time equal the batch jobs, and a run touches only the slices that change."""

from __future__ import annotations

import os
import random

import pytest

from changeflow.plans import oracles, words
from changeflow.streaming import jobs
from changeflow.streaming.commits import Commits

from .helpers import duck, rows
from .logs import record, write_log

WIDTH = 10_000  # slices of ten seconds


def duck_rows(folder, name):
    """The reference SQL's rows over the logs in ``folder``; logs it lacks are empty."""
    for log in ("txn_log", "line_log", "pref_log"):
        write_log(folder, log, [])
    return rows(duck(folder).execute(oracles.ORACLE_SQL[name]).fetchall())


def colours(n, seed):
    rng, rows = random.Random(seed), []
    for i in range(n):
        user = rng.choice(["u1", "u1", "u2", "u3", None])
        # The clock steps back now and then, and two partitions run side by side.
        rows.append(record(2 * i, user, rng.choice(["red", "blue", "", None]), partition=i % 2 if user is None else int(user[1]) % 2, seconds=i + rng.choice([0, 0, -3, 4])))
    return rows


def same(found, expected):
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.select(*found.columns).collect()))


def test_superseded_folders_are_those_that_no_commit_needs(spark, scratch):
    store = Commits(spark, os.path.join(scratch, "store"))
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "slice long, value string")
    first = store.write("output", rows, "slice")
    store.commit(0, {"output": first})
    assert store.superseded() == []
    second = store.write("output", rows.where("slice = 2"), "slice")
    store.commit(1, {"output": first | second})
    assert store.superseded() == [os.path.join(scratch, "store", "output", f"run={first['2']}", "slot=2")]
    assert sorted(map(tuple, store.read("output", "slice long, value string", first | second).collect())) == [(1, "a"), (2, "b")]
