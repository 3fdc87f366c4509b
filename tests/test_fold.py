"""A user's own fold equals a plain loop, with a hot key spread over many chunks."""

from __future__ import annotations

import random
from collections import defaultdict

from changeflow.operators.fold import fold_by_key
from changeflow.plans import balances

from .logs import record, write_log


def join(a: str, b: str) -> str:
    """Join two texts, leaving out a letter that repeats the one before it."""
    return a + (b[1:] if a and b and a[-1] == b[0] else b)


def test_a_fold_that_depends_on_order_equals_a_plain_loop(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["hot", "hot", "hot", "b", "c", None]), i, rng.choice("xyz")) for i in range(900)]
    expected = defaultdict(lambda: ("", 0))
    for key, _, letter in rows:
        expected[key] = join(expected[key][0], letter), expected[key][1] + 1
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "user string, at long, letter string").repartition(7)
    found = fold_by_key(
        table.selectExpr("*", "at div 10 as slice"), "user", ["at"], "slice", "text string, n long",
        start=lambda: ("", 0), step=lambda t, row: (join(t[0], row["letter"]), t[1] + 1), merge=lambda a, b: (join(a[0], b[0]), a[1] + b[1]),
    )
    assert found.columns == ["user", "text", "n"]
    assert {r["user"]: (r["text"], r["n"]) for r in found.collect()} == {k: v for k, v in expected.items() if k is not None}


def test_no_rows_give_no_results(spark):
    table = spark.createDataFrame([], "user string, at long")
    found = fold_by_key(table, "user", ["at"], "at", "n long", start=lambda: (0,), step=lambda t, _: (t[0] + 1,), merge=lambda a, b: (a[0] + b[0],))
    assert found.collect() == []


def test_low_balance_as_a_fold(spark, scratch):
    rng = random.Random(5)
    # Made-up transactions of a busy account and two others.
    rows = [record(i, None, f'{{"name": "{rng.choice("aaab c")}", "amount": {rng.randint(-9, 9)}, "time": 1772000000}}', partition=i % 2, seconds=i * 60) for i in range(300)]
    write_log(scratch, "txn_log", rows)
    fold = balances.account_low_balance_fold(spark, scratch, width_ms=600_000)
    assert sorted(map(tuple, fold.collect())) == sorted(map(tuple, balances.account_low_balance(spark, scratch).collect()))
