"""Amount quantiles keep their rank bounds; malformed profiles and purchases are set aside with their text."""

from __future__ import annotations

import json
import random
from bisect import bisect_left, bisect_right

from changeflow.plans import balances, profiles

from .logs import record, write_log

# Made-up values: the last five are deliberately malformed.
VALUES = ["{}", '{"title": "x", "firstName": "y"}', "{bad", "[1]", "", '{"title": "x"} trailing', "text"]


def test_amount_quantiles_keep_their_rank(spark, scratch):
    rng = random.Random(11)
    amounts = {"hot": [rng.randint(-1000, 10**7) for _ in range(3000)], "one": [5], "same": [7] * 50}
    # Made-up transactions.
    values = [json.dumps({"uuid": "u", "name": n, "amount": a, "time": 0}) for n, group in amounts.items() for a in group]
    write_log(scratch, "txn_log", [record(i, None, v) for i, v in enumerate(values)])
    got = balances.approx_amount_quantiles(spark, scratch, accuracy=100).collect()
    assert {r["name"]: r["n"] for r in got} == {n: len(group) for n, group in amounts.items()}
    for r in got:
        group = sorted(amounts[r["name"]])
        slack = len(group) / 100 + 1
        for share, value in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert value in group
            assert bisect_left(group, value) - slack <= share * len(group) <= bisect_right(group, value) + slack


def test_rejected_profiles_and_purchases(spark, scratch):
    rows = [record(i, f"k{i}", v) for i, v in enumerate([*VALUES, None])]
    bad = {(i, f"k{i}", v) for i, v in enumerate(VALUES) if i > 1}
    for name, job in (("user_log", profiles.user_profile_rejects), ("purchase_log", profiles.purchase_rejects)):
        write_log(scratch, name, rows + rows[2:4])
        got = job(spark, scratch).select("offset", "key", "value").collect()
        assert len(got) == len(bad) and {tuple(r) for r in got} == bad
