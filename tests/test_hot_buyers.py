"""One user with most purchases, over several offset ranges, is joined like any other."""

from __future__ import annotations

import json

from changeflow.operators.ordered import OFFSET_CHUNK_BITS
from changeflow.plans import enrichment

from .logs import record, write_log


def test_settled_joins_with_a_dominant_buyer(spark, scratch):
    # Made-up users and purchases: user 2 is deleted, user 3 was never there.
    users = [record(1, "1", json.dumps({"firstName": "Old"})), record(2, "1", json.dumps({"firstName": "Ann", "lastName": "Lee"}))]
    users += [record(3, "2", json.dumps({"firstName": "Bo"})), record(4, "2", None)]
    step = 1 << (OFFSET_CHUNK_BITS - 2)
    buyers = ["1"] * 20 + ["2", "3", None]
    buys = [record(i * step, key, json.dumps({"title": f"t{i}"})) for i, key in enumerate(buyers)]
    write_log(scratch, "user_log", users)
    write_log(scratch, "purchase_log", buys + buys[:3])
    wanted = {(i * step, key, f"t{i}", *(("Ann", "Lee") if key == "1" else (None, None))) for i, key in enumerate(buyers) if key}
    columns = ["offset", "key", "title", "firstName", "lastName"]
    left = enrichment.enriched_purchases_settled_left(spark, scratch)
    assert sorted(map(tuple, left.select(*columns).collect())) == sorted(wanted)
    inner = enrichment.enriched_purchases_settled_inner(spark, scratch)
    assert {tuple(r) for r in inner.select(*columns).collect()} == {w for w in wanted if w[1] == "1"}
    assert "__range" in left._jdf.queryExecution().optimizedPlan().toString()
