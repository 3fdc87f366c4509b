"""Erasing deleted users from the logs, over made-up users and purchases."""

from __future__ import annotations

import os

from changeflow.operators.ordered import OFFSET_CHUNK_BITS
from changeflow.plans import erasure

from .logs import record, write_log


def test_deleted_users_leave_only_their_tombstone(spark, scratch):
    far = 1 << (OFFSET_CHUNK_BITS + 1)
    users = [
        record(1, "gone", "{}", topic="users"),
        record(far, "gone", None, topic="users"),
        record(far + 1, "back", None, topic="users"),
        record(far + 2, "back", "{}", topic="users"),
        record(far + 3, None, "x", topic="users"),
        record(far + 4, "twice", None, topic="users"),
        record(2 * far, "twice", None, topic="users"),
    ]
    buyers = ["gone", "back", "stranger", None, "twice", "gone"]
    buys = [record(i * far, key, f"{i}", topic="purchases") for i, key in enumerate(buyers)]
    write_log(scratch, "user_log", users + users[1:2])
    write_log(scratch, "purchase_log", buys + buys[:2])
    once, again = os.path.join(scratch, "once"), os.path.join(scratch, "again")
    first = erasure.deleted_user_erasure(spark, scratch, out=once).collect()
    kept = sorted((r.topic, r.offset) for r in first)
    assert kept == [("purchases", i * far) for i in (1, 2, 3)] + [("users", far + i) for i in range(4)] + [("users", 2 * far)]
    second = erasure.deleted_user_erasure(spark, once, out=again).collect()
    assert sorted(second, key=repr) == sorted(first, key=repr)


def test_nothing_to_erase(spark, scratch):
    write_log(scratch, "user_log", [])
    write_log(scratch, "purchase_log", [record(1, "a", "{}")])
    assert [r.offset for r in erasure.deleted_user_erasure(spark, scratch).collect()] == [1]
