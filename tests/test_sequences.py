"""Short record sequences whose exact, ordered outputs are known, replayed through the jobs."""

from __future__ import annotations

import datetime as dt
import json

from changeflow.plans import balances, enrichment, preferences, words

from .logs import record, write_log


def by_position(df, cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("partition", "offset", *(["pos"] if "pos" in df.columns else ["step"] if "step" in df.columns else [])).collect()]


def test_word_count_changelog_sequence(spark, scratch):
    lines = ["Kafka test me", "test me again", "kafka again", None, " " * 9]
    write_log(scratch, "line_log", [record(i, None, v) for i, v in enumerate(lines)])
    out = by_position(words.word_count_changelog(spark, scratch), ["word", "count"])
    assert out == [("kafka", 1), ("test", 1), ("me", 1), ("test", 2), ("me", 2), ("again", 1), ("kafka", 2), ("again", 2)]
    assert sorted(map(tuple, words.word_count(spark, scratch).collect())) == [("again", 2), ("kafka", 2), ("me", 2), ("test", 2)]


def tx(name, amount, time="2026-03-05T10:00:00Z", uuid=None):
    return json.dumps({"uuid": uuid, "name": name, "amount": amount, "time": time})


def test_balance_changelog_sequence(spark, scratch):
    values = [None, tx("zahra", 100), tx("ali", 200), tx("zahra", 100, "2026-03-05T10:00:01.5Z"), tx("mahdi", 100)]
    write_log(scratch, "txn_log", [record(i, None, v) for i, v in enumerate(values)])
    out = by_position(balances.account_balance_changelog(spark, scratch), ["name", "balance", "count", "lastTime"])
    t0 = dt.datetime(2026, 3, 5, 10, 0, 0)
    t1 = dt.datetime(2026, 3, 5, 10, 0, 1, 500000)
    assert [o[:3] for o in out] == [("zahra", 100, 1), ("ali", 200, 1), ("zahra", 200, 2), ("mahdi", 100, 1)]
    assert [o[3].replace(tzinfo=None) - t0 for o in out][2] == t1 - t0


def test_preference_changelog_sequence(spark, scratch):
    prefs = [("zahra", "orange"), ("ali", "black"), ("mama", "yellow"), ("zahra", "yellow"), ("ahmad", "white")]
    write_log(scratch, "pref_log", [record(i, k, v) for i, (k, v) in enumerate(prefs)])
    out = by_position(preferences.preference_count_changelog(spark, scratch), ["color", "count"])
    assert out == [("orange", 1), ("black", 1), ("yellow", 1), ("orange", 0), ("yellow", 2), ("white", 1)]
    counts = dict(map(tuple, preferences.preference_counts(spark, scratch).collect()))
    assert counts == {"orange": 0, "black": 1, "yellow": 2, "white": 1}


def test_preference_edge_cases(spark, scratch):
    prefs = [("zahra", "orange"), ("ali", "black"), ("mama", "yellow"), ("zahra", "yellow"), ("ahmad", "white"),
             ("mama", "yellow"), ("ali", None), ("nobody", None), ("ali", "Black")]
    write_log(scratch, "pref_log", [record(i, k, v) for i, (k, v) in enumerate(prefs)])
    out = by_position(preferences.preference_count_changelog(spark, scratch), ["offset", "step", "color", "count"])
    assert out[-3:] == [(5, 1, "yellow", 2), (6, 0, "black", 0), (8, 1, "Black", 1)]
    counts = dict(map(tuple, preferences.preference_counts(spark, scratch).collect()))
    assert counts == {"orange": 0, "black": 0, "yellow": 2, "white": 1, "Black": 1}
    transitions = {(r.from_color, r.to_color): r.transitions for r in preferences.preference_transitions(spark, scratch).collect()}
    assert transitions[("black", None)] == 1 and (None, None) not in transitions


def user(first):
    return None if first is None else json.dumps({"firstName": first})


def test_enrichment_as_of_and_settled(spark, scratch):
    # (offset, side, key, value): user records and purchases in arrival order.
    events = [
        (0, "user", "123", user("zahra")), (1, "purchase", "123", json.dumps({"title": "fish"})),
        (2, "purchase", "124", json.dumps({"title": "book"})), (3, "user", "123", user("zizi")),
        (4, "purchase", "123", json.dumps({"title": "flower"})), (5, "purchase", "125", json.dumps({"title": "cookie"})),
        (6, "user", "125", user("ali")), (7, "purchase", "125", json.dumps({"title": "bread"})),
        (8, "user", "125", None), (9, "user", "126", user("amir")), (10, "user", "126", None),
        (11, "purchase", "126", json.dumps({"title": "love"})),
    ]
    write_log(scratch, "user_log", [record(o, k, v, seconds=o) for o, s, k, v in events if s == "user"])
    write_log(scratch, "purchase_log", [record(o, k, v, seconds=o) for o, s, k, v in events if s == "purchase"])
    left = {r.title: r.firstName for r in enrichment.enriched_purchases_left(spark, scratch).collect()}
    assert left == {"fish": "zahra", "book": None, "flower": "zizi", "cookie": None, "bread": "ali", "love": None}
    inner = {r.title for r in enrichment.enriched_purchases_inner(spark, scratch).collect()}
    assert inner == {"fish", "flower", "bread"}
    settled = {r.title: r.firstName for r in enrichment.enriched_purchases_settled_left(spark, scratch).collect()}
    assert settled == {"fish": "zizi", "book": None, "flower": "zizi", "cookie": None, "bread": None, "love": None}
    reasons = {r.offset: r.reason for r in enrichment.unmatched_purchases(spark, scratch).collect()}
    assert reasons == {2: "unknown", 5: "unknown", 11: "deleted"}


def test_enrichment_bad_json_keeps_the_record(spark, scratch):
    # Made-up malformed payloads for the test.
    write_log(scratch, "user_log", [record(0, "1", "{}"), record(2, "2", user("amy"))])
    write_log(scratch, "purchase_log", [record(1, "1", json.dumps({"title": "x"})), record(3, "2", "{bad")])
    out = {r.key: (r.title, r.firstName, r.ok) for r in enrichment.enriched_purchases_inner(spark, scratch).collect()}
    assert out == {"1": ("x", None, True), "2": (None, None, False)}
    exported = {r.key: r.value for r in enrichment.enriched_purchase_export(spark, scratch).collect()}
    assert exported == {"1": '{"title":"x"}', "2": None}
