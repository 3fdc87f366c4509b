"""Column functions: tokens, strict transaction JSON, instants and codecs."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from changeflow.functions.codec import bytes8_to_long, long_to_bytes8
from changeflow.functions.text import tokens
from changeflow.functions.time import iso_millis_text
from changeflow.plans.balances import parse_transactions


@pytest.mark.parametrize(
    "line, expected",
    [
        ("", [""]),
        (" a", ["", "a"]),
        ("a  b", ["a", "", "b"]),
        ("a b  ", ["a", "b"]),
        ("   ", []),
        ("a\tb\nc", ["a\tb\nc"]),
        ("A, b.", ["a,", "b."]),
        ("a b", ["a b"]),
        ("ΟΔΟΣ ΟΔΟΣ.", ["οδος", "οδος."]),
        ("İstanbul", ["i̇stanbul"]),
    ],
)
def test_tokens(spark, line, expected):
    got = spark.createDataFrame([(line,)], "s string").select(tokens(F.col("s"))).first()[0]
    assert got == expected


def parse(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "offset long, value string")
    return {r.offset: r for r in parse_transactions(df).collect()}


def test_transaction_validation(spark):
    # Made-up transaction payloads covering each validity rule.
    values = [
        json.dumps({"name": "a", "amount": 5, "time": "2026-03-05T10:00:00Z"}),
        '{"name":"a","amount":"12","time":"2026-03-05T10:00:00Z"}',
        '{"name":"a","amount":12.9,"time":"2026-03-05T10:00:00Z"}',
        '{"name":"a","amount":99999999999999999999,"time":"2026-03-05T10:00:00Z"}',
        '{"name":"a","amount":1,"time":"yesterday"}',
        '{"name":"a","amount":1}',
        '{"name":"a","amount":1,"time":1700000000.123999999}',
        '{"name":"a","amount":1,"time":-1.5}',
        '{"name":"a","amount":1,"time":"2026-03-05T10:00:00.123456789Z","memo":"x","currency":"EUR"}',
        '{"name":"a","amount":1,"time":"2026-02-30T10:00:00Z"}',
        "{bad",
        "",
        "[1, 2]",
        '{"amount":-3,\n  "time":1700000000}',
        '{"name":"a","amount":null,"time":1700000000}',
        '{"name":"a","amount":1,"time":1.1234567891}',
    ]
    out = parse(spark, values)
    reasons = [out[i].reason for i in range(len(values))]
    assert reasons == [
        None, "bad_amount", "bad_amount", "bad_amount", "bad_time", "bad_time", None, None, None,
        "bad_time", "not_object", "not_object", "not_object", None, "bad_amount", "bad_time",
    ]
    assert out[6].time_us == 1700000000123999
    assert out[7].time_us == -1500000
    assert out[8].time_us == int(dt.datetime(2026, 3, 5, 10, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000 + 123456
    assert out[13].name is None and out[13].amount == -3


def test_iso_text_leaves_out_zero_fraction(spark):
    df = spark.createDataFrame([(1772704800000,), (1772704800123,), (1700000000120,)], "ms long")
    got = [r[0] for r in df.select(iso_millis_text(F.col("ms"))).collect()]
    assert got == ["2026-03-05T10:00:00Z", "2026-03-05T10:00:00.123Z", "2023-11-14T22:13:20.120Z"]


def test_eight_byte_counts_round_trip(spark):
    values = [0, 1, 255, 256, -1, 2**63 - 1, -(2**63)]
    df = spark.createDataFrame([(v,) for v in values], "n long").select("n", long_to_bytes8(F.col("n")).alias("b"))
    for r in df.select("n", "b", bytes8_to_long(F.col("b")).alias("back")).collect():
        assert bytes(r.b) == r.n.to_bytes(8, "big", signed=True)
        assert r.back == r.n


def test_only_a_whole_object_is_an_object(spark):
    from changeflow.functions.json import string_field, with_object

    # Made-up record values, most of them deliberately malformed.
    values = ['{"a": "x"}', ' {"a": "x"}\n', '{"a": "x"} trailing', '{"a": "x"}, {"a": "y"}', '{"a": "x"}]', '{"a": "x"', "[1]", "", None]
    df = with_object(spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string"), "value", "o")
    got = [r.a for r in df.select("i", string_field(df["o"], "a").alias("a")).orderBy("i").collect()]
    assert got == ["x", "x"] + [None] * 7


def test_second_sixty_is_no_instant(spark):
    from changeflow.functions.time import ISO_INSTANT

    rows = spark.createDataFrame([("2026-03-02T10:00:59Z",), ("2026-03-02T10:00:60Z",)], "t string")
    assert [r.ok for r in rows.select(rows["t"].rlike(ISO_INSTANT).alias("ok")).collect()] == [True, False]
