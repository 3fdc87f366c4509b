"""Record sinks and the command line."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from changeflow.__main__ import jobs, main
from changeflow.functions.codec import bytes8_to_long
from changeflow.sources.logs import LOG_SCHEMA, read_log
from changeflow.sources.sinks import count_records, fan_out, json_records, upsert_records, write_batch, write_records

from .logs import record, write_log


def test_count_records_are_bytes(spark):
    df = spark.createDataFrame([("é", 3), ("", 0)], "word string, count long")
    out = {bytes(r.key): bytes(r.value) for r in count_records(df, "word").collect()}
    assert out == {"é".encode(): (3).to_bytes(8, "big"), b"": bytes(8)}


def test_json_and_upsert_records_leave_out_nulls(spark):
    df = spark.createDataFrame([("1", "a", None, False), ("2", None, None, True)], "key string, first string, last string, gone boolean")
    assert {r.key: r.value for r in json_records(df, "key", ["first", "last"]).collect()} == {"1": '{"first":"a"}', "2": "{}"}
    assert {r.key: r.value for r in upsert_records(df, "key", ["first"], F.col("gone")).collect()} == {"1": '{"first":"a"}', "2": None}


def test_batches_are_replaced_not_repeated(spark, scratch):
    df = spark.createDataFrame([("a", 1)], "word string, count long")
    write_batch(df, scratch, 0)
    write_batch(df, scratch, 0)
    assert spark.read.parquet(scratch).count() == 1


def test_fan_out_feeds_every_writer(spark, scratch):
    df = spark.createDataFrame([(i,) for i in range(5)], "n long")
    fan_out(df, 3, [lambda d, i: write_batch(d, os.path.join(scratch, "a"), i),
                    lambda d, i: write_batch(d.where("n > 2"), os.path.join(scratch, "b"), i)])
    assert spark.read.parquet(os.path.join(scratch, "a")).count() == 5
    assert spark.read.parquet(os.path.join(scratch, "b")).count() == 2


def test_records_round_trip_through_a_log_folder(spark, scratch):
    counts = spark.createDataFrame([("x", 7)], "word string, count long")
    target = os.path.join(scratch, "out")
    write_records(count_records(counts, "word"), target)
    back = spark.read.parquet(target).select(F.col("key").cast("string").alias("k"), bytes8_to_long(F.col("value")).alias("n"))
    assert [tuple(r) for r in back.collect()] == [("x", 7)]


def test_log_reader_keeps_the_fixed_schema(spark, scratch):
    write_log(scratch, "line_log", [record(0, None, "a b")])
    df = read_log(spark, os.path.join(scratch, "line_log.parquet"))
    assert df.schema == LOG_SCHEMA


def test_command_line_lists_and_runs_jobs(spark, scratch, capsys):
    assert {"word_count", "account_balances", "enriched_purchases_left"} <= set(jobs())
    write_log(scratch, "line_log", [record(0, None, "a b a")])
    out = os.path.join(scratch, "wc")
    assert main(["word_count", scratch, "--out", out]) == 0
    assert sorted(map(tuple, spark.read.parquet(out).collect())) == [("a", 2), ("b", 1)]
