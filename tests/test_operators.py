"""Operators: the chunked running scan equals a plain window; upserts are idempotent."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from changeflow.operators import upsert
from changeflow.operators.ordered import Agg, previous_value, running


@settings(max_examples=8, deadline=None)
@given(
    data=st.lists(
        st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.integers(0, 40), st.one_of(st.none(), st.integers(-5, 5))),
        min_size=1,
        max_size=60,
    ),
    width=st.sampled_from([1, 3, 7, 100]),
)
def test_chunked_running_equals_plain_window(spark, data, width):
    rows = [(k, t, i, v) for i, (k, t, v) in enumerate(data)]
    df = spark.createDataFrame(rows, "k string, t long, i long, v long").withColumn("c", F.floor(F.col("t") / width))
    order = ["t", "i"]
    got = running(
        df, ["k"], order, "c",
        [Agg("s", "sum", "v"), Agg("n", "count", "v"), Agg("mx", "max", "v"), Agg("last", "last", "v")],
    )
    got = previous_value(got, ["k"], order, "c", "v", "prev")
    w = Window.partitionBy("k").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    plain = df.select(
        "i",
        F.coalesce(F.sum("v").over(w), F.lit(0)).alias("s"),
        F.count("v").over(w).alias("n"),
        F.max("v").over(w).alias("mx"),
        F.last("v", ignorenulls=True).over(w).alias("last"),
        F.lag("v").over(Window.partitionBy("k").orderBy(*order)).alias("prev"),
    )
    cols = ["i", "s", "n", "mx", "last", "prev"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, plain.select(*cols).collect()))


def test_upsert_merge_is_idempotent(spark, scratch):
    table = f"{scratch}/counts"
    first = spark.createDataFrame([("a", 1), ("b", 2)], "word string, count long")
    upsert.create_table(spark, table, first, batch="b0")
    later = spark.createDataFrame([("b", 3), ("c", 4)], "word string, count long")
    combine = upsert.add_by_key(["word"], sums=["count"])
    once = sorted(map(tuple, upsert.merge(spark, table, later, "b1", combine).collect()))
    twice = sorted(map(tuple, upsert.merge(spark, table, later, "b1", combine).collect()))
    assert once == twice == [("a", 1), ("b", 5), ("c", 4)]


def test_replace_by_key_deletes(spark, scratch):
    table = f"{scratch}/profiles"
    upsert.create_table(spark, table, spark.createDataFrame([("1", "x"), ("2", "y")], "key string, name string"), batch="b0")
    changes = spark.createDataFrame([("1", None, True), ("3", "z", False)], "key string, name string, deleted boolean")
    out = upsert.merge(spark, table, changes, "b1", upsert.replace_by_key("key"))
    assert sorted(map(tuple, out.collect())) == [("2", "y"), ("3", "z")]


def test_hot_key_is_split_across_chunks(spark):
    random.seed(3)
    rows = [("hot", t, t, 1) for t in range(500)] + [("cold", t, t, 1) for t in range(5)]
    df = spark.createDataFrame(rows, "k string, t long, i long, v long").withColumn("c", F.floor(F.col("t") / 50))
    got = running(df, ["k"], ["t", "i"], "c", [Agg("n", "count")])
    assert [r.n for r in got.where("k = 'hot'").orderBy("t").collect()] == list(range(1, 501))


def test_log_time_never_steps_back_and_copies_collapse(spark):
    from changeflow.operators.ordered import with_log_time

    # Producer clock steps back 3 s at offset 3; offset 2 is stored twice.
    rows = [("t", 0, 0, 10), ("t", 0, 1, 12), ("t", 0, 2, 15), ("t", 0, 2, 15), ("t", 0, 3, 12), ("t", 0, 4, 16), ("t", 1, 0, 5)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, s long").withColumn(
        "timestamp", F.timestamp_seconds("s")
    )
    out = {(r.partition, r.offset): r.log_time for r in with_log_time(df.drop("s"), bits=1).collect()}
    secs = {k: int(v.replace(tzinfo=__import__("datetime").timezone.utc).timestamp()) for k, v in out.items()}
    assert secs == {(0, 0): 10, (0, 1): 12, (0, 2): 15, (0, 3): 15, (0, 4): 16, (1, 0): 5}


def test_distinct_records_keeps_one_row_per_position(spark):
    from changeflow.operators.dedupe import distinct_records

    rows = [(p, o, f"v{p}{o}") for p in range(3) for o in range(50)] + [(1, 7, "v17"), (2, 9, "v29"), (2, 9, "v29")]
    df = spark.createDataFrame(rows, "partition int, offset long, value string")
    kept = sorted(map(tuple, distinct_records(df).collect()))
    assert kept == sorted(set(rows))
