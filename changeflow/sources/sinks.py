"""Writing keyed records.

Every job's output can be published as a record log: a key and a value,
either as bytes or text.  Stored outputs are parquet folders; live outputs go
to a Kafka topic through Spark's Kafka sink (at-least-once; the file sinks
here are exactly-once because each batch overwrites its own folder).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.codec import long_to_bytes8
from ..functions.partitioner import partition_of
from ..operators.ordered import Agg, running, time_chunk
from .logs import LOG_COLUMNS, log_path, read_table_log


def as_records(df: DataFrame, key: Column, value: Column, *extra: str) -> DataFrame:
    """Project rows to a ``key``/``value`` record shape (plus passthrough columns)."""
    return df.select(key.alias("key"), value.alias("value"), *extra)


def count_records(df: DataFrame, key_col: str, count_col: str = "count") -> DataFrame:
    """Counts as log records: key the UTF-8 bytes of ``key_col``, value 8 bytes big-endian."""
    return df.select(
        F.col(key_col).cast("binary").alias("key"),
        long_to_bytes8(F.col(count_col)).alias("value"),
    )


def json_records(df: DataFrame, key_col: str, value_cols: list[str]) -> DataFrame:
    """Rows as keyed JSON records; null fields are left out of the JSON text."""
    return df.select(
        F.col(key_col).alias("key"),
        F.to_json(F.struct(*[F.col(c) for c in value_cols])).alias("value"),
    )


def upsert_records(df: DataFrame, key_col: str, value_cols: list[str], deleted: Column) -> DataFrame:
    """Keyed upserts and tombstones: a null value when ``deleted`` holds."""
    return df.select(
        F.col(key_col).alias("key"),
        F.when(~deleted, F.to_json(F.struct(*[F.col(c) for c in value_cols]))).alias("value"),
    )


def write_records(df: DataFrame, target: str, *, fmt: str = "parquet", options: dict | None = None, mode: str = "overwrite") -> None:
    """Write records to a folder, or to a topic when ``fmt == "kafka"``.

    For Kafka, ``target`` is the topic and key/value are cast to bytes.
    """
    options = dict(options or {})
    if fmt == "kafka":
        out = df.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
        out.write.format("kafka").options(**options).option("topic", target).save()
        return
    df.write.mode(mode).format(fmt).options(**options).save(target)


def write_batch(df: DataFrame, root: str, batch_id: int, *, fmt: str = "parquet") -> str:
    """Write one batch into its own folder, replacing a partial earlier attempt.

    A batch replayed after a failure writes the same rows to the same folder,
    so the sink holds each batch exactly once.
    """
    target = os.path.join(root, f"batch_id={batch_id}")
    df.write.mode("overwrite").format(fmt).save(target)
    return target


def fan_out(df: DataFrame, batch_id: int, writers) -> None:
    """Feed several outputs from one computed batch (``foreachBatch`` body).

    The batch is cached once so that each writer reuses it rather than
    recomputing the input; ``writers`` are callables ``(df, batch_id)``.
    """
    df.persist()
    try:
        for write in writers:
            write(df, batch_id)
    finally:
        df.unpersist()


def publish(df: DataFrame, target: str, order: list[str], columns: list[str]) -> DataFrame:
    """Write records to a new folder in the given order and return what the folder holds.

    ``order`` starts with the key and then says which of its records comes
    first.  Rows are dealt by ranges of all of it, so a key with very many
    records takes several files, in order.
    """
    df.orderBy(*order).select(*columns).write.parquet(target)
    return df.sparkSession.read.parquet(target)


def write_log(rows: DataFrame, tables_dir: str, name: str, order: list[str], partitions: int | Column) -> DataFrame:
    """Publish rows as the log ``name`` in a folder of logs, which every job can then read as its input.

    ``rows`` have a binary ``key`` and ``value``, ``timestamp`` and the columns
    of ``order``, which begins with a time and is unique.  Keys choose among
    ``partitions`` as keyed producers do, and a partition's offsets count from
    0 in order.  They are found by counting slices of time first, so a
    partition may hold any share of the rows.  Returns the log as stored.
    """
    placed = rows.withColumnsRenamed({c: f"__{c}" for c in order}).withColumn("partition", partition_of(F.col("key"), partitions))
    by = [f"__{c}" for c in order]
    counted = running(placed.withColumn("__chunk", time_chunk(by[0])), ["partition"], by, "__chunk", [Agg("__place", "count")])
    log = counted.withColumn("offset", F.col("__place") - 1).withColumn("topic", F.lit(name))
    log = log if "timestampType" in rows.columns else log.withColumn("timestampType", F.lit(0))
    log.select(*LOG_COLUMNS).sortWithinPartitions("partition", "offset").write.parquet(log_path(tables_dir, name))
    return read_table_log(rows.sparkSession, tables_dir, name)


def with_records(rows: DataFrame, target: str, key: Column, value: Column, order: list[str]) -> DataFrame:
    """Write each row's record beside it, as ``record_key`` and ``record_value``, and return the rows as stored.

    A file holds the records of a key by ``order``; nothing is shuffled for it.
    """
    records = rows.withColumns({"record_key": key, "record_value": value}).sortWithinPartitions("record_key", *order)
    return stored(records, target).select(*rows.columns)


def stored(rows: DataFrame, target: str) -> DataFrame:
    """Write rows to a new folder and return what it holds."""
    rows.write.parquet(target)
    return rows.sparkSession.read.schema(rows.schema).parquet(target)


def divided(rows: DataFrame, rejected: Column, target: str) -> tuple[DataFrame, DataFrame]:
    """Write accepted and rejected rows to a table each, in one pass over ``rows``; returns both as stored."""
    rows.withColumn("rejected", rejected.cast("int")).write.partitionBy("rejected").parquet(target)
    schema = T.StructType([*rows.schema.fields, T.StructField("rejected", T.IntegerType())])
    both = rows.sparkSession.read.schema(schema).parquet(target)
    return both.where("rejected = 0").drop("rejected"), both.where("rejected = 1").drop("rejected")

