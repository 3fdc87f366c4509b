"""Audits of stored record logs: positions, gaps, progress and re-deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordered import OFFSET_CHUNK_BITS, offset_chunk, previous_value
from ..sources.logs import ALL_LOGS, LOG_COLUMNS, POSITION, read_table_log
from ..sources.logs import record_scan as scan_records


def all_logs(spark: SparkSession, tables_dir: str, names=ALL_LOGS) -> DataFrame:
    logs = [read_table_log(spark, tables_dir, name) for name in names]
    union = logs[0]
    for other in logs[1:]:
        union = union.unionByName(other)
    return union


def record_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All five logs read with the fixed schema, decoded, one row per record."""
    return scan_records(spark, tables_dir)


def partition_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log partition: records, offset range, next offset to read, latest timestamp."""
    logs = all_logs(spark, tables_dir).select("topic", "partition", "offset", "timestamp")
    per_offset = logs.groupBy(*POSITION).agg(F.max("timestamp").alias("timestamp"))
    agg = per_offset.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.max("timestamp").alias("max_timestamp"),
    )
    return agg.select(
        "topic", "partition", "records", "min_offset", "max_offset",
        (F.col("max_offset") + 1).alias("next_offset"), "max_timestamp",
    )


def log_offset_gaps(spark: SparkSession, tables_dir: str, bits: int = OFFSET_CHUNK_BITS) -> DataFrame:
    """Runs of missing offsets between each partition's first and last stored record.

    The next stored offset is found by a look-ahead chunked by offset range,
    so a partition is scanned by many tasks.
    """
    offsets = all_logs(spark, tables_dir).select(*POSITION).distinct()
    chunked = offsets.withColumn("__ochunk", offset_chunk("offset", bits))
    nxt = previous_value(chunked, ["topic", "partition"], ["offset"], "__ochunk", "offset", "next_offset", following=True)
    gaps = nxt.where(F.col("next_offset") - F.col("offset") > 1)
    return gaps.select(
        "topic",
        "partition",
        (F.col("offset") + 1).alias("gap_start"),
        (F.col("next_offset") - 1).alias("gap_end"),
        (F.col("next_offset") - F.col("offset") - 1).alias("missing"),
    )


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions held by more than one row, with the number of copies and whether they are equal.

    Rows are compared by a 64-bit hash of all their columns, so no payload is
    shuffled.
    """
    columns = [F.col(c) for c in LOG_COLUMNS]
    # The hash passes over nulls; which columns are null is hashed as well.
    row = F.xxhash64(*columns, *[c.isNull() for c in columns])
    agg = all_logs(spark, tables_dir).select(*POSITION, row.alias("__row")).groupBy(*POSITION).agg(
        F.count(F.lit(1)).alias("copies"), F.min("__row").alias("__lo"), F.max("__row").alias("__hi")
    )
    return agg.where(F.col("copies") > 1).select(*POSITION, "copies", (F.col("__lo") == F.col("__hi")).alias("same"))
