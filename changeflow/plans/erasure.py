"""Erasing deleted users from the stored logs.

A tombstone hides a user from tables built on the log, but the log still holds
the old profiles and the purchases.  This job writes both logs anew without
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordered import offset_chunk
from ..session import fresh_dir
from ..sources.logs import LOG_COLUMNS, POSITION, PURCHASE_LOG, USER_LOG, log_path, read_table_log
from ..sources.sinks import publish


def deleted_users(user_log: DataFrame) -> DataFrame:
    """Keys whose last record is a tombstone, and that record's offset as ``last``."""
    ends = user_log.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.max(F.struct("offset", F.col("value").isNull().alias("deleted"))).alias("end")
    )
    return ends.where("end.deleted").select("key", F.col("end.offset").alias("last"))


def without(log: DataFrame, erased: DataFrame) -> DataFrame:
    """The log's records but those with a key in ``erased``, one row per position.

    A record at its key's offset ``last`` stays; a null ``last`` keeps none.
    The keys are dealt to the offset ranges in which they occur, so the
    records of one very frequent key are spread over many tasks, and copies
    are dropped in the same partitioning.
    """
    ranges = log.where(F.col("key").isNotNull()).select("key", offset_chunk().alias("range")).distinct()
    marks = ranges.join(erased, on="key").select(F.col("key").alias("_key"), F.col("range").alias("_range"), "last")
    rows = log.withColumn("range", offset_chunk())
    gone = (F.col("key") == F.col("_key")) & (F.col("range") == F.col("_range")) & ~F.col("offset").eqNullSafe(F.col("last"))
    return rows.join(marks, gone, "left_anti").dropDuplicates([*POSITION, "key", "range"]).drop("range")


def deleted_user_erasure(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Both logs without the purchases and old profiles of deleted users; returns the remaining records.

    The logs are written under their names to ``out`` or a new folder, in log
    order and with all their columns, and can be read like the ones they
    replace.  A deleted user's tombstone stays, so that erasing again, or
    reading the log as a table, has the same result.  Users who came back,
    unknown keys and records without a key keep everything.
    """
    out = out or fresh_dir(spark, "erased")
    gone = deleted_users(read_table_log(spark, tables_dir, USER_LOG))
    left = []
    for name, erased in ((USER_LOG, gone), (PURCHASE_LOG, gone.withColumn("last", F.lit(None).cast("bigint")))):
        rest = without(read_table_log(spark, tables_dir, name), erased)
        left.append(publish(rest, log_path(out, name), ["partition", "offset"], LOG_COLUMNS))
    return left[0].unionByName(left[1]).select("topic", "partition", "offset", "timestamp", "key", "value")
