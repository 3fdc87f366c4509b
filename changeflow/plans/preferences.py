"""Colour counts over the preference changelog.

``pref_log`` is an upsert log: key the user, value the user's new colour, a
null value deleting it.  A user stays in one log partition, so offsets order
the user's records.  Colours are exact text (case, spaces, Unicode form) and
the empty string is a colour.  Counting users per *current* colour means
retracting a user's old colour when it changes: each record becomes the
deltas ``(old, -1)`` and ``(new, +1)``, and counts are sums of deltas, so a
vacated colour stays in the result at 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.codec import long_to_bytes8
from ..functions.time import utc_day
from ..operators.changelog import latest_by_key, live, regroup_deltas, with_previous_value
from ..operators.ordered import TIME_CHUNK_MS, Agg, running, time_chunk
from ..session import fresh_dir
from ..sources.logs import PREF_LOG, read_table_log
from ..sources.sinks import count_records, publish, stored, with_records
from .records import DEFAULT_CUT, cut_timestamp, records, timed_records


def _prefs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records(spark, tables_dir, PREF_LOG, ["key", "value"]).where(F.col("key").isNotNull())


def _timed_prefs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timed_records(spark, tables_dir, PREF_LOG, ["key", "value"]).where(F.col("key").isNotNull())


def deltas_of(prefs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Per record: ``step``, ``color`` and ``delta`` (see :func:`regroup_deltas`)."""
    keep = list(keep or [])
    with_old = with_previous_value(prefs, "key", "value", "old")
    return regroup_deltas(with_old, "old", "value", "color", keep=keep)


def counts_of(prefs: DataFrame) -> DataFrame:
    """Users per colour at the end, for every colour ever held (0 when vacated).

    The current colour per user is a partial-aggregated ``max_by``; colours
    that were held but are now empty come from the distinct values.  No
    per-user ordering window is needed.
    """
    current = live(latest_by_key(prefs, "key", ["offset"], ["value"]), "value")
    held = current.groupBy(F.col("value").alias("color")).agg(F.count(F.lit(1)).alias("count"))
    ever = prefs.where(F.col("value").isNotNull()).select(F.col("value").alias("color")).distinct()
    return ever.join(held, on="color", how="left").select("color", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def preference_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose current colour is each colour: color, count (0 kept)."""
    return counts_of(_prefs(spark, tables_dir))


def preference_count_export(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Colour counts published as records: key the colour bytes, value 8 bytes big-endian."""
    return stored(count_records(preference_counts(spark, tables_dir), "color", "count"), out or fresh_dir(spark, "colour_counts"))


def published_preference_counts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Users per colour, 0 kept, each written with its log record: the colour's bytes, and the count as 8 bytes."""
    return _with_counts(preference_counts(spark, tables_dir), out or fresh_dir(spark, "colour_counts"), [])


def published_preference_changes(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Every intermediate colour count, retraction first, each written with its log record."""
    changes = _running_counts(spark, tables_dir).select("log_time", "partition", "offset", F.col("step").cast("int"), "color", F.col("count").cast("bigint"))
    out = out or fresh_dir(spark, "colour_changes")
    return _with_counts(changes, out, ["log_time", "partition", "offset", "step"]).drop("log_time")


def _with_counts(rows: DataFrame, out: str, order: list[str]) -> DataFrame:
    return with_records(rows, out, F.col("color").cast("binary"), long_to_bytes8(F.col("count")), order)


def current_preferences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's current colour, deletes applied: user, color."""
    current = live(latest_by_key(_prefs(spark, tables_dir), "key", ["offset"], ["value"]), "value")
    return current.select(F.col("key").alias("user"), F.col("value").alias("color"))


def compact_preference_log(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The log compacted and written to ``out`` or a new folder: each key's record with the highest offset, bytes unchanged."""
    return stored(compact(read_table_log(spark, tables_dir, PREF_LOG)), out or fresh_dir(spark, "compacted"))


def compact(log: DataFrame) -> DataFrame:
    """Keep each non-null key's last record (tombstones kept); keys compare as bytes."""
    keyed = log.where(F.col("key").isNotNull())
    return latest_by_key(keyed, "key", ["offset"], ["value", "partition", "offset", "timestamp"]).select(
        "key", "value", "partition", "offset", "timestamp"
    )


def preference_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's retraction and addition: partition, offset, step, color, delta."""
    d = deltas_of(_prefs(spark, tables_dir), keep=["partition", "offset"])
    return d.select("partition", "offset", F.col("step").cast("int"), "color", "delta")


def preference_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many records moved users from one colour (or none) to another (or none)."""
    with_old = with_previous_value(_prefs(spark, tables_dir), "key", "value", "old")
    changes = with_old.where(~F.col("old").eqNullSafe(F.col("value")))
    return changes.groupBy(F.col("old").alias("from_color"), F.col("value").alias("to_color")).agg(
        F.count(F.lit(1)).alias("transitions")
    )


def preference_count_changelog(spark: SparkSession, tables_dir: str, width_ms: int = TIME_CHUNK_MS) -> DataFrame:
    """Every intermediate colour count, retraction first, in order of (log time, partition, offset).

    A colour can hold a third of all users; the running sum of its deltas is
    chunked by slices of log time so it is computed by many tasks.
    """
    return _running_counts(spark, tables_dir, width_ms).select("partition", "offset", F.col("step").cast("int"), "color", F.col("count").cast("bigint"))


def _running_counts(spark: SparkSession, tables_dir: str, width_ms: int = TIME_CHUNK_MS) -> DataFrame:
    d = deltas_of(_timed_prefs(spark, tables_dir), keep=["partition", "offset", "log_time"])
    d = d.withColumn("__chunk", time_chunk("log_time", width_ms))
    return running(d, ["color"], ["log_time", "partition", "offset", "step"], "__chunk", [Agg("count", "sum", "delta")])


def preference_count_changelog_export(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Every intermediate colour count published as a log record, retraction first.

    Key the colour's UTF-8 bytes, value 8 bytes big-endian; written to
    ``out``, or a new folder, each colour's records in order.
    """
    log = _running_counts(spark, tables_dir).withColumn("step", F.col("step").cast("int"))
    log = log.withColumn("key", F.col("color").cast("binary")).withColumn("value", long_to_bytes8(F.col("count").cast("bigint")))
    order = ["key", "log_time", "partition", "offset", "step"]
    return publish(log, out or fresh_dir(spark, "preference_changelog"), order, ["partition", "offset", "step", "key", "value"])


def preference_counts_as_of(spark: SparkSession, tables_dir: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """Colour counts over the records that arrived (by log time) before ``cut``."""
    prefs = _timed_prefs(spark, tables_dir).where(F.col("log_time") < cut_timestamp(cut))
    return counts_of(prefs)


def preference_counts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-of-day colour counts for every UTC day of the log.

    Deltas are summed per colour and day, then accumulated per colour over a
    calendar from its first day to the log's last day (one row per day, so
    the window per colour is at most the number of days).
    """
    prefs = _timed_prefs(spark, tables_dir).withColumn("day", utc_day(F.col("log_time")))
    daily = deltas_of(prefs, keep=["day"]).groupBy("color", "day").agg(F.sum("delta").alias("delta"))
    last_day = prefs.agg(F.max("day")).scalar()
    first = daily.groupBy("color").agg(F.min("day").alias("first_day"))
    calendar = first.select("color", F.explode(F.sequence(F.col("first_day"), last_day)).alias("day"))
    filled = calendar.join(daily, on=["color", "day"], how="left")
    w = Window.partitionBy("color").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.select("day", "color", F.sum(F.coalesce("delta", F.lit(0))).over(w).cast("bigint").alias("count"))
