"""User profiles and purchases.

``user_log`` is a changelog of profiles keyed by user id: a JSON object with
``firstName`` and optionally ``lastName``, a null value deleting the user (who
can come back).  ``purchase_log`` holds purchases keyed by the buying user's
id with a JSON object ``{title[, qty]}``.  Missing or JSON-null fields are
null and unknown ones ignored; a value that is not a well-formed JSON object
gives null fields and ``ok = false``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.json import integer_of, settle, string_field, string_of, with_fields, with_object
from ..functions.sketch import distinct_estimate
from ..functions.time import utc_day, utc_week
from ..operators import upsert
from ..operators.changelog import latest_by_key, live
from ..operators.ordered import OFFSET_CHUNK_BITS, offset_chunk, previous_value
from ..session import fresh_dir
from ..sources.logs import PURCHASE_LOG, USER_LOG, read_table_log
from ..sources.sinks import divided, stored, write_log
from .preferences import compact
from .records import DEFAULT_CUT, cut_timestamp, kept, records, timed_records


def parse_profile(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``firstName``, ``lastName`` and ``ok`` parsed from a profile JSON column.

    A null value (delete) gives null names and ``ok = true``.
    """
    staged = with_object(df, value, "__uobj")
    obj = F.col("__uobj")
    return settle(
        staged.withColumn("firstName", string_field(obj, "firstName"))
        .withColumn("lastName", string_field(obj, "lastName"))
        .withColumn("ok", F.col(value).isNull() | obj.isNotNull())
        .drop("__uobj")
    )


def parse_purchase(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``title``, ``qty`` (a JSON integer, else null) and ``ok`` from a purchase JSON column."""
    staged = with_fields(with_object(df, value, "__pobj"), "__pobj", ["qty"], prefix="__p_")
    return settle(
        staged.withColumn("title", string_field(F.col("__pobj"), "title"))
        .withColumn("qty", integer_of("__p_qty", "__p_qty_t"))
        .withColumn("ok", F.col("__pobj").isNotNull())
        .drop("__pobj", "__p_qty", "__p_qty_t")
    )


def users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records(spark, tables_dir, USER_LOG, ["key", "value"]).where(F.col("key").isNotNull())


def timed_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timed_records(spark, tables_dir, USER_LOG, ["key", "value"]).where(F.col("key").isNotNull())


def _divided(parsed: DataFrame, spark: SparkSession, out: str | None) -> tuple[DataFrame, DataFrame]:
    """Parsed records and those whose value is no JSON object, written to a table each; only the latter keep their text."""
    text = F.when(~F.col("ok"), F.col("value"))
    return divided(parsed.withColumn("deleted", F.col("value").isNull()).withColumn("value", text), ~F.col("ok"), out or fresh_dir(spark, "ingested"))


def user_profile_ingest(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Every profile change as a typed row: partition, offset, key, deleted, names, ok.

    Values that are no JSON object are also kept as text, in a rejects table
    written beside the others.
    """
    good, bad = _divided(parse_profile(users(spark, tables_dir)), spark, out)
    return good.unionByName(bad).select("partition", "offset", "key", "deleted", "firstName", "lastName", "ok")


def user_profile_rejects(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Profile changes whose value is not a well-formed JSON object, kept as text."""
    return _divided(parse_profile(users(spark, tables_dir)), spark, out)[1].select("partition", "offset", "key", "value")


def profiles_of(user_records: DataFrame) -> DataFrame:
    """Live profiles: each key's last record by offset, when it is not a delete."""
    current = live(latest_by_key(user_records, "key", ["offset"], ["value"]), "value")
    return parse_profile(current).select("key", "firstName", "lastName", "ok")


def current_user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's latest profile, deletes applied: key, firstName, lastName, ok."""
    return profiles_of(users(spark, tables_dir))


def compact_user_log(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The user log compacted to each key's last record, bytes unchanged, tombstones kept, and written to ``out`` or a new folder."""
    return stored(compact(read_table_log(spark, tables_dir, USER_LOG)), out or fresh_dir(spark, "compacted"))


def user_profile_history(spark: SparkSession, tables_dir: str, bits: int = OFFSET_CHUNK_BITS) -> DataFrame:
    """Each profile version with the arrival interval during which it was current.

    ``valid_to`` is the log time of the key's next record; the look-ahead is
    chunked by offset range so that a user with very many versions is not
    handled by one task.
    """
    recs = timed_users(spark, tables_dir).withColumn("__ochunk", offset_chunk("offset", bits))
    nxt = previous_value(recs, ["key"], ["offset"], "__ochunk", "log_time", "valid_to", following=True)
    versions = parse_profile(nxt.where(F.col("value").isNotNull()))
    return versions.select(
        "key", "partition", "offset", F.col("log_time").alias("valid_from"), "valid_to", "firstName", "lastName", "ok"
    )


def user_profile_merge(spark: SparkSession, tables_dir: str, cut: str = DEFAULT_CUT, table_dir: str | None = None) -> DataFrame:
    """Upsert: profiles live before ``cut`` are stored, then later updates and deletes merged in."""
    table_dir = table_dir or fresh_dir(spark, "profiles")
    recs = timed_users(spark, tables_dir)
    early = profiles_of(recs.where(F.col("log_time") < cut_timestamp(cut)))
    later = latest_by_key(recs.where(F.col("log_time") >= cut_timestamp(cut)), "key", ["offset"], ["value"])
    changes = parse_profile(later).select(
        "key", "firstName", "lastName", "ok", F.col("value").isNull().alias("deleted")
    )
    upsert.create_table(spark, table_dir, early, batch=f"before {cut}")
    combine = upsert.replace_by_key("key", "deleted")
    upsert.merge(spark, table_dir, changes, f"from {cut}", combine)
    return upsert.merge(spark, table_dir, changes, f"from {cut}", combine)


def live_user_counts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with a live profile at the end of each UTC day of the log.

    Each user's end-of-day state is taken on the days it has records, its
    change against the previous such day summed per day, and the sums
    accumulated over the calendar (one row per day).
    """
    recs = timed_users(spark, tables_dir).withColumn("day", utc_day(F.col("log_time")))
    eod = recs.groupBy("key", "day").agg(F.max_by(F.col("value").isNotNull(), F.col("offset")).alias("is_live"))
    per_key = Window.partitionBy("key").orderBy("day")
    change = eod.select(
        "day",
        (F.col("is_live").cast("int") - F.coalesce(F.lag("is_live").over(per_key), F.lit(False)).cast("int")).alias("delta"),
    )
    per_day = change.groupBy("day").agg(F.sum("delta").alias("delta"))
    span = recs.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    filled = calendar.join(per_day, on="day", how="left")
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.select("day", F.sum(F.coalesce("delta", F.lit(0))).over(w).cast("bigint").alias("live_users"))


def purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records(spark, tables_dir, PURCHASE_LOG, ["timestamp", "key", "value"])


def purchase_ingest(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Purchases as a typed table: partition, offset, timestamp, key, title, qty, ok.

    Values that are no JSON object are also kept as text, in a rejects table
    written beside the others.
    """
    parsed = parse_purchase(purchases(spark, tables_dir).where(F.col("value").isNotNull()))
    good, bad = _divided(parsed, spark, out)
    return good.unionByName(bad).select("partition", "offset", "timestamp", "key", "title", "qty", "ok")


def purchase_rejects(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Purchases whose value is not a well-formed JSON object, kept as text."""
    parsed = parse_purchase(purchases(spark, tables_dir).where(F.col("value").isNotNull()))
    return _divided(parsed, spark, out)[1].select("partition", "offset", "key", "value")


def purchases_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of purchases and latest purchase time per buying user."""
    p = purchases(spark, tables_dir).where(F.col("key").isNotNull() & F.col("value").isNotNull())
    return p.groupBy("key").agg(F.count(F.lit(1)).alias("purchases"), F.max("timestamp").alias("last_purchase"))


def purchases_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases and distinct buyers per exact title (JSON string titles only)."""
    p = purchases(spark, tables_dir).where(F.col("value").isNotNull())
    staged = with_fields(with_object(p, "value", "__pobj"), "__pobj", ["title"], prefix="__p_")
    titled = settle(staged.select("key", string_of("__p_title", "__p_title_t").alias("title"))).where(F.col("title").isNotNull())
    return titled.groupBy("title").agg(
        F.count(F.lit(1)).alias("purchases"), F.count_distinct("key").alias("buyers")
    )


def approx_distinct_buyers(spark: SparkSession, tables_dir: str, lg_nom_entries: int = 16) -> DataFrame:
    """Per UTC day of log time: purchases, and an estimate of distinct buyers.

    A theta sketch per day (2^16 nominal entries; exact below that, about
    0.4% relative standard error above), merged across tasks.
    """
    p = timed_records(spark, tables_dir, PURCHASE_LOG, ["key", "value"], keep=False)
    p = p.where(F.col("key").isNotNull() & F.col("value").isNotNull()).withColumn("day", utc_day(F.col("log_time")))
    return p.groupBy("day").agg(
        F.count(F.lit(1)).alias("purchases"),
        distinct_estimate(F.col("key"), lg_nom_entries).alias("buyers"),
    )


def profile_snapshot_diff(spark: SparkSession, tables_dir: str, cut: str = DEFAULT_CUT, out: str | None = None) -> DataFrame:
    """User-table changes between ``cut`` and the end, published as keyed upserts and tombstones.

    A key's state is the value text of its last record (null when deleted or
    not yet seen); one row per key whose state at the end differs from its
    state at ``cut``, with the end state as value (null is a tombstone).  They
    are written as a user log in the folder ``out``, or a new one, in the
    order of their last changes, so every user job can read them.
    """
    recs = timed_users(spark, tables_dir)
    end = latest_by_key(recs, "key", ["offset"], ["value", "log_time", "partition", "offset"])
    before = latest_by_key(recs.where(F.col("log_time") < cut_timestamp(cut)), "key", ["offset"], ["value"])
    both = end.join(before.withColumnRenamed("value", "before"), on="key", how="left")
    changed = both.where(~F.col("value").eqNullSafe(F.col("before"))).drop("before").withColumn("timestamp", F.col("log_time"))
    for column in ("key", "value"):
        changed = changed.withColumn(column, F.col(column).cast("binary"))
    partitions = read_table_log(spark, tables_dir, USER_LOG).agg(F.max("partition") + 1).scalar()
    log = write_log(changed, out or fresh_dir(spark, "profile_changes"), USER_LOG, ["log_time", "partition", "offset"], partitions)
    return log.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def buyer_retention_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the users who first bought in a week (``cohort``), how many bought in that and each later week.

    A buyer is reduced to the set of their weeks before any shuffle, so busy
    buyers cost no more than others.
    """
    bought = timed_records(spark, tables_dir, PURCHASE_LOG, ["key", "value"], keep=False).where("key is not null and value is not null")
    buyers = bought.groupBy("key").agg(F.collect_set(utc_week(F.col("log_time"))).alias("weeks"))
    seen = buyers.select(F.array_min("weeks").alias("cohort"), F.explode("weeks").alias("week"))
    active = kept(seen.groupBy("cohort", "week").agg(F.count(F.lit(1)).alias("active")))
    cohorts = active.where("cohort = week").select("cohort", F.col("active").alias("buyers"))
    weeks = F.sequence("cohort", active.agg(F.max("week")).scalar(), F.expr("interval 7 days"))
    every = cohorts.select("cohort", F.explode(weeks).alias("week"), "buyers")
    return every.join(active, ["cohort", "week"], "left").fillna(0, ["active"])
