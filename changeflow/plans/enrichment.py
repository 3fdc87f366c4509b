"""Purchases enriched with user profiles.

*As-of* enrichment gives each purchase the profile version current when it
arrived: the key's last ``user_log`` record at or before the purchase in
order of (log time, user records first on ties, partition, offset).  No
version, or a delete, is no match; later profile changes never alter earlier
rows.  *Settled* enrichment uses each key's final record instead.

Output rows carry ``title`` from the purchase and ``firstName`` /
``lastName`` from the profile; when either JSON value is not a well-formed
object all three are null and ``ok`` is false.  Purchases with a null key or
value are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json import settle, string_field, with_object
from ..functions.time import utc_day
from ..operators.asof import asof_join
from ..operators.changelog import latest_by_key
from ..operators.ordered import offset_chunk
from ..session import fresh_dir
from ..sources.logs import PURCHASE_LOG, read_table_log
from ..sources.sinks import publish, with_records
from .profiles import timed_users, users
from .records import records, timed_records

OUTPUT = ["partition", "offset", "key", "title", "firstName", "lastName", "ok"]


def timed_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = timed_records(spark, tables_dir, PURCHASE_LOG, ["key", "value"])
    return p.where(F.col("key").isNotNull() & F.col("value").isNotNull())


def versions_asof(purchases: DataFrame, user_records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Purchases with ``user_value`` current at arrival, ``seen`` (a version exists)
    and ``matched`` (it is not a delete), and their columns named in ``keep``."""
    versions = user_records.select("key", "log_time", "partition", "offset", F.col("value").alias("user_value"))
    facts = purchases.select("key", "log_time", "partition", "offset", "value", *keep)
    joined = asof_join(facts, versions, version_cols=["user_value"])
    return joined.select(
        *keep,
        "partition",
        "offset",
        "key",
        "log_time",
        "value",
        F.col("version.user_value").alias("user_value"),
        F.col("version").isNotNull().alias("seen"),
        F.col("version.user_value").isNotNull().alias("matched"),
    )


def enrich(m: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """From ``value`` (purchase JSON), ``user_value`` and ``matched`` to the output columns
    (plus ``matched`` and ``keep``).  An unmatched purchase parses only its own JSON."""
    staged = with_object(with_object(m, "value", "__pobj"), "user_value", "__uobj")
    p_ok = F.col("__pobj").isNotNull()
    u_ok = ~F.col("matched") | F.col("__uobj").isNotNull()
    staged = staged.withColumn("ok", p_ok & u_ok)
    ok, matched = F.col("ok"), F.col("matched")
    return settle(staged.select(
        *keep,
        "partition",
        "offset",
        "key",
        F.when(ok, string_field(F.col("__pobj"), "title")).alias("title"),
        F.when(ok & matched, string_field(F.col("__uobj"), "firstName")).alias("firstName"),
        F.when(ok & matched, string_field(F.col("__uobj"), "lastName")).alias("lastName"),
        "ok",
        "matched",
    ))


def asof_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchase with the as-of enrichment and ``matched``."""
    return enrich(versions_asof(timed_purchases(spark, tables_dir), timed_users(spark, tables_dir)))


def enriched_purchases_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchase enriched with the profile current when it arrived (null names if none)."""
    return asof_enriched(spark, tables_dir).select(*OUTPUT)


def enriched_purchases_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases that found a live profile when they arrived, enriched with it."""
    return asof_enriched(spark, tables_dir).where(F.col("matched")).select(*OUTPUT)


def published_enriched(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Every purchase enriched as on its arrival, each written with its JSON record (null value if ``ok`` is false)."""
    return _with_json(asof_enriched(spark, tables_dir), out or fresh_dir(spark, "enriched"))


def published_matched(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Purchases that found a live profile when they arrived, each written with its JSON record."""
    return _with_json(asof_enriched(spark, tables_dir).where(F.col("matched")), out or fresh_dir(spark, "enriched_inner"))


def _with_json(enriched: DataFrame, out: str) -> DataFrame:
    value = F.when(F.col("ok"), F.to_json(F.struct("title", "firstName", "lastName")).cast("binary"))
    return with_records(enriched.select(*OUTPUT), out, F.col("key").cast("binary"), value, ["partition", "offset"])


def enriched_purchase_export(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The as-of left join published as keyed JSON records; null value when a JSON value was malformed."""
    order = ["key", "partition", "offset"]
    return publish(_as_json(asof_enriched(spark, tables_dir)), out or fresh_dir(spark, "enriched"), order, ["partition", "offset", "key", "value"])


def _as_json(enriched: DataFrame) -> DataFrame:
    value = F.when(F.col("ok"), F.to_json(F.struct("title", "firstName", "lastName")))
    return enriched.select("partition", "offset", "key", value.alias("value"))


def enriched_purchase_inner_export(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Purchases that found a live profile, published as keyed JSON records to ``out`` or a new folder."""
    records_ = _as_json(asof_enriched(spark, tables_dir).where(F.col("matched")))
    order = ["key", "partition", "offset"]
    return publish(records_, out or fresh_dir(spark, "enriched_inner"), order, ["partition", "offset", "key", "value"])


def enrichment_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long before each purchase its profile version arrived, in milliseconds; null without a live profile."""
    profiles = timed_users(spark, tables_dir).withColumn("version_time", F.col("log_time"))
    facts = timed_purchases(spark, tables_dir).select("key", "log_time", "partition", "offset")
    joined = asof_join(facts, profiles.select("key", "log_time", "partition", "offset", "value", "version_time"), version_cols=["value", "version_time"])
    lag = F.floor((F.unix_micros("log_time") - F.unix_micros("version.version_time")) / 1000).cast("bigint")
    return joined.select("partition", "offset", "key", F.when(F.col("version.value").isNotNull(), lag).alias("lag_ms"))


def unmatched_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases without a live profile on arrival: ``unknown`` (never seen) or ``deleted``."""
    v = versions_asof(timed_purchases(spark, tables_dir), timed_users(spark, tables_dir))
    return v.where(~F.col("matched")).select(
        "partition", "offset", "key", F.when(F.col("seen"), F.lit("deleted")).otherwise(F.lit("unknown")).alias("reason")
    )


def enrichment_match_rate_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of purchase log time: purchases and how many found a live profile."""
    v = versions_asof(timed_purchases(spark, tables_dir), timed_users(spark, tables_dir))
    return v.groupBy(utc_day(F.col("log_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("purchases"), F.count(F.when(F.col("matched"), F.lit(1))).alias("matched")
    )


def final_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each buyer's final user record as ``user_value``, once per offset range in which they bought.

    Purchases meet it by ``key`` and ``__range``, so those of a user who buys
    very often are spread over many tasks.
    """
    final = latest_by_key(users(spark, tables_dir), "key", ["offset"], ["value"]).select(
        "key", F.col("value").alias("user_value")
    )
    bought = read_table_log(spark, tables_dir, PURCHASE_LOG).where(F.col("key").isNotNull() & F.col("value").isNotNull())
    ranges = bought.select(F.col("key").cast("string").alias("key"), offset_chunk().alias("__range")).distinct()
    return ranges.join(final, on="key")


def settled_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases joined to each key's final user record."""
    p = records(spark, tables_dir, PURCHASE_LOG, ["key", "value"])
    p = p.where(F.col("key").isNotNull() & F.col("value").isNotNull()).withColumn("__range", offset_chunk())
    joined = p.join(final_profiles(spark, tables_dir), on=["key", "__range"], how="left")
    return enrich(joined.withColumn("matched", F.col("user_value").isNotNull()))


def enrichment_revisions(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Purchases whose published enrichment later profile changes made outdated, with the value to publish instead.

    ``published`` follows from the profile current when the purchase arrived,
    ``revised`` from the user's final record.  The revised values are written
    as keyed records to ``out`` or a new folder.  Only purchases whose two
    profile texts differ are parsed.
    """
    then = versions_asof(timed_purchases(spark, tables_dir), timed_users(spark, tables_dir))
    then = then.select("partition", "offset", "key", "value", F.col("user_value").alias("old_value"), offset_chunk().alias("__range"))
    both = then.join(final_profiles(spark, tables_dir), on=["key", "__range"], how="left")
    both = both.where(~F.col("old_value").eqNullSafe(F.col("user_value")))
    staged = with_object(with_object(with_object(both, "value", "__pobj"), "old_value", "__old"), "user_value", "__new")

    def text(profile: str, obj: str) -> Column:
        fields = [string_field(F.col("__pobj"), "title").alias("title")]
        fields += [string_field(F.col(obj), name).alias(name) for name in ("firstName", "lastName")]
        ok = F.col("__pobj").isNotNull() & (F.col(profile).isNull() | F.col(obj).isNotNull())
        return F.when(ok, F.to_json(F.struct(*fields)))

    values = settle(staged.select("partition", "offset", "key", text("old_value", "__old").alias("published"), text("user_value", "__new").alias("value")))
    changed = values.where(~F.col("published").eqNullSafe(F.col("value")))
    columns = ["partition", "offset", "key", "published", "value"]
    written = publish(changed, out or fresh_dir(spark, "revisions"), ["key", "partition", "offset"], columns)
    return written.withColumnRenamed("value", "revised")


def enriched_purchases_settled_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases enriched from the final user table, unmatched ones kept with null names."""
    return settled_enriched(spark, tables_dir).select(*OUTPUT)


def enriched_purchases_settled_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases whose user exists at the end, enriched from the final user table."""
    return settled_enriched(spark, tables_dir).where(F.col("matched")).select(*OUTPUT)
