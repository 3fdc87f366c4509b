"""The jobs as Structured Streaming queries.

Every query reads its log or logs as a stream with the fixed schema, keeps its
progress in a checkpoint under ``root`` and commits each batch's results there
at once (:mod:`.commits`).  There are two kinds:

* Word counts and balances do not depend on the order of records.  A batch is
  counted by itself and added to the totals so far (:mod:`.totals`).
* Running values, colour counts and enriched purchases depend on the order of
  the log, and records may arrive in another: files are read out of turn, and
  log partitions run ahead of each other.  Their results are kept by slices of
  log time; a late record takes its proper place, and only the slices from
  there on are computed again (:mod:`.slices`).

All functions take the same options:

``root``
    The folder that holds progress and results.  Running again with the same
    folder resumes without losing or repeating records.
``source``
    Gives the stream of a log by its name, for instance a live topic through
    ``read_log(spark, "", stream=True, fmt="kafka", options=...)``.  By default
    it is the log stored in ``tables_dir``, whose folder may still be empty.
``every``
    A time such as "10 seconds".  The query then keeps running and picks up new
    records that often, until it is stopped or the process is interrupted.
    Without it, the query ends when it has read all records at hand.

The result as of then is returned as a batch DataFrame.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import explode_tokens
from ..functions.time import floor_millis
from ..operators.changelog import regroup_deltas, with_previous_value
from ..operators.ordered import Agg, running, time_chunk
from ..plans import enrichment
from ..plans.balances import last_time, parse_transactions, with_transaction
from ..plans.words import count_tokens
from ..session import fresh_dir
from ..sources.logs import LINE_LOG, PREF_LOG, PURCHASE_LOG, TXN_LOG, USER_LOG, stream_table_log
from . import slices, totals
from .commits import Commits
from .deliveries import first_deliveries
from .slices import POSITION, SlicedJob, State, before_all, going_on

Source = Callable[[str], DataFrame]

ORDER = ["log_time", "partition", "offset"]


def run(stream: DataFrame, root: str, apply: Callable[[DataFrame, int], object], every: str | None) -> None:
    """Give every batch of ``stream`` to ``apply``, up to the records at hand or until stopped."""
    writer = stream.writeStream.foreachBatch(lambda batch, number: apply(batch, number) and None)
    writer = writer.option("checkpointLocation", os.path.join(root, "checkpoint"))
    query = (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()
    try:
        query.awaitTermination()
    except KeyboardInterrupt:
        query.stop()


def _stored_logs(spark: SparkSession, tables_dir: str, max_files: int | None) -> Source:
    return lambda name: stream_table_log(spark, tables_dir, name, max_files_per_trigger=max_files)


# --- totals that do not depend on log order -------------------------------------

def _added_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("word").agg(F.sum("count").alias("count"))


def word_count_stream(
    spark: SparkSession, tables_dir: str, *, root: str | None = None, max_files_per_trigger: int | None = None,
    source: Source | None = None, every: str | None = None,
) -> DataFrame:
    """Word counts kept current over the line log read as a stream; returns the final counts."""
    root = root or fresh_dir(spark, "word_count_stream")
    store = Commits(spark, os.path.join(root, "counts"))
    lines = (source or _stored_logs(spark, tables_dir, max_files_per_trigger))(LINE_LOG)

    def apply(batch: DataFrame, number: int) -> None:
        counts = count_tokens(explode_tokens(batch.withColumn("value", F.col("value").cast("string")), "value"))
        totals.add(store, number, {"counts": counts}, {"counts": _added_counts})

    run(first_deliveries(lines.select("partition", "offset", "value")), root, apply, every)
    return totals.current(store, "counts", "word string, count long", _added_counts)


def _added_balances(rows: DataFrame) -> DataFrame:
    return rows.groupBy("name").agg(F.sum("balance").alias("balance"), F.sum("count").alias("count"), F.max("last_ms").alias("last_ms"))


def _follow_balances(
    spark: SparkSession, tables_dir: str, root: str | None, max_files: int | None, source: Source | None, every: str | None
) -> Commits:
    """Add valid transactions to the balances, and append the others to the rejects, from one parse of each record."""
    root = root or fresh_dir(spark, "balances_stream")
    store = Commits(spark, os.path.join(root, "balances"))
    log = (source or _stored_logs(spark, tables_dir, max_files))(TXN_LOG)

    def apply(batch: DataFrame, number: int) -> None:
        recs = parse_transactions(batch.withColumn("value", F.col("value").cast("string")))
        text = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
        places = store.write("parsed", recs.select("partition", "offset", text, "reason", "name", "amount", floor_millis(F.col("time_us")).alias("ms")))
        parsed = store.read("parsed", "partition int, offset long, value string, reason string, name string, amount long, ms long", places)
        added = parsed.where("reason is null and name is not null").groupBy("name").agg(
            F.sum("amount").alias("balance"), F.count(F.lit(1)).alias("count"), F.max("ms").alias("last_ms")
        )
        rejects = parsed.where("reason is not null").select("partition", "offset", "value", "reason")
        totals.add(store, number, {"balances": added, "rejects": rejects}, {"balances": _added_balances})

    run(first_deliveries(log.select("partition", "offset", "value")), root, apply, every)
    return store


def account_balances_stream(
    spark: SparkSession, tables_dir: str, *, root: str | None = None, max_files_per_trigger: int | None = None,
    source: Source | None = None, every: str | None = None,
) -> DataFrame:
    """Balances kept current over the transaction log read as a stream; invalid records go to the rejects."""
    store = _follow_balances(spark, tables_dir, root, max_files_per_trigger, source, every)
    rows = totals.current(store, "balances", "name string, balance long, count long, last_ms long", _added_balances)
    return rows.select("name", "balance", "count", last_time(F.col("last_ms")).alias("lastTime"))


def transaction_rejects_stream(
    spark: SparkSession, tables_dir: str, *, root: str | None = None, max_files_per_trigger: int | None = None,
    source: Source | None = None, every: str | None = None,
) -> DataFrame:
    """The records that the streaming balance job set aside, each appended once, with the reason."""
    store = _follow_balances(spark, tables_dir, root, max_files_per_trigger, source, every)
    return totals.current(store, "rejects", "partition int, offset long, value string, reason string")


# --- results that depend on log order -------------------------------------------

def _decoded(log: DataFrame) -> DataFrame:
    return log.select(*POSITION, "timestamp", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def _last_by_key(records: DataFrame) -> DataFrame:
    """Each key's last value in every slice; a key stays in one partition, so offsets order its records."""
    return records.where("key is not null").groupBy("key", "slice").agg(F.max_by("value", "offset").alias("value"))


def _word_changes(records: DataFrame, starts: dict[str, DataFrame]) -> DataFrame:
    tokens = explode_tokens(records, "value", keep=["slice", *ORDER]).withColumnRenamed("token", "word").withColumn("n", F.lit(1))
    start = starts["words"].withColumnRenamed("count", "n")
    counted = going_on(tokens, start, ["word"], [*ORDER, "pos"], [Agg("count", "sum", "n")])
    return counted.select("partition", "offset", F.col("pos").cast("int").alias("pos"), "word", "count", "slice")


WORD_CHANGES = SlicedJob(
    records=lambda log: log.select(*POSITION, "timestamp", F.col("value").cast("string").alias("value")),
    kept="value string",
    output=_word_changes,
    schema="partition int, offset long, pos int, word string, count long",
    states={
        # Counts only grow, so the last one is the greatest.
        "words": State(["word"], "count", lambda _, out: out.groupBy("word", "slice").agg(F.max("count").alias("count")), "word string, count long"),
    },
    keyed="value is not null",
)


def _balance_changes(records: DataFrame, starts: dict[str, DataFrame]) -> DataFrame:
    valid = records.where("name is not null").select("slice", *ORDER, "name", "amount", F.lit(1).alias("n"), "time_ms")
    start = starts["accounts"].select("name", F.col("balance").alias("amount"), F.col("count").alias("n"), F.col("last_ms").alias("time_ms"))
    aggs = [Agg("balance", "sum", "amount"), Agg("count", "sum", "n"), Agg("last_ms", "max", "time_ms")]
    return going_on(valid, start, ["name"], ORDER, aggs).select("partition", "offset", "name", "amount", "balance", "count", "last_ms", "slice")


def _last_balances(_: DataFrame, output: DataFrame) -> DataFrame:
    last = output.groupBy("name", "slice").agg(F.max(F.struct("count", "balance", "last_ms")).alias("last"))
    return last.select("name", "slice", "last.balance", "last.count", "last.last_ms")


BALANCE_CHANGES = SlicedJob(
    records=lambda log: with_transaction(log, [*POSITION, "timestamp"]),
    kept="name string, amount long, time_ms long",
    output=_balance_changes,
    schema="partition int, offset long, name string, amount long, balance long, count long, last_ms long",
    states={"accounts": State(["name"], "count", _last_balances, "name string, balance long, count long, last_ms long")},
    keyed="name is not null",
)


def _colour_deltas(records: DataFrame, users: DataFrame) -> DataFrame:
    """What each record takes from one colour and adds to another, given the users' colours before."""
    before = users.select("key", "value", F.lit(-1).alias("offset"))
    prefs = records.where("key is not null").unionByName(before, allowMissingColumns=True)
    return regroup_deltas(with_previous_value(prefs).where("offset >= 0"), keep=["slice", *ORDER])


def _colour_changes(records: DataFrame, starts: dict[str, DataFrame]) -> DataFrame:
    deltas = _colour_deltas(records, starts["users"])
    start = starts["colours"].withColumnRenamed("count", "delta")
    counted = going_on(deltas, start, ["color"], [*ORDER, "step"], [Agg("count", "sum", "delta")])
    return counted.select(*ORDER, "step", "color", "count", "slice")


def _colour_totals(records: DataFrame, starts: dict[str, DataFrame]) -> DataFrame:
    """Counts at the end of every slice in which a colour was left or taken."""
    daily = _colour_deltas(records, starts["users"]).groupBy("color", "slice").agg(F.sum("delta").alias("delta"))
    both = daily.unionByName(starts["colours"].select("color", F.lit(-1).alias("slice"), F.col("count").alias("delta")))
    so_far = F.expr("sum(delta) over (partition by color order by slice)")
    return both.select("color", so_far.alias("count"), "slice").where("slice >= 0")


_USERS = State(["key"], "value", lambda records, _: _last_by_key(records), "key string, value string")

COLOUR_CHANGES = SlicedJob(
    records=_decoded,
    kept="key string, value string",
    output=_colour_changes,
    schema="log_time timestamp, partition int, offset long, step int, color string, count long",
    states={
        "users": _USERS,
        "colours": State(
            ["color"], "count",
            lambda _, out: out.groupBy("color", "slice").agg(F.max_by("count", F.struct(*ORDER, "step")).alias("count")),
            "color string, count long",
        ),
    },
)

COLOUR_TOTALS = SlicedJob(
    records=_decoded,
    kept="key string, value string",
    output=_colour_totals,
    schema="color string, count long",
    states={"users": _USERS, "colours": State(["color"], "count", lambda _, out: out, "color string, count long")},
)


def _profile_versions(records: DataFrame, profiles: DataFrame) -> DataFrame:
    """The user records of the changed slices, after the profiles that were current at their start."""
    users = records.where((F.col("topic") == USER_LOG) & F.col("key").isNotNull()).select("key", *ORDER, "value")
    return users.unionByName(profiles.select("key", before_all().alias("log_time"), F.lit(-1).alias("partition"), F.lit(-1).alias("offset"), "value"))


def _purchases(records: DataFrame) -> DataFrame:
    return records.where((F.col("topic") == PURCHASE_LOG) & F.col("key").isNotNull() & F.col("value").isNotNull())


def _enriched(records: DataFrame, starts: dict[str, DataFrame]) -> DataFrame:
    """One row for the left join and, if a live profile was found, one for the inner join."""
    versions = _profile_versions(records, starts["profiles"])
    rows = enrichment.enrich(enrichment.versions_asof(_purchases(records), versions, ("slice",)), ("slice",))
    joins = F.when(F.col("matched"), F.array(F.lit("left"), F.lit("inner"))).otherwise(F.array(F.lit("left")))
    return rows.select(F.explode(joins).alias("join"), *enrichment.OUTPUT, "slice")


ENRICHED_PURCHASES = SlicedJob(
    records=_decoded,
    kept="key string, value string",
    output=_enriched,
    schema="join string, partition int, offset long, key string, title string, firstName string, lastName string, ok boolean",
    states={"profiles": State(["key"], "value", lambda records, _: _last_by_key(records.where(F.col("topic") == USER_LOG)), "key string, value string")},
)


def _awaited(records: DataFrame, starts: dict[str, DataFrame]) -> DataFrame:
    """A row for each purchase that begins to wait for a profile, in that slice, and one for each that stops, in that slice.

    A purchase that is released within its own slice has the second row only.
    """
    versions = _profile_versions(records, starts["profiles"])
    came = enrichment.versions_asof(_purchases(records), versions, ("slice",)).where("not matched")
    facts = ["key", *ORDER, "value"]
    waiting = came.select(*facts, F.col("slice").alias("since")).unionByName(starts["waiting"].select(*facts), allowMissingColumns=True)
    # The next profile of the same user, whichever purchases lie between: the last one seen when going backwards.
    live = records.where((F.col("topic") == USER_LOG) & F.col("key").isNotNull() & F.col("value").isNotNull())
    profile = F.struct("log_time", F.col("value").alias("user_value"), "slice").alias("profile")
    both = waiting.withColumn("side", F.lit(1)).unionByName(live.select("key", *ORDER, profile, F.lit(0).alias("side")), allowMissingColumns=True)
    both = both.withColumn("chunk", time_chunk("log_time"))
    met = running(both, ["key"], ["log_time", "side", "partition", "offset"], "chunk", [Agg("next", "last", "profile")], reverse=True).where("side = 1")

    here = ["partition", "offset", "key", "log_time"]
    released = met.where("next is not null").select(*here, "value", "next.user_value", F.col("next.log_time").alias("released"), F.lit(True).alias("matched"), "next.slice")
    done = enrichment.enrich(released, ("log_time", "released", "slice")).drop("matched")
    done = done.withColumn("record", F.when(F.col("ok"), F.to_json(F.struct("title", "firstName", "lastName"))))
    begun = met.where("since is not null and (next is null or next.slice > since)").select(*here, "value", F.col("since").alias("slice"))
    return done.unionByName(begun, allowMissingColumns=True)


AWAITED_PROFILES = SlicedJob(
    records=_decoded,
    kept="key string, value string",
    output=_awaited,
    schema="partition int, offset long, key string, log_time timestamp, value string, released timestamp, "
    "title string, firstName string, lastName string, ok boolean, record string",
    states={
        "profiles": ENRICHED_PURCHASES.states["profiles"],
        # Release rows have no value, which ends the wait.
        "waiting": State(
            ["partition", "offset"], "value",
            lambda _, out: out.select("partition", "offset", "key", "log_time", "value", "slice"),
            "partition int, offset long, key string, log_time timestamp, value string",
        ),
    },
)


def follow(
    spark: SparkSession, tables_dir: str, job: SlicedJob, logs: list[str], root: str, *,
    max_files_per_trigger: int | None = None, source: Source | None = None, every: str | None = None, width_ms: int = slices.DAY_MS,
) -> Commits:
    """Keep the results of ``job`` over ``logs`` up to date under ``root``, in slices of ``width_ms`` of log time."""
    store = Commits(spark, os.path.join(root, "slices"))
    source = source or _stored_logs(spark, tables_dir, max_files_per_trigger)
    streams = [source(name).withColumn("topic", F.lit(name)) for name in logs]
    run(reduce(DataFrame.unionByName, streams), root, lambda batch, _: slices.update(job, store, batch, width_ms), every)
    return store


def word_count_stream_every_update(spark: SparkSession, tables_dir: str, *, root: str | None = None, **options) -> DataFrame:
    """The count of each word after every occurrence, over all records received so far."""
    store = follow(spark, tables_dir, WORD_CHANGES, [LINE_LOG], root or fresh_dir(spark, "word_count_every_update"), **options)
    return slices.result(WORD_CHANGES, store).drop("slice")


def account_balance_stream_every_update(spark: SparkSession, tables_dir: str, *, root: str | None = None, **options) -> DataFrame:
    """The balance after every transaction, over all records received so far."""
    store = follow(spark, tables_dir, BALANCE_CHANGES, [TXN_LOG], root or fresh_dir(spark, "balances_every_update"), **options)
    return slices.result(BALANCE_CHANGES, store).select("partition", "offset", "name", "balance", "count", last_time(F.col("last_ms")).alias("lastTime"))


def overdraft_alerts_stream(spark: SparkSession, tables_dir: str, *, root: str | None = None, **options) -> DataFrame:
    """One alert for every transaction that takes its account from 0 or more to below 0."""
    store = follow(spark, tables_dir, BALANCE_CHANGES, [TXN_LOG], root or fresh_dir(spark, "overdrafts"), **options)
    changes = slices.result(BALANCE_CHANGES, store).select("partition", "offset", "name", "amount", "balance")
    return changes.where("balance < 0 and balance - amount >= 0")


def preference_counts_stream(spark: SparkSession, tables_dir: str, *, root: str | None = None, **options) -> DataFrame:
    """Users per current colour over the preference log read as an upsert stream; vacated colours stay at 0."""
    store = follow(spark, tables_dir, COLOUR_TOTALS, [PREF_LOG], root or fresh_dir(spark, "preference_stream"), **options)
    return slices.current(COLOUR_TOTALS, store, "colours")


def preference_counts_stream_incremental(spark: SparkSession, tables_dir: str, *, root: str | None = None, **options) -> DataFrame:
    """Users per colour at the end of every UTC day, vacated colours at 0; the last day's counts are the current ones.

    A run reads new records and what is stored from the earliest day on that
    they change; it does not touch earlier days.
    """
    store = follow(spark, tables_dir, COLOUR_TOTALS, [PREF_LOG], root or fresh_dir(spark, "preference_days"), **options)
    days = slices.slice_ends(COLOUR_TOTALS, store, "colours")
    return days.select(F.date_from_unix_date(F.col("slice").cast("int")).alias("day"), "color", "count")


def preference_count_stream_every_update(spark: SparkSession, tables_dir: str, *, root: str | None = None, **options) -> DataFrame:
    """Every retraction and addition with the colour's count after it, over all records received so far."""
    store = follow(spark, tables_dir, COLOUR_CHANGES, [PREF_LOG], root or fresh_dir(spark, "preference_every_update"), **options)
    return slices.result(COLOUR_CHANGES, store).select("partition", "offset", "step", "color", "count")


def enriched_purchases_stream(spark: SparkSession, tables_dir: str, *, root: str | None = None, **options) -> DataFrame:
    """Purchases enriched from a live user table; one pass over them feeds the left and inner outputs.

    Both logs are streamed.  The profiles current at the start of a slice are
    stored, so new purchases meet them without the user log being read again.
    """
    store = follow(spark, tables_dir, ENRICHED_PURCHASES, [USER_LOG, PURCHASE_LOG], root or fresh_dir(spark, "enrich_stream"), **options)
    return slices.result(ENRICHED_PURCHASES, store).drop("slice")


def awaited_enrichment_stream(spark: SparkSession, tables_dir: str, *, root: str | None = None, **options) -> DataFrame:
    """Purchases that came before their user's profile, enriched with it as soon as it arrives.

    Purchases wait in the stored state, whatever the time, until a profile
    releases them; each is then written once, with its JSON ``record`` for
    publishing.  The result also lists those that still wait, without names.
    """
    store = follow(spark, tables_dir, AWAITED_PROFILES, [USER_LOG, PURCHASE_LOG], root or fresh_dir(spark, "awaited"), **options)
    columns = ["partition", "offset", "key", "released", "title", "firstName", "lastName", "ok"]
    done = slices.result(AWAITED_PROFILES, store).where("released is not null").select(*columns)
    waiting = slices.current(AWAITED_PROFILES, store, "waiting").select(
        "partition", "offset", "key", "value", F.lit(None).cast("string").alias("user_value"), F.lit(False).alias("matched"), F.lit(None).cast("timestamp").alias("released")
    )
    return done.unionByName(enrichment.enrich(waiting, ("released",)).select(*columns))
