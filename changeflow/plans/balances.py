"""Account balances from the transaction log.

A transaction is a JSON object ``{uuid, name, amount, time}``; the account is
``name`` (exact text).  A record is valid when its value is a JSON object,
``amount`` a JSON integer within 64 bits and ``time`` ISO-8601 instant text
or a JSON number of epoch seconds; unknown fields are ignored.  Invalid
records go to a rejects table with the first failing check; records without
a name are left out of balances.  A balance is the sum of amounts, the
number of records and the greatest time cut to milliseconds, never before
1970-01-01T00:00:00Z.  Repeated uuids, late records and negative amounts
count in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.json import integer_of, settle, strict_string_field, string_field, string_of, with_fields, with_object
from ..functions.time import (
    floor_millis,
    with_instant_micros,
    iso_millis_text,
    millis_not_before_epoch,
    utc_day,
    utc_day_of_millis,
    utc_week,
)
from ..operators import upsert
from ..operators.fold import fold_by_key
from ..operators.ordered import TIME_CHUNK_MS, Agg, running, time_chunk, with_log_time
from ..session import fresh_dir
from ..sources.logs import TXN_LOG, read_table_log
from ..sources.sinks import divided, publish, with_records, write_log
from .records import DEFAULT_CUT, cut_timestamp, kept, records, timed_records

ORDER = ["log_time", "partition", "offset"]


def parse_transactions(recs: DataFrame, *, text_uuid: bool = False) -> DataFrame:
    """Typed transactions with ``reason``: null when valid, else the first failing check.

    Checks in order: ``not_object``, ``bad_amount``, ``bad_time``.  Null
    values are skipped.  The JSON is parsed once per record and each field
    looked up once.  With ``text_uuid``, a uuid that is not a JSON string is
    null.
    """
    return _parsed(recs.where(F.col("value").isNotNull()), strict_string_field if text_uuid else string_field)


def _parsed(recs: DataFrame, uuid_field=string_field) -> DataFrame:
    staged = with_fields(with_object(recs, "value"), "__obj", ["amount", "time"])
    staged = with_instant_micros(staged, "__f_time", "__f_time_t", "time_us")
    obj = F.col("__obj")
    typed = staged.select(
        *recs.columns,
        uuid_field(obj, "uuid").alias("uuid"),
        string_field(obj, "name").alias("name"),
        integer_of("__f_amount", "__f_amount_t").alias("amount"),
        "time_us",
        obj.isNull().alias("__not_object"),
    )
    reason = (
        F.when(F.col("__not_object"), F.lit("not_object"))
        .when(F.col("amount").isNull(), F.lit("bad_amount"))
        .when(F.col("time_us").isNull(), F.lit("bad_time"))
    )
    return settle(typed.withColumn("reason", reason).drop("__not_object"))


def _valid_named(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull() & F.col("name").isNotNull()).withColumn(
        "time_ms", floor_millis(F.col("time_us"))
    )


def transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_transactions(records(spark, tables_dir, TXN_LOG, ["timestamp", "value"]))


def timed_transactions(spark: SparkSession, tables_dir: str, *, keep: bool = True) -> DataFrame:
    """Valid transactions that name an account, with their log time: position, name, amount, time_ms.

    The JSON is parsed first, so only these narrow columns are shuffled and
    :func:`~.records.kept` (unless ``keep`` is false, for jobs that read them
    once).  Records without a valid transaction still count for log time.
    """
    position = ["topic", "partition", "offset", "timestamp"]
    raw = read_table_log(spark, tables_dir, TXN_LOG)
    parsed = _parsed(raw.select(*position, F.col("value").cast("string").alias("value")))
    typed = parsed.select(*position, "name", "amount", "time_us", "reason")
    valid = _valid_named(with_log_time(typed, clock=raw.select(*position)))
    valid = valid.select("partition", "offset", "log_time", "name", "amount", "time_ms")
    return kept(valid) if keep else valid


def with_transaction(log: DataFrame, position: list[str]) -> DataFrame:
    """Log records as ``position``, ``name``, ``amount`` and ``time_ms``, null unless a valid transaction names an account."""
    parsed = _parsed(log.select(*position, F.col("value").cast("string").alias("value")))
    valid = F.col("reason").isNull() & F.col("name").isNotNull()
    values = {"name": F.col("name"), "amount": F.col("amount"), "time_ms": floor_millis(F.col("time_us"))}
    return parsed.select(*position, *[F.when(valid, c).alias(name) for name, c in values.items()])


def last_time(ms: Column) -> Column:
    return F.timestamp_millis(millis_not_before_epoch(ms))


def balances_of(valid: DataFrame) -> DataFrame:
    """Balance per account from valid named transactions (partial-aggregated)."""
    agg = valid.groupBy("name").agg(
        F.sum("amount").alias("balance"), F.count(F.lit(1)).alias("count"), F.max("time_ms").alias("__ms")
    )
    return agg.select("name", "balance", "count", last_time(F.col("__ms")).alias("lastTime"))


def transaction_ingest(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Valid transactions as a typed table; times cut to microseconds.  Invalid ones go to a rejects table beside it."""
    valid, _ = _typed_tables(spark, tables_dir, out)
    return valid.select("partition", "offset", "timestamp", "uuid", "name", "amount", F.timestamp_micros("time_us").alias("time"))


def transaction_rejects(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Records whose value fails validation, with the value text and the reason."""
    return _typed_tables(spark, tables_dir, out)[1].select("partition", "offset", "value", "reason")


def _typed_tables(spark: SparkSession, tables_dir: str, out: str | None) -> tuple[DataFrame, DataFrame]:
    rows = transactions(spark, tables_dir)
    rows = rows.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))
    return divided(rows, F.col("reason").isNotNull(), out or fresh_dir(spark, "transactions"))


def transaction_tables(spark: SparkSession, tables_dir: str, out: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Valid transactions with their log time, and the rejects, written to a table each from one parse of the log.

    Both have the columns partition, offset, timestamp, log_time, uuid, name,
    amount, time_us, value (null if valid) and reason.
    """
    position = ["topic", "partition", "offset", "timestamp"]
    raw = read_table_log(spark, tables_dir, TXN_LOG)
    parsed = _parsed(raw.select(*position, F.col("value").cast("string").alias("value")))
    # A null value is no transaction, valid or not; it still counts for log time.
    parsed = parsed.withColumn("empty", F.col("value").isNull()).withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))
    timed = with_log_time(parsed, clock=raw.select(*position)).where("not empty")
    rows = timed.select("partition", "offset", "timestamp", "log_time", "uuid", "name", "amount", "time_us", "value", "reason")
    return divided(rows, F.col("reason").isNotNull(), out or fresh_dir(spark, "transactions"))


def account_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance per account: name, balance, count, lastTime."""
    return balances_of(_valid_named(transactions(spark, tables_dir)))


def balance_json_export(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Balances published as keyed JSON records: key the name, value ``{balance, count, lastTime}``."""
    bal = account_balances(spark, tables_dir)
    log = _json_balance(bal.withColumn("key", F.col("name")))
    return publish(log, out or fresh_dir(spark, "balances_json"), ["key"], ["key", "value"])


def _json_balance(df: DataFrame) -> DataFrame:
    text = iso_millis_text(F.unix_millis(F.col("lastTime")))
    return df.withColumn(
        "value", F.to_json(F.struct(F.col("balance"), F.col("count"), text.alias("lastTime")))
    )


def account_balance_changelog(spark: SparkSession, tables_dir: str, width_ms: int = TIME_CHUNK_MS) -> DataFrame:
    """Running balance after every transaction, per account in order of (log time, partition, offset)."""
    return _running_balances(timed_transactions(spark, tables_dir), width_ms).drop("log_time")


def _running_balances(valid: DataFrame, width_ms: int) -> DataFrame:
    run = running(
        valid.withColumn("__chunk", time_chunk("log_time", width_ms)),
        ["name"],
        ORDER,
        "__chunk",
        [Agg("balance", "sum", "amount"), Agg("count", "count"), Agg("__ms", "max", "time_ms")],
    )
    return run.select(
        *ORDER, "name", "balance", F.col("count").cast("bigint").alias("count"),
        last_time(F.col("__ms")).alias("lastTime"),
    )


def balance_changelog_export(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The running balances published as keyed JSON records, one per transaction, each account's in order."""
    log = account_balance_changelog(spark, tables_dir)
    log = _json_balance(log.withColumn("key", F.col("name")))
    return publish(log, out or fresh_dir(spark, "balance_records"), ["key", "count"], ["partition", "offset", "key", "value"])


def account_balances_as_of(spark: SparkSession, tables_dir: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """Balances over the records that arrived (by log time) before ``cut``."""
    valid = timed_transactions(spark, tables_dir, keep=False)
    return balances_of(valid.where(F.col("log_time") < cut_timestamp(cut)))


def account_balance_merge(spark: SparkSession, tables_dir: str, cut: str = DEFAULT_CUT, table_dir: str | None = None) -> DataFrame:
    """Upsert: balances before ``cut`` are stored, then later transactions merged in."""
    table_dir = table_dir or fresh_dir(spark, "balances")
    valid = timed_transactions(spark, tables_dir)
    early = balances_of(valid.where(F.col("log_time") < cut_timestamp(cut)))
    late = balances_of(valid.where(F.col("log_time") >= cut_timestamp(cut)))
    upsert.create_table(spark, table_dir, early, batch=f"before {cut}")
    combine = upsert.add_by_key(["name"], sums=["balance", "count"], maxima=["lastTime"])
    upsert.merge(spark, table_dir, late, f"from {cut}", combine)
    return upsert.merge(spark, table_dir, late, f"from {cut}", combine)


def account_low_balance(spark: SparkSession, tables_dir: str, width_ms: int = TIME_CHUNK_MS) -> DataFrame:
    """Lowest running balance per account, and after how many records it was first reached.

    An ordered fold expressed as a running sum (chunked, see
    :mod:`changeflow.operators.ordered`) followed by a partial-aggregated
    minimum of ``(balance, count)``.
    """
    valid = timed_transactions(spark, tables_dir).withColumn("__chunk", time_chunk("log_time", width_ms))
    run = running(valid, ["name"], ORDER, "__chunk", [Agg("balance", "sum", "amount"), Agg("count", "count")])
    low = run.groupBy("name").agg(
        F.min(F.struct("balance", "count")).alias("__low"), F.max("count").alias("count")
    )
    return low.select(
        "name",
        F.col("__low.balance").alias("min_balance"),
        F.col("__low.count").cast("bigint").alias("reached_at"),
        F.col("count").cast("bigint").alias("count"),
    )


def account_low_balance_fold(spark: SparkSession, tables_dir: str, width_ms: int = TIME_CHUNK_MS * 60) -> DataFrame:
    """As :func:`account_low_balance`, written as a fold over each account's transactions.

    A pattern for folds that no running aggregate expresses: say how one more
    transaction changes the result, and how the results of two stretches join.
    """
    valid = timed_transactions(spark, tables_dir, keep=False).withColumn("__slice", time_chunk("log_time", width_ms))

    def step(so_far: tuple, row: dict) -> tuple:
        low, at, count, balance = so_far
        balance, count = balance + row["amount"], count + 1
        return (balance, count, count, balance) if low is None or balance < low else (low, at, count, balance)

    def merge(a: tuple, b: tuple) -> tuple:
        low, at = (b[0] + a[3], b[1] + a[2]) if b[0] + a[3] < a[0] else a[:2]
        return low, at, a[2] + b[2], a[3] + b[3]

    schema = "min_balance long, reached_at long, count long, balance long"
    return fold_by_key(valid, "name", ORDER, "__slice", schema, start=lambda: (None, 0, 0, 0), step=step, merge=merge).drop("balance")


def top_accounts(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` accounts with the largest balances, ties by name in code-point order."""
    bal = account_balances(spark, tables_dir)
    order = [F.col("balance").desc(), F.col("name").asc()]
    top = bal.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "name", "balance")


def repeated_transaction_uuids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """uuids (JSON strings) found in more than one record, valid or not otherwise."""
    recs = records(spark, tables_dir, TXN_LOG, ["value"]).where(F.col("value").isNotNull())
    staged = with_fields(with_object(recs, "value"), "__obj", ["uuid"])
    uuids = settle(staged.select(string_of("__f_uuid", "__f_uuid_t").alias("uuid"))).where(F.col("uuid").isNotNull())
    return uuids.groupBy("uuid").agg(F.count(F.lit(1)).alias("records")).where(F.col("records") > 1)


def late_transactions(spark: SparkSession, tables_dir: str, width_ms: int = TIME_CHUNK_MS) -> DataFrame:
    """Transactions dated before the latest time among their account's earlier records."""
    valid = timed_transactions(spark, tables_dir).withColumn("__chunk", time_chunk("log_time", width_ms))
    run = running(valid, ["name"], ORDER, "__chunk", [Agg("__prior", "max", "time_ms")], inclusive=False)
    late = run.where(F.col("time_ms") < F.col("__prior"))
    return late.select(
        "partition",
        "offset",
        "name",
        F.timestamp_millis("time_ms").alias("time"),
        F.timestamp_millis("__prior").alias("prior_last_time"),
        (F.col("__prior") - F.col("time_ms")).alias("lateness_ms"),
    )


def account_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net amount and number of transactions per account and UTC day of the transaction time."""
    valid = _valid_named(transactions(spark, tables_dir)).withColumn("day", utc_day_of_millis(F.col("time_ms")))
    return valid.groupBy("name", "day").agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("count"))


def daily_total_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account days that transactions changed after the day was over: the total first reported, and the total now.

    A transaction belongs to the UTC day of its time, and is late when it
    arrives (by log time) on a later day.
    """
    valid = timed_transactions(spark, tables_dir, keep=False)
    dated = valid.select("name", "amount", utc_day_of_millis(F.col("time_ms")).alias("day"), utc_day(F.col("log_time")).alias("arrived"))
    late = F.col("arrived") > F.col("day")
    days = dated.groupBy("name", "day").agg(
        F.coalesce(F.sum(F.when(~late, F.col("amount"))), F.lit(0)).alias("reported"),
        F.count(F.when(late, 1)).alias("late_count"),
        F.sum(F.when(late, F.col("amount"))).alias("late_amount"),
        F.max(F.when(late, F.col("arrived"))).alias("settled"),
    )
    restated = (F.col("reported") + F.col("late_amount")).alias("restated")
    return days.where("late_count > 0").select("name", "day", "reported", "late_count", "late_amount", restated, "settled")


def account_daily_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-of-day balance per account for each UTC day (of log time) with arriving transactions.

    Days are totalled first (partial aggregation), then accumulated per
    account over its days, a window of at most one row per day.
    """
    valid = timed_transactions(spark, tables_dir, keep=False).withColumn("day", utc_day(F.col("log_time")))
    daily = valid.groupBy("name", "day").agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("n"), F.max("time_ms").alias("ms")
    )
    w = Window.partitionBy("name").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "name",
        "day",
        F.sum("amount").over(w).alias("balance"),
        F.sum("n").over(w).cast("bigint").alias("count"),
        last_time(F.max("ms").over(w)).alias("lastTime"),
    )


def account_balance_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balances corrected for transactions that the producer sent more than once.

    Valid records equal in account, amount, time and uuid text are one
    transaction; all but one of them are ``repeats``, whose amounts add up to
    ``overcounted``.  A record without a uuid text is never a repeat.
    """
    recs = records(spark, tables_dir, TXN_LOG, ["value"])
    valid = _valid_named(parse_transactions(recs, text_uuid=True))
    sent = valid.groupBy("name", "amount", "time_ms", "uuid").agg(F.count(F.lit(1)).alias("n"))
    again = F.when(F.col("uuid").isNotNull(), F.col("n") - 1).otherwise(F.lit(0))
    totals = sent.groupBy("name").agg(
        F.sum(F.col("amount") * F.col("n")).alias("balance"),
        F.sum(again).alias("repeats"),
        F.sum(F.col("amount") * again).alias("overcounted"),
    )
    return totals.withColumn("corrected", F.col("balance") - F.col("overcounted"))


def account_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly statement per account: opening balance, credits, debits, closing balance and records.

    Weeks start on Monday (UTC) by log time and run from the account's first
    record to the last week of any account.  Weeks are totalled first, so the
    window sees one row per account and week; each of these then also gives
    the quiet weeks up to the account's next one.
    """
    valid = timed_transactions(spark, tables_dir, keep=False).withColumn("week", utc_week(F.col("log_time")))
    weekly = kept(
        valid.groupBy("name", "week").agg(
            F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))), F.lit(0)).alias("credits"),
            F.coalesce(F.sum(F.when(F.col("amount") < 0, F.col("amount"))), F.lit(0)).alias("debits"),
            F.count(F.lit(1)).alias("count"),
        )
    )
    last_week = weekly.agg(F.max("week")).scalar()
    by_week = Window.partitionBy("name").orderBy("week")
    until = F.coalesce(F.date_sub(F.lead("week").over(by_week), 7), last_week)
    closing = F.sum(F.col("credits") + F.col("debits")).over(by_week)
    busy = weekly.select("*", until.alias("until"), closing.alias("closing"))
    weeks = busy.withColumn("at", F.explode(F.sequence("week", "until", F.expr("interval 7 days"))))

    def this_week(c: str) -> Column:
        return F.when(F.col("at") == F.col("week"), F.col(c)).otherwise(F.lit(0)).alias(c)

    rows = weeks.select("name", F.col("at").alias("week"), this_week("credits"), this_week("debits"), "closing", this_week("count"))
    opening = F.col("closing") - F.col("credits") - F.col("debits")
    return rows.select("name", "week", opening.alias("opening"), "credits", "debits", "closing", "count")


def approx_amount_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of amounts per account (rank error about n/accuracy)."""
    valid = _valid_named(transactions(spark, tables_dir))
    q = valid.groupBy("name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("__q"),
    )
    return q.select("name", "n", *[F.col("__q")[i].alias(c) for i, c in enumerate(["p50", "p90", "p99"])])


def balance_changelog_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The running balances published as keyed JSON records, then compacted to each account's last one."""
    log = account_balance_changelog(spark, tables_dir)
    log = _json_balance(log.withColumn("key", F.col("name")))
    published = publish(log, fresh_dir(spark, "balance_changelog"), ["key", "count"], ["key", "count", "value"])
    last = published.groupBy("key").agg(F.max_by("value", "count").alias("value"))
    return publish(last, fresh_dir(spark, "balance_compact"), ["key"], ["key", "value"])


def published_balances(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Balance per account, each written with its JSON record; invalid transactions go to a rejects table."""
    valid, _ = _typed_tables(spark, tables_dir, None)
    return _with_balance_records(balances_of(_valid_named(valid)), [], out or fresh_dir(spark, "balances"))


def published_balance_changes(spark: SparkSession, tables_dir: str, out: str | None = None, width_ms: int = TIME_CHUNK_MS) -> DataFrame:
    """The balance after every transaction, each written with its JSON record; invalid transactions go to a rejects table."""
    valid, _ = transaction_tables(spark, tables_dir)
    changes = _running_balances(_valid_named(valid), width_ms).drop("log_time")
    return _with_balance_records(changes, ["count"], out or fresh_dir(spark, "balance_changes"))


def _with_balance_records(rows: DataFrame, order: list[str], out: str) -> DataFrame:
    text = iso_millis_text(F.unix_millis(F.col("lastTime")))
    return with_records(rows, out, F.col("name").cast("binary"), F.to_json(F.struct("balance", "count", text.alias("lastTime"))).cast("binary"), order)


def transactions_by_account_log(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The transaction log written anew, keyed by account: each account in one partition and in order of log time.

    The new log is ``txn_log`` in the folder ``out``, or a new one, from which
    every transaction job can read it.  Only records whose value is a JSON
    object with a name are kept; their values are unchanged.
    """
    rows = timed_records(spark, tables_dir, TXN_LOG, ["value", "timestamp", "timestampType"])
    named = settle(with_object(rows, "value").withColumn("name", strict_string_field(F.col("__obj"), "name")).drop("__obj")).where("name is not null")
    keyed = named.withColumn("key", F.col("name").cast("binary")).withColumn("value", F.col("value").cast("binary")).drop("name")
    partitions = read_table_log(spark, tables_dir, TXN_LOG).agg(F.max("partition") + 1).scalar()
    return write_log(keyed, out or fresh_dir(spark, "by_account"), TXN_LOG, ORDER, partitions)


def bank_position_daily(spark: SparkSession, tables_dir: str, partitions: int = 8) -> DataFrame:
    """Money held for accounts and owed by them at the end of each day, from the published log of balance changes.

    The changes are published as a log first; everything else follows from
    that log alone, as a second job would read it.  An account's days are
    compared with each other, so no more than one row per account and day is
    shuffled.
    """
    folder = fresh_dir(spark, "balance_log")
    changes = _running_balances(timed_transactions(spark, tables_dir), TIME_CHUNK_MS)
    values = changes.select(*ORDER, F.col("log_time").alias("timestamp"), F.col("name").cast("binary").alias("key"), F.to_json(F.struct("balance", "count")).cast("binary").alias("value"))
    log = write_log(values, folder, "balance_log", ORDER, partitions)
    balance = F.from_json(F.col("value").cast("string"), "balance long")["balance"]
    daily = log.groupBy("key", utc_day(F.col("timestamp")).alias("day")).agg(F.max_by(balance, "offset").alias("balance"))
    before = F.lag("balance").over(Window.partitionBy("key").orderBy("day"))

    def change(of) -> Column:
        return F.sum(of(F.col("balance")) - F.coalesce(of(F.col("before")), F.lit(0)))

    moved = daily.withColumn("before", before).groupBy("day").agg(
        F.count(F.when(F.col("before").isNull(), 1)).alias("accounts"),
        change(lambda b: (b < 0).cast("long")).alias("overdrawn"),
        change(lambda b: F.greatest(b, F.lit(0))).alias("held"),
        change(lambda b: F.when(b < 0, b).otherwise(F.lit(0))).alias("owed"),
    )
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day")).join(moved, "day", "left")
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row a day
    return calendar.select("day", *[F.sum(F.coalesce(c, F.lit(0))).over(so_far).cast("long").alias(c) for c in ("accounts", "overdrawn", "held", "owed")])
