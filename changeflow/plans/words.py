"""Word counting over the text-line log.

Tokens are lower-cased, space-separated words (see
:mod:`changeflow.functions.text`); every record counts once, keys are
ignored and null lines give nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.codec import long_to_bytes8
from ..functions.sketch import distinct_estimate
from ..functions.text import explode_tokens
from ..functions.time import utc_day
from ..operators import upsert
from ..operators.ordered import TIME_CHUNK_MS, Agg, running, time_chunk
from ..session import fresh_dir
from ..sources.logs import LINE_LOG
from ..sources.sinks import count_records, publish, with_records
from .records import DEFAULT_CUT, cut_timestamp, kept, records, timed_records


def count_tokens(tokens: DataFrame) -> DataFrame:
    """``(word, count)`` per distinct token; partial aggregation absorbs frequent words."""
    return tokens.groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("count"))


def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token in line order: partition, offset, pos, token."""
    lines = records(spark, tables_dir, LINE_LOG, ["value"])
    return explode_tokens(lines, "value", keep=["partition", "offset"]).select(
        "partition", "offset", F.col("pos").cast("int").alias("pos"), "token"
    )


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every distinct token over all records: word, count."""
    lines = records(spark, tables_dir, LINE_LOG, ["value"])
    return count_tokens(explode_tokens(lines, "value"))


def word_count_export(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Final word counts published as log records: key the word's UTF-8 bytes, value 8 bytes big-endian."""
    log = count_records(word_count(spark, tables_dir), "word", "count")
    return publish(log, out or fresh_dir(spark, "word_counts"), ["key"], ["key", "value"])


def top_words(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most frequent tokens: rank by count descending, then word in code-point order.

    ``orderBy().limit()`` is a distributed top-k (each task keeps its best
    ``n``); only those ``n`` rows are ranked.
    """
    top = word_count(spark, tables_dir).orderBy(F.col("count").desc(), F.col("word").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", "count")


def word_count_changelog(spark: SparkSession, tables_dir: str, width_ms: int = TIME_CHUNK_MS) -> DataFrame:
    """The count of each word after every occurrence, in order of (log time, partition, offset, pos).

    The running count per word is chunked by slices of log time, so a word
    that makes up a few percent of all tokens is counted by many tasks.
    """
    lines = timed_records(spark, tables_dir, LINE_LOG, ["value"])
    toks = explode_tokens(lines, "value", keep=["partition", "offset", "log_time"]).withColumn(
        "__chunk", time_chunk("log_time", width_ms)
    )
    counted = running(
        toks.withColumnRenamed("token", "word"),
        ["word"],
        ["log_time", "partition", "offset", "pos"],
        "__chunk",
        [Agg("count", "count")],
    )
    return counted.select("partition", "offset", F.col("pos").cast("int").alias("pos"), "word", F.col("count").cast("bigint"))


def word_count_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per UTC day of log time: day, word, count."""
    lines = timed_records(spark, tables_dir, LINE_LOG, ["value"], keep=False)
    toks = explode_tokens(lines.withColumn("day", utc_day(F.col("log_time"))), "value", keep=["day"])
    return toks.groupBy("day", F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("count"))


def trending_words_daily(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Each day's ``n`` words whose share of the text rose most significantly over all earlier days.

    The score is the log-likelihood ratio of the word's two counts, ``count``
    on the day and ``before`` it, under equal shares.  Everything after the
    daily counts works on one row per word and day.
    """
    daily = kept(word_count_by_day(spark, tables_dir))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = daily.groupBy("day").agg(F.sum("count").alias("tokens"))  # one row per day, so one task orders them all
    days = days.withColumn("tokens_before", F.sum("tokens").over(earlier)).where("tokens_before > 0")
    of_word = Window.partitionBy("word").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    both = daily.withColumn("before", F.coalesce(F.sum("count").over(of_word), F.lit(0))).join(days, "day")
    # Shares are compared as whole products: words whose share did not change are out for certain.
    rose = both.where("cast(count as decimal(18,0)) * tokens_before > cast(before as decimal(18,0)) * tokens")
    a, b, day_tokens, old_tokens = (F.col(c).cast("double") for c in ("count", "before", "tokens", "tokens_before"))
    expected, expected_before = (t * (a + b) / (day_tokens + old_tokens) for t in (day_tokens, old_tokens))
    score = 2 * (a * F.ln(a / expected) + F.when(b > 0, b * F.ln(b / expected_before)).otherwise(0.0))
    best = Window.partitionBy("day").orderBy(F.col("score").desc(), "word")
    ranked = rose.withColumn("score", score).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    return ranked.select("day", "rank", "word", "count", "before", "score")


def approx_distinct_words(spark: SparkSession, tables_dir: str, lg_nom_entries: int = 16) -> DataFrame:
    """Estimated number of distinct tokens.

    A theta sketch with 2^16 nominal entries: exact below that many distinct
    tokens, about 0.4% relative standard error above; sketches merge across
    tasks, so only one sketch per task is shuffled.
    """
    lines = records(spark, tables_dir, LINE_LOG, ["value"])
    toks = explode_tokens(lines, "value")
    return toks.agg(distinct_estimate(F.col("token"), lg_nom_entries).alias("distinct_words"))


def approx_top_words(spark: SparkSession, tables_dir: str, share: float = 1 / 500) -> DataFrame:
    """Heavy hitters: tokens making up at least ``share`` of all tokens, with their counts.

    The counts come from a partial-aggregated ``groupBy`` (its state is one
    row per distinct token per task, and the vocabulary is bounded), so they
    are exact; the total is a scalar subquery over the same counts.
    """
    counts = word_count(spark, tables_dir)
    total = counts.agg(F.sum("count")).scalar()
    return counts.where(F.col("count") >= total * F.lit(share))


def word_count_merge(spark: SparkSession, tables_dir: str, cut: str = DEFAULT_CUT, table_dir: str | None = None) -> DataFrame:
    """Upsert: counts of records before ``cut`` are stored, then later counts merged in.

    The merged table equals the counts over all records; merging the same
    batch again changes nothing.
    """
    table_dir = table_dir or fresh_dir(spark, "word_counts")
    lines = timed_records(spark, tables_dir, LINE_LOG, ["value"])
    early = lines.where(F.col("log_time") < cut_timestamp(cut))
    late = lines.where(F.col("log_time") >= cut_timestamp(cut))
    upsert.create_table(spark, table_dir, count_tokens(explode_tokens(early, "value")), batch=f"before {cut}")
    combine = upsert.add_by_key(["word"], sums=["count"])
    late_counts = count_tokens(explode_tokens(late, "value"))
    upsert.merge(spark, table_dir, late_counts, f"from {cut}", combine)
    return upsert.merge(spark, table_dir, late_counts, f"from {cut}", combine)


def word_count_changelog_export(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Every running count published as a log record: key the word's UTF-8 bytes, value 8 bytes big-endian.

    The records are written to ``out``, or a new folder, each word's in order.
    """
    log = word_count_changelog(spark, tables_dir)
    log = log.select("partition", "offset", "pos", "count", F.col("word").cast("binary").alias("key"), long_to_bytes8(F.col("count")).alias("value"))
    out = out or fresh_dir(spark, "word_count_changelog")
    return publish(log, out, ["key", "count"], ["partition", "offset", "pos", "key", "value"])


def word_count_compact_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published running counts compacted to the last record per word, and published again."""
    published = word_count_changelog_export(spark, tables_dir)
    # Counts only grow, and eight big-endian bytes order like the counts.
    last = published.groupBy("key").agg(F.max("value").alias("value"))
    return publish(last, fresh_dir(spark, "word_count_compact"), ["key"], ["key", "value"])


def published_word_count(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Occurrences of every distinct token, each written with its log record: the word's bytes, and the count as 8 bytes."""
    return _with_counts(word_count(spark, tables_dir), out or fresh_dir(spark, "word_counts"), [])


def published_word_changes(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The count of each word after every occurrence, each written with its log record."""
    return _with_counts(word_count_changelog(spark, tables_dir), out or fresh_dir(spark, "word_changes"), ["count"])


def _with_counts(rows: DataFrame, out: str, order: list[str]) -> DataFrame:
    return with_records(rows, out, F.col("word").cast("binary"), long_to_bytes8(F.col("count")), order)
