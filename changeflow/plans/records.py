"""Reading a log as records: one row per position, decoded, optionally with log time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dedupe import distinct_records
from ..operators.ordered import with_log_time
from ..session import ensure_checkpoint_root
from ..sources.logs import read_table_log

# Arrival cut used by the time-travel and upsert jobs: the first two of the four weeks.
DEFAULT_CUT = "2026-03-16T00:00:00Z"


def cut_timestamp(cut: str = DEFAULT_CUT):
    """A UTC instant literal, independent of the session time zone."""
    return F.to_timestamp(F.lit(cut), "yyyy-MM-dd'T'HH:mm:ssXXX")


def records(spark: SparkSession, tables_dir: str, name: str, columns: list[str]) -> DataFrame:
    """Distinct records of a stored log with ``columns``; key and value decoded to text."""
    raw = read_table_log(spark, tables_dir, name)
    needed = list(dict.fromkeys(["partition", "offset", *columns]))
    out = distinct_records(raw.select(*needed))
    return _decode(out, needed)


def kept(df: DataFrame) -> DataFrame:
    """``df`` checkpointed to the shared folder.

    For rows that a job reads in several branches (totals and detail of a
    running aggregate, both sides of an as-of join): without the cut each
    branch would rescan the log and repeat the log-time shuffle.
    """
    ensure_checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def timed_records(spark: SparkSession, tables_dir: str, name: str, columns: list[str], *, keep: bool = True) -> DataFrame:
    """Distinct records with ``log_time`` and ``columns``; key and value decoded to text.

    Log time is an index of its own, computed from positions and timestamps
    only.  Records meet it where they are dealt by position to drop copies, so
    no key or value is stored, or shuffled once more, for it.  The index is
    :func:`kept` unless ``keep`` is false, for jobs that read it once.
    """
    position = ["topic", "partition", "offset"]
    raw = read_table_log(spark, tables_dir, name)
    times = with_log_time(raw.select(*position, "timestamp")).drop("timestamp")
    rows = distinct_records(raw.select(*dict.fromkeys([*position, *columns])), position)
    timed = rows.join(kept(times) if keep else times, position)
    return _decode(timed, list(dict.fromkeys(["partition", "offset", "log_time", *columns])))


def _decode(df: DataFrame, columns: list[str]) -> DataFrame:
    cols = []
    for c in columns:
        if c in ("key", "value"):
            cols.append(F.col(c).cast("string").alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)
