"""Ordered running aggregates that stay parallel on hot keys.

A plain running window ``Window.partitionBy(key).orderBy(order)`` sends every
row of a key to one task; a key holding a third of a log would then sort a
third of the data in one place.  Here every ordered scan is split by a
*chunk* column that is monotone in the order (an offset range, a slice of log
time):

1. each ``(key, chunk)`` is reduced to its totals (a partial-aggregated
   ``groupBy``, so hot keys are combined map-side);
2. the totals of the earlier chunks of each key are combined by a window over
   the small totals table (one row per key and chunk);
3. those prior totals are joined back on ``(key, chunk)`` and combined with a
   running window partitioned by ``(key, chunk)``, which bounds each task by
   the chunk size instead of the key size.

The join and the window share the ``(key, chunk)`` partitioning, so the
detail rows are shuffled once.  Results equal the plain running window
whenever ``order`` is unique within a key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KINDS = ("sum", "count", "max", "min", "last")

# Offsets per chunk when a scan is ordered by offset (2^16).
OFFSET_CHUNK_BITS = 16
# Milliseconds of log time per chunk when a scan is ordered by log time.
TIME_CHUNK_MS = 60_000


@dataclass(frozen=True)
class Agg:
    """One running aggregate: output ``name``, ``kind`` and input column.

    ``last`` is the last non-null value so far; wrap values in a struct to
    keep rows whose value is null.
    """

    name: str
    kind: str
    column: Column | str | None = None

    def col(self) -> Column:
        if self.column is None:
            return F.lit(1)
        return F.col(self.column) if isinstance(self.column, str) else self.column


def _total(agg: Agg, c: Column, order_key: Column, reverse: bool) -> Column:
    if agg.kind == "sum":
        return F.sum(c)
    if agg.kind == "count":
        return F.count(c)
    if agg.kind == "max":
        return F.max(c)
    if agg.kind == "min":
        return F.min(c)
    if agg.kind == "last":
        ranked = F.when(c.isNotNull(), order_key)
        return F.min_by(c, ranked) if reverse else F.max_by(c, ranked)
    raise ValueError(f"unknown running aggregate kind {agg.kind!r}")


def _combine_prior(agg: Agg, total: Column, w: Window) -> Column:
    if agg.kind in ("sum", "count"):
        return F.sum(total).over(w)
    if agg.kind == "max":
        return F.max(total).over(w)
    if agg.kind == "min":
        return F.min(total).over(w)
    return F.last(total, ignorenulls=True).over(w)


def _within(agg: Agg, c: Column, w: Window) -> Column:
    if agg.kind == "sum":
        return F.sum(c).over(w)
    if agg.kind == "count":
        return F.count(c).over(w)
    if agg.kind == "max":
        return F.max(c).over(w)
    if agg.kind == "min":
        return F.min(c).over(w)
    return F.last(c, ignorenulls=True).over(w)


def _merge(agg: Agg, prior: Column, within: Column) -> Column:
    if agg.kind in ("sum", "count"):
        return F.coalesce(prior, F.lit(0)) + F.coalesce(within, F.lit(0))
    if agg.kind == "max":
        return F.greatest(prior, within)
    if agg.kind == "min":
        return F.least(prior, within)
    return F.coalesce(within, prior)


def running(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    chunk: str,
    aggs: list[Agg],
    *,
    inclusive: bool = True,
    reverse: bool = False,
    totals_of: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates per ``keys`` in ``order``, split by ``chunk``.

    ``chunk`` must never decrease along ``order`` within a key, and ``keys``
    must not be null.  ``inclusive`` counts the current row; otherwise only
    the rows before it.  ``reverse`` scans from the end (rows after the
    current one).  ``totals_of`` may give the same rows with fewer columns,
    when ``df`` holds parsed values that the totals need not compute again.
    """
    keys = list(keys)
    part = keys + [chunk]
    order_cols = [F.col(o) for o in order]
    order_key = F.struct(*order_cols)

    totals = (df if totals_of is None else totals_of).groupBy(*part).agg(
        *[_total(a, a.col(), order_key, reverse).alias(f"__t_{a.name}") for a in aggs]
    )
    chunk_order = F.col(chunk).desc() if reverse else F.col(chunk).asc()
    w_prior = Window.partitionBy(*keys).orderBy(chunk_order).rowsBetween(Window.unboundedPreceding, -1)
    prior = totals.select(
        *part, *[_combine_prior(a, F.col(f"__t_{a.name}"), w_prior).alias(f"__p_{a.name}") for a in aggs]
    )

    row_order = [c.desc() for c in order_cols] if reverse else [c.asc() for c in order_cols]
    end = Window.currentRow if inclusive else -1
    w_row = Window.partitionBy(*part).orderBy(*row_order).rowsBetween(Window.unboundedPreceding, end)

    joined = df.join(prior, on=part, how="left")
    out = joined
    for a in aggs:
        out = out.withColumn(a.name, _merge(a, F.col(f"__p_{a.name}"), _within(a, a.col(), w_row)))
    return out.drop(*[f"__p_{a.name}" for a in aggs])


def previous_value(
    df: DataFrame, keys: list[str], order: list[str], chunk: str, column: str, name: str, *, following: bool = False
) -> DataFrame:
    """The value of ``column`` on the row just before (or after) each row, per key.

    Values are carried in a struct so that a null value is still a row.
    """
    wrapped = df.withColumn("__wrap", F.struct(F.col(column).alias("v")))
    out = running(
        wrapped, keys, order, chunk, [Agg("__near", "last", "__wrap")], inclusive=False, reverse=following
    )
    return out.withColumn(name, F.col("__near.v")).drop("__wrap", "__near")


def offset_chunk(offset: str = "offset", bits: int = OFFSET_CHUNK_BITS) -> Column:
    """Chunk id of an offset: ranges of 2^bits consecutive offsets."""
    return F.shiftright(F.col(offset), bits)


def time_chunk(ts: str, width_ms: int = TIME_CHUNK_MS) -> Column:
    """Chunk id of a timestamp: slices of ``width_ms`` milliseconds."""
    return F.floor(F.unix_millis(F.col(ts)) / F.lit(width_ms)).cast("bigint")


def with_log_time(
    df: DataFrame, *, clock: DataFrame | None = None, bits: int = OFFSET_CHUNK_BITS, dedupe: bool = True
) -> DataFrame:
    """Add ``log_time``: the greatest timestamp among a partition's records up to each offset.

    Producer clocks can step back; the log time never does, so it orders a
    partition's records consistently with their offsets.  With ``dedupe``,
    rows stored twice at one position are reduced to one in the same stage
    (the scan is already partitioned by position chunk).  ``clock`` may give
    the positions and timestamps of the same rows straight from the log, so
    that parsed columns of ``df`` are computed once.
    """
    chunk = offset_chunk("offset", bits)
    out = running(
        df.withColumn("__chunk", chunk),
        ["topic", "partition"],
        ["offset"],
        "__chunk",
        [Agg("log_time", "max", "timestamp")],
        totals_of=None if clock is None else clock.withColumn("__chunk", chunk),
    )
    if dedupe:
        out = out.dropDuplicates(["topic", "partition", "__chunk", "offset"])
    return out.drop("__chunk")
