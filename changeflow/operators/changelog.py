"""Changelogs read as tables.

A changelog holds successive versions of keyed rows: a later record replaces
the key's earlier one and a null value (tombstone) deletes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ordered import OFFSET_CHUNK_BITS, offset_chunk, previous_value


def latest_by_key(df: DataFrame, key: str, order: list[str], columns: list[str]) -> DataFrame:
    """Each key's last record by ``order`` (tombstones included), with ``columns``.

    ``max_by`` over a struct is a partial aggregate, so a key with many
    versions is reduced map-side rather than collected in one task.
    """
    latest = df.groupBy(key).agg(F.max_by(F.struct(*columns), F.struct(*order)).alias("__last"))
    return latest.select(key, *[F.col(f"__last.{c}").alias(c) for c in columns if c != key])


def live(latest: DataFrame, value: str = "value") -> DataFrame:
    """Rows of a latest-by-key table whose last record is not a tombstone."""
    return latest.where(F.col(value).isNotNull())


def with_previous_value(
    records: DataFrame, key: str = "key", value: str = "value", name: str = "old", bits: int = OFFSET_CHUNK_BITS
) -> DataFrame:
    """Add each record's key's state before it: the previous record's value.

    A key stays in one log partition, so offsets order its records.  The scan
    is chunked by offset range, so a key that changes very often is spread
    over many tasks.
    """
    chunked = records.withColumn("__ochunk", offset_chunk("offset", bits))
    out = previous_value(chunked, [key], ["offset"], "__ochunk", value, name)
    return out.drop("__ochunk")


def regroup_deltas(records: DataFrame, old: str = "old", new: str = "value", group: str = "color", keep: list[str] | None = None) -> DataFrame:
    """Regroup a keyed table by its value: each change leaves the old group and enters the new.

    Per record with ``old`` (state before) and ``new`` (null for a delete):
    a change gives ``(step 0, old, -1)`` when old exists and ``(step 1, new, +1)``
    unless it deletes; setting the same value again gives ``(step 1, value, 0)``;
    deleting a key without a value gives nothing.
    """
    keep = list(keep or [])
    o, n = F.col(old), F.col(new)
    changed = ~o.eqNullSafe(n)
    leave = F.when(changed & o.isNotNull(), F.struct(F.lit(0).alias("step"), o.alias(group), F.lit(-1).cast("bigint").alias("delta")))
    enter = F.when(
        n.isNotNull(),
        F.struct(F.lit(1).alias("step"), n.alias(group), F.when(changed, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("delta")),
    )
    steps = F.filter(F.array(leave, enter), lambda s: s.isNotNull())
    return records.select(*keep, F.inline(steps))
