"""Stored tables that take upserts idempotently.

A table lives in a folder: ``data/version=N`` holds its rows after the N-th
change and ``commits`` lists ``(version, batch)`` pairs.  A merge writes the
new version first and appends its commit row last, so a merge interrupted
before the commit leaves the table as it was and is simply redone.  A batch
id already in ``commits`` is not applied again, which makes replays
harmless.  Merges rewrite the (aggregated) table copy-on-write with a keyed
join, which Spark partitions by key.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _data(table_dir: str, version: int) -> str:
    return os.path.join(table_dir, "data", f"version={version}")


def _commits(table_dir: str) -> str:
    return os.path.join(table_dir, "commits")


def _commit(spark: SparkSession, table_dir: str, version: int, batch: str) -> None:
    row = spark.createDataFrame([(version, batch)], "version int, batch string")
    row.coalesce(1).write.mode("append").parquet(_commits(table_dir))


def _log(spark: SparkSession, table_dir: str) -> DataFrame | None:
    try:
        return spark.read.schema("version int, batch string").parquet(_commits(table_dir))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None  # no commit yet


def current_version(spark: SparkSession, table_dir: str) -> int | None:
    log = _log(spark, table_dir)
    if log is None:
        return None
    top = log.agg(F.max("version").alias("v")).first()
    return None if top is None or top["v"] is None else int(top["v"])


def applied(spark: SparkSession, table_dir: str, batch: str) -> bool:
    log = _log(spark, table_dir)
    return log is not None and log.where(F.col("batch") == batch).limit(1).count() > 0


def read_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table's rows at its latest committed version."""
    version = current_version(spark, table_dir)
    if version is None:
        raise FileNotFoundError(f"no committed table at {table_dir}")
    return spark.read.parquet(_data(table_dir, version))


def create_table(spark: SparkSession, table_dir: str, rows: DataFrame, batch: str) -> DataFrame:
    """Store ``rows`` as version 0 of a new table, recording ``batch`` as applied."""
    if applied(spark, table_dir, batch):
        return read_table(spark, table_dir)
    rows.write.mode("overwrite").parquet(_data(table_dir, 0))
    _commit(spark, table_dir, 0, batch)
    return read_table(spark, table_dir)


def merge(
    spark: SparkSession,
    table_dir: str,
    updates: DataFrame,
    batch: str,
    combine: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``updates`` once: the new version is ``combine(current, updates)``.

    Merging a batch id that was already applied returns the table unchanged.
    """
    if applied(spark, table_dir, batch):
        return read_table(spark, table_dir)
    version = current_version(spark, table_dir)
    current = read_table(spark, table_dir)
    combine(current, updates).write.mode("overwrite").parquet(_data(table_dir, version + 1))
    _commit(spark, table_dir, version + 1, batch)
    return read_table(spark, table_dir)


def add_by_key(keys: list[str], sums: list[str] = (), maxima: list[str] = ()) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Combine for additive tables: known keys add up, new keys are inserted."""

    def combine(current: DataFrame, updates: DataFrame) -> DataFrame:
        a, b = current.alias("a"), updates.alias("b")
        joined = a.join(b, on=keys, how="full_outer")
        cols = [F.col(k) for k in keys]
        cols += [(F.coalesce(F.col(f"a.{c}"), F.lit(0)) + F.coalesce(F.col(f"b.{c}"), F.lit(0))).alias(c) for c in sums]
        cols += [F.greatest(F.col(f"a.{c}"), F.col(f"b.{c}")).alias(c) for c in maxima]
        return joined.select(*cols)

    return combine


def replace_by_key(key: str, deleted: str = "deleted") -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Combine for keyed state: an update replaces its key's row; a deleted one removes it."""

    def combine(current: DataFrame, updates: DataFrame) -> DataFrame:
        kept = current.join(updates.select(key), on=key, how="left_anti")
        upserts = updates.where(~F.col(deleted)).drop(deleted)
        return kept.unionByName(upserts)

    return combine
