"""Removing re-delivered copies of records."""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_records(df: DataFrame, position: list[str] | tuple = ("partition", "offset")) -> DataFrame:
    """One row per record position.

    Project to the columns that are needed first: they are shuffled by
    position, which also deals a log stored in few splits over all tasks.
    """
    return df.dropDuplicates(list(position))
