"""Totals that do not depend on log order, kept as a merged base and recent batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .commits import Commits

#: Batches after which they are merged into one, so that reading the totals never opens many.
MERGE_AFTER = 16


def add(store: Commits, number: int, parts: dict[str, DataFrame], merge: dict[str, Callable[[DataFrame], DataFrame]]) -> None:
    """Add the rows of micro-batch ``number`` to each part, all in one commit; a batch applied before is left out.

    ``merge`` turns all rows of a part into fewer with the same columns; parts
    without one only grow.
    """
    head = store.head()
    if head["number"] >= number:
        for rows in parts.values():  # the stream keeps state of its own, which moves on only as rows are read
            rows.write.format("noop").mode("overwrite").save()
        return
    now = dict(head["parts"])
    for name, rows in parts.items():
        places = now.get(name, {}) | store.write(name, rows.withColumn("batch", F.lit(number)), "batch")
        if name in merge and len(places) > MERGE_AFTER:
            all_rows = store.read(name, _schema(rows), places)
            places = store.write(name, merge[name](all_rows).withColumn("batch", F.lit(number)), "batch")
        now[name] = places
    store.commit(number, now)


def _schema(rows: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)


def current(store: Commits, name: str, schema: str, merge: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """A part's rows as of the latest commit, merged; none before the first."""
    rows = store.read(name, schema, store.head()["parts"].get(name, {}))
    return merge(rows) if merge else rows
