"""Ordered folds with functions of the user's own.

A fold that needs the rows of a key one after another would put a busy key
into one task.  Given a way to merge two partial results as well, each chunk
of a key is folded by itself and the results are then merged in order.  Both
steps read sorted partitions as streams, so a task holds one partial result at
a time, however many rows a key has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Chunks whose results are merged together before those of the whole key.
GROUP_BITS = 10


def fold_by_key(
    rows: DataFrame, key: str, order: list[str], chunk: str, schema: str, *,
    start: Callable[[], tuple], step: Callable[[tuple, dict[str, Any]], tuple], merge: Callable[[tuple, tuple], tuple],
) -> DataFrame:
    """The result of folding each key's rows in ``order``: the key and the columns of ``schema``.

    ``start()`` gives the result for no rows, ``step(result, row)`` that after
    one more row, and ``merge(a, b)`` that of two runs of rows, b right after
    a.  Results are tuples with one value for each column of ``schema``.

    ``chunk`` is a whole number that never decreases along ``order``; it says
    which rows are folded together.  ``order`` must be unique within a key.
    Rows with a null key are left out.
    """
    result = T.StructType.fromDDL(schema)
    keyed = rows.where(F.col(key).isNotNull())
    partial = T.StructType([keyed.schema[key], T.StructField("__chunk", T.LongType()), *result.fields])
    arrow = to_arrow_schema(partial)

    def runs(begin: Callable[[dict], tuple], more: Callable[[tuple, dict], tuple]):
        """One result for each run of rows with the same key and chunk."""

        def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            at, so_far = None, ()

            def packed(done: list[tuple]) -> pa.RecordBatch:
                columns = list(zip(*done, strict=True)) or [()] * len(arrow)
                return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

            for batch in batches:
                done = []
                for row in batch.to_pylist():
                    here = row[key], row["__chunk"]
                    if here == at:
                        so_far = more(so_far, row)
                        continue
                    if at is not None:
                        done.append((*at, *so_far))
                    at, so_far = here, begin(row)
                yield packed(done)
            if at is not None:
                yield packed([(*at, *so_far)])

        return fold

    names = result.names

    def as_result(row: dict) -> tuple:
        return tuple(row[n] for n in names)

    sliced = keyed.withColumn("__chunk", F.col(chunk).cast("long"))
    found = sliced.repartition(key, "__chunk").sortWithinPartitions(key, "__chunk", *order)
    found = found.mapInArrow(runs(lambda row: step(start(), row), step), partial)
    for wider in (F.shiftright("__chunk", GROUP_BITS), F.lit(0).cast("long")):
        found = found.withColumn("__part", F.col("__chunk")).withColumn("__chunk", wider)
        found = found.repartition(key, "__chunk").sortWithinPartitions(key, "__chunk", "__part")
        found = found.mapInArrow(runs(as_result, lambda so_far, row: merge(so_far, as_result(row))), partial)
    return found.drop("__chunk")
