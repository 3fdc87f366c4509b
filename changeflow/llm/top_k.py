"""Exact top-k inner products with an impact-ordered index, processed score at a time.

Vector components are quantised to a few impact levels; a posting segment
holds the vectors of a block that share a level in one dimension.  A query
adds segments to its accumulators by descending impact and stops as soon as it
is proven that all but a few vectors are out of reach; those few are scored
exactly (after Anh and Moffat, "Pruned Query Evaluation Using Pre-Computed
Impacts", SIGIR 2006).  Blocks of queries meet blocks of vectors, so a task's
memory does not grow with either table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import ship_package

BLOCK_VECTORS = 16384
BLOCK_QUERIES = 2048

#: Impact levels on either side of zero.
LEVELS = 10

#: Share of a query's impact after which it is worth looking for a proof.
STOPS = (0.6, 0.8, 0.9)


class ImpactIndex:
    """Posting segments of one block of integer vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.step = max(1, int(-(-np.abs(vectors).max(initial=0) // LEVELS)))
        levels = np.rint(vectors / self.step).astype(np.int64)
        rest = vectors - levels * self.step
        self.rest_norm = np.sqrt((rest.astype(np.float64) ** 2).sum(1))
        self.dims, self.levels, self.members = [], [], []
        for d in range(vectors.shape[1]):
            order = np.argsort(levels[:, d], kind="stable")
            values, starts = np.unique(levels[order, d], return_index=True)
            for level, members in zip(values.tolist(), np.split(order, starts[1:]), strict=True):
                if level:
                    self.dims.append(d)
                    self.levels.append(level)
                    self.members.append(members)
        self.dims, self.levels = np.array(self.dims, np.int64), np.array(self.levels, np.int64)

    def top(self, query: np.ndarray, k: int, ids: np.ndarray, own: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and exact scores of the k best vectors whose id is not ``own``, ties to the smaller id."""
        n = len(self.vectors)
        sums = np.zeros(n, np.int64)
        gains = query[self.dims] * self.levels * self.step
        order = np.argsort(-np.abs(gains), kind="stable")
        impact = np.abs(gains[order])
        reached = np.cumsum(impact) / max(impact.sum(), 1)
        stops = [*np.searchsorted(reached, STOPS).tolist(), len(order)]
        norm = float(np.sqrt((query.astype(np.float64) ** 2).sum()))
        others = ids != own
        begin, possible = 0, np.flatnonzero(others)
        for stop in stops:
            for s in order[begin:stop].tolist():
                sums[self.members[s]] += gains[s]
            begin = max(begin, stop)
            # What is still missing from any sum: one open segment a dimension at most, and the quantisation error.
            open_ = np.zeros(self.vectors.shape[1], np.int64)
            np.maximum.at(open_, self.dims[order[begin:]], np.abs(gains[order[begin:]]))
            missing = open_.sum() + norm * self.rest_norm + 1
            if len(possible) > k:
                least = np.partition((sums - missing)[others], -k)[-k] if others.sum() >= k else -np.inf
                possible = np.flatnonzero(others & (sums + missing >= least))
            if len(possible) <= max(4 * k, n // 100):
                break
        scores = self.vectors[possible] @ query
        best = np.lexsort((ids[possible], -scores))[:k]
        return possible[best], scores[best]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    rows = column.combine_chunks()
    rows = rows.chunk(0) if isinstance(rows, pa.ChunkedArray) else rows
    values, lengths = np.asarray(rows.flatten(), np.int64), np.asarray(rows.value_lengths(), np.int64)
    out = np.zeros((len(lengths), int(lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    return out


def top_k(vectors: DataFrame, is_query: Column, k: int, *, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """For each row that ``is_query`` holds for, the k other vectors with the largest inner product.

    Vectors are arrays of integers.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller id, and a table with k
    rows or fewer gives each query all others.  A row never finds rows with
    its own id.  Null vectors, vectors that hold a null, and rows without an
    id take no part; a shorter vector counts as ending in zeros.  Query rows
    that repeat an id give one set of results.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("v"), is_query.alias("q"))
    rows = rows.where("id is not null and v is not null and not exists(v, x -> x is null)")
    n, queries = rows.agg(F.count("*"), F.count(F.when(F.col("q"), 1))).first()
    blocks, query_blocks = -(-n // BLOCK_VECTORS) or 1, -(-queries // BLOCK_QUERIES) or 1

    def place(of: int) -> Column:
        return F.pmod(F.xxhash64("id", "v"), F.lit(of)).cast("int")

    def every(of: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(of - 1)))

    held = rows.select("id", "v", place(blocks).alias("block"), every(query_blocks).alias("query_block"))
    asked = rows.where("q").dropDuplicates(["id"]).select("id", "v", place(query_blocks).alias("query_block"), every(blocks).alias("block"))

    def search(of: pa.Table, by: pa.Table) -> pa.Table:
        out: list[tuple[int, int, int]] = []
        if of.num_rows and by.num_rows:
            ids, x, q = np.asarray(of["id"]), _matrix(of["v"]), _matrix(by["v"])
            width = max(x.shape[1], q.shape[1])
            x, q = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (x, q))
            index = ImpactIndex(x)
            for own, query in zip(by["id"].to_pylist(), q, strict=True):
                at, scores = index.top(query, k, ids, own)
                out += [(own, i, s) for i, s in zip(ids[at].tolist(), scores.tolist(), strict=True)]
        columns = list(zip(*out, strict=True)) or [(), (), ()]
        return pa.table({c: pa.array(v, pa.int64()) for c, v in zip(("query_id", "vec_id", "score"), columns, strict=True)})

    found = held.groupBy("block", "query_block").cogroup(asked.groupBy("block", "query_block")).applyInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
