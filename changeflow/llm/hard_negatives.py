"""Hard negatives for contrastive training: near misses of every anchor's best matches.

An anchor's *positives* are the rows of its own label that score highest with
it.  The hard negatives of a positive are the best rows of other labels whose
score lies in a window below the positive's: close enough to teach something,
far enough not to be unlabelled positives.

Scored pairs are shuffled by anchor and sorted by (anchor, descending score,
id).  A task then reads its partition once from the top: a positive opens a
window, negatives fill the windows that they fall into, and a full or passed
window closes.  No anchor's rows are ever held together.  Before that shuffle,
blocks of vectors meet blocks of anchors and pass on only the pairs that can
still matter, so neither a task nor the shuffle grows with all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import ship_package, stored

BLOCK_VECTORS = 16384
BLOCK_ANCHORS = 2048

PAIR = "anchor_id long, score long, negative boolean, id long"
FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Integer vectors as rows of one matrix, shorter ones ending in zeros."""
    lengths = np.asarray(pc.list_value_length(vectors), np.int64)
    out = np.zeros((len(lengths), int(lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.asarray(pc.list_flatten(vectors), np.int64)
    return out


def one_per_id(ids: np.ndarray, labels: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Places of the rows to use, ascending by id; of equal ids that with the smallest label, then vector."""
    order = np.argsort(ids, kind="stable")
    if (np.diff(ids[order]) == 0).any():
        order = np.lexsort((*x.T[::-1], labels, ids))
    return order[np.diff(ids[order], prepend=ids[order[:1]] - 1) != 0]


def best(scores: np.ndarray, places: np.ndarray, k: int) -> np.ndarray:
    """The k of ``places`` with the highest scores, ties to the earlier place."""
    if len(places) > k:
        least = np.partition(scores[places], -k)[-k]
        places = places[scores[places] >= least]
    return places[np.argsort(-scores[places], kind="stable")][:k]


def _meet(rows: DataFrame, anchors: DataFrame, blocks: tuple[int, int], choose: Callable[..., np.ndarray], negative: bool) -> DataFrame:
    """Scored pairs that ``choose`` picks for every anchor from every block of vectors."""

    def place(of: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(of)).cast("int")

    def every(of: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(of - 1)))

    held = rows.select("*", place(blocks[0]).alias("block"), every(blocks[1]).alias("anchor_block"))
    asked = anchors.select("*", place(blocks[1]).alias("anchor_block"), every(blocks[0]).alias("block"))

    def pairs(of: pa.Table, by: pa.Table) -> pa.Table:
        out = [np.zeros((0, 3), np.int64)]
        if of.num_rows and by.num_rows:
            ids, labels, x, q = np.asarray(of["id"]), np.asarray(of["label"]), matrix(of["v"]), matrix(by["v"])
            use = one_per_id(ids, labels, x)
            ids, labels, x = ids[use], labels[use], x[use]
            width = min(x.shape[1], q.shape[1])  # what lies beyond meets zeros only
            x, q = np.ascontiguousarray(x[:, :width]), q[:, :width]
            # Sums of doubles are exact up to 2^53, and much faster.
            if float(np.abs(x).max(initial=0)) * float(np.abs(q).max(initial=0)) * width < 2**53:
                x, q = x.astype(np.float64), q.astype(np.float64)
            limits = by["limits"].to_pylist() if "limits" in by.column_names else [None] * by.num_rows
            for anchor, label, vector, limit in zip(by["id"].to_pylist(), by["label"].to_pylist(), q, limits, strict=True):
                scores = (x @ vector).astype(np.int64)
                at = choose(scores, (labels == label) & (ids != anchor), labels != label, limit)
                out.append(np.column_stack([np.full(len(at), anchor), scores[at], ids[at]]))
        anchor, score, other = np.concatenate(out).T
        return pa.table({"anchor_id": anchor, "score": score, "negative": np.full(len(anchor), negative), "id": other})

    return held.groupBy("block", "anchor_block").cogroup(asked.groupBy("block", "anchor_block")).applyInArrow(pairs, PAIR)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, *, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95),
    id_col: str = "vec_id", label_col: str = "label", vector_col: str = "vector",
) -> DataFrame:
    """For each anchor and positive, up to ``negatives`` rows of other labels that score just below the positive.

    Vectors are arrays of integers and scores their inner products, which must
    stay below 2^56; labels are integers.  A negative scores between the two
    ``window`` percentages of the positive's score.  Higher scores come first,
    ties by the smaller id.  Returns ``anchor_id``, ``positive_id``, ``rank``
    from 1, ``negative_id`` and both scores.

    Rows with a null id, label or vector, or a null in the vector, take no
    part.  Of rows that repeat an id only that with the smallest label, then
    vector, counts.  An anchor without positives, or a positive without
    negatives in its window, gives no row, nor does an empty table.  Other
    columns are ignored.
    """
    ship_package(vectors.sparkSession)
    low, high = window
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<long>").alias("v"), is_anchor.alias("anchor"))
    rows = rows.where("id is not null and label is not null and v is not null and not exists(v, x -> x is null)")
    n, asked = rows.agg(F.count("*"), F.count(F.when(F.col("anchor"), 1))).first()
    blocks = -(-n // BLOCK_VECTORS) or 1, -(-asked // BLOCK_ANCHORS) or 1
    anchors = rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "v")).alias("row"))
    anchors = stored(anchors.select("id", "row.label", "row.v"), "anchors")
    rows = rows.drop("anchor")

    def best_positives(scores: np.ndarray, same: np.ndarray, other: np.ndarray, limit: None) -> np.ndarray:
        return best(scores, np.flatnonzero(same), positives)

    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    matched = _meet(rows, anchors, blocks, best_positives, False).withColumn("place", F.row_number().over(order))
    matched = stored(matched.where(F.col("place") <= positives).drop("place"), "positives")

    def in_windows(scores: np.ndarray, same: np.ndarray, other: np.ndarray, limits: list[int]) -> np.ndarray:
        found = [best(scores, np.flatnonzero(other & (100 * scores >= low * p) & (100 * scores <= high * p)), negatives) for p in limits]
        return np.unique(np.concatenate(found))

    limits = matched.groupBy("anchor_id").agg(F.collect_set("score").alias("limits")).withColumnRenamed("anchor_id", "id")
    near = _meet(rows, anchors.join(limits, "id"), blocks, in_windows, True)

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, open_ = None, []  # windows: positive, its score, negatives so far
        for batch in batches:
            out = []
            for own, score, negative, other in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if own != anchor:
                    anchor, open_ = own, []
                if not negative:
                    open_.append([other, score, 0])
                    continue
                for w in open_:
                    if low * w[1] <= 100 * score <= high * w[1]:
                        w[2] += 1
                        out.append((own, w[0], w[2], other, w[1], score))
                open_ = [w for w in open_ if w[2] < negatives and 100 * score >= low * w[1]]
            columns = list(zip(*out, strict=True)) or [()] * 6
            names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if i == 2 else pa.int64()) for i, c in enumerate(columns)], names)

    # At equal scores positives go first, so that their windows are open when a negative comes.
    pairs = matched.unionByName(near).repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "id")
    return pairs.mapInArrow(mine, FOUND)
