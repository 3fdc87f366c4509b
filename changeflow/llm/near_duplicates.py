"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

1. Each text becomes a set of word shingles and a sketch: hashes fall into
   buckets, and a bucket keeps the leading-zero count and a few mantissa bits
   of its smallest hash (Yu and Weber, "HyperMinHash", 2017).  Texts with
   equal sets form one class and go on as one.
2. Runs of registers are banded.  Inside each band's groups, the registers
   that two sketches share, less the matches expected by chance, estimate the
   Jaccard similarity; pairs well below the threshold go no further.
3. Classes that may be similar are gathered, and pairs are confirmed on their
   full sets.  A pair whose classes are already connected is skipped, so the
   links found are a spanning forest of all links, never a list of all pairs.

Groups are cut into blocks of bounded size and every two blocks meet in one
task, so a task's memory does not depend on the size of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .tables import lookup, ship_package, stored
from .words import distinct_sets, mix, shingles, slices, split_words

BANDS = 34
ROWS = 5
REGISTERS = BANDS * ROWS
MANTISSA_BITS = 10

#: Standard errors by which an estimate may fall short of the threshold and still be confirmed on full sets.
MARGIN = 5.0

#: Sketches, and bytes of text, that one block of a group holds.
BLOCK_SKETCHES = 2048
BLOCK_BYTES = 16 << 20

_SKETCH = "id {id}, n_shingles long, set_key binary, text_hash long, registers binary, bands array<long>"


def register_matches_by_chance(n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Expected share of equal registers of two disjoint sets with ``n`` and ``m`` members.

    Two independent minima meet in one cell with the probability that the
    second falls into the first one's cell, whose width is its value times
    2^-MANTISSA_BITS, times 1 / (2 ln 2) on average over an octave.
    """
    n, m = np.maximum(n, 1.0), np.maximum(m, 1.0)
    return 2.0**-MANTISSA_BITS / (2 * np.log(2)) * n * m / (n + m) ** 2


def estimate(equal: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of equal registers, corrected for chance matches."""
    chance = register_matches_by_chance(n, m)
    return (equal - chance) / (1 - chance)


_SEEDS = np.random.default_rng(20170622).integers(1, 2**63, REGISTERS, dtype=np.uint64)


def registers_of(members: np.ndarray) -> np.ndarray:
    """The sketch of one sorted set of 64-bit hashes: a 16-bit register for each bucket.

    The hash range is cut into equal buckets, so a bucket's smallest hash is
    the first member at or after its lower end.  An empty bucket takes the
    smallest of all members under a hash function of its own.  Either way two
    sets agree in a register with the probability of their similarity, also
    when they have few members.
    """
    if not len(members):
        return np.zeros(REGISTERS, np.uint16)
    width = np.uint64((1 << 64) // REGISTERS)
    lows = np.arange(REGISTERS, dtype=np.uint64) * width
    at = np.searchsorted(members, lows)
    least = members[np.minimum(at, len(members) - 1)]
    value = least - lows
    empty = np.flatnonzero((at == len(members)) | (value >= width))
    if len(empty):
        value[empty] = mix(members[:, None] ^ _SEEDS[empty]).min(axis=0)
    return compress(value)


def compress(rest: np.ndarray) -> np.ndarray:
    """Leading-zero count (6 bits) and MANTISSA_BITS further bits of each value."""
    rest = np.maximum(rest, np.uint64(1))
    top = np.floor(np.log2(rest.astype(np.float64))).astype(np.int64)
    top = np.minimum(top, 63)
    mantissa = np.where(top >= MANTISSA_BITS, rest >> np.maximum(top - MANTISSA_BITS, 0).astype(np.uint64), rest << np.maximum(MANTISSA_BITS - top, 0).astype(np.uint64))
    return ((63 - top).astype(np.uint16) << np.uint16(MANTISSA_BITS)) | (mantissa & np.uint64((1 << MANTISSA_BITS) - 1)).astype(np.uint16)


def set_key(members: np.ndarray) -> bytes:
    """A 128-bit name for a sorted set of hashes."""
    a = np.bitwise_xor.reduce(mix(members)) if len(members) else np.uint64(0)
    b = np.add.reduce(mix(members ^ np.uint64(0xA5A5A5A5A5A5A5A5))) if len(members) else np.uint64(0)
    return int(a).to_bytes(8, "big") + int(b).to_bytes(8, "big")


def _sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's set of shingle hashes, worked out on one slice of the texts at a time."""
    parts = slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text")
    return [s for part in parts for s in distinct_sets(*shingles(split_words(part.column("text"), lower=True), width))]


def _sketcher(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.arange(BANDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for batch in batches:
            for part in slices(batch, "text"):
                sets = _sets(part.column("text"), width)
                registers = np.stack([registers_of(s) for s in sets])
                packed = registers.reshape(len(sets), BANDS, ROWS).astype(np.uint64)
                band = np.broadcast_to(names, (len(sets), BANDS))
                for r in range(ROWS):
                    band = mix(band ^ packed[:, :, r] + np.uint64(r << 20))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([set_key(s) for s in sets], pa.binary()),
                        part.column("text_hash"),
                        pa.array([r.tobytes() for r in registers], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * BANDS, pa.int32()), pa.array(band.ravel().view(np.int64))),
                    ],
                    ["id", "n_shingles", "set_key", "text_hash", "registers", "bands"],
                )

    return run


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Runs of whole groups from batches sorted by ``pair``; a group that spans batches is put together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        pair = np.asarray(batch.column("pair"))
        last = int(np.searchsorted(pair, pair[-1]))
        if last or (held and held[-1].column("pair")[-1].as_py() != pair[0]):
            first = last if last else 0
            ready = [*held, batch.slice(0, first)] if first else held
            if sum(b.num_rows for b in ready):
                yield pa.Table.from_batches(ready).combine_chunks()
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _bounds(pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(np.concatenate([[True], pair[1:] != pair[:-1]]))
    return starts, np.append(starts[1:], len(pair))


def _similar_sketches(threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links between sketches of one band group that may reach the threshold, as a forest."""
    least = threshold - MARGIN * (threshold * (1 - threshold) / REGISTERS) ** 0.5

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches):
            keys = table["set_key"].combine_chunks()
            n = np.asarray(table["n_shingles"], np.float64)
            sketch = np.frombuffer(b"".join(table["registers"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
            starts, ends = _bounds(np.asarray(table["pair"]))
            left, right = [], []
            small = np.flatnonzero(ends - starts <= 8)
            where = np.repeat(ends[small], (ends - starts)[small])
            items = np.concatenate([np.arange(a, b) for a, b in zip(starts[small], ends[small], strict=True)]) if len(small) else np.zeros(0, np.int64)
            for step in range(1, 8):
                i = items[items + step < where]
                close = estimate((sketch[i] == sketch[i + step]).mean(1), n[i], n[i + step]) >= least
                left.append(i[close])
                right.append(i[close] + step)
            for a, b in ((a, b) for a, b in zip(starts, ends, strict=True) if b - a > 8):
                open_ = np.arange(a, b)  # items not yet connected to an earlier one
                while len(open_) > 1:
                    i, rest = open_[0], open_[1:]
                    # Depth-first from item i: whoever is close to it joins and is searched in turn.
                    queue = [i]
                    while queue and len(rest):
                        j = queue.pop()
                        close = estimate((sketch[rest] == sketch[j]).mean(1), n[rest], n[j]) >= least
                        found = rest[close]
                        rest = rest[~close]
                        queue += found.tolist()
                        left.append(np.full(len(found), j))
                        right.append(found)
                    open_ = rest
            i, j = np.concatenate(left), np.concatenate(right)
            yield pa.RecordBatch.from_arrays([keys.take(pa.array(i)), keys.take(pa.array(j))], ["a", "b"])

    return run


def confirmed_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of all links between sorted, non-empty sets of hashes.

    Members are numbered, and one set is compared with all that are still
    unconnected in a single pass over their numbers.
    """
    if len(sets) < 2:
        return []
    sizes = np.array([len(s) for s in sets])
    members = np.concatenate(sets)
    order = np.argsort(members)
    members = members[order]
    number = np.concatenate([[0], np.cumsum(members[1:] != members[:-1], dtype=np.int32)]).astype(np.int32)
    numbers = np.empty(len(order), np.int32)
    numbers[order] = number
    inside = np.zeros(number[-1] + 1, bool)
    del members, order, number

    at = np.concatenate([[0], np.cumsum(sizes)])
    rest, open_ = np.arange(len(sets)), numbers  # the unconnected sets, and their members' numbers side by side
    links: list[tuple[int, int]] = []
    while len(rest) > 1:
        # Depth-first from the first set: whoever is linked to it joins and is searched in turn.
        queue, open_, rest = [int(rest[0])], open_[sizes[rest[0]] :], rest[1:]
        while queue and len(rest):
            i = queue.pop()
            own = numbers[at[i] : at[i + 1]]
            inside[own] = True
            starts = np.cumsum(sizes[rest]) - sizes[rest]
            shared = np.add.reduceat(inside[open_], starts, dtype=np.int64)
            inside[own] = False
            near = 100 * shared >= percent * (sizes[i] + sizes[rest] - shared)
            if near.any():
                found = rest[near].tolist()
                links += [(i, k) for k in found]
                queue += found
                open_ = open_[np.repeat(~near, sizes[rest])]
                rest = rest[~near]
    return links


def _equal_sets(width: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links confirmed on full sets inside each group of texts, as a forest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches):
            starts, ends = _bounds(np.asarray(table["pair"]))
            left, right = [], []
            for a, b in zip(starts, ends, strict=True):
                sets = {set_key(s): s for s in _sets(table["text"].slice(a, b - a).combine_chunks(), width) if len(s)}
                keys = list(sets)
                for i, k in confirmed_links(list(sets.values()), percent):
                    left.append(keys[i])
                    right.append(keys[k])
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.binary()), pa.array(right, pa.binary())], ["a", "b"])

    return run


def _met(rows: DataFrame, group: str, blocks: str) -> DataFrame:
    """Deal a group's rows so that every two of its blocks meet: ``pair`` names the meeting.

    A group of one block meets once; a row of a group with more goes to one
    meeting for each block.
    """
    own = F.pmod(F.xxhash64("set_key"), F.col(blocks)).cast("int")
    meetings = F.transform(F.sequence(F.lit(0), F.col(blocks) - 1), lambda k: F.xxhash64(group, F.least("_own", k), F.greatest("_own", k)))
    dealt = rows.withColumn("_own", own).withColumn("pair", F.explode(meetings)).drop("_own", group, blocks)
    return dealt.repartition("pair").sortWithinPartitions("pair")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: its id, set size, component and whether it is the one to keep.

    Words are lower-cased (A-Z); a document's set holds its distinct runs of
    ``width`` words, or its whole word sequence when it has fewer.  Two
    documents are linked when 100 times their common shingles is at least
    ``percent`` times all shingles of both, and ``component_id`` is the
    smallest id that links lead to.  ``kept`` marks that document.

    A null or blank text has no shingles and links with nothing.  Rows with a
    null id are linked like others but lend their component no id; a component
    without ids has a null one, and its rows are kept.  Rows that repeat an
    id are separate documents: rows equal to the component's id are all kept.
    An empty table gives an empty result.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    kind = texts.schema["id"].dataType.simpleString()
    sketches = stored(texts.mapInArrow(_sketcher(width), _SKETCH.format(id=kind)), "sketches")

    classes = stored(
        sketches.where("n_shingles > 0")
        .groupBy("set_key")
        .agg(F.min(F.struct("id", "text_hash")).alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers"), F.first("bands").alias("bands"), F.min("id").alias("least_id")),
        "classes",
    )
    members = classes.select("set_key", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band", F.ceil(F.col("n") / BLOCK_SKETCHES).cast("int").alias("blocks"))
    shared = lookup(members, shared, ["band"], "inner").join(classes.select("set_key", "n_shingles", "registers"), "set_key")
    maybe = _met(shared, "band", "blocks").mapInArrow(_similar_sketches(percent / 100), "a binary, b binary")
    groups = stored(components(maybe), "similar")

    near = groups.withColumnRenamed("node", "set_key").join(classes.select("set_key", "first"), "set_key")
    near = near.select("set_key", F.col("component").alias("near"), F.col("first.id").alias("id"), F.col("first.text_hash").alias("text_hash"))
    full = texts.alias("t").join(near.alias("n"), F.expr("t.text_hash = n.text_hash and t.id <=> n.id")).select("set_key", "near", "text")
    full = stored(full, "near-texts")
    sizes = full.groupBy("near").agg(F.ceil(F.sum(F.octet_length("text")) / BLOCK_BYTES).cast("int").alias("blocks"))
    met = _met(lookup(full, sizes, ["near"], "inner"), "near", "blocks").select("pair", "text")
    linked = stored(components(met.mapInArrow(_equal_sets(width, percent), "a binary, b binary")), "linked")

    named = classes.select("set_key", "least_id").join(linked.withColumnRenamed("node", "set_key"), "set_key")
    least = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    of_class = classes.select("set_key", "least_id").join(lookup(named.select("set_key", "component"), least, ["component"]), "set_key", "left")
    of_class = of_class.select("set_key", F.coalesce("component_id", "least_id").alias("component_id"))
    rows = lookup(sketches.select("id", "n_shingles", "set_key"), of_class, ["set_key"])
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return rows.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id")).withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
