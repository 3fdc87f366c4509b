"""Mixing sources to target weights by pivotal dependent rounding, in DataFrame operations only.

A source that is to give 1.4 times its words has each document taken once and,
for 0.4 of them, once more.  Which ones is settled by pivotal rounding
(Deville and Tille, "Unequal Probability Sampling Without Replacement Through
a Splitting Method", 1998): two documents with fractional copies pass mass
between them, at random, until one of them has a whole number.  Documents of
like size are paired first, so the words taken stay near the target.

Blocks of documents are reduced side by side, each to one document that is
still open; those form the blocks of the next level, until a source has one
left.  Every level divides the number of open documents by about BLOCK.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import lookup, stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK = 64

#: A document is taken this many times at most.
MOST_COPIES = 3

#: Parts in which rows that share id, source and size are numbered.
BUCKETS = 1024

_UNIT = "struct<id:{id},source:string,size:bigint,key:bigint,p:double>"


def source_targets(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """Each source's target: its weight's share of all words, but no more than it can give.

    ``sizes`` has ``source`` and ``source_size``, ``weights`` has ``source``
    and a positive ``weight``.  What a source at its limit leaves over goes to
    the others by weight.  With sources in order of the limit they have per
    unit of weight, those at their limit come first, and one running sum shows
    how far they go.
    """
    rows = sizes.join(weights, sizes["source"].eqNullSafe(weights["source"])).select(sizes["source"], "source_size", F.col("weight").cast("double").alias("weight"))
    rows = rows.withColumn("most", MOST_COPIES * F.col("source_size").cast("double")).withColumn("ratio", F.col("most") / F.col("weight"))
    before = Window.orderBy("ratio", "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rows = rows.withColumn("share", left / weight_left).withColumn("open", F.col("share") < F.col("ratio"))
    # The first source below its limit sets the rate for itself and all that follow.
    rate = F.min(F.when(F.col("open"), F.struct("ratio", "source", "share"))).over(everything)["share"]
    return rows.select("source", "source_size", F.least("most", F.coalesce(rate * F.col("weight"), F.col("most"))).alias("target"))


def _uniform(*columns: Column | str) -> Column:
    """A number in [0, 1) that depends on nothing but the given columns."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11).cast("double") / F.lit(float(1 << 53))


def _settle(units: Column, unit: str, seed: int) -> Column:
    """Reduce an array of open units to one: ``hold`` stays open, ``done`` lists the others and whether they round up."""
    start = F.struct(units[0].alias("hold"), F.array().cast(f"array<struct<unit:{unit},up:boolean>>").alias("done"))

    def meet(state: Column, other: Column) -> Column:
        held = state["hold"]
        total, chance = held["p"] + other["p"], _uniform(F.lit(seed), held["key"], other["key"])
        up = total >= 1
        # Mass moves so that each keeps its expected copies.
        stays = F.when(up, chance * (2 - total) < 1 - held["p"]).otherwise(chance * total < held["p"])
        left, settled = F.when(stays, held).otherwise(other), F.when(stays, other).otherwise(held)
        hold = left.withField("p", F.when(up, total - 1).otherwise(total))
        return F.struct(hold.alias("hold"), F.concat(state["done"], F.array(F.struct(settled.alias("unit"), up.alias("up")))).alias("done"))

    return F.aggregate(F.slice(units, 2, F.greatest(F.size(units) - 1, F.lit(0))), start, meet)


def pivotal_rounding(units: DataFrame, *, seed: int = 0) -> DataFrame:
    """Round each unit's fraction ``p`` in (0, 1) to 0 or 1 so that every source's sum of p is kept within 1.

    ``units`` has ``id``, ``source``, ``size``, ``key`` (a hash that tells
    units apart) and ``p``.  Returns them with ``up``.  The same units and seed
    give the same result.
    """
    unit = _UNIT.format(id=units.schema["id"].dataType.simpleString())
    band = F.floor(4 * F.log2(F.col("size") + 1)).cast("int")
    open_ = units.select(F.struct("id", "source", "size", "key", "p").cast(unit).alias("unit"), band.alias("band"))
    largest = open_.groupBy("unit.source", "band").count().agg(F.max("count")).first()[0] or 0
    settled: list[DataFrame] = []
    blocks, level = -(-largest // BLOCK), 0
    while True:
        level += 1
        last = blocks == 0
        keys = [F.col("unit.source").alias("source")] + ([] if last else [F.col("band"), F.pmod(F.xxhash64("unit.key", F.lit(level)), F.lit(blocks)).alias("block")])
        ordered = F.array_sort(F.collect_list("unit"), lambda a, b: F.when(a["size"] != b["size"], F.signum(a["size"] - b["size"]).cast("int")).when(a["key"] < b["key"], -1).when(a["key"] > b["key"], 1).otherwise(0))
        met = open_.groupBy(*keys).agg(ordered.alias("units"), *([] if last else [])).withColumn("state", _settle(F.col("units"), unit, seed * 1000 + level))
        met = stored(met.select("state", *([] if last else ["band"])), "rounding")
        settled.append(met.select(F.explode("state.done").alias("d")).select("d.unit.*", "d.up"))
        if last:
            final = met.select("state.hold.*").withColumn("up", _uniform(F.lit(seed), "key") < F.col("p"))
            break
        open_ = met.select(F.col("state.hold").alias("unit"), "band")
        blocks = 0 if blocks == 1 else -(-blocks // BLOCK)
    for part in settled:
        final = final.unionByName(part)
    return final.drop("p")


def document_copies(docs: DataFrame, weights: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 0) -> DataFrame:
    """How often each document goes into the mix.

    Returns one row per distinct (``id``, ``source``, ``size``): ``rows`` that
    have these values, ``copies`` taken of them in all, and the source's
    ``source_size`` and ``target`` in words.  A null text has no words; a null
    source is a source.  Documents without words are taken like others.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), size.alias("size"))
    units = stored(sized.groupBy("id", "source", "size").agg(F.count("*").alias("rows")), "sizes")
    sizes = units.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"))
    targets = source_targets(sizes, weights)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    wanted = lookup(units, targets, ["source"]).withColumn("wanted", rate * F.col("rows")).withColumn("key", F.xxhash64("id", "source", "size"))
    wanted = stored(wanted.withColumn("p", F.col("wanted") - F.floor("wanted")), "wanted")
    rounded = pivotal_rounding(wanted.where("p > 0").select("id", "source", "size", "key", "p"), seed=seed)
    same = [wanted[c].eqNullSafe(rounded[c]) for c in ("id", "source", "size")]
    joined = wanted.join(rounded, (wanted["key"] == rounded["key"]) & same[0] & same[1] & same[2], "left")
    copies = F.floor(wanted["wanted"]) + F.coalesce(rounded["up"], F.lit(False)).cast("long")
    return joined.select(wanted["id"], wanted["source"], wanted["size"], "rows", copies.alias("copies"), "source_size", "target")


def cycling_weights(docs: DataFrame, *, source_col: str = "source", cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ... ``cycle``, repeating, for the sources by code point, null last."""
    sources = docs.select(F.col(source_col).cast("string").alias("source")).distinct()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.select("source", ((place - 1) % cycle + 1).alias("weight"))


def taken(copies: DataFrame) -> DataFrame:
    """One row per input row of :func:`document_copies`, with the words ``taken`` of it."""
    each = copies.withColumn("_i", F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows"))))
    times = F.floor(F.col("copies") / F.col("rows")) + (F.col("_i") <= F.col("copies") % F.col("rows")).cast("long")
    return each.select("id", "source", "size", "source_size", "target", (F.col("size") * times).alias("taken"))


def _with_spare_copies(joined: DataFrame, columns: list[str]) -> DataFrame:
    """Rows whose group's copies do not divide evenly, with ``_times``: the first ones by a hash of their contents get one more.

    Equal rows are counted instead of numbered, as it does not matter which of
    them is taken.  The others are numbered within buckets of their hashes,
    after the rows of the buckets before, so no window holds a whole group.
    """
    group = ["_of_id", "_of_source", "_of_size"]
    contents = F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256)
    same = joined.withColumn("_hash", contents).groupBy(*group, "_of_rows", "_of_copies", "_hash").agg(F.first(F.struct(*columns)).alias("_row"), F.count("*").alias("_equal"))
    same = stored(same.withColumn("_bucket", F.pmod(F.xxhash64("_hash"), F.lit(BUCKETS))), "spare-copies")
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = same.groupBy(*group, "_bucket").agg(F.sum("_equal").alias("_n")).withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    buckets = buckets.select(*[F.col(c).alias(f"{c}_") for c in [*group, "_bucket"]], "_before")
    match = F.col("_bucket") == F.col("_bucket_")
    for c in group:
        match = match & F.col(c).eqNullSafe(F.col(f"{c}_"))
    inside = Window.partitionBy(*group, "_bucket").orderBy("_hash").rowsBetween(Window.unboundedPreceding, -1)
    placed = same.withColumn("_inside", F.coalesce(F.sum("_equal").over(inside), F.lit(0))).join(buckets, match)
    left = F.col("_of_copies") % F.col("_of_rows") - F.col("_before") - F.col("_inside")
    times = F.floor(F.col("_of_copies") / F.col("_of_rows")) * F.col("_equal") + F.greatest(F.lit(0), F.least("_equal", left))
    return placed.select(*[F.col("_row")[c].alias(c) for c in columns], times.alias("_times"))


def mixed(docs: DataFrame, weights: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 0) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its own columns and no others.

    Rows that share id, source and size share their copies; when these do not
    divide evenly, the first rows by a hash of their contents get one more.
    The same rows and seed give the same mix.
    """
    copies = document_copies(docs, weights, id_col=id_col, text_col=text_col, source_col=source_col, seed=seed)
    names = {c: f"_of_{c}" for c in ("id", "source", "size", "rows", "copies")}
    copies = stored(copies.select(*[F.col(c).alias(n) for c, n in names.items()]), "copies")
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    match = F.col(id_col).eqNullSafe(F.col("_of_id")) & F.col(source_col).cast("string").eqNullSafe(F.col("_of_source")) & (size == F.col("_of_size"))
    even = F.col("_of_copies") % F.col("_of_rows") == 0
    times = F.floor(F.col("_of_copies") / F.col("_of_rows")).alias("_times")
    rows = docs.join(copies.where(even & (F.col("_of_copies") > 0)), match).select(*[docs[c] for c in docs.columns], times)
    uneven = copies.where(~even)
    if not uneven.isEmpty():
        rows = rows.unionByName(_with_spare_copies(docs.join(uneven, match), docs.columns))
    return rows.where("_times > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_times")))).select(*docs.columns)
