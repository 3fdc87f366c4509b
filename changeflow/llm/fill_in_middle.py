"""Fill-in-the-middle examples: texts cut in three, with the middle moved to the end.

A model that reads prefix and suffix first learns to write what belongs
between them (after Bavarian et al., "Efficient Training of Language Models to
Fill in the Middle", 2022).  Cuts are drawn as ranks of units, such as code
points or words, from a hash of the document's id, so every run cuts alike.  An
indexable skip list over the units finds the code point at which a rank lies.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import ship_package
from .words import slices

FANOUT = 32

#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")


class SkipList:
    """The units of a text in lanes: a link of one lane spans FANOUT links of the lane below.

    Every link carries two widths, its units and its code points.  A search
    goes along the highest lane while the rank lies beyond the next link, then
    down, so it takes at most FANOUT steps a lane.
    """

    def __init__(self, widths: np.ndarray):
        """``widths`` are the code points of every unit."""
        units, points = np.broadcast_to(np.int64(1), len(widths)), widths
        self.size, self.lanes = len(widths), [(units, points)]
        while len(units) > FANOUT:
            starts = np.arange(0, len(units), FANOUT)
            units, points = (np.add.reduceat(w, starts, dtype=np.int64) for w in (units, points))
            self.lanes.append((units, points))

    def code_points(self, rank: int) -> int:
        """Code points in the first ``rank`` units."""
        at = passed = found = 0
        for units, points in reversed(self.lanes):
            while at < len(units) and passed + units[at] <= rank:
                passed += int(units[at])
                found += int(points[at])
                at += 1
            at *= FANOUT
        return found


def units_of(text: str, unit: re.Pattern | None) -> SkipList:
    """The text's units: its code points, or the matches of ``unit``, each with what follows up to the next one."""
    if unit is None:
        return SkipList(np.broadcast_to(np.int64(1), len(text)))
    starts = [m.start() for m in unit.finditer(text) if m.end() > m.start()]
    return SkipList(np.diff([0, *starts[1:], len(text)]) if starts else np.zeros(0, np.int64))


def rearranged(text: str, cuts: tuple[int, int], suffix_first: bool, marks: tuple[str, str, str] = MARKS) -> str:
    """The text with its middle, between the two cuts, at the end."""
    a, b = cuts
    prefix, suffix = marks[0] + text[:a], marks[1] + text[b:]
    return "".join([suffix, prefix] if suffix_first else [prefix, suffix]) + marks[2] + text[a:b]


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The original text of an example; only its three marks are taken out again."""
    parts = F.split(output, "|".join(re.escape(m) for m in marks))
    order = F.when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(F.concat(parts[1], parts[3], parts[2]))
    return F.when(form == "plain", output).otherwise(order)


def fill_in_middle(
    docs: DataFrame, *, seed: int = 1, changed: int = 90, suffix_first: int = 20, unit: str | None = None,
    marks: tuple[str, str, str] = MARKS, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Every document as a fill-in-the-middle example.

    ``changed`` percent of the documents are rearranged, of these
    ``suffix_first`` percent with the suffix before the prefix.  Cuts lie
    between units: code points, or matches of the regular expression ``unit``.
    Returns the id, ``n`` (units), ``form`` (plain, psm or spm),
    ``prefix_chars`` and ``middle_chars`` (code points, null if plain) and
    ``output``.

    Null texts count as empty; empty texts and texts that hold one of the
    marks stay as they are.  Rows with equal ids are cut at equal draws; a
    null id draws like an empty one.  Whole texts are used, whatever their
    length, and other columns are ignored.
    """
    ship_package(docs.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *draws)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = None if unit is None else re.compile(unit)
        for batch in batches:
            for part in slices(batch, "text"):
                out = []
                for text, h1, h2, h3, h4 in zip(*[part.column(c).to_pylist() for c in ("text", "h1", "h2", "h3", "h4")], strict=True):
                    text = text or ""
                    units = units_of(text, pattern)
                    n = units.size
                    if not text or h3 % 100 >= changed or any(m in text for m in marks):
                        out.append((n, "plain", None, None, text))
                        continue
                    a, b = (units.code_points(rank) for rank in sorted((h1 % (n + 1), h2 % (n + 1))))
                    spm = h4 % 100 < suffix_first
                    out.append((n, "spm" if spm else "psm", a, b - a, rearranged(text, (a, b), spm, marks)))
                types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
                columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("id"), *columns], ["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    schema = f"id {rows.schema['id'].dataType.simpleString()}, n long, form string, prefix_chars long, middle_chars long, output string"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)
