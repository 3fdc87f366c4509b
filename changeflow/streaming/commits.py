"""Stored tables that change together, one commit file at a time.

A folder holds any number of named parts.  Every run writes its rows to new
folders; a small commit file then names, for all parts at once, the folders
that hold the current rows.  Readers follow the latest commit file, so they
see either all outputs of a run or none, and a run that fails before its
commit leaves nothing behind that anyone reads.

Folders that no commit needs any more are not deleted here, because a reader
may still use them; :func:`Commits.superseded` lists them.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Partition value of rows that belong to no partition.
WHOLE = 0


class Commits:
    """The commit files and parts under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.path = spark._jvm.org.apache.hadoop.fs.Path
        self.files = self.path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def _names(self, folder: str) -> list[str]:
        place = self.path(folder)
        return [s.getPath().getName() for s in self.files.listStatus(place)] if self.files.exists(place) else []

    def head(self) -> dict:
        """The latest commit: its ``number`` (-1 before the first) and ``parts``: for each part, its partitions and their runs."""
        names = [n for n in self._names(f"{self.root}/commits") if n.endswith(".json") and not n.startswith(".")]
        if not names:
            return {"number": -1, "parts": {}}
        stream = self.files.open(self.path(f"{self.root}/commits/{max(names)}"))
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def commit(self, number: int, parts: dict[str, dict[str, str]]) -> None:
        """Make ``parts`` current as commit ``number``, above that of all before; its file appears whole or not at all."""
        name = f"{self.root}/commits/{number:012d}.json"
        draft = self.path(f"{self.root}/commits/.{uuid.uuid4().hex}")
        out = self.files.create(draft, False)
        out.write(bytearray(json.dumps({"number": number, "parts": parts}).encode()))
        out.close()
        if not self.files.rename(draft, self.path(name)):
            raise RuntimeError(f"{name} was written by another run")

    def write(self, part: str, rows: DataFrame, by: str | None = None) -> dict[str, str]:
        """Write ``rows`` to new folders, one for each value of the integer column ``by``; returns where they are.

        Rows are dealt so that a partition takes few files, and a very large
        one several.
        """
        run = uuid.uuid4().hex
        placed = rows.withColumn("slot", F.lit(WHOLE).cast("long") if by is None else F.col(by).cast("long"))
        dealt = placed if by is None else placed.hint("rebalance", "slot")
        folder = f"{self.root}/{part}/run={run}"
        dealt.write.partitionBy("slot").parquet(folder)
        return {n.removeprefix("slot="): run for n in self._names(folder) if n.startswith("slot=")}

    def read(self, part: str, schema: str, places: dict[str, str], wanted: Callable[[int], bool] = lambda _: True) -> DataFrame:
        """The rows of a part's partitions that are ``wanted``; only their folders are opened."""
        found = [f"{self.root}/{part}/run={run}/slot={slot}" for slot, run in places.items() if wanted(int(slot))]
        if not found:
            # The optimizer sees that this is empty and drops joins with it.
            row = F.from_json(F.lit(None).cast("string"), schema)
            return self.spark.range(1).select(row.alias("row")).select("row.*").limit(0)
        reader = self.spark.read.schema(f"{schema}, run string, slot long").option("basePath", f"{self.root}/{part}")
        return reader.parquet(*found).drop("run", "slot")

    def superseded(self, keep: Iterable[dict] = ()) -> list[str]:
        """Folders that neither the latest commit nor those of ``keep`` name, for clearing old versions away."""
        used = {(part, run, slot) for head in [self.head(), *keep] for part, places in head["parts"].items() for slot, run in places.items()}
        old = []
        for part in self._names(self.root):
            for run in self._names(f"{self.root}/{part}") if part != "commits" else []:
                for slot in self._names(f"{self.root}/{part}/{run}") if run.startswith("run=") else []:
                    if slot.startswith("slot=") and (part, run[4:], slot[5:]) not in used:
                        old.append(os.path.join(self.root, part, run, slot))
        return old
