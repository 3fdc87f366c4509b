"""Helpers the corpus operators share: reading tables, cutting lineage, joins that survive hot keys."""

from __future__ import annotations

import os
import tempfile
import zipfile
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import changeflow

from ..session import fresh_dir

SALTS = 16


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The stored table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from files that outlive any executor, and none of
    them repeats the work that made the rows.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once a session, so that Python tasks can import it."""
    context = spark.sparkContext
    if any(os.path.basename(str(f)).startswith("changeflow-package") for f in context._python_includes):
        return
    top = os.path.dirname(os.path.abspath(changeflow.__file__))
    path = os.path.join(tempfile.mkdtemp(prefix="changeflow-"), "changeflow-package.zip")
    with zipfile.ZipFile(path, "w") as out:
        for folder, _, names in os.walk(top):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    out.write(full, os.path.join("changeflow", os.path.relpath(full, top)))
    context.addPyFile(path)


def lookup(rows: DataFrame, table: DataFrame, on: list[str], how: str = "left", salts: int = SALTS) -> DataFrame:
    """Join ``rows`` to ``table``, which has one row for each key, when one key may own most rows.

    Each key's rows are dealt over ``salts`` tasks and the table's row is
    repeated for each of them.  Null keys match null keys.  The key columns
    keep the values of ``rows``.
    """
    spread = rows.withColumn("_salt", F.pmod(F.xxhash64(*[c for c in rows.columns]), F.lit(salts)).cast("int"))
    names = {c: f"_key_{i}" for i, c in enumerate(on)}
    other = table.withColumnsRenamed(names).withColumn("_salt_of", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    matches: list[Column] = [spread[c].eqNullSafe(other[k]) for c, k in names.items()]
    joined = spread.join(other, reduce(lambda a, b: a & b, matches, spread["_salt"] == other["_salt_of"]), how)
    return joined.drop("_salt", "_salt_of", *names.values())
