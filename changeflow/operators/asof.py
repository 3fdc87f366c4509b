"""As-of join: each fact meets the version of its key current when it arrived.

Facts and versions are put in one ordered changelog per key, versions first
on ties, and each fact takes the last version before it.  The scan is the
chunked running ``last`` of :mod:`.ordered`, so a key with very many facts
does not land in one task, and no pairs of facts and versions are formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ordered import TIME_CHUNK_MS, Agg, running, time_chunk


def asof_join(
    facts: DataFrame,
    versions: DataFrame,
    *,
    key: str = "key",
    time: str = "log_time",
    position: tuple[str, str] = ("partition", "offset"),
    version_cols: list[str],
    width_ms: int = TIME_CHUNK_MS,
) -> DataFrame:
    """Facts with ``version``: a struct of ``version_cols`` of the key's last version
    at or before the fact by ``(time, versions first, partition, offset)``; null
    when the key has no earlier version.

    A tombstone is a version whose columns are null; the struct itself is
    then not null, so callers can tell "deleted" from "never seen".  Keys
    must not be null.
    """
    p, o = position
    fact_cols = facts.columns
    tagged_facts = facts.select(
        F.col(key).alias("__key"),
        F.col(time).alias("__time"),
        F.lit(1).alias("__side"),
        F.col(p).alias("__p"),
        F.col(o).alias("__o"),
        F.struct(*[F.col(c) for c in fact_cols]).alias("__fact"),
        F.lit(None).cast(versions.select(F.struct(*version_cols).alias("v")).schema["v"].dataType).alias("__ver"),
    )
    tagged_versions = versions.select(
        F.col(key).alias("__key"),
        F.col(time).alias("__time"),
        F.lit(0).alias("__side"),
        F.col(p).alias("__p"),
        F.col(o).alias("__o"),
        F.lit(None).cast(tagged_facts.schema["__fact"].dataType).alias("__fact"),
        F.struct(*version_cols).alias("__ver"),
    )
    both = tagged_facts.unionByName(tagged_versions).withColumn("__chunk", time_chunk("__time", width_ms))
    scanned = running(
        both, ["__key"], ["__time", "__side", "__p", "__o"], "__chunk", [Agg("version", "last", "__ver")]
    )
    return scanned.where(F.col("__side") == 1).select(*[F.col(f"__fact.{c}").alias(c) for c in fact_cols], "version")
