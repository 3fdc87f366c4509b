"""Mergeable distinct-count estimates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def distinct_estimate(c: Column, lg_nom_entries: int = 16) -> Column:
    """Aggregate: estimated number of distinct non-null strings in ``c``.

    A theta sketch with ``2^lg_nom_entries`` nominal entries: exact below that
    many distinct values, about ``1/sqrt(2^lg_nom_entries)`` relative standard
    error above, and merged across tasks.  Theta sketches skip the empty
    string, so it is counted on the side.
    """
    sketch = F.theta_sketch_agg(F.when(c != F.lit(""), c), lg_nom_entries)
    has_empty = F.max(F.when(c == F.lit(""), F.lit(1)).otherwise(F.lit(0)))
    return (F.theta_sketch_estimate(sketch) + F.coalesce(has_empty, F.lit(0))).cast("bigint")
