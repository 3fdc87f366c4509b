"""Dropping re-delivered records from a stream with one bit of state for each log offset."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Offsets that share one bitmap (2^15, so a bitmap takes 4 kB).
RANGE_BITS = 15


def first_deliveries(df: DataFrame) -> DataFrame:
    """The rows of a stream whose ``(partition, offset)`` was not delivered before.

    A copy is dropped however many batches or restarts later it comes.  The
    state is a bitmap for every range of 2^15 offsets of a log partition, and
    a range is also the most that one call handles, so neither grows with the
    length of a partition.  Neither column of the position may be null.
    """
    columns, span = df.columns, 1 << RANGE_BITS

    # Defined here so that it travels with its tasks: workers need not import this package.
    def unseen(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = np.frombuffer(bytes(state.get[0]), np.uint8).copy() if state.exists else np.zeros(span // 8, np.uint8)
        for rows in batches:
            at = rows["offset"].to_numpy() % span
            bits = np.left_shift(1, at % 8).astype(np.uint8)
            new = ((seen[at // 8] & bits) == 0) & ~rows["offset"].duplicated().to_numpy()
            np.bitwise_or.at(seen, at[new] // 8, bits[new])
            yield rows.loc[new, columns]
        state.update((seen.tobytes(),))

    ranges = df.withColumn("__range", F.shiftright("offset", RANGE_BITS)).groupBy("partition", "__range")
    return ranges.applyInPandasWithState(unseen, df.schema, "seen binary", "append", GroupStateTimeout.NoTimeout)
