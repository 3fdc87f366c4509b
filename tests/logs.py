"""Building small record logs for tests, as parquet files with the log schema."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMA = pa.schema(
    [
        ("key", pa.binary()),
        ("value", pa.binary()),
        ("topic", pa.string()),
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("timestamp", pa.timestamp("ms", tz="UTC")),
        ("timestampType", pa.int32()),
    ]
)

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def enc(text):
    return None if text is None else text.encode("utf-8")


def record(offset, key, value, *, partition=0, seconds=None, topic="t"):
    """One log row; the timestamp defaults to ``offset`` seconds after the start."""
    ts = START + dt.timedelta(seconds=offset if seconds is None else seconds)
    return {
        "key": enc(key),
        "value": enc(value),
        "topic": topic,
        "partition": partition,
        "offset": offset,
        "timestamp": ts,
        "timestampType": 0,
    }


def write_log(folder: str, name: str, rows: list[dict], parts: int = 1) -> None:
    """Write ``rows`` as ``<name>.parquet`` (parts == 1) or ``<name>-NNN.parquet`` files,
    split into ``parts`` consecutive pieces."""
    os.makedirs(folder, exist_ok=True)
    if parts == 1:
        pq.write_table(pa.Table.from_pylist(rows, schema=SCHEMA), os.path.join(folder, f"{name}.parquet"))
        return
    size = -(-len(rows) // parts)
    for i in range(parts):
        piece = rows[i * size : (i + 1) * size]
        pq.write_table(pa.Table.from_pylist(piece, schema=SCHEMA), os.path.join(folder, f"{name}-{i:03d}.parquet"))
