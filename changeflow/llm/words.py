"""Words, shingles and line facts of whole texts, computed on arrays.

A word is a maximal run of characters other than the space and the five ASCII
controls from tab to carriage return.  UTF-8 never uses those bytes inside
another character, so words are found on the bytes of an Arrow string column
without decoding it.  Every function takes one batch and holds memory in
proportion to it; :func:`slices` cuts a batch so that one very long text
shares its arrays with no other.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes between words: tab, newline, vertical tab, form feed, carriage return, space.
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

#: A-Z to a-z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

SLICE_BYTES = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)

#: The lowest 0 to 8 bytes of a number.
_LOWEST = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)


class Words(NamedTuple):
    """Words of a batch: byte ranges, a 64-bit hash, and the row ranges of words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective 64-bit finaliser: every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its row offsets; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with up to ``limit`` bytes of text, one row at least."""
    _, at = bytes_of(batch.column(column))
    begin = 0
    while begin < batch.num_rows:
        end = max(begin + 1, int(np.searchsorted(at, at[begin] + limit, "right")) - 1)
        yield batch.slice(begin, end - begin)
        begin = end


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; equal contents have equal hashes.

    Every eight bytes are mixed together with their place in the range, and
    the results added up.
    """
    sizes = (ends - starts).astype(np.int64)
    blocks = (sizes + 7) // 8
    after = np.cumsum(blocks)
    place = np.arange(after[-1] if len(after) else 0) - np.repeat(after - blocks, blocks)
    at = np.repeat(starts, blocks) + 8 * place
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))[at]  # the eight bytes from any place on
    eight &= _LOWEST[np.minimum(np.repeat(ends, blocks) - at, 8)]
    sums = np.zeros(len(at) + 1, np.uint64)
    np.cumsum(mix(eight ^ mix((place + 1).astype(np.uint64) * _STEP)), out=sums[1:])
    return mix(sums[after] - sums[after - blocks] + sizes.astype(np.uint64) * _STEP)


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """All words of a batch with 64-bit hashes; equal words have equal hashes."""
    data, at = bytes_of(texts)
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(0, np.uint64), np.zeros(len(at), np.int64))
    if lower:
        data = LOWER[data]
    inside = ~SPACES[data]
    first = np.empty(n, bool)
    first[0] = True
    first[1:] = ~inside[:-1]
    first[at[:-1][at[:-1] < n]] = True
    starts = np.flatnonzero(inside & first)
    last = np.empty(n, bool)
    last[-1] = True
    last[:-1] = first[1:] | ~inside[1:]
    ends = np.flatnonzero(inside & last) + 1
    hashes = range_hashes(data, starts, ends)
    return Words(data, starts, ends, hashes, np.searchsorted(starts, at))


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words in a row, and each row's range of them.

    A row with one word or more but fewer than ``width`` has one shingle: its
    whole word sequence.  A row without words has none.
    """
    counts = np.diff(words.rows)
    out = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    rows = np.concatenate([[0], np.cumsum(out)])
    padded = np.concatenate([words.hashes, np.zeros(width, np.uint64)])
    row = np.repeat(np.arange(len(counts)), out)
    at = words.rows[row] + np.arange(rows[-1]) - rows[row]
    left = words.rows[row + 1] - at
    total = np.zeros(len(at), np.uint64)
    factor = 1
    for k in range(width):
        factor = factor * 0xD6E8FEB86659FD93 % (1 << 64)
        total += np.where(left > k, padded[at + k], np.uint64(0)) * np.uint64(factor)
    return mix(total + np.minimum(left, width).astype(np.uint64)), rows


def distinct_sets(hashes: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct hashes of each row."""
    sets = []
    for a, b in zip(rows[:-1], rows[1:], strict=True):
        x = np.sort(hashes[a:b])
        if len(x) > 1:
            x = x[np.concatenate([[True], x[1:] != x[:-1]])]
        sets.append(x)
    return sets


def occurrences(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value, how often it occurs in its row, and whether an equal one comes before it there."""
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    order = np.lexsort((hashes, row))
    h, r = hashes[order], row[order]
    first = np.ones(len(h), bool)
    first[1:] = (h[1:] != h[:-1]) | (r[1:] != r[:-1])
    group = np.cumsum(first) - 1
    times, earlier = np.empty(len(h), np.int64), np.empty(len(h), bool)
    times[order] = np.bincount(group)[group] if len(h) else 0
    earlier[order] = ~first  # lexsort is stable, so the first of equals is the first in the text
    return times, earlier
