"""Encoding texts word by word, each distinct word once per Python worker.

Tokenizers whose pieces never cross the gaps between words give a text the
ids of its words, one after another.  Running text repeats its words, so most
of it is then looked up instead of encoded.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Word ids kept by one worker.  Beyond it the table starts anew, which costs time but changes no result.
CACHED_IDS = 8_000_000


class WordCache:
    """Ids of words by the words' hashes, as sorted arrays."""

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]):
        """``encode`` turns words into their ids, all in one array, and each word's number of ids."""
        self.encode = encode
        self.clear()

    def clear(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int32)
        self.counts = np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.int32)

    def _place(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return at, self.hashes[at] == hashes

    def lookup(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in order, and where each word's ids begin (one more entry than words)."""
        if len(self.ids) > CACHED_IDS:
            self.clear()
        distinct, first, back = np.unique(hashes, return_index=True, return_inverse=True)
        at, known = self._place(distinct)
        if not known.all():
            new = first[~known]
            raw = data.tobytes()
            ids, counts = self.encode([raw[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)])
            begins = len(self.ids) + np.concatenate([[0], np.cumsum(counts)[:-1]]).astype(np.int64)
            where = np.searchsorted(self.hashes, distinct[~known])
            self.hashes = np.insert(self.hashes, where, distinct[~known])
            self.starts = np.insert(self.starts, where, begins)
            self.counts = np.insert(self.counts, where, counts)
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
            at, _ = self._place(distinct)
        at = at[back]
        counts = self.counts[at]
        out = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
        from_ = np.repeat(self.starts[at] - out[:-1], counts) + np.arange(out[-1])
        return self.ids[from_], out
