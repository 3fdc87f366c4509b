"""Telling two kinds of text apart by how well each kind's dictionary compresses them.

Two zstandard dictionaries are built from labelled texts.  Each holds the
passages that set its own kind apart, so text that neither kind claims
compresses to the same length with both, and any difference comes from
passages of one kind.  A text is cut into windows; the differences of their
compressed lengths, set against the length of the text, become a probability
through a logistic fit on labelled texts.

The compressor leaves letters that match nothing as they are.  With entropy
coding, the lengths would also depend on how the letters are distributed,
which hides the few bytes that a short passage saves.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 5

#: Bytes of a passage that are counted, and enter a dictionary, as one.
PIECE = 64

#: Longer labelled texts, in characters, are not used for fitting.  They are scored like all others.
SAMPLE_TEXT = 200_000

#: Characters of text of each label, about, that fitting reads at most.
SAMPLE_TOTAL = 32_000_000

#: The fast strategy with a target length keeps unmatched bytes uncoded.
PARAMETERS = zstandard.ZstdCompressionParameters(
    window_log=17, hash_log=15, chain_log=15, search_log=1, min_match=GRAM, target_length=1, strategy=zstandard.STRATEGY_FAST, write_content_size=False, write_dict_id=False
)


#: Ends both dictionaries and starts every window.  Its long match pays for the block's headers, without which zstandard
#: would store a window with one short match as it is.
ANCHOR = bytes(range(128, 256))


@dataclass(frozen=True)
class TwoDictionaries:
    """A fitted model: dictionary contents, window length in bytes, and logistic weights."""

    ordinary: bytes
    special: bytes
    window: int
    lower: bool
    weights: tuple[float, ...]
    centre: tuple[float, ...]
    scale: tuple[float, ...]


def _grams(text: bytes) -> np.ndarray:
    """The code of every run of GRAM bytes."""
    x = np.frombuffer(text, np.uint8).astype(np.uint64)
    if len(x) < GRAM:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(x) - GRAM + 1, np.uint64)
    for k in range(GRAM):
        out = (out << np.uint64(8)) | x[k : len(x) - GRAM + 1 + k]
    return out


def unlike(texts: list[bytes]) -> list[bytes]:
    """The texts without those that mostly repeat earlier ones, so that copies do not pass for a kind's habits."""
    seen: set[int] = set()
    kept = []
    for text in texts:
        grams = _grams(text)
        runs = (grams[:-GRAM] * np.uint64(0x9E3779B97F4A7C15) ^ grams[GRAM:] * np.uint64(0xC2B2AE3D27D4EB4F)) if len(grams) > GRAM else grams
        marks = set(np.unique(runs[(runs * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(61) == 0]).tolist())
        if not marks or len(marks & seen) <= len(marks) // 2:
            kept.append(text)
            seen |= marks
    return kept


def _frequency(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Grams and the share of texts that hold them."""
    grams, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *[np.unique(_grams(t)) for t in texts]]), return_counts=True)
    return grams, (counts + 0.0) / max(len(texts), 1)


def _share(grams: np.ndarray, known: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    keys, share = known
    if not len(keys):
        return np.zeros(len(grams))
    at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
    return np.where(keys[at] == grams, share[at], 0.0)


def _passages(texts: list[bytes], own: tuple, other: tuple, others: int, size: int, least: float, times: float) -> bytes:
    """The commonest passages whose grams are at least ``times`` as frequent in this kind of text."""
    found: Counter[bytes] = Counter()
    floor = 2 / max(others, 1)  # a few texts more or less prove nothing
    for text in texts:
        grams = _grams(text)
        here = _share(grams, own)
        marked = (here >= least) & (here >= times * (_share(grams, other) + floor))
        edges = np.flatnonzero(np.diff(np.concatenate([[0], marked.view(np.int8), [0]])))
        # Long passages go in by pieces that share GRAM - 1 bytes, so that every gram is whole in one of them.
        ranges = [(a, b + GRAM - 1) for a, b in edges.reshape(-1, 2).tolist()]
        found.update({text[k : min(k + PIECE, b)] for a, b in ranges for k in range(a, b - GRAM + 1, PIECE - GRAM + 1)})
    kept, total = [], 0
    for passage, n in sorted(found.items(), key=lambda x: (-x[1], x[0])):
        if total + len(passage) > size or n < 2:
            break
        kept.append(passage)
        total += len(passage) + 1
    return b"\0".join(reversed(kept))  # apart, or their joints would match text of either kind


class Measure:
    """Compressed lengths of a text's windows under both dictionaries."""

    def __init__(self, ordinary: bytes, special: bytes, window: int):
        self.window = window
        self.by = []
        for content in (ordinary, special):
            given = zstandard.ZstdCompressionDict(content + ANCHOR, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            given.precompute_compress(compression_params=PARAMETERS)
            self.by.append(zstandard.ZstdCompressor(dict_data=given, compression_params=PARAMETERS).compress)

    def features(self, text: bytes) -> tuple[float, ...]:
        """Bytes saved by the special dictionary: per byte of text, in all, in the best window; and bytes left per byte."""
        n, a, b = len(text), *self.by
        if not n:
            return 0.0, 0.0, 0.0, 0.0
        saved, best, left = 0, 0, 0
        for k in range(0, n, self.window):
            part = ANCHOR + text[k : k + self.window]
            x, y = len(a(part)), len(b(part))
            saved += x - y
            best = max(best, x - y)
            left += min(x, y)
        return 1000.0 * saved / (n + 200), float(np.arcsinh(saved)), float(best), left / (n + 20)


def fit(ordinary: list[str], special: list[str], *, window: int, lower: bool = False, size: int = 24 << 10, least: float = 0.01, times: float = 8.0, balance: float = 1.0) -> TwoDictionaries:
    """Build both dictionaries and the logistic weights from labelled texts.

    ``size`` bounds each part of a dictionary in bytes; ``least`` and
    ``times`` say how frequent, and how much more frequent than in the other
    kind, a passage must be to count as its own; ``lower`` ignores the case of
    A-Z; ``balance`` is the weight of the special texts as a whole against the
    ordinary ones.
    """
    kinds = [unlike([prepared(t, lower) for t in texts if t]) for texts in (ordinary, special)]
    # Dictionaries come from one half and weights from the other, so that the weights see unknown texts.
    build, check = [k[::2] for k in kinds], [k[1::2] or k for k in kinds]
    known = [_frequency(k) for k in build]
    contents = [_passages(build[i], known[i], known[1 - i], len(build[1 - i]), size, least, times) for i in (0, 1)]
    measure = Measure(*contents, window)
    x = np.array([measure.features(t) for k in check for t in k] or [(0.0,) * 4])
    y = np.array([float(i) for i, k in enumerate(check) for _ in k] or [0.0])
    centre, scale = x.mean(0), x.std(0) + 1e-6
    z = np.column_stack([np.ones(len(x)), (x - centre) / scale])
    each = np.where(y == 1, balance / max(y.sum(), 1), 1 / max((1 - y).sum(), 1)) * len(y) / (1 + balance)
    w = np.zeros(z.shape[1])
    ridge = np.diag([1e-3] + [0.02 * len(y) / 100 + 0.05] * (len(w) - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        step = np.linalg.solve((z * (each * p * (1 - p))[:, None]).T @ z + ridge, z.T @ (each * (y - p)) - ridge @ w)
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    return TwoDictionaries(*contents, window, lower, tuple(w), tuple(centre), tuple(scale))


def prepared(text: str | None, lower: bool = False) -> bytes:
    data = (text or "").encode("utf-8", "replace")
    return data.lower() if lower else data


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> dict[int, list[str]]:
    """Texts of up to ``limit`` labelled documents of each label, 0 and 1, and of SAMPLE_TOTAL characters.

    The documents are chosen by a hash of their id, so the same tables give
    the same sample.  Only this bounded sample reaches the driver.
    """
    marked = labels.select("doc_id", F.col(label).cast("int").alias("_label")).where("doc_id is not null and _label in (0, 1)").distinct()
    chosen = [marked.where(F.col("_label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit) for k in (0, 1)]
    ids = F.broadcast(chosen[0].unionByName(chosen[1]))  # 2 * limit rows
    rows = docs.select("doc_id", F.col("text").alias("_text")).where(F.length("_text").between(1, SAMPLE_TEXT)).join(ids, "doc_id").select("_label", "_text").distinct()
    texts: dict[int, list[str]] = {0: [], 1: []}
    room = dict.fromkeys(texts, SAMPLE_TOTAL)
    for row in rows.orderBy(F.xxhash64("_text")).limit(4 * limit).toLocalIterator():
        if room[row["_label"]] > 0:
            texts[row["_label"]].append(row["_text"])
            room[row["_label"]] -= len(row["_text"])
    return texts


def special_probability(model: TwoDictionaries, text: Column) -> Column:
    """The probability that a text is of the special kind, as a column."""

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        score = scorer(model)
        for texts in batches:
            yield pd.Series([score(t) for t in texts], dtype="float64")

    return probability(text)


def scorer(model: TwoDictionaries) -> Callable[[str | None], float]:
    """A function from text to the probability that it is of the special kind."""
    measure = Measure(model.ordinary, model.special, model.window)
    w, centre, scale = map(np.array, (model.weights, model.centre, model.scale))

    def score(text: str | None) -> float:
        z = (np.array(measure.features(prepared(text, model.lower))) - centre) / scale
        return float(1 / (1 + np.exp(-np.clip(w[0] + z @ w[1:], -30, 30))))

    return score
