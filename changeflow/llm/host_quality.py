"""Quality rules for documents and for the hosts they come from.

Each document is measured and held against a few rules.  A host's share of
failing documents is shrunk towards the shares of all hosts by a beta prior
that the hosts themselves set, so that a host with three documents is not
judged like one with three million.  Documents of a host that fails go with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import lookup, ship_package, stored
from .words import SPACES, bytes_of, occurrences, range_hashes, shingles, slices, split_words

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))

#: Rules a document can fail, as conditions on its measures.
RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > word_chars",
    "repeated_lines": "2 * n_dup_lines > n_lines",
}

#: Share of a host's documents that may fail a rule, after shrinking.
HOST_LIMIT = 0.5

#: The prior never weighs more than this many documents: hosts that all look alike would make it endless.
PRIOR_DOCUMENTS = 1000.0

#: It always outweighs a single document, however much hosts differ.
LEAST_PRIOR_DOCUMENTS = 2.0

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def text_measures(texts: pa.Array) -> list[np.ndarray]:
    """The MEASURES of each text; a null text is an empty one."""
    data, at = bytes_of(texts)
    words = split_words(texts)
    counts = np.diff(words.rows)

    def in_rows(marks: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(marks)])
        return sums[at[1:]] - sums[at[:-1]]

    characters = (data & 0xC0) != 0x80
    # Lines end at a newline or with their text; only lines that hold a word count.
    ends = np.union1d(np.flatnonzero(data == 10), at[1:][np.diff(at) > 0]) if len(data) else np.zeros(0, np.int64)
    starts = np.concatenate([[0], ends[:-1] + (ends[:-1] < len(data)) * (data[np.minimum(ends[:-1], len(data) - 1)] == 10)]) if len(ends) else ends
    full = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[full], ends[full]
    line_rows = np.searchsorted(starts, at)
    _, again = occurrences(range_hashes(data, starts, ends), line_rows) if len(starts) else (starts, np.zeros(0, bool))
    dup_sums = np.concatenate([[0], np.cumsum(again)])

    hashes, rows = shingles(words, 3)
    times, _ = occurrences(hashes, rows)
    row = np.repeat(np.arange(len(counts)), np.diff(rows))
    first = words.rows[row] + np.arange(len(hashes)) - rows[row]
    cover = np.zeros(len(words.starts) + 4, np.int64)
    np.add.at(cover, first[times > 1], 1)
    np.add.at(cover, first[times > 1] + 3, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(cover)[: len(words.starts)] > 0)])
    return [
        counts,
        in_rows(characters & ~SPACES[data]),
        in_rows(SYMBOLS[data]),
        np.diff(line_rows),
        dup_sums[line_rows[1:]] - dup_sums[line_rows[:-1]],
        covered[words.rows[1:]] - covered[words.rows[:-1]],
    ]


def measure(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and the measures of every whole text."""
    ship_package(docs.sparkSession)
    rows = docs.select(*keep, F.col(text_col).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                values = [pa.array(np.asarray(v, np.int64)) for v in text_measures(part.column("_text"))]
                yield pa.RecordBatch.from_arrays([part.column(c) for c in keep] + values, [*keep, *MEASURES])

    schema = ", ".join([f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep] + [f"{m} long" for m in MEASURES])
    return rows.mapInArrow(run, schema)


def prior_weight(hosts: int, docs: int, docs_squared: float, mean: float, failed_squared: float) -> float:
    """Documents that the beta prior over hosts' failure rates weighs.

    ``docs_squared`` sums the squared documents of each host, and
    ``failed_squared`` its squared failures divided by its documents.
    """
    by_chance = mean * (1 - mean)
    room = docs - docs_squared / docs - (hosts - 1) if docs else 0.0
    if by_chance <= 0 or room <= 0:
        return PRIOR_DOCUMENTS
    spread = (failed_squared - docs * mean**2) / by_chance
    alike = (spread - (hosts - 1)) / room  # correlation of two documents of one host
    return min(max(1 / alike - 1, LEAST_PRIOR_DOCUMENTS), PRIOR_DOCUMENTS) if alike > 0 else PRIOR_DOCUMENTS


def host_verdicts(measured: DataFrame, host_col: str) -> DataFrame:
    """One row per host: documents, shrunk failure rate of each rule, and ``host_kept``.

    The prior's mean is the share of all documents that fail.  Its weight
    follows from how much more the hosts' own rates differ than chance alone
    makes them differ (method of moments), so that a host with one failing
    document is not condemned where few documents fail.
    """
    failures = [F.sum(F.expr(f"cast({rule} as int)")).alias(f"_{name}") for name, rule in RULES.items()]
    hosts = measured.where(F.col(host_col).isNotNull()).groupBy(host_col).agg(F.count("*").alias("host_docs"), *failures)
    docs = F.col("host_docs").cast("double")
    sums = [F.sum(F.col(f"_{n}")).alias(f"sum_{n}") for n in RULES] + [F.sum(F.col(f"_{n}") ** 2 / docs).alias(f"squares_{n}") for n in RULES]
    total = hosts.agg(F.count("*").alias("hosts"), F.sum("host_docs").alias("docs"), F.sum(docs**2).alias("squares"), *sums).first()
    rates: list[Column] = []
    for name in RULES:
        mean = (total[f"sum_{name}"] or 0) / (total["docs"] or 1)
        weight = prior_weight(total["hosts"], total["docs"] or 0, total["squares"] or 0.0, mean, total[f"squares_{name}"] or 0.0)
        rates.append(((F.col(f"_{name}") + weight * mean) / (F.col("host_docs") + weight)).alias(f"host_{name}"))
    worst = F.greatest(*[F.col(f"host_{n}") for n in RULES])
    return hosts.select(host_col, "host_docs", *rates).withColumn("host_kept", worst <= HOST_LIMIT)


def judge(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Measures, own verdict and host verdict of every document.

    ``base_failed`` marks documents that are too short or repetitive;
    ``kept`` those that pass and whose host passes.  A document without a host
    is judged alone.  A null or blank text has no words and fails.  Repeated
    rows are judged and counted one by one; other columns are ignored; an
    empty table gives an empty result.
    """
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(host_col).alias("host"))
    measured = stored(measure(named, "text", ("id", "host")), "measures")
    judged = lookup(measured, host_verdicts(measured, "host"), ["host"])
    failed = F.expr(f"{RULES['too_short']} or {RULES['repetitive']}")
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & F.coalesce("host_kept", F.lit(True))).withColumnRenamed("id", id_col).withColumnRenamed("host", host_col)
