"""Secrets in text: known key formats, and values in credential contexts that are costly to guess.

A value that follows a word such as "password" or "login" is a secret when an
attacker who knows common words, dates, repeats and keyboard walks still needs
many guesses.  The least number of guesses over all ways to cut the value into
such pieces is found by dynamic programming, after Wheeler, "zxcvbn:
Low-Budget Password Strength Estimation" (USENIX Security 2016).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Container, Iterable, Iterator, Mapping
from math import log2
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common_words import COMMON_WORDS
from .tables import free_name, lookup, ship_package, stored

KINDS = ("assign", "access", "hex", "guess")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = ("passw", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")

#: A word that announces a credential, a mark or "is" between them, and the value.  The word may end a longer name,
#: as in DB_PASSWORD, db-password and dbPassword.
CONTEXT = re.compile(r"""(?:(?<![A-Za-z0-9])|(?-i:(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])))(?:pass(?:word|wd|phrase|code)?|pwd|pin|secret|token|(?:api|access|private|secret)[_-]?key|credentials?|login|bearer)\b["']?(?:\x20*(?:[:=]|=>)\x20*|\x20+is\x20+)["']?([^\s"'<>]{6,})""", re.IGNORECASE | re.ASCII)
CONTEXT_WORDS = ("pass", "pwd", "pin", "secret", "token", "key", "credential", "login", "bearer")

#: Guesses, as a power of two, from which a value counts as a secret: out of reach of online guessing.
SECRET_BITS = 30.0

#: A whole word in Java's syntax, with hyphens and apostrophes inside.  Letter runs in keys and codes are none.
WHOLE_WORD = r"(?<![\p{L}\p{N}_+/=-])\p{L}++(?:[-'\u2019]\p{L}++)*+(?![\p{N}_+/=])"

#: Marks that join words or end a sentence.
JOINTS = frozenset("-'\u2019/.,;:!?)")

#: How early an attacker tries each built-in word.
COMMON_RANKS = {w: i for i, w in enumerate(COMMON_WORDS, 1) if len(w) > 2}
COMMON_LENGTHS = frozenset(map(len, COMMON_RANKS))

#: Letters in a row, with hyphens and apostrophes inside: where a value can hold words.
LETTERS = re.compile(r"[^\W\d_]+(?:[-'\u2019][^\W\d_]+)*")

KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
NEXT_KEYS = {a + b for row in KEY_ROWS for a, b in [*zip(row, row[1:]), *zip(row[1:], row)]}

DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01]))?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")


class Span(NamedTuple):
    """A secret: its kind, code-point range, and where the value that must not leak begins."""

    kind: str
    start: int
    end: int
    value_start: int


def _alphabet(c: str) -> int:
    return 10 if c.isdigit() else 26 if c.isascii() and c.isalpha() else 33 if c.isascii() else 100


def guess_bits(value: str, rank_of: Callable[[str], int | None] = COMMON_RANKS.get, lengths: Iterable[int] = COMMON_LENGTHS) -> float:
    """log2 of the guesses needed for the cheapest way to build ``value`` from known patterns.

    ``rank_of`` gives a word's place in the attacker's list, commonest first,
    or None; ``lengths`` are those of the words in it.  Every piece costs one
    bit besides its own, for the choice of its pattern.  The work is in
    proportion to the length of the value.
    """
    n, low = len(value), value.lower()
    best = [0.0] + [float("inf")] * n
    walk = repeat = 0
    for i in range(1, n + 1):
        c = value[i - 1]
        best[i] = min(best[i], best[i - 1] + log2(_alphabet(c)))
        # The longest run of one character, or of neighbouring keys, that ends here.
        repeat = repeat + 1 if i > 1 and value[i - 2] == c else 1
        walk = walk + 1 if i > 1 and low[i - 2 : i] in NEXT_KEYS else 1
        if repeat > 2:
            best[i] = min(best[i], best[i - repeat] + 1 + log2(_alphabet(c)) + log2(repeat))
        if walk > 2:
            best[i] = min(best[i], best[i - walk] + 1 + log2(sum(map(len, KEY_ROWS))) + log2(walk))
        for length in lengths:
            k = i - length
            rank = rank_of(low[k:i]) if k >= 0 else None
            if rank:
                cost = best[k] + 1 + log2(rank + 1) + (value[k:i] != low[k:i])
                best[i] = min(best[i], cost)
                if i < n and value[i] in JOINTS:  # likelier after a word than elsewhere
                    best[i + 1] = min(best[i + 1], cost + 2)
        for length in (4, 8, 10):
            if i >= length and value[i - length].isdigit() and DATE.fullmatch(value, i - length, i):
                best[i] = min(best[i], best[i - length] + 1 + log2(200 if length == 4 else 200 * 365 * 2))
    return best[n]


def guess_bits_with(value: str, counted: Mapping[str, int]) -> float:
    """The guesses for ``value`` when the words of ``counted`` are known by their ranks, besides the built-in ones."""
    ranks = {w: min(rank, COMMON_RANKS.get(w, rank)) for w, rank in counted.items()}
    return guess_bits(value, lambda w: ranks.get(w) or COMMON_RANKS.get(w), COMMON_LENGTHS.union(map(len, ranks)))


def costly_values(text: str | None) -> list[str]:
    """The different values in credential contexts that the built-in words leave costly to guess."""
    if not text or not any(w in text.lower() for w in CONTEXT_WORDS):
        return []
    return [v for v in dict.fromkeys(m[1] for m in CONTEXT.finditer(text)) if guess_bits(v) >= SECRET_BITS]


def possible_words(value: str, lengths: frozenset[int]) -> list[str]:
    """The parts of ``value`` that could be words of one of these lengths; none if no words could make it easy to guess."""
    if guess_bits(value, lambda _: 1, COMMON_LENGTHS | lengths) >= SECRET_BITS:
        return []
    runs = LETTERS.findall(value.lower())
    return list({run[k : k + n] for run in runs for n in lengths for k in range(len(run) - n + 1)})


def find_secrets(text: str | None, plain: Container[str] = ()) -> list[Span]:
    """All secrets of a text by position, then kind; none for a null text.

    The values in ``plain`` are easy to guess, whatever the built-in words say.
    """
    if not text:
        return []
    low, found = text.lower(), []
    if any(w in low for w in ASSIGN_WORDS):
        found += [Span("assign", m.start(), m.end(), m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [Span("access", m.start(), m.end(), m.start()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [Span("hex", m.start(), m.end(), m.start()) for m in HEX.finditer(text)]
    if any(w in low for w in CONTEXT_WORDS):
        found += [Span("guess", m.start(1), m.end(1), m.start(1)) for m in CONTEXT.finditer(text) if m[1] not in plain and guess_bits(m[1]) >= SECRET_BITS]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def redact(text: str | None, mark: str = "[secret]", plain: Container[str] = ()) -> str | None:
    """The text with the value of every secret replaced by ``mark``."""
    if text is None:
        return None
    out, at = [], 0
    for _, _, end, start in sorted(find_secrets(text, plain), key=lambda s: s.value_start):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def word_counts(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Every word of three letters or more that different texts hold, with ``n``, the number of documents that hold it.

    Values in credential contexts are not counted, nor are words that only one
    text and its copies hold, or a leaked password would pass for a word.
    """
    prose = F.lower(F.regexp_replace(F.col(text_col), "(?i)" + CONTEXT.pattern, " "))
    held = F.array_distinct(F.regexp_extract_all(prose, F.lit(WHOLE_WORD), F.lit(0)))
    each = docs.select(F.xxhash64(text_col).alias("text_hash"), F.explode(held).alias("word")).where(F.length("word") > 2)
    counts = each.groupBy("word").agg(F.count("*").alias("n"), F.min("text_hash").alias("a"), F.max("text_hash").alias("b"))
    return counts.where("a != b").select("word", "n")


def plain_values(values: DataFrame, counts: DataFrame) -> DataFrame:
    """Those of the different ``value``s that are easy to guess for an attacker who knows the words of ``counts``.

    A word's rank is one more than the number of words that more documents
    hold, so rarer words change nothing.  Only words that occur inside a value
    are joined to it, and no word list leaves the executors.
    """
    # Different lengths, and below different counts, are at most about the square root of all letters and words.
    lengths = frozenset(r[0] for r in counts.select(F.length("word")).distinct().collect())

    @F.pandas_udf("array<string>")
    def parts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([possible_words(v, lengths) for v in batch], dtype=object)

    @F.pandas_udf("boolean")
    def is_plain(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([guess_bits_with(v, dict(zip(words, ranks, strict=True))) < SECRET_BITS for v, words, ranks in zip(*batch, strict=True)], dtype=bool)

    more_frequent = F.sum("words").over(Window.orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1))
    ranks = counts.groupBy("n").agg(F.count("*").alias("words")).select("n", (F.coalesce(more_frequent, F.lit(0)) + 1).alias("rank"))
    held = stored(values.select("value", F.explode(parts("value")).alias("word")), "value-parts")
    found = counts.join(held.select("word").distinct(), "word", "left_semi")  # only these are repeated by the next join
    known = lookup(lookup(held, found, ["word"], "inner"), ranks, ["n"], "inner").groupBy("value").agg(F.collect_list(F.struct("word", "rank")).alias("known"))
    return known.where(is_plain("value", "known.word", "known.rank")).select("value")


def with_plain_values(docs: DataFrame, text_col: str, plain_col: str) -> DataFrame:
    """Add the values in each text that only look costly to guess: they are made of words that the documents use."""

    @F.pandas_udf("array<string>")
    def costly(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([costly_values(t) for t in texts], dtype=object)

    text_hash = free_name(docs, "text_hash")
    values = stored(docs.select(F.xxhash64(text_col).alias(text_hash), F.explode(costly(F.col(text_col))).alias("value")).distinct(), "credential-values")
    plain = plain_values(values.select("value").distinct(), stored(word_counts(docs, text_col=text_col), "word-counts"))
    of_text = lookup(values, plain.withColumn("is_plain", F.lit(True)), ["value"], "inner").groupBy(text_hash).agg(F.collect_set("value").alias(plain_col))
    return lookup(docs.withColumn(text_hash, F.xxhash64(text_col)), stored(of_text, "plain-values"), [text_hash]).drop(text_hash)


def scan(docs: DataFrame, *, text_col: str = "text", spans_col: str = "spans") -> DataFrame:
    """Add every document's secrets: an array of kind, start, end and value_start, empty for null and empty texts.

    All other columns and rows stay, repeated rows too; a column called
    ``spans_col`` is replaced.  An empty table gives an empty one.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("array<struct<kind:string,start:int,end:int,value_start:int>>")
    def spans(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, plain in batches:
            yield pd.Series([[s._asdict() for s in find_secrets(t, () if p is None else set(p))] for t, p in zip(texts, plain, strict=True)], dtype=object)

    plain_col = free_name(docs, "plain")
    return with_plain_values(docs, text_col, plain_col).withColumn(spans_col, spans(text_col, plain_col)).drop(plain_col)


def redacted(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """The documents with the values of secrets replaced; null texts stay null, and every row stays, repeated ones too."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("string")
    def clean(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, plain in batches:
            yield pd.Series([redact(t, plain=() if p is None else set(p)) for t, p in zip(texts, plain, strict=True)], dtype=object)

    plain_col = free_name(docs, "plain")
    return with_plain_values(docs, text_col, plain_col).withColumn(text_col, clean(text_col, plain_col)).drop(plain_col)
