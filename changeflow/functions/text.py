"""Tokenising text lines.

A line is lower-cased with locale-independent full Unicode case mapping
(Spark's ``lower`` with ICU case mappings, final sigma included) and split on
the space character U+0020 only.  Like a split on a single space that drops
trailing empty strings: doubled and leading spaces give empty tokens, which
count; trailing spaces give none; a line of only spaces gives no tokens; the
empty line gives one empty token.  Tabs, newlines, no-break spaces and
punctuation stay inside tokens, and nothing is normalised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lower_text(c: Column) -> Column:
    return F.lower(c)


def split_spaces(c: Column) -> Column:
    """Split on U+0020, keeping inner empty tokens and dropping trailing ones."""
    trimmed = F.rtrim(c)  # rtrim removes U+0020 only
    return (
        F.when(c == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def tokens(c: Column) -> Column:
    """Lower-cased space-separated tokens of a text column, as an array."""
    return split_spaces(lower_text(c))


def explode_tokens(df: DataFrame, text_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per token in line order: ``keep`` columns, ``pos`` and ``token``.

    Null lines give no rows.
    """
    keep = list(keep or [])
    return df.where(F.col(text_col).isNotNull()).select(
        *keep, F.posexplode(tokens(F.col(text_col))).alias("pos", "token")
    )
