"""Strict JSON field access with Spark's variant type.

``from_json`` coerces: it reads ``"12"`` and ``12.9`` as a long and cannot
tell a missing field from a malformed document.  Parsing into a VARIANT keeps
every field's JSON type, so validity checks are exact and stay in the JVM:
a value is a JSON object when it parses and starts with ``{``; an integer
field is one whose variant type is ``BIGINT`` (a JSON integer that fits 64
bits; larger integers become decimals, fractions decimals, exponent forms
doubles).

The ``with_*`` helpers add named columns step by step, so that the parse and
each field lookup are evaluated once per row and shared by every later
expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OBJECT_START = r"^[ \t\n\r]*\{"
_END = "end of record value"


def parse_object(text: Column) -> Column:
    """The value as a VARIANT when it is a well-formed JSON object, else null.

    The parser stops after the first value and ignores what follows.  So the
    text is parsed as the first of two array elements: the second is the end
    mark only if nothing but the object came before it.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    whole = F.try_variant_get(pair, "$[1]", "string") == F.lit(_END)
    return F.when(text.rlike(_OBJECT_START) & whole, F.try_variant_get(pair, "$[0]", "variant"))


def field(obj: Column, name: str) -> Column:
    """A top-level field as a VARIANT (SQL null when missing)."""
    return F.try_variant_get(obj, f"$.{name}", "variant")


def as_text(v: Column) -> Column:
    """A VARIANT as text; null for JSON null."""
    return F.try_variant_get(v, "$", "string")


def with_object(df: DataFrame, text_col: str, out: str = "__obj") -> DataFrame:
    """Add ``out``: the parsed JSON object of ``text_col`` (null if not an object)."""
    return df.withColumn(out, parse_object(F.col(text_col)))


def with_fields(df: DataFrame, obj: str, names: list[str], prefix: str = "__f_") -> DataFrame:
    """Add ``<prefix><name>`` (field as VARIANT) and ``<prefix><name>_t`` (its JSON type).

    Types are ``BIGINT``, ``STRING``, ``DECIMAL(p,s)``, ``DOUBLE``,
    ``BOOLEAN``, ``VOID`` (JSON null), ``OBJECT<..>`` or ``ARRAY<..>``; SQL
    null when the field is missing.
    """
    for name in names:
        df = df.withColumn(f"{prefix}{name}", field(F.col(obj), name))
    for name in names:
        df = df.withColumn(f"{prefix}{name}_t", F.schema_of_variant(F.col(f"{prefix}{name}")))
    return df


def text_of(v: str) -> Column:
    """Text of a VARIANT field column; null when missing or JSON null."""
    return as_text(F.col(v))


def string_of(v: str, t: str) -> Column:
    """Text of a VARIANT field column only when it is a JSON string."""
    return F.when(F.col(t) == F.lit("STRING"), as_text(F.col(v)))


def integer_of(v: str, t: str) -> Column:
    """A VARIANT field column as a long only when it is a JSON integer within 64 bits."""
    return F.when(F.col(t) == F.lit("BIGINT"), F.try_variant_get(F.col(v), "$", "bigint"))


def string_field(obj: Column, name: str) -> Column:
    """A field as text; null when missing or JSON null (single use)."""
    return F.try_variant_get(obj, f"$.{name}", "string")


def strict_string_field(obj: Column, name: str) -> Column:
    """A field's text only when it is a JSON string (single use)."""
    v = field(obj, name)
    return F.when(F.schema_of_variant(v) == F.lit("STRING"), as_text(v))


def settle(df: DataFrame) -> DataFrame:
    """Evaluate every column of ``df`` once, before any later filter.

    Catalyst pushes filters below projections by substituting each referenced
    column with its defining expression; for parsed JSON fields that repeats
    the parse and lookups inside the filter, once per reference.  Columns
    produced by a generator are not substituted, so passing the row through a
    one-element ``inline`` keeps later filters above the parse.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
