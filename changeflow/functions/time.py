"""Instants: parsing both transaction time formats, cutting and rendering.

All arithmetic is on epoch microseconds or milliseconds, so results do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .json import as_text

# ISO-8601 instant text in UTC: date, 'T', time with seconds, 0-9 fraction
# digits, 'Z' (letters in either case).
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}:[0-5][0-9](\.[0-9]{1,9})?[Zz]$"

# Range of epoch seconds that a Spark timestamp can hold (years 1 to 9999).
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def iso_text_micros(text: Column) -> Column:
    """Epoch microseconds of text already matching :data:`ISO_INSTANT`, cut toward the past.

    The layout is fixed, so fields are read by position; an impossible date
    or time gives null.
    """
    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    # Fraction digits sit between position 21 and the closing 'Z'; rpad keeps six.
    fraction6 = F.rpad(F.substring(text, F.lit(21), F.greatest(F.length(text) - 21, F.lit(0))), 6, "0")
    seconds = F.concat(F.substring(text, 18, 2), F.lit("."), fraction6).cast("decimal(8,6)")
    ts = F.try_make_timestamp(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), seconds, F.lit("UTC"))
    return F.unix_micros(ts)


def with_instant_micros(df: DataFrame, v: str, t: str, out: str) -> DataFrame:
    """Add ``out``: epoch microseconds of a VARIANT field holding ISO instant text or
    a JSON number of epoch seconds, cut toward the past; null when it is neither.

    Numbers are read as decimals so no digit is lost: integers, decimals with
    up to 9 fraction digits and exponent forms are accepted.
    """
    typ = F.col(t)
    scale = F.regexp_extract(typ, r"^DECIMAL\([0-9]+,([0-9]+)\)$", 1)
    is_number = (typ == F.lit("BIGINT")) | (typ == F.lit("DOUBLE")) | ((scale != F.lit("")) & (scale.cast("int") <= 9))
    staged = (
        df.withColumn(f"{out}__s", F.when(typ == F.lit("STRING"), as_text(F.col(v))))
        .withColumn(f"{out}__n", F.when(is_number, F.try_variant_get(F.col(v), "$", "decimal(38,9)")))
    )
    text = F.col(f"{out}__s")
    seconds = F.col(f"{out}__n")
    in_range = seconds.between(F.lit(MIN_EPOCH_SECONDS), F.lit(MAX_EPOCH_SECONDS))
    from_number = F.when(in_range, F.floor(seconds.cast("decimal(21,9)") * F.lit(1000000)).cast("bigint"))
    from_text = F.when(text.rlike(ISO_INSTANT), iso_text_micros(text))
    return staged.withColumn(out, F.coalesce(from_text, from_number)).drop(f"{out}__s", f"{out}__n")


def floor_millis(micros: Column) -> Column:
    """Epoch milliseconds, cut toward the past."""
    return F.floor(micros.cast("decimal(20,0)") / F.lit(1000)).cast("bigint")


def millis_not_before_epoch(millis: Column) -> Column:
    """Clamp epoch milliseconds at 1970-01-01T00:00:00Z."""
    return F.greatest(millis, F.lit(0).cast("bigint"))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_week(ts: Column) -> Column:
    """The Monday of a timestamp's UTC week."""
    return F.trunc(utc_day(ts), "week")


def utc_day_of_millis(millis: Column) -> Column:
    return F.date_from_unix_date(F.floor(millis / F.lit(86400000)).cast("int"))


def iso_millis_text(millis: Column) -> Column:
    """UTC text ``yyyy-MM-ddTHH:mm:ss.SSSZ`` of epoch millis, the fraction left out when zero."""
    day = utc_day_of_millis(millis)
    rem = F.pmod(millis, F.lit(86400000))
    hours = (rem / F.lit(3600000)).cast("int")
    minutes = (F.pmod(rem, F.lit(3600000)) / F.lit(60000)).cast("int")
    secs = (F.pmod(rem, F.lit(60000)) / F.lit(1000)).cast("int")
    milli = F.pmod(rem, F.lit(1000)).cast("int")
    base = F.format_string("%sT%02d:%02d:%02d", day.cast("string"), hours, minutes, secs)
    frac = F.when(milli > 0, F.format_string(".%03d", milli)).otherwise(F.lit(""))
    return F.concat(base, frac, F.lit("Z"))
