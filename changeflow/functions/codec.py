"""Binary codecs for record values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def long_to_bytes8(c: Column) -> Column:
    """A 64-bit integer as 8 bytes, big-endian two's complement.

    ``hex`` of a negative long already gives its 16 two's-complement digits;
    a non-negative one is left-padded with zeros.
    """
    return F.unhex(F.lpad(F.hex(c.cast("bigint")), 16, "0"))


def bytes8_to_long(c: Column) -> Column:
    """Inverse of :func:`long_to_bytes8`: 8 big-endian bytes to a signed long.

    ``conv`` to a negative base reads the 64 bits as two's complement.
    """
    return F.conv(F.hex(c), 16, -10).cast("bigint")
