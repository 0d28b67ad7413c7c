"""Byte-level column helpers built from Spark SQL functions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def byte_array(col: Column) -> Column:
    """Binary column -> array<int> of unsigned byte values (0..255).

    Goes through hex text so it stays in the JVM; null stays null and an
    empty binary gives an empty array.
    """
    h = F.hex(col)
    n = (F.length(h) / 2).cast("int")
    return F.when(n == 0, F.array().cast("array<int>")).otherwise(
        F.transform(F.sequence(F.lit(0), n - 1),
                    lambda i: F.conv(F.substring(h, i * 2 + 1, 2), 16, 10).cast("int")))


def utf8_text(col: Column) -> Column:
    """Binary -> string, replacing invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(col.cast("string"))


def octets(col: Column) -> Column:
    """Byte length of a binary column, with null counted as 0."""
    return F.coalesce(F.octet_length(col), F.lit(0)).cast("long")


def be_uint32(col: Column, start: int) -> Column:
    """Unsigned big-endian 32-bit integer from 4 bytes at 1-based `start`."""
    return F.conv(F.hex(F.substring(col, start, 4)), 16, 10).cast("long")
