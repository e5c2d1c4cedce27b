"""Column expressions for text: line clean-up, field access and strict numbers.

All helpers return ``Column`` objects built from Spark SQL functions, so they
stay inside the JVM and whole-stage code generation.  Spark 4 runs in ANSI
mode, where a bad cast or an out-of-range index raises; these helpers use
``get``/``try_element_at`` and guarded ``try_cast`` instead, turning bad input
into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict number shapes.  Spark's own cast trims white space and accepts forms
# such as 'NaN'; the patterns keep "a number" to plain decimal text.
DIGITS = r"^[0-9]+\z"
SIGNED_INT = r"^[+-]?[0-9]+\z"
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(c) -> Column:
    """Remove one trailing carriage return (CRLF files)."""
    c = col_(c)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def field(arr, index: int) -> Column:
    """Element ``index`` (0-based) of an array, NULL when absent."""
    return F.get(col_(arr), index)


def null_if_dot(c) -> Column:
    """NULL for the VCF missing marker '.' and for the empty string."""
    c = col_(c)
    return F.when((c == ".") | (c == ""), F.lit(None).cast("string")).otherwise(c)


def null_if_empty(c) -> Column:
    c = col_(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def digits_int(c) -> Column:
    """32-bit integer of a text made only of digits 0-9; NULL otherwise or on overflow."""
    c = col_(c)
    return F.when(c.rlike(DIGITS), c.try_cast("int"))


def digits_long(c) -> Column:
    """64-bit integer of a text made only of digits 0-9; NULL otherwise or on overflow."""
    c = col_(c)
    return F.when(c.rlike(DIGITS), c.try_cast("bigint"))


def to_int(c) -> Column:
    """32-bit integer of an optionally signed whole number; NULL for '.', text or overflow."""
    c = col_(c)
    return F.when(c.rlike(SIGNED_INT), c.try_cast("int"))


def to_double(c) -> Column:
    """Double of a plain decimal number; NULL for '.', empty or other text."""
    c = col_(c)
    return F.when(c.rlike(DECIMAL), c.try_cast("double"))


def split_literal(c, sep: str, limit: int = -1) -> Column:
    """Split on a literal separator (regex metacharacters are escaped)."""
    import re
    return F.split(col_(c), re.escape(sep), limit)


def folder_key(c) -> Column:
    """A storage folder's name for a value.  Folder names alone cannot tell NULL from an empty text."""
    return F.coalesce(F.concat(F.lit("="), col_(c)), F.lit("none"))
