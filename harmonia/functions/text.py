"""Text checks: number shapes, white space, null-like tokens and spelling normal forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus and decimal digits (how delivered int fields must look).
INT_TEXT = r"^-?[0-9]+\z"
# An optional sign and decimal digits (a string that converts to int after trimming).
SIGNED_INT_TEXT = r"^[+-]?[0-9]+\z"
# A decimal number: digits with an optional fraction, or a fraction alone.
DECIMAL_TEXT = r"^-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"
# A decimal or exponent number with an optional sign.
NUMBER_TEXT = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
# A decimal or exponent number with an optional minus (CSV type inference).
INFER_NUMBER_TEXT = r"^-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

# Tokens that CSV readers commonly take for a missing value, compared exactly.
NULL_TOKENS = ("NA", "NULL", "nan")
# Values that look like missing data once trimmed and lower-cased.
NULL_LIKE_WORDS = ("na", "n/a", "null", "nan", "none")


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space (Unicode white space, not only blanks)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def is_blank(c: Column) -> Column:
    """Empty or only white space; null stays null."""
    return c.rlike(r"(?U)^\s*$")


def normal_form(c: Column) -> Column:
    """Trimmed and lower-cased by Unicode default case rules: the spelling-insensitive key."""
    return F.lower(strip_space(c))


def is_null_like(c: Column) -> Column:
    return normal_form(c).isin(*NULL_LIKE_WORDS)


def converts_to_int(text: Column) -> Column:
    """A string that, trimmed, is an optional sign and digits within the int range."""
    t = strip_space(text)
    return t.rlike(SIGNED_INT_TEXT) & t.try_cast("int").isNotNull()


def converts_to_double(text: Column) -> Column:
    """A string that, trimmed, is a decimal or exponent number."""
    return strip_space(text).rlike(NUMBER_TEXT)


def converts(c: Column, from_type: str, to_type: str) -> Column:
    """Whether a non-null value of ``from_type`` converts to ``to_type``.

    Any value converts to string; an int to double; a string by the shape checks above;
    a double to int when it is whole and within range.
    """
    if to_type == "string" or from_type == to_type:
        return F.lit(True)
    if from_type == "string" and to_type == "int":
        return converts_to_int(c)
    if from_type == "string" and to_type == "bigint":
        t = strip_space(c)
        return t.rlike(SIGNED_INT_TEXT) & t.try_cast("bigint").isNotNull()
    if from_type == "string" and to_type == "double":
        return converts_to_double(c)
    if from_type in ("int", "bigint", "smallint", "tinyint") and to_type == "double":
        return F.lit(True)
    if from_type == "int" and to_type == "bigint":
        return F.lit(True)
    if from_type == "double" and to_type in ("int", "bigint"):
        bound = 2**31 if to_type == "int" else 2**63
        return ~F.isnan(c) & (F.floor(c) == c) & (c >= -bound) & (c < bound)
    return c.try_cast(to_type).isNotNull()
