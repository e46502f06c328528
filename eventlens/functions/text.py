"""Text expressions for parsing raw lines exactly as the feeds define them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number: optional sign, then ASCII digits only.
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
# A decimal number: a whole number with an optional fraction and exponent.
DECIMAL_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def strip_one_cr(line: Column) -> Column:
    """Remove exactly one trailing carriage return, if present."""
    return F.regexp_replace(line, r"\r\z", "")


def trim_controls(text: Column) -> Column:
    """Trim leading and trailing characters at or below U+0020 (blanks, tabs, CR, LF...)."""
    return F.regexp_replace(text, r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def trim_blanks(text: Column) -> Column:
    """Trim leading and trailing spaces, tabs and carriage returns."""
    return F.regexp_replace(text, r"^[ \t\r]+|[ \t\r]+\z", "")


def split_fields(line: Column, sep: str) -> Column:
    """Split on a single-character separator, keeping empty and trailing fields."""
    return F.split(line, "\\" + sep if sep in ".|" else sep, -1)


def whole_number(text: Column, sql_type: str = "bigint") -> Column:
    """``text`` as an integer of ``sql_type`` when it is a whole number in range, else NULL.

    Spark's own cast trims blanks and accepts decimals in some modes; the
    regular expression keeps the rule strict and ``try_cast`` enforces range.
    """
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast(sql_type))


def decimal_number(text: Column) -> Column:
    """``text`` as a finite double when it is a decimal number, else NULL."""
    value = F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)
