"""Small text helpers shared by the parsers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First unsigned number: digits, optionally a dot and more digits.
FIRST_NUMBER = r"\d+(?:\.\d+)?"
# A plain decimal number with an optional sign, nothing else.
PLAIN_DECIMAL = r"^[+-]?\d+(\.\d+)?$"
PLAIN_INTEGER = r"^[+-]?\d+$"


# Every character that counts as white space when trimming text: ASCII
# spaces and controls, the information separators, NEL, no-break spaces and
# the Unicode space separators.
WHITESPACE = (" \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680"
              "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")


def strip(c: Column) -> Column:
    """Trim all white space from both ends (Spark's ``trim`` only removes spaces)."""
    return F.btrim(c, F.lit(WHITESPACE))


def is_empty(c: Column) -> Column:
    """True for NULL, blank text and a bare ``0`` or ``0.0``."""
    t = strip(c)
    return c.isNull() | t.isin("", "0", "0.0")


def first_number(c: Column) -> Column:
    """The first unsigned number in the text as a double, or NULL."""
    return F.regexp_substr(c, F.lit(FIRST_NUMBER)).try_cast("double")


def nz(c: Column) -> Column:
    """NULL when the value is 0, else the value."""
    return F.nullif(c, F.lit(0))
