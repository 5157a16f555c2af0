"""Column helpers shared by the operators that run on built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Java regular expression classes of ASCII white space.
SPACE = r"\x20\x09\x0A\x0B\x0C\x0D"
WORD = rf"[^{SPACE}]+"
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_except(kept: str) -> str:
    """All ASCII characters but letters, digits and ``kept``, for use in a character class.

    They are listed one by one: Java looks listed characters up in a table,
    but tries ranges one after the other, which takes many times as long.
    """
    return "".join(f"\\x{c:02X}" for c in range(128) if not (chr(c).isalnum() or chr(c) in kept))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other character alone."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


def only(table: DataFrame, *names: str) -> DataFrame:
    """The named columns, so that further columns of the input can't clash with computed ones."""
    return table.select(*[table[n] for n in names])
