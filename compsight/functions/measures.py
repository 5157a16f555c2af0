"""Parsers for ages, areas, lot sizes, counts, baths, distances and prices.

The rules reproduce how appraisers' free text is interpreted by the
comparable-sales model; the docstrings give the exact rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import PLAIN_DECIMAL, PLAIN_INTEGER, first_number, is_empty, strip

SQM_TO_SQFT = 10.7639
ACRE_TO_SQFT = 43560.0


def parse_age(raw: Column, date: Column) -> Column:
    """Age in years at ``date``.

    Empty text is NULL; text containing ``new`` is 0; otherwise the first run
    of one to four digits ``n`` is a build year when ``999 <= n <= year`` (the
    age is then ``year - n``) and an age otherwise.  Without a date the age
    is NULL.
    """
    n = F.regexp_substr(raw, F.lit(r"\d{1,4}")).try_cast("bigint")
    year = F.year(date).cast("bigint")
    return (F.when(is_empty(raw), F.lit(None).cast("bigint"))
            .when(F.lower(raw).contains("new"), F.lit(0).cast("bigint"))
            .when(n.isNull() | date.isNull(), F.lit(None).cast("bigint"))
            .when((n >= 999) & (n <= year), year - n)
            .otherwise(n))


def parse_living_area(raw: Column) -> Column:
    """Whole square feet; ``sqm`` as a separate word converts from metres."""
    low = F.lower(raw)
    num = first_number(F.replace(low, F.lit(","), F.lit("")))
    is_sqm = F.array_contains(F.split(strip(low), r"\s+"), "sqm")
    value = F.when(is_sqm, num * F.lit(SQM_TO_SQFT)).otherwise(num)
    return F.when(is_empty(raw), F.lit(None).cast("bigint")).otherwise(
        F.bround(value, 0).try_cast("bigint"))


def parse_lot_size(raw: Column) -> Column:
    """Square feet as a double; shared, unknown or unparseable lots are NULL.

    The number comes from the part after the last ``/`` once unit words are
    removed; the unit is judged on the whole text (``sqm`` before ``ac``).
    """
    t = strip(F.replace(F.lower(raw), F.lit(","), F.lit("")))
    shared = t.contains("n/a") | t.contains("condo") | t.contains("common")
    tail = F.substring_index(t, "/", -1)
    bare = F.regexp_replace(tail, r"sf|sqft|sqm|acres?|\+/-|±|m|ft|'", "")
    num = first_number(bare)
    factor = (F.when(t.contains("sqm"), F.lit(SQM_TO_SQFT))
              .when(t.contains("ac"), F.lit(ACRE_TO_SQFT))
              .otherwise(F.lit(1.0)))
    return (F.when(is_empty(raw) | shared, F.lit(None).cast("double"))
            .otherwise(F.bround(num * factor, 0)))


def _integer_text(c: Column) -> Column:
    t = strip(c)
    return F.when(t.rlike(PLAIN_INTEGER), t.try_cast("bigint"))


def parse_count(raw: Column) -> Column:
    """Room or bedroom total: ``6+1`` adds the first two parts, ``7.0`` is 7."""
    t = strip(raw)
    parts = F.split(t, r"\+")
    plus_sum = _integer_text(F.try_element_at(parts, F.lit(1))) + \
        _integer_text(F.try_element_at(parts, F.lit(2)))
    number = F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double").try_cast("bigint"))
    return (F.when(is_empty(raw), F.lit(None).cast("bigint"))
            .when(t.contains("+"), plus_sum)
            .otherwise(number))


def _truncated_count(c: Column) -> Column:
    t = strip(c)
    n = F.when(t.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$"), t.try_cast("double").try_cast("bigint"))
    return F.coalesce(n, F.lit(0).cast("bigint"))


def parse_baths(text: Column, full: Column, half: Column) -> Column:
    """Struct ``(bath_score, full_baths, half_baths)``.

    Text such as ``2F 1H``, ``2 Full 1 Half``, ``2:1`` or ``2`` gives the
    counts; other text gives score NULL with counts 0.  Without text the
    count fields are truncated to integers, missing as 0.
    """
    t = F.upper(strip(text))
    has_text = text.isNotNull() & ~strip(text).isin("", "0")
    f = F.nullif(F.regexp_extract(t, r"(\d+)\s*F", 1), F.lit("")).try_cast("bigint")
    h = F.nullif(F.regexp_extract(t, r"(\d+)\s*H", 1), F.lit("")).try_cast("bigint")
    parts = F.split(t, ":")
    a = _integer_text(F.try_element_at(parts, F.lit(1)))
    b = _integer_text(F.try_element_at(parts, F.lit(2)))
    a = F.when(strip(F.try_element_at(parts, F.lit(1))).rlike(r"^\d+$"), a)
    b = F.when(strip(F.try_element_at(parts, F.lit(2))).rlike(r"^\d+$"), b)
    digits = F.when(t.rlike(r"^\d+$"), t.try_cast("bigint"))
    zero = F.lit(0).cast("bigint")
    text_full = (F.when(f.isNotNull() | h.isNotNull(), F.coalesce(f, zero))
                 .when(t.contains(":"), a)
                 .otherwise(digits))
    text_half = (F.when(f.isNotNull() | h.isNotNull(), F.coalesce(h, zero))
                 .when(t.contains(":"), b)
                 .otherwise(F.when(digits.isNotNull(), zero)))
    def counted(found: Column) -> Column:
        text_ok = found["full"].isNotNull() & found["half"].isNotNull()
        full_n = F.when(found["has_text"], F.when(text_ok, found["full"]).otherwise(zero)).otherwise(_truncated_count(full))
        half_n = F.when(found["has_text"], F.when(text_ok, found["half"]).otherwise(zero)).otherwise(_truncated_count(half))
        return F.struct(full_n.alias("full_baths"), half_n.alias("half_baths"),
                        (~found["has_text"] | text_ok).alias("known"))

    def scored(n: Column) -> Column:
        score = F.when(n["known"], n["full_baths"].cast("double") + F.lit(0.5) * n["half_baths"].cast("double"))
        return F.struct(score.alias("bath_score"), n["full_baths"].alias("full_baths"), n["half_baths"].alias("half_baths"))

    # What the text says is needed several times. As an element of a list it is found once.
    found = F.struct(has_text.alias("has_text"), F.when(has_text, text_full).alias("full"),
                     F.when(has_text, text_half).alias("half"))
    return F.transform(F.transform(F.array(found), counted), scored)[0]


def parse_reported_distance(raw: Column) -> Column:
    """Kilometres from text such as ``0.15 KM``; other units are NULL."""
    t = strip(F.replace(F.lower(raw), F.lit("km"), F.lit("")))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def parse_price(raw: Column) -> Column:
    """Whole-unit price: commas removed, digits only; a bare 0 is NULL."""
    t = strip(F.replace(raw, F.lit(","), F.lit("")))
    return F.when(t.rlike(PLAIN_INTEGER) & (t != "0"), t.try_cast("bigint"))
