"""Address keys.

Three keys are used:

* the *match key* identifies one property across comps, listings and
  feedback despite spelling differences;
* the *write key* (lower-cased, trimmed) is how the geocode cache stores an
  address;
* the *check key* is the write key with street words shortened as plain
  substrings; it is applied to both sides of every cache lookup.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip

# Whole words that match keys shorten or delete. Groups hold the letters that stay.
MATCH_KEY_WORDS = r"(?U)\b(?:(st)reet|(r)oa(d)|(ave)nue|(dr)ive|unit|suite|apt)\b"
# Substring replacements of the cache-check key, applied in this order.
CHECK_KEY_REPLACEMENTS = (("drive", "dr"), ("road", "rd"), ("street", "st"), ("avenue", "ave"))


def match_key(address: Column) -> Column:
    """Key that identifies one property across spellings.

    Street words are shortened and unit words deleted.  Hyphens then separate
    words, while commas and dots vanish.
    """
    key = F.regexp_replace(F.lower(address), MATCH_KEY_WORDS, "$1$2$3$4$5")
    return strip(F.regexp_replace(F.translate(key, "-,.", " "), r"(?U)\s+", " "))


def write_key(address: Column) -> Column:
    """Cache key as written by the geocoder: lower-cased and trimmed."""
    return strip(F.lower(address))


def check_key(address: Column) -> Column:
    """Cache-check key: write key with street words shortened as substrings."""
    t = write_key(address)
    for long, short in CHECK_KEY_REPLACEMENTS:
        t = F.replace(t, F.lit(long), F.lit(short))
    return t


def town_key(address: Column) -> Column:
    """Key joining an address to the gazetteer for its town.

    Anything from the first comma on is removed, then the text is
    lower-cased, white-space runs collapsed and trimmed.
    """
    head = F.substring_index(address, ",", 1)
    return strip(F.regexp_replace(F.lower(head), r"\s+", " "))


def written_form_key(address: Column) -> Column:
    """Lower-cased, trimmed, inner white-space runs collapsed."""
    return strip(F.regexp_replace(F.lower(address), r"\s+", " "))
