"""Cleaned records: every raw attribute parsed by the rules in ``functions``.

One projection, over the flat records table or within the lists of each appraisal;
no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.addresses import match_key
from ..functions.dates import parse_date
from ..functions.measures import (parse_age, parse_baths, parse_count, parse_living_area,
                                  parse_lot_size, parse_price, parse_reported_distance)
from ..tables import COMP_FIELDS, LISTING_FIELDS, SUBJECT_FIELDS
from .records import RECORD_FIELDS

CLEAN_COLUMNS = ["order_id", "role", "pos", "address", "match_key", "date", "age",
                 "effective_age", "gla", "lot_size_sf", "rooms", "beds", "bath_score",
                 "full_baths", "half_baths", "distance_km", "price", "condition"]

# Parsed columns, how they are parsed, and what from.
_PARSED = {
    "match_key": (match_key, "address"),
    "age": (parse_age, "age_raw", "date"),
    "effective_age": (parse_age, "effective_age_raw", "date"),
    "gla": (parse_living_area, "gla_raw"),
    "lot_size_sf": (parse_lot_size, "lot_raw"),
    "rooms": (parse_count, "rooms_raw"),
    "beds": (parse_count, "beds_raw"),
    "baths": (parse_baths, "baths_raw", "full_raw", "half_raw"),
    "distance_km": (parse_reported_distance, "distance_raw"),
    "price": (parse_price, "price_raw"),
}


def with_clean_values(records: DataFrame) -> DataFrame:
    """Add parsed columns to raw records (raw columns are kept).

    What comes from raw columns that the records lack is left out.
    """
    if "date_raw" in records.columns:
        records = records.withColumn("date", parse_date(F.col("date_raw")))
    recs = records.withColumns({name: parse(*map(F.col, raw)) for name, (parse, *raw) in _PARSED.items()
                                if set(raw) <= set(records.columns)})
    if "baths" not in recs.columns:
        return recs
    return recs.withColumns({c: F.col("baths")[c] for c in ("bath_score", "full_baths", "half_baths")}).drop("baths")


def clean_records(records: DataFrame) -> DataFrame:
    """The cleaned records table in its published column set."""
    return with_clean_values(records).select(*CLEAN_COLUMNS)


def _cleaned_element(role: str, element: Column) -> Column:
    """A subject, comp or listing with its cleaned fields; raw fields of other names stay."""
    place = ("subject", "comp", "listing").index(role)

    def raw(name: str) -> Column:
        source = RECORD_FIELDS[name][place]
        return F.lit(None).cast("string") if source is None else element[source]

    def with_values(parsed: Column) -> Column:
        cleaned = {
            "subject_age" if role == "subject" else "age": parse_age(raw("age_raw"), parsed["date"]),
            "gla": parse_living_area(raw("gla_raw")),
            "lot_size_sf": parse_lot_size(raw("lot_raw")),
            "room_count": parse_count(raw("rooms_raw")),
            "num_beds": parse_count(raw("beds_raw")),
            "bath_score": parsed["baths"]["bath_score"],
            "num_full_baths": parsed["baths"]["full_baths"],
            "num_half_baths": parsed["baths"]["half_baths"],
        }
        if role == "subject":
            cleaned["effective_age"] = parse_age(raw("effective_age_raw"), parsed["date"])
        else:
            cleaned["sale_price"] = parse_price(raw("price_raw"))
        if role == "comp":
            cleaned["distance_to_subject_km"] = parse_reported_distance(raw("distance_raw"))
        fields = (SUBJECT_FIELDS, COMP_FIELDS, LISTING_FIELDS)[place]
        return F.struct(*[element[f].alias(f) for f in fields if f not in cleaned],
                        *[value.alias(name) for name, value in cleaned.items()])

    # Within a list nothing is shared between expressions, so what several fields need is parsed once up front.
    shared = F.struct(parse_date(raw("date_raw")).alias("date"),
                      parse_baths(raw("baths_raw"), raw("full_raw"), raw("half_raw")).alias("baths"))
    return F.when(element.isNotNull(), F.transform(F.array(shared), with_values)[0])


def clean_appraisals(appraisals: DataFrame) -> DataFrame:
    """Clean ``subject``, ``comps`` and ``properties`` in place.

    Lists keep their order, their length and their NULL elements.  Each appraisal is
    cleaned where it lies, so nothing is unfolded, shuffled or put together again.
    """
    return appraisals.withColumns({
        "subject": _cleaned_element("subject", F.col("subject")),
        "comps": F.transform("comps", lambda e: _cleaned_element("comp", e)),
        "properties": F.transform("properties", lambda e: _cleaned_element("listing", e))})


def unparseable_counts() -> list[Column]:
    """Aggregates over raw and cleaned columns: per column, how many records had text that did not parse."""
    checks = {
        "date": ("date_raw", "date"),
        "age": ("age_raw", "age"),
        "effective_age": ("effective_age_raw", "effective_age"),
        "gla": ("gla_raw", "gla"),
        "lot_size_sf": ("lot_raw", "lot_size_sf"),
        "rooms": ("rooms_raw", "rooms"),
        "beds": ("beds_raw", "beds"),
        "bath_score": ("baths_raw", "bath_score"),
        "distance_km": ("distance_raw", "distance_km"),
        "price": ("price_raw", "price"),
    }
    return [F.count_if(F.col(raw).isNotNull() & (F.trim(F.col(raw)) != "") & F.col(clean).isNull()).alias(name)
            for name, (raw, clean) in checks.items()]
