"""Subject-candidate pairs and the features the ranker uses.

An appraisal holds its subject and its candidates, so pairs come from
unfolding its candidates beside the subject, without a join.  Every feature is
a column expression.  Differences are always subject minus candidate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import whole_days_between
from ..functions.geodesic import geodesic_km
from ..functions.text import nz
from .records import flatten_records

RECENT_DAYS = 90
NEIGHBOURHOOD_KM = 1.0

# Subject-minus-candidate differences: name -> (subject column, candidate column, zero is missing).
DIFFERENCES = {
    "effective_age_diff": ("effective_age", "age", True),
    "subject_age_diff": ("age", "age", True),
    "gla_diff": ("gla", "gla", True),
    "lot_size_sf_diff": ("lot_size_sf", "lot_size_sf", False),
    "room_count_diff": ("rooms", "rooms", True),
    "bedrooms_diff": ("beds", "beds", True),
    "bath_score_diff": ("bath_score", "bath_score", True),
    "full_baths_diff": ("full_baths", "full_baths", True),
    "half_baths_diff": ("half_baths", "half_baths", True),
}
# Magnitude column names; two keep a historical singular spelling.
ABS_NAMES = {
    "effective_age_diff": "abs_effective_age_diff", "subject_age_diff": "abs_subject_age_diff",
    "gla_diff": "abs_gla_diff", "lot_size_sf_diff": "abs_lot_size_sf_diff",
    "room_count_diff": "abs_room_count_diff", "bedrooms_diff": "abs_bedrooms_diff",
    "bath_score_diff": "abs_bath_score_diff", "full_baths_diff": "abs_full_bath_diff",
    "half_baths_diff": "abs_half_bath_diff",
}
# The 20 features as columns of the feature tables.
FEATURES = (list(DIFFERENCES) + [ABS_NAMES[d] for d in DIFFERENCES]
            + ["same_property_type", "sold_recently"])
# The same features in the model's order, in which explanations name them.
_MODEL_DIFFERENCES = ["bath_score_diff", "full_baths_diff", "half_baths_diff", "room_count_diff", "bedrooms_diff",
                      "effective_age_diff", "subject_age_diff", "lot_size_sf_diff", "gla_diff"]
MODEL_FEATURES = (_MODEL_DIFFERENCES + [ABS_NAMES[d] for d in _MODEL_DIFFERENCES]
                  + ["same_property_type", "sold_recently"])


def subject_candidate_pairs(subjects: DataFrame, subject_columns: list[str]) -> DataFrame:
    """The raw record of each comp and listing, beside its appraisal's subject.

    ``subjects`` are subject records that still hold their appraisal's
    ``comps`` and ``properties``.  Of the subject, ``subject_columns`` stay, with
    an ``s_`` prefix.
    """
    beside = [f"s_{c}" for c in subject_columns]
    appraisals = subjects.select("order_id", "received_at", "comps", "properties", *[
        F.col(c).alias(name) for c, name in zip(subject_columns, beside, strict=True)])
    return flatten_records(appraisals, ("comp", "listing"), tuple(beside))


def sold_recently(s_date: Column, c_date: Column, days: int = RECENT_DAYS) -> tuple[Column, Column]:
    """(days_before, flag): flag is 1 when sold at most ``days`` before, or after."""
    d = whole_days_between(s_date, c_date)
    return d, F.when(d.isNotNull(), (d <= days).cast("int"))


def same_property_type(s_type: Column, c_type: Column) -> Column:
    """1 when canonical types agree; NULL when the subject has none; 0 otherwise."""
    return F.when(s_type.isNotNull() & (s_type != ""),
                  s_type.eqNullSafe(c_type).cast("int"))


def differences(pairs: DataFrame) -> dict[str, Column]:
    """The nine signed differences and their magnitudes."""
    out: dict[str, Column] = {}
    for name, (s_col, c_col, zero_missing) in DIFFERENCES.items():
        s, c = F.col(f"s_{s_col}"), F.col(c_col)
        out[name] = (nz(s) - nz(c)) if zero_missing else (s - c)
    for name in DIFFERENCES:
        out[ABS_NAMES[name]] = F.abs(out[name])
    return out


def distance_km(reported: Column, s_lat: Column, s_lon: Column, lat: Column, lon: Column) -> Column:
    """Reported distance when usable, else geodesic km to three decimals."""
    return F.coalesce(reported, F.bround(geodesic_km(s_lat, s_lon, lat, lon), 3))


def same_neighborhood(distance: Column, km: float = NEIGHBOURHOOD_KM) -> Column:
    return F.when(distance.isNotNull(), (distance <= km).cast("int"))


def same_city(s_town: Column, c_town: Column) -> Column:
    return F.when(s_town.isNotNull() & c_town.isNotNull(), (F.lower(s_town) == F.lower(c_town)).cast("int"))
