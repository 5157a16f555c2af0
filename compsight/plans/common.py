"""Building blocks shared by the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.addresses import town_key
from ..operators import records as R
from ..operators.cleaning import with_clean_values
from ..operators.geocoding import attach_coordinates, spread_missing, town_lookup
from ..operators.joins import join_small
from ..operators.pairs import subject_candidate_pairs
from ..operators.property_types import canonical_property_type, property_type_lookup, similar_types
from ..tables import read_table

SUBJECT_ATTRIBUTES = ["address", "date", "age", "effective_age", "gla", "lot_size_sf", "rooms",
                      "beds", "bath_score", "full_baths", "half_baths", "type", "property_type",
                      "lat", "lon", "town", "match_key"]
# The raw record fields behind the differences between a subject and a candidate.
MEASURES = ("date_raw", "age_raw", "effective_age_raw", "gla_raw", "lot_raw", "rooms_raw", "beds_raw",
            "baths_raw", "full_raw", "half_raw")
ATTRIBUTES = ("address", "type_raw", "price_raw", *MEASURES)


def write_counts(spark: SparkSession, counts: dict[str, int], path: str) -> None:
    """Store the figures that a run reports: one row per count."""
    spark.createDataFrame(list(counts.items()), "count string, n bigint").write.mode("overwrite").parquet(path)


def current(spark: SparkSession, folder: str, fields: tuple[str, ...] | None = None) -> DataFrame:
    """The current appraisals, with all leaves or only those that the raw record ``fields`` come from.

    Of different rows that arrived at the same instant, the choice depends on
    their place in the table alone, so jobs that read other fields agree on it.
    """
    raw = read_table(spark, folder, "appraisals")
    if fields is not None:
        raw = read_table(spark, folder, "appraisals", R.schema_with(raw.schema, fields))
    return R.current_appraisals(raw, F.struct(F.xxhash64("_metadata.file_path"), "_metadata.row_index"))


def cleaned_records(spark: SparkSession, folder: str, coordinates: bool = False,
                    canonical: bool = False, towns: bool = False,
                    cache: DataFrame | None = None, fields: tuple[str, ...] | None = None) -> DataFrame:
    """All cleaned records, with what comes from the raw ``fields``; the other options are those of :func:`enriched`."""
    recs = R.flatten_records(current(spark, folder, fields))
    return enriched(spark, folder, recs, coordinates, known_types(spark, folder) if canonical else None, towns, cache)


def known_types(spark: SparkSession, folder: str) -> DataFrame:
    """The most similar canonical type of each type that any version of an appraisal mentions."""
    raw = read_table(spark, folder, "appraisals")
    fields = R.schema_with(raw.schema, ("type_raw",))
    return similar_types(R.mentioned(R.usable(read_table(spark, folder, "appraisals", fields)), "type_raw"))


def enriched(spark: SparkSession, folder: str, records: DataFrame, coordinates: bool = False,
             similar: DataFrame | None = None, towns: bool = False, cache: DataFrame | None = None) -> DataFrame:
    """Clean raw records and add alias types, and optionally canonical types
    (by ``similar`` types), cached coordinates (from ``cache``, by default the
    folder's geocode cache) and gazetteer towns."""
    recs = with_clean_values(records)
    if similar is not None:
        recs = canonical_property_type(recs, similar)
    elif "type_raw" in recs.columns:
        recs = property_type_lookup(recs).withColumn("property_type", F.col("type"))
    if coordinates:
        if cache is None:
            cache = read_table(spark, folder, "geocode_cache")
        recs = attach_coordinates(recs, cache)
    else:
        recs = recs.withColumns({"lat": F.lit(None).cast("double"), "lon": F.lit(None).cast("double")})
    if towns:
        towns_df = town_lookup(read_table(spark, folder, "gazetteer"))
        recs = (recs.withColumn("town_key", spread_missing(town_key(F.col("address"))))
                .join(towns_df, "town_key", "left").drop("town_key"))
    else:
        recs = recs.withColumn("town", F.lit(None).cast("string"))
    return recs


def pairs(spark: SparkSession, folder: str, coordinates: bool = False, canonical: bool = False,
          towns: bool = False, cache: DataFrame | None = None, fields: tuple[str, ...] | None = None) -> DataFrame:
    """Cleaned candidates beside their cleaned subject, with what comes from the raw ``fields``.

    Subjects are cleaned once per appraisal, before its candidates unfold.
    """
    cur = current(spark, folder, fields)
    options = (coordinates, known_types(spark, folder) if canonical else None, towns, cache)
    subjects = enriched(spark, folder, R.flatten_records(cur, ("subject",), ("comps", "properties")), *options)
    known = [c for c in SUBJECT_ATTRIBUTES if c in subjects.columns]
    return enriched(spark, folder, subject_candidate_pairs(subjects, known), *options)


__all__ = ["current", "cleaned_records", "pairs", "join_small", "read_table"]
