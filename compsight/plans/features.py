"""Jobs over subject-candidate pairs: types, geocoding keys, features, labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import labels as L
from ..operators import pairs as P
from ..operators.geocoding import needed_addresses as needed_op
from ..operators.geocoding import uncached_addresses as uncached_op
from ..operators.records import flatten_records
from ..session import fresh_dir
from ..tables import read_table
from . import sqltext as q
from .common import ATTRIBUTES, MEASURES, cleaned_records, current, pairs, write_counts

KEY = ["order_id", "role", "pos"]
# What reviewers see of a subject and a candidate, and the columns of a pair that it comes from.
REVIEW_ATTRIBUTES = {
    "subject_bath_score": "s_bath_score", "subject_num_full_baths": "s_full_baths",
    "subject_num_half_baths": "s_half_baths", "subject_bedrooms": "s_beds", "subject_gla": "s_gla",
    "subject_lot_size_sf": "s_lot_size_sf", "subject_property_type": "s_type",
    "candidate_bath_score": "bath_score", "candidate_num_full_baths": "full_baths",
    "candidate_num_half_baths": "half_baths", "candidate_bedrooms": "beds", "candidate_gla": "gla",
    "candidate_lot_size_sf": "lot_size_sf", "candidate_property_type": "type", "candidate_close_price": "price"}


def property_type_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Alias-list type of every record; a hit is final even when NULL."""
    recs = cleaned_records(spark, folder, fields=("type_raw",))
    return recs.select(*KEY, "type_raw", "matched", "type")


PROPERTY_TYPE_LOOKUP_SQL = f"WITH {q.TYPED_CTE} SELECT t.order_id, t.role, t.pos, r.type_raw, " \
    "t.matched, t.type FROM typed t JOIN recs r USING (order_id, role, pos)"


def canonical_property_type(spark: SparkSession, folder: str) -> DataFrame:
    """Alias hit, else the most similar canonical type scoring at least 80."""
    recs = cleaned_records(spark, folder, canonical=True, fields=("type_raw",))
    return recs.select(*KEY, "type_raw", "matched", "property_type")


def needed_addresses(spark: SparkSession, folder: str) -> DataFrame:
    return needed_op(flatten_records(current(spark, folder, ("address",))))


NEEDED_ADDRESSES_SQL = f"WITH {q.RECORDS_CTE} SELECT DISTINCT {q.check_key('address')} AS check_key " \
    f"FROM recs WHERE {q.check_key('address')} IS NOT NULL AND {q.check_key('address')} <> ''"


def uncached_addresses(spark: SparkSession, folder: str, retry_failed: bool = False) -> DataFrame:
    """Addresses that have to be looked up, as written by :func:`run_uncached`."""
    out = fresh_dir(spark, "uncached")
    run_uncached(spark, folder, out, retry_failed)
    return spark.read.parquet(f"{out}/addresses")


def run_uncached(spark: SparkSession, folder: str, out_dir: str, retry_failed: bool = False) -> bool:
    """Write the addresses to look up and their number; returns whether any geocoding is needed at all."""
    needed = needed_op(flatten_records(current(spark, folder, ("address",))))
    found = uncached_op(needed, read_table(spark, folder, "geocode_cache"), retry_failed)
    found.write.mode("overwrite").parquet(f"{out_dir}/addresses")
    to_look_up = spark.read.parquet(f"{out_dir}/addresses").count()
    write_counts(spark, {"to_look_up": to_look_up}, f"{out_dir}/counts")
    return to_look_up > 0


UNCACHED_ADDRESSES_SQL = f"""WITH {q.RECORDS_CTE}, {q.CACHE_KEYS_CTE},
needed AS (
  SELECT DISTINCT {q.check_key('address')} AS check_key FROM recs
  WHERE {q.check_key('address')} IS NOT NULL AND {q.check_key('address')} <> '')
SELECT n.check_key, k.check_key IS NOT NULL AS in_cache
FROM needed n LEFT JOIN cache_keys k USING (check_key) WHERE k.check_key IS NULL"""


def subject_candidate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    p = pairs(spark, folder, fields=("address",))
    return p.select(*KEY, F.col("address").alias("candidate_address"),
                    F.col("s_address").alias("subject_address"))


SUBJECT_CANDIDATE_PAIRS_SQL = f"WITH {q.PAIRS_CTE} SELECT order_id, role, pos, address AS candidate_address, " \
    "s_address AS subject_address FROM pairs"


def sold_recently(spark: SparkSession, folder: str) -> DataFrame:
    p = pairs(spark, folder, fields=("date_raw",))
    days, flag = P.sold_recently(F.col("s_date"), F.col("date"))
    return p.select(*KEY, days.alias("days_before"), flag.alias("sold_recently"))


SOLD_RECENTLY_SQL = f"""WITH {q.PAIRS_CTE}
SELECT order_id, role, pos, CAST(trunc((epoch(s_date) - epoch(date)) / 86400) AS BIGINT) AS days_before,
       CAST(trunc((epoch(s_date) - epoch(date)) / 86400) <= 90 AS INTEGER) AS sold_recently FROM pairs"""


def same_property_type(spark: SparkSession, folder: str) -> DataFrame:
    p = pairs(spark, folder, canonical=True, fields=("type_raw",))
    return p.select(*KEY, F.col("s_property_type").alias("subject_property_type"),
                    F.col("property_type").alias("candidate_property_type"),
                    P.same_property_type(F.col("s_property_type"), F.col("property_type")).alias(
                        "same_property_type"))


def attribute_differences(spark: SparkSession, folder: str) -> DataFrame:
    p = pairs(spark, folder, fields=MEASURES)
    return p.select(*KEY, *[c.alias(n) for n, c in P.differences(p).items()])


ATTRIBUTE_DIFFERENCES_SQL = f"WITH {q.PAIRS_CTE} SELECT order_id, role, pos, {q.differences_sql()} FROM pairs"


def _distance(p: DataFrame) -> DataFrame:
    return p.withColumn("distance_to_subject_km", P.distance_km(
        F.col("distance_km"), F.col("s_lat"), F.col("s_lon"), F.col("lat"), F.col("lon")))


def distance_to_subject(spark: SparkSession, folder: str) -> DataFrame:
    p = _distance(pairs(spark, folder, coordinates=True, fields=("address", "distance_raw")))
    return p.select(*KEY, F.col("distance_to_subject_km").alias("distance_km"))


DISTANCE_TO_SUBJECT_SQL = f"""WITH {q.PAIRS_CTE}
SELECT order_id, role, pos,
       coalesce(distance_km, round_even({q.geodesic_km('s_lat', 's_lon', 'lat', 'lon')}, 3)) AS distance_km
FROM pairs"""


def same_neighborhood(spark: SparkSession, folder: str) -> DataFrame:
    p = _distance(pairs(spark, folder, coordinates=True, fields=("address", "distance_raw")))
    return p.select(*KEY, P.same_neighborhood(F.col("distance_to_subject_km")).alias("same_neighborhood"))


SAME_NEIGHBORHOOD_SQL = f"""WITH {q.PAIRS_CTE}, d AS (
SELECT order_id, role, pos,
       coalesce(distance_km, round_even({q.geodesic_km('s_lat', 's_lon', 'lat', 'lon')}, 3)) AS km FROM pairs)
SELECT order_id, role, pos, CAST(km <= 1.0 AS INTEGER) AS same_neighborhood FROM d"""


def same_city(spark: SparkSession, folder: str) -> DataFrame:
    p = pairs(spark, folder, towns=True, fields=("address",))
    return p.select(*KEY, F.col("s_town").alias("subject_city"), F.col("town").alias("candidate_city"),
                    P.same_city(F.col("s_town"), F.col("town")).alias("same_city"))


SAME_CITY_SQL = f"""WITH {q.PAIRS_CTE},
towns AS (SELECT {q.written_form_key('address')} AS k, arg_min(city, address) AS town FROM gazetteer GROUP BY 1),
t AS (SELECT p.order_id, p.role, p.pos, st.town AS subject_city, ct.town AS candidate_city
      FROM pairs p LEFT JOIN towns st ON st.k = {q.town_key('p.s_address')}
                   LEFT JOIN towns ct ON ct.k = {q.town_key('p.address')})
SELECT *, CAST(lower(subject_city) = lower(candidate_city) AS INTEGER) AS same_city FROM t"""


def feature_pairs(spark: SparkSession, folder: str, cache: DataFrame | None = None,
                  fields: tuple[str, ...] = ()) -> DataFrame:
    """Every pair with canonical types, coordinates, all features and what comes from further raw ``fields``."""
    p = _distance(pairs(spark, folder, coordinates=True, canonical=True, cache=cache,
                        fields=("address", "type_raw", "distance_raw", *MEASURES, *fields)))
    days, recent = P.sold_recently(F.col("s_date"), F.col("date"))
    feats = {**P.differences(p), "same_property_type": P.same_property_type(
        F.col("s_property_type"), F.col("property_type")), "sold_recently": recent,
        "same_neighborhood": P.same_neighborhood(F.col("distance_to_subject_km"))}
    return p.withColumns(feats).withColumnsRenamed(
        {"address": "candidate_address", "s_address": "subject_address"})


def pair_features(spark: SparkSession, folder: str) -> DataFrame:
    """Signed differences, magnitudes, flags and distance for every pair."""
    p = feature_pairs(spark, folder)
    return p.select(*KEY, "candidate_address", "subject_address", *P.FEATURES,
                    "distance_to_subject_km", "same_neighborhood")


def dedup_candidates(spark: SparkSession, folder: str) -> DataFrame:
    d = L.dedup_candidates(pairs(spark, folder, fields=("address",)))
    return d.select("order_id", "match_key", "role", "pos", F.col("address").alias("candidate_address"))


DEDUP_CANDIDATES_SQL = f"WITH {q.DEDUP_CTE} SELECT order_id, match_key, role, pos, " \
    "address AS candidate_address FROM distinct_pairs"


def label_candidates(spark: SparkSession, folder: str) -> DataFrame:
    d = L.label_candidates(L.dedup_candidates(pairs(spark, folder, fields=("address",))))
    return d.select("order_id", "match_key", "is_comp")


LABEL_CANDIDATES_SQL = f"WITH {q.DEDUP_CTE} SELECT order_id, match_key, is_comp FROM labelled"


def ranking_group_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return L.ranking_group_sizes(L.label_candidates(L.dedup_candidates(pairs(spark, folder, fields=("address",)))))


RANKING_GROUP_SIZES_SQL = f"WITH {q.DEDUP_CTE} SELECT order_id, count(*) AS n_candidates, " \
    "CAST(sum(is_comp) AS BIGINT) AS n_comps FROM labelled GROUP BY order_id"


def candidate_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Subject and candidate attributes for each distinct candidate.

    The candidate side is the first record of the order whose stripped,
    lower-cased address equals the kept candidate's, comps first.  Equal addresses
    have equal match keys, so that record is the kept candidate itself.
    """
    return L.dedup_candidates(pairs(spark, folder, fields=ATTRIBUTES)).select(
        "order_id", "match_key", *[F.col(c).alias(name) for name, c in REVIEW_ATTRIBUTES.items()])


CANDIDATE_ATTRIBUTES_SQL = f"""WITH {q.DEDUP_CTE},
firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, {q.strip('lower(address)')} AS addr_key,
           row_number() OVER (PARTITION BY order_id, {q.strip('lower(address)')} ORDER BY role_order, pos) AS rn
    FROM located WHERE role <> 'subject') WHERE rn = 1)
SELECT d.order_id, d.match_key, d.s_bath_score AS subject_bath_score, d.s_full_baths AS subject_num_full_baths,
       d.s_half_baths AS subject_num_half_baths, d.s_beds AS subject_bedrooms, d.s_gla AS subject_gla,
       d.s_lot_size_sf AS subject_lot_size_sf, d.s_type AS subject_property_type,
       f.bath_score AS candidate_bath_score, f.full_baths AS candidate_num_full_baths,
       f.half_baths AS candidate_num_half_baths, f.beds AS candidate_bedrooms, f.gla AS candidate_gla,
       f.lot_size_sf AS candidate_lot_size_sf, f.type AS candidate_property_type,
       f.price AS candidate_close_price
FROM distinct_pairs d LEFT JOIN firsts f
  ON f.order_id = d.order_id AND f.addr_key = {q.strip('lower(d.address)')}"""
