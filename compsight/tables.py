"""Declared schemas of the input tables and a reader for a folder of tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()

SUBJECT_FIELDS = ["address", "effective_date", "subject_age", "effective_age", "gla",
                  "lot_size_sf", "room_count", "num_beds", "num_baths", "structure_type",
                  "condition"]
COMP_FIELDS = ["address", "sale_date", "age", "gla", "lot_size", "room_count", "bed_count",
               "bath_count", "prop_type", "condition", "sale_price", "distance_to_subject"]
LISTING_FIELDS = ["address", "close_date", "year_built", "gla", "lot_size_sf", "room_count",
                  "bedrooms", "full_baths", "half_baths", "property_sub_type", "close_price"]


def _strings(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, S, True) for n in names])


SUBJECT_TYPE = _strings(SUBJECT_FIELDS)
COMP_TYPE = _strings(COMP_FIELDS)
LISTING_TYPE = _strings(LISTING_FIELDS)

# One appraisal as stored in the Parquet export.
APPRAISAL_SCHEMA = T.StructType([
    T.StructField("order_id", S, True),
    T.StructField("subject", SUBJECT_TYPE, True),
    T.StructField("comps", T.ArrayType(COMP_TYPE, True), True),
    T.StructField("properties", T.ArrayType(LISTING_TYPE, True), True),
    T.StructField("received_at", T.TimestampType(), True),
])

# One appraisal inside a wrapped JSON document; every leaf is read as text.
APPRAISAL_DOC_ITEM = T.StructType([
    T.StructField("orderID", S, True),
    T.StructField("subject", SUBJECT_TYPE, True),
    T.StructField("comps", T.ArrayType(COMP_TYPE, True), True),
    T.StructField("properties", T.ArrayType(LISTING_TYPE, True), True),
])
APPRAISAL_DOC_SCHEMA = T.StructType([
    T.StructField("appraisals", T.ArrayType(APPRAISAL_DOC_ITEM, True), True),
])

FEEDBACK_SCHEMA = T.StructType([
    T.StructField("orderID", S, True),
    T.StructField("rank", T.DoubleType(), True),
    T.StructField("candidate_address", S, True),
    T.StructField("subject_address", S, True),
    T.StructField("score", T.DoubleType(), True),
    T.StructField("is_comp", T.DoubleType(), True),
    T.StructField("user_feedback", T.IntegerType(), True),
    T.StructField("seq", T.LongType(), True),
])

VOTE_SCHEMA = T.StructType([
    T.StructField("order_id", S, True),
    T.StructField("rank", T.IntegerType(), True),
    T.StructField("vote", T.IntegerType(), True),
    T.StructField("seq", T.LongType(), True),
])

RESPONSE_SCHEMA = T.StructType([
    T.StructField("order_id", S, True),
    T.StructField("rank", T.IntegerType(), True),
    T.StructField("response", S, True),
])

GEOCODE_CACHE_SCHEMA = T.StructType([
    T.StructField("address", S, True),
    T.StructField("lat", T.DoubleType(), True),
    T.StructField("lon", T.DoubleType(), True),
])

GAZETTEER_SCHEMA = T.StructType([
    T.StructField("address", S, True),
    T.StructField("city", S, True),
    T.StructField("province", S, True),
    T.StructField("postal_code", S, True),
    T.StructField("lat", T.DoubleType(), True),
    T.StructField("lon", T.DoubleType(), True),
])


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``, whole or only what ``schema`` holds."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_version(spark: SparkSession, folder: str, *names: str) -> int | None:
    """A number that changes whenever a file of these tables is added, replaced or removed.

    Reads no column, only the files' paths, sizes and times.
    """
    files = [read_table(spark, folder, n).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time") for n in names]
    return reduce(DataFrame.union, files).distinct().agg(F.expr(
        "bit_xor(xxhash64(file_path, file_size, file_modification_time))")).first()[0]
