"""The geocode cache as address-to-coordinates map documents.

A document is one JSON object ``{"<address>": {"lat": .., "lon": ..}, ...}``
in which a failed lookup maps to ``null``.  Each line of a written file is
one such document holding a bounded number of addresses (addresses are
spread over documents by hash), so no document, task or driver ever holds
the whole cache.  Reading accepts any number of documents per folder and
treats a missing folder as an empty cache.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import path_exists
from ..tables import GEOCODE_CACHE_SCHEMA

COORDS = T.StructType([T.StructField("lat", T.DoubleType(), True),
                       T.StructField("lon", T.DoubleType(), True)])
CACHE_DOCUMENT = T.MapType(T.StringType(), COORDS, True)


def write_cache_documents(cache: DataFrame, folder: str, per_document: int = 50_000) -> None:
    """Write cache rows as map documents of at most about ``per_document`` entries."""
    n_docs = max(1, math.ceil(cache.count() / per_document))
    ok = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    value = F.when(ok, F.struct("lat", "lon"))
    entries = cache.select(F.pmod(F.xxhash64("address"), F.lit(n_docs)).alias("doc"),
                           F.struct(F.col("address").alias("key"), value.alias("value")).alias("e"))
    docs = entries.groupBy("doc").agg(F.map_from_entries(F.collect_list("e")).alias("m"))
    (docs.select(F.to_json("m", {"ignoreNullFields": "false"}).alias("value"))
     .write.mode("overwrite").text(folder))


def read_cache_documents(spark: SparkSession, folder: str, document_per_file: bool = False) -> DataFrame:
    """Rows (address, lat, lon) of every document in ``folder``; failed entries are NULL.

    Documents stand one per line, or one per file if they span lines, as
    indented ones do.  Text that is no such document fails the job.
    """
    if not path_exists(spark, folder):
        return spark.createDataFrame([], GEOCODE_CACHE_SCHEMA)
    docs = spark.read.text(folder, wholetext=document_per_file).filter(F.trim("value") != "")
    parsed = docs.select(F.explode(F.from_json("value", CACHE_DOCUMENT, {"mode": "FAILFAST"})).alias("address", "c"))
    return parsed.select("address", F.col("c.lat").alias("lat"), F.col("c.lon").alias("lon"))
