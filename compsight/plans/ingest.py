"""Ingest jobs: current appraisal versions, flat records, quarantine, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import records as R
from ..session import fresh_dir
from ..sources.appraisals import read_appraisals
from ..tables import read_table
from . import sqltext as q
from .common import current


def run_ingest(spark: SparkSession, source: str, out_dir: str) -> dict[str, int]:
    """Load raw appraisals and write the records and quarantine tables.

    ``out_dir/records`` holds one row per subject, comp and listing of the
    current version of each order; ``out_dir/quarantine`` the rows set aside
    with a reason; ``out_dir/counts`` the run's counts.  Every table is
    written with overwrite, so re-running after a stop replaces partial
    output instead of duplicating it.
    """
    raw = read_appraisals(spark, source)
    R.ingest_records(R.current_appraisals(raw)).write.mode("overwrite").parquet(f"{out_dir}/records")
    R.quarantined(raw).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    stats = raw.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("subject").isNull()).alias("quarantined"),
        F.count_distinct(F.when(F.col("subject").isNotNull(), R.order_key(F.col("order_id")))).alias("orders")).first()
    counts = {"rows_read": stats["rows_read"], "quarantined": stats["quarantined"],
              "superseded": stats["rows_read"] - stats["quarantined"] - stats["orders"]}
    spark.createDataFrame([(k, v) for k, v in counts.items()], "count string, n bigint") \
        .write.mode("overwrite").parquet(f"{out_dir}/counts")
    return counts


def ingest_appraisals(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the current appraisal versions, as written by :func:`run_ingest`."""
    out = fresh_dir(spark, "ingest")
    run_ingest(spark, f"{folder}/appraisals.parquet", out)
    return spark.read.parquet(f"{out}/records")


INGEST_APPRAISALS_SQL = f"""WITH {q.RECORDS_CTE}
SELECT order_id, role, pos, address, date_raw, price_raw, type_raw, received_at FROM recs"""


def appraisal_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every current order with its subject address and candidate counts."""
    cur = current(spark, folder, ("address",))
    return cur.select(
        "order_id", F.col("subject.address").alias("subject_address"),
        F.coalesce(F.size("comps"), F.lit(0)).cast("int").alias("n_comps"),
        F.coalesce(F.size("properties"), F.lit(0)).cast("int").alias("n_listings"),
        "received_at")


APPRAISAL_INDEX_SQL = f"""WITH {q.CURRENT_CTE}
SELECT order_id, subject.address AS subject_address,
       CAST(coalesce(len(comps), 0) AS INTEGER) AS n_comps,
       CAST(coalesce(len(properties), 0) AS INTEGER) AS n_listings, received_at FROM cur"""


def resubmitted_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders received more than once, with version counts and arrival range."""
    raw = read_table(spark, folder, "appraisals").filter(F.col("order_id").isNotNull())
    # A version is identified by its arrival time and two independent content
    # hashes (96 bits), so only keys, not whole appraisals, are shuffled.  Hashes
    # of columns skip NULLs, so the content is hashed as text that shows them.
    content = F.to_json(F.struct("subject", "comps", "properties"), {"ignoreNullFields": "false"})
    per_version = raw.groupBy(
        "order_id", "received_at", F.xxhash64(content).alias("h1"), F.hash(content).alias("h2")).agg(
        F.count(F.lit(1)).alias("n"))
    out = per_version.groupBy("order_id").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"),
        F.min("received_at").cast("timestamp").alias("first_received"),
        F.max("received_at").cast("timestamp").alias("last_received"))
    return (out.filter(F.col("n_rows") >= 2)
            .withColumn("changed", F.col("n_versions") > 1)
            .select("order_id", "n_rows", "n_versions", "first_received", "last_received", "changed"))


RESUBMITTED_ORDERS_SQL = """
WITH v AS (SELECT order_id, subject, comps, properties, received_at, count(*) AS n
           FROM appraisals WHERE order_id IS NOT NULL GROUP BY ALL)
SELECT order_id, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_versions,
       CAST(min(received_at) AS TIMESTAMP) AS first_received,
       CAST(max(received_at) AS TIMESTAMP) AS last_received, count(*) > 1 AS changed
FROM v GROUP BY order_id HAVING sum(n) >= 2"""


def condition_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct conditions of subjects and comps as stored, NULL included."""
    cur = current(spark, folder, ("condition",))
    recs = R.flatten_records(cur, roles=("subject", "comp"))
    return recs.groupBy("role", "condition").agg(F.count(F.lit(1)).alias("n_records"))


CONDITION_VALUES_SQL = f"""WITH {q.RECORDS_CTE}
SELECT role, condition, count(*) AS n_records FROM recs WHERE role IN ('subject', 'comp') GROUP BY ALL"""


def daily_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival day: rows, distinct orders and rows arriving over 60 days late."""
    from ..operators.intake import daily_intake as intake
    return intake(read_table(spark, folder, "appraisals"))


DAILY_INTAKE_SQL = f"""
SELECT CAST(received_at AS DATE) AS day, count(*) AS n_rows, count(DISTINCT order_id) AS n_orders,
       count(*) FILTER (WHERE CAST({q.parse_date('subject.effective_date')} AS DATE)
                        < CAST(received_at AS DATE) - INTERVAL 60 DAY) AS n_late
FROM appraisals GROUP BY 1"""
