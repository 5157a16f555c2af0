"""Continuous ingest of appraisals, feedback and votes.

Each stream reads new files of a table as they land, reduces every micro-batch
with the same rule as the batch job (latest version per order, latest verdict per
order and candidate, latest vote per order and rank) and adds the result to a current
table.  The rules may be applied in any order and grouping, so the result does not
depend on how rows were split into batches or when they arrived.

The checkpoint, which records the files that each batch consumed, lies beside the
table.  After a stop at any point, the next run replays an unfinished batch under its
old number, and the table takes each number once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import feedback as FB
from ..operators import records as R
from ..operators.intake import intake_rows
from ..session import fresh_dir
from ..tables import APPRAISAL_SCHEMA, FEEDBACK_SCHEMA, VOTE_SCHEMA
from .current import CurrentTable

FILES_PER_BATCH = 1_000


def table_stream(spark: SparkSession, folder: str, name: str, schema,
                 files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """New Parquet files of the table ``<name>.parquet``, a file or a folder of part files, as a stream.

    Streams take a plain path for a folder, so the path is written as a pattern that only this name matches.
    """
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(f"{folder.rstrip('/')}/{name}.parque[t]"))


def run_batches(stream: DataFrame, take: Callable[[DataFrame, int], None], out_dir: str) -> None:
    """Give ``take`` every batch that is available now, from where the last run stopped."""
    query = (stream.writeStream.foreachBatch(take).option("checkpointLocation", f"{out_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


# ---- appraisals ------------------------------------------------------------------------------

def latest_appraisal_versions(rows: DataFrame) -> DataFrame:
    """Latest version per order id, in the raw appraisal layout."""
    cur = R.current_appraisals(rows)
    return cur.select(F.col("source_order_id").alias("order_id"), "subject", "comps", "properties",
                      "received_at")


def run_appraisal_ingest(spark: SparkSession, source_folder: str, out_dir: str,
                         files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Ingest appraisal files landing in ``source_folder``; returns the current records."""
    table = CurrentTable(spark, f"{out_dir}/appraisals", APPRAISAL_SCHEMA, latest_appraisal_versions)
    stream = table_stream(spark, source_folder, "appraisals", APPRAISAL_SCHEMA, files_per_batch)
    run_batches(stream, lambda rows, batch: table.add(batch, latest_appraisal_versions(rows)), out_dir)
    return R.ingest_records(table.read().withColumn("order_id", R.order_key(F.col("order_id"))))


def streaming_appraisal_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Current records after streaming the appraisals table."""
    return run_appraisal_ingest(spark, folder, fresh_dir(spark, "appraisal-stream"))


# ---- daily intake ----------------------------------------------------------------------------

INTAKE_PARTS = "day date, order_id string, n_rows bigint, n_late bigint"
DAILY_INTAKE = "day date, n_rows bigint, n_orders bigint, n_late bigint, batch bigint"


def _merged_intake(parts: DataFrame) -> DataFrame:
    return (parts.groupBy("day", "order_id").agg(F.sum("n_rows").alias("n_rows"), F.sum("n_late").alias("n_late"))
            .sortWithinPartitions("day"))


def _latest_days(days: DataFrame) -> DataFrame:
    latest = days.groupBy("day").agg(F.max_by(F.struct("n_rows", "n_orders", "n_late", "batch"), "batch").alias("v"))
    return latest.select("day", "v.*")


def run_daily_intake(spark: SparkSession, source_folder: str, out_dir: str, files_per_batch: int = FILES_PER_BATCH,
                     watermark: str = "60 days") -> DataFrame:
    """Count arrivals per day from a stream; returns the daily table.

    Two tables are kept: rows per day and order, from which orders are counted exactly
    however their rows are spread over batches, and the daily counts.  Each batch renews
    the counts of the days that it touches and reads only these days.  ``received_at``
    carries the watermark, which tells how far the stream has come; rows behind it
    count like all others.
    """
    orders = CurrentTable(spark, f"{out_dir}/orders", INTAKE_PARTS, _merged_intake)
    daily = CurrentTable(spark, f"{out_dir}/daily", DAILY_INTAKE, _latest_days)

    def take(rows: DataFrame, batch: int) -> None:
        new = _merged_intake(intake_rows(rows).where("day IS NOT NULL").select(
            "day", "order_id", F.lit(1).cast("bigint").alias("n_rows"),
            F.coalesce(F.col("late").cast("bigint"), F.lit(0)).alias("n_late")))
        days = [r[0] for r in new.select("day").distinct().collect()]  # as many as the calendar has at most
        orders.add(batch, new)
        touched = ", ".join(f"DATE '{d}'" for d in days)
        counts = orders.read(f"day IN ({touched})" if days else "false").groupBy("day").agg(
            F.sum("n_rows").alias("n_rows"), F.count("order_id").alias("n_orders"), F.sum("n_late").alias("n_late"))
        daily.add(batch, counts.withColumn("batch", F.lit(batch).cast("bigint")))

    stream = table_stream(spark, source_folder, "appraisals", APPRAISAL_SCHEMA, files_per_batch)
    run_batches(stream.withWatermark("received_at", watermark), take, out_dir)
    return daily.read().drop("batch")


def streaming_daily_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct orders and late rows per day of arrival after streaming the appraisals table."""
    return run_daily_intake(spark, folder, fresh_dir(spark, "intake-stream"))


# ---- feedback --------------------------------------------------------------------------------

def run_feedback_merge(spark: SparkSession, source_folder: str, out_dir: str,
                       files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Fold feedback files landing in ``source_folder`` into the current log."""
    log = CurrentTable(spark, f"{out_dir}/feedback", FEEDBACK_SCHEMA, FB.feedback_upsert)
    stream = table_stream(spark, source_folder, "feedback_log", FEEDBACK_SCHEMA, files_per_batch)
    run_batches(stream, lambda rows, batch: log.add(batch, FB.feedback_upsert(rows)), out_dir)
    return log.read()


def streaming_feedback_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The current feedback log after streaming the feedback table."""
    return run_feedback_merge(spark, folder, fresh_dir(spark, "feedback-stream"))


# ---- votes -----------------------------------------------------------------------------------

def _merged_votes(parts: DataFrame) -> DataFrame:
    return parts.groupBy("order_id", "rank").agg(
        F.max_by("vote", "seq").alias("vote"), F.max("seq").alias("seq"), F.sum("n_votes").alias("n_votes"))


def run_vote_tally(spark: SparkSession, source_folder: str, out_dir: str,
                   files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Tally vote files landing in ``source_folder``; returns the latest vote and count per rank."""
    tally = CurrentTable(spark, f"{out_dir}/votes", "order_id string, rank int, vote int, seq bigint, n_votes bigint",
                         _merged_votes)
    stream = table_stream(spark, source_folder, "review_votes", VOTE_SCHEMA, files_per_batch)
    run_batches(stream, lambda rows, batch: tally.add(batch, FB.latest_votes(rows)), out_dir)
    return tally.read()


def streaming_vote_tally(spark: SparkSession, folder: str) -> DataFrame:
    """Latest valid vote and vote count per order and rank after streaming the votes table."""
    return run_vote_tally(spark, folder, fresh_dir(spark, "vote-stream"))
