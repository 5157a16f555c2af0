"""Sources and sinks keep every row and every character."""

import os
import uuid

from pyspark.sql import functions as F

from compsight.plans.ingest import run_ingest
from compsight.streaming.jobs import table_stream
from compsight.tables import VOTE_SCHEMA


def test_stream_reads_a_table_stored_as_a_folder(spark, tmp_path):
    rows = spark.createDataFrame([("1", 1, 1, i) for i in range(20)], VOTE_SCHEMA)
    rows.repartition(3).write.parquet(str(tmp_path / "review_votes.parquet"))
    name = f"votes_{uuid.uuid4().hex}"
    query = (table_stream(spark, str(tmp_path), "review_votes", VOTE_SCHEMA).writeStream.format("memory")
             .queryName(name).option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table(name).count() == 20


def test_orders_that_are_only_quarantined_supersede_nothing(spark, small_folder, tmp_path):
    raw = spark.read.parquet(os.path.join(small_folder, "appraisals.parquet")).where("order_id IS NOT NULL")
    one = raw.where("subject IS NOT NULL").limit(1)
    bad = one.withColumn("order_id", F.lit("no such order")).withColumn(
        "subject", F.lit(None).cast(raw.schema["subject"].dataType))
    one.union(bad).write.parquet(str(tmp_path / "a.parquet"))
    counts = run_ingest(spark, str(tmp_path / "a.parquet"), str(tmp_path / "out"))
    assert counts == {"rows_read": 2, "quarantined": 1, "superseded": 0}
