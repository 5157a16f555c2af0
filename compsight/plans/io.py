"""Round trips through the document and table formats the workload exchanges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import records as R
from ..session import fresh_dir
from ..sources.appraisals import read_appraisal_documents, write_appraisal_documents
from ..sources.tables_csv import read_csv, write_csv
from ..tables import RESPONSE_SCHEMA, read_table
from . import sqltext as q
from .common import current


def documents_to_records(docs: DataFrame) -> DataFrame:
    """Flatten appraisals read from documents the way ingest flattens them.

    Documents carry no arrival time, so ``received_at`` is NULL.
    """
    rows = docs.select(R.order_key(F.col("orderID")).alias("order_id"), "subject", "comps", "properties",
                       F.lit(None).cast("timestamp").alias("received_at"))
    return R.ingest_records(rows.filter(F.col("subject").isNotNull()))


def nested_json_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write current appraisals as wrapped JSON documents and read them back."""
    cur = current(spark, folder)
    out = fresh_dir(spark, "appraisal-docs")
    write_appraisal_documents(cur, out)
    return documents_to_records(read_appraisal_documents(spark, out))


NESTED_JSON_ROUNDTRIP_SQL = f"""WITH {q.RECORDS_CTE}
SELECT order_id, role, pos, address, date_raw, price_raw, type_raw, CAST(NULL AS TIMESTAMP) AS received_at
FROM recs"""


def csv_table_io(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stored explanation texts to headered CSV and read them back."""
    out = fresh_dir(spark, "responses-csv")
    write_csv(read_table(spark, folder, "explanation_responses").select("order_id", "rank", "response"), out)
    return read_csv(spark, out, RESPONSE_SCHEMA)


CSV_TABLE_IO_SQL = "SELECT order_id, rank, nullif(response, '') AS response FROM explanation_responses"
