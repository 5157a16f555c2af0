"""Appraisal sources and the nested-document sink.

Appraisals arrive either as Parquet rows (``order_id``, ``subject``,
``comps``, ``properties``, ``received_at``) or as JSON documents of the form
``{"appraisals": [...]}``.  A file may hold any number of documents, on one line
each or indented over many, and appraisals may also stand alone without a wrapper.

Documents are cut into the texts of their appraisals first, which are then parsed
with a declared all-string schema, so numbers and text in the same field come
through as text, never inferred.  What can't be read is reported with its place.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import empty_files
from ..tables import APPRAISAL_DOC_ITEM, APPRAISAL_SCHEMA

_APPRAISALS_AT_ONCE = 500
LAYOUTS = ("document_per_line", "document_per_file", "appraisal_per_line")

_BLANK = re.compile(r"[\s\ufeff]*")
_NEXT_DOCUMENT = re.compile(r"\n(?=\{)")


def read_appraisals(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet appraisals with the declared nested schema."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in APPRAISAL_SCHEMA.fields])


def write_appraisal_documents(current: DataFrame, folder: str, per_document: int = 1000) -> None:
    """Write raw or cleaned appraisals as wrapped JSON documents.

    Each output line is one ``{"appraisals": [...]}`` object holding at most
    ``per_document`` consecutive appraisals of one input partition, so a
    document's size is bounded however large the table is.
    """
    items = current.select(F.struct(
        F.col("source_order_id").alias("orderID"), "subject", "comps", "properties").alias("a"))
    docs = (items.withColumn("doc", F.floor(F.monotonically_increasing_id() / per_document))
            .groupBy("doc").agg(F.collect_list("a").alias("appraisals"))
            .select("appraisals"))
    docs.write.mode("overwrite").json(folder, ignoreNullFields=False)


def split_documents(text: str) -> Iterator[tuple[int, str | None, str | None]]:
    """Each appraisal in a text of JSON documents: its document's position, its own text, and NULL.

    For a document that can't be read the text is NULL and the problem comes last.
    Reading goes on with the next line that begins with a brace.
    """
    # Numbers are kept as they are written, because every value is read as text.
    decoder = json.JSONDecoder(parse_float=str, parse_int=str, parse_constant=str)
    at = _BLANK.match(text).end()
    if at == len(text):
        yield 0, None, "no document"
    while at < len(text):
        try:
            value, end = decoder.raw_decode(text, at)
        except (json.JSONDecodeError, RecursionError) as error:
            yield at, None, f"no JSON: {error}"
            following = _NEXT_DOCUMENT.search(text, at)
            at = following.end() if following else len(text)
            continue
        wrapped = value.get("appraisals") if isinstance(value, dict) else None
        if isinstance(wrapped, list):
            yield from ((at, json.dumps(a, ensure_ascii=False), None) for a in wrapped)
        elif isinstance(value, dict) and "subject" in value:
            yield at, json.dumps(value, ensure_ascii=False), None
        else:
            yield at, None, "neither a list of appraisals nor an appraisal"
        at = _BLANK.match(text, end).end()


def scan_appraisal_documents(spark: SparkSession, folder: str, layout: str = "document_per_file") -> DataFrame:
    """Appraisals of all documents in ``folder``, and a row with a ``problem`` for whatever can't be read.

    Columns: path, document (its position in the file or line), problem (NULL for an
    appraisal), orderID, subject, comps, properties.  ``document_per_file`` takes any
    files: with one or several documents, on one line or indented over many.  A task
    reads such a file whole.  Where every document or appraisal has a line of its own,
    the other layouts let several tasks share a file.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"unknown layout: {layout}")
    whole = layout == "document_per_file"
    if whole:
        texts = spark.read.format("binaryFile").load(folder).select(F.col("path").alias("file_path"),
                                                                    F.col("content").alias("value"))
    else:
        texts = spark.read.text(folder).where(F.trim("value") != "").select("_metadata.file_path", "value")

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, text in zip(batch["file_path"], batch["value"], strict=True):
                found = split_documents(text if isinstance(text, str) else bytes(text).decode("utf-8", "replace"))
                while part := list(islice(found, _APPRAISALS_AT_ONCE)):
                    yield pd.DataFrame([(path, *row) for row in part], columns=["path", "document", "text", "problem"])

    schema = "path string, document bigint, text string, problem string"
    parts = texts.mapInPandas(split, schema)
    if whole and (empty := empty_files(spark, folder)):  # Spark's sources pass over them
        parts = parts.union(spark.createDataFrame([(path, 0, None, "no document") for path in empty], schema))
    item = T.StructType([*APPRAISAL_DOC_ITEM.fields, T.StructField("_unread", T.StringType())])
    parsed = parts.withColumn("a", F.from_json("text", item, {"columnNameOfCorruptRecord": "_unread"}))
    odd = F.col("problem").isNull() & (F.col("a").isNull() | F.col("a._unread").isNotNull())
    return parsed.select("path", "document", F.when(odd, "an appraisal has another form").otherwise(F.col("problem"))
                         .alias("problem"), *[f"a.{f.name}" for f in APPRAISAL_DOC_ITEM.fields])


def read_appraisal_documents(spark: SparkSession, folder: str, layout: str = "document_per_line") -> DataFrame:
    """Appraisals of all documents in ``folder``. Whatever can't be read fails the job.

    The layouts are those of :func:`scan_appraisal_documents`, which reports instead.
    """
    found = scan_appraisal_documents(spark, folder, layout)
    message = F.concat_ws(" ", F.lit("cannot read"), "path", F.lit("at"), "document", F.lit(":"), "problem")
    return (found.where(F.when(F.col("problem").isNull(), True).otherwise(F.raise_error(message).cast("boolean")))
            .select(*[f.name for f in APPRAISAL_DOC_ITEM.fields]))
