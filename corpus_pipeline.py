"""From raw documents to the token ids of a training mix.

Each stage takes a session, the documents that the stage before it kept, and the
folder of input tables, and returns a DataFrame.  All but the last return
documents with the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from compsight.llm import jaccard_join, languages, line_templates, mixing, piece_tokenizer
from compsight.session import fresh_dir
from compsight.tables import read_table

# A text is rejected if more than this share of it is in no known language.
MOST_UNKNOWN = 0.5


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that are mostly in languages known from the labelled ones."""
    model = languages.learn_languages(docs)
    found = docs.withColumn("_found", languages.language_mixture(F.col("text"), model))
    return (found.where((F.col("_found.lang") != languages.UNKNOWN) & (F.col("_found.other") <= MOST_UNKNOWN))
            .select(*docs.columns))


def without_recurring_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that recur in other documents, and documents of which nothing else is left."""
    rest = line_templates.drop_recurring_lines(spark, docs, "_lines_dropped")
    kept = rest.where((F.col("_lines_dropped") == 0) | (F.trim("text") != ""))
    return kept.select(*[F.char_length("text").cast("bigint").alias(c) if c == "n_chars" else F.col(c)
                         for c in docs.columns])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = jaccard_join.near_duplicates(spark, docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw the training mix from the sources by weight."""
    return mixing.mixed_documents(spark, docs)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the mix."""
    return piece_tokenizer.encode_documents(docs)


STAGES = [
    ("known language", known_language),
    ("without recurring lines", without_recurring_lines),
    ("without near duplicates", without_near_duplicates),
    ("source mix", mixed),
    ("piece ids", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``. What a stage keeps is written to the shared folder for the next."""
    docs, path = read_table(spark, folder, "documents"), fresh_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{i}")
        docs = spark.read.parquet(f"{path}/{i}")
    return docs
