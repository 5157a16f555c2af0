"""Feedback, labelling, sampling and training-table jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import feedback as FB
from ..operators import labels as L
from ..operators import sampling as S
from ..session import fresh_dir
from ..tables import read_table
from . import sqltext as q
from .common import pairs
from .features import feature_pairs


def feedback_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feedback log into one current log and write it as the new version."""
    merged = FB.feedback_upsert(read_table(spark, folder, "feedback_log"))
    out = fresh_dir(spark, "feedback-log")
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


FEEDBACK_UPSERT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY orderID, candidate_address ORDER BY seq DESC) AS rn
  FROM feedback_log) WHERE rn = 1"""


def latest_votes(spark: SparkSession, folder: str) -> DataFrame:
    return FB.latest_votes(read_table(spark, folder, "review_votes"))


LATEST_VOTES_SQL = """
SELECT order_id, rank, arg_max(vote, seq) AS vote, max(seq) AS seq, count(*) AS n_votes
FROM review_votes WHERE rank BETWEEN 1 AND 3 AND vote IS NOT NULL GROUP BY order_id, rank"""


def labelled(spark: SparkSession, folder: str, with_feedback: bool = True,
             fields: tuple[str, ...] = ("address",)) -> DataFrame:
    """Distinct labelled candidates with the latest reviewer verdicts applied, and what comes from the raw ``fields``."""
    base = L.label_candidates(L.dedup_candidates(pairs(spark, folder, fields=fields)))
    log = read_table(spark, folder, "feedback_log") if with_feedback else None
    return FB.apply_feedback(base, log)


def apply_feedback(spark: SparkSession, folder: str) -> DataFrame:
    return labelled(spark, folder).select("order_id", "match_key", "is_comp", "has_feedback")


APPLY_FEEDBACK_SQL = f"""WITH {q.DEDUP_CTE},
fb AS (SELECT orderID AS order_id, {q.match_key('candidate_address')} AS match_key,
              arg_max(user_feedback, seq) AS verdict FROM feedback_log GROUP BY 1, 2)
SELECT l.order_id, l.match_key, CAST(CASE WHEN fb.verdict = 1 THEN 1 ELSE l.is_comp END AS INTEGER) AS is_comp,
       fb.verdict IS NOT NULL AS has_feedback
FROM labelled l LEFT JOIN fb ON fb.order_id = l.order_id AND fb.match_key = l.match_key
WHERE fb.verdict IS DISTINCT FROM 0"""


def stratified_split(spark: SparkSession, folder: str, test_fraction: float = 0.2,
                     seed: int = 42) -> DataFrame:
    out = fresh_dir(spark, "labels")
    labelled(spark, folder).select("order_id", "match_key", "is_comp").write.parquet(out)
    return S.stratified_split(spark.read.parquet(out), "is_comp", test_fraction, seed)


def shuffle_labels(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    rows = labelled(spark, folder).select("order_id", "match_key", "is_comp")
    return S.shuffle_labels(rows, "is_comp", seed)


def training_rows(spark: SparkSession, folder: str, with_feedback: bool = True,
                  log: DataFrame | None = None, cache: DataFrame | None = None,
                  fields: tuple[str, ...] = ()) -> DataFrame:
    """Distinct candidates with features and labels, reviewer feedback applied. ``fields`` as in :func:`feature_pairs`."""
    p = L.label_candidates(L.dedup_candidates(feature_pairs(spark, folder, cache, fields)))
    if log is None and with_feedback:
        log = read_table(spark, folder, "feedback_log")
    return FB.apply_feedback(p, log)


def build_training_table(spark: SparkSession, folder: str) -> DataFrame:
    """The 25-column training table, written once and read back."""
    t = L.training_table(training_rows(spark, folder))
    out = fresh_dir(spark, "training")
    t.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).withColumnRenamed("order_id", "orderID").drop("match_key")
