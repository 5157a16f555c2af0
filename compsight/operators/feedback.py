"""Reviewer feedback: the current log, vote tallies and relabelling.

Latest-wins reductions are grouped ``max_by`` aggregations over ``seq``.
They combine partially on the map side, so an order reviewed very many
times (or a shared demo order collecting a large share of votes) is reduced
in every task before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.addresses import match_key

FEEDBACK_COLUMNS = ["orderID", "rank", "candidate_address", "subject_address", "score",
                    "is_comp", "user_feedback", "seq"]


def feedback_upsert(log: DataFrame, new: DataFrame | None = None) -> DataFrame:
    """Latest row per (orderID, candidate_address) by ``seq``; idempotent."""
    rows = log if new is None else log.unionByName(new)
    other = [c for c in FEEDBACK_COLUMNS if c not in ("orderID", "candidate_address")]
    latest = rows.groupBy("orderID", "candidate_address").agg(
        F.max_by(F.struct(*other), F.col("seq")).alias("v"))
    return latest.select("orderID", "candidate_address", "v.*").select(*FEEDBACK_COLUMNS)


def latest_votes(votes: DataFrame, max_rank: int = 3) -> DataFrame:
    """Last valid vote per (order_id, rank) and the number of valid votes."""
    valid = votes.filter(F.col("rank").between(1, max_rank) & F.col("vote").isNotNull())
    return valid.groupBy("order_id", "rank").agg(
        F.max_by("vote", "seq").alias("vote"), F.max("seq").alias("seq"),
        F.count(F.lit(1)).alias("n_votes"))


def latest_verdicts(log: DataFrame) -> DataFrame:
    """Latest verdict per (order id, match key of the candidate address)."""
    keyed = log.withColumn("match_key", match_key(F.col("candidate_address")))
    return keyed.groupBy(F.col("orderID").alias("order_id"), "match_key").agg(
        F.max_by("user_feedback", "seq").alias("verdict"))


def apply_feedback(labelled: DataFrame, log: DataFrame | None) -> DataFrame:
    """A yes makes the row a comp, a no removes it; unknown candidates add nothing."""
    if log is None:
        return labelled.withColumn("has_feedback", F.lit(False))
    v = latest_verdicts(log)
    joined = labelled.join(v, ["order_id", "match_key"], "left")
    return (joined.filter(~F.col("verdict").eqNullSafe(0))
            .withColumn("is_comp", F.when(F.col("verdict") == 1, F.lit(1)).otherwise(F.col("is_comp")))
            .withColumn("has_feedback", F.col("verdict").isNotNull())
            .drop("verdict"))


def feedback_records(recommendations: DataFrame, votes: DataFrame) -> DataFrame:
    """Seven-column feedback rows from the latest vote on each shown rank."""
    v = latest_votes(votes).select("order_id", "rank", "vote")
    j = recommendations.join(v, ["order_id", "rank"])
    return j.select(F.col("order_id").alias("orderID"), F.col("rank").cast("double").alias("rank"),
                    "candidate_address", "subject_address", "score",
                    F.col("is_comp").cast("double").alias("is_comp"),
                    F.col("vote").cast("int").alias("user_feedback"))
