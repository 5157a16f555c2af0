"""Distinct labelled candidates and the training table.

A candidate is identified within its order by the address match key; the
first record per key wins, comps before listings, lower array positions
first.  The ordering window is partitioned by ``order_id`` and the match
key, a refinement of the order partitioning that pairs already have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .pairs import FEATURES


def dedup_candidates(pairs: DataFrame) -> DataFrame:
    """One pair per (order_id, match_key) with a non-empty key."""
    w = Window.partitionBy("order_id", "match_key").orderBy("role_order", "pos")
    return (pairs.filter(F.col("match_key") != "")  # a single test, as the key is computed anew for each
            .withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn"))


def label_candidates(distinct_pairs: DataFrame) -> DataFrame:
    """``is_comp`` is 1 when the kept record is a comp (comps sort first)."""
    return distinct_pairs.withColumn("is_comp", (F.col("role") == "comp").cast("int"))


def ranking_group_sizes(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_candidates"),
        F.sum("is_comp").cast("bigint").alias("n_comps"))


TRAINING_COLUMNS = ["order_id", "match_key", "candidate_address", "is_comp", "subject_address",
                    *FEATURES[:18], "distance_to_subject_km", "same_property_type", "sold_recently"]


def training_table(labelled_features: DataFrame) -> DataFrame:
    """The training columns (id, addresses, label, 18 differences, distance, 2 flags)."""
    return labelled_features.select(*TRAINING_COLUMNS)
