"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir

_MOST_ROUNDS = 100


def _to_smallest(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    return edges.join(smallest, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour, or to itself if it is smaller."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("least"))
    return _to_smallest(both.where("v > u"), smallest)


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, to the smallest of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    smallest = down.groupBy("u").agg(F.min("v").alias("least"))
    return _to_smallest(down, smallest).union(smallest.select("u", F.col("least").alias("v")))


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """The smallest node (``component``) that each ``node`` of the edges ``u``, ``v`` is connected to.

    Edges are replaced by links to ever smaller nodes until only stars are left.
    That takes a number of rounds that grows with the logarithm of the longest
    path.  Each round writes its edges to the shared folder.
    """
    path = fresh_dir(spark, "components")
    edges.where("u <> v").select("u", "v").distinct().write.parquet(f"{path}/0")
    before = None
    for step in range(1, _MOST_ROUNDS):
        now = spark.read.parquet(f"{path}/{step - 1}")
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or state[0] == 0:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before = state
        _small_star(_large_star(now)).where("u <> v").distinct().write.parquet(f"{path}/{step}")
    raise RuntimeError("the components did not settle")
