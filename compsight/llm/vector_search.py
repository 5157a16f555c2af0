"""Exact nearest vectors by inner product, with vector approximations.

Vectors are dealt into blocks.  Within a block every component is also kept as
a coarse cell, one of ``CELLS`` ranges of its dimension.  A scan of the cells
bounds each vector's score from above and below.  Exact vectors are then read in
order of their upper bounds, until the ``k``-th best score found is beyond the
bound of all that remain.  Each block of queries meets each block of vectors in
one task, and the blocks' best results are merged per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import fresh_dir
from ..tables import read_table
from .columns import only

NEAREST = 20
CELLS = 16
QUERY_EVERY = 20
SCALE = 64
BLOCK_ROWS, BLOCK_QUERIES = 8_192, 512
_READ_ROWS = 64


class Approximations:
    """Integer vectors with the bounds of the cells that their components lie in."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        low = vectors.min(axis=0)
        span = vectors.max(axis=0) - low + 1
        cells = (self.vectors - low) * CELLS // span
        self.low = (low - (-cells * span // CELLS)).astype(np.float64)
        self.high = (low - (-(cells + 1) * span // CELLS) - 1).astype(np.float64)

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
        """Query id, vector id and score of each query's ``k`` best vectors of another id, ties to smaller ids."""
        up, down = np.maximum(queries, 0).astype(np.float64), np.minimum(queries, 0).astype(np.float64)
        most = up @ self.high.T + down @ self.low.T
        least = up @ self.low.T + down @ self.high.T
        own = self.ids == query_ids[:, None]
        most[own] = least[own] = -np.inf
        k_th = max(len(self.ids) - k, 0)
        floor = np.partition(least, k_th, axis=1)[:, k_th]
        for i, query in enumerate(queries):
            open_rows = np.flatnonzero((most[i] >= floor[i]) & (most[i] > -np.inf))
            open_rows = open_rows[np.argsort(-most[i, open_rows], kind="stable")]
            rows, scores = np.empty(0, np.int64), np.empty(0, np.int64)
            for at in range(0, len(open_rows), _READ_ROWS):
                if len(scores) == k and scores[-1] > most[i, open_rows[at]]:
                    break
                read = open_rows[at:at + _READ_ROWS]
                rows = np.concatenate((rows, read))
                scores = np.concatenate((scores, self.vectors[read] @ query))
                best = np.lexsort((self.ids[rows], -scores))[:k]
                rows, scores = rows[best], scores[best]
            for row, score in zip(rows, scores, strict=True):
                yield int(query_ids[i]), int(self.ids[row]), int(score)


def scaled(vector: Column) -> Column:
    """``floor(SCALE * x)`` of every component; NULL for vectors with a NULL or non-finite component."""
    fit = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(fit, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)))


def _blocks(vectors: DataFrame, rows: int, per_block: int, name: str) -> DataFrame:
    """Vectors gathered into blocks of about ``per_block`` rows: a block's number, ids and components."""
    blocks = -(-rows // per_block)
    return (vectors.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(max(blocks, 1))).alias(name))
            .agg(F.collect_list("vec_id").alias(f"{name}_ids"), F.flatten(F.collect_list("vector")).alias(name + "_all")))


def nearest_vectors(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = NEAREST) -> DataFrame:
    """The ``k`` best ``vectors`` for each of ``queries`` by inner product, or all if there are fewer.

    Both have ``vec_id`` and ``vector``, an array of whole numbers.  Rows with a
    NULL in either take no part.  Shorter vectors count as padded with zeros.
    A query is never compared with rows of its own id, and repeated query rows
    count once.  Scores must fit 64 bits.
    """
    known = "vec_id IS NOT NULL AND vector IS NOT NULL"
    vectors, queries = vectors.where(known), queries.where(known).dropDuplicates(["vec_id"])
    rows, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    asked, query_width = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(width or 0, query_width or 0, 1)
    fill = F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), width - F.size("vector")))
    path = fresh_dir(spark, "vector-blocks")
    _blocks(vectors.withColumn("vector", fill), rows, BLOCK_ROWS, "block").write.parquet(f"{path}/vectors")
    _blocks(queries.withColumn("vector", fill), asked, BLOCK_QUERIES, "part").write.parquet(f"{path}/queries")
    stored, asking = spark.read.parquet(f"{path}/vectors"), spark.read.parquet(f"{path}/queries")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                block = Approximations(row.block_ids, row.block_all.reshape(-1, width))
                found = block.nearest(row.part_ids, row.part_all.reshape(-1, width), k)
                yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")

    parts = -(-asked // BLOCK_QUERIES)
    tasks = max(1, parts * -(-rows // BLOCK_ROWS))
    met = (stored.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(max(parts, 1) - 1))))
           .join(asking, "part").repartition(tasks, "part", "block"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = met.mapInPandas(search, "query_id bigint, vec_id bigint, score bigint")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest neighbours among all ``embeddings`` of every twentieth of them."""
    table = only(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    vectors = table.select("vec_id", scaled(F.col("embedding")).alias("vector"))
    return nearest_vectors(spark, vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
