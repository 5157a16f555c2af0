"""Whitening of embeddings: uncorrelated components of variance one.

The directions come from a QR decomposition of the centred vectors, found without
ever gathering them.  Each pass over the data sums one small Gram matrix, whose
Cholesky factor makes the columns more orthogonal.  The first pass adds a small
shift to the diagonal, so that the factor exists however dependent the columns are;
two more passes remove what it spoils.  Vectors stay where they are: each pass
repeats the triangular solves for them.  The product of all factors is the R of the
decomposition, and its singular values and vectors are those of the data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir
from ..tables import read_table
from .columns import only

SCALE = 256
COMPONENTS = 4
PASSES = 3
_MERGING_TASKS = 8
# Below this share of the largest variance a component only holds rounding errors.
_NO_VARIANCE = 1e-13


@dataclass
class Whitening:
    """Components of ``n`` distinct vectors of whole numbers whose sum is ``sums``, by falling variance."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (self.n * vectors - self.sums) / self.n

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Whitened components of each vector; NaN for those without variance."""
        spread = np.where(self.variances > 0, np.sqrt(self.variances), np.nan)
        return self.centred(vectors) @ self.directions.T / spread


def scaled(vector: Column, scale: int = SCALE) -> Column:
    """``floor(scale * x)`` of every component; NULL for vectors with a NULL or non-finite component."""
    fit = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(fit, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint")))


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray | None:
    """The sum of ``part`` over all blocks of vectors; None if there are none.

    Every task adds up its own blocks, a few tasks add up theirs, and only
    those few results reach the driver.
    """
    def add(blocks: Iterator[np.ndarray]) -> Iterator[pd.DataFrame]:
        total = None
        for block in blocks:
            total = block if total is None else total + block
        if total is not None:
            yield pd.DataFrame({"part": [total]})

    def own(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return add(part(np.stack(b["vector"])).ravel() for b in batches if len(b))

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return add(p for b in batches for p in b["part"])

    schema = f"part array<{kind}>"
    rows = vectors.mapInPandas(own, schema).repartition(_MERGING_TASKS).mapInPandas(merged, schema).collect()
    return np.sum([r["part"] for r in rows], axis=0) if rows else None


def _solved(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular matrix, by substitution."""
    out = np.empty_like(rows)
    for j in range(rows.shape[1]):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def _cholesky(gram: np.ndarray, shift: bool) -> np.ndarray:
    """The upper factor of a Gram matrix, with a shift where it is asked for or needed."""
    least = 100 * len(gram) * np.finfo(float).eps * np.trace(gram)
    added = least if shift else 0.0
    while True:
        try:
            return np.linalg.cholesky(gram + added * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            added = max(least, 10 * added)


def learn_whitening(spark: SparkSession, vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn components from each distinct ``vector``, an array of whole numbers; None without any.

    All vectors must be of one length.  Components beyond the rank of the data
    have a variance of 0.
    """
    path = fresh_dir(spark, "distinct-vectors")
    vectors.select("vector").distinct().write.parquet(path)
    stored = spark.read.parquet(path)
    total = _summed(stored, lambda x: np.append(x.sum(axis=0), len(x)), "bigint")
    if total is None:
        return None
    n, sums = int(total[-1]), total[:-1]
    width = len(sums)
    found = Whitening(n, sums, np.eye(width)[:components], np.zeros(min(components, width)),
                      np.zeros(min(components, width)))
    factors: list[np.ndarray] = []

    def gram(x: np.ndarray) -> np.ndarray:
        rows = found.centred(x)
        for factor in factors:
            rows = _solved(rows, factor)
        return rows.T @ rows

    for at in range(PASSES):
        summed = _summed(stored, gram, "double").reshape(width, width)
        if not summed.any():
            return found
        factors.append(_cholesky(summed, shift=at == 0))
    composed = np.linalg.multi_dot(factors[::-1])
    _, spread, directions = np.linalg.svd(composed)
    variances = np.where(spread ** 2 > _NO_VARIANCE * spread[0] ** 2, spread ** 2 / n, 0.0)
    found.directions, found.variances = directions[:components], variances[:components]
    found.explained = found.variances / variances.sum()

    used = found.variances > 0

    def products(x: np.ndarray) -> np.ndarray:
        white = found.project(x)[:, used]
        return white.T @ white

    covariance = _summed(stored, products, "double").reshape(used.sum(), -1) / n
    found.identity_error = float(np.abs(covariance - np.eye(used.sum())).max())
    return found


def whiten(spark: SparkSession, vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened components of each ``vector`` of whole numbers, one row per input row and component.

    Shorter vectors count as padded with zeros, and rows with a NULL vector are left
    out.  Repeated vectors count once in what is learned, but each row gets its result.
    ``whitened`` is NULL for a component without variance.  ``deviation``, the sum of the
    squares of ``n`` times the vector minus the sum of all, is exact.
    """
    known = only(vectors, "vec_id", "vector").where(F.col("vector").isNotNull())
    width = known.agg(F.max(F.size("vector"))).first()[0] or 0
    filled = known.withColumn("vector", F.concat("vector", F.array_repeat(
        F.lit(0).cast("bigint"), width - F.size("vector"))))
    model = learn_whitening(spark, filled, components) if width else None
    if model is None:
        return spark.createDataFrame([], "vec_id bigint, component int, n bigint, deviation decimal(38,0), "
                                         "whitened double, explained double, identity_error double")

    @F.pandas_udf("squares bigint, along bigint, whitened array<double>")
    def placed(column: pd.Series) -> pd.DataFrame:
        x = np.stack(column) if len(column) else np.empty((0, width), np.int64)
        return pd.DataFrame({"squares": (x * x).sum(axis=1), "along": x @ model.sums,
                             "whitened": list(model.project(x))})

    def exact(number: int) -> Column:
        return F.lit(Decimal(number)).cast("decimal(38,0)")

    n, constant = model.n, sum(int(s) ** 2 for s in model.sums)
    deviation = exact(n * n) * F.col("p.squares") - exact(2 * n) * F.col("p.along") + exact(constant)
    rows = filled.select("vec_id", placed("vector").alias("p")).select(
        "vec_id", deviation.cast("decimal(38,0)").alias("deviation"),
        F.posexplode("p.whitened").alias("at", "whitened"))
    explained = F.array(*[F.lit(float(e)) for e in model.explained])
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation",
                       F.when(~F.isnan("whitened"), F.col("whitened")).alias("whitened"),
                       explained[F.col("at")].alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened components of all ``embeddings``. A deviation beyond 64 bits is NULL."""
    table = only(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return whiten(spark, table.select("vec_id", scaled(F.col("embedding")).alias("vector"))).withColumn(
        "deviation", F.col("deviation").try_cast("bigint"))
