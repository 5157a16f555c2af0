"""Pairwise boosted-tree ranker trained with Spark aggregations.

Objective.  Within each order, every (comp, non-comp) pair contributes
``log(1 + exp(s_neg - s_pos))`` to the loss, the pairwise logistic loss.  All
pairs count; none is sampled.

Rows are binned once (quantile bins, NULL has its own) and packed into blocks of
whole orders: one record holds some ten thousand candidates as arrays.
An order's candidates all come from one appraisal, so an order always fits.

Trees.  Each tree grows level by level.  A pass over the blocks sums gradients by
node, feature and bin; every task adds up its own blocks, so what reaches the
driver is bounded by ``2**depth * features * bins``, never by the data.  The driver
picks each node's split and the side NULLs take, as in gradient boosting with
second-order leaves ``-rate * G / (H + lambda)``.  Gradients are rounded to a unit
in which their sums are exact, so a model doesn't depend on how rows were dealt.

Several models can be grown in the same passes, one per label column.  That is how
folds, and a control with shuffled labels, train in the time of one model.

Fault tolerance.  The blocks of a round are kept and, every ``checkpoint_every``
rounds, checkpointed to the session's checkpoint folder, so lineage stays short and a
lost executor recomputes little.
"""

from __future__ import annotations

import json
import math
import pickle
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir


@dataclass
class RankerParams:
    learning_rate: float = 0.1
    max_depth: int = 6
    n_rounds: int = 100
    n_bins: int = 32
    reg_lambda: float = 1.0
    min_child_weight: float = 1e-3
    min_gain: float = 1e-9
    checkpoint_every: int = 10
    quantile_accuracy: int = 10_000


@dataclass
class RankerModel:
    """A trained ensemble.

    Trees are stored as arrays over heap-ordered nodes (children of node
    ``i`` are ``2i+1`` and ``2i+2``): ``feature`` (-1 for a leaf),
    ``threshold`` (go left when ``x < threshold``), ``default_left`` (side
    for NULL) and ``value`` (leaf output, already scaled by the rate).
    """
    features: list[str]
    trees: list[dict] = field(default_factory=list)
    base_score: float = 0.0
    params: dict = field(default_factory=dict)

    # ---- storage -------------------------------------------------------
    def to_node_table(self, spark) -> DataFrame:
        rows = []
        for t, tree in enumerate(self.trees):
            for n in range(len(tree["feature"])):
                if tree["feature"][n] == -2:
                    continue
                rows.append((t, n, int(tree["feature"][n]), float(tree["threshold"][n]),
                             bool(tree["default_left"][n]), float(tree["value"][n])))
        schema = "tree int, node int, feature int, threshold double, default_left boolean, value double"
        return spark.createDataFrame(rows, schema)

    def save(self, spark, folder: str) -> None:
        """Write the node table and the metadata as Parquet under ``folder``."""
        self.to_node_table(spark).write.mode("overwrite").parquet(f"{folder}/nodes")
        meta = json.dumps({"features": self.features, "base_score": self.base_score,
                           "params": self.params, "n_trees": len(self.trees)})
        spark.createDataFrame([(meta,)], "meta string").write.mode("overwrite").parquet(f"{folder}/meta")

    @classmethod
    def load(cls, spark, folder: str) -> "RankerModel":
        meta = json.loads(spark.read.parquet(f"{folder}/meta").first()["meta"])
        nodes = spark.read.parquet(f"{folder}/nodes").toPandas()
        depth = meta["params"].get("max_depth", 6)
        size = 2 ** (depth + 1) - 1
        trees = []
        for t in range(meta["n_trees"]):
            tree = _empty_tree(size)
            part = nodes[nodes["tree"] == t]
            for r in part.itertuples():
                tree["feature"][r.node] = r.feature
                tree["threshold"][r.node] = r.threshold
                tree["default_left"][r.node] = r.default_left
                tree["value"][r.node] = r.value
            trees.append(tree)
        return cls(meta["features"], trees, meta["base_score"], meta["params"])

    # ---- scoring -------------------------------------------------------
    def thresholds(self) -> list[list[float]]:
        """The ascending distinct thresholds of each feature."""
        found: list[set] = [set() for _ in self.features]
        for tree in self.trees:
            for f, threshold in zip(tree["feature"], tree["threshold"], strict=True):
                if f >= 0:
                    found[f].add(float(threshold))
        return [sorted(s) for s in found]

    def predict_numpy(self, x: np.ndarray) -> np.ndarray:
        """Scores of a float matrix (NaN = missing), rows by features.

        Values are compared with all thresholds once; trees are then walked by bin.
        """
        cuts = self.thresholds()
        width = max(map(len, cuts), default=0) + 2
        bins = np.ascontiguousarray(binned(x, cuts).T)
        out = np.full(x.shape[0], self.base_score, dtype=np.float64)
        for tree in self.trees:
            split = [bisect_left(cuts[f], t) + 1 if f >= 0 else 0
                     for f, t in zip(tree["feature"], tree["threshold"], strict=True)]
            depth = (len(split) + 1).bit_length() - 2
            out += np.asarray(tree["value"])[_route(bins, tree | {"split_bin": split}, depth, width)]
        return out

    def transform(self, df: DataFrame, output: str = "score") -> DataFrame:
        """Add the model score, found in Arrow batches on executors. Only the features leave the JVM."""
        @F.pandas_udf("double")
        def score(values: pd.DataFrame) -> pd.Series:
            return pd.Series(self.predict_numpy(values.to_numpy(np.float64)))

        return df.withColumn(output, score(feature_values(self.features)))


def feature_values(features: list[str]) -> Column:
    """The features as one struct of doubles, which vectorised functions get as a frame with NaN for NULL."""
    return F.struct(*[F.col(f).cast("double").alias(f) for f in features])


def _empty_tree(size: int) -> dict:
    return {"feature": [-2] * size, "threshold": [0.0] * size,
            "default_left": [True] * size, "value": [0.0] * size}


BLOCK_ROWS = 131_072
# A task has at least, and on large tables at most, so many rows.
_TASK_ROWS = (16_384, 4_000_000)
# Pairs are weighed in portions that fit a processor's cache.
_PAIRS_AT_ONCE = 32_768
# Up to so many tasks send their histograms straight to the driver; more are added up by a few tasks first.
_DIRECT_TASKS = 64
# Blocks are kept as they are, in memory or else on disk; compressing them takes longer than moving them.
_HELD = StorageLevel(True, True, False, True)


def binned(values: np.ndarray, cuts: list[list[float]]) -> np.ndarray:
    """Number of each value's bin from 1, or 0 if it is missing. Each column has its own ascending cuts."""
    columns = [np.where(np.isnan(x), 0, np.searchsorted(c, x, side="right") + 1) for x, c in zip(values.T, cuts, strict=True)]
    return np.stack(columns, axis=1).astype(np.min_scalar_type(max(map(len, cuts)) + 1))


def pair_gradients(scores: np.ndarray, labels: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Gradient and Hessian of the pairwise logistic loss for every row, as two rows of an array.

    ``starts`` holds the first row of each order, in ascending order.  Rows are comps
    (label 1), non-comps (0), or take no part (any other label).  Each step pairs all
    rows of an order's larger side with one row of its smaller side, for all orders at
    once, so that memory follows the rows and not the pairs.
    """
    out = np.zeros((2, len(scores)))
    order = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(scores)))
    sides = [np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)]
    sizes = [np.bincount(order[side], minlength=len(starts)) for side in sides]
    for small, sign in ((0, 1), (1, -1)):
        few, n_few = sides[small], sizes[small]
        first = np.cumsum(n_few) - n_few
        steps = np.where(n_few < sizes[1 - small] + (small == 0), n_few, 0)  # orders of two equal sides are paired once
        many, step = sides[1 - small], 0
        while len(many := many[steps[order[many]] > step]):
            for at in range(0, len(many), _PAIRS_AT_ONCE):
                rows = many[at:at + _PAIRS_AT_ONCE]
                its = order[rows]
                begins = np.flatnonzero(np.diff(its, prepend=-1))
                partner = few[first[its] + step]
                wrong = 1 / (1 + np.exp(np.clip(sign * (scores[partner] - scores[rows]), -500, 500)))
                for i, part in enumerate((sign * wrong, wrong * (1 - wrong))):
                    out[i, rows] += part
                    out[i, partner[begins]] += np.add.reduceat(part, begins) * (-1 if i == 0 else 1)
            step += 1
    return out


class _Block(NamedTuple):
    """Candidates of whole orders: bins by feature and row; labels, scores and gradients by model and row.

    Between tasks blocks travel as plain tuples.
    """

    starts: np.ndarray
    bins: np.ndarray
    labels: np.ndarray
    scores: np.ndarray
    gradients: np.ndarray | None = None

    def pairs(self) -> int:
        """Number of pairs of a comp and a non-comp, in the model that has most."""
        comps, others = (np.add.reduceat(self.labels == y, self.starts, axis=1, dtype=np.int64) for y in (1, 0))
        return int((comps * others).sum(axis=1).max())

    def advanced(self, trees: list[dict], depth: int, grain: float) -> tuple:
        """The block with what the newest ``trees`` say added to the scores, and with gradients in whole ``grain``."""
        scores = self.scores
        if trees:
            scores = scores + np.stack([np.asarray(t["value"])[_route(self.bins, t, depth)] for t in trees])
        gradients = np.stack([pair_gradients(s, y, self.starts) for s, y in zip(scores, self.labels, strict=True)])
        return self.starts, self.bins, self.labels, scores, (np.rint(gradients / grain) * grain).astype(np.float32)


def _whole_orders(batches: Iterator[pd.DataFrame], group: str) -> Iterator[pd.DataFrame]:
    """Regroup batches of rows sorted by ``group`` so that no order is split between two of them."""
    held, rows, wanted = [], 0, BLOCK_ROWS
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows < wanted:
            continue
        table = pd.concat(held, ignore_index=True)
        last = int(np.flatnonzero(_begins(table[group]))[-1])
        if last:
            yield table[:last]
        held, rows = [table[last:]], len(table) - last
        wanted = max(BLOCK_ROWS, 2 * rows)
    if rows:
        yield pd.concat(held, ignore_index=True)


def _begins(groups: pd.Series) -> np.ndarray:
    """Which rows begin a new group; rows without a group are each on their own."""
    return (groups != groups.shift()).to_numpy()


def _route(bins: np.ndarray, tree: dict, depth: int, width: int = 256) -> np.ndarray:
    """Node that each row reaches after ``depth`` levels of a tree. ``bins`` are by feature and row, below ``width``."""
    feature, split, missing_left = (np.asarray(tree[k]) for k in ("feature", "split_bin", "default_left"))
    nodes, value = np.arange(len(feature))[:, None], np.arange(width)
    left = np.where(value == 0, missing_left[:, None], value <= split[:, None])
    following = np.where(feature[:, None] >= 0, 2 * nodes + 2 - left, nodes).ravel()
    n = bins.shape[1]
    column, rows, flat = np.maximum(feature, 0) * n, np.arange(n), bins.ravel()
    node = np.zeros(n, np.int64)
    for _ in range(depth):
        node = following[node * width + flat[column[node] + rows]]
    return node


def node_histograms(bins: np.ndarray, gradients: np.ndarray, node: np.ndarray, nodes: int, width: int) -> np.ndarray:
    """Sums of both rows of ``gradients`` by node, feature and bin.

    Where rows outnumber the cells of two features together, two are summed in one
    pass and told apart afterwards.
    """
    n_features = bins.shape[1]
    out = np.empty((len(gradients), nodes, n_features, width))
    columns = np.ascontiguousarray(bins.T)
    at_once = 2 if len(node) > nodes * width ** 2 else 1
    for f in range(0, n_features, at_once):
        together = columns[f:f + at_once]
        cell = node
        for column in together:
            cell = cell * width + column
        shape = (nodes, *[width] * len(together))
        for i, weights in enumerate(gradients):
            sums = np.bincount(cell, weights, math.prod(shape)).reshape(shape)
            if len(together) == 1:
                out[i, :, f] = sums
            else:
                out[i, :, f], out[i, :, f + 1] = sums.sum(axis=2), sums.sum(axis=1)
    return out


def _best_splits(g: np.ndarray, h: np.ndarray, n_bins: list[int], params: RankerParams) -> list[tuple | None]:
    """Per node the best split: feature, last bin that goes left, side of missing values, and both sides' sums.

    ``g`` and ``h`` are histograms by node, feature and bin.  Bin 0 holds missing
    values and is tried on both sides of every split.  None: no split gains enough.
    """
    total_g, total_h = (x[:, :1].sum(axis=2, keepdims=True) for x in (g, h))
    left_g, left_h = (np.cumsum(x[:, :, 1:], axis=2)[:, :, :-1] for x in (g, h))
    inside = np.arange(1, g.shape[2] - 1) < np.asarray(n_bins)[:, None]
    best: list[tuple | None] = [None] * len(g)
    gains = np.full(len(g), params.min_gain)
    for missing_left in (True, False):
        lg, lh = (x + miss[:, :, :1] * missing_left for x, miss in ((left_g, g), (left_h, h)))
        rg, rh = total_g - lg, total_h - lh
        usable = inside & (lh >= params.min_child_weight) & (rh >= params.min_child_weight)
        lam = params.reg_lambda
        gain = np.where(usable, lg ** 2 / (lh + lam) + rg ** 2 / (rh + lam) - total_g ** 2 / (total_h + lam), -np.inf)
        for node, flat in enumerate(gain.reshape(len(g), -1)):
            top = int(flat.argmax()) if flat.size else 0
            if flat.size and flat[top] > gains[node]:
                gains[node] = flat[top]
                f, k = divmod(top, gain.shape[2])
                best[node] = (f, k + 1, missing_left, *(float(x[node, f, k]) for x in (lg, lh, rg, rh)))
    return best


def _sibling(node: int) -> int:
    return node + 1 if node % 2 else node - 1


def _lighter(nodes: dict[int, tuple], node: int) -> bool:
    """Whether a node has the smaller Hessian of two siblings; the left one if both are equal."""
    own, other = nodes[node][1], nodes[_sibling(node)][1]
    return own < other or (own == other and node % 2 == 1)


def _advance(trees: list[dict], depth: int, grain: float) -> Callable[[tuple], tuple]:
    return lambda block: _Block(*block).advanced(trees, depth, grain)


def _histograms(blocks: RDD, trees: list[dict], wanted: list[list[int]], depth: int, width: int) -> list[np.ndarray]:
    """Per model: sums of gradients and Hessians by ``wanted`` node of level ``depth``, feature and bin."""
    def of_block(block: _Block) -> list[np.ndarray]:
        out = []
        for tree, nodes, gradients in zip(trees, wanted, block.gradients, strict=True):
            place = np.full(len(tree["feature"]), -1)
            place[nodes] = np.arange(len(nodes))
            node = place[_route(block.bins, tree, depth)]
            used = np.flatnonzero((node >= 0) & (gradients[1] > 0))
            sums = node_histograms(block.bins[:, used].T, gradients[:, used], node[used], len(nodes), width)
            out.append(sums.swapaxes(0, 1))
        return out

    def added(a: list[np.ndarray], b: list[np.ndarray]) -> list[np.ndarray]:
        return [x + y for x, y in zip(a, b, strict=True)]

    def of_task(task: Iterator[tuple]) -> Iterator[list[np.ndarray]]:
        sums = [of_block(_Block(*block)) for block in task]
        return iter([reduce(added, sums)] if sums else [])

    parts = blocks.mapPartitions(of_task)
    if blocks.getNumPartitions() > _DIRECT_TASKS:
        return parts.treeReduce(added)
    return reduce(added, parts.collect())


class PairwiseRanker:
    """Estimator: ``fit(df)`` returns a :class:`RankerModel`.

    ``df`` needs ``group_col``, ``label_col`` (1 for a comp, 0 otherwise)
    and the feature columns; NULL or NaN features are missing values.
    """

    def __init__(self, features: list[str], label_col: str = "is_comp", group_col: str = "order_id",
                 params: RankerParams | None = None):
        self.features = list(features)
        self.label_col = label_col
        self.group_col = group_col
        self.params = params or RankerParams()

    def _cuts(self, df: DataFrame) -> list[list[float]]:
        p = self.params
        probs = [i / p.n_bins for i in range(1, p.n_bins)]
        aggs = [F.percentile_approx(F.when(~F.isnan(F.col(f).cast("double")), F.col(f).cast("double")),
                                    probs, p.quantile_accuracy).alias(f"q{i}")
                for i, f in enumerate(self.features)]
        row = df.agg(*aggs).first()
        cuts = []
        for i in range(len(self.features)):
            qs = row[f"q{i}"] or []
            cuts.append(sorted({float(v) for v in qs if v is not None and not math.isnan(v)}))
        return cuts

    def fit(self, df: DataFrame) -> RankerModel:
        """Train one model on all rows of ``df``."""
        return self.fit_labels(df, [self.label_col])[0]

    def fit_folds(self, df: DataFrame, fold_col: str, n_folds: int) -> list[RankerModel]:
        """Train ``n_folds`` models at once; model ``m`` learns from the rows whose ``fold_col`` is not ``m``."""
        labels = {f"_label{m}": F.when(F.col(fold_col) != m, F.col(self.label_col)) for m in range(n_folds)}
        return self.fit_labels(df.withColumns(labels), list(labels))

    def fit_labels(self, df: DataFrame, label_cols: list[str]) -> list[RankerModel]:
        """Train one model per label column at once, each on the rows whose label is not NULL.

        ``df`` is read twice, so it should be a stored table.
        """
        p = self.params
        checkpoint_dir(df.sparkSession)
        cuts = self._cuts(df)
        packed = self._blocks(df, label_cols, cuts).persist(_HELD)
        # Sums of so many gradients, each of 1 at most per pair, fit a double's 52 bits in this unit.
        grain = 2.0 ** (math.ceil(math.log2(2 * packed.map(lambda block: _Block(*block).pairs()).sum() + 1)) - 52)
        models = [RankerModel(self.features, [], 0.0, {**p.__dict__}) for _ in label_cols]
        blocks, trees = packed, []
        for done in range(p.n_rounds):
            before, blocks = blocks, blocks.map(_advance(trees, p.max_depth, grain)).persist(_HELD)
            if done and done % p.checkpoint_every == 0:
                blocks.checkpoint()
            trees = self._grow(blocks, cuts, len(models))
            before.unpersist()
            for model, tree in zip(models, trees, strict=True):
                model.trees.append({k: v for k, v in tree.items() if k != "split_bin"})
        blocks.unpersist()
        return models

    def _blocks(self, df: DataFrame, label_cols: list[str], cuts: list[list[float]]) -> RDD:
        """Binned rows packed into blocks of whole orders."""
        least, most = _TASK_ROWS
        n_rows = df.count()
        tasks = max(1, min(df.sparkSession.sparkContext.defaultParallelism, n_rows // least), -(-n_rows // most))
        values = [f"x{i}" for i in range(len(cuts))]
        labels = [f"l{i}" for i in range(len(label_cols))]
        rows = df.select(F.col(self.group_col).alias("group"),
                         *[F.coalesce(F.col(c).cast("int"), F.lit(-1)).alias(a) for c, a in zip(label_cols, labels)],
                         *[F.col(f).cast("double").alias(x) for f, x in zip(self.features, values)])

        def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for table in _whole_orders(batches, "group"):
                block = _Block(np.flatnonzero(_begins(table["group"])).astype(np.int32),
                               np.ascontiguousarray(binned(table[values].to_numpy(np.float64), cuts).T),
                               table[labels].to_numpy(np.int8).T, np.zeros((len(labels), len(table))))
                yield pd.DataFrame({"block": [pickle.dumps(tuple(block))]})

        packed = rows.repartition(tasks, "group").sortWithinPartitions("group").mapInPandas(pack, "block binary")
        return packed.rdd.map(lambda r: pickle.loads(r.block))

    def _grow(self, blocks: RDD, cuts: list[list[float]], n_models: int) -> list[dict]:
        """One tree per model, from the gradients in ``blocks``.

        Of two sibling nodes only the lighter is summed; the other is what remains of their parent.
        """
        p = self.params
        n_bins = [len(c) + 1 for c in cuts]
        size = 2 ** (p.max_depth + 1) - 1
        trees = [_empty_tree(size) | {"split_bin": [0] * size} for _ in range(n_models)]
        growing: list[dict] = [{0: None} for _ in trees]  # node: its sums, which its parent's split gave
        known: list[dict] = [{} for _ in trees]           # node of the level above: its histograms
        for depth in range(p.max_depth):
            if not any(growing):
                break
            wanted = [[n for n in nodes if n == 0 or _lighter(nodes, n)] for nodes in growing]
            found = _histograms(blocks, trees, wanted, depth, max(n_bins) + 1)
            for m, (tree, open_nodes) in enumerate(zip(trees, growing, strict=True)):
                level = dict(zip(wanted[m], found[m]))
                level |= {_sibling(n): known[m][(n - 1) // 2] - sums for n, sums in level.items() if n}
                known[m] = level
                if not level:
                    continue
                g, h = np.stack([level[n] for n in open_nodes], axis=1)
                for at, (node, split) in enumerate(zip(list(open_nodes), _best_splits(g, h, n_bins, p), strict=True)):
                    sums = open_nodes.pop(node)
                    if split is None:
                        self._end(tree, node, *(sums or (g[at, 0].sum(), h[at, 0].sum())))
                        continue
                    f, last, missing_left, *sides = split
                    tree["feature"][node], tree["split_bin"][node] = f, last
                    tree["threshold"][node], tree["default_left"][node] = cuts[f][last - 1], missing_left
                    open_nodes |= {2 * node + 1: tuple(sides[:2]), 2 * node + 2: tuple(sides[2:])}
        for tree, open_nodes in zip(trees, growing, strict=True):
            for node, sums in open_nodes.items():
                self._end(tree, node, *(sums or (0.0, 0.0)))
        return trees

    def _end(self, tree: dict, node: int, g: float, h: float) -> None:
        tree["feature"][node] = -1
        tree["value"][node] = float(-self.params.learning_rate * g / (h + self.params.reg_lambda))


def linear_model_scores(df: DataFrame, weights: dict[str, float], output: str = "score") -> DataFrame:
    """Score with a linear model; a NULL feature contributes 0."""
    total = sum((F.coalesce(F.col(f).cast("double"), F.lit(0.0)) * float(w) for f, w in weights.items()), F.lit(0.0))
    return df.withColumn(output, total)
