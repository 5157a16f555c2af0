"""The pairwise ranker learns, round-trips through storage, and trains folds together."""

from __future__ import annotations

import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from compsight.operators.labels import training_table
from compsight.operators.pairs import FEATURES, MODEL_FEATURES
from compsight.operators import ranking
from compsight.operators.ranking import PairwiseRanker, RankerModel, RankerParams, pair_gradients
from compsight.plans.recommend import precision_from_ranks, rank_by_score
from compsight.plans.training import training_rows


def _table(spark, folder):
    t = training_table(training_rows(spark, folder)).withColumn("role_order", F.lit(0)).withColumn(
        "pos", F.xxhash64("match_key"))
    path = tempfile.mkdtemp(prefix="ranker-test-", dir="/tmp") + "/t"
    t.write.parquet(path)
    return spark.read.parquet(path)


def _pairwise_loss(scored) -> float:
    pdf = scored.select("order_id", "is_comp", "score").toPandas()
    loss = 0.0
    for _, g in pdf.groupby("order_id"):
        pos = g[g.is_comp == 1].score.to_numpy()
        neg = g[g.is_comp == 0].score.to_numpy()
        loss += float(np.log1p(np.exp(neg[None, :] - pos[:, None])).sum())
    return loss


def test_ranker_learns_and_round_trips(spark, small_folder):
    t = _table(spark, small_folder)
    params = RankerParams(n_rounds=4, max_depth=3, checkpoint_every=2)
    model = PairwiseRanker(FEATURES, params=params).fit(t)
    scored = model.transform(t)
    zero = t.withColumn("score", F.lit(0.0))
    assert _pairwise_loss(scored) < _pairwise_loss(zero)
    folder = tempfile.mkdtemp(prefix="ranker-model-", dir="/tmp") + "/m"
    model.save(spark, folder)
    both = RankerModel.load(spark, folder).transform(scored, output="reloaded")
    assert both.filter(F.col("reloaded") != F.col("score")).count() == 0
    # Most of each order's top three are comps.
    p = {r["k"]: r["precision"] for r in precision_from_ranks(rank_by_score(scored)).collect()}
    assert p[3] > 0.5


def test_fold_models_are_trained_together(spark, small_folder):
    t = _table(spark, small_folder).withColumn("fold", F.pmod(F.xxhash64("order_id"), F.lit(3)).cast("int"))
    params = RankerParams(n_rounds=2, max_depth=2)
    models = PairwiseRanker(FEATURES, params=params).fit_folds(t, "fold", 3)
    assert len(models) == 3 and all(len(m.trees) == 2 for m in models)
    held = [rank_by_score(m.transform(t.filter(F.col("fold") == f))).count() for f, m in enumerate(models)]
    assert sum(held) == t.count()


@pytest.mark.parametrize("pairs_at_once", [1, 7, 1000])
def test_gradients_match_all_pairs(monkeypatch, pairs_at_once):
    monkeypatch.setattr(ranking, "_PAIRS_AT_ONCE", pairs_at_once)
    r = np.random.default_rng(pairs_at_once)
    for _ in range(50):
        sizes = r.integers(1, 9, size=r.integers(1, 6))
        starts, n = np.cumsum(sizes) - sizes, sizes.sum()
        scores, labels = r.normal(size=n) * 3, r.integers(-1, 2, size=n)
        want = np.zeros((2, n))
        for first, size in zip(starts, sizes):
            for i in range(first, first + size):
                for j in range(first, first + size):
                    if labels[i] == 1 and labels[j] == 0:
                        wrong = 1 / (1 + np.exp(scores[i] - scores[j]))
                        want[:, i] += -wrong, wrong * (1 - wrong)
                        want[:, j] += wrong, wrong * (1 - wrong)
        assert np.allclose(pair_gradients(scores, labels, starts), want)


def test_values_fall_into_bins():
    values = np.array([[np.nan, -1.0], [1.0, 0.0], [1.5, np.nan], [9.0, 7.0]])
    assert ranking.binned(values, [[1.0, 2.0], []]).tolist() == [[0, 1], [2, 1], [2, 0], [3, 1]]


def test_histograms_match_a_plain_sum():
    rng = np.random.default_rng(3)
    bins, node, gradients = rng.integers(0, 5, (60, 3)).astype(np.uint8), rng.integers(0, 4, 60), rng.normal(size=(2, 60))
    found = ranking.node_histograms(bins, gradients, node, 4, 5)
    for n, f, b in np.ndindex(4, 3, 5):
        assert np.allclose(found[:, n, f, b], gradients[:, (node == n) & (bins[:, f] == b)].sum(axis=1))


def test_blocks_hold_whole_orders(monkeypatch):
    monkeypatch.setattr(ranking, "BLOCK_ROWS", 10)
    orders = [name for name, n in (("a", 3), ("b", 25), ("c", 4), ("d", 9), ("e", 1)) for _ in range(n)]
    batches = [pd.DataFrame({"o": orders[i:i + 4], "i": range(i, min(i + 4, len(orders)))}) for i in range(0, 42, 4)]
    blocks = list(ranking._whole_orders(iter(batches), "o"))
    assert [i for b in blocks for i in b["i"]] == list(range(42)) and len(blocks) >= 2
    assert sum(b["o"].nunique() for b in blocks) == 5


def preferences(spark, orders: int):
    """Made-up orders of eight candidates each, of which the two with the smallest feature are comps."""
    r = np.random.default_rng(8)
    rows = []
    for o in range(orders):
        x = r.normal(size=8)
        rows += [(f"o{o}", f"k{i}", 0, i, int(x[i] <= sorted(x)[1]), float(x[i])) for i in range(8)]
    table = spark.createDataFrame(
        rows, "order_id string, match_key string, role_order int, pos int, is_comp int, x double")
    return table.withColumns({f: F.col("x") if i == 3 else F.lit(None).cast("double")
                              for i, f in enumerate(MODEL_FEATURES)}).drop("x")


def test_a_model_does_not_depend_on_how_rows_are_dealt(spark, monkeypatch):
    table, trees = preferences(spark, 150).cache(), []
    for most in (10_000, 300):
        monkeypatch.setattr(ranking, "_TASK_ROWS", (10_000, most))
        monkeypatch.setattr(ranking, "BLOCK_ROWS", most // 5)
        trees.append(PairwiseRanker(MODEL_FEATURES, params=RankerParams(n_rounds=6, checkpoint_every=4)).fit(table).trees)
    assert trees[0] == trees[1] and len(trees[0]) == 6


def test_scores_follow_any_number_of_thresholds():
    features, cuts = [f"f{i}" for i in range(300)], np.arange(300) / 4
    trees = [{"feature": [0, -1, -1], "threshold": [float(c), 0.0, 0.0], "default_left": [i % 2 == 0, True, True],
              "value": [0.0, 1.0, 0.0]} for i, c in enumerate(cuts)]
    model = RankerModel(features, trees)
    x = np.full((4, 300), np.nan)
    x[:3, 0] = -np.inf, 10.0, np.inf
    assert model.predict_numpy(x).tolist() == [300, 259, 0, 150]
    assert model.thresholds()[:2] == [cuts.tolist(), []]
