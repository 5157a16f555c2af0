"""Seeded splits and shuffles, and sketch estimates, checked against exact versions."""

from __future__ import annotations

from collections import Counter

from compsight.plans import training


def test_stratified_split_quota_and_stability(spark, folder):
    a = training.stratified_split(spark, folder)
    rows = a.collect()
    by_label = Counter(r["is_comp"] for r in rows)
    tests = Counter(r["is_comp"] for r in rows if r["in_test"])
    for label, n in by_label.items():
        assert tests[label] == round(0.2 * n)             # Python rounds halves to even
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = training.stratified_split(spark, folder)
        same = {(r["order_id"], r["match_key"]): r["in_test"] for r in b.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert same == {(r["order_id"], r["match_key"]): r["in_test"] for r in rows}


def test_shuffle_keeps_each_order_labels(spark, folder):
    rows = training.shuffle_labels(spark, folder).collect()
    before, after = {}, {}
    for r in rows:
        before.setdefault(r["order_id"], Counter())[r["is_comp"]] += 1
        after.setdefault(r["order_id"], Counter())[r["shuffled_is_comp"]] += 1
    assert before == after
