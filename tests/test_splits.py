"""Holdout and fold assignment: exact sizes, balance and repeatability."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from credence.operators import splits
from credence.plans import scoring


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_holdout_size_and_repeatability(spark, mid_dir):
    apps = scoring.labelled_apps(spark, mid_dir).select("app_id")
    n = apps.count()
    a = scoring.holdout_split(spark, mid_dir)
    assert a.count() == n
    assert a.where("is_holdout").count() == math.ceil(0.2 * n)
    b = splits.holdout_flags(apps.repartition(3).orderBy(F.rand(7)), "app_id", 0.2, 0)
    assert _rows(a, "app_id", "is_holdout") == _rows(b, "app_id", "is_holdout")
    c = scoring.holdout_split(spark, mid_dir, seed=1)
    assert _rows(a, "app_id", "is_holdout") != _rows(c, "app_id", "is_holdout")


def test_kfold_sizes_differ_by_at_most_one(spark, mid_dir):
    folds = scoring.kfold_assign(spark, mid_dir)
    sizes = Counter(r["fold"] for r in folds.collect())
    assert set(sizes) == {1, 2, 3, 4}
    assert max(sizes.values()) - min(sizes.values()) <= 1
    again = splits.kfold(scoring.labelled_apps(spark, mid_dir).select("app_id").repartition(5), "app_id")
    assert _rows(folds, "app_id", "fold") == _rows(again, "app_id", "fold")


def test_stratified_folds_keep_label_balance(spark, odd_dir):
    folds = scoring.stratified_kfold_assign(spark, odd_dir)
    per = Counter((r["label"], r["fold"]) for r in folds.collect())
    for label in (0, 1):
        sizes = [per[(label, f)] for f in range(1, 5)]
        assert max(sizes) - min(sizes) <= 1


def test_ordered_stratified_folds_follow_id_order(spark):
    # Made-up rows: ids 1..12, labels alternate in blocks.
    rows = [(i, i % 3 == 0) for i in range(1, 13)]
    df = spark.createDataFrame(rows, "id long, flag boolean").withColumn("label", F.col("flag").cast("int"))
    got = {r["id"]: r["fold"] for r in splits.ordered_stratified_folds(df, "id", "label", 5).collect()}
    for label in (0, 1):
        ids = sorted(i for i, f in rows if int(f) == label)
        assert [got[i] for i in ids] == [p % 5 for p in range(len(ids))]
