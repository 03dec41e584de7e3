"""Nearest-neighbour jobs over loan applications: neighbours, vote, cross-validated
accuracy, and the neighbour-count search."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.operators import neighbours as N
from credence.operators.search import Choice, best_trial, tpe_minimize
from credence.operators.splits import ordered_stratified_folds
from credence.sources.tables import CREDIT_FEATURES, read_table

FEATURES = list(CREDIT_FEATURES)


def complete_apps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applications with all 20 numeric features present."""
    apps = read_table(spark, base_dir, "credit_apps")
    cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in FEATURES])
    return apps.where(cond).select("app_id", "label", *FEATURES)


def _split(spark, base_dir):
    apps = complete_apps(spark, base_dir)
    refs = apps.where(F.col("label").isNotNull())
    queries = apps.where(F.col("label").isNull()).select("app_id", *FEATURES)
    return queries, refs


def knn_neighbours(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k nearest labelled applications of every unlabelled application (raw Euclidean)."""
    queries, refs = _split(spark, base_dir)
    return N.nearest_neighbours(queries, refs, FEATURES, k, "app_id", "app_id")


def approx_knn_neighbours(spark: SparkSession, base_dir: str, k: int = 5, probe: int = 3) -> DataFrame:
    """Approximate k nearest labelled applications: each query searches only the
    ``probe`` pivot cells closest to it, so the work per query stays bounded."""
    queries, refs = _split(spark, base_dir)
    return N.nearest_neighbours(queries, refs, FEATURES, k, "app_id", "app_id", probe=probe)


def knn_classify(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Default prediction of each unlabelled application by majority vote of its k neighbours."""
    queries, refs = _split(spark, base_dir)
    nb = N.nearest_neighbours(queries, refs, FEATURES, k, "app_id", "app_id", ref_extra=["label"])
    return N.majority_vote(nb, "app_id")


def _cv_neighbours(spark, base_dir, k: int, folds: int) -> DataFrame:
    """Each labelled row's k nearest rows of other folds, with both labels."""
    rows = ordered_stratified_folds(complete_apps(spark, base_dir).where(F.col("label").isNotNull()),
                                    "app_id", "label", folds)
    nb = N.nearest_neighbours(rows, rows, FEATURES, k, "app_id", "app_id", ref_extra=["label", "fold"],
                              differ_in="fold")
    return nb.join(rows.select("app_id", "label", "fold"), "app_id")


def knn_cv_accuracy(spark: SparkSession, base_dir: str, k: int = 5, folds: int = 5) -> DataFrame:
    """Accuracy of the k-neighbour vote per unshuffled stratified fold."""
    nb = _cv_neighbours(spark, base_dir, k, folds)
    votes = N.majority_vote(nb, "app_id").join(nb.select("app_id", "label", "fold").distinct(), "app_id")
    return (votes.groupBy("fold")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("pred_label") == F.col("label")).alias("correct"))
            .withColumn("accuracy", F.col("correct") / F.col("rows")))


def cv_accuracy_by_k(spark: SparkSession, base_dir: str, max_k: int = 49, folds: int = 5) -> DataFrame:
    """Cross-validated accuracy for every k in 1..max_k from one neighbour search."""
    nb = _cv_neighbours(spark, base_dir, max_k, folds)
    per_fold = N.accuracy_by_k(nb, "app_id", "label", max_k, group="fold")
    return (per_fold.withColumn("_acc", F.col("correct") / F.col("rows"))
            .groupBy("k").agg(F.avg("_acc").alias("cv_accuracy")))


def knn_tuning(spark: SparkSession, base_dir: str, trials: int = 20, max_k: int = 49,
               seed: int = 0, startup: int = 5) -> DataFrame:
    """Adaptive search of the neighbour count k in 1..max_k by cross-validated accuracy.

    One neighbour search at k = max_k scores every smaller k (the first k
    neighbours of a row are a prefix of its first max_k), so each trial is a
    lookup in a max_k-row table; TPE proposes the trials.
    """
    table = {r["k"]: r["cv_accuracy"] for r in cv_accuracy_by_k(spark, base_dir, max_k).collect()}
    history = tpe_minimize(lambda ps: [-table[p["k"]] for p in ps],
                           [Choice("k", tuple(range(1, max_k + 1)))], trials, seed=seed, startup=startup)
    best = best_trial(history)["trial"]
    rows = [(h["trial"], int(h["params"]["k"]), float(-h["loss"]), h["trial"] == best) for h in history]
    return spark.createDataFrame(rows, "trial int, k int, cv_accuracy double, best boolean")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), brute force over all pairs.

_COMPLETE = "SELECT * FROM credit_apps WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in FEATURES)
_DIST = "sqrt(" + " + ".join(f"(q.{c} - r.{c}) * (q.{c} - r.{c})" for c in FEATURES) + ")"

KNN_NEIGHBOURS_SQL = f"""
WITH a AS ({_COMPLETE}),
p AS (SELECT q.app_id, r.app_id neighbour_id, {_DIST} distance,
             row_number() OVER (PARTITION BY q.app_id ORDER BY {_DIST}, r.app_id) nbr_rank
      FROM a q JOIN a r ON q.label IS NULL AND r.label IS NOT NULL)
SELECT app_id, CAST(nbr_rank AS INT) nbr_rank, neighbour_id, distance FROM p WHERE nbr_rank <= 5"""

KNN_CLASSIFY_SQL = f"""
WITH a AS ({_COMPLETE}),
p AS (SELECT q.app_id, r.label,
             row_number() OVER (PARTITION BY q.app_id ORDER BY {_DIST}, r.app_id) nbr_rank
      FROM a q JOIN a r ON q.label IS NULL AND r.label IS NOT NULL)
SELECT app_id, CAST(count(*) FILTER (WHERE label = 1) AS INT) votes_1,
       CAST(count(*) FILTER (WHERE label = 1) * 2 > count(*) AS INT) pred_label
FROM p WHERE nbr_rank <= 5 GROUP BY app_id"""

KNN_CV_ACCURACY_SQL = f"""
WITH a AS (SELECT *, (row_number() OVER (PARTITION BY label ORDER BY app_id) - 1) % 5 fold
           FROM ({_COMPLETE}) WHERE label IS NOT NULL),
p AS (SELECT q.app_id, q.label truth, q.fold, r.label,
             row_number() OVER (PARTITION BY q.app_id ORDER BY {_DIST}, r.app_id) nbr_rank
      FROM a q JOIN a r ON q.fold <> r.fold),
v AS (SELECT app_id, any_value(truth) truth, any_value(fold) fold,
             CAST(count(*) FILTER (WHERE label = 1) * 2 > count(*) AS INT) pred
      FROM p WHERE nbr_rank <= 5 GROUP BY app_id)
SELECT CAST(fold AS INT) fold, count(*) rows, count(*) FILTER (WHERE pred = truth) correct,
       count(*) FILTER (WHERE pred = truth) / count(*) accuracy
FROM v GROUP BY fold"""
