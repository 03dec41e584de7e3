"""Jobs over loan applications: splits, folds, and evaluation of the external
bureau score (hard class, accuracy, AUC, log-loss, ranking, top-k hits)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.operators import metrics, splits
from credence.operators.ranking import global_position
from credence.sources.tables import read_table


def labelled_apps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applications with a known outcome (non-NULL label)."""
    return read_table(spark, base_dir, "credit_apps").where(F.col("label").isNotNull())


def _scored_labelled(spark, base_dir) -> DataFrame:
    return labelled_apps(spark, base_dir).where(F.col("bureau_score").isNotNull())


def holdout_split(spark: SparkSession, base_dir: str, fraction: float = 0.2, seed: int = 0) -> DataFrame:
    """Seeded, unstratified holdout flag: exactly ceil(fraction x rows) labelled applications."""
    apps = labelled_apps(spark, base_dir).select("app_id")
    return splits.holdout_flags(apps, "app_id", fraction, seed)


def kfold_assign(spark: SparkSession, base_dir: str, k: int = 4, seed: int = 2020) -> DataFrame:
    """Shuffled folds 1..k of near-equal size over labelled applications."""
    return splits.kfold(labelled_apps(spark, base_dir).select("app_id"), "app_id", k, seed)


def stratified_kfold_assign(spark: SparkSession, base_dir: str, k: int = 4, seed: int = 2020) -> DataFrame:
    """Shuffled folds 1..k keeping label proportions over labelled applications."""
    apps = labelled_apps(spark, base_dir).select("app_id", "label")
    return splits.stratified_kfold(apps, "app_id", "label", k, seed)


def predict_class(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """Hard class of the bureau score: 1 above the threshold, else 0; NULL stays NULL."""
    apps = read_table(spark, base_dir, "credit_apps")
    return apps.select("app_id", "bureau_score",
                       metrics.hard_class(F.col("bureau_score"), threshold).alias("pred_class"))


def score_accuracy(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """Accuracy of the bureau score's hard class against the observed label."""
    rows = _scored_labelled(spark, base_dir)
    return metrics.accuracy(rows, "label", metrics.hard_class(F.col("bureau_score"), threshold))


def score_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC AUC of the bureau score per application year, plus one overall row (year NULL).

    Each row is counted twice, once under its year and once under the
    overall group, so both come from the same distributed AUC pass.
    """
    rows = _scored_labelled(spark, base_dir).select(
        "label", "bureau_score",
        F.explode(F.array(F.year("apply_dt"), F.lit(None).cast("int"))).alias("year"))
    return metrics.auc_by_group(rows, "label", "bureau_score", ["year"]).drop("distinct_scores")


def score_log_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean binary log-loss of the bureau score (clipped to [1e-15, 1 - 1e-15])."""
    return metrics.log_loss(_scored_labelled(spark, base_dir), "label", "bureau_score")


def score_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applications ranked by bureau score, highest first, ties by smaller app_id; ranks 1..n."""
    apps = read_table(spark, base_dir, "credit_apps").where(F.col("bureau_score").isNotNull()) \
        .select("app_id", "bureau_score", "label")
    return global_position(apps, [F.col("bureau_score").desc(), F.col("app_id").asc()], name="rank")


def top_k_hits(spark: SparkSession, base_dir: str, k: int = 300) -> DataFrame:
    """Defaults among the k highest-scored labelled applications, and the hit ratio."""
    return metrics.top_k_summary(_scored_labelled(spark, base_dir), "label", "bureau_score", "app_id", k)


def preview_rows(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The n applications with the smallest app_id, every column as stored."""
    return read_table(spark, base_dir, "credit_apps").orderBy("app_id").limit(n)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

PREDICT_CLASS_SQL = """
SELECT app_id, bureau_score, CASE WHEN bureau_score IS NULL THEN NULL
       WHEN bureau_score > 0.5 THEN 1 ELSE 0 END AS pred_class FROM credit_apps"""

SCORE_ACCURACY_SQL = """
SELECT count(*) AS rows, count(*) FILTER (WHERE (CASE WHEN bureau_score > 0.5 THEN 1 ELSE 0 END) = label) AS correct,
       CAST(count(*) FILTER (WHERE (CASE WHEN bureau_score > 0.5 THEN 1 ELSE 0 END) = label) AS DOUBLE)
         / nullif(count(*), 0) AS accuracy
FROM credit_apps WHERE label IS NOT NULL AND bureau_score IS NOT NULL"""

SCORE_AUC_SQL = """
WITH r AS (SELECT label, bureau_score AS s, year(apply_dt) AS yr FROM credit_apps
           WHERE label IS NOT NULL AND bureau_score IS NOT NULL),
g AS (SELECT yr AS year, label, s FROM r UNION ALL SELECT NULL, label, s FROM r),
pairs AS (SELECT p.year, sum(CASE WHEN p.s > n.s THEN 1.0 WHEN p.s = n.s THEN 0.5 ELSE 0 END) AS u
          FROM g p JOIN g n ON p.year IS NOT DISTINCT FROM n.year AND p.label = 1 AND n.label = 0
          GROUP BY p.year),
c AS (SELECT year, count(*) FILTER (WHERE label = 1) AS positives,
             count(*) FILTER (WHERE label = 0) AS negatives FROM g GROUP BY year)
SELECT c.year, c.positives, c.negatives,
       CASE WHEN c.positives > 0 AND c.negatives > 0 THEN pairs.u / (c.positives * c.negatives) END AS auc
FROM c LEFT JOIN pairs ON c.year IS NOT DISTINCT FROM pairs.year"""

SCORE_LOG_LOSS_SQL = """
SELECT count(*) AS rows,
       avg(-(label * ln(least(greatest(bureau_score, 1e-15), 1 - 1e-15))
             + (1 - label) * ln(1 - least(greatest(bureau_score, 1e-15), 1 - 1e-15)))) AS log_loss
FROM credit_apps WHERE label IS NOT NULL AND bureau_score IS NOT NULL"""

SCORE_RANKING_SQL = """
SELECT app_id, bureau_score, label,
       row_number() OVER (ORDER BY bureau_score DESC, app_id ASC) AS rank
FROM credit_apps WHERE bureau_score IS NOT NULL"""

TOP_K_HITS_SQL = """
WITH r AS (SELECT label, row_number() OVER (ORDER BY bureau_score DESC, app_id) AS pos
           FROM credit_apps WHERE label IS NOT NULL AND bureau_score IS NOT NULL)
SELECT 300 AS k, count(*) FILTER (WHERE pos <= 300) AS taken,
       count(*) FILTER (WHERE pos <= 300 AND label = 1) AS hits,
       count(*) FILTER (WHERE pos <= 300 AND label = 1) / 300.0 AS hit_ratio,
       count(*) FILTER (WHERE label = 1) AS positives, count(*) AS rows
FROM r"""

PREVIEW_ROWS_SQL = """SELECT * FROM credit_apps ORDER BY app_id LIMIT 5"""
