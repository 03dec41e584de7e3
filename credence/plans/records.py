"""Record-level jobs over cohorts, labels and current repayment records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.functions.columns import as_date, order_key, time_literal
from credence.operators.cohort import CohortError, cohort_for, cohort_summary, restrict_to_cohort
from credence.operators.features import BROADCAST_COHORT_LIMIT, add_unpaid
from credence.plans.common import DEFAULT_SNAPSHOT, check_cohorts, current_repayments
from credence.sources.tables import read_table


def _require_snapshot(sample_custs: DataFrame, snapshot) -> None:
    """Fail when the snapshot has no cohort rows (a pushed-down probe of one row)."""
    if not cohort_for(sample_custs, snapshot).limit(1).collect():
        raise CohortError(f"no cohort rows for snapshot {snapshot}")


def cohort_validation(spark: SparkSession, base_dir: str, snapshot: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Rows, distinct customers and repeated rows per snapshot date of the cohorts.

    Fails when the requested snapshot has no cohort rows.
    """
    custs = read_table(spark, base_dir, "sample_custs")
    _require_snapshot(custs, as_date(snapshot))
    return cohort_summary(custs).select("prt_dt", "row_count", "customer_count", "repeated_rows")


def snapshot_spine(spark: SparkSession, base_dir: str, snapshot: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Distinct customers of one snapshot's cohort with prt_dt, the feature-join spine."""
    d = as_date(snapshot)
    custs = read_table(spark, base_dir, "sample_custs")
    _require_snapshot(custs, d)
    return cohort_for(custs, d).select("cust_id").distinct().select("cust_id", F.lit(d).alias("prt_dt"))


def cohort_events(spark: SparkSession, base_dir: str, snapshot: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Current repayment records of one snapshot's cohort customers, up to the snapshot.

    A semi-join keeps repeated cohort rows from multiplying records; the
    cohort keys are broadcast when their counted size allows.
    """
    d = as_date(snapshot)
    cohort = cohort_for(read_table(spark, base_dir, "sample_custs"), d)
    size = check_cohorts(cohort, [d])
    cur = current_repayments(spark, base_dir)
    cur = cur.where(F.col("event_tm") <= time_literal(d, cur.schema["event_tm"].dataType))
    return restrict_to_cohort(cur, cohort, "cust_id", small=size <= BROADCAST_COHORT_LIMIT)


def unpaid_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unpaid principal, interest and penalty interest of every current repayment record."""
    cur = add_unpaid(current_repayments(spark, base_dir))
    return cur.select("repay_id", "cust_id", "loan_id", "event_tm",
                      "unpay_prncp", "unpay_intrst", "unpay_pent_intrst")


def label_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, known labels, positives and positive rate per snapshot date of the labels."""
    labels = read_table(spark, base_dir, "cust_labels")
    return (labels.groupBy("prt_dt")
            .agg(F.count(F.lit(1)).alias("rows"), F.count("label").alias("labelled"),
                 F.count_if(F.col("label") == 1).alias("positives"))
            .withColumn("positive_rate",
                        F.try_divide(F.col("positives").cast("double"), F.col("labelled").cast("double"))))


def loan_as_of_balance(spark: SparkSession, base_dir: str, snapshot: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Each loan's latest principal balance, customer and event time as of a snapshot.

    The latest event wins, ties to the larger repay_id; a NULL balance on the
    latest event is returned as NULL rather than skipped.
    """
    d = as_date(snapshot)
    cur = current_repayments(spark, base_dir, ["repay_id", "cust_id", "loan_id", "event_tm", "prncp_bal"])
    cur = cur.where(F.col("loan_id").isNotNull() & F.col("event_tm").isNotNull()
                    & (F.col("event_tm") <= time_literal(d, cur.schema["event_tm"].dataType)))
    key = order_key(F.col("event_tm"), F.col("repay_id"))
    return (cur.groupBy("loan_id")
            .agg(F.max_by("cust_id", key).alias("cust_id"), F.max_by("prncp_bal", key).alias("prncp_bal"),
                 F.max("event_tm").alias("last_event_tm"), F.count(F.lit(1)).alias("events")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

CURRENT_REPAYMENTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY repay_id ORDER BY load_tm DESC) rn FROM repay_events)
WHERE rn = 1"""

COHORT_VALIDATION_SQL = """
SELECT prt_dt, count(*) AS row_count, count(DISTINCT cust_id) AS customer_count,
       count(*) - count(DISTINCT cust_id) AS repeated_rows
FROM sample_custs GROUP BY prt_dt"""

SNAPSHOT_SPINE_SQL = f"""
SELECT DISTINCT cust_id, DATE '{DEFAULT_SNAPSHOT}' AS prt_dt
FROM sample_custs WHERE prt_dt = DATE '{DEFAULT_SNAPSHOT}'"""

COHORT_EVENTS_SQL = f"""
SELECT * FROM ({CURRENT_REPAYMENTS_SQL})
WHERE cust_id IN (SELECT cust_id FROM sample_custs WHERE prt_dt = DATE '{DEFAULT_SNAPSHOT}')
  AND event_tm <= TIMESTAMP '{DEFAULT_SNAPSHOT} 00:00:00'"""

UNPAID_AMOUNTS_SQL = f"""
SELECT repay_id, cust_id, loan_id, event_tm, shld_prncp - real_prncp AS unpay_prncp,
       shld_intrst - real_intrst AS unpay_intrst, shld_pent_intrst - real_pent_intrst AS unpay_pent_intrst
FROM ({CURRENT_REPAYMENTS_SQL})"""

LABEL_SUMMARY_SQL = """
SELECT prt_dt, count(*) AS rows, count(label) AS labelled, count(*) FILTER (WHERE label = 1) AS positives,
       CAST(count(*) FILTER (WHERE label = 1) AS DOUBLE) / nullif(count(label), 0) AS positive_rate
FROM cust_labels GROUP BY prt_dt"""

LOAN_AS_OF_BALANCE_SQL = f"""
SELECT loan_id, cust_id, prncp_bal, event_tm AS last_event_tm, events FROM (
  SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY event_tm DESC, repay_id DESC) rn,
         count(*) OVER (PARTITION BY loan_id) events
  FROM ({CURRENT_REPAYMENTS_SQL})
  WHERE loan_id IS NOT NULL AND event_tm IS NOT NULL AND event_tm <= TIMESTAMP '{DEFAULT_SNAPSHOT} 00:00:00')
WHERE rn = 1"""
