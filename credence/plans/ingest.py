"""Ingest jobs: curated repayment and transaction tables, and load-day upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from credence.sources import ingest
from credence.session import run_folder
from credence.sources.tables import read_table


def repay_ingest(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Curated repayments: declared schema, quarantine, latest version per repay_id."""
    folder = folder or run_folder(spark, "repay_ingest")
    return ingest.ingest_repayments(spark, read_table(spark, base_dir, "repay_events"), folder)


def txn_ingest(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Curated transactions: declared schema, quarantine, repeats dropped, codes cleaned."""
    folder = folder or run_folder(spark, "txn_ingest")
    return ingest.ingest_transactions(spark, read_table(spark, base_dir, "txn_events"), folder)


def repay_corrections_merge(spark: SparkSession, base_dir: str, folder: str | None = None,
                            through: str | None = None) -> DataFrame:
    """Upsert repayment deliveries by load day into the curated table and return it.

    Rerunning with the same ``folder`` resumes after the last merged load day.
    """
    folder = folder or run_folder(spark, "repay_corrections_merge")
    ingest.merge_load_days(spark, read_table(spark, base_dir, "repay_events"), folder, through=through)
    return ingest.merged_table(spark, folder, ingest.REPAY_COLUMNS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_TRIM = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"

REPAY_INGEST_SQL = f"""
SELECT * EXCLUDE (rn) REPLACE (upper({_TRIM.format(c='repay_chnl')}) AS repay_chnl) FROM (
  SELECT *, row_number() OVER (PARTITION BY repay_id ORDER BY load_tm DESC) rn FROM repay_events
  WHERE cust_id IS NOT NULL AND event_tm IS NOT NULL)
WHERE rn = 1"""

TXN_INGEST_SQL = f"""
SELECT DISTINCT txn_id, cust_id, event_tm, txt_amt, upper({_TRIM.format(c='txn_type')}) AS txn_type,
       lower({_TRIM.format(c='channel')}) AS channel, memo, load_tm
FROM txn_events WHERE cust_id IS NOT NULL AND event_tm IS NOT NULL"""

REPAY_CORRECTIONS_MERGE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY repay_id ORDER BY load_tm DESC) rn FROM repay_events
  WHERE cust_id IS NOT NULL AND event_tm IS NOT NULL)
WHERE rn = 1"""
