"""Shared pieces of the jobs: current records, cohorts and sized writes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.operators.cohort import CohortError
from credence.operators.dedupe import distinct_records, latest_version
from credence.sources.tables import read_table

# Default snapshot date of the single-snapshot jobs.
DEFAULT_SNAPSHOT = "2024-12-31"

# Customers per output file of a feature table.
CUSTOMERS_PER_PARTITION = 100_000


def current_repayments(spark: SparkSession, base_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Each repay_id once: its delivered row with the latest load_tm.

    Only ``columns`` are read and shuffled, if given.
    """
    return latest_version(read_table(spark, base_dir, "repay_events"), "repay_id", "load_tm", columns)


def distinct_transactions(spark: SparkSession, base_dir: str, columns: Sequence[str] | None = None,
                          require: Sequence[str] = ()) -> DataFrame:
    """Each txn_id once (repeats are identical rows), optionally projected and
    with NULL-free ``require`` columns; filters run before the shuffle."""
    df = read_table(spark, base_dir, "txn_events")
    if columns is not None:
        df = df.select(*columns)
    for c in require:
        df = df.where(F.col(c).isNotNull())
    return distinct_records(df, "txn_id")


def check_cohorts(cohorts: DataFrame, snapshots: Sequence[dt.date]) -> int:
    """Distinct (cust_id, prt_dt) pairs of the requested snapshots, in one
    aggregate; raises ``CohortError`` if a snapshot has no rows or a key is NULL."""
    rows = (cohorts.where(F.col("prt_dt").isin(list(snapshots)))
            .groupBy("prt_dt")
            .agg(F.count_distinct("cust_id").alias("n"),
                 F.count_if(F.col("cust_id").isNull()).alias("null_keys"))
            .collect())
    found = {r["prt_dt"]: r for r in rows}
    missing = [str(d) for d in snapshots if d not in found or found[d]["n"] == 0]
    if missing:
        raise CohortError(f"no cohort rows for snapshot(s) {', '.join(missing)}")
    if any(r["null_keys"] for r in rows):
        raise CohortError("the cohort holds rows with a NULL cust_id")
    return sum(int(r["n"]) for r in rows)


def output_partitions(customers: int) -> int:
    """One output partition per 100,000 customers, at least one."""
    return max(1, customers // CUSTOMERS_PER_PARTITION)


def write_parquet(df: DataFrame, path: str, partitions: int | None = None,
                  partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return the written table read back."""
    if partitions is not None:
        df = df.repartition(partitions)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
