"""Curated ingest of raw deliveries: quarantine, one row per record, clean codes.

The curated tables are written partitioned by event date so readers that
filter on a date range prune whole folders. Unusable rows (no customer or no
event time) are kept in a quarantine table with a reason instead of being
dropped silently, and each run writes a one-row report of its counts.

Load-day merging follows merge-on-read: each run of load days writes its
winning rows to a folder of its own, a commit log names that folder and the
last merged day, and the current table is the latest version of every record
across the committed folders. Nothing stored is ever rewritten, so a stopped
run or a feed that brings only new rows can't lose earlier ones. Because the
latest load_tm always wins and rows equal in (id, load_tm) are copies,
applying days one at a time in date order and in one pass give the same table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from credence.functions.columns import as_date, clean_code, time_literal
from credence.operators.dedupe import latest_version
from credence.sources.tables import REPAY_EVENTS, TXN_EVENTS

REPAY_COLUMNS = [f.name for f in REPAY_EVENTS.fields]
TXN_COLUMNS = [f.name for f in TXN_EVENTS.fields]


def bad_reason(required: tuple[str, ...] = ("cust_id", "event_tm")) -> Column:
    """Why a row is unusable: 'missing cust_id', 'missing event_tm', both, or NULL when usable."""
    parts = [F.when(F.col(c).isNull(), F.lit(f"missing {c}")) for c in required]
    reason = F.concat_ws(", ", *parts)
    return F.when(reason == "", F.lit(None)).otherwise(reason)


def split_usable(df: DataFrame, *also: str) -> tuple[DataFrame, DataFrame]:
    """(usable rows, quarantined rows with a ``reason`` column); usable rows have the columns ``also`` too."""
    tagged = df.withColumn("_reason", bad_reason(("cust_id", "event_tm", *also)))
    good = tagged.where(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return good, bad


def curate_repayments(good: DataFrame) -> DataFrame:
    """Latest version per repay_id, channel trimmed and upper-cased."""
    cur = latest_version(good.select(*REPAY_COLUMNS), "repay_id", "load_tm")
    return cur.withColumn("repay_chnl", clean_code("repay_chnl", "upper"))


def curate_transactions(good: DataFrame) -> DataFrame:
    """One row per txn_id, txn_type upper-cased and channel lower-cased, both trimmed."""
    return (good.select(*TXN_COLUMNS).dropDuplicates(["txn_id"])
            .withColumn("txn_type", clean_code("txn_type", "upper"))
            .withColumn("channel", clean_code("channel", "lower")))


def _write_dated(df: DataFrame, path: str, key: str) -> None:
    """Write partitioned by event date (one folder per day).

    Range partitioning on (event date, record id) keeps each day in few files
    while a day holding a large share of the rows still spreads over tasks.
    """
    (df.withColumn("event_dt", F.to_date("event_tm"))
       .repartitionByRange("event_dt", key)
       .write.mode("overwrite").partitionBy("event_dt").parquet(path))


def _report(spark: SparkSession, path: str, **counts: int) -> None:
    spark.createDataFrame([tuple(counts.values())], ", ".join(f"{k} long" for k in counts)) \
         .coalesce(1).write.mode("overwrite").parquet(path)


def ingest_repayments(spark: SparkSession, raw: DataFrame, folder: str) -> DataFrame:
    """Quarantine, keep each repay_id's latest version, write the curated table.

    Writes ``{folder}/curated`` (by event date), ``{folder}/quarantine`` and
    ``{folder}/report`` (read, quarantined, superseded, written) and returns
    the curated table read back in declared column order.
    """
    good, bad = split_usable(raw)
    bad.write.mode("overwrite").parquet(f"{folder}/quarantine")
    _write_dated(curate_repayments(good), f"{folder}/curated", "repay_id")
    curated = spark.read.parquet(f"{folder}/curated").select(*REPAY_COLUMNS)
    read, quarantined, written = raw.count(), spark.read.parquet(f"{folder}/quarantine").count(), curated.count()
    _report(spark, f"{folder}/report", read=read, quarantined=quarantined,
            superseded=read - quarantined - written, written=written)
    return curated


def ingest_transactions(spark: SparkSession, raw: DataFrame, folder: str) -> DataFrame:
    """Quarantine, drop repeated deliveries, clean codes, write the curated table.

    Writes ``{folder}/curated`` (by event date), ``{folder}/quarantine`` and
    ``{folder}/report`` (read, quarantined, repeated, written).
    """
    good, bad = split_usable(raw)
    bad.write.mode("overwrite").parquet(f"{folder}/quarantine")
    _write_dated(curate_transactions(good), f"{folder}/curated", "txn_id")
    curated = spark.read.parquet(f"{folder}/curated").select(*TXN_COLUMNS)
    read, quarantined, written = raw.count(), spark.read.parquet(f"{folder}/quarantine").count(), curated.count()
    _report(spark, f"{folder}/report", read=read, quarantined=quarantined,
            repeated=read - quarantined - written, written=written)
    return curated


# ---------------------------------------------------------------------------
# Load-day upserts (merge on read).

def _commits(spark: SparkSession, folder: str) -> list[Row]:
    """The commit log in order; no rows before the first merge."""
    try:
        return spark.read.parquet(f"{folder}/commits").orderBy("number").collect()
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return []
        raise


def _commit(spark: SparkSession, folder: str, number: int, run: str, last_day: dt.date, whole: bool) -> None:
    spark.createDataFrame([(number, run, last_day, whole)], "number int, run string, last_day date, whole boolean") \
         .coalesce(1).write.mode("append").parquet(f"{folder}/commits")


def _live_runs(commits: list[Row]) -> list[str]:
    """The folders that make up the table: the last one that holds it whole, and those after it."""
    start = max((i for i, c in enumerate(commits) if c["whole"]), default=0)
    return [c["run"] for c in commits[start:]]


def merge_load_days(spark: SparkSession, deliveries: DataFrame, folder: str,
                    through: str | dt.date | None = None, key: str = "repay_id",
                    version: str = "load_tm", redo: Sequence[str | dt.date] = (),
                    days_per_commit: int = 366, compact_after: int = 32) -> dt.date | None:
    """Upsert pending load days into the table under ``folder``; returns the last merged day.

    Days from the last committed day on (and up to ``through``, when given) are
    merged. That day is always merged again, as more of it may have arrived
    since; so are the earlier days named in ``redo``. ``deliveries`` may hold
    all rows of these days or only the new ones.

    Days are merged in date order, ``days_per_commit`` at a time. Each step
    writes its usable rows, one per key, to ``{folder}/runs`` and the unusable
    ones to ``{folder}/quarantine``, and only then appends to
    ``{folder}/commits``; a restart goes on after the last step that was
    committed. Rows without a version have no day; they are quarantined with
    the first step. When more than ``compact_after`` steps make up the table, it is
    written anew as one.
    """
    commits = _commits(spark, folder)
    last = max((c["last_day"] for c in commits), default=None)
    day = F.to_date(version)
    pending = deliveries
    if last is not None:
        again = [as_date(d) for d in redo]
        pending = pending.where((day >= F.lit(last)) | day.isin(again))
    if through is not None:
        pending = pending.where(day <= F.lit(as_date(through)))
    days = [r["day"] for r in pending.select(day.alias("day")).where("day IS NOT NULL").distinct().orderBy("day").collect()]
    dtype = deliveries.schema[version].dataType
    for start in range(0, len(days), days_per_commit):
        step = days[start:start + days_per_commit]
        after = time_literal(step[-1] + dt.timedelta(days=1), dtype)
        rows = pending.where((F.col(version) >= time_literal(step[0], dtype)) & (F.col(version) < after))
        if start == 0:
            rows = rows.unionByName(deliveries.where(F.col(version).isNull()))
        good, bad = split_usable(rows, version)
        run, last = uuid.uuid4().hex, max(step[-1], last or step[-1])
        bad.write.parquet(f"{folder}/quarantine/{run}")
        latest_version(good, key, version).write.parquet(f"{folder}/runs/{run}")
        _commit(spark, folder, len(commits), run, last, whole=False)
        commits = _commits(spark, folder)
    if len(_live_runs(commits)) > compact_after:
        run = uuid.uuid4().hex
        merged_table(spark, folder, deliveries.columns, key, version).write.parquet(f"{folder}/runs/{run}")
        _commit(spark, folder, len(commits), run, last, whole=True)
    return last


def merged_table(spark: SparkSession, folder: str, columns: list[str], key: str = "repay_id",
                 version: str = "load_tm") -> DataFrame:
    """The current table: each key's row with the latest version across committed runs."""
    runs = [f"{folder}/runs/{run}" for run in _live_runs(_commits(spark, folder))]
    return latest_version(spark.read.parquet(*runs).select(*columns), key, version)
