"""Curated ingest: quarantine counts, resumable load-day upserts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from credence.plans import ingest
from credence.session import run_folder
from credence.sources import ingest as I
from credence.sources.tables import read_table
from tests.conftest import duck


def _keyed(rows):
    return {r[0]: tuple(r) for r in rows}


def test_load_day_merge_resumes_to_the_same_table(spark, data_root):
    base = os.path.join(data_root, "odd")
    folder = run_folder(spark, "merge_resume_test")
    raw = read_table(spark, base, "repay_events")
    first = I.merge_load_days(spark, raw, folder, through="2023-06-30")
    assert str(first) <= "2023-06-30"
    # Rerunning the same range changes nothing; resuming merges the rest.
    assert I.merge_load_days(spark, raw, folder, through="2023-06-30") == first
    I.merge_load_days(spark, raw, folder)
    got = _keyed(I.merged_table(spark, folder, I.REPAY_COLUMNS).collect())
    want = _keyed(duck(base).execute(ingest.REPAY_CORRECTIONS_MERGE_SQL).fetchall())
    assert got.keys() == want.keys()
    assert all(got[k] == want[k] for k in want)


def test_rows_that_arrive_later_in_a_merged_day_are_merged(spark, data_root):
    base = os.path.join(data_root, "odd")
    folder = run_folder(spark, "merge_late_test")
    raw = read_table(spark, base, "repay_events")
    I.merge_load_days(spark, raw.where("load_tm < '2023-06-30 10:00:00'"), folder)
    I.merge_load_days(spark, raw, folder)
    got = _keyed(I.merged_table(spark, folder, I.REPAY_COLUMNS).collect())
    assert got == _keyed(duck(base).execute(ingest.REPAY_CORRECTIONS_MERGE_SQL).fetchall())


def test_a_feed_of_only_new_rows_keeps_the_earlier_ones(spark, data_root):
    base = os.path.join(data_root, "odd")
    folder = run_folder(spark, "merge_feed_test")
    raw = read_table(spark, base, "repay_events")
    days = sorted(r[0] for r in raw.selectExpr("to_date(load_tm)").distinct().collect())
    for part in (0, 1, 2):
        # Every third delivery of all days; each feed goes over all days again.
        feed = raw.where(F.pmod(F.xxhash64("repay_id", "load_tm"), F.lit(3)) == part)
        I.merge_load_days(spark, feed, folder, redo=days, days_per_commit=len(days) // 2 + 1, compact_after=3)
    log = spark.read.parquet(f"{folder}/commits").orderBy("number").collect()
    assert len(log) > 6 and any(c["whole"] for c in log)
    got = _keyed(I.merged_table(spark, folder, I.REPAY_COLUMNS).collect())
    assert got == _keyed(duck(base).execute(ingest.REPAY_CORRECTIONS_MERGE_SQL).fetchall())


def test_a_stopped_merge_goes_on_after_its_last_commit(spark, data_root):
    base = os.path.join(data_root, "odd")
    folder = run_folder(spark, "merge_stop_test")
    raw = read_table(spark, base, "repay_events")
    first = I.merge_load_days(spark, raw, folder, through="2023-06-30")
    # What a run leaves behind when it stops before its commit.
    raw.limit(5).write.parquet(f"{folder}/runs/stopped")
    I.merge_load_days(spark, raw.where(F.to_date("load_tm") >= F.lit(first)), folder)
    got = _keyed(I.merged_table(spark, folder, I.REPAY_COLUMNS).collect())
    assert got == _keyed(duck(base).execute(ingest.REPAY_CORRECTIONS_MERGE_SQL).fetchall())


def test_ingest_report_adds_up(spark, data_root):
    base = os.path.join(data_root, "odd")
    folder = run_folder(spark, "ingest_report_test")
    curated = ingest.txn_ingest(spark, base, folder=folder)
    rep = spark.read.parquet(f"{folder}/report").first()
    assert rep["read"] == read_table(spark, base, "txn_events").count()
    assert rep["read"] == rep["quarantined"] + rep["repeated"] + rep["written"]
    assert rep["written"] == curated.count()
    reasons = {r["reason"] for r in spark.read.parquet(f"{folder}/quarantine").select("reason").distinct().collect()}
    assert reasons <= {"missing cust_id", "missing event_tm", "missing cust_id, missing event_tm"}
