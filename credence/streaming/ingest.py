"""Structured Streaming ingest of delivery files.

All three streams read a landing folder of Parquet delivery files with the
declared schema and write through ``foreachBatch`` into folders keyed by the
micro-batch id. Replaying a batch after a restart rewrites the same folder,
so every result is exactly once; the checkpoint holds the source progress.

Deliveries may arrive in any order. A repeated transaction has the load_tm of
the first one, so a batch is compared only with earlier rows of its own load
months, however old these are; no row is discarded for arriving late.

* ``repay_merge_stream`` keeps each batch's latest row per repay_id; the
  current table is the latest version across batches (merge on read).
* ``txn_ingest_stream`` drops repeated txn_ids across batches, then cleans codes.
* ``daily_txn_totals_stream`` counts each txn_id once, drops rows that land
  more than seven days after their event day ends (and records how many),
  and adds per-(customer, day) partial totals; totals are their sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from credence.operators.dedupe import distinct_records, latest_version
from credence.sources.ingest import REPAY_COLUMNS, TXN_COLUMNS, split_usable
from credence.functions.columns import clean_code
from credence.sources.tables import REPAY_EVENTS, TXN_EVENTS

# Days after the end of its event day that a transaction is still counted.
LATE_DAYS = 7


def _source(spark: SparkSession, landing: str, schema, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))


def _run(stream: DataFrame, handler, checkpoint: str, once: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _new_transactions(batch: DataFrame, batch_id: int, folder: str) -> DataFrame:
    """Transactions of ``batch``, once each, that no earlier batch has written to ``folder``; adds load_month.

    Rows without load_tm share a month of their own.
    """
    fresh = (distinct_records(batch, "txn_id")
             .withColumn("load_month", F.coalesce(F.date_format("load_tm", "yyyy-MM"), F.lit("none"))))
    if batch_id == 0:
        return fresh
    months = [r.load_month for r in fresh.select("load_month").distinct().collect()]
    earlier = (batch.sparkSession.read.schema("txn_id long, batch long, load_month string").parquet(folder)
               .where((F.col("batch") < batch_id) & F.col("load_month").isin(months)))
    return fresh.join(earlier.select("txn_id"), "txn_id", "left_anti")


def _write_batch(df: DataFrame, path: str, *partitions: str) -> None:
    df.write.mode("overwrite").partitionBy(*partitions).parquet(path)


def repay_merge_stream(spark: SparkSession, landing: str, target: str, checkpoint: str,
                       files_per_batch: int = 1, once: bool = True) -> StreamingQuery:
    """Upsert repayment deliveries by repay_id, newest load_tm winning."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        good, bad = split_usable(batch)
        _write_batch(bad, f"{target}/quarantine/batch={batch_id}")
        _write_batch(latest_version(good.select(*REPAY_COLUMNS), "repay_id", "load_tm"),
                     f"{target}/batches/batch={batch_id}")

    return _run(_source(spark, landing, REPAY_EVENTS, files_per_batch), handle, checkpoint, once)


def merged_repayments(spark: SparkSession, target: str) -> DataFrame:
    """Current upserted repayments: each repay_id's row with the latest load_tm."""
    return latest_version(spark.read.parquet(f"{target}/batches").select(*REPAY_COLUMNS),
                          "repay_id", "load_tm")


def txn_ingest_stream(spark: SparkSession, landing: str, target: str, checkpoint: str,
                      files_per_batch: int = 1, once: bool = True) -> StreamingQuery:
    """Curated transactions, each txn_id once across micro-batches."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        good, bad = split_usable(batch)
        _write_batch(bad, f"{target}/quarantine/batch={batch_id}")
        cleaned = (_new_transactions(good.select(*TXN_COLUMNS), batch_id, f"{target}/batches")
                   .withColumn("txn_type", clean_code("txn_type", "upper"))
                   .withColumn("channel", clean_code("channel", "lower")))
        _write_batch(cleaned, f"{target}/batches/batch={batch_id}", "load_month")

    return _run(_source(spark, landing, TXN_EVENTS, files_per_batch), handle, checkpoint, once)


def ingested_transactions(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(TXN_EVENTS).parquet(f"{target}/batches").select(*TXN_COLUMNS)


def daily_txn_totals_stream(spark: SparkSession, landing: str, target: str, checkpoint: str,
                            files_per_batch: int = 1, once: bool = True) -> StreamingQuery:
    """Per-customer daily transaction counts and amounts, late rows dropped with a count."""
    fields = "txn_id long, cust_id long, event_date date, txt_amt double, late boolean"

    def handle(batch: DataFrame, batch_id: int) -> None:
        day = F.to_date("event_tm")
        deadline = F.date_add(day, LATE_DAYS + 1).cast("timestamp_ntz")
        usable = batch.where(F.col("cust_id").isNotNull() & F.col("event_tm").isNotNull())
        seen = f"{target}/seen/batch={batch_id}"
        _write_batch(_new_transactions(usable, batch_id, f"{target}/seen").select(
            "txn_id", "cust_id", day.alias("event_date"), "txt_amt",
            F.coalesce(F.col("load_tm") > deadline, F.lit(False)).alias("late"), "load_month"), seen, "load_month")
        rows = spark.read.schema(fields).parquet(seen)
        counts = rows.agg(F.count_if("late").alias("dropped"), F.count_if(~F.col("late")).alias("counted"))
        _write_batch(counts, f"{target}/dropped/batch={batch_id}")
        partial = (rows.where(~F.col("late")).groupBy("cust_id", "event_date")
                   .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("txt_amt").alias("amount_sum"),
                        F.count("txt_amt").alias("amount_count")))
        _write_batch(partial, f"{target}/batches/batch={batch_id}")

    return _run(_source(spark, landing, TXN_EVENTS, files_per_batch), handle, checkpoint, once)


def daily_txn_totals(spark: SparkSession, target: str) -> DataFrame:
    """Totals per (cust_id, event_date): the sum of the batches' partial totals."""
    parts = spark.read.parquet(f"{target}/batches")
    return (parts.groupBy("cust_id", "event_date")
            .agg(F.sum("txn_count").alias("txn_count"), F.sum("amount_sum").alias("amount_sum"),
                 F.sum("amount_count").alias("amount_count")))
