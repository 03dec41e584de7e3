"""Transaction streams keep deliveries that land out of order."""

import datetime as dt

from credence.session import run_folder
from credence.sources.tables import TXN_EVENTS
from credence.streaming import ingest


def _row(txn: int, day: dt.datetime) -> tuple:
    values = {"txn_id": txn, "cust_id": 1, "event_tm": day, "load_tm": day, "txt_amt": 2.0}
    return tuple(values.get(f.name) for f in TXN_EVENTS.fields)


def test_an_older_delivery_that_lands_last_is_kept(spark):
    new, old = dt.datetime(2024, 6, 1, 9), dt.datetime(2024, 1, 5, 9)
    root = run_folder(spark, "late_delivery")
    # Made-up deliveries; transaction 1 comes three times.
    for rows in ([_row(1, new), _row(2, new)], [_row(3, old), _row(1, new)], [_row(3, old), _row(4, old), _row(1, new)]):
        spark.createDataFrame(rows, TXN_EVENTS).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        ingest.txn_ingest_stream(spark, f"{root}/landing", f"{root}/txns", f"{root}/txns_progress").awaitTermination()
        ingest.daily_txn_totals_stream(spark, f"{root}/landing", f"{root}/days", f"{root}/days_progress").awaitTermination()
    assert sorted(r.txn_id for r in ingest.ingested_transactions(spark, f"{root}/txns").collect()) == [1, 2, 3, 4]
    totals = {r.event_date: (r.txn_count, r.amount_sum) for r in ingest.daily_txn_totals(spark, f"{root}/days").collect()}
    assert totals == {new.date(): (2, 4.0), old.date(): (2, 4.0)}
