"""Declared schemas of the raw banking tables and a reader that enforces them.

Reading with a declared schema (instead of inferring one) keeps the column
types stable across deliveries and lets Spark prune columns and push filters
into the Parquet scan. A file whose physical types do not fit the declared
schema fails the read rather than silently producing different types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from credence.session import table_path

_L, _D, _S = T.LongType(), T.DoubleType(), T.StringType()
_TS = T.TimestampNTZType()

REPAY_EVENTS = T.StructType([
    T.StructField("repay_id", _L), T.StructField("cust_id", _L),
    T.StructField("loan_id", _L), T.StructField("event_tm", _TS),
    T.StructField("shld_prncp", _D), T.StructField("shld_intrst", _D),
    T.StructField("shld_pent_intrst", _D), T.StructField("real_prncp", _D),
    T.StructField("real_intrst", _D), T.StructField("real_pent_intrst", _D),
    T.StructField("real_total", _D), T.StructField("prncp_bal", _D),
    T.StructField("repay_chnl", _S), T.StructField("load_tm", _TS),
])

TXN_EVENTS = T.StructType([
    T.StructField("txn_id", _L), T.StructField("cust_id", _L),
    T.StructField("event_tm", _TS), T.StructField("txt_amt", _D),
    T.StructField("txn_type", _S), T.StructField("channel", _S),
    T.StructField("memo", _S), T.StructField("load_tm", _TS),
])

SAMPLE_CUSTS = T.StructType([
    T.StructField("cust_id", _L), T.StructField("prt_dt", T.DateType()),
])

CUST_LABELS = T.StructType([
    T.StructField("cust_id", _L), T.StructField("prt_dt", T.DateType()),
    T.StructField("label", T.IntegerType()),
])

# The numeric application features, in table order (age .. txn_amount_3m).
CREDIT_FEATURES = (
    "age", "annual_income", "debt_to_income", "credit_lines", "revolving_util",
    "revolving_bal", "delinq_2y", "inquiries_6m", "months_employed",
    "months_at_address", "loan_amount", "term_months", "installment",
    "months_since_delinq", "open_loans", "max_overdue_days_12m",
    "avg_balance_6m", "card_limit", "txn_count_3m", "txn_amount_3m",
)

CREDIT_APPS = T.StructType(
    [T.StructField("app_id", _L), T.StructField("cust_id", _L),
     T.StructField("apply_dt", T.DateType()), T.StructField("label", T.IntegerType()),
     T.StructField("bureau_score", _D)]
    + [T.StructField(c, _D) for c in CREDIT_FEATURES])

SCHEMAS = {
    "repay_events": REPAY_EVENTS,
    "txn_events": TXN_EVENTS,
    "sample_custs": SAMPLE_CUSTS,
    "cust_labels": CUST_LABELS,
    "credit_apps": CREDIT_APPS,
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
