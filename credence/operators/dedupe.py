"""Keep one row per record id.

Both helpers are aggregates keyed by the record id, so Spark combines rows
map-side before the shuffle and a hot id never gathers all of its rows in one
task the way a ``row_number`` window would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str, version: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Rows that tie on (key, version) must be identical copies, as delivery
    repeats are; any one of them is returned. Output columns keep their
    original order.
    """
    cols = list(columns) if columns is not None else df.columns
    rest = [c for c in cols if c != key]
    picked = F.max_by(F.struct(*[F.col(c) for c in rest]), F.col(version)).alias("_row")
    return (df.groupBy(key).agg(picked)
              .select(*[F.col(key) if c == key else F.col(f"_row.{c}").alias(c) for c in cols]))


def distinct_records(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` where repeated rows of a key are identical copies."""
    return df.dropDuplicates([key])
