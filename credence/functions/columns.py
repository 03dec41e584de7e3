"""Small JVM-side column expressions used across jobs.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so
it stays inside whole-stage code generation; nothing runs per row in Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Leading or trailing white space, as removed by ``clean_code``.
_EDGE_SPACE = r"^\s+|\s+$"

# Divisor guard of the ratio features: keeps x / (y + 1e-10) finite at y = 0.
RATIO_EPSILON = 1e-10

# Numerator of the recency transform 366 / (1 + d).
RECENCY_NUMERATOR = 366.0


def clean_code(col: Column | str, case: str = "upper", null_as: str | None = None) -> Column:
    """Trim white space and fold case of a code column ('  app ' -> 'APP').

    ``null_as`` replaces NULL after cleaning (for example 'unknown').
    """
    c = F.col(col) if isinstance(col, str) else col
    c = F.regexp_replace(c, _EDGE_SPACE, "")
    c = F.upper(c) if case == "upper" else F.lower(c)
    return F.coalesce(c, F.lit(null_as)) if null_as is not None else c


def as_date(value: str | dt.date) -> dt.date:
    """Parse an ISO date string, or pass a date through."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def time_literal(value: dt.date | dt.datetime, dtype: T.DataType) -> Column:
    """A literal for ``value`` typed like a time column, so comparisons with the
    bare column keep their filter pushdown into the Parquet scan."""
    if isinstance(dtype, T.DateType):
        d = value.date() if isinstance(value, dt.datetime) else value
        return F.lit(d)
    ts = value if isinstance(value, dt.datetime) else dt.datetime.combine(value, dt.time())
    text = ts.strftime("%Y-%m-%d %H:%M:%S.%f")
    target = dtype if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)) else T.TimestampNTZType()
    return F.lit(text).cast(target)


def unit_hash(seed: int | str, *cols: Column | str) -> Column:
    """A repeatable uniform number in [0, 1) from a seed and row values.

    Uses the first 15 hex digits of md5("{seed}:{v1}:{v2}..."), so the value
    depends only on the seed and the row's own values, never on partitioning
    or row order.
    """
    parts = [F.lit(str(seed))] + [F.coalesce(F.col(c).cast("string") if isinstance(c, str)
                                             else c.cast("string"), F.lit("")) for c in cols]
    digest = F.md5(F.concat_ws(":", *parts))
    as_int = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
    return as_int.cast("double") / F.lit(float(16 ** 15))


def order_key(time: Column, tie: Column | None = None) -> Column:
    """One decimal(38,0) that orders rows by (time, tie), for ``max_by``.

    Microseconds since the epoch times 10^20 plus the tie id shifted to be
    non-negative. A decimal key keeps the aggregate buffer fixed-width, so
    Spark can use a hash aggregate instead of sorting the rows. Wall-clock
    times are read field by field, so the session's time zone can't reorder them.
    """
    seconds = F.unix_date(time.cast("date")).cast("long") * 86400 + F.hour(time) * 3600 + F.minute(time) * 60
    micros = seconds * 1000000 + (F.extract(F.lit("SECOND"), time) * 1000000).cast("long")
    key = micros.cast("decimal(38,0)") * F.lit(str(10 ** 20)).cast("decimal(38,0)")
    if tie is not None:
        shifted = tie.cast("decimal(38,0)") + F.lit(str(2 ** 63)).cast("decimal(38,0)")
        key = key + shifted
    return key.cast("decimal(38,0)")


def recency_transform(last_date: Column, snapshot: Column) -> Column:
    """366 / (1 + d) with d = last_date - snapshot in days (zero or negative).

    NULL where the divisor is zero (d = -1) instead of an error.
    """
    d = F.datediff(last_date, snapshot)
    return F.try_divide(F.lit(RECENCY_NUMERATOR), F.lit(1.0) + d.cast("double"))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / (den + 1e-10), NULL instead of an error on a zero divisor."""
    return F.try_divide(num, den + F.lit(RATIO_EPSILON))
