"""Global positions and cumulative counts without a single-task window.

A window with ``orderBy`` but no ``partitionBy`` runs on one task. These
helpers range-partition the rows instead, count each partition (a table of
one row per partition), turn the counts into offsets, and number rows inside
each partition. Every step stays distributed; only the per-partition count
table, whose size is the partition count, is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credence.functions.columns import unit_hash

# Rows per hash bucket targeted by ``hash_rank``.
ROWS_PER_BUCKET = 1_000_000
# Groups that ``join_groups`` sends to every task at most.
BROADCAST_GROUPS = 100_000


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def running_total(df: DataFrame, order: Sequence[Column | str], name: str, weight: Column | None = None,
                  by: Sequence[str] = (), inclusive: bool = True, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = running sum of ``weight`` (default 1) in ``order`` within each ``by`` group.

    ``inclusive`` counts the row itself; otherwise only rows before it. The
    rows are range-partitioned on (by, order) and checkpointed once, so the
    per-partition totals and the in-partition sums are computed from the
    same partitioning even if a task is retried.
    """
    by = list(by)
    n_parts = partitions or _partitions(df)
    w = weight if weight is not None else F.lit(1)
    parts = (df.withColumn("_w", w).repartitionByRange(n_parts, *by, *order)
               .withColumn("_pid", F.spark_partition_id()).checkpoint())
    # One row per (range partition, group): the group's weight in earlier partitions.
    before = (Window.partitionBy(*by) if by else Window).orderBy("_pid") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = (parts.groupBy("_pid", *by).agg(F.sum("_w").alias("_n"))
               .withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .drop("_n"))
    inside = Window.partitionBy("_pid", *by).orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    return (null_safe_join(parts, F.broadcast(offsets), ["_pid", *by])
            .withColumn(name, F.col("_off") + F.coalesce(F.sum("_w").over(inside), F.lit(0)))
            .drop("_pid", "_off", "_w"))


def global_position(df: DataFrame, order: Sequence[Column | str], name: str = "position",
                    by: Sequence[str] = (), partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..n, the row's position in ``order`` (within each ``by`` group).

    ``order`` must be a total order within a group (end it with a unique
    column), so the result does not depend on partitioning.
    """
    out = running_total(df, order, "_position", by=by, partitions=partitions)
    return out.withColumn(name, F.col("_position").cast("long")).drop("_position")


def hash_rank(df: DataFrame, seed: int | str, id_cols: Sequence[str], by: Sequence[str] = (),
              name: str = "hash_rank", total: int | None = None) -> DataFrame:
    """Rank rows 1..n (within each ``by`` group) in a seeded random order.

    The order is that of md5(seed, ids), so it depends only on the seed and
    the row ids, never on partitioning. Rows are spread over equal-width hash
    buckets (the hash is uniform, so buckets are balanced); bucket sizes give
    offsets, and rows are numbered inside their own bucket.
    """
    by = list(by)
    n = total if total is not None else df.count()
    buckets = max(1, math.ceil(n / ROWS_PER_BUCKET))
    u = unit_hash(seed, *id_cols)
    keyed = df.withColumn("_u", u).withColumn("_b", F.floor(F.col("_u") * buckets).cast("int"))
    # At most (groups x buckets) rows; buckets come from the row count above.
    before = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1) if by \
        else Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (keyed.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .drop("_n"))
    inside = Window.partitionBy(*by, "_b").orderBy("_u", *id_cols)
    return (null_safe_join(keyed, F.broadcast(offsets), [*by, "_b"])
            .withColumn(name, (F.col("_off") + F.row_number().over(inside)).cast("long"))
            .drop("_u", "_b", "_off"))


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; keeps one copy of each key column."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    return left.join(r, on=cond, how=how).drop(*[f"_r_{k}" for k in keys])


def join_groups(rows: DataFrame, groups: DataFrame, by: Sequence[str], how: str = "inner",
                most: int = BROADCAST_GROUPS) -> DataFrame:
    """Join ``rows`` with a table of one row per ``by`` group.

    The groups are counted first: up to ``most`` go to every task, so that a
    group with a large share of the rows isn't gathered in one.
    """
    groups = groups.checkpoint()
    small = groups.limit(most + 1).count() <= most
    return null_safe_join(rows, F.broadcast(groups) if small else groups, by, how)
