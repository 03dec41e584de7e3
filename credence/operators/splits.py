"""Seeded holdout and cross-validation fold assignment.

Assignments derive from md5(seed, id) ranks (see ``ranking.hash_rank``), so
they depend only on the seed and the id values: the same seed gives the
same split however the table is partitioned or ordered.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credence.operators.ranking import global_position, hash_rank


def _columns(ids: str | Sequence[str]) -> list[str]:
    return [ids] if isinstance(ids, str) else list(ids)


def holdout_flags(df: DataFrame, id_col: str | Sequence[str], fraction: float = 0.2, seed: int = 0,
                  name: str = "is_holdout") -> DataFrame:
    """Flag exactly ceil(fraction x rows) rows, chosen uniformly at random, as holdout."""
    n = df.count()
    take = math.ceil(fraction * n - 1e-9)
    ranked = hash_rank(df, seed, _columns(id_col), name="_r", total=n)
    return ranked.withColumn(name, F.col("_r") <= F.lit(take)).drop("_r")


def kfold(df: DataFrame, id_col: str | Sequence[str], k: int = 4, seed: int = 2020, name: str = "fold") -> DataFrame:
    """Shuffled folds 1..k whose sizes differ by at most one."""
    ranked = hash_rank(df, seed, _columns(id_col), name="_r")
    return ranked.withColumn(name, (((F.col("_r") - 1) % k) + 1).cast("int")).drop("_r")


def stratified_kfold(df: DataFrame, id_col: str | Sequence[str], label: str, k: int = 4, seed: int = 2020,
                     name: str = "fold") -> DataFrame:
    """Shuffled folds 1..k that keep label proportions: within each label value
    the fold sizes differ by at most one."""
    ranked = hash_rank(df, seed, _columns(id_col), by=[label], name="_r")
    return ranked.withColumn(name, (((F.col("_r") - 1) % k) + 1).cast("int")).drop("_r")


def ordered_stratified_folds(df: DataFrame, id_col: str | Sequence[str], label: str, k: int = 5,
                             name: str = "fold") -> DataFrame:
    """Unshuffled stratified folds: within each label, rows ordered by id get
    fold = position mod k (0..k-1). Positions come from ``global_position``,
    so no task holds a whole label."""
    ranked = global_position(df, [F.col(id_col)], name="_p", by=[label])
    return ranked.withColumn(name, ((F.col("_p") - 1) % k).cast("int")).drop("_p")
