"""Exact k-nearest neighbours by Euclidean distance, with pivot pruning.

Reference rows are split into cells around pivots, which are rows of a seeded
sample: every row joins the cell of its nearest pivot. Cells that are still
large are split again around pivots of their own, so neither a cell nor what is
known about its parts grows with the data. Each cell records its radius, the
largest distance from its pivot. A query is answered in two descents:

1. the rows of its nearest cells give k candidates, hence a bound r on the
   k-th distance;
2. only cells with d(query, pivot) - radius <= r can hold a row as near
   (triangle inequality), so only those are entered.

The answer is exact: every reference row not visited is provably farther
than the k-th neighbour found. A cell and its queries meet in one task, which
compares them block by block and passes on k rows per query at most: pairs are
neither shuffled nor stored.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credence.functions.columns import unit_hash
from credence.operators.ranking import join_groups

# Reference rows per cell aimed at; a cell of more than SPLIT_ABOVE times as many is split, into FAN_OUT cells at most.
ROWS_PER_CELL = 32_768
# The same for the approximate search, which compares a query with all rows of a few cells.
ROWS_PER_PROBED_CELL = 256
SPLIT_ABOVE = 4
FAN_OUT = 64
# Rows with equal values can't be parted; splitting ends here. Cell numbers of this depth fit in 63 bits.
MAX_DEPTH = 10
# Cells whose parts are sent to every task at most: some 40 MB with 20 features.
BROADCAST_CELLS = 4096
# Bounds are widened by this share, as sums are rounded.
SLACK = 1e-9
# Queries that meet a cell in one task at most, about, and the fewest for which they are spread over more cores.
QUERIES_PER_TASK = 200_000
LEAST_QUERIES_PER_TASK = 2_000
# Pairs whose distances a task holds at a time.
PAIRS = 4_000_000


def _dist(a: Sequence[Column], b: Sequence[Column]) -> Column:
    total = None
    for x, y in zip(a, b):
        d = (x - y) * (x - y)
        total = d if total is None else total + d
    return F.sqrt(total)


def _dist_to(point: Sequence[Column], pivot: Column) -> Column:
    return _dist(point, [pivot[i] for i in range(len(point))])


def split_into_cells(rows: DataFrame, features: Sequence[str], id_col: str, seed: int = 0,
                     rows_per_cell: int = ROWS_PER_CELL) -> tuple[DataFrame, list[DataFrame]]:
    """(``rows`` with their ``cell``, for each depth the cells that were split there).

    A split cell has one row: cell, parts (array of number, pivot, radius).
    """
    point = [F.col(f).cast("double") for f in features]
    rows, levels = rows.withColumn("cell", F.lit(0).cast("long")), []
    for depth in range(MAX_DEPTH):
        large = (rows.groupBy("cell").agg(F.count(F.lit(1)).alias("_n"))
                 .where(F.col("_n") > SPLIT_ABOVE * rows_per_cell)
                 .withColumn("_parts", F.least(F.lit(FAN_OUT), F.ceil(F.col("_n") / rows_per_cell)).cast("int")))
        # About twice as many rows as needed fall under the threshold; those with the smallest hashes are the pivots.
        sampled = (join_groups(rows, large, ["cell"]).withColumn("_u", unit_hash(f"{seed}:{depth}", id_col))
                   .where(F.col("_u") * F.col("_n") <= 2 * F.col("_parts") + 16))
        drawn = F.array_sort(F.collect_list(F.struct("_u", F.array(*point).alias("v"))))
        pivots = (sampled.groupBy("cell", "_parts").agg(drawn.alias("_drawn"))
                  .select("cell", F.slice("_drawn", F.lit(1), F.col("_parts"))["v"].alias("_pivots")).checkpoint())
        if pivots.isEmpty():
            break
        nearest = F.array_min(F.transform("_pivots", lambda p, i: F.struct(_dist_to(point, p).alias("d"), i.alias("i"))))
        rows = (join_groups(rows, pivots, ["cell"], "left", BROADCAST_CELLS).withColumn("_near", nearest)
                .withColumn("_d", F.col("_near.d"))
                .withColumn("cell", F.coalesce(F.col("cell") * FAN_OUT + 1 + F.col("_near.i"), F.col("cell")))
                .drop("_pivots", "_near").checkpoint())
        radii = rows.where("_d IS NOT NULL").groupBy("cell").agg(F.max("_d").alias("radius"))
        parts = (pivots.select(F.col("cell").alias("whole"), F.posexplode("_pivots").alias("i", "pivot"))
                 .withColumn("cell", F.col("whole") * FAN_OUT + 1 + F.col("i")).join(radii, "cell"))
        levels.append(parts.groupBy(F.col("whole").alias("cell"))
                      .agg(F.collect_list(F.struct(F.col("cell").alias("number"), "pivot", "radius")).alias("parts"))
                      .checkpoint())
        rows = rows.drop("_d")
    return rows, levels


def _descend(queries: DataFrame, levels: list[DataFrame], point: Sequence[Column], chosen) -> DataFrame:
    """``queries`` once for each unsplit cell that they reach: ``chosen(parts, depth)`` names the cells to enter.

    ``parts`` is an array of (d, number, radius), d being the distance from the query to the pivot.
    """
    at = queries.withColumn("cell", F.lit(0).cast("long"))
    for depth, split in enumerate(levels):
        measured = F.transform("parts", lambda p: F.struct(
            _dist_to(point, p["pivot"]).alias("d"), p["number"].alias("number"), p["radius"].alias("radius")))
        entered = F.when(F.col("parts").isNull(), F.array("cell")).otherwise(chosen(measured, depth)["number"])
        at = (join_groups(at, split, ["cell"], "left", BROADCAST_CELLS).withColumn("_next", F.explode(entered))
              .drop("parts", "cell").withColumnRenamed("_next", "cell"))
    return at


def _query_groups(queries: int, cells: int, cores: int) -> int:
    """Into how many groups the queries of a cell are dealt: enough to keep the cores busy, as each group costs a copy of the rows."""
    idle = min(math.ceil(cores / max(1, cells)), math.ceil(queries / LEAST_QUERIES_PER_TASK))
    return max(1, math.ceil(queries / QUERIES_PER_TASK / max(1, cells)), idle)


def keep_k_per_vector(refs: DataFrame, features: Sequence[str], id_col: str, k: int,
                      by: Sequence[str] = (), buckets: int = 64) -> DataFrame:
    """Drop reference rows that can never be anyone's k nearest.

    Rows with the same feature vector (and ``by`` values) are at the same
    distance from every query, and ties go to the smaller id, so only the k
    smallest ids of each such group can be chosen. The k smallest are found
    per (vector, id hash bucket) first and then per vector, so a vector
    shared by a large share of the rows is never ranked in one task.
    """
    key = [*features, *by]
    step = refs.withColumn("_hb", F.abs(F.xxhash64(F.col(id_col))) % buckets)
    w1 = Window.partitionBy(*key, "_hb").orderBy(id_col)
    step = step.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy(*key).orderBy(id_col)
    return (step.withColumn("_r", F.row_number().over(w2)).where(F.col("_r") <= k)
            .drop("_r", "_hb"))


def _closest(q: np.ndarray, bound: np.ndarray, r: np.ndarray, r_id: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k nearest rows of ``r`` within the bound of each row of ``q``: places in q, places in r, distances.

    Squared distances from a matrix product rule out most pairs. They are
    rounded, so the pairs that are left are measured again, value by value.
    """
    lengths = (r * r).sum(axis=1)
    product = np.vstack([-2.0 * r.T, lengths])
    step, found = max(1, PAIRS // max(1, len(r))), []
    for start in range(0, len(q), step):
        part = q[start:start + step]
        own = (part * part).sum(axis=1)
        slack = 1e-12 * (own + lengths.max(initial=0.0))
        squares = np.column_stack([part, np.ones(len(part))]) @ product
        limit = bound[start:start + step] ** 2 - own
        some = squares[:, ::8]
        if some.shape[1] >= k:  # the k-th of some rows bounds the k-th of all
            limit = np.fmin(limit, np.partition(some, k - 1, axis=1)[:, k - 1])
        left = ~(squares > (limit + slack)[:, None])  # keeps NaN, which is farther than any number
        i, j = np.divmod(np.flatnonzero(left), len(r))
        total = np.zeros(len(i))
        for x, y in zip(part.T, r.T):
            d = x[i] - y[j]
            total += d * d
        order = np.lexsort((r_id[j], total, i))
        i, j, total = i[order], j[order], total[order]
        near = np.arange(len(i)) - np.searchsorted(i, i) < k
        found.append((i[near] + start, j[near], np.sqrt(total[near])))
    return tuple(np.concatenate(c) for c in zip(*found))


def _meet(queries: DataFrame, cells: DataFrame, features: Sequence[str], k: int, keep: Sequence[str], differ_in: str | None,
          parts: int, tasks: int) -> DataFrame:
    """Of each cell that a query visits the k nearest rows within the query's ``_bound``: q_id, ``keep``, distance.

    A cell meets its queries in ``parts`` groups.
    """
    fields = [f for f in cells.schema if f.name in keep]
    schema = T.StructType([queries.schema["q_id"], *fields, T.StructField("distance", T.DoubleType())])
    names = [f.name for f in fields]

    def vectors(table: pa.Table, side: str) -> np.ndarray:
        return np.column_stack([table.column(f"{side}_{f}").to_numpy().astype(float) for f in features])

    def nearest(visits: pa.Table, rows: pa.Table) -> pa.Table:
        q, r = vectors(visits, "q"), vectors(rows, "r")
        bound = visits.column("_bound").fill_null(math.inf).to_numpy()
        r_id = rows.column("r_id").to_numpy()
        kinds = visits.column(f"q_{differ_in}").to_numpy() if differ_in else np.zeros(len(q))
        others = rows.column(f"r_{differ_in}").to_numpy() if differ_in else np.ones(len(r))
        found = []
        for kind in np.unique(kinds):
            mine, allowed = np.flatnonzero(kinds == kind), np.flatnonzero(others != kind)
            i, j, distance = _closest(q[mine], bound[mine], r[allowed], r_id[allowed], k)
            found.append((mine[i], allowed[j], distance))
        i, j, distance = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        columns = [visits.column("q_id").take(pa.array(i)), *(rows.column(c).take(pa.array(j)) for c in names), pa.array(distance)]
        return pa.table(columns, names=schema.names)

    own = [f"q_{f}" for f in features] + ([f"q_{differ_in}"] if differ_in else [])
    visits = queries.select("q_id", *own, "_bound", "cell", F.pmod(F.xxhash64("q_id"), F.lit(parts)).alias("part"))
    copies = cells.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    visits, copies = (df.repartition(tasks, "cell", "part") for df in (visits, copies))
    return visits.groupBy("cell", "part").cogroup(copies.groupBy("cell", "part")).applyInArrow(nearest, schema)


def nearest_neighbours(queries: DataFrame, refs: DataFrame, features: Sequence[str], k: int,
                       query_id: str, ref_id: str, ref_extra: Sequence[str] = (),
                       differ_in: str | None = None, seed: int = 0,
                       rows_per_cell: int | None = None, probe: int | None = None) -> DataFrame:
    """The k nearest reference rows of every query row.

    Returns query_id, nbr_rank (1..k), neighbour_id, distance, plus
    ``ref_extra`` columns of the neighbour prefixed ``nbr_``. Ties in
    distance go to the smaller reference id. ``differ_in`` names a column of
    both tables, without NULLs, in which a neighbour must differ from the query
    (for example the fold). A query gets fewer than k rows only when fewer than
    k reference rows are allowed; one whose nearest cell holds fewer than k
    allowed rows has no bound and enters every cell.

    ``probe`` turns the search approximate: each query then visits only
    ``probe`` small cells near it and skips the exactness bound.
    """
    feats = list(features)
    extra = [c for c in ref_extra if c not in feats]
    by = [differ_in] if differ_in else []
    refs = keep_k_per_vector(refs.select(*dict.fromkeys([ref_id, *feats, *extra, *by])), feats, ref_id, k, by=by)
    r = refs.select(F.col(ref_id).alias("r_id"), *[F.col(c).alias(f"r_{c}") for c in dict.fromkeys([*feats, *extra, *by])])
    q = queries.select(F.col(query_id).alias("q_id"), *[F.col(c).alias(f"q_{c}") for c in [*feats, *by]])
    per_cell = rows_per_cell or (ROWS_PER_CELL if probe is None else ROWS_PER_PROBED_CELL)
    cells, levels = split_into_cells(r, [f"r_{f}" for f in feats], "r_id", seed, per_cell)
    point = [F.col(f"q_{f}") for f in feats]
    keep = ["r_id"] + [f"r_{c}" for c in extra]
    free = q.withColumn("_bound", F.lit(None).cast("double"))

    def near(parts: Column, depth: int) -> Column:
        """Cells of the first split, then the nearest part of each."""
        return F.slice(F.array_sort(parts), 1, 1 if depth else probe or 1)

    def within_bound(parts: Column, depth: int) -> Column:
        return F.filter(parts, lambda p: F.col("_bound").isNull()
                        | (p["d"] - p["radius"] <= F.col("_bound") + SLACK * (p["d"] + p["radius"])))

    number, cores = cells.select("cell").distinct().count(), q.sparkSession.sparkContext.defaultParallelism
    n = q.count()
    parts = _query_groups(n, number, cores)
    tasks = min(2 * max(1, number) * parts, 64 * cores)  # more than groups, so that two seldom share a task
    visits = _descend(free, levels, point, near)
    if probe is None and levels:
        bounds = (_meet(visits, cells, feats, k, [], differ_in, parts, tasks).groupBy("q_id")
                  .agg(F.max("distance").alias("_bound"), F.count(F.lit(1)).alias("_m")).where(F.col("_m") >= k).drop("_m"))
        visits = _descend(q.join(bounds, "q_id", "left").checkpoint(), levels, point, within_bound)
    order = Window.partitionBy("q_id").orderBy("distance", "r_id")
    best = (_meet(visits, cells, feats, k, keep, differ_in, parts, tasks)
            .withColumn("nbr_rank", F.row_number().over(order)).where(F.col("nbr_rank") <= k))
    return best.select(F.col("q_id").alias(query_id), F.col("nbr_rank").cast("int"),
                       F.col("r_id").alias("neighbour_id"), "distance", *[F.col(f"r_{c}").alias(f"nbr_{c}") for c in extra])


def majority_vote(neighbours: DataFrame, query_id: str, label: str = "nbr_label",
                  k: int | None = None) -> DataFrame:
    """Unweighted vote of the (first k) neighbours: query_id, votes_1, pred_label.

    pred_label is 1 when more than half of the neighbours have label 1; a
    tie goes to 0.
    """
    nb = neighbours if k is None else neighbours.where(F.col("nbr_rank") <= k)
    votes = nb.groupBy(query_id).agg(F.count_if(F.col(label) == 1).cast("int").alias("votes_1"),
                                     F.count(F.lit(1)).alias("_n"))
    return votes.select(query_id, "votes_1",
                        (F.col("votes_1") * 2 > F.col("_n")).cast("int").alias("pred_label"))


def accuracy_by_k(neighbours: DataFrame, query_id: str, truth: str, max_k: int,
                  group: str | None = None) -> DataFrame:
    """Vote accuracy for every k in 1..max_k from one neighbour table.

    Running counts of label-1 neighbours over nbr_rank give each prefix's
    vote; the result has k, (group,) rows, correct.
    """
    w = Window.partitionBy(query_id).orderBy("nbr_rank").rowsBetween(Window.unboundedPreceding, 0)
    running = (neighbours.where(F.col("nbr_rank") <= max_k)
               .withColumn("_ones", F.sum((F.col("nbr_label") == 1).cast("int")).over(w))
               .withColumn("_pred", (F.col("_ones") * 2 > F.col("nbr_rank")).cast("int")))
    keys = ["nbr_rank"] + ([group] if group else [])
    return (running.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("_pred") == F.col(truth)).alias("correct"))
            .withColumnRenamed("nbr_rank", "k"))
