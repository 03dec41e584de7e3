"""Neighbour search: pruning never changes the answer; one search scores every k."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from credence.operators import neighbours as N
from credence.plans import neighbours as K
from tests.conftest import duck


def test_pruned_search_equals_brute_force_on_clustered_points(spark):
    # Made-up points: three tight clusters far apart plus exact distance ties.
    rng = np.random.default_rng(5)
    pts = np.concatenate([rng.normal(c, 0.5, size=(40, 2)) for c in (0, 50, 100)])
    pts[:4] = [[1, 1], [1, 1], [2, 2], [2, 2]]
    rows = [(i, float(x), float(y), i % 2) for i, (x, y) in enumerate(pts)]
    df = spark.createDataFrame(rows, "id long, a double, b double, label int")
    queries, refs = df.where("label = 0"), df.where("label = 1")
    got = N.nearest_neighbours(queries.select("id", "a", "b"), refs, ["a", "b"], 3, "id", "id", rows_per_cell=10)
    got = {(r["id"], r["nbr_rank"]): r["neighbour_id"] for r in got.collect()}
    q = {r[0]: r for r in rows if r[3] == 0}
    ref = [r for r in rows if r[3] == 1]
    for qid, (_, x, y, _) in q.items():
        order = sorted(ref, key=lambda r: ((r[1] - x) ** 2 + (r[2] - y) ** 2, r[0]))[:3]
        assert [got[(qid, k)] for k in (1, 2, 3)] == [r[0] for r in order]


def test_cells_split_again_until_they_are_small(spark, monkeypatch):
    # Made-up points: a dense cloud beside a wide one, with values on a grid so that many distances tie.
    monkeypatch.setattr(N, "FAN_OUT", 3)
    rng = np.random.default_rng(8)
    pts = np.concatenate([rng.normal(0, 3, size=(500, 2)), rng.normal(40, 20, size=(200, 2))]).round()
    df = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(pts)], "id long, a double, b double")
    refs = N.keep_k_per_vector(df, ["a", "b"], "id", 4)
    cells, levels = N.split_into_cells(refs, ["a", "b"], "id", rows_per_cell=4)
    assert len(levels) > 2 and cells.count() == refs.count()
    assert cells.groupBy("cell").count().agg({"count": "max"}).first()[0] <= 16
    assert all(len(r["parts"]) <= 3 for level in levels for r in level.collect())
    found = N.nearest_neighbours(df, df, ["a", "b"], 4, "id", "id", rows_per_cell=4).collect()
    got = {(r["id"], r["nbr_rank"]): r["neighbour_id"] for r in found}
    for i, p in enumerate(pts):
        order = np.lexsort([np.arange(len(pts)), ((pts - p) ** 2).sum(axis=1)])[:4]
        assert [got[i, n] for n in (1, 2, 3, 4)] == order.tolist()


def test_a_cell_passes_on_no_more_than_k_rows_per_query(spark):
    # Made-up points on a grid, so that many distances tie; a neighbour must be of another kind.
    rng = np.random.default_rng(3)
    pts = rng.integers(0, 12, size=(300, 2))
    rows = spark.createDataFrame([(i, float(x), float(y), i % 3, 0) for i, (x, y) in enumerate(pts)],
                                 "q_id long, q_a double, q_b double, q_kind int, cell int").withColumn("_bound", F.lit(None).cast("double"))
    cells = rows.selectExpr("q_id AS r_id", "q_a AS r_a", "q_b AS r_b", "q_kind AS r_kind", "cell")
    met = N._meet(rows, cells, ["a", "b"], 4, ["r_id"], "kind", 2, 4).collect()
    assert len(met) == 4 * len(pts)
    got = {}
    for r in sorted(met, key=lambda r: (r["distance"], r["r_id"])):
        got.setdefault(r["q_id"], []).append(r["r_id"])
    for i, p in enumerate(pts):
        order = np.lexsort([np.arange(len(pts)), ((pts - p) ** 2).sum(axis=1)])
        assert got[i] == [j for j in order.tolist() if j % 3 != i % 3][:4]


def test_rows_are_copied_no_more_than_cores_need():
    for cells, cores in ((1, 12), (5, 12), (40, 12), (40, 8)):
        copies = N._query_groups(130_000, cells, cores)
        assert cores <= cells * copies < cores + cells
    assert N._query_groups(30_000_000, 1, 12) == 150 and N._query_groups(30_000_000, 1000, 12) == 1


def test_no_reference_rows_give_no_votes(spark):
    df = spark.createDataFrame([(1, 0.0, 1)], "id long, a double, label int")
    found = N.nearest_neighbours(df.select("id", "a"), df.where("id < 0"), ["a"], 3, "id", "id", ref_extra=["label"])
    assert N.majority_vote(found, "id").collect() == []


def test_cv_accuracy_by_k_matches_brute_force(spark, mid_dir):
    got = {r["k"]: r["cv_accuracy"] for r in K.cv_accuracy_by_k(spark, mid_dir, max_k=9).collect()}
    sql = K.KNN_CV_ACCURACY_SQL.replace("nbr_rank <= 5", "nbr_rank <= {k}")
    con = duck(mid_dir)
    for k in (1, 4, 9):
        rows = con.execute(sql.format(k=k) if "{k}" in sql else sql).fetchall()
        want = sum(r[3] for r in rows) / len(rows)
        assert abs(got[k] - want) < 1e-12


def test_tuning_history_shape(spark, mid_dir):
    hist = K.knn_tuning(spark, mid_dir, trials=8, max_k=9, startup=3).collect()
    assert [r["trial"] for r in hist] == list(range(1, 9))
    assert sum(r["best"] for r in hist) == 1
    assert all(1 <= r["k"] <= 9 for r in hist)


def test_duplicate_vectors_keep_exact_answer(spark):
    # Made-up points: one vector repeated 300 times plus a few distinct ones.
    rows = [(i, 1.0, 1.0, 1) for i in range(300)] + [(1000 + i, float(i), 0.0, 1) for i in range(5)]
    rows += [(5000, 1.1, 1.0, 0), (5001, 3.0, 0.0, 0)]
    df = spark.createDataFrame(rows, "id long, a double, b double, label int")
    assert N.keep_k_per_vector(df.where("label = 1"), ["a", "b"], "id", 3).count() == 3 + 5
    got = N.nearest_neighbours(df.where("label = 0").select("id", "a", "b"), df.where("label = 1"),
                               ["a", "b"], 3, "id", "id", rows_per_cell=1)
    got = {(r["id"], r["nbr_rank"]): r["neighbour_id"] for r in got.collect()}
    assert [got[(5000, k)] for k in (1, 2, 3)] == [0, 1, 2]
    assert [got[(5001, k)] for k in (1, 2, 3)] == [1003, 1002, 1004]


def test_approximate_neighbours_recall_against_exact(spark, mid_dir):
    exact = {(r["app_id"], r["neighbour_id"]) for r in K.knn_neighbours(spark, mid_dir).collect()}
    approx = K.approx_knn_neighbours(spark, mid_dir).collect()
    assert {r["nbr_rank"] for r in approx} <= {1, 2, 3, 4, 5}
    hits = sum((r["app_id"], r["neighbour_id"]) in exact for r in approx)
    assert hits / len(exact) >= 0.9
