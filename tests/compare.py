"""Comparison of a Spark result with rows from DuckDB, tolerant of float noise."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item(), places)
    return v


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_df, duck_rows, key_count: int = 1, places: int = 6, rel: float = 1e-7):
    """Assert the Spark DataFrame holds the same rows as ``duck_rows``.

    Rows are matched by their first ``key_count`` columns; floats compare
    with a relative tolerance.
    """
    got = [tuple(r) for r in spark_df.collect()]
    want = [tuple(r) for r in duck_rows]
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"

    def key(r):
        return tuple(("" if v is None else str(_norm(v, places))) for v in r[:key_count])

    g = {key(r): r for r in got}
    w = {key(r): r for r in want}
    assert len(g) == len(got), "spark result has repeated keys"
    assert g.keys() == w.keys(), f"keys differ, e.g. {list(set(g) ^ set(w))[:5]}"
    cols = spark_df.columns
    bad = []
    for k in g:
        for i, (a, b) in enumerate(zip(g[k], w[k])):
            a, b = _norm(a, 12), _norm(b, 12)
            if isinstance(a, int) and isinstance(b, float) or isinstance(a, float) and isinstance(b, int):
                a, b = float(a), float(b)
            if not _close(a, b, rel):
                bad.append((k, cols[i], a, b))
    assert not bad, f"{len(bad)} cells differ, e.g. {bad[:5]}"
