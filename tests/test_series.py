from __future__ import annotations

import random

from feeds import SNAPSHOT_DDL
from tallyfeed.operators import keyed, reports, series


def random_table(spark, seed=3, n=300):
    rng = random.Random(seed)
    rows = []
    seen = set()
    while len(rows) < n:
        key = (rng.choice(["big", "big", "big", "s1", "s2"]), rng.randint(1, 6), rng.randint(0, 40))
        if key in seen:
            continue
        seen.add(key)
        rating = None if rng.random() < 0.05 else rng.randint(1, 4)
        rows.append((*key, rating, len(rows), None))
    return keyed.table_rows(spark.createDataFrame(rows, SNAPSHOT_DDL)), rows


def brute_series(rows):
    out = {}
    for p, s, e, r, *_ in rows:
        if r is not None:
            out.setdefault(p, []).append((e, r))
    return {p: sorted(v) for p, v in out.items()}


def test_points_running_totals_and_moving_average(spark):
    table, rows = random_table(spark)
    want = brute_series(rows)
    pts = {}
    for r in series.series_points(table).collect():
        pts.setdefault(r["program"], {})[r["pos"]] = (r["episode"], r["rating"])
    assert {p: [v[i] for i in range(len(v))] for p, v in pts.items()} == want
    for r in series.running_totals(table).collect():
        assert r["running_total"] == sum(x for _, x in want[r["program"]][: r["pos"] + 1])
    for r in series.moving_average(table).collect():
        window = [x for _, x in want[r["program"]][max(0, r["pos"] - 2) : r["pos"] + 1]]
        assert abs(r["moving_avg"] - sum(window) / len(window)) < 1e-9
    arrays = {r["program"]: [tuple(p) for p in r["points"]] for r in series.program_series(table).collect()}
    assert arrays == want


def test_top_episodes_and_gaps(spark):
    table, rows = random_table(spark, seed=9)
    got = {(r["program"], r["rank"]): (r["season"], r["episode"], r["rating"]) for r in reports.top_episodes(table).collect()}
    by_program = {}
    for p, s, e, r, *_ in rows:
        if r is not None:
            by_program.setdefault(p, []).append((-r, s, e))
    for p, v in by_program.items():
        for i, (nr, s, e) in enumerate(sorted(v)[:3]):
            assert got[(p, i + 1)] == (s, e, -nr)
    gaps = {(r["program"], r["season"]): r["missing"] for r in reports.coverage_gaps(table).collect()}
    eps = {}
    for p, s, e, *_ in rows:
        if e >= 1:
            eps.setdefault((p, s), set()).add(e)
    want = {k: max(v) - len(v) for k, v in eps.items() if max(v) - len(v) > 0}
    assert gaps == want
