from __future__ import annotations

import random

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyfeed.operators import ordered
from tallyfeed.operators.ordered import middle_value, ordered_scan, positions


def brute(rows):
    """Exclusive scans per group in order, computed row by row."""
    df = pd.DataFrame(rows, columns=["g", "o", "v"]).sort_values(["g", "o"], na_position="first")
    out = {}
    for g, part in df.groupby("g", dropna=False, sort=False):
        seen = []
        for _, r in part.iterrows():
            vals = [x for x in seen if x is not None and not pd.isna(x)]
            res = {
                "count": len(seen),
                "sum": float(sum(vals)) if seen else None,
                "max": float(max(vals)) if vals else None,
                "last": (None if (not seen or seen[-1] is None or pd.isna(seen[-1])) else float(seen[-1])),
            }
            out[int(r["o"])] = res
            if seen:
                out[previous]["next"] = None if pd.isna(r["v"]) else float(r["v"])
            res["next"], previous = None, int(r["o"])
            seen.append(r["v"])
    return out


def check(spark, rows, partitions):
    hows = ["count", "sum", "max", "last", "next"]
    df = spark.createDataFrame(rows, "g STRING, o BIGINT, v BIGINT")
    got = ordered_scan(df, ["o"], [(h, None if h == "count" else "v", h) for h in hows], ["g"], partitions)
    want = brute(rows)
    for r in got.collect():
        w = want[r["o"]]
        assert r["count"] == w["count"]
        for h in ("sum", "max", "last", "next"):
            if w[h] is None:
                assert r[h] is None or (h == "sum" and r[h] == 0.0), (h, r, w)
            else:
                assert r[h] == w[h], (h, r, w)


def test_scan_with_hot_group_across_partitions(spark):
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        g = "hot" if rng.random() < 0.6 else rng.choice(["a", "b", None, "c"])
        v = None if rng.random() < 0.1 else rng.randint(-5, 50)
        rows.append((g, i, v))
    check(spark, rows, 7)


def test_a_long_partition_is_scanned_in_slices(spark, monkeypatch):
    """One partition of 900 rows; windows see at most 16 of them at a time."""
    monkeypatch.setattr(ordered, "SLICE_BITS", 4)
    rng = random.Random(6)
    check(spark, [(rng.choice(["hot", "hot", "hot", "a", None]), i, rng.choice([None, 1, 2, 9])) for i in range(900)], 1)


def test_partitions_do_not_grow_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(ordered, "SLICE_BITS", 6)
    longest = lambda n: ordered._slices(spark.range(n), ["id"], None).groupBy("_slice").count().agg({"count": "max"}).first()[0]
    assert max(longest(4_000), longest(16_000)) < 400


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(st.tuples(st.sampled_from(["x", "y", None]), st.one_of(st.none(), st.integers(-9, 9))), min_size=1, max_size=60),
    st.integers(1, 9),
)
def test_scan_matches_row_by_row(spark, items, partitions):
    rows = [(g, i, v) for i, (g, v) in enumerate(items)]
    check(spark, rows, partitions)


def test_positions_and_kth(spark):
    vals = random.Random(1).sample(range(10_000), 500)
    df = spark.createDataFrame([(v,) for v in vals], "s BIGINT")
    got = {r["s"]: r["pos"] for r in positions(df, ["s"], partitions=5).collect()}
    assert got == {v: i for i, v in enumerate(sorted(vals))}


@pytest.mark.parametrize("n", [0, 1, 2, 3, 500, 3001])
def test_middle_value(spark, n):
    vals = [v**3 for v in random.Random(n).sample(range(10_000), n)]
    df = spark.createDataFrame([(v,) for v in [*vals, None]], "s BIGINT")
    assert middle_value(df, "s", partitions=3) == (sorted(vals)[n // 2] if n else None)
    same = df.selectExpr("s * 0 AS s")
    assert middle_value(same, "s") == (0 if n else None)
