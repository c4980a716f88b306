from __future__ import annotations

import datetime as dt
import math
import os
import random

from feeds import T0
from tallyfeed.operators import approx
from tallyfeed.plans import common, log_jobs, report_jobs


def sf(data_root, name="sf0.01"):
    return os.path.join(data_root, name)


def test_distinct_programs_within_five_percent(spark, data_root):
    d = sf(data_root)
    est = log_jobs.approx_distinct_programs(spark, d).first()["est_programs"]
    exact = common.records(spark, d).select("program").distinct().count()
    assert abs(est - exact) <= 0.05 * exact


def test_distinct_keys_per_program_exact(spark, data_root):
    d = sf(data_root)
    got = {r["program"]: r["est_keys"] for r in log_jobs.approx_distinct_episodes_per_program(spark, d).collect()}
    exact = {
        r["program"]: r["n"]
        for r in common.records(spark, d).select("program", "season", "episode").distinct().groupBy("program").count().withColumnRenamed("count", "n").collect()
    }
    assert got == exact


def test_quantiles_within_rank_tolerance(spark, data_root):
    d = sf(data_root)
    table = common.current_table(spark, d)
    got = {r["program"]: (r["median"], r["p90"]) for r in report_jobs.approx_rating_quantiles(spark, d).collect()}
    ratings = {}
    for r in table.where("rating IS NOT NULL").select("program", "rating").collect():
        ratings.setdefault(r["program"], []).append(r["rating"])
    assert set(got) == set(ratings)
    for p, vals in ratings.items():
        vals.sort()
        n = len(vals)
        tol = max(1, math.floor(0.01 * n))
        for q, value in zip((0.5, 0.9), got[p]):
            target = math.ceil(q * n)
            allowed = {vals[i - 1] for i in range(max(1, target - tol), min(n, target + tol) + 1)}
            assert value in allowed, (p, q, value)


def test_sample_size_and_rows(spark, data_root):
    d = sf(data_root)
    sample = log_jobs.sample_messages(spark, d)
    rows = sample.collect()
    n = common.log(spark, d).select("seq").distinct().count()
    mean = 0.01 * n
    assert abs(len(rows) - mean) <= 4 * math.sqrt(mean) + 1
    assert len({r["seq"] for r in rows}) == len(rows)
    log = {r["seq"]: (r["topic"], r["value"]) for r in common.log(spark, d).collect()}
    assert all(log[r["seq"]] == (r["topic"], r["value"]) for r in rows)
    again = {r["seq"] for r in approx.bernoulli_sample(common.log(spark, d), 0.01).collect()}
    assert again == {r["seq"] for r in rows}


def test_episodes_by_span_of_days(spark):
    rng = random.Random(3)
    day = lambda k: T0 + dt.timedelta(days=k, hours=rng.randint(0, 23))
    busy = [("x", rng.randint(1, 9), rng.randint(1, 900), day(rng.choice([0, 1, 2, 5, 6, 7, 8, 40, 41]))) for _ in range(30_000)]
    rows = busy + [("y", 1, k % 50, day(100)) for k in range(90)] + [("y", 1, k, day(106)) for k in range(99)]
    frame = spark.createDataFrame(rows, "program string, season int, episode int, created_at timestamp")
    got = approx.distinct_by_span(approx.daily_sketches(frame)).collect()
    by_day = {}
    for *key, created in rows:
        by_day.setdefault(created.date(), set()).add(tuple(key))
    assert {r.day for r in got} == set(by_day)
    for r in got:
        for n in (1, 7, 30):
            exact = len(set().union(*(by_day.get(r.day - dt.timedelta(days=k), ()) for k in range(n))))
            assert abs(r[f"last_{n}"] - exact) <= (0 if exact < 100 else 0.05 * exact)
