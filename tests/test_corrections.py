"""Repairs of a feed after something went wrong, on small made-up feeds."""

from __future__ import annotations

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from feeds import LINES_DDL, MESSAGE_DDL, T0, write_feed
from tallyfeed.operators import effects, keyed, log_audit
from tallyfeed.plans import line_jobs
from tallyfeed.sources.topic_log import read_log

RATING_DDL = "program string, season int, episode int, rating int"


def test_published_lines_are_no_longer_missing(spark, scratch_dir, monkeypatch):
    """Of equal lines the last are missing; white space, case and empty lines count."""
    rng = random.Random(3)
    lines = [(f"f{k // 20}", k % 20 + 1, rng.choice(["a,1,1,5", "a,1,1,5 ", "A,1,1,5", "", "b\r", "c"])) for k in range(120)]
    sent = [(10 + k, "ratings" if k % 5 else "other", 0, k, None, rng.choice(["a,1,1,5", "", "b\r", "unknown"]), T0) for k in range(50)]
    messages = spark.createDataFrame(sent + sent[:15], MESSAGE_DDL)
    feed = write_feed(spark, scratch_dir, messages, lines=spark.createDataFrame(rng.sample(lines, 120), LINES_DDL))
    unused = [m[5] for m in sent if m[1] == "ratings"]
    want = []
    for line in lines:
        if line[2] in unused:
            unused.remove(line[2])
        else:
            want.append(line)
    folders = []
    publish = line_jobs.publish
    monkeypatch.setattr(line_jobs, "publish", lambda rows, folder: (folders.append(folder), publish(rows, folder)))
    assert sorted(tuple(r) for r in line_jobs.publish_missing_lines(spark, feed).collect()) == want
    added = read_log(spark, folders[0])
    assert [r.value for r in added.orderBy("seq").collect()] == [line[2] for line in want]
    assert added.agg({"seq": "min"}).first()[0] == 60
    whole = messages.where("topic = 'ratings'").unionByName(added)
    assert log_audit.missing_lines(spark.createDataFrame(lines, LINES_DDL), whole).count() == 0


def test_table_without_withdrawn_records(spark):
    rng = random.Random(8)
    base = [("x", 1, k, rng.choice([None, 4]), k) for k in range(10)]
    records = [("x", 1, rng.randint(5, 20), rng.randint(1, 9), 100 + k, rng.random() < 0.5) for k in range(60)]
    got = keyed.without(
        spark.createDataFrame(base, RATING_DDL + ", seq long"),
        spark.createDataFrame(records + records[:20], RATING_DDL + ", seq long, bad boolean"),
        F.col("bad"),
    )
    rows = [(*r, False) for r in base] + records
    for r in got.collect():
        mine = [x for x in rows if x[2] == r.episode]
        last = max(mine, key=lambda x: x[4])
        left = max((x for x in mine if not x[5]), key=lambda x: x[4], default=(None,) * 6)
        assert (r.rating, r.seq, r.old_rating, r.lost) == (left[3], left[4], last[3], last[5])
    assert got.count() == len({x[2] for x in rows})


def test_delivery_of_sends(spark):
    """Send 2 never arrived, 4 overtook 3, 5 was written twice, and the consumer read one message three times."""
    sends = {10: (7, 0), 11: (7, 1), 12: (7, 4), 13: (7, 3), 14: (7, 5), 20: (7, 5), 15: (8, 9), 99: (9, 1)}
    producers = spark.createDataFrame([(seq, *send) for seq, send in sends.items()], "seq long, producer_id long, send_no long")
    log = spark.createDataFrame([(s,) for s in (10, 11, 11, 11, 12, 13, 14, 15, 16, 20)], "seq long")
    got = sorted(tuple(r) for r in log_audit.producer_delivery(log, producers).collect())
    assert got == [(7, 5, 1, 1, 2, 1), (8, 1, 0, 0, 0, 0)]


@pytest.mark.parametrize("case", ["mixed", "one program", "all equal", "no ratings"])
def test_effects_solve_the_least_squares(spark, case):
    rng = random.Random(5)
    programs = 1 if case == "one program" else 12
    keys = sorted({(f"p{int(programs * rng.random() ** 2)}", rng.randint(1, 3), int(30 * rng.random() ** 2)) for _ in range(300)})
    rate = {"all equal": lambda: 7, "no ratings": lambda: None}.get(case, lambda: rng.choice([None, 1, 5, 6, 9, 100]))
    rows = [(*key, rate()) for key in keys]
    got = sorted(tuple(r) for r in effects.program_and_episode_effects(spark.createDataFrame(rows, RATING_DDL)).collect())
    rated = [r for r in rows if r[3] is not None]
    assert [g[:4] for g in got] == rated
    if not rated:
        return
    units = sorted({r[0] for r in rated}) + sorted({r[2] for r in rated})
    ratings = np.array([r[3] for r in rated], float)
    design = np.array([[u == r[0] or u == r[2] for u in units] for r in rated], float)
    weights = np.linalg.solve(design.T @ design + np.eye(len(units)), design.T @ (ratings - ratings.mean()))
    assert [g[5] for g in got] == pytest.approx(list(ratings.mean() + design @ weights), abs=1e-7)
    assert [g[4] for g in got] == pytest.approx([ratings.mean() + weights[units.index(r[0])] for r in rated], abs=1e-7)
