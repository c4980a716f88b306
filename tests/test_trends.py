"""New views of the feed against plain Python on small made-up feeds."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from feeds import T0
from tallyfeed.operators import offsets, similar, spelling, trends
from tallyfeed.operators.asof import last_before
from tallyfeed.operators.variants import misspelt_names


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_close_names_equal_all_pairs(spark):
    rng = random.Random(4)
    names = {"", "a", "é", "ab", "part 1", "part 2", "part 11", "a" * 400, "a" * 401 + "b"}
    for _ in range(60):
        name = "".join(rng.choices("abcé 1", k=rng.choice([2, 4, 6, 7, 8, 9, 12, 30])))
        names.add(name)
        for _ in range(4):
            letters = list(name)
            for _ in range(rng.randint(1, 3)):
                at = rng.randint(0, len(letters))
                letters[at : at + rng.randint(0, 1)] = rng.choices("abcé1", k=rng.randint(0, 1))
            names.add("".join(letters))
    digits = lambda s: [c for c in s if c in "0123456789"]
    want = [(a, b, edits(a, b)) for a in names for b in names if a.encode() < b.encode() and abs(len(a) - len(b)) <= 2 and digits(a) == digits(b)]
    frame = spark.createDataFrame([(n,) for n in [*names, None, "ab"]], "name string")
    assert sorted(tuple(r) for r in spelling.close_names(frame).collect()) == sorted(w for w in want if w[2] <= 2)


def test_misspelt_names_count_messages_of_all_variants(spark):
    stored = spark.createDataFrame([("Night Watch",), ("Nite Watch",), ("Part 1",), ("Part 2",)], "program string")
    records = spark.createDataFrame([("night watch ",), ("Night Watch",), ("Night Wacth",)], "program string")
    got = sorted(tuple(r) for r in misspelt_names(stored, records).collect())
    assert got == [("night wacth", "night watch", 2, 1, 2)]


@pytest.mark.parametrize("stretch", [1, 3, 1024])
def test_last_before_equals_a_walk(spark, stretch):
    rng = random.Random(stretch)
    rows = [(rng.choice("ab"), rng.randint(0, 60), rng.randint(0, 9), f"v{k}") for k in range(80)]
    rows = list({r[:3]: r for r in rows}.values())
    asked = sorted({(rng.choice("abc"), rng.randint(-2, 70)) for _ in range(60)})
    got = last_before(
        spark.createDataFrame(asked, "g string, at long"), spark.createDataFrame(rows, "g string, at long, tie int, v string"), ["g"], "at", "v", "tie", stretch
    )
    want = [(g, at, max(((r[1], r[2], r[3]) for r in rows if r[0] == g and r[1] < at), default=(None,))[-1]) for g, at in asked]
    assert sorted(tuple(r) for r in got.collect()) == want


def test_time_lag_of_commits(spark):
    at = lambda minutes: T0 + dt.timedelta(minutes=minutes)
    log = spark.createDataFrame([("t", 0, k, k, at(k)) for k in range(5)] + [("t", 0, 4, 9, at(3))], "topic string, topic_partition int, msg_offset long, seq long, created_at timestamp")
    commits = [("g", "t", 0, 0, at(9), None), ("g", "t", 0, 2, at(0.99), "x"), ("g", "t", 0, 2, at(0.99), None), ("g", "t", 0, 99, at(5), None), ("g", "t", 1, 3, at(5), None)]
    frame = spark.createDataFrame(commits, "group_id string, topic string, topic_partition int, next_offset long, committed_at timestamp, metadata string")
    got = sorted((r.topic_partition, r.next_offset, r.lag_seconds) for r in offsets.time_lag(log, frame).collect())
    assert [g[:2] for g in got] == [(0, 0), (0, 2), (0, 99), (1, 3)] and [g[2] for g in got] == [None, -1, 120, None]


def test_totals_at_any_moment(spark):
    rng = random.Random(1)
    rows = [(rng.choice("xy"), 1, rng.randint(1, 4), rng.choice([None, 0, 3, 5, 5]), k) for k in range(120)]
    got = trends.totals_over_time(spark.createDataFrame(rows, "program string, season int, episode int, rating int, seq long")).collect()
    for program in "xy":
        for moment in range(120):
            latest = {r[2]: r[3] or 0 for r in rows if r[0] == program and r[4] <= moment}
            total = [r.total for r in got if r.program == program and r.seq <= moment and (r.until_seq is None or r.until_seq > moment)]
            assert sum(latest.values()) == (total[0] if total else 0) and len(total) <= 1


def test_totals_with_copies_of_rows(spark):
    """Rows that come twice change a total once."""
    rows = [("x", 1, 1, 5, 0), ("x", 1, 1, 7, 1), ("x", 1, 2, None, 2), ("x", 1, 2, 4, 3), ("y", 1, 1, 2, 4), ("x", 1, 1, 1, 5)]
    got = trends.totals_over_time(spark.createDataFrame(rows + rows[1:], "program string, season int, episode int, rating int, seq long"))
    assert sorted(map(tuple, got.collect()), key=str) == [("x", 0, 5, 1), ("x", 1, 7, 3), ("x", 3, 11, 5), ("x", 5, 5, None), ("y", 4, 2, None)]


def test_form_over_decades(spark):
    """A message with a date far from the others neither spoils nor outweighs them."""
    days = [dt.datetime(1971, 5, 1, 3), dt.datetime(2026, 1, 1, 12), dt.datetime(2026, 1, 8, 12), dt.datetime(2026, 1, 8, 13)]
    rows = [("x", rating, day) for rating, day in zip((9, 4, 8, 8), days)]
    got = trends.recent_form(spark.createDataFrame(rows, "program string, rating int, created_at timestamp")).orderBy("day").collect()
    older, newer = 0.5 ** (7.5 / 7), 0.5 ** (0.5 / 7) + 0.5 ** (11 / 24 / 7)
    assert [r.form for r in got] == pytest.approx([9, 4, (4 * older + 8 * newer) / (older + newer)])


def test_level_shift_equals_trying_all_cuts(spark):
    rng = random.Random(6)
    table = {f"p{k}": [rng.choice([None, 1, 2, 2**31 - 1] if k == 1 else [None, 3, 4, 5]) for _ in range(rng.randint(1, 25))] for k in range(40)}
    table |= {"tie": [1, 2, 1, 2, 1], "even": [4, 4, 4], "none": [None]}
    rows = [(p, 1 + k // 5, k % 5, r) for p, ratings in table.items() for k, r in enumerate(ratings)]
    got = {r.program: r for r in trends.level_shifts(spark.createDataFrame(rows, "program string, season int, episode int, rating int")).collect()}
    spread = lambda part: sum(Fraction(r) ** 2 for r in part) - Fraction(sum(part)) ** 2 / len(part)
    for program, ratings in table.items():
        rated = [(k, r) for k, r in enumerate(ratings) if r is not None]
        values = [r for _, r in rated]
        if len(set(values)) < 2:
            assert program not in got
            continue
        cut = min(range(1, len(values)), key=lambda c: (spread(values[:c]) + spread(values[c:]), c))
        r, place = got[program], rated[cut][0]
        assert (r.season, r.episode) == (1 + place // 5, place % 5)
        assert r.explained == pytest.approx(float(1 - (spread(values[:cut]) + spread(values[cut:])) / spread(values)))
        assert (r.mean_before, r.mean_after) == pytest.approx((sum(values[:cut]) / cut, sum(values[cut:]) / (len(values) - cut)))


@pytest.mark.parametrize("least", [0.2, 0.5, 1.0])
@pytest.mark.parametrize("block", [4, 4096])
def test_similar_programs_equal_all_pairs(spark, monkeypatch, least, block):
    monkeypatch.setattr(similar, "BLOCK", block)
    rng = random.Random(2)
    profiles = {f"p{k:02}": {(1, int(20 * rng.random() ** 2), rng.randint(1, 2)) for _ in range(rng.choice([1, 3, 10, 35]))} for k in range(50)}
    profiles["copy"] = set(profiles["p03"])
    rows = [(p, *e) for p, entries in profiles.items() for e in entries] + [("p00", 9, 9, None)]
    got = similar.similar_programs(spark.createDataFrame(rows, "program string, season int, episode int, rating int"), least)
    want = []
    for a in profiles:
        for b in profiles:
            both = profiles[a] & profiles[b]
            if a < b and len(both) / len(profiles[a] | profiles[b]) >= least:
                want.append((a, b, len(both), len(both) / len(profiles[a] | profiles[b])))
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_unlike_programs_are_not_paired_outside_a_task():
    """Of 300 programs that all share one entry, only the two with nothing else leave the task that counts them."""
    sizes = np.full(300, 9)
    sizes[[7, 250]] = 1
    row = pa.array([(sizes * 300 + np.arange(300)).tolist()])
    batch = pa.RecordBatch.from_arrays([pa.array([0]), row, row], ["cell", "these", "those"])
    found = [r for part in similar._count_shared(1, 300, 0.2)([batch]) for r in part.to_pylist()]
    assert found == [{"a": 7, "b": 250, "shared": 1, "similarity": 1.0}]
