from __future__ import annotations

from pyspark.sql import functions as F

from feeds import messages
from tallyfeed.operators.keyed import latest_and_rejected
from tallyfeed.operators.messages import parse_records, parse_records_strict, rejects, split_raw

# Edge cases of the record format: (line, raw split ok, typed ok).
EDGES = [
    ("a,1,2,8,extra", True, True),
    ("a,1,2,+8", True, True),
    ("a,1,2,08", True, True),
    ("a,1,2,-8", True, True),
    (",1,2,3", True, True),
    ("a,1,2", False, False),
    ("", False, False),
    ("a,1,2,", False, False),
    ("a,1,2,,,", False, False),
    ("a,1,2,,x", True, False),
    ("a,1,2, 8", True, False),
    ("a,1,2,8 ", True, False),
    ("a,1,2,8\r", True, False),
    ("a,1,2,8.5", True, False),
    ("a,1,2,2147483648", True, False),
    ("a,1,2,-2147483648", True, True),
    ('"a,b",1,2,3', True, False),
    ("program,season,episode,rating", True, False),
    ("a,1,2,٨", True, False),
    ("a;1;2;3", False, False),
    ("a\t1\t2\t3", False, False),
]


def test_split_and_parse_edges(spark):
    df = messages(spark, [e[0] for e in EDGES])
    raw = {r["seq"] for r in split_raw(df).collect()}
    typed = {r["seq"]: r for r in parse_records(df).collect()}
    for i, (line, raw_ok, typed_ok) in enumerate(EDGES):
        assert ((100 + i) in raw) == raw_ok, line
        assert ((100 + i) in typed) == typed_ok, line
    assert typed[101]["rating"] == 8 and typed[102]["rating"] == 8 and typed[103]["rating"] == -8
    assert typed[104]["program"] == ""
    assert typed[115]["rating"] == -2147483648


def test_raw_fields_are_verbatim(spark):
    df = messages(spark, ["a,1,2,08,x", '"a,b",1,2,3'])
    rows = {r["seq"]: r for r in split_raw(df).collect()}
    assert tuple(rows[100])[1:] == ("a", "1", "2", "08")
    assert tuple(rows[101])[1:] == ('"a', 'b"', "1", "2")


def test_first_reason_wins(spark):
    df = messages(spark, ["a,1", "a,x,y,z", "a,1,y,z", "a,1,2,z", "", "program,season,episode,rating"])
    got = {r["seq"]: r["reason"] for r in rejects(df).collect()}
    assert got == {
        100: "too_few_fields",
        101: "bad_season",
        102: "bad_episode",
        103: "bad_rating",
        104: "too_few_fields",
        105: "bad_season",
    }


def test_strict_parse_stops_on_bad_value(spark):
    import pytest

    df = messages(spark, ["a,1,2,3", "a,1,2,x"])
    with pytest.raises(Exception, match="invalid record"):
        parse_records_strict(df).collect()
    assert parse_records_strict(df.where(F.col("seq") == 100)).count() == 1


def test_latest_and_rejected_in_one_pass(spark):
    """Made-up lines: corrections, copies of messages, a repeated bad line, and programs without a name."""
    lines = ["a,1,1,5", "a,1,1", "a,1,1,7", "a,1,1", "b,x,1,5", ",1,1,3", "", "a,1,2,99999999999", "b,1,1,+4,,"]
    log = messages(spark, lines)
    got = latest_and_rejected(log.union(log.where("seq % 2 = 0"))).collect()
    assert sorted(tuple(r)[:5] for r in got if r.reason is None) == [("", 1, 1, 3, 105), ("a", 1, 1, 7, 102), ("b", 1, 1, 4, 108)]
    assert all(r.value is None for r in got if r.reason is None)
    assert sorted((r.seq, r.value, r.reason) for r in got if r.reason) == [
        (101, "a,1,1", "too_few_fields"), (103, "a,1,1", "too_few_fields"), (104, "b,x,1,5", "bad_season"),
        (106, "", "too_few_fields"), (107, "a,1,2,99999999999", "bad_rating"),
    ]
