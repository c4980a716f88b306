from __future__ import annotations

from pyspark.sql import functions as F

from feeds import SNAPSHOT_DDL, messages, three_programs
from tallyfeed.operators import keyed, reports, series
from tallyfeed.operators.messages import parse_records


def table_of(spark, lines, first_seq=100):
    return keyed.latest_by_key(parse_records(messages(spark, lines, first_seq)))


def test_totals_labels_and_series(spark):
    table = table_of(spark, three_programs())
    totals = [tuple(r) for r in reports.sorted_program_totals(table).collect()]
    assert totals == [("Harbour Lights", 30), ("Night Bus", 20), ("Old Maps", 10)]
    labels = [r["label"] for r in reports.labelled_shares(table).orderBy("program").collect()]
    assert labels == ["Harbour Lights(50%)", "Night Bus(33%)", "Old Maps(17%)"]
    assert reports.grand_total(table).first()[0] == 60
    pts = {r["program"]: [tuple(p) for p in r["points"]] for r in series.program_series(table).collect()}
    assert pts["Night Bus"] == [(1, 5), (2, 10), (3, 5)] and [e for e, _ in pts["Harbour Lights"]] == [1, 2, 3, 4]


def test_corrections_and_seasons(spark):
    lines = ["x,1,1,5", "x,1,2,9", "x,1,1,7", "x,2,1,3", "x,1,2,4", "x,3,1,3", "y,1,10,3"]
    first = table_of(spark, lines[:3])
    assert reports.program_totals(first).first()["total"] == 16
    table = table_of(spark, lines)
    assert table.count() == 5
    assert {tuple(r) for r in reports.program_totals(table).collect()} == {("x", 17), ("y", 3)}
    labels = {r["label"] for r in reports.labelled_shares(table).collect()}
    assert labels == {"x(85%)", "y(15%)"}
    pts = {r["program"]: [tuple(p) for p in r["points"]] for r in series.program_series(table).collect()}
    assert pts["x"] == [(1, 3), (1, 3), (1, 7), (2, 4)]


def test_replay_in_any_order_changes_nothing(spark):
    lines = ["x,1,1,5", "x,1,2,9", "x,1,1,7", "x,2,1,3", "x,1,2,4"]
    once = messages(spark, lines)
    twice = once.unionByName(once.orderBy(F.col("seq").desc())).unionByName(once.where("seq % 2 = 0"))
    a = sorted(tuple(r) for r in keyed.latest_by_key(parse_records(once)).collect())
    b = sorted(tuple(r) for r in keyed.latest_by_key(parse_records(twice)).collect())
    assert a == b


def test_share_edges(spark):
    def label(total, grand_extra):
        rows = [("p", 1, 1, total, 1, None)]
        if grand_extra:
            rows.append(("q", 1, 1, grand_extra, 2, None))
        t = keyed.table_rows(spark.createDataFrame(rows, SNAPSHOT_DDL))
        return {r["program"]: r["label"] for r in reports.labelled_shares(t).collect()}["p"]

    assert label(1, 7) == "p(13%)"
    assert label(5, 0) == "p(100%)"
    assert label(21, 19) == "p(53%)"
    assert label(23, 17) == "p(58%)"
    assert label(0, 0) is None


def test_null_ratings_and_empty_input(spark):
    snap = spark.createDataFrame([("p", 1, 1, None, 1, None), ("p", 1, 2, None, 2, None)], SNAPSHOT_DDL)
    t = keyed.table_rows(snap)
    assert tuple(reports.program_totals(t).first()) == ("p", None)
    assert reports.labelled_shares(t).first()["pct"] is None
    assert reports.grand_total(t).first()[0] == 0
    assert series.program_series(t).count() == 0
    empty = t.limit(0)
    assert reports.grand_total(empty).first()[0] == 0
    assert reports.program_shares(empty).count() == 0
