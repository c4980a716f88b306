from __future__ import annotations

import os

from feeds import LINES_DDL, MESSAGE_DDL, messages, write_feed
from tallyfeed.functions.records import FIELD_NAMES
from tallyfeed.operators import log_audit
from tallyfeed.operators.messages import repair
from tallyfeed.plans import keyed_jobs, line_jobs
from tallyfeed.sources.lines import read_text_lines


def test_lines_are_appended_with_partitions_and_offsets(spark, scratch_dir):
    # Made-up log with two partitions of the topic, and two files.
    log = spark.createDataFrame(
        [(5, "ratings", 3, 9, None, "x,1,1,1", None), (6, "ratings", 7, 0, None, "x", None), (8, "other", 1, 4, None, "x", None)],
        MESSAGE_DDL,
    )
    values = [f"p{i % 4},1,1,{i}" for i in range(40)] + ["short", "short"]
    lines = spark.createDataFrame([(f"f{i // 21}", i % 21 + 1, v) for i, v in enumerate(values)], LINES_DDL)
    got = line_jobs.append_lines_to_log(spark, write_feed(spark, f"{scratch_dir}/feed", log, lines=lines)).collect()
    got.sort(key=lambda r: r["seq"])
    assert [(r["seq"], r["value"]) for r in got] == [(9 + i, v) for i, v in enumerate(values)]
    following = {3: 10, 7: 1}
    partition_of = {}
    for r in got:
        assert r["msg_offset"] == following[r["topic_partition"]]
        following[r["topic_partition"]] += 1
        if r["key"] is not None:
            assert partition_of.setdefault(r["key"], r["topic_partition"]) == r["topic_partition"]


def test_lines_appended_to_an_empty_log_start_at_zero(spark, scratch_dir):
    lines = spark.createDataFrame([("f", 2, "b,1,1,1"), ("f", 1, "a,1,1,1")], LINES_DDL)
    folder = write_feed(spark, f"{scratch_dir}/feed", spark.createDataFrame([], MESSAGE_DDL), lines=lines)
    got = sorted(tuple(r) for r in line_jobs.append_lines_to_log(spark, folder).collect())
    assert got == [(0, "ratings", 0, 0, "a,1,1", "a,1,1,1"), (1, "ratings", 0, 1, "b,1,1", "b,1,1,1")]


def test_text_files_are_read_in_order_over_many_blocks(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/in")
    texts = {"a.csv": [f"a{i}" for i in range(3000)], "b.csv": ["one", "two", "", "four"]}
    ends = {"a.csv": "\n", "b.csv": "\r\n"}
    for name, lines in texts.items():
        with open(f"{scratch_dir}/in/{name}", "w", newline="") as f:
            f.write("".join(line + ends[name] for line in lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        got = read_text_lines(spark, f"{scratch_dir}/in").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    for name, lines in texts.items():
        found = {r["line_no"]: r["value"] for r in got if r["file_name"].endswith(name)}
        assert [found[i + 1] for i in range(len(found))] == lines


def test_folders_named_by_numbers_keep_their_names(spark, scratch_dir):
    lines = spark.createDataFrame([("0010", "later"), ("2", "last"), ("0002", "first")], "file_name string, value string")
    lines.write.partitionBy("file_name").text(f"{scratch_dir}/in")
    got = read_text_lines(spark, f"{scratch_dir}/in").orderBy("file_name").collect()
    assert [(r.file_name, r.line_no, r.value) for r in got] == [("0002", 1, "first"), ("0010", 1, "later"), ("2", 1, "last")]


def test_repair_of_damaged_values(spark):
    # Made-up damage: other separators, white space, digits of other scripts, and lines beyond repair.
    values = ["a\t1\t2\t3", "a;1;2;3;", "a, 1 , +2,٣", "a,１,\U0001d7d0,3", "a;1,2,3", "a,1,2", "a,1,2,3.5"]
    got = [tuple(r) for r in repair(messages(spark, values)).orderBy("seq").select("repaired", *FIELD_NAMES).collect()]
    assert got == [(True, "a", 1, 2, 3)] * 4 + [(False, None, None, None, None)] * 3


def test_late_messages_keep_their_time_when_clocks_go_back(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        first = spark.createDataFrame([(1, 1793514600), (2, 1793511000)], "seq BIGINT, t BIGINT")
        log = first.selectExpr("seq", "'r' AS topic", "0 AS topic_partition", "seq AS msg_offset", "timestamp_seconds(t) AS created_at")
        late = log_audit.late_messages(log).selectExpr("seq", "unix_seconds(created_at)", "lateness_seconds").collect()
        assert [tuple(r) for r in late] == [(2, 1793511000, 3600)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_reading_the_table_by_name_leaves_a_catalog_table_alone(spark, scratch_dir):
    folder = write_feed(spark, f"{scratch_dir}/feed", spark.createDataFrame([], MESSAGE_DDL))
    spark.range(3).write.mode("overwrite").saveAsTable("kept_ratings")
    keyed_jobs.read_keyed_table(spark, folder, "kept_ratings").collect()
    spark.catalog.dropTempView("kept_ratings")
    assert spark.table("kept_ratings").count() == 3
