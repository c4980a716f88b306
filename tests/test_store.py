from __future__ import annotations

import pytest

from tallyfeed.streaming.store import TABLE_DDL, KeyedStore

# Made-up rows: a base, a change set with a correction and a new key.
BASE = [("a", 1, 1, 5, 1), ("a", 1, 2, None, 2)]
CHANGES = [("a", 1, 1, 6, 10), ("b", 1, 1, 7, 11)]
AFTER = [("a", 1, 1, 6, 10), ("a", 1, 2, None, 2), ("b", 1, 1, 7, 11)]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: r[:3])


@pytest.fixture()
def store(spark, scratch_dir):
    made = KeyedStore(f"{scratch_dir}/table")
    made.write_base(spark.createDataFrame(BASE, TABLE_DDL))
    made.write_changes(spark.createDataFrame(CHANGES, TABLE_DDL), 0)
    return made


def test_empty_store_has_no_rows(spark, scratch_dir):
    assert rows(KeyedStore(f"{scratch_dir}/none").read(spark)) == []


def test_replace_drops_earlier_changes(spark, store):
    assert rows(store.read(spark)) == AFTER
    fresh = [("c", 1, 1, 1, 5)]
    store.replace(spark.createDataFrame(fresh + [("c", 1, 1, 9, 4)], TABLE_DDL))
    assert rows(store.read(spark)) == fresh


@pytest.mark.parametrize("change", [KeyedStore.replace, KeyedStore.write_base])
def test_table_stays_whole_when_a_refresh_fails(spark, store, change):
    failing = spark.createDataFrame(BASE, TABLE_DDL).selectExpr(
        "program", "season", "episode", "CAST(raise_error('stop') AS INT) AS rating", "seq"
    )
    with pytest.raises(Exception, match="stop"):
        change(store, failing)
    assert rows(store.read(spark)) == AFTER


def test_compaction_keeps_the_table_and_one_row_per_key(spark, store):
    for _ in range(2):
        store.compact(spark)
        assert rows(store.read_base(spark)) == rows(store.rows(spark)) == AFTER
    store.write_changes(spark.createDataFrame([("b", 1, 1, 1, 12)], TABLE_DDL), 1)
    assert rows(store.read(spark)) == AFTER[:2] + [("b", 1, 1, 1, 12)]


def test_store_on_an_existing_table_copies_nothing(spark, store, scratch_dir):
    path = f"{scratch_dir}/given"
    spark.createDataFrame(BASE, TABLE_DDL).selectExpr("*", "current_timestamp() AS written_at").write.parquet(path)
    store.start_from(spark, path)
    assert rows(store.read(spark)) == BASE
