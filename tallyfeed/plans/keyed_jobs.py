"""Jobs that build, refresh, read or rewind the keyed ratings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfeed.config import new_work_dir, stored
from tallyfeed.operators import keyed
from tallyfeed.operators.messages import distinct_messages, rejects, repair
from tallyfeed.operators.ordered import middle_value
from tallyfeed.operators.variants import merge_variants
from tallyfeed.plans import common
from tallyfeed.sources import tables
from tallyfeed.sources.topic_log import BACKFILL_TOPIC
from tallyfeed.streaming.store import KeyedStore


def ingest_message_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies the whole log to the stored table and writes the result. The log is read and validated once.

    Invalid messages are written to a quarantine folder beside the table,
    with their seq and first reason; the returned DataFrame reads the
    written table.
    """
    root = new_work_dir(spark, "ingest")
    outcome = stored(keyed.latest_and_rejected(common.log(spark, data_dir)), "ingest-outcome")
    outcome.where("reason is not null").select("seq", "value", "reason").write.parquet(f"{root}/quarantine")
    store = KeyedStore(f"{root}/table")
    store.write_base(keyed.keyed_table(common.snapshot_rows(spark, data_dir), outcome.where("reason is null")))
    return store.read_base(spark)


def full_refresh_keyed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilds the table from the log alone, replacing the stored rows."""
    store = common.snapshot_store(spark, data_dir, new_work_dir(spark, "refresh") + "/table")
    store.replace(common.records(spark, data_dir))
    return store.read_base(spark)


def latest_rating_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last valid record of each key of the log, without the stored table."""
    return keyed.latest_by_key(common.records(spark, data_dir))


def read_keyed_table(spark: SparkSession, data_dir: str, name: str = "rating_table") -> DataFrame:
    """The stored table, registered under ``name`` for the session; one row per key.

    The name is a temporary view, so a table of the same name in the catalog stays as it is.
    """
    tables.snapshot(spark, data_dir).createOrReplaceTempView(name)
    return keyed.latest_by_key(spark.table(name))


def upsert_micro_batch(spark: SparkSession, data_dir: str, topic: str = BACKFILL_TOPIC) -> DataFrame:
    """Applies one batch (the valid messages of one topic) to the stored table.

    Only the batch's reduced rows are written, as a change set beside the
    stored base; the table read merges them by highest seq.
    """
    store = common.snapshot_store(spark, data_dir, new_work_dir(spark, "upsert") + "/table")
    batch = common.records(spark, data_dir, keep=("seq", "topic")).where(F.col("topic") == topic)
    store.write_changes(batch, 0)
    return store.read(spark)


def log_midpoint(spark: SparkSession, data_dir: str):
    """The distinct seq at 0-based position floor(count / 2), or None for an empty log."""
    return middle_value(distinct_messages(common.log(spark, data_dir).select("seq")), "seq")


def table_as_of_seq(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table as it stood when the first half of the log had been applied."""
    m = log_midpoint(spark, data_dir)
    records = common.records(spark, data_dir)
    if m is None:
        return keyed.latest_by_key(common.snapshot_rows(spark, data_dir))
    return keyed.as_of(common.snapshot_rows(spark, data_dir), records, m)


def compact_keyed_table(spark: SparkSession, data_dir: str, batches: int = 2) -> DataFrame:
    """Applies the log in ``batches`` change sets, compacts the table and returns the rows it then stores."""
    store = common.snapshot_store(spark, data_dir, new_work_dir(spark, "compact") + "/table")
    records = common.records(spark, data_dir)
    for batch in range(batches):
        store.write_changes(records.where(F.pmod("seq", F.lit(batches)) == batch), batch)
    store.compact(spark)
    return store.read_base(spark)


def merge_program_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the keyed table with one name per program and returns it."""
    store = KeyedStore(new_work_dir(spark, "merged") + "/table")
    store.write_base(merge_variants(common.current_table(spark, data_dir)))
    return store.read_base(spark)


def reprocess_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies the invalid messages that can be repaired at their place in the log and tells what became of each.

    The table is written with them; those that stay invalid are all that is left in
    the new quarantine folder.
    """
    root = new_work_dir(spark, "reprocess")
    log = common.log(spark, data_dir)
    repair(distinct_messages(rejects(log))).write.parquet(f"{root}/tried")
    tried = spark.read.parquet(f"{root}/tried")
    store = KeyedStore(f"{root}/table")
    records = common.records(spark, data_dir).unionByName(tried.where("repaired").select("seq", *keyed.KEY, "rating"))
    store.write_base(keyed.keyed_table(common.snapshot_rows(spark, data_dir), records))
    rejects(tried.where("NOT repaired").select("seq", "value")).write.parquet(f"{root}/quarantine")
    winners = store.read_base(spark).select("seq", F.lit(True).alias("_won"))
    status = F.when(~F.col("repaired"), "rejected").when(F.col("_won"), "applied").otherwise("superseded")
    return tried.join(winners, "seq", "left").select("seq", "value", status.alias("status"), *keyed.KEY, "rating")


def undo_backfill(spark: SparkSession, data_dir: str, topic: str = BACKFILL_TOPIC) -> DataFrame:
    """Writes the keyed table as if ``topic`` had sent nothing and tells which keys that changes.

    A key whose row came from the topic gets back the latest of its other rows, or goes if it has none.
    """
    records = common.records(spark, data_dir, keep=("seq", "topic"))
    rows = stored(keyed.without(common.snapshot_rows(spark, data_dir), records, F.col("topic") == topic), "withdrawn")
    store = KeyedStore(new_work_dir(spark, "undone") + "/table")
    store.write_base(keyed.table_rows(rows.where("seq IS NOT NULL")))
    action = F.when(F.col("seq").isNull(), "deleted").otherwise("restored")
    return rows.where("lost").select(*keyed.KEY, F.col("old_rating").alias("removed_rating"), action.alias("action"), "rating", "seq")
