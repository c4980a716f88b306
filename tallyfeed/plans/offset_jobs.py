"""Jobs over consumer commits and the log's partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyfeed.config import new_work_dir
from tallyfeed.operators import offsets
from tallyfeed.operators.messages import distinct_messages
from tallyfeed.plans import common
from tallyfeed.sources import tables

INGEST_GROUP = "ratings-ingest"


def latest_commit_per_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    return offsets.latest_commits(tables.offsets(spark, data_dir))


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return offsets.group_lag(common.log(spark, data_dir), tables.offsets(spark, data_dir))


def consumer_time_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How old the last message was that each commit covers, to see a consumer fall behind in time."""
    return offsets.time_lag(common.log(spark, data_dir), tables.offsets(spark, data_dir))


def out_of_range_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return offsets.out_of_range_commits(common.log(spark, data_dir), tables.offsets(spark, data_dir))


def resume_from_committed_offsets(
    spark: SparkSession, data_dir: str, group_id: str = INGEST_GROUP, commits: str | None = None
) -> DataFrame:
    """Messages the group has still to read, from its committed position per partition.

    The group's new positions are appended to the Parquet table ``commits``, by
    default a new one beside the messages read.
    """
    log = common.log(spark, data_dir)
    starts = offsets.resume_positions(log, tables.offsets(spark, data_dir), group_id)
    unread = distinct_messages(offsets.unread_messages(log, starts))
    root = new_work_dir(spark, "resume")
    unread.write.parquet(f"{root}/consumed")
    consumed = spark.read.parquet(f"{root}/consumed")
    # The new positions are committed only after the rows above are written.
    offsets.next_positions(consumed, group_id).write.mode("append").parquet(commits or f"{root}/commits")
    return consumed
