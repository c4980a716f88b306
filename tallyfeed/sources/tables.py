"""Named Parquet tables of a feed folder.

A feed folder holds one Parquet file or directory per table, named
``<table>.parquet``: the message log ``rating_messages``, the incoming line
files ``rating_lines``, the stored keyed table ``rating_snapshot``, the
consumer commit history ``consumer_offsets`` and the senders of the messages
``message_producers``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MESSAGES = "rating_messages"
LINES = "rating_lines"
SNAPSHOT = "rating_snapshot"
OFFSETS = "consumer_offsets"
PRODUCERS = "message_producers"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message log: seq, topic, topic_partition, msg_offset, key, value, created_at."""
    return read_table(spark, data_dir, MESSAGES)


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming file lines: file_name, line_no, value."""
    return read_table(spark, data_dir, LINES)


def snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored keyed table: program, season, episode, rating, seq, written_at."""
    return read_table(spark, data_dir, SNAPSHOT)


def offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumer commits: group_id, topic, topic_partition, next_offset, committed_at, metadata."""
    return read_table(spark, data_dir, OFFSETS)


def producers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who sent each message: seq, producer_id, send_no."""
    return read_table(spark, data_dir, PRODUCERS)
