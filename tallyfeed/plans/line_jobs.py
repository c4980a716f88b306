"""Jobs over the incoming line files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfeed.config import new_work_dir, stored
from tallyfeed.functions import records as R
from tallyfeed.operators import keyed, log_audit
from tallyfeed.operators.messages import parse_records, rejects
from tallyfeed.operators.offsets import continue_partitions
from tallyfeed.sources import tables
from tallyfeed.sources.lines import number_lines
from tallyfeed.sources.topic_log import LIVE_TOPIC, publish, read_log
from tallyfeed.streaming.store import KeyedStore


def numbered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with ``seq``, its 0-based position in arrival order."""
    return number_lines(tables.lines(spark, data_dir))


def scan_line_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return numbered_lines(spark, data_dir).select("value", "seq")


def line_messages(lines: DataFrame, topic: str = LIVE_TOPIC) -> DataFrame:
    """Numbered lines as messages of ``topic``, keyed by their record key (null when too short)."""
    fields = R.record_fields(F.col("value"))
    return lines.select("seq", F.lit(topic).alias("topic"), R.record_key(fields).alias("key"), "value")


def first_messages(lines: DataFrame, topic: str = LIVE_TOPIC) -> DataFrame:
    """Numbered lines as the first messages of a new topic with one partition."""
    return line_messages(lines, topic).withColumns({"topic_partition": F.lit(0), "msg_offset": F.col("seq")})


def publish_line_files(spark: SparkSession, data_dir: str, topic: str = LIVE_TOPIC) -> DataFrame:
    """Publishes every line to a fresh topic log in line order and returns what the log holds."""
    log_root = new_work_dir(spark, "lines-log")
    publish(first_messages(numbered_lines(spark, data_dir), topic), log_root)
    return read_log(spark, log_root, [topic]).select("seq", "key", "value")


def publish_behind(log: DataFrame, lines: DataFrame, topic: str) -> str:
    """Publishes lines, numbered from 0 as ``seq``, behind the last messages of ``log``; returns the folder that holds them."""
    log_root = new_work_dir(log.sparkSession, "appended-log")
    next_seq = log.agg(F.coalesce(F.max("seq") + 1, F.lit(0))).first()[0]
    lines = lines.withColumn("seq", F.col("seq") + next_seq)
    publish(continue_partitions(line_messages(lines, topic), log.where(F.col("topic") == topic)), log_root)
    return log_root


def append_lines_to_log(spark: SparkSession, data_dir: str, topic: str = LIVE_TOPIC) -> DataFrame:
    """Publishes every line behind the topic's last messages, so that consumers can resume and measure lag on them."""
    log_root = publish_behind(tables.messages(spark, data_dir), numbered_lines(spark, data_dir), topic)
    return read_log(spark, log_root, [topic]).select("seq", "topic", "topic_partition", "msg_offset", "key", "value")


def publish_missing_lines(spark: SparkSession, data_dir: str, topic: str = LIVE_TOPIC) -> DataFrame:
    """Publishes the lines that the topic lacks, after a publish that broke off or lost messages, and returns them."""
    log = tables.messages(spark, data_dir)
    missing = stored(log_audit.missing_lines(tables.lines(spark, data_dir), log.where(F.col("topic") == topic)), "missing-lines")
    publish_behind(log, number_lines(missing), topic)
    return missing


def quarantine_invalid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejects(tables.lines(spark, data_dir), keep=("file_name", "line_no"))


def ingest_line_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds a keyed table from the valid lines; invalid ones go to a quarantine with file and line."""
    root = new_work_dir(spark, "line-ingest")
    lines = numbered_lines(spark, data_dir)
    rejects(lines, keep=("file_name", "line_no", "seq")).write.parquet(f"{root}/quarantine")
    store = KeyedStore(f"{root}/table")
    store.write_base(keyed.latest_by_key(parse_records(lines)))
    return store.read_base(spark)


def line_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_audit.file_manifest(tables.lines(spark, data_dir))


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_audit.duplicate_lines(tables.lines(spark, data_dir))
