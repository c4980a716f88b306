"""Jobs over the message log itself: parsing, history and health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfeed.config import new_work_dir, stored
from tallyfeed.operators import approx, history, log_audit, trends, variants
from tallyfeed.operators.messages import distinct_messages, rejects, split_raw
from tallyfeed.plans import common
from tallyfeed.sources import tables


def split_raw_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_messages(split_raw(common.log(spark, data_dir)))


def parse_typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of the valid messages; invalid ones are written to a quarantine folder with their reason."""
    rejects(common.log(spark, data_dir)).write.parquet(f"{new_work_dir(spark, 'parse')}/quarantine")
    return common.distinct_records(spark, data_dir)


def quarantine_invalid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid messages with their first reason; filtered before de-duplication so only they shuffle."""
    return distinct_messages(rejects(common.log(spark, data_dir)))


def rating_history_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.rating_history(common.distinct_records(spark, data_dir))


def overwrite_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.overwrite_counts(common.distinct_records(spark, data_dir))


def rating_corrections_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = common.distinct_records(spark, data_dir, keep=("seq", "created_at"))
    return history.corrections_by_day(common.snapshot_rows(spark, data_dir), recs)


def backfill_live_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.topic_conflicts(common.records(spark, data_dir, keep=("seq", "topic")))


def key_value_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_messages(log_audit.key_value_mismatch(common.log(spark, data_dir)))


def producer_retry_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_audit.producer_retries(distinct_messages(common.log(spark, data_dir)))


def audit_producer_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per producer, how many sends were lost, written twice, out of order or read again."""
    return log_audit.producer_delivery(common.log(spark, data_dir), tables.producers(spark, data_dir))


def replayed_message_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_audit.replayed_rows(common.log(spark, data_dir))


def partition_offset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_audit.partition_summary(common.log(spark, data_dir))


def daily_message_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_audit.daily_volume(common.log(spark, data_dir))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_audit.late_messages(distinct_messages(common.log(spark, data_dir)))


def hot_program_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_audit.program_load(common.distinct_records(spark, data_dir))


def program_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return variants.name_variants(common.distinct_records(spark, data_dir))


def misspelt_program_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Program names that are probably misspellings of each other, as a worklist for corrections."""
    return variants.misspelt_names(common.snapshot_rows(spark, data_dir), common.distinct_records(spark, data_dir))


def program_totals_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each program's total after every change of it, from the stored table through the whole log."""
    rows = common.snapshot_rows(spark, data_dir).unionByName(common.records(spark, data_dir), allowMissingColumns=True)
    return trends.totals_over_time(rows)


def recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each program's average rating day by day, in which a message counts half as much after a week."""
    return trends.recent_form(common.distinct_records(spark, data_dir, keep=("seq", "created_at")))


def approx_distinct_episodes_per_program(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.distinct_keys_per_program(common.records(spark, data_dir))


def active_episodes_by_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, about how many episodes were rated in the last day, week and month, from one stored summary per day."""
    sketches = approx.daily_sketches(common.records(spark, data_dir, keep=("created_at",)))
    return approx.distinct_by_span(stored(sketches, "daily-sketches"))


def approx_distinct_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.estimate_distinct(common.records(spark, data_dir), "program", 0.01, "est_programs")


def sample_messages(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    return approx.bernoulli_sample(common.log(spark, data_dir), fraction, seed).select("seq", "topic", "value")
