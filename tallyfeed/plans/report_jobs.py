"""Reports over the keyed table after the whole log is applied."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfeed.operators import approx, effects, keyed, reports, series, similar, trends
from tallyfeed.operators.messages import distinct_messages, split_raw
from tallyfeed.plans import common
from tallyfeed.plans.keyed_jobs import ingest_message_log

log = logging.getLogger(__name__)


def project_episode_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.episode_ratings(common.current_table(spark, data_dir))


def program_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per program in ascending program order."""
    return reports.sorted_program_totals(common.current_table(spark, data_dir))


def program_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.program_series(common.current_table(spark, data_dir))


def series_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.series_points(common.current_table(spark, data_dir))


def grand_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.grand_total(common.current_table(spark, data_dir))


def program_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.program_shares(common.current_table(spark, data_dir))


def share_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.labelled_shares(common.current_table(spark, data_dir)).select("program", "label")


def sorted_episode_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sorted_episode_ratings(common.current_table(spark, data_dir))


def season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.season_totals(common.current_table(spark, data_dir))


def program_average_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.average_rating(common.current_table(spark, data_dir))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rating_histogram(common.current_table(spark, data_dir))


def top_programs_by_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_programs(common.current_table(spark, data_dir), 10)


def top_episodes_per_program(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_episodes(common.current_table(spark, data_dir), 3)


def season_over_season_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.season_over_season(common.current_table(spark, data_dir))


def running_total_by_episode(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.running_totals(common.current_table(spark, data_dir))


def moving_average_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.moving_average(common.current_table(spark, data_dir))


def episode_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.coverage_gaps(common.current_table(spark, data_dir))


def out_of_range_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.out_of_range(common.current_table(spark, data_dir))


def null_rating_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.null_ratings(common.current_table(spark, data_dir))


def upsert_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed.change_summary(common.snapshot_rows(spark, data_dir), common.records(spark, data_dir))


def changed_keys_since_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed.changed_keys(common.snapshot_rows(spark, data_dir), common.records(spark, data_dir))


def share_shift_after_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    before = keyed.latest_by_key(common.snapshot_rows(spark, data_dir))
    return reports.share_shift(before, common.current_table(spark, data_dir))


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.rating_quantiles(common.current_table(spark, data_dir))


def share_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    before = keyed.latest_by_key(common.snapshot_rows(spark, data_dir))
    return reports.share_rank_changes(before, common.current_table(spark, data_dir))


def program_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The episode from which each program is rated on another level than before."""
    return trends.level_shifts(common.current_table(spark, data_dir))


def similar_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of programs with the same ratings for a fifth of their episodes or more."""
    return similar.similar_programs(common.current_table(spark, data_dir))


def program_and_episode_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rating beside what its program alone, and its program and episode number together, let expect."""
    return effects.program_and_episode_effects(common.current_table(spark, data_dir))


@dataclass
class RatingsReport:
    """What an end-to-end run produced.

    The raw text fields of the messages, the written table, each program's series and
    share, and the number of messages.
    """

    raw: DataFrame
    table: DataFrame
    series: DataFrame
    shares: DataFrame
    messages: int


def report_on(messages: DataFrame, table: DataFrame) -> RatingsReport:
    """The report on a written keyed table and the messages it was made from."""
    count = distinct_messages(messages.select("seq")).count()
    log.info("ingested %d messages", count)
    raw = distinct_messages(split_raw(messages))
    return RatingsReport(raw, table, series.program_series(table), reports.labelled_shares(table), count)


def ratings_report(spark: SparkSession, data_dir: str) -> RatingsReport:
    """Ingests the log into a written keyed table, then reports from that table."""
    return report_on(common.log(spark, data_dir), ingest_message_log(spark, data_dir))


def run_ratings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """program, total, pct and label after the end-to-end ingest."""
    return ratings_report(spark, data_dir).shares


def message_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the number of distinct messages delivered, valid or not."""
    return common.log(spark, data_dir).agg(F.count_distinct("seq").alias("messages"))
