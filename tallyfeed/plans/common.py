"""Inputs shared by the jobs: the log, its valid records and the current keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyfeed.operators import keyed
from tallyfeed.operators.messages import distinct_messages, parse_records
from tallyfeed.sources import tables
from tallyfeed.streaming.store import KeyedStore


def log(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.messages(spark, data_dir)


def records(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Valid records of the log, copies included (harmless for latest-by-key)."""
    return parse_records(log(spark, data_dir), keep=keep)


def distinct_records(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Valid records, one per message; parsed first, so that only their columns are shuffled."""
    return distinct_messages(parse_records(log(spark, data_dir), keep=keep))


def snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed.table_rows(tables.snapshot(spark, data_dir))


def snapshot_store(spark: SparkSession, data_dir: str, path: str) -> KeyedStore:
    """A new store in ``path`` that begins with the stored table, which is not copied."""
    store = KeyedStore(path)
    store.start_from(spark, tables.table_path(data_dir, tables.SNAPSHOT))
    return store


def current_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table with every valid message applied."""
    return keyed.keyed_table(snapshot_rows(spark, data_dir), records(spark, data_dir))
