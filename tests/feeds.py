"""Small made-up feeds for the tests, written as the feed folder layout."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

MESSAGE_DDL = (
    "seq BIGINT, topic STRING, topic_partition INT, msg_offset BIGINT, key STRING, value STRING, created_at TIMESTAMP"
)
SNAPSHOT_DDL = "program STRING, season INT, episode INT, rating INT, seq BIGINT, written_at TIMESTAMP"
LINES_DDL = "file_name STRING, line_no BIGINT, value STRING"
OFFSETS_DDL = (
    "group_id STRING, topic STRING, topic_partition INT, next_offset BIGINT, committed_at TIMESTAMP, metadata STRING"
)
T0 = dt.datetime(2026, 1, 1, 0, 0, 0)


def messages(spark: SparkSession, lines: list[str], first_seq: int = 100, topic: str = "ratings") -> DataFrame:
    rows = [
        (first_seq + i, topic, 0, i, None, v, T0 + dt.timedelta(minutes=i)) for i, v in enumerate(lines)
    ]
    return spark.createDataFrame(rows, MESSAGE_DDL)


def three_programs() -> list[str]:
    """Made-up ratings of three programs in one season each."""
    ratings = {"Harbour Lights": (9, 7, 8, 6), "Night Bus": (5, 10, 5), "Old Maps": (4, 6)}
    return [f"{program},1,{episode},{rating}" for program, all_of_it in ratings.items() for episode, rating in enumerate(all_of_it, 1)]


def write_feed(
    spark: SparkSession,
    folder: str,
    msgs: DataFrame,
    snapshot: DataFrame | None = None,
    lines: DataFrame | None = None,
    offsets: DataFrame | None = None,
) -> str:
    msgs.write.parquet(f"{folder}/rating_messages.parquet")
    (snapshot if snapshot is not None else spark.createDataFrame([], SNAPSHOT_DDL)).write.parquet(
        f"{folder}/rating_snapshot.parquet"
    )
    (lines if lines is not None else spark.createDataFrame([], LINES_DDL)).write.parquet(f"{folder}/rating_lines.parquet")
    (offsets if offsets is not None else spark.createDataFrame([], OFFSETS_DDL)).write.parquet(
        f"{folder}/consumer_offsets.parquet"
    )
    return folder
