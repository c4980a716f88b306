"""Consumer positions: latest commits, lag, out-of-range positions, resume points.

The commit history and the per-partition tables have one row per
(group, topic, partition) at most, which is bounded by the number of topic
partitions rather than by the number of messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfeed.operators.asof import last_before, whole_seconds
from tallyfeed.operators.log_audit import partition_ends
from tallyfeed.operators.ordered import ordered_scan

POSITION = ("group_id", "topic", "topic_partition")


def latest_commits(commits: DataFrame) -> DataFrame:
    """Per (group, topic, partition): the commit with the highest committed_at, ties by higher next_offset."""
    order = F.struct("committed_at", "next_offset")
    latest = commits.groupBy(*POSITION).agg(
        F.max_by(F.struct("next_offset", "committed_at", "metadata"), order).alias("_c")
    )
    return latest.select(*POSITION, "_c.next_offset", "_c.committed_at", "_c.metadata")


def group_lag(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Per group and partition present in both: end offset, committed position and lag."""
    ends = partition_ends(log)
    pos = latest_commits(commits).select(*POSITION, F.col("next_offset").alias("committed"))
    return pos.join(ends, ["topic", "topic_partition"]).select(
        *POSITION, "end_offset", "committed", (F.col("end_offset") - F.col("committed")).alias("lag")
    )


def time_lag(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Per distinct commit: when the last message that it covers was created, and the seconds from then to the commit.

    Both are null if the commit covers no message; a position past the end of the
    log covers the whole partition.
    """
    partition = ["topic", "topic_partition"]
    made = commits.select(*POSITION, "next_offset", "committed_at").distinct()
    positions = made.select(*partition, F.col("next_offset").alias("msg_offset")).distinct()
    covered = last_before(positions, log, partition, "msg_offset", "created_at", "seq")
    covered = covered.select(*partition, F.col("msg_offset").alias("next_offset"), F.col("created_at").alias("last_created_at"))
    return made.join(covered, [*partition, "next_offset"]).select(
        *made.columns, "last_created_at", whole_seconds(F.col("committed_at"), F.col("last_created_at")).alias("lag_seconds")
    )


def out_of_range_commits(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Positions beyond the end of their partition (end 0 for a partition absent from the log)."""
    ends = partition_ends(log)
    pos = latest_commits(commits)
    joined = pos.join(ends, ["topic", "topic_partition"], "left").withColumn(
        "end_offset", F.coalesce(F.col("end_offset"), F.lit(0).cast("long"))
    )
    return joined.where(F.col("next_offset") > F.col("end_offset")).select(
        *POSITION, F.col("next_offset").alias("committed"), "end_offset", "committed_at"
    )


def resume_positions(log: DataFrame, commits: DataFrame, group_id: str) -> DataFrame:
    """Per topic partition of the log: the offset the group starts reading from.

    The last committed position, or the earliest offset when the group never
    committed there or its position lies past the end of the partition.
    """
    ends = log.groupBy("topic", "topic_partition").agg(
        F.min("msg_offset").alias("_first"), (F.max("msg_offset") + 1).alias("_end")
    )
    pos = latest_commits(commits.where(F.col("group_id") == group_id)).select(
        "topic", "topic_partition", F.col("next_offset").alias("_pos")
    )
    joined = ends.join(pos, ["topic", "topic_partition"], "left")
    start = F.when(F.col("_pos").isNull() | (F.col("_pos") > F.col("_end")), F.col("_first")).otherwise(F.col("_pos"))
    return joined.select("topic", "topic_partition", start.alias("start_offset"))


def unread_messages(messages: DataFrame, starts: DataFrame) -> DataFrame:
    """Messages at or after their partition's start offset; ``starts`` has one row per topic partition."""
    return messages.join(starts, ["topic", "topic_partition"]).where(
        F.col("msg_offset") >= F.col("start_offset")
    ).select("seq", "topic", "topic_partition", "msg_offset")


def continue_partitions(messages: DataFrame, log: DataFrame) -> DataFrame:
    """``messages`` of one topic with partitions and offsets that carry on from that topic's ``log``.

    Equal keys share a partition; messages without one are spread by value. Offsets
    rise by one per message in ``seq`` order. A topic that the log does not know
    yet gets partition 0.
    """
    ends = partition_ends(log).select("topic_partition", "end_offset")
    # One row with an array of the topic's partitions.
    known = ends.agg(F.array_sort(F.collect_list("topic_partition")).alias("_known"))
    parts = known.select(F.when(F.size("_known") > 0, F.col("_known")).otherwise(F.array(F.lit(0))).alias("_parts"))
    place = F.pmod(F.xxhash64(F.coalesce("key", "value")), F.size("_parts")).cast("int")
    placed = messages.crossJoin(F.broadcast(parts)).withColumn("topic_partition", F.get("_parts", place)).drop("_parts")
    numbered = ordered_scan(placed, ["seq"], [("count", None, "_before")], group_cols=["topic_partition"])
    offset = F.coalesce("end_offset", F.lit(0)) + F.col("_before")
    return numbered.join(ends, "topic_partition", "left").select(
        *messages.columns, "topic_partition", offset.alias("msg_offset")
    )


def next_positions(consumed: DataFrame, group_id: str) -> DataFrame:
    """Commits that move the group past the consumed messages of each partition."""
    return consumed.groupBy("topic", "topic_partition").agg(
        (F.max("msg_offset") + 1).alias("next_offset")
    ).select(
        F.lit(group_id).alias("group_id"),
        "topic",
        "topic_partition",
        "next_offset",
        F.current_timestamp().alias("committed_at"),
        F.lit(None).cast("string").alias("metadata"),
    )
