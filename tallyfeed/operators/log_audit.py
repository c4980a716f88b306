"""Health checks of the message log and the incoming line files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfeed.config import stored
from tallyfeed.functions import records as R
from tallyfeed.functions.calendar import utc_day
from tallyfeed.operators.messages import valid_flag
from tallyfeed.operators.ordered import ordered_scan


def key_value_mismatch(log: DataFrame) -> DataFrame:
    """Messages whose non-null key is neither the whole value nor its record key."""
    fields = R.record_fields(F.col("value"))
    rec_key = R.record_key(fields)
    agrees = (F.col("key") == F.col("value")) | F.coalesce(F.col("key") == rec_key, F.lit(False))
    return log.where(F.col("key").isNotNull() & ~agrees).select("seq", "key", "value")


def producer_retries(messages: DataFrame) -> DataFrame:
    """Groups of distinct messages with equal topic, key, value and created_at.

    Null keys group together. ``messages`` must hold one row per seq.
    """
    groups = messages.groupBy("topic", "key", "value", "created_at").agg(
        F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("copies")
    )
    return groups.where(F.col("copies") >= 2).select("first_seq", "copies", "topic", "value")


def replayed_rows(log: DataFrame) -> DataFrame:
    """Seq values that appear in more than one row of the log."""
    return log.groupBy("seq").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def partition_summary(log: DataFrame) -> DataFrame:
    """Per topic partition: first offset, end offset, distinct offsets and holes."""
    per = log.groupBy("topic", "topic_partition").agg(
        F.min("msg_offset").alias("first_offset"),
        (F.max("msg_offset") + 1).alias("end_offset"),
        F.count_distinct("msg_offset").alias("messages"),
    )
    return per.withColumn("gaps", F.col("end_offset") - F.col("first_offset") - F.col("messages"))


def partition_ends(log: DataFrame) -> DataFrame:
    """Per topic partition: highest offset + 1."""
    return log.groupBy("topic", "topic_partition").agg((F.max("msg_offset") + 1).alias("end_offset"))


def daily_volume(log: DataFrame) -> DataFrame:
    """Per UTC day and topic: messages, valid and invalid; values are checked before copies are merged."""
    return (
        log.select("seq", utc_day(F.col("created_at")).alias("day"), "topic", valid_flag("value").alias("_ok"))
        .dropDuplicates(["seq"])
        .groupBy("day", "topic")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count(F.when(F.col("_ok"), F.lit(1))).alias("valid"),
            F.count(F.when(~F.col("_ok"), F.lit(1))).alias("invalid"),
        )
    )


def late_messages(messages: DataFrame, tolerance_seconds: int = 300) -> DataFrame:
    """Messages created more than the tolerance before what their partition had already delivered.

    The running maximum of created_at along each partition's offsets is an
    ordered scan, so a partition's rows are spread over many tasks.
    """
    rows = messages.select(
        "seq", "topic", "topic_partition", "msg_offset", "created_at", F.unix_micros("created_at").alias("_t")
    )
    scanned = ordered_scan(rows, ["msg_offset"], [("max", "_t", "_seen")], group_cols=["topic", "topic_partition"])
    behind = F.col("_seen") - F.col("_t")
    return scanned.where(behind > tolerance_seconds * 1_000_000).select(
        "seq",
        "topic",
        "topic_partition",
        "created_at",
        F.floor(behind / 1_000_000).cast("long").alias("lateness_seconds"),
    )


def program_load(records: DataFrame) -> DataFrame:
    """Per program: messages, distinct (season, episode) keys and share of all messages.

    ``records`` holds one row per valid message. Counting keys first per
    (program, season, episode) lets both counts combine map-side.
    """
    per_key = records.groupBy("program", "season", "episode").agg(F.count(F.lit(1)).alias("_n"))
    per_program = per_key.groupBy("program").agg(
        F.sum("_n").alias("messages"), F.count(F.lit(1)).alias("keys")
    )
    total = per_program.agg(F.sum("messages").alias("_all"))
    return per_program.crossJoin(F.broadcast(total)).select(
        "program", "messages", "keys", (F.col("messages") / F.col("_all")).alias("share")
    )


def file_manifest(lines: DataFrame) -> DataFrame:
    """Per incoming file: lines, valid, invalid, whether it has a header, lines ending in CR."""
    ok = valid_flag("value")
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(ok, F.lit(1))).alias("valid"),
        F.count(F.when(~ok, F.lit(1))).alias("invalid"),
        F.max((F.col("value") == F.lit(R.HEADER_LINE)).cast("int")).cast("boolean").alias("header"),
        F.count(F.when(F.col("value").endswith("\r"), F.lit(1))).alias("cr_lines"),
    )


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Non-empty line texts found more than once, with their count and first file."""
    return (
        lines.where(F.length("value") > 0)
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.min("file_name").alias("first_file"))
        .where(F.col("occurrences") >= 2)
    )


def missing_lines(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Lines without a message of their own: of a value with n lines and m messages, the last n - m lines.

    ``messages`` are those of one topic and may hold copies. Only lines whose value
    was published for some of them have to be put in order.
    """
    columns = ("file_name", "line_no", "value")
    sent = messages.groupBy("value").agg(F.count_distinct("seq").alias("_sent"))
    wanted = lines.groupBy("value").agg(F.count(F.lit(1)).alias("_lines"))
    short = wanted.join(sent, "value", "left").where("_sent IS NULL OR _sent < _lines").select("value", "_sent")
    candidates = stored(lines.select(*columns).join(short, "value"), "unpublished")
    in_order = ordered_scan(candidates.where("_sent IS NOT NULL"), ["file_name", "line_no"], [("count", None, "_before")], ["value"])
    return candidates.where("_sent IS NULL").select(*columns).unionByName(in_order.where("_before >= _sent").select(*columns))


def producer_delivery(log: DataFrame, producers: DataFrame) -> DataFrame:
    """Per producer, what became of its sends.

    ``producers`` names the producer and the number of the send for each ``seq``.
    Returns the number of sends, of numbers in between that never arrived (lost), of
    messages that repeat a send (retries), of log rows that repeat a message
    (replays), and of sends that arrived before one with a smaller number.

    Messages are reduced to sends before they are put in order, and the order is
    scanned in slices, so a producer with most of the traffic is spread over many tasks.
    """
    messages = log.groupBy("seq").agg((F.count(F.lit(1)) - 1).alias("_again")).join(producers, "seq")
    sends = messages.groupBy("producer_id", "send_no").agg(
        F.min("seq").alias("_arrived"), (F.count(F.lit(1)) - 1).alias("_retries"), F.sum("_again").alias("_replays")
    )
    scanned = ordered_scan(sends, ["send_no"], [("max", "_arrived", "_latest")], ["producer_id"])
    return scanned.groupBy("producer_id").agg(
        F.count(F.lit(1)).alias("sends"),
        (F.max("send_no") - F.min("send_no") + 1 - F.count(F.lit(1))).alias("lost"),
        F.sum("_retries").alias("retries"),
        F.sum("_replays").alias("replays"),
        F.count(F.when(F.col("_arrived") < F.col("_latest"), 1)).alias("out_of_order"),
    )
