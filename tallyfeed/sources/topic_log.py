"""The topic log: an append-only store of keyed string messages.

Offline, a topic log is a Parquet folder partitioned by topic; publishing
appends files and subscribing reads the folder as a file stream, so each
micro-batch takes the files that arrived since the last one. On a cluster
with a Kafka broker the same ingest runs on ``subscribe_kafka``, which reads
the topics with Spark's Kafka source; that path needs the Kafka connector on
the class path and is not exercised by the tests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("topic", T.StringType()),
    ]
)
LIVE_TOPIC = "ratings"
BACKFILL_TOPIC = "ratings-backfill"
TOPICS = (LIVE_TOPIC, BACKFILL_TOPIC)


def as_messages(df: DataFrame, topic: str | None = None) -> DataFrame:
    """Brings rows to the log's columns, filling what is missing with nulls or ``topic``."""
    cols = []
    for f in LOG_SCHEMA.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name == "topic" and topic is not None:
            cols.append(F.lit(topic).alias("topic"))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def publish(messages: DataFrame, log_root: str, files_per_topic: int | None = None) -> None:
    """Appends messages to the log in files that follow ``seq``, each sorted by it.

    The write returns only after every file is committed, which is the
    acknowledgement of every message. The number of files grows with the data,
    unless ``files_per_topic`` sets it.
    """
    rows = as_messages(messages)
    if files_per_topic:
        rows = rows.repartitionByRange(files_per_topic, "topic", "seq")
    else:
        rows = rows.repartitionByRange("seq")
    rows.sortWithinPartitions("topic", "seq").write.mode("append").partitionBy("topic").parquet(log_root)


def read_log(spark: SparkSession, log_root: str, topics: Sequence[str] = TOPICS) -> DataFrame:
    """The whole log as a batch DataFrame."""
    return spark.read.schema(LOG_SCHEMA).parquet(log_root).where(F.col("topic").isin(*topics))


def subscribe(
    spark: SparkSession,
    log_root: str,
    topics: Sequence[str] = TOPICS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The log as an unbounded stream from its earliest message."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(log_root).where(F.col("topic").isin(*topics))


def subscribe_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Sequence[str] = TOPICS,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Kafka topics as a stream with the log's columns.

    ``seq`` travels in a message header of that name (8 bytes, big endian);
    without it, the position is taken from the partition offset.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .option("includeHeaders", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    raw = reader.load()
    seq_header = F.filter(F.col("headers"), lambda h: h["key"] == "seq")
    seq = F.coalesce(F.conv(F.hex(F.get(seq_header, 0)["value"]), 16, 10).cast("long"), F.col("offset"))
    return raw.select(
        seq.alias("seq"),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("created_at"),
        "topic",
    )


def publish_kafka(messages: DataFrame, bootstrap_servers: str) -> None:
    """Writes messages to their Kafka topics with ``seq`` as a header."""
    rows = messages.select(
        "topic",
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.array(F.struct(F.lit("seq").alias("key"), F.unhex(F.lpad(F.hex("seq"), 16, "0")).alias("value"))).alias("headers"),
    )
    rows.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save()
