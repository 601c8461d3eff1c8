"""The trip feed as a stream: a broker topic or a folder of message files.

Both sources yield the same columns (``message_id, topic_partition,
message_offset, broker_ts, value``), so decoding and pricing do not care
where messages come from.  The broker path needs the Spark Kafka connector
on the classpath; the folder path uses Spark's file source, which records
the files it has read in the query checkpoint.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfare.sources.schemas import MESSAGE_SCHEMA

# Topic and consumer group of the trip feed.
TRIP_TOPIC = "taxi-trips"
CONSUMER_GROUP = "taxi-group"

# Kafka partitions and offsets are folded into one message id: the partition
# in the high bits, the offset (below 2**40) in the low bits.
_OFFSET_BITS = 40


@dataclass(frozen=True)
class TopicSource:
    """A broker topic; starts at the latest offset unless told otherwise."""

    bootstrap_servers: str
    topic: str = TRIP_TOPIC
    group_id: str = CONSUMER_GROUP
    starting_offsets: str = "latest"
    max_offsets_per_trigger: int | None = 5_000_000
    options: dict = field(default_factory=dict)


@dataclass(frozen=True)
class FolderSource:
    """A folder (or glob) of message files.

    ``format="parquet"``: files holding the message columns, the stored form
    of a topic.  ``format="text"``: one message per line, as published where no
    broker exists; only ``value`` is known, the other columns are null.  A
    folder source reads every file present when the query first starts, then
    each new file once.
    """

    path: str
    format: str = "parquet"
    max_files_per_trigger: int | None = 200


def single_file_glob(path: str) -> str:
    """A glob matching exactly one file, so the file source can watch it."""
    parent, name = os.path.split(path.rstrip("/"))
    return f"{parent}/{{{name}}}"


def read_trip_stream(spark: SparkSession, source: TopicSource | FolderSource) -> DataFrame:
    """Streaming DataFrame of raw trip messages; values are passed through unchanged."""
    if isinstance(source, TopicSource):
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source.bootstrap_servers)
            .option("subscribe", source.topic)
            .option("kafka.group.id", source.group_id)
            .option("startingOffsets", source.starting_offsets)
            .option("failOnDataLoss", "true")
        )
        if source.max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", source.max_offsets_per_trigger)
        for key, value in source.options.items():
            reader = reader.option(key, value)
        raw = reader.load()
        return raw.select(
            (F.col("partition").cast("long") * F.lit(1 << _OFFSET_BITS) + F.col("offset")).alias("message_id"),
            F.col("partition").cast("int").alias("topic_partition"),
            F.col("offset").cast("long").alias("message_offset"),
            F.col("timestamp").cast("timestamp_ntz").alias("broker_ts"),
            F.col("value").cast("string").alias("value"),
        )
    reader = spark.readStream
    if source.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", source.max_files_per_trigger)
    if source.format == "text":
        raw = reader.text(source.path)
        return raw.select(
            F.lit(None).cast("long").alias("message_id"),
            F.lit(None).cast("int").alias("topic_partition"),
            F.lit(None).cast("long").alias("message_offset"),
            F.lit(None).cast("timestamp_ntz").alias("broker_ts"),
            F.col("value"),
        )
    raw = reader.schema(MESSAGE_SCHEMA).format(source.format).load(source.path)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in MESSAGE_SCHEMA.fields])
