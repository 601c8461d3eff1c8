"""Publishing trips to the trip feed: one headerless CSV message per trip."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripfare.sources.schemas import TRIP_COLUMNS, WIRE_TIMESTAMP_FORMAT
from tripfare.sources.trips import conform_trips
from tripfare.streaming.source import TRIP_TOPIC


@dataclass(frozen=True)
class TopicTarget:
    bootstrap_servers: str
    topic: str = TRIP_TOPIC
    options: dict = field(default_factory=dict)


@dataclass(frozen=True)
class FolderTarget:
    """A folder of text files, one message per line, where no broker exists."""

    path: str
    mode: str = "overwrite"


def trip_messages(trips: DataFrame) -> DataFrame:
    """``value, pickup_ts``: the 18 fields in feed order as one CSV line ending in a newline.

    Timestamps are ``yyyy-MM-dd HH:mm:ss``, nulls are empty fields, there is
    no header and no row number.
    """
    conformed = conform_trips(trips)
    line = F.to_csv(
        F.struct(*[F.col(c) for c in TRIP_COLUMNS]),
        {
            "timestampNTZFormat": WIRE_TIMESTAMP_FORMAT,
            "timestampFormat": WIRE_TIMESTAMP_FORMAT,
            "nullValue": "",
            "quoteAll": "false",
        },
    )
    return conformed.select(
        F.concat(line, F.lit("\n")).alias("value"),
        F.col("tpep_pickup_datetime").alias("pickup_ts"),
    )


def publish_trips(trips: DataFrame, target: TopicTarget | FolderTarget) -> DataFrame:
    """Send one unkeyed message per trip and return the messages sent."""
    messages = trip_messages(trips)
    if isinstance(target, TopicTarget):
        writer = (
            messages.select(F.col("value"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", target.bootstrap_servers)
            .option("topic", target.topic)
        )
        for key, value in target.options.items():
            writer = writer.option(key, value)
        writer.save()
    else:
        # The line separator of the text files is the message's own newline.
        messages.select(F.regexp_replace("value", r"\n\z", "").alias("value")).write.mode(target.mode).text(
            target.path
        )
    return messages
