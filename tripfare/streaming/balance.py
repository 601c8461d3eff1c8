"""Demand and supply from the live trip feed: pickups and drop-offs by location and hour.

A trip that is delivered again has the same message text, so the query keeps a
SHA-256 digest of every accepted text as its state and passes a trip on once, on
its first delivery, however late.  The sink is an append-only ledger of pickups
and drop-offs, written exactly once; counts are sums over it, so a late message
simply adds to its hour and a restarted query goes on where it stopped.  State
grows by 32 bytes a trip; for long feeds keep it on disk with
``spark.sql.streaming.stateStore.providerClass`` set to Spark's RocksDB provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripfare.functions.calendar import hour_start
from tripfare.operators.demand import location_events
from tripfare.streaming.decode import parse_messages
from tripfare.streaming.source import FolderSource, TopicSource, read_trip_stream

LEDGER_SCHEMA = "location_id int, hour_start timestamp_ntz, pickups bigint, dropoffs bigint"


def start_zone_balance(
    spark: SparkSession, source: TopicSource | FolderSource, root: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start following the feed; the same ``root`` resumes from its checkpoint."""
    accepted = parse_messages(read_trip_stream(spark, source)).where("reason is null")
    trips = accepted.withColumn("digest", F.unhex(F.sha2("value", 256)))
    trips = trips.select("digest", "PULocationID", "tpep_pickup_datetime", "DOLocationID", "tpep_dropoff_datetime")
    events = location_events(trips.dropDuplicates(["digest"]))
    ledger = events.select("location_id", hour_start("at").alias("hour_start"), "pickups", "dropoffs")
    writer = ledger.writeStream.outputMode("append").format("parquet")
    writer = writer.option("path", f"{root}/ledger").option("checkpointLocation", f"{root}/checkpoint")
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_zone_balance(spark: SparkSession, root: str) -> DataFrame:
    """``location_id, hour_start, pickups, dropoffs`` of all trips followed so far."""
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(f"{root}/ledger")
    return ledger.groupBy("location_id", "hour_start").agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"))
