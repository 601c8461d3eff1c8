"""Live prices that follow demand and supply at the pickup location.

The query itself keeps no state: it decodes and prices each message and appends
it to a ledger, exactly once.  Demand and supply depend on what the feed had
reported before a message, by the broker's clock, so they are counted over the
ledger.  A result therefore does not depend on the order in which messages were
read or on restarts, and a message that is read late corrects the later ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripfare.functions.calendar import trip_hour
from tripfare.ml.pricing import score_serving
from tripfare.ml.regression import load_model
from tripfare.operators.demand import adjust_by_recent_trips
from tripfare.streaming.decode import parse_messages
from tripfare.streaming.source import FolderSource, TopicSource, read_trip_stream

LEDGER_SCHEMA = (
    "message_id bigint, broker_ts timestamp_ntz, digest binary, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, "
    "location_id int, dropoff_location_id int, expected_price double"
)


def start_demand_pricing(
    spark: SparkSession, source: TopicSource | FolderSource, model_path: str, root: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start pricing the feed with a saved model; the same ``root`` resumes from its checkpoint."""
    trips = parse_messages(read_trip_stream(spark, source), keep=("broker_ts",)).where("reason is null").select(
        "message_id",
        "broker_ts",
        F.unhex(F.sha2("value", 256)).alias("digest"),
        "pickup_ts",
        F.col("tpep_dropoff_datetime").alias("dropoff_ts"),
        F.col("PULocationID").alias("location_id"),
        F.col("DOLocationID").alias("dropoff_location_id"),
        "trip_distance",
        trip_hour("pickup_ts").alias("trip_hour"),
    )
    kept = [c for c in trips.columns if c not in ("trip_distance", "trip_hour")]
    writer = score_serving(load_model(model_path), trips, kept).writeStream.outputMode("append").format("parquet")
    writer = writer.option("path", f"{root}/ledger").option("checkpointLocation", f"{root}/checkpoint")
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_demand_prices(spark: SparkSession, root: str) -> DataFrame:
    """Every priced message with demand and supply in the hour before its pickup, as known when it came."""
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(f"{root}/ledger")
    return adjust_by_recent_trips(ledger).select(
        "message_id", "pickup_ts", "location_id", "expected_price", "demand", "supply", "multiplier", "adjusted_price"
    )
