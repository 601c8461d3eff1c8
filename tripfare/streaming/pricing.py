"""Live pricing: decode the trip feed, price each trip, append to sinks.

The pricing query is a stateless map (no shuffle, no state store): each
micro-batch is decoded, scored by the serving model loaded once when the
query starts, and appended to a file sink.  The sink's commit log and the
query checkpoint give exactly-once output across stops, restarts and lost
executors: a restarted query resumes at the first uncommitted batch.
The live-pricing query parses each message once and routes it: the sink has
one folder of priced and one of rejected messages, and both commit together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripfare.functions.calendar import trip_hour
from tripfare.ml.pricing import score_serving
from tripfare.ml.regression import load_model
from tripfare.streaming.decode import parse_messages
from tripfare.streaming.source import FolderSource, TopicSource, read_trip_stream

PRICE_COLUMNS = ("message_id", "pickup_ts", "trip_distance", "trip_hour", "expected_price")
REJECT_COLUMNS = ("message_id", "value", "reason")
PRICED, REJECTED = "priced", "rejected"
ROUTED_SCHEMA = (
    "message_id bigint, pickup_ts timestamp_ntz, trip_distance double, trip_hour int, expected_price double, "
    "value string, reason string, outcome string"
)


def score_trip_stream(model: PipelineModel, decoded: DataFrame) -> DataFrame:
    """``message_id, pickup_ts, trip_distance, trip_hour, expected_price`` per decoded trip."""
    rows = decoded.select("message_id", "pickup_ts", "trip_distance", trip_hour("pickup_ts").alias("trip_hour"))
    return score_serving(model, rows, PRICE_COLUMNS[:-1])


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**trigger) if trigger else writer


def write_price_stream(
    scored: DataFrame,
    sink: str | None,
    checkpoint: str,
    trigger: dict | None = None,
    fmt: str = "parquet",
    query_name: str | None = None,
) -> StreamingQuery:
    """Append priced trips to a file sink (or ``fmt="console"``) with a checkpoint."""
    writer = scored.writeStream.outputMode("append").format(fmt).option("checkpointLocation", checkpoint)
    if sink and fmt != "console":
        writer = writer.option("path", sink)
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, trigger).start()


@dataclass(frozen=True)
class PricingPaths:
    """Output and checkpoint of a pricing job; reuse them to resume."""

    root: str

    @property
    def messages(self) -> str:
        """The sink, with folders ``outcome=priced`` and ``outcome=rejected``."""
        return f"{self.root}/messages"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


def route_messages(model: PipelineModel, messages: DataFrame) -> DataFrame:
    """Every message once: priced, or with its text and the rule it broke; ``outcome`` says which."""
    parsed = parse_messages(messages).withColumn("trip_hour", trip_hour("pickup_ts"))
    kept = ("message_id", "pickup_ts", "trip_distance", "trip_hour", "value", "reason")
    scored = score_serving(model, parsed.select(*kept), kept)
    good = F.col("reason").isNull()
    return scored.select(
        "message_id",
        *[F.when(good, F.col(c)).alias(c) for c in PRICE_COLUMNS[1:]],
        F.when(~good, F.col("value")).alias("value"),
        "reason",
        F.when(good, PRICED).otherwise(REJECTED).alias("outcome"),
    )


def start_live_pricing(
    spark: SparkSession,
    source: TopicSource | FolderSource,
    model_path: str,
    paths: PricingPaths,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the query that prices the trip feed and sets bad messages aside.

    The model is loaded once here; its coefficients travel inside the query
    plan to the executors.  Restarting with the same ``paths`` resumes from
    the checkpoint without loss or duplicates.  One query reads the feed, so
    every message reaches exactly one of the two outputs.
    """
    routed = route_messages(load_model(model_path), read_trip_stream(spark, source))
    writer = (
        routed.writeStream.outputMode("append")
        .format("parquet")
        .partitionBy("outcome")
        .option("path", paths.messages)
        .option("checkpointLocation", paths.checkpoint)
    )
    return _trigger(writer, trigger).start()


def _routed(spark: SparkSession, paths: PricingPaths, outcome: str) -> DataFrame:
    return spark.read.schema(ROUTED_SCHEMA).parquet(paths.messages).where(F.col("outcome") == outcome)


def read_prices(spark: SparkSession, paths: PricingPaths) -> DataFrame:
    """The committed prices."""
    return _routed(spark, paths, PRICED).select(*PRICE_COLUMNS)


def read_rejects(spark: SparkSession, paths: PricingPaths) -> DataFrame:
    """The committed rejected messages."""
    return _routed(spark, paths, REJECTED).select(*REJECT_COLUMNS)
