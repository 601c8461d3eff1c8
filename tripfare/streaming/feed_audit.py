"""Audit of the trip feed: redeliveries and out-of-order pickups per topic partition.

Both measures are built so that no group larger than a fixed block ever
lands in one task, although a single topic partition holds a third of all
messages:

* A **redelivery** is a message whose text (without its trailing newline)
  was delivered before, by broker time then message id.  Counting needs only
  aggregates: per (text, partition) a count and the earliest delivery, then
  per text the earliest of those few rows; copies are combined map-side.
* A message is **late** when its pickup time precedes the latest pickup time
  of an earlier offset in its partition.  Offsets are cut into blocks of
  ``block_size``: the latest pickup of every earlier block comes from a
  running maximum over per-block maxima (one row per block), and the running
  maximum inside a block is a window over at most ``block_size`` rows.  By
  default the block size is about the square root of the largest offset, so
  both windows hold about sqrt(n) rows however long the feed grows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripfare.streaming.decode import parse_messages

BLOCK_SIZE = 1 << 16


def _redeliveries(messages: DataFrame) -> DataFrame:
    body = F.regexp_replace(F.coalesce(F.col("value"), F.lit("")), r"\r?\n\z", "")
    first = F.struct(F.col("broker_ts"), F.col("message_id"))
    per_part = messages.groupBy(body.alias("body"), "topic_partition").agg(
        F.count(F.lit(1)).alias("n"), F.min(first).alias("first")
    )
    per_body = per_part.groupBy("body").agg(F.min(F.struct("first", "topic_partition")).alias("origin"))
    joined = per_part.join(per_body, "body")
    return joined.groupBy("topic_partition").agg(
        F.sum(
            F.col("n") - F.when(F.col("origin.topic_partition") == F.col("topic_partition"), 1).otherwise(0)
        ).cast("bigint").alias("redelivered")
    )


def _late(accepted: DataFrame, block_size: int) -> DataFrame:
    rows = accepted.select(
        "topic_partition",
        "message_offset",
        "pickup_ts",
        F.floor(F.col("message_offset") / block_size).cast("long").alias("block"),
    )
    block_max = rows.groupBy("topic_partition", "block").agg(F.max("pickup_ts").alias("block_max"))
    before_block = block_max.select(
        "topic_partition",
        "block",
        F.max("block_max")
        .over(Window.partitionBy("topic_partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
        .alias("prior_max"),
    )
    within = Window.partitionBy("topic_partition", "block").orderBy("message_offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    flagged = rows.withColumn("block_prior", F.max("pickup_ts").over(within)).join(
        before_block, ["topic_partition", "block"], "left"
    )
    earlier = F.greatest(F.col("prior_max"), F.col("block_prior"))
    return flagged.groupBy("topic_partition").agg(
        F.count(F.lit(1)).alias("accepted"),
        F.count_if(F.col("pickup_ts") < earlier).alias("late"),
    )


def block_size_for(messages: DataFrame, minimum: int = BLOCK_SIZE) -> int:
    """About the square root of the largest offset, and at least ``minimum``."""
    top = messages.agg(F.max("message_offset").alias("top")).first()["top"]
    return max(minimum, math.isqrt(int(top or 0) + 1) + 1)


def feed_delivery_audit(messages: DataFrame, block_size: int | None = None) -> DataFrame:
    """Per topic partition: messages, accepted, rejected, redelivered and late messages."""
    if block_size is None:
        block_size = block_size_for(messages)
    tagged = parse_messages(messages, keep=("topic_partition", "message_offset")).select(
        "topic_partition", "message_offset", "reason", "pickup_ts"
    )
    totals = tagged.groupBy("topic_partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )
    accepted = tagged.where(F.col("reason").isNull())
    return (
        totals.join(_late(accepted, block_size), "topic_partition", "left")
        .join(_redeliveries(messages), "topic_partition", "left")
        .select(
            "topic_partition",
            "messages",
            F.coalesce("accepted", F.lit(0).cast("bigint")).alias("accepted"),
            "rejected",
            F.coalesce("redelivered", F.lit(0).cast("bigint")).alias("redelivered"),
            F.coalesce("late", F.lit(0).cast("bigint")).alias("late"),
        )
    )
