"""Approximate statistics that stay mergeable under skew.

``percentile_approx`` and ``approx_count_distinct`` are partial aggregates:
each task builds a bounded sketch per group (a quantile summary, a
HyperLogLog++ register set) and only sketches are shuffled.  A pickup
location holding a tenth of all trips is summarised inside every task and
merged, never collected raw into one reducer, and memory per group is
bounded whatever the group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Quantile sketch accuracy: rank error at most n / accuracy (here 0.0001 n).
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_fare_quantiles(cleaned: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per payment code: exact trips and approximate p50, p90, p99 of the fare."""
    q = F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        cleaned.groupBy("payment_type")
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
        .select(
            "payment_type",
            "trips",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def approx_distance_median_by_zone(cleaned_trips: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per pickup location: exact trips and approximate median distance."""
    return cleaned_trips.groupBy(F.col("PULocationID").cast("int").alias("pickup_location_id")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("trip_distance", 0.5, accuracy).alias("median_distance"),
    )


def approx_distinct_routes(cleaned_trips: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per pickup date: exact trips and approximate distinct (pickup, drop-off) pairs.

    A null id is a value of its own: the pair is encoded with explicit null
    flags, because hashing skips nulls and would merge (null, x) with (x, null).
    """
    route = F.struct(
        F.col("PULocationID").isNull(),
        F.coalesce(F.col("PULocationID"), F.lit(0)),
        F.col("DOLocationID").isNull(),
        F.coalesce(F.col("DOLocationID"), F.lit(0)),
    )
    return cleaned_trips.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct(route, rsd).alias("routes"),
    )
