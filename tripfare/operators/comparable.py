"""Past trips like a requested one: the same two locations and nearly the same distance.

Many trips share locations, distance and total, and many requests ask for the
same trip.  Both sides are first reduced to their different values, so the
range join works on hundredths of a mile and cents: however many trips a busy
pair of locations has, it meets a request with a bounded number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A comparable trip is at most one part in this many longer or shorter than the request.
TOLERANCE = 10
#: Distances of this many miles or more are taken for errors and match nothing.
LONGEST_MILES = 1e12

_PAIR = ("pickup", "dropoff")


def hundredths(miles: Column) -> Column:
    """Whole hundredths of a mile; null for a distance that is negative or not a number."""
    return F.when((miles >= 0) & (miles < LONGEST_MILES), F.round(miles * 100).cast("long"))


def _band(distance: Column) -> Column:
    """Bands a fifth wider than the last; a request's range touches three at most."""
    return F.floor(F.log(F.greatest(distance, F.lit(1)).cast("double")) * 5).cast("int")


def comparable_trips(requests: DataFrame, trips: DataFrame) -> DataFrame:
    """``request_id, comparable_trips, median_total`` for every request.

    Without comparable trips the number is 0 and the median null.  A null
    location and a distance that is null, negative or not finite match nothing.
    """
    asked = requests.select(
        "request_id",
        F.col("pickup_location_id").alias("pickup"),
        F.col("dropoff_location_id").alias("dropoff"),
        hundredths(F.col("trip_distance")).alias("asked"),
    )
    past = trips.select(
        F.col("PULocationID").alias("pickup"),
        F.col("DOLocationID").alias("dropoff"),
        hundredths(F.col("trip_distance")).alias("driven"),
        "total_amount",
    ).dropna()
    past = past.groupBy(*_PAIR, "driven", "total_amount").agg(F.count("*").alias("n")).withColumn("band", _band(F.col("driven")))
    # Whole numbers differ by a tenth of the request at most when they differ by its floor.
    slack = F.floor(F.col("asked") / TOLERANCE)
    ranges = asked.select(*_PAIR, "asked").dropna().distinct()
    ranges = ranges.withColumn("low", F.col("asked") - slack).withColumn("high", F.col("asked") + slack)
    ranges = ranges.withColumn("band", F.explode(F.sequence(_band(F.col("low")), _band(F.col("high")))))
    near = ranges.join(past, [*_PAIR, "band"]).where("driven between low and high")
    found = near.groupBy(*_PAIR, "asked").agg(
        F.sum("n").alias("comparable_trips"), F.percentile("total_amount", 0.5, F.col("n")).alias("median_total")
    )
    return asked.join(found, [*_PAIR, "asked"], "left").select(
        "request_id", F.coalesce("comparable_trips", F.lit(0).cast("long")).alias("comparable_trips"), "median_total"
    )
