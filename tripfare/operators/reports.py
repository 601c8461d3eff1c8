"""Demand and payment reports over enriched and cleaned trips.

Every report is a grouped aggregate: Spark computes partial aggregates
before the shuffle, so a location or day holding a large share of trips is
combined inside each task and never lands raw in one reducer.  Zone names
are attached after aggregation, to a few thousand rows at most.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripfare.functions.calendar import month_label, month_start, weekday_name, weekday_ordinal
from tripfare.functions.payments import payment_label
from tripfare.operators.joins import MAX_BROADCAST_ROWS, is_small, lookup_side, unique_lookup


def trips_by_month(enriched: DataFrame) -> DataFrame:
    """Trips per pickup month on uncleaned rows, newest month first."""
    return (
        enriched.groupBy(month_start("pickup_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .orderBy(F.col("month").desc())
    )


def trips_by_day(cleaned: DataFrame) -> DataFrame:
    """Trips per pickup date; days without trips are absent."""
    return cleaned.groupBy("pickup_date").agg(F.count(F.lit(1)).alias("trips"))


def trips_by_day_weekday(cleaned: DataFrame) -> DataFrame:
    """:func:`trips_by_day` labelled with the full English weekday name."""
    return trips_by_day(cleaned).select(
        "pickup_date", weekday_name("pickup_date").alias("day_of_week"), "trips"
    )


def weekday_median(daily: DataFrame) -> DataFrame:
    """Median of the daily trip counts per weekday, Sunday first.

    ``daily`` is the output of :func:`trips_by_day_weekday`.  The median is
    exact and interpolated (mean of the two middle counts when even).
    """
    return (
        daily.groupBy("day_of_week", weekday_ordinal("pickup_date").alias("sort_dow"))
        .agg(F.median("trips").cast("double").alias("trips"))
        .select("day_of_week", "trips", "sort_dow")
        .orderBy("sort_dow")
    )


def _payment_aggs():
    return [
        F.count(F.lit(1)).alias("trips"),
        F.avg("fare_amount").alias("mean_fare_amount"),
        F.stddev_samp("fare_amount").alias("stdev_fare_amount"),
    ]


def payment_stats(cleaned: DataFrame) -> DataFrame:
    """Per payment code: label, trips, mean and sample stddev of the fare.

    A null code is its own group; codes outside 1-6 get a null label.
    """
    return (
        cleaned.groupBy("payment_type")
        .agg(*_payment_aggs())
        .select(
            "payment_type",
            payment_label("payment_type").alias("payment_label"),
            "trips",
            "mean_fare_amount",
            "stdev_fare_amount",
        )
    )


def monthly_payment_stats(cleaned: DataFrame) -> DataFrame:
    """:func:`payment_stats` per pickup month (``yyyy-MM``) and code."""
    return (
        cleaned.groupBy(month_label("pickup_date").alias("month"), "payment_type")
        .agg(*_payment_aggs())
        .select(
            "month",
            "payment_type",
            payment_label("payment_type").alias("payment_label"),
            "trips",
            "mean_fare_amount",
            "stdev_fare_amount",
        )
    )


def hourly_weekday_demand(cleaned: DataFrame) -> DataFrame:
    """Trips and mean total per weekday and pickup hour (at most 168 rows)."""
    return cleaned.groupBy(
        weekday_name("pickup_date").alias("day_of_week"), F.col("pickup_time")
    ).agg(F.count(F.lit(1)).alias("trips"), F.avg("total_amount").alias("mean_total_amount"))


def zone_pair_demand(
    cleaned_trips: DataFrame, zones: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Trips, mean total and mean distance per (pickup id, drop-off id) pair.

    Grouped by ids (null ids form their own groups), then named: the zone
    lookup meets the aggregate, not the trips.
    """
    pairs = cleaned_trips.groupBy(
        F.col("PULocationID").alias("pickup_location_id"),
        F.col("DOLocationID").alias("dropoff_location_id"),
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("total_amount").alias("mean_total_amount"),
        F.avg("trip_distance").alias("mean_trip_distance"),
    )
    names = unique_lookup(zones, "Zone")
    small = is_small(zones, max_broadcast_rows)
    pu = lookup_side(names.select(F.col("LocationID").alias("_pu"), F.col("Zone").alias("pickup_zone")), small=small)
    do = lookup_side(names.select(F.col("LocationID").alias("_do"), F.col("Zone").alias("dropoff_zone")), small=small)
    return (
        pairs.join(pu, pairs["pickup_location_id"] == pu["_pu"], "left")
        .join(do, pairs["dropoff_location_id"] == do["_do"], "left")
        .select(
            F.col("pickup_location_id").cast("int").alias("pickup_location_id"),
            F.col("dropoff_location_id").cast("int").alias("dropoff_location_id"),
            "pickup_zone",
            "dropoff_zone",
            "trips",
            "mean_total_amount",
            "mean_trip_distance",
        )
    )


def borough_daily_trips(
    cleaned_trips: DataFrame, zones: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Trips per pickup date and pickup borough (null when the id has no zone).

    The borough lookup is a broadcast hash join on the trip side, so the only
    shuffle is the (date, borough) aggregate, combined map-side first.
    """
    boroughs = lookup_side(
        unique_lookup(zones, "Borough").select(
            F.col("LocationID").alias("_pu"), F.col("Borough").alias("borough")
        ),
        small=is_small(zones, max_broadcast_rows),
    )
    return (
        cleaned_trips.join(boroughs, cleaned_trips["PULocationID"] == boroughs["_pu"], "left")
        .groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date"), "borough")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def early_pickups(enriched: DataFrame, before: dt.date | str = "2020-12-31") -> DataFrame:
    """Pickup date and hour of every trip picked up before ``before`` (exclusive)."""
    cutoff = dt.date.fromisoformat(before) if isinstance(before, str) else before
    return enriched.where(F.col("pickup_date") < F.lit(cutoff)).select("pickup_date", "pickup_time")


def split_counts(splits: DataFrame) -> DataFrame:
    """Rows per split."""
    return splits.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))


def service_zone_demand(
    cleaned_trips: DataFrame, zones: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Trips, mean total and mean distance per pickup service class (Airports, ...).

    Null when the pickup id has no zone or its zone has no service class.
    The lookup is a size-checked broadcast; the aggregate combines map-side.
    """
    classes = lookup_side(
        unique_lookup(zones, "service_zone").select(
            F.col("LocationID").alias("_pu"), F.col("service_zone")
        ),
        small=is_small(zones, max_broadcast_rows),
    )
    return (
        cleaned_trips.join(classes, cleaned_trips["PULocationID"] == classes["_pu"], "left")
        .groupBy("service_zone")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("total_amount").alias("mean_total_amount"),
            F.avg("trip_distance").alias("mean_trip_distance"),
        )
    )


def tip_share_by_payment(cleaned: DataFrame) -> DataFrame:
    """Per payment code: trips, share of trips with a tip, mean tip, and mean tip per fare dollar
    over trips with a positive fare."""
    return cleaned.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("trips"),
        (F.count_if(F.col("tip_amount") > 0) / F.count(F.lit(1))).alias("tipped_share"),
        F.avg("tip_amount").alias("mean_tip_amount"),
        F.avg(F.when(F.col("fare_amount") > 0, F.col("tip_amount") / F.col("fare_amount"))).alias("mean_tip_rate"),
    ).select(
        "payment_type",
        payment_label("payment_type").alias("payment_label"),
        "trips",
        "tipped_share",
        "mean_tip_amount",
        "mean_tip_rate",
    )


def residuals_by_zone(scored: DataFrame, zones: DataFrame) -> DataFrame:
    """Rows per split, and mean and root mean squared test residual, of each pickup location.

    ``scored`` has ``split``, ``pickup_location_id``, ``total_amount`` and
    ``prediction``.  A positive mean is under-pricing.  Locations are grouped
    before they meet the zone lookup; one without a zone gets a null name.
    """
    test = F.col("split") == "test"
    residual = F.when(test, F.col("total_amount") - F.col("prediction"))
    found = scored.groupBy("pickup_location_id").agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(test).alias("test_rows"),
        F.avg(residual).alias("mean_residual"),
        F.sqrt(F.avg(residual * residual)).alias("rmse"),
    )
    names = unique_lookup(zones, "Zone").select("LocationID", F.col("Zone").alias("pickup_zone"))
    return found.join(names, found["pickup_location_id"] == names["LocationID"], "left").select(
        "pickup_location_id", "pickup_zone", "train_rows", "test_rows", "mean_residual", "rmse"
    )


def monthly_files(trips: DataFrame, file: str = "file") -> DataFrame:
    """What each month's files held: rows, those picked up in another month, and the sum of totals.

    ``file`` has paths that end in ``<source>/<anything>yyyy-MM/<file name>``.  Rows are
    summed up per file and pickup month first, so paths and dates are only read as text
    in those few sums.
    """
    place = r"([^/]+)/[^/]*(\d{4}-\d{2})/[^/]+$"
    sums = trips.groupBy(file, F.trunc("tpep_pickup_datetime", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("total_amount").alias("total_amount_sum")
    )
    named = sums.withColumns({"source": F.regexp_extract(file, place, 1), "file_month": F.regexp_extract(file, place, 2)})
    stray = F.coalesce(F.date_format("month", "yyyy-MM") != F.col("file_month"), F.lit(True))
    return named.groupBy("source", "file_month").agg(
        F.sum("rows").alias("rows"),
        F.sum(F.when(stray, F.col("rows")).otherwise(0)).alias("stray_rows"),
        F.sum("total_amount_sum").alias("total_amount_sum"),
    )


def largest_misses(scored: DataFrame, n: int = 20, label: str = "total_amount", prediction: str = "prediction") -> DataFrame:
    """The ``n`` scored rows whose label lies farthest from its prediction, ranked from 1.

    Each task keeps its own ``n`` before they are merged, so nothing is sorted as a
    whole.  Equal misses go by label, then distance, largest first.  Rows without
    a miss (a null or NaN on either side) are left out.
    """
    miss = F.abs(F.col(label) - F.col(prediction))
    order = [F.desc("miss"), F.desc(label), F.desc("trip_distance")]
    top = scored.withColumn("miss", miss).where(F.col("miss").isNotNull() & ~F.isnan("miss")).orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)))
    return ranked.select("rank", *scored.columns)
