"""Calendar projection and zone enrichment of trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripfare.functions.calendar import trip_date, trip_hour
from tripfare.operators.joins import MAX_BROADCAST_ROWS, is_small, lookup_side, unique_lookup

CALENDAR_COLUMNS = (
    "vendor_id",
    "pickup_date",
    "dropoff_date",
    "pickup_time",
    "dropoff_time",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "payment_type",
)
ENRICHED_COLUMNS = CALENDAR_COLUMNS + ("pickup_zone", "dropoff_zone")


def _calendar_exprs():
    return [
        F.col("VendorID").alias("vendor_id"),
        trip_date("tpep_pickup_datetime").alias("pickup_date"),
        trip_date("tpep_dropoff_datetime").alias("dropoff_date"),
        trip_hour("tpep_pickup_datetime").alias("pickup_time"),
        trip_hour("tpep_dropoff_datetime").alias("dropoff_time"),
        F.col("passenger_count"),
        F.col("trip_distance"),
        F.col("fare_amount"),
        F.col("tip_amount"),
        F.col("tolls_amount"),
        F.col("total_amount"),
        F.col("payment_type"),
    ]


def trip_calendar(trips: DataFrame) -> DataFrame:
    """Pickup/drop-off dates and hours plus the columns the reports use.

    ``pickup_time`` and ``dropoff_time`` are hours 0-23.  No row is filtered.
    """
    return trips.select(*_calendar_exprs())


def enrich_zones(
    trips: DataFrame, zones: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """:func:`trip_calendar` plus ``pickup_zone`` and ``dropoff_zone``.

    Two left lookups on ``LocationID``: every trip row is kept exactly once,
    and a null or unknown id gives a null name.  Names are never join keys
    (they repeat across ids).  The lookup is broadcast when its size checks
    out, so the trip side is never shuffled.
    """
    names = unique_lookup(zones, "Zone")
    small = is_small(zones, max_broadcast_rows)
    pickup = lookup_side(
        names.select(F.col("LocationID").alias("_pu_id"), F.col("Zone").alias("pickup_zone")), small=small
    )
    dropoff = lookup_side(
        names.select(F.col("LocationID").alias("_do_id"), F.col("Zone").alias("dropoff_zone")), small=small
    )
    joined = trips.join(pickup, trips["PULocationID"] == pickup["_pu_id"], "left").join(
        dropoff, trips["DOLocationID"] == dropoff["_do_id"], "left"
    )
    return joined.select(*_calendar_exprs(), "pickup_zone", "dropoff_zone")


def unmatched_zone_trips(
    trips: DataFrame, zones: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Trips per side and location id whose id is null or missing from the lookup.

    Each side is pre-aggregated by id (a few hundred groups) before the
    anti-join, so only the aggregate meets the lookup.
    """
    ids = lookup_side(
        zones.where(F.col("LocationID").isNotNull()).select("LocationID").distinct(),
        small=is_small(zones, max_broadcast_rows),
    )
    sides = trips.select(
        F.explode(
            F.array(
                F.struct(F.lit("pickup").alias("side"), F.col("PULocationID").alias("location_id")),
                F.struct(F.lit("dropoff").alias("side"), F.col("DOLocationID").alias("location_id")),
            )
        ).alias("s")
    ).select("s.side", "s.location_id")
    counts = sides.groupBy("side", "location_id").agg(F.count(F.lit(1)).alias("trips"))
    return counts.join(ids, counts["location_id"] == ids["LocationID"], "left_anti").select(
        "side", F.col("location_id").cast("int").alias("location_id"), "trips"
    )
