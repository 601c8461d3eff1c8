"""Exact repeated-record audit over all trip files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripfare.operators.joins import MAX_BROADCAST_ROWS, is_small
from tripfare.sources.schemas import TRIP_COLUMNS


# Equal records agree in these, and few different ones do.
PLACE_AND_TIME = ("tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID")


def records_together(trips: DataFrame) -> DataFrame:
    """The trips, dealt out so that equal records share a partition.

    Most records occur once.  Grouping them before the shuffle would hold all
    records of a file split in memory and combine next to nothing; grouped
    afterwards, a task holds those of one shuffle partition.
    """
    return trips.repartition(*PLACE_AND_TIME)


def duplicate_trip_audit(trips: DataFrame) -> DataFrame:
    """Rows, distinct records, records occurring more than once, surplus rows.

    A record is all 18 declared columns, nulls equal to nulls.  The first
    aggregate groups by the full record, the second is a global sum.
    """
    per_record = records_together(trips).groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return per_record.agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("n") > 1).alias("repeated_records"),
    ).select(
        F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"),
        "distinct_rows",
        "repeated_records",
        (F.coalesce("rows", F.lit(0).cast("bigint")) - F.col("distinct_rows")).alias("surplus_rows"),
    )


def matching_records(loaded: DataFrame, backfill: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Distinct loaded records, among them every one that the backfill has too.

    When the backfill passes the size check, its records are broadcast and filter
    the loaded trips in place (a semi-join with no shuffle of the large side);
    only the matching loaded records are then deduplicated.  Otherwise all are.
    """
    keys = list(TRIP_COLUMNS)
    # Distinct records never outnumber rows: bounding the rows (a scan that
    # stops after max + 1 rows) bounds what is broadcast.
    if is_small(backfill, max_broadcast_rows):
        probe = F.broadcast(backfill.select(*keys).distinct())
        loaded = loaded.join(probe, [loaded[c].eqNullSafe(probe[c]) for c in keys], "left_semi")
    return records_together(loaded.select(*keys)).distinct()


def late_trips(loaded: DataFrame, backfill: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Rows of the backfill that equal no loaded row in all 18 columns, repeats kept.

    Nulls equal nulls, and -0 equals 0.  Loaded trips outside the backfill's
    pickup times are not read.
    """
    span = backfill.agg(F.min("tpep_pickup_datetime").alias("low"), F.max("tpep_pickup_datetime").alias("high")).first()
    if span["low"] is not None:
        low, high = (F.lit(str(t)).cast("timestamp_ntz") for t in span)
        at = F.col("tpep_pickup_datetime")
        loaded = loaded.where(at.isNull() | at.between(low, high))
    records = matching_records(loaded, backfill, max_broadcast_rows)
    same = [backfill[c].eqNullSafe(records[c]) for c in TRIP_COLUMNS]
    return backfill.select(*TRIP_COLUMNS).join(records, same, "left_anti")


def backfill_overlap(
    loaded: DataFrame, backfill: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Per pickup month of the backfill: its rows, rows already loaded, new rows.

    A backfill row is already loaded when a loaded row has all 18 declared
    values equal (nulls equal).  The backfill is first reduced to one row per
    distinct record with its count, so however often one record repeats, it
    meets the join once.
    """
    keys = list(TRIP_COLUMNS)
    backfill_records = records_together(backfill).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    loaded_records = matching_records(loaded, backfill, max_broadcast_rows).withColumn("present", F.lit(True))
    cond = [backfill_records[c].eqNullSafe(loaded_records[c]) for c in keys]
    flagged = backfill_records.join(loaded_records, cond, "left")
    return flagged.groupBy(
        F.date_format(backfill_records["tpep_pickup_datetime"], "yyyy-MM").alias("month")
    ).agg(
        F.sum("n").cast("bigint").alias("backfill_rows"),
        F.sum(F.when(F.col("present"), F.col("n")).otherwise(0)).cast("bigint").alias("already_loaded"),
        F.sum(F.when(F.col("present"), 0).otherwise(F.col("n"))).cast("bigint").alias("new_rows"),
    )


def trip_duration_audit(trips: DataFrame, max_hours: int = 24) -> DataFrame:
    """Per pickup month: trips, drop-offs before pickup, and trips longer than ``max_hours``."""
    seconds = F.timestamp_diff("SECOND", F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime"))
    return trips.groupBy(F.date_format("tpep_pickup_datetime", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(seconds < 0).alias("dropoff_before_pickup"),
        F.count_if(seconds > max_hours * 3600).alias("longer_than_a_day"),
    )


# Fare parts that add up to the amount charged.
FARE_PARTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
)


def fare_component_audit(trips: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per pickup month: trips, totals that differ from the sum of their parts
    (missing parts count as 0) by more than ``tolerance``, negative totals
    (refunds) and zero totals.  One scan, combined map-side."""
    parts = None
    for c in FARE_PARTS:
        term = F.coalesce(F.col(c), F.lit(0.0))
        parts = term if parts is None else parts + term
    gap = F.abs(F.col("total_amount") - parts)
    return trips.groupBy(F.date_format("tpep_pickup_datetime", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(gap > F.lit(tolerance)).alias("mismatched_total"),
        F.count_if(F.col("total_amount") < 0).alias("negative_total"),
        F.count_if(F.col("total_amount") == 0).alias("zero_total"),
    )
