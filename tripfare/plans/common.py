"""Shared inputs of the jobs over a trip data folder, and their SQL forms.

Each job takes ``(spark, data_dir)``: ``data_dir`` holds the Parquet tables
named in :mod:`tripfare.sources.catalog`.  ``TRIPS_SQL`` and friends state the
same inputs in portable SQL (DuckDB dialect) over views named like the
tables; the SQL statements beside each job build on them so that a
second engine can check a job's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripfare.operators.cleaning import clean_analysis
from tripfare.operators.enrich import enrich_zones
from tripfare.session import apply_job_config
from tripfare.sources import catalog


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """All trip rows of the folder with the declared schema."""
    apply_job_config(spark)
    return catalog.trips(spark, data_dir)


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup of the folder."""
    return catalog.zones(spark, data_dir)


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone-enriched trips of the folder."""
    return enrich_zones(trips(spark, data_dir), zones(spark, data_dir))


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched trips passing the analysis profile."""
    return clean_analysis(enriched(spark, data_dir))


TRIP_SELECT_SQL = """
  SELECT CAST(VendorID AS INTEGER) AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
         CAST(passenger_count AS INTEGER) AS passenger_count, trip_distance,
         CAST(RatecodeID AS INTEGER) AS RatecodeID, store_and_fwd_flag,
         CAST(PULocationID AS INTEGER) AS PULocationID, CAST(DOLocationID AS INTEGER) AS DOLocationID,
         CAST(payment_type AS INTEGER) AS payment_type, fare_amount, extra, mta_tax, tip_amount,
         tolls_amount, improvement_surcharge, total_amount, congestion_surcharge
  FROM {table}"""

# All trip rows with the declared types.
TRIPS_SQL = (
    "trips AS ("
    + TRIP_SELECT_SQL.format(table="taxi_trips")
    + "\n  UNION ALL"
    + TRIP_SELECT_SQL.format(table="trip_backfill")
    + "\n)"
)

# Trips with calendar columns and zone names (left lookups on LocationID).
ENRICHED_SQL = (
    TRIPS_SQL
    + """,
comb AS (
  SELECT t.VendorID AS vendor_id,
         CAST(t.tpep_pickup_datetime AS DATE) AS pickup_date,
         CAST(t.tpep_dropoff_datetime AS DATE) AS dropoff_date,
         CAST(hour(t.tpep_pickup_datetime) AS INTEGER) AS pickup_time,
         CAST(hour(t.tpep_dropoff_datetime) AS INTEGER) AS dropoff_time,
         t.passenger_count, t.trip_distance, t.fare_amount, t.tip_amount, t.tolls_amount,
         t.total_amount, t.payment_type,
         pz.Zone AS pickup_zone, dz.Zone AS dropoff_zone
  FROM trips t
  LEFT JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
  LEFT JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
)"""
)

# Enriched trips passing the analysis profile.
CLEANED_SQL = (
    ENRICHED_SQL
    + """,
cleaned AS (
  SELECT * FROM comb
  WHERE pickup_date >= DATE '2021-01-01' AND pickup_date < DATE '2022-01-01'
    AND total_amount > 0 AND total_amount < 1000
    AND trip_distance < 100 AND passenger_count < 5
)"""
)

# Raw trips passing the analysis profile.
CLEAN_TRIPS_SQL = (
    TRIPS_SQL
    + """,
clean_trips AS (
  SELECT * FROM trips
  WHERE tpep_pickup_datetime >= TIMESTAMP '2021-01-01 00:00:00'
    AND tpep_pickup_datetime < TIMESTAMP '2022-01-01 00:00:00'
    AND total_amount > 0 AND total_amount < 1000
    AND trip_distance < 100 AND passenger_count < 5
)"""
)
