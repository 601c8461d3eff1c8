"""Tables of a trip data folder.

A data folder holds one Parquet table per name: ``taxi_trips`` (the trip
files as the meters deliver them), ``trip_backfill`` (a later re-export with
other physical types), ``taxi_zones``, ``trip_messages`` (the trip feed as
read from its topic) and ``quote_requests``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfare.sources.schemas import MESSAGE_SCHEMA, QUOTE_SCHEMA
from tripfare.sources.trips import load_trips
from tripfare.sources.zones import read_zones_parquet

TRIP_TABLES = ("taxi_trips", "trip_backfill")


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def trip_paths(data_dir: str) -> list[str]:
    """Paths of the folder's trip files."""
    return [table_path(data_dir, t) for t in TRIP_TABLES]


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """All trip rows of the folder as one table with the declared schema."""
    return load_trips(spark, trip_paths(data_dir))


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup of the folder, with the declared schema."""
    return read_zones_parquet(spark, table_path(data_dir, "taxi_zones"))


def _declared(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip feed as a batch table."""
    return _declared(spark.read.parquet(table_path(data_dir, "trip_messages")), MESSAGE_SCHEMA)


def quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quote requests of the folder, with the declared schema."""
    return _declared(spark.read.parquet(table_path(data_dir, "quote_requests")), QUOTE_SCHEMA)
