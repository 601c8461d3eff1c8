"""Readers and writers of trips, zones, messages and quote requests."""

from tripfare.sources.schemas import (
    MESSAGE_SCHEMA,
    QUOTE_SCHEMA,
    TRIP_COLUMNS,
    TRIP_SCHEMA,
    ZONE_SCHEMA,
)
from tripfare.sources.trips import (
    conform_trips,
    export_trips_csv,
    load_trips,
    read_trip_export,
    read_trips_csv,
)
from tripfare.sources.zones import read_zones, read_zones_parquet

__all__ = [
    "MESSAGE_SCHEMA",
    "QUOTE_SCHEMA",
    "TRIP_COLUMNS",
    "TRIP_SCHEMA",
    "ZONE_SCHEMA",
    "conform_trips",
    "export_trips_csv",
    "load_trips",
    "read_trip_export",
    "read_trips_csv",
    "read_zones",
    "read_zones_parquet",
]
