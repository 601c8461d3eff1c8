"""Declared schemas of the trip, zone, message and quote tables.

Readers never infer types: trip files written by different exporters store
the same column as int, bigint or double, so every source is cast to these
declared types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 trip fields in the column order of the trip feed and the monthly files.
TRIP_COLUMNS = (
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
)

INT_TRIP_COLUMNS = (
    "VendorID",
    "passenger_count",
    "RatecodeID",
    "PULocationID",
    "DOLocationID",
    "payment_type",
)
TIME_TRIP_COLUMNS = ("tpep_pickup_datetime", "tpep_dropoff_datetime")
TEXT_TRIP_COLUMNS = ("store_and_fwd_flag",)


def _trip_type(name: str) -> T.DataType:
    if name in INT_TRIP_COLUMNS:
        return T.IntegerType()
    if name in TIME_TRIP_COLUMNS:
        return T.TimestampNTZType()
    if name in TEXT_TRIP_COLUMNS:
        return T.StringType()
    return T.DoubleType()


TRIP_SCHEMA = T.StructType([T.StructField(c, _trip_type(c), True) for c in TRIP_COLUMNS])

# Text exports may write whole numbers as "1.0"; integer fields are read as
# doubles and narrowed afterwards.
TRIP_TEXT_SCHEMA = T.StructType(
    [
        T.StructField(c, T.DoubleType() if c in INT_TRIP_COLUMNS else _trip_type(c), True)
        for c in TRIP_COLUMNS
    ]
)

ZONE_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.IntegerType(), True),
        T.StructField("Borough", T.StringType(), True),
        T.StructField("Zone", T.StringType(), True),
        T.StructField("service_zone", T.StringType(), True),
    ]
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType(), True),
        T.StructField("topic_partition", T.IntegerType(), True),
        T.StructField("message_offset", T.LongType(), True),
        T.StructField("broker_ts", T.TimestampNTZType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

QUOTE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("requested_at", T.TimestampNTZType(), True),
        T.StructField("pickup_at", T.TimestampNTZType(), True),
        T.StructField("pickup_location_id", T.IntegerType(), True),
        T.StructField("dropoff_location_id", T.IntegerType(), True),
        T.StructField("passenger_count", T.IntegerType(), True),
        T.StructField("trip_distance", T.DoubleType(), True),
        T.StructField("channel", T.StringType(), True),
    ]
)

# Wall-clock form of timestamps in CSV files and trip messages.
WIRE_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
