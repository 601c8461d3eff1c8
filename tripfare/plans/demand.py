"""Demand jobs over a trip data folder: live balance, hourly forecast, adjusted quotes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfare.ml.pricing import price_quotes
from tripfare.operators import demand
from tripfare.operators.cleaning import YEAR_2021, clean_trips
from tripfare.operators.comparable import comparable_trips
from tripfare.plans import common
from tripfare.plans.feed import AVAILABLE_NOW, DECODE_SQL, message_source
from tripfare.plans.models import GIVEN_SERVING_SQL, serving_model, serving_price_sql, stored_serving_model
from tripfare.session import fresh_dir
from tripfare.sources import catalog
from tripfare.streaming.adjusted import read_demand_prices, start_demand_pricing
from tripfare.streaming.balance import read_zone_balance, start_zone_balance


def live_zone_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups and drop-offs by location and hour from the stored topic, each trip counted once."""
    root = fresh_dir(spark, "zone-balance")
    start_zone_balance(spark, message_source(data_dir), root, AVAILABLE_NOW).awaitTermination()
    return read_zone_balance(spark, root)


LIVE_ZONE_BALANCE_SQL = (
    "WITH "
    + DECODE_SQL
    + """,
first_delivery AS (
  SELECT min(message_id) AS message_id FROM parsed WHERE reason IS NULL GROUP BY value
),
trips AS (SELECT * FROM decoded WHERE message_id IN (SELECT message_id FROM first_delivery)),
events AS (
  SELECT PULocationID AS location_id, date_trunc('hour', tpep_pickup_datetime) AS hour_start, 1 AS p, 0 AS d FROM trips
  UNION ALL
  SELECT DOLocationID, date_trunc('hour', tpep_dropoff_datetime), 0, 1 FROM trips WHERE tpep_dropoff_datetime IS NOT NULL
)
SELECT location_id, CAST(hour_start AS TIMESTAMP) AS hour_start,
       CAST(sum(p) AS BIGINT) AS pickups, CAST(sum(d) AS BIGINT) AS dropoffs
FROM events GROUP BY 1, 2"""
)


def zone_demand_forecast(spark: SparkSession, data_dir: str, month: dt.date = dt.date(2021, 12, 1)) -> DataFrame:
    """Expected hourly pickups of every location in a month, beside those that came."""
    trips = clean_trips(common.trips(spark, data_dir), "analysis")
    return demand.forecast_pickups(trips, common.zones(spark, data_dir), month, YEAR_2021[0])


def demand_adjusted_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote requests priced by the serving model and adjusted by past demand and supply."""
    quotes = catalog.quotes(spark, data_dir)
    # Pricing is a plain map, so each request keeps its location beside its price.
    located = quotes.select(F.struct("request_id", "pickup_location_id").alias("request_id"), "pickup_at", "requested_at", "trip_distance")
    priced = price_quotes(serving_model(spark, data_dir), located)
    priced = priced.select("request_id.request_id", F.col("request_id.pickup_location_id").alias("location_id"), "trip_hour", "expected_price")
    trips = clean_trips(common.trips(spark, data_dir), "analysis")
    return demand.adjust_quotes(priced, demand.demand_by_hour_of_day(trips))


DEMAND_ADJUSTED_QUOTES_SQL = (
    "WITH "
    + common.CLEAN_TRIPS_SQL
    + ",\n"
    + GIVEN_SERVING_SQL
    + """,
asked AS (
  SELECT request_id, pickup_location_id AS place, CAST(hour(coalesce(pickup_at, requested_at)) AS INTEGER) AS trip_hour, trip_distance
  FROM quote_requests
),
counted AS (
  SELECT request_id, trip_hour, {price} AS expected_price,
         coalesce((SELECT count(*) FROM clean_trips WHERE PULocationID = place AND hour(tpep_pickup_datetime) = trip_hour), 0) AS demand,
         coalesce((SELECT count(*) FROM clean_trips WHERE DOLocationID = place AND hour(tpep_dropoff_datetime) = trip_hour), 0) AS supply
  FROM asked
)
SELECT *, 1 + 0.5 * (demand - supply) / (demand + supply + 20) AS multiplier,
       expected_price * (1 + 0.5 * (demand - supply) / (demand + supply + 20)) AS adjusted_price
FROM counted""".replace("{price}", serving_price_sql("trip_hour", "trip_distance"))
)


def comparable_trip_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many past trips were like each quote request, and their median total."""
    trips = clean_trips(common.trips(spark, data_dir), "analysis")
    return comparable_trips(catalog.quotes(spark, data_dir), trips)


COMPARABLE_TRIP_QUOTES_SQL = (
    "WITH "
    + common.CLEAN_TRIPS_SQL
    + """
SELECT q.request_id, CAST(count(t.total_amount) AS BIGINT) AS comparable_trips, median(t.total_amount) AS median_total
FROM quote_requests q LEFT JOIN clean_trips t
  ON t.PULocationID = q.pickup_location_id AND t.DOLocationID = q.dropoff_location_id
 AND q.trip_distance >= 0 AND isfinite(q.trip_distance) AND t.trip_distance >= 0
 AND 10 * abs(CAST(round(t.trip_distance * 100) AS HUGEINT) - CAST(round(q.trip_distance * 100) AS HUGEINT))
     <= CAST(round(q.trip_distance * 100) AS HUGEINT)
GROUP BY q.request_id"""
)


def live_demand_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price the stored topic by the saved model and by demand and supply in the hour before each pickup."""
    model_path, root = stored_serving_model(spark, data_dir), fresh_dir(spark, "demand-pricing")
    start_demand_pricing(spark, message_source(data_dir), model_path, root, AVAILABLE_NOW).awaitTermination()
    return read_demand_prices(spark, root)


LIVE_DEMAND_PRICING_SQL = (
    "WITH "
    + GIVEN_SERVING_SQL
    + ",\n"
    + DECODE_SQL
    + """,
message AS (
  SELECT d.*, m.broker_ts, m.value FROM decoded d JOIN trip_messages m USING (message_id)
),
trip AS (
  SELECT value, min(broker_ts) AS known_at, any_value(PULocationID) AS origin, any_value(DOLocationID) AS destination,
         any_value(pickup_ts) AS started, any_value(tpep_dropoff_datetime) AS ended
  FROM message GROUP BY value
),
demand AS (
  SELECT message_id, count(*) AS n FROM message JOIN trip
    ON origin = PULocationID AND known_at < broker_ts AND started < pickup_ts AND started >= pickup_ts - INTERVAL 1 HOUR
  GROUP BY message_id
),
supply AS (
  SELECT message_id, count(*) AS n FROM message JOIN trip
    ON destination = PULocationID AND known_at < broker_ts AND ended < pickup_ts AND ended >= pickup_ts - INTERVAL 1 HOUR
  GROUP BY message_id
),
counted AS (
  SELECT message_id, pickup_ts, PULocationID AS location_id, {price} AS expected_price,
         coalesce(demand.n, 0) AS demand, coalesce(supply.n, 0) AS supply
  FROM message LEFT JOIN demand USING (message_id) LEFT JOIN supply USING (message_id)
)
SELECT *, 1 + 0.5 * (demand - supply) / (demand + supply + 20) AS multiplier,
       expected_price * (1 + 0.5 * (demand - supply) / (demand + supply + 20)) AS adjusted_price
FROM counted""".replace("{price}", serving_price_sql("hour(pickup_ts)", "trip_distance"))
)
