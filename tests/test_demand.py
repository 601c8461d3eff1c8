"""Live balance, forecast, adjusted quotes, travel times and the roll-out of a new pricing model."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from compare import assert_same_rows, saved_coefficients
from pyspark.sql import functions as F

from tripfare.operators import cleaning, demand, reports
from tripfare.operators.comparable import comparable_trips
from tripfare.plans import common, feed, models
from tripfare.plans import demand as jobs
from tripfare.sources import catalog
from tripfare.streaming.adjusted import read_demand_prices, start_demand_pricing
from tripfare.streaming.balance import read_zone_balance, start_zone_balance
from tripfare.streaming.decode import decode_trip_messages
from tripfare.streaming.source import FolderSource

DECEMBER = dt.date(2021, 12, 1)


def test_balance_matches_sql(spark, sf_mid, odd_dir):
    for data_dir in (sf_mid, odd_dir):
        assert_same_rows(jobs.live_zone_balance(spark, data_dir), jobs.LIVE_ZONE_BALANCE_SQL, data_dir)


def test_balance_counts_a_trip_once_across_restarts(spark, sf_small, tmp_path):
    messages, source, root = catalog.messages(spark, sf_small), f"{tmp_path}/source", f"{tmp_path}/job"
    late = messages.where("message_offset % 3 = 0")
    # Most messages first, then the late ones together with many that are delivered again.
    for number, part in enumerate([messages.subtract(late), late.union(messages.where("message_offset % 2 = 0"))]):
        part.write.parquet(f"{source}/{number}")
        start_zone_balance(spark, FolderSource(f"{source}/*", max_files_per_trigger=2), root, {"availableNow": True}).awaitTermination()
    found = read_zone_balance(spark, root)
    assert_same_rows(found, jobs.LIVE_ZONE_BALANCE_SQL, sf_small)
    accepted = messages.join(decode_trip_messages(messages).select("message_id"), "message_id").select("value").distinct()
    assert found.agg(F.sum("pickups")).first()[0] == accepted.count()


def test_forecast_covers_every_hour_and_beats_the_mean(spark, sf_mid):
    found = jobs.zone_demand_forecast(spark, sf_mid).toPandas()
    ids = {r.LocationID for r in common.zones(spark, sf_mid).collect()}
    assert len(found) == len(found.drop_duplicates(["location_id", "hour_start"])) == 744 * len(ids)
    assert set(found.location_id) == ids and (found.forecast >= 0).all()
    past = cleaning.clean_trips(common.trips(spark, sf_mid), "analysis").where("tpep_pickup_datetime < '2021-12-01'")
    mean = past.groupBy("PULocationID").count().toPandas().set_index("PULocationID")["count"] / (334 * 24)
    plain = found.location_id.map(mean).fillna(0)
    assert ((found.trips - found.forecast) ** 2).sum() < ((found.trips - plain) ** 2).sum()


def test_forecast_never_looks_ahead(spark, sf_small):
    trips, zones = cleaning.clean_trips(common.trips(spark, sf_small), "analysis"), common.zones(spark, sf_small)
    past = trips.where("tpep_pickup_datetime < '2021-12-01'")
    seen, unseen = (demand.forecast_pickups(t, zones, DECEMBER, dt.date(2021, 1, 1)) for t in (trips, past))
    assert seen.drop("trips").exceptAll(unseen.drop("trips")).count() == 0
    assert unseen.agg(F.sum("trips")).first()[0] == 0 < seen.agg(F.sum("trips")).first()[0]
    start = demand.forecast_pickups(trips, zones, dt.date(2021, 1, 1), dt.date(2021, 1, 1))
    assert start.agg(F.max("forecast")).first()[0] == 0


def test_adjusted_quotes_match_sql(spark, sf_small, odd_dir):
    for data_dir in (sf_small, odd_dir):
        found = jobs.demand_adjusted_quotes(spark, data_dir)
        assert_same_rows(found, jobs.DEMAND_ADJUSTED_QUOTES_SQL, data_dir, params=saved_coefficients(spark, data_dir))


def test_multiplier_rises_with_demand_and_falls_with_supply(spark):
    pairs = spark.range(60 * 60).selectExpr("id div 60 * 37 as d", "id % 60 * 37 as s")
    found = {(r.d, r.s): r.m for r in pairs.withColumn("m", demand.demand_multiplier(F.col("d"), F.col("s"))).collect()}
    for (d, s), m in found.items():
        assert m > 0 and (m > 1) == (d > s) and (m < 1) == (d < s)
        assert m <= found.get((d + 37, s), m) and m >= found.get((d, s + 37), m)


def test_travel_times_explain_half_of_the_variance(spark, sf_small):
    found = feed.live_travel_times(spark, sf_small).toPandas()
    trips = decode_trip_messages(catalog.messages(spark, sf_small))
    assert sorted(found.message_id) == sorted(r.message_id for r in trips.select("message_id").collect())
    assert found.expected_minutes.between(0, float("inf"), inclusive="left").all()
    lasted = "tpep_dropoff_datetime > tpep_pickup_datetime and tpep_dropoff_datetime <= tpep_pickup_datetime + interval 24 hours"
    actual = cleaning.clean_trips(trips, "analysis").where(lasted)
    actual = actual.selectExpr("message_id", "timestampdiff(SECOND, tpep_pickup_datetime, tpep_dropoff_datetime) / 60 as minutes").toPandas()
    both = actual.merge(found, on="message_id")
    assert ((both.minutes - both.expected_minutes) ** 2).mean() < both.minutes.var(ddof=0) / 2


def test_prices_follow_a_newly_trained_model(spark, sf_small):
    first = feed.serving_model_rollout(spark, sf_small).toPandas()
    trained = models.train_serving_model(spark, sf_small, seed=99).first()
    assert trained.b0 != first.b0[0] and first[["b0", "b_hour", "b_distance"]].nunique().tolist() == [1, 1, 1]
    priced = feed.live_trip_pricing(spark, sf_small).toPandas()
    want = trained.b0 + trained.b_hour * priced.trip_hour + trained.b_distance * priced.trip_distance
    assert priced.expected_price.values == pytest.approx(want.values)
    again = feed.serving_model_rollout(spark, sf_small).toPandas()
    want = again.b0 + again.b_hour * again.trip_hour + again.b_distance * again.trip_distance
    assert again.expected_price.values == pytest.approx(want.values) and again.b0[0] == first.b0[0]


def test_holdout_error_is_that_of_the_training_run(spark, sf_small):
    trained = models.train_serving_model(spark, sf_small).first()
    parts = {r.split: r for r in models.holdout_metrics(spark, sf_small).collect()}
    assert set(parts) == {"train", "test"}
    assert (parts["train"].rows, parts["test"].rows) == (trained.train_rows, trained.test_rows)
    assert parts["test"].mse == pytest.approx(trained.test_mse, rel=1e-12)


def test_largest_misses(spark):
    rows = [(float(i % 7), float(i), 1.0) for i in range(40)] + [(None, 1.0, 500.0), (3.0, 900.0, float("nan")), (5.0, 39.0, 1.0)]
    scored = spark.createDataFrame(rows, "trip_distance double, total_amount double, prediction double")
    found = [tuple(r)[:3] for r in reports.largest_misses(scored, 4).collect()]
    assert found == [(1, None, 1.0), (2, 5.0, 39.0), (3, 4.0, 39.0), (4, 3.0, 38.0)]
    assert reports.largest_misses(scored, 99).count() == 42


def test_comparable_trips_match_sql(spark, sf_small, sf_mid, odd_dir):
    for data_dir in (sf_small, sf_mid, odd_dir):
        assert_same_rows(jobs.comparable_trip_quotes(spark, data_dir), jobs.COMPARABLE_TRIP_QUOTES_SQL, data_dir)


def test_comparable_trips_at_the_bounds(spark):
    past = [(1, 2, 0.9, 10.0), (1, 2, 1.1, 20.0), (1, 2, 1.1, 20.0), (1, 2, 1.11, 99.0), (1, 2, 0.0, 5.0), (None, 2, 1.0, 1.0), (1, 2, -1.0, 7.0)]
    trips = spark.createDataFrame(past, "PULocationID int, DOLocationID int, trip_distance double, total_amount double")
    asked = [(1, 1, 2, 1.0), (2, 1, 2, 0.0), (3, None, 2, 1.0), (4, 1, 2, None), (5, 1, 2, -1.0), (6, 1, 2, 1e300), (7, 1, 2, float("nan")), (8, 1, 2, 1.0)]
    requests = spark.createDataFrame(asked, "request_id long, pickup_location_id int, dropoff_location_id int, trip_distance double")
    found = {r.request_id: (r.comparable_trips, r.median_total) for r in comparable_trips(requests, trips).collect()}
    assert found == {1: (3, 20.0), 2: (1, 5.0), 8: (3, 20.0)} | {i: (0, None) for i in range(3, 8)}


def test_demand_prices_match_sql(spark, sf_mid, odd_dir):
    for data_dir in (sf_mid, odd_dir):
        found = jobs.live_demand_pricing(spark, data_dir)
        assert_same_rows(found, jobs.LIVE_DEMAND_PRICING_SQL, data_dir, params=saved_coefficients(spark, data_dir))


def test_demand_prices_do_not_depend_on_reading_order(spark, sf_small, tmp_path):
    messages, source, root = catalog.messages(spark, sf_small), f"{tmp_path}/source", f"{tmp_path}/job"
    model = models.stored_serving_model(spark, sf_small)
    # The newest messages come first; the query stops and starts again for each part.
    for number, rest in enumerate((2, 0, 1)):
        messages.where(f"message_offset % 3 = {rest}").orderBy(F.desc("broker_ts")).write.parquet(f"{source}/{number}")
        start_demand_pricing(spark, FolderSource(f"{source}/*", max_files_per_trigger=2), model, root, {"availableNow": True}).awaitTermination()
    found = read_demand_prices(spark, root)
    assert_same_rows(found, jobs.LIVE_DEMAND_PRICING_SQL, sf_small, params=saved_coefficients(spark, sf_small))


def test_recent_trips_of_one_busy_location(spark):
    """Random pickups within a few hours, many of them at the same second or known at the same time."""
    rng = random.Random(7)
    start = dt.datetime(2021, 1, 1, 22)
    rows = [(1, start + dt.timedelta(seconds=rng.choice((rng.randrange(9000), 3600, 7200))), rng.randrange(200)) for _ in range(400)]
    rows = [(place, at, start + dt.timedelta(minutes=minute)) for place, at, minute in rows]
    asked = spark.createDataFrame(sorted(set(rows)), "location_id int, at timestamp_ntz, seen_at timestamp_ntz")
    events = spark.createDataFrame(rows, "location_id int, at timestamp_ntz, known_at timestamp_ntz")
    found = demand.known_before(asked, events.selectExpr("*", "1L as pickups", "0L as dropoffs")).collect()
    assert len(found) == len(set(rows))
    for r in found:
        wanted = sum(r.at - dt.timedelta(hours=1) <= at < r.at and known < r.seen_at for _, at, known in rows)
        assert (r.demand, r.supply) == (wanted, 0)
