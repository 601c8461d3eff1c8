"""Demand and supply by location and hour: counts, a price multiplier and a forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripfare.functions.calendar import hour_start
from tripfare.operators.cleaning import pickups_between
from tripfare.operators.joins import is_small, lookup_side

#: Trips by which demand and supply must differ to move a price noticeably, and its largest move.
CALM_TRIPS, LARGEST_MOVE = 20.0, 0.5
#: Days before the forecast month that show how far demand has grown.
RECENT_DAYS = 28
#: How strongly a location's own hours of the week are drawn to the city's, in trips.
PRIOR_TRIPS = 20.0
#: An hour has fewer than 2 ** 12 seconds.
WHOLE_HOUR = 12


def location_events(trips: DataFrame, *keep: str) -> DataFrame:
    """Two rows per trip: its pickup and its drop-off, each with location, time, which of the two it is and ``keep``.

    A null time is no event; a null location is one like any other.
    """
    def event(location: str, at: str, pickups: int) -> Column:
        counts = (F.lit(pickups).cast("long").alias("pickups"), F.lit(1 - pickups).cast("long").alias("dropoffs"))
        return F.struct(F.col(location).alias("location_id"), F.col(at).alias("at"), *counts)

    events = F.array(event("PULocationID", "tpep_pickup_datetime", 1), event("DOLocationID", "tpep_dropoff_datetime", 0))
    return trips.select(F.inline(events), *keep).where("at is not null")


def demand_by_hour_of_day(trips: DataFrame) -> DataFrame:
    """``location_id, hour, demand, supply``: trips picked up and dropped off there in that hour of day."""
    events = location_events(trips).groupBy("location_id", F.hour("at").alias("hour"))
    return events.agg(F.sum("pickups").alias("demand"), F.sum("dropoffs").alias("supply"))


def demand_multiplier(demand: Column, supply: Column) -> Column:
    """1 when demand equals supply, up to half more or less as one outgrows the other.

    It rises with demand and falls with supply, and few trips move it little.
    """
    return 1 + LARGEST_MOVE * (demand - supply) / (demand + supply + CALM_TRIPS)


def adjust_quotes(priced: DataFrame, balance: DataFrame) -> DataFrame:
    """Adjust priced quotes by the past balance at their pickup location and hour.

    ``priced`` has ``request_id, location_id, trip_hour, expected_price``.
    """
    balance = lookup_side(balance.where("location_id is not null").withColumnRenamed("hour", "trip_hour"))
    found = priced.join(balance, ["location_id", "trip_hour"], "left").fillna(0, ["demand", "supply"])
    found = found.withColumn("multiplier", demand_multiplier(F.col("demand"), F.col("supply")))
    return found.select(
        "request_id", "trip_hour", "expected_price", "demand", "supply", "multiplier",
        (F.col("expected_price") * F.col("multiplier")).alias("adjusted_price"),
    )


def known_before(asked: DataFrame, events: DataFrame) -> DataFrame:
    """How many events of the hour before ``at`` were known before ``seen_at``, at each location asked for.

    ``asked`` has different ``location_id, at, seen_at``, ``events`` has ``location_id, at,
    known_at, pickups, dropoffs``.  Returns the rows of ``asked`` without a null, with
    ``demand`` and ``supply``.

    An hour is cut into blocks of 1, 2, 4, ... seconds.  The part of it before a given
    second is made of a dozen blocks at most, and within a block one running count in
    the order of knowledge answers every question.  Rows thus grow by a constant factor,
    where a join of questions and events would pair all those of a busy location's hour.
    """
    second = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("at"))
    levels = F.explode(F.sequence(F.lit(0), F.lit(WHOLE_HOUR))).alias("level")
    place = ["location_id", F.floor(second / 3600).alias("hour"), F.pmod(second, F.lit(3600)).alias("offset")]
    no_count, nothing = F.lit(0).cast("long"), F.lit(None)

    # Blocks are used only where their number is even, see below.
    told = events.dropna(subset=["location_id", "at", "known_at"]).select(*place, "known_at", "pickups", "dropoffs", levels)
    told = told.withColumn("block", F.expr("shiftright(offset, level)")).where("block % 2 = 0").select(
        "location_id", "hour", "level", "block", F.col("known_at").alias("clock"), F.lit(1).alias("told"), "pickups", "dropoffs",
        nothing.cast("timestamp_ntz").alias("at"), no_count.cast("int").alias("sign"),
    )
    # The hour before = all of the clock hour before - its part before this second + this clock hour's part before it.
    # The part before second s has one block for each bit set in s: the one that ends where the lower bits start.
    questions = asked.dropna().select(*place, "at", "seen_at", levels)
    questions = questions.withColumn("block", F.expr("shiftright(offset, level)")).where(f"block % 2 = 1 or level = {WHOLE_HOUR}")
    earlier = F.struct((F.col("hour") - 1).alias("hour"), F.when(F.col("level") == WHOLE_HOUR, 1).otherwise(-1).alias("sign"))
    same = F.when(F.col("level") < WHOLE_HOUR, F.struct("hour", F.lit(1).alias("sign")))
    questions = questions.withColumn("part", F.explode(F.array_compact(F.array(earlier, same)))).select(
        "location_id", "part.hour", "level", F.greatest(F.col("block") - 1, F.lit(0)).alias("block"), F.col("seen_at").alias("clock"),
        F.lit(0).alias("told"), no_count.alias("pickups"), no_count.alias("dropoffs"), "at", "part.sign",
    )
    # At equal times questions come first: only what was known earlier counts.
    so_far = Window.partitionBy("location_id", "hour", "level", "block").orderBy("clock", "told").rowsBetween(Window.unboundedPreceding, 0)
    counted = told.unionByName(questions).select(
        "location_id", "at", "clock", "sign", *[F.sum(c).over(so_far).alias(c) for c in ("pickups", "dropoffs")]
    )
    return counted.where("sign != 0").groupBy("location_id", "at", F.col("clock").alias("seen_at")).agg(
        F.sum(F.col("sign") * F.col("pickups")).alias("demand"), F.sum(F.col("sign") * F.col("dropoffs")).alias("supply")
    )


def adjust_by_recent_trips(priced: DataFrame) -> DataFrame:
    """Adjust the price of every message by the trips that were known when it came.

    ``priced`` has ``location_id, pickup_ts, dropoff_location_id, dropoff_ts, broker_ts,
    digest, expected_price``; messages of one digest report the same trip, known from the
    first of them on.  Adds ``demand`` (pickups at the location in the hour before the
    pickup), ``supply`` (drop-offs there), ``multiplier`` and ``adjusted_price``.  A null
    location has neither demand nor supply.
    """
    trips = priced.groupBy(
        "digest", F.col("location_id").alias("PULocationID"), F.col("pickup_ts").alias("tpep_pickup_datetime"),
        F.col("dropoff_location_id").alias("DOLocationID"), F.col("dropoff_ts").alias("tpep_dropoff_datetime"),
    ).agg(F.min("broker_ts").alias("known_at"))
    key = ["location_id", "at", "seen_at"]
    asked = priced.withColumn("at", F.col("pickup_ts")).withColumn("seen_at", F.col("broker_ts"))
    found = asked.join(known_before(asked.select(*key).distinct(), location_events(trips, "known_at")), key, "left")
    found = found.drop("at", "seen_at").fillna(0, ["demand", "supply"])
    found = found.withColumn("multiplier", demand_multiplier(F.col("demand"), F.col("supply")))
    return found.withColumn("adjusted_price", F.col("expected_price") * F.col("multiplier"))


def _midnight(day: dt.date) -> Column:
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def _week_hour(ts: str) -> Column:
    """The hour of the week, 0 to 167."""
    return (F.dayofweek(ts) - 1) * 24 + F.hour(ts)


def forecast_pickups(trips: DataFrame, zones: DataFrame, month: dt.date, since: dt.date) -> DataFrame:
    """Expected and actual pickups of every location and hour of the month that starts at ``month``.

    Returns ``location_id, hour_start, trips, forecast``, one row for every location
    of ``zones`` and hour.  Forecasts use pickups from ``since`` to the month's start
    only: a location's hourly mean, shaped by the city's hours of the week, moved
    towards its own hours of the week as far as its trips support them, and scaled
    by how much busier the city was in the last four weeks than before.
    """
    end = (month.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    days = (month - since).days
    small = is_small(zones)
    keys = lookup_side(zones.where("LocationID is not null").select(F.col("LocationID").alias("location_id")).distinct(), small=small)
    known = trips.withColumnRenamed("PULocationID", "location_id")
    hourly = F.sequence(_midnight(month), _midnight(end) - F.expr("interval 1 hour"), F.expr("interval 1 hour"))
    grid = keys.select("location_id", F.explode(hourly).alias("hour_start"))
    actual = pickups_between(known, (month, end)).groupBy("location_id", hour_start("tpep_pickup_datetime").alias("hour_start"))
    grid = grid.join(actual.agg(F.count("*").alias("trips")), ["location_id", "hour_start"], "left").fillna(0, ["trips"])
    if days <= 0:
        return grid.withColumn("forecast", F.lit(0.0))

    recent = min(RECENT_DAYS, days)
    past = pickups_between(known, (since, month)).join(keys, "location_id", "left_semi")
    past = past.groupBy("location_id", _week_hour("tpep_pickup_datetime").alias("slot")).agg(
        F.count("*").alias("n"), F.count_if(F.col("tpep_pickup_datetime") >= _midnight(month - dt.timedelta(days=recent))).alias("late")
    )
    # How often each hour of the week came by; a handful of numbers known from the calendar.
    weekdays = [0] * 7
    for day in range(days):
        weekdays[(since + dt.timedelta(days=day)).isoweekday() % 7] += 1
    times = F.array(*[F.lit(float(n)) for n in weekdays])
    of_location = past.groupBy("location_id").agg(F.sum("n").alias("of_location"))
    slots = past.groupBy("slot").agg(F.sum("n").alias("of_slot"), F.sum("late").alias("late"))
    city = Window.partitionBy(F.lit(0))  # 168 rows at most
    slots = slots.withColumn("all", F.sum("of_slot").over(city)).withColumn("growth", F.sum("late").over(city) / recent / (F.col("all") / days))
    found = grid.withColumn("slot", _week_hour("hour_start")).join(lookup_side(of_location, small=small), "location_id", "left")
    found = found.join(F.broadcast(slots), "slot", "left").join(past.select("location_id", "slot", "n"), ["location_id", "slot"], "left")
    came = F.greatest(F.element_at(times, F.floor(F.col("slot") / 24).cast("int") + 1), F.lit(1.0))
    hours = 24.0 * days
    busy = (F.col("of_slot") + PRIOR_TRIPS) / (F.col("all") * came / hours + PRIOR_TRIPS)
    usual = F.col("of_location") / hours * busy
    own = (PRIOR_TRIPS + F.coalesce("n", F.lit(0))) / (PRIOR_TRIPS / usual + came)
    return found.select("location_id", "hour_start", "trips", F.coalesce(F.when(usual > 0, own * F.col("growth")), F.lit(0.0)).alias("forecast"))
