"""Rule-driven trip cleaning with four profiles.

A profile is a set of strict bounds on ``total_amount``, ``trip_distance``
and ``passenger_count`` plus an optional pickup-date range.  The profiles
differ on purpose (reports, the distance-only model, the full-feature models
and the live-pricing model each keep different trips) and must not be merged.
A null in a tested column fails that column's rule.

The pickup-date rule is applied to the raw pickup timestamp where available
(``ts >= 2021-01-01 00:00:00 AND ts < 2022-01-01 00:00:00``, which equals a
half-open date range), so Parquet row groups outside the year are skipped.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripfare.functions.calendar import trip_hour, weekday_name


@dataclass(frozen=True)
class Profile:
    """Strict bounds of one cleaning profile; ``None`` means unbounded."""

    name: str
    total_low: float | None
    total_high: float | None
    distance_low: float | None
    distance_high: float | None
    passengers_below: int | None
    date_from: dt.date | None
    date_until: dt.date | None


YEAR_2021 = (dt.date(2021, 1, 1), dt.date(2022, 1, 1))

# The four cleaning profiles: (total), (distance), passengers below, pickup dates.
PROFILES = {
    "analysis": Profile("analysis", 0, 1000, None, 100, 5, *YEAR_2021),
    "baseline": Profile("baseline", 0, 5000, None, 500, 5, *YEAR_2021),
    "model": Profile("model", 0, 5000, 0, 500, 4, *YEAR_2021),
    "serving": Profile("serving", None, 20, None, 100, None, None, None),
}

RULES = ("total", "distance", "passengers", "date")


def _between(c: Column, low, high) -> Column | None:
    pred = None
    if low is not None:
        pred = c > F.lit(low)
    if high is not None:
        upper = c < F.lit(high)
        pred = upper if pred is None else pred & upper
    return pred


def _date_rule(pickup: Column, start: dt.date, end: dt.date, is_timestamp: bool) -> Column:
    if is_timestamp:
        # Wall-clock bounds from text: the same in every session time zone.
        lo = F.lit(f"{start.isoformat()} 00:00:00").cast("timestamp_ntz")
        hi = F.lit(f"{end.isoformat()} 00:00:00").cast("timestamp_ntz")
    else:
        lo, hi = F.lit(start), F.lit(end)
    return (pickup >= lo) & (pickup < hi)


def rule_predicates(
    profile: Profile | str, pickup: str = "tpep_pickup_datetime", pickup_is_timestamp: bool = True
) -> dict[str, Column | None]:
    """Predicate of each rule of ``profile``; ``None`` when the profile lacks it."""
    p = PROFILES[profile] if isinstance(profile, str) else profile
    date = None
    if p.date_from is not None:
        date = _date_rule(F.col(pickup), p.date_from, p.date_until, pickup_is_timestamp)
    return {
        "total": _between(F.col("total_amount"), p.total_low, p.total_high),
        "distance": _between(F.col("trip_distance"), p.distance_low, p.distance_high),
        "passengers": (
            None if p.passengers_below is None else F.col("passenger_count") < p.passengers_below
        ),
        "date": date,
    }


def keep_condition(
    profile: Profile | str, pickup: str = "tpep_pickup_datetime", pickup_is_timestamp: bool = True
) -> Column:
    """Conjunction of the profile's rules.

    A filter drops rows whose condition is null, so a null in a tested column
    fails.  The conjunction is left bare so that the optimizer can split it
    and push each bound into the Parquet scans.
    """
    preds = [p for p in rule_predicates(profile, pickup, pickup_is_timestamp).values() if p is not None]
    cond = preds[0]
    for p in preds[1:]:
        cond = cond & p
    return cond


def pickups_between(trips: DataFrame, date_range: tuple[dt.date, dt.date] | None) -> DataFrame:
    """Trips picked up on or after ``date_range[0]`` and before ``date_range[1]``."""
    if date_range is None:
        return trips
    return trips.where(_date_rule(F.col("tpep_pickup_datetime"), date_range[0], date_range[1], True))


def clean_trips(trips: DataFrame, profile: Profile | str) -> DataFrame:
    """Trips (declared trip schema) passing ``profile``; rows unchanged."""
    return trips.where(keep_condition(profile))


def clean_analysis(enriched: DataFrame) -> DataFrame:
    """Zone-enriched trips passing the ``analysis`` profile, all 14 columns."""
    return enriched.where(keep_condition("analysis", "pickup_date", pickup_is_timestamp=False))


def clean_baseline(trips: DataFrame) -> DataFrame:
    """Distance and total of trips passing the ``baseline`` profile."""
    return clean_trips(trips, "baseline").select("trip_distance", "total_amount")


def clean_model(trips: DataFrame) -> DataFrame:
    """Trips passing the ``model`` profile, all 18 declared columns."""
    return clean_trips(trips, "model")


def clean_serving(trips: DataFrame, months: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """``trip_hour``, ``trip_distance``, ``total_amount`` of cheap, short trips.

    ``months`` optionally narrows pickups to a half-open date range (the
    live-pricing model is trained on one month).
    """
    kept = pickups_between(clean_trips(trips, "serving"), months)
    return kept.select(
        trip_hour("tpep_pickup_datetime").alias("trip_hour"), "trip_distance", "total_amount"
    )


MODEL_TABLE_COLUMNS = (
    "passenger_count",
    "pickup_location_id",
    "dropoff_location_id",
    "trip_distance",
    "pickup_time",
    "day_of_week",
    "total_amount",
)


def model_table(model_trips: DataFrame, *more: Column) -> DataFrame:
    """The seven-column training table of the full-feature fare models, and ``more`` columns."""
    return model_trips.select(
        F.col("passenger_count").cast("int").alias("passenger_count"),
        F.col("PULocationID").cast("int").alias("pickup_location_id"),
        F.col("DOLocationID").cast("int").alias("dropoff_location_id"),
        "trip_distance",
        trip_hour("tpep_pickup_datetime").alias("pickup_time"),
        weekday_name("tpep_pickup_datetime").alias("day_of_week"),
        "total_amount",
        *more,
    )


def cleaning_rule_counts(trips: DataFrame, profiles: list[str] | None = None) -> DataFrame:
    """Rows in, rows kept and rows failing each rule, per profile, in one scan."""
    names = list(profiles or PROFILES)
    aggs = [F.count(F.lit(1)).alias("rows_in")]
    for name in names:
        preds = rule_predicates(name)
        aggs.append(F.count_if(F.coalesce(keep_condition(name), F.lit(False))).alias(f"{name}__kept"))
        for rule in RULES:
            pred = preds[rule]
            if pred is None:
                failed = F.lit(0).cast("bigint")
            else:
                failed = F.count_if(~F.coalesce(pred, F.lit(False)))
            aggs.append(failed.alias(f"{name}__{rule}"))
    wide = trips.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("profile"),
            F.col("rows_in").alias("rows_in"),
            F.col(f"{name}__kept").alias("rows_kept"),
            *[F.col(f"{name}__{rule}").alias(f"failed_{rule}") for rule in RULES],
        )
        for name in names
    ]
    return wide.select(F.inline(F.array(*rows)))
