"""Cleaning profiles against a plain-Python filter on random rows with nulls and exact bounds."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from tripfare.operators import cleaning
from tripfare.sources.schemas import TRIP_COLUMNS, TRIP_SCHEMA

amounts = st.one_of(st.none(), st.sampled_from([-5.0, 0.0, 0.01, 19.99, 20.0, 999.99, 1000.0, 4999.99, 5000.0, 7000.0]))
dists = st.one_of(st.none(), st.sampled_from([0.0, 0.01, 99.99, 100.0, 499.99, 500.0, 2000.0]))
people = st.one_of(st.none(), st.integers(min_value=0, max_value=9))
times = st.sampled_from(
    [
        dt.datetime(2020, 12, 31, 23, 59, 59),
        dt.datetime(2021, 1, 1, 0, 0, 0),
        dt.datetime(2021, 7, 4, 12, 0, 0),
        dt.datetime(2021, 12, 31, 23, 59, 59),
        dt.datetime(2022, 1, 1, 0, 0, 0),
    ]
)


def keeps(profile: cleaning.Profile, total, distance, passengers, pickup) -> bool:
    def inside(v, lo, hi):
        return v is not None and (lo is None or v > lo) and (hi is None or v < hi)

    if not inside(total, profile.total_low, profile.total_high):
        return False
    if not inside(distance, profile.distance_low, profile.distance_high):
        return False
    if profile.passengers_below is not None and (passengers is None or passengers >= profile.passengers_below):
        return False
    if profile.date_from is not None and not (profile.date_from <= pickup.date() < profile.date_until):
        return False
    return True


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(amounts, dists, people, times), min_size=1, max_size=60))
def test_profiles_match_a_plain_filter(spark, rows):
    def trip(total, distance, passengers, pickup):
        values = dict.fromkeys(TRIP_COLUMNS)
        values.update(
            tpep_pickup_datetime=pickup,
            tpep_dropoff_datetime=pickup,
            total_amount=total,
            trip_distance=distance,
            passenger_count=passengers,
        )
        return tuple(values[c] for c in TRIP_COLUMNS)

    df = spark.createDataFrame([trip(*r) for r in rows], TRIP_SCHEMA)
    for name, profile in cleaning.PROFILES.items():
        expected = sum(keeps(profile, *r) for r in rows)
        assert cleaning.clean_trips(df, name).count() == expected, name
