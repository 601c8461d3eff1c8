"""Property checks of message decoding: numbers written as text read back exactly."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from tripfare.sources.schemas import MESSAGE_SCHEMA
from tripfare.streaming import decode

PREFIX = "2,2021-01-01 00:01:25,2021-01-01 01:00:29,1.0,"
SUFFIX = ",2.0,Y,42,211,1,55.0,0.5,0.5,0.0,0.0,0.3,56.3,0.0\n"

distances = st.floats(min_value=-1e9, max_value=1e9, allow_nan=False, allow_infinity=False)
passengers = st.integers(min_value=-(2**31), max_value=2**31 - 1)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(distances, passengers), min_size=1, max_size=40))
def test_numbers_round_trip_through_messages(spark, rows):
    messages = [
        (i, 0, i, dt.datetime(2022, 3, 1), PREFIX.replace(",1.0,", f",{p},") + repr(d) + SUFFIX)
        for i, (d, p) in enumerate(rows)
    ]
    decoded = {r.message_id: r for r in decode.decode_trip_messages(spark.createDataFrame(messages, MESSAGE_SCHEMA)).collect()}
    assert len(decoded) == len(rows)
    for i, (d, p) in enumerate(rows):
        assert decoded[i].trip_distance == d
        assert decoded[i].passenger_count == p


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=60), min_size=1, max_size=40))
def test_any_text_is_accepted_or_rejected_never_both(spark, values):
    # Arbitrary made-up message texts.
    messages = [(i, 0, i, dt.datetime(2022, 3, 1), v) for i, v in enumerate(values)]
    df = spark.createDataFrame(messages, MESSAGE_SCHEMA)
    ok = {r.message_id for r in decode.decode_trip_messages(df).collect()}
    bad = {r.message_id for r in decode.quarantine_bad_messages(df).collect()}
    assert ok.isdisjoint(bad) and ok | bad == set(range(len(values)))


def test_both_integer_limits_are_accepted_and_one_beyond_is_not(spark):
    """Lines made up for the test, with the vendor code at and beyond the limits of an int."""
    line = "{},2021-01-01 00:00:00,2021-01-01 00:10:00,1.0,1.5,1.0,N,1,2,1,5.0,0.0,0.5,0.0,0.0,0.3,5.8,0.0"
    codes = [-2147483649, -2147483648, 2147483647, 2147483648]
    rows = spark.createDataFrame(list(enumerate(line.format(c) for c in codes)), "message_id long, value string")
    assert sorted(r.VendorID for r in decode.decode_trip_messages(rows).collect()) == codes[1:3]
