"""Hand-built rows for the boundaries of cleaning, joins, reports, features and decoding."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripfare.ml import features as fe
from tripfare.operators import approx, cleaning, enrich, reports
from tripfare.sources.schemas import MESSAGE_SCHEMA, TRIP_COLUMNS, TRIP_SCHEMA, ZONE_SCHEMA
from tripfare.sources.trips import load_trips
from tripfare.streaming import decode

T0 = dt.datetime(2021, 6, 1, 12, 0, 0)


def trip(**kw):
    base = dict(
        VendorID=1,
        tpep_pickup_datetime=T0,
        tpep_dropoff_datetime=T0 + dt.timedelta(minutes=10),
        passenger_count=1,
        trip_distance=2.0,
        RatecodeID=1,
        store_and_fwd_flag="N",
        PULocationID=1,
        DOLocationID=2,
        payment_type=1,
        fare_amount=10.0,
        extra=0.5,
        mta_tax=0.5,
        tip_amount=1.0,
        tolls_amount=0.0,
        improvement_surcharge=0.3,
        total_amount=12.3,
        congestion_surcharge=2.5,
    )
    base.update(kw)
    return tuple(base[c] for c in TRIP_COLUMNS)


@pytest.fixture()
def trips_of(spark):
    def make(rows):
        return spark.createDataFrame([trip(**r) for r in rows], TRIP_SCHEMA)

    return make


def kept(df, profile):
    return cleaning.clean_trips(df, profile).count()


def test_bounds_are_strict_and_nulls_drop(trips_of):
    cases = [
        ({"total_amount": 0.0}, "analysis", 0),
        ({"total_amount": 0.01}, "analysis", 1),
        ({"total_amount": 1000.0}, "analysis", 0),
        ({"total_amount": 999.99}, "analysis", 1),
        ({"total_amount": 4999.99}, "baseline", 1),
        ({"total_amount": 5000.0}, "baseline", 0),
        ({"trip_distance": 100.0}, "analysis", 0),
        ({"trip_distance": 0.0}, "analysis", 1),
        ({"trip_distance": 0.0}, "model", 0),
        ({"trip_distance": 500.0}, "baseline", 0),
        ({"passenger_count": 0}, "model", 1),
        ({"passenger_count": 3}, "model", 1),
        ({"passenger_count": 4}, "model", 0),
        ({"passenger_count": 4}, "analysis", 1),
        ({"passenger_count": 5}, "analysis", 0),
        ({"passenger_count": None}, "analysis", 0),
        ({"passenger_count": None}, "serving", 1),
        ({"total_amount": None}, "serving", 0),
        ({"total_amount": -5.0}, "serving", 1),
        ({"total_amount": 20.0}, "serving", 0),
        ({"tpep_pickup_datetime": dt.datetime(2021, 1, 1, 0, 0, 0)}, "analysis", 1),
        ({"tpep_pickup_datetime": dt.datetime(2021, 12, 31, 23, 59, 59)}, "analysis", 1),
        ({"tpep_pickup_datetime": dt.datetime(2020, 12, 31, 23, 59, 59)}, "analysis", 0),
        ({"tpep_pickup_datetime": dt.datetime(2022, 1, 1, 0, 0, 0)}, "model", 0),
        ({"tpep_pickup_datetime": dt.datetime(2009, 1, 1, 0, 0, 0)}, "serving", 1),
    ]
    for row, profile, expected in cases:
        assert kept(trips_of([row]), profile) == expected, (row, profile)


def test_rule_counts_count_each_failed_rule(trips_of):
    df = trips_of([{"total_amount": 0.0, "trip_distance": 600.0}, {"passenger_count": None}, {}])
    rows = {r.profile: r for r in cleaning.cleaning_rule_counts(df).collect()}
    a = rows["analysis"]
    assert (a.rows_in, a.rows_kept, a.failed_total, a.failed_distance, a.failed_passengers, a.failed_date) == (
        3, 1, 1, 1, 1, 0,
    )
    s = rows["serving"]
    assert (s.failed_passengers, s.failed_date) == (0, 0)


def test_zone_lookup_keeps_every_trip(spark, trips_of):
    zones = spark.createDataFrame(
        [(1, "Unknown", "NA", None), (2, "Queens", "N/A", "Boro Zone"), (3, "Queens", "NA", "Boro Zone")],
        ZONE_SCHEMA,
    )
    df = trips_of([{"PULocationID": None}, {"PULocationID": 99, "DOLocationID": 3}, {"PULocationID": 1}])
    rows = enrich.enrich_zones(df, zones).collect()
    assert len(rows) == 3
    got = sorted((r.pickup_zone or "", r.dropoff_zone) for r in rows)
    assert got == [("", "N/A"), ("", "NA"), ("NA", "N/A")]


def test_unmatched_zone_trips(spark, trips_of):
    zones = spark.createDataFrame([(1, "Unknown", "NA", None), (2, "Queens", "N/A", None)], ZONE_SCHEMA)
    df = trips_of([{"PULocationID": None}, {"PULocationID": 0}, {"PULocationID": 0, "DOLocationID": 7}, {}])
    rows = sorted((r.side, r.location_id if r.location_id is not None else -1, r.trips)
                  for r in enrich.unmatched_zone_trips(df, zones).collect())
    assert rows == [("dropoff", 7, 1), ("pickup", -1, 1), ("pickup", 0, 2)]


def test_weekday_median_interpolates_and_skips_empty_days(spark):
    # Mondays 2021-06-07, 06-14, 06-21, 06-28 with 1, 2, 3 and 10 trips; no other day.
    dates = [dt.date(2021, 6, 7)] * 1 + [dt.date(2021, 6, 14)] * 2 + [dt.date(2021, 6, 21)] * 3 + [dt.date(2021, 6, 28)] * 10
    cleaned = spark.createDataFrame([(d,) for d in dates], "pickup_date date")
    rows = reports.weekday_median(reports.trips_by_day_weekday(cleaned)).collect()
    assert [(r.day_of_week, r.trips, r.sort_dow) for r in rows] == [("Monday", 2.5, 1)]


def test_payment_groups_and_labels(spark):
    cleaned = spark.createDataFrame(
        [(0, 5.0), (7, 6.0), (None, 7.0), (1, 10.0), (1, 14.0), (6, 3.0)], "payment_type int, fare_amount double"
    )
    rows = {r.payment_type: r for r in reports.payment_stats(cleaned).collect()}
    assert set(rows) == {0, 7, None, 1, 6}
    assert rows[0].payment_label is None and rows[7].payment_label is None and rows[None].payment_label is None
    assert rows[6].payment_label == "Voided Trip" and rows[6].stdev_fare_amount is None
    assert rows[1].trips == 2 and rows[1].mean_fare_amount == 12.0
    assert rows[1].stdev_fare_amount == pytest.approx(2.8284271247)


def test_category_ties_order_by_text(spark):
    rows = spark.createDataFrame(
        [(2, 5, "Monday"), (10, 5, "Monday"), (2, 5, "Tuesday"), (10, 6, "Tuesday")],
        "pickup_location_id int, dropoff_location_id int, day_of_week string",
    ).withColumns({"passenger_count": F.lit(1), "trip_distance": F.lit(1.0), "pickup_time": F.lit(3)})
    idx = {(r.feature, r.category): r["index"] for r in fe.index_categories(rows).collect()}
    assert idx[("pickup_location_id", "10")] == 0 and idx[("pickup_location_id", "2")] == 1
    model = fe.fit_features(rows)
    assert fe.category_labels(model)["pickup_location_id"] == ["10", "2"]


def test_unseen_and_null_categories_give_zero_blocks(spark):
    schema = "pickup_location_id int, dropoff_location_id int, day_of_week string, passenger_count int, trip_distance double, pickup_time int"
    train = spark.createDataFrame([(1, 2, "Monday", 1, 1.0, 3), (3, 2, "Friday", 2, 2.0, 5)], schema)
    test = spark.createDataFrame([(99, None, "Sunday", 1, 1.0, 3)], schema)
    model = fe.fit_features(train)
    pos = fe.one_hot_positions(model, test).first()
    assert (pos.pickup_pos, pos.dropoff_pos, pos.weekday_pos) == (None, None, None)
    assert (pos.pickup_width, pos.dropoff_width, pos.weekday_width) == (2, 1, 2)
    vec = fe.feature_arrays(model, test, keep=("trip_distance",)).first().features
    assert vec[:5] == [0.0] * 5 and len(vec) == 2 + 1 + 2 + 3


def test_constant_column_scales_to_zero(spark):
    schema = "pickup_location_id int, dropoff_location_id int, day_of_week string, passenger_count int, trip_distance double, pickup_time int"
    rows = spark.createDataFrame([(1, 2, "Monday", 1, 1.0, 3), (3, 2, "Friday", 1, 3.0, 5)], schema)
    scaled = fe.scaled_numerics(fe.fit_features(rows), rows).collect()
    assert all(r.scaled_passenger_count == 0.0 for r in scaled)
    assert scaled[0].scaled_trip_distance == pytest.approx(1.0 / 1.4142135623730951)


def test_files_with_different_types_load_as_one_table(spark, tmp_path):
    a = spark.createDataFrame([(1, 1.0, 10)], "VendorID long, passenger_count double, PULocationID long")
    b = spark.createDataFrame([(2, 3, 20, 1.5)], "VendorID int, passenger_count long, PULocationID int, airport_fee double")
    a.write.parquet(str(tmp_path / "a"))
    b.write.parquet(str(tmp_path / "b"))
    df = load_trips(spark, [str(tmp_path / "a"), str(tmp_path / "b")])
    assert df.schema == TRIP_SCHEMA
    got = sorted((r.VendorID, r.passenger_count, r.PULocationID) for r in df.collect())
    assert got == [(1, 1, 10), (2, 3, 20)]


GOOD = "2,2021-01-01 00:01:25,2021-01-01 01:00:29,1.0,13.61,2.0,Y,42,211,1,55.0,0.5,0.5,0.0,0.0,0.3,56.3,0.0"


def test_message_rules(spark):
    # Made-up feed messages covering each rejection rule and accepted variants.
    values = {
        1: GOOD + "\n",
        2: GOOD + "\r\n",
        3: GOOD,
        4: ",".join(TRIP_COLUMNS) + "\n",
        5: GOOD.rsplit(",", 1)[0] + "\n",
        6: "7," + GOOD + "\n",
        7: GOOD.replace("2021-01-01 00:01:25", "2021-02-30 00:01:25"),
        8: GOOD.replace(",13.61,", ",,"),
        9: GOOD.replace(",13.61,", ",1.2mi,"),
        10: GOOD.replace(",42,", ",4.5,"),
        11: "",
        12: GOOD.replace(",13.61,", ",NaN,"),
        13: GOOD.replace("2021-01-01 00:01:25", "2021-01-01T00:01:25"),
        14: GOOD.replace(",Y,", ",,") + "\n",
        15: GOOD.replace(",42,", ", 42,"),
        16: GOOD.replace(",42,", ",99999999999,"),
        17: GOOD + "\n\n",
        18: None,
    }
    rows = [(k, 0, k, dt.datetime(2022, 3, 1), v) for k, v in values.items()]
    messages = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    reasons = {r.message_id: r.reason for r in decode.quarantine_bad_messages(messages).collect()}
    assert reasons == {
        4: "pickup",
        5: "field_count",
        6: "field_count",
        7: "pickup",
        8: "distance",
        9: "distance",
        10: "field",
        11: "field_count",
        12: "distance",
        13: "pickup",
        15: "field",
        16: "field",
        17: "field",
        18: "field_count",
    }
    ok = {r.message_id: r for r in decode.decode_trip_messages(messages).collect()}
    assert set(ok) == {1, 2, 3, 14}
    assert ok[1].passenger_count == 1 and ok[1].RatecodeID == 2 and ok[1].congestion_surcharge == 0.0
    assert ok[14].store_and_fwd_flag is None
    assert ok[2].pickup_ts == dt.datetime(2021, 1, 1, 0, 1, 25)


def test_approx_routes_count_null_ids_as_values(spark, trips_of):
    df = trips_of([{"PULocationID": None, "DOLocationID": 5}, {"PULocationID": 5, "DOLocationID": None}, {}, {}])
    row = approx.approx_distinct_routes(df).first()
    assert (row.trips, row.routes) == (4, 3)


def test_sql_functions(spark):
    from tripfare.functions import register_trip_functions

    register_trip_functions(spark)
    row = spark.sql(
        "SELECT weekday_name(DATE'2021-06-06') AS d, payment_label(3) AS a, payment_label(9) AS b,"
        " payment_label(CAST(NULL AS INT)) AS c"
    ).first()
    assert (row.d, row.a, row.b, row.c) == ("Sunday", "No Charge", None, None)


def test_trip_views_answer_sql(spark, sf_small):
    from tripfare.plans import analysis

    counts = {r.view: r.rows for r in analysis.trip_sql_views(spark, sf_small).collect()}
    assert counts["comb"] == counts["trips"] and counts["zone"] == 265
    via_sql = spark.sql("SELECT pickup_date, count(*) AS trips FROM cleaned GROUP BY pickup_date")
    assert via_sql.exceptAll(analysis.trips_by_day(spark, sf_small)).count() == 0


def test_first_predictions_is_a_top_n(spark):
    from tripfare.ml.pricing import first_predictions

    df = spark.createDataFrame([(float(d), "Monday", 1.0, 2.0) for d in range(50, 0, -1)],
                               "trip_distance double, day_of_week string, total_amount double, prediction double")
    assert [r.trip_distance for r in first_predictions(df, 3).collect()] == [1.0, 2.0, 3.0]


def test_hot_location_median_stays_within_rank_error(spark):
    # One pickup location holds a third of the rows.
    rows = [(161, float(i % 1000) / 10) for i in range(30000)] + [(i % 50 + 1, float(i % 97)) for i in range(60000)]
    df = spark.createDataFrame(rows, "PULocationID int, trip_distance double").repartition(8)
    got = {r.pickup_location_id: r for r in approx.approx_distance_median_by_zone(df).collect()}
    hot = sorted(d for loc, d in rows if loc == 161)
    n = len(hot)
    rank = sum(1 for d in hot if d <= got[161].median_distance)
    assert got[161].trips == n and abs(rank - n / 2) <= 0.01 * n


def test_full_model_quotes_tolerate_unseen_and_null(spark):
    from tripfare.ml import pricing, regression

    schema = ("passenger_count int, pickup_location_id int, dropoff_location_id int, trip_distance double,"
              " pickup_time int, day_of_week string, total_amount double")
    train = spark.createDataFrame(
        [(1 + i % 3, 1 + i % 4, 2 + i % 5, 1.0 + i % 7, i % 24, ["Monday", "Friday"][i % 2], 5.0 + 2.0 * (1.0 + i % 7) + i % 3)
         for i in range(200)],
        schema,
    )
    model = regression.fit_full_model(train)
    quotes = spark.createDataFrame(
        [
            (1, dt.datetime(2022, 1, 3, 8), None, 300, None, 1, 2.5, "app"),
            (2, dt.datetime(2022, 1, 3, 8), None, 300, None, 1, 2.5, "web"),
            (3, dt.datetime(2022, 1, 3, 8), dt.datetime(2022, 1, 9, 9), 1, 2, None, 2.5, "app"),
            (4, dt.datetime(2022, 1, 3, 8), None, 1, 2, 1, None, "kiosk"),
        ],
        "request_id long, requested_at timestamp_ntz, pickup_at timestamp_ntz, pickup_location_id int,"
        " dropoff_location_id int, passenger_count int, trip_distance double, channel string",
    )
    got = {r.request_id: r.prediction for r in pricing.price_quotes_full(model, quotes).collect()}
    assert got[1] is not None and got[1] == got[2]
    assert got[3] is None and got[4] is None


def test_command_line_resolves_jobs():
    from tripfare.__main__ import resolve
    from tripfare.plans import analysis

    assert resolve("analysis.weekday_median") is analysis.weekday_median
    with pytest.raises(SystemExit):
        resolve("analysis.no_such_job")


def test_date_bounds_do_not_depend_on_the_session_time_zone(spark, trips_of):
    df = trips_of([
        {"tpep_pickup_datetime": dt.datetime(2021, 1, 1, 0, 0, 0)},
        {"tpep_pickup_datetime": dt.datetime(2020, 12, 31, 23, 59, 59)},
        {"tpep_pickup_datetime": dt.datetime(2021, 12, 31, 23, 59, 59)},
        {"tpep_pickup_datetime": dt.datetime(2022, 1, 1, 0, 0, 0)},
    ])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert cleaning.clean_trips(df, "analysis").count() == 2, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_one_folder_with_files_of_different_types(spark, tmp_path):
    folder = tmp_path / "trips"
    a = spark.createDataFrame([(1, 1.0, 10)], "VendorID long, passenger_count double, PULocationID long")
    b = spark.createDataFrame([(2, 3, 20, 1.5)], "VendorID int, passenger_count long, PULocationID int, airport_fee double")
    a.coalesce(1).write.parquet(str(folder / "month=01"))
    b.coalesce(1).write.parquet(str(folder / "month=02"))
    df = load_trips(spark, str(folder))
    assert df.schema == TRIP_SCHEMA
    got = sorted((r.VendorID, r.passenger_count, r.PULocationID) for r in df.collect())
    assert got == [(1, 1, 10), (2, 3, 20)]
