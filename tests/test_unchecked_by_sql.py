"""Jobs without a SQL statement, checked by brute force, round trips or properties."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tripfare.ml import features as fe
from tripfare.ml import regression
from tripfare.operators import cleaning, sampling
from tripfare.plans import analysis, common, feed, models, retrain
from tripfare.sources import catalog


def test_fare_quantiles_within_rank_error(spark, sf_mid):
    got = {r.payment_type: r for r in analysis.approx_fare_quantiles(spark, sf_mid).collect()}
    fares = common.cleaned(spark, sf_mid).select("payment_type", "fare_amount").toPandas()
    for code, group in fares.groupby("payment_type", dropna=False):
        key = None if code != code else int(code)
        values = np.sort(group.fare_amount.values)
        n = len(values)
        row = got[key]
        assert row.trips == n and row.p50 <= row.p90 <= row.p99
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in values
            lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_distinct_routes_within_five_percent(spark, sf_mid):
    got = {r.pickup_date: r for r in analysis.approx_distinct_routes(spark, sf_mid).collect()}
    exact = (
        cleaning.clean_trips(common.trips(spark, sf_mid), "analysis")
        .groupBy(F.to_date("tpep_pickup_datetime").alias("d"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct(F.struct(
            F.coalesce("PULocationID", F.lit(-1)), F.col("PULocationID").isNull(),
            F.coalesce("DOLocationID", F.lit(-1)), F.col("DOLocationID").isNull())).alias("routes"))
        .collect()
    )
    assert len(exact) == len(got)
    for r in exact:
        assert got[r.d].trips == r.n
        assert abs(got[r.d].routes - r.routes) <= 0.05 * r.routes


def test_export_round_trip(spark, sf_small):
    exported = feed.export_trips_csv(spark, sf_small)
    trips = common.trips(spark, sf_small)
    expected = trips.withColumn("month", F.date_format("tpep_pickup_datetime", "yyyy-MM"))
    assert exported.count() == trips.count()
    assert exported.exceptAll(expected).count() == 0 and expected.exceptAll(exported).count() == 0


def test_assembled_blocks_sum_to_one_or_zero(spark, sf_small):
    rows = analysis.model_table(spark, sf_small)
    model = fe.fit_features(rows)
    widths = {k: len(v) for k, v in fe.category_labels(model).items()}
    vectors = fe.feature_arrays(model, rows, keep=fe.CATEGORICAL).toPandas()
    w1, w2, w3 = (widths[c] for c in fe.CATEGORICAL)
    for _, r in vectors.iterrows():
        x = np.array(r.features)
        assert len(x) == w1 + w2 + w3 + 3
        for start, width, c in ((0, w1, fe.CATEGORICAL[0]), (w1, w2, fe.CATEGORICAL[1]), (w1 + w2, w3, fe.CATEGORICAL[2])):
            assert x[start:start + width].sum() == (0.0 if pd.isna(r[c]) else 1.0)


def test_feature_stages_come_from_train_only(spark, sf_small):
    splits = retrain.fit_feature_stages(spark, sf_small).toPandas()
    train = retrain.read_split(spark, retrain.store_for(spark, sf_small), "train").toPandas()
    sd = train.trip_distance.std(ddof=1)
    tested = retrain.read_splits(spark, retrain.store_for(spark, sf_small)).toPandas()
    by_split = splits.groupby("split").size().to_dict()
    assert by_split == tested.groupby("split").size().to_dict()
    distances = sorted(np.round(np.array([f[-2] for f in splits.features]) * sd, 6))
    assert distances == pytest.approx(sorted(np.round(tested.trip_distance.values, 6)), abs=1e-5)


def test_train_serving_model_matches_closed_form(spark, sf_small):
    row = models.train_serving_model(spark, sf_small).first()
    rows = sampling.split_holdout(models.serving_rows(spark, sf_small, models.JANUARY_2021)).toPandas()
    train = rows[rows.split == "train"]
    x = np.column_stack([np.ones(len(train)), train.trip_hour, train.trip_distance])
    b, *_ = np.linalg.lstsq(x, train.total_amount.values, rcond=None)
    assert (row.b0, row.b_hour, row.b_distance) == pytest.approx(tuple(b), rel=1e-6, abs=1e-8)
    assert row.train_rows == len(train) and row.test_rows == len(rows) - len(train)
    test = rows[rows.split == "test"]
    pred = b[0] + b[1] * test.trip_hour + b[2] * test.trip_distance
    assert row.test_mse == pytest.approx(np.mean((test.total_amount - pred) ** 2), rel=1e-6)
    reloaded = models.serving_model(spark, sf_small)
    assert regression.serving_coefficients(reloaded) == pytest.approx((row.b0, row.b_hour, row.b_distance))


def test_one_hot_positions_match_the_vectors(spark, sf_small):
    rows = analysis.model_table(spark, sf_small)
    model = fe.fit_features(rows)
    pos = fe.one_hot_positions(model, rows).toPandas()
    vec = fe.feature_arrays(model, rows, keep=()).toPandas()
    w1 = int(pos.pickup_width[0])
    for p, x in zip(pos.pickup_pos, vec.features):
        block = np.array(x[:w1])
        assert (block.sum() == 0) if pd.isna(p) else (block[int(p)] == 1.0 and block.sum() == 1.0)


def test_quotes_priced_once_per_request(spark, sf_small):
    quotes = catalog.quotes(spark, sf_small)
    priced = models.quote_request_pricing(spark, sf_small)
    assert priced.count() == quotes.count() == priced.select("request_id").distinct().count()
