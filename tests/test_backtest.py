"""Replayed retraining and the comparison of fare models, against a plain solver."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from test_ml import _coordinate_descent

from tripfare.ml import backtest, regression
from tripfare.ml import features as fe
from tripfare.operators import cleaning
from tripfare.plans import common, retrain

MONTHS = ["2021-02", "2021-03", "2021-04"]


@pytest.fixture(scope="module")
def dated_rows(spark, sf_small):
    month = F.date_format("tpep_pickup_datetime", "yyyy-MM").alias("month")
    return cleaning.model_table(cleaning.clean_model(common.trips(spark, sf_small)), month).cache()


def _plain_error(train, test) -> float:
    prep = fe.fit_features(train)
    columns = vector_to_array("features").alias("x"), "total_amount"
    (x, y), (tx, ty) = [(np.vstack(p.x), p.total_amount.values) for p in (prep.transform(d).select(*columns).toPandas() for d in (train, test))]
    b, w = _coordinate_descent(x, y, 0.3, 0.01)
    return np.sqrt(np.mean((ty - b - tx @ w) ** 2))


def test_backtest_matches_a_plain_solver(spark, sf_small, dated_rows):
    found = {r.month: r for r in retrain.retrain_backtest(spark, sf_small).collect()}
    assert sorted(found) == [f"2021-{m:02}" for m in range(2, 13)]
    january = dated_rows.where("month = '2021-01'")
    for month in ("2021-02", "2021-07"):
        train, test = dated_rows.where(F.col("month") < month), dated_rows.where(F.col("month") == month)
        assert (found[month].train_rows, found[month].test_rows) == (train.count(), test.count())
        assert found[month].rmse == pytest.approx(_plain_error(train, test), rel=0.005)
        assert found[month].january_rmse == pytest.approx(_plain_error(january, test), rel=0.005)


def test_backtest_ignores_later_trips_and_missing_months(dated_rows):
    pipeline = regression.elastic_net(0.3, 0.01, regression.CONVERGED)
    whole = backtest.backtest_retraining(dated_rows.where("month <= '2021-06'"), MONTHS, pipeline).collect()
    early = backtest.backtest_retraining(dated_rows.where("month < '2021-04'"), MONTHS, pipeline).collect()
    for a, b in zip(whole[:2], early[:2]):
        assert a[:3] == b[:3] and a[3:] == pytest.approx(b[3:], rel=1e-6)
    assert early[2][1:] == (whole[2].train_rows, 0, None, None)
    late = backtest.backtest_retraining(dated_rows.where("month > '2021-01' and month < '2021-04'"), MONTHS, pipeline).collect()
    assert [(r.rmse is None, r.january_rmse) for r in late] == [(True, None), (False, None), (True, None)]
    none = backtest.backtest_retraining(dated_rows.where("false"), MONTHS, pipeline).collect()
    assert [tuple(r) for r in none] == [(m, 0, 0, None, None) for m in MONTHS]


def test_no_model_fits_the_train_rows_better_than_the_full_one(spark, sf_small, dated_rows):
    found = {r.model: r for r in retrain.fare_model_comparison(spark, sf_small).collect()}
    assert set(found) == {"distance", "full", "tuned"}
    assert {(r.train_rows + r.test_rows, r.train_rows) for r in found.values()} == {(dated_rows.count(), found["full"].train_rows)}
    assert all(r.train_rmse >= found["full"].train_rmse for r in found.values())
    rows = retrain.split_train_test(spark, sf_small).toPandas()
    train, test = rows[rows.split == "train"], rows[rows.split == "test"]
    slope, intercept = np.polyfit(train.trip_distance, train.total_amount, 1)
    error = test.total_amount - intercept - slope * test.trip_distance
    assert found["distance"].test_rmse == pytest.approx(np.sqrt(np.mean(error**2)))
    assert found["distance"].test_r2 == pytest.approx(1 - np.mean(error**2) / test.total_amount.var(ddof=0))
