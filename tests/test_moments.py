"""Regressions fitted and measured from sums of products, against fits on all rows."""

from __future__ import annotations

import numpy as np
import pytest

from tripfare.ml import features as fe
from tripfare.ml import moments, regression
from tripfare.operators import sampling
from tripfare.plans import analysis


@pytest.mark.parametrize("alpha", [0.0, 0.3])
def test_fit_and_error_from_sums_equal_those_of_all_rows(spark, sf_small, alpha):
    rows = analysis.model_table(spark, sf_small)
    prepared = fe.fit_features(rows).transform(rows).select("features", "total_amount").cache()
    # Saturdays are the test rows, so the weekday blocks are constant in them and one is in the others.
    prepared_train = fe.fit_features(rows).transform(rows.where("day_of_week <> 'Saturday'")).cache()
    prepared_test = fe.fit_features(rows).transform(rows.where("day_of_week = 'Saturday'")).cache()
    lr = regression._regression(regression.CONVERGED, alpha, 0.01)
    sums = moments.product_sums(prepared_train)
    assert sums + moments.product_sums(prepared_test) == pytest.approx(moments.product_sums(prepared), rel=1e-9)
    model, plain = lr.fit(moments.summary_rows(spark, sums)), lr.fit(prepared_train)
    for part in (prepared_train, prepared_test):
        error = regression.fit_statistics(plain.transform(part)).first().rmse
        assert moments.root_mean_squared_error(model, moments.product_sums(part)) == pytest.approx(error, rel=1e-5)
    assert np.isfinite(model.coefficients.toArray()).all()


def test_sums_of_cells_equal_those_of_feature_vectors(spark):
    # Made-up trips; some places and weekdays are null, and some occur only in rows the preparation has not seen.
    seen = [(i % 4, i % 13 + 1 if i % 7 else None, i % 5 + 1, 0.5 + i % 9, i % 24, "MTWFS"[i % 5], 3.0 + i % 17) for i in range(300)]
    unseen = [(1, 99, 1, 2.0, 0, "M", 9.0), (0, 2, 98, 1.5, 5, None, 8.0), (2, None, None, 4.0, 7, "X", 7.5)] * 5
    schema = "passenger_count int, pickup_location_id int, dropoff_location_id int, trip_distance double, pickup_time int, day_of_week string, total_amount double"
    model = fe.fit_features(spark.createDataFrame(seen, schema))
    rows = spark.createDataFrame(seen + unseen, schema)
    vectors = sampling.assign_folds(model.transform(rows), 3, 1, key=("features", "total_amount")).cache()
    columns = sampling.assign_folds(fe.feature_columns(model, rows), 3, 1, key=("features", "total_amount"))
    cells = moments.product_cells(columns, model, "fold").cache()
    for k in range(3):
        expected = moments.product_sums(vectors.where(f"fold = {k}"))
        np.testing.assert_allclose(moments.product_sums(cells.where(f"fold = {k}")), expected, rtol=1e-12, atol=1e-12)


def test_feature_arrays_hold_the_vectors_without_building_them(spark):
    # Made-up trips with null, unseen and constant values.
    schema = "passenger_count int, pickup_location_id int, dropoff_location_id int, trip_distance double, pickup_time int, day_of_week string, total_amount double"
    seen = [(1, i % 13 + 1 if i % 7 else None, i % 5 + 1, 0.7 + i % 9, i % 24, "MTWFS"[i % 5], float(i)) for i in range(200)]
    model = fe.fit_features(spark.createDataFrame(seen, schema))
    rows = spark.createDataFrame(seen + [(None, 99, None, None, 0, "X", 900.0), (2, 2, 98, 1.5, None, None, 901.0)], schema)
    found = fe.feature_arrays(model, rows)
    assert "UDF" not in found._jdf.queryExecution().optimizedPlan().toString()
    got = {r.total_amount: r.features for r in found.collect()}
    expected = {r.total_amount: r.features.toArray() for r in model.transform(rows).collect()}
    assert got.keys() == expected.keys() and found.count() == rows.count()
    for key, features in got.items():
        np.testing.assert_array_equal(features, expected[key])
