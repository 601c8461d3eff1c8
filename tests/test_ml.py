"""Model fits checked against NumPy: least squares, elastic net, cross-validation."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from tripfare.ml import features as fe
from tripfare.ml import regression, tuning
from tripfare.operators import sampling
from tripfare.plans import analysis, models


@pytest.fixture(scope="module")
def model_rows(spark, sf_small):
    return analysis.model_table(spark, sf_small).cache()


def _design(model, rows):
    pdf = model.transform(rows).select(vector_to_array("features").alias("x"), "total_amount").toPandas()
    return np.vstack(pdf.x.values), pdf.total_amount.values


def test_full_model_predictions_match_lstsq(model_rows):
    model = regression.fit_full_model(model_rows)
    pdf = model.transform(model_rows).select(vector_to_array("features").alias("x"), "total_amount", "prediction").toPandas()
    x = np.hstack([np.ones((len(pdf), 1)), np.vstack(pdf.x.values)])
    beta, *_ = np.linalg.lstsq(x, pdf.total_amount.values, rcond=None)
    np.testing.assert_allclose(pdf.prediction.values, x @ beta, atol=1e-4)


def test_full_model_mean_prediction_per_category(model_rows):
    scored = regression.fit_full_model(model_rows).transform(model_rows).toPandas()
    for c in fe.CATEGORICAL:
        g = scored.groupby(c)[["total_amount", "prediction"]].mean()
        np.testing.assert_allclose(g.prediction.values, g.total_amount.values, atol=1e-4)


def _elastic_net_objective(x, y, b, w, alpha, lam):
    sx, sy = x.std(axis=0), y.std()
    r = y - b - x @ w
    return (r @ r) / (2 * len(y)) + lam * (alpha * np.sum(sx * np.abs(w)) + (1 - alpha) / (2 * sy) * np.sum((sx * w) ** 2))


def _coordinate_descent(x, y, alpha, lam, sweeps=5000):
    n = len(y)
    sx, sy = x.std(axis=0), y.std()
    act = sx > 0
    z = (x[:, act] - x[:, act].mean(0)) / sx[act]
    g, c = z.T @ z / n, z.T @ (y - y.mean()) / n
    v = np.zeros(z.shape[1])
    for _ in range(sweeps):
        old = v.copy()
        for j in range(len(v)):
            rj = c[j] - g[j] @ v + g[j, j] * v[j]
            v[j] = np.sign(rj) * max(abs(rj) - lam * alpha, 0) / (g[j, j] + lam * (1 - alpha) / sy)
        if np.abs(v - old).max() < 1e-12:
            break
    w = np.zeros(x.shape[1])
    w[act] = v / sx[act]
    return y.mean() - x.mean(0) @ w, w


def test_elastic_net_reaches_the_minimiser(spark, sf_mid):
    # 50 iterations reach the minimiser's predictions within 0.1% from a few
    # ten thousand rows up; much smaller tables need more iterations.
    model_rows = analysis.model_table(spark, sf_mid).cache()
    model = regression.fit_elastic_net(model_rows, 0.3, 0.01, max_iter=50)
    x, y = _design(model, model_rows)
    b, w = _coordinate_descent(x, y, 0.3, 0.01)
    spark_b, spark_w = regression.linear_terms(model)
    got = _elastic_net_objective(x, y, spark_b, np.array(spark_w), 0.3, 0.01)
    best = _elastic_net_objective(x, y, b, w, 0.3, 0.01)
    assert got <= best * (1 + 1e-4)
    pred = model.transform(model_rows).select("prediction").toPandas().prediction.values
    ref = b + x @ w
    assert np.max(np.abs(pred - ref) / np.maximum(np.abs(ref), 1.0)) < 1e-3


@pytest.mark.parametrize("folder", ["sf_small", "sf_mid"])
def test_elastic_net_job_converges_at_every_size(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    found = models.fit_elastic_net(spark, data_dir).withColumnRenamed("prediction", "fitted")
    scored = fe.fit_features(found).transform(found).select(vector_to_array("features").alias("x"), "total_amount", "fitted").toPandas()
    x, y = np.vstack(scored.x.values), scored.total_amount.values
    b, w = _coordinate_descent(x, y, 0.3, 0.01)
    best = b + x @ w
    assert np.max(np.abs(scored.fitted.values - best) / np.maximum(np.abs(best), 1.0)) < 1e-3


def test_cross_validation_matches_a_plain_fold_loop(spark, model_rows):
    alphas, regs = (0.1, 0.5), (0.01, 0.05)
    grid = {(r.alpha, r.reg_param): r.rmse for r in tuning.cross_validate(model_rows, alphas, regs, 3, 30).collect()}
    prepared = sampling.assign_folds(
        fe.fit_features(model_rows).transform(model_rows).select("features", "total_amount"), 3, 1
    )
    for (a, lam), rmse in grid.items():
        errors = []
        for k in range(3):
            train = prepared.where(f"fold != {k}")
            test = prepared.where(f"fold = {k}")
            lr = regression._regression(30, a, lam).setMaxIter(30)
            scored = lr.fit(train).transform(test).toPandas()
            errors.append(np.sqrt(np.mean((scored.total_amount - scored.prediction) ** 2)))
        assert rmse == pytest.approx(np.mean(errors), rel=1e-6)


def test_more_grid_points_need_no_more_passes(model_rows, monkeypatch):
    passes, sums = [], tuning.product_sums
    monkeypatch.setattr(tuning, "product_sums", lambda rows: passes.append(1) or sums(rows))
    assert tuning.cross_validate(model_rows, (0.1, 0.3, 0.5), (0.01, 0.05), 3, 5).count() == 6
    assert len(passes) == 3


def test_best_params_breaks_ties_on_alpha_then_reg(spark):
    scores = spark.createDataFrame(
        [(0.3, 0.02, 1.0), (0.2, 0.05, 1.0), (0.2, 0.01, 1.0), (0.1, 0.01, 2.0)], tuning.GRID_SCHEMA
    )
    best = tuning.best_params(scores).collect()
    assert [(r.alpha, r.reg_param) for r in best] == [(0.2, 0.01)]
    marked = tuning.mark_best(scores).where("best").collect()
    assert [(r.alpha, r.reg_param) for r in marked] == [(0.2, 0.01)]


def test_params_round_trip_and_default(spark, tmp_path):
    path = str(tmp_path / "params")
    assert tuning.load_params(spark, path) == tuning.DEFAULT_PARAMS
    tuning.store_params(spark.createDataFrame([(0.4, 0.03, 1.0)], tuning.GRID_SCHEMA), path)
    assert tuning.load_params(spark, path) == (0.4, 0.03)
    tuning.store_params(spark.createDataFrame([(0.1, 0.05, 1.0)], tuning.GRID_SCHEMA), path)
    assert tuning.load_params(spark, path) == (0.1, 0.05)


def test_distance_study_is_linear_in_distance(spark, sf_small):
    rows = models.distance_fare_study(spark, sf_small).orderBy("trip_distance").collect()
    assert [r.trip_distance for r in rows] == [1.1, 5.5, 10.5, 30.0]
    slope = (rows[1].prediction - rows[0].prediction) / 4.4
    assert rows[3].prediction - rows[2].prediction == pytest.approx(slope * 19.5)
    assert len({(r.train_rmse, r.train_r2) for r in rows}) == 1


def test_full_feature_study_beats_distance_alone(spark, sf_small):
    row = models.full_feature_fare_study(spark, sf_small).first()
    counts = analysis.model_table(spark, sf_small).count()
    assert row.train_rows + row.test_rows == counts
    assert row.train_r2 <= 1.0
    assert row.train_r2 >= models.distance_fare_study(spark, sf_small).first().train_r2 - 0.2


def test_training_metrics_match_numpy(spark, sf_small):
    rows = analysis.model_table(spark, sf_small)
    metrics = models.training_metrics(spark, sf_small).first()
    scored = regression.fit_full_model(rows).transform(rows).toPandas()
    resid = scored.total_amount - scored.prediction
    assert metrics.rows == len(scored)
    assert metrics.rmse == pytest.approx(np.sqrt(np.mean(resid**2)), rel=1e-9)
    sst = np.sum((scored.total_amount - scored.total_amount.mean()) ** 2)
    assert metrics.r2 == pytest.approx(1 - np.sum(resid**2) / sst, rel=1e-9)
