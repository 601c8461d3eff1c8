"""The daily retrain end to end: splits, parameters and model are stored and replaced."""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel

from tripfare.ml import tuning
from tripfare.plans import analysis, common, retrain
from tripfare.sources import catalog


def test_daily_retrain_runs_and_reruns_in_place(spark, sf_small, tmp_path):
    store = retrain.RetrainStore(str(tmp_path / "store"))
    assert not store.has(spark, "splits") and not store.has(spark, "model")
    trips = common.trips(spark, sf_small)
    predictions = retrain.daily_retrain(trips, store)
    model_rows = analysis.model_table(spark, sf_small)
    splits = retrain.read_splits(spark, store)
    assert splits.drop("split").exceptAll(model_rows).count() == 0
    assert model_rows.exceptAll(splits.drop("split")).count() == 0
    test_rows = splits.where("split = 'test'").count()
    got = predictions.collect()
    assert len(got) == test_rows and all(math.isfinite(r.prediction) for r in got)
    assert store.has(spark, "splits") and store.has(spark, "model")
    alpha, reg = tuning.load_params(spark, store.params)
    assert alpha in tuning.ALPHAS and reg in tuning.REG_PARAMS

    again = retrain.daily_retrain(trips, store)
    assert retrain.read_splits(spark, store).count() == model_rows.count()
    assert again.count() == test_rows
    reloaded = PipelineModel.load(store.model)
    rescored = retrain.pricing.predict(reloaded, retrain.read_split(spark, store, "test"))
    assert sorted(r.prediction for r in rescored.collect()) == sorted(r.prediction for r in again.collect())


def test_train_step_uses_defaults_without_stored_params(spark, sf_small, tmp_path):
    store = retrain.RetrainStore(str(tmp_path / "store"))
    retrain.prepare_splits(common.trips(spark, sf_small), store)
    assert tuning.load_params(spark, store.params) == tuning.DEFAULT_PARAMS
    assert retrain.train(spark, store).count() == retrain.read_split(spark, store, "test").count()


def test_test_split_metrics_match_the_predictions(spark, sf_small):
    import numpy as np
    import pytest

    metrics = retrain.test_split_metrics(spark, sf_small).first()
    scored = retrain.predict_test(spark, sf_small).toPandas()
    resid = scored.total_amount - scored.prediction
    assert metrics.rows == len(scored)
    assert metrics.mse == pytest.approx(np.mean(resid**2), rel=1e-9)
    assert metrics.r2 == pytest.approx(1 - np.sum(resid**2) / np.sum((scored.total_amount - scored.total_amount.mean()) ** 2), rel=1e-9)


def test_residuals_by_zone_match_the_predictions(spark, sf_small):
    import numpy as np

    got = {r.pickup_location_id: r for r in retrain.model_residuals_by_zone(spark, sf_small).collect()}
    store = retrain.store_for(spark, sf_small)
    rows = PipelineModel.load(store.model).transform(retrain.read_splits(spark, store))
    rows = rows.select("split", "pickup_location_id", "total_amount", "prediction").collect()
    zones = {r.LocationID: r.Zone for r in catalog.zones(spark, sf_small).collect()}
    assert set(got) == {r.pickup_location_id for r in rows}
    for place, row in got.items():
        here = [r for r in rows if r.pickup_location_id == place]
        residuals = [r.total_amount - r.prediction for r in here if r.split == "test"]
        assert (row.pickup_zone, row.test_rows, row.train_rows) == (zones.get(place), len(residuals), len(here) - len(residuals))
        if residuals:
            assert math.isclose(row.mean_residual, np.mean(residuals), abs_tol=1e-9)
            assert math.isclose(row.rmse, np.sqrt(np.mean(np.square(residuals))), abs_tol=1e-9)
        else:
            assert row.mean_residual is None and row.rmse is None


def test_best_params_reads_the_stored_grid(spark, tmp_path):
    data_dir = str(tmp_path / "folder")
    store = retrain.store_for(spark, data_dir)
    scores = spark.createDataFrame(
        [(0.1, 0.01, 3.0), (0.2, 0.02, 2.0), (0.1, 0.05, 2.0), (0.5, 0.01, 4.0)], tuning.GRID_SCHEMA
    )
    scores.write.mode("overwrite").parquet(store.grid)
    best = retrain.best_params(spark, data_dir).collect()
    assert [(r.alpha, r.reg_param, r.rmse) for r in best] == [(0.1, 0.05, 2.0)]
    assert tuning.load_params(spark, store.params) == (0.1, 0.05)


def test_command_line_writes_a_job_result(spark, sf_small, tmp_path):
    from tripfare.__main__ import main

    out = str(tmp_path / "median")
    main(["analysis.weekday_median", sf_small, "--out", out])
    written = spark.read.parquet(out)
    assert written.count() == analysis.weekday_median(spark, sf_small).count()
