"""Stored splits, models and parameters follow the trip files they were made from."""

from __future__ import annotations

import os

import pytest

from tripfare.ml import tuning
from tripfare.plans import models, retrain
from tripfare.session import input_tag


def test_replaced_trips_give_new_splits(spark, sf_small, tmp_path):
    trips = spark.read.parquet(f"{sf_small}/taxi_trips.parquet")
    spark.read.parquet(f"{sf_small}/trip_backfill.parquet").limit(0).write.parquet(f"{tmp_path}/trip_backfill.parquet")
    trips.limit(500).write.parquet(f"{tmp_path}/taxi_trips.parquet")
    few = sum(r[1] for r in retrain.split_counts(spark, str(tmp_path)).collect())
    trips.write.mode("overwrite").parquet(f"{tmp_path}/taxi_trips.parquet")
    assert sum(r[1] for r in retrain.split_counts(spark, str(tmp_path)).collect()) > few


def test_serving_model_is_fitted_once(spark, sf_small, monkeypatch):
    path = models.stored_serving_model(spark, sf_small)
    monkeypatch.setattr(models, "serving_rows", lambda *_: pytest.fail("the stored model is not used"))
    assert models.stored_serving_model(spark, sf_small) == path
    assert models.price_trips(spark, sf_small).columns


def test_tag_of_a_remote_folder_ignores_the_working_directory(spark, tmp_path, monkeypatch):
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.made.link./in", f"file://{tmp_path}")
    before = input_tag(spark, "viewfs://made/in")
    monkeypatch.chdir(os.path.dirname(tmp_path))
    assert input_tag(spark, "viewfs://made/in") == before


def test_defaults_only_where_no_parameters_are_stored(spark, tmp_path):
    assert tuning.load_params(spark, str(tmp_path / "none")) == tuning.DEFAULT_PARAMS
    spark.createDataFrame([], "alpha double, reg_param double").write.csv(str(tmp_path / "broken"))
    with pytest.raises(ValueError):
        tuning.load_params(spark, str(tmp_path / "broken"))
