"""The daily retrain: prepare splits, tune, train and score, save the model.

Each step reads the stored output of the step before it, so a step can run
alone; :func:`daily_retrain` runs all three.  Outputs live in one store
folder and every write replaces the previous run's output:

* ``splits/split=train``, ``splits/split=test`` - the model table, 80/20,
  written in one pass partitioned by ``split``;
* ``grid`` - cross-validated RMSE of every grid point (when computed over all rows);
* ``params`` - one-row CSV table ``alpha, reg_param``;
* ``features`` - the feature preparation fitted on train;
* ``model`` - feature preparation plus elastic-net regression.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfare.ml import features as fe
from tripfare.ml import backtest, pricing, regression, tuning
from tripfare.operators import cleaning, reports, sampling
from tripfare.plans import common
from tripfare.session import input_state, path_exists, stable_dir
from tripfare.sources import catalog


@dataclass(frozen=True)
class RetrainStore:
    """Folder layout of one retrain pipeline."""

    root: str

    @property
    def splits(self) -> str:
        return f"{self.root}/splits"

    @property
    def params(self) -> str:
        return f"{self.root}/params"

    @property
    def features(self) -> str:
        return f"{self.root}/features"

    @property
    def model(self) -> str:
        return f"{self.root}/model"

    @property
    def grid(self) -> str:
        return f"{self.root}/grid"

    def has(self, spark: SparkSession, what: str) -> bool:
        """Whether a completed output ``what`` is stored (a committed write or saved model)."""
        path = getattr(self, what)
        return path_exists(spark, f"{path}/_SUCCESS") or path_exists(spark, f"{path}/metadata/_SUCCESS")


def prepare_splits(
    trips: DataFrame,
    store: RetrainStore,
    seed: int = 1,
    date_range: tuple[dt.date, dt.date] | None = None,
) -> DataFrame:
    """Model-profile trips -> model table -> 80/20 split, replacing stored splits."""
    rows = cleaning.model_table(cleaning.clean_model(cleaning.pickups_between(trips, date_range)))
    split = sampling.split_train_test(rows, (0.8, 0.2), seed)
    split.write.mode("overwrite").partitionBy("split").parquet(store.splits)
    return read_splits(trips.sparkSession, store)


def read_splits(spark: SparkSession, store: RetrainStore) -> DataFrame:
    """Stored splits: the seven model-table columns plus ``split``."""
    df = spark.read.parquet(store.splits)
    return df.select(*cleaning.MODEL_TABLE_COLUMNS, F.col("split").cast("string"))


def read_split(spark: SparkSession, store: RetrainStore, which: str) -> DataFrame:
    """One stored split, without the split column."""
    return read_splits(spark, store).where(F.col("split") == which).drop("split")


def tune(
    spark: SparkSession,
    store: RetrainStore,
    fraction: float = 0.1,
    seed: int = 1,
    alphas=tuning.ALPHAS,
    reg_params=tuning.REG_PARAMS,
    folds: int = 5,
    max_iter: int = 30,
) -> DataFrame:
    """Cross-validate on a sample of train, store the best pair, return the marked grid."""
    sample = sampling.sample_rows(read_split(spark, store, "train"), fraction, seed)
    scores = tuning.cross_validate(sample, alphas, reg_params, folds, max_iter, seed)
    tuning.store_params(tuning.best_params(scores), store.params)
    return tuning.mark_best(scores).select("alpha", "reg_param", "rmse", "best")


def train(spark: SparkSession, store: RetrainStore, max_iter: int = 50) -> DataFrame:
    """Fit with the stored parameters on train, save the model, score test."""
    alpha, reg_param = tuning.load_params(spark, store.params)
    model = regression.fit_elastic_net(read_split(spark, store, "train"), alpha, reg_param, max_iter)
    regression.save_model(model, store.model)
    return pricing.predict(model, read_split(spark, store, "test"))


def daily_retrain(
    trips: DataFrame,
    store: RetrainStore,
    date_range: tuple[dt.date, dt.date] | None = None,
) -> DataFrame:
    """Prepare, tune and train in one run; returns the test predictions."""
    spark = trips.sparkSession
    prepare_splits(trips, store, date_range=date_range)
    tune(spark, store)
    return train(spark, store)


# Jobs over a trip data folder, sharing one store per folder.


def store_for(spark: SparkSession, data_dir: str) -> RetrainStore:
    """The retrain store of a data folder; changed trip files start a new one."""
    state = input_state(spark, catalog.trip_paths(data_dir))
    return RetrainStore(f"{stable_dir(spark, 'retrain', data_dir)}/{state}")


def _ensure_splits(spark: SparkSession, data_dir: str) -> RetrainStore:
    store = store_for(spark, data_dir)
    if not store.has(spark, "splits"):
        prepare_splits(common.trips(spark, data_dir), store)
    return store


def _ensure_model(spark: SparkSession, data_dir: str) -> RetrainStore:
    store = _ensure_splits(spark, data_dir)
    if not store.has(spark, "model"):
        train(spark, store)
    return store


def prepare_training_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare step: model-profile rows split 80/20, written and reloaded."""
    return prepare_splits(common.trips(spark, data_dir), store_for(spark, data_dir))


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per stored split."""
    return reports.split_counts(read_splits(spark, _ensure_splits(spark, data_dir)))


def tuning_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """About 10% of the stored train rows, without replacement."""
    store = _ensure_splits(spark, data_dir)
    return sampling.sample_rows(read_split(spark, store, "train"), 0.1, 1)


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model rows with their 80/20 split label."""
    rows = cleaning.model_table(cleaning.clean_model(common.trips(spark, data_dir)))
    return sampling.split_train_test(rows, (0.8, 0.2), 1)


def tune_hyperparameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune step: cross-validated grid over a train sample; stores the best pair."""
    return tune(spark, _ensure_splits(spark, data_dir))


def train_and_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train step: fit with stored parameters, save the model, score the test split."""
    return train(spark, _ensure_splits(spark, data_dir))


def run_daily_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare, tune and train over the folder; returns the test predictions."""
    return daily_retrain(common.trips(spark, data_dir), store_for(spark, data_dir))


def predict_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split predictions of the saved model."""
    store = _ensure_model(spark, data_dir)
    model = regression.load_model(store.model)
    return pricing.predict(model, read_split(spark, store, "test"))


def first_test_predictions(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first test predictions of the saved model beside their labels, shortest trips first."""
    order = ("trip_distance", "day_of_week", "total_amount", "prediction")
    return pricing.first_predictions(predict_test(spark, data_dir), n, order)


def fit_feature_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature preparation applied to train and test; fitted on train and saved if none is stored."""
    store = _ensure_splits(spark, data_dir)
    if not store.has(spark, "features"):
        regression.save_model(fe.fit_features(read_split(spark, store, "train")), store.features)
    prep = regression.load_model(store.features)
    return fe.feature_arrays(prep, read_splits(spark, store), keep=("split", "total_amount"))


def quote_full_model_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote requests priced by the saved full-feature model."""
    store = _ensure_model(spark, data_dir)
    model = regression.load_model(store.model)
    return pricing.price_quotes_full(model, catalog.quotes(spark, data_dir))


def cross_validate_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 5-fold RMSE of every grid point over all model rows, stored for the next step."""
    rows = cleaning.model_table(cleaning.clean_model(common.trips(spark, data_dir)))
    store = store_for(spark, data_dir)
    tuning.cross_validate(rows).write.mode("overwrite").parquet(store.grid)
    return spark.read.parquet(store.grid)


def best_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best grid point of the stored grid scores (computed first if absent), stored for training."""
    store = store_for(spark, data_dir)
    grid = spark.read.parquet(store.grid) if store.has(spark, "grid") else cross_validate_grid(spark, data_dir)
    best = tuning.best_params(grid)
    tuning.store_params(best, store.params)
    return best


def test_split_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of the saved fare model: rows, MSE, RMSE and R squared on the test split.

    The training step reports fit on its own rows; this scores the rows the
    model never saw, with the stored model, in one aggregate.
    """
    store = _ensure_model(spark, data_dir)
    model = regression.load_model(store.model)
    scored = model.transform(read_split(spark, store, "test"))
    return regression.fit_statistics(scored).select("rows", "mse", "rmse", "r2")


def model_residuals_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the saved fare model misprices: its test residuals per pickup location."""
    store = _ensure_model(spark, data_dir)
    scored = regression.load_model(store.model).transform(read_splits(spark, store))
    return reports.residuals_by_zone(scored, catalog.zones(spark, data_dir))


def retrain_backtest(spark: SparkSession, data_dir: str, alpha: float = 0.3, reg_param: float = 0.01) -> DataFrame:
    """What monthly retraining gains: errors from February to December 2021 with it and without."""
    month = F.date_format("tpep_pickup_datetime", "yyyy-MM").alias("month")
    rows = cleaning.model_table(cleaning.clean_model(common.trips(spark, data_dir)), month)
    months = [f"2021-{number:02}" for number in range(2, 13)]
    return backtest.backtest_retraining(rows, months, regression.elastic_net(alpha, reg_param, regression.CONVERGED))


def fare_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distance-only, full-feature and tuned fare models on the same train and test rows."""
    alpha, reg_param = tuning.load_params(spark, store_for(spark, data_dir).params)
    pipelines = {
        "distance": regression.distance_only(),
        "full": regression.elastic_net(0.0, 0.0, regression.CONVERGED),
        "tuned": regression.elastic_net(alpha, reg_param, regression.CONVERGED),
    }
    return backtest.compare_models(split_train_test(spark, data_dir), pipelines)
