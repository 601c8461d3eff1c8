"""Replaying the monthly retraining of the fare model, and comparing fare models on one split."""

from __future__ import annotations

from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripfare.ml.moments import product_sums, root_mean_squared_error, summary_rows
from tripfare.ml.regression import fit_statistics

BACKTEST_SCHEMA = "month string, train_rows bigint, test_rows bigint, rmse double, january_rmse double"
COMPARISON_SCHEMA = (
    "model string, train_rows bigint, test_rows bigint, train_rmse double, train_r2 double, test_rmse double, test_r2 double"
)


def backtest_retraining(rows: DataFrame, months: Sequence[str], pipeline: Pipeline, parallelism: int = 4) -> DataFrame:
    """Per month, the error of a model fitted on all earlier months and of one that was never retrained.

    ``rows`` carry their ``month`` as ``yyyy-MM``; the first of ``months`` is the first
    one priced, and the model that is never retrained is the one fitted for it.  Each
    month's rows are summed up once; every fit and error comes from these sums.  The last
    stage of ``pipeline`` is a regression that standardises its features.  So categories
    not seen yet, constant until then, get no weight, and the scale of a feature does not
    matter.  An error is null where its model has nothing to learn from or the month has
    no rows.
    """
    spark, (*stages, regression) = rows.sparkSession, pipeline.getStages()
    rows = rows.where(F.col("month") <= max(months)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sizes = {r["month"]: r["n"] for r in rows.groupBy("month").agg(F.count("*").alias("n")).collect()}
        learned = {month: sum(n for m, n in sizes.items() if m < month) for month in months}
        preparation = Pipeline(stages=stages).fit(rows) if sizes else None

        def summed(condition: Column) -> np.ndarray:
            return product_sums(preparation.transform(rows.where(condition)))

        before = summed(F.col("month") < months[0]) if learned[months[0]] else 0
        sums = {month: summed(F.col("month") == month) for month in months if month in sizes}
    finally:
        rows.unpersist()
    earlier = {month: before + sum(s for m, s in sums.items() if m < month) for month in months}

    def fit(month: str) -> LinearRegressionModel | None:
        return regression.fit(summary_rows(spark, earlier[month])) if learned[month] and (month in sums or month == months[0]) else None

    with ThreadPool(parallelism) as pool:
        models = dict(zip(months, pool.map(fit, months, chunksize=1)))

    def error(model: LinearRegressionModel | None, month: str) -> float | None:
        return root_mean_squared_error(model, sums[month]) if model and month in sums else None

    errors = {month: error(models[month], month) for month in months}
    unchanged = {month: error(models[months[0]], month) for month in months}
    found = [(m, learned[m], sizes.get(m, 0), errors[m], unchanged[m]) for m in months]
    return spark.createDataFrame(found, BACKTEST_SCHEMA)


def compare_models(rows: DataFrame, pipelines: dict[str, Pipeline]) -> DataFrame:
    """Fit every model on the rows whose ``split`` is train, and measure each on both parts."""
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, found = rows.where("split = 'train'"), []
        for name, pipeline in pipelines.items():
            parts = {r["split"]: r for r in fit_statistics(pipeline.fit(train).transform(rows), by=("split",)).collect()}
            of = [parts.get(part) for part in ("train", "test")]
            found.append((name, *[p["rows"] if p else 0 for p in of], *[p and p[c] for p in of for c in ("rmse", "r2")]))
    finally:
        rows.unpersist()
    return rows.sparkSession.createDataFrame(found, COMPARISON_SCHEMA)
