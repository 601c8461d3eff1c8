"""Cross-validated tuning of the elastic-net fare model.

Features are prepared once on the tuning rows; only the regression is
cross-validated.  This gives the same fold scores as refitting
the preparation inside every fold: the regression standardises its inputs
(so the scaler's divisor cancels), a category absent from the training folds
has a constant zero column and receives no weight (exactly like an all-zero
unseen block), and index order only permutes columns.  It saves 125 passes
of feature fitting over the data.  Fits and errors come from each fold's sums
of products, all taken in one pass that builds no feature vectors, so neither
folds nor grid points add passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from multiprocessing.pool import ThreadPool

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripfare.ml.features import FEATURES, LABEL, feature_columns, fit_features
from tripfare.ml.moments import product_cells, product_sums, root_mean_squared_error, summary_rows
from tripfare.operators.sampling import assign_folds
from tripfare.session import path_exists

# Tuning grid of the daily retrain: L1 shares and regularisation strengths.
ALPHAS = (0.1, 0.2, 0.3, 0.4, 0.5)
REG_PARAMS = (0.01, 0.02, 0.03, 0.04, 0.05)
# Parameters used when no tuning result is stored.
DEFAULT_PARAMS = (0.3, 0.01)

GRID_SCHEMA = T.StructType(
    [
        T.StructField("alpha", T.DoubleType()),
        T.StructField("reg_param", T.DoubleType()),
        T.StructField("rmse", T.DoubleType()),
    ]
)


def cross_validate(
    rows: DataFrame,
    alphas: Sequence[float] = ALPHAS,
    reg_params: Sequence[float] = REG_PARAMS,
    folds: int = 5,
    max_iter: int = 30,
    seed: int = 1,
    parallelism: int = 8,
) -> DataFrame:
    """Mean held-out RMSE over ``folds`` folds for every ``(alpha, reg_param)``.

    Folds are assigned by a seeded row hash; all grid points share them.  The rows
    of all folds are summed up in one pass.  The grid's regressions are then fitted
    concurrently on the sums of the other folds, and measured on the fold's own.
    """
    spark = rows.sparkSession
    grid = [(float(a), float(r)) for a in alphas for r in reg_params]
    prep = fit_features(rows)
    folded = assign_folds(feature_columns(prep, rows), folds, seed, key=(FEATURES, LABEL))
    cells = product_cells(folded, prep, "fold").persist()
    try:
        sums = [product_sums(cells.where(F.col("fold") == k)) for k in range(folds)]
    finally:
        cells.unpersist()
    totals = [0.0] * len(grid)
    for k in range(folds):
        train = summary_rows(spark, sum(sums[:k] + sums[k + 1 :])).persist()

        def error(point, train=train, held_out=sums[k]):
            alpha, reg_param = point
            lr = LinearRegression(
                featuresCol=FEATURES,
                labelCol=LABEL,
                maxIter=max_iter,
                standardization=True,
                tol=1e-9,
                elasticNetParam=alpha,
                regParam=reg_param,
            )
            return root_mean_squared_error(lr.fit(train), held_out)

        try:
            train.count()
            with ThreadPool(max(1, min(parallelism, len(grid)))) as pool:
                totals = [total + e for total, e in zip(totals, pool.map(error, grid, chunksize=1))]
        finally:
            train.unpersist()
    scores = [(a, r, totals[i] / folds) for i, (a, r) in enumerate(grid)]
    return spark.createDataFrame(scores, GRID_SCHEMA)


def best_params(grid_scores: DataFrame) -> DataFrame:
    """The row with the lowest RMSE; ties go to lower alpha, then lower reg_param."""
    return grid_scores.orderBy(F.col("rmse").asc(), F.col("alpha").asc(), F.col("reg_param").asc()).limit(1)


def mark_best(grid_scores: DataFrame) -> DataFrame:
    """Grid scores plus ``best``, true on exactly the :func:`best_params` row.

    The ranking window spans the whole table: one row per grid point.
    """
    from pyspark.sql import Window

    order = Window.orderBy(F.col("rmse").asc(), F.col("alpha").asc(), F.col("reg_param").asc())
    return grid_scores.withColumn("best", F.row_number().over(order) == 1)


def store_params(best: DataFrame, path: str) -> None:
    """Store ``alpha, reg_param`` as a one-row headed CSV table, replacing any earlier one."""
    best.select("alpha", "reg_param").coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def load_params(spark: SparkSession, path: str, default=DEFAULT_PARAMS) -> tuple[float, float]:
    """The stored ``(alpha, reg_param)``, or ``default`` when none is stored."""
    schema = "alpha double, reg_param double"
    if not path_exists(spark, path):
        return default
    row = spark.read.schema(schema).option("header", True).csv(path).first()
    if row is None or row["alpha"] is None or row["reg_param"] is None:
        raise ValueError(f"{path} holds no alpha and reg_param")
    return float(row["alpha"]), float(row["reg_param"])
