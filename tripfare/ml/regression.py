"""Linear fare models on Spark ML and their fit statistics.

Every model is a ``PipelineModel`` (feature preparation plus regression), so
a saved model scores raw rows after a reload.  Least squares uses the normal
equations: one distributed pass builds the Gram matrix (at most a few hundred
features, so each task's partial is a few MB) and the Spark driver solves it;
elastic-net fits iterate on that same matrix without further data passes.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripfare.ml.features import FEATURES, LABEL, feature_stages

SERVING_FEATURES = ("trip_hour", "trip_distance")
#: Iterations that reach the minimiser.  They work on the aggregated matrix, so they cost no pass over the data.
CONVERGED = 5000


def _regression(max_iter: int = 100, alpha: float = 0.0, reg_param: float = 0.0) -> LinearRegression:
    return LinearRegression(
        featuresCol=FEATURES,
        labelCol=LABEL,
        predictionCol="prediction",
        fitIntercept=True,
        standardization=True,
        solver="normal" if alpha == 0.0 else "auto",
        elasticNetParam=alpha,
        regParam=reg_param,
        maxIter=max_iter,
        tol=1e-9,
    )


def regression_of(model: PipelineModel) -> LinearRegressionModel:
    """The fitted regression stage of a model."""
    return model.stages[-1]


def distance_only(max_iter: int = 50) -> Pipeline:
    """The unfitted distance-only model."""
    assembler = VectorAssembler(inputCols=["trip_distance"], outputCol=FEATURES, handleInvalid="keep")
    return Pipeline(stages=[assembler, _regression(max_iter)])


def fit_distance_model(rows: DataFrame, max_iter: int = 50) -> PipelineModel:
    """Least squares of ``total_amount`` on ``trip_distance`` alone."""
    return distance_only(max_iter).fit(rows)


def _fit_persisted(pipeline: Pipeline, rows: DataFrame) -> PipelineModel:
    """Fit a multi-pass pipeline (indexer, scaler, regression) over persisted rows.

    Rows the caller has already persisted are used as they are.
    """
    if rows.storageLevel.useMemory or rows.storageLevel.useDisk:
        return pipeline.fit(rows)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return pipeline.fit(rows)
    finally:
        rows.unpersist()


def fit_full_model(rows: DataFrame, max_iter: int = 100) -> PipelineModel:
    """Least squares on the full feature vector (features fitted on ``rows``).

    The indicator blocks are collinear with the intercept, so coefficients are
    not unique; fitted values are.  The singular normal equations make Spark
    fall back from the Cholesky solve to quasi-Newton iterations on the same
    (already aggregated) matrix; ``max_iter`` bounds those iterations, which
    cost no further pass over the data.
    """
    return _fit_persisted(Pipeline(stages=feature_stages() + [_regression(max_iter)]), rows)


def elastic_net(alpha: float, reg_param: float, max_iter: int) -> Pipeline:
    """The unfitted elastic-net model with its feature preparation."""
    return Pipeline(stages=feature_stages() + [_regression(max_iter, alpha, reg_param)])


def fit_elastic_net(
    rows: DataFrame, alpha: float = 0.3, reg_param: float = 0.01, max_iter: int = 50
) -> PipelineModel:
    """Elastic-net fit on the full feature vector; ``alpha`` is the L1 share."""
    return _fit_persisted(elastic_net(alpha, reg_param, max_iter), rows)


def fit_serving_model(rows: DataFrame) -> PipelineModel:
    """Least squares of ``total_amount`` on the numeric pickup hour and distance."""
    assembler = VectorAssembler(inputCols=list(SERVING_FEATURES), outputCol=FEATURES, handleInvalid="keep")
    return Pipeline(stages=[assembler, _regression()]).fit(rows)


def linear_terms(model: PipelineModel) -> tuple[float, list[float]]:
    """``(intercept, coefficients)`` of a model's regression."""
    reg = regression_of(model)
    return float(reg.intercept), [float(x) for x in reg.coefficients.toArray()]


def fit_statistics(
    scored: DataFrame, label: str = LABEL, prediction: str = "prediction", by: tuple[str, ...] = ()
) -> DataFrame:
    """``rows, mse, rmse, r2`` over scored rows, in one aggregate: one row, or one for each group ``by``.

    ``r2 = 1 - SSE / SST`` with ``SST = n * var_pop(label)``; null where all labels are equal.
    """
    resid = F.col(label) - F.col(prediction)
    agg = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(resid * resid).alias("mse"),
        F.var_pop(F.col(label)).alias("var_y"),
    )
    return agg.select(
        *by,
        "rows",
        "mse",
        F.sqrt("mse").alias("rmse"),
        (F.lit(1.0) - F.try_divide("mse", "var_y")).alias("r2"),
    )


def serving_coefficients(model: PipelineModel) -> tuple[float, float, float]:
    """``(b0, b_hour, b_distance)`` of a serving model."""
    b0, (b_hour, b_distance) = linear_terms(model)
    return b0, b_hour, b_distance


def save_model(model: PipelineModel, path: str, overwrite: bool = True) -> None:
    """Save a whole model (feature preparation and regression); replaces an earlier one."""
    writer = model.write()
    (writer.overwrite() if overwrite else writer).save(path)


def load_model(path: str) -> PipelineModel:
    """Load a saved model; it scores raw rows without the fitting session's state."""
    return PipelineModel.load(path)
