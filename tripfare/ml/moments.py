"""Linear regressions fitted and measured from sums of products.

One pass over a group of rows sums the products of every two of its columns
``(1, features, label)``.  The sums of groups add up, so models over any union
of groups, and their errors on any group, need no further pass over the rows.
"""

from __future__ import annotations

from itertools import combinations, combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfare.ml.features import CATEGORICAL, FEATURES, LABEL, NUMERIC, category_labels, index_col, scaled_col

#: The pairs among ``(1, numerics, label)`` whose products a cell sums up.
_PAIRS = list(combinations_with_replacement(range(len(NUMERIC) + 2), 2))


def product_cells(columns: DataFrame, model: PipelineModel, by: str) -> DataFrame:
    """Rows of :func:`~tripfare.ml.features.feature_columns` summed up in one pass, for :func:`product_sums`.

    There is a cell for each value of ``by`` and each two categories of different features that
    occur together, so their number does not grow with the rows.  A cell sums the products
    of every two of ``(1, numerics, label)``; all other products are of indicators.
    """
    plain = [F.lit(1.0), *[F.col(scaled_col(c)) for c in NUMERIC], F.col(LABEL).cast("double")]
    indexes = [index_col(c) for c in CATEGORICAL]
    cells = columns.groupingSets([[F.col(by), F.col(a), F.col(b)] for a, b in combinations(indexes, 2)], by, *indexes)
    products = F.array(*[F.sum(plain[i] * plain[j]) for i, j in _PAIRS])
    widths = F.array(*[F.lit(len(labels)) for labels in category_labels(model).values()])
    return cells.agg(products.alias("products")).withColumn("widths", widths)


def _sums_of_cells(cells: DataFrame) -> np.ndarray:
    found = cells.select(*[index_col(c) for c in CATEGORICAL], "products", "widths").toPandas()
    widths = found.widths[0]
    starts = np.cumsum([1, *widths])
    plain = np.array([0, *range(starts[-1], starts[-1] + len(NUMERIC) + 1)])
    # Each product of two different columns is added on one side of the diagonal.
    half = np.zeros((plain[-1] + 1, plain[-1] + 1))
    whole = set()
    for pair in combinations(range(len(CATEGORICAL)), 2):
        indexes = found[[index_col(CATEGORICAL[c]) for c in pair]].to_numpy()
        part = ~np.isnan(indexes).any(axis=1)
        indexes, products = indexes[part].astype(int), np.stack(found.products[part])
        known = indexes < [widths[c] for c in pair]
        places = indexes + [starts[c] for c in pair]
        both = known.all(axis=1)
        np.add.at(half, tuple(places[both].T), products[both, 0])
        for side in (s for s, c in enumerate(pair) if c not in whole):
            place, own = places[known[:, side], side], products[known[:, side]]
            np.add.at(half, (place, place), own[:, 0])
            np.add.at(half, (place[:, None], plain), own[:, : len(plain)])
        if not whole:
            for (i, j), total in zip(_PAIRS, products.sum(axis=0)):
                half[plain[i], plain[j]] += total
        whole.update(pair)
    return half + half.T - np.diag(np.diag(half))


def product_sums(prepared: DataFrame) -> np.ndarray:
    """Sums of products of every two of the columns ``(1, features, label)``; there must be rows.

    ``prepared`` are rows with their feature vectors, or cells that :func:`product_cells` made of rows.
    """
    if "products" in prepared.columns:
        return _sums_of_cells(prepared)
    one = VectorAssembler(inputCols=["_one", FEATURES, LABEL], outputCol="_row")
    rows = one.transform(prepared.withColumn("_one", F.lit(1.0))).select("_row")
    return RowMatrix(MLUtils.convertVectorColumnsFromML(rows, "_row")).computeGramianMatrix().toArray()


def summary_rows(spark: SparkSession, sums: np.ndarray) -> DataFrame:
    """A few rows with the means, variances and covariances of all the rows summed up.

    Least squares, penalised or not, depends on nothing else, so a regression
    fitted on them is the one of all rows.  They lie on both sides of the mean,
    along the principal axes of the standardised columns.  Constant features,
    which get no weight, are zero.
    """
    mean = sums[0, 1:] / sums[0, 0]
    covariance = sums[1:, 1:] / sums[0, 0] - np.outer(mean, mean)
    varies = np.diag(covariance) > 1e-12 * np.diag(sums)[1:] / sums[0, 0]
    deviation = np.sqrt(np.diag(covariance)[varies])
    size, axes = np.linalg.eigh(covariance[np.ix_(varies, varies)] / np.outer(deviation, deviation))
    steps = np.zeros((len(size), len(mean)))
    steps[:, varies] = (axes * np.sqrt((len(size) + 0.5) * np.maximum(size, 0))).T * deviation
    varies[-1] = True
    rows = np.where(varies, mean, 0) + np.concatenate([steps, -steps, np.zeros((1, len(mean)))])
    width = len(mean) - 1
    features = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * width, rows[:, :-1].ravel())
    table = spark.createDataFrame(pa.table({FEATURES: features, LABEL: rows[:, -1]}))
    return table.select(array_to_vector(FEATURES).alias(FEATURES), LABEL)


def root_mean_squared_error(model: LinearRegressionModel, sums: np.ndarray) -> float:
    """The model's error on the rows summed up."""
    residual = np.concatenate([[-model.intercept], -model.coefficients.toArray(), [1.0]])
    return float(np.sqrt(max(0.0, residual @ sums @ residual) / sums[0, 0]))
