"""Feature preparation of the full-feature fare models.

Three categorical features become indicator blocks (most frequent category
first; null and unseen values give an all-zero block) and three numerics are
divided by their sample standard deviation, without centring.  The stages are
fitted once on the training rows with multi-column stages (one pass to index
all categoricals, one pass for the scaler) and saved with the regression as
one ``PipelineModel``, so scoring reuses exactly the fitted preparation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CATEGORICAL = ("pickup_location_id", "dropoff_location_id", "day_of_week")
NUMERIC = ("passenger_count", "trip_distance", "pickup_time")
LABEL = "total_amount"
FEATURES = "features"

_SHORT = {"pickup_location_id": "pickup", "dropoff_location_id": "dropoff", "day_of_week": "weekday"}


def index_col(c: str) -> str:
    return f"{c}__index"


def scaled_col(c: str) -> str:
    return f"{c}__scaled"


def _block_col(c: str) -> str:
    return f"{c}__block"


NUMERIC_RAW = "numeric__raw"
NUMERIC_SCALED = "numeric__scaled"


def feature_stages(
    categorical: Sequence[str] = CATEGORICAL,
    numeric: Sequence[str] = NUMERIC,
    features_col: str = FEATURES,
) -> list:
    """Indexer, one-hot encoder, numeric assembler, scaler and final assembler."""
    categorical, numeric = list(categorical), list(numeric)
    stages = []
    if categorical:
        stages.append(
            StringIndexer(
                inputCols=categorical,
                outputCols=[index_col(c) for c in categorical],
                handleInvalid="keep",
                stringOrderType="frequencyDesc",
            )
        )
        # The indexer already maps null and unseen values to the extra index
        # n; dropping the last slot leaves n slots and an all-zero block there.
        stages.append(
            OneHotEncoder(
                inputCols=[index_col(c) for c in categorical],
                outputCols=[_block_col(c) for c in categorical],
                dropLast=True,
            )
        )
    stages.append(VectorAssembler(inputCols=numeric, outputCol=NUMERIC_RAW, handleInvalid="keep"))
    stages.append(StandardScaler(inputCol=NUMERIC_RAW, outputCol=NUMERIC_SCALED, withMean=False, withStd=True))
    stages.append(
        VectorAssembler(
            inputCols=[_block_col(c) for c in categorical] + [NUMERIC_SCALED],
            outputCol=features_col,
            handleInvalid="keep",
        )
    )
    return stages


def fit_features(train: DataFrame, **kwargs) -> PipelineModel:
    """Fit the feature stages on ``train`` only."""
    return Pipeline(stages=feature_stages(**kwargs)).fit(train)


def _stage(model: PipelineModel, kind):
    stages = model.stages if isinstance(model, PipelineModel) else [model]
    for s in stages:
        if isinstance(s, kind):
            return s
        if isinstance(s, PipelineModel):
            found = _stage(s, kind)
            if found is not None:
                return found
    return None


def category_labels(model: PipelineModel) -> dict[str, list[str]]:
    """Categories of each feature in index order, from the fitted indexer."""
    from pyspark.ml.feature import StringIndexerModel

    indexer = _stage(model, StringIndexerModel)
    cols = [c[: -len("__index")] for c in indexer.getOutputCols()]
    return dict(zip(cols, indexer.labelsArray))


def numeric_stddevs(model: PipelineModel) -> list[float]:
    """Sample standard deviations of the numeric features, from the fitted scaler."""
    from pyspark.ml.feature import StandardScalerModel

    return list(_stage(model, StandardScalerModel).std.toArray())


def index_categories(rows: DataFrame, categorical: Sequence[str] = CATEGORICAL) -> DataFrame:
    """``feature, category, frequency, index``: most frequent first, ties by text.

    One aggregate over (feature, category) pairs, then a rank within each
    feature over the few hundred aggregated rows.  This is the order the
    fitted indexer uses; nulls are never a category.
    """
    pairs = rows.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("category"))
                    for c in categorical
                ]
            )
        ).alias("p")
    ).select("p.feature", "p.category")
    freq = pairs.where(F.col("category").isNotNull()).groupBy("feature", "category").agg(
        F.count(F.lit(1)).alias("frequency")
    )
    rank = Window.partitionBy("feature").orderBy(F.col("frequency").desc(), F.col("category").asc())
    return freq.withColumn("index", (F.row_number().over(rank) - 1).cast("int"))


def one_hot_positions(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Per row: the position of the one in each block (null when all zero) and block widths."""
    from pyspark.ml.feature import StringIndexerModel

    labels = category_labels(model)
    indexed = _stage(model, StringIndexerModel).transform(rows)
    out = [F.col(c) for c in CATEGORICAL]
    for c in CATEGORICAL:
        n = len(labels[c])
        idx = F.col(index_col(c))
        out.append(F.when(idx < n, idx).cast("int").alias(f"{_SHORT[c]}_pos"))
    for c in CATEGORICAL:
        out.append(F.lit(len(labels[c])).cast("int").alias(f"{_SHORT[c]}_width"))
    return indexed.select(*out)


def scaled_numerics(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """The numerics as given and each divided by its fitted stddev (0 when it is 0)."""
    out = [F.col(c) for c in NUMERIC]
    for c, s in zip(NUMERIC, numeric_stddevs(model)):
        scaled = F.lit(0.0) if s == 0 else F.col(c).cast("double") / F.lit(s)
        out.append(F.when(F.col(c).isNull(), None).otherwise(scaled).alias(f"scaled_{c}"))
    return rows.select(*out)


def _scaled(model: PipelineModel) -> dict[str, Column]:
    """Each numeric as it stands in the feature vector: scaled, and NaN where it is null."""
    scales = [1.0 / s if s else 0.0 for s in numeric_stddevs(model)]
    return {scaled_col(c): F.coalesce(F.col(c) * F.lit(s), F.lit(float("nan"))) for c, s in zip(NUMERIC, scales)}


def feature_columns(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` plus what their feature vectors hold, as plain columns.

    ``<category>__index`` is the fitted index, or the number of categories where the
    value is null or unseen; ``<numeric>__scaled`` is the scaled numeric.  ``features``
    lists positions and values that are not zero, in the fields of a sparse vector,
    so rows hash by it as they do by the vector, which takes much longer to build.
    """
    from pyspark.ml.feature import StringIndexerModel

    positions, values, start = [], [], 0
    for c, labels in category_labels(model).items():
        known = F.col(index_col(c)) < len(labels)
        positions.append(F.when(known, (F.col(index_col(c)) + start).cast("int")))
        values.append(F.when(known, F.lit(1.0)))
        start += len(labels)
    for k, c in enumerate(NUMERIC):
        filled = F.col(scaled_col(c)) != 0
        positions.append(F.when(filled, F.lit(start + k)))
        values.append(F.when(filled, F.col(scaled_col(c))))
    vector = F.struct(F.lit(0).cast("tinyint"), F.lit(start + len(NUMERIC)), F.array(*positions), F.array(*values))
    return _stage(model, StringIndexerModel).transform(rows).withColumns(_scaled(model)).withColumn(FEATURES, vector)


def feature_arrays(model: PipelineModel, rows: DataFrame, keep: Sequence[str] = (LABEL,)) -> DataFrame:
    """``keep`` columns plus ``features`` as ``array<double>``.

    The numbers are those of the feature vector.  Each category's indicator block is made
    once and looked up, which is faster than turning every row's vector into an array.
    """
    blocks, found = [], rows
    for c, labels in category_labels(model).items():
        names = rows.sparkSession.createDataFrame(list(enumerate(labels)), "position int, label string")
        zeros, after = F.lit(0.0), F.lit(len(labels) - 1) - F.col("position")
        block = F.concat(F.array_repeat(zeros, F.col("position")), F.array(F.lit(1.0)), F.array_repeat(zeros, after))
        names = names.select(F.col("label").alias(index_col(c)), block.alias(_block_col(c)))
        found = found.join(F.broadcast(names), F.col(c).cast("string") == F.col(index_col(c)), "left")
        blocks.append(F.coalesce(_block_col(c), F.array_repeat(zeros, len(labels))))
    return found.select(*keep, F.concat(*blocks, F.array(*_scaled(model).values())).alias(FEATURES))
