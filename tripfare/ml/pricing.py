"""Scoring with saved fare models, for batch tables and streams alike.

A model is loaded once per query; ``PipelineModel.transform`` adds JVM-side
expressions to the plan, so scoring runs in the executors with no Python
worker and no shuffle.  The same functions serve a batch table and a
streaming DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripfare.functions.calendar import trip_hour, weekday_name

# Hypothetical trip distances (miles) priced by the distance-only fare study.
WHAT_IF_DISTANCES = (1.1, 5.5, 10.5, 30.0)


def _valid_prediction(inputs: Sequence[str], prediction: str = "prediction") -> Column:
    """The prediction, or null when an input is null (the model sees NaN there)."""
    missing = None
    for c in inputs:
        m = F.col(c).isNull()
        missing = m if missing is None else missing | m
    return F.when(missing, F.lit(None).cast("double")).otherwise(F.col(prediction))


def score_serving(model: PipelineModel, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus ``expected_price`` from ``trip_hour`` and ``trip_distance``."""
    scored = model.transform(rows)
    return scored.select(
        *keep, _valid_prediction(("trip_hour", "trip_distance")).alias("expected_price")
    )


def price_trips(model: PipelineModel, trips: DataFrame, pickup: str = "tpep_pickup_datetime") -> DataFrame:
    """``pickup_ts, trip_distance, trip_hour, expected_price`` per trip; nothing filtered."""
    rows = trips.select(
        F.col(pickup).alias("pickup_ts"),
        F.col("trip_distance"),
        trip_hour(pickup).alias("trip_hour"),
    )
    return score_serving(model, rows, ("pickup_ts", "trip_distance", "trip_hour"))


def quote_pickup_time(quotes: DataFrame) -> Column:
    """Planned pickup, or the request time when no pickup time is given."""
    return F.coalesce(quotes["pickup_at"], quotes["requested_at"])


def price_quotes(model: PipelineModel, quotes: DataFrame) -> DataFrame:
    """``request_id, trip_hour, trip_distance, expected_price`` per quote request."""
    rows = quotes.select(
        "request_id",
        trip_hour(quote_pickup_time(quotes)).alias("trip_hour"),
        "trip_distance",
    )
    return score_serving(model, rows, ("request_id", "trip_hour", "trip_distance"))


def quote_model_rows(quotes: DataFrame) -> DataFrame:
    """Quote requests shaped like the full-feature model table."""
    at = quote_pickup_time(quotes)
    return quotes.select(
        "request_id",
        F.col("passenger_count").cast("int").alias("passenger_count"),
        F.col("pickup_location_id").cast("int").alias("pickup_location_id"),
        F.col("dropoff_location_id").cast("int").alias("dropoff_location_id"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        trip_hour(at).alias("pickup_time"),
        weekday_name(at).alias("day_of_week"),
    )


def price_quotes_full(model: PipelineModel, quotes: DataFrame) -> DataFrame:
    """``request_id, prediction`` with the full-feature model.

    Unseen or null zones and weekdays give an all-zero block; a null
    passenger count or distance cannot be scored and gives a null prediction.
    """
    scored = model.transform(quote_model_rows(quotes))
    return scored.select(
        "request_id", _valid_prediction(("passenger_count", "trip_distance", "pickup_time")).alias("prediction")
    )


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``trip_distance, day_of_week, total_amount, prediction`` per scored row."""
    return model.transform(rows).select("trip_distance", "day_of_week", "total_amount", "prediction")


def what_if_fares(model: PipelineModel, scenarios: DataFrame) -> DataFrame:
    """``trip_distance, prediction`` for a table of hypothetical trip distances."""
    return model.transform(scenarios.select(F.col("trip_distance").cast("double"))).select(
        "trip_distance", "prediction"
    )


def what_if_table(spark: SparkSession, distances: Sequence[float] = WHAT_IF_DISTANCES) -> DataFrame:
    """A one-column table of hypothetical trip distances."""
    schema = T.StructType([T.StructField("trip_distance", T.DoubleType())])
    return spark.createDataFrame([(float(d),) for d in distances], schema)


def first_predictions(predictions: DataFrame, n: int = 20, order: Sequence[str] = ("trip_distance",)) -> DataFrame:
    """The first ``n`` scored rows in ``order``, for a look beside their labels.

    A top-n: each task keeps its best ``n`` rows before they are merged.
    """
    return predictions.orderBy(*order).limit(n)
