"""Travel times: minutes from pickup to drop-off by distance and hour of day.

Every hour of the day has a base time and a pace of its own, fitted together in
one least-squares pass.  All hours also share one base and one pace; a slight
penalty on the coefficients makes these carry what hours have in common, so an
hour that training never saw is priced by them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Interaction, OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripfare.functions.calendar import trip_hour

MAX_HOURS = 24


def travel_minutes(trips: DataFrame) -> DataFrame:
    """``trip_hour, trip_distance, minutes`` of trips that took up to a day."""
    seconds = F.timestamp_diff("SECOND", F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime"))
    took = F.col("tpep_dropoff_datetime") - F.col("tpep_pickup_datetime")
    lasted = (took > F.expr("interval '0' day")) & (took <= F.make_dt_interval(F.lit(0), F.lit(MAX_HOURS)))
    return trips.where(lasted).select(
        trip_hour("tpep_pickup_datetime").alias("trip_hour"), "trip_distance", (seconds / 60).alias("minutes")
    )


def fit_travel_time(rows: DataFrame) -> PipelineModel:
    """Fit minutes on distance, hour and their interaction."""
    stages = [
        # Twenty-five places, whatever hours the training rows hold.
        OneHotEncoder(inputCol="trip_hour", outputCol="hour_block", dropLast=False, handleInvalid="keep"),
        Interaction(inputCols=["hour_block", "trip_distance"], outputCol="hour_pace"),
        VectorAssembler(inputCols=["trip_distance", "hour_block", "hour_pace"], outputCol="features"),
        LinearRegression(labelCol="minutes", predictionCol="minutes_expected", regParam=1e-4, solver="normal"),
    ]
    return Pipeline(stages=stages).fit(rows)


def expected_minutes(model: PipelineModel, trips: DataFrame, pickup: str, keep: tuple[str, ...]) -> DataFrame:
    """``keep`` columns plus ``expected_minutes``, never negative; works on tables and streams."""
    scored = model.transform(trips.withColumn("trip_hour", trip_hour(pickup)))
    return scored.select(*keep, F.greatest(F.lit(0.0), F.col("minutes_expected")).alias("expected_minutes"))
