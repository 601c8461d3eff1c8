"""Fare-model jobs over a trip data folder: features, fits, metrics, pricing.

All pricing jobs use the serving (live-pricing) model that
:func:`train_serving_model` published last for the folder's trips, and train it
first where there is none.  The SQL statements of these jobs take its
coefficients as parameters ``$b0``, ``$b_hour`` and ``$b_distance``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfare.ml import features as fe
from tripfare.ml import pricing, regression, travel_time
from tripfare.operators import cleaning, reports, sampling
from tripfare.plans import common
from tripfare.plans.analysis import MODEL_TABLE_ROWS_SQL, SERVING_ROWS_SQL
from tripfare.session import input_state, stable_dir
from tripfare.sources import catalog
from tripfare.sources.versions import publish, published

_W = "WITH "
# The pickup month the live-pricing model is trained and checked on.
JANUARY_2021 = (dt.date(2021, 1, 1), dt.date(2021, 2, 1))


def _model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.model_table(cleaning.clean_model(common.trips(spark, data_dir)))


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category indexes of the three categorical features, most frequent first."""
    return fe.index_categories(_model_rows(spark, data_dir))


INDEX_CATEGORIES_SQL = (
    _W
    + MODEL_TABLE_ROWS_SQL
    + """,
pairs AS (
  SELECT 'pickup_location_id' AS feature, CAST(pickup_location_id AS VARCHAR) AS category FROM model_table
  UNION ALL SELECT 'dropoff_location_id', CAST(dropoff_location_id AS VARCHAR) FROM model_table
  UNION ALL SELECT 'day_of_week', day_of_week FROM model_table
),
freq AS (
  SELECT feature, category, CAST(count(*) AS BIGINT) AS frequency
  FROM pairs WHERE category IS NOT NULL GROUP BY 1, 2
)
SELECT feature, category, frequency,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY frequency DESC, category ASC) - 1 AS INTEGER) AS index
FROM freq"""
)


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator positions and block widths per model row."""
    rows = _model_rows(spark, data_dir)
    return fe.one_hot_positions(fe.fit_features(rows), rows)


def scale_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric features divided by their sample standard deviation."""
    rows = _model_rows(spark, data_dir)
    return fe.scaled_numerics(fe.fit_features(rows), rows)


SCALE_NUMERIC_SQL = (
    _W
    + MODEL_TABLE_ROWS_SQL
    + """,
s AS (
  SELECT stddev_samp(passenger_count) AS sp, stddev_samp(trip_distance) AS sd,
         stddev_samp(pickup_time) AS st FROM model_table
)
SELECT passenger_count, trip_distance, pickup_time,
       CASE WHEN (SELECT sp FROM s) = 0 THEN 0.0 ELSE passenger_count / (SELECT sp FROM s) END
         AS scaled_passenger_count,
       CASE WHEN (SELECT sd FROM s) = 0 THEN 0.0 ELSE trip_distance / (SELECT sd FROM s) END
         AS scaled_trip_distance,
       CASE WHEN (SELECT st FROM s) = 0 THEN 0.0 ELSE pickup_time / (SELECT st FROM s) END
         AS scaled_pickup_time
FROM model_table"""
)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and the assembled feature vector per model row."""
    rows = _model_rows(spark, data_dir)
    return fe.feature_arrays(fe.fit_features(rows), rows)


def fit_distance_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of total on distance over baseline rows, with its training fit."""
    rows = cleaning.clean_baseline(common.trips(spark, data_dir))
    model = regression.fit_distance_model(rows)
    intercept, (slope,) = regression.linear_terms(model)
    stats = regression.fit_statistics(model.transform(rows))
    return stats.select(
        F.lit(intercept).alias("intercept"), F.lit(slope).alias("slope"), "r2", "rmse", "rows"
    )


BASELINE_ROWS_SQL = """,
baseline AS (
  SELECT trip_distance AS x, total_amount AS y FROM trips
  WHERE tpep_pickup_datetime >= TIMESTAMP '2021-01-01 00:00:00'
    AND tpep_pickup_datetime < TIMESTAMP '2022-01-01 00:00:00'
    AND total_amount > 0 AND total_amount < 5000 AND trip_distance < 500 AND passenger_count < 5
)"""

FIT_DISTANCE_MODEL_SQL = (
    _W
    + common.TRIPS_SQL
    + BASELINE_ROWS_SQL
    + """,
coef AS (SELECT regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope FROM baseline),
resid AS (
  SELECT y, y - (SELECT intercept FROM coef) - (SELECT slope FROM coef) * x AS r FROM baseline
),
fit AS (SELECT avg(r * r) AS mse, var_pop(y) AS var_y, CAST(count(*) AS BIGINT) AS rows FROM resid)
SELECT (SELECT intercept FROM coef) AS intercept, (SELECT slope FROM coef) AS slope,
       1 - mse / var_y AS r2, sqrt(mse) AS rmse, rows
FROM fit"""
)


def fit_full_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fitted value of every model row on the full feature vector."""
    rows = _model_rows(spark, data_dir)
    model = regression.fit_full_model(rows)
    return model.transform(rows).select(*cleaning.MODEL_TABLE_COLUMNS, "prediction")


def largest_fare_misses(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The trips whose total lies farthest from the full-feature model's value."""
    return reports.largest_misses(fit_full_model(spark, data_dir), n)


def fit_elastic_net(spark: SparkSession, data_dir: str, alpha: float = 0.3, reg_param: float = 0.01) -> DataFrame:
    """Elastic-net prediction of every model row, fitted until it converges."""
    rows = _model_rows(spark, data_dir)
    model = regression.fit_elastic_net(rows, alpha, reg_param, max_iter=regression.CONVERGED)
    return model.transform(rows).select(*cleaning.MODEL_TABLE_COLUMNS, "prediction")


def training_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, RMSE and R squared of the full-feature least-squares fit on its rows."""
    rows = _model_rows(spark, data_dir)
    model = regression.fit_full_model(rows)
    return regression.fit_statistics(model.transform(rows)).select("rows", "rmse", "r2")


def serving_rows(spark: SparkSession, data_dir: str, months=None) -> DataFrame:
    """Serving-profile rows, optionally narrowed to a pickup date range."""
    return cleaning.clean_serving(common.trips(spark, data_dir), months)


def serving_model_store(spark: SparkSession, data_dir: str) -> str:
    """Where the serving models of a folder are published; changed trip files start anew."""
    return f"{stable_dir(spark, 'serving-model', data_dir)}/{input_state(spark, catalog.trip_paths(data_dir))}"


def stored_serving_model(spark: SparkSession, data_dir: str) -> str:
    """Path of the serving model published last for these trips; it is trained if there is none."""
    found = published(spark, serving_model_store(spark, data_dir))
    return found[-1] if found else publish_serving_model(spark, data_dir)[1]


def serving_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The stored serving model of a folder."""
    return regression.load_model(stored_serving_model(spark, data_dir))


def fit_serving_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients and row count of the live-pricing least-squares fit."""
    rows = serving_rows(spark, data_dir)
    b0, b_hour, b_distance = regression.serving_coefficients(regression.fit_serving_model(rows))
    return rows.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(b0).alias("b0"), F.lit(b_hour).alias("b_hour"), F.lit(b_distance).alias("b_distance"), "rows"
    )


# Closed-form least squares of total on hour and distance over serving rows.
SERVING_COEF_SQL = (
    SERVING_ROWS_SQL
    + """,
mom AS (
  SELECT var_samp(trip_hour) AS s11, var_samp(trip_distance) AS s22,
         covar_samp(trip_hour, trip_distance) AS s12, covar_samp(trip_hour, total_amount) AS s1y,
         covar_samp(trip_distance, total_amount) AS s2y, avg(trip_hour) AS m1,
         avg(trip_distance) AS m2, avg(total_amount) AS my, CAST(count(*) AS BIGINT) AS rows
  FROM serving_rows
),
coef AS (
  SELECT (s1y * s22 - s2y * s12) / (s11 * s22 - s12 * s12) AS b_hour,
         (s2y * s11 - s1y * s12) / (s11 * s22 - s12 * s12) AS b_distance, m1, m2, my, rows
  FROM mom
),
serving AS (
  SELECT my - b_hour * m1 - b_distance * m2 AS b0, b_hour, b_distance, rows FROM coef
)"""
)

FIT_SERVING_MODEL_SQL = _W + SERVING_COEF_SQL + "\nSELECT b0, b_hour, b_distance, rows FROM serving"


def serving_price_sql(hour: str, distance: str) -> str:
    """The serving model's price of ``hour`` and ``distance`` over the one-row ``serving`` table."""
    return (
        f"((SELECT b0 FROM serving) + (SELECT b_hour FROM serving) * {hour}"
        f" + (SELECT b_distance FROM serving) * {distance})"
    )


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the saved serving model on the rows it learned from and on those held out."""
    scored = serving_model(spark, data_dir).transform(split_holdout(spark, data_dir))
    return regression.fit_statistics(scored, by=("split",))


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, score, save, reload and rescore the serving model."""
    rows = serving_rows(spark, data_dir)
    model = regression.fit_serving_model(rows)
    path = stable_dir(spark, "serving-round-trip", data_dir) + "/model"
    regression.save_model(model, path)
    reloaded = regression.load_model(path)
    reloaded.stages[-1].setPredictionCol("prediction_after")
    before = model.transform(rows).withColumnRenamed("prediction", "prediction_before").drop("features")
    both = reloaded.transform(before)
    return both.select("trip_hour", "trip_distance", "total_amount", "prediction_before", "prediction_after")


MODEL_ROUND_TRIP_SQL = (
    _W
    + SERVING_COEF_SQL
    + """
SELECT trip_hour, trip_distance, total_amount,
       {price} AS prediction_before,
       {price} AS prediction_after
FROM serving_rows""".replace("{price}", serving_price_sql("trip_hour", "trip_distance"))
)


def price_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected price of every trip by the serving model."""
    return pricing.price_trips(serving_model(spark, data_dir), common.trips(spark, data_dir))


# A one-row table with the coefficients of a saved serving model.
GIVEN_SERVING_SQL = """serving AS (
  SELECT CAST($b0 AS DOUBLE) AS b0, CAST($b_hour AS DOUBLE) AS b_hour, CAST($b_distance AS DOUBLE) AS b_distance
)"""

PRICE_TRIPS_SQL = (
    _W
    + common.TRIPS_SQL
    + ",\n"
    + GIVEN_SERVING_SQL
    + """
SELECT tpep_pickup_datetime AS pickup_ts, trip_distance,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS trip_hour,
       {price} AS expected_price
FROM trips""".replace("{price}", serving_price_sql("hour(tpep_pickup_datetime)", "trip_distance"))
)


def quote_request_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected price of every quote request by the serving model."""
    return pricing.price_quotes(serving_model(spark, data_dir), catalog.quotes(spark, data_dir))


QUOTE_REQUEST_PRICING_SQL = (
    _W
    + GIVEN_SERVING_SQL
    + """
SELECT request_id, CAST(hour(coalesce(pickup_at, requested_at)) AS INTEGER) AS trip_hour, trip_distance,
       {price} AS expected_price
FROM quote_requests""".replace("{price}", serving_price_sql("hour(coalesce(pickup_at, requested_at))", "trip_distance"))
)


def publish_serving_model(
    spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 24
) -> tuple[PipelineModel, str]:
    """Fit the serving model on the train part of January's cheap trips and publish it; returns it and its path."""
    train = split_holdout(spark, data_dir, test_size, seed).where(F.col("split") == "train")
    model = regression.fit_serving_model(train)
    root = serving_model_store(spark, data_dir)
    return model, publish(spark, root, lambda path: regression.save_model(model, path))


def train_serving_model(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 24) -> DataFrame:
    """Fit the live-pricing model on January cheap trips, report held-out MSE, publish it for pricing."""
    model, _ = publish_serving_model(spark, data_dir, test_size, seed)
    b0, b_hour, b_distance = regression.serving_coefficients(model)
    scored = model.transform(split_holdout(spark, data_dir, test_size, seed))
    resid = F.col("total_amount") - F.col("prediction")
    return scored.agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
        F.avg(F.when(F.col("split") == "test", resid * resid)).alias("test_mse"),
    ).select(
        F.lit(b0).alias("b0"),
        F.lit(b_hour).alias("b_hour"),
        F.lit(b_distance).alias("b_distance"),
        "train_rows",
        "test_rows",
        "test_mse",
    )


def travel_time_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """Fit travel times on the folder's cleaned trips, publish the model and load it back."""
    trips = cleaning.clean_trips(common.trips(spark, data_dir), "analysis")
    model = travel_time.fit_travel_time(travel_time.travel_minutes(trips))
    root = stable_dir(spark, "travel-time-model", data_dir)
    return regression.load_model(publish(spark, root, lambda path: regression.save_model(model, path)))


def distance_fare_study(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Baseline rows, 80/20 split, distance-only least squares, training fit, what-if prices.

    The one-row training statistics are fanned out to the hypothetical
    distances and scored by the fitted model, so no join is needed.
    """
    rows = sampling.split_train_test(cleaning.clean_baseline(common.trips(spark, data_dir)), seed=seed)
    train = rows.where(F.col("split") == "train").drop("split")
    model = regression.fit_distance_model(train)
    stats = regression.fit_statistics(model.transform(train))
    scenarios = stats.select(
        F.explode(F.array(*[F.lit(float(d)) for d in pricing.WHAT_IF_DISTANCES])).alias("trip_distance"),
        F.col("rmse").alias("train_rmse"),
        F.col("r2").alias("train_r2"),
    )
    return model.transform(scenarios).select("trip_distance", "prediction", "train_rmse", "train_r2")


def full_feature_fare_study(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Model rows, 80/20 split, full features fitted on train, least squares, training fit.

    The split table is persisted once and serves the split sizes, the fit's
    passes and the training statistics; test rows are counted, never scored.
    """
    from pyspark import StorageLevel

    rows = sampling.split_train_test(_model_rows(spark, data_dir), seed=seed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sizes = {r["split"]: r["n"] for r in rows.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
        train = rows.where(F.col("split") == "train").drop("split")
        model = regression.fit_full_model(train)
        stats = regression.fit_statistics(model.transform(train)).first()
    finally:
        rows.unpersist()
    schema = "train_rows bigint, test_rows bigint, train_rmse double, train_r2 double"
    values = (sizes.get("train", 0), sizes.get("test", 0), stats["rmse"], stats["r2"])
    return spark.createDataFrame([values], schema)


def split_holdout(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 24) -> DataFrame:
    """January serving rows split 80/20 for the live-pricing model."""
    return sampling.split_holdout(serving_rows(spark, data_dir, JANUARY_2021), test_size, seed)


def serving_model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the January-fitted live-pricing model per pickup month of 2021.

    One least-squares fit over January serving rows, then one grouped
    aggregate of squared residuals over all 2021 serving rows: how far the
    serving model drifts as the year goes on.
    """
    model = regression.fit_serving_model(serving_rows(spark, data_dir, JANUARY_2021))
    trips = cleaning.pickups_between(
        cleaning.clean_trips(common.trips(spark, data_dir), "serving"), cleaning.YEAR_2021
    )
    rows = trips.select(
        F.date_format("tpep_pickup_datetime", "yyyy-MM").alias("month"),
        F.hour("tpep_pickup_datetime").alias("trip_hour"),
        "trip_distance",
        "total_amount",
    )
    resid = F.col("total_amount") - F.col("prediction")
    return (
        model.transform(rows)
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("rows"), F.avg(resid * resid).alias("mse"))
        .select("month", "rows", "mse", F.sqrt("mse").alias("rmse"))
    )


SERVING_MODEL_DRIFT_SQL = (
    _W
    + SERVING_ROWS_SQL
    + """,
january AS (
  SELECT * FROM serving_rows
  WHERE tpep_pickup_datetime >= TIMESTAMP '2021-01-01 00:00:00'
    AND tpep_pickup_datetime < TIMESTAMP '2021-02-01 00:00:00'
),
mom AS (
  SELECT var_samp(trip_hour) AS s11, var_samp(trip_distance) AS s22,
         covar_samp(trip_hour, trip_distance) AS s12, covar_samp(trip_hour, total_amount) AS s1y,
         covar_samp(trip_distance, total_amount) AS s2y, avg(trip_hour) AS m1,
         avg(trip_distance) AS m2, avg(total_amount) AS my
  FROM january
),
coef AS (
  SELECT (s1y * s22 - s2y * s12) / (s11 * s22 - s12 * s12) AS b_hour,
         (s2y * s11 - s1y * s12) / (s11 * s22 - s12 * s12) AS b_distance, m1, m2, my
  FROM mom
),
serving AS (SELECT my - b_hour * m1 - b_distance * m2 AS b0, b_hour, b_distance FROM coef),
scored AS (
  SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS month, total_amount - {price} AS r
  FROM serving_rows
  WHERE tpep_pickup_datetime >= TIMESTAMP '2021-01-01 00:00:00'
    AND tpep_pickup_datetime < TIMESTAMP '2022-01-01 00:00:00'
)
SELECT month, CAST(count(*) AS BIGINT) AS rows, avg(r * r) AS mse, sqrt(avg(r * r)) AS rmse
FROM scored GROUP BY month""".replace("{price}", serving_price_sql("trip_hour", "trip_distance"))
)
