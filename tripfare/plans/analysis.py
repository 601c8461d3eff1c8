"""Analysis jobs over a trip data folder: enrichment, cleaning, audits, reports.

Each ``name(spark, data_dir)`` returns a lazy DataFrame; ``NAME_SQL`` beside
it states the same result in portable SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfare.operators import approx, audit, cleaning, enrich, profiling, reports
from tripfare.plans import common
from tripfare.plans.common import TRIP_SELECT_SQL
from tripfare.plans.common import CLEAN_TRIPS_SQL, CLEANED_SQL, ENRICHED_SQL, TRIPS_SQL

_W = "WITH "


def load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both trip tables as one table with the declared schema."""
    return common.trips(spark, data_dir)


LOAD_TRIPS_SQL = _W + TRIPS_SQL + "\nSELECT * FROM trips"


def trip_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup/drop-off dates and hours with the report columns, every trip row."""
    return enrich.trip_calendar(common.trips(spark, data_dir))


TRIP_CALENDAR_SQL = (
    _W
    + ENRICHED_SQL
    + "\nSELECT vendor_id, pickup_date, dropoff_date, pickup_time, dropoff_time, passenger_count,"
    " trip_distance, fare_amount, tip_amount, tolls_amount, total_amount, payment_type FROM comb"
)


def enrich_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar columns plus pickup and drop-off zone names, every trip row."""
    return common.enriched(spark, data_dir)


ENRICH_ZONES_SQL = _W + ENRICHED_SQL + "\nSELECT * FROM comb"


def clean_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched trips passing the analysis profile."""
    return common.cleaned(spark, data_dir)


CLEAN_ANALYSIS_SQL = _W + CLEANED_SQL + "\nSELECT * FROM cleaned"


def clean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance and total of trips passing the baseline profile."""
    return cleaning.clean_baseline(common.trips(spark, data_dir))


CLEAN_BASELINE_SQL = (
    _W
    + TRIPS_SQL
    + """
SELECT trip_distance, total_amount FROM trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2021-01-01 00:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2022-01-01 00:00:00'
  AND total_amount > 0 AND total_amount < 5000 AND trip_distance < 500 AND passenger_count < 5"""
)


def clean_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips passing the model profile, all 18 columns."""
    return cleaning.clean_model(common.trips(spark, data_dir))


MODEL_ROWS_SQL = (
    TRIPS_SQL
    + """,
model_rows AS (
  SELECT * FROM trips
  WHERE tpep_pickup_datetime >= TIMESTAMP '2021-01-01 00:00:00'
    AND tpep_pickup_datetime < TIMESTAMP '2022-01-01 00:00:00'
    AND total_amount > 0 AND total_amount < 5000
    AND trip_distance > 0 AND trip_distance < 500 AND passenger_count < 4
)"""
)
CLEAN_MODEL_SQL = _W + MODEL_ROWS_SQL + "\nSELECT * FROM model_rows"


def clean_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup hour, distance and total of cheap, short trips."""
    return cleaning.clean_serving(common.trips(spark, data_dir))


SERVING_ROWS_SQL = (
    TRIPS_SQL
    + """,
serving_rows AS (
  SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS trip_hour, trip_distance, total_amount,
         tpep_pickup_datetime
  FROM trips WHERE total_amount < 20 AND trip_distance < 100
)"""
)
CLEAN_SERVING_SQL = _W + SERVING_ROWS_SQL + "\nSELECT trip_hour, trip_distance, total_amount FROM serving_rows"


def model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven-column training table of the full-feature models."""
    return cleaning.model_table(cleaning.clean_model(common.trips(spark, data_dir)))


MODEL_TABLE_ROWS_SQL = (
    MODEL_ROWS_SQL
    + """,
model_table AS (
  SELECT passenger_count, PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id,
         trip_distance, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_time,
         dayname(tpep_pickup_datetime) AS day_of_week, total_amount
  FROM model_rows
)"""
)
MODEL_TABLE_SQL = _W + MODEL_TABLE_ROWS_SQL + "\nSELECT * FROM model_table"


def cleaning_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in, kept and failing each rule, per cleaning profile."""
    return cleaning.cleaning_rule_counts(common.trips(spark, data_dir))


_IN_2021 = (
    "coalesce(tpep_pickup_datetime >= TIMESTAMP '2021-01-01 00:00:00'"
    " AND tpep_pickup_datetime < TIMESTAMP '2022-01-01 00:00:00', false)"
)


def _rule_row(name, total, distance, passengers, date):
    def failed(pred):
        return "0" if pred is None else f"CAST(count(*) FILTER (WHERE NOT coalesce({pred}, false)) AS BIGINT)"

    preds = [p for p in (total, distance, passengers, date) if p is not None]
    kept = " AND ".join(f"coalesce({p}, false)" for p in preds)
    return (
        f"SELECT '{name}' AS profile, CAST(count(*) AS BIGINT) AS rows_in,"
        f" CAST(count(*) FILTER (WHERE {kept}) AS BIGINT) AS rows_kept,"
        f" {failed(total)} AS failed_total, {failed(distance)} AS failed_distance,"
        f" {failed(passengers)} AS failed_passengers, {failed(date)} AS failed_date FROM trips"
    )


CLEANING_RULE_COUNTS_SQL = (
    _W
    + TRIPS_SQL
    + "\n"
    + "\nUNION ALL\n".join(
        [
            _rule_row("analysis", "total_amount > 0 AND total_amount < 1000", "trip_distance < 100",
                      "passenger_count < 5", _IN_2021),
            _rule_row("baseline", "total_amount > 0 AND total_amount < 5000", "trip_distance < 500",
                      "passenger_count < 5", _IN_2021),
            _rule_row("model", "total_amount > 0 AND total_amount < 5000",
                      "trip_distance > 0 AND trip_distance < 500", "passenger_count < 4", _IN_2021),
            _rule_row("serving", "total_amount < 20", "trip_distance < 100", None, None),
        ]
    )
)


def early_pickups(spark: SparkSession, data_dir: str, before: str = "2020-12-31") -> DataFrame:
    """Pickup date and hour of trips picked up before ``before``."""
    return reports.early_pickups(common.enriched(spark, data_dir), before)


EARLY_PICKUPS_SQL = (
    _W + ENRICHED_SQL + "\nSELECT pickup_date, pickup_time FROM comb WHERE pickup_date < DATE '2020-12-31'"
)


def unmatched_zone_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per side and location id that has no zone."""
    return enrich.unmatched_zone_trips(common.trips(spark, data_dir), common.zones(spark, data_dir))


UNMATCHED_ZONE_TRIPS_SQL = (
    _W
    + TRIPS_SQL
    + """,
sides AS (
  SELECT 'pickup' AS side, PULocationID AS location_id FROM trips
  UNION ALL
  SELECT 'dropoff' AS side, DOLocationID AS location_id FROM trips
)
SELECT side, location_id, CAST(count(*) AS BIGINT) AS trips FROM sides
WHERE location_id IS NULL OR location_id NOT IN (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL)
GROUP BY side, location_id"""
)


def duplicate_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct records, repeated records and surplus rows over all trips."""
    return audit.duplicate_trip_audit(common.trips(spark, data_dir))


DUPLICATE_TRIP_AUDIT_SQL = (
    _W
    + TRIPS_SQL
    + """,
per_record AS (SELECT count(*) AS n FROM trips GROUP BY ALL_COLUMNS)
SELECT CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_records,
       CAST(sum(n) - count(*) AS BIGINT) AS surplus_rows
FROM per_record""".replace(
        "ALL_COLUMNS",
        "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,"
        " RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra,"
        " mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge",
    )
)


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of total, distance and passengers before cleaning."""
    return profiling.profile_columns(common.enriched(spark, data_dir))


def _profile_sql(source: str, columns) -> str:
    parts = [
        f"SELECT '{c}' AS column, CAST(count({c}) AS BIGINT) AS count, avg(CAST({c} AS DOUBLE)) AS mean,"
        f" stddev_samp(CAST({c} AS DOUBLE)) AS stddev, CAST(min({c}) AS DOUBLE) AS min,"
        f" CAST(max({c}) AS DOUBLE) AS max FROM {source}"
        for c in columns
    ]
    return "\nUNION ALL\n".join(parts)


PROFILE_RAW_COLUMNS_SQL = (
    _W + ENRICHED_SQL + "\n" + _profile_sql("comb", profiling.RAW_PROFILE_COLUMNS)
)


def profile_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every numeric column of the cleaned trips."""
    return profiling.profile_table(common.cleaned(spark, data_dir))


PROFILE_CLEAN_TABLE_SQL = (
    _W
    + CLEANED_SQL
    + "\n"
    + _profile_sql(
        "cleaned",
        (
            "vendor_id",
            "pickup_time",
            "dropoff_time",
            "passenger_count",
            "trip_distance",
            "fare_amount",
            "tip_amount",
            "tolls_amount",
            "total_amount",
            "payment_type",
        ),
    )
)


def trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncleaned trips per pickup month, newest first."""
    return reports.trips_by_month(common.enriched(spark, data_dir))


TRIPS_BY_MONTH_SQL = (
    _W
    + ENRICHED_SQL
    + "\nSELECT CAST(date_trunc('month', pickup_date) AS TIMESTAMP) AS month,"
    " CAST(count(*) AS BIGINT) AS trips FROM comb GROUP BY 1 ORDER BY 1 DESC"
)


def trips_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips per pickup date."""
    return reports.trips_by_day(common.cleaned(spark, data_dir))


TRIPS_BY_DAY_SQL = (
    _W + CLEANED_SQL + "\nSELECT pickup_date, CAST(count(*) AS BIGINT) AS trips FROM cleaned GROUP BY 1"
)


def trips_by_day_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips per pickup date with the weekday name."""
    return reports.trips_by_day_weekday(common.cleaned(spark, data_dir))


DAILY_SQL = (
    CLEANED_SQL
    + """,
daily AS (
  SELECT pickup_date, dayname(pickup_date) AS day_of_week, CAST(count(*) AS BIGINT) AS trips
  FROM cleaned GROUP BY pickup_date
)"""
)
TRIPS_BY_DAY_WEEKDAY_SQL = _W + DAILY_SQL + "\nSELECT * FROM daily"


def weekday_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median daily trip count per weekday, Sunday first."""
    return reports.weekday_median(reports.trips_by_day_weekday(common.cleaned(spark, data_dir)))


WEEKDAY_MEDIAN_SQL = (
    _W
    + DAILY_SQL
    + """
SELECT day_of_week, CAST(median(trips) AS DOUBLE) AS trips,
       CAST(dayofweek(min(pickup_date)) AS INTEGER) AS sort_dow
FROM daily GROUP BY day_of_week ORDER BY sort_dow"""
)


def payment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean and stddev of the fare per payment code, with labels."""
    return reports.payment_stats(common.cleaned(spark, data_dir))


_LABEL_SQL = (
    "CASE payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge'"
    " WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided Trip' END"
)

PAYMENT_STATS_SQL = (
    _W
    + CLEANED_SQL
    + f"""
SELECT payment_type, {_LABEL_SQL} AS payment_label, CAST(count(*) AS BIGINT) AS trips,
       avg(fare_amount) AS mean_fare_amount, stddev_samp(fare_amount) AS stdev_fare_amount
FROM cleaned GROUP BY payment_type"""
)


def monthly_payment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment statistics per pickup month and payment code."""
    return reports.monthly_payment_stats(common.cleaned(spark, data_dir))


MONTHLY_PAYMENT_STATS_SQL = (
    _W
    + CLEANED_SQL
    + f"""
SELECT strftime(pickup_date, '%Y-%m') AS month, payment_type, {_LABEL_SQL} AS payment_label,
       CAST(count(*) AS BIGINT) AS trips, avg(fare_amount) AS mean_fare_amount,
       stddev_samp(fare_amount) AS stdev_fare_amount
FROM cleaned GROUP BY 1, payment_type"""
)


def hourly_weekday_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean total per weekday and pickup hour."""
    return reports.hourly_weekday_demand(common.cleaned(spark, data_dir))


HOURLY_WEEKDAY_DEMAND_SQL = (
    _W
    + CLEANED_SQL
    + """
SELECT dayname(pickup_date) AS day_of_week, pickup_time, CAST(count(*) AS BIGINT) AS trips,
       avg(total_amount) AS mean_total_amount
FROM cleaned GROUP BY 1, 2"""
)


def _clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_trips(common.trips(spark, data_dir), "analysis")


def zone_pair_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean total and distance per pickup/drop-off id pair, with names."""
    return reports.zone_pair_demand(_clean_trips(spark, data_dir), common.zones(spark, data_dir))


ZONE_PAIR_DEMAND_SQL = (
    _W
    + CLEAN_TRIPS_SQL
    + """,
pairs AS (
  SELECT PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id,
         CAST(count(*) AS BIGINT) AS trips, avg(total_amount) AS mean_total_amount,
         avg(trip_distance) AS mean_trip_distance
  FROM clean_trips GROUP BY 1, 2
)
SELECT p.pickup_location_id, p.dropoff_location_id, pz.Zone AS pickup_zone, dz.Zone AS dropoff_zone,
       p.trips, p.mean_total_amount, p.mean_trip_distance
FROM pairs p
LEFT JOIN taxi_zones pz ON p.pickup_location_id = pz.LocationID
LEFT JOIN taxi_zones dz ON p.dropoff_location_id = dz.LocationID"""
)


def borough_daily_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips per pickup date and pickup borough."""
    return reports.borough_daily_trips(_clean_trips(spark, data_dir), common.zones(spark, data_dir))


BOROUGH_DAILY_TRIPS_SQL = (
    _W
    + CLEAN_TRIPS_SQL
    + """
SELECT CAST(t.tpep_pickup_datetime AS DATE) AS pickup_date, z.Borough AS borough,
       CAST(count(*) AS BIGINT) AS trips
FROM clean_trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
GROUP BY 1, 2"""
)


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate fare quantiles (p50, p90, p99) per payment code."""
    return approx.approx_fare_quantiles(common.cleaned(spark, data_dir))


def approx_distance_median_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median distance per pickup location."""
    return approx.approx_distance_median_by_zone(_clean_trips(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct routes served per pickup date."""
    return approx.approx_distinct_routes(_clean_trips(spark, data_dir))


def trip_sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register ``trips``, ``zone``, ``comb`` and ``cleaned``; count each through SQL."""
    from tripfare.operators.views import register_views, view_row_counts

    register_views(spark, common.trips(spark, data_dir), common.zones(spark, data_dir))
    return view_row_counts(spark)


TRIP_SQL_VIEWS_SQL = (
    _W
    + CLEANED_SQL
    + """
SELECT 'trips' AS view, CAST(count(*) AS BIGINT) AS rows FROM trips
UNION ALL SELECT 'zone', CAST(count(*) AS BIGINT) FROM taxi_zones
UNION ALL SELECT 'comb', CAST(count(*) AS BIGINT) FROM comb
UNION ALL SELECT 'cleaned', CAST(count(*) AS BIGINT) FROM cleaned"""
)

ANALYSIS_REPORTS = (
    "profile_raw_columns",
    "trips_by_month",
    "trips_by_day",
    "trips_by_day_weekday",
    "payment_stats",
    "weekday_median",
)


def run_trip_analysis(spark: SparkSession, trips: DataFrame, zones: DataFrame, out_dir: str) -> dict[str, str]:
    """The analysis job: views, audit, cleaning and reports, each report written as Parquet.

    Two scans of the trips feed all six reports.  Over the enriched rows, a
    rollup by pickup month yields the monthly counts and, in its total row,
    the column profile.  Over the cleaned rows, grouping sets by payment code
    and by pickup date yield the payment statistics and the daily counts.
    Both aggregates are small (a row per month, code or day) and are kept
    in memory while the reports are derived from them.  Reports
    read the registered views, so the same tables are open to ad-hoc SQL.
    Returns the folder of each report.
    """
    from tripfare.functions.calendar import month_start, weekday_name
    from tripfare.functions.payments import payment_label
    from tripfare.operators.views import register_views

    register_views(spark, trips, zones)
    comb, cleaned = spark.table("comb"), spark.table("cleaned")
    paths = {name: f"{out_dir}/{name}" for name in ANALYSIS_REPORTS}

    rolled = (
        comb.withColumn("month", month_start("pickup_date"))
        .rollup("month")
        .agg(F.grouping("month").alias("_total"), F.count(F.lit(1)).alias("trips"), *profiling.profile_aggregates())
        .persist()
    )
    profiling.unpivot_profile(rolled.where(F.col("_total") == 1)).write.mode("overwrite").parquet(
        paths["profile_raw_columns"]
    )
    rolled.where(F.col("_total") == 0).select("month", "trips").orderBy(F.col("month").desc()).write.mode(
        "overwrite"
    ).parquet(paths["trips_by_month"])

    sets = (
        cleaned.groupingSets([["payment_type"], ["pickup_date"]], "payment_type", "pickup_date")
        .agg(
            F.grouping("payment_type").alias("_by_day"),
            F.count(F.lit(1)).alias("trips"),
            F.avg("fare_amount").alias("mean_fare_amount"),
            F.stddev_samp("fare_amount").alias("stdev_fare_amount"),
        )
        .persist()
    )
    sets.where(F.col("_by_day") == 0).select(
        "payment_type",
        payment_label("payment_type").alias("payment_label"),
        "trips",
        "mean_fare_amount",
        "stdev_fare_amount",
    ).write.mode("overwrite").parquet(paths["payment_stats"])
    sets.where(F.col("_by_day") == 1).select(
        "pickup_date", weekday_name("pickup_date").alias("day_of_week"), "trips"
    ).write.mode("overwrite").parquet(paths["trips_by_day_weekday"])

    rolled.unpersist()
    sets.unpersist()

    daily = spark.read.parquet(paths["trips_by_day_weekday"])
    daily.select("pickup_date", "trips").write.mode("overwrite").parquet(paths["trips_by_day"])
    reports.weekday_median(daily).write.mode("overwrite").parquet(paths["weekday_median"])
    return paths


def trip_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analysis job over the folder; return the typical trip count per weekday."""
    from tripfare.session import stable_dir

    out = stable_dir(spark, "analysis", data_dir)
    paths = run_trip_analysis(spark, common.trips(spark, data_dir), common.zones(spark, data_dir), out)
    return spark.read.parquet(paths["weekday_median"]).orderBy("sort_dow")


TRIP_ANALYSIS_JOB_SQL = WEEKDAY_MEDIAN_SQL


def backfill_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the re-exported backfill repeats trips already loaded, per pickup month."""
    from tripfare.sources.catalog import table_path
    from tripfare.sources.trips import load_trips as read

    loaded = read(spark, table_path(data_dir, "taxi_trips"))
    backfill = read(spark, table_path(data_dir, "trip_backfill"))
    return audit.backfill_overlap(loaded, backfill)


_ALL_COLUMNS = (
    "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,"
    " RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra,"
    " mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge"
)

BACKFILL_OVERLAP_SQL = (
    "WITH loaded AS (" + TRIP_SELECT_SQL.format(table="taxi_trips") + "),\n"
    "backfill AS (" + TRIP_SELECT_SQL.format(table="trip_backfill") + "),\n"
    f"""records AS (SELECT {_ALL_COLUMNS}, count(*) AS n FROM backfill GROUP BY ALL),
flagged AS (
  SELECT r.tpep_pickup_datetime, r.n,
         EXISTS (SELECT 1 FROM loaded l WHERE """
    + " AND ".join(f"l.{c.strip()} IS NOT DISTINCT FROM r.{c.strip()}" for c in _ALL_COLUMNS.split(","))
    + """) AS present
  FROM records r
)
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS month, CAST(sum(n) AS BIGINT) AS backfill_rows,
       CAST(sum(CASE WHEN present THEN n ELSE 0 END) AS BIGINT) AS already_loaded,
       CAST(sum(CASE WHEN present THEN 0 ELSE n END) AS BIGINT) AS new_rows
FROM flagged GROUP BY 1"""
)


def trip_duration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup month: trips, drop-offs before pickup, trips lasting over a day."""
    return audit.trip_duration_audit(common.trips(spark, data_dir))


TRIP_DURATION_AUDIT_SQL = (
    _W
    + TRIPS_SQL
    + """
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) < 0) AS BIGINT)
         AS dropoff_before_pickup,
       CAST(count(*) FILTER (WHERE date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) > 86400) AS BIGINT)
         AS longer_than_a_day
FROM trips GROUP BY 1"""
)


def fare_component_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup month: totals that disagree with their fare parts, refunds, zero totals."""
    return audit.fare_component_audit(common.trips(spark, data_dir))


FARE_COMPONENT_AUDIT_SQL = (
    _W
    + TRIPS_SQL
    + """,
gaps AS (
  SELECT tpep_pickup_datetime, total_amount,
         abs(total_amount - (coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0)
             + coalesce(tip_amount, 0) + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0)
             + coalesce(congestion_surcharge, 0))) AS gap
  FROM trips
)
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE gap > 0.01) AS BIGINT) AS mismatched_total,
       CAST(count(*) FILTER (WHERE total_amount < 0) AS BIGINT) AS negative_total,
       CAST(count(*) FILTER (WHERE total_amount = 0) AS BIGINT) AS zero_total
FROM gaps GROUP BY 1"""
)


def service_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned-trip demand per pickup service class."""
    return reports.service_zone_demand(_clean_trips(spark, data_dir), common.zones(spark, data_dir))


SERVICE_ZONE_DEMAND_SQL = (
    _W
    + CLEAN_TRIPS_SQL
    + """
SELECT z.service_zone, CAST(count(*) AS BIGINT) AS trips, avg(t.total_amount) AS mean_total_amount,
       avg(t.trip_distance) AS mean_trip_distance
FROM clean_trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
GROUP BY z.service_zone"""
)


def tip_share_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tipping per payment code on cleaned trips."""
    return reports.tip_share_by_payment(common.cleaned(spark, data_dir))


TIP_SHARE_BY_PAYMENT_SQL = (
    _W
    + CLEANED_SQL
    + f"""
SELECT payment_type, {_LABEL_SQL} AS payment_label, CAST(count(*) AS BIGINT) AS trips,
       count(*) FILTER (WHERE tip_amount > 0) / count(*) AS tipped_share,
       avg(tip_amount) AS mean_tip_amount,
       avg(CASE WHEN fare_amount > 0 THEN tip_amount / fare_amount END) AS mean_tip_rate
FROM cleaned GROUP BY payment_type"""
)
