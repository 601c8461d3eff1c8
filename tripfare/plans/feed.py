"""Trip-feed jobs over a trip data folder: export, publish, decode, live pricing.

The folder's ``trip_messages`` table is the stored form of the trip topic;
stream jobs watch it with the file source and run with an ``availableNow``
trigger, which processes everything present in bounded micro-batches and
stops.  Against a broker the same code runs with a :class:`TopicSource` and a
processing-time trigger.  Stream outputs go to a new run folder under the
shared checkpoint folder and are read back once the query has finished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfare.ml.regression import load_model, serving_coefficients
from tripfare.ml.travel_time import expected_minutes
from tripfare.plans import common, models
from tripfare.plans.models import GIVEN_SERVING_SQL, JANUARY_2021, serving_price_sql
from tripfare.operators.cleaning import pickups_between
from tripfare.session import fresh_dir, stable_dir
from tripfare.sources import catalog
from tripfare.sources.trips import export_trips_csv as write_export
from tripfare.sources.trips import read_trip_export
from tripfare.streaming import decode as dec
from tripfare.streaming import pricing as live
from tripfare.streaming.publish import FolderTarget, publish_trips
from tripfare.streaming.source import FolderSource, read_trip_stream as open_stream, single_file_glob

_W = "WITH "
AVAILABLE_NOW = {"availableNow": True}


def message_source(data_dir: str) -> FolderSource:
    """The folder's stored topic as a streaming source."""
    return FolderSource(single_file_glob(catalog.table_path(data_dir, "trip_messages")))


def export_trips_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all trips as monthly CSV folders and read them back with ``month``."""
    path = stable_dir(spark, "trip-export", data_dir)
    write_export(common.trips(spark, data_dir), path)
    return read_trip_export(spark, path)


def publish_trip_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish January 2021 trips as messages to a text folder (no broker here)."""
    january = pickups_between(common.trips(spark, data_dir), JANUARY_2021)
    return publish_trips(january, FolderTarget(stable_dir(spark, "trip-feed", data_dir)))


def read_trip_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored topic unchanged into a sink; return the sink's rows."""
    root = fresh_dir(spark, "message-stream")
    query = (
        open_stream(spark, message_source(data_dir))
        .writeStream.format("parquet")
        .option("path", f"{root}/messages")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{root}/messages")


READ_TRIP_STREAM_SQL = "SELECT message_id, topic_partition, message_offset, broker_ts, value FROM trip_messages"


def decode_trip_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trips of the well-formed messages of the stored topic."""
    return dec.decode_trip_messages(catalog.messages(spark, data_dir))


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that the pricing stream sets aside as undecodable, with the rule broken."""
    return live.read_rejects(spark, _run_live_pricing(spark, data_dir, "message-quarantine"))


def _price_stream(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    root = fresh_dir(spark, job)
    model = models.serving_model(spark, data_dir)
    decoded = dec.accepted(dec.parse_messages(open_stream(spark, message_source(data_dir))))
    query = live.write_price_stream(
        live.score_trip_stream(model, decoded), f"{root}/prices", f"{root}/checkpoint", AVAILABLE_NOW
    )
    query.awaitTermination()
    return spark.read.parquet(f"{root}/prices").select(*live.PRICE_COLUMNS)


def score_trip_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored topic through decoding and pricing; return the priced rows."""
    return _price_stream(spark, data_dir, "score-stream")


def write_price_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append priced trips to a checkpointed file sink; return the sink's rows."""
    return _price_stream(spark, data_dir, "price-stream")


def _run_live_pricing(spark: SparkSession, data_dir: str, job: str) -> live.PricingPaths:
    model_path = models.stored_serving_model(spark, data_dir)
    paths = live.PricingPaths(fresh_dir(spark, job))
    live.start_live_pricing(spark, message_source(data_dir), model_path, paths, AVAILABLE_NOW).awaitTermination()
    return paths


def live_trip_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price the whole stored topic with rejects routed aside; return the prices."""
    return live.read_prices(spark, _run_live_pricing(spark, data_dir, "live-pricing"))


def serving_model_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and publish the serving model, then price the whole stored topic with it.

    Each price comes with the coefficients that the published model holds.
    """
    _, path = models.publish_serving_model(spark, data_dir)
    paths = live.PricingPaths(fresh_dir(spark, "model-rollout"))
    live.start_live_pricing(spark, message_source(data_dir), path, paths, AVAILABLE_NOW).awaitTermination()
    terms = zip(("b0", "b_hour", "b_distance"), serving_coefficients(load_model(path)))
    return live.read_prices(spark, paths).withColumns({name: F.lit(value) for name, value in terms})


def live_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the travel-time model, then predict the minutes of every trip of the stored topic."""
    model, root = models.travel_time_model(spark, data_dir), fresh_dir(spark, "travel-times")
    trips = dec.accepted(dec.parse_messages(open_stream(spark, message_source(data_dir))))
    scored = expected_minutes(model, trips, "pickup_ts", ("message_id", "pickup_ts", "trip_distance"))
    live.write_price_stream(scored, f"{root}/times", f"{root}/checkpoint", AVAILABLE_NOW).awaitTermination()
    return spark.read.parquet(f"{root}/times")


def feed_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redeliveries and out-of-order pickups of the stored topic, per partition."""
    from tripfare.streaming.feed_audit import feed_delivery_audit as audit

    return audit(catalog.messages(spark, data_dir))


def _decode_sql() -> str:
    """The decode rules of :mod:`tripfare.streaming.decode` in DuckDB SQL."""
    from tripfare.sources.schemas import TRIP_COLUMNS
    from tripfare.streaming.decode import DATETIME_FORM, DECIMAL_FORM, INTEGER_FORM, field_kind

    typed, ok = [], {}
    for i, name in enumerate(TRIP_COLUMNS, start=1):
        f = f"f[{i}]"
        kind = field_kind(name)
        if kind == "text":
            typed.append(f"CASE WHEN {f} = '' THEN NULL ELSE {f} END AS {name}")
            ok[name] = "true"
        elif kind == "time":
            good = f"(regexp_full_match({f}, '{DATETIME_FORM}') AND TRY_CAST({f} AS TIMESTAMP) IS NOT NULL)"
            typed.append(f"CASE WHEN {good} THEN TRY_CAST({f} AS TIMESTAMP) END AS {name}")
            ok[name] = f"({f} = '' OR {good})"
        elif kind == "int":
            good = (
                f"(regexp_full_match({f}, '{INTEGER_FORM}')"
                f" AND TRY_CAST({f} AS DOUBLE) BETWEEN -2147483648 AND 2147483647)"
            )
            typed.append(f"CASE WHEN {good} THEN CAST(TRY_CAST({f} AS DOUBLE) AS INTEGER) END AS {name}")
            ok[name] = f"({f} = '' OR {good})"
        else:
            good = (
                f"(regexp_full_match({f}, '{DECIMAL_FORM}')"
                f" AND isfinite(TRY_CAST({f} AS DOUBLE)))"
            )
            typed.append(f"CASE WHEN {good} THEN TRY_CAST({f} AS DOUBLE) END AS {name}")
            ok[name] = f"({f} = '' OR {good})"
    others = " AND ".join(ok[n] for n in TRIP_COLUMNS if n not in ("tpep_pickup_datetime", "trip_distance"))
    reason = (
        "CASE WHEN len(f) <> 18 THEN 'field_count'"
        f" WHEN NOT (f[2] <> '' AND {ok['tpep_pickup_datetime']}) THEN 'pickup'"
        f" WHEN NOT (f[5] <> '' AND {ok['trip_distance']}) THEN 'distance'"
        f" WHEN NOT ({others}) THEN 'field' END"
    )
    return f"""msg AS (
  SELECT message_id, value,
         string_split(regexp_replace(coalesce(value, ''), '\\r?\\n$', ''), ',') AS f
  FROM trip_messages
),
parsed AS (
  SELECT message_id, value, {reason} AS reason,
         {", ".join(typed)}
  FROM msg
),
decoded AS (
  SELECT message_id, {", ".join(TRIP_COLUMNS)}, tpep_pickup_datetime AS pickup_ts
  FROM parsed WHERE reason IS NULL
)"""


DECODE_SQL = _decode_sql()
DECODE_TRIP_MESSAGES_SQL = _W + DECODE_SQL + "\nSELECT * FROM decoded"
QUARANTINE_BAD_MESSAGES_SQL = (
    _W + DECODE_SQL + "\nSELECT message_id, value, reason FROM parsed WHERE reason IS NOT NULL"
)

# Decoded messages priced by a saved serving model.
PRICED_MESSAGES_SQL = (
    _W
    + GIVEN_SERVING_SQL
    + ",\n"
    + DECODE_SQL
    + """
SELECT message_id, pickup_ts, trip_distance, CAST(hour(pickup_ts) AS INTEGER) AS trip_hour,
       {price} AS expected_price
FROM decoded""".replace("{price}", serving_price_sql("hour(pickup_ts)", "trip_distance"))
)
SCORE_TRIP_STREAM_SQL = PRICED_MESSAGES_SQL
WRITE_PRICE_STREAM_SQL = PRICED_MESSAGES_SQL
LIVE_TRIP_PRICING_SQL = PRICED_MESSAGES_SQL

FEED_DELIVERY_AUDIT_SQL = (
    _W
    + DECODE_SQL
    + """,
tagged AS (
  SELECT m.message_id, m.topic_partition, m.message_offset, m.broker_ts,
         regexp_replace(coalesce(m.value, ''), '\\r?\\n$', '') AS body, p.reason, p.tpep_pickup_datetime AS pickup_ts
  FROM trip_messages m JOIN parsed p ON m.message_id = p.message_id
),
ordered AS (
  SELECT *,
         max(pickup_ts) OVER (PARTITION BY topic_partition ORDER BY message_offset
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_max
  FROM tagged WHERE reason IS NULL
),
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY body ORDER BY broker_ts, message_id) AS copy
  FROM tagged
)
SELECT t.topic_partition, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(*) FILTER (WHERE t.reason IS NULL) AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE t.reason IS NOT NULL) AS BIGINT) AS rejected,
       CAST((SELECT count(*) FROM firsts f WHERE f.topic_partition = t.topic_partition AND f.copy > 1) AS BIGINT)
         AS redelivered,
       CAST((SELECT count(*) FROM ordered o WHERE o.topic_partition = t.topic_partition
             AND o.pickup_ts < o.earlier_max) AS BIGINT) AS late
FROM tagged t GROUP BY t.topic_partition"""
)
