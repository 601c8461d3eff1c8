"""Taking in trip files: merging a backfill, and what monthly files held."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripfare.operators.audit import late_trips
from tripfare.operators.reports import monthly_files
from tripfare.plans import common
from tripfare.session import apply_job_config, input_state, stable_dir
from tripfare.sources import catalog
from tripfare.sources.schemas import TRIP_COLUMNS
from tripfare.sources.trips import load_trips
from tripfare.sources.versions import publish, published


def merge_trips(spark: SparkSession, root: str, delivery: DataFrame) -> DataFrame:
    """Add the trips of a delivery that the stored table lacks; returns the whole table.

    The table below ``root`` consists of published parts and only ever grows by
    one, so a failed merge changes nothing, merging the same delivery again adds
    nothing, and what is stored is never rewritten.  Run one merge at a time.
    """
    def add(path: str) -> bool:
        parts = published(spark, root)
        new = late_trips(spark.read.parquet(*parts), delivery) if parts else delivery
        new.write.parquet(path)
        return not parts or not spark.read.parquet(path).isEmpty()

    publish(spark, root, add)
    return spark.read.parquet(*published(spark, root))


def merge_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded trips, stored as a table, plus the re-exported ones that arrived late."""
    apply_job_config(spark)
    loaded, backfill = catalog.trip_paths(data_dir)
    root = f"{stable_dir(spark, 'merged-trips', data_dir)}/{input_state(spark, [loaded])}"
    if not published(spark, root):
        merge_trips(spark, root, load_trips(spark, loaded))
    return merge_trips(spark, root, load_trips(spark, backfill))


MERGE_BACKFILL_SQL = (
    "WITH loaded AS ("
    + common.TRIP_SELECT_SQL.format(table="taxi_trips")
    + "\n),\nlate AS ("
    + common.TRIP_SELECT_SQL.format(table="trip_backfill")
    + "\n)\nSELECT * FROM loaded\nUNION ALL\nSELECT * FROM late b WHERE NOT EXISTS (\n  SELECT 1 FROM loaded l WHERE "
    + " AND ".join(f"l.{c} IS NOT DISTINCT FROM b.{c}" for c in TRIP_COLUMNS)
    + "\n)"
)


def monthly_file_intake(spark: SparkSession, pattern: str) -> DataFrame:
    """What each month's files held, over all trip files that one path pattern matches.

    Files lie in ``<source>/<anything>yyyy-MM/`` folders; their column types may differ.
    """
    apply_job_config(spark)
    return monthly_files(load_trips(spark, pattern, file_column="file"))
