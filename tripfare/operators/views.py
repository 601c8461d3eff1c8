"""Named SQL views over raw, enriched and cleaned trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripfare.functions.sql import register_trip_functions
from tripfare.operators.cleaning import clean_analysis
from tripfare.operators.enrich import enrich_zones

VIEW_NAMES = ("trips", "zone", "comb", "cleaned")


def register_views(spark: SparkSession, trips: DataFrame, zones: DataFrame) -> dict[str, DataFrame]:
    """Register ``trips``, ``zone``, ``comb`` (enriched) and ``cleaned`` views.

    The SQL functions ``weekday_name`` and ``payment_label`` are registered
    too, so ad-hoc SQL can use them.
    """
    comb = enrich_zones(trips, zones)
    frames = {"trips": trips, "zone": zones, "comb": comb, "cleaned": clean_analysis(comb)}
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    register_trip_functions(spark)
    return frames


def view_row_counts(spark: SparkSession, views=VIEW_NAMES) -> DataFrame:
    """``view, rows``: the result of ``SELECT COUNT(*)`` over each view."""
    parts = [f"SELECT '{v}' AS view, COUNT(*) AS rows FROM {v}" for v in views]
    return spark.sql(" UNION ALL ".join(parts))
