"""Column profiles: count, mean, sample stddev, min and max.

All profiled columns are computed in one aggregate (one scan, partial
aggregation per task), then unpivoted to one typed row per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_PROFILE_COLUMNS = ("total_amount", "trip_distance", "passenger_count")

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def profile_aggregates(columns: Sequence[str] = RAW_PROFILE_COLUMNS) -> list:
    """The five aggregates of every profiled column, named for :func:`unpivot_profile`."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"c{i}"),
            F.avg(x).alias(f"m{i}"),
            F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"),
            F.max(x).alias(f"hi{i}"),
        ]
    return aggs


def unpivot_profile(wide: DataFrame, columns: Sequence[str] = RAW_PROFILE_COLUMNS) -> DataFrame:
    """One typed row per column from a row of :func:`profile_aggregates`."""
    rows = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"c{i}").alias("count"),
            F.col(f"m{i}").alias("mean"),
            F.col(f"s{i}").alias("stddev"),
            F.col(f"lo{i}").alias("min"),
            F.col(f"hi{i}").alias("max"),
        )
        for i, c in enumerate(columns)
    ]
    return wide.select(F.inline(F.array(*rows)))


def profile_columns(df: DataFrame, columns: Sequence[str] = RAW_PROFILE_COLUMNS) -> DataFrame:
    """One row per column: ``column, count, mean, stddev, min, max``.

    Nulls are ignored; ``stddev`` divides by ``count - 1`` and is null below
    two values.
    """
    return unpivot_profile(df.agg(*profile_aggregates(columns)), columns)


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns of ``df``, in order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]


def profile_table(df: DataFrame) -> DataFrame:
    """:func:`profile_columns` over every numeric column; dates and text get no row."""
    return profile_columns(df, numeric_columns(df))
