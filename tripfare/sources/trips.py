"""Trip files: Parquet and CSV readers, and the monthly CSV export.

Trip files from different exporters disagree on physical types (the same
column is bigint in one file, int or double in another), which a single
Parquet scan cannot reconcile.  Each path is therefore scanned on its own,
cast to the declared schema and the scans are unioned by name.  Casting stays
inside the scan's whole-stage code, and filters applied later still reach
each Parquet scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripfare.sources.schemas import (
    INT_TRIP_COLUMNS,
    TRIP_COLUMNS,
    TRIP_SCHEMA,
    TRIP_TEXT_SCHEMA,
    WIRE_TIMESTAMP_FORMAT,
)


def _declared(df: DataFrame, name: str) -> Column:
    target = TRIP_SCHEMA[name].dataType
    if name not in df.columns:
        return F.lit(None).cast(target).alias(name)
    source = df.schema[name].dataType
    if source == target:
        return F.col(name)
    # try_cast: a value that cannot be narrowed becomes null instead of
    # failing a multi-hour job; stored whole numbers convert exactly.
    return F.col(name).try_cast(target).alias(name)


def conform_trips(df: DataFrame) -> DataFrame:
    """Cast a trip relation to the declared 18-column schema, in feed order.

    Extra columns (such as ``airport_fee``) are dropped; a missing column is
    filled with nulls.
    """
    return df.select(*[_declared(df, c) for c in TRIP_COLUMNS])


def _merged(spark: SparkSession, paths: list[str]) -> DataFrame | None:
    """One scan of ``paths``, or None when their stored types conflict."""
    try:
        return spark.read.option("mergeSchema", "true").parquet(*paths)
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE_SCHEMAS" in str(error) or "CANNOT_MERGE_INCOMPATIBLE_DATA_TYPE" in str(error):
            return None
        raise


def _readable(spark: SparkSession, file: str) -> str:
    """A file as Spark lists it (an escaped URI) as a path that Spark reads, taken literally."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file)).toString()
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def _scans(spark: SparkSession, path: str) -> list[DataFrame]:
    """One scan per group of files whose stored schemas merge.

    A path whose file schemas merge (the usual case) is one scan.  When stored
    types conflict, the files Spark itself finds under the path are halved
    until each part merges; Spark reads the footers of a part in parallel.
    Parts of equal schema are scanned together.
    """
    whole = _merged(spark, [path])
    if whole is not None:
        return [whole]
    groups: dict[str, list[str]] = {}
    parts = [sorted(_readable(spark, f) for f in spark.read.parquet(path).inputFiles())]
    while parts:
        files = parts.pop()
        scan = _merged(spark, files)
        if scan is None:
            parts += [files[len(files) // 2 :], files[: len(files) // 2]]
        else:
            groups.setdefault(scan.schema.json(), []).extend(files)
    return [_merged(spark, files) for files in groups.values()]


def load_trips(spark: SparkSession, paths: str | Iterable[str], file_column: str | None = None) -> DataFrame:
    """Read trip Parquet files whose physical column types may differ.

    ``paths`` are files, folders or globs.  Where the files of a path store
    conflicting types, each group of files that agree is scanned on its own, cast
    to the declared schema, and all scans are unioned, repeats kept.
    ``file_column`` names a column for the file that each row comes from.
    """
    if isinstance(paths, str):
        paths = [paths]
    origin = [F.col("_metadata.file_path").alias(file_column)] if file_column else []
    frames = [scan.select(*[_declared(scan, c) for c in TRIP_COLUMNS], *origin) for p in paths for scan in _scans(spark, p)]
    if not frames:
        raise ValueError("no trip paths given")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def read_trips_csv(spark: SparkSession, path: str | Iterable[str]) -> DataFrame:
    """Read headed trip CSV files (such as the monthly exports).

    Integer fields are parsed as doubles so that ``1.0`` is accepted, then
    narrowed.  Month folders of an export add no column.
    """
    raw = (
        spark.read.schema(TRIP_TEXT_SCHEMA)
        .option("header", True)
        .option("timestampNTZFormat", WIRE_TIMESTAMP_FORMAT)
        .option("mode", "PERMISSIVE")
        .csv(path if isinstance(path, str) else list(path))
    )
    return raw.select(*_narrowed())


def _narrowed() -> list[Column]:
    """Integer fields parsed as doubles, narrowed to the declared int type."""
    return [F.col(c).try_cast("int").alias(c) if c in INT_TRIP_COLUMNS else F.col(c) for c in TRIP_COLUMNS]


def export_trips_csv(
    trips: DataFrame,
    path: str,
    mode: str = "overwrite",
    max_records_per_file: int = 5_000_000,
) -> None:
    """Write trips as headed CSV, one folder ``month=yyyy-MM`` per pickup month.

    The 18 fields keep feed order, timestamps are ``yyyy-MM-dd HH:mm:ss`` and
    nulls are empty fields.  Rows are first brought together by month, in
    partitions of even size, so a month gets few files however the input is
    ordered; ``maxRecordsPerFile`` bounds their size.
    """
    (
        conform_trips(trips)
        .withColumn("month", F.date_format("tpep_pickup_datetime", "yyyy-MM"))
        .hint("rebalance", F.col("month"))
        .write.mode(mode)
        .partitionBy("month")
        .option("header", True)
        .option("timestampNTZFormat", WIRE_TIMESTAMP_FORMAT)
        .option("maxRecordsPerFile", max_records_per_file)
        .csv(path)
    )


def read_trip_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export written by :func:`export_trips_csv`, keeping ``month``."""
    schema = T.StructType(list(TRIP_TEXT_SCHEMA.fields) + [T.StructField("month", T.StringType())])
    raw = (
        spark.read.schema(schema)
        .option("header", True)
        .option("timestampNTZFormat", WIRE_TIMESTAMP_FORMAT)
        .csv(path)
    )
    return raw.select(*_narrowed(), "month")
