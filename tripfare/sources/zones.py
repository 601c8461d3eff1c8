"""The zone lookup: 265 location ids with borough, zone and service class."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfare.sources.schemas import ZONE_SCHEMA


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read the quoted, headed zone CSV with a declared schema.

    Quoted text is kept exactly (``"NA"`` and ``"N/A"`` stay text, spaces and
    commas inside quotes are kept); an empty unquoted field is null.
    """
    return (
        spark.read.schema(ZONE_SCHEMA)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_zones_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup stored as Parquet, cast to the declared schema."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ZONE_SCHEMA.fields])
