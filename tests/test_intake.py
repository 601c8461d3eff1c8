"""Merging deliveries, published versions, and reading trip files of mixed types."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import assert_same_rows
from pyspark.sql import functions as F
from test_edge_cases import T0, trip

from tripfare.operators import audit
from tripfare.plans import intake
from tripfare.sources import load_trips
from tripfare.sources.schemas import TRIP_SCHEMA
from tripfare.sources.versions import publish, published


def values(df):
    return sorted(df.collect(), key=str)


@pytest.mark.parametrize("broadcast", [100, 0])
def test_late_trips_compare_all_columns_and_keep_repeats(spark, broadcast):
    make = lambda *rows: spark.createDataFrame([trip(**r) for r in rows], TRIP_SCHEMA)
    loaded = make({}, {}, {"passenger_count": None}, {"extra": 0.0}, {"tip_amount": float("nan")}, {"fare_amount": None, "VendorID": 9})
    known = [{}, {"passenger_count": None}, {"extra": -0.0}, {"tip_amount": float("nan")}]
    new = [{"VendorID": 9}, {"total_amount": 12.4}, {"store_and_fwd_flag": None}, {"tpep_pickup_datetime": T0 - dt.timedelta(days=9)}]
    delivery = make(*known, *new, *new[:2])
    assert values(audit.late_trips(loaded, delivery, broadcast)) == values(make(*new, *new[:2]))
    assert audit.late_trips(loaded, delivery.limit(0), broadcast).count() == 0
    assert audit.late_trips(loaded.limit(0), delivery, broadcast).count() == 10


def test_merging_again_changes_nothing(spark, sf_small, odd_dir):
    first = intake.merge_backfill(spark, odd_dir)
    files = sorted(first.inputFiles())
    again = intake.merge_backfill(spark, odd_dir)
    assert sorted(again.inputFiles()) == files
    assert_same_rows(again, intake.MERGE_BACKFILL_SQL, odd_dir)
    assert_same_rows(intake.merge_backfill(spark, sf_small), intake.MERGE_BACKFILL_SQL, sf_small)


def test_a_failed_write_is_never_seen(spark, tmp_path):
    root = str(tmp_path / "a table")

    def half(path):
        spark.range(3).write.parquet(path)
        raise OSError("made up: the disk is full")

    publish(spark, root, lambda path: spark.range(5).write.parquet(path))
    with pytest.raises(OSError):
        publish(spark, root, half)
    publish(spark, root, lambda path: False)
    assert len(published(spark, root)) == 1
    latest = publish(spark, root, lambda path: spark.range(7).write.parquet(path))
    assert published(spark, root)[-1] == latest and spark.read.parquet(latest).count() == 7


@pytest.mark.parametrize("folder", ["plain", "with space", "100%", "a%20b [x]"])
def test_mixed_types_load_from_any_folder(spark, tmp_path, folder):
    rows = spark.createDataFrame([trip(VendorID=i) for i in range(4)], TRIP_SCHEMA)
    root = tmp_path / folder
    rows.withColumn("VendorID", F.col("VendorID").cast("long")).write.parquet(f"file://{tmp_path}/one")
    rows.withColumn("passenger_count", F.col("passenger_count").cast("double")).write.parquet(f"file://{tmp_path}/two")
    root.mkdir()
    for part in ("one", "two"):
        for file in (tmp_path / part).glob("*.parquet"):
            (root / f"{part} {file.name}").write_bytes(file.read_bytes())
    path = str(root).replace("[", "\\[").replace("]", "\\]")
    assert values(load_trips(spark, path)) == values(rows.union(rows))
    assert load_trips(spark, path, file_column="file").select("file").distinct().count() >= 2
