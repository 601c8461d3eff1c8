"""Readers: the quoted zone CSV and headed trip CSV files."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from tripfare.sources import load_trips, read_trips_csv, read_zones
from tripfare.sources.schemas import TRIP_SCHEMA, ZONE_SCHEMA
from tripfare.sources.trips import export_trips_csv


def test_zone_csv_keeps_text_exactly(spark, tmp_path):
    # Made-up zone rows covering quoting cases.
    text = (
        "LocationID,Borough,Zone,service_zone\n"
        '1,"EWR","Newark Airport","EWR"\n'
        '2,"Queens"," Jamaica Bay ","Boro Zone"\n'
        '3,"Bronx","Allerton, North","Boro Zone"\n'
        '4,"Unknown","NA","N/A"\n'
        '5,"Unknown","Café ""Old"" Town",\n'
    )
    path = tmp_path / "zones.csv"
    path.write_text(text, encoding="utf-8")
    df = read_zones(spark, str(path))
    assert df.schema == ZONE_SCHEMA
    rows = {r.LocationID: r for r in df.collect()}
    assert rows[2].Zone == " Jamaica Bay "
    assert rows[3].Zone == "Allerton, North"
    assert (rows[4].Zone, rows[4].service_zone) == ("NA", "N/A")
    assert rows[5].Zone == 'Café "Old" Town' and rows[5].service_zone is None


def test_trip_csv_accepts_whole_numbers_written_as_decimals(spark, tmp_path):
    # Made-up trip lines: integers written as 1.0, empty fields as nulls.
    header = ",".join(f.name for f in TRIP_SCHEMA.fields)
    lines = [
        header,
        "2,2021-01-01 00:01:25,2021-01-01 01:00:29,1.0,13.61,2.0,Y,42,211,1,55.0,0.5,0.5,0.0,0.0,0.3,56.3,0.0",
        "1,2021-01-02 10:00:00,2021-01-02 10:10:00,,1.5,,,7,8,0,9.0,0.0,0.5,0.0,0.0,0.3,9.8,",
    ]
    path = tmp_path / "trips.csv"
    path.write_text("\n".join(lines) + "\n")
    rows = read_trips_csv(spark, str(path)).orderBy("VendorID").collect()
    assert len(rows) == 2
    assert rows[1].passenger_count == 1 and rows[1].RatecodeID == 2 and rows[1].store_and_fwd_flag == "Y"
    assert rows[0].passenger_count is None and rows[0].store_and_fwd_flag is None
    assert rows[0].congestion_surcharge is None and rows[0].PULocationID == 7


def test_files_of_conflicting_types_lose_and_gain_no_row(spark, tmp_path):
    """Made-up monthly files: three types of one column, one file without suffix, one uncommitted."""
    for name, kind in (("a.parquet", "int"), ("b.parquet", "double"), ("c", "bigint"), ("d.parquet", "string")):
        rows = spark.range(2).selectExpr(f"cast(id + 1 as {kind}) as VendorID", "1.5D as trip_distance").coalesce(1)
        rows.write.parquet(str(tmp_path / "made"), mode="overwrite")
        (part,) = (tmp_path / "made").glob("part-*")
        (tmp_path / "months" / "_temporary").mkdir(parents=True, exist_ok=True)
        (tmp_path / "months" / name).write_bytes(part.read_bytes())
        (tmp_path / "months" / "_temporary" / "x.parquet").write_bytes(part.read_bytes())
    for path in (f"{tmp_path}/months", f"{tmp_path}/months/[a-d]*"):
        assert sorted(r.VendorID for r in load_trips(spark, path).collect()) == [1, 1, 1, 1, 2, 2, 2, 2]


def test_a_missing_path_is_an_error(spark, tmp_path):
    with pytest.raises(AnalysisException):
        load_trips(spark, str(tmp_path / "none"))


def test_export_of_unordered_trips_has_few_files(spark, tmp_path):
    trips = spark.range(6000).selectExpr("cast(id % 5 as int) as VendorID", "timestamp_ntz'2021-01-15 10:00:00' + make_interval(0, cast(id % 12 as int)) as tpep_pickup_datetime")
    trips = trips.repartition(40)
    export_trips_csv(trips, str(tmp_path / "out"))
    assert len(list((tmp_path / "out").glob("month=*/part-*.csv"))) <= 24
    assert read_trips_csv(spark, str(tmp_path / "out")).count() == 6000
