"""Physical-plan checks: pushed filters, pruned columns, broadcast lookups, no Python workers."""

from __future__ import annotations

from test_edge_cases import trip as trip_row

from tripfare.plans import analysis, feed, intake, models
from tripfare.sources.schemas import TRIP_SCHEMA


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_cleaning_bounds_reach_both_trip_scans(spark, sf_small):
    text = formatted(analysis.trips_by_day(spark, sf_small))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert len(pushed) == 2
    for line in pushed:
        for bound in ("GreaterThan(total_amount,0.0)", "LessThan(total_amount,1000.0)", "LessThan(trip_distance,100.0)",
                      "GreaterThanOrEqual(tpep_pickup_datetime,2021-01-01T00:00)",
                      "LessThan(tpep_pickup_datetime,2022-01-01T00:00)"):
            assert bound in line


def test_reports_read_only_the_columns_they_use(spark, sf_small):
    text = formatted(analysis.trips_by_month(spark, sf_small))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema") and "tpep_pickup" in line]
    assert schemas and all("fare_amount" not in s and "VendorID" not in s for s in schemas)


def test_unused_zone_lookups_are_removed(spark, sf_small):
    assert "Join" not in formatted(analysis.trips_by_day(spark, sf_small))


def test_zone_lookups_are_broadcast(spark, sf_small):
    text = formatted(analysis.enrich_zones(spark, sf_small))
    assert text.count("BroadcastHashJoin LeftOuter BuildRight") == 2
    assert "SortMergeJoin" not in text


def test_scoring_and_decoding_stay_in_the_jvm(spark, sf_small):
    for df in (models.price_trips(spark, sf_small), feed.decode_trip_messages(spark, sf_small)):
        text = formatted(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_grouped_reports_combine_before_the_shuffle(spark, sf_small):
    for df in (
        analysis.zone_pair_demand(spark, sf_small),
        analysis.approx_distance_median_by_zone(spark, sf_small),
        analysis.duplicate_trip_audit(spark, sf_small),
        analysis.unmatched_zone_trips(spark, sf_small),
    ):
        text = formatted(df)
        assert "partial_" in text, text[:2000]


def test_small_backfill_filters_loaded_trips_without_a_shuffle(spark, sf_small):
    text = formatted(analysis.backfill_overlap(spark, sf_small))
    assert "BroadcastHashJoin LeftSemi" in text


def test_paths_are_read_as_text_after_summing_up(spark, tmp_path):
    trip = spark.createDataFrame([trip_row()], TRIP_SCHEMA)
    trip.write.parquet(f"file://{tmp_path}/trips/2021-01")
    plan = intake.monthly_file_intake(spark, f"file://{tmp_path}/trips/2021-01")._jdf.queryExecution().optimizedPlan().toString()
    below = plan[plan.rindex("Aggregate") :].partition("\n")[2]
    assert "regexp_extract" in plan and "_metadata" in below and "regexp_extract" not in below


def test_records_are_dealt_out_before_they_are_grouped(spark, sf_small):
    plan = analysis.duplicate_trip_audit(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    by_record = [line for line in plan.splitlines() if "HashAggregate(keys=[VendorID" in line]
    assert by_record and "Exchange hashpartitioning(tpep_pickup_datetime" in plan[plan.rindex(by_record[-1]) :]
    assert plan.count("Exchange hashpartitioning") == 1
