"""Analysis jobs against their SQL statements, evaluated by DuckDB."""

from __future__ import annotations

import pytest
from compare import assert_same_rows

from tripfare.plans import analysis

EXACT = [
    "load_trips",
    "trip_calendar",
    "enrich_zones",
    "clean_analysis",
    "clean_baseline",
    "clean_model",
    "clean_serving",
    "model_table",
    "cleaning_rule_counts",
    "early_pickups",
    "unmatched_zone_trips",
    "duplicate_trip_audit",
    "backfill_overlap",
    "trip_duration_audit",
    "fare_component_audit",
    "profile_raw_columns",
    "profile_clean_table",
    "trips_by_day",
    "trips_by_day_weekday",
    "payment_stats",
    "monthly_payment_stats",
    "hourly_weekday_demand",
    "zone_pair_demand",
    "borough_daily_trips",
    "service_zone_demand",
    "tip_share_by_payment",
]
ORDERED = ["trips_by_month", "weekday_median"]


@pytest.mark.parametrize("name", EXACT + ORDERED)
def test_job_matches_sql(spark, sf_mid, name):
    df = getattr(analysis, name)(spark, sf_mid)
    sql = getattr(analysis, f"{name.upper()}_SQL")
    assert_same_rows(df, sql, sf_mid, ordered=name in ORDERED)


def test_analysis_job_reports_equal_the_single_reports(spark, sf_mid, tmp_path):
    from tripfare.operators import profiling, reports

    out = str(tmp_path / "analysis")
    paths = analysis.run_trip_analysis(
        spark, analysis.load_trips(spark, sf_mid), analysis.common.zones(spark, sf_mid), out
    )
    comb, cleaned = analysis.enrich_zones(spark, sf_mid), analysis.clean_analysis(spark, sf_mid)
    expected = {
        "profile_raw_columns": profiling.profile_columns(comb),
        "trips_by_month": reports.trips_by_month(comb),
        "trips_by_day": reports.trips_by_day(cleaned),
        "trips_by_day_weekday": reports.trips_by_day_weekday(cleaned),
        "payment_stats": reports.payment_stats(cleaned),
        "weekday_median": reports.weekday_median(reports.trips_by_day_weekday(cleaned)),
    }
    for name, want in expected.items():
        got = spark.read.parquet(paths[name])
        assert got.columns == want.columns, name
        g = sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in got.collect())
        w = sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in want.collect())
        assert g == w, name
