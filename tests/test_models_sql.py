"""Model and pricing jobs against closed-form SQL statements, evaluated by DuckDB."""

from __future__ import annotations

import pytest
from compare import assert_same_rows, saved_coefficients

from tripfare.plans import feed, models

MODEL_JOBS = [
    "index_categories",
    "scale_numeric",
    "fit_distance_model",
    "fit_serving_model",
    "model_round_trip",
    "serving_model_drift",
]
FEED_JOBS = [
    "read_trip_stream",
    "decode_trip_messages",
    "quarantine_bad_messages",
    "feed_delivery_audit",
]


@pytest.mark.parametrize("name", MODEL_JOBS)
def test_model_job_matches_sql(spark, sf_mid, name):
    df = getattr(models, name)(spark, sf_mid)
    assert_same_rows(df, getattr(models, f"{name.upper()}_SQL"), sf_mid)


@pytest.mark.parametrize("name", FEED_JOBS)
def test_feed_job_matches_sql(spark, sf_mid, name):
    df = getattr(feed, name)(spark, sf_mid)
    assert_same_rows(df, getattr(feed, f"{name.upper()}_SQL"), sf_mid)


@pytest.mark.parametrize("name", ["price_trips", "quote_request_pricing", "live_trip_pricing", "score_trip_stream", "write_price_stream"])
def test_pricing_job_uses_the_saved_model(spark, sf_mid, name):
    plan = feed if hasattr(feed, name) else models
    df = getattr(plan, name)(spark, sf_mid)
    assert_same_rows(df, getattr(plan, f"{name.upper()}_SQL"), sf_mid, params=saved_coefficients(spark, sf_mid))


def test_decode_matches_sql_on_odd_rows(spark, odd_dir):
    for name in ("decode_trip_messages", "quarantine_bad_messages"):
        df = getattr(feed, name)(spark, odd_dir)
        assert_same_rows(df, getattr(feed, f"{name.upper()}_SQL"), odd_dir)


def test_model_round_trip_is_exact(spark, sf_small):
    rows = models.model_round_trip(spark, sf_small).collect()
    assert rows and all(r.prediction_before == r.prediction_after for r in rows)


def test_feed_audit_does_not_depend_on_block_size(spark, sf_small):
    from tripfare.sources import catalog
    from tripfare.streaming.feed_audit import feed_delivery_audit

    messages = catalog.messages(spark, sf_small)
    assert sorted(feed_delivery_audit(messages, block_size=5).collect()) == sorted(
        feed_delivery_audit(messages).collect()
    )
