"""Row comparison of a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("taxi_trips", "trip_backfill", "taxi_zones", "trip_messages", "quote_requests")


def duckdb_rows(sql: str, data_dir: str, params: dict | None = None) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql, params=params)
    return list(rel.columns), rel.fetchall()


def saved_coefficients(spark, data_dir: str) -> dict[str, float]:
    """The saved serving model's coefficients as parameters of the pricing statements."""
    from tripfare.ml.regression import serving_coefficients
    from tripfare.plans.models import serving_model

    return dict(zip(("b0", "b_hour", "b_distance"), serving_coefficients(serving_model(spark, data_dir))))


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same_rows(df, sql: str, data_dir: str, digits: int = 6, ordered: bool = False, params: dict | None = None):
    """Spark rows equal DuckDB rows (as multisets unless ``ordered``), floats rounded."""
    cols, expected = duckdb_rows(sql, data_dir, params)
    assert list(df.columns) == cols, (df.columns, cols)
    got = [tuple(_norm(v, digits) for v in r) for r in df.collect()]
    want = [tuple(_norm(v, digits) for v in r) for r in expected]
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    mismatches = [(g, w) for g, w in zip(got, want) if not _close(g, w, digits)]
    assert not mismatches, mismatches[:5]


def _close(g, w, digits):
    if len(g) != len(w):
        return False
    for a, b in zip(g, w):
        if isinstance(a, float) and isinstance(b, float):
            if not math.isclose(a, b, rel_tol=1e-9, abs_tol=10 ** (-digits + 1)):
                return False
        elif a != b:
            return False
    return True
