"""SQL-callable forms of the trip functions.

Registered as SQL functions whose bodies are built-in expressions, so calls
from ad-hoc SQL are planned like any other expression: no Python worker is
involved and whole-stage code generation is not interrupted.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tripfare.functions.payments import payment_label_sql


def register_trip_functions(spark: SparkSession) -> list[str]:
    """Register ``weekday_name(date)`` and ``payment_label(int)`` in the session."""
    statements = {
        "weekday_name": (
            "CREATE OR REPLACE TEMPORARY FUNCTION weekday_name(d DATE) "
            "RETURNS STRING RETURN date_format(d, 'EEEE')"
        ),
        "payment_label": (
            "CREATE OR REPLACE TEMPORARY FUNCTION payment_label(code INT) "
            f"RETURNS STRING RETURN {payment_label_sql('code')}"
        ),
    }
    for statement in statements.values():
        spark.sql(statement)
    return list(statements)
