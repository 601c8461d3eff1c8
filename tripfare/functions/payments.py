"""Payment codes of the trip records and their labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment type codes of the trip records and their labels, in code order.
PAYMENT_LABELS = {
    1: "Credit Card",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided Trip",
}


def payment_label(code: Column | str) -> Column:
    """Label of a payment code; null for any other code or a null one."""
    c = F.col(code) if isinstance(code, str) else code
    expr = None
    for value, label in PAYMENT_LABELS.items():
        expr = F.when(c == value, label) if expr is None else expr.when(c == value, label)
    return expr.otherwise(F.lit(None).cast("string"))


def payment_label_sql(arg: str) -> str:
    """The same mapping as a SQL CASE expression over ``arg``."""
    whens = " ".join(f"WHEN {arg} = {k} THEN '{v}'" for k, v in PAYMENT_LABELS.items())
    return f"CASE {whens} END"
