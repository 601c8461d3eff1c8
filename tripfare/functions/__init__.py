"""Column expressions used by the reports, models and the trip feed."""

from tripfare.functions.calendar import (
    month_label,
    month_start,
    trip_date,
    trip_hour,
    weekday_name,
    weekday_ordinal,
)
from tripfare.functions.payments import PAYMENT_LABELS, payment_label
from tripfare.functions.sql import register_trip_functions

__all__ = [
    "PAYMENT_LABELS",
    "month_label",
    "month_start",
    "payment_label",
    "register_trip_functions",
    "trip_date",
    "trip_hour",
    "weekday_name",
    "weekday_ordinal",
]
