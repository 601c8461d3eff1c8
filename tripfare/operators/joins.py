"""Lookup joins against small dimension tables.

A dimension is broadcast only after its size has been checked: the check
counts at most ``max_rows + 1`` rows, so it costs one tiny job however large
the table is.  Above the bound the join is left to the planner (sort-merge
with adaptive skew handling).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup that is broadcast to every executor.  A row of the zone
# lookup is well under 1 KB, so the bound keeps a broadcast below ~100 MB.
MAX_BROADCAST_ROWS = 100_000


def is_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows.

    Checking the raw table bounds any deduplicated lookup derived from it.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def lookup_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, small: bool | None = None) -> DataFrame:
    """``df`` marked for broadcast when it is provably small, else unchanged.

    ``small`` passes on the result of an earlier :func:`is_small` check of the
    same lookup.
    """
    if small is None:
        small = is_small(df, max_rows)
    return F.broadcast(df) if small else df


def unique_lookup(zones: DataFrame, value: str, key: str = "LocationID") -> DataFrame:
    """``key -> value`` with one row per key, so a lookup never multiplies rows.

    Keys are unique in a well-formed lookup; if one repeats, the smallest
    value is kept, deterministically.
    """
    return zones.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(value).alias(value))
