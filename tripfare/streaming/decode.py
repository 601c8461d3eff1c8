"""Decoding trip messages into typed trips, and routing the ones that fail.

A message is one headerless CSV line of the 18 trip fields.  Decoding is a
single projection of built-in expressions (split, regular-expression checks,
``try_cast``), so it runs in generated code, works unchanged on batch tables
and streams, and never throws on bad input: each message gets either typed
fields or the first rule it broke.

Rules, in order:

1. ``field_count`` - after removing one trailing ``\\n`` or ``\\r\\n``, splitting
   at every comma must give exactly 18 fields;
2. ``pickup`` - field 2 must be a valid ``yyyy-MM-dd HH:mm:ss`` date-time;
3. ``distance`` - field 5 must be a finite decimal number;
4. ``field`` - every other non-empty field must fit its type (integers may be
   written with a zero fraction, as ``1.0``).  Empty fields are nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripfare.sources.schemas import INT_TRIP_COLUMNS, TEXT_TRIP_COLUMNS, TIME_TRIP_COLUMNS, TRIP_COLUMNS

N_FIELDS = len(TRIP_COLUMNS)

# Exact text forms accepted for each field type (unanchored).
DATETIME_FORM = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"
INTEGER_FORM = r"[+-]?\d+(\.0*)?"
DECIMAL_FORM = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def whole(form: str) -> str:
    """Anchor a form to the whole text.  ``\\z`` is the very end: ``$`` would
    also match before a final line terminator."""
    return f"^(?:{form})\\z"


DATETIME_PATTERN = whole(DATETIME_FORM)
DECIMAL_PATTERN = whole(DECIMAL_FORM)

_INT_MAX = 2147483647.0


def field_kind(name: str) -> str:
    """The type class of a trip field: "int", "time", "text" or "decimal"."""
    if name in INT_TRIP_COLUMNS:
        return "int"
    if name in TIME_TRIP_COLUMNS:
        return "time"
    if name in TEXT_TRIP_COLUMNS:
        return "text"
    return "decimal"


_FORMS = {
    "int": INTEGER_FORM,
    "time": DATETIME_FORM,
    "decimal": DECIMAL_FORM,
    "text": "[^,]*",
}


def _line_pattern() -> str:
    """One pattern for a whole line: every field empty or of its type's form.

    The pickup and distance fields are matched loosely here; they have
    their own rules, checked first.
    """
    parts = []
    for name in TRIP_COLUMNS:
        if name in ("tpep_pickup_datetime", "trip_distance"):
            parts.append("[^,]*")
        else:
            parts.append(f"(?:{_FORMS[field_kind(name)]})?")
    return whole(",".join(parts))


LINE_PATTERN = _line_pattern()


def _typed(text: Column, kind: str) -> Column:
    """Typed value of a field already known to have its type's form (or be empty)."""
    if kind == "text":
        return F.when(text != F.lit(""), text)
    if kind == "time":
        return text.try_cast("timestamp_ntz")
    number = text.try_cast("double")
    if kind == "int":
        return F.when(number.between(-_INT_MAX - 1, _INT_MAX), number.cast("int"))
    return F.when(~F.isnan(number) & (F.abs(number) < F.lit(float("inf"))), number)


def parse_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``message_id, value``, the 18 typed fields, ``pickup_ts``, ``reason`` and ``keep``.

    ``reason`` is null for an accepted message, else the first rule broken.
    The forms of all other fields are checked by one pattern over the line;
    each field is then cast once, and a non-empty field whose cast fails
    (an out-of-range integer, an impossible date, an infinite number) breaks
    the ``field`` rule.
    """
    body = F.regexp_replace(F.coalesce(F.col("value"), F.lit("")), r"\r?\n\z", "")
    split = messages.select(
        "message_id", "value", *keep, body.alias("_body"), F.split(body, ",", -1).alias("_fields")
    )
    names = list(TRIP_COLUMNS)
    texts = [F.try_element_at(F.col("_fields"), F.lit(i + 1)) for i in range(N_FIELDS)]
    pickup_text, distance_text = texts[1], texts[4]
    typed = [_typed(texts[i], field_kind(name)).alias(name) for i, name in enumerate(names)]
    staged = split.select(
        "message_id",
        "value",
        *keep,
        F.size("_fields").alias("_n"),
        # Lines of the wrong width are rejected anyway; long junk never meets the pattern.
        F.when(F.size("_fields") == N_FIELDS, F.col("_body").rlike(LINE_PATTERN)).alias("_forms_ok"),
        pickup_text.rlike(DATETIME_PATTERN).alias("_pickup_form"),
        distance_text.rlike(DECIMAL_PATTERN).alias("_distance_form"),
        *[(texts[i] == F.lit("")).alias(f"_e{i}") for i in range(N_FIELDS)],
        *typed,
    )
    cast_ok = F.lit(True)
    for i, name in enumerate(names):
        if name not in ("tpep_pickup_datetime", "trip_distance"):
            cast_ok = cast_ok & (F.col(f"_e{i}") | F.col(name).isNotNull())
    reason = (
        F.when(F.col("_n") != N_FIELDS, "field_count")
        .when(~(F.col("_pickup_form") & F.col("tpep_pickup_datetime").isNotNull()), "pickup")
        .when(~(F.col("_distance_form") & F.col("trip_distance").isNotNull()), "distance")
        .when(~(F.col("_forms_ok") & cast_ok), "field")
    )
    parsed = staged.select(
        "message_id",
        "value",
        *names,
        F.col("tpep_pickup_datetime").alias("pickup_ts"),
        reason.alias("reason"),
        *keep,
    )
    # Filters on ``reason`` would otherwise be pushed below these projections
    # and re-split every line once per referenced field; a generator keeps
    # the parse in one projection evaluated once per message.
    return parsed.select(F.inline(F.array(F.struct(*parsed.columns))))


DECODED_COLUMNS = ("message_id",) + TRIP_COLUMNS + ("pickup_ts",)


def accepted(parsed: DataFrame) -> DataFrame:
    """Accepted messages of :func:`parse_messages`: id, 18 trip fields, ``pickup_ts``."""
    return parsed.where(F.col("reason").isNull()).select(*DECODED_COLUMNS)


def rejected(parsed: DataFrame) -> DataFrame:
    """Rejected messages: ``message_id``, the raw ``value`` and the ``reason``."""
    return parsed.where(F.col("reason").isNotNull()).select("message_id", "value", "reason")


def decode_trip_messages(messages: DataFrame) -> DataFrame:
    """Typed trips of the well-formed messages; one row per accepted message."""
    return accepted(parse_messages(messages))


def quarantine_bad_messages(messages: DataFrame) -> DataFrame:
    """Every message that cannot be decoded, with the first rule it broke."""
    return rejected(parse_messages(messages))
