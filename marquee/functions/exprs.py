"""Column expressions shared by the jobs.

Every function returns a :class:`pyspark.sql.Column` made of built-in Spark expressions, so
they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "LIVE_TICKET_STATUSES",
    "contains_ci",
    "is_blank",
    "is_missing_amount",
    "seat_price",
    "remaining_seats",
    "ratio_pct",
    "sunday_week",
    "minute_offset",
    "trunc_div",
    "ts",
    "qr_payload",
    "parse_start_time",
    "page_count",
    "staff_field",
    "surrogate_key",
    "request_order",
    "utc",
]

#: Ticket statuses that hold a seat.
LIVE_TICKET_STATUSES = ["RESERVED", "CONFIRMED", "USED"]


def ts(value: str) -> Column:
    """A UTC timestamp literal, e.g. ``ts("2024-12-01 00:00:00")``."""
    return F.to_timestamp(F.lit(value))


def utc(value: dt.datetime) -> Column:
    """A timestamp literal for a moment given without a zone, which is read as UTC.

    ``F.lit`` alone would read it in the zone of the operating system.
    """
    return F.lit(value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc))


def contains_ci(col: Column | str, term: str) -> Column:
    """Case-insensitive literal substring test (no wildcards, accents significant).

    Null text never matches. ``lower`` is Unicode-aware, so Vietnamese capitals fold too;
    text is not normalised, so a decomposed accent does not match a composed one.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.lower(c).contains(F.lower(F.lit(term))), F.lit(False))


def is_blank(col: Column | str) -> Column:
    """Null or the empty string (a string of spaces is present)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (c == F.lit(""))


def is_missing_amount(col: Column | str) -> Column:
    """An amount is missing when null or zero."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (c == F.lit(0))


def seat_price(base: Column | str, multiplier: Column | str) -> Column:
    """Unit price of a seat: base price times the seat type's multiplier, rounded half up."""
    b = F.col(base) if isinstance(base, str) else base
    m = F.col(multiplier) if isinstance(multiplier, str) else multiplier
    return F.round(b * m, 2).cast("decimal(18,2)")


def remaining_seats(available: Column | str = "available_seats",
                    booked: Column | str = "booked_seats") -> Column:
    """Seats left as the schedule screens show it: available minus booked (null if either is)."""
    a = F.col(available) if isinstance(available, str) else available
    b = F.col(booked) if isinstance(booked, str) else booked
    return (a - b).cast("int")


def ratio_pct(part: Column, whole: Column) -> Column:
    """``part * 100.0 / whole`` as a double, null when either is null or ``whole`` is 0."""
    return F.when(whole.isNotNull() & (whole != 0) & part.isNotNull(),
                  part.cast("double") * F.lit(100.0) / whole.cast("double"))


def sunday_week(d: Column | str) -> Column:
    """Week number with weeks starting on Sunday and 1 January always in week 1.

    ``(day_of_year + w - 2) div 7 + 1`` where ``w`` is the weekday of 1 January
    (Sunday = 1 ... Saturday = 7). ISO ``weekofyear`` differs and is not used.
    """
    c = F.col(d) if isinstance(d, str) else d
    jan1 = F.trunc(c, "year")
    return (F.floor((F.dayofyear(c) + F.dayofweek(jan1) - 2) / 7) + 1).cast("int")


def minute_offset(start: Column | str, at: Column | str) -> Column:
    """Minute boundaries crossed from ``start`` to ``at`` (both cut to the minute first).

    10:00:59 -> 10:01:00 is 1, as a database ``DATEDIFF(MINUTE, ..)`` counts it.
    """
    s = F.col(start) if isinstance(start, str) else start
    a = F.col(at) if isinstance(at, str) else at
    return F.timestamp_diff("MINUTE", F.date_trunc("minute", s), F.date_trunc("minute", a))


def trunc_div(total: Column, count: Column) -> Column:
    """Integer mean truncated toward zero: -7 div 2 is -3 (``avg`` would give -3.5)."""
    return F.when(count != 0, F.call_function("div", total.cast("long"), count.cast("long")))


def qr_payload(ticket_number: Column | str, at_millis: int) -> Column:
    """Payload of a generated ticket QR code: ``CINEMA:TICKET:<number>:<epoch millis>``."""
    n = F.col(ticket_number) if isinstance(ticket_number, str) else ticket_number
    return F.concat(F.lit("CINEMA:TICKET:"), n, F.lit(f":{at_millis}"))


_START_FORMATS = [
    # Accepted start-time texts, all read as UTC.
    (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$", "yyyy-MM-dd'T'HH:mm:ss"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$", "yyyy-MM-dd HH:mm"),
]


def parse_start_time(text: Column | str) -> Column:
    """Parse a requested start time; null for any other shape or an impossible date."""
    c = F.col(text) if isinstance(text, str) else text
    parsed = F.lit(None).cast("timestamp")
    for pattern, fmt in reversed(_START_FORMATS):
        parsed = F.when(c.rlike(pattern), F.try_to_timestamp(c, F.lit(fmt))).otherwise(parsed)
    return parsed


def page_count(total: Column, limit: int) -> Column:
    """Number of pages of ``limit`` rows: ``ceil(total / limit)``."""
    return F.ceil(total.cast("double") / F.lit(float(limit))).cast("long")


def staff_field(name: str) -> Column:
    """A field of the user's staff record (null for users without one)."""
    return F.col("staff").getField(name)


def surrogate_key(*cols: Column | str) -> Column:
    """A positive 60-bit key from the first 15 hex digits of ``md5`` of the natural key.

    Deterministic, so a rerun derives the same key; callers check new keys for clashes.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in cols]
    digest = F.md5(F.concat_ws("\u0001", *parts))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def request_order() -> Column:
    """The order requests apply in: ``(request_ts, request_id)``."""
    return F.struct(F.col("request_ts").alias("ts"), F.col("request_id").alias("id"))
