"""Checks on incoming commands before any bulk change applies them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.exprs import is_blank, is_missing_amount
from marquee.sources.tables import TableSet

#: Required body fields per command, in the order they are reported.
REQUIRED_FIELDS = {
    "BOOK": ["showtime_id", "customer_email", "seat_ids"],
    "PAY": ["booking_id", "payment_method", "paid_amount"],
    "SCHEDULE": ["showtime_id", "movie_id", "branch_id", "room_id", "start_time", "base_price"],
    "CANCEL_BOOKING": ["booking_id"],
    "CONFIRM_TICKET": ["ticket_number"],
    "CANCEL_TICKET": ["ticket_number"],
    "SCAN": ["ticket_number"],
}

AMOUNT_FIELDS = {"paid_amount", "base_price"}
ARRAY_FIELDS = {"seat_ids"}


def field_missing(name: str) -> F.Column:
    """Null, empty string, empty array, or a zero amount (a string of spaces is present)."""
    c = F.col(name)
    if name in AMOUNT_FIELDS:
        return is_missing_amount(c)
    if name in ARRAY_FIELDS:
        return c.isNull() | (F.size(c) == 0)
    return is_blank(c)


def missing_fields(command: F.Column | None = None) -> F.Column:
    """Names of the missing required fields of each request's command, in order."""
    cmd = command if command is not None else F.col("command")
    expr = F.array(F.lit("command"))
    for name in reversed(list(REQUIRED_FIELDS)):
        fields = REQUIRED_FIELDS[name]
        listed = F.array_compact(F.array(*[F.when(field_missing(f), F.lit(f)) for f in fields]))
        expr = F.when(cmd == name, listed).otherwise(expr)
    return F.coalesce(expr, F.array(F.lit("command"))).cast("array<string>")


def validate_requests(t: TableSet, requests: DataFrame | None = None) -> DataFrame:
    """Each distinct request with ``missing_fields`` and ``valid``."""
    r = requests if requests is not None else t.requests
    return r.select(
        "request_id", "command", missing_fields().alias("missing_fields")
    ).select(
        "request_id", "command", (F.size("missing_fields") == 0).alias("valid"), "missing_fields"
    )
