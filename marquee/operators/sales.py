"""Seat inventory, sale documents and ticket views.

The seat inventory (one row per showtime and seat of its room) is derived from the live
tickets rather than stored: a seat is BOOKED when a confirmed or used ticket holds it,
RESERVED when only a reserved one does, AVAILABLE otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.exprs import LIVE_TICKET_STATUSES, contains_ci, seat_price
from marquee.sources.tables import TableSet


def seat_holds(t: TableSet, tickets: DataFrame | None = None, with_lock: bool = True) -> DataFrame:
    """Per (showtime_id, seat_id) held by a live ticket: status, booking_id, locked_until.

    The holding ticket is a confirmed or used one if any, else a reserved one; among
    several, the smallest booking_id. The minimum of a (rank, booking_id) struct is a
    plain aggregate, so hot seats are combined map-side. ``with_lock=False`` skips the
    bookings join that only supplies ``locked_until``.
    """
    tk = tickets if tickets is not None else t.tickets
    live = tk.where(F.col("status").isin(*LIVE_TICKET_STATUSES)).select(
        "showtime_id", "seat_id",
        F.struct(
            F.when(F.col("status") == "RESERVED", F.lit(1)).otherwise(F.lit(0)).alias("rank"),
            F.col("booking_id").alias("booking_id"),
        ).alias("h"),
    )
    holds = live.groupBy("showtime_id", "seat_id").agg(F.min("h").alias("h")).select(
        "showtime_id", "seat_id",
        F.when(F.col("h.rank") == 0, F.lit("BOOKED")).otherwise(F.lit("RESERVED")).alias("status"),
        F.col("h.booking_id").alias("booking_id"),
    )
    if not with_lock:
        return holds
    expiry = t.bookings.select("booking_id", F.col("expires_at").alias("_exp"))
    return holds.join(expiry, "booking_id", "left").select(
        "showtime_id", "seat_id", "status", "booking_id",
        F.when(F.col("status") == "RESERVED", F.col("_exp")).alias("locked_until"),
    )


def expand_seat_inventory(t: TableSet, showtimes: DataFrame | None = None, with_lock: bool = True,
                          holders: DataFrame | None = None) -> DataFrame:
    """One row per showtime (any status) and seat of its room, with the sale state.

    Without ``with_lock`` the column ``locked_until`` is left out, and bookings are not read.
    With ``holders`` (booking_id) only the seats held for these bookings are listed.
    """
    s = (showtimes if showtimes is not None else t.showtimes).select("showtime_id", "room_id")
    seats = t.seats.select("seat_id", "room_id")
    holds = seat_holds(t, with_lock=with_lock)
    if holders is not None:  # the few held seats look up their room, instead of every seat its holder
        held = holds.join(holders, "booking_id", "left_semi")
        return held.join(s, "showtime_id").join(seats, ["room_id", "seat_id"]).select(
            "showtime_id", "seat_id", "status", "booking_id", *(["locked_until"] if with_lock else []))
    grid = s.join(seats, "room_id").select("showtime_id", "seat_id")
    return grid.join(holds, ["showtime_id", "seat_id"], "left").select(
        "showtime_id", "seat_id",
        F.coalesce("status", F.lit("AVAILABLE")).alias("status"),
        "booking_id", *(["locked_until"] if with_lock else []),
    )


def write_seat_inventory(t: TableSet, inventory: DataFrame, path: str) -> str:
    """Store an inventory partitioned by UTC show date (a rerun replaces only its dates)."""
    from marquee.sources.sinks import write_partitions

    dated = inventory.join(
        t.showtimes.select("showtime_id", F.to_date("start_time").alias("show_date")), "showtime_id"
    )
    return write_partitions(dated, path, ["show_date"], within=["showtime_id", "seat_id"])


def showtime_seat_map(t: TableSet, keys: DataFrame | None = None,
                      inventory: DataFrame | None = None) -> DataFrame:
    """Seat map of every showtime (or of ``keys.showtime_id``), inactive seats kept."""
    s = t.showtimes
    if keys is not None:
        s = s.join(keys.select("showtime_id"), "showtime_id", "left_semi")
    inv = inventory if inventory is not None else expand_seat_inventory(t, s, with_lock=False)
    seats = t.seats.select(
        "seat_id", "seat_row", "seat_number", "seat_type_id", "type_name", "price_multiplier",
        "color_code", F.col("status").alias("seat_status"),
    )
    return inv.join(seats, "seat_id").select(
        "showtime_id", "seat_id", "seat_row", "seat_number", "seat_type_id", "type_name",
        "price_multiplier", "color_code", "seat_status", "status", "booking_id",
    ).orderBy("showtime_id", "seat_row", "seat_number", "seat_id")


def book_requests(t: TableSet) -> DataFrame:
    """BOOK commands, each request once."""
    return t.where("requests", F.col("command") == "BOOK")


def requested_seats(requests: DataFrame) -> DataFrame:
    """(request_id, showtime_id, seat_id) for each distinct seat id a request names."""
    return requests.select(
        "request_id", "showtime_id",
        F.explode(F.array_distinct(F.col("seat_ids"))).alias("seat_id"),
    ).where(F.col("seat_id").isNotNull())


def unavailable_seats(t: TableSet, requests: DataFrame | None = None) -> DataFrame:
    """Requested seats whose inventory row exists and is not AVAILABLE.

    Checked against the stored state only, not against other requests. Only the requested
    (showtime, seat) pairs are looked up: the showtime's room must hold the seat and a live
    ticket must hold it, so the full inventory is never built.
    """
    req = requested_seats(requests if requests is not None else book_requests(t))
    in_room = (
        req.join(t.showtimes.select("showtime_id", "room_id"), "showtime_id")
        .join(t.seats.select("seat_id", "room_id"), ["seat_id", "room_id"])
    )
    held = t.tickets.where(F.col("status").isin(*LIVE_TICKET_STATUSES)).select(
        "showtime_id", "seat_id"
    )
    return in_room.join(held, ["showtime_id", "seat_id"], "left_semi").select(
        "request_id", "showtime_id", "seat_id"
    )


def booking_quotes(t: TableSet, requests: DataFrame | None = None) -> DataFrame:
    """Price of each booking request over its distinct known seats (any room, any status)."""
    req = requested_seats(requests if requests is not None else book_requests(t))
    priced = (
        req.join(t.showtimes.select("showtime_id", "base_price"), "showtime_id")
        .join(t.seats.select("seat_id", "price_multiplier"), "seat_id")
        .withColumn("unit_price", seat_price("base_price", "price_multiplier"))
    )
    return priced.groupBy("request_id", "showtime_id").agg(
        F.sum("unit_price").cast("decimal(18,2)").alias("total_amount"),
        F.count(F.lit(1)).cast("int").alias("ticket_quantity"),
    )


TICKET_FIELDS = [
    "ticket_id", "ticket_number", "seat_id", "seat_number", "seat_type", "unit_price",
    "final_price", "status",
]


def booking_documents(t: TableSet, keys: DataFrame | None = None) -> DataFrame:
    """One nested document per booking: booking, show, movie, branch, room and its tickets.

    Tickets are gathered per booking (a booking holds at most one room's seats) and sorted
    by ticket_id; a booking without tickets gets an empty array.
    """
    b = t.bookings
    if keys is not None:
        b = b.join(keys.select("booking_id"), "booking_id", "left_semi")
    shows = t.showtimes.select("showtime_id", "movie_id", "branch_id", "room_id", "start_time")
    star = (
        b.drop("branch_id")
        .join(shows, "showtime_id")
        .join(t.movies.select("movie_id", "title"), "movie_id")
        .join(t.branches.select("branch_id", "branch_name"), "branch_id")
        .join(t.rooms.select("room_id", "room_name"), "room_id")
    )
    tickets = t.tickets.groupBy("booking_id").agg(
        F.sort_array(F.collect_list(F.struct(*TICKET_FIELDS))).alias("tickets")
    )
    empty = F.array().cast("array<struct<ticket_id:bigint,ticket_number:string,seat_id:bigint,"
                           "seat_number:string,seat_type:string,unit_price:decimal(18,2),"
                           "final_price:decimal(18,2),status:string>>")
    return star.join(tickets, "booking_id", "left").select(
        "booking_id", "booking_reference", "status", "customer_email", "customer_name",
        "customer_phone", "total_amount", "final_amount", "ticket_quantity", "created_at",
        "expires_at", "showtime_id", "start_time", "title", "branch_name", "room_name",
        F.coalesce("tickets", empty).alias("tickets"),
    )


TICKET_VIEW_COLUMNS = [
    "ticket_id", "ticket_number", "booking_id", "booking_reference", "booking_created_at",
    "showtime_id", "start_time", "title", "branch_name", "room_name", "seat_number",
    "unit_price", "status",
]


def _ticket_star(t: TableSet, tickets: DataFrame) -> DataFrame:
    bookings = t.bookings.select(
        "booking_id", "booking_reference", F.col("created_at").alias("booking_created_at"),
        F.col("customer_email").alias("booking_customer_email"),
        F.col("customer_phone").alias("booking_customer_phone"),
        F.col("customer_name").alias("booking_customer_name"),
    )
    shows = t.showtimes.select(
        "showtime_id", "start_time", "movie_id", F.col("branch_id").alias("show_branch_id"), "room_id"
    )
    return (
        tickets.join(bookings, "booking_id")
        .join(shows, "showtime_id")
        .join(t.movies.select("movie_id", "title"), "movie_id")
        .join(t.branches.select(F.col("branch_id").alias("show_branch_id"), "branch_name"),
              "show_branch_id")
        .join(t.rooms.select("room_id", "room_name"), "room_id")
    )


def customer_tickets(t: TableSet, email: str) -> DataFrame:
    """Tickets whose own e-mail equals ``email`` ignoring case, newest booking first."""
    tk = t.tickets.where(F.lower("customer_email") == F.lower(F.lit(email)))
    return _ticket_star(t, tk).select(*TICKET_VIEW_COLUMNS).orderBy(
        F.col("booking_created_at").desc(), "ticket_id"
    )


def search_tickets(t: TableSet, term: str | None = None, branch_id: str | None = None,
                   showtime_id: str | None = None, status: str | None = None) -> DataFrame:
    """Tickets whose number, or booking reference, e-mail, phone or name contains ``term``.

    Equality filters reach the tickets scan; the text match needs the booking columns, so
    it runs after the bookings join.
    """
    tk = t.tickets
    if branch_id is not None:
        tk = tk.where(F.col("branch_id") == branch_id)
    if showtime_id is not None:
        tk = tk.where(F.col("showtime_id") == showtime_id)
    if status is not None:
        tk = tk.where(F.col("status") == status)
    star = _ticket_star(t, tk)
    if term:
        star = star.where(
            contains_ci("ticket_number", term) | contains_ci("booking_reference", term)
            | contains_ci("booking_customer_email", term)
            | contains_ci("booking_customer_phone", term)
            | contains_ci("booking_customer_name", term)
        )
    return star.select(*TICKET_VIEW_COLUMNS).orderBy(F.col("start_time").desc(), "ticket_id")


def ticket_lookup(t: TableSet, keys: DataFrame | None = None) -> DataFrame:
    """Every ticket (or ``keys.ticket_number``) with booking, show, place and seat position."""
    tk = t.tickets
    if keys is not None:
        tk = tk.join(keys.select("ticket_number"), "ticket_number", "left_semi")
    seats = t.seats.select("seat_id", "seat_row", F.col("seat_number").alias("seat_no"))
    return _ticket_star(t, tk).join(seats, "seat_id").select(
        "ticket_id", "ticket_number", "status", "seat_number", "unit_price", "customer_email",
        "customer_name", "booking_id", "booking_reference", "booking_customer_name",
        "booking_customer_email", "showtime_id", "start_time", "title", "branch_name",
        "room_name", "seat_row", "seat_no",
    )


def payment_details(t: TableSet, keys: DataFrame | None = None) -> DataFrame:
    """Every payment (any status) with its booking's reference, customer name and total."""
    p = t.payments
    if keys is not None:
        p = p.join(keys.select("booking_id"), "booking_id", "left_semi")
    b = t.bookings.select("booking_id", "booking_reference", "customer_name", "total_amount")
    return p.join(b, "booking_id").select(
        "payment_id", "booking_id", "amount", "final_amount", "payment_method",
        "payment_status", "paid_amount", "paid_at", "booking_reference", "customer_name",
        "total_amount",
    )
