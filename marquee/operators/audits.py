"""Consistency audits over the stored state. An empty result means the invariant holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.exprs import LIVE_TICKET_STATUSES
from marquee.sources.tables import TableSet


def _differs(a, b):
    """True when the values differ or either is null."""
    return F.coalesce(a != b, F.lit(True))


def booking_reconciliation(t: TableSet) -> DataFrame:
    """Bookings whose stored ticket count or total disagrees with their tickets."""
    per_booking = t.tickets.groupBy("booking_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("unit_price").alias("s")
    )
    j = t.bookings.select("booking_id", "ticket_quantity", "total_amount").join(
        per_booking, "booking_id", "left"
    ).select(
        "booking_id", "ticket_quantity",
        F.coalesce("n", F.lit(0)).cast("long").alias("ticket_count"),
        "total_amount",
        F.coalesce("s", F.lit(0)).cast("decimal(18,2)").alias("ticket_total"),
    )
    return j.where(
        _differs(F.col("ticket_quantity"), F.col("ticket_count"))
        | _differs(F.col("total_amount"), F.col("ticket_total"))
    )


def showtime_counter_audit(t: TableSet) -> DataFrame:
    """Showtimes whose seat counters disagree with paid tickets and room capacity."""
    paid = (
        t.tickets.where(F.col("status").isin("CONFIRMED", "USED"))
        .groupBy("showtime_id")
        .agg(F.count(F.lit(1)).alias("paid"))
    )
    rooms = t.rooms.select("room_id", F.col("total_seats").alias("room_total_seats"))
    j = (
        t.showtimes.select("showtime_id", "room_id", "booked_seats", "available_seats")
        .join(rooms, "room_id")
        .join(paid, "showtime_id", "left")
        .select(
            "showtime_id", "booked_seats", "available_seats",
            F.coalesce("paid", F.lit(0)).cast("long").alias("paid_tickets"),
            "room_total_seats",
        )
    )
    return j.where(
        _differs(F.col("booked_seats"), F.col("paid_tickets"))
        | _differs(F.col("available_seats") + F.col("paid_tickets"), F.col("room_total_seats"))
    )


def payment_anomalies(t: TableSet) -> DataFrame:
    """Successful payments made late, for a different amount, or twice for one booking."""
    ok = t.payments.where(F.col("payment_status") == "SUCCESS")
    twice = ok.groupBy("booking_id").agg(F.count(F.lit(1)).alias("n_success")).where("n_success > 1")
    j = ok.join(t.bookings.select("booking_id", "expires_at"), "booking_id").join(twice, "booking_id", "left").select(
        "payment_id", "booking_id",
        F.coalesce(F.col("paid_at") > F.col("expires_at"), F.lit(False)).alias("paid_late"),
        _differs(F.col("paid_amount"), F.col("final_amount")).alias("amount_mismatch"),
        F.col("n_success").isNotNull().alias("duplicate_success"),
    )
    return j.where(F.col("paid_late") | F.col("amount_mismatch") | F.col("duplicate_success"))


def seat_double_sales(t: TableSet) -> DataFrame:
    """(showtime, seat) pairs held by two or more live tickets.

    Live tickets are first counted per seat (a partial aggregate: one small row per seat
    and task crosses the shuffle); ticket ids are gathered only for the seats that fail.
    """
    live = t.tickets.where(F.col("status").isin(*LIVE_TICKET_STATUSES)).select(
        "showtime_id", "seat_id", "ticket_id"
    )
    doubled = (
        live.groupBy("showtime_id", "seat_id")
        .agg(F.count(F.lit(1)).alias("live_tickets"))
        .where(F.col("live_tickets") >= 2)
    )
    ids = live.join(doubled.select("showtime_id", "seat_id"), ["showtime_id", "seat_id"], "left_semi") \
        .groupBy("showtime_id", "seat_id").agg(F.sort_array(F.collect_list("ticket_id")).alias("ticket_ids"))
    return doubled.join(ids, ["showtime_id", "seat_id"]).select(
        "showtime_id", "seat_id", "live_tickets", "ticket_ids"
    )


def showtime_occupancy(t: TableSet) -> DataFrame:
    """Per showtime: seats in its room, seats paid (confirmed or used), seats on hold, occupancy.

    Computed from the tickets and the room's actual seats, not from the stored counters,
    which may be stale. occupancy_pct = paid * 100 / seats, null for a room without seats.
    """
    from marquee.operators.sales import seat_holds

    in_room = (
        seat_holds(t, with_lock=False)
        .join(t.showtimes.select("showtime_id", "room_id"), "showtime_id")
        .join(t.seats.select("seat_id", "room_id"), ["seat_id", "room_id"])
    )
    holds = in_room.groupBy("showtime_id").agg(
        F.count_if(F.col("status") == "BOOKED").alias("paid_seats"),
        F.count_if(F.col("status") == "RESERVED").alias("held_seats"),
    )
    capacity = t.seats.groupBy("room_id").agg(F.count(F.lit(1)).alias("room_seats"))
    return (
        t.showtimes.select("showtime_id", "movie_id", "branch_id", "room_id", "start_time")
        .join(capacity, "room_id", "left")
        .join(holds, "showtime_id", "left")
        .select(
            "showtime_id", "movie_id", "branch_id", "start_time",
            F.coalesce("room_seats", F.lit(0)).cast("long").alias("room_seats"),
            F.coalesce("paid_seats", F.lit(0)).cast("long").alias("paid_seats"),
            F.coalesce("held_seats", F.lit(0)).cast("long").alias("held_seats"),
            F.when(F.col("room_seats") > 0,
                   F.round(F.coalesce("paid_seats", F.lit(0)) * 100.0 / F.col("room_seats"), 2)
                   ).alias("occupancy_pct"),
        )
    )


#: Every link between tables: child table, its column, parent table and the parent's key.
LINKS = (
    ("rooms", "branch_id", "branches", "branch_id"), ("seats", "room_id", "rooms", "room_id"),
    ("movies", "genre_id", "genres", "genre_id"), ("showtimes", "movie_id", "movies", "movie_id"),
    ("showtimes", "branch_id", "branches", "branch_id"), ("showtimes", "room_id", "rooms", "room_id"),
    ("bookings", "showtime_id", "showtimes", "showtime_id"), ("bookings", "branch_id", "branches", "branch_id"),
    ("tickets", "booking_id", "bookings", "booking_id"), ("tickets", "showtime_id", "showtimes", "showtime_id"),
    ("tickets", "branch_id", "branches", "branch_id"), ("tickets", "seat_id", "seats", "seat_id"),
    ("payments", "booking_id", "bookings", "booking_id"), ("checkin_history", "ticket_id", "tickets", "ticket_id"),
    ("users", "staff.branch_id", "branches", "branch_id"), ("branches", "manager_id", "users", "staff.staff_id"),
)


def orphan_references(t: TableSet) -> DataFrame:
    """Per link between tables, the rows whose parent doesn't exist.

    The links of the child and the keys of the parent are grouped together, so no table is
    held in memory for a join, and a key with very many rows is one row per task there.
    """
    out = None
    for child, column, parent, key in LINKS:
        links = t[child].select(F.col(column).alias("key"), F.lit(1).alias("n"))
        known = t[parent].select(F.col(key).alias("key"), F.lit(None).cast("int").alias("n"))
        keys = links.unionByName(known).where("key is not null").groupBy("key").agg(
            F.count("n").alias("n"), F.bool_or(F.col("n").isNull()).alias("known"))
        orphan = ~F.col("known")
        counts = keys.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("linked_rows"),
            F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).alias("orphan_rows"),
            F.count_if(orphan).alias("missing_keys"),
        ).select(F.lit(child).alias("table_name"), F.lit(column).alias("column_name"), "linked_rows", "orphan_rows", "missing_keys")
        out = counts if out is None else out.unionByName(counts)
    return out


def refunds_due(t: TableSet) -> DataFrame:
    """Money to give back per booking: booking_id, customer_email, reason, refund_amount.

    CANCELLED gives back all successful payments of a cancelled booking, PAID_TWICE all but the
    first of any other. Payments are summed per booking before the join, and the first one is a
    minimum, so a booking with very many payments is no hot key.
    """
    money = F.coalesce("paid_amount", F.lit(0))
    paid = t.payments.where(F.col("payment_status") == "SUCCESS").groupBy("booking_id").agg(
        F.sum(money).alias("_all"), F.min(F.struct("paid_at", "payment_id", money.alias("amount"))).alias("_first"))
    cancelled = F.coalesce(F.col("status") == "CANCELLED", F.lit(False))
    due = F.when(cancelled, F.col("_all")).otherwise(F.col("_all") - F.col("_first.amount")).cast("decimal(18,2)")
    return (t.bookings.select("booking_id", "customer_email", "status").join(paid, "booking_id")
            .select("booking_id", "customer_email", F.when(cancelled, "CANCELLED").otherwise("PAID_TWICE").alias("reason"),
                    due.alias("refund_amount")).where("refund_amount != 0"))
