"""Bulk changes driven by the command log: payments, cancellations, confirmations, scans.

Each job takes the requests of one command, applies them as if one by one in
``(request_ts, request_id)`` order to the snapshot, and returns a :class:`ChangeSet`: one
outcome row per request (``accepted`` and the first failed check as ``reason``) plus the
new versions of the tables it touches and the rows it appends.

For these commands the one-by-one rule has a closed form: an entity (booking or ticket)
accepts at most one state change per command kind, so a request is accepted exactly when
it is the earliest eligible request for its entity. The earliest is a ``min`` of the
``(request_ts, request_id)`` struct per key, a plain aggregate that Spark combines
map-side, so a hot booking or ticket never lands whole in one task. The decided requests are
checkpointed, so the tables that follow from them don't decide them again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.exprs import LIVE_TICKET_STATUSES, is_blank, is_missing_amount, qr_payload, request_order, utc
from marquee.operators.keys import with_free_ids
from marquee.operators.sales import expand_seat_inventory
from marquee.sources.tables import SEAT_INVENTORY, TICKET_HISTORY, TableSet, typed


@dataclass
class ChangeSet:
    """Outcomes of a batch of requests and the state it leaves behind.

    ``tables`` holds whole new versions of changed tables; ``appends`` holds rows to add
    to insert-only tables (payments, histories) and, under ``showtime_seats``, the new
    state of every seat-inventory row the batch touched.
    """

    outcomes: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    appends: dict[str, DataFrame] = field(default_factory=dict)


def commands(t: TableSet, name: str) -> DataFrame:
    """Requests of one command, each request once."""
    return t.where("requests", F.col("command") == name)


def earliest(df: DataFrame, key: str, eligible: Column, alias: str = "_first") -> DataFrame:
    """Adds ``alias``: the smallest request order among ``eligible`` rows with the same key."""
    first = (
        df.where(eligible)
        .groupBy(key)
        .agg(F.min(request_order()).alias(alias))
    )
    return df.join(first, key, "left")


def _reason(*checks: tuple[Column, str]) -> Column:
    """The first failed check's name, or null."""
    expr = F.lit(None).cast("string")
    for cond, name in reversed(checks):
        expr = F.when(cond, F.lit(name)).otherwise(expr)
    return expr


def _replace(table: DataFrame, changes: DataFrame, key: str | list[str], new_cols: dict[str, str]) -> DataFrame:
    """``table`` with ``new_cols`` (column -> column of ``changes``) taken from matching rows."""
    keys = [key] if isinstance(key, str) else key
    renamed = changes.select(*keys, *[F.col(src).alias(f"_new_{dst}") for dst, src in new_cols.items()],
                             F.lit(True).alias("_hit"))
    j = table.join(renamed, keys, "left")
    return j.select(*[
        F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in new_cols else F.col(c)
        for c in table.columns
    ])


def holding(tickets: DataFrame) -> DataFrame:
    """The tickets that hold their seat; a cancelled ticket's seat may be another customer's by now."""
    return tickets.where(F.col("status").isin(*LIVE_TICKET_STATUSES))


def seat_rows(tickets: DataFrame, status: str | Column, booking: Column | None,
              locked_until: Column | None) -> DataFrame:
    """New seat-inventory rows for the seats of the given tickets."""
    st = F.lit(status) if isinstance(status, str) else status
    return typed(tickets.select(
        "showtime_id", "seat_id", st.alias("status"),
        (booking if booking is not None else F.lit(None)).alias("booking_id"),
        (locked_until if locked_until is not None else F.lit(None)).alias("locked_until"),
    ), SEAT_INVENTORY).distinct()


def history_rows(df: DataFrame, action: str, old: Column, new: Column) -> DataFrame:
    """Ticket-history rows for accepted requests (one per request)."""
    return typed(df.select(
        "ticket_id", "ticket_number", old.alias("old_status"), new.alias("new_status"),
        F.lit(action).alias("action"), "action_by", F.col("request_ts").alias("action_timestamp"),
        "request_id",
    ), TICKET_HISTORY)


# -- bookings ---------------------------------------------------------------------------


def cancel_bookings(t: TableSet, requests: DataFrame | None = None) -> ChangeSet:
    """Cancel bookings and all their tickets; free their seats. Counters never change.

    Checks: MISSING_FIELDS, BOOKING_NOT_FOUND, ALREADY_CANCELLED (also by an earlier
    request of the batch).
    """
    req = (requests if requests is not None else commands(t, "CANCEL_BOOKING")).select(
        "request_id", "request_ts", "booking_id", "action_by"
    )
    missing = is_blank("booking_id")
    b = t.bookings.select("booking_id", F.col("status").alias("_bstatus"))
    j = req.join(b, "booking_id", "left")
    found = F.col("_bstatus").isNotNull()
    j = earliest(j, "booking_id", ~missing & found & (F.col("_bstatus") != "CANCELLED"))
    accepted = ~missing & found & (request_order() == F.col("_first"))
    counts = t.tickets.groupBy("booking_id").agg(F.count(F.lit(1)).alias("_n"))
    j = j.withColumn("accepted", F.coalesce(accepted, F.lit(False))).join(counts, "booking_id", "left").checkpoint()
    outcomes = j.select(
        "request_id", "accepted",
        _reason((missing, "MISSING_FIELDS"), (~found, "BOOKING_NOT_FOUND"),
                (~F.col("accepted"), "ALREADY_CANCELLED")).alias("reason"),
        "booking_id",
        F.when(F.col("accepted"), F.coalesce("_n", F.lit(0))).cast("int").alias("tickets_cancelled"),
    )
    done = j.where("accepted").select("booking_id", F.col("request_ts"))
    bookings = _replace(t.bookings, done.withColumn("_s", F.lit("CANCELLED")), "booking_id",
                        {"status": "_s", "updated_at": "request_ts"})
    tk = t.tickets.join(done, "booking_id")
    tickets = _replace(t.tickets, tk.select("ticket_id", "request_ts").withColumn("_s", F.lit("CANCELLED")),
                       "ticket_id", {"status": "_s", "updated_at": "request_ts"})
    seats = seat_rows(holding(tk), "AVAILABLE", None, None)
    return ChangeSet(outcomes, {"bookings": bookings, "tickets": tickets}, {"showtime_seats": seats})


def settle_payments(t: TableSet, requests: DataFrame | None = None) -> ChangeSet:
    """Record payments, confirm bookings and all their tickets, book seats, move counters.

    Checks: MISSING_FIELDS, BOOKING_NOT_FOUND, NOT_PENDING (a booking paid earlier in the
    batch is no longer pending), SHOWTIME_NOT_FOUND. The hold deadline and the amount are
    not enforced; they are reported as ``paid_late`` and ``amount_mismatch``.
    """
    req = (requests if requests is not None else commands(t, "PAY")).select(
        "request_id", "request_ts", "booking_id", "payment_method", "paid_amount"
    )
    missing = is_blank("booking_id") | is_blank("payment_method") | is_missing_amount("paid_amount")
    b = t.bookings.select(
        "booking_id", F.col("status").alias("_bstatus"), F.col("showtime_id").alias("_show"),
        "expires_at", F.col("final_amount").alias("_final"), F.col("total_amount").alias("_total"),
    )
    shows = t.showtimes.select(F.col("showtime_id").alias("_show"), F.lit(True).alias("_show_ok"))
    j = req.join(b, "booking_id", "left").join(shows, "_show", "left")
    found = F.col("_bstatus").isNotNull()
    pending = F.col("_bstatus") == "PENDING"
    show_ok = F.coalesce("_show_ok", F.lit(False))
    j = earliest(j, "booking_id", ~missing & found & pending & show_ok)
    is_first = F.coalesce(request_order() == F.col("_first"), F.lit(False))
    counts = t.tickets.groupBy("booking_id").agg(F.count(F.lit(1)).alias("_n"))
    j = j.withColumn("accepted", ~missing & found & pending & show_ok & is_first)
    j = j.withColumn("accepted", F.coalesce("accepted", F.lit(False))).join(counts, "booking_id", "left").checkpoint()
    # Once the first eligible payment is in, the booking is CONFIRMED for everyone after it.
    not_pending = ~pending | F.col("_first").isNotNull() & ~is_first
    outcomes = j.select(
        "request_id", "accepted",
        _reason((missing, "MISSING_FIELDS"), (~found, "BOOKING_NOT_FOUND"),
                (not_pending, "NOT_PENDING"), (~show_ok, "SHOWTIME_NOT_FOUND")).alias("reason"),
        "booking_id",
        F.when(F.col("accepted"), F.col("request_ts") > F.col("expires_at")).alias("paid_late"),
        F.when(F.col("accepted"), F.coalesce(F.col("paid_amount") != F.col("_final"), F.lit(True)))
        .alias("amount_mismatch"),
        F.when(F.col("accepted"), F.coalesce("_n", F.lit(0))).cast("int").alias("ticket_count"),
    )
    done = j.where("accepted").select(
        "request_id", "request_ts", "booking_id", "payment_method", "paid_amount", "_total",
        F.col("_show").alias("showtime_id"), F.coalesce("_n", F.lit(0)).alias("_n"),
    )
    payments = typed(done.select(
        F.concat(F.lit("PAY-"), F.col("request_id")).alias("payment_id"), "booking_id",
        F.col("_total").alias("amount"), F.col("paid_amount").alias("final_amount"),
        "payment_method", F.lit("SUCCESS").alias("payment_status"), "paid_amount",
        F.col("request_ts").alias("paid_at"),
    ), t.payments.schema)
    bookings = _replace(t.bookings, done.withColumn("_s", F.lit("CONFIRMED")), "booking_id",
                        {"status": "_s", "updated_at": "request_ts"})
    tk = t.tickets.join(done.select("booking_id", "request_ts"), "booking_id")
    tickets = _replace(t.tickets, tk.select("ticket_id", "request_ts").withColumn("_s", F.lit("CONFIRMED")),
                       "ticket_id", {"status": "_s", "updated_at": "request_ts"})
    seats = seat_rows(holding(tk), "BOOKED", F.col("booking_id"), None)
    moved = done.groupBy("showtime_id").agg(F.sum("_n").alias("_n"), F.max("request_ts").alias("_ts"))
    s = t.showtimes.join(moved, "showtime_id", "left")
    showtimes = s.select(*[
        (F.col(c) + F.coalesce("_n", F.lit(0))).cast("int").alias(c) if c == "booked_seats"
        else (F.col(c) - F.coalesce("_n", F.lit(0))).cast("int").alias(c) if c == "available_seats"
        else F.coalesce("_ts", F.col(c)).alias(c) if c == "updated_at"
        else F.col(c)
        for c in t.showtimes.columns
    ])
    return ChangeSet(
        outcomes,
        {"bookings": bookings, "tickets": tickets, "showtimes": showtimes},
        {"payments": payments, "showtime_seats": seats},
    )


# -- tickets ----------------------------------------------------------------------------


def _ticket_requests(t: TableSet, command: str, requests: DataFrame | None) -> DataFrame:
    req = (requests if requests is not None else commands(t, command)).select(
        "request_id", "request_ts", "ticket_number", "action_by"
    )
    tk = t.tickets.select(
        "ticket_number", "ticket_id", "booking_id", "showtime_id", "seat_id",
        F.col("status").alias("_tstatus"),
    )
    return req.join(tk, "ticket_number", "left")


def confirm_tickets(t: TableSet, requests: DataFrame | None = None) -> ChangeSet:
    """Confirm reserved tickets; book every seat of the ticket's booking; log MANUAL_CONFIRM.

    Checks: MISSING_FIELDS, NOT_FOUND, INVALID_STATUS (not RESERVED, after earlier
    requests). The booking's own status does not change.
    """
    j = _ticket_requests(t, "CONFIRM_TICKET", requests)
    missing = is_blank("ticket_number")
    found = F.col("ticket_id").isNotNull()
    j = earliest(j, "ticket_number", ~missing & found & (F.col("_tstatus") == "RESERVED"))
    j = j.withColumn("accepted", F.coalesce(~missing & found & (request_order() == F.col("_first")), F.lit(False))).checkpoint()
    outcomes = j.select(
        "request_id", "accepted",
        _reason((missing, "MISSING_FIELDS"), (~found, "NOT_FOUND"),
                (~F.col("accepted"), "INVALID_STATUS")).alias("reason"),
        "ticket_number",
        F.when(F.col("accepted"), F.col("_tstatus")).alias("old_status"),
        F.when(F.col("accepted"), F.lit("CONFIRMED")).alias("new_status"),
    )
    done = j.where("accepted")
    tickets = _replace(t.tickets, done.select("ticket_id", "request_ts").withColumn("_s", F.lit("CONFIRMED")),
                       "ticket_id", {"status": "_s", "updated_at": "request_ts"})
    # Every seat of the booking becomes BOOKED, not only the confirmed ticket's.
    same_booking = t.tickets.join(done.select("booking_id").distinct(), "booking_id")
    seats = seat_rows(holding(same_booking), "BOOKED", F.col("booking_id"), None)
    history = history_rows(done, "MANUAL_CONFIRM", F.col("_tstatus"), F.lit("CONFIRMED"))
    return ChangeSet(outcomes, {"tickets": tickets}, {"ticket_history": history, "showtime_seats": seats})


def cancel_tickets(t: TableSet, requests: DataFrame | None = None) -> ChangeSet:
    """Cancel reserved or confirmed tickets; free that one seat; log MANUAL_CANCEL.

    Checks: MISSING_FIELDS, NOT_FOUND, INVALID_STATUS. Booking status and showtime counters
    do not change.
    """
    j = _ticket_requests(t, "CANCEL_TICKET", requests)
    missing = is_blank("ticket_number")
    found = F.col("ticket_id").isNotNull()
    j = earliest(j, "ticket_number", ~missing & found & F.col("_tstatus").isin("RESERVED", "CONFIRMED"))
    j = j.withColumn("accepted", F.coalesce(~missing & found & (request_order() == F.col("_first")), F.lit(False))).checkpoint()
    outcomes = j.select(
        "request_id", "accepted",
        _reason((missing, "MISSING_FIELDS"), (~found, "NOT_FOUND"),
                (~F.col("accepted"), "INVALID_STATUS")).alias("reason"),
        "ticket_number",
        F.when(F.col("accepted"), F.col("_tstatus")).alias("old_status"),
        F.when(F.col("accepted"), F.lit("CANCELLED")).alias("new_status"),
    )
    done = j.where("accepted")
    tickets = _replace(t.tickets, done.select("ticket_id", "request_ts").withColumn("_s", F.lit("CANCELLED")),
                       "ticket_id", {"status": "_s", "updated_at": "request_ts"})
    seats = seat_rows(done, "AVAILABLE", None, None)
    history = history_rows(done, "MANUAL_CANCEL", F.col("_tstatus"), F.lit("CANCELLED"))
    return ChangeSet(outcomes, {"tickets": tickets}, {"ticket_history": history, "showtime_seats": seats})


GATE_MINUTES = 30


def check_in_tickets(t: TableSet, requests: DataFrame | None = None) -> ChangeSet:
    """Admit confirmed tickets scanned within 30 minutes of show start (both bounds inclusive).

    Checks: NOT_FOUND (exact ticket number; null or empty too), ALREADY_USED (also by an
    earlier scan of the batch), INVALID_STATUS, TOO_EARLY, TOO_LATE. The earliest scan
    inside the window is admitted; later scans of that ticket are ALREADY_USED, earlier
    ones keep their time-window reason.
    """
    j = _ticket_requests(t, "SCAN", requests)
    shows = t.showtimes.select("showtime_id", "start_time", "movie_id", "room_id",
                               F.col("branch_id").alias("_sb"))
    j = j.join(shows, "showtime_id", "left")
    gate = F.expr(f"INTERVAL {GATE_MINUTES} MINUTES")
    early = F.col("request_ts") < F.col("start_time") - gate
    late = F.col("request_ts") > F.col("start_time") + gate
    found = F.col("ticket_id").isNotNull() & ~is_blank("ticket_number")
    confirmed = F.col("_tstatus") == "CONFIRMED"
    in_window = F.coalesce(~early & ~late, F.lit(False))
    j = earliest(j, "ticket_number", found & confirmed & in_window)
    after_admit = F.coalesce(request_order() > F.col("_first"), F.lit(False))
    is_admit = F.coalesce(request_order() == F.col("_first"), F.lit(False))
    j = j.withColumn("accepted", found & confirmed & is_admit)
    j = j.withColumn("accepted", F.coalesce("accepted", F.lit(False))).checkpoint()
    names = (
        j.join(t.movies.select("movie_id", "title"), "movie_id", "left")
        .join(t.rooms.select("room_id", "room_name"), "room_id", "left")
        .join(t.branches.select(F.col("branch_id").alias("_sb"), "branch_name"), "_sb", "left")
    )
    outcomes = names.select(
        "request_id", "accepted",
        _reason((~found, "NOT_FOUND"),
                ((F.col("_tstatus") == "USED") | (confirmed & after_admit), "ALREADY_USED"),
                (~confirmed, "INVALID_STATUS"), (F.coalesce(early, F.lit(False)), "TOO_EARLY"),
                (~F.col("accepted"), "TOO_LATE")).alias("reason"),
        "ticket_number",
        F.when(F.col("accepted"), F.col("title")).alias("title"),
        F.when(F.col("accepted"), F.col("room_name")).alias("room_name"),
        F.when(F.col("accepted"), F.col("branch_name")).alias("branch_name"),
    )
    done = j.where("accepted")
    used = done.select(
        "ticket_id", "request_ts", "action_by", F.lit("USED").alias("_s"), F.lit(True).alias("_c")
    )
    tickets = _replace(t.tickets, used, "ticket_id", {
        "status": "_s", "checked_in": "_c", "checked_in_at": "request_ts",
        "checked_in_by": "action_by", "updated_at": "request_ts",
    })
    scans = done.select(
        "request_id", "ticket_id", "ticket_number", F.lit("CHECK_IN").alias("action"),
        F.col("_tstatus").alias("old_status"), F.lit("USED").alias("new_status"), "action_by",
        F.col("request_ts").alias("action_timestamp"), F.lit(None).alias("device_info"),
        F.lit("").alias("ip_address"), F.lit(None).alias("notes"),
    )
    scans = with_free_ids(scans, "history_id", ["action", "request_id"], t.checkin_history)
    return ChangeSet(outcomes, {"tickets": tickets}, {"checkin_history": typed(scans, t.checkin_history.schema)})


def backfill_qr_payloads(t: TableSet, at_millis: int) -> ChangeSet:
    """Fill null or empty QR payloads with ``CINEMA:TICKET:<number>:<at_millis>``."""
    tk = t.tickets
    fill = is_blank("qr_code_data")
    outcomes = tk.select(
        "ticket_id", "ticket_number",
        F.when(fill, qr_payload("ticket_number", at_millis)).otherwise(F.col("qr_code_data")).alias("qr_code_data"),
        fill.alias("filled"),
    )
    tickets = tk.select(*[
        F.when(fill, qr_payload("ticket_number", at_millis)).otherwise(F.col(c)).alias(c)
        if c == "qr_code_data" else F.col(c)
        for c in tk.columns
    ])
    return ChangeSet(outcomes, {"tickets": tickets})


def scans_outside_window(t: TableSet, requests: DataFrame | None = None) -> DataFrame:
    """Scans refused as too early or too late, and by how many minutes they missed the gate's hours."""
    requests = requests if requests is not None else commands(t, "SCAN")
    refused = check_in_tickets(t, requests).outcomes.where(F.col("reason").isin("TOO_EARLY", "TOO_LATE"))
    shows = t.tickets.select("ticket_number", "showtime_id").join(t.showtimes.select("showtime_id", "start_time"), "showtime_id")
    seconds = F.abs(F.unix_micros("request_ts") - F.unix_micros("start_time")) / 1_000_000 - 60 * GATE_MINUTES
    return (refused.select("request_id", "reason").join(requests.select("request_id", "request_ts", "ticket_number"), "request_id")
            .join(shows, "ticket_number")
            .select("request_id", "ticket_number", "showtime_id", "start_time", "reason",
                    F.floor(seconds / 60 + 0.5).cast("int").alias("minutes_off")))


def release_expired_holds(t: TableSet, as_of: dt.datetime) -> ChangeSet:
    """Cancel pending bookings without a successful payment whose hold ended before ``as_of``.

    All their tickets are cancelled, and the seats that the inventory holds for them go back
    on sale. Showtime counters don't change, as they only count paid seats. Only bookings whose hold
    ended are compared with the cancelled ones; the others are written as they are.
    """
    ended = (F.col("status") == "PENDING") & (F.col("expires_at") < utc(as_of))
    paid = t.payments.where(F.col("payment_status") == "SUCCESS").select("booking_id")
    due = (t.bookings.where(ended)
           .join(paid, "booking_id", "left_anti").select("booking_id", "showtime_id", "expires_at")).checkpoint()
    shows = t.showtimes.join(due.select("showtime_id"), "showtime_id", "left_semi")
    seats = expand_seat_inventory(t, shows, with_lock=False, holders=due.select("booking_id")).checkpoint()
    cancelled = t.tickets.join(due.select("booking_id"), "booking_id", "left_semi")
    outcomes = due
    for rows, name in ((cancelled, "tickets_cancelled"), (seats, "seats_released")):
        outcomes = outcomes.join(rows.groupBy("booking_id").agg(F.count("*").alias(name)), "booking_id", "left")
    outcomes = outcomes.na.fill(0, ["tickets_cancelled", "seats_released"])
    gone = {"status": "_s", "updated_at": "_at"}
    marked = due.select("booking_id").distinct().withColumns({"_s": F.lit("CANCELLED"), "_at": utc(as_of)})
    others = t.bookings.where(~F.coalesce(ended, F.lit(False)))
    return ChangeSet(outcomes, {
        "bookings": others.unionByName(_replace(t.bookings.where(ended), marked, "booking_id", gone)),
        "tickets": _replace(t.tickets, marked, "booking_id", gone),
    }, {"showtime_seats": seat_rows(seats, "AVAILABLE", None, None)})
