"""The whole command log applied in event order: schedule, book, pay, cancel, confirm, scan.

A mixed log can't be split by command: a payment confirms tickets that a later scan admits, and
a cancellation frees seats for a later booking. Still, nobody has to walk through it:

1. SCHEDULE requests compete only with each other. A new showtime exists from its request on.
2. A booking is paid and cancelled at most once, by the earliest request that may do so. A
   ticket changes at most twice between these moments: reserved, confirmed, then used or
   cancelled. All of this is the same whichever seats others get, so it follows from minima per
   booking and per ticket, also for bookings that the log itself asks for.
3. So it is known in advance when each ticket would hold its seat. Only which BOOK requests
   succeed is left open, and :func:`~marquee.operators.booking.decide_seats` settles that on the
   timelines of the seats.

No step gathers the commands of a showtime, booking or ticket in one place, so any of them may
hold a third of the log. Rules and refusal reasons are those of the single-command jobs.
New ids follow the booking job: booking ``BK-<request_id>``, ticket ``TICKET-<request_id>-<seat_id>``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.exprs import (
    LIVE_TICKET_STATUSES,
    is_blank,
    is_missing_amount,
    request_order,
    seat_price,
)
from marquee.operators.booking import HOLD_MINUTES, decide_seats
from marquee.operators.changes import GATE_MINUTES, ChangeSet, _reason
from marquee.operators.keys import with_free_ids
from marquee.operators.scheduling import schedule_showtimes
from marquee.sources.tables import SEAT_INVENTORY, TICKET_HISTORY, TableSet, typed

ON_BOOKINGS = ("PAY", "CANCEL_BOOKING")
ON_TICKETS = ("CONFIRM_TICKET", "CANCEL_TICKET", "SCAN")
NO_TIME = "struct<ts:timestamp,id:string>"


class _Decided(NamedTuple):
    """What the log does: accepted requests with all their columns, per kind of thing they change."""

    books: DataFrame
    bookings: DataFrame
    tickets: DataFrame


def _before(a: Column, b: Column) -> Column:
    """``a`` is known and comes before ``b``."""
    return F.coalesce(a < b, F.lit(False))


def _named(column: str) -> Column:
    """A key, or null where it is blank."""
    return F.when(~is_blank(column), F.col(column))


def _judge_books(t: TableSet, log: DataFrame, shows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """BOOK requests with the first failed check that needs no other request, and the seats they want."""
    books = (log.where("command = 'BOOK'")
             .select("request_id", "request_ts", "ord", _named("showtime_id").alias("showtime_id"), "customer_email",
                     "customer_phone", "customer_name", F.array_distinct("seat_ids").alias("seats"))
             .join(shows.select("showtime_id", "room_id", "branch_id", "base_price", "exists_from"), "showtime_id", "left"))
    wanted = books.select("request_id", "ord", "showtime_id", "room_id", F.explode("seats").alias("seat_id"))
    seats = t.seats.select("seat_id", "room_id", F.lit(True).alias("_known"))
    unknown = (wanted.join(seats, ["seat_id", "room_id"], "left").where("_known is null")
               .select("request_id", F.lit(True).alias("_unknown")).distinct())
    missing = is_blank("showtime_id") | is_blank("customer_email") | F.col("seats").isNull() | (F.size("seats") == 0)
    books = books.join(unknown, "request_id", "left").withColumn("reason", _reason(
        (missing, "MISSING_FIELDS"),
        (F.col("room_id").isNull() | _before(F.col("ord"), F.col("exists_from")), "SHOWTIME_NOT_FOUND"),
        (F.coalesce("_unknown", F.lit(False)), "INVALID_SEATS"))).drop("_unknown", "exists_from").checkpoint()
    wanted = books.where("reason is null").select("request_id", "ord", "showtime_id", F.explode("seats").alias("seat_id"))
    return books, wanted


def _judge_bookings(t: TableSet, log: DataFrame, shows: DataFrame, books: DataFrame) -> tuple[DataFrame, DataFrame]:
    """PAY and CANCEL_BOOKING requests with their reason, and when each booking is paid and cancelled.

    ``asked`` is the BOOK request that creates the booking, if the log does. Its other requests
    are judged as if it succeeds.
    """
    asked = books.where("reason is null").select(
        F.concat(F.lit("BK-"), "request_id").alias("booking_id"), "showtime_id", F.lit("PENDING").alias("status"),
        F.col("ord").alias("born"), F.col("request_id").alias("asked"))
    stored = t.bookings.select("booking_id", "showtime_id", "status", F.lit(None).cast(NO_TIME).alias("born"),
                               F.lit(None).cast("string").alias("asked"))
    known = stored.unionByName(asked).join(shows.select("showtime_id", F.lit(True).alias("shown")), "showtime_id", "left")
    requests = log.where(F.col("command").isin(*ON_BOOKINGS)).select(
        "request_id", "request_ts", "ord", "command", "booking_id", "payment_method", "paid_amount")
    is_pay = F.col("command") == "PAY"
    missing = is_blank("booking_id") | is_pay & (is_blank("payment_method") | is_missing_amount("paid_amount"))
    found = F.col("status").isNotNull() & (F.col("born").isNull() | (F.col("born") < F.col("ord")))
    j = requests.join(known, "booking_id", "left").withColumn("_able", ~missing & found)
    cancels = F.col("_able") & ~is_pay & (F.col("status") != "CANCELLED")
    pays = F.col("_able") & is_pay & (F.col("status") == "PENDING") & F.col("shown")
    moments = (j.groupBy("booking_id").agg(F.min(F.when(cancels, F.col("ord"))).alias("cancelled"),
                                           F.min(F.when(pays, F.col("ord"))).alias("paid"))
               .withColumn("paid", F.when(~_before(F.col("cancelled"), F.col("paid")), F.col("paid")))
               .where("paid is not null or cancelled is not null").checkpoint())
    gone = (F.col("status") == "CANCELLED") | _before(F.col("cancelled"), F.col("ord"))
    taken = (F.col("status") != "PENDING") | gone | _before(F.col("paid"), F.col("ord"))
    judged = j.join(moments, "booking_id", "left").withColumn("reason", _reason(
        (missing, "MISSING_FIELDS"), (~found, "BOOKING_NOT_FOUND"), (is_pay & taken, "NOT_PENDING"),
        (is_pay & F.col("shown").isNull(), "SHOWTIME_NOT_FOUND"), (~is_pay & gone, "ALREADY_CANCELLED")))
    return judged.select(*requests.columns, "showtime_id", "asked", "reason"), moments


def _touched_tickets(t: TableSet, log: DataFrame, wanted: DataFrame, moments: DataFrame) -> DataFrame:
    """Tickets that the log may change, stored and new ones, with the moments of their bookings."""
    stored = t.tickets.select("ticket_number", "ticket_id", "booking_id", "showtime_id", "seat_id", "status",
                              F.lit(None).cast(NO_TIME).alias("born"), F.lit(None).cast("string").alias("asked"))
    named = log.where(F.col("command").isin(*ON_TICKETS)).select(_named("ticket_number").alias("ticket_number")).distinct()
    own = stored.join(named, "ticket_number", "left_semi")
    # A confirmed ticket books all seats of its booking, so the booking's other tickets count too.
    bookings = moments.select("booking_id").unionByName(own.select("booking_id")).distinct()
    ours = own.where("booking_id is null").unionByName(stored.join(bookings, "booking_id", "left_semi").select(stored.columns))
    new = wanted.select(
        F.concat(F.lit("TICKET-"), "request_id", F.lit("-"), "seat_id").alias("ticket_number"),
        F.lit(None).cast("long").alias("ticket_id"), F.concat(F.lit("BK-"), "request_id").alias("booking_id"), "showtime_id", "seat_id",
        F.lit("RESERVED").alias("status"), F.col("ord").alias("born"), F.col("request_id").alias("asked"))
    return ours.unionByName(new).join(moments, "booking_id", "left").checkpoint()


def _judge_tickets(log: DataFrame, shows: DataFrame, lines: DataFrame) -> DataFrame:
    """Ticket commands with their reason, the ticket's status before, and the phase they fall in.

    A ticket's phases are 0 before its booking is paid, 1 after that and 2 once it is cancelled.
    Each begins with a known status, from which two moves at most are possible.
    """
    requests = log.where(F.col("command").isin(*ON_TICKETS)).select(
        "request_id", "request_ts", "ord", "command", "ticket_number", "action_by")
    command, order = F.col("command"), F.col("ord")
    j = (requests.join(lines, "ticket_number", "left")
         .join(shows.select("showtime_id", "start_time"), "showtime_id", "left"))
    found = ~is_blank("ticket_number") & F.col("status").isNotNull() & (F.col("born").isNull() | (F.col("born") < order))
    gate = F.make_interval(mins=F.lit(GATE_MINUTES))
    j = (j.withColumn("found", F.coalesce(found, F.lit(False)))
         .withColumn("early", F.coalesce(F.col("request_ts") < F.col("start_time") - gate, F.lit(False)))
         .withColumn("late", F.coalesce(F.col("request_ts") > F.col("start_time") + gate, F.lit(False)))
         .withColumn("phase", F.when(_before(F.col("cancelled"), order), 2).when(_before(F.col("paid"), order), 1).otherwise(0))
         .withColumn("begins", F.when(F.col("phase") == 2, "CANCELLED").when(F.col("phase") == 1, "CONFIRMED")
                     .otherwise(F.col("status"))).checkpoint())
    key, move = ["ticket_number", "phase"], F.struct("ord", "command")
    first = j.where("found and begins = 'RESERVED' and command != 'SCAN'").groupBy(*key).agg(F.min(move).alias("first"))
    j = j.join(first, key, "left")
    confirmed = (F.col("begins") == "CONFIRMED") | (F.col("first.command") == "CONFIRM_TICKET") & (F.col("first.ord") < order)
    ends = (command == "CANCEL_TICKET") | (command == "SCAN") & ~F.col("early") & ~F.col("late")
    last = j.where(F.col("found") & confirmed & ends).groupBy(*key).agg(F.min(move).alias("last"))
    status = (F.when(_before(F.col("last.ord"), order), F.when(F.col("last.command") == "SCAN", "USED").otherwise("CANCELLED"))
              .when(_before(F.col("first.ord"), order),
                    F.when(F.col("first.command") == "CONFIRM_TICKET", "CONFIRMED").otherwise("CANCELLED"))
              .otherwise(F.col("begins")))
    scan = command == "SCAN"
    return j.join(last, key, "left").withColumn("old_status", status).withColumn("reason", _reason(
        (is_blank("ticket_number") & ~scan, "MISSING_FIELDS"), (~F.col("found"), "NOT_FOUND"),
        ((command == "CONFIRM_TICKET") & (F.col("old_status") != "RESERVED"), "INVALID_STATUS"),
        ((command == "CANCEL_TICKET") & ~F.col("old_status").isin("RESERVED", "CONFIRMED"), "INVALID_STATUS"),
        (scan & (F.col("old_status") == "USED"), "ALREADY_USED"),
        (scan & (F.col("old_status") != "CONFIRMED"), "INVALID_STATUS"),
        (scan & F.col("early"), "TOO_EARLY"), (scan & F.col("late"), "TOO_LATE"))).select(
        *requests.columns, "booking_id", "asked", "phase", "old_status", "reason").checkpoint()


def _holds(lines: DataFrame, on_tickets: DataFrame) -> DataFrame:
    """When each ticket holds its seat: ``starts`` and ``ends`` (null: always, and for good).

    A payment confirms all tickets of its booking, cancelled ones included, so a ticket may
    hold its seat twice. ``freed`` tells holds that end with a free seat from those that a payment renews.
    """
    freed = on_tickets.where("reason is null and command = 'CANCEL_TICKET'").groupBy("ticket_number").agg(
        F.min(F.when(F.col("phase") == 0, F.col("ord"))).alias("_unpaid"),
        F.min(F.when(F.col("phase") == 1, F.col("ord"))).alias("_paid"))
    first = F.struct(F.col("born").alias("starts"), F.coalesce("_unpaid", "paid", "cancelled").alias("ends"),
                     (F.col("_unpaid").isNotNull() | F.col("paid").isNull()).alias("freed"))
    second = F.struct(F.col("paid").alias("starts"), F.coalesce("_paid", "cancelled").alias("ends"), F.lit(True).alias("freed"))
    both = F.array_compact(F.array(F.when(F.col("status").isin(*LIVE_TICKET_STATUSES), first),
                                   F.when(F.col("paid").isNotNull(), second)))
    return lines.join(freed, "ticket_number", "left").select(
        "ticket_number", "booking_id", "showtime_id", "seat_id", "asked", F.explode(both).alias("hold")).select("*", "hold.*").drop("hold")


def _decide_books(t: TableSet, wanted: DataFrame, lines: DataFrame, holds: DataFrame) -> DataFrame:
    """request_id of the BOOK requests that get all their seats."""
    place = ["showtime_id", "seat_id"]
    untouched = (t.tickets.where(F.col("status").isin(*LIVE_TICKET_STATUSES)).select("ticket_number", *place)
                 .join(wanted.select(*place).distinct(), place, "left_semi")
                 .join(lines.select("ticket_number"), "ticket_number", "left_anti")
                 .select(*place, F.lit(None).cast(NO_TIME).alias("starts"), F.lit(None).cast(NO_TIME).alias("ends")))
    stored = untouched.unionByName(holds.where("asked is null").select(*place, "starts", "ends"))
    held = (F.col("starts").isNull() | (F.col("starts") < F.col("ord"))) & (F.col("ends").isNull() | (F.col("ord") < F.col("ends")))
    blocked = wanted.join(stored, place).where(held).select("request_id").distinct()
    own = holds.where("asked is not null").groupBy(F.col("asked").alias("request_id"), *place).agg(
        F.collect_list(F.struct("starts", "ends")).alias("holds"))  # two at most
    return decide_seats(wanted.join(blocked, "request_id", "left_anti").join(own, ["request_id", *place]))


def apply_request_log(t: TableSet) -> ChangeSet:
    """Apply every command of the log in event order; return outcomes and the new tables.

    Outcomes are request_id, command, accepted and reason (the first failed check). New versions
    of showtimes, bookings and tickets are returned, and rows to append to payments,
    ticket_history, checkin_history and showtime_seats (the last state of each seat that changed).
    """
    sched = schedule_showtimes(t)
    scheduled = sched.outcomes.select("request_id", F.lit("SCHEDULE").alias("command"), "accepted", "reason").checkpoint()
    created = (t.where("requests", F.col("command") == "SCHEDULE").join(scheduled.where("accepted"), "request_id", "left_semi")
               .select("showtime_id", request_order().alias("exists_from")))
    shows = (sched.tables["showtimes"].select("showtime_id", "room_id", "branch_id", "base_price", "start_time")
             .join(created, "showtime_id", "left"))
    log = (t.where("requests", F.coalesce("command", F.lit("")) != "SCHEDULE").withColumn("ord", request_order()).checkpoint())

    books, wanted = _judge_books(t, log, shows)
    on_bookings, moments = _judge_bookings(t, log, shows, books)
    lines = _touched_tickets(t, log, wanted, moments)
    on_tickets = _judge_tickets(log, shows, lines)
    holds = _holds(lines, on_tickets).checkpoint()
    won = _decide_books(t, wanted, lines, holds).withColumn("_won", F.lit(True)).checkpoint()

    books = books.join(won, "request_id", "left").withColumn(
        "reason", F.coalesce("reason", F.when(F.col("_won").isNull(), "SEATS_UNAVAILABLE"))).drop("_won")

    def settled(judged: DataFrame, absent: str) -> DataFrame:
        """What was asked of a booking that never came about was asked of nothing."""
        lost = F.col("asked").isNotNull() & F.col("_won").isNull() & ~F.col("reason").eqNullSafe("MISSING_FIELDS")
        return judged.join(won.withColumnRenamed("request_id", "asked"), "asked", "left").withColumn(
            "reason", F.when(lost, absent).otherwise(F.col("reason"))).drop("_won")

    on_bookings, on_tickets = settled(on_bookings, "BOOKING_NOT_FOUND"), settled(on_tickets, "NOT_FOUND")
    verdicts = [df.select("request_id", "command", F.col("reason").isNull().alias("accepted"), "reason")
                for df in (books.withColumn("command", F.lit("BOOK")), on_bookings, on_tickets)]
    unknown = log.where(~F.coalesce(F.col("command").isin("BOOK", *ON_BOOKINGS, *ON_TICKETS), F.lit(False))).select(
        "request_id", "command", F.lit(False).alias("accepted"), F.lit("UNKNOWN_COMMAND").alias("reason"))
    outcomes = scheduled.unionByName(verdicts[0]).unionByName(verdicts[1]).unionByName(verdicts[2]).unionByName(unknown)

    done = _Decided(*(df.where("reason is null").drop("reason").checkpoint() for df in (books, on_bookings, on_tickets)))
    holds = holds.join(won.select(F.col("request_id").alias("asked"), "_won"), "asked", "left").where("asked is null or _won")
    tables, appends = _new_tables(t, sched.tables["showtimes"], done, lines)
    return ChangeSet(outcomes, tables, appends | {"showtime_seats": _seat_states(done, holds, tables["bookings"])})


def _seat_states(done: _Decided, holds: DataFrame, bookings: DataFrame) -> DataFrame:
    """The last state of every seat that the log reserves, books or frees."""
    seat = ["showtime_id", "seat_id"]
    reserved = holds.where("asked is not null").groupBy(*seat, "booking_id").agg(F.min("starts").alias("at")).select(
        *seat, "at", F.lit("RESERVED").alias("status"), "booking_id")
    freed = holds.where("ends is not null and freed").select(
        *seat, F.col("ends").alias("at"), F.lit("AVAILABLE").alias("status"), F.lit(None).cast("string").alias("booking_id"))
    books = done.bookings.where("command = 'PAY'").select("booking_id", F.col("ord").alias("at")).unionByName(
        done.tickets.where("command = 'CONFIRM_TICKET'").select("booking_id", F.col("ord").alias("at")))
    booked = (holds.join(books, "booking_id")
              .where((F.col("starts").isNull() | (F.col("starts") < F.col("at"))) & (F.col("ends").isNull() | (F.col("at") <= F.col("ends"))))
              .select(*seat, "at", F.lit("BOOKED").alias("status"), "booking_id"))
    last = reserved.unionByName(freed).unionByName(booked).groupBy(*seat).agg(
        F.max(F.struct("at", "status", "booking_id")).alias("last"))
    expiry = bookings.select("booking_id", "expires_at")
    return typed(last.select(*seat, "last.status", "last.booking_id").join(expiry, "booking_id", "left").withColumn(
        "locked_until", F.when(F.col("status") == "RESERVED", F.col("expires_at"))), SEAT_INVENTORY)


def _new_rows(t: TableSet, books: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bookings and tickets that accepted BOOK requests create."""
    lines = (books.select("request_id", "request_ts", "showtime_id", "branch_id", "base_price", "customer_email",
                          "customer_name", F.explode("seats").alias("seat_id"))
             .join(t.seats.select("seat_id", "seat_row", "seat_number", "seat_type_id", "price_multiplier"), "seat_id")
             .withColumn("unit_price", seat_price("base_price", "price_multiplier"))
             .withColumn("booking_id", F.concat(F.lit("BK-"), "request_id")))
    reference = F.concat(F.lit("CINE-"), "request_id")
    tickets = lines.select(
        F.concat(F.lit("TICKET-"), "request_id", F.lit("-"), "seat_id").alias("ticket_number"), "booking_id", "showtime_id",
        "branch_id", "seat_id", F.concat("seat_row", "seat_number").alias("seat_number"), F.col("seat_type_id").alias("seat_type"),
        "unit_price", F.col("unit_price").alias("final_price"), "customer_email", "customer_name",
        F.concat(F.lit("QR-"), reference, F.lit("-"), "seat_id").alias("qr_code_data"), F.lit("RESERVED").alias("status"),
        F.lit(False).alias("checked_in"), F.lit(None).alias("checked_in_at"), F.lit(None).alias("checked_in_by"),
        F.col("request_ts").alias("created_at"), F.lit(None).alias("updated_at"))
    tickets = with_free_ids(tickets.withColumn("_kind", F.lit("TICKET")), "ticket_id", ["_kind", "ticket_number"], t.tickets)
    prices = lines.groupBy("request_id", "booking_id").agg(
        F.sum("unit_price").alias("total_amount"), F.count("*").alias("ticket_quantity"))
    bookings = books.join(prices, "request_id").select(
        "booking_id", "showtime_id", "branch_id", "customer_email", "customer_phone", "customer_name", "total_amount",
        F.col("total_amount").alias("final_amount"), "ticket_quantity", reference.alias("booking_reference"),
        F.lit("PENDING").alias("status"), (F.col("request_ts") + F.make_interval(mins=F.lit(HOLD_MINUTES))).alias("expires_at"),
        F.col("request_ts").alias("created_at"), F.lit(None).alias("updated_at"))
    return typed(bookings, t.bookings.schema), typed(tickets, t.tickets.schema)


def _changed(table: DataFrame, **new: Column) -> DataFrame:
    """``table``'s columns, some of them replaced where their new value isn't null."""
    return table.select([F.coalesce(new[c], F.col(c)).alias(c) if c in new else F.col(c)
                         for c in table.columns if not c.startswith("_")])


def _new_tables(t: TableSet, showtimes: DataFrame, done: _Decided,
                lines: DataFrame) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """New versions of showtimes, bookings and tickets, and rows for payments and both histories."""
    new_bookings, new_tickets = _new_rows(t, done.books)
    # Every ticket that a command names or whose booking is paid, so nobody looks for them among all tickets.
    keys = ["ticket_number", "ticket_id", "booking_id"]
    touched = lines.where("asked is null").select(*keys).unionByName(new_tickets.select(*keys))
    status = F.when(F.col("command") == "PAY", "CONFIRMED").otherwise("CANCELLED").alias("status")
    at_bookings = done.bookings.groupBy("booking_id").agg(F.max(F.struct("ord", status)).alias("_by_booking"))
    status = (F.when(F.col("command") == "SCAN", "USED").when(F.col("command") == "CONFIRM_TICKET", "CONFIRMED")
              .otherwise("CANCELLED"))
    moves = done.tickets.withColumn("new_status", status)
    at_tickets = moves.groupBy("ticket_number").agg(
        F.max(F.struct("ord", F.col("new_status").alias("status"))).alias("_by_ticket"),
        F.max(F.when(F.col("command") == "SCAN", F.struct("ord", "action_by"))).alias("_scan"))

    bookings = t.bookings.unionByName(new_bookings).join(at_bookings, "booking_id", "left")
    bookings = _changed(bookings.select(*t.bookings.columns, "_by_booking"),
                        status=F.col("_by_booking.status"), updated_at=F.col("_by_booking.ord.ts"))
    tickets = (t.tickets.unionByName(new_tickets).join(at_bookings, "booking_id", "left").join(at_tickets, "ticket_number", "left")
               .withColumn("_last", F.greatest("_by_booking", "_by_ticket")))
    tickets = _changed(tickets.select(*t.tickets.columns, "_last", "_scan"),
                       status=F.col("_last.status"), updated_at=F.col("_last.ord.ts"),
                       checked_in=F.when(F.col("_scan").isNotNull(), True), checked_in_at=F.col("_scan.ord.ts"),
                       checked_in_by=F.col("_scan.action_by"))

    paid = done.bookings.where("command = 'PAY'").select(
        "request_id", "request_ts", "booking_id", "showtime_id", "payment_method", "paid_amount")
    payments = typed(paid.join(bookings.select("booking_id", "total_amount"), "booking_id").select(
        F.concat(F.lit("PAY-"), "request_id").alias("payment_id"), "booking_id", F.col("total_amount").alias("amount"),
        F.col("paid_amount").alias("final_amount"), "payment_method", F.lit("SUCCESS").alias("payment_status"), "paid_amount",
        F.col("request_ts").alias("paid_at")), t.payments.schema)
    sold = (touched.select("booking_id").join(paid, "booking_id").groupBy("showtime_id")
            .agg(F.count("*").alias("_sold"), F.max("request_ts").alias("_at")))
    shows = showtimes.join(sold, "showtime_id", "left").select(*showtimes.columns, "_sold", "_at")
    shows = _changed(shows, booked_seats=(F.col("booked_seats") + F.col("_sold")).cast("int"),
                     available_seats=(F.col("available_seats") - F.col("_sold")).cast("int"), updated_at=F.col("_at"))

    moves = moves.join(touched.select("ticket_number", "ticket_id"), "ticket_number").withColumn("action_timestamp", F.col("request_ts"))
    manual = F.when(F.col("command") == "CONFIRM_TICKET", "MANUAL_CONFIRM").otherwise("MANUAL_CANCEL")
    history = typed(moves.where("command != 'SCAN'").withColumn("action", manual), TICKET_HISTORY)
    scans = moves.where("command = 'SCAN'").withColumn("action", F.lit("CHECK_IN")).select(
        "request_id", "ticket_id", "ticket_number", "action", "old_status", "new_status", "action_by", "action_timestamp",
        F.lit(None).alias("device_info"), F.lit("").alias("ip_address"), F.lit(None).alias("notes"))
    scans = typed(with_free_ids(scans, "history_id", ["action", "request_id"], t.checkin_history), t.raw("checkin_history").schema)
    return ({"showtimes": shows, "bookings": bookings, "tickets": tickets},
            {"payments": payments, "ticket_history": history, "checkin_history": scans})
