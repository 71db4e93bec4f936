"""Booking requests: all requested seats free, or the request is refused whole.

Checks, first failure wins: MISSING_FIELDS (showtime, e-mail or seats), SHOWTIME_NOT_FOUND,
INVALID_SEATS (a seat outside the showtime's inventory, i.e. not in its room),
SEATS_UNAVAILABLE (a seat held by a live ticket, or taken by an earlier accepted request
of the batch). Accepted requests create a PENDING booking priced by the seat types, one
RESERVED ticket per distinct seat and seat holds that lapse after 15 minutes.

Requests compete only through shared seats. Everything that depends on stored state is
set-based. The survivors are then decided in rounds (:func:`decide_seats`) from minima per
seat, never from pairs of requests, so a showtime or a seat wanted by a third of all requests
is still spread over many tasks:

* a request is accepted once it is the earliest one left for every seat that it wants;
* a request is refused once an accepted one holds one of its seats at its time.

Decided requests leave, so each round carries less. Every round accepts a request in each
showtime that still has some, so there are at most as many rounds as seats are given away there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.exprs import LIVE_TICKET_STATUSES, is_blank, request_order, seat_price
from marquee.operators.changes import ChangeSet, _reason, commands
from marquee.operators.keys import with_free_ids
from marquee.sources.tables import SEAT_INVENTORY, TableSet, typed

HOLD_MINUTES = 15


def _hold():
    return F.make_interval(mins=F.lit(HOLD_MINUTES))


def decide_seats(wants: DataFrame) -> DataFrame:
    """request_id of the requests that get all their seats when they are applied in order.

    ``wants`` has a row per request and seat: request_id, ord (its place in the order),
    showtime_id, seat_id and holds, the times for which the request would keep that seat
    (an array of ``starts`` and ``ends``; a null end is never).
    """
    place, won = ["showtime_id", "seat_id"], None
    waiting = wants.checkpoint()
    while won is None or not waiting.isEmpty():
        first = waiting.groupBy(*place).agg(F.min("ord").alias("_first"))
        ready = (waiting.join(first, place).groupBy("request_id").agg(F.bool_and(F.col("ord") == F.col("_first")).alias("_ready"))
                 .where("_ready").select("request_id").checkpoint())
        won = ready if won is None else won.unionByName(ready)
        taken = waiting.join(ready, "request_id", "left_semi").select(*place, "holds")  # once per seat at most
        rest = waiting.join(ready, "request_id", "left_anti")
        held = F.exists("_holds", lambda h: (h["starts"] < F.col("ord")) & (h["ends"].isNull() | (F.col("ord") < h["ends"])))
        lost = rest.join(taken.withColumnRenamed("holds", "_holds"), place).where(held).select("request_id").distinct()
        waiting = rest.join(lost, "request_id", "left_anti").checkpoint()
    return won


def place_bookings(t: TableSet, requests: DataFrame | None = None) -> ChangeSet:
    """Apply BOOK requests as if one by one in ``(request_ts, request_id)`` order."""
    req = (requests if requests is not None else commands(t, "BOOK")).select(
        "request_id", "request_ts", "showtime_id", "customer_email", "customer_phone",
        "customer_name", F.array_distinct(F.col("seat_ids")).alias("seats"),
    )
    missing = is_blank("showtime_id") | is_blank("customer_email") | F.col("seats").isNull() \
        | (F.size("seats") == 0)
    shows = t.showtimes.select(
        "showtime_id", F.col("room_id").alias("_room"), F.col("branch_id").alias("_branch"),
        "base_price", F.lit(True).alias("_show_ok"),
    )
    j = req.join(shows, "showtime_id", "left")
    wanted = j.select("request_id", "showtime_id", "_room", F.explode("seats").alias("seat_id"))
    room_seats = t.seats.select("seat_id", F.col("room_id").alias("_room"), "price_multiplier")
    held = t.tickets.where(F.col("status").isin(*LIVE_TICKET_STATUSES)).select(
        "showtime_id", "seat_id", F.lit(True).alias("_held")
    ).distinct()
    per_seat = (
        wanted.join(room_seats, ["seat_id", "_room"], "left")
        .join(held, ["showtime_id", "seat_id"], "left")
        .groupBy("request_id")
        .agg(
            F.count_if(F.col("price_multiplier").isNull() | F.col("seat_id").isNull()).alias("_bad"),
            F.count_if(F.coalesce("_held", F.lit(False))).alias("_taken"),
        )
    )
    j = j.join(per_seat, "request_id", "left")
    show_ok = F.coalesce("_show_ok", F.lit(False))
    j = j.withColumn("_static", _reason(
        (missing, "MISSING_FIELDS"),
        (~show_ok, "SHOWTIME_NOT_FOUND"),
        (F.col("_bad") > 0, "INVALID_SEATS"),
        (F.col("_taken") > 0, "SEATS_UNAVAILABLE"),
    )).checkpoint()
    order = request_order()
    wants = j.where(F.col("_static").isNull()).select(
        "request_id", order.alias("ord"), "showtime_id", F.explode("seats").alias("seat_id"),
        F.array(F.struct(order.alias("starts"), F.lit(None).cast("struct<ts:timestamp,id:string>").alias("ends"))).alias("holds"))
    won = decide_seats(wants).withColumn("accepted", F.lit(True))
    r = j.join(won, "request_id", "left").withColumn("accepted", F.coalesce("accepted", F.lit(False)))
    reason = F.coalesce(F.col("_static"), F.when(~F.col("accepted"), F.lit("SEATS_UNAVAILABLE")))
    r = r.withColumn("reason", reason).withColumn(
        "booking_id", F.when(F.col("accepted"), F.concat(F.lit("BK-"), F.col("request_id")))
    )
    done = r.where("accepted")
    lines = (
        done.select("request_id", "request_ts", "booking_id", "showtime_id", "_room", "base_price",
                    "customer_email", "customer_name", F.explode("seats").alias("seat_id"))
        .join(t.seats.select("seat_id", F.col("room_id").alias("_room"), "seat_row", "seat_number",
                             "seat_type_id", "price_multiplier"), ["seat_id", "_room"])
        .withColumn("unit_price", seat_price("base_price", "price_multiplier"))
    )
    quotes = lines.groupBy("request_id").agg(
        F.sum("unit_price").cast("decimal(18,2)").alias("total_amount"),
        F.count(F.lit(1)).cast("int").alias("ticket_quantity"),
    )
    outcomes = r.join(quotes, "request_id", "left").select(
        "request_id", "accepted", "reason", "showtime_id", "booking_id",
        F.when(F.col("accepted"), F.col("total_amount")).alias("total_amount"),
        F.when(F.col("accepted"), F.col("ticket_quantity")).alias("ticket_quantity"),
    )
    reference = F.concat(F.lit("CINE-"), F.col("request_id"))
    bookings = typed(done.join(quotes, "request_id").select(
        "booking_id", "showtime_id", F.col("_branch").alias("branch_id"), "customer_email",
        "customer_phone", "customer_name", "total_amount", F.col("total_amount").alias("final_amount"),
        "ticket_quantity", reference.alias("booking_reference"), F.lit("PENDING").alias("status"),
        (F.col("request_ts") + _hold()).alias("expires_at"), F.col("request_ts").alias("created_at"),
        F.lit(None).alias("updated_at"),
    ), t.bookings.schema)
    tickets = lines.join(done.select("request_id", "_branch"), "request_id").select(
        F.lit("TICKET").alias("_kind"),
        F.concat(F.lit("TICKET-"), F.col("request_id"), F.lit("-"), F.col("seat_id")).alias("ticket_number"),
        "booking_id", "showtime_id", F.col("_branch").alias("branch_id"), "seat_id",
        F.concat(F.col("seat_row"), F.col("seat_number").cast("string")).alias("seat_number"),
        F.col("seat_type_id").alias("seat_type"), "unit_price", F.col("unit_price").alias("final_price"),
        "customer_email", "customer_name",
        F.concat(F.lit("QR-"), reference, F.lit("-"), F.col("seat_id")).alias("qr_code_data"),
        F.lit("RESERVED").alias("status"), F.lit(False).alias("checked_in"),
        F.lit(None).alias("checked_in_at"), F.lit(None).alias("checked_in_by"),
        F.col("request_ts").alias("created_at"), F.lit(None).alias("updated_at"),
    )
    tickets = typed(with_free_ids(tickets, "ticket_id", ["_kind", "ticket_number"], t.tickets), t.tickets.schema)
    holds = typed(lines.select(
        "showtime_id", "seat_id", F.lit("RESERVED").alias("status"), "booking_id",
        (F.col("request_ts") + _hold()).alias("locked_until"),
    ), SEAT_INVENTORY)
    return ChangeSet(
        outcomes,
        {"bookings": t.bookings.unionByName(bookings), "tickets": t.tickets.unionByName(tickets)},
        {"showtime_seats": holds},
    )
