"""Bulk-change jobs equal the rules applied one request at a time."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from marquee.operators import changes, scheduling
from marquee.sources.tables import SCHEMAS, TableSet
from tests import sequential

DIRS = ["mid_dir", "odd_dir"]


def _outcomes(df, cols):
    return {r["request_id"]: tuple(r[c] for c in cols) for r in df.collect()}


@pytest.mark.parametrize("which", DIRS)
def test_cancel_bookings(spark, which, request):
    d = request.getfixturevalue(which)
    got = _outcomes(changes.cancel_bookings(TableSet(spark, d)).outcomes,
                    ["accepted", "reason", "booking_id", "tickets_cancelled"])
    assert got == sequential.cancel_bookings(d)


@pytest.mark.parametrize("which", DIRS)
def test_settle_payments(spark, which, request):
    d = request.getfixturevalue(which)
    got = _outcomes(changes.settle_payments(TableSet(spark, d)).outcomes,
                    ["accepted", "reason", "booking_id", "paid_late", "amount_mismatch", "ticket_count"])
    assert got == sequential.settle_payments(d)


@pytest.mark.parametrize("which", DIRS)
def test_confirm_tickets(spark, which, request):
    d = request.getfixturevalue(which)
    got = _outcomes(changes.confirm_tickets(TableSet(spark, d)).outcomes,
                    ["accepted", "reason", "ticket_number", "old_status", "new_status"])
    assert got == sequential.confirm_tickets(d)


@pytest.mark.parametrize("which", DIRS)
def test_cancel_tickets(spark, which, request):
    d = request.getfixturevalue(which)
    got = _outcomes(changes.cancel_tickets(TableSet(spark, d)).outcomes,
                    ["accepted", "reason", "ticket_number", "old_status", "new_status"])
    assert got == sequential.cancel_tickets(d)


@pytest.mark.parametrize("which", DIRS)
def test_check_in_tickets(spark, which, request):
    d = request.getfixturevalue(which)
    got = _outcomes(changes.check_in_tickets(TableSet(spark, d)).outcomes,
                    ["accepted", "reason", "ticket_number", "title", "room_name", "branch_name"])
    assert got == sequential.check_in_tickets(d)


@pytest.mark.parametrize("which", DIRS)
def test_schedule_showtimes(spark, which, request):
    d = request.getfixturevalue(which)
    got = _outcomes(scheduling.schedule_showtimes(TableSet(spark, d)).outcomes, ["accepted", "reason"])
    assert got == sequential.schedule_showtimes(d)


def _schedule_request(i, ts, sid, room, branch, movie, start, price=decimal.Decimal("90000.00")):
    base = {c: None for c in SCHEMAS["requests"].fieldNames()}
    base.update(request_id=f"r{i:03d}", request_ts=ts, command="SCHEDULE", showtime_id=sid,
                movie_id=movie, branch_id=branch, room_id=room, start_time=start, base_price=price)
    return base


def test_schedule_competing_requests(spark, mid_dir):
    """Requests that overlap each other, repeat an id across rooms, touch ends or are malformed."""
    t = TableSet(spark, mid_dir)
    rooms = [r for r in t.rooms.where("status = 'ACTIVE'").orderBy("room_id").collect()][:2]
    movie = t.movies.where("status = 'ACTIVE' AND duration > 0").orderBy("movie_id").first()
    dur = movie["duration"]
    t0 = dt.datetime(2025, 3, 1, 10, 0, tzinfo=dt.timezone.utc)
    ts = dt.datetime(2024, 12, 2, 9, 0, tzinfo=dt.timezone.utc)

    def at(minutes):
        return (t0 + dt.timedelta(minutes=minutes)).strftime("%Y-%m-%dT%H:%M:%S")

    r0, r1 = rooms[0], rooms[1]
    reqs = [
        _schedule_request(1, ts, "NEW-1", r0["room_id"], r0["branch_id"], movie["movie_id"], at(0)),
        # overlaps NEW-1: refused
        _schedule_request(2, ts + dt.timedelta(seconds=1), "NEW-2", r0["room_id"], r0["branch_id"], movie["movie_id"], at(dur - 1)),
        # touches the end of NEW-1: accepted; it would clash with NEW-2 had NEW-2 been accepted
        _schedule_request(3, ts + dt.timedelta(seconds=2), "NEW-3", r0["room_id"], r0["branch_id"], movie["movie_id"], at(dur)),
        # same id as NEW-1 in another room: duplicate
        _schedule_request(4, ts + dt.timedelta(seconds=3), "NEW-1", r1["room_id"], r1["branch_id"], movie["movie_id"], at(0)),
        # same id as the refused NEW-2: free to take it
        _schedule_request(5, ts + dt.timedelta(seconds=4), "NEW-2", r1["room_id"], r1["branch_id"], movie["movie_id"], at(3 * dur)),
        # day-first text and a missing price
        _schedule_request(6, ts, "NEW-6", r1["room_id"], r1["branch_id"], movie["movie_id"], "01/03/2025 10:00"),
        _schedule_request(7, ts, "NEW-7", r1["room_id"], r1["branch_id"], movie["movie_id"], at(0), None),
        # space-separated form without seconds, in the wrong branch
        _schedule_request(8, ts, "NEW-8", r1["room_id"], r0["branch_id"] if r0["branch_id"] != r1["branch_id"] else "XX",
                          movie["movie_id"], "2025-03-02 10:00"),
    ]
    df = spark.createDataFrame(reqs, SCHEMAS["requests"])
    got = _outcomes(scheduling.schedule_showtimes(t, df).outcomes, ["accepted", "reason"])
    expected = sequential.schedule_showtimes(mid_dir, reqs)
    assert got == expected
    assert got["r001"] == (True, None) and got["r002"] == (False, "CONFLICT")
    assert got["r003"] == (True, None) and got["r004"] == (False, "DUPLICATE_ID")
    assert got["r005"] == (True, None) and got["r006"] == (False, "INVALID_START")
    assert got["r007"] == (False, "MISSING_FIELDS") and got["r008"] == (False, "ROOM_NOT_IN_BRANCH")


@pytest.mark.parametrize("which", DIRS)
def test_place_bookings(spark, which, request):
    from marquee.operators import booking

    d = request.getfixturevalue(which)
    got = _outcomes(booking.place_bookings(TableSet(spark, d)).outcomes, ["accepted", "reason"])
    assert got == sequential.place_bookings(d)


def test_place_bookings_competing_requests(spark, mid_dir):
    """A{1}, B{1,2}, C{2}: A and C win, B is refused whole (seat ids made up from the room)."""
    from marquee.operators import booking

    t = TableSet(spark, mid_dir)
    free = (
        t.showtimes.alias("s").join(t.seats.alias("se"), "room_id")
        .join(t.tickets.where("status IN ('RESERVED','CONFIRMED','USED')").select("showtime_id", "seat_id"),
              ["showtime_id", "seat_id"], "left_anti")
        .orderBy("showtime_id", "seat_id").select("showtime_id", "seat_id").limit(2).collect()
    )
    sid, s1, s2 = free[0]["showtime_id"], free[0]["seat_id"], free[1]["seat_id"]
    ts = dt.datetime(2024, 12, 2, 9, 0, tzinfo=dt.timezone.utc)

    def req(i, seats, sec):
        base = {c: None for c in SCHEMAS["requests"].fieldNames()}
        base.update(request_id=f"b{i}", request_ts=ts + dt.timedelta(seconds=sec), command="BOOK",
                    showtime_id=sid, customer_email="khach@example.test", seat_ids=seats)
        return base

    reqs = [req(1, [s1], 0), req(2, [s1, s2, s1], 1), req(3, [s2], 2), req(4, [], 3)]
    got = _outcomes(booking.place_bookings(t, spark.createDataFrame(reqs, SCHEMAS["requests"])).outcomes,
                    ["accepted", "reason"])
    assert got == {"b1": (True, None), "b2": (False, "SEATS_UNAVAILABLE"), "b3": (True, None),
                   "b4": (False, "MISSING_FIELDS")}
    assert got == sequential.place_bookings(mid_dir, reqs)


@pytest.mark.parametrize("which", DIRS)
def test_request_log_in_event_order(spark, which, request):
    from marquee.operators import request_log

    d = request.getfixturevalue(which)
    cs = request_log.apply_request_log(TableSet(spark, d))
    got = _outcomes(cs.outcomes, ["command", "accepted", "reason"])
    assert got == sequential.request_log(d)
    tickets = cs.tables["tickets"]
    assert tickets.count() == tickets.select("ticket_id").distinct().count()


def test_seat_rounds_equal_one_by_one_on_chains(spark):
    """Random and chained seat requests, some of which give their seats back after a while."""
    import random

    from marquee.operators import booking

    rng = random.Random(7)
    ts0 = dt.datetime(2024, 12, 2, 9, 0, tzinfo=dt.timezone.utc)
    rows = []
    for show in range(4):
        for i in range(40):
            k = rng.randint(1, 3)
            seats = sorted({rng.randint(1, 12) for _ in range(k)})
            rows.append((f"s{show}-r{i:02d}", ts0 + dt.timedelta(seconds=rng.randint(0, 30)), f"S{show}", seats))
    chain = [(f"c-r{i:02d}", ts0 + dt.timedelta(seconds=i), "SC", [i, i + 1]) for i in range(12)]
    kept = {r[0]: rng.choice([None, None, 3, 9]) for r in rows + chain}  # seconds until the seats are free again
    never = "struct<ts:timestamp,id:string>"
    wants = spark.createDataFrame([(*r, r[1] + dt.timedelta(seconds=kept[r[0]]) if kept[r[0]] else None) for r in rows + chain],
                                  "request_id string, request_ts timestamp, showtime_id string, seats array<bigint>, until timestamp")
    order, end = F.struct(F.col("request_ts").alias("ts"), F.col("request_id").alias("id")), F.struct(F.col("until").alias("ts"), F.lit("").alias("id"))
    wants = wants.select("request_id", order.alias("ord"), "showtime_id", F.explode("seats").alias("seat_id"), F.array(F.struct(
        order.alias("starts"), F.when(F.col("until").isNotNull(), end).otherwise(F.lit(None).cast(never)).alias("ends"))).alias("holds"))

    expected, taken = set(), {}
    for rid, t, show, seats in sorted(rows + chain, key=lambda r: (r[1], r[0])):
        if all(taken.get((show, s), t) <= t for s in seats):
            expected.add(rid)
            until = t + dt.timedelta(seconds=kept[rid]) if kept[rid] else dt.datetime.max.replace(tzinfo=dt.timezone.utc)
            taken.update(((show, s), until) for s in seats)
    assert {r["request_id"] for r in booking.decide_seats(wants).collect()} == expected


def test_null_seat_id_is_invalid_in_both_booking_paths(spark, mid_dir):
    """A made-up BOOK request naming a free seat and a null seat is refused as INVALID_SEATS."""
    from marquee.operators import booking, request_log

    t = TableSet(spark, mid_dir)
    free = (
        t.showtimes.join(t.seats, "room_id")
        .join(t.tickets.where("status IN ('RESERVED','CONFIRMED','USED')").select("showtime_id", "seat_id"),
              ["showtime_id", "seat_id"], "left_anti")
        .orderBy("showtime_id", "seat_id").select("showtime_id", "seat_id").first()
    )
    row = {c: None for c in SCHEMAS["requests"].fieldNames()}
    row.update(request_id="n1", request_ts=dt.datetime(2024, 12, 2, 9, 0, tzinfo=dt.timezone.utc),
               command="BOOK", showtime_id=free["showtime_id"], customer_email="khach@example.test",
               seat_ids=[free["seat_id"], None])
    reqs = spark.createDataFrame([row], SCHEMAS["requests"])
    direct = booking.place_bookings(t, reqs).outcomes.first()
    assert (direct["accepted"], direct["reason"]) == (False, "INVALID_SEATS")
    logged = request_log.apply_request_log(t.with_tables(requests=reqs)).outcomes.where("request_id = 'n1'").first()
    assert (logged["accepted"], logged["reason"]) == (False, "INVALID_SEATS")


def test_schedule_with_second_level_starts(spark, mid_dir):
    """Starts off the minute: touching by the second is free, one second of overlap clashes."""
    t = TableSet(spark, mid_dir)
    room = t.rooms.where("status = 'ACTIVE'").orderBy("room_id").first()
    movie = t.movies.where("status = 'ACTIVE' AND duration > 0").orderBy("movie_id").first()
    dur = movie["duration"]
    t0 = dt.datetime(2025, 4, 1, 10, 0, 30)
    ts = dt.datetime(2024, 12, 2, 9, 0, tzinfo=dt.timezone.utc)

    def at(seconds):
        return (t0 + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S")

    reqs = [
        _schedule_request(1, ts, "SEC-1", room["room_id"], room["branch_id"], movie["movie_id"], at(0)),
        _schedule_request(2, ts + dt.timedelta(seconds=1), "SEC-2", room["room_id"], room["branch_id"],
                          movie["movie_id"], at(60 * dur)),
        _schedule_request(3, ts + dt.timedelta(seconds=2), "SEC-3", room["room_id"], room["branch_id"],
                          movie["movie_id"], at(2 * 60 * dur - 1)),
    ]
    df = spark.createDataFrame(reqs, SCHEMAS["requests"])
    got = _outcomes(scheduling.schedule_showtimes(t, df).outcomes, ["accepted", "reason"])
    assert got == {"r001": (True, None), "r002": (True, None), "r003": (False, "CONFLICT")}
    assert got == sequential.schedule_showtimes(mid_dir, reqs)
