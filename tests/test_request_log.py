"""The mixed log leaves the same tables as one request at a time, also when one showtime gets all of it.

All requests are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marquee.operators.request_log import apply_request_log
from marquee.sources.tables import SCHEMAS, TableSet
from tests import sequential
from tests.test_edge_cases import tables, ts


def test_histories_find_their_tickets_among_the_touched_ones(spark, mid_dir):
    """Nobody goes through all tickets again to learn the ids of the few that changed."""
    appends = apply_request_log(TableSet(spark, mid_dir)).appends
    for name in ("ticket_history", "checkin_history"):
        assert appends[name].where("ticket_id is not null").count() == appends[name].count() > 0
        assert not [f for f in appends[name].inputFiles() if "tickets" in f]


def assert_equals_one_by_one(spark, path):
    state = {}
    expected = sequential.request_log(path, state)
    changes = apply_request_log(TableSet(spark, path))
    assert {r.request_id: (r.command, r.accepted, r.reason) for r in changes.outcomes.collect()} == expected
    assert {r.booking_id: r.status for r in changes.tables["bookings"].select("booking_id", "status").collect()} == {
        k: b["status"] for k, b in state["bookings"].items()}
    tickets = changes.tables["tickets"].select("ticket_number", "ticket_id", "status", "checked_in", "checked_in_by").collect()
    assert {r.ticket_number: (r.status, r.checked_in, r.checked_in_by) for r in tickets} == {
        k: (t["status"], t.get("checked_in", False), t.get("checked_in_by")) for k, t in state["tickets"].items()}
    assert len({r.ticket_id for r in tickets}) == len(tickets)
    seats = {(r.showtime_id, r.seat_id): (r.status, r.booking_id, r.locked_until)
             for r in changes.appends["showtime_seats"].withColumn("locked_until", F.col("locked_until").cast("string")).collect()}
    assert {k: v[:2] for k, v in seats.items()} == {k: v[:2] for k, v in state["seats"].items()}
    assert all((v[2] is not None) == (v[0] == "RESERVED") for v in seats.values())
    assert {(r.payment_id, r.booking_id, r.paid_amount) for r in changes.appends["payments"].collect()} == state["payments"]
    entries = [(r.ticket_number, r.old_status, r.new_status, r.action_by)
               for name in ("ticket_history", "checkin_history") for r in changes.appends[name].collect()]
    assert sorted(entries, key=str) == sorted((e[1:] for e in state["entries"]), key=str)
    return expected


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_tables_equal_one_by_one(spark, folder, request):
    assert_equals_one_by_one(spark, request.getfixturevalue(folder))


def test_one_showtime_gets_the_whole_log(spark, mid_dir, tmp_path):
    rng = random.Random(31)
    show = max(sequential.load(mid_dir, "showtimes"), key=lambda s: s["start_time"])
    stored = [t for t in sequential.load(mid_dir, "tickets") if t["showtime_id"] == show["showtime_id"]][:6]
    seats = sorted(s["seat_id"] for s in sequential.load(mid_dir, "seats") if s["room_id"] == show["room_id"])[:60]
    rows, booked = [], []
    for k in range(900):
        row = dict.fromkeys(SCHEMAS["requests"].fieldNames()) | {
            "request_id": f"h{k:04d}", "request_ts": show["start_time"] + dt.timedelta(seconds=5 * k + rng.randrange(600) - 2400),
            "action_by": f"staff{k % 3}"}
        kind = rng.choice(["BOOK", "BOOK", "PAY", "CANCEL_BOOKING", "CONFIRM_TICKET", "CANCEL_TICKET", "CANCEL_TICKET", "SCAN"])
        if kind == "BOOK" or not booked:
            wanted = rng.sample(seats, rng.randrange(1, 4))
            booked.append((row["request_id"], wanted))
            row |= {"command": "BOOK", "showtime_id": show["showtime_id"], "customer_email": "a@x.example", "seat_ids": wanted}
        elif kind in ("PAY", "CANCEL_BOOKING"):
            own = rng.choice([f"BK-{rng.choice(booked)[0]}"] * 5 + [t["booking_id"] for t in stored])
            row |= {"command": kind, "booking_id": own, "payment_method": "CASH", "paid_amount": Decimal("5.00")}
        else:
            book, wanted = rng.choice(booked)
            own = rng.choice([f"TICKET-{book}-{rng.choice(wanted)}"] * 5 + [t["ticket_number"] for t in stored])
            row |= {"command": kind, "ticket_number": own}
        rows.append(row)
    for name in os.listdir(mid_dir):
        if name != "requests.parquet":
            os.symlink(os.path.join(mid_dir, name), tmp_path / name)
    log = spark.createDataFrame(rows + rows[:5], SCHEMAS["requests"]).toArrow()
    pq.write_table(log, tmp_path / "requests.parquet")
    found = assert_equals_one_by_one(spark, str(tmp_path))
    assert sum(ok for _, ok, _ in found.values()) > 100


def test_a_showtime_exists_from_its_accepted_request_on(spark):
    """A refused request for the same showtime doesn't count, whatever the ids are."""
    def at(hour):
        return ts(f"2024-12-02 {hour:02d}:00:00")

    show = {"command": "SCHEDULE", "showtime_id": "S", "movie_id": "M", "branch_id": "B", "room_id": "R", "base_price": Decimal(9)}
    book = {"command": "BOOK", "showtime_id": "S", "seat_ids": [1], "customer_email": "a@x.example"}
    for early, late in (("a", "z"), ("z", "a")):
        log = [show | {"request_id": f"{early}1", "request_ts": at(1), "start_time": "someday"}, book | {"request_id": "m5", "request_ts": at(5)},
               show | {"request_id": f"{late}8", "request_ts": at(8), "start_time": "2024-12-09 10:00"}, book | {"request_id": "m9", "request_ts": at(9)}]
        t = tables(spark, rooms=[{"room_id": "R", "branch_id": "B", "status": "ACTIVE"}], requests=log,
                   movies=[{"movie_id": "M", "status": "ACTIVE", "duration": 90}],
                   seats=[{"seat_id": 1, "room_id": "R", "price_multiplier": Decimal(1)}])
        got = {r.request_id: r.reason for r in apply_request_log(t).outcomes.collect()}
        assert got == {f"{early}1": "INVALID_START", "m5": "SHOWTIME_NOT_FOUND", f"{late}8": None, "m9": None}
