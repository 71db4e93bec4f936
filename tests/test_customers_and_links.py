"""Customer value against SQL; missing parents, missed gates and expired holds on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from marquee.operators import audits, changes, sales
from marquee.plans import catalog
from marquee.sources.tables import TableSet
from tests.helpers import assert_same
from tests.test_edge_cases import tables, ts


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_lists_equal_sql(spark, folder, request):
    path = request.getfixturevalue(folder)
    assert_same(catalog.payment_method_list(spark, path), path, catalog.PAYMENT_METHOD_LIST_SQL, ordered=True)
    assert_same(catalog.customer_value(spark, path), path, catalog.CUSTOMER_VALUE_SQL)


def test_missing_parents(spark):
    t = tables(spark, branches=[{"branch_id": "B", "manager_id": 9}], rooms=[{"room_id": r, "branch_id": b} for r, b in
               (("1", "B"), ("2", "b"), ("3", "b"), ("4", ""), ("5", None))])
    found = {(r.table_name, r.column_name): tuple(r)[2:] for r in audits.orphan_references(t).collect()}
    assert len(found) == 16 and found["rooms", "branch_id"] == (4, 3, 2) and found["branches", "manager_id"] == (1, 1, 1)
    assert found["tickets", "seat_id"] == (0, 0, 0)


def test_minutes_off(spark):
    t = tables(spark, showtimes=[{"showtime_id": "S", "start_time": ts("2024-12-02 19:00:00")}],
               tickets=[{"ticket_id": 1, "ticket_number": "T", "showtime_id": "S", "status": "CONFIRMED"}],
               requests=[{"request_id": at, "request_ts": ts(f"2024-12-02 {at}"), "command": "SCAN", "ticket_number": "T"}
                         for at in ("18:10:00", "19:31:30", "19:30:20", "19:30:00")])
    found = {r.request_id: (r.reason, r.minutes_off) for r in changes.scans_outside_window(t, t.requests.where("request_id != '19:30:00'")).collect()}
    assert found == {"18:10:00": ("TOO_EARLY", 20), "19:31:30": ("TOO_LATE", 2), "19:30:20": ("TOO_LATE", 0)}


def test_expired_holds_free_only_their_seats(spark):
    as_of = dt.datetime(2024, 12, 1)
    t = tables(spark, showtimes=[{"showtime_id": "S", "room_id": "R", "start_time": ts("2024-12-02 19:00:00")}],
               seats=[{"seat_id": k, "room_id": "R"} for k in (1, 2, 3)],
               bookings=[{"booking_id": b, "showtime_id": "S", "status": "PENDING", "expires_at": ts(at)} for b, at in
                         (("A", "2024-11-30 23:59:59"), ("B", "2024-12-01 00:00:00"), ("C", "2024-11-01 00:00:00"))],
               payments=[{"payment_id": "p", "booking_id": "C", "payment_status": "SUCCESS"}],
               tickets=[{"ticket_id": k, "booking_id": b, "showtime_id": "S", "seat_id": seat, "status": s} for k, b, seat, s in
                        ((1, "A", 1, "RESERVED"), (2, "A", 2, "RESERVED"), (3, "C", 2, "CONFIRMED"))])
    done = changes.release_expired_holds(t, as_of)
    assert [(r.booking_id, r.tickets_cancelled, r.seats_released) for r in done.outcomes.collect()] == [("A", 2, 1)]
    assert [(r.seat_id, r.status, r.booking_id) for r in done.appends["showtime_seats"].collect()] == [(1, "AVAILABLE", None)]
    assert {r.ticket_id: r.status for r in done.tables["tickets"].collect()} == {1: "CANCELLED", 2: "CANCELLED", 3: "CONFIRMED"}
    again = changes.release_expired_holds(t.with_tables(**done.tables), as_of)
    assert again.outcomes.count() == 0


def test_releasing_holds_moves_only_what_it_compares(spark, mid_dir):
    """Bookings without an ended hold aren't shuffled, and the released seats are found once."""
    t = TableSet(spark, mid_dir)
    done = changes.release_expired_holds(t, dt.datetime(2024, 12, 1))
    assert not done.appends["showtime_seats"].inputFiles()
    assert done.outcomes.where("seats_released > 0").count() > 0
    seats = sales.expand_seat_inventory(t).join(done.outcomes.select("booking_id"), "booking_id", "left_semi").select("showtime_id", "seat_id")
    released = done.appends["showtime_seats"].select("showtime_id", "seat_id")
    assert seats.exceptAll(released).isEmpty() and released.exceptAll(seats).isEmpty()
    plan = done.tables["bookings"]._jdf.queryExecution().executedPlan().toString()
    assert "Union" in plan
    assert done.tables["bookings"].count() == t.bookings.count()


def test_bookings_without_status_or_end_stay(spark):
    """Made-up rows with nulls: no hold is known to have ended, so nothing changes."""
    t = tables(spark, bookings=[{"booking_id": "A", "status": None, "expires_at": ts("2024-11-01 00:00:00")},
                                {"booking_id": "B", "status": "PENDING", "expires_at": None}],
               tickets=[{"ticket_id": 1, "booking_id": None, "status": "RESERVED"}, {"ticket_id": 2, "booking_id": "B", "status": None}])
    done = changes.release_expired_holds(t, dt.datetime(2024, 12, 1))
    assert done.outcomes.isEmpty()
    assert {r.booking_id: r.status for r in done.tables["bookings"].collect()} == {"A": None, "B": "PENDING"}
    assert {r.ticket_id: r.status for r in done.tables["tickets"].collect()} == {1: "RESERVED", 2: None}
