"""Change jobs leave a state that the next job can go on from, and refuse what would spoil it.

All rows are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from marquee.operators import audits, catalog_changes
from marquee.operators.keys import with_free_ids
from marquee.functions.exprs import surrogate_key
from marquee.plans import changes
from marquee.sources.tables import TableSet
from tests import sequential
from tests.test_edge_cases import tables, ts


def test_the_next_job_reads_the_state_that_the_last_one_left(spark, mid_dir, tmp_path):
    paid, cancelled = str(tmp_path / "paid"), str(tmp_path / "cancelled")
    first = changes.settle_payments(spark, mid_dir, paid)
    n = first.where("accepted").count()
    assert n > 0
    state = TableSet(spark, f"{paid},{mid_dir}")
    stored = TableSet(spark, mid_dir)
    assert state.payments.count() == stored.payments.count() + n
    assert state.bookings.where("status = 'CONFIRMED'").count() == stored.bookings.where("status = 'CONFIRMED'").count() + n
    assert state.movies.count() == stored.movies.count()
    again = changes.settle_payments(spark, f"{paid},{mid_dir}", str(tmp_path / "again"))
    assert again.where("accepted").count() == 0
    changes.cancel_bookings(spark, f"{paid},{mid_dir}", cancelled)
    assert TableSet(spark, f"{cancelled},{paid},{mid_dir}").payments.count() == state.payments.count()
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        changes.settle_payments(spark, mid_dir, paid)


def test_refunds(spark):
    money = Decimal("200000.00")
    pays = [{"payment_id": p, "booking_id": b, "payment_status": s, "paid_amount": a, "paid_at": ts(f"2024-12-02 09:00:0{k}")}
            for k, (p, b, s, a) in enumerate([("1", "gone", "SUCCESS", money), ("2", "gone", "SUCCESS", money), ("3", "once", "SUCCESS", money),
                                              ("5", "twice", "SUCCESS", money), ("4", "twice", "SUCCESS", money / 2), ("6", "once", "FAILED", money),
                                              ("7", "nobody", "SUCCESS", money), ("8", "free", "SUCCESS", None)])]
    books = [{"booking_id": b, "customer_email": f"{b}@x.example", "status": s}
             for b, s in (("gone", "CANCELLED"), ("once", "CONFIRMED"), ("twice", "CONFIRMED"), ("free", "CANCELLED"), ("unpaid", "CANCELLED"))]
    got = {tuple(r) for r in audits.refunds_due(tables(spark, payments=pays, bookings=books)).collect()}
    assert got == {("gone", "gone@x.example", "CANCELLED", 2 * money), ("twice", "twice@x.example", "PAID_TWICE", money / 2)}


def test_bad_layouts_leave_the_room_as_it_is(spark):
    seat = {"seat_row": "A", "seat_number": 1, "seat_type_id": "ST01", "x_position": 0, "y_position": 0}
    layouts = {"none": None, "empty": [], "twice": [seat, seat], "type": [seat | {"seat_type_id": "ST99"}],
               "untyped": [seat | {"seat_type_id": None}], "row": [seat | {"seat_row": None}]}
    t = tables(spark, rooms=[{"room_id": r, "total_seats": 40} for r in (*layouts, "good")],
               seats=[{"seat_id": k, "room_id": r, "seat_type_id": "ST01", "price_multiplier": Decimal(1)} for k, r in enumerate((*layouts, "good"))])
    rows = [(r, r, ts("2024-12-02 09:00:00"), s) for r, s in layouts.items()]
    rows += [("good", "good", ts("2024-12-02 09:00:00"), [seat, seat | {"seat_number": 2}]), ("late", "good", ts("2024-12-02 10:00:00"), [])]
    requests = spark.createDataFrame(rows, f"request_id string, room_id string, request_ts timestamp, seats {catalog_changes.LAYOUT_SEAT}")
    done = catalog_changes.replace_room_seats(t, requests)
    assert {r.request_id: r.reason for r in done.outcomes.collect()} == {**dict.fromkeys([*layouts, "late"], "INVALID_SEATS"), "good": None}
    assert {r.room_id: r.total_seats for r in done.tables["rooms"].collect()} == {**dict.fromkeys(layouts, 40), "good": 2}
    assert done.tables["seats"].groupBy("room_id").count().where("count = 1").count() == len(layouts)


def test_clashing_ids_cost_no_row(spark):
    rows = spark.createDataFrame([("a",), ("b",)], "name string")
    taken = rows.select(surrogate_key("name").alias("id")).where("id is not null").limit(1)
    got = with_free_ids(rows, "id", ["name"], taken)
    assert sorted(r.name for r in got.collect()) == ["a", "b"] and got.join(taken, "id").count() == 0


def test_written_tickets_and_scans(spark, mid_dir, tmp_path):
    expected = {k: v[0] for k, v in sequential.check_in_tickets(mid_dir).items()}
    got = changes.check_in_tickets(spark, mid_dir, str(tmp_path / "s"))
    assert {r.request_id: r.accepted for r in got.collect()} == expected
    state, before = TableSet(spark, f"{tmp_path}/s,{mid_dir}"), TableSet(spark, mid_dir)
    n = sum(expected.values())
    assert state.tickets.where("status = 'USED'").count() == before.tickets.where("status = 'USED'").count() + n
    assert state.checkin_history.count() == before.checkin_history.count() + n
