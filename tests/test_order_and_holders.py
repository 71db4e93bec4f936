"""Requests count one by one, seats belong to whoever holds them now, and moments are UTC.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
from decimal import Decimal

from pyspark.sql import functions as F

from marquee.functions import exprs
from marquee.operators import catalog, catalog_changes, changes, masterdata
from marquee.operators.scheduling import decide_in_order
from tests.test_edge_cases import tables, ts

AT = "2024-12-02 09:00:0"


def seats_of(change_set):
    return {(r.seat_id, r.status, r.booking_id) for r in change_set.appends["showtime_seats"].collect()}


def test_only_seats_that_the_booking_holds_change(spark):
    """Seat 2 of booking A was cancelled and sold again to booking B."""
    def box_office(status):
        return tables(
            spark, showtimes=[{"showtime_id": "S", "available_seats": 5, "booked_seats": 1, "start_time": ts("2024-12-02 09:00:00")}],
            bookings=[{"booking_id": b, "showtime_id": "S", "status": s, "total_amount": Decimal(9), "final_amount": Decimal(9)}
                      for b, s in (("A", status), ("B", "CONFIRMED"))],
            tickets=[{"ticket_id": k, "ticket_number": f"T{k}", "booking_id": b, "showtime_id": "S", "seat_id": seat, "status": s}
                     for k, b, seat, s in ((1, "A", 1, "RESERVED"), (2, "A", 2, "CANCELLED"), (3, "B", 2, "CONFIRMED"))])

    request = spark.createDataFrame(
        [("r", ts(AT + "1"), "A", "T1", "CASH", Decimal(9), "x")],
        "request_id string, request_ts timestamp, booking_id string, ticket_number string, payment_method string, "
        "paid_amount decimal(18,2), action_by string")
    cancelled = changes.cancel_bookings(box_office("CONFIRMED"), request)
    assert seats_of(cancelled) == {(1, "AVAILABLE", None)}
    assert {r.ticket_id: r.status for r in cancelled.tables["tickets"].collect()} == {1: "CANCELLED", 2: "CANCELLED", 3: "CONFIRMED"}
    assert {r.booking_id: r.status for r in cancelled.tables["bookings"].collect()} == {"A": "CANCELLED", "B": "CONFIRMED"}

    paid = changes.settle_payments(box_office("PENDING"), request)
    assert seats_of(paid) == {(1, "BOOKED", "A")}
    assert [(r.booking_id, r.payment_status, r.paid_amount) for r in paid.appends["payments"].collect()] == [("A", "SUCCESS", 9)]
    show = paid.tables["showtimes"].first()
    assert (show.booked_seats, show.available_seats) == (3, 3)

    confirmed = changes.confirm_tickets(box_office("PENDING"), request)
    assert seats_of(confirmed) == {(1, "BOOKED", "A")}
    history = confirmed.appends["ticket_history"].first()
    assert (history.ticket_id, history.old_status, history.new_status, history.action) == (1, "RESERVED", "CONFIRMED", "MANUAL_CONFIRM")


def test_refused_row_blocks_nobody(spark):
    rows = [(u, e, f"r{k}", ts(f"{AT}{k}")) for k, (u, e) in enumerate((("u1", "e1"), ("u1", "e2"), ("u3", "e2"), ("u3", "e4")))]
    users = spark.createDataFrame([(f"{u}", f"{e}@x.example", "Name", "CUSTOMER", r, t) for u, e, r, t in rows],
                                  "username string, email string, full_name string, role string, request_id string, request_ts timestamp")
    judged = catalog_changes._batch_rule(users, tables(spark).users, "users")
    assert {r.request_id: r.reason for r in judged.collect()} == {"r0": None, "r1": "DUPLICATE_IN_BATCH", "r2": None, "r3": "DUPLICATE_IN_BATCH"}
    wants = spark.createDataFrame([("a", 1, "k"), ("a", 1, "k"), ("b", 2, "k")], "request_id string, ord int, key string")
    assert [r.request_id for r in decide_in_order(wants).collect()] == ["a"]


def test_one_bad_value_refuses_one_patch(spark):
    def patches(key, *maps):
        return spark.createDataFrame([("K", f"p{k}", ts(f"{AT}{k}"), m) for k, m in enumerate(maps)],
                                     f"{key} string, request_id string, request_ts timestamp, patch map<string,string>")

    t = tables(spark, genres=[{"genre_id": "K", "genre_name": "old", "description": "old"}],
               movies=[{"movie_id": "K", "title": "old", "duration": 90}],
               showtimes=[{"showtime_id": "K", "movie_id": "K", "room_id": "R", "base_price": Decimal(7), "status": "ACTIVE",
                           "start_time": ts(AT + "0"), "end_time": ts(AT + "9")}])
    genre = catalog_changes.patch_catalog(t, "genre", patches("genre_id", {"genre_name": "new", "description": "text"})).tables["genres"].first()
    assert (genre.genre_name, genre.description) == ("new", "text")
    movie = catalog_changes.patch_catalog(t, "movie", patches("movie_id", {"duration": "long"}, {"title": "new"}))
    assert {r.request_id: r.reason for r in movie.outcomes.collect()} == {"p0": "INVALID_VALUE", "p1": None}
    assert (movie.tables["movies"].first().title, movie.tables["movies"].first().duration) == ("new", 90)
    show = catalog_changes.reschedule_showtimes(t, patches("showtime_id", {"base_price": None, "status": None}, {"base_price": "0"})).tables["showtimes"].first()
    assert (show.base_price, show.status) == (7, "ACTIVE")


def test_role_changes_in_order(spark):
    staff = {"staff_id": 4, "branch_id": "B1", "position": "Usher", "is_active": True}
    t = tables(spark, users=[{"user_id": k, "username": f"u{k}", "role": "STAFF", "is_active": True, "staff": staff} for k in (1, 2)])
    patches = spark.createDataFrame(
        [(1, "a", ts(AT + "1"), {"role": "CUSTOMER"}), (1, "b", ts(AT + "2"), {"role": "STAFF", "branch_id": "B2"}), (2, "c", ts(AT + "3"), {"is_active": "false"})],
        "user_id long, request_id string, request_ts timestamp, patch map<string,string>")
    users = {r.user_id: r for r in catalog_changes.patch_users(t, patches).tables["users"].collect()}
    assert (users[1].staff.branch_id, users[1].staff.position) == ("B2", None)
    assert (users[2].is_active, users[2].staff.is_active, users[2].staff.position) == (False, False, "Usher")


def test_last_of_several_retirements_counts(spark):
    t = tables(spark, movies=[{"movie_id": "M", "status": "ACTIVE"}])
    requests = spark.createDataFrame([("M", "RETIRE", ts(AT + "1")), ("M", "RESTORE", ts(AT + "2"))], "id string, action string, request_ts timestamp")
    new = masterdata.retire_catalog(t, "movie", requests, dt.datetime(2024, 12, 1)).tables["movies"]
    assert [r.status for r in new.collect()] == ["ACTIVE"]


def test_exact_truncated_mean(spark):
    assert spark.range(1).select(exprs.trunc_div(F.lit(8_999_999), F.lit(3_000_000))).first()[0] == 2


def test_active_movies_by_hand(spark):
    t = tables(spark, genres=[{"genre_id": "G", "genre_name": "Drama"}],
               movies=[{"movie_id": m, "title": m, "genre_id": "G", "status": s, "release_date": dt.date(2024, 1, d)}
                       for m, s, d in (("A", "ACTIVE", 1), ("B", "ACTIVE", 2), ("C", "INACTIVE", 3))],
               showtimes=[{"showtime_id": f"{m}{k}", "movie_id": m, "status": s, "start_time": ts(at)} for k, (m, s, at) in enumerate((
                   ("A", "ACTIVE", "2024-12-01 00:00:00"), ("A", "ACTIVE", "2024-12-01 00:00:01"), ("A", "INACTIVE", "2024-12-05 00:00:00"),
                   ("C", "ACTIVE", "2024-12-05 00:00:00")))])
    got = [(r.movie_id, r.genre_name, r.total_showtimes) for r in catalog.active_movies(t, dt.datetime(2024, 12, 1)).collect()]
    assert got == [("B", "Drama", 0), ("A", "Drama", 1)]


def test_results_do_not_depend_on_the_clock_zone(small_dir):
    code = ("import sys; from marquee.session import local_session; from marquee.plans import catalog, revenue\n"
            "s = local_session(2, 2); d = sys.argv[1]\n"
            "print([revenue.branch_revenue_summary(s, d).collect(), revenue.dashboard_kpis(s, d).collect(), catalog.upcoming_showtimes(s, d).count()])")
    top = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    runs = [subprocess.run([sys.executable, "-c", code, small_dir], env=os.environ | {"TZ": zone, "PYTHONPATH": top},
                           capture_output=True, text=True, check=True).stdout for zone in ("UTC", "Asia/Ho_Chi_Minh")]
    assert "total_revenue" in runs[0] and runs[0] == runs[1]


def test_every_request_of_the_log_has_an_outcome(spark):
    from marquee.operators import request_log

    made_up = [{"request_id": f"r{k}", "request_ts": ts(AT + str(k)), "command": c, "showtime_id": "", "seat_ids": [1],
                "customer_email": "a@x.example"} for k, c in enumerate(("BOOK", "REFUND", None))]
    got = request_log.apply_request_log(tables(spark, requests=made_up)).outcomes.collect()
    assert {r.request_id: r.reason for r in got} == {"r0": "MISSING_FIELDS", "r1": "UNKNOWN_COMMAND", "r2": "UNKNOWN_COMMAND"}


def test_reruns_keep_lasting_tables(spark, small_dir, tmp_path):
    from marquee.plans import masterdata as jobs
    from marquee.plans import revenue

    facts, history = str(tmp_path / "facts"), str(tmp_path / "history")
    first = revenue.build_daily_branch_revenue(spark, small_dir, facts).count()
    assert revenue.build_daily_branch_revenue(spark, small_dir, facts).count() == first > 0
    first = jobs.ingest_checkin_history(spark, small_dir, history).count()
    assert jobs.ingest_checkin_history(spark, small_dir, history).count() == first > 0
