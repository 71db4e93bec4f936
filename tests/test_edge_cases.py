"""Hand-computed cases on tiny tables built by the tests (all rows are made up)."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from marquee.functions import exprs
from marquee.operators import catalog, checkins, people, revenue, sales, schedule
from marquee.sources.tables import SCHEMAS, TableSet

UTC = dt.timezone.utc
D = decimal.Decimal


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def rows(spark, name, records):
    """A typed table from partial records (missing columns are null)."""
    cols = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([{c: r.get(c) for c in cols} for r in records], SCHEMAS[name])


def tables(spark, **named):
    empty = {n: rows(spark, n, []) for n in SCHEMAS}
    empty.update({n: rows(spark, n, recs) for n, recs in named.items()})
    return TableSet(spark, None, empty)


def test_minute_boundaries_and_truncated_mean(spark):
    df = spark.createDataFrame(
        [(ts("2024-01-06 10:00:59"), ts("2024-01-06 10:01:00"))], "a timestamp, b timestamp")
    assert df.select(exprs.minute_offset("a", "b")).first()[0] == 1
    m = spark.createDataFrame([(-7, 2), (7, 2), (-3, 1)], "s long, n long")
    assert [r[0] for r in m.select(exprs.trunc_div(F.col("s"), F.col("n"))).collect()] == [-3, 3, -3]


def test_checkin_offsets_mean_toward_zero(spark):
    t = tables(
        spark,
        showtimes=[{"showtime_id": "S1", "movie_id": "M1", "start_time": ts("2024-03-01 19:00:00")}],
        tickets=[{"ticket_id": 1, "showtime_id": "S1", "branch_id": "B1"},
                 {"ticket_id": 2, "showtime_id": "S1", "branch_id": "B1"}],
        checkin_history=[
            {"history_id": 10, "ticket_id": 1, "action_timestamp": ts("2024-03-01 18:57:59"), "action_by": "a"},
            {"history_id": 11, "ticket_id": 2, "action_timestamp": ts("2024-03-01 18:56:01"), "action_by": "a"},
            {"history_id": 11, "ticket_id": 2, "action_timestamp": ts("2024-03-01 18:56:01"), "action_by": "a"},
        ],
    )
    r = checkins.checkin_summary_daily(t).first()
    assert (r["total_checkins"], r["staff_count"], r["avg_checkin_time_from_showtime"]) == (2, 1, -3)


def test_sunday_weeks(spark):
    t = tables(
        spark,
        showtimes=[{"showtime_id": "S1", "movie_id": "M1", "start_time": ts("2024-01-06 19:00:00")}],
        tickets=[{"ticket_id": 1, "showtime_id": "S1", "branch_id": "B1"}],
        checkin_history=[
            {"history_id": 1, "ticket_id": 1, "action_timestamp": ts("2024-01-06 18:50:00")},
            {"history_id": 2, "ticket_id": 1, "action_timestamp": ts("2024-01-07 10:00:00")},
        ],
    )
    weeks = sorted((r["year"], r["week_number"]) for r in checkins.checkin_summary_weekly(t).collect())
    assert weeks == [(2024, 1), (2024, 2)]
    days = spark.createDataFrame([(dt.date(2023, 1, 1),), (dt.date(2023, 1, 7),), (dt.date(2023, 1, 8),),
                                  (dt.date(2022, 1, 1),), (dt.date(2022, 1, 2),)], "d date")
    assert [r[0] for r in days.select(exprs.sunday_week("d")).collect()] == [1, 1, 2, 1, 2]


def test_touching_showtimes_do_not_clash(spark):
    def show(i, start, end, status="ACTIVE"):
        return {"showtime_id": f"S{i}", "room_id": "R1", "status": status,
                "start_time": ts(start), "end_time": ts(end)}
    t = tables(spark, showtimes=[
        show(1, "2024-05-01 10:00:00", "2024-05-01 12:00:00"),
        show(2, "2024-05-01 12:00:00", "2024-05-01 14:00:00"),
        show(3, "2024-05-01 11:59:00", "2024-05-01 13:00:00"),
        show(4, "2024-05-01 09:00:00", "2024-05-01 13:00:00", "INACTIVE"),
        show(5, "2024-04-30 23:00:00", "2024-05-02 01:00:00"),
    ])
    pairs = sorted((r["showtime_id_a"], r["showtime_id_b"]) for r in schedule.showtime_conflicts(t).collect())
    assert pairs == [("S1", "S3"), ("S1", "S5"), ("S2", "S3"), ("S2", "S5"), ("S3", "S5")]


def test_quote_counts_repeated_seat_once(spark):
    t = tables(
        spark,
        showtimes=[{"showtime_id": "S1", "room_id": "R1", "base_price": D("80000.00")}],
        seats=[{"seat_id": 1, "room_id": "R1", "price_multiplier": D("1.00")},
               {"seat_id": 2, "room_id": "R1", "price_multiplier": D("1.50")}],
        requests=[{"request_id": "q1", "request_ts": ts("2024-12-02 10:00:00"), "command": "BOOK",
                   "showtime_id": "S1", "seat_ids": [1, 2, 1, 99]}],
    )
    r = sales.booking_quotes(t).first()
    assert (r["total_amount"], r["ticket_quantity"]) == (D("200000.00"), 2)


def test_empty_range_and_empty_genre_give_zeros(spark):
    t = tables(spark, genres=[{"genre_id": "G1", "genre_name": "Trống"}])
    s = revenue.branch_revenue_summary(t, "2030-01-01", "2030-01-31").first()
    assert tuple(s) == (D("0.00"), 0, 0, D("0.00"))
    g = revenue.genre_stats(t).first()
    assert (g["movie_count"], g["total_revenue"], g["total_tickets"]) == (0, D("0.00"), 0)


def test_admin_without_staff_record(spark):
    t = tables(
        spark,
        branches=[{"branch_id": "B1"}, {"branch_id": "B2"}],
        users=[
            {"user_id": 1, "role": "ADMIN", "is_active": True},
            {"user_id": 2, "role": "STAFF", "is_active": True,
             "staff": {"staff_id": 7, "branch_id": "B1", "position": "Trưởng ca"}},
            {"user_id": 3, "role": "STAFF", "is_active": True,
             "staff": {"staff_id": 8, "branch_id": "B2", "position": "Branch MANAGER"}},
            {"user_id": 4, "role": "MANAGER", "is_active": False, "staff": {"staff_id": 9, "branch_id": "B1"}},
        ],
    )
    got = sorted(tuple(r) for r in people.branch_entitlements(t).collect())
    assert got == [
        (1, "B1", "edit_rooms"), (1, "B1", "manage_showtimes"), (1, "B2", "edit_rooms"), (1, "B2", "manage_showtimes"),
        (2, "B1", "edit_rooms"), (2, "B1", "list_rooms"),
        (3, "B2", "edit_rooms"), (3, "B2", "edit_seats"), (3, "B2", "list_rooms"),
    ]


def test_users_page_three_of_twenty_one(spark):
    t = tables(spark, users=[{"user_id": i, "created_at": ts("2024-01-01 00:00:00") + dt.timedelta(days=i)}
                             for i in range(1, 22)])
    page = people.users_page(t, page=3, limit=10).collect()
    assert [(r["user_id"], r["total"], r["total_pages"]) for r in page] == [(1, 21, 3)]


def test_occupancy_with_zero_and_missing_showtimes(spark):
    t = tables(
        spark,
        movies=[{"movie_id": "M1", "title": "Hết vé"}, {"movie_id": "M2", "title": "Chưa chiếu"}],
        showtimes=[{"showtime_id": "S1", "movie_id": "M1", "booked_seats": 100, "available_seats": 0},
                   {"showtime_id": "S2", "movie_id": "M1", "booked_seats": 20, "available_seats": 80}],
    )
    got = {r["movie_id"]: r for r in revenue.movie_stats(t).collect()}
    assert got["M1"]["avg_occupancy_rate"] == pytest.approx(25.0)
    assert got["M1"]["avg_capacity_pct"] == pytest.approx((100.0 + 20.0) / 2)
    m2 = got["M2"]
    assert (m2["total_showtimes"], m2["total_tickets_sold"], m2["total_revenue"], m2["avg_occupancy_rate"]) == (0, None, None, None)


def test_seat_inventory_prefers_paid_holder(spark):
    t = tables(
        spark,
        showtimes=[{"showtime_id": "S1", "room_id": "R1"}],
        seats=[{"seat_id": 1, "room_id": "R1"}, {"seat_id": 2, "room_id": "R1"}, {"seat_id": 3, "room_id": "R1"}],
        bookings=[{"booking_id": "BK2", "expires_at": ts("2024-12-01 10:15:00")}],
        tickets=[
            {"ticket_id": 1, "showtime_id": "S1", "seat_id": 1, "booking_id": "BK9", "status": "USED"},
            {"ticket_id": 2, "showtime_id": "S1", "seat_id": 1, "booking_id": "BK1", "status": "RESERVED"},
            {"ticket_id": 3, "showtime_id": "S1", "seat_id": 2, "booking_id": "BK2", "status": "RESERVED"},
            {"ticket_id": 4, "showtime_id": "S1", "seat_id": 3, "booking_id": "BK3", "status": "CANCELLED"},
            {"ticket_id": 5, "showtime_id": "S1", "seat_id": 4, "booking_id": "BK4", "status": "CONFIRMED"},
        ],
    )
    inv = {r["seat_id"]: (r["status"], r["booking_id"], r["locked_until"])
           for r in sales.expand_seat_inventory(t).collect()}
    assert inv == {1: ("BOOKED", "BK9", None), 2: ("RESERVED", "BK2", ts("2024-12-01 10:15:00").replace(tzinfo=None)),
                   3: ("AVAILABLE", None, None)}


def test_genre_list_binary_order_keeps_near_duplicates(spark):
    t = tables(spark, genres=[{"genre_id": "G2", "genre_name": "hài"}, {"genre_id": "G1", "genre_name": "Hài "},
                              {"genre_id": "G3", "genre_name": "Hài"}])
    assert [r["genre_id"] for r in catalog.genre_list(t).collect()] == ["G3", "G1", "G2"]


def test_candidates_against_schedule(spark):
    """The room has 10:00-12:00; only the candidate starting at 12:00 is free."""
    t = tables(spark, showtimes=[{"showtime_id": "S1", "room_id": "R1", "status": "ACTIVE",
                                  "start_time": ts("2024-05-01 10:00:00"), "end_time": ts("2024-05-01 12:00:00")}])
    cands = spark.createDataFrame([
        ("R1", "C1", ts("2024-05-01 12:00:00"), ts("2024-05-01 14:00:00")),
        ("R1", "C2", ts("2024-05-01 11:59:00"), ts("2024-05-01 13:00:00")),
        ("R1", "C3", ts("2024-05-01 09:00:00"), ts("2024-05-01 13:00:00")),
        ("R1", "C4", ts("2024-05-01 10:30:00"), ts("2024-05-01 11:00:00")),
    ], "room_id string, showtime_id string, start_time timestamp, end_time timestamp")
    clash = sorted(r["showtime_id_a"] for r in schedule.showtime_conflicts(t, cands).collect())
    assert clash == ["C2", "C3", "C4"]


def test_double_sale_lists_only_offending_seats(spark):
    t = tables(spark, tickets=[
        {"ticket_id": 3, "showtime_id": "S1", "seat_id": 1, "status": "USED"},
        {"ticket_id": 1, "showtime_id": "S1", "seat_id": 1, "status": "RESERVED"},
        {"ticket_id": 2, "showtime_id": "S1", "seat_id": 1, "status": "CANCELLED"},
        {"ticket_id": 4, "showtime_id": "S1", "seat_id": 2, "status": "CONFIRMED"},
        {"ticket_id": 5, "showtime_id": "S2", "seat_id": 1, "status": "CONFIRMED"},
    ])
    from marquee.operators import audits

    got = [tuple(r) for r in audits.seat_double_sales(t).collect()]
    assert got == [("S1", 1, 2, [1, 3])]
