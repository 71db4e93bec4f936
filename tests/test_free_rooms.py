"""Gaps between showtimes during opening hours."""

from __future__ import annotations

import datetime as dt

import pytest

from marquee.operators import schedule
from marquee.plans import catalog
from tests.helpers import assert_same
from tests.test_edge_cases import tables, ts


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_gaps_equal_sql(spark, folder, request):
    path = request.getfixturevalue(folder)
    assert_same(catalog.free_room_slots(spark, path), path, catalog.FREE_ROOM_SLOTS_SQL)


def test_overlapping_and_late_shows(spark):
    """Made-up shows: one inside another, one that runs past midnight, one from the day before, one cancelled."""
    times = [("01 11:00", "01 13:00"), ("01 11:30", "01 12:00"), ("01 23:00", "02 01:00"), ("02 07:00", "02 08:30"), ("02 08:30", "02 09:00")]
    shows = [{"showtime_id": f"S{k}", "room_id": "R", "status": "ACTIVE", "start_time": ts(f"2024-12-{a}:00"), "end_time": ts(f"2024-12-{b}:00")}
             for k, (a, b) in enumerate(times)]
    t = tables(spark, branches=[{"branch_id": "B", "status": "ACTIVE", "opening_time": "08:00", "closing_time": "02:00"}],
               rooms=[{"room_id": "R", "branch_id": "B", "status": "ACTIVE"}, {"room_id": "X", "branch_id": "B", "status": "CLOSED"}],
               showtimes=[*shows, shows[0] | {"showtime_id": "off", "status": "CANCELLED", "start_time": ts("2024-12-01 08:00:00")}],
               movies=[{"movie_id": f"M{d}", "status": "ACTIVE", "duration": d} for d in (60, 61, 180, 181, 0)])
    got = schedule.free_room_slots(t, dt.date(2024, 12, 1), dt.date(2024, 12, 2)).selectExpr(
        "date_format(free_from, 'dd HH:mm')", "date_format(free_until, 'dd HH:mm')", "movies_that_fit").collect()
    assert {tuple(r) for r in got} == {("01 08:00", "01 11:00", 3), ("01 13:00", "01 23:00", 4), ("02 01:00", "02 02:00", 1), ("02 09:00", "03 02:00", 4)}
