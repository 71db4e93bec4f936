"""Plan shape: filters reach the scans, batch reports run without Python, joins are equi-joins."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from marquee.plans import catalog, checkins, revenue, sales
from marquee.sources.tables import SCHEMAS


def _plan(df) -> str:
    return _formatted(df)


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


READ_ONLY = [
    revenue.movie_revenue_summary, revenue.movie_revenue_daily, revenue.dashboard_kpis,
    revenue.genre_stats, revenue.movie_stats, revenue.revenue_facts_agree,
    catalog.active_movies, catalog.branch_directory, catalog.search_users, catalog.users_page,
    catalog.branch_schedule, catalog.upcoming_showtimes, catalog.showtime_conflicts,
    catalog.delete_blockers, sales.showtime_seat_map, sales.unavailable_seats, sales.booking_quotes,
    sales.ticket_lookup, sales.search_tickets, sales.payment_anomalies, sales.seat_double_sales,
    checkins.checkin_summary_daily, checkins.checkin_summary_weekly, checkins.top_checkin_movies,
    checkins.latest_ticket_action, checkins.checkin_history_page, checkins.ticket_dossier,
]


@pytest.mark.parametrize("job", READ_ONLY, ids=lambda f: f.__name__)
def test_no_python_in_batch_reports(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


@pytest.mark.parametrize("job", [j for j in READ_ONLY if j not in (
    catalog.users_page, revenue.dashboard_kpis, checkins.checkin_history_page)], ids=lambda f: f.__name__)
def test_no_nested_loop_joins(spark, small_dir, job):
    assert "NestedLoopJoin" not in _plan(job(spark, small_dir))


def test_flagship_pushes_date_range_and_statuses(spark, small_dir):
    df = revenue.movie_revenue_summary(spark, small_dir)
    text = _formatted(df)
    assert "EqualTo(payment_status,SUCCESS)" in text
    assert "EqualTo(status,CONFIRMED)" in text
    assert "GreaterThanOrEqual(start_time,2024-01-01" in text
    assert "LessThan(start_time,2024-07-01" in text


def test_scans_read_only_needed_columns(spark, small_dir):
    df = checkins.checkins_by_hour(spark, small_dir)
    text = _formatted(df)
    assert "ReadSchema: struct<history_id:bigint,ticket_id:bigint,action_timestamp:timestamp>" in text


def test_overlap_audit_joins_on_room_and_day(spark, small_dir):
    plan = _plan(catalog.showtime_conflicts(spark, small_dir))
    assert "_day" in plan and "room_id" in plan


def test_change_jobs_run_without_python(spark, small_dir):
    from marquee.operators import booking, request_log, scheduling
    from marquee.sources.tables import TableSet

    t = TableSet(spark, small_dir)
    for cs in (scheduling.schedule_showtimes(t), booking.place_bookings(t), request_log.apply_request_log(t)):
        for df in [cs.outcomes, *cs.tables.values(), *cs.appends.values()]:
            plan = _formatted(df)
            assert "Python" not in plan and "InPandas" not in plan


@pytest.fixture(scope="module")
def many_tickets(spark, tmp_path_factory) -> str:
    """Two million tickets in small files, and no scans."""
    folder = str(tmp_path_factory.mktemp("tickets"))
    ids = spark.range(2_000_000).select(F.xxhash64("id").alias("ticket_id"), F.substring(F.md5(F.col("id").cast("string")), 1, 20).alias("booking_id"))
    ids.write.parquet(f"{folder}/tickets.parquet")
    spark.createDataFrame([], SCHEMAS["checkin_history"]).write.parquet(f"{folder}/checkin_history.parquet")
    return folder


@pytest.mark.parametrize("job", [checkins.checkins_by_hour, checkins.staff_performance], ids=lambda f: f.__name__)
def test_many_tickets_are_not_broadcast(spark, many_tickets, job):
    plan = _plan(job(spark, many_tickets))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


@pytest.fixture(scope="module")
def packed_tickets(spark, tmp_path_factory) -> str:
    """Two million tickets that take little room on disk, and a few scans of them."""
    folder = str(tmp_path_factory.mktemp("packed"))
    tickets = spark.range(2_000_000).select(
        F.col("id").alias("ticket_id"), F.lit("ST1").alias("showtime_id"), F.lit("BR1").alias("branch_id"))
    tickets.write.parquet(f"{folder}/tickets.parquet")
    scans = spark.range(50).select(
        F.col("id").alias("history_id"), (F.col("id") * 40_000).alias("ticket_id"), F.lit("door").alias("action_by"),
        F.lit("2024-11-20 18:00:00").cast("timestamp").alias("action_timestamp"))
    scans.write.parquet(f"{folder}/checkin_history.parquet")
    shows = spark.range(1).select(F.lit("ST1").alias("showtime_id"), F.lit("MV1").alias("movie_id"), F.lit("2024-11-20 18:30:00").cast("timestamp").alias("start_time"))
    shows.write.parquet(f"{folder}/showtimes.parquet")
    return folder


@pytest.mark.parametrize("job", [
    checkins.staff_performance, checkins.checkins_by_hour, checkins.checkin_summary_daily], ids=lambda f: f.__name__)
def test_tickets_are_not_broadcast_however_small_their_files(spark, packed_tickets, job):
    df = job(spark, packed_tickets)
    rows = df.collect()
    assert [r["total_checkins" if "total_checkins" in df.columns else "checkin_count"] for r in rows] == [50]
    joins = re.findall(r"(\w+Join)\b[^\n]*\nLeft keys \[1\]: \[ticket_id#", _plan(df))
    assert joins and set(joins) == {"SortMergeJoin"}


def test_orphans_are_counted_without_joins(spark, small_dir):
    assert "Join" not in _plan(sales.orphan_references(spark, small_dir))


def test_tasks_stay_small_where_the_session_has_few_shuffle_partitions(spark, small_dir):
    plan = _plan(sales.payment_anomalies(spark, small_dir))
    assert min(map(int, re.findall(r"hashpartitioning\(booking_id#\d+, (\d+)\)", plan))) >= 200
