"""Properties: partition-independence, reconciled facts, no double sales, no new overlaps."""

from __future__ import annotations

import datetime as dt
import decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.operators import audits, booking, checkins, revenue, schedule, scheduling
from marquee.sources.tables import SCHEMAS, TableSet
from tests import sequential
from tests.helpers import spark_rows


def test_results_do_not_depend_on_partitioning(spark, mid_dir):
    jobs = [
        lambda t: revenue.movie_revenue_summary(t, "2024-01-01", "2024-06-30"),
        lambda t: checkins.checkin_summary_weekly(t),
        lambda t: checkins.latest_ticket_action(t),
        lambda t: audits.booking_reconciliation(t),
    ]
    t = TableSet(spark, mid_dir)
    before = [sorted(spark_rows(j(t))) for j in jobs]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        shuffled = TableSet(spark, mid_dir, {n: t.raw(n).repartition(5) for n in ["tickets", "checkin_history"]})
        after = [sorted(spark_rows(j(shuffled))) for j in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after


def test_branch_and_movie_facts_reconcile(spark, mid_dir):
    assert revenue.revenue_facts_agree(TableSet(spark, mid_dir)).count() == 0


def test_no_seat_sold_twice_after_bookings(spark, mid_dir):
    t = TableSet(spark, mid_dir)
    cs = booking.place_bookings(t)
    after = t.with_tables(tickets=cs.tables["tickets"])
    assert audits.seat_double_sales(after).count() == audits.seat_double_sales(t).count()


def test_accepted_showtimes_never_overlap_the_schedule(spark, mid_dir):
    t = TableSet(spark, mid_dir)
    cs = scheduling.schedule_showtimes(t)
    accepted = cs.outcomes.where("accepted").select("showtime_id")
    new = cs.tables["showtimes"].join(accepted, "showtime_id", "left_semi")
    clashes = schedule.showtime_conflicts(t.with_tables(showtimes=cs.tables["showtimes"]), new)
    assert clashes.where(F.col("showtime_id_a") != F.col("showtime_id_b")).count() == 0


ROOM_REQUEST = st.tuples(st.integers(0, 40), st.sampled_from([0, 1]), st.integers(0, 3))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(ROOM_REQUEST, min_size=1, max_size=14))
def test_random_schedule_batches_match_one_by_one(spark, mid_dir, reqs):
    """Random requests (made up for the test) on two rooms, some repeating an id."""
    t = TableSet(spark, mid_dir)
    rooms = t.rooms.where("status = 'ACTIVE'").orderBy("room_id").limit(2).collect()
    movie = t.movies.where("status = 'ACTIVE' AND duration > 0").orderBy("movie_id").first()
    base = dt.datetime(2026, 2, 1, 8, 0)
    ts0 = dt.datetime(2024, 12, 2, 9, 0, tzinfo=dt.timezone.utc)
    rows = []
    for i, (slot, room, sid) in enumerate(reqs):
        r = rooms[room]
        row = {c: None for c in SCHEMAS["requests"].fieldNames()}
        row.update(request_id=f"h{i:02d}", request_ts=ts0 + dt.timedelta(seconds=i % 5), command="SCHEDULE",
                   showtime_id=f"H-{sid}", movie_id=movie["movie_id"], branch_id=r["branch_id"],
                   room_id=r["room_id"], base_price=decimal.Decimal("90000.00"),
                   start_time=(base + dt.timedelta(minutes=30 * slot)).strftime("%Y-%m-%dT%H:%M:%S"))
        rows.append(row)
    df = spark.createDataFrame(rows, SCHEMAS["requests"])
    got = {r["request_id"]: (r["accepted"], r["reason"]) for r in scheduling.schedule_showtimes(t, df).outcomes.collect()}
    assert got == sequential.schedule_showtimes(mid_dir, rows)
