"""Facts and totals that are updated after a command log equal those that are built anew."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marquee.operators import revenue as ops
from marquee.operators import revenue_updates
from marquee.plans import revenue
from marquee.sources.tables import TableSet
from tests.test_edge_cases import tables, ts


def same(a, b):
    b = b.select(a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_update_equals_full_build(spark, folder, request, tmp_path):
    path, state, facts = request.getfixturevalue(folder), str(tmp_path / "state"), str(tmp_path / "facts")
    revenue.build_daily_branch_revenue(spark, path, f"{facts}/daily_branch_revenue")
    revenue.build_daily_movie_revenue(spark, path, f"{facts}/daily_movie_revenue")
    written = {p: p.stat().st_mtime_ns for p in (tmp_path / "facts" / "daily_branch_revenue").glob("*/*.parquet")}
    report = revenue.update_daily_revenue(spark, path, state, facts).collect()

    before, after = TableSet(spark, path), TableSet(spark, f"{state},{path}")
    new = ops.build_daily_branch_revenue(after)
    assert same(new, spark.read.parquet(f"{facts}/daily_branch_revenue"))
    assert same(ops.build_daily_movie_revenue(after), spark.read.parquet(f"{facts}/daily_movie_revenue"))

    def totals(df):
        return {(r.revenue_date, r.branch_id): (r.total_revenue, r.net_revenue, r.total_tickets_sold, r.total_bookings) for r in df.collect()}

    old, new = totals(ops.build_daily_branch_revenue(before)), totals(new)
    expected = {k: (old.get(k, (0,) * 4), new.get(k, (0,) * 4)) for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
    assert expected and {(r[0], r[1]): (tuple(r[2::2]), tuple(r[3::2])) for r in report} == expected
    changed = {f"revenue_date={day or '__HIVE_DEFAULT_PARTITION__'}" for day, _ in expected}
    assert all(p.exists() and p.stat().st_mtime_ns == at for p, at in written.items() if p.parent.name not in changed)

    movies, _, shows = ops.refresh_sales_totals(after)
    was_movies, _, was_shows = ops.refresh_sales_totals(before)
    assert same(movies.exceptAll(was_movies), spark.read.parquet(f"{state}/movie_totals").join(movies.select("movie_id"), "movie_id", "left_semi"))
    shows, was_shows = (df.select("showtime_id", "revenue") for df in (shows, was_shows))
    found = spark.read.parquet(f"{state}/showtime_totals")
    assert found.exceptAll(shows).isEmpty() and shows.where("revenue != 0").exceptAll(was_shows).exceptAll(found).isEmpty()


def test_unchanged_sales_stay_where_they_are(spark, mid_dir):
    """Days are sent to the sales, and only sales of touched showtimes are compared."""
    t = TableSet(spark, mid_dir)
    cancelled = t.bookings.where("status = 'CONFIRMED'").orderBy("booking_id").limit(1)
    bookings = t.bookings.join(cancelled.select("booking_id", F.lit("CANCELLED").alias("_new")), "booking_id", "left")
    after = t.with_tables(bookings=bookings.withColumn("status", F.coalesce("_new", "status")).select(t.bookings.columns))
    update = revenue_updates.sales_update(t, after, cancelled.select("showtime_id"))
    assert len(update.report.collect()) == 1
    assert same(update.branch_facts, ops.build_daily_branch_revenue(after).join(update.report.select("revenue_date"), "revenue_date", "left_semi"))
    for df in (update.report, update.branch_facts, update.movie_facts):
        assert "hashpartitioning(coalesce(revenue_date" not in df._jdf.queryExecution().executedPlan().toString()


def test_a_day_can_lose_its_last_sale(spark, tmp_path):
    """Made-up rows: one booking is cancelled, one stays, one is paid twice."""
    shows = [{"showtime_id": s, "movie_id": "M", "branch_id": "B", "start_time": at and ts(f"{at} 19:00:00")}
             for s, at in (("gone", "2024-12-20"), ("kept", "2024-12-21"), ("undated", None))]
    pays = [{"payment_id": f"{k}{n}", "booking_id": k, "payment_status": "SUCCESS", "amount": Decimal(200), "final_amount": Decimal(150)}
            for k, n in (("gone", 1), ("kept", 1), ("kept", 2), ("undated", 1))]

    def state(status):
        return tables(spark, showtimes=shows, payments=pays, bookings=[
            {"booking_id": s, "showtime_id": s, "ticket_quantity": 2, "status": "CONFIRMED" if s == "kept" else status} for s in ("gone", "kept", "undated")])

    before, after, path = state("CONFIRMED"), state("CANCELLED"), str(tmp_path / "facts")
    revenue.write_fact_table(ops.build_daily_branch_revenue(before), path)
    update = revenue_updates.sales_update(before, after, after.showtimes.select("showtime_id"))
    revenue.replace_days(update.branch_facts, path, update.emptied_days)
    assert same(ops.build_daily_branch_revenue(after), spark.read.parquet(path))
    assert {(str(r[0]), *map(int, r[2:])) for r in update.report.collect()} == {
        ("2024-12-20", 200, 0, 150, 0, 2, 0, 1, 0), ("None", 200, 0, 150, 0, 2, 0, 1, 0)}
    assert {(r.showtime_id, r.revenue) for r in update.showtime_totals.collect()} == {("gone", 0), ("undated", 0)}
    assert [tuple(r) for r in revenue_updates.movie_totals(ops.build_daily_movie_revenue(after), update.movies).collect()] == [("M", 400, 2)]
