"""Revenue facts and the reports built on them.

Revenue is dated by the day of the *show*, not of the payment. A payment qualifies when it
is ``SUCCESS``, its booking is ``CONFIRMED`` and the booking's showtime exists.

Plan shape: payments are first summed per booking (map-side partial aggregation, so a
booking paid many times never moves more than one row per task), then joined to the
confirmed bookings on ``booking_id`` and to the showtimes; the fact grain is reached with
one more aggregation. Optional date bounds are pushed onto ``showtimes.start_time`` so the
scan of showtimes, and everything joined to it, is cut before the joins.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.exprs import ratio_pct, utc
from marquee.sources.tables import TableSet


def _as_date(d: str | dt.date) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def _show_range(showtimes: DataFrame, start: str | dt.date | None, end: str | dt.date | None) -> DataFrame:
    """Showtimes whose UTC show date lies in ``[start, end]``, as a start_time range."""
    if start is not None:
        lo = dt.datetime.combine(_as_date(start), dt.time())
        showtimes = showtimes.where(F.col("start_time") >= utc(lo))
    if end is not None:
        hi = dt.datetime.combine(_as_date(end) + dt.timedelta(days=1), dt.time())
        showtimes = showtimes.where(F.col("start_time") < utc(hi))
    return showtimes


def qualifying_sales(t: TableSet, start=None, end=None, keep: Sequence[str] = ()) -> DataFrame:
    """One row per confirmed booking with at least one successful payment.

    Columns: booking_id, showtime_id, movie_id, branch_id, revenue_date, paid_amount_sum
    (sum of payment ``amount``), paid_final_sum (sum of ``final_amount``), payments,
    ticket_quantity. A booking paid twice contributes both payments to the sums but its
    tickets once. ``keep`` names more columns of the showtimes to add.
    """
    paid = (
        t.payments.where(F.col("payment_status") == "SUCCESS")
        .groupBy("booking_id")
        .agg(
            F.sum("amount").alias("paid_amount_sum"),
            F.sum("final_amount").alias("paid_final_sum"),
            F.count(F.lit(1)).alias("payments"),
        )
    )
    bookings = t.bookings.where(F.col("status") == "CONFIRMED").select(
        "booking_id", "showtime_id", "ticket_quantity"
    )
    shows = _show_range(t.showtimes, start, end).select(
        "showtime_id", "movie_id", "branch_id", F.to_date("start_time").alias("revenue_date"), *keep
    )
    return paid.join(bookings, "booking_id").join(shows, "showtime_id")


def _money_sum(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(18,2)")


def _count_sum(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def branch_facts(sales: DataFrame) -> DataFrame:
    """Daily branch facts of :func:`qualifying_sales`."""
    return (
        sales.groupBy("revenue_date", "branch_id")
        .agg(
            _money_sum("paid_amount_sum").alias("total_revenue"),
            _count_sum("ticket_quantity").alias("total_tickets_sold"),
            F.count(F.lit(1)).alias("total_bookings"),
            _money_sum("paid_final_sum").alias("net_revenue"),
        )
    )


def build_daily_branch_revenue(t: TableSet, start=None, end=None) -> DataFrame:
    """Daily branch facts: (revenue_date, branch_id) with revenue, tickets, bookings, net."""
    return branch_facts(qualifying_sales(t, start, end))


def movie_facts(sales: DataFrame) -> DataFrame:
    """Daily movie facts of :func:`qualifying_sales`."""
    return (
        sales.groupBy("revenue_date", "branch_id", "movie_id")
        .agg(
            _money_sum("paid_amount_sum").alias("total_revenue"),
            _count_sum("ticket_quantity").alias("total_tickets_sold"),
            F.countDistinct("showtime_id").alias("total_showtimes"),
        )
    )


def build_daily_movie_revenue(t: TableSet, start=None, end=None) -> DataFrame:
    """Daily movie facts: (revenue_date, branch_id, movie_id) with revenue, tickets, showtimes."""
    return movie_facts(qualifying_sales(t, start, end))


def _in_dates(df: DataFrame, start, end) -> DataFrame:
    return df.where(F.col("revenue_date").between(F.lit(_as_date(start)), F.lit(_as_date(end))))


def branch_revenue_daily(t: TableSet, start, end, branch_id: str | None = None,
                         facts: DataFrame | None = None) -> DataFrame:
    """Daily branch facts inside an inclusive date range, by date then branch.

    ``facts`` is a stored fact table (partitioned by ``revenue_date``, so the range prunes
    partitions); without it the facts are built for the range only.
    """
    df = facts if facts is not None else build_daily_branch_revenue(t, start, end)
    df = _in_dates(df, start, end)
    if branch_id is not None:
        df = df.where(F.col("branch_id") == branch_id)
    return df.select(
        "revenue_date", "branch_id", "total_revenue", "total_tickets_sold", "total_bookings",
        "net_revenue",
    ).orderBy("revenue_date", "branch_id")


def branch_revenue_summary(t: TableSet, start, end, branch_id: str | None = None,
                           facts: DataFrame | None = None) -> DataFrame:
    """One row of totals over :func:`branch_revenue_daily`; an empty range gives zeros."""
    daily = branch_revenue_daily(t, start, end, branch_id, facts)
    return daily.agg(
        _money_sum("total_revenue").alias("total_revenue"),
        _count_sum("total_tickets_sold").alias("total_tickets_sold"),
        _count_sum("total_bookings").alias("total_bookings"),
        _money_sum("net_revenue").alias("net_revenue"),
    )


def movie_revenue_daily(t: TableSet, start, end, branch_id: str | None = None,
                        facts: DataFrame | None = None) -> DataFrame:
    """Daily movie facts in a date range with title, genre and branch names.

    Facts whose movie, genre or branch is missing drop out. Ordered by date, revenue
    descending, then branch and movie.
    """
    df = facts if facts is not None else build_daily_movie_revenue(t, start, end)
    df = _in_dates(df, start, end)
    if branch_id is not None:
        df = df.where(F.col("branch_id") == branch_id)
    movies = t.movies.select("movie_id", "title", "genre_id")
    genres = t.genres.select("genre_id", "genre_name")
    branches = t.branches.select("branch_id", "branch_name")
    return (
        df.join(movies, "movie_id")
        .join(genres, "genre_id")
        .join(branches, "branch_id")
        .select(
            "revenue_date", "branch_id", "branch_name", "movie_id", "title", "genre_name",
            "total_revenue", "total_tickets_sold", "total_showtimes",
        )
        .orderBy(F.col("revenue_date"), F.col("total_revenue").desc(), "branch_id", "movie_id")
    )


def movie_revenue_summary(t: TableSet, start, end, branch_id: str | None = None,
                          facts: DataFrame | None = None) -> DataFrame:
    """Movies ranked by revenue over a date range (sums of :func:`movie_revenue_daily`).

    A showtime is counted on every day row it appears in; two movies with one title stay
    separate rows.
    """
    daily = movie_revenue_daily(t, start, end, branch_id, facts)
    return (
        daily.groupBy("movie_id", "title")
        .agg(
            _money_sum("total_revenue").alias("total_revenue"),
            _count_sum("total_tickets_sold").alias("total_tickets_sold"),
            _count_sum("total_showtimes").alias("total_showtimes"),
        )
        .orderBy(F.col("total_revenue").desc(), F.col("movie_id"))
    )


def dashboard_kpis(t: TableSet, as_of: dt.datetime, branch_id: str | None = None,
                   facts: DataFrame | None = None) -> DataFrame:
    """One-row dashboard at ``as_of``: today's and this month's sales, running movies, branches.

    The month is the calendar month of ``as_of``, scanned as one fact range; today's and the
    month's measures come from the same scan by conditional sums.
    """
    today = as_of.date()
    month_start = today.replace(day=1)
    next_month = (month_start + dt.timedelta(days=32)).replace(day=1)
    month_end = next_month - dt.timedelta(days=1)
    df = facts if facts is not None else build_daily_branch_revenue(t, month_start, month_end)
    df = _in_dates(df, month_start, month_end)
    if branch_id is not None:
        df = df.where(F.col("branch_id") == branch_id)
    is_today = F.col("revenue_date") == F.lit(today)
    def today_sum(c: str, kind: str) -> F.Column:
        return F.coalesce(F.sum(F.when(is_today, F.col(c))), F.lit(0)).cast(kind)

    sales = df.agg(
        today_sum("total_revenue", "decimal(18,2)").alias("today_revenue"),
        today_sum("total_tickets_sold", "long").alias("today_tickets"),
        today_sum("total_bookings", "long").alias("today_bookings"),
        _money_sum("total_revenue").alias("monthly_revenue"),
        _count_sum("total_tickets_sold").alias("monthly_tickets"),
    )
    at = utc(as_of)
    movies = t.movies.where(
        (F.col("status") == "ACTIVE")
        & (F.col("release_date").cast("timestamp") <= at)
        & (F.col("end_date").cast("timestamp") >= at)
    ).agg(F.count(F.lit(1)).alias("active_movies"))
    branches = t.branches.where(F.col("status") == "ACTIVE").agg(
        F.count(F.lit(1)).alias("total_branches")
    )
    # Three one-row aggregates side by side: a cross join of single rows.
    return sales.crossJoin(movies).crossJoin(branches)


def refresh_sales_totals(t: TableSet) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Recompute the cached sales totals of movies and showtimes from qualifying payments.

    Returns ``(totals, movies, showtimes)``: per-movie totals (every movie, 0 without
    sales), and the two tables with their cached columns replaced.
    """
    per_show = qualifying_sales(t).groupBy("showtime_id", "movie_id").agg(
        F.sum("paid_amount_sum").alias("show_revenue"),
        F.sum("ticket_quantity").alias("show_tickets"),
    )
    per_movie = per_show.groupBy("movie_id").agg(
        F.sum("show_revenue").alias("rev"), F.sum("show_tickets").alias("tix")
    )
    movies = t.movies.join(per_movie, "movie_id", "left")
    totals = movies.select(
        "movie_id",
        F.coalesce("rev", F.lit(0)).cast("decimal(18,2)").alias("total_revenue"),
        F.coalesce("tix", F.lit(0)).cast("long").alias("total_tickets_sold"),
    )
    movie_cols = [c for c in t.movies.columns]
    new_movies = movies.select(
        *[
            F.coalesce("rev", F.lit(0)).cast("decimal(18,2)").alias(c) if c == "total_revenue"
            else F.coalesce("tix", F.lit(0)).cast("long").alias(c) if c == "total_tickets_sold"
            else F.col(c)
            for c in movie_cols
        ]
    )
    shows = t.showtimes.join(per_show.select("showtime_id", "show_revenue"), "showtime_id", "left")
    new_shows = shows.select(
        *[
            F.coalesce("show_revenue", F.lit(0)).cast("decimal(18,2)").alias(c) if c == "revenue"
            else F.col(c)
            for c in t.showtimes.columns
        ]
    )
    return totals, new_movies, new_shows


def revenue_facts_agree(t: TableSet, branch_facts: DataFrame | None = None,
                        movie_facts: DataFrame | None = None) -> DataFrame:
    """(date, branch) pairs where branch facts and summed movie facts disagree."""
    b = (branch_facts if branch_facts is not None else build_daily_branch_revenue(t)).select(
        "revenue_date", "branch_id",
        F.col("total_revenue").alias("branch_revenue"),
        F.col("total_tickets_sold").alias("branch_tickets"),
    )
    m = (
        (movie_facts if movie_facts is not None else build_daily_movie_revenue(t))
        .groupBy("revenue_date", "branch_id")
        .agg(F.sum("total_revenue").alias("movie_revenue"),
             F.sum("total_tickets_sold").alias("movie_tickets"))
    )
    j = b.join(m, ["revenue_date", "branch_id"], "full_outer").select(
        "revenue_date", "branch_id",
        F.coalesce("branch_revenue", F.lit(0)).cast("decimal(18,2)").alias("branch_revenue"),
        F.coalesce("movie_revenue", F.lit(0)).cast("decimal(18,2)").alias("movie_revenue"),
        F.coalesce("branch_tickets", F.lit(0)).cast("long").alias("branch_tickets"),
        F.coalesce("movie_tickets", F.lit(0)).cast("long").alias("movie_tickets"),
    )
    return j.where(
        (F.col("branch_revenue") != F.col("movie_revenue"))
        | (F.col("branch_tickets") != F.col("movie_tickets"))
    )


def genre_stats(t: TableSet) -> DataFrame:
    """Per genre: movie count and the movies' cached revenue and ticket totals (zeros if none)."""
    per_genre = t.movies.groupBy("genre_id").agg(
        F.count(F.lit(1)).alias("movie_count"),
        F.sum("total_revenue").alias("rev"),
        F.sum("total_tickets_sold").alias("tix"),
    )
    return (
        t.genres.join(per_genre, "genre_id", "left")
        .select(
            "genre_id", "genre_name",
            F.coalesce("movie_count", F.lit(0)).cast("long").alias("movie_count"),
            F.coalesce("rev", F.lit(0)).cast("decimal(18,2)").alias("total_revenue"),
            F.coalesce("tix", F.lit(0)).cast("long").alias("total_tickets"),
        )
        .orderBy(F.col("total_revenue").desc(), "genre_id")
    )


def movie_stats(t: TableSet) -> DataFrame:
    """Per movie: showtimes, seats sold, cached revenue and occupancy from showtime counters."""

    booked = F.col("booked_seats")
    avail = F.col("available_seats")
    per_movie = t.showtimes.groupBy("movie_id").agg(
        F.countDistinct("showtime_id").alias("total_showtimes"),
        F.sum("booked_seats").cast("long").alias("total_tickets_sold"),
        F.sum("revenue").cast("decimal(18,2)").alias("total_revenue"),
        F.avg(ratio_pct(booked, avail)).alias("avg_occupancy_rate"),
        F.avg(ratio_pct(booked, booked + avail)).alias("avg_capacity_pct"),
    )
    return t.movies.select("movie_id", "title").join(per_movie, "movie_id", "left").select(
        "movie_id", "title",
        F.coalesce("total_showtimes", F.lit(0)).cast("long").alias("total_showtimes"),
        "total_tickets_sold", "total_revenue", "avg_occupancy_rate", "avg_capacity_pct",
    )
