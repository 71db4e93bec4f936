"""Admission analytics over the door-scan log.

The scan log arrives at least once; :class:`TableSet` serves it without redelivered copies.
All dates and hours are UTC. A check-in's offset is the number of minute boundaries from
the show's start to the scan (negative when early), and means are integer means truncated
toward zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.exprs import minute_offset, sunday_week, trunc_div, utc
from marquee.sources.tables import TableSet


def period_start(period: str, as_of: dt.datetime, date: dt.date | None = None):
    """Lower bound (and optional upper bound) of a reporting period.

    ``daily`` is the date ``date`` (default: the date of ``as_of``); ``weekly`` is
    everything from ``as_of`` minus 7 days; ``monthly`` from ``as_of`` minus one month.
    The last two have no upper bound.
    """
    if period == "daily":
        d = date or as_of.date()
        lo = dt.datetime.combine(d, dt.time())
        return lo, lo + dt.timedelta(days=1)
    if period == "weekly":
        return as_of - dt.timedelta(days=7), None
    if period == "monthly":
        month = as_of.month - 1 or 12
        year = as_of.year - (1 if as_of.month == 1 else 0)
        day = min(as_of.day, [31, 29 if year % 4 == 0 and (year % 100 or year % 400 == 0) else 28,
                              31, 30, 31, 30, 31, 31, 30, 31, 30, 31][month - 1])
        return as_of.replace(year=year, month=month, day=day), None
    raise ValueError(f"unknown period {period!r}")


def _in_period(history: DataFrame, period: str | None, as_of, date=None) -> DataFrame:
    if period is None:
        return history
    lo, hi = period_start(period, as_of, date)
    history = history.where(F.col("action_timestamp") >= utc(lo))
    if hi is not None:
        history = history.where(F.col("action_timestamp") < utc(hi))
    return history


def _scans(t: TableSet, period: str | None, as_of, date, cols: list[str]) -> DataFrame:
    """The raw scan log in a period, projected; copies are removed later by the caller."""
    return _in_period(t.raw("checkin_history"), period, as_of, date).select(*cols)


def join_tickets(scans: DataFrame, tickets: DataFrame, how: str = "inner") -> DataFrame:
    """Scans joined to their tickets by a shuffle.

    Left to choose, Spark goes by the size of the files, and well-packed files of many millions
    of tickets are small enough for a broadcast, which the driver has to hold.
    """
    return scans.join(tickets.hint("merge"), "ticket_id", how)


def enriched_checkins(t: TableSet, period: str | None = None, as_of=None, date=None,
                      branch_id: str | None = None) -> DataFrame:
    """Scans joined to their ticket (branch) and show (movie, start time), one row per scan.

    Redelivered copies are dropped right after the ticket join, so the log is shuffled
    once, by ticket_id, instead of first by history_id.
    """
    h = _scans(t, period, as_of, date, ["history_id", "ticket_id", "action_by", "action_timestamp"])
    tickets = t.tickets.select("ticket_id", "showtime_id", "branch_id")
    if branch_id is not None:
        tickets = tickets.where(F.col("branch_id") == branch_id)
    shows = t.showtimes.select("showtime_id", "movie_id", "start_time")
    return t.distinct_rows("checkin_history", join_tickets(h, tickets)).join(shows, "showtime_id")


def _summary_measures():
    offset = minute_offset("start_time", "action_timestamp")
    return [
        F.count(F.lit(1)).alias("total_checkins"),
        F.countDistinct("action_by").alias("staff_count"),
        F.countDistinct("movie_id").alias("unique_movies"),
        F.countDistinct("branch_id").alias("unique_branches"),
        F.min("action_timestamp").alias("first_checkin"),
        F.max("action_timestamp").alias("last_checkin"),
        trunc_div(F.sum(offset), F.count(offset)).alias("avg_checkin_time_from_showtime"),
    ]


def checkin_summary_daily(t: TableSet, date=None, branch_id: str | None = None,
                          as_of=None) -> DataFrame:
    """Per UTC scan date (or for one ``date``): check-ins, staff, movies, branches, times."""
    src = enriched_checkins(t, "daily" if date is not None else None, as_of, date, branch_id)
    return src.groupBy(F.to_date("action_timestamp").alias("stats_date")).agg(*_summary_measures())


def checkin_summary_weekly(t: TableSet, as_of=None, branch_id: str | None = None) -> DataFrame:
    """Per (year, Sunday-start week): the daily measures plus the first and last observed date."""
    src = enriched_checkins(t, "weekly" if as_of is not None else None, as_of, None, branch_id)
    day = F.to_date("action_timestamp")
    return (
        src.withColumn("_d", day)
        .groupBy(F.year("_d").alias("year"), sunday_week(F.col("_d")).alias("week_number"))
        .agg(F.min("_d").alias("week_start"), F.max("_d").alias("week_end"), *_summary_measures())
    )


def checkin_summary_monthly(t: TableSet, as_of=None, branch_id: str | None = None) -> DataFrame:
    """Per (year, calendar month) of the scan time."""
    src = enriched_checkins(t, "monthly" if as_of is not None else None, as_of, None, branch_id)
    return src.groupBy(
        F.year("action_timestamp").alias("year"), F.month("action_timestamp").alias("month_number")
    ).agg(*_summary_measures())


def checkins_by_hour(t: TableSet, date=None, branch_id: str | None = None) -> DataFrame:
    """Check-ins per UTC date and hour (or per hour of one ``date``); empty hours are absent."""
    h = _scans(t, "daily" if date is not None else None, None, date,
               ["history_id", "ticket_id", "action_timestamp"])
    tickets = t.tickets.select("ticket_id", "branch_id")
    if branch_id is not None:
        tickets = tickets.where(F.col("branch_id") == branch_id)
    return (
        t.distinct_rows("checkin_history", join_tickets(h, tickets, "left_semi"))
        .groupBy(
            F.to_date("action_timestamp").alias("checkin_date"),
            F.hour("action_timestamp").cast("int").alias("hour"),
        )
        .agg(F.count(F.lit(1)).alias("checkin_count"))
        .orderBy("checkin_date", "hour")
    )


def staff_performance(t: TableSet, period: str, as_of, date=None,
                      branch_id: str | None = None) -> DataFrame:
    """Scans per staff member over a period, busiest first."""
    h = _scans(t, period, as_of, date, ["history_id", "ticket_id", "action_by", "action_timestamp"])
    tickets = t.tickets.select("ticket_id", "branch_id")
    if branch_id is not None:
        tickets = tickets.where(F.col("branch_id") == branch_id)
    return (
        t.distinct_rows("checkin_history", join_tickets(h, tickets, "left_semi"))
        .groupBy(F.col("action_by").alias("staff_name"))
        .agg(
            F.count(F.lit(1)).alias("checkin_count"),
            F.min("action_timestamp").alias("first_checkin"),
            F.max("action_timestamp").alias("last_checkin"),
        )
        .orderBy(F.col("checkin_count").desc(), F.col("staff_name").asc_nulls_first())
    )


def top_checkin_movies(t: TableSet, period: str, as_of, date=None,
                       branch_id: str | None = None, k: int = 5) -> DataFrame:
    """The ``k`` movies with the most scans over a period."""
    src = enriched_checkins(t, period, as_of, date, branch_id)
    return (
        src.groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("checkin_count"))
        .join(t.movies.select("movie_id", "title"), "movie_id")
        .select("movie_id", "title", "checkin_count")
        .orderBy(F.col("checkin_count").desc(), "movie_id")
        .limit(k)
    )


def _history_arrays(history: DataFrame) -> DataFrame:
    """Per ticket: its scans newest first (ties: larger history_id first).

    Copies of a scan are identical entries, so ``array_distinct`` drops them inside the
    per-ticket aggregate; the raw log needs no separate deduplication.
    """
    entry = F.struct(
        F.col("action_timestamp").alias("action_timestamp"),
        F.col("history_id").alias("history_id"),
        F.col("action").alias("action"),
        F.col("action_by").alias("action_by"),
    )
    return history.groupBy("ticket_id").agg(
        F.sort_array(F.array_distinct(F.collect_list(entry)), asc=False).alias("_h")
    )


def latest_ticket_action(t: TableSet) -> DataFrame:
    """The newest scan-log entry of every ticket (a plain max aggregate, no window).

    Copies are identical rows and cannot change a maximum, so the raw log is aggregated
    directly.
    """
    latest = t.raw("checkin_history").groupBy("ticket_id").agg(
        F.max(F.struct("action_timestamp", "history_id", "action", "action_by")).alias("m")
    )
    return latest.select(
        "ticket_id",
        F.col("m.history_id").alias("history_id"),
        F.col("m.action").alias("last_action"),
        F.col("m.action_timestamp").alias("last_action_time"),
        F.col("m.action_by").alias("last_action_by"),
    )


def checkin_history_page(t: TableSet, page: int = 1, limit: int = 20,
                         branch_id: str | None = None, date=None,
                         action_by: str | None = None) -> DataFrame:
    """A page of the enriched scan log, newest first, with the total number of matches."""
    from marquee.functions.exprs import contains_ci

    h = _scans(t, "daily" if date is not None else None, None, date,
               ["history_id", "ticket_id", "ticket_number", "action", "action_by", "action_timestamp"])
    if action_by:
        h = h.where(contains_ci("action_by", action_by))
    shows = t.showtimes.select("showtime_id", "movie_id", "room_id", F.col("branch_id").alias("_sb"))
    tickets = t.tickets.select("ticket_id", F.col("showtime_id"))
    j = (
        t.distinct_rows("checkin_history", join_tickets(h, tickets))
        .join(shows, "showtime_id")
        .join(t.movies.select("movie_id", "title"), "movie_id")
        .join(t.rooms.select("room_id", "room_name"), "room_id")
        .join(t.branches.select(F.col("branch_id").alias("_sb"), "branch_name"), "_sb")
    )
    if branch_id is not None:
        j = j.where(F.col("_sb") == branch_id)
    order = [F.col("action_timestamp").desc(), F.col("history_id").desc()]
    rows = j.select(
        "history_id", "ticket_number", "action", "action_by", "action_timestamp", "title",
        "room_name", "branch_name",
    ).orderBy(*order).offset((page - 1) * limit).limit(limit)
    total = j.agg(F.count(F.lit(1)).alias("total_count"))
    return rows.crossJoin(total).orderBy(*order)


HISTORY_ENTRY = "array<struct<history_id:bigint,action:string,action_timestamp:timestamp,action_by:string>>"


def ticket_dossier(t: TableSet, keys: DataFrame | None = None) -> DataFrame:
    """Full record of each ticket: show, movie, genre, place, seat, sale state and scans.

    The seat's sale state comes from the live-ticket holds on (showtime, seat); a ticket
    whose seat is not in its show's room has no inventory row and drops out. The latest
    action is the head of the ticket's newest-first history, so one aggregation serves both.
    """
    from marquee.operators.sales import seat_holds

    tk = t.tickets
    if keys is not None:
        tk = tk.join(keys.select("ticket_id"), "ticket_id", "left_semi")
    shows = t.showtimes.select(
        "showtime_id", "movie_id", F.col("branch_id").alias("_sb"), F.col("room_id").alias("_sr"),
        "start_time",
    )
    seats = t.seats.select(
        "seat_id", F.col("room_id").alias("_sr"), "seat_row", F.col("seat_number").alias("seat_no"),
        "type_name",
    )
    holds = seat_holds(t, with_lock=False).select("showtime_id", "seat_id", F.col("status").alias("_hold"))
    hist = _history_arrays(t.raw("checkin_history"))
    j = (
        tk.select("ticket_id", "ticket_number", "status", "showtime_id", "seat_id")
        .join(shows, "showtime_id")
        .join(t.movies.select("movie_id", "title", "genre_id"), "movie_id")
        .join(t.genres.select("genre_id", "genre_name"), "genre_id")
        .join(t.branches.select(F.col("branch_id").alias("_sb"), "branch_name"), "_sb")
        .join(t.rooms.select(F.col("room_id").alias("_sr"), "room_name"), "_sr")
        .join(seats, ["seat_id", "_sr"])
        .join(holds, ["showtime_id", "seat_id"], "left")
        .join(hist, "ticket_id", "left")
    )
    history = F.transform(
        F.coalesce(F.col("_h"), F.array()),
        lambda e: F.struct(
            e["history_id"].alias("history_id"), e["action"].alias("action"),
            e["action_timestamp"].alias("action_timestamp"), e["action_by"].alias("action_by"),
        ),
    ).cast(HISTORY_ENTRY)
    head = F.col("_h").getItem(0)
    return j.select(
        "ticket_id", "ticket_number", "status", "showtime_id", "start_time", "title",
        "genre_name", "branch_name", "room_name", "seat_row", "seat_no", "type_name",
        F.coalesce("_hold", F.lit("AVAILABLE")).alias("seat_sale_status"),
        head["action"].alias("last_action"),
        head["action_timestamp"].alias("last_action_time"),
        head["action_by"].alias("last_action_by"),
        history.alias("history"),
    )
