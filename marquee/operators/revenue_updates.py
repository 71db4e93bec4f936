"""Bring revenue facts and sales totals up to date after a command log, without a full rebuild.

The log's accepted requests name the showtimes whose sales can have changed. Only their sales are
summed again after the log, and compared booking by booking with those before it. Everything else
follows from the bookings that differ: the days to replace in the fact tables, and the movies and
showtimes that need new totals. The other sales of these days are the same before and after.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.revenue import branch_facts, movie_facts, qualifying_sales
from marquee.sources.tables import TableSet


@dataclass
class SalesUpdate:
    """What a change of sales does to the facts and totals.

    ``branch_facts`` and ``movie_facts`` are whole new facts of the days that changed, except for
    ``emptied_days``, which have no sales any more. ``report`` has old and new totals per day and branch.
    """

    report: DataFrame
    branch_facts: DataFrame
    movie_facts: DataFrame
    emptied_days: DataFrame
    showtime_totals: DataFrame
    movies: DataFrame


def touched_showtimes(before: TableSet, after: TableSet, outcomes: DataFrame) -> DataFrame:
    """Showtimes that accepted requests added, or of which they paid or cancelled a booking."""
    accepted = before.requests.join(outcomes.where("accepted").select("request_id"), "request_id", "left_semi")
    booked = accepted.where(F.col("command").isin("PAY", "CANCEL_BOOKING")).select("booking_id").distinct()
    return (after.bookings.join(booked, "booking_id", "left_semi").select("showtime_id")
            .unionByName(accepted.where("command = 'SCHEDULE'").select("showtime_id")).distinct())


def _sales_of(t: TableSet, shows: DataFrame, *keep: str) -> DataFrame:
    """Qualifying sales of these showtimes; other bookings and payments drop out before they are summed."""
    bookings = t.bookings.join(shows.select("showtime_id"), "showtime_id", "left_semi")
    payments = t.payments.join(bookings.select("booking_id"), "booking_id", "left_semi")
    return qualifying_sales(t.with_tables(showtimes=shows, bookings=bookings, payments=payments), keep=keep).checkpoint()


def _on_days(rows: DataFrame, days: DataFrame) -> DataFrame:
    """Rows whose ``revenue_date`` is in ``days``, where null equals null.

    A year has 365 days however much is sold, so the days go to the rows, which stay where they are.
    """
    days = F.broadcast(days.select(F.col("revenue_date").alias("_day")))
    return rows.join(days, F.col("revenue_date").eqNullSafe(F.col("_day")), "left_semi")


def sales_update(before: TableSet, after: TableSet, showtimes: DataFrame) -> SalesUpdate:
    """New facts and totals, when only sales of ``showtimes`` can differ between the two sets of tables."""
    touched = after.showtimes.join(showtimes, "showtime_id", "left_semi").checkpoint()
    days = touched.select(F.to_date("start_time").alias("revenue_date")).distinct()
    shows = _on_days(before.showtimes.withColumn("revenue_date", F.to_date("start_time")), days).join(
        touched.select("showtime_id", F.lit(True).alias("touched")).distinct(), "showtime_id", "left")
    old, new = _sales_of(before, shows, "touched"), _sales_of(after, touched)
    was = old.where("touched").select(new.columns)
    changed = (was.withColumn("_side", F.lit(-1)).unionByName(new.withColumn("_side", F.lit(1)))
               .groupBy(*new.columns).agg(F.sum("_side").alias("_side")).where("_side != 0").checkpoint())
    changed_days = changed.select("revenue_date").distinct()
    now = _on_days(old.where("touched is null").select(new.columns).unionByName(new), changed_days)
    facts = branch_facts(now)
    shows = changed.select("showtime_id").distinct()
    totals = shows.join(new.groupBy("showtime_id").agg(F.sum("paid_amount_sum").alias("sold")), "showtime_id", "left").select(
        "showtime_id", F.coalesce("sold", F.lit(0)).cast("decimal(18,2)").alias("revenue"))
    emptied = changed_days.exceptAll(now.select("revenue_date").distinct())
    report = _compared(branch_facts(_on_days(old, changed_days)), facts)
    return SalesUpdate(report, facts, movie_facts(now), emptied, totals, changed.select("movie_id").distinct())


def _compared(old: DataFrame, new: DataFrame) -> DataFrame:
    """Totals per day and branch in two versions of the branch facts, where they differ."""
    measures = {"revenue": "total_revenue", "net": "net_revenue", "tickets": "total_tickets_sold", "bookings": "total_bookings"}
    sides = old.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
    totals = [F.coalesce(F.sum(F.when(side, F.col(column))), F.lit(0)).cast(old.schema[column].dataType).alias(f"{name}_{when}")
              for name, column in measures.items() for when, side in (("before", ~F.col("_new")), ("after", F.col("_new")))]
    differs = " or ".join(f"{name}_before != {name}_after" for name in measures)
    return sides.groupBy("revenue_date", "branch_id").agg(*totals).where(differs)


def movie_totals(facts: DataFrame, movies: DataFrame) -> DataFrame:
    """All-time revenue and tickets of ``movies``, summed from the daily movie facts; 0 without sales."""
    sums = facts.groupBy("movie_id").agg(F.sum("total_revenue").alias("sold"), F.sum("total_tickets_sold").alias("tickets"))
    return movies.join(sums, "movie_id", "left").select(
        "movie_id", F.coalesce("sold", F.lit(0)).cast("decimal(18,2)").alias("total_revenue"),
        F.coalesce("tickets", F.lit(0)).cast("long").alias("total_tickets_sold"))
