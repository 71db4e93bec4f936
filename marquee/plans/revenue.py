"""Revenue jobs: fact builds, range reports, dashboard and cached totals."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import revenue as ops
from marquee.operators import revenue_updates
from marquee.operators.request_log import apply_request_log
from marquee.plans.params import DASHBOARD_AS_OF, REPORT_END, REPORT_START
from marquee.sources.sinks import run_folder, write_change_set, write_partitions, write_table
from marquee.sources.tables import TableSet

# Qualifying sales per booking, the base of every revenue statement below.
_SALES_SQL = """
WITH paid AS (
  SELECT booking_id, SUM(amount) AS amt, SUM(final_amount) AS fin
  FROM payments WHERE payment_status = 'SUCCESS' GROUP BY booking_id
), sales AS (
  SELECT b.booking_id, s.showtime_id, s.movie_id, s.branch_id, b.ticket_quantity,
         CAST(timezone('UTC', s.start_time) AS DATE) AS revenue_date, p.amt, p.fin
  FROM paid p JOIN bookings b ON b.booking_id = p.booking_id AND b.status = 'CONFIRMED'
  JOIN showtimes s ON s.showtime_id = b.showtime_id
)"""

DAILY_BRANCH_REVENUE_SQL = _SALES_SQL + """,
facts AS (
  SELECT revenue_date, branch_id,
         CAST(COALESCE(SUM(amt), 0) AS DECIMAL(18,2)) AS total_revenue,
         CAST(COALESCE(SUM(ticket_quantity), 0) AS BIGINT) AS total_tickets_sold,
         CAST(COUNT(*) AS BIGINT) AS total_bookings,
         CAST(COALESCE(SUM(fin), 0) AS DECIMAL(18,2)) AS net_revenue
  FROM sales GROUP BY revenue_date, branch_id
)"""

DAILY_MOVIE_REVENUE_SQL = _SALES_SQL + """,
mfacts AS (
  SELECT revenue_date, branch_id, movie_id,
         CAST(COALESCE(SUM(amt), 0) AS DECIMAL(18,2)) AS total_revenue,
         CAST(COALESCE(SUM(ticket_quantity), 0) AS BIGINT) AS total_tickets_sold,
         CAST(COUNT(DISTINCT showtime_id) AS BIGINT) AS total_showtimes
  FROM sales GROUP BY revenue_date, branch_id, movie_id
)"""

BUILD_DAILY_BRANCH_REVENUE_SQL = DAILY_BRANCH_REVENUE_SQL + "\nSELECT * FROM facts"
BUILD_DAILY_MOVIE_REVENUE_SQL = DAILY_MOVIE_REVENUE_SQL + "\nSELECT * FROM mfacts"

BRANCH_REVENUE_DAILY_SQL = DAILY_BRANCH_REVENUE_SQL + """
SELECT * FROM facts WHERE revenue_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
ORDER BY revenue_date, branch_id"""

BRANCH_REVENUE_SUMMARY_SQL = DAILY_BRANCH_REVENUE_SQL + """
SELECT CAST(COALESCE(SUM(total_revenue), 0) AS DECIMAL(18,2)) AS total_revenue,
       CAST(COALESCE(SUM(total_tickets_sold), 0) AS BIGINT) AS total_tickets_sold,
       CAST(COALESCE(SUM(total_bookings), 0) AS BIGINT) AS total_bookings,
       CAST(COALESCE(SUM(net_revenue), 0) AS DECIMAL(18,2)) AS net_revenue
FROM facts WHERE revenue_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'"""

MOVIE_REVENUE_DAILY_SQL = DAILY_MOVIE_REVENUE_SQL + """,
daily AS (
  SELECT f.revenue_date, f.branch_id, br.branch_name, f.movie_id, m.title, g.genre_name,
         f.total_revenue, f.total_tickets_sold, f.total_showtimes
  FROM mfacts f JOIN movies m ON m.movie_id = f.movie_id
  JOIN genres g ON g.genre_id = m.genre_id
  JOIN branches br ON br.branch_id = f.branch_id
  WHERE f.revenue_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
)"""

MOVIE_REVENUE_DAILY_LIST_SQL = MOVIE_REVENUE_DAILY_SQL + """
SELECT * FROM daily ORDER BY revenue_date, total_revenue DESC, branch_id, movie_id"""

MOVIE_REVENUE_SUMMARY_SQL = MOVIE_REVENUE_DAILY_SQL + """
SELECT movie_id, title,
       CAST(COALESCE(SUM(total_revenue), 0) AS DECIMAL(18,2)) AS total_revenue,
       CAST(COALESCE(SUM(total_tickets_sold), 0) AS BIGINT) AS total_tickets_sold,
       CAST(COALESCE(SUM(total_showtimes), 0) AS BIGINT) AS total_showtimes
FROM daily GROUP BY movie_id, title ORDER BY total_revenue DESC, movie_id"""

DASHBOARD_KPIS_SQL = DAILY_BRANCH_REVENUE_SQL + """
SELECT
  CAST(COALESCE(SUM(total_revenue) FILTER (WHERE revenue_date = DATE '2024-11-30'), 0) AS DECIMAL(18,2)) AS today_revenue,
  CAST(COALESCE(SUM(total_tickets_sold) FILTER (WHERE revenue_date = DATE '2024-11-30'), 0) AS BIGINT) AS today_tickets,
  CAST(COALESCE(SUM(total_bookings) FILTER (WHERE revenue_date = DATE '2024-11-30'), 0) AS BIGINT) AS today_bookings,
  CAST(COALESCE(SUM(total_revenue) FILTER (WHERE revenue_date BETWEEN DATE '2024-11-01' AND DATE '2024-11-30'), 0) AS DECIMAL(18,2)) AS monthly_revenue,
  CAST(COALESCE(SUM(total_tickets_sold) FILTER (WHERE revenue_date BETWEEN DATE '2024-11-01' AND DATE '2024-11-30'), 0) AS BIGINT) AS monthly_tickets,
  (SELECT CAST(COUNT(*) AS BIGINT) FROM movies WHERE status = 'ACTIVE'
     AND CAST(release_date AS TIMESTAMP) <= TIMESTAMP '2024-11-30 18:00:00'
     AND CAST(end_date AS TIMESTAMP) >= TIMESTAMP '2024-11-30 18:00:00') AS active_movies,
  (SELECT CAST(COUNT(*) AS BIGINT) FROM branches WHERE status = 'ACTIVE') AS total_branches
FROM facts"""

REFRESH_SALES_TOTALS_SQL = _SALES_SQL + """
SELECT m.movie_id,
       CAST(COALESCE(SUM(s.amt), 0) AS DECIMAL(18,2)) AS total_revenue,
       CAST(COALESCE(SUM(s.ticket_quantity), 0) AS BIGINT) AS total_tickets_sold
FROM movies m LEFT JOIN sales s ON s.movie_id = m.movie_id
GROUP BY m.movie_id"""

REVENUE_FACTS_AGREE_SQL = DAILY_BRANCH_REVENUE_SQL[: -len("\n)")] + """
), mfacts AS (
  SELECT revenue_date, branch_id, SUM(amt) AS total_revenue,
         SUM(ticket_quantity) AS total_tickets_sold
  FROM sales GROUP BY revenue_date, branch_id
), j AS (
  SELECT COALESCE(b.revenue_date, m.revenue_date) AS revenue_date,
         COALESCE(b.branch_id, m.branch_id) AS branch_id,
         CAST(COALESCE(b.total_revenue, 0) AS DECIMAL(18,2)) AS branch_revenue,
         CAST(COALESCE(m.total_revenue, 0) AS DECIMAL(18,2)) AS movie_revenue,
         CAST(COALESCE(b.total_tickets_sold, 0) AS BIGINT) AS branch_tickets,
         CAST(COALESCE(m.total_tickets_sold, 0) AS BIGINT) AS movie_tickets
  FROM facts b FULL OUTER JOIN mfacts m
    ON b.revenue_date = m.revenue_date AND b.branch_id = m.branch_id
)
SELECT * FROM j WHERE branch_revenue <> movie_revenue OR branch_tickets <> movie_tickets"""

GENRE_STATS_SQL = """
SELECT g.genre_id, g.genre_name,
       CAST(COUNT(m.movie_id) AS BIGINT) AS movie_count,
       CAST(COALESCE(SUM(m.total_revenue), 0) AS DECIMAL(18,2)) AS total_revenue,
       CAST(COALESCE(SUM(m.total_tickets_sold), 0) AS BIGINT) AS total_tickets
FROM genres g LEFT JOIN movies m ON m.genre_id = g.genre_id
GROUP BY g.genre_id, g.genre_name ORDER BY total_revenue DESC, g.genre_id"""

MOVIE_STATS_SQL = """
SELECT m.movie_id, m.title,
       CAST(COUNT(DISTINCT s.showtime_id) AS BIGINT) AS total_showtimes,
       CAST(SUM(s.booked_seats) AS BIGINT) AS total_tickets_sold,
       CAST(SUM(s.revenue) AS DECIMAL(18,2)) AS total_revenue,
       AVG(CASE WHEN s.available_seats <> 0 THEN s.booked_seats * 100.0 / s.available_seats END) AS avg_occupancy_rate,
       AVG(CASE WHEN s.booked_seats + s.available_seats <> 0
                THEN s.booked_seats * 100.0 / (s.booked_seats + s.available_seats) END) AS avg_capacity_pct
FROM movies m LEFT JOIN showtimes s ON s.movie_id = m.movie_id
GROUP BY m.movie_id, m.title"""


def _tables(spark: SparkSession, data_dir: str) -> TableSet:
    from marquee.session import checkpoint_dir, configure

    configure(spark)
    checkpoint_dir(spark)
    return TableSet(spark, data_dir)


BRANCH_FACT_COLUMNS = ["revenue_date", "branch_id", "total_revenue", "total_tickets_sold",
                       "total_bookings", "net_revenue"]
MOVIE_FACT_COLUMNS = ["revenue_date", "branch_id", "movie_id", "total_revenue",
                      "total_tickets_sold", "total_showtimes"]


def write_fact_table(facts: DataFrame, path: str) -> str:
    """Store a fact table partitioned by ``revenue_date``; a rerun replaces only its dates."""
    return write_partitions(facts, path, ["revenue_date"])


def build_daily_branch_revenue(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Build and store the daily branch revenue facts over the whole history.

    ``target`` is the lasting fact table, of which a rerun replaces only the dates that it
    builds; without it the facts go to a new run folder. Returns the stored table.
    """
    t = _tables(spark, data_dir)
    path = target or os.path.join(run_folder(spark, "daily_branch_revenue"), "daily_branch_revenue")
    facts = ops.build_daily_branch_revenue(t).select(*BRANCH_FACT_COLUMNS)
    write_fact_table(facts, path)
    return spark.read.schema(facts.schema).parquet(path).select(*facts.columns)


def build_daily_movie_revenue(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Build and store the daily movie revenue facts over the whole history.

    ``target`` is the lasting fact table, of which a rerun replaces only the dates that it
    builds; without it the facts go to a new run folder. Returns the stored table.
    """
    t = _tables(spark, data_dir)
    path = target or os.path.join(run_folder(spark, "daily_movie_revenue"), "daily_movie_revenue")
    facts = ops.build_daily_movie_revenue(t).select(*MOVIE_FACT_COLUMNS)
    write_fact_table(facts, path)
    return spark.read.schema(facts.schema).parquet(path).select(*facts.columns)


def update_daily_revenue(spark: SparkSession, data_dir: str, target: str | None = None,
                         facts: str | None = None) -> DataFrame:
    """Apply the whole command log, and bring the revenue facts and sales totals up to date with it.

    ``target`` is a new folder for the tables that the log leaves, and for ``movie_totals`` and
    ``showtime_totals``, the totals that changed. ``facts`` holds the lasting fact tables
    ``daily_branch_revenue`` and ``daily_movie_revenue`` as built from ``data_dir``; only days whose
    sales changed are replaced in them. Without it they are built first, inside the target.
    Returns old and new totals of the days and branches that changed.
    """
    t = _tables(spark, data_dir)
    state = target or run_folder(spark, "update_daily_revenue")
    paths = write_change_set(apply_request_log(t), state)
    names = ("daily_branch_revenue", "daily_movie_revenue")
    by_branch, by_movie = (os.path.join(facts or state, name) for name in names)
    if facts is None:
        build_daily_branch_revenue(spark, data_dir, by_branch)
        build_daily_movie_revenue(spark, data_dir, by_movie)

    after = TableSet(spark, f"{state},{data_dir}")
    update = revenue_updates.sales_update(t, after, revenue_updates.touched_showtimes(t, after, spark.read.parquet(paths["outcomes"])))
    replace_days(update.branch_facts.select(*BRANCH_FACT_COLUMNS), by_branch, update.emptied_days)
    new_facts = update.movie_facts.select(*MOVIE_FACT_COLUMNS)
    replace_days(new_facts, by_movie, update.emptied_days)
    stored = spark.read.schema(new_facts.schema).parquet(by_movie)
    write_table(update.showtime_totals, os.path.join(state, "showtime_totals"))
    write_table(revenue_updates.movie_totals(stored, update.movies), os.path.join(state, "movie_totals"))
    return update.report


def replace_days(facts: DataFrame, path: str, emptied: DataFrame) -> None:
    """Replace the days of a stored fact table that ``facts`` has, and empty those in ``emptied``.

    A day without rows can't be replaced together with others. There are few of them, as a day is
    emptied only when its last sale is cancelled, so each is overwritten by itself.
    """
    write_fact_table(facts, path)
    nothing = facts.drop("revenue_date").limit(0)
    for row in emptied.toLocalIterator():
        day = row.revenue_date or "__HIVE_DEFAULT_PARTITION__"
        write_table(nothing, os.path.join(path, f"revenue_date={day}"), mode="overwrite")


def branch_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch facts for the first half of 2024."""
    return ops.branch_revenue_daily(_tables(spark, data_dir), REPORT_START, REPORT_END)


def branch_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of branch totals for the first half of 2024."""
    return ops.branch_revenue_summary(_tables(spark, data_dir), REPORT_START, REPORT_END)


def movie_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched daily movie facts for the first half of 2024."""
    return ops.movie_revenue_daily(_tables(spark, data_dir), REPORT_START, REPORT_END)


def movie_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies ranked by revenue over the first half of 2024 (the flagship report)."""
    return ops.movie_revenue_summary(_tables(spark, data_dir), REPORT_START, REPORT_END)


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The operations dashboard on the evening of 30 November 2024."""
    return ops.dashboard_kpis(_tables(spark, data_dir), DASHBOARD_AS_OF)


def refresh_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute cached sales totals; write the refreshed movies and showtimes tables."""
    totals, movies, showtimes = ops.refresh_sales_totals(_tables(spark, data_dir))
    folder = run_folder(spark, "refresh_sales_totals")
    write_table(movies, os.path.join(folder, "movies"))
    write_table(showtimes, os.path.join(folder, "showtimes"))
    return spark.read.parquet(os.path.join(folder, "movies")).select(
        "movie_id", "total_revenue", "total_tickets_sold"
    )


def revenue_facts_agree(spark: SparkSession, data_dir: str) -> DataFrame:
    """(date, branch) pairs where the two fact tables disagree; empty when they reconcile."""
    return ops.revenue_facts_agree(_tables(spark, data_dir))


def genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies and cached totals per genre."""
    return ops.genre_stats(_tables(spark, data_dir))


def movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Showtime counters per movie."""
    return ops.movie_stats(_tables(spark, data_dir))
