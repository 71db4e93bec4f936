"""Admission analytics jobs with their standard parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import checkins
from marquee.plans.params import CHECKINS_PAGE_SIZE, SNAPSHOT, TOP_K
from marquee.session import configure
from marquee.sources.tables import TableSet

_ENRICHED_SQL = """
WITH h AS (SELECT DISTINCT ON (history_id) * FROM checkin_history),
e AS (
  SELECT h.history_id, h.action_by, h.action_timestamp, t.branch_id, s.movie_id,
         date_diff('minute', date_trunc('minute', timezone('UTC', s.start_time)),
                   date_trunc('minute', timezone('UTC', h.action_timestamp))) AS off
  FROM h JOIN tickets t ON t.ticket_id = h.ticket_id JOIN showtimes s ON s.showtime_id = t.showtime_id
)"""

_MEASURES_SQL = """
       CAST(COUNT(*) AS BIGINT) AS total_checkins,
       CAST(COUNT(DISTINCT action_by) AS BIGINT) AS staff_count,
       CAST(COUNT(DISTINCT movie_id) AS BIGINT) AS unique_movies,
       CAST(COUNT(DISTINCT branch_id) AS BIGINT) AS unique_branches,
       MIN(action_timestamp) AS first_checkin, MAX(action_timestamp) AS last_checkin,
       CAST(trunc(SUM(off) / COUNT(off)) AS BIGINT) AS avg_checkin_time_from_showtime"""

CHECKIN_SUMMARY_DAILY_SQL = _ENRICHED_SQL + """
SELECT CAST(timezone('UTC', action_timestamp) AS DATE) AS stats_date,""" + _MEASURES_SQL + """
FROM e GROUP BY 1"""

CHECKIN_SUMMARY_WEEKLY_SQL = _ENRICHED_SQL + """,
d AS (SELECT *, CAST(timezone('UTC', action_timestamp) AS DATE) AS dd FROM e)
SELECT CAST(year(dd) AS INTEGER) AS year,
       CAST((dayofyear(dd) + dayofweek(date_trunc('year', dd)) - 1) // 7 + 1 AS INTEGER) AS week_number,
       MIN(dd) AS week_start, MAX(dd) AS week_end,""" + _MEASURES_SQL + """
FROM d GROUP BY 1, 2"""

CHECKIN_SUMMARY_MONTHLY_SQL = _ENRICHED_SQL + """
SELECT CAST(year(timezone('UTC', action_timestamp)) AS INTEGER) AS year,
       CAST(month(timezone('UTC', action_timestamp)) AS INTEGER) AS month_number,""" + _MEASURES_SQL + """
FROM e GROUP BY 1, 2"""

CHECKINS_BY_HOUR_SQL = """
WITH h AS (SELECT DISTINCT ON (history_id) * FROM checkin_history)
SELECT CAST(timezone('UTC', h.action_timestamp) AS DATE) AS checkin_date,
       CAST(hour(timezone('UTC', h.action_timestamp)) AS INTEGER) AS hour,
       CAST(COUNT(*) AS BIGINT) AS checkin_count
FROM h WHERE h.ticket_id IN (SELECT ticket_id FROM tickets)
GROUP BY 1, 2 ORDER BY 1, 2"""

STAFF_PERFORMANCE_SQL = """
WITH h AS (SELECT DISTINCT ON (history_id) * FROM checkin_history)
SELECT h.action_by AS staff_name, CAST(COUNT(*) AS BIGINT) AS checkin_count,
       MIN(h.action_timestamp) AS first_checkin, MAX(h.action_timestamp) AS last_checkin
FROM h WHERE h.ticket_id IN (SELECT ticket_id FROM tickets)
  AND h.action_timestamp >= TIMESTAMPTZ '2024-11-01 00:00:00+00'
GROUP BY 1 ORDER BY checkin_count DESC, staff_name NULLS FIRST"""

TOP_CHECKIN_MOVIES_SQL = """
WITH h AS (SELECT DISTINCT ON (history_id) * FROM checkin_history)
SELECT m.movie_id, m.title, CAST(COUNT(*) AS BIGINT) AS checkin_count
FROM h JOIN tickets t ON t.ticket_id = h.ticket_id JOIN showtimes s ON s.showtime_id = t.showtime_id
JOIN movies m ON m.movie_id = s.movie_id
WHERE h.action_timestamp >= TIMESTAMPTZ '2024-11-01 00:00:00+00'
GROUP BY m.movie_id, m.title ORDER BY checkin_count DESC, m.movie_id LIMIT 5"""

LATEST_TICKET_ACTION_SQL = """
WITH h AS (SELECT DISTINCT ON (history_id) * FROM checkin_history),
r AS (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY action_timestamp DESC, history_id DESC) AS rn FROM h)
SELECT ticket_id, history_id, action AS last_action, action_timestamp AS last_action_time,
       action_by AS last_action_by
FROM r WHERE rn = 1"""

CHECKIN_HISTORY_PAGE_SQL = """
WITH h AS (SELECT DISTINCT ON (history_id) * FROM checkin_history),
j AS (
  SELECT h.history_id, h.ticket_number, h.action, h.action_by, h.action_timestamp, m.title,
         r.room_name, b.branch_name
  FROM h JOIN tickets t ON t.ticket_id = h.ticket_id JOIN showtimes s ON s.showtime_id = t.showtime_id
  JOIN movies m ON m.movie_id = s.movie_id JOIN rooms r ON r.room_id = s.room_id
  JOIN branches b ON b.branch_id = s.branch_id
)
SELECT *, (SELECT CAST(COUNT(*) AS BIGINT) FROM j) AS total_count
FROM j ORDER BY action_timestamp DESC, history_id DESC LIMIT 20"""

TICKET_DOSSIER_SQL = """
WITH h AS (SELECT DISTINCT ON (history_id) * FROM checkin_history),
hist AS (
  SELECT ticket_id,
         list({'history_id': history_id, 'action': action, 'action_timestamp': action_timestamp,
               'action_by': action_by} ORDER BY action_timestamp DESC, history_id DESC) AS history
  FROM h GROUP BY ticket_id
), holds AS (
  SELECT showtime_id, seat_id,
         CASE WHEN MIN(CASE WHEN status = 'RESERVED' THEN 1 ELSE 0 END) = 0 THEN 'BOOKED' ELSE 'RESERVED' END AS st
  FROM tickets WHERE status IN ('RESERVED', 'CONFIRMED', 'USED') GROUP BY showtime_id, seat_id
)
SELECT t.ticket_id, t.ticket_number, t.status, t.showtime_id, s.start_time, m.title, g.genre_name,
       b.branch_name, r.room_name, se.seat_row, se.seat_number AS seat_no, se.type_name,
       COALESCE(ho.st, 'AVAILABLE') AS seat_sale_status,
       hist.history[1].action AS last_action, hist.history[1].action_timestamp AS last_action_time,
       hist.history[1].action_by AS last_action_by,
       COALESCE(hist.history, []) AS history
FROM tickets t JOIN showtimes s ON s.showtime_id = t.showtime_id
JOIN movies m ON m.movie_id = s.movie_id JOIN genres g ON g.genre_id = m.genre_id
JOIN branches b ON b.branch_id = s.branch_id JOIN rooms r ON r.room_id = s.room_id
JOIN seats se ON se.seat_id = t.seat_id AND se.room_id = s.room_id
LEFT JOIN holds ho ON ho.showtime_id = t.showtime_id AND ho.seat_id = t.seat_id
LEFT JOIN hist ON hist.ticket_id = t.ticket_id"""


def _t(spark: SparkSession, data_dir: str) -> TableSet:
    configure(spark)
    return TableSet(spark, data_dir)


def checkin_summary_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admission summary per scan date."""
    return checkins.checkin_summary_daily(_t(spark, data_dir))


def checkin_summary_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admission summary per Sunday-start week."""
    return checkins.checkin_summary_weekly(_t(spark, data_dir))


def checkin_summary_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admission summary per calendar month."""
    return checkins.checkin_summary_monthly(_t(spark, data_dir))


def checkins_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-ins per date and hour."""
    return checkins.checkins_by_hour(_t(spark, data_dir))


def staff_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scans per staff member in the month before the snapshot."""
    return checkins.staff_performance(_t(spark, data_dir), "monthly", SNAPSHOT)


def top_checkin_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most-attended movies in the month before the snapshot."""
    return checkins.top_checkin_movies(_t(spark, data_dir), "monthly", SNAPSHOT, k=TOP_K)


def latest_ticket_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest scan-log entry per ticket."""
    return checkins.latest_ticket_action(_t(spark, data_dir))


def checkin_history_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """First page of the enriched scan log."""
    return checkins.checkin_history_page(_t(spark, data_dir), 1, CHECKINS_PAGE_SIZE)


def ticket_dossier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full record of every ticket."""
    return checkins.ticket_dossier(_t(spark, data_dir))
