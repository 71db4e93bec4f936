"""Streaming jobs run to the end of their input (``availableNow``) over a data folder.

Each run keeps its checkpoint and sink in a fresh folder under the session's checkpoint
folder; the streaming functions in :mod:`marquee.streaming` take explicit folders so a
deployment restarts from its saved progress.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marquee.session import checkpoint_dir, configure
from marquee.sources.sinks import run_folder
from marquee.sources.tables import TableSet, table_path
from marquee.streaming import checkins, holds, tickets

STREAM_CHECKINS_BY_HOUR_SQL = """
WITH h AS (SELECT DISTINCT ON (history_id) * FROM checkin_history)
SELECT t.branch_id, timezone('UTC', date_trunc('hour', timezone('UTC', h.action_timestamp))) AS window_start,
       CAST(COUNT(*) AS BIGINT) AS checkin_count
FROM h JOIN tickets t ON t.ticket_id = h.ticket_id
GROUP BY 1, 2"""

STREAM_EXPIRED_HOLDS_SQL = """
SELECT b.booking_id, b.showtime_id, b.created_at, b.expires_at FROM bookings b
WHERE NOT EXISTS (
  SELECT 1 FROM payments p WHERE p.booking_id = b.booking_id AND p.payment_status = 'SUCCESS'
    AND p.paid_at <= b.created_at + INTERVAL 15 MINUTE)"""


def _prepare(spark: SparkSession, data_dir: str, job: str):
    configure(spark)
    checkpoint_dir(spark)
    folder = run_folder(spark, job)
    return TableSet(spark, data_dir), os.path.join(folder, "sink"), os.path.join(folder, "checkpoint")


def stream_checkins_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly check-ins per branch from the scan log read as a stream."""
    t, sink, ckpt = _prepare(spark, data_dir, "stream_checkins_by_hour")
    return checkins.stream_checkins_by_hour(
        spark, table_path(data_dir, "checkin_history"), t.tickets, sink, ckpt
    )


def stream_expired_holds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holds without an in-time successful payment, from booking and payment streams."""
    _, sink, ckpt = _prepare(spark, data_dir, "stream_expired_holds")
    return holds.stream_expired_holds(
        spark, table_path(data_dir, "bookings"), table_path(data_dir, "payments"), sink, ckpt
    )


def stream_ticket_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes of live confirm, cancel and scan commands."""
    t, sink, ckpt = _prepare(spark, data_dir, "stream_ticket_lifecycle")
    return tickets.stream_ticket_lifecycle(
        spark, table_path(data_dir, "requests"), t.tickets, t.showtimes, sink, ckpt
    )


