"""Master-data and ingest jobs with their standard parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import masterdata
from marquee.plans.params import SNAPSHOT
from marquee.session import checkpoint_dir, configure
from marquee.sources import ingest
from marquee.sources.sinks import run_folder, write_change_set
from marquee.sources.tables import SCHEMAS, TableSet

RETIRE_FINISHED_MOVIES_SQL = """
WITH blockers AS (
  SELECT movie_id, COUNT(*) AS n FROM showtimes
  WHERE status = 'ACTIVE' AND start_time > TIMESTAMPTZ '2024-12-01 00:00:00+00' GROUP BY movie_id
)
SELECT m.movie_id, COALESCE(b.n, 0) = 0 AS accepted,
       CASE WHEN COALESCE(b.n, 0) > 0 THEN 'HAS_FUTURE_SHOWTIMES' END AS reason,
       CAST(COALESCE(b.n, 0) AS BIGINT) AS blocker_count,
       CASE WHEN COALESCE(b.n, 0) > 0 THEN 'ACTIVE' ELSE 'INACTIVE' END AS new_status
FROM movies m LEFT JOIN blockers b ON b.movie_id = m.movie_id
WHERE m.status = 'ACTIVE' AND m.end_date < DATE '2024-12-01'"""

DEACTIVATE_DEPARTED_STAFF_SQL = """
SELECT user_id, username, is_active AS was_active, false AS is_active, false AS staff_active
FROM users WHERE staff.end_date < DATE '2024-12-01'"""

INGEST_CHECKIN_HISTORY_SQL = """
SELECT DISTINCT ON (history_id) history_id, ticket_id, ticket_number, action, old_status,
       new_status, action_by, action_timestamp, device_info, ip_address, notes
FROM checkin_history
WHERE ticket_id IS NOT NULL AND ticket_number IS NOT NULL AND action_timestamp IS NOT NULL"""

_INGEST_PARTS = []
for _name in SCHEMAS:
    _key = {"checkin_history": "history_id", "requests": "request_id"}.get(_name)
    _distinct = f"COUNT(DISTINCT {_key})" if _key else "COUNT(*)"
    _INGEST_PARTS.append(
        f"SELECT '{_name}' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_read, "
        f"CAST(COUNT(*) - {_distinct} AS BIGINT) AS duplicates_dropped, "
        f"CAST({_distinct} AS BIGINT) AS rows_written FROM {_name}"
    )
INGEST_TABLES_SQL = "\nUNION ALL\n".join(_INGEST_PARTS)


def _t(spark: SparkSession, data_dir: str) -> TableSet:
    configure(spark)
    checkpoint_dir(spark)
    return TableSet(spark, data_dir)


def retire_finished_movies(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Retire movies whose run ended before the snapshot; write movies and outcomes."""
    cs = masterdata.retire_finished_movies(_t(spark, data_dir), SNAPSHOT)
    paths = write_change_set(cs, target or run_folder(spark, "retire_finished_movies"))
    return spark.read.parquet(paths["outcomes"])


def deactivate_departed_staff(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Deactivate staff whose employment ended before the snapshot; write users."""
    cs = masterdata.deactivate_departed_staff(_t(spark, data_dir), SNAPSHOT)
    paths = write_change_set(cs, target or run_folder(spark, "deactivate_departed_staff"))
    return spark.read.parquet(paths["outcomes"])


def ingest_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, type and write all twelve tables; report rows read, dropped and written."""
    _t(spark, data_dir)
    return ingest.ingest_tables(spark, data_dir, run_folder(spark, "ingest_tables"))


def ingest_checkin_history(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Load the scan log into a clean history table partitioned by scan date.

    ``target_dir`` holds the lasting history and quarantine tables, to which a rerun on the same
    files adds nothing; without it both go to a new run folder.
    """
    _t(spark, data_dir)
    folder = target_dir or run_folder(spark, "ingest_checkin_history")
    target = os.path.join(folder, "checkin_history")
    ingest.ingest_checkin_history(spark, data_dir, target, os.path.join(folder, "quarantine"))
    return spark.read.parquet(target).select(*SCHEMAS["checkin_history"].fieldNames())
