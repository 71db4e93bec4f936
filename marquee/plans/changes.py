"""Bulk-change jobs over the command log: each writes its new state and returns outcomes.

``target`` names the folder for that state; it must not exist yet. Without it, a new run folder
is taken. To go on from there, give the next job ``f"{target},{data_dir}"`` as its data folder.
The outcomes returned are read back from what was written, so collecting them does not
recompute the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import audits, booking, catalog_changes, changes, mixed_logs, request_log, scheduling
from marquee.plans.params import SNAPSHOT, SNAPSHOT_MILLIS
from marquee.session import checkpoint_dir, configure
from marquee.sources.sinks import run_folder, write_change_set
from marquee.sources.tables import TableSet, table_paths


# Each single-command batch has a closed form: per booking or ticket, only the earliest
# request that passes the checks on the stored state changes it; later ones see the change.
_CMD = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM requests WHERE command = '{cmd}')"""

BACKFILL_QR_PAYLOADS_SQL = """
SELECT ticket_id, ticket_number,
       CASE WHEN qr_code_data IS NULL OR qr_code_data = ''
            THEN 'CINEMA:TICKET:' || ticket_number || ':1733011200000' ELSE qr_code_data END AS qr_code_data,
       (qr_code_data IS NULL OR qr_code_data = '') AS filled
FROM tickets"""

CANCEL_BOOKINGS_SQL = _CMD.format(cmd="CANCEL_BOOKING") + """,
j AS (
  SELECT r.*, b.status AS bstatus,
         (r.booking_id IS NULL OR r.booking_id = '') AS missing,
         (SELECT COUNT(*) FROM tickets t WHERE t.booking_id = r.booking_id) AS n
  FROM r LEFT JOIN bookings b ON b.booking_id = r.booking_id
), f AS (
  SELECT booking_id, MIN((request_ts, request_id)) AS first FROM j
  WHERE NOT missing AND bstatus IS NOT NULL AND bstatus <> 'CANCELLED' GROUP BY booking_id
)
SELECT j.request_id,
       COALESCE(NOT j.missing AND j.bstatus IS NOT NULL AND (j.request_ts, j.request_id) = f.first, false) AS accepted,
       CASE WHEN j.missing THEN 'MISSING_FIELDS' WHEN j.bstatus IS NULL THEN 'BOOKING_NOT_FOUND'
            WHEN (j.request_ts, j.request_id) = f.first THEN NULL ELSE 'ALREADY_CANCELLED' END AS reason,
       j.booking_id,
       CASE WHEN NOT j.missing AND (j.request_ts, j.request_id) = f.first THEN CAST(j.n AS INTEGER) END AS tickets_cancelled
FROM j LEFT JOIN f ON f.booking_id = j.booking_id"""

SETTLE_PAYMENTS_SQL = _CMD.format(cmd="PAY") + """,
j AS (
  SELECT r.*, b.status AS bstatus, b.expires_at, b.final_amount AS bfinal,
         s.showtime_id IS NOT NULL AS show_ok,
         (r.booking_id IS NULL OR r.booking_id = '' OR r.payment_method IS NULL OR r.payment_method = ''
          OR r.paid_amount IS NULL OR r.paid_amount = 0) AS missing,
         (SELECT COUNT(*) FROM tickets t WHERE t.booking_id = r.booking_id) AS n
  FROM r LEFT JOIN bookings b ON b.booking_id = r.booking_id
  LEFT JOIN showtimes s ON s.showtime_id = b.showtime_id
), f AS (
  SELECT booking_id, MIN((request_ts, request_id)) AS first FROM j
  WHERE NOT missing AND bstatus = 'PENDING' AND show_ok GROUP BY booking_id
), k AS (
  SELECT j.*, f.first, COALESCE((j.request_ts, j.request_id) = f.first, false) AS is_first
  FROM j LEFT JOIN f ON f.booking_id = j.booking_id
)
SELECT request_id, (NOT missing AND bstatus IS NOT NULL AND is_first) AS accepted,
       CASE WHEN missing THEN 'MISSING_FIELDS' WHEN bstatus IS NULL THEN 'BOOKING_NOT_FOUND'
            WHEN bstatus <> 'PENDING' OR (first IS NOT NULL AND NOT is_first) THEN 'NOT_PENDING'
            WHEN NOT show_ok THEN 'SHOWTIME_NOT_FOUND' END AS reason,
       booking_id,
       CASE WHEN NOT missing AND is_first THEN request_ts > expires_at END AS paid_late,
       CASE WHEN NOT missing AND is_first THEN paid_amount IS DISTINCT FROM bfinal END AS amount_mismatch,
       CASE WHEN NOT missing AND is_first THEN CAST(n AS INTEGER) END AS ticket_count
FROM k"""

_TICKET_CMD_SQL = """,
j AS (
  SELECT r.*, t.status AS tstatus, t.ticket_id, (r.ticket_number IS NULL OR r.ticket_number = '') AS missing
  FROM r LEFT JOIN tickets t ON t.ticket_number = r.ticket_number
), f AS (
  SELECT ticket_number, MIN((request_ts, request_id)) AS first FROM j
  WHERE NOT missing AND ticket_id IS NOT NULL AND tstatus IN ({allowed}) GROUP BY ticket_number
), k AS (
  SELECT j.*, COALESCE(NOT j.missing AND (j.request_ts, j.request_id) = f.first, false) AS ok
  FROM j LEFT JOIN f ON f.ticket_number = j.ticket_number
)
SELECT request_id, ok AS accepted,
       CASE WHEN missing THEN 'MISSING_FIELDS' WHEN ticket_id IS NULL THEN 'NOT_FOUND'
            WHEN NOT ok THEN 'INVALID_STATUS' END AS reason,
       ticket_number, CASE WHEN ok THEN tstatus END AS old_status,
       CASE WHEN ok THEN '{new}' END AS new_status
FROM k"""

CONFIRM_TICKETS_SQL = _CMD.format(cmd="CONFIRM_TICKET") + _TICKET_CMD_SQL.format(allowed="'RESERVED'", new="CONFIRMED")
CANCEL_TICKETS_SQL = _CMD.format(cmd="CANCEL_TICKET") + _TICKET_CMD_SQL.format(
    allowed="'RESERVED', 'CONFIRMED'", new="CANCELLED")

CHECK_IN_TICKETS_SQL = _CMD.format(cmd="SCAN") + """,
j AS (
  SELECT r.request_id, r.request_ts, r.ticket_number, t.ticket_id, t.status AS tstatus, s.start_time,
         m.title, rm.room_name, b.branch_name,
         (t.ticket_id IS NOT NULL AND r.ticket_number <> '') AS found,
         r.request_ts < s.start_time - INTERVAL 30 MINUTE AS early,
         r.request_ts > s.start_time + INTERVAL 30 MINUTE AS late
  FROM r LEFT JOIN tickets t ON t.ticket_number = r.ticket_number
  LEFT JOIN showtimes s ON s.showtime_id = t.showtime_id
  LEFT JOIN movies m ON m.movie_id = s.movie_id LEFT JOIN rooms rm ON rm.room_id = s.room_id
  LEFT JOIN branches b ON b.branch_id = s.branch_id
), f AS (
  SELECT ticket_number, MIN((request_ts, request_id)) AS first FROM j
  WHERE found AND tstatus = 'CONFIRMED' AND COALESCE(NOT early AND NOT late, false) GROUP BY ticket_number
), k AS (
  SELECT j.*, COALESCE((j.request_ts, j.request_id) = f.first, false) AS is_admit,
         COALESCE((j.request_ts, j.request_id) > f.first, false) AS after_admit
  FROM j LEFT JOIN f ON f.ticket_number = j.ticket_number
)
SELECT request_id, COALESCE(found AND tstatus = 'CONFIRMED' AND is_admit, false) AS accepted,
       CASE WHEN NOT COALESCE(found, false) THEN 'NOT_FOUND'
            WHEN tstatus = 'USED' OR (tstatus = 'CONFIRMED' AND after_admit) THEN 'ALREADY_USED'
            WHEN tstatus <> 'CONFIRMED' THEN 'INVALID_STATUS'
            WHEN COALESCE(early, false) THEN 'TOO_EARLY'
            WHEN NOT is_admit THEN 'TOO_LATE' END AS reason,
       ticket_number,
       CASE WHEN found AND tstatus = 'CONFIRMED' AND is_admit THEN title END AS title,
       CASE WHEN found AND tstatus = 'CONFIRMED' AND is_admit THEN room_name END AS room_name,
       CASE WHEN found AND tstatus = 'CONFIRMED' AND is_admit THEN branch_name END AS branch_name
FROM k"""


def _t(spark: SparkSession, data_dir: str) -> TableSet:
    configure(spark)
    checkpoint_dir(spark)
    return TableSet(spark, data_dir)


def _run(spark: SparkSession, job: str, change_set, target: str | None) -> DataFrame:
    paths = write_change_set(change_set, target or run_folder(spark, job))
    return spark.read.parquet(paths["outcomes"])


def cancel_bookings(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Apply the CANCEL_BOOKING commands of the log."""
    return _run(spark, "cancel_bookings", changes.cancel_bookings(_t(spark, data_dir)), target)


def settle_payments(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Apply the PAY commands of the log."""
    return _run(spark, "settle_payments", changes.settle_payments(_t(spark, data_dir)), target)


def confirm_tickets(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Apply the CONFIRM_TICKET commands of the log."""
    return _run(spark, "confirm_tickets", changes.confirm_tickets(_t(spark, data_dir)), target)


def cancel_tickets(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Apply the CANCEL_TICKET commands of the log."""
    return _run(spark, "cancel_tickets", changes.cancel_tickets(_t(spark, data_dir)), target)


def check_in_tickets(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Apply the SCAN commands of the log."""
    return _run(spark, "check_in_tickets", changes.check_in_tickets(_t(spark, data_dir)), target)


def backfill_qr_payloads(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Fill missing QR payloads, stamped with the snapshot time."""
    return _run(spark, "backfill_qr_payloads", changes.backfill_qr_payloads(_t(spark, data_dir), SNAPSHOT_MILLIS), target)


def schedule_showtimes(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Apply the SCHEDULE commands of the log."""
    return _run(spark, "schedule_showtimes", scheduling.schedule_showtimes(_t(spark, data_dir)), target)


def place_bookings(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Apply the BOOK commands of the log."""
    return _run(spark, "place_bookings", booking.place_bookings(_t(spark, data_dir)), target)


def apply_request_log(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Apply the whole command log in event order and write the new state of every table."""
    return _run(spark, "apply_request_log", request_log.apply_request_log(_t(spark, data_dir)), target)


def refunds_due(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Apply the whole command log, then list the money to give back."""
    state = target or run_folder(spark, "refunds_due")
    write_change_set(request_log.apply_request_log(_t(spark, data_dir)), state)
    return audits.refunds_due(_t(spark, f"{state},{data_dir}"))


def scans_outside_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes by which refused door scans missed the admission window."""
    return changes.scans_outside_window(_t(spark, data_dir))


def release_expired_holds(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Cancel unpaid bookings whose hold ended before the snapshot, and free their seats."""
    return _run(spark, "release_expired_holds", changes.release_expired_holds(_t(spark, data_dir), SNAPSHOT), target)


def _log(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    """A request log, each request once (copies are identical rows)."""
    return spark.read.schema(schema).parquet(*table_paths(spark, data_dir, name)).dropDuplicates(["request_id"])


def apply_catalog_requests(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Apply the back office's log of changes to genres, movies, rooms and showtimes."""
    log = _log(spark, data_dir, "catalog_requests", mixed_logs.CATALOG_REQUESTS)
    return _run(spark, "apply_catalog_requests", mixed_logs.apply_catalog_requests(_t(spark, data_dir), log), target)


def apply_account_requests(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Apply the log of registrations, account patches and deactivations to the users."""
    log = _log(spark, data_dir, "account_requests", mixed_logs.ACCOUNT_REQUESTS)
    return _run(spark, "apply_account_requests", mixed_logs.apply_account_requests(_t(spark, data_dir), log), target)


def new_keys_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations and creations whose keys are all new to the stored users, rooms, movies and genres.

    Returns table_name, request_id and key (the username or the entity's id).
    """
    t = _t(spark, data_dir)
    created = _log(spark, data_dir, "catalog_requests", mixed_logs.CATALOG_REQUESTS).where("command = 'CREATE'")
    registered = _log(spark, data_dir, "account_requests", mixed_logs.ACCOUNT_REQUESTS).where("command = 'REGISTER'")
    candidates = {"users": (registered, "username")}
    for entity, table in (("ROOM", "rooms"), ("MOVIE", "movies"), ("GENRE", "genres")):
        key = catalog_changes.KEYS[table]
        candidates[table] = (created.where(F.col("entity") == entity).withColumn(key, F.col("entity_id")), key)
    found = [catalog_changes.new_keys_only(rows, t[table], catalog_changes.KEY_SETS[table])
             .select(F.lit(table).alias("table_name"), "request_id", F.col(key).alias("key"))
             for table, (rows, key) in candidates.items()]
    return found[0].unionByName(found[1]).unionByName(found[2]).unionByName(found[3])
