"""Seat inventory, sale views, audits and request checks with their standard parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import audits, intake, sales
from marquee.plans.params import COUNTER_EMAIL, TICKET_SEARCH_TERM
from marquee.session import checkpoint_dir, configure
from marquee.sources.sinks import export_json, run_folder, write_table
from marquee.sources.tables import SEAT_INVENTORY, TableSet, table_path

_HOLDS_SQL = """
holds AS (
  SELECT showtime_id, seat_id,
         CASE WHEN MIN(CASE WHEN status = 'RESERVED' THEN 1 ELSE 0 END) = 0
              THEN 'BOOKED' ELSE 'RESERVED' END AS status,
         MIN(CASE WHEN status = 'RESERVED' THEN 1 ELSE 0 END) AS r
  FROM tickets WHERE status IN ('RESERVED', 'CONFIRMED', 'USED') GROUP BY showtime_id, seat_id
), holder AS (
  SELECT h.showtime_id, h.seat_id, h.status, MIN(t.booking_id) AS booking_id
  FROM holds h JOIN tickets t ON t.showtime_id = h.showtime_id AND t.seat_id = h.seat_id
   AND t.status IN ('RESERVED', 'CONFIRMED', 'USED')
   AND (CASE WHEN t.status = 'RESERVED' THEN 1 ELSE 0 END) = h.r
  GROUP BY h.showtime_id, h.seat_id, h.status
), inventory AS (
  SELECT s.showtime_id, se.seat_id, COALESCE(h.status, 'AVAILABLE') AS status, h.booking_id,
         CASE WHEN h.status = 'RESERVED' THEN b.expires_at END AS locked_until
  FROM showtimes s JOIN seats se ON se.room_id = s.room_id
  LEFT JOIN holder h ON h.showtime_id = s.showtime_id AND h.seat_id = se.seat_id
  LEFT JOIN bookings b ON b.booking_id = h.booking_id
)"""

EXPAND_SEAT_INVENTORY_SQL = "WITH" + _HOLDS_SQL + "\nSELECT * FROM inventory"

SHOWTIME_SEAT_MAP_SQL = "WITH" + _HOLDS_SQL + """
SELECT i.showtime_id, i.seat_id, se.seat_row, se.seat_number, se.seat_type_id, se.type_name,
       se.price_multiplier, se.color_code, se.status AS seat_status, i.status, i.booking_id
FROM inventory i JOIN seats se ON se.seat_id = i.seat_id
ORDER BY i.showtime_id, se.seat_row, se.seat_number, i.seat_id"""

_BOOK_SQL = """
book AS (
  SELECT DISTINCT ON (request_id) * FROM requests WHERE command = 'BOOK'
), wanted AS (
  SELECT DISTINCT request_id, showtime_id, unnest(seat_ids) AS seat_id FROM book
)"""

UNAVAILABLE_SEATS_SQL = "WITH" + _HOLDS_SQL + "," + _BOOK_SQL + """
SELECT w.request_id, w.showtime_id, w.seat_id
FROM wanted w JOIN inventory i ON i.showtime_id = w.showtime_id AND i.seat_id = w.seat_id
WHERE i.status <> 'AVAILABLE'"""

BOOKING_QUOTES_SQL = "WITH" + _BOOK_SQL + """
SELECT w.request_id, w.showtime_id,
       CAST(SUM(ROUND(s.base_price * se.price_multiplier, 2)) AS DECIMAL(18,2)) AS total_amount,
       CAST(COUNT(*) AS INTEGER) AS ticket_quantity
FROM wanted w JOIN showtimes s ON s.showtime_id = w.showtime_id
JOIN seats se ON se.seat_id = w.seat_id
GROUP BY w.request_id, w.showtime_id"""

BOOKING_DOCUMENTS_SQL = """
WITH tk AS (
  SELECT booking_id,
         list({'ticket_id': ticket_id, 'ticket_number': ticket_number, 'seat_id': seat_id,
               'seat_number': seat_number, 'seat_type': seat_type, 'unit_price': unit_price,
               'final_price': final_price, 'status': status} ORDER BY ticket_id) AS tickets
  FROM tickets GROUP BY booking_id
)
SELECT b.booking_id, b.booking_reference, b.status, b.customer_email, b.customer_name,
       b.customer_phone, b.total_amount, b.final_amount, b.ticket_quantity, b.created_at,
       b.expires_at, b.showtime_id, s.start_time, m.title, br.branch_name, r.room_name,
       COALESCE(tk.tickets, []) AS tickets
FROM bookings b JOIN showtimes s ON s.showtime_id = b.showtime_id
JOIN movies m ON m.movie_id = s.movie_id JOIN branches br ON br.branch_id = s.branch_id
JOIN rooms r ON r.room_id = s.room_id LEFT JOIN tk ON tk.booking_id = b.booking_id"""

_TICKET_STAR_SQL = """
SELECT t.ticket_id, t.ticket_number, t.booking_id, b.booking_reference,
       b.created_at AS booking_created_at, t.showtime_id, s.start_time, m.title, br.branch_name,
       r.room_name, t.seat_number, t.unit_price, t.status
FROM tickets t JOIN bookings b ON b.booking_id = t.booking_id
JOIN showtimes s ON s.showtime_id = t.showtime_id JOIN movies m ON m.movie_id = s.movie_id
JOIN branches br ON br.branch_id = s.branch_id JOIN rooms r ON r.room_id = s.room_id"""

CUSTOMER_TICKETS_SQL = _TICKET_STAR_SQL + """
WHERE lower(t.customer_email) = lower('banve.taiquay@rapchieu.example')
ORDER BY booking_created_at DESC, t.ticket_id"""

SEARCH_TICKETS_SQL = _TICKET_STAR_SQL + """
WHERE contains(lower(t.ticket_number), 'nguyễn') OR contains(lower(b.booking_reference), 'nguyễn')
   OR contains(lower(b.customer_email), 'nguyễn') OR contains(lower(b.customer_phone), 'nguyễn')
   OR contains(lower(b.customer_name), 'nguyễn')
ORDER BY s.start_time DESC, t.ticket_id"""

TICKET_LOOKUP_SQL = """
SELECT t.ticket_id, t.ticket_number, t.status, t.seat_number, t.unit_price, t.customer_email,
       t.customer_name, t.booking_id, b.booking_reference, b.customer_name AS booking_customer_name,
       b.customer_email AS booking_customer_email, t.showtime_id, s.start_time, m.title,
       br.branch_name, r.room_name, se.seat_row, se.seat_number AS seat_no
FROM tickets t JOIN bookings b ON b.booking_id = t.booking_id
JOIN showtimes s ON s.showtime_id = t.showtime_id JOIN movies m ON m.movie_id = s.movie_id
JOIN branches br ON br.branch_id = s.branch_id JOIN rooms r ON r.room_id = s.room_id
JOIN seats se ON se.seat_id = t.seat_id"""

PAYMENT_DETAILS_SQL = """
SELECT p.payment_id, p.booking_id, p.amount, p.final_amount, p.payment_method, p.payment_status,
       p.paid_amount, p.paid_at, b.booking_reference, b.customer_name, b.total_amount
FROM payments p JOIN bookings b ON b.booking_id = p.booking_id"""

BOOKING_RECONCILIATION_SQL = """
WITH j AS (
  SELECT b.booking_id, b.ticket_quantity, CAST(COUNT(t.ticket_id) AS BIGINT) AS ticket_count,
         b.total_amount, CAST(COALESCE(SUM(t.unit_price), 0) AS DECIMAL(18,2)) AS ticket_total
  FROM bookings b LEFT JOIN tickets t ON t.booking_id = b.booking_id
  GROUP BY b.booking_id, b.ticket_quantity, b.total_amount
)
SELECT * FROM j
WHERE ticket_quantity IS DISTINCT FROM ticket_count OR total_amount IS DISTINCT FROM ticket_total"""

SHOWTIME_COUNTER_AUDIT_SQL = """
WITH paid AS (
  SELECT showtime_id, COUNT(*) AS n FROM tickets WHERE status IN ('CONFIRMED', 'USED')
  GROUP BY showtime_id
), j AS (
  SELECT s.showtime_id, s.booked_seats, s.available_seats,
         CAST(COALESCE(p.n, 0) AS BIGINT) AS paid_tickets, r.total_seats AS room_total_seats
  FROM showtimes s JOIN rooms r ON r.room_id = s.room_id
  LEFT JOIN paid p ON p.showtime_id = s.showtime_id
)
SELECT * FROM j
WHERE booked_seats IS DISTINCT FROM paid_tickets
   OR (available_seats + paid_tickets) IS DISTINCT FROM room_total_seats"""

PAYMENT_ANOMALIES_SQL = """
WITH ok AS (SELECT * FROM payments WHERE payment_status = 'SUCCESS'),
n AS (SELECT booking_id, COUNT(*) AS c FROM ok GROUP BY booking_id),
j AS (
  SELECT p.payment_id, p.booking_id, COALESCE(p.paid_at > b.expires_at, false) AS paid_late,
         p.paid_amount IS DISTINCT FROM p.final_amount AS amount_mismatch,
         n.c > 1 AS duplicate_success
  FROM ok p JOIN bookings b ON b.booking_id = p.booking_id JOIN n ON n.booking_id = p.booking_id
)
SELECT * FROM j WHERE paid_late OR amount_mismatch OR duplicate_success"""

SEAT_DOUBLE_SALES_SQL = """
SELECT showtime_id, seat_id, CAST(COUNT(*) AS BIGINT) AS live_tickets,
       list(ticket_id ORDER BY ticket_id) AS ticket_ids
FROM tickets WHERE status IN ('RESERVED', 'CONFIRMED', 'USED')
GROUP BY showtime_id, seat_id HAVING COUNT(*) >= 2"""

VALIDATE_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM requests),
m AS (
  SELECT request_id, command,
    CASE command
      WHEN 'BOOK' THEN [CASE WHEN showtime_id IS NULL OR showtime_id = '' THEN 'showtime_id' END,
                        CASE WHEN customer_email IS NULL OR customer_email = '' THEN 'customer_email' END,
                        CASE WHEN seat_ids IS NULL OR len(seat_ids) = 0 THEN 'seat_ids' END]
      WHEN 'PAY' THEN [CASE WHEN booking_id IS NULL OR booking_id = '' THEN 'booking_id' END,
                       CASE WHEN payment_method IS NULL OR payment_method = '' THEN 'payment_method' END,
                       CASE WHEN paid_amount IS NULL OR paid_amount = 0 THEN 'paid_amount' END]
      WHEN 'SCHEDULE' THEN [CASE WHEN showtime_id IS NULL OR showtime_id = '' THEN 'showtime_id' END,
                            CASE WHEN movie_id IS NULL OR movie_id = '' THEN 'movie_id' END,
                            CASE WHEN branch_id IS NULL OR branch_id = '' THEN 'branch_id' END,
                            CASE WHEN room_id IS NULL OR room_id = '' THEN 'room_id' END,
                            CASE WHEN start_time IS NULL OR start_time = '' THEN 'start_time' END,
                            CASE WHEN base_price IS NULL OR base_price = 0 THEN 'base_price' END]
      WHEN 'CANCEL_BOOKING' THEN [CASE WHEN booking_id IS NULL OR booking_id = '' THEN 'booking_id' END]
      WHEN 'CONFIRM_TICKET' THEN [CASE WHEN ticket_number IS NULL OR ticket_number = '' THEN 'ticket_number' END]
      WHEN 'CANCEL_TICKET' THEN [CASE WHEN ticket_number IS NULL OR ticket_number = '' THEN 'ticket_number' END]
      WHEN 'SCAN' THEN [CASE WHEN ticket_number IS NULL OR ticket_number = '' THEN 'ticket_number' END]
      ELSE ['command'] END AS l
  FROM r
)
SELECT request_id, command, len(list_filter(l, lambda x: x IS NOT NULL)) = 0 AS valid,
       list_filter(l, lambda x: x IS NOT NULL) AS missing_fields
FROM m"""


def _t(spark: SparkSession, data_dir: str) -> TableSet:
    configure(spark)
    checkpoint_dir(spark)
    return TableSet(spark, data_dir)


def expand_seat_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the per-showtime seat inventory, partitioned by show date."""
    t = _t(spark, data_dir)
    path = os.path.join(run_folder(spark, "seat_inventory"), "showtime_seats")
    sales.write_seat_inventory(t, sales.expand_seat_inventory(t), path)
    return spark.read.parquet(path).select(*SEAT_INVENTORY.fieldNames())


def showtime_seat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seat maps of every showtime."""
    return sales.showtime_seat_map(_t(spark, data_dir))


def unavailable_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested seats already held."""
    return sales.unavailable_seats(_t(spark, data_dir))


def booking_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices of the booking requests."""
    return sales.booking_quotes(_t(spark, data_dir))


def booking_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested booking documents, also written as one JSON document per booking.

    They are stored as a table first, from which the JSON and the result are read, as JSON doesn't keep all types.
    """
    docs, folder = sales.booking_documents(_t(spark, data_dir)), run_folder(spark, "booking_documents")
    stored = spark.read.schema(docs.schema).parquet(write_table(docs, table_path(folder, "documents")))
    export_json(stored, os.path.join(folder, "json"))
    return stored


def customer_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets sold under the box-office counter e-mail."""
    return sales.customer_tickets(_t(spark, data_dir), COUNTER_EMAIL)


def search_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets matching the standard search term."""
    return sales.search_tickets(_t(spark, data_dir), TICKET_SEARCH_TERM)


def ticket_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ticket, enriched for lookup by number."""
    return sales.ticket_lookup(_t(spark, data_dir))


def payment_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment with its booking."""
    return sales.payment_details(_t(spark, data_dir))


def booking_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings disagreeing with their tickets."""
    return audits.booking_reconciliation(_t(spark, data_dir))


def showtime_counter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Showtimes whose counters disagree with paid tickets."""
    return audits.showtime_counter_audit(_t(spark, data_dir))


def payment_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late, mismatched or repeated successful payments."""
    return audits.payment_anomalies(_t(spark, data_dir))


def seat_double_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seats held by two live tickets."""
    return audits.seat_double_sales(_t(spark, data_dir))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing required fields of every request; invalid requests go to a quarantine table."""
    t = _t(spark, data_dir)
    folder = run_folder(spark, "validate_requests")
    checked = intake.validate_requests(t)
    write_table(checked, os.path.join(folder, "checked"))
    out = spark.read.parquet(os.path.join(folder, "checked"))
    quarantined = t.requests.join(out.where(~out["valid"]).select("request_id", "missing_fields"), "request_id")
    write_table(quarantined, os.path.join(folder, "quarantine"))
    return out


SHOWTIME_OCCUPANCY_SQL = """
WITH live AS (
  SELECT showtime_id, seat_id,
         MIN(CASE WHEN status = 'RESERVED' THEN 1 ELSE 0 END) AS r
  FROM tickets WHERE status IN ('RESERVED', 'CONFIRMED', 'USED') GROUP BY showtime_id, seat_id
), held AS (
  SELECT l.showtime_id, COUNT(*) FILTER (WHERE l.r = 0) AS paid, COUNT(*) FILTER (WHERE l.r = 1) AS held
  FROM live l JOIN showtimes s ON s.showtime_id = l.showtime_id
  JOIN seats se ON se.seat_id = l.seat_id AND se.room_id = s.room_id
  GROUP BY l.showtime_id
), cap AS (SELECT room_id, COUNT(*) AS n FROM seats GROUP BY room_id)
SELECT s.showtime_id, s.movie_id, s.branch_id, s.start_time,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS room_seats,
       CAST(COALESCE(h.paid, 0) AS BIGINT) AS paid_seats,
       CAST(COALESCE(h.held, 0) AS BIGINT) AS held_seats,
       CASE WHEN c.n > 0 THEN ROUND(COALESCE(h.paid, 0) * 100.0 / c.n, 2) END AS occupancy_pct
FROM showtimes s LEFT JOIN cap c ON c.room_id = s.room_id LEFT JOIN held h ON h.showtime_id = s.showtime_id"""

EXPIRED_HOLDS_SQL = """
SELECT b.booking_id, b.showtime_id, b.created_at, b.expires_at FROM bookings b
WHERE NOT EXISTS (
  SELECT 1 FROM payments p WHERE p.booking_id = b.booking_id AND p.payment_status = 'SUCCESS'
    AND p.paid_at <= b.created_at + INTERVAL 15 MINUTE)"""


def showtime_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seats paid and held per showtime against its room's actual seats."""
    return audits.showtime_occupancy(_t(spark, data_dir))


def expired_holds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings that got no successful payment within 15 minutes (batch report)."""
    from marquee.streaming.holds import expired_holds as report

    t = _t(spark, data_dir)
    return report(t.bookings, t.payments)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that point to no parent, per link between tables."""
    return audits.orphan_references(TableSet(configure(spark), data_dir))
