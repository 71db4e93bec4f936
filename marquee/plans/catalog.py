"""Catalogue, people and schedule jobs with their standard parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import catalog, people, schedule
from marquee.plans.params import PLANNING_END, PLANNING_START, SNAPSHOT, TOP_K, USER_SEARCH_TERM, USERS_PAGE_SIZE
from marquee.session import configure
from marquee.sources.tables import TableSet, table_paths

GENRE_LIST_SQL = """
SELECT genre_id, genre_name, description FROM genres ORDER BY genre_name, genre_id"""

SEAT_TYPE_LIST_SQL = """
SELECT DISTINCT seat_type_id, type_name, price_multiplier, color_code FROM seats
ORDER BY type_name, seat_type_id"""

BRANCH_ROOMS_SQL = """
SELECT room_id, branch_id, room_code, room_name, total_seats, room_type, screen_type, status
FROM rooms WHERE status = 'ACTIVE' ORDER BY branch_id, room_code, room_id"""

MOVIE_CATALOG_SQL = """
SELECT m.movie_id, m.title, m.duration, m.genre_id, g.genre_name, m.language, m.rating,
       m.release_date, m.end_date, m.status, m.created_at
FROM movies m JOIN genres g ON g.genre_id = m.genre_id ORDER BY m.created_at DESC, m.movie_id"""

BRANCH_DIRECTORY_SQL = """
SELECT b.branch_id, b.branch_code, b.branch_name, b.city, b.district, b.opening_time,
       b.closing_time, b.manager_id, u.full_name AS manager_name
FROM branches b LEFT JOIN users u ON u.staff.staff_id = b.manager_id
WHERE b.status = 'ACTIVE' ORDER BY b.branch_name, b.branch_id"""

ROOM_SEAT_MAP_SQL = """
SELECT seat_id, room_id, seat_row, seat_number, seat_type_id, type_name, price_multiplier,
       color_code, x_position, y_position
FROM seats WHERE status = 'ACTIVE' ORDER BY room_id, seat_row, seat_number, seat_id"""

USER_PROFILES_SQL = """
SELECT u.user_id, u.username, u.email, u.full_name, u.role, u.is_active,
       u.staff.staff_id AS staff_id, u.staff.branch_id AS staff_branch_id,
       u.staff.position AS position, u.staff.employee_code AS employee_code,
       u.staff.department AS department, u.staff.start_date AS start_date,
       u.staff.end_date AS end_date, u.staff.is_active AS staff_active,
       b.branch_name, b.branch_code
FROM users u LEFT JOIN branches b ON b.branch_id = u.staff.branch_id"""

ACTIVE_PRINCIPALS_SQL = """
SELECT u.user_id, u.username, u.email, u.full_name, u.role,
       u.staff.branch_id AS branch_id, u.staff.position AS staff_position,
       CASE WHEN b.branch_id IS NOT NULL
            THEN {'branch_name': b.branch_name, 'branch_code': b.branch_code} END AS branch_info
FROM users u LEFT JOIN branches b ON b.branch_id = u.staff.branch_id
WHERE u.is_active"""

SEARCH_USERS_SQL = """
SELECT u.user_id, u.username, u.email, u.full_name, u.role, u.is_active,
       u.staff.branch_id AS branch_id, u.staff.position AS position, b.branch_name
FROM users u LEFT JOIN branches b ON b.branch_id = u.staff.branch_id
WHERE contains(lower(u.username), 'trần') OR contains(lower(u.email), 'trần')
   OR contains(lower(u.full_name), 'trần')
ORDER BY u.username, u.user_id"""

USERS_PAGE_SQL = """
WITH page AS (
  SELECT * FROM users ORDER BY created_at DESC, user_id LIMIT 10
)
SELECT p.user_id, p.username, p.email, p.full_name, p.role, p.is_active, p.created_at,
       p.staff.branch_id AS branch_id, p.staff.position AS position, b.branch_name,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM users) AS total,
       CAST(CEIL((SELECT COUNT(*) FROM users) / 10.0) AS BIGINT) AS total_pages
FROM page p LEFT JOIN branches b ON b.branch_id = p.staff.branch_id
ORDER BY p.created_at DESC, p.user_id"""

RECENT_USERS_SQL = """
SELECT user_id, username, email, role, created_at FROM users
ORDER BY created_at DESC, user_id LIMIT 5"""

USER_ROLE_STATS_SQL = """
SELECT role, CAST(COUNT(*) AS BIGINT) AS total_users,
       CAST(COUNT(*) FILTER (WHERE is_active) AS BIGINT) AS active_users,
       CAST(COUNT(*) FILTER (WHERE email_verified) AS BIGINT) AS verified_users
FROM users GROUP BY role ORDER BY role"""

EMAIL_CLASHES_SQL = """
SELECT lower(trim(email)) AS email_key, CAST(COUNT(*) AS BIGINT) AS user_count,
       list(user_id ORDER BY user_id) AS user_ids
FROM users WHERE email IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 2"""

BRANCH_ENTITLEMENTS_SQL = """
WITH u AS (
  SELECT user_id, role, staff.branch_id AS sb, lower(coalesce(staff.position, '')) AS pos,
         staff IS NOT NULL AS has_staff
  FROM users WHERE is_active
), caps AS (
  SELECT u.user_id, b.branch_id, 'list_rooms' AS capability FROM u JOIN branches b ON b.branch_id = u.sb
   WHERE u.role IN ('MANAGER', 'ADMIN') OR contains(u.pos, 'manager') OR contains(u.pos, 'trưởng')
  UNION
  SELECT u.user_id, b.branch_id, 'edit_rooms' FROM u JOIN branches b ON b.branch_id = u.sb
   WHERE u.role IN ('MANAGER', 'ADMIN') OR contains(u.pos, 'manager') OR contains(u.pos, 'trưởng')
  UNION
  SELECT u.user_id, b.branch_id, 'edit_rooms' FROM u CROSS JOIN branches b WHERE u.role = 'ADMIN'
  UNION
  SELECT u.user_id, b.branch_id, 'edit_seats' FROM u JOIN branches b ON b.branch_id = u.sb
   WHERE contains(u.pos, 'manager')
  UNION
  SELECT u.user_id, b.branch_id, 'manage_showtimes' FROM u CROSS JOIN branches b WHERE u.role = 'ADMIN'
  UNION
  SELECT u.user_id, b.branch_id, 'manage_showtimes' FROM u JOIN branches b ON b.branch_id = u.sb
   WHERE u.role = 'MANAGER'
)
SELECT user_id, branch_id, capability FROM caps"""

_SCHEDULE_SELECT = """
SELECT s.showtime_id, s.movie_id, m.title, s.branch_id, b.branch_name, s.room_id, r.room_name,
       s.start_time, s.end_time, s.base_price, s.available_seats, s.booked_seats,
       s.available_seats - s.booked_seats AS remaining_seats, s.status
FROM showtimes s JOIN movies m ON m.movie_id = s.movie_id
JOIN branches b ON b.branch_id = s.branch_id JOIN rooms r ON r.room_id = s.room_id"""

BRANCH_SCHEDULE_SQL = _SCHEDULE_SELECT + "\nORDER BY s.start_time DESC, s.showtime_id"

UPCOMING_SHOWTIMES_SQL = _SCHEDULE_SELECT + """
WHERE s.status = 'ACTIVE' AND s.start_time > TIMESTAMPTZ '2024-12-01 00:00:00+00'
ORDER BY s.start_time, s.showtime_id"""

SHOWTIME_DETAILS_SQL = """
SELECT s.*, m.title, m.duration, m.poster_url, b.branch_name, r.room_name, r.total_seats
FROM showtimes s JOIN movies m ON m.movie_id = s.movie_id
JOIN branches b ON b.branch_id = s.branch_id JOIN rooms r ON r.room_id = s.room_id"""

SHOWTIME_CONFLICTS_SQL = """
SELECT a.room_id, a.showtime_id AS showtime_id_a, a.start_time AS start_a, a.end_time AS end_a,
       b.showtime_id AS showtime_id_b, b.start_time AS start_b, b.end_time AS end_b
FROM showtimes a JOIN showtimes b
  ON a.room_id = b.room_id AND a.showtime_id < b.showtime_id
 AND a.start_time < b.end_time AND a.end_time > b.start_time
WHERE a.status = 'ACTIVE' AND b.status = 'ACTIVE'"""

DELETE_BLOCKERS_SQL = """
SELECT 'genre' AS entity, genre_id AS id, CAST(COUNT(*) AS BIGINT) AS blocker_count
FROM movies GROUP BY genre_id
UNION ALL
SELECT 'movie', movie_id, COUNT(*) FROM showtimes
WHERE status = 'ACTIVE' AND start_time > TIMESTAMPTZ '2024-12-01 00:00:00+00' GROUP BY movie_id
UNION ALL
SELECT 'room', room_id, COUNT(*) FROM showtimes
WHERE status = 'ACTIVE' AND start_time > TIMESTAMPTZ '2024-12-01 00:00:00+00' GROUP BY room_id
UNION ALL
SELECT 'showtime', showtime_id, COUNT(*) FROM bookings
WHERE status IS NOT NULL AND status <> 'CANCELLED' GROUP BY showtime_id"""


def _t(spark: SparkSession, data_dir: str) -> TableSet:
    configure(spark)
    return TableSet(spark, data_dir)


def genre_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """All genres by name."""
    return catalog.genre_list(_t(spark, data_dir))


def seat_type_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seat types with multiplier and colour."""
    return catalog.seat_type_list(_t(spark, data_dir))


def branch_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active rooms of every branch."""
    return catalog.branch_rooms(_t(spark, data_dir))


def movie_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole movie catalogue with genre names."""
    return catalog.movie_catalog(_t(spark, data_dir))


def active_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active movies with their future showtime counts at the snapshot."""
    return catalog.active_movies(_t(spark, data_dir), SNAPSHOT)


def branch_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active branches with manager names."""
    return catalog.branch_directory(_t(spark, data_dir))


def room_seat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active seats of every room."""
    return catalog.room_seat_map(_t(spark, data_dir))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user with employment details."""
    return people.user_profiles(_t(spark, data_dir))


def active_principals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users as sign-in principals."""
    return people.active_principals(_t(spark, data_dir))


def search_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users matching the standard search term."""
    return people.search_users(_t(spark, data_dir), USER_SEARCH_TERM)


def users_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """First page of the user list."""
    return people.users_page(_t(spark, data_dir), 1, USERS_PAGE_SIZE)


def recent_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five newest accounts."""
    return people.recent_users(_t(spark, data_dir), TOP_K)


def user_role_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per role."""
    return people.user_role_stats(_t(spark, data_dir))


def email_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mailboxes shared by several accounts."""
    return people.email_clashes(_t(spark, data_dir))


def branch_entitlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The access-review table."""
    return people.branch_entitlements(_t(spark, data_dir))


def branch_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full schedule."""
    return schedule.branch_schedule(_t(spark, data_dir))


def upcoming_showtimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active showtimes after the snapshot."""
    return schedule.upcoming_showtimes(_t(spark, data_dir), SNAPSHOT)


def showtime_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every showtime with names and capacity."""
    return schedule.showtime_details(_t(spark, data_dir))


def showtime_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping active showtimes per room."""
    return schedule.showtime_conflicts(_t(spark, data_dir))


def delete_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocker counts at the snapshot."""
    return schedule.delete_blockers(_t(spark, data_dir), SNAPSHOT)


PAYMENT_METHOD_LIST_SQL = """
SELECT method_name, display_name FROM payment_methods WHERE is_active ORDER BY method_name"""

CUSTOMER_VALUE_SQL = """
WITH spent AS (
  SELECT booking_id, SUM(final_amount) AS spent FROM payments WHERE payment_status = 'SUCCESS' GROUP BY booking_id
), paid AS (
  SELECT lower(trim(b.customer_email)) AS email_key, b.*, spent.spent, m.genre_id
  FROM bookings b JOIN spent USING (booking_id) LEFT JOIN showtimes s ON s.showtime_id = b.showtime_id
  LEFT JOIN movies m ON m.movie_id = s.movie_id WHERE b.status = 'CONFIRMED'
), liked AS (
  SELECT email_key, genre_id, row_number() OVER (PARTITION BY email_key ORDER BY SUM(ticket_quantity) DESC, genre_id) AS rank
  FROM paid WHERE genre_id IS NOT NULL GROUP BY email_key, genre_id
)
SELECT p.email_key, (SELECT MIN(user_id) FROM users u WHERE lower(trim(u.email)) = p.email_key) AS user_id,
       COUNT(*) AS booking_count, SUM(ticket_quantity)::BIGINT AS ticket_count, SUM(spent)::DECIMAL(18,2) AS total_spent,
       MIN(created_at) AS first_booking_at, MAX(created_at) AS last_booking_at, MAX(l.genre_id) AS favourite_genre_id
FROM paid p LEFT JOIN liked l ON l.email_key = p.email_key AND l.rank = 1 GROUP BY p.email_key"""


def payment_method_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active payment methods by name."""
    methods = configure(spark).read.parquet(*table_paths(spark, data_dir, "payment_methods"))
    return methods.where("is_active").select("method_name", "display_name").orderBy("method_name")


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid bookings, tickets and money per customer mailbox."""
    return people.customer_value(TableSet(configure(spark), data_dir))


# Every moment at which a room's day opens or a show ends may begin a gap; it lasts until the next show or the closing.
FREE_ROOM_SLOTS_SQL = """
WITH days AS (
  SELECT r.room_id, d + CAST(b.opening_time AS TIME) AS opens,
         d + CAST(b.closing_time AS TIME) + CASE WHEN b.closing_time > b.opening_time THEN INTERVAL 0 DAY ELSE INTERVAL 1 DAY END AS closes
  FROM rooms r JOIN branches b ON b.branch_id = r.branch_id,
       (SELECT CAST(range AS DATE) AS d FROM range(DATE '2024-12-01', DATE '2025-01-01', INTERVAL 1 DAY))
  WHERE r.status = 'ACTIVE' AND b.status = 'ACTIVE'
), shows AS (
  SELECT room_id, timezone('UTC', start_time) AS s, timezone('UTC', end_time) AS e FROM showtimes WHERE status = 'ACTIVE' AND start_time < end_time
), begins AS (
  SELECT room_id, opens AS f, closes FROM days
  UNION SELECT d.room_id, e, closes FROM days d JOIN shows s ON s.room_id = d.room_id AND e > opens AND e < closes
), gaps AS (
  SELECT b.room_id, f, LEAST(closes, COALESCE((SELECT MIN(s) FROM shows s WHERE s.room_id = b.room_id AND s.s >= f), closes)) AS u
  FROM begins b WHERE NOT EXISTS (SELECT 1 FROM shows s WHERE s.room_id = b.room_id AND s.s <= f AND s.e > f)
)
SELECT room_id, timezone('UTC', f) AS free_from, timezone('UTC', u) AS free_until, COUNT(*) AS movies_that_fit
FROM gaps JOIN movies m ON m.status = 'ACTIVE' AND m.duration > 0 AND m.duration * INTERVAL 1 MINUTE <= u - f
GROUP BY room_id, f, u"""


def free_room_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps in the rooms' programme during the opening hours of December 2024."""
    return schedule.free_room_slots(_t(spark, data_dir), PLANNING_START, PLANNING_END)
