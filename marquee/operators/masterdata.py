"""Master-data changes: retiring catalogue entries and deactivating accounts.

Every job returns a :class:`~marquee.operators.changes.ChangeSet` with one outcome per
request and the new versions of the tables it changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.exprs import utc
from marquee.operators.changes import ChangeSet, _reason
from marquee.operators.schedule import delete_blockers
from marquee.sources.tables import TableSet

#: Table, key column and blocker entity of each retirable catalogue entity.
RETIRABLE = {
    "movie": ("movies", "movie_id"),
    "room": ("rooms", "room_id"),
    "showtime": ("showtimes", "showtime_id"),
    "genre": ("genres", "genre_id"),
}


def retire_catalog(t: TableSet, entity: str, requests: DataFrame, as_of: dt.datetime) -> ChangeSet:
    """Retire (or, for movies, restore) catalogue entries unless blocked.

    ``requests`` has ``id``, ``request_ts`` and optionally ``action`` (RETIRE or RESTORE).
    Checks: NOT_FOUND; HAS_BLOCKERS when :func:`delete_blockers` counts rows for the id.
    Movies, rooms and showtimes become INACTIVE, genres are deleted, RESTORE makes a movie
    ACTIVE without checks. Only showtimes record ``updated_at``.
    """
    table, key = RETIRABLE[entity]
    base = t[table]
    req = requests if "action" in requests.columns else requests.withColumn("action", F.lit("RETIRE"))
    blockers = delete_blockers(t, as_of).where(F.col("entity") == entity).select(
        F.col("id"), F.col("blocker_count")
    )
    exists = base.select(F.col(key).alias("id"), F.lit(True).alias("_found"))
    j = req.join(exists, "id", "left").join(blockers, "id", "left").withColumn(
        "blocker_count", F.coalesce("blocker_count", F.lit(0)).cast("long")
    )
    restore = F.col("action") == "RESTORE"
    found = F.coalesce("_found", F.lit(False))
    j = j.withColumn("reason", _reason(
        (~found, "NOT_FOUND"),
        (~restore & (F.col("blocker_count") > 0), "HAS_BLOCKERS"),
    )).withColumn("accepted", F.col("reason").isNull())
    outcomes = j.select("id", "action", "accepted", "reason", "blocker_count")
    order = F.struct("request_ts", *(["request_id"] if "request_id" in j.columns else []), "action")
    last = j.where("accepted").groupBy(F.col("id").alias(key)).agg(F.max(order).alias("last"))
    done = last.select(key, "last.action", "last.request_ts")
    if entity == "genre":
        new = base.join(done.where(F.col("action") == "RETIRE"), key, "left_anti")
    else:
        m = base.join(done.select(key, F.col("action").alias("_act"), F.col("request_ts").alias("_ts")), key, "left")
        status = (F.when(F.col("_act") == "RETIRE", F.lit("INACTIVE"))
                  .when(F.col("_act") == "RESTORE", F.lit("ACTIVE")).otherwise(F.col("status")))
        cols = []
        for c in base.columns:
            if c == "status":
                cols.append(status.alias(c))
            elif c == "updated_at" and entity == "showtime":
                cols.append(F.coalesce("_ts", F.col(c)).alias(c))
            else:
                cols.append(F.col(c))
        new = m.select(*cols)
    return ChangeSet(outcomes, {table: new})


def retire_finished_movies(t: TableSet, as_of: dt.datetime) -> ChangeSet:
    """Retire active movies whose run ended before ``as_of``'s date, unless showtimes block them.

    The requests are derived from the movies table: one per ACTIVE movie with an
    ``end_date`` before the date of ``as_of``. A blocked movie is refused with
    HAS_FUTURE_SHOWTIMES and stays ACTIVE.
    """
    req = t.movies.where(
        (F.col("status") == "ACTIVE") & (F.col("end_date") < F.lit(as_of.date()))
    ).select(F.col("movie_id").alias("id"), utc(as_of).alias("request_ts"))
    cs = retire_catalog(t, "movie", req, as_of)
    outcomes = cs.outcomes.select(
        F.col("id").alias("movie_id"),
        "accepted",
        F.when(F.col("reason") == "HAS_BLOCKERS", F.lit("HAS_FUTURE_SHOWTIMES"))
        .otherwise(F.col("reason")).alias("reason"),
        "blocker_count",
        F.when(F.col("accepted"), F.lit("INACTIVE")).otherwise(F.lit("ACTIVE")).alias("new_status"),
    )
    return ChangeSet(outcomes, cs.tables)


def deactivate_users(t: TableSet, requests: DataFrame) -> ChangeSet:
    """Clear ``is_active`` on users and on their staff records (``requests.user_id``).

    Check: USER_NOT_FOUND. ``was_active`` is the flag before (null stays null).
    """
    users = t.users
    j = requests.select("user_id").distinct().join(
        users.select("user_id", "username", F.col("is_active").alias("was_active"), F.lit(True).alias("_found")),
        "user_id", "left",
    )
    found = F.coalesce("_found", F.lit(False))
    outcomes = j.select(
        "user_id", "username", found.alias("accepted"),
        F.when(~found, F.lit("USER_NOT_FOUND")).alias("reason"),
        "was_active",
        F.when(found, F.lit(False)).alias("is_active"),
        F.when(found, F.lit(False)).alias("staff_active"),
    )
    hit = j.where(found).select("user_id", F.lit(True).alias("_hit"))
    m = users.join(hit, "user_id", "left")
    staff = F.when(
        F.col("_hit") & F.col("staff").isNotNull(),
        F.col("staff").withField("is_active", F.lit(False)),
    ).otherwise(F.col("staff"))
    new_users = m.select(*[
        F.when(F.col("_hit"), F.lit(False)).otherwise(F.col(c)).alias(c) if c == "is_active"
        else staff.alias(c) if c == "staff"
        else F.col(c)
        for c in users.columns
    ])
    return ChangeSet(outcomes, {"users": new_users})


def deactivate_departed_staff(t: TableSet, as_of: dt.datetime) -> ChangeSet:
    """Deactivate users whose staff record ended before the date of ``as_of``."""
    req = t.users.where(F.col("staff.end_date") < F.lit(as_of.date())).select("user_id")
    cs = deactivate_users(t, req)
    outcomes = cs.outcomes.select("user_id", "username", "was_active", "is_active", "staff_active")
    return ChangeSet(outcomes, cs.tables)
