"""Schedule views (showtimes with movie, branch and room) and overlap audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.exprs import remaining_seats, utc
from marquee.sources.tables import TableSet

SCHEDULE_COLUMNS = [
    "showtime_id", "movie_id", "title", "branch_id", "branch_name", "room_id", "room_name",
    "start_time", "end_time", "base_price", "available_seats", "booked_seats",
    "remaining_seats", "status",
]


def showtime_star(t: TableSet, showtimes: DataFrame | None = None,
                  movie_cols=("title",), room_cols=("room_name",)) -> DataFrame:
    """Showtimes inner-joined to their movie, branch and room (the shared star join)."""
    s = showtimes if showtimes is not None else t.showtimes
    movies = t.movies.select("movie_id", *movie_cols)
    branches = t.branches.select("branch_id", "branch_name")
    rooms = t.rooms.select("room_id", *room_cols)
    return s.join(movies, "movie_id").join(branches, "branch_id").join(rooms, "room_id")


def branch_schedule(t: TableSet, branch_id: str | None = None, start=None, end=None,
                    movie_id: str | None = None) -> DataFrame:
    """Showtimes of every status with names and remaining seats, newest first.

    The date filter applies only when both ends are given, as a start_time range.
    """
    s = t.showtimes
    if branch_id is not None:
        s = s.where(F.col("branch_id") == branch_id)
    if movie_id is not None:
        s = s.where(F.col("movie_id") == movie_id)
    if start is not None and end is not None:
        lo = dt.datetime.combine(dt.date.fromisoformat(str(start)), dt.time())
        hi = dt.datetime.combine(dt.date.fromisoformat(str(end)) + dt.timedelta(days=1), dt.time())
        s = s.where((F.col("start_time") >= utc(lo)) & (F.col("start_time") < utc(hi)))
    return (
        showtime_star(t, s)
        .withColumn("remaining_seats", remaining_seats())
        .select(*SCHEDULE_COLUMNS)
        .orderBy(F.col("start_time").desc(), "showtime_id")
    )


def upcoming_showtimes(t: TableSet, as_of: dt.datetime, movie_id: str | None = None,
                       branch_id: str | None = None, target_date=None) -> DataFrame:
    """Active showtimes starting after ``as_of``, soonest first."""
    s = t.showtimes.where((F.col("status") == "ACTIVE") & (F.col("start_time") > utc(as_of)))
    if movie_id is not None:
        s = s.where(F.col("movie_id") == movie_id)
    if branch_id is not None:
        s = s.where(F.col("branch_id") == branch_id)
    if target_date is not None:
        d = dt.date.fromisoformat(str(target_date))
        lo = dt.datetime.combine(d, dt.time())
        s = s.where((F.col("start_time") >= utc(lo))
                    & (F.col("start_time") < utc(lo + dt.timedelta(days=1))))
    return (
        showtime_star(t, s)
        .withColumn("remaining_seats", remaining_seats())
        .select(*SCHEDULE_COLUMNS)
        .orderBy("start_time", "showtime_id")
    )


def showtime_details(t: TableSet, keys: DataFrame | None = None) -> DataFrame:
    """Every showtime column plus movie title, duration, poster, branch and room names, capacity."""
    s = t.showtimes
    if keys is not None:
        s = s.join(keys.select("showtime_id"), "showtime_id", "left_semi")
    cols = t.showtimes.columns
    return showtime_star(
        t, s, movie_cols=("title", "duration", "poster_url"), room_cols=("room_name", "total_seats")
    ).select(*cols, "title", "duration", "poster_url", "branch_name", "room_name", "total_seats")


def _day_buckets(df: DataFrame) -> DataFrame:
    """One row per UTC day an interval ``[start_time, end_time)`` touches (at least its first)."""
    last = F.greatest(F.col("start_time"), F.col("end_time") - F.expr("INTERVAL 1 MICROSECOND"))
    return df.withColumn("_first_day", F.to_date("start_time")).withColumn(
        "_day", F.explode(F.sequence(F.to_date("start_time"), F.to_date(last)))
    )


def overlapping_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of intervals in the same room that overlap (half-open; touching ends do not).

    Both inputs have ``room_id, showtime_id, start_time, end_time``. The join key is the
    room *and* a UTC day the interval touches, so a busy room is compared day by day, not
    all-against-all; a pair touching several common days is kept once, on the first.
    Rows with a null time never clash.
    """
    def prep(df, sfx):
        df = df.where(F.col("start_time").isNotNull() & F.col("end_time").isNotNull())
        df = _day_buckets(df)
        return df.select(*[F.col(c).alias(c + sfx) for c in df.columns])

    a, b = prep(left, "_a"), prep(right, "_b")
    j = a.join(
        b,
        (F.col("room_id_a") == F.col("room_id_b"))
        & (F.col("_day_a") == F.col("_day_b"))
        & (F.col("start_time_a") < F.col("end_time_b"))
        & (F.col("end_time_a") > F.col("start_time_b")),
    )
    return j.where(F.col("_day_a") == F.greatest("_first_day_a", "_first_day_b"))


def showtime_conflicts(t: TableSet, candidates: DataFrame | None = None) -> DataFrame:
    """Overlapping pairs in one room: the active schedule against itself, or candidates against it.

    Without ``candidates`` (room_id, showtime_id, start_time, end_time), every unordered
    pair of active showtimes that overlap is listed once. With them, each candidate is
    paired with the active showtimes it would clash with (``_a`` is the candidate).
    """
    s = t.showtimes.where(F.col("status") == "ACTIVE").select(
        "room_id", "showtime_id", "start_time", "end_time"
    )
    if candidates is None:
        pairs = overlapping_pairs(s, s).where(F.col("showtime_id_a") < F.col("showtime_id_b"))
    else:
        probe = candidates.select("room_id", "showtime_id", "start_time", "end_time")
        pairs = overlapping_pairs(probe, s)
    return pairs.select(
        F.col("room_id_a").alias("room_id"),
        F.col("showtime_id_a").alias("showtime_id_a"),
        F.col("start_time_a").alias("start_a"),
        F.col("end_time_a").alias("end_a"),
        F.col("showtime_id_b").alias("showtime_id_b"),
        F.col("start_time_b").alias("start_b"),
        F.col("end_time_b").alias("end_b"),
    )


def delete_blockers(t: TableSet, as_of: dt.datetime) -> DataFrame:
    """(entity, id, blocker_count): rows that block deleting genres, movies, rooms, showtimes."""
    future = t.showtimes.where(
        (F.col("status") == "ACTIVE") & (F.col("start_time") > utc(as_of))
    )
    parts = [
        t.movies.groupBy(F.col("genre_id").alias("id")).agg(F.count(F.lit(1)).alias("blocker_count"))
        .withColumn("entity", F.lit("genre")),
        future.groupBy(F.col("movie_id").alias("id")).agg(F.count(F.lit(1)).alias("blocker_count"))
        .withColumn("entity", F.lit("movie")),
        future.groupBy(F.col("room_id").alias("id")).agg(F.count(F.lit(1)).alias("blocker_count"))
        .withColumn("entity", F.lit("room")),
        t.bookings.where(F.col("status").isNotNull() & (F.col("status") != "CANCELLED"))
        .groupBy(F.col("showtime_id").alias("id")).agg(F.count(F.lit(1)).alias("blocker_count"))
        .withColumn("entity", F.lit("showtime")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("blocker_count") > 0).select("entity", "id", "blocker_count")


def free_room_slots(t: TableSet, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """When active rooms stand empty during opening hours, and how many active movies fit into each gap.

    A branch that closes no later than it opens closes on the next day. Showtimes are met with the
    business days that they touch, so a gap is found among one room's shows of one day. Gaps that
    no movie fits into are left out.
    """
    def at(clock: str) -> Column:
        return F.try_to_timestamp(F.concat_ws(" ", F.col("day").cast("string"), clock))

    day = F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day")
    branches = t.branches.where("status = 'ACTIVE'").select("branch_id", "opening_time", "closing_time", day)
    hours = branches.select("branch_id", "day", at("opening_time").alias("opens"), at("closing_time").alias("closes")).withColumn(
        "closes", F.when(F.col("closes") > F.col("opens"), F.col("closes")).otherwise(F.col("closes") + F.expr("INTERVAL 1 DAY")))
    rooms = t.rooms.where("status = 'ACTIVE'").select("room_id", "branch_id").join(hours, "branch_id").drop("branch_id")

    begin, end = dt.datetime.combine(first_day, dt.time()), dt.datetime.combine(last_day, dt.time()) + dt.timedelta(days=2)
    shows = t.showtimes.where((F.col("status") == "ACTIVE") & (F.col("start_time") < F.col("end_time"))
                              & (F.col("start_time") < utc(end)) & (F.col("end_time") > utc(begin)))
    touched = F.explode(F.sequence(F.date_sub(F.to_date("start_time"), 1), F.to_date("end_time"))).alias("day")
    busy = (shows.select("room_id", "start_time", "end_time", touched).join(rooms, ["room_id", "day"])
            .where("start_time < closes and end_time > opens").select("room_id", "day", "start_time", "end_time"))
    # The opening and closing of a day bound its first and last gap.
    edges = rooms.select("room_id", "day", F.inline(F.array(
        F.struct(F.lit(None).cast("timestamp").alias("start_time"), F.col("opens").alias("end_time")),
        F.struct(F.col("closes").alias("start_time"), F.lit(None).cast("timestamp").alias("end_time")))))
    earlier = Window.partitionBy("room_id", "day").orderBy("start_time", F.col("end_time").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    gaps = busy.unionByName(edges).select("room_id", F.max("end_time").over(earlier).alias("free_from"),
                                          F.col("start_time").alias("free_until")).where("free_from < free_until")

    # Movies per length of a gap in whole minutes; a business day has 1440 at most.
    fitting = (t.movies.where("status = 'ACTIVE' and duration between 1 and 1440").groupBy("duration").count()
               .select("count", F.explode(F.sequence("duration", F.lit(1440))).alias("minutes"))
               .groupBy("minutes").agg(F.sum("count").alias("movies_that_fit")))
    minutes = F.floor((F.unix_micros("free_until") - F.unix_micros("free_from")) / 60_000_000).cast("int")
    return gaps.withColumn("minutes", minutes).join(fitting, "minutes").select(
        "room_id", "free_from", "free_until", "movies_that_fit")
