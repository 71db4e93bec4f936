"""Catalogue views: genres, seat types, rooms, movies, branches and seat maps.

These read the lookup tables only (branches, rooms, seats, genres, movies), or join them
to the showtimes; joins to lookup tables are left to Spark's size-checked broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.exprs import utc
from marquee.sources.tables import TableSet


def genre_list(t: TableSet, keys: DataFrame | None = None) -> DataFrame:
    """Genres by name (binary order), then id; ``keys`` (genre_id) narrows the list."""
    g = t.genres
    if keys is not None:
        g = g.join(keys.select("genre_id"), "genre_id", "left_semi")
    return g.select("genre_id", "genre_name", "description").orderBy("genre_name", "genre_id")


def seat_type_list(t: TableSet) -> DataFrame:
    """Distinct seat types as they appear on the seats, by type name then id."""
    return (
        t.seats.select("seat_type_id", "type_name", "price_multiplier", "color_code")
        .distinct()
        .orderBy("type_name", "seat_type_id", "price_multiplier", "color_code")
    )


def branch_rooms(t: TableSet, branch_id: str | None = None) -> DataFrame:
    """Active rooms (every branch, or one), by branch, room code and id."""
    r = t.rooms.where(F.col("status") == "ACTIVE")
    if branch_id is not None:
        r = r.where(F.col("branch_id") == branch_id)
    return r.select(
        "room_id", "branch_id", "room_code", "room_name", "total_seats", "room_type",
        "screen_type", "status",
    ).orderBy("branch_id", "room_code", "room_id")


def movie_catalog(t: TableSet, keys: DataFrame | None = None, active_only: bool = False) -> DataFrame:
    """Movies with genre names, newest entries first; movies without a known genre drop out."""
    m = t.movies
    if active_only:
        m = m.where(F.col("status") == "ACTIVE")
    if keys is not None:
        m = m.join(keys.select("movie_id"), "movie_id", "left_semi")
    return (
        m.join(t.genres.select("genre_id", "genre_name"), "genre_id")
        .select(
            "movie_id", "title", "duration", "genre_id", "genre_name", "language", "rating",
            "release_date", "end_date", "status", "created_at",
        )
        .orderBy(F.col("created_at").desc(), "movie_id")
    )


def active_movies(t: TableSet, as_of: dt.datetime) -> DataFrame:
    """Active movies with genre and their count of active showtimes starting after ``as_of``."""
    future = (
        t.showtimes.where((F.col("status") == "ACTIVE") & (F.col("start_time") > utc(as_of)))
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        t.movies.where(F.col("status") == "ACTIVE")
        .join(t.genres.select("genre_id", "genre_name"), "genre_id")
        .join(future, "movie_id", "left")
        .select(
            "movie_id", "title", "genre_name", "release_date", "end_date",
            F.coalesce("n", F.lit(0)).cast("long").alias("total_showtimes"),
        )
        .orderBy(F.col("release_date").desc(), "movie_id")
    )


def branch_directory(t: TableSet, keys: DataFrame | None = None, active_only: bool = True) -> DataFrame:
    """Branches with their manager's name (manager_id is a staff id), by name then id."""
    b = t.branches
    if active_only:
        b = b.where(F.col("status") == "ACTIVE")
    if keys is not None:
        b = b.join(keys.select("branch_id"), "branch_id", "left_semi")
    managers = t.users.where(F.col("staff").isNotNull()).select(
        F.col("staff.staff_id").alias("manager_id"), F.col("full_name").alias("manager_name")
    )
    return (
        b.join(managers, "manager_id", "left")
        .select(
            "branch_id", "branch_code", "branch_name", "city", "district", "opening_time",
            "closing_time", "manager_id", "manager_name",
        )
        .orderBy("branch_name", "branch_id")
    )


def room_seat_map(t: TableSet, keys: DataFrame | None = None) -> DataFrame:
    """Active seats of every room (or of ``keys.room_id``) in row and number order."""
    s = t.seats.where(F.col("status") == "ACTIVE")
    if keys is not None:
        s = s.join(keys.select("room_id"), "room_id", "left_semi")
    return s.select(
        "seat_id", "room_id", "seat_row", "seat_number", "seat_type_id", "type_name",
        "price_multiplier", "color_code", "x_position", "y_position",
    ).orderBy("room_id", "seat_row", "seat_number", "seat_id")
