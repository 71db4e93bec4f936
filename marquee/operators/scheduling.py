"""Scheduling: new showtimes checked against rooms, movies and each other.

Checks, first failure wins: MISSING_FIELDS, DUPLICATE_ID, INVALID_START,
ROOM_NOT_AVAILABLE, ROOM_NOT_IN_BRANCH, MOVIE_NOT_AVAILABLE, CONFLICT. A request conflicts
when its half-open interval overlaps an active showtime of the room, including showtimes
accepted earlier in the same batch, and a showtime id accepted earlier in the batch is a
duplicate.

Plan:

1. Checks that depend on stored state only are joins (rooms, movies, existing ids) and an
   interval join keyed on (room, day) against the stored active showtimes.
2. The survivors compete only with each other, through a shared piece of a room's time or
   a shared showtime id. They are decided in rounds of per-key aggregates
   (:func:`_accepted_set`), so a room or a time wanted by a third of all requests is still
   spread over many tasks and no request is ever paired with every other one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.exprs import is_blank, is_missing_amount, parse_start_time, request_order
from marquee.operators.changes import ChangeSet, _reason, commands
from marquee.operators.schedule import overlapping_pairs
from marquee.sources.tables import SEAT_INVENTORY, TableSet, typed


def _conflict_keys(cands: DataFrame) -> DataFrame:
    """``(request_id, ord, key, rival)``: through which keys two candidates can interact.

    Two candidates interact when they share their showtime id, or when one of them starts while
    the other one runs in the same room. Each running time is cut into aligned pieces of 1, 2, 4, ...
    seconds, at most two of each length. A start lies in one aligned piece of every length, and
    exactly one of these is a piece of a show that runs then. So a request has some 20 rows, however
    its times are aligned.
    """
    start, end = F.unix_timestamp("start"), F.unix_timestamp("end")
    longest = cands.agg(F.max(end - start)).first()[0] or 1
    lengths = F.sequence(F.lit(0), F.lit(longest.bit_length() - 1))

    def pieces(power: Column) -> Column:
        first, last = -F.call_function("shiftright", -start, power), F.call_function("shiftright", end, power)
        return F.array_compact(F.array(*[
            F.when((first < last) & (edge % 2 != 0), F.struct(power.alias("power"), piece.alias("piece")))
            for edge, piece in ((first, first), (last, last - 1))]))

    def start_piece(power: Column) -> Column:
        return F.struct(power.alias("power"), F.call_function("shiftright", start, power).alias("piece"))

    def name(kind: str) -> Column:
        return F.concat_ws("|", F.lit(kind), "power", "piece", "room_id")

    cands = cands.select("request_id", request_order().alias("ord"), "showtime_id", "room_id",
                         F.flatten(F.transform(lengths, pieces)).alias("runs"), F.transform(lengths, start_piece).alias("starts"))
    runs = cands.select("request_id", "ord", "room_id", F.inline("runs"))
    starts = cands.select("request_id", "ord", "room_id", F.inline("starts"))
    ids = cands.select("request_id", "ord", F.concat_ws("|", F.lit("id"), "showtime_id").alias("key"))
    return (runs.select("request_id", "ord", name("runs").alias("key"), name("starts").alias("rival"))
            .unionByName(starts.select("request_id", "ord", name("starts").alias("key"), name("runs").alias("rival")))
            .unionByName(ids.withColumn("rival", F.col("key"))))


def _accepted_set(cands: DataFrame) -> DataFrame:
    """Request ids of the candidates accepted when applied one by one in request order.

    Decided in rounds from per-key aggregates (never pairs of requests): a request is
    accepted once no earlier request that isn't refused competes with it, and refused
    once an accepted earlier request does. Both rules look only at final
    decisions, and each round decides at least the earliest undecided request, so the
    loop ends with the one-by-one result.
    """
    cands = cands.dropDuplicates(["request_id"])
    return decide_in_order(_conflict_keys(cands))


def decide_in_order(wants: DataFrame) -> DataFrame:
    """Ids of the requests accepted one by one, where each takes all its keys or is refused.

    ``wants`` has (request_id, ord, key), the keys that each request needs for itself. With a
    column ``rival``, a request competes with those that have this key, instead of its own.
    """
    if "rival" not in wants.columns:
        wants = wants.withColumn("rival", F.col("key"))
    wants = wants.distinct().checkpoint()
    cands = wants.select("request_id").distinct()
    decided = cands.limit(0).select("request_id", F.lit(None).cast("boolean").alias("accepted"))
    total = cands.count()
    while decided.count() < total:
        w = wants.join(decided, "request_id", "left")
        first_live = w.where(F.coalesce("accepted", F.lit(True))).groupBy(F.col("key").alias("rival")).agg(
            F.min("ord").alias("_first"))
        taken = w.where(F.col("accepted")).groupBy(F.col("key").alias("rival")).agg(F.min("ord").alias("_taken"))
        verdicts = (
            w.where(F.col("accepted").isNull())
            .join(first_live, "rival", "left")
            .join(taken, "rival", "left")
            .groupBy("request_id")
            .agg(
                F.bool_and(F.coalesce(F.col("_first") >= F.col("ord"), F.lit(True))).alias("_all_first"),
                F.bool_or(F.coalesce(F.col("_taken") < F.col("ord"), F.lit(False))).alias("_blocked"),
            )
            .select("request_id",
                    F.when(F.col("_blocked"), F.lit(False)).when(F.col("_all_first"), F.lit(True)).alias("accepted"))
            .where(F.col("accepted").isNotNull())
        )
        before, decided = decided.count(), decided.unionByName(verdicts).checkpoint()
        if decided.count() == before:
            raise ValueError("requests with the same id differ in their order")
    return decided.where("accepted").select("request_id")


def schedule_showtimes(t: TableSet, requests: DataFrame | None = None) -> ChangeSet:
    """Apply SCHEDULE requests. Accepted showtimes are ACTIVE with no seats sold."""
    req = (requests if requests is not None else commands(t, "SCHEDULE")).select(
        "request_id", "request_ts", "showtime_id", "movie_id", "branch_id", "room_id",
        F.col("start_time").alias("start_text"), "base_price",
    )
    existing = t.showtimes.select("showtime_id").distinct().withColumn("_exists", F.lit(True))
    rooms = t.rooms.select(
        "room_id", F.col("branch_id").alias("_room_branch"), F.col("status").alias("_room_status"),
        F.col("total_seats").alias("_room_seats"),
    )
    movies = t.movies.select(
        "movie_id", F.col("status").alias("_movie_status"), F.col("duration").alias("_duration")
    )
    j = (
        req.join(existing, "showtime_id", "left")
        .join(rooms, "room_id", "left")
        .join(movies, "movie_id", "left")
        .withColumn("start", parse_start_time("start_text"))
    )
    j = j.withColumn("end", F.col("start") + F.make_interval(mins=F.col("_duration")))
    missing = (
        is_blank("showtime_id") | is_blank("movie_id") | is_blank("branch_id") | is_blank("room_id")
        | is_blank("start_text") | is_missing_amount("base_price")
    )
    room_bad = F.col("_room_status").isNull() | (F.col("_room_status") != "ACTIVE")
    movie_bad = (
        F.col("_movie_status").isNull() | (F.col("_movie_status") != "ACTIVE")
        | F.col("_duration").isNull() | (F.col("_duration") <= 0)
    )
    j = j.withColumn("_static", _reason(
        (missing, "MISSING_FIELDS"),
        (F.coalesce("_exists", F.lit(False)), "DUPLICATE_ID"),
        (F.col("start").isNull(), "INVALID_START"),
        (room_bad, "ROOM_NOT_AVAILABLE"),
        (F.col("_room_branch") != F.col("branch_id"), "ROOM_NOT_IN_BRANCH"),
        (movie_bad, "MOVIE_NOT_AVAILABLE"),
    )).checkpoint()
    passed = j.where(F.col("_static").isNull())
    stored = t.showtimes.where(F.col("status") == "ACTIVE").select(
        "room_id", "showtime_id", "start_time", "end_time"
    )
    probe = passed.select(
        "room_id", F.col("request_id").alias("showtime_id"),
        F.col("start").alias("start_time"), F.col("end").alias("end_time"),
    )
    clashing = overlapping_pairs(probe, stored).select(F.col("showtime_id_a").alias("request_id")).distinct()
    cands = passed.join(clashing, "request_id", "left_anti").select(
        "request_id", "request_ts", "showtime_id", "room_id", "start", "end"
    )
    accepted = _accepted_set(cands).withColumn("accepted", F.lit(True))
    firsts = cands.join(accepted, "request_id").groupBy("showtime_id").agg(
        F.min(request_order()).alias("_acc")
    )
    snapshot_clash = clashing.withColumn("_clash", F.lit(True))
    r = (
        j.join(accepted, "request_id", "left")
        .join(snapshot_clash, "request_id", "left")
        .join(firsts, "showtime_id", "left")
    )
    accepted_col = F.coalesce("accepted", F.lit(False))
    dup_later = F.coalesce(request_order() > F.col("_acc"), F.lit(False))
    static = F.col("_static")
    reason = (
        F.when(static.isin("MISSING_FIELDS", "DUPLICATE_ID"), static)
        .when(dup_later, F.lit("DUPLICATE_ID"))
        .when(static.isNotNull(), static)
        .when(accepted_col, F.lit(None))
        .otherwise(F.lit("CONFLICT"))
    )
    r = r.withColumn("accepted", accepted_col).withColumn("reason", reason)
    outcomes = r.select(
        "request_id", "accepted", "reason", "showtime_id",
        F.col("start").alias("start_time"), F.col("end").alias("end_time"),
    )
    new_rows = typed(r.where("accepted").select(
        "showtime_id", "movie_id", "branch_id", "room_id",
        F.col("start").alias("start_time"), F.col("end").alias("end_time"), "base_price",
        F.col("_room_seats").alias("available_seats"), F.lit(0).alias("booked_seats"),
        F.lit("ACTIVE").alias("status"), F.lit(None).alias("revenue"),
        F.col("request_ts").alias("created_at"), F.lit(None).alias("updated_at"),
    ), t.showtimes.schema)
    seats = typed(
        new_rows.select("showtime_id", "room_id").join(t.seats.select("seat_id", "room_id"), "room_id")
        .select("showtime_id", "seat_id", F.lit("AVAILABLE").alias("status"),
                F.lit(None).alias("booking_id"), F.lit(None).alias("locked_until")),
        SEAT_INVENTORY,
    )
    return ChangeSet(
        outcomes,
        {"showtimes": t.showtimes.unionByName(new_rows)},
        {"showtime_seats": seats},
    )
