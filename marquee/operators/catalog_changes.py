"""Imports, patches and layout changes of master data (genres, movies, branches, rooms, users).

Requests carry ``request_id`` and ``request_ts``; every job returns a
:class:`~marquee.operators.changes.ChangeSet` with one outcome per request.

Imports have two keys at once (username and e-mail; room id and branch-plus-code). Rows are
accepted as if they came one by one: a row is refused as DUPLICATE_IN_BATCH only if an
accepted earlier row has one of its keys.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.exprs import is_blank, parse_start_time, request_order, surrogate_key
from marquee.operators.changes import ChangeSet, _reason
from marquee.operators.schedule import overlapping_pairs
from marquee.operators.scheduling import decide_in_order
from marquee.operators.keys import with_free_ids
from marquee.sources.tables import SCHEMAS, TableSet, typed

# -- key checks -------------------------------------------------------------------------

#: Natural keys that must be new, per table; a key is a list of (column, fold case?) pairs.
KEY_SETS = {
    "users": [[("username", True)], [("email", True)]],
    "rooms": [[("room_id", False)], [("branch_id", False), ("room_code", False)]],
    "movies": [[("movie_id", False)]],
    "genres": [[("genre_id", False)]],
    "branches": [[("branch_id", False)]],
}


def _key_cols(df: DataFrame, key: list[tuple[str, bool]]) -> list[Column]:
    return [(F.lower(F.col(c)) if fold else F.col(c)).alias(f"_k{i}") for i, (c, fold) in enumerate(key)]


def new_keys_only(rows: DataFrame, existing: DataFrame, key_sets: list[list[tuple[str, bool]]]) -> DataFrame:
    """Rows that clash with ``existing`` on none of the key sets (one anti join per set).

    Separate anti joins keep every check an equi-join; a single OR condition would plan as
    a nested loop.
    """
    out = rows
    for key in key_sets:
        have = existing.select(*_key_cols(existing, key)).distinct()
        probe = out.select("*", *_key_cols(out, key))
        names = [f"_k{i}" for i in range(len(key))]
        out = probe.join(have, names, "left_anti").drop(*names)
    return out


def append_rows(existing: DataFrame, rows: DataFrame, natural_key: list[str], id_col: str,
                path: str | None = None) -> DataFrame:
    """Insert rows whose natural key is new, under ids derived from it; return what was inserted.

    Rows are told apart by their natural key without regard to case, so a rerun inserts
    nothing, and of rows that repeat a key one is inserted. Ids come from
    :func:`~marquee.operators.keys.with_free_ids`. With ``path`` the inserted rows are appended there.
    """
    names = [f"_n{i}" for i in range(len(natural_key))]
    lowered = [F.lower(F.col(c)).alias(n) for c, n in zip(natural_key, names)]
    have = existing.select(*lowered).distinct().toDF(*[f"_have{n}" for n in names])
    same = reduce(and_, [F.col(n).eqNullSafe(F.col(f"_have{n}")) for n in names])
    waiting = rows.select("*", *lowered).dropDuplicates(names).join(have, same, "left_anti")
    inserted = with_free_ids(waiting, id_col, names, existing)
    fresh = inserted.drop(*names)
    if path is not None:
        fresh.write.mode("append").parquet(path)
    return fresh


# -- imports ----------------------------------------------------------------------------

REQUIRED = {
    "genres": ["genre_id", "genre_name"],
    "movies": ["movie_id", "title", "duration", "genre_id"],
    "branches": ["branch_id", "branch_code", "branch_name", "address"],
    "rooms": ["room_id", "branch_id", "room_code"],
    "users": ["username", "email", "full_name", "role"],
}


def _missing(cols: list[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | is_blank(F.col(c).cast("string"))
    return cond


def _blank_to_null(c: str) -> Column:
    return F.when(~is_blank(F.col(c).cast("string")), F.col(c))


def _batch_rule(rows: DataFrame, existing: DataFrame, table: str) -> DataFrame:
    """Adds ``reason``: MISSING_FIELDS, DUPLICATE_KEY (clashes with the table) or DUPLICATE_IN_BATCH."""
    key_sets = KEY_SETS[table]
    missing = _missing(REQUIRED[table])
    r = rows.withColumn("_missing", missing)
    valid_new = new_keys_only(r.where(~F.col("_missing")), existing, key_sets).select(
        "request_id", F.lit(True).alias("_new")
    )
    r = r.join(valid_new, "request_id", "left").withColumn("_new", F.coalesce("_new", F.lit(False)))
    r = r.checkpoint()
    keys = F.array(*[F.to_json(F.struct(F.lit(i).alias("i"), *_key_cols(r, key))) for i, key in enumerate(key_sets)])
    wants = r.where(F.col("_new")).select("request_id", request_order().alias("ord"), F.explode(keys).alias("key"))
    accepted = decide_in_order(wants).withColumn("_first", F.lit(True))
    r = r.join(accepted, "request_id", "left")
    return r.withColumn("reason", _reason(
        (F.col("_missing"), "MISSING_FIELDS"),
        (~F.col("_new"), "DUPLICATE_KEY"),
        (F.col("_first").isNull(), "DUPLICATE_IN_BATCH"),
    )).withColumn("accepted", F.col("reason").isNull())


ENTITY_TABLES = {"genre": "genres", "movie": "movies", "branch": "branches", "room": "rooms"}


def import_catalog(t: TableSet, entity: str, rows: DataFrame) -> ChangeSet:
    """Validated, de-duplicated load of new genres, movies, branches or rooms.

    ``rows`` carries the entity's columns (any subset) plus request_id and request_ts.
    Defaults: movies get language 'Tiếng Việt' and status ACTIVE; rooms STANDARD and 2D;
    branches and rooms are ACTIVE; empty optional text becomes null.
    """
    table = ENTITY_TABLES[entity]
    schema = SCHEMAS[table]
    if "facilities" in rows.columns and not isinstance(rows.schema["facilities"].dataType, T.StringType):
        # Facilities arrive as a list and are stored as JSON text.
        rows = rows.withColumn("facilities", F.to_json("facilities"))
    for f in schema.fields:
        if f.name not in rows.columns:
            rows = rows.withColumn(f.name, F.lit(None).cast(f.dataType))
    r = _batch_rule(rows, t[table], table)
    outcomes = r.select("request_id", F.lit(entity).alias("entity"),
                        F.col(schema.fields[0].name).cast("string").alias("id"), "accepted", "reason")
    done = r.where("accepted")
    defaults = {
        "movies": {"language": F.lit("Tiếng Việt"), "status": F.lit("ACTIVE"),
                   "created_at": F.col("request_ts")},
        "rooms": {"room_type": F.lit("STANDARD"), "screen_type": F.lit("2D"), "status": F.lit("ACTIVE"),
                  "total_seats": F.lit(0)},
        "branches": {"status": F.lit("ACTIVE")},
        "genres": {},
    }[table]
    cols = []
    for f in schema.fields:
        value = _blank_to_null(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        if f.name in defaults:
            value = F.coalesce(value, defaults[f.name])
        cols.append(value.cast(f.dataType).alias(f.name))
    added = done.select(*cols)
    return ChangeSet(outcomes, {table: t[table].unionByName(added)})


STAFF_ROLES = ["STAFF", "MANAGER"]


def import_users(t: TableSet, rows: DataFrame) -> ChangeSet:
    """Register users (and staff records for STAFF or MANAGER with a branch).

    ``rows``: username, email, full_name, phone, date_of_birth, role, is_active,
    email_verified, branch_id, position, employee_code, department, request_id, request_ts.
    A missing role means self-registration as CUSTOMER. Username and e-mail must be unused,
    ignoring case. New users are active and unverified unless the row says otherwise;
    user_id and staff_id derive from the lower-cased username and clash with no stored id.
    """
    rows = rows.withColumn("role", F.coalesce(_blank_to_null("role"), F.lit("CUSTOMER")))
    r = _batch_rule(rows, t.users, "users")
    done = r.where("accepted").withColumns({"_name": F.lower("username"), "_kind": F.lit("staff")})
    done = with_free_ids(done, "user_id", ["_name"], t.users)
    done = with_free_ids(done, "staff_id", ["_kind", "_name"], t.users.select("staff.staff_id"))
    outcomes = r.join(done.select("request_id", "user_id"), "request_id", "left").select(
        "request_id", "username", "user_id", "accepted", "reason")
    staff = F.when(
        F.col("role").isin(*STAFF_ROLES) & ~is_blank("branch_id"),
        F.struct(
            "staff_id", F.col("branch_id").alias("branch_id"), _blank_to_null("position").alias("position"),
            _blank_to_null("employee_code").alias("employee_code"),
            _blank_to_null("department").alias("department"),
            F.col("request_ts").cast("date").alias("start_date"), F.lit(None).cast("date").alias("end_date"),
            F.lit(True).alias("is_active"),
        ),
    )
    added = typed(done.select(
        "user_id", "username", "email", "full_name", _blank_to_null("phone").alias("phone"),
        "date_of_birth", "role", F.coalesce("is_active", F.lit(True)).alias("is_active"),
        F.coalesce("email_verified", F.lit(False)).alias("email_verified"),
        F.lit(None).alias("last_login"), F.col("request_ts").alias("created_at"),
        F.lit(None).alias("updated_at"), staff.alias("staff"),
    ), SCHEMAS["users"])
    return ChangeSet(outcomes, {"users": t.users.unionByName(added)})


# -- patches ----------------------------------------------------------------------------

#: Columns a patch may set, per table.
PATCHABLE = {
    "movies": ["title", "description", "duration", "genre_id", "director", "cast", "language",
               "subtitle", "poster_url", "trailer_url", "rating", "release_date", "end_date", "status"],
    "rooms": ["room_code", "room_name", "total_seats", "room_type", "screen_type", "facilities", "status"],
    "genres": ["genre_name", "description"],
    "showtimes": ["start_time", "base_price", "status"],
    "users": ["username", "email", "full_name", "phone", "date_of_birth", "role", "is_active",
              "email_verified"],
}
KEYS = {"movies": "movie_id", "rooms": "room_id", "genres": "genre_id", "showtimes": "showtime_id",
        "users": "user_id"}


def merged_patches(patches: DataFrame, key: str, allowed: list[str] | None) -> DataFrame:
    """Per key: one map holding, for each patched column, its latest value in request order.

    An absent column is absent from the map; a column set to null maps to null. Also
    returns the latest request of the key, whether any patch was empty and whether any
    named a column outside ``allowed``.
    """
    entries = patches.select(
        key, "request_id", "request_ts", F.explode_outer(F.map_entries("patch")).alias("e")
    )
    bad = F.lit(False) if allowed is None else ~F.col("e.key").isin(*allowed)
    per_col = (
        entries.where(F.col("e").isNotNull() & ~bad)
        .groupBy(key, F.col("e.key").alias("column"))
        .agg(F.max_by(F.col("e.value"), request_order()).alias("value"))
    )
    maps = per_col.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct("column", "value"))).alias("changes")
    )
    return maps


def _apply_map(base: DataFrame, maps: DataFrame, key: str, columns: list[str],
               extra: dict[str, Column] | None = None) -> DataFrame:
    m = base.join(maps, key, "left")
    schema = {f.name: f.dataType for f in base.schema.fields}
    out = []
    for c in base.columns:
        if c in columns:
            new = F.col("changes").getItem(c).cast(schema[c])
            out.append(F.when(F.coalesce(F.map_contains_key("changes", F.lit(c)), F.lit(False)), new)
                       .otherwise(F.col(c)).alias(c))
        elif extra and c in extra:
            out.append(F.when(F.col("changes").isNotNull(), extra[c]).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return m.select(*out)


def _unreadable(base: DataFrame, columns: list[str]) -> Column:
    """Whether a patch sets a column to text that its type can't hold."""
    bad = F.lit(False)
    for c in columns:
        value = F.col("patch").getItem(c)
        bad = bad | value.isNotNull() & value.try_cast(base.schema[c].dataType).isNull()
    return F.coalesce(bad, F.lit(False))


def _patch_outcomes(patches: DataFrame, base: DataFrame, key: str, allowed: list[str],
                    required: list[str] | None = None) -> DataFrame:
    known = base.select(key, F.lit(True).alias("_found"))
    p = patches.join(known, key, "left")
    empty = F.col("patch").isNull() | (F.size(F.map_keys("patch")) == 0)
    unknown_col = F.size(F.filter(F.map_keys("patch"), lambda k: ~k.isin(*allowed))) > 0
    missing = F.lit(False)
    for c in required or []:
        missing = missing | F.coalesce(is_blank(F.col("patch").getItem(c)), F.lit(True))
    return p.select(
        "request_id", F.col(key).alias("id"),
        _reason((~F.coalesce("_found", F.lit(False)), "NOT_FOUND"), (empty, "EMPTY_PATCH"),
                (unknown_col, "INVALID_FIELD"), (missing, "MISSING_FIELDS"),
                (_unreadable(base, [c for c in allowed if c in base.columns and c != "start_time"]), "INVALID_VALUE"),
                ).alias("reason"),
    ).withColumn("accepted", F.col("reason").isNull())


def patch_catalog(t: TableSet, entity: str, patches: DataFrame) -> ChangeSet:
    """Sparse updates of movies, rooms or genres: ``patches`` has the key and a ``patch`` map.

    Movies accept 14 columns and record ``updated_at``; rooms any column but their ids;
    a genre patch must name the genre and an omitted description becomes null. Patches of
    one key apply in request order (the latest value per column wins).
    """
    table = ENTITY_TABLES[entity]
    key = KEYS[table]
    base = t[table]
    allowed = PATCHABLE[table]
    required = ["genre_name"] if table == "genres" else None
    outcomes = _patch_outcomes(patches, base, key, allowed, required).withColumn("entity", F.lit(entity))
    ok = patches.join(outcomes.where("accepted").select("request_id"), "request_id", "left_semi")
    if table == "genres":
        no_text = F.create_map(F.lit("description"), F.lit(None).cast("string"))
        ok = ok.withColumn("patch", F.when(F.map_contains_key("patch", F.lit("description")), F.col("patch"))
                           .otherwise(F.map_concat("patch", no_text)))
    maps = merged_patches(ok, key, allowed)
    extra = None
    if table == "movies":
        latest = ok.groupBy(key).agg(F.max("request_ts").alias("_ts"))
        maps = maps.join(latest, key)
        extra = {"updated_at": F.col("_ts")}
    new = _apply_map(base, maps, key, allowed, extra)
    return ChangeSet(outcomes.select("request_id", "entity", "id", "accepted", "reason"), {table: new})


def patch_users(t: TableSet, patches: DataFrame) -> ChangeSet:
    """Update users; keep their staff record in step with the resulting role.

    Patch keys: the 8 user columns plus branch_id, position, employee_code, department.
    If the resulting role is STAFF or MANAGER the staff record is updated, or created when
    a branch is given; if another role is supplied the staff record is removed.
    """
    staff_keys = ["branch_id", "position", "employee_code", "department"]
    allowed = PATCHABLE["users"] + staff_keys
    outcomes = _patch_outcomes(patches, t.users, "user_id", allowed)
    ok = patches.join(outcomes.where("accepted").select("request_id"), "request_id", "left_semi")
    # A role without staff duties deletes the staff record, so what came before it is gone.
    new_role = F.col("patch").getItem("role")
    left = (ok.where(new_role.isNotNull() & ~new_role.isin(*STAFF_ROLES))
            .groupBy("user_id").agg(F.max(request_order()).alias("_left")))
    ok = ok.join(left, "user_id", "left")
    later = F.map_filter("patch", lambda k, v: ~k.isin(*staff_keys))
    ok = ok.withColumn("patch", F.when(request_order() <= F.col("_left"), later).otherwise(F.col("patch")))
    maps = merged_patches(ok, "user_id", allowed)
    latest = ok.groupBy("user_id").agg(F.max("request_ts").alias("_ts"))
    maps = maps.join(latest, "user_id")
    updated = _apply_map(t.users, maps, "user_id", PATCHABLE["users"], {"updated_at": F.col("_ts")})
    m = updated.join(maps.select("user_id", "changes", "_ts"), "user_id", "left").join(left, "user_id", "left")
    m = m.withColumn("staff", F.when(F.col("_left").isNull(), F.col("staff")))

    def has(c):
        return F.coalesce(F.map_contains_key("changes", F.lit(c)), F.lit(False))

    def val(c):
        return F.col("changes").getItem(c)

    def pick(c):
        return F.when(has(c), val(c)).otherwise(F.col("staff").getField(c))

    staff_role = F.col("role").isin(*STAFF_ROLES)
    merged = F.struct(
        F.coalesce(F.col("staff.staff_id"), surrogate_key(F.lit("staff"), F.col("user_id"))).alias("staff_id"),
        pick("branch_id").alias("branch_id"), pick("position").alias("position"),
        pick("employee_code").alias("employee_code"), pick("department").alias("department"),
        F.coalesce(F.col("staff.start_date"), F.col("_ts").cast("date")).alias("start_date"),
        F.col("staff.end_date").alias("end_date"),
        F.coalesce(F.when(has("is_active"), val("is_active").cast("boolean")), F.col("staff.is_active"),
                   F.lit(True)).alias("is_active"),
    )
    touched = F.col("changes").isNotNull()
    staff = (
        F.when(~touched, F.col("staff"))
        .when(staff_role & (F.col("staff").isNotNull() | (has("branch_id") & ~is_blank(val("branch_id")))), merged)
        .when(has("role") & ~staff_role, F.lit(None))
        .otherwise(F.col("staff"))
    )
    users = m.select(*[staff.alias(c) if c == "staff" else F.col(c) for c in t.users.columns])
    return ChangeSet(outcomes.select("request_id", F.col("id").alias("user_id"), "accepted", "reason"),
                     {"users": typed(users, SCHEMAS["users"])})


# -- rooms and showtimes ----------------------------------------------------------------

LAYOUT_SEAT = "array<struct<seat_row:string,seat_number:int,seat_type_id:string,x_position:int,y_position:int>>"


def replace_room_seats(t: TableSet, layouts: DataFrame) -> ChangeSet:
    """Replace whole seat layouts (the latest layout per room wins).

    Checks: ROOM_NOT_FOUND; INVALID_SEATS (no seats, a seat without row or number, the same row
    and number twice, or a seat type that no stored seat has, which would have no price);
    SEATS_SOLD when a ticket references a seat of the room (as a foreign key would);
    SUPERSEDED for an earlier valid layout of the same room. The room's ``total_seats`` becomes the layout size; seat types take name, multiplier and colour
    from the seat types in use; coordinate 0 is kept.
    """
    rooms = t.rooms.select("room_id", F.lit(True).alias("_room"))
    sold = t.tickets.select("seat_id").distinct().join(t.seats.select("seat_id", "room_id"), "seat_id") \
        .select("room_id").distinct().withColumn("_sold", F.lit(True))
    types = t.seats.groupBy("seat_type_id").agg(
        F.min("type_name").alias("type_name"), F.min("price_multiplier").alias("price_multiplier"),
        F.min("color_code").alias("color_code"),
    )
    unknown = (layouts.select("request_id", F.explode("seats.seat_type_id").alias("seat_type_id"))
               .join(types, "seat_type_id", "left_anti").select("request_id", F.lit(True).alias("_unknown")).distinct())
    places = F.transform("seats", lambda x: F.struct(x["seat_row"], x["seat_number"]))
    unplaced = F.exists("seats", lambda x: x["seat_row"].isNull() | x["seat_number"].isNull())
    bad = (F.col("seats").isNull() | (F.size("seats") == 0) | unplaced | (F.size(F.array_distinct(places)) < F.size("seats")))
    layouts = layouts.join(unknown, "request_id", "left").withColumn("_bad", bad | F.coalesce("_unknown", F.lit(False)))
    latest = layouts.where("not _bad").groupBy("room_id").agg(F.max(request_order()).alias("_last"))
    r = layouts.join(rooms, "room_id", "left").join(sold, "room_id", "left").join(latest, "room_id", "left")
    r = r.withColumn("reason", _reason(
        (~F.coalesce("_room", F.lit(False)), "ROOM_NOT_FOUND"),
        (F.col("_bad"), "INVALID_SEATS"),
        (F.coalesce("_sold", F.lit(False)), "SEATS_SOLD"),
        (request_order() != F.col("_last"), "SUPERSEDED"),
    )).withColumn("accepted", F.col("reason").isNull())
    outcomes = r.select("request_id", "room_id", "accepted", "reason",
                        F.when(F.col("accepted"), F.size("seats")).cast("int").alias("total_seats"))
    done = r.where("accepted").select("room_id", "seats").checkpoint()
    kept = t.seats.join(done, "room_id", "left_anti").select(t.seats.columns)
    laid = done.select("room_id", F.inline("seats")).join(types, "seat_type_id").withColumn("status", F.lit("ACTIVE"))
    laid = with_free_ids(laid, "seat_id", ["room_id", "seat_row", "seat_number"], kept)
    seats = kept.unionByName(typed(laid, SCHEMAS["seats"]))
    sizes = done.select("room_id", F.size("seats").alias("_n"))
    new_rooms = t.rooms.join(sizes, "room_id", "left").select(*[
        F.coalesce("_n", F.col(c)).cast("int").alias(c) if c == "total_seats" else F.col(c)
        for c in t.rooms.columns
    ])
    return ChangeSet(outcomes, {"seats": seats, "rooms": new_rooms})


def reschedule_showtimes(t: TableSet, patches: DataFrame) -> ChangeSet:
    """Apply showtime patches (start_time text, base_price, status), latest value per column.

    Checks: NOT_FOUND, EMPTY_PATCH, INVALID_FIELD (another column), INVALID_START (a start
    that does not parse). A new start recomputes the end from the movie's duration. The
    overlap check is not enforced; ``has_conflict`` flags showtimes that now overlap an
    active showtime of their room.
    """
    allowed = PATCHABLE["showtimes"]
    base = _patch_outcomes(patches, t.showtimes, "showtime_id", allowed)
    bad_start = F.coalesce(F.map_contains_key("patch", F.lit("start_time")), F.lit(False)) & \
        parse_start_time(F.col("patch").getItem("start_time")).isNull()
    p = patches.join(base.select("request_id", "reason"), "request_id")
    p = p.withColumn("reason", F.coalesce(F.col("reason"), F.when(bad_start, F.lit("INVALID_START"))))
    ok = p.where(F.col("reason").isNull()).drop("reason")
    # A price or status without a value, or a price of zero, leaves the showtime as it is.
    given = F.map_filter("patch", lambda k, v: ~k.isin("base_price", "status") | (
        v.isNotNull() & ((k != "base_price") | (v.try_cast("decimal(18,2)") > 0))))
    ok = ok.withColumn("patch", given)
    maps = merged_patches(ok, "showtime_id", allowed)
    latest = ok.groupBy("showtime_id").agg(F.max("request_ts").alias("_ts"))
    maps = maps.join(latest, "showtime_id").withColumn(
        "_start", parse_start_time(F.col("changes").getItem("start_time"))
    )
    shows = t.showtimes.join(maps, "showtime_id", "left").join(
        t.movies.select("movie_id", F.col("duration").alias("_dur")), "movie_id", "left"
    )
    moved = F.col("_start").isNotNull()

    def has(c):
        return F.coalesce(F.map_contains_key("changes", F.lit(c)), F.lit(False))

    cols = []
    for c in t.showtimes.columns:
        if c == "start_time":
            cols.append(F.when(moved, F.col("_start")).otherwise(F.col(c)).alias(c))
        elif c == "end_time":
            cols.append(F.when(moved, F.col("_start") + F.make_interval(mins=F.col("_dur")))
                        .otherwise(F.col(c)).alias(c))
        elif c in ("base_price", "status"):
            cols.append(F.when(has(c), F.col("changes").getItem(c).cast(t.showtimes.schema[c].dataType))
                        .otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.coalesce("_ts", F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    new_shows = shows.select(*cols)
    changed = new_shows.join(maps.select("showtime_id"), "showtime_id", "left_semi")
    active = new_shows.where(F.col("status") == "ACTIVE").select("room_id", "showtime_id", "start_time", "end_time")
    clash = overlapping_pairs(
        changed.where(F.col("status") == "ACTIVE").select("room_id", "showtime_id", "start_time", "end_time"),
        active,
    ).where(F.col("showtime_id_a") != F.col("showtime_id_b")).select(
        F.col("showtime_id_a").alias("showtime_id")).distinct().withColumn("has_conflict", F.lit(True))
    outcomes = p.join(clash, "showtime_id", "left").select(
        "request_id", "showtime_id", F.col("reason").isNull().alias("accepted"), "reason",
        F.when(F.col("reason").isNull(), F.coalesce("has_conflict", F.lit(False))).alias("has_conflict"),
    )
    return ChangeSet(outcomes, {"showtimes": new_shows})
