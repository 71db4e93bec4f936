"""Logs of mixed changes to master data and accounts, applied as if one by one.

A request sees the stored tables plus every accepted earlier request, in ``(request_ts,
request_id)`` order. Nothing is replayed row by row: what a request sees is the last earlier
event of its entity (a window over the log alone) or, for keys that entities hold for a time,
a running count of holders. Stored rows enter those counts summed per key, so a genre with a
third of all movies is one row there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marquee.functions.exprs import request_order
from marquee.operators.catalog_changes import STAFF_ROLES
from marquee.operators.changes import ChangeSet, _reason
from marquee.operators.scheduling import decide_in_order
from marquee.sources.tables import SCHEMAS, TableSet, typed

CATALOG_REQUESTS = ("request_id string, request_ts timestamp, command string, entity string, entity_id string, "
                    "name string, description string, duration int, genre_id string, branch_id string, "
                    "room_code string, room_type string, sent array<string>")
ACCOUNT_REQUESTS = ("request_id string, request_ts timestamp, command string, user_id bigint, username string, "
                    "email string, full_name string, phone string, role string, is_active boolean, "
                    "branch_id string, position string, sent array<string>")


def _missing(*names: str) -> Column:
    return reduce(Column.__or__, (F.coalesce(F.col(c).cast("string"), F.lit("")) == "" for c in names))


def _sent(name: str) -> Column:
    return F.coalesce(F.array_contains("sent", name), F.lit(False))


def _is(command: str) -> Column:
    return F.coalesce(F.col("command") == command, F.lit(False))


def _beginning() -> Column:
    """An order before every request's."""
    return F.struct(F.lit("0001-01-01 00:00:00").cast("timestamp").alias("ts"), F.lit("").alias("id"))


def _spans(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """When keys are held, from ``stored`` (id, key) and ``changes`` (id, ord, key): key, since, until."""
    first = changes.groupBy("id").agg(F.min("ord").alias("until"))
    following = F.lead("ord").over(W.partitionBy("id").orderBy("ord"))
    return (stored.join(first, "id", "left").select("key", _beginning().alias("since"), "until")
            .unionByName(changes.select("key", F.col("ord").alias("since"), following.alias("until"))))


def _held(probes: DataFrame, spans: DataFrame) -> DataFrame:
    """The request_ids of ``probes`` (request_id, ord, key) whose key is held right before ``ord``."""
    ends = F.array(F.struct(F.col("since").alias("ord"), F.lit(1).alias("delta")),
                   F.struct(F.col("until").alias("ord"), F.lit(-1).alias("delta")))
    changes = (spans.join(probes.select("key").distinct(), "key", "left_semi")
               .select("key", F.inline(ends)).where("ord is not null")
               .groupBy("key", "ord").agg(F.sum("delta").alias("delta")).withColumn("request_id", F.lit(None).cast("string")))
    rows = changes.unionByName(probes.select("key", "ord", F.lit(0).cast("long").alias("delta"), "request_id"))
    # A request comes before the change that it makes itself.
    so_far = W.partitionBy("key").orderBy("ord", F.col("request_id").isNull()).rowsBetween(W.unboundedPreceding, 0)
    return (rows.withColumn("holders", F.sum("delta").over(so_far))
            .where("request_id is not null and holders > 0").select("request_id").distinct())


def _flag(df: DataFrame, ids: DataFrame, name: str, key: str = "request_id") -> DataFrame:
    """Adds ``name``: whether the row's ``key`` is in ``ids``."""
    marked = ids.select(key).distinct().withColumn(name, F.lit(True))
    return df.join(marked, key, "left").withColumn(name, F.coalesce(name, F.lit(False)))


def _latest(name: str, when: Column) -> Column:
    """Per group, the value of the last request for which ``when`` holds, as a struct; null without one."""
    return F.max_by(F.struct(F.col(name).alias("v")), F.when(when, F.col("ord"))).alias(f"_{name}")


def _patched(base: DataFrame, key: str, new: dict[str, str]) -> list[Column]:
    """The columns of ``base``, with those of ``new`` replaced where their struct of :func:`_latest` is set."""
    return [F.when(F.col(new[c]).isNotNull(), F.col(new[c])["v"]).otherwise(F.col(c)).alias(c) if c in new
            else F.col(c) for c in base.columns]


# -- master data ------------------------------------------------------------------------


def _in_use(retired: DataFrame, shows: DataFrame, key: str) -> DataFrame:
    """RETIRE requests of movies or rooms with an active showtime after the request.

    ``shows`` has ``until``, the order of the request that retires the showtime. Running
    backwards, the latest start among showtimes retired later is a running maximum.
    """
    for_good = shows.where("until is null").groupBy(F.col(key).alias("entity_id")).agg(F.max("start_time").alias("latest"))
    ended = shows.where("until is not null").select(F.col(key).alias("entity_id"), F.col("until").alias("ord"), "start_time")
    rows = retired.select("entity_id", "ord", "request_id", "request_ts").unionByName(ended, allowMissingColumns=True)
    later = W.partitionBy("entity_id").orderBy(F.desc("ord")).rowsBetween(W.unboundedPreceding, 0)
    return (rows.withColumn("later", F.max("start_time").over(later)).where("request_id is not null")
            .join(for_good, "entity_id", "left").where(F.greatest("later", "latest") > F.col("request_ts")).select("request_id"))


def _exists(requests: DataFrame, stored: DataFrame, creations: DataFrame) -> DataFrame:
    """Adds ``exists``: the entity is stored or one of the ``creations`` came earlier."""
    born = creations.groupBy("entity_id").agg(F.min("ord").alias("born"))
    return (_flag(requests, stored, "stored", "entity_id").join(born, "entity_id", "left")
            .withColumn("exists", F.col("stored") | F.coalesce(F.col("born") < F.col("ord"), F.lit(False))))


def _room_creations(rooms: DataFrame, requests: DataFrame) -> DataFrame:
    """The accepted creations of rooms.

    A room's code may be free only because an earlier request moved another room away from
    it, so the set is found by repetition: each pass judges all creations by the set before.
    Every pass settles at least one more request in order; real logs need two or three.
    """
    stored = rooms.select(F.col("room_id").alias("entity_id"), "branch_id", "room_code")
    key = F.to_json(F.struct("branch_id", "room_code")).alias("key")
    wanted = (requests.where(_is("CREATE") & ~_missing("entity_id", "branch_id", "room_code"))
              .join(stored, "entity_id", "left_anti").select("request_id", "entity_id", "ord", "branch_id", key).checkpoint())
    recoded = requests.where(_is("UPDATE") & _sent("room_code")).select("entity_id", "ord", "room_code").checkpoint()
    accepted = wanted
    while True:
        born = accepted.groupBy("entity_id").agg(F.min_by(F.struct("ord", "branch_id"), "ord").alias("b")).select("entity_id", "b.*")
        homes = (stored.select("entity_id", _beginning().alias("since"), "branch_id")
                 .unionByName(born.select("entity_id", F.col("ord").alias("since"), "branch_id")))
        moves = recoded.join(homes, "entity_id").where("ord > since").select(F.col("entity_id").alias("id"), "ord", key)
        spans = _spans(stored.select(F.col("entity_id").alias("id"), key),
                       moves.unionByName(accepted.select(F.col("entity_id").alias("id"), "ord", "key")))
        first = born.select("entity_id", F.col("ord").alias("first"))
        judged = (wanted.join(_held(wanted, spans), "request_id", "left_anti").join(first, "entity_id", "left")
                  .where("first is null or ord <= first").drop("first").checkpoint())
        if judged.count() == accepted.count() == judged.join(accepted, "request_id", "left_semi").count():
            return judged
        accepted = judged


def apply_catalog_requests(t: TableSet, requests: DataFrame) -> ChangeSet:
    """Creations, patches, retirements and restorations of genres, movies, rooms and showtimes.

    ``requests`` has the columns of :data:`CATALOG_REQUESTS`, each request once. Refusals,
    first failure wins: MISSING_FIELDS, DUPLICATE, EMPTY_PATCH, NOT_FOUND, IN_USE, and
    UNKNOWN_COMMAND for combinations that don't exist. A genre is in use while a movie has
    it, a movie or room while an active showtime lies ahead, a showtime while it has a
    booking that isn't cancelled.
    """
    req = requests.withColumn("ord", request_order()).checkpoint()
    of = {e: req.where(F.col("entity") == e) for e in ("GENRE", "MOVIE", "ROOM", "SHOWTIME")}

    retired = of["SHOWTIME"].where(_is("RETIRE"))
    booked = t.bookings.where("status != 'CANCELLED'").select(F.col("showtime_id").alias("entity_id"))
    show_ids = t.showtimes.select(F.col("showtime_id").alias("entity_id"))
    asked = retired.select("entity_id").distinct()
    retired = _flag(retired, show_ids.join(asked, "entity_id", "left_semi"), "exists", "entity_id")
    retired = _flag(retired, booked.join(asked, "entity_id", "left_semi"), "used", "entity_id")
    shows_judged = retired.withColumn("reason", _reason((~F.col("exists"), "NOT_FOUND"), (F.col("used"), "IN_USE"))).checkpoint()
    show_ends = shows_judged.where("reason is null").groupBy(F.col("entity_id").alias("showtime_id")).agg(
        F.min("ord").alias("until"), F.max("request_ts").alias("_at"))
    active = t.showtimes.where("status = 'ACTIVE'").select("showtime_id", "movie_id", "room_id", "start_time").join(
        show_ends, "showtime_id", "left")

    movie_ids = t.movies.select(F.col("movie_id").alias("entity_id"))
    lacks = _missing("entity_id", "name", "genre_id") | (F.coalesce("duration", F.lit(0)) == 0)
    movies = _exists(of["MOVIE"], movie_ids, of["MOVIE"].where(_is("CREATE") & ~lacks))
    movies = _flag(movies, _in_use(of["MOVIE"].where(_is("RETIRE")), active, "movie_id"), "used")
    movies = movies.withColumn("reason", _reason(
        (_is("CREATE") & lacks, "MISSING_FIELDS"), (_is("CREATE") & F.col("exists"), "DUPLICATE"),
        (_is("UPDATE") & ~(_sent("name") | _sent("description") | _sent("duration") | _sent("genre_id")), "EMPTY_PATCH"),
        (~_is("CREATE") & ~F.col("exists"), "NOT_FOUND"), (_is("RETIRE") & F.col("used"), "IN_USE"),
    )).where(F.col("command").isin("CREATE", "UPDATE", "RETIRE", "RESTORE")).checkpoint()

    created = _room_creations(t.rooms, of["ROOM"])
    rooms = _exists(of["ROOM"], t.rooms.select(F.col("room_id").alias("entity_id")), created)
    rooms = _flag(_flag(rooms, created, "made"), _in_use(of["ROOM"].where(_is("RETIRE")), active, "room_id"), "used")
    rooms = rooms.withColumn("reason", _reason(
        (_is("CREATE") & _missing("entity_id", "branch_id", "room_code"), "MISSING_FIELDS"),
        (_is("CREATE") & ~F.col("made"), "DUPLICATE"), (~_is("CREATE") & ~F.col("exists"), "NOT_FOUND"),
        (_is("UPDATE") & ~(_sent("name") | _sent("room_code") | _sent("room_type")), "EMPTY_PATCH"),
        (_is("RETIRE") & F.col("used"), "IN_USE"),
    )).where(F.col("command").isin("CREATE", "UPDATE", "RETIRE")).checkpoint()

    given = movies.where(F.col("reason").isNull() & (_is("CREATE") | _is("UPDATE") & _sent("genre_id")))
    spans = _spans(t.movies.select(F.col("movie_id").alias("id"), F.col("genre_id").alias("key")),
                   given.select(F.col("entity_id").alias("id"), "ord", F.col("genre_id").alias("key")))
    probes = of["GENRE"].where(_is("RETIRE")).select("request_id", "ord", F.col("entity_id").alias("key"))
    genres = _flag(_flag(of["GENRE"], _held(probes, spans), "used"),
                   t.genres.select(F.col("genre_id").alias("entity_id")), "stored", "entity_id")
    mark = F.when(_is("CREATE") & ~_missing("entity_id", "name"), True).when(_is("RETIRE") & ~F.col("used"), False)
    earlier = W.partitionBy("entity_id").orderBy("ord").rowsBetween(W.unboundedPreceding, -1)
    genres = genres.withColumn("exists", F.coalesce(F.last(mark, ignorenulls=True).over(earlier), "stored"))
    genres = genres.withColumn("reason", _reason(
        (_is("CREATE") & _missing("entity_id", "name") | _is("UPDATE") & _missing("name"), "MISSING_FIELDS"),
        (_is("CREATE") & F.col("exists"), "DUPLICATE"), (~_is("CREATE") & ~F.col("exists"), "NOT_FOUND"),
        (_is("RETIRE") & F.col("used"), "IN_USE"),
    )).where(F.col("command").isin("CREATE", "UPDATE", "RETIRE")).checkpoint()

    judged = [x.select("request_id", "reason", F.lit(True).alias("known")) for x in (shows_judged, movies, rooms, genres)]
    outcomes = req.join(reduce(DataFrame.unionByName, judged), "request_id", "left").withColumn(
        "reason", F.when(F.col("known"), F.col("reason")).otherwise("UNKNOWN_COMMAND"))
    outcomes = outcomes.select("request_id", "command", "entity", "entity_id", F.col("reason").isNull().alias("accepted"), "reason")
    done = [x.where("reason is null") for x in (genres, movies, rooms)]
    return ChangeSet(outcomes, {
        "genres": _new_genres(t.genres, done[0]), "movies": _new_entities(t.movies, done[1], "movie_id", "title", {
            "description": "description", "duration": "duration", "genre_id": "genre_id"}),
        "rooms": _new_entities(t.rooms, done[2], "room_id", "room_name", {"room_code": "room_code", "room_type": "room_type"}),
        "showtimes": t.showtimes.join(show_ends, "showtime_id", "left").select(*[
            F.when(F.col("_at").isNotNull(), F.lit("INACTIVE")).otherwise(F.col(c)).alias(c) if c == "status"
            else F.coalesce("_at", c).alias(c) if c == "updated_at" else F.col(c) for c in t.showtimes.columns]),
    })


def _new_genres(genres: DataFrame, done: DataFrame) -> DataFrame:
    """Every accepted request settles the whole genre, so the last one counts."""
    last = done.groupBy(F.col("entity_id").alias("genre_id")).agg(
        F.max_by(F.struct("command", F.col("name").alias("genre_name"), "description"), "ord").alias("x"))
    kept = last.where("x.command != 'RETIRE'").select("genre_id", "x.genre_name", "x.description")
    return genres.join(last, "genre_id", "left_anti").unionByName(kept)


def _new_entities(base: DataFrame, done: DataFrame, key: str, title: str, columns: dict[str, str]) -> DataFrame:
    """Movies or rooms with created rows, the last value sent for each column, and the last status."""
    columns = {title: "name"} | columns
    born = typed(done.where(_is("CREATE")).select(
        *[F.col(columns[c]).alias(c) if c in columns else F.col("entity_id").alias(c) if c == key
          else F.col("branch_id").alias(c) if c == "branch_id" else F.col("request_ts").alias(c) if c == "created_at"
          else F.lit({"language": "Tiếng Việt", "screen_type": "2D", "total_seats": 0}.get(c)).alias(c) for c in base.columns]
    ), base.schema)
    if "room_type" in columns:
        born = born.withColumn("room_type", F.when(_missing("room_type"), "STANDARD").otherwise(F.col("room_type")))
    status = F.when(_is("RETIRE"), "INACTIVE").when(~_is("UPDATE"), "ACTIVE")
    last = done.withColumn("status", status).groupBy(F.col("entity_id").alias(key)).agg(
        *[_latest(c, _is("UPDATE") & _sent(c)) for c in columns.values()], _latest("status", F.col("status").isNotNull()),
        _latest("request_ts", _is("UPDATE")))
    new = {c: f"_{source}" for c, source in columns.items()} | {"status": "_status", "updated_at": "_request_ts"}
    return base.unionByName(born).join(last, key, "left").select(*_patched(base, key, new))


# -- accounts ---------------------------------------------------------------------------


def apply_account_requests(t: TableSet, requests: DataFrame) -> ChangeSet:
    """Registrations, patches and deactivations of accounts and their staff records.

    ``requests`` has the columns of :data:`ACCOUNT_REQUESTS`, each request once. Refusals:
    NOT_FOUND, MISSING_FIELDS, DUPLICATE (username or e-mail in use, ignoring case) and
    UNKNOWN_COMMAND. An outcome shows the account right after its request.
    """
    req = requests.withColumn("ord", request_order()).checkpoint()
    names = ("username", "email", "full_name", "role")
    changes = req.where(_is("UPDATE") | _is("DEACTIVATE"))
    stored = (t.users.join(changes.select("user_id").distinct(), "user_id", "left_semi")
              .select("user_id", F.struct("role", "is_active", "staff").alias("old")))
    emptied = reduce(Column.__or__, (_sent(c) & _missing(c) for c in names))
    changes = changes.join(stored, "user_id", "left").withColumn("reason", _reason(
        (F.col("old").isNull(), "NOT_FOUND"), (_is("UPDATE") & emptied, "MISSING_FIELDS"))).checkpoint()
    done = _accounts_after(changes.where("reason is null")).checkpoint()

    new = req.where(_is("REGISTER")).withColumn("lacks", _missing(*names))
    wants, spans = [], []
    for c in ("username", "email"):
        key = F.concat(F.lit(f"{c}:"), F.lower(c)).alias("key")
        wants.append(new.where("not lacks").select("request_id", "ord", key))
        spans.append(_spans(t.users.select(F.col("user_id").alias("id"), key),
                            done.where(_is("UPDATE") & _sent(c)).select(F.col("user_id").alias("id"), "ord", key)))
    wanted = wants[0].unionByName(wants[1])
    free = wanted.join(_held(wanted, spans[0].unionByName(spans[1])), "request_id", "left_anti")
    new = _flag(new, decide_in_order(free), "first").withColumn("reason", _reason(
        (F.col("lacks"), "MISSING_FIELDS"), (~F.col("first"), "DUPLICATE")))
    staffed = F.col("role").isin(STAFF_ROLES) & ~_missing("branch_id")
    new = new.withColumn("now", F.struct(
        "role", F.coalesce("is_active", F.lit(True)).alias("is_active"), staffed.alias("staffed"),
        F.when(staffed, F.col("branch_id")).alias("branch_id"), F.when(staffed, F.col("position")).alias("position"),
        F.when(staffed, True).alias("staff_active"))).withColumn("place", F.monotonically_increasing_id()).checkpoint()

    cols = ["request_id", "reason", "now"]
    judged = (new.select("request_id", "reason", F.when(F.col("reason").isNull(), F.col("now")).alias("now"))
              .unionByName(done.select(*cols)).unionByName(
                  changes.where("reason is not null").select("request_id", "reason").withColumn("now", F.lit(None))))
    known = F.coalesce(F.col("command").isin("REGISTER", "UPDATE", "DEACTIVATE"), F.lit(False))
    outcomes = req.select("request_id", "command").join(judged, "request_id", "left").withColumn(
        "reason", F.when(known, F.col("reason")).otherwise("UNKNOWN_COMMAND")).select(
        "request_id", "command", F.col("reason").isNull().alias("accepted"), "reason", "now.role", "now.is_active",
        F.col("now.branch_id").alias("staff_branch_id"), F.col("now.staff_active").alias("staff_active"))
    return ChangeSet(outcomes, {"users": _new_users(t.users, done, new.where("reason is null"))})


def _accounts_after(done: DataFrame) -> DataFrame:
    """Adds ``now``, the account after each accepted request, from the last earlier event per column."""
    so_far = W.partitionBy("user_id").orderBy("ord").rowsBetween(W.unboundedPreceding, 0)
    earlier = W.partitionBy("user_id").orderBy("ord").rowsBetween(W.unboundedPreceding, -1)

    def last(value: Column, frame=so_far) -> Column:
        return F.last(value, ignorenulls=True).over(frame)

    def boxed(value: Column) -> Column:
        return F.struct(value.alias("v"))  # a null that was sent differs from nothing sent

    update, sent_active = _is("UPDATE"), F.coalesce("is_active", F.lit(False))
    staff = F.col("old.staff")
    df = done.withColumn("role_now", F.coalesce(last(F.when(update & _sent("role"), F.col("role"))), "old.role"))
    works = F.coalesce(F.col("role_now").isin(STAFF_ROLES), F.lit(False))
    df = df.withColumn("turn", F.when(update & works & _sent("branch_id") & ~_missing("branch_id"), True)
                       .when(update & ~works & _sent("role"), False))
    df = df.withColumn("staffed", F.coalesce(last(F.col("turn")), staff.isNotNull()))
    df = df.withColumn("was_staffed", F.coalesce(last(F.col("turn"), earlier), staff.isNotNull()))
    hired, takes = F.coalesce("turn", F.lit(False)) & ~F.col("was_staffed"), update & works & F.col("was_staffed")
    df = df.withColumns({
        "b": F.when(hired | takes & _sent("branch_id"), boxed(F.col("branch_id"))),
        "p": F.when(hired | takes & _sent("position"), boxed(F.when(_sent("position"), F.col("position")))),
        "a": F.when(hired, boxed(F.lit(True))).when(takes & _sent("is_active"), boxed(sent_active))
        .when(_is("DEACTIVATE") & F.col("was_staffed"), boxed(F.lit(False))),
        "u": F.when(_is("DEACTIVATE"), boxed(F.lit(False))).when(update & _sent("is_active"), boxed(sent_active)),
    })

    def now(event: str, before: Column) -> Column:
        return F.coalesce(last(F.col(event)), boxed(before))["v"]

    here = F.col("staffed")
    return df.withColumn("now", F.struct(
        F.col("role_now").alias("role"), now("u", F.col("old.is_active")).alias("is_active"), "staffed",
        F.when(here, now("b", staff["branch_id"])).alias("branch_id"),
        F.when(here, now("p", staff["position"])).alias("position"),
        F.when(here, now("a", staff["is_active"])).alias("staff_active"),
    )).withColumn("hired_at", F.when(hired, F.col("request_ts")))


def _new_users(users: DataFrame, done: DataFrame, new: DataFrame) -> DataFrame:
    """Users after the log; new accounts and staff records get ids above all that are in use."""
    top = users.agg(F.greatest(F.max("user_id"), F.max("staff.staff_id"), F.lit(0)).alias("top"))
    last = done.groupBy("user_id").agg(
        F.max_by("now", "ord").alias("now"), F.max("request_ts").alias("_at"), F.max("hired_at").alias("_hired"),
        *[_latest(c, _is("UPDATE") & _sent(c)) for c in ("username", "email", "full_name", "phone")])
    # Ids of registrations are odd steps above the top, those of later staff records even ones.
    hired = (last.where("_hired is not null").select("user_id", F.monotonically_increasing_id().alias("place")).checkpoint()
             .join(F.broadcast(top)).select("user_id", (F.col("top") + 2 * F.col("place") + 2).alias("_staff_id")))

    def staff(id_: Column, start: Column, end: Column, rest: dict[str, Column]) -> Column:
        return F.when(F.col("now.staffed"), F.struct(
            id_.alias("staff_id"), F.col("now.branch_id").alias("branch_id"), F.col("now.position").alias("position"),
            *[v.alias(k) for k, v in rest.items()], start.cast("date").alias("start_date"), end.cast("date").alias("end_date"),
            F.col("now.staff_active").alias("is_active")))

    again = F.col("_hired").isNotNull()
    old = {c: F.when(~again, F.col("staff")[c]) for c in ("staff_id", "employee_code", "department", "start_date", "end_date")}
    record = staff(F.coalesce("_staff_id", old["staff_id"]), F.coalesce("_hired", old["start_date"]), old["end_date"],
                   {c: old[c] for c in ("employee_code", "department")})
    touched = F.col("now").isNotNull()
    columns = {"role": F.col("now.role"), "is_active": F.col("now.is_active"), "staff": record, "updated_at": F.col("_at")}
    base = users.join(last, "user_id", "left").join(hired, "user_id", "left")
    patched = _patched(users, "user_id", {c: f"_{c}" for c in ("username", "email", "full_name", "phone")})
    changed = base.select(*[F.when(touched, columns[c]).otherwise(F.col(c)).alias(c) if c in columns else p
                            for c, p in zip(users.columns, patched)])
    id_, none = F.col("top") + 2 * F.col("place") + 1, F.lit(None).cast("string")
    added = new.join(F.broadcast(top)).select(
        id_.alias("user_id"), "username", "email", "full_name", "phone", F.lit(None).alias("date_of_birth"), "role",
        F.col("now.is_active").alias("is_active"), F.lit(False).alias("email_verified"), F.lit(None).alias("last_login"),
        F.col("request_ts").alias("created_at"), F.lit(None).alias("updated_at"),
        staff(id_, F.col("request_ts"), none, {"employee_code": none, "department": none}).alias("staff"))
    return typed(changed, SCHEMAS["users"]).unionByName(typed(added, SCHEMAS["users"]))
