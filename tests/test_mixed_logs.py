"""Mixed change logs equal a model that applies one request after the other."""

from __future__ import annotations

import pytest

from marquee.operators import mixed_logs
from marquee.plans import changes as jobs
from marquee.sources.tables import TableSet
from tests.sequential import load

STAFF = ("STAFF", "MANAGER")


def log(data_dir, name):
    once = {r["request_id"]: r for r in load(data_dir, name)}
    return sorted(once.values(), key=lambda r: (r["request_ts"], r["request_id"]))


def catalog_model(d):
    genres = {g["genre_id"] for g in load(d, "genres")}
    movies = {m["movie_id"]: m["genre_id"] for m in load(d, "movies")}
    rooms = {r["room_id"]: (r["branch_id"], r["room_code"]) for r in load(d, "rooms")}
    shows = {s["showtime_id"]: s for s in load(d, "showtimes")}
    booked = {b["showtime_id"] for b in load(d, "bookings") if b["status"] not in (None, "CANCELLED")}

    def ahead(column, r):
        return any(s[column] == r["entity_id"] and s["status"] == "ACTIVE" and s["start_time"] and s["start_time"] > r["request_ts"]
                   for s in shows.values())

    def judge(r):
        id_, sent, kind = r["entity_id"], r["sent"] or [], (r["command"], r["entity"])
        if kind == ("CREATE", "GENRE"):
            if not id_ or not r["name"]:
                return "MISSING_FIELDS"
            if id_ in genres:
                return "DUPLICATE"
            genres.add(id_)
        elif kind == ("UPDATE", "GENRE"):
            return "MISSING_FIELDS" if not r["name"] else None if id_ in genres else "NOT_FOUND"
        elif kind == ("RETIRE", "GENRE"):
            if id_ not in genres:
                return "NOT_FOUND"
            if id_ in movies.values():
                return "IN_USE"
            genres.remove(id_)
        elif kind == ("CREATE", "MOVIE"):
            if not (id_ and r["name"] and r["duration"] and r["genre_id"]):
                return "MISSING_FIELDS"
            if id_ in movies:
                return "DUPLICATE"
            movies[id_] = r["genre_id"]
        elif kind == ("UPDATE", "MOVIE"):
            if not {"name", "description", "duration", "genre_id"} & set(sent):
                return "EMPTY_PATCH"
            if id_ not in movies:
                return "NOT_FOUND"
            if "genre_id" in sent:
                movies[id_] = r["genre_id"]
        elif kind == ("RETIRE", "MOVIE"):
            return "NOT_FOUND" if id_ not in movies else "IN_USE" if ahead("movie_id", r) else None
        elif kind == ("RESTORE", "MOVIE"):
            return None if id_ in movies else "NOT_FOUND"
        elif kind == ("CREATE", "ROOM"):
            if not (id_ and r["branch_id"] and r["room_code"]):
                return "MISSING_FIELDS"
            if id_ in rooms or (r["branch_id"], r["room_code"]) in rooms.values():
                return "DUPLICATE"
            rooms[id_] = (r["branch_id"], r["room_code"])
        elif kind == ("UPDATE", "ROOM"):
            if id_ not in rooms:
                return "NOT_FOUND"
            if not {"name", "room_code", "room_type"} & set(sent):
                return "EMPTY_PATCH"
            if "room_code" in sent:
                rooms[id_] = (rooms[id_][0], r["room_code"])
        elif kind == ("RETIRE", "ROOM"):
            return "NOT_FOUND" if id_ not in rooms else "IN_USE" if ahead("room_id", r) else None
        elif kind == ("RETIRE", "SHOWTIME"):
            if id_ not in shows:
                return "NOT_FOUND"
            if id_ in booked:
                return "IN_USE"
            shows[id_]["status"] = "INACTIVE"
        else:
            return "UNKNOWN_COMMAND"

    return {r["request_id"]: judge(r) for r in log(d, "catalog_requests")}, genres, movies, rooms, shows


def account_model(d):
    users = {u["user_id"]: u for u in load(d, "users")}
    names = ("username", "email", "full_name", "role")

    def after(u):
        staff = u["staff"]
        return (None, u["role"], u["is_active"], staff and staff["branch_id"], staff and staff["is_active"])

    def judge(r):
        sent, u = r["sent"] or [], users.get(r["user_id"])
        if r["command"] == "REGISTER":
            if not all(r[c] for c in names):
                return ("MISSING_FIELDS",)
            if any((u[c] or "").lower() == r[c].lower() for u in users.values() for c in ("username", "email")):
                return ("DUPLICATE",)
            works = r["role"] in STAFF and r["branch_id"]
            users[r["request_id"]] = u = {c: r[c] for c in names} | {
                "is_active": r["is_active"] is not False, "staff": {"branch_id": r["branch_id"], "is_active": True} if works else None}
            return after(u)
        if r["command"] not in ("UPDATE", "DEACTIVATE"):
            return ("UNKNOWN_COMMAND",)
        if not u:
            return ("NOT_FOUND",)
        if r["command"] == "DEACTIVATE":
            u["is_active"] = False
            if u["staff"]:
                u["staff"]["is_active"] = False
            return after(u)
        if any(c in sent and not r[c] for c in names):
            return ("MISSING_FIELDS",)
        values = r | {"is_active": bool(r["is_active"])}
        u.update({c: values[c] for c in (*names, "is_active") if c in sent})
        if u["role"] in STAFF:
            if u["staff"]:
                u["staff"].update({c: values[c] for c in ("branch_id", "is_active") if c in sent})
            elif "branch_id" in sent and r["branch_id"]:
                u["staff"] = {"branch_id": r["branch_id"], "is_active": True}
        elif "role" in sent:
            u["staff"] = None
        return after(u)

    return {r["request_id"]: (judge(r) + (None,) * 4)[:5] for r in log(d, "account_requests")}, users


def stored_requests(spark, d, name, schema):
    return spark.read.schema(schema).parquet(f"{d}/{name}.parquet").dropDuplicates(["request_id"])


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_catalog_log(spark, which, request):
    d = request.getfixturevalue(which)
    done = mixed_logs.apply_catalog_requests(
        TableSet(spark, d), stored_requests(spark, d, "catalog_requests", mixed_logs.CATALOG_REQUESTS))
    outcomes, genres, movies, rooms, shows = catalog_model(d)
    got = done.outcomes.collect()
    assert {r.request_id: r.reason for r in got} == outcomes and len(got) == len(outcomes)
    assert all(r.accepted == (r.reason is None) for r in got)
    new = {name: table.collect() for name, table in done.tables.items()}
    assert sorted(r.genre_id for r in new["genres"]) == sorted(genres)
    assert {r.movie_id: r.genre_id for r in new["movies"]} == movies and len(new["movies"]) == len(movies)
    assert {r.room_id: (r.branch_id, r.room_code) for r in new["rooms"]} == rooms and len(new["rooms"]) == len(rooms)
    assert {r.showtime_id: r.status for r in new["showtimes"]} == {k: s["status"] for k, s in shows.items()}


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_account_log(spark, which, request):
    d = request.getfixturevalue(which)
    done = mixed_logs.apply_account_requests(
        TableSet(spark, d), stored_requests(spark, d, "account_requests", mixed_logs.ACCOUNT_REQUESTS))
    outcomes, users = account_model(d)
    got = done.outcomes.collect()
    assert {r.request_id: (r.reason, r.role, r.is_active, r.staff_branch_id, r.staff_active) for r in got} == outcomes
    new = done.tables["users"].collect()
    assert len({r.user_id for r in new}) == len(new) == len(users)
    staff_ids = [r.staff.staff_id for r in new if r.staff]
    assert len(set(staff_ids)) == len(staff_ids)

    def account(u):
        staff = u["staff"]
        return tuple(map(str, (u["username"], u["email"], u["full_name"], u["role"], u["is_active"],
                               staff and staff["branch_id"], staff and staff["is_active"])))

    assert sorted(map(account, new)) == sorted(map(account, users.values()))


def test_new_keys_only(spark, mid_dir):
    stored = {"users": set(), "rooms": {(r["branch_id"], r["room_code"]) for r in load(mid_dir, "rooms")}}
    for u in load(mid_dir, "users"):
        stored["users"] |= {("name", u["username"].lower()), ("mail", u["email"].lower())}
    expected = {("users", r["request_id"]) for r in log(mid_dir, "account_requests") if r["command"] == "REGISTER"
                and not {("name", (r["username"] or "").lower()), ("mail", (r["email"] or "").lower())} & stored["users"]}
    for entity, table, key in (("ROOM", "rooms", "room_id"), ("MOVIE", "movies", "movie_id"), ("GENRE", "genres", "genre_id")):
        ids = {r[key] for r in load(mid_dir, table)}
        expected |= {(table, r["request_id"]) for r in log(mid_dir, "catalog_requests")
                     if (r["command"], r["entity"]) == ("CREATE", entity) and r["entity_id"] not in ids
                     and (table != "rooms" or (r["branch_id"], r["room_code"]) not in stored["rooms"])}
    got = jobs.new_keys_only(spark, mid_dir).collect()
    assert {(r.table_name, r.request_id) for r in got} == expected and len(got) == len(expected)
