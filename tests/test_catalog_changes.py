"""Imports, patches, layouts and rescheduling on small hand-built requests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marquee.operators import catalog_changes as cc
from marquee.sources.tables import TableSet

T0 = dt.datetime(2024, 12, 2, 9, 0, tzinfo=dt.timezone.utc)


def _patches(spark, key, rows):
    return spark.createDataFrame(
        [(k, f"p{i}", T0 + dt.timedelta(seconds=i), m) for i, (k, m) in enumerate(rows)],
        f"{key} string, request_id string, request_ts timestamp, patch map<string,string>",
    )


def test_movie_patch_null_clears_absent_keeps(spark, small_dir):
    t = TableSet(spark, small_dir)
    movies = t.movies.where(F.col("director").isNotNull()).orderBy("movie_id").limit(2).collect()
    a, b = movies[0]["movie_id"], movies[1]["movie_id"]
    p = _patches(spark, "movie_id", [
        (a, {"director": None}),
        (b, {"title": "Tựa mới"}),
        (b, {"title": "Tựa mới hơn"}),
        (a, {}),
        ("NO-SUCH", {"title": "x"}),
        (a, {"movie_id": "y"}),
    ])
    cs = cc.patch_catalog(t, "movie", p)
    out = {r["request_id"]: (r["accepted"], r["reason"]) for r in cs.outcomes.collect()}
    assert out == {"p0": (True, None), "p1": (True, None), "p2": (True, None),
                   "p3": (False, "EMPTY_PATCH"), "p4": (False, "NOT_FOUND"), "p5": (False, "INVALID_FIELD")}
    new = {r["movie_id"]: r for r in cs.tables["movies"].where(F.col("movie_id").isin(a, b)).collect()}
    assert new[a]["director"] is None and new[a]["title"] == movies[0]["title"]
    assert new[b]["director"] == movies[1]["director"] and new[b]["title"] == "Tựa mới hơn"
    assert new[b]["updated_at"] is not None
    assert cs.tables["movies"].count() == t.movies.count()


def test_genre_patch_needs_name_and_drops_omitted_description(spark, small_dir):
    t = TableSet(spark, small_dir)
    g = t.genres.orderBy("genre_id").first()["genre_id"]
    cs = cc.patch_catalog(t, "genre", _patches(spark, "genre_id", [(g, {"genre_name": "Kinh dị"}), (g, {"description": "x"})]))
    out = {r["request_id"]: r["reason"] for r in cs.outcomes.collect()}
    assert out == {"p0": None, "p1": "MISSING_FIELDS"}
    row = cs.tables["genres"].where(F.col("genre_id") == g).first()
    assert row["genre_name"] == "Kinh dị" and row["description"] is None


def test_staff_demoted_to_customer_loses_staff_record(spark, small_dir):
    t = TableSet(spark, small_dir)
    staff = t.users.where(F.col("role") == "STAFF").orderBy("user_id").first()["user_id"]
    cust = t.users.where(F.col("role") == "CUSTOMER").orderBy("user_id").first()["user_id"]
    branch = t.branches.orderBy("branch_id").first()["branch_id"]
    p = _patches(spark, "user_id", [
        (staff, {"role": "CUSTOMER"}),
        (cust, {"role": "STAFF", "branch_id": branch, "position": "Soát vé"}),
    ]).withColumn("user_id", F.col("user_id").cast("long"))
    cs = cc.patch_users(t, p)
    users = {r["user_id"]: r for r in cs.tables["users"].where(F.col("user_id").isin(staff, cust)).collect()}
    assert users[staff]["role"] == "CUSTOMER" and users[staff]["staff"] is None
    assert users[cust]["role"] == "STAFF" and users[cust]["staff"]["branch_id"] == branch
    assert users[cust]["staff"]["position"] == "Soát vé"


def test_user_import_batch_rule_on_two_keys(spark, small_dir):
    t = TableSet(spark, small_dir)
    known = t.users.orderBy("user_id").first()
    cols = "username string, email string, full_name string, role string, request_id string, request_ts timestamp"
    # Made-up registrations for the test.
    rows = spark.createDataFrame([
        ("an.nguyen", "an@example.test", "An", None, "r1", T0),
        ("AN.NGUYEN", "an2@example.test", "An", None, "r2", T0 + dt.timedelta(seconds=1)),
        ("binh", "AN@example.test", "Bình", None, "r3", T0 + dt.timedelta(seconds=2)),
        (known["username"].upper(), "new@example.test", "X", "CUSTOMER", "r4", T0),
        ("chi", None, "Chi", None, "r5", T0),
    ], cols)
    for c, kind in [("phone", "string"), ("date_of_birth", "date"), ("is_active", "boolean"),
                    ("email_verified", "boolean"), ("branch_id", "string"), ("position", "string"),
                    ("employee_code", "string"), ("department", "string")]:
        rows = rows.withColumn(c, F.lit(None).cast(kind))
    cs = cc.import_users(t, rows)
    out = {r["request_id"]: r["reason"] for r in cs.outcomes.collect()}
    assert out == {"r1": None, "r2": "DUPLICATE_IN_BATCH", "r3": "DUPLICATE_IN_BATCH",
                   "r4": "DUPLICATE_KEY", "r5": "MISSING_FIELDS"}
    added = cs.tables["users"].where(F.col("username") == "an.nguyen").first()
    assert added["role"] == "CUSTOMER" and added["is_active"] and not added["email_verified"]


def test_layout_replaces_unsold_room_only(spark, small_dir):
    t = TableSet(spark, small_dir)
    room = t.rooms.orderBy("room_id").first()
    unsold = room.asDict() | {"room_id": room["room_id"] + "-EMPTY", "room_code": "EMPTY"}
    rooms = t.rooms.unionByName(spark.createDataFrame([unsold], t.rooms.schema))
    t = t.with_tables(rooms=rooms)
    layout = [("A", 1, "ST01", 0, 0), ("A", 2, "ST01", 1, 0), ("B", 1, "ST02", 0, 1)]
    req = spark.createDataFrame(
        [("l1", T0, unsold["room_id"], layout), ("l2", T0, room["room_id"], layout)],
        f"request_id string, request_ts timestamp, room_id string, seats {cc.LAYOUT_SEAT}",
    )
    cs = cc.replace_room_seats(t, req)
    out = {r["request_id"]: r["reason"] for r in cs.outcomes.collect()}
    assert out == {"l1": None, "l2": "SEATS_SOLD"}
    seats = cs.tables["seats"].where(F.col("room_id") == unsold["room_id"]).collect()
    assert len(seats) == 3 and min(s["x_position"] for s in seats) == 0
    assert cs.tables["rooms"].where(F.col("room_id") == unsold["room_id"]).first()["total_seats"] == 3


def test_reschedule_recomputes_end_and_flags_overlap(spark, mid_dir):
    t = TableSet(spark, mid_dir)
    shows = t.showtimes.where("status = 'ACTIVE'").orderBy("room_id", "start_time").limit(2).collect()
    a, b = shows[0], shows[1]
    assert a["room_id"] == b["room_id"]
    onto_b = b["start_time"].astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    p = _patches(spark, "showtime_id", [
        (a["showtime_id"], {"start_time": onto_b}),
        (a["showtime_id"], {"start_time": "tomorrow"}),
    ])
    cs = cc.reschedule_showtimes(t, p)
    out = {r["request_id"]: (r["accepted"], r["reason"], r["has_conflict"]) for r in cs.outcomes.collect()}
    assert out == {"p0": (True, None, True), "p1": (False, "INVALID_START", None)}
    new = cs.tables["showtimes"].where(F.col("showtime_id") == a["showtime_id"]).first()
    assert new["start_time"] == b["start_time"]
    assert new["end_time"] - new["start_time"] == a["end_time"] - a["start_time"]


def test_room_import_defaults_and_facilities_json(spark, small_dir):
    t = TableSet(spark, small_dir)
    room = t.rooms.orderBy("room_id").first()
    rows = spark.createDataFrame(
        [("NEW-R", room["branch_id"], "Z9", "Phòng mới", ["3D", "Dolby"], "i1", T0),
         ("NEW-S", room["branch_id"], room["room_code"], "Trùng mã", None, "i2", T0)],
        "room_id string, branch_id string, room_code string, room_name string, facilities array<string>, "
        "request_id string, request_ts timestamp",
    )
    cs = cc.import_catalog(t, "room", rows)
    out = {r["request_id"]: r["reason"] for r in cs.outcomes.collect()}
    assert out == {"i1": None, "i2": "DUPLICATE_KEY"}
    new = cs.tables["rooms"].where(F.col("room_id") == "NEW-R").first()
    assert (new["room_type"], new["screen_type"], new["status"]) == ("STANDARD", "2D", "ACTIVE")
    assert new["facilities"] == '["3D","Dolby"]'


def test_appended_rows_survive_clashing_ids(spark, monkeypatch, tmp_path):
    # Made up: ids from the key's length only, so most keys clash.
    monkeypatch.setattr(cc, "surrogate_key", lambda *key: F.length(F.concat_ws("", *key)).cast("long") + 100 * (len(key) - 1))
    existing = spark.createDataFrame([("ann", 3), ("old", 4)], "name string, id long")
    rows = spark.createDataFrame([("ANN",), ("bob",), ("Bob",), ("cat",), ("dora",), (None,), (None,)], "name string")
    path = str(tmp_path / "people")
    existing.write.parquet(path)
    added = cc.append_rows(existing, rows, ["name"], "id", path).collect()
    assert sorted((r.name or "").lower() for r in added) == ["", "bob", "cat", "dora"]
    stored = spark.read.parquet(path)
    assert stored.count() == 6 == stored.select("id").distinct().count()
    assert cc.append_rows(stored, rows, ["name"], "id", path).count() == 0
