"""A plain-Python model of the command rules, applied strictly one request at a time.

It reads the tables with pyarrow, walks the requests in (request_ts, request_id) order and
mutates dictionaries. It is slow and single-threaded on purpose: it states the rules in
the most literal way, to check the set-based Spark jobs against.
"""

from __future__ import annotations

import datetime as dt
import os
import re

import pyarrow.parquet as pq


def load(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def requests(data_dir: str, command: str) -> list[dict]:
    seen, out = set(), []
    for r in load(data_dir, "requests"):
        if r["command"] == command and r["request_id"] not in seen:
            seen.add(r["request_id"])
            out.append(r)
    return sorted(out, key=lambda r: (r["request_ts"], r["request_id"]))


def blank(v) -> bool:
    return v is None or v == ""


def cancel_bookings(data_dir):
    status = {b["booking_id"]: b["status"] for b in load(data_dir, "bookings")}
    counts: dict = {}
    for t in load(data_dir, "tickets"):
        counts[t["booking_id"]] = counts.get(t["booking_id"], 0) + 1
    out = {}
    for r in requests(data_dir, "CANCEL_BOOKING"):
        b = r["booking_id"]
        if blank(b):
            out[r["request_id"]] = (False, "MISSING_FIELDS", b, None)
        elif b not in status:
            out[r["request_id"]] = (False, "BOOKING_NOT_FOUND", b, None)
        elif status[b] == "CANCELLED":
            out[r["request_id"]] = (False, "ALREADY_CANCELLED", b, None)
        else:
            status[b] = "CANCELLED"
            out[r["request_id"]] = (True, None, b, counts.get(b, 0))
    return out


def settle_payments(data_dir):
    bookings = {b["booking_id"]: dict(b) for b in load(data_dir, "bookings")}
    shows = {s["showtime_id"] for s in load(data_dir, "showtimes")}
    counts: dict = {}
    for t in load(data_dir, "tickets"):
        counts[t["booking_id"]] = counts.get(t["booking_id"], 0) + 1
    out = {}
    for r in requests(data_dir, "PAY"):
        b = r["booking_id"]
        if blank(b) or blank(r["payment_method"]) or r["paid_amount"] is None or r["paid_amount"] == 0:
            out[r["request_id"]] = (False, "MISSING_FIELDS", b, None, None, None)
        elif b not in bookings:
            out[r["request_id"]] = (False, "BOOKING_NOT_FOUND", b, None, None, None)
        elif bookings[b]["status"] != "PENDING":
            out[r["request_id"]] = (False, "NOT_PENDING", b, None, None, None)
        elif bookings[b]["showtime_id"] not in shows:
            out[r["request_id"]] = (False, "SHOWTIME_NOT_FOUND", b, None, None, None)
        else:
            bk = bookings[b]
            bk["status"] = "CONFIRMED"
            out[r["request_id"]] = (
                True, None, b, r["request_ts"] > bk["expires_at"],
                r["paid_amount"] != bk["final_amount"], counts.get(b, 0),
            )
    return out


def _ticket_commands(data_dir, command, allowed, new_status):
    tickets = {t["ticket_number"]: dict(t) for t in load(data_dir, "tickets")}
    out = {}
    for r in requests(data_dir, command):
        n = r["ticket_number"]
        if blank(n):
            out[r["request_id"]] = (False, "MISSING_FIELDS", n, None, None)
        elif n not in tickets:
            out[r["request_id"]] = (False, "NOT_FOUND", n, None, None)
        elif tickets[n]["status"] not in allowed:
            out[r["request_id"]] = (False, "INVALID_STATUS", n, None, None)
        else:
            old = tickets[n]["status"]
            tickets[n]["status"] = new_status
            out[r["request_id"]] = (True, None, n, old, new_status)
    return out


def confirm_tickets(data_dir):
    return _ticket_commands(data_dir, "CONFIRM_TICKET", {"RESERVED"}, "CONFIRMED")


def cancel_tickets(data_dir):
    return _ticket_commands(data_dir, "CANCEL_TICKET", {"RESERVED", "CONFIRMED"}, "CANCELLED")


def check_in_tickets(data_dir):
    tickets = {t["ticket_number"]: dict(t) for t in load(data_dir, "tickets")}
    shows = {s["showtime_id"]: s for s in load(data_dir, "showtimes")}
    movies = {m["movie_id"]: m for m in load(data_dir, "movies")}
    rooms = {r["room_id"]: r for r in load(data_dir, "rooms")}
    branches = {b["branch_id"]: b for b in load(data_dir, "branches")}
    gate = dt.timedelta(minutes=30)
    out = {}
    for r in requests(data_dir, "SCAN"):
        n = r["ticket_number"]
        t = tickets.get(n) if not blank(n) else None
        if t is None:
            out[r["request_id"]] = (False, "NOT_FOUND", n, None, None, None)
            continue
        s = shows[t["showtime_id"]]
        if t["status"] == "USED":
            reason = "ALREADY_USED"
        elif t["status"] != "CONFIRMED":
            reason = "INVALID_STATUS"
        elif r["request_ts"] < s["start_time"] - gate:
            reason = "TOO_EARLY"
        elif r["request_ts"] > s["start_time"] + gate:
            reason = "TOO_LATE"
        else:
            reason = None
        if reason:
            out[r["request_id"]] = (False, reason, n, None, None, None)
        else:
            t["status"] = "USED"
            out[r["request_id"]] = (
                True, None, n, movies.get(s["movie_id"], {}).get("title"),
                rooms.get(s["room_id"], {}).get("room_name"),
                branches.get(s["branch_id"], {}).get("branch_name"),
            )
    return out


_FORMATS = [
    (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$", "%Y-%m-%dT%H:%M:%S"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "%Y-%m-%d %H:%M:%S"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$", "%Y-%m-%d %H:%M"),
]


def parse_start(text):
    if text is None:
        return None
    for pattern, fmt in _FORMATS:
        if re.match(pattern, text):
            try:
                return dt.datetime.strptime(text, fmt).replace(tzinfo=dt.timezone.utc)
            except ValueError:
                return None
    return None


def schedule_showtimes(data_dir, extra_requests=None):
    shows = {s["showtime_id"]: s for s in load(data_dir, "showtimes")}
    rooms = {r["room_id"]: r for r in load(data_dir, "rooms")}
    movies = {m["movie_id"]: m for m in load(data_dir, "movies")}
    active = [(s["room_id"], s["start_time"], s["end_time"]) for s in shows.values() if s["status"] == "ACTIVE"]
    reqs = extra_requests if extra_requests is not None else requests(data_dir, "SCHEDULE")
    out = {}
    for r in sorted(reqs, key=lambda r: (r["request_ts"], r["request_id"])):
        fields = [r["showtime_id"], r["movie_id"], r["branch_id"], r["room_id"], r["start_time"]]
        if any(blank(f) for f in fields) or r["base_price"] is None or r["base_price"] == 0:
            out[r["request_id"]] = (False, "MISSING_FIELDS")
            continue
        if r["showtime_id"] in shows:
            out[r["request_id"]] = (False, "DUPLICATE_ID")
            continue
        start = parse_start(r["start_time"])
        if start is None:
            out[r["request_id"]] = (False, "INVALID_START")
            continue
        room = rooms.get(r["room_id"])
        if room is None or room["status"] != "ACTIVE":
            out[r["request_id"]] = (False, "ROOM_NOT_AVAILABLE")
            continue
        if room["branch_id"] != r["branch_id"]:
            out[r["request_id"]] = (False, "ROOM_NOT_IN_BRANCH")
            continue
        movie = movies.get(r["movie_id"])
        if movie is None or movie["status"] != "ACTIVE" or not movie["duration"] or movie["duration"] <= 0:
            out[r["request_id"]] = (False, "MOVIE_NOT_AVAILABLE")
            continue
        end = start + dt.timedelta(minutes=movie["duration"])
        if any(rid == r["room_id"] and s < end and e > start for rid, s, e in active):
            out[r["request_id"]] = (False, "CONFLICT")
            continue
        shows[r["showtime_id"]] = {"showtime_id": r["showtime_id"]}
        active.append((r["room_id"], start, end))
        out[r["request_id"]] = (True, None)
    return out


def ticket_lifecycle(data_dir):
    """Confirm, cancel and scan commands per ticket in event order, with the late-command rule."""
    tickets = {t["ticket_number"]: dict(t) for t in load(data_dir, "tickets")}
    shows = {s["showtime_id"]: s for s in load(data_dir, "showtimes")}
    gate = dt.timedelta(minutes=30)
    seen, cmds = set(), []
    for r in load(data_dir, "requests"):
        if r["command"] in ("CONFIRM_TICKET", "CANCEL_TICKET", "SCAN") and r["request_id"] not in seen:
            seen.add(r["request_id"])
            cmds.append(r)
    out = {}
    for r in sorted(cmds, key=lambda r: (r["request_ts"], r["request_id"])):
        n, cmd = r["ticket_number"], r["command"]
        t = tickets.get(n) if not blank(n) else None
        if t is None:
            reason = "MISSING_FIELDS" if blank(n) and cmd != "SCAN" else "NOT_FOUND"
            out[r["request_id"]] = (cmd, n, False, reason, None, None)
            continue
        show = shows.get(t["showtime_id"])
        start = show["start_time"] if show else None
        old = t["status"]
        if start is not None and r["request_ts"] > start + gate:
            reason = "TOO_LATE"
        elif cmd == "CONFIRM_TICKET":
            reason = None if old == "RESERVED" else "INVALID_STATUS"
            new = "CONFIRMED"
        elif cmd == "CANCEL_TICKET":
            reason = None if old in ("RESERVED", "CONFIRMED") else "INVALID_STATUS"
            new = "CANCELLED"
        elif old == "USED":
            reason = "ALREADY_USED"
        elif old != "CONFIRMED":
            reason = "INVALID_STATUS"
        elif start is not None and r["request_ts"] < start - gate:
            reason = "TOO_EARLY"
        else:
            reason, new = None, "USED"
        if reason is None:
            t["status"] = new
        out[r["request_id"]] = (cmd, n, reason is None, reason, old, t["status"])
    return out


def place_bookings(data_dir, extra_requests=None):
    shows = {s["showtime_id"]: s for s in load(data_dir, "showtimes")}
    seats = {s["seat_id"]: s for s in load(data_dir, "seats")}
    held = {(t["showtime_id"], t["seat_id"]) for t in load(data_dir, "tickets")
            if t["status"] in ("RESERVED", "CONFIRMED", "USED")}
    reqs = extra_requests if extra_requests is not None else requests(data_dir, "BOOK")
    out = {}
    for r in sorted(reqs, key=lambda r: (r["request_ts"], r["request_id"])):
        wanted = list(dict.fromkeys(r["seat_ids"] or []))
        if blank(r["showtime_id"]) or blank(r["customer_email"]) or not wanted:
            out[r["request_id"]] = (False, "MISSING_FIELDS")
            continue
        show = shows.get(r["showtime_id"])
        if show is None:
            out[r["request_id"]] = (False, "SHOWTIME_NOT_FOUND")
            continue
        if any(s is None or s not in seats or seats[s]["room_id"] != show["room_id"] for s in wanted):
            out[r["request_id"]] = (False, "INVALID_SEATS")
            continue
        if any((show["showtime_id"], s) in held for s in wanted):
            out[r["request_id"]] = (False, "SEATS_UNAVAILABLE")
            continue
        held.update((show["showtime_id"], s) for s in wanted)
        out[r["request_id"]] = (True, None)
    return out


def request_log(data_dir, state=None):
    """Every command of the log applied in one global loop over dictionaries.

    ``state`` (a dictionary) gets the bookings and tickets as they are at the end, and the seats
    that changed, payments and log entries.
    """
    inventory, payments, entries = {}, set(), set()

    def seats_of(booking_id):
        return [(t["showtime_id"], t["seat_id"]) for t in tickets.values()
                if t["booking_id"] == booking_id and t["status"] in ("RESERVED", "CONFIRMED", "USED")]

    sched = schedule_showtimes(data_dir)
    shows = {s["showtime_id"]: dict(s, exists_from=None) for s in load(data_dir, "showtimes")}
    for r in requests(data_dir, "SCHEDULE"):
        if sched[r["request_id"]][0]:
            shows[r["showtime_id"]] = {"showtime_id": r["showtime_id"], "room_id": r["room_id"],
                                       "start_time": parse_start(r["start_time"]), "exists_from": (r["request_ts"], r["request_id"])}
    seats = {s["seat_id"]: s for s in load(data_dir, "seats")}
    bookings = {b["booking_id"]: dict(b) for b in load(data_dir, "bookings")}
    tickets = {t["ticket_number"]: dict(t) for t in load(data_dir, "tickets")}
    gate, hold = dt.timedelta(minutes=30), dt.timedelta(minutes=15)
    seen, log = set(), []
    for r in load(data_dir, "requests"):
        if r["command"] != "SCHEDULE" and r["request_id"] not in seen:
            seen.add(r["request_id"])
            log.append(r)
    out = {rid: (("SCHEDULE",) + v) for rid, v in sched.items()}
    for r in sorted(log, key=lambda r: (r["request_ts"], r["request_id"])):
        rid, ts, cmd, reason = r["request_id"], r["request_ts"], r["command"], None
        if cmd == "BOOK":
            wanted = list(dict.fromkeys(r["seat_ids"] or []))
            show = shows.get(r["showtime_id"]) if not blank(r["showtime_id"]) else None
            if blank(r["showtime_id"]) or blank(r["customer_email"]) or not wanted:
                reason = "MISSING_FIELDS"
            elif show is None or (show["exists_from"] is not None and (ts, rid) < show["exists_from"]):
                reason = "SHOWTIME_NOT_FOUND"
            elif any(s not in seats or seats[s]["room_id"] != show["room_id"] for s in wanted):
                reason = "INVALID_SEATS"
            elif any(t["showtime_id"] == show["showtime_id"] and t["seat_id"] in wanted
                     and t["status"] in ("RESERVED", "CONFIRMED", "USED") for t in tickets.values()):
                reason = "SEATS_UNAVAILABLE"
            else:
                bookings["BK-" + rid] = {"status": "PENDING", "expires_at": ts + hold, "showtime_id": show["showtime_id"]}
                for s in wanted:
                    tickets[f"TICKET-{rid}-{s}"] = {"booking_id": "BK-" + rid, "seat_id": s, "status": "RESERVED",
                                                    "showtime_id": show["showtime_id"]}
                    inventory[show["showtime_id"], s] = ("RESERVED", "BK-" + rid, ts + hold)
        elif cmd in ("PAY", "CANCEL_BOOKING"):
            b = bookings.get(r["booking_id"])
            if blank(r["booking_id"]) or (cmd == "PAY" and (blank(r["payment_method"]) or not r["paid_amount"])):
                reason = "MISSING_FIELDS"
            elif b is None:
                reason = "BOOKING_NOT_FOUND"
            elif cmd == "PAY" and b["status"] != "PENDING":
                reason = "NOT_PENDING"
            elif cmd == "PAY" and b["showtime_id"] not in shows:
                reason = "SHOWTIME_NOT_FOUND"
            elif cmd == "CANCEL_BOOKING" and b["status"] == "CANCELLED":
                reason = "ALREADY_CANCELLED"
            else:
                b["status"] = "CONFIRMED" if cmd == "PAY" else "CANCELLED"
                new = ("BOOKED", r["booking_id"], None) if cmd == "PAY" else ("AVAILABLE", None, None)
                inventory.update(dict.fromkeys(seats_of(r["booking_id"]), new))
                if cmd == "PAY":
                    payments.add(("PAY-" + rid, r["booking_id"], r["paid_amount"]))
                for t in tickets.values():
                    if t["booking_id"] == r["booking_id"]:
                        t["status"] = b["status"]
        else:
            n = r["ticket_number"]
            t = tickets.get(n) if not blank(n) else None
            old = t and t["status"]
            if blank(n) and cmd != "SCAN":
                reason = "MISSING_FIELDS"
            elif t is None:
                reason = "NOT_FOUND"
            elif cmd == "CONFIRM_TICKET":
                reason = None if t["status"] == "RESERVED" else "INVALID_STATUS"
                t["status"] = "CONFIRMED" if reason is None else t["status"]
            elif cmd == "CANCEL_TICKET":
                reason = None if t["status"] in ("RESERVED", "CONFIRMED") else "INVALID_STATUS"
                t["status"] = "CANCELLED" if reason is None else t["status"]
            else:
                start = shows.get(t["showtime_id"], {}).get("start_time")
                if t["status"] == "USED":
                    reason = "ALREADY_USED"
                elif t["status"] != "CONFIRMED":
                    reason = "INVALID_STATUS"
                elif start is not None and ts < start - gate:
                    reason = "TOO_EARLY"
                elif start is not None and ts > start + gate:
                    reason = "TOO_LATE"
                else:
                    t.update(status="USED", checked_in=True, checked_in_by=r["action_by"])
            if reason is None:
                entries.add((rid, n, old, t["status"], r["action_by"]))
                if cmd == "CONFIRM_TICKET":
                    inventory.update(dict.fromkeys(seats_of(t["booking_id"]), ("BOOKED", t["booking_id"], None)))
                elif cmd == "CANCEL_TICKET":
                    inventory[t["showtime_id"], t["seat_id"]] = ("AVAILABLE", None, None)
        out[rid] = (cmd, reason is None, reason)
    if state is not None:
        state.update(bookings=bookings, tickets=tickets, seats=inventory, payments=payments, entries=entries)
    return out
