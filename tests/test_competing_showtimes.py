"""Showtimes that compete for one room get the same verdicts as one by one (all requests are made up)."""

from __future__ import annotations

import datetime as dt
import random

from marquee.operators.scheduling import _accepted_set, _conflict_keys
from tests.test_edge_cases import ts


def test_one_busy_room_equals_one_by_one(spark):
    rng = random.Random(8)
    begin = ts("2025-03-01 00:00:00")
    rows = []
    for k in range(600):
        start = begin + dt.timedelta(seconds=rng.randrange(20 * 86400) // rng.choice((1, 60, 900)) * rng.choice((1, 60)))
        rows.append((f"r{rng.randrange(10**6):06d}-{k}", begin - dt.timedelta(days=rng.randrange(40)), f"S{rng.randrange(500)}",
                     rng.choice("AAAB"), start, start + dt.timedelta(minutes=rng.choice((1, 45, 90, 121, 200)))))
    # Touching ends, the same time twice, and a start before 1970.
    rows += [("t1", begin, "T1", "C", begin, begin + dt.timedelta(minutes=64)), ("t2", begin, "T2", "C", begin + dt.timedelta(minutes=64), begin + dt.timedelta(minutes=65)),
             ("t3", begin, "T3", "C", begin, begin + dt.timedelta(minutes=64)), ("t4", begin, "T4", "C", ts("1969-12-31 23:30:01"), ts("1970-01-01 00:30:01")),
             ("t5", begin, "T5", "C", ts("1970-01-01 00:30:00"), ts("1970-01-01 00:31:00"))]
    accepted = []
    for row in sorted(rows, key=lambda r: (r[1], r[0])):
        if all(row[2] != a[2] and (row[3] != a[3] or row[4] >= a[5] or row[5] <= a[4]) for a in accepted):
            accepted.append(row)
    cands = spark.createDataFrame(rows, "request_id string, request_ts timestamp, showtime_id string, room_id string, start timestamp, end timestamp")
    assert {r.request_id for r in _accepted_set(cands).collect()} == {a[0] for a in accepted}
    assert _conflict_keys(cands).count() < 35 * len(rows)
