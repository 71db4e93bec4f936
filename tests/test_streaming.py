"""Streaming jobs equal their batch definitions, across micro-batches, disorder and restarts."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from marquee.sources.tables import TableSet, table_path
from marquee.streaming import checkins, holds, tickets
from tests import sequential
from tests.helpers import assert_same, spark_rows


def _split(data_dir: str, name: str, parts: int, folder: str, reverse: bool = False) -> list[str]:
    """Write the table as ``parts`` files (made up for the test: a split of the real table)."""
    table = pq.read_table(table_path(data_dir, name))
    n = table.num_rows
    step = (n + parts - 1) // parts
    chunks = [table.slice(i, step) for i in range(0, n, step)]
    if reverse:
        chunks.reverse()
    paths = []
    for i, chunk in enumerate(chunks):
        p = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(chunk, p)
        paths.append(p)
    return paths


def _stage(paths: list[str], folder: str, upto: int) -> None:
    """Make the first ``upto`` files visible in the stream's source folder."""
    for p in paths[:upto]:
        target = os.path.join(folder, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


def test_hourly_counts_with_restart(spark, mid_dir):
    work = tempfile.mkdtemp(prefix="stream-hourly-")
    staged, source = os.path.join(work, "staged"), os.path.join(work, "source")
    os.makedirs(staged), os.makedirs(source)
    paths = _split(mid_dir, "checkin_history", 6, staged)
    t = TableSet(spark, mid_dir)
    sink, ckpt = os.path.join(work, "sink"), os.path.join(work, "ckpt")
    _stage(paths, source, 3)
    checkins.stream_checkins_by_hour(spark, source, t.tickets, sink, ckpt, max_files_per_trigger=1)
    _stage(paths, source, len(paths))
    live = checkins.stream_checkins_by_hour(spark, source, t.tickets, sink, ckpt, max_files_per_trigger=1)
    from marquee.plans.streams import STREAM_CHECKINS_BY_HOUR_SQL

    assert_same(live, mid_dir, STREAM_CHECKINS_BY_HOUR_SQL)


def test_expired_holds_with_restart(spark, mid_dir):
    work = tempfile.mkdtemp(prefix="stream-holds-")
    dirs = {k: os.path.join(work, k) for k in ["bs", "ps", "bsrc", "psrc"]}
    for d in dirs.values():
        os.makedirs(d)
    b = _split(mid_dir, "bookings", 4, dirs["bs"])
    p = _split(mid_dir, "payments", 4, dirs["ps"])
    sink, ckpt = os.path.join(work, "sink"), os.path.join(work, "ckpt")
    _stage(b, dirs["bsrc"], 2)
    _stage(p, dirs["psrc"], 1)
    holds.stream_expired_holds(spark, dirs["bsrc"], dirs["psrc"], sink, ckpt, max_files_per_trigger=1)
    _stage(b, dirs["bsrc"], len(b))
    _stage(p, dirs["psrc"], len(p))
    live = holds.stream_expired_holds(spark, dirs["bsrc"], dirs["psrc"], sink, ckpt, max_files_per_trigger=1)
    t = TableSet(spark, mid_dir)
    assert sorted(spark_rows(live)) == sorted(spark_rows(holds.expired_holds(t.bookings, t.payments)))


def _lifecycle(df):
    return {r["request_id"]: (r["command"], r["ticket_number"], r["accepted"], r["reason"],
                              r["old_status"], r["new_status"]) for r in df.collect()}


def test_ticket_lifecycle_single_pass(spark, mid_dir):
    from marquee.plans.streams import stream_ticket_lifecycle

    assert _lifecycle(stream_ticket_lifecycle(spark, mid_dir)) == sequential.ticket_lifecycle(mid_dir)


def test_ticket_lifecycle_shuffled_log(spark, odd_dir):
    """The odd log is delivered in no time order at all; in one pass nothing is late."""
    from marquee.plans.streams import stream_ticket_lifecycle

    assert _lifecycle(stream_ticket_lifecycle(spark, odd_dir)) == sequential.ticket_lifecycle(odd_dir)


def test_ticket_lifecycle_with_restart(spark, mid_dir):
    work = tempfile.mkdtemp(prefix="stream-tickets-")
    staged, source = os.path.join(work, "staged"), os.path.join(work, "source")
    os.makedirs(staged), os.makedirs(source)
    paths = _split(mid_dir, "requests", 5, staged)
    t = TableSet(spark, mid_dir)
    sink, ckpt = os.path.join(work, "sink"), os.path.join(work, "ckpt")
    _stage(paths, source, 2)
    tickets.stream_ticket_lifecycle(spark, source, t.tickets, t.showtimes, sink, ckpt, max_files_per_trigger=1)
    _stage(paths, source, len(paths))
    live = tickets.stream_ticket_lifecycle(spark, source, t.tickets, t.showtimes, sink, ckpt,
                                           max_files_per_trigger=1)
    assert _lifecycle(live) == sequential.ticket_lifecycle(mid_dir)


def test_redelivery_in_a_later_batch_counts_once(spark, small_dir):
    """A second file repeating rows already streamed (made-up redelivery) changes no count."""
    work = tempfile.mkdtemp(prefix="stream-redelivery-")
    source = os.path.join(work, "source")
    os.makedirs(source)
    table = pq.read_table(table_path(small_dir, "checkin_history"))
    pq.write_table(table, os.path.join(source, "part-000.parquet"))
    t = TableSet(spark, small_dir)
    sink, ckpt = os.path.join(work, "sink"), os.path.join(work, "ckpt")
    first = sorted(spark_rows(checkins.stream_checkins_by_hour(spark, source, t.tickets, sink, ckpt)))
    pq.write_table(table.slice(0, table.num_rows // 2), os.path.join(source, "part-001.parquet"))
    again = sorted(spark_rows(checkins.stream_checkins_by_hour(spark, source, t.tickets, sink, ckpt)))
    assert again == first


def test_redelivered_commands_and_payments_change_nothing(spark, mid_dir):
    """Later files repeating commands and payments (made-up redelivery) leave outcomes unchanged."""
    work = tempfile.mkdtemp(prefix="stream-redelivery2-")
    dirs = {k: os.path.join(work, k) for k in ["req", "bk", "pay"]}
    for d in dirs.values():
        os.makedirs(d)
    req = pq.read_table(table_path(mid_dir, "requests"))
    pay = pq.read_table(table_path(mid_dir, "payments"))
    pq.write_table(req, os.path.join(dirs["req"], "part-000.parquet"))
    pq.write_table(pq.read_table(table_path(mid_dir, "bookings")), os.path.join(dirs["bk"], "part-000.parquet"))
    pq.write_table(pay, os.path.join(dirs["pay"], "part-000.parquet"))
    t = TableSet(spark, mid_dir)

    def run():
        life = tickets.stream_ticket_lifecycle(spark, dirs["req"], t.tickets, t.showtimes,
                                               os.path.join(work, "s1"), os.path.join(work, "c1"))
        expired = holds.stream_expired_holds(spark, dirs["bk"], dirs["pay"],
                                             os.path.join(work, "s2"), os.path.join(work, "c2"))
        return sorted(spark_rows(life)), sorted(spark_rows(expired))

    first = run()
    pq.write_table(req.slice(0, req.num_rows // 2), os.path.join(dirs["req"], "part-001.parquet"))
    pq.write_table(pay.slice(0, pay.num_rows // 2), os.path.join(dirs["pay"], "part-001.parquet"))
    assert run() == first
