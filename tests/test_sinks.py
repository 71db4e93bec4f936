"""Writers and ingest: partition replacement, reruns, JSON documents, schema checks."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marquee.operators import revenue, sales
from marquee.plans import sales as sales_plans
from marquee.plans.revenue import write_fact_table
from marquee.sources import ingest
from marquee.sources.sinks import export_json
from marquee.sources.tables import TableSet
from tests.helpers import spark_rows


def test_fact_rerun_replaces_only_rebuilt_dates(spark, mid_dir):
    t = TableSet(spark, mid_dir)
    path = os.path.join(tempfile.mkdtemp(prefix="facts-"), "daily_branch_revenue")
    full = revenue.build_daily_branch_revenue(t)
    write_fact_table(full, path)
    first = sorted(spark_rows(spark.read.parquet(path)))
    write_fact_table(full, path)
    assert sorted(spark_rows(spark.read.parquet(path))) == first
    # Rebuild January only, from altered rows: only January partitions change.
    jan = revenue.build_daily_branch_revenue(t, "2024-01-01", "2024-01-31")
    import pyspark.sql.functions as F

    write_fact_table(jan.withColumn("total_bookings", F.lit(-1).cast("long")), path)
    after = spark.read.parquet(path)
    in_jan = F.col("revenue_date").between(dt.date(2024, 1, 1), dt.date(2024, 1, 31))
    assert after.where(in_jan).where("total_bookings <> -1").count() == 0
    assert after.where(in_jan).count() == jan.count()
    assert sorted(spark_rows(after.where(~in_jan))) == sorted(
        r for r in first if not (dt.date(2024, 1, 1) <= r[-1] <= dt.date(2024, 1, 31))
    )


def test_booking_documents_json_keeps_nulls_and_nesting(spark, small_dir):
    t = TableSet(spark, small_dir)
    docs = sales.booking_documents(t)
    path = os.path.join(tempfile.mkdtemp(prefix="docs-"), "json")
    export_json(docs, path)
    lines = []
    for f in sorted(os.listdir(path)):
        if f.endswith(".json"):
            with open(os.path.join(path, f), encoding="utf-8") as fh:
                lines += [json.loads(x) for x in fh if x.strip()]
    assert len(lines) == docs.count()
    assert all("customer_phone" in d for d in lines)
    assert any(d["customer_phone"] is None for d in lines)
    assert all(isinstance(d["tickets"], list) for d in lines)
    with_tickets = [d for d in lines if d["tickets"]]
    ids = [x["ticket_id"] for x in with_tickets[0]["tickets"]]
    assert ids == sorted(ids)


def test_booking_documents_are_put_together_once(spark, odd_dir):
    """The result is read from what was written, with all its types, and doesn't join the tables again."""
    built, docs = sales.booking_documents(TableSet(spark, odd_dir)), sales_plans.booking_documents(spark, odd_dir)
    assert not [f for f in docs.inputFiles() if f"{odd_dir}/" in f]
    assert docs.dtypes == built.dtypes
    assert sorted(spark_rows(docs), key=str) == sorted(spark_rows(built), key=str)


def test_ingest_checkin_history_rerun_adds_nothing(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="ingest-")
    target, quarantine = os.path.join(folder, "history"), os.path.join(folder, "quarantine")
    added = ingest.ingest_checkin_history(spark, odd_dir, target, quarantine).count()
    stored = spark.read.parquet(target)
    assert stored.count() == added == stored.select("history_id").distinct().count()
    again = ingest.ingest_checkin_history(spark, odd_dir, target, quarantine).count()
    assert again == 0 and spark.read.parquet(target).count() == added


def test_ingest_refuses_mismatched_schema(spark):
    folder = tempfile.mkdtemp(prefix="badschema-")
    # A made-up genres file whose genre_id is a number instead of text.
    pq.write_table(pa.table({"genre_id": [1], "genre_name": ["x"], "description": [None]}),
                   os.path.join(folder, "genres.parquet"))
    with pytest.raises(ingest.SchemaMismatch):
        ingest.read_checked(spark, folder, "genres")


def test_seat_inventory_written_by_show_date(spark, small_dir):
    t = TableSet(spark, small_dir)
    path = os.path.join(tempfile.mkdtemp(prefix="inventory-"), "showtime_seats")
    inventory = sales.expand_seat_inventory(t)
    sales.write_seat_inventory(t, inventory, path)
    folders = sorted(f for f in os.listdir(path) if f.startswith("show_date="))
    shows = t.showtimes.selectExpr("to_date(start_time)").distinct()
    assert len(folders) == shows.count()
    stored = spark.read.parquet(path)
    assert stored.count() == inventory.count()
    # Rebuilding the first show date only leaves every other date as it was.
    first_date = folders[0].split("=", 1)[1]
    some = t.showtimes.where(f"to_date(start_time) = DATE'{first_date}'")
    before_other = sorted(spark_rows(stored.where(f"show_date <> DATE'{first_date}'")))
    sales.write_seat_inventory(t, sales.expand_seat_inventory(t, some), path)
    after = spark.read.parquet(path)
    assert sorted(spark_rows(after.where(f"show_date <> DATE'{first_date}'"))) == before_other
    assert after.count() == inventory.count()


def test_reports_over_ingested_log_equal_raw(spark, odd_dir):
    from marquee.operators import checkins

    folder = tempfile.mkdtemp(prefix="clean-log-")
    target = os.path.join(folder, "history")
    ingest.ingest_checkin_history(spark, odd_dir, target, os.path.join(folder, "quarantine"))
    clean = spark.read.parquet(target).drop("action_date")
    raw = TableSet(spark, odd_dir)
    ingested = TableSet(spark, odd_dir, {"checkin_history": clean}, clean_logs=True)
    for job in (checkins.checkin_summary_daily, checkins.checkins_by_hour, checkins.latest_ticket_action):
        assert sorted(spark_rows(job(ingested))) == sorted(spark_rows(job(raw)))
