"""Seat holds that got no successful payment within 15 minutes, from two live streams.

Bookings and successful payments are merged into one event stream and aggregated per
booking_id by a streaming aggregation in update mode: the booking's show, creation and
expiry times, and the earliest successful payment seen. Whenever a booking or a payment
for it arrives, the booking's verdict (``expired``) is recomputed on the JVM and
re-emitted. No arrival order is assumed: a payment seen before its booking waits in the
aggregation state, and a booking arriving months late is still judged correctly.

The price is that the aggregation keeps one small row per booking for good. Spark's
RocksDB state store (``spark.sql.streaming.stateStore.providerClass``) keeps that on disk
at scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.tables import SCHEMAS
from marquee.streaming.sinks import epoch_writer, latest_per_key, read_stream, run_to_end

HOLD_MINUTES = 15


def hold_events(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Bookings and successful payments as one stream of events."""
    b = bookings.select(
        "booking_id", "showtime_id", "created_at", "expires_at",
        F.lit(None).cast("timestamp").alias("paid_at"),
    )
    p = payments.where(F.col("payment_status") == "SUCCESS").select(
        "booking_id", F.lit(None).cast("string").alias("showtime_id"),
        F.lit(None).cast("timestamp").alias("created_at"),
        F.lit(None).cast("timestamp").alias("expires_at"), "paid_at",
    )
    return b.unionByName(p)


def expired_hold_verdicts(events: DataFrame) -> DataFrame:
    """The streaming plan: the current verdict of every booking an event touched."""
    per_booking = events.groupBy("booking_id").agg(
        F.max("showtime_id").alias("showtime_id"),
        F.max("created_at").alias("created_at"),
        F.max("expires_at").alias("expires_at"),
        F.min("paid_at").alias("first_paid"),
    )
    deadline = F.col("created_at") + F.expr(f"INTERVAL {HOLD_MINUTES} MINUTES")
    return per_booking.where(F.col("created_at").isNotNull()).select(
        "booking_id", "showtime_id", "created_at", "expires_at",
        F.coalesce(~(F.col("first_paid") <= deadline), F.lit(True)).alias("expired"),
    )


def stream_expired_holds(spark: SparkSession, bookings_source: str, payments_source: str,
                         sink: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Run over every file now in both sources; return the holds that expired unpaid."""
    events = hold_events(
        read_stream(spark, bookings_source, SCHEMAS["bookings"], max_files_per_trigger),
        read_stream(spark, payments_source, SCHEMAS["payments"], max_files_per_trigger),
    )
    query = (
        expired_hold_verdicts(events).writeStream.outputMode("update")
        .foreachBatch(epoch_writer(sink))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    live = latest_per_key(spark, sink, ["booking_id"])
    return live.where("expired").select("booking_id", "showtime_id", "created_at", "expires_at")


def expired_holds(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """The same report over static tables: bookings with no in-time successful payment."""
    ok = payments.where(F.col("payment_status") == "SUCCESS").select("booking_id", "paid_at")
    cond = (
        (bookings["booking_id"] == ok["booking_id"])
        & (ok["paid_at"] <= bookings["created_at"] + F.expr(f"INTERVAL {HOLD_MINUTES} MINUTES"))
    )
    return bookings.join(ok, cond, "left_anti").select(
        "booking_id", "showtime_id", "created_at", "expires_at"
    )
