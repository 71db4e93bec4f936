"""Hourly check-in counts per branch, kept current while the scan log streams in.

Redelivered copies are dropped with ``dropDuplicatesWithinWatermark`` on ``history_id``;
the watermark allows rows up to ``delay`` late, so late rows are still counted. Each scan
is joined to the static tickets table for its branch, then counted in 1-hour tumbling
windows. Output mode is update: every micro-batch writes the new count of each window it
touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.checkins import join_tickets
from marquee.sources.tables import SCHEMAS
from marquee.streaming.sinks import epoch_writer, latest_per_key, read_stream, run_to_end

KEYS = ["branch_id", "window_start"]


def hourly_counts(scans: DataFrame, tickets: DataFrame, delay: str = "3 days") -> DataFrame:
    """The streaming plan: deduplicated scans per branch and UTC hour."""
    once = (
        scans.where(F.col("action_timestamp").isNotNull())
        .withWatermark("action_timestamp", delay)
        .dropDuplicatesWithinWatermark(["history_id"])
    )
    return (
        join_tickets(once, tickets.select("ticket_id", "branch_id"))
        .groupBy("branch_id", F.window("action_timestamp", "1 hour"))
        .agg(F.count(F.lit(1)).alias("checkin_count"))
        .select("branch_id", F.col("window.start").alias("window_start"), "checkin_count")
    )


def stream_checkins_by_hour(spark: SparkSession, source: str, tickets: DataFrame, sink: str,
                            checkpoint: str, delay: str = "3 days",
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the counts over every file now in ``source``; return the live table.

    Restarting with the same ``checkpoint`` and ``sink`` resumes from saved progress.
    """
    scans = read_stream(spark, source, SCHEMAS["checkin_history"], max_files_per_trigger)
    counts = hourly_counts(scans, tickets, delay)
    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(epoch_writer(sink))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return latest_per_key(spark, sink, KEYS)
