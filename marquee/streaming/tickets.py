"""Live ticket commands: confirm, cancel and scan, applied in event order per ticket.

Commands may arrive in any order. A streaming aggregation keyed by ticket_number keeps the
ticket's distinct commands (``collect_set`` also drops redelivered copies); whenever a
command for the ticket arrives, its whole command list is sorted by
``(request_ts, request_id)`` and re-applied from the snapshot status by a SQL ``aggregate``
fold, and the outcome of every command of that ticket is emitted again. Everything runs on
the JVM. The live outcome table is the latest emitted row per request.

Rules: confirm needs RESERVED; cancel needs RESERVED or CONFIRMED; a scan is ALREADY_USED
on a used ticket, INVALID_STATUS unless CONFIRMED, TOO_EARLY before ``start - 30 min``;
and any command after ``start + 30 min`` is TOO_LATE before the status checks. A blank
ticket number is MISSING_FIELDS for confirm and cancel; an unknown one is NOT_FOUND.

The aggregation keeps one row per ticket that received commands, for good; a ticket gets
few commands, so the row stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.exprs import is_blank
from marquee.sources.tables import SCHEMAS
from marquee.streaming.sinks import latest_per_key, read_stream, run_to_end

GATE_MINUTES = 30
TICKET_COMMANDS = ["CONFIRM_TICKET", "CANCEL_TICKET", "SCAN"]
OUTCOME_COLUMNS = ["request_id", "command", "ticket_number", "accepted", "reason", "old_status", "new_status"]
OUTCOME_TYPE = (
    "array<struct<request_id:string,command:string,accepted:boolean,reason:string,"
    "old_status:string,new_status:string>>"
)


def _gate() -> Column:
    return F.make_interval(mins=F.lit(GATE_MINUTES))


def apply_in_order(commands: Column, status: Column, start: Column) -> Column:
    """Outcomes of a ticket's commands (structs of request_ts, request_id, command) in order."""
    init = F.struct(status.alias("status"), F.array().cast(OUTCOME_TYPE).alias("out"))

    def step(acc, c):
        s = acc["status"]
        late = start.isNotNull() & (c["request_ts"] > start + _gate())
        early = start.isNotNull() & (c["request_ts"] < start - _gate())
        cmd = c["command"]
        reason = (
            F.when(late, F.lit("TOO_LATE"))
            .when((cmd == "CONFIRM_TICKET") & (s != "RESERVED"), F.lit("INVALID_STATUS"))
            .when((cmd == "CANCEL_TICKET") & ~s.isin("RESERVED", "CONFIRMED"), F.lit("INVALID_STATUS"))
            .when((cmd == "SCAN") & (s == "USED"), F.lit("ALREADY_USED"))
            .when((cmd == "SCAN") & (s != "CONFIRMED"), F.lit("INVALID_STATUS"))
            .when((cmd == "SCAN") & early, F.lit("TOO_EARLY"))
        )
        target = (
            F.when(cmd == "CONFIRM_TICKET", F.lit("CONFIRMED"))
            .when(cmd == "CANCEL_TICKET", F.lit("CANCELLED"))
            .otherwise(F.lit("USED"))
        )
        new = F.when(reason.isNull(), target).otherwise(s)
        outcome = F.struct(
            c["request_id"].alias("request_id"), cmd.alias("command"), reason.isNull().alias("accepted"),
            reason.alias("reason"), s.alias("old_status"), new.alias("new_status"),
        )
        return F.struct(new.alias("status"), F.array_append(acc["out"], outcome).alias("out"))

    return F.aggregate(F.sort_array(commands), init, step)["out"]


def ticket_outcomes(commands: DataFrame, tickets: DataFrame, showtimes: DataFrame) -> DataFrame:
    """The streaming plan: per ticket touched, the array of current outcomes of its commands."""
    cmds = commands.where(F.col("command").isin(*TICKET_COMMANDS)).select(
        "request_id", "request_ts", "command", "ticket_number"
    )
    known = tickets.select("ticket_number", F.col("status").alias("snapshot_status"), "showtime_id").join(
        showtimes.select("showtime_id", "start_time"), "showtime_id", "left"
    ).drop("showtime_id")
    j = cmds.join(known, "ticket_number", "left")
    found = F.col("snapshot_status").isNotNull() & ~is_blank("ticket_number")
    per_ticket = j.where(found).groupBy("ticket_number").agg(
        F.collect_set(F.struct("request_ts", "request_id", "command")).alias("cmds"),
        F.first("snapshot_status").alias("snapshot_status"),
        F.first("start_time").alias("start_time"),
    ).select(
        "ticket_number",
        apply_in_order(F.col("cmds"), F.col("snapshot_status"), F.col("start_time")).alias("outcomes"),
    )
    missing = F.when(is_blank("ticket_number") & (F.col("command") != "SCAN"), F.lit("MISSING_FIELDS")) \
        .otherwise(F.lit("NOT_FOUND"))
    unknown = j.where(~found).select(
        F.array(F.struct(
            F.col("request_id").alias("request_id"), F.col("command").alias("command"),
            F.lit(False).alias("accepted"), missing.alias("reason"),
            F.lit(None).cast("string").alias("old_status"), F.lit(None).cast("string").alias("new_status"),
        )).alias("outcomes"),
        F.col("ticket_number").alias("ticket_number"),
    )
    return per_ticket.unionByName(unknown)


def _outcome_rows(batch: DataFrame) -> DataFrame:
    return batch.select("ticket_number", F.explode("outcomes").alias("o")).select(
        "o.request_id", "o.command", "ticket_number", "o.accepted", "o.reason", "o.old_status", "o.new_status"
    )


def stream_ticket_lifecycle(spark: SparkSession, source: str, tickets: DataFrame,
                            showtimes: DataFrame, sink: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Run over every command file now in ``source``; return one outcome per command."""
    commands = read_stream(spark, source, SCHEMAS["requests"], max_files_per_trigger)
    out = ticket_outcomes(commands, tickets, showtimes)

    def write(batch: DataFrame, epoch_id: int) -> None:
        _outcome_rows(batch).withColumn("epoch", F.lit(epoch_id).cast("long")).write.mode("append") \
            .partitionBy("epoch").parquet(sink)

    query = (
        out.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return latest_per_key(spark, sink, ["request_id"]).select(*OUTCOME_COLUMNS)
