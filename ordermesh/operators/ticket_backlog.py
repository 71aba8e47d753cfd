"""Support backlog: how many tickets are in each status at the end of every day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ticket_status_daily(status_logs: DataFrame) -> DataFrame:
    """Tickets per status at the end of each day, and how many of them entered it that day.

    The log is reduced to the last status of each ticket and day, then to the
    days on which a ticket enters or leaves a status. Their running totals give
    the backlog, so no row is made for a ticket on a day without a change. Of
    log rows at the same time, ``open`` yields to any other status and
    ``in_progress`` to any but ``open``; of the others the last by name counts.
    """
    rank = F.when(F.col("status") == "open", 0).when(F.col("status") == "in_progress", 1).otherwise(2)
    daily = (
        status_logs.groupBy("ticket_id", F.to_date("status_datetime").alias("day"))
        .agg(F.max(F.struct("status_datetime", rank.alias("rank"), "status")).alias("last"))
        .select("ticket_id", "day", "last.status")
    )
    by_day = Window.partitionBy("ticket_id").orderBy("day")
    changes = daily.withColumn("before", F.lag("status").over(by_day))
    moves = F.array(
        F.struct(F.col("status").alias("status"), F.lit(1).alias("entered"), F.lit(0).alias("left")),
        F.struct(F.col("before").alias("status"), F.lit(0).alias("entered"), F.lit(1).alias("left")),
    )
    # A row without a change keeps its day in the calendar and moves nothing.
    changed = (~F.col("before").eqNullSafe(F.col("status"))).cast("int")
    per_day = (
        changes.select("day", changed.alias("changed"), F.inline(moves))
        .filter(F.col("status").isNotNull())
        .groupBy("status", "day")
        .agg(
            F.sum(F.col("entered") * F.col("changed")).alias("entered"), F.sum(F.col("left") * F.col("changed")).alias("left")
        )
    )
    # From here on there is one row per status and day at most.
    everything = Window.partitionBy()
    following = F.lead("day").over(Window.partitionBy("status").orderBy("day"))
    until = F.coalesce(F.date_sub(following, 1), F.col("last_day"))
    so_far = Window.partitionBy("status").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        per_day.withColumn("last_day", F.max("day").over(everything))
        .select("status", "day", "entered", F.sum(F.col("entered") - F.col("left")).over(so_far).alias("cnt_ticket"), until.alias("until"))
        .filter("cnt_ticket > 0")
        .withColumn("report_date", F.explode(F.sequence("day", "until")))
        .select(
            "report_date", "status", "cnt_ticket",
            F.when(F.col("report_date") == F.col("day"), F.col("entered")).otherwise(F.lit(0)).cast("long").alias("cnt_entered_ticket"),
        )
    )
