"""The daily complaint summary kept current while tickets arrive as a stream.

Distinct counts and grouping sets cannot be maintained by a streaming
aggregation, so each micro-batch (1) appends its tickets, partitioned by open
day, under its batch id and (2) recomputes :func:`complaints_daily` for the
days it touched from every ticket of those days that has arrived, replacing
only those day partitions of the result. A ticket opened on an earlier day
that arrives late therefore updates that day. Work per batch grows with the
days it touches, not with the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators.facts import tickets
from ..operators.support import complaints_daily
from ..sources.schemas import SOURCE_SCHEMAS
from .batches import BYTES_PER_BATCH

DAY = "ticket_open_date"
OUTPUT_COLUMNS = [
    "ticket_open_date", "issue_type", "issue_sub_type", "cnt_opened_ticket", "cnt_resolved_ticket",
    "cnt_unresolved_ticket", "total_duration_resolve_min", "avg_duration_resolve_min",
    "total_compensation_amount_thb",
]


def complaints_daily_stream(
    spark: SparkSession, source: str, sink: str, checkpoint: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> None:
    """Process every ticket file under ``source`` not yet seen, then stop.

    A batch takes files up to ``bytes_per_batch``, at least one.
    """
    arrived_root = f"{sink}/arrived"
    result_root = f"{sink}/result"
    stream = (
        spark.readStream.schema(SOURCE_SCHEMAS["support_tickets"])
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(source)
    )

    # A copy: StructType.add changes the struct it is called on.
    arrived_schema = StructType(list(SOURCE_SCHEMAS["support_tickets"].fields)).add("batch_id", "long").add(DAY, "date")

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        dated = batch.withColumn(DAY, F.to_date("opened_datetime"))
        # A day's tickets meet in few files, unless they are many.
        dated.hint("rebalance", F.col(DAY)).write.mode("overwrite").partitionBy(DAY).parquet(f"{arrived_root}/batch_id={batch_id}")
        # The distinct open days of one micro-batch: a handful of dates.
        days = [r[0] for r in dated.select(DAY).distinct().collect()]
        if not days:
            return
        arrived = spark.read.schema(arrived_schema).parquet(arrived_root)
        touched = arrived.filter(F.col(DAY).isin(days)) if None not in days else arrived.filter(
            F.col(DAY).isin([d for d in days if d is not None]) | F.col(DAY).isNull()
        )
        summary = complaints_daily(tickets(touched.drop(DAY, "batch_id")))
        (
            summary.hint("rebalance", F.col(DAY)).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(DAY)
            .parquet(result_root)
        )

    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(process)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_complaints_daily(spark: SparkSession, sink: str) -> DataFrame:
    """The daily complaint summary over every ticket that has arrived."""
    result = spark.read.parquet(f"{sink}/result")
    return result.select(
        F.col(DAY).cast("date").alias(DAY), *[c for c in OUTPUT_COLUMNS if c != DAY]
    )
