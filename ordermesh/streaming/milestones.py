"""Order milestones kept current while the status log arrives as a stream.

The stream keeps no state. Each micro-batch is reduced to the stage times of
the orders that it names, and stored as a run of its own. Stage times are
maxima, so runs can be merged in any order and more than once, and late rows
simply update their order.

Runs are merged as they grow in number: every eighth batch merges the runs
since the last merge with its own rows into one run of the next level, every
eighth of those goes one level up, and so on. A merged run's parts are left in
place, where they do no harm, until later batches write over them. There are at
most seven runs a level, and an order is written once per level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.facts import ORDER_STAGES, order_milestones
from ..sources.schemas import SOURCE_SCHEMAS
from .batches import BYTES_PER_BATCH

STAGE_COLUMNS = [f"order_{stage}_datetime" for stage in ORDER_STAGES]
#: Number of runs that are merged into one.
MERGED_RUNS = 8


def run_place(batch_id: int) -> tuple[int, int]:
    """Level and slot of the run that a batch writes; it merges all lower levels."""
    count, level = batch_id + 1, 0
    while count % MERGED_RUNS == 0:
        count, level = count // MERGED_RUNS, level + 1
    return level, count % MERGED_RUNS - 1


def _merged(stage_times: DataFrame) -> DataFrame:
    return stage_times.groupBy("order_id").agg(*[F.max(c).alias(c) for c in STAGE_COLUMNS])


def order_milestones_stream(
    spark: SparkSession, source: str, sink: str, checkpoint: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> None:
    """Process every status-log file under ``source`` not yet seen, then stop.

    ``sink`` receives the runs, ``checkpoint`` the stream's progress. A batch
    takes files up to ``bytes_per_batch``, at least one. Run it again after new
    files arrive; a batch that broke off is written anew. Read the table between
    runs of the stream.
    """
    logs = (
        spark.readStream.schema(SOURCE_SCHEMAS["order_status_logs"])
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(source)
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        level, slot = run_place(batch_id)
        stage_times = order_milestones(batch).select("order_id", *STAGE_COLUMNS)
        if level:
            lower = [spark.read.parquet(f"{sink}/level={below}") for below in range(level)]
            for runs in lower:
                stage_times = stage_times.unionByName(runs.select("order_id", *STAGE_COLUMNS))
            stage_times = _merged(stage_times)
        stage_times.write.mode("overwrite").parquet(f"{sink}/level={level}/slot={slot}")

    query = (
        logs.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_order_milestones(spark: SparkSession, sink: str) -> DataFrame:
    """The current milestones: per order, the latest times of all runs."""
    return _merged(spark.read.parquet(sink)).select(
        "order_id",
        F.when(F.col("order_completed_datetime").isNotNull(), 1).otherwise(0).alias("is_net_order"),
        *STAGE_COLUMNS,
    )
