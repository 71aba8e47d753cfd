"""The monthly campaign funnel kept current while interactions arrive as a stream.

Interactions stream in; the order table is read as it stands. Each micro-batch
appends its interactions, partitioned by month, under its batch id, and
separately the few that name an order. It then recomputes
:func:`report_campaign_monthly` for its own months only.

Other months can change as well: an order may change its status or appear late,
or get one more conversion, and every interaction that names it then counts
differently, whatever month it fell in. Each month's result is therefore stored
with the match weights of the orders that it used. Once all batches are in, the
weights of all named orders are computed anew, and the months where one differs
from the stored weight are recomputed. This also happens when no interaction is
new. Work grows with the touched months, the order-naming history and the order
table, not with all interactions ever received.
"""

from __future__ import annotations

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions import month_start
from ..operators.facts import attributed_orders, interactions
from ..operators.marketing import order_match_weights, report_campaign_monthly
from ..sources.schemas import SOURCE_SCHEMAS
from .batches import BYTES_PER_BATCH

MONTH = "report_month"
OUTPUT_COLUMNS = [
    "campaign_id", "report_month", "monthly_cnt_exposure", "monthly_cnt_interaction",
    "monthly_cnt_conversion", "monthly_cnt_customer_conversion_completed",
    "monthly_ad_cost_thb", "monthly_revenue_thb",
]
WEIGHTS_SCHEMA = f"order_id string, order_rows long, net_order_rows long, {MONTH} date"


def _in_months(months: list[date | None]) -> Column:
    """Whether a row is of one of these months; interactions without a time have none."""
    known = F.col(MONTH).isin([m for m in months if m is not None])
    return known | F.col(MONTH).isNull() if None in months else known


class _Funnel:
    """The arrived interactions, the monthly results and the weights under ``sink``."""

    def __init__(self, spark: SparkSession, order_transactions: DataFrame, sink: str):
        self.spark = spark
        self.orders = order_transactions
        self.sink = sink
        # A copy: StructType.add changes the struct it is called on.
        columns = StructType(list(SOURCE_SCHEMAS["campaign_interactions"].fields))
        self.arrived_schema = columns.add("batch_id", "long").add(MONTH, "date")

    def _read(self, schema: StructType | str, part: str) -> DataFrame:
        """One of the stored tables, without rows if nothing was written yet."""
        try:
            return self.spark.read.schema(schema).parquet(f"{self.sink}/{part}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _replace_months(self, df: DataFrame, part: str) -> None:
        (
            df.hint("rebalance", F.col(MONTH)).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(MONTH)
            .parquet(f"{self.sink}/{part}")
        )

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Append a batch and recompute its months."""
        dated = batch.withColumn(MONTH, month_start(F.col("interaction_datetime")))
        dated.hint("rebalance", F.col(MONTH)).write.mode("overwrite").partitionBy(MONTH).parquet(
            f"{self.sink}/arrived/batch_id={batch_id}"
        )
        dated.filter(F.col("order_id").isNotNull()).write.mode("overwrite").parquet(
            f"{self.sink}/linked/batch_id={batch_id}"
        )
        self._recompute(dated)

    def follow_orders(self) -> None:
        """Recompute the months in which an order counts differently than before."""
        self._recompute(self._weights(self._linked()).subtract(self._read(WEIGHTS_SCHEMA, "weights")))

    def _linked(self) -> DataFrame:
        return self._read(self.arrived_schema, "linked")

    def _attributed(self, named: DataFrame) -> DataFrame:
        """Attributed rows of the orders that the interactions ``named`` name."""
        orders = self.orders.join(named.select("order_id"), "order_id", "left_semi")
        return attributed_orders(orders, interactions(self._linked()))

    def _weights(self, named: DataFrame) -> DataFrame:
        """Match weights per month and order that ``named`` has, 0 for unknown orders."""
        weights = order_match_weights(self._attributed(named))
        return named.select("order_id", MONTH).distinct().join(weights, "order_id", "left").select(
            "order_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("order_rows", "net_order_rows")], MONTH
        )

    def _recompute(self, touched: DataFrame) -> None:
        """Replace the results of every month that ``touched`` has."""
        # The distinct months of the data: a few dozen dates.
        months = [row[0] for row in touched.select(MONTH).distinct().collect()]
        if not months:
            return
        arrived = self._read(self.arrived_schema, "arrived").filter(_in_months(months))
        named = self._linked().filter(_in_months(months))
        self._replace_months(report_campaign_monthly(interactions(arrived), self._attributed(named)), "result")
        # Last, so that a run that breaks off in between leaves weights that differ.
        self._replace_months(self._weights(named), "weights")


def campaign_monthly_stream(
    spark: SparkSession,
    source: str,
    order_transactions: DataFrame,
    sink: str,
    checkpoint: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> None:
    """Process every interaction file under ``source`` not yet seen and all changed orders, then stop.

    A batch takes files up to ``bytes_per_batch``, at least one.
    """
    stream = (
        spark.readStream.schema(SOURCE_SCHEMAS["campaign_interactions"])
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(source)
    )
    funnel = _Funnel(spark, order_transactions, sink)
    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(funnel.add)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    funnel.follow_orders()


def current_campaign_monthly(spark: SparkSession, sink: str) -> DataFrame:
    """The monthly campaign funnel over every interaction that has arrived."""
    result = spark.read.parquet(f"{sink}/result")
    return result.select(*[F.col(c).cast("date").alias(c) if c == MONTH else F.col(c) for c in OUTPUT_COLUMNS])
