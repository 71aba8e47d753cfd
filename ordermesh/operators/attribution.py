"""Order revenue shared among all campaigns on the way to an order, and customer retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import month_start


def _completed_orders(orders: DataFrame) -> DataFrame:
    """One row per completed order with a customer: of differing rows the latest, then the dearest, then by customer."""
    rows = orders.filter((F.col("order_status") == "completed") & F.col("customer_id").isNotNull())
    # Spark keeps the first row per order of each task before the shuffle, so repeated rows don't travel.
    first = Window.partitionBy("order_id").orderBy(F.col("order_datetime").desc(), F.col("total_amount").desc(), "customer_id")
    return (
        rows.select("order_id", "order_datetime", "total_amount", "customer_id", F.row_number().over(first).alias("place"))
        .filter(F.col("place") == 1)
        .drop("place")
    )


def _with_next_order(touches: DataFrame, orders: DataFrame) -> DataFrame:
    """Touches that an order of the same customer follows, with the time of the next one as ``order_datetime``.

    Touches and orders form one timeline per customer and day, read backwards.
    Touches behind the last order of their day take the first order of the
    customer's next day with one. So a busy customer is spread over days, and no
    touch meets an order that is not its own.
    """
    # Touches without a customer or a time belong to no order.
    timeline = touches.filter(F.col("customer_id").isNotNull() & F.col("interaction_datetime").isNotNull()).select(
        "customer_id", F.col("interaction_datetime").alias("at"), F.lit(None).cast("timestamp_ntz").alias("order_at"),
        "campaign_id", "interaction_id",
    ).unionByName(
        orders.select("customer_id", F.col("order_datetime").alias("at"), F.col("order_datetime").alias("order_at")),
        allowMissingColumns=True,
    ).withColumn("day", F.to_date("at"))
    # An order counts for touches at the same instant, so it comes first when reading backwards.
    backwards = Window.partitionBy("customer_id", "day").orderBy(F.col("at").desc(), F.col("order_at").desc_nulls_last())
    same_day = timeline.withColumn(
        "next_at", F.last("order_at", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, 0))
    ).filter(F.col("interaction_id").isNotNull())
    later_days = Window.partitionBy("customer_id").orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    next_day = (
        timeline.groupBy("customer_id", "day")
        .agg(F.min("order_at").alias("first_at"))
        .select("customer_id", "day", F.last("first_at", ignorenulls=True).over(later_days).alias("later_at"))
        .filter(F.col("later_at").isNotNull())
    )
    return (
        same_day.join(next_day, ["customer_id", "day"], "left")
        .withColumn("order_datetime", F.coalesce("next_at", "later_at"))
        .filter(F.col("order_datetime").isNotNull())
        .select("customer_id", "order_datetime", "campaign_id", "interaction_id")
    )


def multi_touch_attribution(orders: DataFrame, interactions: DataFrame) -> DataFrame:
    """Orders and revenue credited to campaigns when all touches before an order share it equally.

    ``orders`` and ``interactions`` are the raw tables. A touch counts for the
    customer's next completed order, that at its own instant included; orders at
    one instant have the same touches. Orders without touches are credited to
    the NULL campaign, so the credits add up to all orders and their amounts.
    """
    completed = _completed_orders(orders)
    moments = completed.groupBy("customer_id", "order_datetime").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("amount")
    )
    touches = _with_next_order(interactions, completed)
    at_order = ["customer_id", "order_datetime"]
    per_campaign = touches.distinct().groupBy(*at_order, "campaign_id").agg(F.count(F.lit(1)).alias("touches"))
    share = F.col("touches") / F.sum("touches").over(Window.partitionBy(*at_order))
    credited = moments.join(per_campaign.withColumn("share", share), at_order, "left").withColumn(
        "share", F.coalesce("share", F.lit(1.0))
    )
    return credited.groupBy("campaign_id").agg(
        F.sum("orders").alias("cnt_order"),
        F.sum(F.col("orders") * F.col("share")).alias("credited_order"),
        F.sum(F.col("amount") * F.col("share")).alias("credited_revenue_thb"),
    )


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Of the customers who first bought in a month, how many buy in each later month.

    Every cohort has a row for each month up to the latest purchase of all,
    also where nobody bought. After the customers' months are counted, there are
    only as many rows as pairs of months.
    """
    bought = orders.filter((F.col("order_status") == "completed") & F.col("customer_id").isNotNull())
    months = bought.groupBy("customer_id").agg(F.collect_set(month_start(F.col("order_datetime"))).alias("months"))
    active = (
        months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
        .groupBy("cohort_month", "month")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    cohorts = active.groupBy("cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "customers"))).alias("by_month"), F.max("month").alias("latest")
    )
    latest = F.max("latest").over(Window.partitionBy())
    every_month = F.sequence(F.col("cohort_month"), F.col("latest"), F.expr("interval 1 month"))
    size = F.element_at("by_month", F.col("cohort_month"))
    return (
        cohorts.withColumn("latest", latest)
        .select("cohort_month", "by_month", F.posexplode(every_month).alias("month_offset", "month"))
        .select(
            "cohort_month", "month_offset", size.alias("cnt_cohort_customer"),
            F.coalesce(F.try_element_at("by_month", F.col("month")), F.lit(0)).cast("long").alias("cnt_active_customer"),
        )
        .withColumn("retention_ratio", F.col("cnt_active_customer") / F.col("cnt_cohort_customer"))
    )
