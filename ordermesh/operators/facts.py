"""Detail facts: interactions, attributed orders, milestones, incentives, tickets.

These are the cleaned detail views every summary reads. They keep repeated
rows as they arrive; the summaries decide how repeats count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Delivery stages pivoted from the status log, in lifecycle order.
ORDER_STAGES = ["created", "accepted", "picked_up", "completed", "failed", "canceled"]


def interactions(campaign_interactions: DataFrame) -> DataFrame:
    """Ad events with their calendar date and amounts named in baht."""
    return campaign_interactions.select(
        "interaction_id", "campaign_id", "customer_id", "session_id", "order_id",
        F.to_date("interaction_datetime").alias("interaction_date"),
        "interaction_datetime", "event_type", "platform", "device_type",
        F.col("ad_cost").alias("ad_cost_thb"),
        F.col("revenue").alias("revenue_thb"),
        "is_new_customer",
    )


def conversions(interactions_df: DataFrame) -> DataFrame:
    """Conversion events that name an order: ``(order_id, campaign_id)``."""
    return interactions_df.filter(
        (F.col("event_type") == "conversion") & F.col("order_id").isNotNull()
    ).select("order_id", "campaign_id")


def attributed_orders(order_transactions: DataFrame, interactions_df: DataFrame) -> DataFrame:
    """Every order row, once per conversion naming it (once if none).

    ``is_net_order`` is true only for status ``completed`` (exact match), so a
    NULL status is not net. Repeated export rows and several conversions of
    one order multiply rows; nothing is deduplicated. The conversion side is
    shuffled by ``order_id`` only, so adaptive execution can broadcast it when
    its measured size is small.
    """
    joined = order_transactions.join(conversions(interactions_df), "order_id", "left")
    return joined.select(
        "order_id", "customer_id", "restaurant_id", "driver_id", "campaign_id",
        "order_datetime", "pickup_datetime", "delivery_datetime", "order_status",
        F.coalesce(F.col("order_status") == "completed", F.lit(False)).alias("is_net_order"),
        "delivery_zone",
        F.col("total_amount").alias("total_amount_thb"),
        "payment_method", "is_late_delivery", "delivery_distance_km",
    )


def order_milestones(order_status_logs: DataFrame) -> DataFrame:
    """One row per logged order with the latest time of each delivery stage.

    Stages match case-sensitively. ``is_net_order`` is 1 when a completed time
    exists. A single hash aggregation with map-side combining; repeated log
    rows do not change a maximum.
    """
    stage_times = [
        F.max(F.when(F.col("status") == stage, F.col("status_datetime"))).alias(f"order_{stage}_datetime")
        for stage in ORDER_STAGES
    ]
    pivoted = order_status_logs.groupBy("order_id").agg(*stage_times)
    return pivoted.select(
        "order_id",
        F.when(F.col("order_completed_datetime").isNotNull(), 1).otherwise(0).alias("is_net_order"),
        *[f"order_{stage}_datetime" for stage in ORDER_STAGES],
    )


def driver_incentives(driver_incentive_logs: DataFrame) -> DataFrame:
    """Incentive logs with the qualified bonus spread over the day's deliveries.

    The per-order bonus is the bonus when qualified (else 0) divided by actual
    deliveries; zero or NULL deliveries give NULL rather than an error.
    """
    earned = F.when(F.col("bonus_qualified"), F.col("bonus_amount")).otherwise(F.lit(0.0))
    return driver_incentive_logs.select(
        "log_id", "driver_id", "incentive_program",
        F.col("bonus_amount").alias("bonus_amount_thb"),
        "applied_date", "delivery_target", "actual_deliveries", "bonus_qualified",
        F.try_divide(earned, F.col("actual_deliveries").cast("double")).alias("bonus_amount_per_order_thb"),
        "region",
    )


def tickets(support_tickets: DataFrame) -> DataFrame:
    """Support tickets with compensation named in baht."""
    return support_tickets.select(
        "ticket_id", "order_id", "customer_id", "driver_id", "restaurant_id",
        "issue_type", "issue_sub_type", "channel", "opened_datetime",
        "resolved_datetime", "status", "csat_score",
        F.col("compensation_amount").alias("compensation_amount_thb"),
        "resolved_by_agent_id",
    )
