"""Customer service: complaint summaries, rankings, resolution and follow-up.

Resolution durations count minute boundaries crossed between opening and
resolution (see :mod:`ordermesh.functions.time`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import (
    complaint_histogram,
    histogram_top_subtype,
    histogram_total,
    label_all,
    minutes_crossed,
    month_start,
)

UNRESOLVED_STATUSES = ["unresolved", "escalated"]


def complaints_daily(tickets_df: DataFrame) -> DataFrame:
    """Ticket volume, resolution, resolution minutes and compensation per open day.

    Grouped by (day) and (day, type, subtype); a NULL type or subtype reads
    ``'all'`` like a subtotal, so a NULL-typed ticket adds a second ``'all'``
    row for its day. The average divides by opened tickets.
    """
    base = tickets_df.select(
        F.to_date("opened_datetime").alias("ticket_open_date"),
        "issue_type", "issue_sub_type", "ticket_id", "status",
        minutes_crossed(F.col("opened_datetime"), F.col("resolved_datetime")).alias("resolve_min"),
        "compensation_amount_thb",
    )
    grouped = base.groupingSets(
        [["ticket_open_date"], ["ticket_open_date", "issue_type", "issue_sub_type"]],
        "ticket_open_date", "issue_type", "issue_sub_type",
    ).agg(
        F.count_distinct("ticket_id").alias("cnt_opened_ticket"),
        F.count_distinct(F.when(F.col("status") == "resolved", F.col("ticket_id"))).alias("cnt_resolved_ticket"),
        F.count_distinct(F.when(F.col("status").isin(UNRESOLVED_STATUSES), F.col("ticket_id"))).alias("cnt_unresolved_ticket"),
        F.sum("resolve_min").alias("total_duration_resolve_min"),
        F.sum("compensation_amount_thb").alias("total_compensation_amount_thb"),
    )
    return grouped.select(
        "ticket_open_date", label_all("issue_type"), label_all("issue_sub_type"),
        "cnt_opened_ticket", "cnt_resolved_ticket", "cnt_unresolved_ticket",
        F.col("total_duration_resolve_min").cast("long").alias("total_duration_resolve_min"),
        F.try_divide(F.col("total_duration_resolve_min").cast("double"), F.col("cnt_opened_ticket").cast("double"))
        .alias("avg_duration_resolve_min"),
        "total_compensation_amount_thb",
    )


def report_complaints_monthly(daily: DataFrame) -> DataFrame:
    """Monthly roll-up of :func:`complaints_daily`, ``'all'`` rows included.

    The average divides summed minutes by summed *resolved* tickets.
    """
    grouped = daily.groupBy(
        month_start(F.col("ticket_open_date")).alias("report_month"), "issue_type", "issue_sub_type"
    ).agg(
        F.sum("cnt_opened_ticket").alias("total_opened_ticket"),
        F.sum("total_duration_resolve_min").alias("minutes"),
        F.sum("cnt_resolved_ticket").alias("resolved"),
        F.sum("cnt_unresolved_ticket").alias("total_unresolved_ticket"),
        F.sum("total_compensation_amount_thb").alias("total_compensation_amount_thb"),
    )
    return grouped.select(
        "report_month", "issue_type", "issue_sub_type",
        F.col("total_opened_ticket").cast("long").alias("total_opened_ticket"),
        F.try_divide(F.col("minutes").cast("double"), F.col("resolved").cast("double")).alias("avg_time_taken_to_resolve_min"),
        F.col("total_unresolved_ticket").cast("long").alias("total_unresolved_ticket"),
        "total_compensation_amount_thb",
    )


def report_resolution(tickets_df: DataFrame) -> DataFrame:
    """Mean resolution minutes and satisfaction of resolved tickets per type and subtype."""
    resolved = tickets_df.filter(F.col("status") == "resolved")
    return resolved.groupBy("issue_type", "issue_sub_type").agg(
        F.avg(minutes_crossed(F.col("opened_datetime"), F.col("resolved_datetime"))).alias("avg_duration_resolve_min"),
        F.avg("csat_score").alias("avg_csat_score"),
    )


def resolved_complaints(tickets_df: DataFrame, issue_type: str) -> DataFrame:
    """Resolved tickets of one issue type (exact match)."""
    return tickets_df.filter((F.col("status") == "resolved") & (F.col("issue_type") == issue_type))


def complaint_ranking(profile: DataFrame, entity: str, histogram: str, top_name: str, top_n: int | None = None) -> DataFrame:
    """Entities with a non-empty complaint histogram, most complaints first.

    ``ratio_complaint_total_assign_order`` is orders per complaint (not
    complaints per order), which is how the report defines it. Ties in the ranking go to the smaller id.
    ``top_n`` keeps only the first rows (a top-k sort, not a full one).
    """
    ranked = profile.filter(F.size(F.col(histogram)) > 0).select(
        entity, "cnt_assigned_order",
        histogram_total(F.col(histogram)).alias("total_complainted"),
        histogram_top_subtype(F.col(histogram)).alias(top_name),
    ).select(
        entity, "cnt_assigned_order", "total_complainted",
        F.try_divide(F.col("cnt_assigned_order").cast("double"), F.col("total_complainted").cast("double"))
        .alias("ratio_complaint_total_assign_order"),
        top_name,
    ).orderBy(F.col("total_complainted").desc(), F.col(entity).asc())
    return ranked.limit(top_n) if top_n is not None else ranked


def report_driver_complaints(driver_profile_df: DataFrame, top_n: int | None = None) -> DataFrame:
    """Drivers ranked by resolved rider complaints (all of them unless ``top_n``)."""
    return complaint_ranking(driver_profile_df, "driver_id", "feedback_driver", "most_complated_sub_type", top_n)


def report_restaurant_complaints(restaurant_profile_df: DataFrame, top_n: int | None = None) -> DataFrame:
    """Restaurants ranked by resolved food complaints (all of them unless ``top_n``)."""
    return complaint_ranking(restaurant_profile_df, "restaurant_id", "feedback_restaurant", "most_complained_sub_type", top_n)


def restaurant_profile(restaurants: DataFrame, attributed: DataFrame, tickets_df: DataFrame) -> DataFrame:
    """Per restaurant: order counts and the histogram of resolved food complaints."""
    per_order = attributed.filter(F.col("restaurant_id").isNotNull()).groupBy("restaurant_id", "order_id").agg(
        F.max("is_net_order").alias("any_net")
    )
    orders = per_order.groupBy("restaurant_id").agg(
        F.count("order_id").alias("cnt_assigned_order"),
        F.count_if("any_net").alias("cnt_completed_order"),
    )
    feedback = complaint_histogram(resolved_complaints(tickets_df, "food"), "restaurant_id", "feedback_restaurant")
    out = restaurants.join(orders, "restaurant_id", "left").join(feedback, "restaurant_id", "left")
    return out.select(
        "restaurant_id", "restaurant_name", "category", "city", "average_rating", "is_active",
        "prep_time_min", "cnt_assigned_order", "cnt_completed_order", "feedback_restaurant",
    )


def restaurant_compensation(tickets_df: DataFrame) -> DataFrame:
    """Complaint compensation per restaurant named on tickets."""
    per_ticket = tickets_df.filter(F.col("restaurant_id").isNotNull()).groupBy("restaurant_id", "ticket_id").agg(
        F.max(F.col("compensation_amount_thb") > 0).alias("compensated"),
        F.sum("compensation_amount_thb").alias("amount"),
    )
    per_restaurant = per_ticket.groupBy("restaurant_id").agg(
        F.count("ticket_id").alias("cnt_ticket"),
        F.count_if(F.col("compensated")).alias("cnt_compensated_ticket"),
        F.sum("amount").alias("amount"),
    )
    return per_restaurant.select(
        "restaurant_id", "cnt_ticket", "cnt_compensated_ticket",
        F.coalesce(F.col("amount"), F.lit(0.0)).alias("total_compensation_thb"),
    )


def _resolution_per(tickets_df: DataFrame, issue_type: str, entity: str) -> DataFrame:
    """Complaints of one type per entity: how many were resolved, in how long, and satisfaction."""
    own = tickets_df.filter((F.col("issue_type") == issue_type) & F.col(entity).isNotNull())
    resolved = F.col("status") == "resolved"
    return own.groupBy(entity).agg(
        F.count_distinct("ticket_id").alias("cnt_ticket"),
        F.count_distinct(F.when(resolved, F.col("ticket_id"))).alias("cnt_resolved"),
        F.avg(F.when(resolved, minutes_crossed(F.col("opened_datetime"), F.col("resolved_datetime")))).alias("avg_resolve_min"),
        F.avg(F.when(resolved, F.col("csat_score"))).alias("avg_csat_score"),
    )


def driver_complaint_resolution(tickets_df: DataFrame) -> DataFrame:
    """Per driver: rider complaints, how many were resolved, in how long, and satisfaction."""
    return _resolution_per(tickets_df, "rider", "driver_id")


def restaurant_complaint_resolution(tickets_df: DataFrame) -> DataFrame:
    """Per restaurant: food complaints, how many were resolved, in how long, and satisfaction."""
    return _resolution_per(tickets_df, "food", "restaurant_id")


def repeat_order_after_complaint(tickets_df: DataFrame, attributed: DataFrame) -> DataFrame:
    """Whether each complaining customer placed net orders after the first complaint.

    Orders are reduced to one row per (customer, order) with the largest
    amount before they meet the first-complaint times, so repeated export rows
    neither multiply the join nor the spend.
    """
    first = tickets_df.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("opened_datetime").alias("first_complaint_datetime")
    )
    net_orders = (
        attributed.filter(F.col("is_net_order") & F.col("customer_id").isNotNull())
        .join(first.select("customer_id"), "customer_id", "left_semi")
        .groupBy("customer_id", "order_id", "order_datetime")
        .agg(F.max("total_amount_thb").alias("amount"))
    )
    after = (
        net_orders.join(first, "customer_id")
        .filter(F.col("order_datetime") > F.col("first_complaint_datetime"))
        .groupBy("customer_id", "order_id")
        .agg(F.max("amount").alias("amount"))
        .groupBy("customer_id")
        .agg(F.count("order_id").alias("n"), F.sum("amount").alias("spend"))
    )
    out = first.join(after, "customer_id", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return out.select(
        "customer_id", "first_complaint_datetime",
        n.alias("net_orders_after"), (n > 0).alias("ordered_again"),
        F.coalesce(F.col("spend"), F.lit(0.0)).alias("spend_after_thb"),
    )
