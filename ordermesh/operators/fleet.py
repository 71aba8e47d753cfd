"""Fleet: driver profiles, zone heatmap, order unit economics and incentives.

Durations between delivery stages count second boundaries crossed; delivery
minutes count minute boundaries (see :mod:`ordermesh.functions.time`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import (
    complaint_histogram,
    exact_seconds,
    label_all,
    left_join_nonnull,
    minutes_crossed,
    seconds_crossed,
)
from .support import resolved_complaints

NO_INCENTIVE = "No Incentive"


def _with_milestones(attributed: DataFrame, milestones: DataFrame) -> DataFrame:
    return attributed.join(
        milestones.select(
            "order_id", "order_created_datetime", "order_accepted_datetime", "order_completed_datetime"
        ),
        "order_id",
        "left",
    )


def driver_profile(drivers: DataFrame, attributed: DataFrame, milestones: DataFrame, tickets_df: DataFrame) -> DataFrame:
    """Per driver: workload, response and delivery seconds, late orders, complaints.

    Orders are reduced per (driver, order) right after the milestone join,
    which is already partitioned by order, then per driver.
    """
    joined = _with_milestones(attributed.filter(F.col("driver_id").isNotNull()), milestones)
    resp = seconds_crossed(F.col("order_created_datetime"), F.col("order_accepted_datetime"))
    dur = seconds_crossed(F.col("order_created_datetime"), F.col("order_completed_datetime"))
    per_order = joined.groupBy("driver_id", "order_id").agg(
        F.max("is_net_order").alias("any_net"),
        F.max(F.coalesce(F.col("is_late_delivery"), F.lit(False))).alias("any_late"),
        F.sum(resp).alias("resp_sum"), F.count(resp).alias("resp_rows"),
        F.sum(dur).alias("dur_sum"), F.count(dur).alias("dur_rows"),
    )
    per_driver = per_order.groupBy("driver_id").agg(
        F.count("order_id").alias("cnt_assigned_order"),
        F.count_if("any_net").alias("cnt_completed_order"),
        F.try_divide(F.sum("resp_sum").cast("double"), F.sum("resp_rows").cast("double")).alias("avg_resp_accepted_order_sec"),
        F.try_divide(F.sum("dur_sum").cast("double"), F.sum("dur_rows").cast("double")).alias("avg_duration_create_complete_sec"),
        F.count_if("any_late").alias("cnt_late_delivery"),
    )
    feedback = complaint_histogram(resolved_complaints(tickets_df, "rider"), "driver_id", "feedback_driver")
    out = drivers.join(per_driver, "driver_id", "left").join(feedback, "driver_id", "left")
    return out.select(
        "driver_id", "join_date", "vehicle_type", "region", "is_active", "driver_rating", "bonus_tier",
        "cnt_assigned_order", "cnt_completed_order", "avg_resp_accepted_order_sec",
        "avg_duration_create_complete_sec", "cnt_late_delivery", "feedback_driver",
    )


def zone_heatmap(
    attributed: DataFrame, milestones: DataFrame, restaurants: DataFrame, tickets_df: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Demand, completion, timing, unaccepted orders, late complaints and supply.

    Measures are taken per (zone, city) and then summed over the sets (zone)
    and (zone, city); a NULL city reads ``'all'`` like the subtotal. Active
    drivers of the zone's region are attached to ``'all'`` rows only.
    """
    cities = restaurants.select("restaurant_id", "city")
    joined = _with_milestones(attributed, milestones).join(cities, "restaurant_id", "left")
    net = F.col("is_net_order")
    dur = seconds_crossed(F.col("order_created_datetime"), F.col("order_completed_datetime"))
    per_order = joined.groupBy("delivery_zone", "city", "order_id").agg(
        F.max(net).alias("any_net"),
        F.max(F.col("order_accepted_datetime").isNull()).alias("unaccepted"),
        F.sum(F.when(net, dur)).alias("dur"),
        F.sum(F.when(net, F.col("delivery_distance_km"))).alias("km"),
    )
    base = per_order.groupBy("delivery_zone", "city").agg(
        F.count("order_id").alias("requests"),
        F.count_if("any_net").alias("net"),
        F.sum("dur").alias("dur"),
        F.sum("km").alias("km"),
        F.count_if("unaccepted").alias("unaccepted"),
    )
    late_tickets = tickets_df.filter((F.col("issue_type") == "delivery") & (F.col("issue_sub_type") == "late"))
    placed = (
        late_tickets.select("ticket_id", "order_id")
        .join(attributed.select("order_id", "delivery_zone", "restaurant_id"), "order_id")
        .join(cities, "restaurant_id", "left")
    )
    late = placed.groupBy("delivery_zone", "city").agg(F.count_distinct("ticket_id").alias("late"))
    with_late = base.join(late, ["delivery_zone", "city"], "left")

    sets = with_late.groupingSets([["delivery_zone"], ["delivery_zone", "city"]], "delivery_zone", "city").agg(
        F.sum("requests").alias("requests"), F.sum("net").alias("net"), F.sum("dur").alias("dur"),
        F.sum("km").alias("km"), F.sum("unaccepted").alias("unaccepted"), F.sum("late").alias("late"),
    ).select("delivery_zone", label_all("city"), "requests", "net", "dur", "km", "unaccepted", "late")

    supply = drivers.groupBy(F.col("region").alias("supply_zone")).agg(
        F.count_distinct(F.when(F.col("is_active") == 1, F.col("driver_id"))).alias("cnt_driver_active")
    )
    out = sets.join(
        supply, (sets["delivery_zone"] == supply["supply_zone"]) & (sets["city"] == F.lit("all")), "left"
    )
    return out.select(
        "delivery_zone", "city",
        F.col("requests").cast("long").alias("cnt_delivery_request"),
        F.col("net").cast("long").alias("cnt_complete_order"),
        F.try_divide(F.col("net").cast("double"), F.col("requests").cast("double")).alias("completion_ratio"),
        F.try_divide(F.col("dur").cast("double"), F.col("net").cast("double")).alias("avg_delivery_time_sec"),
        F.col("unaccepted").cast("long").alias("cnt_delivery_cancel_unavailable_driver"),
        F.try_divide(F.col("km"), (F.col("net") * 3600).cast("double")).alias("avg_delivery_speed_kmh"),
        F.col("late").cast("long").alias("cnt_late_delivery"),
        "cnt_driver_active",
        F.try_divide(F.col("requests").cast("double"), F.col("cnt_driver_active").cast("double"))
        .alias("delivery_request_driver_active_ratio"),
    )


def _incentive_keys(incentives: DataFrame, *extra: str) -> DataFrame:
    """Incentive logs keyed like orders: driver, order date and zone."""
    return incentives.select(
        "driver_id",
        F.col("applied_date").alias("order_date"),
        F.col("region").alias("delivery_zone"),
        *extra,
    )


def order_economics(attributed: DataFrame, interactions_df: DataFrame, incentives: DataFrame, tickets_df: DataFrame) -> DataFrame:
    """Order-level revenue against ad, incentive and compensation cost.

    Every attributed row is matched to every interaction and ticket naming its
    order and every incentive log of its driver, day and zone; rows multiply
    by design, one per combination. Interactions and tickets without an order are
    dropped before their joins (they can match nothing), and orders without a
    driver or zone are salted so they spread over all tasks of the incentive
    join instead of landing in one.
    """
    ads = interactions_df.filter(F.col("order_id").isNotNull()).select("order_id", F.col("ad_cost_thb").alias("ad_cost"))
    comps = tickets_df.filter(F.col("order_id").isNotNull()).select("order_id", F.col("compensation_amount_thb").alias("compensation"))
    step = attributed.join(ads, "order_id", "left").join(comps, "order_id", "left")
    step = step.withColumn("order_date", F.to_date("order_datetime"))
    inc = _incentive_keys(incentives, "incentive_program", "bonus_amount_per_order_thb")
    joined = left_join_nonnull(step, inc, ["driver_id", "order_date", "delivery_zone"])
    ad_cost = F.coalesce(F.col("ad_cost"), F.lit(0.0))
    incentive_cost = F.coalesce(F.col("bonus_amount_per_order_thb"), F.lit(0.0))
    compensation_cost = F.coalesce(F.col("compensation"), F.lit(0.0))
    return joined.select(
        "order_id", "campaign_id", "driver_id", "incentive_program", "order_datetime", "order_status",
        "is_net_order",
        F.col("bonus_amount_per_order_thb").isNotNull().alias("is_incentive_order"),
        F.col("compensation").isNotNull().alias("is_compensation_order"),
        "delivery_zone", "payment_method", "total_amount_thb",
        F.col("total_amount_thb").alias("revenue_thb"),
        ad_cost.alias("ad_cost_thb"),
        incentive_cost.alias("incentive_cost_thb"),
        compensation_cost.alias("compensation_cost_thb"),
        (ad_cost + incentive_cost + compensation_cost).alias("cost_thb"),
    )


def report_incentive_impact(economics: DataFrame, attributed: DataFrame) -> DataFrame:
    """Per incentive program: completed incentive orders, minutes, pickup share, cost, revenue.

    By definition every economics row meets every attributed row of the same
    order, so counts and sums multiply. Both sides are first reduced per order (economics per
    order and program), and the join multiplies counts instead of rows.
    """
    label = F.coalesce(F.col("incentive_program"), F.lit(NO_INCENTIVE))
    completed_incentive = F.col("is_net_order") & F.col("is_incentive_order")
    per_program_order = economics.groupBy(label.alias("incentive_program"), "order_id").agg(
        F.count_if(completed_incentive).alias("ni_rows"),
        F.sum("incentive_cost_thb").alias("bonus"),
        F.sum("revenue_thb").alias("revenue"),
    )
    minutes = minutes_crossed(F.col("order_datetime"), F.col("delivery_datetime"))
    per_order = attributed.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("a_rows"),
        F.sum(minutes).alias("min_sum"),
        F.count(minutes).alias("min_rows"),
        F.max(F.col("pickup_datetime").isNull()).alias("unpicked"),
    )
    joined = per_program_order.join(per_order, "order_id", "left")
    a_rows = F.coalesce(F.col("a_rows"), F.lit(1))
    grouped = joined.groupBy("incentive_program").agg(
        F.count_if(F.col("ni_rows") > 0).alias("cnt_completed_order"),
        F.sum(F.col("ni_rows") * F.col("min_sum")).alias("min_total"),
        F.sum(F.col("ni_rows") * F.col("min_rows")).alias("min_count"),
        F.count_if(F.col("unpicked")).alias("unpicked"),
        F.count("order_id").alias("orders"),
        F.sum(F.col("bonus") * a_rows).alias("bonus_amount_paid_thb"),
        F.sum(F.col("revenue") * a_rows).alias("revenue_thb"),
    )
    return grouped.select(
        "incentive_program", "cnt_completed_order",
        F.try_divide(F.col("min_total").cast("double"), F.col("min_count").cast("double")).alias("avg_delivery_time_min"),
        F.try_divide(F.col("unpicked").cast("double"), F.col("orders").cast("double")).alias("acceptance_ratio"),
        "bonus_amount_paid_thb", "revenue_thb",
    )


def incentive_impact_baseline(attributed: DataFrame, incentives: DataFrame) -> DataFrame:
    """Orders, completions, minutes and pickup share per program, with a baseline.

    Orders without a matching incentive (or with a NULL program) form the
    ``'No Incentive'`` row; an order matching two programs counts in both.
    """
    orders = attributed.withColumn("order_date", F.to_date("order_datetime"))
    joined = left_join_nonnull(orders, _incentive_keys(incentives, "incentive_program"), ["driver_id", "order_date", "delivery_zone"])
    label = F.coalesce(F.col("incentive_program"), F.lit(NO_INCENTIVE)).alias("incentive_program")
    per_trip = joined.groupBy(label, "order_id", "order_datetime", "delivery_datetime").agg(
        F.max("is_net_order").alias("net"),
        F.max(F.col("pickup_datetime").isNotNull()).alias("picked"),
    )
    minutes = minutes_crossed(F.col("order_datetime"), F.col("delivery_datetime"))
    per_order = per_trip.groupBy("incentive_program", "order_id").agg(
        F.max("net").alias("net"),
        F.max("picked").alias("picked"),
        F.sum(F.when(F.col("net"), minutes)).alias("min_sum"),
        F.count(F.when(F.col("net"), minutes)).alias("min_rows"),
    )
    grouped = per_order.groupBy("incentive_program").agg(
        F.count("order_id").alias("cnt_order"),
        F.count_if("net").alias("cnt_completed_order"),
        F.sum("min_sum").alias("min_sum"),
        F.sum("min_rows").alias("min_rows"),
        F.count_if("picked").alias("picked"),
    )
    return grouped.select(
        "incentive_program", "cnt_order", "cnt_completed_order",
        F.try_divide(F.col("min_sum").cast("double"), F.col("min_rows").cast("double")).alias("avg_delivery_time_min"),
        F.try_divide(F.col("picked").cast("double"), F.col("cnt_order").cast("double")).alias("acceptance_ratio"),
    )


def _logs_once(incentives: DataFrame, key: str) -> DataFrame:
    """One row per (key, log_id); rows repeating a log id are copies."""
    return incentives.groupBy(key, "log_id").agg(
        F.max("driver_id").alias("log_driver"),
        F.max("incentive_program").alias("log_program"),
        F.max(F.coalesce(F.col("bonus_qualified"), F.lit(False))).alias("qualified"),
        F.max("bonus_amount_thb").alias("bonus"),
        F.min("applied_date").alias("applied_date"),
    )


def incentive_participation(incentives: DataFrame) -> DataFrame:
    """Drivers, logs, qualified logs and bonus paid per incentive program."""
    logs = _logs_once(incentives, "incentive_program")
    grouped = logs.groupBy("incentive_program").agg(
        F.count_distinct("log_driver").alias("cnt_driver"),
        F.count("log_id").alias("cnt_log"),
        F.count_if("qualified").alias("cnt_qualified_log"),
        F.sum(F.when(F.col("qualified"), F.col("bonus"))).alias("bonus"),
    )
    return grouped.select(
        "incentive_program", "cnt_driver", "cnt_log", "cnt_qualified_log",
        F.coalesce(F.col("bonus"), F.lit(0.0)).alias("total_bonus_paid_thb"),
        F.try_divide(F.col("cnt_qualified_log").cast("double"), F.col("cnt_log").cast("double")).alias("qualification_ratio"),
    )


def driver_bonus_paid(incentives: DataFrame) -> DataFrame:
    """Bonus paid to each driver across programs, with the span of applied dates."""
    logs = _logs_once(incentives.filter(F.col("driver_id").isNotNull()), "driver_id")
    grouped = logs.groupBy("driver_id").agg(
        F.count_distinct("log_program").alias("cnt_program"),
        F.count("log_id").alias("cnt_log"),
        F.count_if("qualified").alias("cnt_qualified_log"),
        F.sum(F.when(F.col("qualified"), F.col("bonus"))).alias("bonus"),
        F.min("applied_date").alias("first_applied_date"),
        F.max("applied_date").alias("last_applied_date"),
    )
    return grouped.select(
        "driver_id", "cnt_program", "cnt_log", "cnt_qualified_log",
        F.coalesce(F.col("bonus"), F.lit(0.0)).alias("total_bonus_paid_thb"),
        "first_applied_date", "last_applied_date",
    )


def _completed_trips(attributed: DataFrame, milestones: DataFrame) -> DataFrame:
    """Net attributed rows with created and completed times from the status log."""
    return attributed.filter(F.col("is_net_order")).join(
        milestones.select("order_id", "order_created_datetime", "order_completed_datetime").filter(
            F.col("order_created_datetime").isNotNull() & F.col("order_completed_datetime").isNotNull()
        ),
        "order_id",
    )


def zone_delivery_speed(attributed: DataFrame, milestones: DataFrame) -> DataFrame:
    """Kilometres over hours from creation to completion, per delivery zone."""
    trips = (
        _completed_trips(attributed.filter(F.col("delivery_distance_km").isNotNull()), milestones)
        .filter(F.col("order_completed_datetime") > F.col("order_created_datetime"))
        .select(
            "order_id", "delivery_zone", "delivery_distance_km",
            exact_seconds(F.col("order_created_datetime"), F.col("order_completed_datetime")).alias("seconds"),
        )
        .dropDuplicates(["order_id", "delivery_zone", "delivery_distance_km"])
    )
    grouped = trips.groupBy("delivery_zone").agg(
        F.count(F.lit(1)).alias("cnt_order"),
        F.sum("delivery_distance_km").alias("total_distance_km"),
        (F.sum("seconds") / 3600.0).alias("total_hours"),
    )
    return grouped.select(
        "delivery_zone", "cnt_order", "total_distance_km", "total_hours",
        F.try_divide(F.col("total_distance_km"), F.col("total_hours")).alias("avg_delivery_speed_kmh"),
    )


# Rank accuracy of the percentile sketch: rank error at most count / accuracy.
QUANTILE_ACCURACY = 10000


def delivery_time_quantiles_by_zone(attributed: DataFrame, milestones: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of creation-to-completion seconds per zone."""
    trips = (
        _completed_trips(attributed, milestones)
        .select(
            "order_id", "delivery_zone",
            exact_seconds(F.col("order_created_datetime"), F.col("order_completed_datetime")).alias("seconds"),
        )
        .dropDuplicates(["order_id", "delivery_zone"])
    )
    grouped = trips.groupBy("delivery_zone").agg(
        F.count(F.lit(1)).alias("cnt_order"),
        F.percentile_approx("seconds", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return grouped.select(
        "delivery_zone", "cnt_order",
        F.col("q")[0].alias("p50_sec"), F.col("q")[1].alias("p90_sec"), F.col("q")[2].alias("p99_sec"),
    )


def driver_performance_by_vehicle_region(profile: DataFrame) -> DataFrame:
    """Driver profile totals by vehicle type and region, with subtotals and a total."""
    grouped = profile.groupingSets(
        [["vehicle_type", "region"], ["vehicle_type"], ["region"], []], "vehicle_type", "region"
    ).agg(
        F.count_distinct("driver_id").alias("cnt_driver"),
        F.count_distinct(F.when(F.col("is_active") == 1, F.col("driver_id"))).alias("cnt_active_driver"),
        F.sum("cnt_assigned_order").alias("total_assigned_order"),
        F.sum("cnt_completed_order").alias("total_completed_order"),
        F.sum("cnt_late_delivery").alias("total_late_delivery"),
        F.avg("avg_resp_accepted_order_sec").alias("avg_resp_accepted_order_sec"),
        F.avg("driver_rating").alias("avg_driver_rating"),
    )
    return grouped.select(
        label_all("vehicle_type"), label_all("region"), "cnt_driver", "cnt_active_driver",
        F.col("total_assigned_order").cast("long").alias("total_assigned_order"),
        F.col("total_completed_order").cast("long").alias("total_completed_order"),
        F.col("total_late_delivery").cast("long").alias("total_late_delivery"),
        F.try_divide(F.col("total_completed_order").cast("double"), F.col("total_assigned_order").cast("double")).alias("completion_ratio"),
        "avg_resp_accepted_order_sec", "avg_driver_rating",
    )


def order_economics_per_order(
    order_transactions: DataFrame, interactions_df: DataFrame, incentives: DataFrame, tickets_df: DataFrame
) -> DataFrame:
    """Unit economics with exactly one row per order.

    The order's row is its most advanced export (non-``accepted`` snapshot,
    then latest delivery and pickup times). Each interaction, incentive log
    and ticket counts once: ad cost sums distinct interactions naming the
    order, incentive cost the per-order bonus of distinct logs of the order's
    driver, day and zone, compensation distinct tickets. The campaign is that
    of the earliest conversion. Margin is revenue minus all three costs.
    """
    final_row = order_transactions.groupBy("order_id").agg(
        F.max(F.struct(
            F.coalesce(F.col("order_status") != "accepted", F.lit(False)).alias("is_final"),
            F.col("delivery_datetime").alias("delivery_datetime"),
            F.col("pickup_datetime").alias("pickup_datetime"),
            F.col("order_datetime").alias("order_datetime"),
            F.col("order_status").alias("order_status"),
            F.col("total_amount").alias("total_amount"),
            F.col("customer_id").alias("customer_id"),
            F.col("driver_id").alias("driver_id"),
            F.col("delivery_zone").alias("delivery_zone"),
        )).alias("r")
    ).select("order_id", "r.*").drop("is_final")

    per_interaction = interactions_df.filter(F.col("order_id").isNotNull()).groupBy("order_id", "interaction_id").agg(
        F.max("ad_cost_thb").alias("ad_cost"),
        F.min(F.when(F.col("event_type") == "conversion",
                     F.struct(F.col("interaction_datetime").alias("t"), F.col("campaign_id").alias("c")))).alias("conv"),
    )
    ads = per_interaction.groupBy("order_id").agg(
        F.sum("ad_cost").alias("ad_cost"), F.min("conv").alias("conv"), F.count("conv").alias("cnt_conversion")
    )
    per_ticket = tickets_df.filter(F.col("order_id").isNotNull()).groupBy("order_id", "ticket_id").agg(
        F.max("compensation_amount_thb").alias("compensation")
    )
    comps = per_ticket.groupBy("order_id").agg(F.sum("compensation").alias("compensation"), F.count("ticket_id").alias("cnt_ticket"))

    logs = incentives.groupBy("log_id").agg(
        F.max("driver_id").alias("driver_id"), F.max("applied_date").alias("order_date"),
        F.max("region").alias("delivery_zone"), F.max("bonus_amount_per_order_thb").alias("bonus"),
    ).groupBy("driver_id", "order_date", "delivery_zone").agg(F.sum("bonus").alias("incentive"))

    orders = final_row.withColumn("order_date", F.to_date("order_datetime"))
    joined = left_join_nonnull(
        orders.join(ads, "order_id", "left").join(comps, "order_id", "left"),
        logs, ["driver_id", "order_date", "delivery_zone"],
    )
    ad_cost = F.coalesce(F.col("ad_cost"), F.lit(0.0))
    incentive = F.coalesce(F.col("incentive"), F.lit(0.0))
    compensation = F.coalesce(F.col("compensation"), F.lit(0.0))
    cost = ad_cost + incentive + compensation
    return joined.select(
        "order_id", "customer_id", "driver_id", F.col("conv.c").alias("campaign_id"),
        "order_datetime", "order_status",
        F.coalesce(F.col("order_status") == "completed", F.lit(False)).alias("is_net_order"),
        "delivery_zone",
        F.coalesce(F.col("cnt_conversion"), F.lit(0)).alias("cnt_conversion"),
        F.coalesce(F.col("cnt_ticket"), F.lit(0)).alias("cnt_ticket"),
        F.col("total_amount").alias("revenue_thb"),
        ad_cost.alias("ad_cost_thb"), incentive.alias("incentive_cost_thb"),
        compensation.alias("compensation_cost_thb"), cost.alias("cost_thb"),
        (F.col("total_amount") - cost).alias("margin_thb"),
    )


def driver_incentive_roi(attributed: DataFrame, incentives: DataFrame) -> DataFrame:
    """Extra completed orders bought by each incentive program, and their cost.

    A driver-day is a (driver, order date, zone) with orders. It belongs to
    every program whose log names that driver, day and region, or to
    ``'No Incentive'`` when none does. The baseline of a (zone, day) is the
    mean number of completed orders of its no-incentive driver-days. Per
    label: driver-days, completed orders, completed orders expected at the
    baseline (driver-days whose zone-day has no baseline are left out of the
    expectation and the extra), extra completed orders, bonus paid (qualified
    bonuses of the matched logs, each log once) and bonus per extra order
    (NULL unless the extra is positive).
    """
    days = (
        attributed.filter(F.col("driver_id").isNotNull() & F.col("delivery_zone").isNotNull())
        .withColumn("order_date", F.to_date("order_datetime"))
        .groupBy("driver_id", "order_date", "delivery_zone")
        .agg(F.count_distinct(F.when(F.col("is_net_order"), F.col("order_id"))).alias("completed"))
    )
    logs = _incentive_keys(incentives, "log_id", "incentive_program", "bonus_amount_thb", "bonus_qualified")
    labelled = days.join(logs, ["driver_id", "order_date", "delivery_zone"], "left").withColumn(
        "label", F.coalesce(F.col("incentive_program"), F.lit(NO_INCENTIVE))
    )
    baseline = (
        labelled.filter(F.col("log_id").isNull())
        .groupBy("delivery_zone", "order_date")
        .agg(F.avg("completed").alias("baseline"))
    )
    per_day = labelled.groupBy("label", "driver_id", "order_date", "delivery_zone").agg(
        F.max("completed").alias("completed")
    ).join(baseline, ["delivery_zone", "order_date"], "left")
    bonus = (
        labelled.filter(F.col("log_id").isNotNull())
        .groupBy("label", "log_id")
        .agg(F.max(F.when(F.col("bonus_qualified"), F.col("bonus_amount_thb"))).alias("bonus"))
        .groupBy("label")
        .agg(F.sum("bonus").alias("bonus_paid_thb"))
    )
    grouped = per_day.groupBy("label").agg(
        F.count(F.lit(1)).alias("cnt_driver_day"),
        F.sum("completed").alias("cnt_completed_order"),
        F.sum(F.when(F.col("baseline").isNotNull(), F.col("baseline"))).alias("expected_completed_order"),
        F.sum(F.when(F.col("baseline").isNotNull(), F.col("completed") - F.col("baseline"))).alias("extra_completed_order"),
    ).join(bonus, "label", "left")
    return grouped.select(
        F.col("label").alias("incentive_program"),
        "cnt_driver_day",
        F.col("cnt_completed_order").cast("long").alias("cnt_completed_order"),
        "expected_completed_order", "extra_completed_order", "bonus_paid_thb",
        F.when(F.col("extra_completed_order") > 0, F.col("bonus_paid_thb") / F.col("extra_completed_order"))
        .alias("bonus_per_extra_order_thb"),
    )


def zone_on_time_delivery(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Share of completed orders delivered on time, per delivery zone and restaurant city.

    An order that is late in any of its rows is late; one without a known flag
    counts as neither. Rows are first reduced to one per order and group, which
    spreads large zones over all tasks.
    """
    cities = restaurants.select("restaurant_id", "city")
    per_order = (
        orders.filter(F.col("order_status") == "completed")
        .join(cities, "restaurant_id", "left")
        .groupBy("delivery_zone", "city", "order_id")
        .agg(F.max("is_late_delivery").alias("late"))
    )
    on_time, late = F.count_if(~F.col("late")), F.count_if(F.col("late"))
    return per_order.groupBy("delivery_zone", "city").agg(
        F.count("*").alias("cnt_completed_order"),
        on_time.alias("cnt_on_time_order"),
        late.alias("cnt_late_order"),
        F.try_divide(on_time, on_time + late).alias("on_time_ratio"),
    )
