"""Hand-worked cases on small rows built here.

All ids, names and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordermesh.functions import exact_seconds, left_join_nonnull, minutes_crossed, seconds_crossed
from ordermesh.operators import dimensions, facts, fleet, marketing, support
from ordermesh.sources import SOURCE_SCHEMAS, SourceSchemaError, validate_source

T = dt.datetime


def frame(spark, table, rows):
    """Rows given as dicts over a raw table's declared schema; missing columns NULL."""
    schema = SOURCE_SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_boundaries_are_counted_not_elapsed(spark):
    df = spark.createDataFrame(
        [(T(2024, 1, 1, 10, 0, 59), T(2024, 1, 1, 10, 1, 0)),
         (T(2024, 1, 1, 23, 59, 59, 999999), T(2024, 1, 2, 0, 0, 0)),
         (T(2024, 3, 1, 10, 0, 0, 250000), T(2024, 3, 1, 10, 0, 1, 0)),
         (None, T(2024, 1, 1))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    rows = df.select(
        minutes_crossed(F.col("a"), F.col("b")).alias("m"),
        seconds_crossed(F.col("a"), F.col("b")).alias("s"),
        exact_seconds(F.col("a"), F.col("b")).alias("e"),
    ).collect()
    assert [(r.m, r.s) for r in rows] == [(1, 1), (1, 1), (0, 1), (None, None)]
    assert rows[2].e == pytest.approx(0.75)
    assert rows[1].e == pytest.approx(1e-6)


def test_status_decoding(spark):
    customers = frame(spark, "customers_master", [
        {"customer_id": "C1", "status": "Active", "gender": "FEMALE"},
        {"customer_id": "C2", "status": " active", "gender": "M"},
        {"customer_id": "C3", "status": "INACTIVE", "gender": None},
    ])
    got = {r.customer_id: (r.is_active, r.gender) for r in dimensions.dim_customer(customers).collect()}
    assert got == {"C1": (True, 1), "C2": (None, None), "C3": (False, None)}
    drivers = frame(spark, "drivers_master", [
        {"driver_id": "D1", "active_status": "Active"},
        {"driver_id": "D2", "active_status": "active"},
        {"driver_id": "D3", "active_status": "inactive"},
    ])
    got = {r.driver_id: r.is_active for r in dimensions.dim_driver(drivers).collect()}
    assert got == {"D1": None, "D2": 1, "D3": 0}
    restaurants = frame(spark, "restaurants_master", [
        {"restaurant_id": "R1", "name": "KRUA  ", "active_status": "Active"},
        {"restaurant_id": "R2", "name": "X", "active_status": "closed"},
    ])
    got = {r.restaurant_id: (r.restaurant_name, r.is_active) for r in dimensions.dim_restaurant(restaurants).collect()}
    assert got == {"R1": ("KRUA  ", True), "R2": ("X", None)}


def test_campaign_duration(spark):
    campaigns = frame(spark, "campaign_master", [
        {"campaign_id": "K1", "start_date": dt.date(2024, 1, 1), "end_date": dt.date(2024, 1, 1)},
        {"campaign_id": "K2", "start_date": dt.date(2024, 1, 5), "end_date": dt.date(2024, 1, 1)},
        {"campaign_id": "K3", "start_date": dt.date(2024, 1, 5), "end_date": None},
    ])
    got = {r.campaign_id: r.campaign_duration_day for r in dimensions.dim_campaign(campaigns).collect()}
    assert got == {"K1": 0, "K2": -4, "K3": None}


def test_attribution_multiplies_and_null_status_is_not_net(spark):
    orders = frame(spark, "order_transactions", [
        {"order_id": "O1", "order_status": "completed", "order_datetime": T(2024, 1, 1), "total_amount": 100.0},
        {"order_id": "O2", "order_status": None, "order_datetime": T(2024, 1, 1), "total_amount": 50.0},
        {"order_id": "O3", "order_status": "Completed", "order_datetime": T(2024, 1, 1), "total_amount": 50.0},
    ])
    ix = facts.interactions(frame(spark, "campaign_interactions", [
        {"interaction_id": "I1", "campaign_id": "K1", "order_id": "O1", "event_type": "conversion"},
        {"interaction_id": "I2", "campaign_id": "K2", "order_id": "O1", "event_type": "conversion"},
        {"interaction_id": "I3", "campaign_id": "K3", "order_id": "O2", "event_type": "click"},
    ]))
    rows = facts.attributed_orders(orders, ix).collect()
    got = sorted((r.order_id, r.campaign_id, r.is_net_order) for r in rows)
    assert got == [("O1", "K1", True), ("O1", "K2", True), ("O2", None, False), ("O3", None, False)]


def test_milestones_keep_latest_and_exact_status(spark):
    logs = frame(spark, "order_status_logs", [
        {"order_id": "O1", "status": "accepted", "status_datetime": T(2024, 1, 1, 10, 1)},
        {"order_id": "O1", "status": "accepted", "status_datetime": T(2024, 1, 1, 10, 5)},
        {"order_id": "O1", "status": "PICKED_UP", "status_datetime": T(2024, 1, 1, 10, 9)},
        {"order_id": "O1", "status": "accepted", "status_datetime": None},
        {"order_id": "O2", "status": "completed", "status_datetime": T(2024, 1, 1, 11)},
    ])
    got = {r.order_id: r for r in facts.order_milestones(logs).collect()}
    assert got["O1"].order_accepted_datetime == T(2024, 1, 1, 10, 5)
    assert got["O1"].order_picked_up_datetime is None
    assert (got["O1"].is_net_order, got["O2"].is_net_order) == (0, 1)


def test_bonus_spread_over_deliveries(spark):
    logs = frame(spark, "driver_incentive_logs", [
        {"log_id": "L1", "bonus_amount": 100.0, "bonus_qualified": True, "actual_deliveries": 4},
        {"log_id": "L2", "bonus_amount": 100.0, "bonus_qualified": False, "actual_deliveries": 4},
        {"log_id": "L3", "bonus_amount": 100.0, "bonus_qualified": True, "actual_deliveries": 0},
        {"log_id": "L4", "bonus_amount": None, "bonus_qualified": True, "actual_deliveries": 2},
        {"log_id": "L5", "bonus_amount": 100.0, "bonus_qualified": None, "actual_deliveries": 2},
    ])
    got = {r.log_id: r.bonus_amount_per_order_thb for r in facts.driver_incentives(logs).collect()}
    assert got == {"L1": 25.0, "L2": 0.0, "L3": None, "L4": None, "L5": 0.0}


def _retarget_case(spark, anchor, later):
    campaigns = dimensions.dim_campaign(frame(spark, "campaign_master", [
        {"campaign_id": "K1", "campaign_type": "retargeting", "targeting_strategy": "broad"},
        {"campaign_id": "K2", "campaign_type": "retargeting", "targeting_strategy": "broad"},
    ]))
    orders = frame(spark, "order_transactions", [
        {"order_id": "O1", "customer_id": "C1", "order_status": "completed", "order_datetime": anchor, "total_amount": 10.0},
        {"order_id": "O2", "customer_id": "C1", "order_status": "completed", "order_datetime": later, "total_amount": 30.0},
    ])
    ix = facts.interactions(frame(spark, "campaign_interactions", [
        {"interaction_id": "I1", "campaign_id": "K1", "customer_id": "C1", "order_id": "O1", "event_type": "conversion"},
    ]))
    out = marketing.customer_retargeting(facts.attributed_orders(orders, ix), campaigns)
    return {r.campaign_id: r for r in out.collect()}


def test_retargeting_day_30_is_retained(spark):
    rows = _retarget_case(spark, T(2024, 1, 1, 0, 1), T(2024, 1, 31, 23, 59))
    k1 = rows["K1"]
    assert (k1.cnt_customers_targeted, k1.ratio_returned_customer, k1.ratio_retained_customer) == (1, 1.0, 1.0)
    assert (k1.total_spend_after_retarget_thb, k1.avg_time_gap_original_return_order_day) == (30.0, 30.0)
    empty = rows["K2"]
    assert (empty.cnt_customers_targeted, empty.ratio_returned_customer, empty.total_spend_after_retarget_thb) == (0, None, None)
    assert rows["all"].cnt_customers_targeted == 1


def test_retargeting_day_31_returns_without_retention(spark):
    k1 = _retarget_case(spark, T(2024, 1, 1, 23, 59), T(2024, 2, 1, 0, 1))["K1"]
    assert (k1.ratio_returned_customer, k1.ratio_retained_customer, k1.avg_time_gap_original_return_order_day) == (1.0, 0.0, 31.0)


def test_retargeting_same_instant_is_not_a_return(spark):
    k1 = _retarget_case(spark, T(2024, 1, 1, 12), T(2024, 1, 1, 12))["K1"]
    assert (k1.ratio_returned_customer, k1.total_spend_after_retarget_thb) == (0.0, None)


def test_complaint_histogram_and_ranking(spark):
    tickets = facts.tickets(frame(spark, "support_tickets", [
        {"ticket_id": "T1", "driver_id": "D1", "issue_type": "rider", "issue_sub_type": "rude", "status": "resolved"},
        {"ticket_id": "T2", "driver_id": "D1", "issue_type": "rider", "issue_sub_type": "late", "status": "resolved"},
        {"ticket_id": "T3", "driver_id": "D1", "issue_type": "rider", "issue_sub_type": None, "status": "resolved"},
        {"ticket_id": "T3", "driver_id": "D1", "issue_type": "rider", "issue_sub_type": None, "status": "resolved"},
        {"ticket_id": "T4", "driver_id": "D1", "issue_type": "rider", "issue_sub_type": "late", "status": "open"},
        {"ticket_id": "T5", "driver_id": "D2", "issue_type": "rider", "issue_sub_type": None, "status": "resolved"},
    ]))
    drivers = dimensions.dim_driver(frame(spark, "drivers_master", [
        {"driver_id": "D1"}, {"driver_id": "D2"}, {"driver_id": "D3"},
    ]))
    orders = frame(spark, "order_transactions", [
        {"order_id": f"O{i}", "driver_id": "D1", "order_status": "completed", "order_datetime": T(2024, 1, 1)} for i in range(10)
    ])
    no_ix = facts.interactions(frame(spark, "campaign_interactions", []))
    attributed = facts.attributed_orders(orders, no_ix)
    milestones = facts.order_milestones(frame(spark, "order_status_logs", []))
    profile = fleet.driver_profile(drivers, attributed, milestones, tickets)
    got = {r.driver_id: r for r in profile.collect()}
    assert [tuple(e) for e in got["D1"].feedback_driver] == [(None, 1), ("late", 1), ("rude", 1)]
    assert got["D3"].feedback_driver is None and got["D3"].cnt_assigned_order is None
    ranked = support.report_driver_complaints(profile).collect()
    assert [r.driver_id for r in ranked] == ["D1", "D2"]
    assert (ranked[0].total_complainted, ranked[0].ratio_complaint_total_assign_order, ranked[0].most_complated_sub_type) == (3, 10 / 3, "late")
    assert (ranked[1].most_complated_sub_type, ranked[1].ratio_complaint_total_assign_order) == (None, None)


def test_complaint_divisors_and_null_labels(spark):
    tickets = facts.tickets(frame(spark, "support_tickets", [
        {"ticket_id": "T1", "issue_type": "food", "issue_sub_type": "cold_food", "status": "resolved",
         "opened_datetime": T(2024, 1, 1, 10, 0, 59), "resolved_datetime": T(2024, 1, 1, 11, 0, 1)},
        {"ticket_id": "T2", "issue_type": "food", "issue_sub_type": "cold_food", "status": "escalated",
         "opened_datetime": T(2024, 1, 1, 12), "resolved_datetime": None},
        {"ticket_id": "T3", "issue_type": None, "issue_sub_type": None, "status": "open",
         "opened_datetime": T(2024, 1, 1, 13), "resolved_datetime": None},
    ]))
    daily = {(r.issue_type, r.issue_sub_type, r.cnt_opened_ticket): r for r in support.complaints_daily(tickets).collect()}
    food = daily[("food", "cold_food", 2)]
    assert (food.total_duration_resolve_min, food.avg_duration_resolve_min, food.cnt_unresolved_ticket) == (60, 30.0, 1)
    assert set(daily) == {("food", "cold_food", 2), ("all", "all", 3), ("all", "all", 1)}
    monthly = {(r.issue_type, r.issue_sub_type): r for r in support.report_complaints_monthly(support.complaints_daily(tickets)).collect()}
    assert monthly[("food", "cold_food")].avg_time_taken_to_resolve_min == 60.0
    assert monthly[("all", "all")].total_opened_ticket == 4
    resolution = support.report_resolution(tickets).collect()
    assert [(r.issue_type, r.avg_duration_resolve_min) for r in resolution] == [("food", 60.0)]


def test_left_join_nonnull_equals_plain_left_join(spark):
    left = spark.createDataFrame(
        [("a", 1), ("a", 2), (None, 3), (None, 4), ("b", 5), ("c", 6)], "k string, v int")
    right = spark.createDataFrame([("a", 10), ("a", 11), ("b", 12), (None, 13)], "k string, w int")
    plain = sorted(left.join(right, "k", "left").collect(), key=str)
    for split in (False, True):
        routed = left_join_nonnull(left, right, "k", split=split)
        assert sorted(routed.collect(), key=str) == plain
        assert routed.columns == ["k", "v", "w"]


def test_campaign_calendar(spark):
    campaigns = dimensions.dim_campaign(frame(spark, "campaign_master", [
        {"campaign_id": "K1", "start_date": dt.date(2024, 1, 1), "end_date": dt.date(2024, 1, 3)},
        {"campaign_id": "K2", "start_date": dt.date(2024, 2, 1), "end_date": None},
        {"campaign_id": "K3", "start_date": dt.date(2024, 3, 5), "end_date": dt.date(2024, 3, 1)},
    ]))
    ix = facts.interactions(frame(spark, "campaign_interactions", [
        {"interaction_id": "I1", "campaign_id": "K1", "customer_id": "C1", "event_type": "click",
         "interaction_datetime": T(2024, 1, 5, 9), "ad_cost": 2.0},
    ]))
    orders = frame(spark, "order_transactions", [])
    attributed = facts.attributed_orders(orders, ix)
    daily = marketing.campaign_daily(dimensions.dim_date(spark), campaigns, ix, attributed).collect()
    assert len(daily) == 366
    assert sum(r.campaign_id is None for r in daily) == 363
    assert all(r.cnt_interaction is None for r in daily)
    monthly = marketing.report_campaign_monthly(ix, attributed).collect()
    assert [(r.campaign_id, r.report_month, r.monthly_cnt_interaction) for r in monthly] == [("K1", dt.date(2024, 1, 1), 1)]


def test_source_validation_names_table_and_column(spark):
    df = spark.createDataFrame([("O1", "x")], "order_id string, status string")
    with pytest.raises(SourceSchemaError, match="order_status_logs: missing column status_datetime"):
        validate_source(df, "order_status_logs")
    df = spark.createDataFrame([("O1", "x", "2024-01-01")], "order_id string, status string, status_datetime string")
    with pytest.raises(SourceSchemaError, match="order_status_logs: column status_datetime is string"):
        validate_source(df, "order_status_logs")


def test_row_multiplication_in_unit_economics(spark):
    orders = frame(spark, "order_transactions", [
        {"order_id": "O1", "driver_id": "D1", "order_status": "completed", "order_datetime": T(2024, 1, 1, 12),
         "pickup_datetime": T(2024, 1, 1, 12, 10), "delivery_datetime": T(2024, 1, 1, 12, 40), "total_amount": 100.0,
         "delivery_zone": "metro"},
    ])
    ix = facts.interactions(frame(spark, "campaign_interactions", [
        {"interaction_id": "I1", "campaign_id": "K1", "order_id": "O1", "event_type": "conversion", "ad_cost": 1.0},
        {"interaction_id": "I2", "campaign_id": "K2", "order_id": "O1", "event_type": "conversion", "ad_cost": 2.0},
    ]))
    tickets = facts.tickets(frame(spark, "support_tickets", [
        {"ticket_id": "T1", "order_id": "O1", "compensation_amount": 0.0},
        {"ticket_id": "T2", "order_id": "O1", "compensation_amount": 5.0},
    ]))
    incentives = facts.driver_incentives(frame(spark, "driver_incentive_logs", []))
    attributed = facts.attributed_orders(orders, ix)
    assert attributed.count() == 2
    economics = fleet.order_economics(attributed, ix, incentives, tickets)
    assert economics.count() == 8
    assert economics.filter("is_compensation_order").count() == 8
    report = fleet.report_incentive_impact(economics, attributed).collect()
    assert [(r.incentive_program, r.revenue_thb, r.cnt_completed_order) for r in report] == [("No Incentive", 1600.0, 0)]


def test_heatmap_speed_and_incentive_acceptance(spark):
    orders = frame(spark, "order_transactions", [
        {"order_id": f"O{i}", "driver_id": "D1", "restaurant_id": "R1", "order_status": "completed",
         "order_datetime": T(2024, 1, 1, 12, i), "pickup_datetime": None if i == 3 else T(2024, 1, 1, 13),
         "delivery_datetime": T(2024, 1, 1, 14), "delivery_zone": "metro", "total_amount": 10.0,
         "delivery_distance_km": [3.0, 6.0, None, None][i]}
        for i in range(4)
    ])
    logs = frame(spark, "order_status_logs", [
        row for i in range(2) for row in (
            {"order_id": f"O{i}", "status": "created", "status_datetime": T(2024, 1, 1, 12, 0)},
            {"order_id": f"O{i}", "status": "completed", "status_datetime": T(2024, 1, 1, 12, 15)},
        )
    ])
    no_ix = facts.interactions(frame(spark, "campaign_interactions", []))
    attributed = facts.attributed_orders(orders.filter("order_id IN ('O0', 'O1')"), no_ix)
    restaurants = dimensions.dim_restaurant(frame(spark, "restaurants_master", [{"restaurant_id": "R1", "city": "Chiang Mai"}]))
    drivers = dimensions.dim_driver(frame(spark, "drivers_master", [{"driver_id": "D1", "region": "metro", "active_status": "active"}]))
    no_tickets = facts.tickets(frame(spark, "support_tickets", []))
    heat = fleet.zone_heatmap(attributed, facts.order_milestones(logs), restaurants, no_tickets, drivers).collect()
    for r in heat:
        assert r.avg_delivery_speed_kmh == pytest.approx(0.00125)
        assert r.avg_delivery_time_sec == 900.0
    assert {(r.city, r.cnt_driver_active) for r in heat} == {("all", 1), ("Chiang Mai", None)}

    incentives = facts.driver_incentives(frame(spark, "driver_incentive_logs", [
        {"log_id": "L1", "driver_id": "D1", "incentive_program": "rush", "bonus_amount": 40.0,
         "applied_date": dt.date(2024, 1, 1), "actual_deliveries": 4, "bonus_qualified": True, "region": "metro"},
    ]))
    all_orders = facts.attributed_orders(orders, no_ix)
    economics = fleet.order_economics(all_orders, no_ix, incentives, no_tickets)
    report = fleet.report_incentive_impact(economics, all_orders).collect()
    assert [(r.incentive_program, r.acceptance_ratio, r.cnt_completed_order, r.bonus_amount_paid_thb) for r in report] == [
        ("rush", 0.25, 4, 40.0)
    ]


def test_acquisition_grains_negative_retention_and_cohort(spark):
    campaigns = dimensions.dim_campaign(frame(spark, "campaign_master", [
        {"campaign_id": "K1", "campaign_type": "acquisition", "objective": "boost_new_customers", "channel": "tiktok"},
    ]))
    customers = dimensions.dim_customer(frame(spark, "customers_master", [{"customer_id": "C1"}, {"customer_id": "C2"}]))
    sessions = frame(spark, "app_sessions", [
        {"session_id": "S1", "customer_id": "C1", "session_start": T(2024, 1, 1, 8), "session_end": T(2024, 1, 1, 9)},
        {"session_id": "S2", "customer_id": "C1", "session_start": T(2024, 3, 1, 8), "session_end": T(2024, 3, 1, 9)},
    ])
    orders = frame(spark, "order_transactions", [
        {"order_id": "O1", "customer_id": "C1", "order_status": "completed", "order_datetime": T(2024, 2, 1, 12), "total_amount": 80.0},
        {"order_id": "O2", "customer_id": "C2", "order_status": "canceled", "order_datetime": T(2024, 2, 1, 12), "total_amount": 50.0},
        {"order_id": "O3", "customer_id": "C2", "order_status": "completed", "order_datetime": T(2024, 2, 2, 12), "total_amount": 50.0},
    ])
    ix = facts.interactions(frame(spark, "campaign_interactions", [
        {"interaction_id": "I0", "campaign_id": "K1", "customer_id": "C1", "event_type": "impression",
         "platform": "tiktok", "interaction_datetime": T(2024, 2, 1, 11, 59, 30), "ad_cost": 0.5},
        {"interaction_id": "I1", "campaign_id": "K1", "customer_id": "C1", "order_id": "O1", "event_type": "conversion",
         "platform": "google", "interaction_datetime": T(2024, 2, 1, 11, 59, 59), "ad_cost": 3.0},
        {"interaction_id": "I3", "campaign_id": "K1", "customer_id": "C2", "order_id": "O3", "event_type": "conversion",
         "platform": "google", "interaction_datetime": T(2024, 2, 2, 11), "ad_cost": 3.0},
    ]))
    attributed = facts.attributed_orders(orders, ix)
    profile = marketing.customer_profile(customers, sessions, attributed, ix)
    rows = marketing.customer_acquisition(profile, campaigns, ix).collect()
    assert len(rows) == 15
    assert {r.cnt_first_time_campaign_customer for r in rows} == {1}
    full = next(r for r in rows if r.campaign_id == "K1")
    assert (full.platform, full.total_ad_cost_thb) == ("tiktok", 0.5)
    assert (full.avg_customer_retention_day, full.avg_interaction_order_sec, full.avg_purchase_value_thb) == (-31.0, 30.0, 80.0)


def test_calendar_spans_both_bounds(spark):
    days = dimensions.dim_date(spark)
    assert days.count() == 22280
    first, last = days.agg(F.min("date_day"), F.max("date_day")).first()
    assert (first, last) == (dt.date(1990, 1, 1), dt.date(2050, 12, 31))
    row = days.filter(F.col("date_day") == dt.date(2024, 2, 29)).first()
    assert (row.day_of_week_iso, row.iso_week_start_date, row.month_end_date, row.quarter_of_year) == (
        4, dt.date(2024, 2, 26), dt.date(2024, 2, 29), 1
    )
    assert (row.prior_date_day, row.next_date_day, row.prior_year_date_day) == (
        dt.date(2024, 2, 28), dt.date(2024, 3, 1), dt.date(2023, 2, 28)
    )
