"""Hand-worked cases of the reports on punctuality, complaints, activity and reach.

All ids and times below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from ordermesh.operators import fleet, marketing, support

from .test_cases import frame


def day(number: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2024, 1, number, hour)


def test_an_order_late_in_one_row_is_late(spark):
    orders = [
        {"order_id": "O1", "restaurant_id": "R1", "delivery_zone": "east", "order_status": "completed", "is_late_delivery": late}
        for late in (False, True, None)
    ] + [
        {"order_id": "O2", "restaurant_id": "R1", "delivery_zone": "east", "order_status": "completed", "is_late_delivery": False},
        {"order_id": "O3", "restaurant_id": "R9", "order_status": "completed"},
        {"order_id": "O4", "restaurant_id": "R1", "delivery_zone": "east", "order_status": "failed", "is_late_delivery": True},
    ]
    result = fleet.zone_on_time_delivery(
        frame(spark, "order_transactions", orders),
        frame(spark, "restaurants_master", [{"restaurant_id": "R1", "city": "Bangkok"}]),
    )
    assert {tuple(row) for row in result.collect()} == {("east", "Bangkok", 2, 1, 1, 0.5), (None, None, 1, 0, 0, None)}


def test_only_food_complaints_count_for_restaurants(spark):
    tickets = spark.createDataFrame(
        [
            ("T1", "R1", "food", "resolved", day(1, 10), day(1, 11), 4),
            ("T2", "R1", "food", "open", day(1, 10), None, 1),
            ("T3", "R1", "Food", "resolved", day(1, 10), day(1, 11), 4),
            ("T4", None, "food", "resolved", day(1, 10), day(1, 11), 4),
        ],
        "ticket_id string, restaurant_id string, issue_type string, status string, opened_datetime timestamp_ntz, "
        "resolved_datetime timestamp_ntz, csat_score int",
    )
    assert [tuple(row) for row in support.restaurant_complaint_resolution(tickets).collect()] == [("R1", 2, 1, 60.0, 4.0)]


def test_active_days_end_with_the_latest_activity(spark):
    profile = spark.createDataFrame(
        [("C1", day(1), day(1), "A"), ("C2", day(2), day(2), "A"), ("C3", day(1), day(5), "A")],
        "customer_id string, first_order_datetime timestamp_ntz, first_campaign_datetime_converted timestamp_ntz, "
        "first_campaign_id_converted string",
    )
    sessions = frame(spark, "app_sessions", [{"session_id": "S1", "customer_id": "C1", "session_start": day(8)}])
    orders = frame(spark, "order_transactions", [{"order_id": "O1", "customer_id": "C1", "order_datetime": day(3)}])
    campaigns = frame(spark, "campaign_master", [{"campaign_id": "A", "channel": "email"}])
    result = marketing.acquired_customer_active_days(profile, campaigns, sessions, orders).collect()
    assert [tuple(row)[:3] + tuple(row)[4:] for row in result] == [("A", "email", 2, 7)]


def test_reach_counts_customers_who_bought_before_the_first_touch(spark):
    campaigns = [{"campaign_id": "A", "campaign_type": "retargeting"}, {"campaign_id": "B", "campaign_type": "retargeting"}]
    touches = [{"interaction_id": f"I{i}", "campaign_id": "A", "customer_id": c, "interaction_datetime": day(5)}
               for i, c in enumerate(["C1", "C1", "C2", "C3"])]
    orders = [("C1", 1), ("C1", 9), ("C2", 2), ("C3", 9)]
    bought = [{"order_id": f"O{i}", "customer_id": c, "order_status": "completed", "order_datetime": day(d)}
              for i, (c, d) in enumerate(orders)]
    result = marketing.retargeting_reach(
        frame(spark, "campaign_master", campaigns), frame(spark, "campaign_interactions", touches),
        frame(spark, "order_transactions", bought),
    )
    assert {tuple(row) for row in result.collect()} == {("A", None, 3, 2, 1, 0.5), ("B", None, 0, 0, 0, None)}
