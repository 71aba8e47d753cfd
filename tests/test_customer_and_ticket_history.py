"""Hand-worked cases of attribution, retention, backlog, ratings and master history. All rows are made up."""

from __future__ import annotations

import datetime as dt

from ordermesh.operators import attribution, history, ratings, ticket_backlog
from tests.test_cases import frame

T, D = dt.datetime, dt.date


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def order(i, customer, at, amount, status="completed"):
    return {"order_id": i, "customer_id": customer, "order_datetime": at, "total_amount": amount, "order_status": status}


def touch(i, customer, campaign, at):
    return {"interaction_id": i, "customer_id": customer, "campaign_id": campaign, "interaction_datetime": at}


def test_touches_share_their_next_order(spark):
    noon = T(2024, 1, 5, 12)
    orders = frame(spark, "order_transactions", [
        order("O1", "C1", noon, 90.0), order("O1", "C1", noon, 90.0), order("O1", "C1", T(2024, 1, 4), 1.0),
        order("O2", "C1", noon, 30.0),  # at the same instant: the same touches
        order("O3", "C1", T(2024, 1, 9), 50.0), order("O4", "C2", noon, 7.0),
        order("O5", "C3", noon, 99.0, "failed"), order("O6", None, noon, 99.0),
    ])
    touches = frame(spark, "campaign_interactions", [
        touch("I1", "C1", "A", T(2024, 1, 1)), touch("I1", "C1", "A", T(2024, 1, 1)), touch("I2", "C1", "A", noon),
        touch("I3", "C1", "B", T(2024, 1, 5, 11)), touch("I4", "C1", "B", T(2024, 1, 5, 12, 0, 1)),
        touch("I5", "C1", "A", T(2024, 1, 10)), touch("I6", "C3", "A", T(2024, 1, 1)),
    ])
    got = {r.campaign_id: r for r in attribution.multi_touch_attribution(orders, touches).collect()}
    assert {c: r.cnt_order for c, r in got.items()} == {"A": 2, "B": 3, None: 1}
    assert abs(got["A"].credited_order - 4 / 3) < 1e-9 and abs(got["A"].credited_revenue_thb - 80) < 1e-9
    assert abs(got["B"].credited_revenue_thb - (40 + 50)) < 1e-9 and got[None].credited_revenue_thb == 7
    assert abs(sum(r.credited_order for r in got.values()) - 4) < 1e-9


def test_attribution_of_differing_and_incomplete_rows(spark):
    noon, next_day = T(2024, 1, 5, 12), T(2024, 1, 6)
    orders = frame(spark, "order_transactions", [
        # Of differing rows the latest counts, then the dearest, then the first customer; missing values come last.
        order("O1", "C2", noon, 10.0), order("O1", "C1", noon, 10.0), order("O1", "C1", noon, None), order("O1", "C3", None, 99.0),
        order("O2", "C4", noon, None), order("O3", "C5", None, 5.0),
    ])
    touches = frame(spark, "campaign_interactions", [
        touch("I1", "C1", "A", T(2024, 1, 1)), touch("I1", "C1", "A", T(2024, 1, 3)),  # one id at two times counts once
        touch("I2", "C1", None, noon), touch("I3", "C1", "B", next_day), touch("I4", "C2", "B", T(2024, 1, 1)),
        touch("I5", None, "B", T(2024, 1, 1)), touch("I6", "C1", "B", None), touch(None, "C1", "B", T(2024, 1, 1)),
        touch("I7", "C4", "C", T(2024, 1, 5, 11)), touch("I8", "C5", "C", T(2024, 1, 1)),
    ])
    assert rows(attribution.multi_touch_attribution(orders, touches)) == sorted(
        [("A", 1, 0.5, 5.0), ("C", 1, 1.0, None), (None, 2, 1.5, 10.0)], key=repr
    )
    assert rows(attribution.multi_touch_attribution(orders.limit(0), touches)) == []


def test_retention_covers_months_without_buyers(spark):
    orders = frame(spark, "order_transactions", [
        order("O1", "C1", T(2024, 1, 31), 1.0), order("O2", "C2", T(2024, 1, 1), 1.0), order("O2", "C2", T(2024, 1, 1), 1.0),
        order("O3", "C1", T(2024, 4, 1), 1.0), order("O4", "C3", T(2024, 3, 2), 1.0), order("O5", "C4", T(2024, 6, 1), 1.0, "failed"),
    ])
    assert rows(attribution.customer_cohort_retention(orders)) == [
        (D(2024, 1, 1), 0, 2, 2, 1.0), (D(2024, 1, 1), 1, 2, 0, 0.0), (D(2024, 1, 1), 2, 2, 0, 0.0), (D(2024, 1, 1), 3, 2, 1, 0.5),
        (D(2024, 3, 1), 0, 1, 1, 1.0), (D(2024, 3, 1), 1, 1, 0, 0.0),
    ]
    assert rows(attribution.customer_cohort_retention(orders.limit(0))) == []


def test_backlog_keeps_the_last_status_of_each_day(spark):
    at = T(2024, 1, 1, 9)
    logs = [
        ("T1", "open", at), ("T1", "in_progress", at), ("T1", "in_progress", at), ("T1", "resolved", T(2024, 1, 3)),
        ("T2", "unresolved", at), ("T2", "escalated", at), ("T2", "open", at), ("T2", "unresolved", T(2024, 1, 4, 1)),
    ]
    found = ticket_backlog.ticket_status_daily(spark.createDataFrame(logs, "ticket_id string, status string, status_datetime timestamp_ntz"))
    day = lambda n: D(2024, 1, n)
    assert rows(found) == sorted([
        (day(1), "in_progress", 1, 1), (day(2), "in_progress", 1, 0), (day(3), "resolved", 1, 1), (day(4), "resolved", 1, 0),
        (day(1), "unresolved", 1, 1), *[(day(n), "unresolved", 1, 0) for n in (2, 3, 4)],
    ], key=repr)


def test_ratings_around_complaints_and_incentives(spark):
    given = [(1, "D1", None, T(2024, 1, 1), 5.0), (1, "D1", None, T(2024, 1, 1), 5.0), (2, "D1", None, T(2024, 1, 2), 3.0),
             (3, "D1", None, T(2024, 1, 3), 1.0), (4, None, "R1", T(2024, 1, 3), 4.0), (5, "D2", None, T(2024, 1, 3), 2.0), (6, "D1", None, at := T(2024, 1, 3), None)]
    rated = frame(spark, "rating_history", [dict(zip(("rating_id", "driver_id", "restaurant_id", "rated_at", "rating"), r)) for r in given])
    tickets = frame(spark, "support_tickets", [
        {"ticket_id": "T1", "driver_id": "D1", "issue_type": "rider", "opened_datetime": T(2024, 1, 2)},
        {"ticket_id": "T2", "driver_id": "D2", "restaurant_id": "R2", "issue_type": "food", "opened_datetime": at},
    ])
    drivers = frame(spark, "drivers_master", [{"driver_id": "D1", "driver_rating": 4.5}])
    found = ratings.rating_change_after_complaint(rated, tickets, drivers, frame(spark, "restaurants_master", []))
    assert rows(found) == [
        ("driver", "D1", T(2024, 1, 2), 1, 1, 5.0, 2, 2.0, -3.0, 4.5), ("restaurant", "R2", at, 1, 0, None, 0, None, None, None),
    ]
    logs = frame(spark, "driver_incentive_logs", [
        {"log_id": "L1", "driver_id": "D1", "incentive_program": "rain", "applied_date": D(2024, 1, 1)},
        {"log_id": "L2", "driver_id": "D1", "incentive_program": None, "applied_date": D(2024, 1, 1)},
        {"log_id": "L3", "driver_id": "D2", "incentive_program": "rain", "applied_date": D(2024, 1, 3)},
    ])
    assert rows(ratings.incentive_driver_feedback(logs, rated)) == [("rain", 1, 1, 5.0, 2.0), (None, 1, 1, 5.0, 2.0)]


def test_history_ends_changed_states_only(spark):
    schema = "id string, grade string"
    capture = lambda *states: spark.createDataFrame(list(states), schema)
    first = history.first_capture(capture(("a", "x"), ("b", None), ("c", "x")), D(2024, 1, 1))
    later = capture(("a", "X"), ("b", None), ("d", "x"))
    once = history.apply_capture(first, later, "id", D(2024, 2, 1))
    wanted = [
        ("a", "X", D(2024, 2, 1), None, True), ("a", "x", D(2024, 1, 1), D(2024, 2, 1), False),
        ("b", None, D(2024, 1, 1), None, True), ("c", "x", D(2024, 1, 1), None, True), ("d", "x", D(2024, 2, 1), None, True),
    ]
    assert rows(once) == sorted(wanted, key=repr)
    assert rows(history.apply_capture(once, later, "id", D(2024, 2, 1))) == rows(once)
    assert rows(history.apply_capture(once, later, "id", D(2024, 3, 1))) == rows(once)
    again = history.apply_capture(once, capture(("a", "y")), "id", D(2024, 2, 1))
    assert ("a", "y", D(2024, 2, 1), None, True) in rows(again) and len(rows(again)) == len(wanted)
