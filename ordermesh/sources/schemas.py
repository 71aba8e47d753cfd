"""Declared schemas of the raw marketplace tables.

Every column is nullable; constraints are checked by ``operators.quality``.
Ids and labels are strings, dates are ``DATE``, times are zone-less
``TIMESTAMP_NTZ``, amounts, ratings and distances are ``DOUBLE``, counts and
years are ``INT`` and flags are ``BOOLEAN``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S = StringType()
LONG = LongType()
D = DateType()
TS = TimestampNTZType()
DBL = DoubleType()
INT = IntegerType()
BOOL = BooleanType()


def _struct(*cols: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


SOURCE_SCHEMAS: dict[str, StructType] = {
    "campaign_master": _struct(
        ("campaign_id", S), ("campaign_name", S), ("start_date", D), ("end_date", D),
        ("campaign_type", S), ("objective", S), ("channel", S), ("budget", DBL),
        ("cost_model", S), ("targeting_strategy", S), ("is_active", BOOL),
    ),
    "customers_master": _struct(
        ("customer_id", S), ("signup_date", D), ("customer_segment", S), ("status", S),
        ("referral_source", S), ("birth_year", INT), ("gender", S), ("preferred_device", S),
    ),
    "drivers_master": _struct(
        ("driver_id", S), ("join_date", D), ("vehicle_type", S), ("region", S),
        ("active_status", S), ("driver_rating", DBL), ("bonus_tier", S),
    ),
    "restaurants_master": _struct(
        ("restaurant_id", S), ("name", S), ("category", S), ("city", S),
        ("average_rating", DBL), ("active_status", S), ("prep_time_min", INT),
    ),
    "order_transactions": _struct(
        ("order_id", S), ("customer_id", S), ("restaurant_id", S), ("driver_id", S),
        ("order_datetime", TS), ("pickup_datetime", TS), ("delivery_datetime", TS),
        ("order_status", S), ("delivery_zone", S), ("total_amount", DBL),
        ("payment_method", S), ("is_late_delivery", BOOL), ("delivery_distance_km", DBL),
    ),
    "order_status_logs": _struct(
        ("order_id", S), ("status", S), ("status_datetime", TS),
    ),
    "campaign_interactions": _struct(
        ("interaction_id", S), ("campaign_id", S), ("customer_id", S), ("session_id", S),
        ("order_id", S), ("interaction_datetime", TS), ("event_type", S), ("platform", S),
        ("device_type", S), ("ad_cost", DBL), ("revenue", DBL), ("is_new_customer", BOOL),
    ),
    "app_sessions": _struct(
        ("session_id", S), ("customer_id", S), ("session_start", TS), ("session_end", TS),
    ),
    "driver_incentive_logs": _struct(
        ("log_id", S), ("driver_id", S), ("incentive_program", S), ("bonus_amount", DBL),
        ("applied_date", D), ("delivery_target", INT), ("actual_deliveries", INT),
        ("bonus_qualified", BOOL), ("region", S),
    ),
    "support_tickets": _struct(
        ("ticket_id", S), ("order_id", S), ("customer_id", S), ("driver_id", S),
        ("restaurant_id", S), ("issue_type", S), ("issue_sub_type", S), ("channel", S),
        ("opened_datetime", TS), ("resolved_datetime", TS), ("status", S),
        ("csat_score", INT), ("compensation_amount", DBL), ("resolved_by_agent_id", S),
    ),
    "rating_history": _struct(
        ("rating_id", LONG), ("driver_id", S), ("restaurant_id", S), ("rated_at", TS), ("rating", DBL),
    ),
}

# Read by reports alone; the full build neither ingests nor needs it.
REPORT_SOURCES: tuple[str, ...] = ("rating_history",)

# Declared as a source without a schema, so it is stored exactly as read.
UNVALIDATED_SOURCES: tuple[str, ...] = ("support_ticket_status_logs",)

ALL_SOURCES: tuple[str, ...] = tuple(x for x in SOURCE_SCHEMAS if x not in REPORT_SOURCES) + UNVALIDATED_SOURCES
