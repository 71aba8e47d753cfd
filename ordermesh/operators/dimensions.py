"""Entity dimensions: campaigns, customers, drivers, restaurants and the calendar.

Each takes the raw master table and returns one row per input row (duplicates
kept), with statuses decoded to typed values. Nothing is trimmed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import days_between, decode, decode_ignoring_case

CAMPAIGN_ATTRIBUTES = [
    "campaign_id", "campaign_name", "start_date", "end_date", "campaign_type",
    "objective", "channel", "budget", "cost_model", "targeting_strategy",
]

# Decoded values of the free-text status and gender columns.
ACTIVE_STATUS_FLAGS = {"active": True, "inactive": False}
DRIVER_ACTIVE_CODES = {"active": 1, "inactive": 0}
GENDER_CODES = {"male": 0, "female": 1, "other": 2}


def dim_campaign(campaign_master: DataFrame) -> DataFrame:
    """Campaign attributes and run length; a one-day campaign lasts 0 days."""
    return campaign_master.select(
        "campaign_id", "campaign_name", "start_date", "end_date",
        days_between(F.col("start_date"), F.col("end_date")).alias("campaign_duration_day"),
        "campaign_type", "objective", "channel", "budget", "cost_model",
        "targeting_strategy", "is_active",
    )


def dim_customer(customers_master: DataFrame) -> DataFrame:
    """Customer profile; status and gender decoded ignoring case, untrimmed."""
    return customers_master.select(
        "customer_id", "signup_date", "customer_segment",
        decode_ignoring_case(F.col("status"), ACTIVE_STATUS_FLAGS, "boolean").alias("is_active"),
        "referral_source", "birth_year",
        decode_ignoring_case(F.col("gender"), GENDER_CODES, "int").alias("gender"),
        "preferred_device",
    )


def dim_driver(drivers_master: DataFrame) -> DataFrame:
    """Driver profile; ``is_active`` is 1/0 from an exact, case-sensitive match."""
    return drivers_master.select(
        "driver_id", "join_date", "vehicle_type", "region",
        decode(F.col("active_status"), DRIVER_ACTIVE_CODES, "int").alias("is_active"),
        "driver_rating", "bonus_tier",
    )


def dim_restaurant(restaurants_master: DataFrame) -> DataFrame:
    """Restaurant profile; ``name`` becomes ``restaurant_name``, status a boolean."""
    return restaurants_master.select(
        "restaurant_id", F.col("name").alias("restaurant_name"), "category", "city",
        "average_rating",
        decode_ignoring_case(F.col("active_status"), ACTIVE_STATUS_FLAGS, "boolean").alias("is_active"),
        "prep_time_min",
    )


CALENDAR_START = dt.date(1990, 1, 1)
CALENDAR_END = dt.date(2050, 12, 31)


def dim_date(
    spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """One row per calendar day from ``start`` to ``end``, both included.

    Generated with ``spark.range`` so the days are spread over partitions; the
    row count is the length of the span, independent of any data.
    """
    n_days = (end - start).days + 1
    day = F.date_add(F.lit(start), F.col("id").cast("int"))
    days = spark.range(0, n_days).select(day.alias("date_day"))
    d = F.col("date_day")
    week_start = F.date_sub(d, ((F.dayofweek(d) + 5) % 7))
    return days.select(
        d,
        F.date_sub(d, 1).alias("prior_date_day"),
        F.date_add(d, 1).alias("next_date_day"),
        F.add_months(d, -12).alias("prior_year_date_day"),
        F.dayofweek(d).alias("day_of_week"),
        ((F.dayofweek(d) + 5) % 7 + 1).alias("day_of_week_iso"),
        F.date_format(d, "EEEE").alias("day_of_week_name"),
        F.date_format(d, "EEE").alias("day_of_week_name_short"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        week_start.alias("iso_week_start_date"),
        F.date_add(week_start, 6).alias("iso_week_end_date"),
        F.weekofyear(d).alias("iso_week_of_year"),
        F.month(d).alias("month_of_year"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_name_short"),
        F.trunc(d, "month").alias("month_start_date"),
        F.last_day(d).alias("month_end_date"),
        F.quarter(d).alias("quarter_of_year"),
        F.trunc(d, "quarter").alias("quarter_start_date"),
        F.date_sub(F.add_months(F.trunc(d, "quarter"), 3), 1).alias("quarter_end_date"),
        F.year(d).alias("year_number"),
        F.trunc(d, "year").alias("year_start_date"),
        F.date_sub(F.add_months(F.trunc(d, "year"), 12), 1).alias("year_end_date"),
    )
