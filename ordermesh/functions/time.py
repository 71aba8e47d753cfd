"""Calendar and clock differences on zone-less timestamps.

Durations in the reports count *boundaries crossed*, not elapsed time: from
10:00:59 to 10:01:00 is one minute and one second. The expressions below are
built from the calendar date, hour, minute and second of each value, so they
never pass through the session time zone (a daylight-saving night cannot add
or remove an hour) and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def days_between(start: Column, end: Column) -> Column:
    """Midnights crossed from ``start`` to ``end`` (dates or timestamps), as a long."""
    return F.datediff(F.to_date(end), F.to_date(start)).cast("long")


def minutes_crossed(start: Column, end: Column) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``; NULL if either is NULL."""
    return (
        days_between(start, end) * F.lit(1440)
        + (F.hour(end) - F.hour(start)).cast("long") * F.lit(60)
        + (F.minute(end) - F.minute(start)).cast("long")
    )


def seconds_crossed(start: Column, end: Column) -> Column:
    """Second boundaries crossed from ``start`` to ``end``; NULL if either is NULL."""
    return minutes_crossed(start, end) * F.lit(60) + (F.second(end) - F.second(start)).cast("long")


def exact_seconds(start: Column, end: Column) -> Column:
    """Elapsed seconds from ``start`` to ``end``, fractions included, as a double."""
    fraction_end = F.date_part(F.lit("SECOND"), end).cast("double")
    fraction_start = F.date_part(F.lit("SECOND"), start).cast("double")
    return minutes_crossed(start, end).cast("double") * F.lit(60.0) + (fraction_end - fraction_start)


def month_start(value: Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(value), "month")
