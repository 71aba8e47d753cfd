"""Reusable Column expressions and DataFrame helpers shared by the models."""

from .histograms import complaint_histogram, histogram_top_subtype, histogram_total
from .joins import left_join_nonnull
from .labels import ALL_LABEL, decode, decode_ignoring_case, label_all
from .time import days_between, exact_seconds, minutes_crossed, month_start, seconds_crossed

__all__ = [
    "ALL_LABEL",
    "complaint_histogram",
    "days_between",
    "decode",
    "decode_ignoring_case",
    "exact_seconds",
    "histogram_top_subtype",
    "histogram_total",
    "label_all",
    "left_join_nonnull",
    "minutes_crossed",
    "month_start",
    "seconds_crossed",
]
