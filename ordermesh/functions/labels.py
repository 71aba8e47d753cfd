"""Labels for subtotal rows and decoding of free-text status values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ALL_LABEL = "all"


def label_all(column: str | Column, name: str | None = None) -> Column:
    """Key column that reads ``'all'`` where it is NULL.

    Used on grouping-set results, where a key outside the set is NULL. A key
    that is genuinely NULL reads ``'all'`` as well, as the reports require.
    """
    col = F.col(column) if isinstance(column, str) else column
    alias = name or (column if isinstance(column, str) else None)
    out = F.coalesce(col, F.lit(ALL_LABEL))
    return out.alias(alias) if alias else out


def decode(column: Column, mapping: dict[str, object], dtype: str | None = None) -> Column:
    """Exact lookup of ``column`` in ``mapping``; anything else is NULL."""
    expr = None
    for key, value in mapping.items():
        expr = (F if expr is None else expr).when(column == F.lit(key), F.lit(value))
    return expr.cast(dtype) if dtype else expr


def decode_ignoring_case(column: Column, mapping: dict[str, object], dtype: str | None = None) -> Column:
    """Lookup of ``lower(column)`` in ``mapping``; no trimming, anything else NULL."""
    return decode(F.lower(column), mapping, dtype)
