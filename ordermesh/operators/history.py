"""History of a master table: every past state of a row, with the dates between which it was valid."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VALIDITY = ["valid_from", "valid_to", "is_current"]


def first_capture(capture: DataFrame, date: dt.date) -> DataFrame:
    """History that starts with the rows of ``capture`` as they stand on ``date``."""
    return capture.select(
        "*", F.lit(date).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("is_current")
    )


def apply_capture(history: DataFrame, capture: DataFrame, key: str, date: dt.date) -> DataFrame:
    """History after the master table was captured again on ``date``.

    ``capture`` has one row per ``key``. A new key starts a state. A key whose
    row differs from its current state in any column (NULL equals only NULL)
    ends that state and starts a new one on ``date``; if the current state began
    on that very date, the capture replaces it. Keys that are missing from the
    capture keep their state, and the same capture again changes nothing.
    """
    columns = capture.columns
    ended = history.filter(~F.col("is_current"))
    now = capture.select(F.col(key), F.struct(*columns).alias("new"))
    current = history.filter("is_current").select(F.col(key), F.struct(*columns).alias("old"), F.col("valid_from").alias("since"))
    both = current.join(now, key, "full_outer")
    same = reduce(lambda a, b: a & b, [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in columns])
    stays = F.col("new").isNull() | (F.col("old").isNotNull() & same)
    state = lambda row, since, until, is_current: F.struct(
        F.col(row).alias("row"), since.alias("valid_from"), until.cast("date").alias("valid_to"), F.lit(is_current).alias("is_current")
    )
    opened = state("new", F.lit(date), F.lit(None), True)
    states = (
        F.when(stays, F.array(state("old", F.col("since"), F.lit(None), True)))
        .when(F.col("old").isNull() | (F.col("since") == F.lit(date)), F.array(opened))
        .otherwise(F.array(state("old", F.col("since"), F.lit(date), False), opened))
    )
    after = both.select(F.explode(states).alias("s")).select("s.row.*", *[f"s.{name}" for name in VALIDITY])
    return ended.select(*columns, *VALIDITY).unionByName(after)
