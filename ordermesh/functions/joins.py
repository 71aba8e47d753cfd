"""Joins that keep NULL join keys from piling into one task.

In a left outer sort-merge join every row whose key is NULL hashes to the same
partition, although it can never match. When most rows carry a NULL key (ad
interactions without an order, orders without a driver) that one task would
receive most of the table. :func:`left_join_nonnull` offers two remedies:

* salting (the default) adds a salt to the join keys: zero on every right row
  and on left rows with complete keys, and a hash bucket of the row on left
  rows with a NULL key. Matching rows are unaffected, NULL-key rows still
  match nothing, and they spread over all shuffle partitions. The left side
  is scanned once.
* splitting sends NULL-key rows around the join entirely and unions them
  back. They are never shuffled for the join, at the price of a second scan
  of the left side's columns; worth it when most keys are NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_null_key_salt"
SALT_BUCKETS = 8192


def left_join_nonnull(
    left: DataFrame,
    right: DataFrame,
    on: list[str] | str,
    spread_by: list[str] | None = None,
    buckets: int = SALT_BUCKETS,
    split: bool = False,
) -> DataFrame:
    """``left.join(right, on, "left")`` without piling NULL-key rows into one task.

    ``on`` names equi-join columns present on both sides; ``spread_by`` names
    the left columns hashed to spread NULL-key rows (all columns by default).
    ``split`` routes NULL-key rows around the join instead of salting them.
    The result has the columns of the plain left join.
    """
    keys = [on] if isinstance(on, str) else list(on)
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    if split:
        right_only = [f for f in right.schema.fields if f.name not in keys]
        matched = left.filter(~any_null).join(right, keys, "left")
        bypass = left.filter(any_null).select(
            *[F.col(c) for c in left.columns],
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in right_only],
        )
        return matched.unionByName(bypass)
    spread = [F.col(c) for c in (spread_by or left.columns)]
    salted_left = left.withColumn(
        SALT, F.when(any_null, F.pmod(F.xxhash64(*spread), F.lit(buckets))).otherwise(F.lit(0)).cast("long")
    )
    # The right salt is always 0 but must not be foldable: a constant (also
    # ``x * 0`` or a NULL test on a non-nullable key) lets the optimizer turn
    # the salt comparison into a filter and drop it from the equi-join keys,
    # and NULL-key rows would pile into one task again. A bitwise AND with 0
    # stays an expression; a test checks the salt remains a join key.
    salted_right = right.withColumn(SALT, F.xxhash64(F.col(keys[0])).bitwiseAND(F.lit(0)))
    return salted_left.join(salted_right, keys + [SALT], "left").drop(SALT)
