"""Links between near fingerprints that share a bucket."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermesh.llm.groups import connected_groups
from ordermesh.llm.shared import keep, possibly_in


def within_bits(bits: int) -> Callable[[Column, Column], Column]:
    """Test of two prints: whether at most so many bits differ."""
    return lambda left, right: F.bit_count(left.bitwiseXOR(right)) <= bits


def bucket_links(rows: DataFrame, near: Callable[[Column, Column], Column], more_ends: int = 0) -> DataFrame:
    """Links that connect all nodes that share a bucket and are near each other.

    ``rows`` has long columns ``key`` (the bucket) and ``node``, and any ``print``, each node once per
    bucket. Two nodes are near if ``near`` holds for their prints. Returns pairs whose connected groups equal those of all near pairs;
    pairs that are connected anyway may be missing.

    All members of a bucket are compared with its smallest and its largest node
    first, and with ``more_ends`` others, which help where members are near to some others only. Only members that this leaves outside the bucket's main group are
    then compared with the rest, so a large group of copies never meets itself.
    """
    # Most keys occur once: count bare keys first, so that few rows move whole.
    shared = keep(rows.groupBy("key").agg(F.count("*").alias("members")).where("members > 1").select("key"))
    rows = keep(possibly_in(rows, "key", shared))
    buckets = keep(
        rows.groupBy("key")
        .agg(
            F.min("node").alias("low"),
            F.max("node").alias("high"),
            F.count("*").alias("members"),
            F.min("print").alias("one_print"),  # of two members: the print of either
            F.max("print").alias("other_print"),
            *[F.min_by("node", F.xxhash64("node", F.lit(i))).alias(f"end_{i}") for i in range(more_ends)],
        )
        .where("low <> high")
        .where((F.col("members") > 2) | near(F.col("one_print"), F.col("other_print")))
    )
    all_ends = ["low", "high", *[f"end_{i}" for i in range(more_ends)]]
    crowded = buckets.where("members > 2").select("key", *all_ends, "members")
    members = keep(rows.join(crowded, "key"))
    first = buckets.where("members = 2").select("low", "high")
    for end in all_ends:
        ends = members.where(F.col("node") == F.col(end)).select("key", F.col("print").alias("end_print"))
        first = first.unionByName(
            members.join(ends, "key")
            .where(F.col("node") != F.col(end))
            .where(near(F.col("print"), F.col("end_print")))
            .select(F.least("node", end).alias("low"), F.greatest("node", end).alias("high"))
        )
    groups = keep(connected_groups(first.distinct()))
    # Of three members, each has met both others.
    labelled = keep(
        members.where("members > 3")
        .select("key", "print", F.col("node").alias("member"))
        .join(groups, F.col("member") == F.col("node"), "left")
        .select("key", "print", "member", F.coalesce("smallest", "member").alias("label"))
    )
    mixed = (
        labelled.groupBy("key", "label")
        .agg(F.count("*").alias("size"))
        .groupBy("key")
        .agg(F.max_by("label", F.struct("size", "label")).alias("main"), F.count("*").alias("labels"))
        .where("labels > 1")
        .select("key", "main")
    )
    held = labelled.join(mixed, "key")
    outside = held.where("label <> main").select(
        "key", F.col("member").alias("low"), F.col("print").alias("low_print"), F.col("label").alias("low_label")
    )
    rest = held.select("key", F.col("member").alias("high"), F.col("print").alias("high_print"), "label")
    late = (
        outside.join(rest, "key")
        .where("low_label <> label")
        .where(near(F.col("low_print"), F.col("high_print")))
        .select(F.least("low", "high").alias("low"), F.greatest("low", "high").alias("high"))
        .distinct()
    )
    return groups.select(F.col("smallest").alias("low"), F.col("node").alias("high")).unionByName(late)
