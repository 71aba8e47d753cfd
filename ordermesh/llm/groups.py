"""Connected groups of a graph whose links lie in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermesh.llm.shared import keep


def _toward_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node among them and itself.

    ``larger_only`` moves the neighbours above the node; otherwise the links of
    each node to smaller ones are moved, with the node itself.
    """
    if larger_only:
        around = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    else:
        around = links
    around = around.select(F.col("high").alias("node"), F.col("low").alias("other"))
    smallest = around.groupBy("node").agg(F.min("other").alias("least"))
    if larger_only:
        moved = (
            around.where("other > node")
            .join(smallest, "node")
            .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
        )
    else:
        moved = (
            around.join(smallest, "node")
            .where("other > least")
            .select(F.col("other").alias("high"), F.col("least").alias("low"))
            .unionByName(smallest.select(F.col("node").alias("high"), F.col("least").alias("low")))
        )
    return moved.where("high > low").distinct()


def connected_groups(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` has two long columns, ``low`` and ``high``, in any order; loops,
    repeats and nulls are ignored. Returns ``node`` and ``smallest``, one row
    for each node that has a link. Links are moved toward the smallest node of
    their neighbourhood, in turn above and below each node, until every group
    is a star; the number of turns grows with the logarithm of a group's size,
    and no node's neighbours are gathered in one row.
    """
    links = keep(
        links.where("low <> high")
        .select(F.least("low", "high").alias("low"), F.greatest("low", "high").alias("high"))
        .distinct()
    )
    state = None
    while True:
        mark = links.agg(
            F.count("*"), F.bit_xor(F.xxhash64("low", "high"))
        ).first()
        if tuple(mark) == state or mark[0] == 0:
            break
        state = tuple(mark)
        links = keep(_toward_smallest(_toward_smallest(links, True), False))
    return links.select(F.col("high").alias("node"), F.col("low").alias("smallest")).unionByName(
        links.select(F.col("low").alias("node"), F.col("low").alias("smallest")).distinct()
    )
