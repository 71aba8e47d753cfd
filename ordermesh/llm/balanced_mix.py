"""Mixing sources to target weights by balanced sampling (the cube method)."""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermesh.llm.shared import WORD_PATTERN, keep

#: Documents that one flight balances at a time.
BLOCK = 1000
_NEAR = 1e-9


def fly(chances: np.ndarray, sizes: np.ndarray, seed: int = 0) -> np.ndarray:
    """Move inclusion chances to 0 or 1 while their sum and their sum of sizes stay.

    Three open documents leave one direction that changes neither total. They
    move along it, or against it, until one is decided, then the next one
    joins. The longer way is taken less often, which keeps each document's
    chance. At most two documents stay open.
    """
    random = np.random.default_rng(seed)
    chances = chances.copy()
    waiting = [i for i in range(len(chances)) if _NEAR < chances[i] < 1 - _NEAR][::-1]
    active: list[int] = []
    while True:
        while len(active) < 3 and waiting:
            active.append(waiting.pop())
        if len(active) < 3:
            return chances
        a, b, c = (float(sizes[i]) for i in active)
        step = (b - c, c - a, a - b)
        if not any(step):
            step = (1.0, -1.0, 0.0)
        ahead = min(((1 - chances[i]) / s if s > 0 else chances[i] / -s) for i, s in zip(active, step) if s)
        behind = min((chances[i] / s if s > 0 else (1 - chances[i]) / -s) for i, s in zip(active, step) if s)
        move = ahead if random.random() * (ahead + behind) < behind else -behind
        for i, s in zip(active, step):
            chances[i] = min(1.0, max(0.0, chances[i] + move * s))
        active = [i for i in active if _NEAR < chances[i] < 1 - _NEAR]


def land(chances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Decide the open documents so that the sum of sizes moves least."""
    open_ones = [i for i in range(len(chances)) if _NEAR < chances[i] < 1 - _NEAR]
    wanted = sum(chances[i] * sizes[i] for i in open_ones)
    taken = min(
        product((0, 1), repeat=len(open_ones)),
        key=lambda choice: abs(sum(x * sizes[i] for x, i in zip(choice, open_ones)) - wanted),
    )
    chances = chances.copy()
    chances[open_ones] = taken
    return np.round(chances)


def _flight(last: bool):
    def of_block(block: pd.DataFrame) -> pd.DataFrame:
        # Large documents are decided first, so that those left open are small.
        block = block.sort_values(["size", "order", "row_id"], ascending=[False, True, True], kind="stable")
        sizes = block["size"].to_numpy(float)
        chances = fly(block["chance"].to_numpy(float), sizes, abs(int(block["order"].min())))
        return block.assign(chance=land(chances, sizes) if last else chances).drop(columns="block")

    return of_block


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3) -> DataFrame:
    """Words that each source should give: ``source``, ``source_size``, ``target``.

    ``sizes`` has one row per ``source`` with its ``source_size``. Sources in
    code-point order, null last, take the weights in turn and share the sum of
    all sizes. No source gives more than ``most`` times its size; the rest is
    shared again by weight among the others.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(ordered) - 1) % len(weights)
    rows = sizes.withColumn("weight", F.element_at(F.lit([float(x) for x in weights]), turn + 1))
    # In order of size per weight, the sources that reach their limit come first.
    by_limit = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = by_limit.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    rows = rows.withColumn("level", left / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
    free = F.col("level") * F.col("weight") <= most * F.col("source_size")
    level = F.min(F.when(free, F.struct(F.col("source_size") / F.col("weight"), "level"))).over(everything)["level"]
    return rows.select(
        "source",
        "source_size",
        F.coalesce(F.least(most * F.col("source_size"), level * F.col("weight")), F.lit(0.0)).alias("target"),
    )


def mix(documents: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3) -> DataFrame:
    """How often the mix takes each document.

    Needs ``doc_id``, ``text`` and ``source``. Returns ``doc_id``, ``size`` (words), ``source_size``,
    ``target`` and ``times``. A document of a source that should give ``r``
    times its words is taken ``floor(r)`` times, and once more with the chance
    that remains. Those chances are decided by balanced sampling in blocks of
    each source, then among what the blocks leave open, until a few documents
    per source are left. The same documents give the same mix. Null texts have
    size 0; a null source is a source of its own.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    rows = keep(documents.select("doc_id", "source", size.alias("size")))
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    targets = source_targets(sources.select("source", "source_size"), weights, most)
    targets = keep(
        targets.withColumnRenamed("source", "its_source").join(
            sources.select("source", "documents"), F.col("its_source").eqNullSafe(F.col("source"))
        ).drop("source")
    )
    ratio = F.coalesce(F.round(F.try_divide("target", "source_size"), 9), F.lit(0.0))
    planned = (
        rows.join(targets, F.col("source").eqNullSafe(F.col("its_source")))
        .withColumn("whole", F.floor(ratio))
        .withColumn("chance", ratio - F.floor(ratio))
    )
    most_documents = targets.agg(F.max("documents")).first()[0] or 0
    # Ids travel as text, because pandas turns integers beside nulls into floats.
    schema = (
        "source string, row_id string, documents long, chance double, size long, source_size long, "
        "target double, whole long, order long"
    )
    open_rows = planned.select(
        "source", F.col("doc_id").cast("string").alias("row_id"), "documents", "chance", "size", "source_size",
        "target", "whole",
    )
    decided = []
    turn = 0
    while True:
        last = most_documents <= BLOCK
        blocks = F.ceil(F.col("documents") / BLOCK)
        dealt = open_rows.withColumn("order", F.xxhash64("row_id", F.lit(turn))).withColumn(
            "block", F.pmod("order", blocks)
        )
        flown = keep(
            dealt.groupBy("source", "block").applyInPandas(_flight(last), schema)
        )
        done = (F.col("chance") <= _NEAR) | (F.col("chance") >= 1 - _NEAR)
        decided.append(flown.where(done).withColumn("times", F.col("whole") + F.round("chance").cast("long")))
        if last:
            break
        # A block leaves two open documents at most.
        open_rows = flown.where(~done).withColumn("documents", 2 * blocks)
        most_documents = 2 * -(-most_documents // BLOCK)
        turn += 1
    result = decided[0]
    for more in decided[1:]:
        result = result.unionByName(more)
    row_id = F.col("row_id").cast(documents.schema["doc_id"].dataType)
    return result.select(row_id.alias("doc_id"), "size", "source_size", "target", "times")
