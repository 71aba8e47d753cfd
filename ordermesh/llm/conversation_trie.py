"""Trie of conversations: one node for each different beginning, with totals of every subtree.

Subtree totals come from parallel tree contraction. In each turn of joins all
leaves are raked: they give their totals to their parents. Then chains of
nodes with a single child are compressed: every other node leaves the chain.
When only the root is left, the nodes that left chains return in reverse order
and take the total of the child they had. The number of turns grows with the
logarithm of the depth, however long a conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermesh.llm.shared import WORD_PATTERN, keep

#: Conversations whose ids are joined before they go to one digest.
_IDS_TOGETHER = 4096
#: Nodes whose children are more than all nodes by this number; there are no more of them than that.
_MOST_HUBS = 1000
_ROOT = "0.0"
_MARKS = ("mark_a", "mark_b")


def turn_marks(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, two hashes of role and text, and the number of words.

    Null roles and texts count as empty; rows without a conversation are left out.
    """
    said = [F.coalesce(name, F.lit("")) for name in ("role", "text")]
    words = F.regexp_count(said[1], F.lit(WORD_PATTERN)).cast("long")
    marks = [F.xxhash64(F.lit(i), *said).alias(name) for i, name in enumerate(_MARKS)]
    return conversations.where("conv_id is not null").select("conv_id", "turn", *marks, words.alias("words"))


def running(rows: DataFrame, order: list[str], marks: tuple[str, ...] = ()) -> DataFrame:
    """Number the rows of each conversation from 0 as ``place``, and combine their ``marks`` up to each row (XOR).

    Rows are sorted over all tasks, so a very long conversation is spread over
    several parts; what stands before each part is added afterwards.
    """
    parts = keep(rows.repartitionByRange("conv_id", *order).withColumn("_part", F.spark_partition_id()))
    sizes = parts.groupBy("conv_id", "_part").agg(
        F.count("*").alias("_rows"), *[F.bit_xor(name).alias(f"_{name}") for name in marks]
    )
    earlier = Window.partitionBy("conv_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # A border between parts cuts one conversation at most, so this table has no more rows than there are parts.
    before = sizes.select(
        "conv_id", "_part", F.sum("_rows").over(earlier).alias("_rows"),
        *[F.bit_xor(f"_{name}").over(earlier).alias(f"_{name}") for name in marks],
    ).where("_rows > 0")
    within = Window.partitionBy("conv_id", "_part").orderBy(*order)
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = parts.select(
        "*", (F.row_number().over(within) - 1).alias("_at"), *[F.bit_xor(name).over(so_far).alias(f"_to_{name}") for name in marks]
    ).join(F.broadcast(before), ["conv_id", "_part"], "left")
    none = F.lit(0).cast("long")
    return found.select(
        *[name for name in rows.columns if name not in (*marks, "place")],
        (F.col("_at") + F.coalesce("_rows", none)).alias("place"),
        *[F.col(f"_to_{name}").bitwiseXOR(F.coalesce(f"_{name}", none)).alias(f"to_{name}") for name in marks],
        *marks,
    )


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """Marks of all turns with their ``place`` in the conversation: by ``turn``, null first, then by their marks."""
    return running(turn_marks(conversations), ["turn", *_MARKS]).drop("turn")


def _digest_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 over the joined ids of each node; rows come sorted by node and block."""
    node, digest = None, None
    for batch in batches:
        done = []
        for name, ids in zip(batch["node"], batch["ids"]):
            if name == node:
                digest.update(b"," + ids.encode())
            else:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = name, hashlib.sha256(ids.encode())
        yield pd.DataFrame(done, columns=["node", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])


def _ends(turns: DataFrame, members: DataFrame) -> DataFrame:
    """Digest of the conversations that end at each ``node``."""
    last = turns.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    ends = members.join(last, "conv_id", "left").select("conv_id", F.coalesce("node", F.lit(_ROOT)).alias("node"))
    # Short lists are joined in many tasks; a node where very many end reads those lists one after the other.
    together = ends.groupBy("node", F.expr(f"conv_id div {_IDS_TOGETHER}").alias("block")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )
    in_order = together.repartition("node").sortWithinPartitions("node", "block")
    return in_order.select("node", "ids").mapInPandas(_digest_ids, "node string, ends_sha256 string")


def subtree_sums(nodes: DataFrame, values: list[str]) -> DataFrame:
    """Sum of each of ``values`` over the subtree of every node, by tree contraction.

    ``nodes`` has ``node``, ``up`` (its parent; null for a root), ``depth``,
    ``children`` (their number) and the long ``values``. Returns ``node`` and the sums.
    """
    none = F.lit(0).cast("long")
    bits = (nodes.agg(F.max("depth")).first()[0] or 1).bit_length()
    # What a node gives its parent includes the nodes that left the chain between them: ``above``.
    above = [f"above_{name}" for name in values]
    columns = ["node", "up", "depth", "children", *values, *above]
    left, raked, returning = nodes.select("*", *[none.alias(name) for name in above]), [], []
    while not left.isEmpty():
        leaves = left.where("children = 0")
        raked.append(leaves.select("node", *values))
        gained = leaves.groupBy(F.col("up").alias("node")).agg(
            F.count("*").alias("_lost"), *[F.sum(F.col(x) + F.col(y)).alias(f"_{x}") for x, y in zip(values, above)]
        )
        inner = keep(
            left.where("children > 0").join(gained, "node", "left").select(
                "node", "up", "depth", (F.col("children") - F.coalesce("_lost", none)).alias("children"),
                *[(F.col(name) + F.coalesce(f"_{name}", none)).alias(name) for name in values], *above,
            )
        )
        # The depths of two neighbours differ in some bit, so each bit in turn lets one of them leave its chain.
        bit = F.shiftright("depth", len(raked) % bits).bitwiseAND(F.lit(1)) == 1
        single = inner.where((F.col("children") == 1) & F.col("up").isNotNull() & bit)
        leaving = keep(single.join(single.select(F.col("node").alias("up")), "up", "left_anti"))
        bridges = leaving.select(
            F.col("node").alias("gone"), F.col("up").alias("over"), *[F.col(name).alias(f"_{name}") for name in (*values, *above)]
        )
        bridged = keep(
            inner.join(leaving, "node", "left_anti").join(bridges, F.col("up") == F.col("gone"), "left").select(
                "node", F.coalesce("over", "up").alias("up"), "depth", "children", *values,
                *[(F.col(y) + F.coalesce(F.col(f"_{x}") + F.col(f"_{y}"), none)).alias(y) for x, y in zip(values, above)],
                "gone", *[(F.col(y) + F.col(f"_{x}")).alias(f"_{x}") for x, y in zip(values, above)],
            )
        )
        returning.append(bridged.where("gone is not null").select("node", "gone", *[f"_{name}" for name in values]))
        left = bridged.select(columns)
    # Those that left a chain return in reverse order, with the total of the child they had.
    totals = nodes.select("node", *values).limit(0)
    while raked:
        returned = returning.pop().join(totals, "node").select(
            F.col("gone").alias("node"), *[(F.col(name) + F.col(f"_{name}")).alias(name) for name in values]
        )
        totals = totals.unionByName(keep(returned)).unionByName(raked.pop())
    return totals


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``. Parents of very many nodes are few and go to all tasks, so their children need not meet."""
    count = nodes.count()
    names = lambda parents: parents.select(F.col("node").alias("up"), F.col("conv_id").alias("parent_conv_id"))
    hubs = F.broadcast(names(nodes.where(F.col("children") > count / _MOST_HUBS)))
    below = nodes.join(hubs, "up")
    others = nodes.join(hubs, "up", "left_anti").join(names(nodes), "up", "left")
    return below.unionByName(others)


def conversation_trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row for each different beginning of a conversation.

    ``turns`` comes from ``numbered_turns``; its places run from 0 without gaps.
    ``members`` has all ``conv_id``, for conversations without turns; by default those of ``turns``.
    Returns ``conv_id`` (the smallest that begins so), ``depth`` (turns), ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (of the subtree), ``saved_tokens`` (words that need not be read
    again where conversations share turns, over the subtree) and ``ends_sha256``, a digest of the conversations that
    end there. The root has depth 0 and no parent; without conversations there are no rows.
    """
    members = turns.select("conv_id").distinct() if members is None else members
    placed = [F.xxhash64("place", name).alias(name) for name in _MARKS]
    rows = running(turns.select("conv_id", "place", "words", *placed), ["place"], _MARKS)
    named = lambda marks: F.concat_ws(".", *marks)
    rows = keep(
        rows.select(
            "conv_id", (F.col("place") + 1).alias("depth"), "words", named([f"to_{name}" for name in _MARKS]).alias("node"),
            named([F.col(f"to_{name}").bitwiseXOR(F.col(name)) for name in _MARKS]).alias("up"),
        )
    )
    found = rows.groupBy("node").agg(
        F.any_value("up").alias("up"), F.any_value("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"), F.any_value("words").alias("words"),
    )
    root = members.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.lit(_ROOT).alias("node"), F.lit(None).cast("string").alias("up"), F.lit(0).cast("long").alias("depth"),
        "conv_id", "n_convs", F.lit(0).cast("long").alias("words"),
    )
    found = keep(found.unionByName(root))
    children = found.groupBy(F.col("up").alias("node")).agg(F.count("*").alias("children"))
    nodes = keep(
        found.join(children, "node", "left").select(
            "node", "up", "depth", "conv_id", "n_convs", F.coalesce("children", F.lit(0).cast("long")).alias("children"),
            F.col("children").isNull().cast("long").alias("n_leaves"),
            ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
        )
    )
    sums = subtree_sums(nodes, ["n_leaves", "saved_tokens"])
    return (
        _with_parents(nodes.drop("n_leaves", "saved_tokens"))
        .join(sums, "node")
        .join(_ends(rows, members), "node", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", F.col("children").alias("n_children"), "n_leaves",
            "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
