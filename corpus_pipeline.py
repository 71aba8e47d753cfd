"""From raw documents to training tokens in five stages.

Each stage takes the documents that the one before it left, and the folder of
the tables. ``run`` applies all of them to the table ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermesh.llm.balanced_mix import mix
from ordermesh.llm.fuzzy_lines import without_repeated_lines
from ordermesh.llm.near_documents import near_duplicates
from ordermesh.llm.quality_network import fit_quality, quality_score
from ordermesh.llm.queries import known_labels, standard_pieces, table
from ordermesh.llm.shared import keep, noted_tables, remove_tables, shared_folder
from ordermesh.llm.unigram_pieces import tokenised

#: Documents with a lower quality score go.
LEAST_QUALITY = 0.5
#: Folders of the tables that the last stage stored on its way.
_on_the_way: list[str] = []

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _stage(function: Stage) -> Stage:
    """A stage that first removes what the stage before stored on its way.

    Each stage starts from the stored result of the one before, so nothing else of that is needed.
    """

    @wraps(function)
    def start(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        remove_tables(spark, _on_the_way)
        with noted_tables(_on_the_way):
            return function(spark, docs, sf_dir)

    return start


@_stage
def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject.

    Null and empty texts have a score like others. Without any labelled document all stay.
    """
    labels = known_labels(spark, sf_dir).where("quality in (0, 1)")
    if docs.join(labels, "doc_id", "left_semi").isEmpty():
        return docs
    network = fit_quality(docs, labels)
    return docs.where(quality_score(F.col("text"), network) >= LEAST_QUALITY)


@_stage
def fresh_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that stand elsewhere before; ``n_chars`` follows the text.

    Every row stays, also where its id or text is null or its text becomes empty.
    """
    lines = without_repeated_lines(docs)
    return lines.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def _with_row_hash(docs: DataFrame) -> DataFrame:
    """Add ``_row``, which tells rows apart even if their ids are null or repeated; only equal rows share it."""
    return docs.withColumn("_row", F.xxhash64(*docs.columns, *[F.isnull(name) for name in docs.columns]))


@_stage
def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id, null last."""
    rows = _with_row_hash(docs)
    order = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "_row")
    groups = near_duplicates(rows.select(order.alias("_order"), "text"), id_column="_order")
    found = keep(
        groups.groupBy(F.col("doc_id._row").alias("_row"))
        .agg(F.bool_or(F.col("doc_id") == F.col("component_id")).alias("first"), F.count("*").alias("equal"))
        .where("not first or equal > 1")
    )
    # Few rows are repeated as a whole, so only those move to become one.
    repeated = rows.join(found.where("first"), "_row", "left_semi").dropDuplicates(["_row"])
    return rows.join(found, "_row", "left_anti").unionByName(repeated).select(*docs.columns)


@_stage
def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as a mix by source weights takes them."""
    rows = _with_row_hash(docs)
    times = (
        mix(rows.select(F.col("_row").alias("doc_id"), "text", "source"))
        .groupBy(F.col("doc_id").alias("_row"))
        .agg(F.sum("times").alias("_times"), F.count("*").alias("_equal"))
        .where("_times > 0")
    )
    taken = rows.join(keep(times), "_row")
    # Equal rows become one, which is then taken as often as all of them.
    once = taken.where("_equal = 1").unionByName(taken.where("_equal > 1").dropDuplicates(["_row"]))
    return once.withColumn("_turn", F.explode(F.sequence(F.lit(1).cast("long"), "_times"))).select(*docs.columns)


@_stage
def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokens of each document: null for a null text, none for an empty one. Repeated rows stay."""
    return tokenised(docs, standard_pieces())


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", fresh_lines),
    ("near-duplicate documents", distinct_documents),
    ("source mix", mixed_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages; each result is stored in the checkpoint folder and read again."""
    docs = table(spark, sf_dir, "documents")
    folder = shared_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    remove_tables(spark, _on_the_way)
    return docs
