"""Helpers that several corpus operators use."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def shared_folder(spark: SparkSession, name: str) -> str:
    """Path of a new folder that all machines of the cluster see.

    It lies in the session's checkpoint folder (``spark.checkpoint.dir``) or,
    where none is set, in the warehouse.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(folder or spark.conf.get("spark.sql.warehouse.dir") + "/checkpoints")
    return f"{context.getCheckpointDir()}/{name}-{uuid.uuid4().hex}"


#: Lists that are told the folder of every table that ``keep`` stores.
_listening: list[list[str]] = []


@contextmanager
def noted_tables(folders: list[str]) -> Iterator[None]:
    """Add to ``folders`` those of all tables that ``keep`` stores meanwhile."""
    _listening.append(folders)
    try:
        yield
    finally:
        _listening.pop()


def remove_tables(spark: SparkSession, folders: list[str]) -> None:
    """Delete noted tables, which no pending result may need any more, and empty the list."""
    jvm = spark.sparkContext._jvm
    while folders:
        path = jvm.org.apache.hadoop.fs.Path(folders.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def keep(frame: DataFrame) -> DataFrame:
    """Store a frame as a table that all machines see, and cut its lineage."""
    spark = frame.sparkSession
    folder = shared_folder(spark, "table")
    for folders in _listening:
        folders.append(folder)
    frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


def unused_name(frame: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of the frame has it."""
    taken = {column.lower() for column in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def marked(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """Add ``_possible``: whether ``column`` may occur in the only column of ``wanted``.

    A table of bits goes to all tasks. It has 2^18 rows of 64 bits at most,
    however many values are wanted, and marks all wanted values and few
    others, so that a join behind it moves little.
    """
    row = lambda name: F.shiftrightunsigned(F.xxhash64(name), 6).bitwiseAND(F.lit(2**18 - 1))
    bit = lambda name: f"(1L << int(xxhash64(`{name}`) & 63))"
    name = wanted.columns[0]
    marks = wanted.groupBy(row(name).alias("_row")).agg(F.expr(f"bit_or({bit(name)})").alias("_marks"))
    return (
        rows.withColumn("_row", row(column))
        .join(F.broadcast(marks), "_row", "left")
        .select(*rows.columns, F.expr(f"coalesce(_marks & {bit(column)}, 0) != 0").alias("_possible"))
    )


def possibly_in(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """Rows whose ``column`` may occur in the only column of ``wanted``; see ``marked``."""
    return marked(rows, column, wanted).where("_possible").select(*rows.columns)
