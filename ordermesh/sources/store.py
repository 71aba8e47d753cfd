"""Stored tables, published views and ad hoc SQL.

A :class:`TableStore` keeps each built table as Parquet under one root folder.
Every write makes a new build in a folder of its own, and readers get the newest
complete one. A table that was read before a rebuild therefore stays readable,
several jobs can write one table at once, and a write that breaks off changes
nothing. A store never removes what another run wrote; it lists the builds that can
go (:meth:`TableStore.superseded_builds`). On a cluster the root must be a shared folder (HDFS, object store); :func:`default_store` places it under
the session's ``spark.sql.warehouse.dir``.
"""

from __future__ import annotations

import hashlib
import re
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _folder_name(path: str) -> str:
    """Name for what belongs to ``path``: its last part, and a hash of all of it."""
    path = path.rstrip("/")
    last = re.sub(r"[^A-Za-z0-9_.-]+", "_", path.split("/")[-1]) or "default"
    return f"{last}-{hashlib.sha256(path.encode()).hexdigest()[:12]}"


def new_build() -> str:
    """Name of a new build; names sort by time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Parquet tables under ``root``, one folder per table name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Store ``df`` as the newest build of table ``name`` and return that build."""
        build = new_build()
        path = f"{self.root}/{name}/data/{build}"
        df.write.parquet(path)
        # Readers learn of a build only once all of it is written.
        self.spark.range(1).selectExpr(f"'{build}' AS build").coalesce(1).write.parquet(
            f"{self.root}/{name}/builds/{build}"
        )
        return self.spark.read.parquet(path)

    def read(self, name: str) -> DataFrame:
        """The newest complete build of table ``name``."""
        builds = self.spark.read.schema("build string").parquet(f"{self.root}/{name}/builds/*")
        newest = builds.selectExpr("max(build)").first()[0]
        return self.spark.read.parquet(f"{self.root}/{name}/data/{newest}")

    def exists(self, name: str) -> bool:
        """Whether table ``name`` has a complete build."""
        try:
            self.read(name)
        except AnalysisException:
            return False
        return True

    def superseded_builds(self, min_age_seconds: int = 7 * 24 * 3600) -> DataFrame:
        """Builds that a newer one has replaced for at least this long: table, build, folder.

        No new reader gets them, and readers that began before the replacement
        have had ``min_age_seconds`` to finish, so their folders can be removed.
        The newest build of a table is never listed. Without stored tables the
        call fails as :meth:`read` does.
        """
        builds = self.spark.read.schema("build string").parquet(f"{self.root}/*/builds/*").select(
            F.regexp_extract("_metadata.file_path", "([^/]+)/builds/[^/]+/[^/]+$", 1).alias("table"), "build"
        )
        next_build = F.lead("build").over(Window.partitionBy("table").orderBy("build"))
        latest = f"{time.time_ns() - min_age_seconds * 10**9:020d}"
        # Names begin with the time of the build, so they compare like times.
        return builds.withColumn("next_build", next_build).filter(F.col("next_build") <= latest).select(
            "table", "build", F.concat_ws("/", F.lit(self.root), "table", F.lit("data"), "build").alias("folder")
        )

    def publish_view(self, df: DataFrame, name: str) -> DataFrame:
        """Publish ``df`` under ``name`` for SQL; the view is evaluated on read."""
        df.createOrReplaceTempView(name)
        return df

    def publish_stored(self, name: str) -> DataFrame:
        """Publish the stored table ``name`` under its own name for SQL."""
        return self.publish_view(self.read(name), name)

    def sql(self, statement: str) -> DataFrame:
        """Run ``statement`` over the published views and tables; lazy result."""
        return self.spark.sql(statement)


def default_store(spark: SparkSession, namespace: str) -> TableStore:
    """Store under ``<warehouse>/ordermesh/<namespace>`` of the current session."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return TableStore(spark, f"{warehouse.rstrip('/')}/ordermesh/{_folder_name(namespace)}")


def scratch_root(spark: SparkSession, store: TableStore) -> str:
    """Shared folder for intermediate tables that cut lineage.

    Uses the cluster's checkpoint folder (``spark.checkpoint.dir``) when the
    session names one, and otherwise a folder inside the table store.
    """
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    if not checkpoint_dir:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint_dir:
        return f"{checkpoint_dir.rstrip('/')}/ordermesh/{_folder_name(store.root)}"
    return f"{store.root}/_intermediate"
