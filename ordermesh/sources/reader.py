"""Validated scans of the raw tables.

A raw table is a Parquet file or folder at ``{location}/{name}.parquet`` by
default; pass ``layout`` for another naming scheme (for example
``"{location}/{name}"`` for one folder per table). Reading checks that every
declared column exists with its declared type, then projects the declared
columns in declared order, so extra columns never reach a model and column
pruning reaches the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from .schemas import SOURCE_SCHEMAS, UNVALIDATED_SOURCES

DEFAULT_LAYOUT = "{location}/{name}.parquet"


class SourceSchemaError(ValueError):
    """A raw table lacks a declared column or carries it with another type."""


def source_path(location: str, name: str, layout: str = DEFAULT_LAYOUT) -> str:
    return layout.format(location=location.rstrip("/"), name=name)


def stream_source_path(location: str, name: str, layout: str = DEFAULT_LAYOUT) -> str:
    """Path pattern a file stream can watch for raw table ``name``.

    A file stream needs a folder or a glob; the trailing ``*`` matches the
    table whether it is one Parquet file or a folder of them, plus files that
    arrive later under the same prefix.
    """
    return source_path(location, name, layout) + "*"


def validate_source(df: DataFrame, name: str) -> DataFrame:
    """Check ``df`` against the declared schema of ``name`` and project it.

    Raises :class:`SourceSchemaError` naming the table and the first missing
    or mistyped column. Tables without a declared schema pass unchanged.
    """
    if name in UNVALIDATED_SOURCES:
        return df
    declared = SOURCE_SCHEMAS[name]
    actual = {f.name: f.dataType for f in df.schema.fields}
    for field in declared.fields:
        if field.name not in actual:
            raise SourceSchemaError(f"{name}: missing column {field.name}")
        if actual[field.name] != field.dataType:
            raise SourceSchemaError(
                f"{name}: column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    return df.select(*[field.name for field in declared.fields])


def read_source(
    spark: SparkSession, location: str, name: str, layout: str = DEFAULT_LAYOUT
) -> DataFrame:
    """Scan raw table ``name`` under ``location`` and validate its schema."""
    if name not in SOURCE_SCHEMAS and name not in UNVALIDATED_SOURCES:
        raise KeyError(f"unknown source table {name}")
    return validate_source(spark.read.parquet(source_path(location, name, layout)), name)


class Sources:
    """The raw tables of one location, each read and validated once on use.

    Attribute access returns the validated DataFrame, e.g. ``src.order_transactions``.
    """

    def __init__(self, spark: SparkSession, location: str, layout: str = DEFAULT_LAYOUT):
        self.spark = spark
        self.location = location
        self.layout = layout
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.location, name, self.layout)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_SCHEMAS or name in UNVALIDATED_SOURCES:
            return self.table(name)
        raise AttributeError(name)

    @cached_property
    def names(self) -> tuple[str, ...]:
        return tuple(SOURCE_SCHEMAS) + UNVALIDATED_SOURCES
