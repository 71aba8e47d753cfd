"""Run a statement in DuckDB over a table folder and compare results with Spark."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb


def duckdb_rows(table_dir: Path, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(table_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return columns, rows


def normalize(value, digits: int = 15):
    """Comparable form: floats to ``digits`` significant digits, nested values to tuples."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, decimal.Decimal)):
        f = float(value)
        if math.isnan(f):
            return "nan"
        if f == int(f) and abs(f) < 1e15:
            return float(int(f))
        return float(f"{f:.{digits}g}")
    if isinstance(value, dict):
        return tuple(normalize(v, digits) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalize(v, digits) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalized_rows(rows) -> list[tuple]:
    """Rows in a canonical order: sorted on floats rounded to 6 significant digits."""
    full = [tuple(normalize(v) for v in row) for row in rows]
    return sorted(full, key=lambda r: _key(normalize(r, 6)))


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_columns, spark_rows, sql_columns, sql_rows, name=""):
    assert list(spark_columns) == list(sql_columns), f"{name}: columns differ\n{spark_columns}\n{sql_columns}"
    left, right = normalized_rows(spark_rows), normalized_rows(sql_rows)
    assert len(left) == len(right), f"{name}: {len(left)} rows from Spark, {len(right)} from SQL"
    diffs = [(a, b) for a, b in zip(left, right) if not close(a, b)]
    assert not diffs, f"{name}: {len(diffs)} rows differ, first:\n{diffs[0][0]}\n{diffs[0][1]}"
