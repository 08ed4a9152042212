"""Comparison of a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(value):
    """A hashable, comparable form of a value from either engine."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def compare(spark_df, folder: str, sql: str, limit: int = 5) -> list[str]:
    """Differences between the Spark result and the SQL result, as readable lines (empty when equal)."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    problems = []
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        problems.append(f"columns differ: spark {s_cols} sql {d_cols}")
        return problems
    a = Counter(tuple(norm(v) for v in r) for r in s_rows)
    b = Counter(tuple(norm(v) for v in r) for r in d_rows)
    only_spark = list((a - b).elements())
    only_sql = list((b - a).elements())
    if only_spark or only_sql:
        problems.append(f"rows: spark {len(s_rows)} sql {len(d_rows)}")
        problems += [f"only spark: {r}" for r in only_spark[:limit]]
        problems += [f"only sql: {r}" for r in only_sql[:limit]]
    return problems
