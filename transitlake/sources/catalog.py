"""The member catalog: which archive member feeds which table, and how.

Member names match exactly, case included: ``<stem>.dat`` is a table's data
file (kind ``data``) and ``<stem>_removed.dat`` its removal file (kind
``tombstone``). Anything else in an archive (a readme, stray files) is
ignored.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.layouts import LAYOUTS

DATA, TOMBSTONE = "data", "tombstone"


def catalog_rows() -> list[tuple[str, str, str]]:
    """(member, table_name, kind) for every member name of the 13 layouts."""
    rows = []
    for lay in LAYOUTS:
        rows.append((lay.data_member, lay.table, DATA))
        rows.append((lay.removed_member, lay.table, TOMBSTONE))
    return rows


def selected_tables(include: Iterable[str] | None = None, exclude: Iterable[str] = ()) -> list[str]:
    """Include minus exclude; ``None`` includes every table. An empty result selects none."""
    base = [lay.table for lay in LAYOUTS] if include is None else list(include)
    dropped = set(exclude or ())
    return [t for t in base if t in {lay.table for lay in LAYOUTS} and t not in dropped]


def catalog(spark: SparkSession, tables: Iterable[str] | None = None) -> DataFrame:
    """The catalog as a small DataFrame (26 rows at most), optionally limited to some tables."""
    keep = None if tables is None else set(tables)
    rows = [r for r in catalog_rows() if keep is None or r[1] in keep]
    return spark.createDataFrame(rows, "member string, table_name string, kind string")


def selected_members(include: Iterable[str] | None = None, exclude: Iterable[str] = ()) -> list[str]:
    tables = set(selected_tables(include, exclude))
    return [m for m, t, _ in catalog_rows() if t in tables]


def route_members(lines: DataFrame, include: Iterable[str] | None = None, exclude: Iterable[str] = ()) -> DataFrame:
    """One row per kept (archive, member) with its table, kind and line count.

    The selection becomes a member filter that reaches the Parquet scan; the
    per-member counts are partial aggregates, and the catalog (a fixed list of
    26 names) is broadcast.
    """
    spark = lines.sparkSession
    tables = selected_tables(include, exclude)
    members = selected_members(include, exclude)
    counts = (
        lines.filter(F.col("member").isin(members))
        .groupBy("archive", "member")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return counts.join(F.broadcast(catalog(spark, tables)), "member").select(
        "archive", "member", "table_name", "kind", "lines"
    )
