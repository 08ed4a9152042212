"""From export lines to typed records and change sets, per layout.

Each function returns a lazy plan. Member and archive selections are plain
filters on the line table, so they reach the Parquet scan and only the needed
members are ever read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions import point
from transitlake.functions.reproject import reproject_points
from transitlake.layouts import GEOMETRY, Layout
from transitlake.operators import decode as D
from transitlake.operators import repair as R
from transitlake.plans.store import materialize, new_run_folder
from transitlake.sources.tables import decode_lines, select_archives, select_members


def member_records(
    lines: DataFrame,
    members: Sequence[str],
    archives: Sequence[str] | None = None,
    gap_width: int = 1,
    filler: str = " ",
    checkpoint: bool = True,
) -> DataFrame:
    """Repaired records (archive, member, first_ord, lines, status, text) of the given members.

    With ``checkpoint`` the records are written once, in a folder for each
    member, so that every branch of an import (loads, tombstones, rejects of a
    table) reads the records of its own member only.
    """
    selected = select_archives(select_members(lines, members), archives)
    records = R.repair_lines(decode_lines(selected), gap_width, filler)
    if not checkpoint:
        return records
    path = new_run_folder(records.sparkSession, "records")
    records.hint("rebalance", "member").write.partitionBy("member").parquet(path)
    return records.sparkSession.read.schema(records.schema).parquet(path).select(*records.columns)


def layout_records(
    lines: DataFrame, layout: Layout, archives=None, data=True, removed=True, checkpoint: bool = True
) -> DataFrame:
    members = ([layout.data_member] if data else []) + ([layout.removed_member] if removed else [])
    return member_records(lines, members, archives, checkpoint=checkpoint)


def typed_data(records: DataFrame, layout: Layout) -> DataFrame:
    """Typed data records of the layout with their ``reasons``."""
    return D.typed_records(records.filter(F.col("member") == layout.data_member), layout)


def typed_tombstones(records: DataFrame, layout: Layout) -> DataFrame:
    """Typed key columns of removal records with their ``reasons`` (key columns only)."""
    return D.typed_records(records.filter(F.col("member") == layout.removed_member), layout, key_only=True)


def tombstone_keys(records: DataFrame, layout: Layout) -> DataFrame:
    """Distinct (archive, key) of good removal records; many geometry points give one key."""
    return D.good(typed_tombstones(records, layout)).select("archive", *layout.key).distinct()


def with_point(df: DataFrame, layout: Layout) -> DataFrame:
    if layout.has_point:
        return df.withColumn("point", point("lon", "lat"))
    return df


def load_rows(records: DataFrame, layout: Layout, as_of, days: int = 4) -> DataFrame:
    """Good data records passing the future filter, first per key in file order, per archive."""
    good = D.good(typed_data(records, layout))
    passing = D.filter_future_rows(good, layout, as_of, days)
    return D.dedupe_by_key(passing, layout.key)


def held_back(records: DataFrame, layout: Layout, as_of, days: int = 4) -> DataFrame:
    """Good data records that fail the future filter."""
    good = D.good(typed_data(records, layout))
    return good.filter(~D.passes_future_filter(layout, as_of, days))


def geometry_point_text(records: DataFrame) -> DataFrame:
    """Geometry data records with whole or stitched status, numbered by file order,
    decoded to text fields and labelled with runs of equal route version keys.

    The number replaces the stored index after decoding, so it may have any length.
    """
    data = R.good_records(records.filter(F.col("member") == GEOMETRY.data_member))
    numbered = materialize(R.number_points(data))
    decoded = D.decode_fixed_width(
        numbered, GEOMETRY, ["archive", "member", "first_ord", "lines", "status", "point_index"]
    )
    decoded = decoded.withColumn("index", F.col("point_index").cast("string"))
    return R.label_runs(decoded, GEOMETRY.key, ("archive", "member"), "first_ord")


def geometry_points(records: DataFrame) -> DataFrame:
    """Valid geometry points with ``point_index``, ``run_id`` and WGS84 ``lon``/``lat``."""
    runs = geometry_point_text(records)
    typed = D.type_fields(
        D.fill_defaults(runs, GEOMETRY), GEOMETRY, extra=["point_index", "run_id", "run_position"]
    )
    return reproject_points(D.good(typed), "x", "y", "lon", "lat")


def lines_from_runs(points: DataFrame) -> DataFrame:
    """One line per (archive, key): the key's last run in the file, points by point_index.

    Output: archive, key columns, geom, points, run_id.
    """
    keys = GEOMETRY.key
    per_run = points.groupBy("archive", *keys, "run_id").agg(
        F.sort_array(F.collect_list(F.struct("point_index", "first_ord", "lon", "lat"))).alias("_pts")
    )
    last = per_run.groupBy("archive", *keys).agg(F.max_by(F.struct("run_id", "_pts"), "run_id").alias("_w"))
    return last.select(
        "archive",
        *keys,
        F.transform("_w._pts", lambda p: F.struct(p["lon"].alias("lon"), p["lat"].alias("lat"))).alias("geom"),
        F.size("_w._pts").cast("int").alias("points"),
        F.col("_w.run_id").alias("run_id"),
    )
