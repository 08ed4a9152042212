"""Import of export archives into keyed tables.

For one layout and a list of archives (applied in name order) the plan is:
repair the member lines, decode and type the records, drop rejects, hold back
data rows dated too far ahead, keep the first record per key and archive,
decode removal keys, then fold removals and loads per key and apply them to the
stored table in one pass (see ``operators.merge``).

Geometry loads are route lines assembled from point runs; the equipment table
is replaced whole by the newest archive that carries its file.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.layouts import EQUIPMENT, GEOMETRY, Layout, stored_schema
from transitlake.operators import decode as D
from transitlake.operators import merge as M
from transitlake.functions.reproject import reproject_points
from transitlake.plans import records as P
from transitlake.plans.store import TableStore, materialize
from transitlake.sources.tables import select_archives, select_members


@dataclass
class TableChanges:
    """The parts of one table's change set, all lazy."""

    layout: Layout
    records: DataFrame
    loads: DataFrame
    tombstones: DataFrame
    rejects: DataFrame
    held_back: DataFrame | None


def value_columns(layout: Layout) -> list[str]:
    """Columns the merge carries: the layout's fields, or key plus ``geom`` for geometry."""
    if layout is GEOMETRY:
        return [*layout.key, "geom"]
    return layout.names


def empty_table(spark: SparkSession, layout: Layout) -> DataFrame:
    schema = stored_schema(layout)
    return spark.createDataFrame([], schema)


def typed_members(
    lines: DataFrame, layout: Layout, archives: Sequence[str] | None, records: DataFrame | None = None
) -> DataFrame:
    """Typed data records and typed tombstones of one layout, materialized together.

    Data records carry every field, tombstones only the key; both keep their
    ``reasons``. Materializing here gives the loads, removals, rejects and
    held-back rows one shared scan, and keeps the decode expressions out of the
    plans that follow.
    """
    if records is None:
        records = P.layout_records(lines, layout, archives, checkpoint=False)
    data = P.typed_data(records, layout)
    tombs = P.typed_tombstones(records, layout)
    return materialize(data.unionByName(tombs, allowMissingColumns=True))


def table_changes(
    lines: DataFrame,
    layout: Layout,
    archives: Sequence[str] | None,
    as_of,
    days: int = 4,
    records: DataFrame | None = None,
) -> TableChanges:
    """The change set of one layout over the given archives.

    ``records`` may hold repaired records already (of these archives); they
    are then used instead of repairing the lines again.
    """
    if records is not None:
        records = records.filter(F.col("member").isin(layout.data_member, layout.removed_member))
    if layout is GEOMETRY:
        if records is None:
            records = P.layout_records(lines, layout, archives)
        tomb_typed = P.typed_tombstones(records, layout)
        tombstones = D.good(tomb_typed).select("archive", *layout.key).distinct()
        point_text = materialize(P.geometry_point_text(records))
        typed_points = D.type_fields(
            D.fill_defaults(point_text, layout), layout, extra=["point_index", "run_id", "run_position"]
        )
        points = reproject_points(D.good(typed_points), "x", "y", "lon", "lat")
        loads = P.lines_from_runs(points).select("archive", *layout.key, "geom")
        bad_status = records.filter(
            (F.col("member") == layout.data_member) & F.col("status").isin("overshoot", "dangling")
        ).select("archive", "member", "first_ord", F.array("status").alias("reasons"))
        data_rejects = (
            D.rejected(typed_points).select("archive", "member", "first_ord", "reasons").unionByName(bad_status)
        )
        held = None
    else:
        typed_all = typed_members(lines, layout, archives, records)
        records = typed_all
        typed = typed_all.filter(F.col("member") == layout.data_member)
        tomb_typed = typed_all.filter(F.col("member") == layout.removed_member).select(
            *D.RECORD_META, *layout.key, "reasons"
        )
        tombstones = D.good(tomb_typed).select("archive", *layout.key).distinct()
        good = D.good(typed)
        loads = D.dedupe_by_key(D.filter_future_rows(good, layout, as_of, days), layout.key)
        data_rejects = D.rejected(typed).select("archive", "member", "first_ord", "reasons")
        held = None if layout.future_column is None else good.filter(~D.passes_future_filter(layout, as_of, days))
    rejects = data_rejects.unionByName(D.rejected(tomb_typed).select("archive", "member", "first_ord", "reasons"))
    return TableChanges(layout, records, loads, tombstones, rejects, held)


def strip_store(store: DataFrame, layout: Layout) -> DataFrame:
    """The stored columns the merge works on (a derived point is recomputed afterwards)."""
    return store.select(*value_columns(layout), "date_imported")


def finish_table(df: DataFrame, layout: Layout) -> DataFrame:
    """Column order of the stored table, with the point where the layout has one."""
    out = P.with_point(df, layout)
    return out.select(*[f.name for f in stored_schema(layout).fields])


def merge_changes(store: DataFrame, changes: TableChanges, now, observation=None) -> DataFrame:
    layout = changes.layout
    cols = value_columns(layout)
    merged = M.apply_changes(
        strip_store(store, layout), changes.loads, changes.tombstones, layout.key, cols, now, observation
    )
    return finish_table(merged, layout)


def merge_into_store(
    store: TableStore, layout: Layout, loads: DataFrame | None, tombstones: DataFrame | None, now, observation=None
) -> DataFrame:
    """Apply loads and removals to the stored table; returns the new version.

    Only the buckets that the changed keys fall in are read and written. Without
    changes to a table that the store has, nothing is written and the
    ``observation`` stays empty.
    """
    name = layout.stored_name or layout.table
    keys, cols = list(layout.key), value_columns(layout)
    by = layout.distribution if layout.distribution in keys else keys[0]
    current = store.read(name)
    current = empty_table(store.spark, layout) if current is None else current
    folded = materialize(M.fold_changes(M.change_events(loads, tombstones, keys, cols, strip_store(current, layout)), keys))
    touched = store.touched_buckets(name, folded, by) if name in store.tables() else None
    if touched == [] or (touched is None and name in store.tables() and folded.isEmpty()):
        return current
    before = strip_store(current if touched is None else store.read(name, touched), layout)
    merged = M.apply_folded(before, folded, keys, cols, now, observation=observation, stored_rows=store.row_count(name))
    return store.write(name, finish_table(merged, layout), layout.distribution, by, touched)


def replace_whole_table(
    spark: SparkSession, lines: DataFrame, layout: Layout, archives, now, records: DataFrame | None = None
) -> DataFrame:
    """The newest archive carrying the table's data member defines the whole table.

    A member present with no valid records empties the table; archives without
    it leave the table as the previous carrier set it. Removal files do not apply.
    """
    if records is None:
        records = P.layout_records(lines, layout, archives, removed=False)
    else:
        records = records.filter(F.col("member") == layout.data_member)
    loads = D.dedupe_by_key(D.good(P.typed_data(records, layout)), layout.key)
    carriers = select_archives(select_members(lines, [layout.data_member]), archives)
    newest = carriers.agg(F.max("archive").alias("archive"))
    current = loads.join(F.broadcast(newest), "archive")
    now_col = F.lit(now).cast("timestamp")
    return finish_table(current.select(*layout.names, now_col.alias("date_imported")), layout)


def import_tables(
    spark: SparkSession,
    lines: DataFrame,
    layout: Layout,
    store: DataFrame | None,
    archives: Sequence[str] | None,
    as_of,
    now,
    days: int = 4,
    observation=None,
) -> tuple[DataFrame, TableChanges | None]:
    """The table after applying the archives, plus the change set it came from."""
    if layout is EQUIPMENT:
        return replace_whole_table(spark, lines, layout, archives, now), None
    if store is None:
        store = empty_table(spark, layout)
    changes = table_changes(lines, layout, archives, as_of, days)
    return merge_changes(store, changes, now, observation), changes
