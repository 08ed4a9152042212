"""Import jobs: apply export archives to one table each.

Every job takes the input folder (which holds ``export_lines`` and the stored
tables) and optionally the archives to apply (all of them by default, in name
order), the ``as_of`` date of the future-row filter and the ``now`` stamp of new
keys. It writes a new version of its table under the session's work folder,
quarantines rejected records with their reasons, records the counts of loaded
and deleted rows, and returns the table read back from storage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from transitlake import layouts as L
from transitlake.jobs.common import Inputs, default_clock
from transitlake.operators.diff import table_diff
from transitlake.operators.merge import value_history
from transitlake.plans.imports import import_tables, table_changes, value_columns


def run_import(
    spark: SparkSession,
    sf_dir: str,
    layout: L.Layout,
    archives: Sequence[str] | None = None,
    as_of=None,
    now=None,
    start_empty: bool = False,
    store_root: str | None = None,
) -> DataFrame:
    inputs = Inputs(spark, sf_dir)
    names = inputs.archives(archives)
    as_of, now = default_clock(names, as_of, now)
    lines = inputs.lines()
    stored = None
    if layout.stored_name and not start_empty:
        stored = inputs.table(layout.stored_name)
    observation = Observation(f"import_{layout.table}")
    result, changes = import_tables(spark, lines, layout, stored, names, as_of, now, observation=observation)
    store = inputs.store(f"import_{layout.table}", store_root)
    if changes is not None:
        rejects = changes.rejects.withColumn("table_name", F.lit(layout.table))
        store.append("_quarantine", rejects)
    out = store.write(layout.table, result, cluster_by=layout.distribution)
    if changes is not None:
        observed = observation.get if changes is not None else {}
        loaded = changes.loads.count()
        counts = spark.createDataFrame(
            [(layout.table, loaded, observed.get("rows_deleted", 0), observed.get("rows_updated", 0))],
            "table_name string, rows_loaded long, rows_deleted long, rows_updated long",
        )
        store.append("_counts", counts)
    return out


def import_departures(spark: SparkSession, sf_dir: str, archives=None, as_of=None, now=None) -> DataFrame:
    """Apply the archives' departure files and removals to the stored departures."""
    return run_import(spark, sf_dir, L.DEPARTURE, archives, as_of, now)


def import_route_segments(spark: SparkSession, sf_dir: str, archives=None, as_of=None, now=None) -> DataFrame:
    """Apply the archives' route segment files and removals to the stored route segments."""
    return run_import(spark, sf_dir, L.ROUTE_SEGMENT, archives, as_of, now)


def import_routes(spark: SparkSession, sf_dir: str, archives=None, as_of=None, now=None) -> DataFrame:
    """Apply the archives' route files and removals to the stored routes."""
    return run_import(spark, sf_dir, L.ROUTE, archives, as_of, now)


def import_stops(spark: SparkSession, sf_dir: str, archives=None, as_of=None, now=None) -> DataFrame:
    """Apply the archives' stop files and removals to the stored stops, with a WGS84 point per stop."""
    return run_import(spark, sf_dir, L.STOP, archives, as_of, now)


def import_terminals(spark: SparkSession, sf_dir: str, archives=None, as_of=None, now=None) -> DataFrame:
    """Apply the archives' terminal files and removals to the stored terminals."""
    return run_import(spark, sf_dir, L.TERMINAL, archives, as_of, now)


def import_stop_areas(spark: SparkSession, sf_dir: str, archives=None, as_of=None, now=None) -> DataFrame:
    """Build the stop area table from the archives, applied in order onto an empty table."""
    return run_import(spark, sf_dir, L.STOP_AREA, archives, as_of, now)


def import_line_names(spark: SparkSession, sf_dir: str, archives=None, as_of=None, now=None) -> DataFrame:
    """Build the line table (names per validity period) from the archives."""
    return run_import(spark, sf_dir, L.LINE, archives, as_of, now)


def import_notes(spark: SparkSession, sf_dir: str, archives=None, as_of=None, now=None) -> DataFrame:
    """Build the line note table; notes without a start date fail the future filter and are dropped."""
    return run_import(spark, sf_dir, L.NOTE, archives, as_of, now)


def import_exception_days_calendar(spark: SparkSession, sf_dir: str, archives=None, as_of=None, now=None) -> DataFrame:
    """Build the exception day calendar from the archives."""
    return run_import(spark, sf_dir, L.EXCEPTION_DAYS_CALENDAR, archives, as_of, now)


def import_exception_days(spark: SparkSession, sf_dir: str, archives=None, as_of=None, now=None) -> DataFrame:
    """Build the table of exception day types and their descriptions from the archives."""
    return run_import(spark, sf_dir, L.EXCEPTION_DAYS, archives, as_of, now)


def import_replacement_days_calendar(spark: SparkSession, sf_dir: str, archives=None, as_of=None, now=None) -> DataFrame:
    """Build the replacement day calendar, keyed by date and scope."""
    return run_import(spark, sf_dir, L.REPLACEMENT_DAYS_CALENDAR, archives, as_of, now)


def import_route_geometry(spark: SparkSession, sf_dir: str, archives=None, as_of=None, now=None) -> DataFrame:
    """Turn the archives' geometry point files into one WGS84 line per route version and upsert them."""
    return run_import(spark, sf_dir, L.GEOMETRY, archives, as_of, now)


def replace_equipment(spark: SparkSession, sf_dir: str, archives=None, as_of=None, now=None) -> DataFrame:
    """Replace the whole equipment table with the newest archive's equipment file."""
    return run_import(spark, sf_dir, L.EQUIPMENT, archives, as_of, now)


#: Layouts of the tables the input folder stores, by stored table name.
STORED_BY_NAME = {layout.stored_name: layout for layout in L.LAYOUTS if layout.stored_name}


def table_version_diff(
    spark: SparkSession, sf_dir: str, table: str = "departures", archives=None, as_of=None, now=None
) -> DataFrame:
    """What an import changes in a stored table, key by key.

    Applies the archives to the stored table (as its import job does, writing a
    new version) and compares that version with the stored one: every key
    inserted, deleted or updated, and for updates the columns whose values
    changed. The import stamp ``date_imported`` is not compared, nor a derived
    point column (the coordinates it is made from are).
    """
    layout = STORED_BY_NAME[table]
    old = Inputs(spark, sf_dir).table(table)
    new = run_import(spark, sf_dir, layout, archives, as_of, now)
    columns = [c for c in layout.names if c not in layout.key and c in old.columns and c in new.columns]
    return table_diff(old, new, layout.key, columns)


def departure_history(spark: SparkSession, sf_dir: str, archives=None, as_of=None) -> DataFrame:
    """Every departure with all values it ever had, and from which archive to which they held."""
    inputs, layout = Inputs(spark, sf_dir), L.DEPARTURE
    names = inputs.archives(archives)
    as_of, _ = default_clock(names, as_of)
    changes = table_changes(inputs.lines(), layout, names, as_of)
    return value_history(inputs.table("departures"), changes.loads, changes.tombstones, layout.key, value_columns(layout))
