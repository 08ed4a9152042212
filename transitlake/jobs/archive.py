"""Applying one export archive (or a replay of all of them) to the stored tables.

The store starts from the stored tables of the input folder; tables the input
does not hold (stop areas, lines, notes, geometry, equipment, calendars) start
empty. Every change is written as a new table version under the session's
work folder, rejected records go to a quarantine table with their reasons, and
the run is recorded in an append-only copy of the import ledger: ``started``
first, then ``succeeded``, ``failed`` or ``corrupt`` with the run's duration.
"""

from __future__ import annotations

import time
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from transitlake import layouts as L
from transitlake.jobs.common import Inputs, archive_names, default_clock
from transitlake.operators import decode as D
from transitlake.operators import merge as M
from transitlake.operators.ledger import latest_import, ledger_state, next_export
from transitlake.plans.imports import (
    empty_table,
    finish_table,
    merge_into_store,
    replace_whole_table,
    strip_store,
    table_changes,
    typed_members,
    value_columns,
)
from transitlake.plans.records import member_records
from transitlake.plans.store import TableStore, materialize
from transitlake.sources.catalog import selected_tables

#: The five tables that earlier imports stored, by layout.
STORED_LAYOUTS = (L.STOP, L.TERMINAL, L.ROUTE, L.ROUTE_SEGMENT, L.DEPARTURE)

LEDGER_EVENTS = "import_log"
COUNTS_SCHEMA = (
    "table_name string, rows_loaded bigint, rows_deleted bigint, rows_rejected bigint, "
    "rows_held_back bigint, rows_after bigint"
)


def newest_archive(spark: SparkSession, sf_dir: str) -> str:
    return archive_names(Inputs(spark, sf_dir).lines())[-1]


def members_present(lines: DataFrame, archive: str) -> set[str]:
    """Member names of one archive (a few dozen names at most)."""
    return {r[0] for r in lines.filter(F.col("archive") == archive).select("member").distinct().collect()}


def current_table(store: TableStore, layout: L.Layout) -> DataFrame:
    name = layout.stored_name or layout.table
    df = store.read(name)
    return df if df is not None else empty_table(store.spark, layout)


def write_table(store: TableStore, layout: L.Layout, df: DataFrame) -> DataFrame:
    return store.write(layout.stored_name or layout.table, df, cluster_by=layout.distribution)


class Ledger:
    """The import ledger: the input events plus the events this store appended."""

    def __init__(self, spark: SparkSession, inputs: Inputs, store: TableStore):
        self.spark, self.inputs, self.store = spark, inputs, store

    def events(self) -> DataFrame:
        base = self.inputs.table("import_log")
        added = self.store.read_appended(LEDGER_EVENTS)
        return base if added is None else base.unionByName(added.select(*base.columns))

    def state(self) -> DataFrame:
        return ledger_state(self.events())

    def record(self, feed: int, filenames: Sequence[str], event: str, ts, duration: int | None) -> None:
        """Append one event for each of the archives."""
        if not filenames:
            return
        last_id = self.events().agg(F.max("event_id")).first()[0] or 0
        rows = [(int(last_id) + i, int(feed), name, event, ts, duration) for i, name in enumerate(filenames, 1)]
        df = self.spark.createDataFrame(
            rows, "event_id bigint, feed bigint, filename string, event string, ts timestamp, duration int"
        )
        self.store.append(LEDGER_EVENTS, df)


def archive_counts(rows: DataFrame, *names: Column) -> DataFrame:
    """Number of rows of each archive by what they count as: ``archive``, ``what``, ``rows``.

    A row counts once under each of the ``names`` that is not null for it.
    """
    named = rows.select("archive", F.explode(F.array_compact(F.array(*names))).alias("what"))
    return named.groupBy("archive", "what").agg(F.count(F.lit(1)).alias("rows"))


def apply_table(
    store: TableStore,
    lines: DataFrame,
    layout: L.Layout,
    archives: Sequence[str],
    as_of,
    now,
    remove: bool = True,
    load: bool = True,
    records: DataFrame | None = None,
    report: bool = True,
    tally: list[DataFrame] | None = None,
) -> tuple | None:
    """Apply the archives' members of one layout (in name order) and write the new table.

    Returns the counts row when ``report`` is set. ``tally`` receives the counts of every single archive.
    """
    if layout is L.EQUIPMENT:
        carried = lines.where((F.col("member") == layout.data_member) & F.col("archive").isin(list(archives)))
        if not load or carried.isEmpty():  # removal files do not apply to a table that is replaced as a whole
            return (layout.table, 0, 0, 0, 0, current_table(store, layout).count()) if report else None
        typed = typed_members(lines, layout, archives, records)
        rejects = D.rejected(typed).select("archive", "member", "first_ord", "reasons")
        store.append("_quarantine", rejects.withColumn("table_name", F.lit(layout.table)))
        if tally is not None:
            good = D.good(typed.where(F.col("member") == layout.data_member))
            loaded = archive_counts(D.dedupe_by_key(good, layout.key), F.lit("rows_loaded"))
            tally.append(materialize(loaded.unionByName(archive_counts(rejects, F.lit("rows_rejected")))))
        table = replace_whole_table(store.spark, lines, layout, archives, now, records)
        out = write_table(store, layout, table)
        if not report:
            return None
        loaded = out.count()
        return (layout.table, loaded, 0, rejects.count(), 0, loaded)
    changes = table_changes(lines, layout, archives, as_of, records=records)
    before = strip_store(current_table(store, layout), layout)
    loads = changes.loads if load else None
    tombs = changes.tombstones if remove else None
    if loads is None and tombs is None:
        return (layout.table, 0, 0, 0, 0, before.count()) if report else None
    observation = Observation(f"apply_{layout.table}") if report else None
    store.append("_quarantine", changes.rejects.withColumn("table_name", F.lit(layout.table)))
    if tally is not None:
        history = M.change_history(before, loads, tombs, layout.key)
        # an archive loads a key at most once, so its loaded rows are the keys that it inserted or updated
        loaded, deleted = F.when(F.col("inserted") | F.col("updated"), "rows_loaded"), F.when(F.col("deleted"), "rows_deleted")
        counts = archive_counts(history, loaded, deleted)
        tally.append(materialize(counts.unionByName(archive_counts(changes.rejects, F.lit("rows_rejected")))))
    written = len(store.versions(layout.stored_name or layout.table))
    out = merge_into_store(store, layout, loads, tombs, now, observation)
    if not report:
        return None
    loaded = loads.count() if loads is not None else 0
    held = changes.held_back.count() if (load and changes.held_back is not None) else 0
    changed = len(store.versions(layout.stored_name or layout.table)) > written
    deleted = observation.get.get("rows_removed", 0) if changed else 0
    return (layout.table, loaded, deleted, changes.rejects.count(), held, out.count())


def apply_archives(
    spark: SparkSession,
    inputs: Inputs,
    store: TableStore,
    archives: Sequence[str],
    as_of,
    now,
    remove: bool = True,
    load: bool = True,
    tables: Sequence[str] | None = None,
    feed: int = 0,
    lines: DataFrame | None = None,
    report: bool = False,
    tally: list[DataFrame] | None = None,
    damaged: Collection[str] | None = None,
    tentative: bool = False,
) -> tuple[dict[str, str], list[tuple]]:
    """Apply archives in name order to every selected table and record each run in the ledger.

    All archives are folded per key in one pass per table. A ``damaged``
    archive is recorded corrupt and changes nothing; where the damaged ones are
    not named, that is any archive without lines. The tables, the quarantine and
    the archives' success become visible in one commit. A ``tentative`` run that
    fails leaves no trace in the ledger either, so its archives still count as
    untried. Returns the outcome per archive and, with ``report``, the counts per table.
    """
    ledger = Ledger(spark, inputs, store)
    started = time.monotonic()
    lines = inputs.lines() if lines is None else lines
    archives = sorted(archives)
    lines = lines.filter(F.col("archive").isin(archives))
    found = {r[0]: r[1] for r in lines.groupBy("archive").agg(F.collect_set("member")).collect()}
    corrupt = [a for a in archives if (a not in found if damaged is None else a in damaged)]
    readable = [a for a in archives if a not in corrupt]
    present = set().union(*[found.get(a, ()) for a in readable])
    selected = [
        lay
        for lay in L.LAYOUTS
        if lay.table in selected_tables(tables) and ({lay.data_member, lay.removed_member} & present)
    ]
    rows = []

    def seconds() -> int:
        return int(time.monotonic() - started)

    def begin() -> None:
        ledger.record(feed, archives, "started", now, None)
        ledger.record(feed, corrupt, "corrupt", now, seconds())

    if not tentative:
        begin()
    try:
        with store.together():
            if tentative:
                begin()
            if readable:
                members = [m for lay in selected for m in (lay.data_member, lay.removed_member)]
                records = member_records(lines, members, readable)
            for layout in selected:
                counts = apply_table(store, lines, layout, readable, as_of, now, remove, load, records, report, tally)
                if counts is not None:
                    rows.append(counts)
            ledger.record(feed, readable, "succeeded", now, seconds())
    except Exception:
        if not tentative:
            ledger.record(feed, readable, "failed", now, seconds())
        raise
    outcomes = dict.fromkeys(corrupt, "corrupt")
    return outcomes | dict.fromkeys(readable, "succeeded"), rows


def apply_archive(
    spark: SparkSession,
    inputs: Inputs,
    store: TableStore,
    archive: str,
    as_of,
    now,
    remove: bool = True,
    load: bool = True,
    tables: Sequence[str] | None = None,
    feed: int = 0,
    lines: DataFrame | None = None,
) -> tuple[str, list[tuple]]:
    """Apply one archive to every selected table and record the run; returns (outcome, counts)."""
    outcomes, rows = apply_archives(
        spark, inputs, store, [archive], as_of, now, remove, load, tables, feed, lines, report=True
    )
    return outcomes[archive], rows


def apply_export_archive(
    spark: SparkSession,
    sf_dir: str,
    archive: str | None = None,
    as_of=None,
    now=None,
    remove: bool = True,
    load: bool = True,
    tables: Sequence[str] | None = None,
    store_root: str | None = None,
) -> DataFrame:
    """Apply one archive to all tables, removals first, and report per table what changed."""
    inputs = Inputs(spark, sf_dir)
    archive = archive or newest_archive(spark, sf_dir)
    as_of, now = default_clock([archive], as_of, now)
    store = inputs.store("apply_export_archive", store_root)
    _, rows = apply_archive(spark, inputs, store, archive, as_of, now, remove, load, tables)
    return spark.createDataFrame(rows, COUNTS_SCHEMA)


def apply_removals_only(spark: SparkSession, sf_dir: str, archive: str | None = None, store_root=None) -> DataFrame:
    """Delete stored rows whose key the archive's removal files list; counts per stored table."""
    inputs = Inputs(spark, sf_dir)
    archive = archive or newest_archive(spark, sf_dir)
    store = inputs.store("apply_removals_only", store_root)
    lines = inputs.lines()
    rows = []
    for layout in STORED_LAYOUTS:
        table = current_table(store, layout)
        changes = table_changes(lines, layout, [archive], None)
        keys = list(layout.key)
        tombs = changes.tombstones.select(*keys).distinct()
        before = table.count()
        deleted = table.join(tombs, keys, "left_semi").count()
        if deleted:
            write_table(store, layout, M.delete_by_key(table, tombs, keys))
        rows.append((layout.stored_name, before, deleted, before - deleted))
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_deleted bigint, rows_after bigint")


def count_changes(spark: SparkSession, sf_dir: str, archive: str | None = None, as_of=None) -> DataFrame:
    """Rows an archive loads and stored rows it actually deletes, per stored table."""
    inputs = Inputs(spark, sf_dir)
    archive = archive or newest_archive(spark, sf_dir)
    as_of, _ = default_clock([archive], as_of, None)
    lines = inputs.lines()
    rows = []
    for layout in STORED_LAYOUTS:
        changes = table_changes(lines, layout, [archive], as_of)
        keys = list(layout.key)
        stored = inputs.table(layout.stored_name)
        deleted = stored.join(changes.tombstones.select(*keys).distinct(), keys, "left_semi").count()
        rows.append((layout.stored_name, changes.loads.count(), deleted))
    return spark.createDataFrame(rows, "table_name string, rows_loaded bigint, rows_deleted bigint")


def _single_archive_departures(spark: SparkSession, sf_dir: str, archive, as_of, now):
    inputs = Inputs(spark, sf_dir)
    archive = archive or newest_archive(spark, sf_dir)
    as_of, now = default_clock([archive], as_of, now)
    changes = table_changes(inputs.lines(), L.DEPARTURE, [archive], as_of)
    return inputs.table("departures"), changes, now


def delete_tombstoned_rows(spark: SparkSession, sf_dir: str, archive: str | None = None) -> DataFrame:
    """Stored departures without those whose key the archive's removal file lists."""
    stored, changes, _ = _single_archive_departures(spark, sf_dir, archive, None, None)
    return M.delete_by_key(stored, changes.tombstones, L.DEPARTURE.key)


def upsert_by_key(spark: SparkSession, sf_dir: str, archive: str | None = None, as_of=None, now=None) -> DataFrame:
    """Stored departures with the archive's departure changes merged in by key."""
    stored, changes, now = _single_archive_departures(spark, sf_dir, archive, as_of, now)
    cols = value_columns(L.DEPARTURE)
    merged = M.upsert_by_key(strip_store(stored, L.DEPARTURE), changes.loads, L.DEPARTURE.key, cols, now)
    return finish_table(merged, L.DEPARTURE)


def append_keyless_rows(spark: SparkSession, sf_dir: str, archive: str | None = None, now=None) -> DataFrame:
    """Stored departures plus every good departure record of the archive, duplicates included."""
    inputs = Inputs(spark, sf_dir)
    archive = archive or newest_archive(spark, sf_dir)
    _, now = default_clock([archive], None, now)
    typed = typed_members(inputs.lines(), L.DEPARTURE, [archive])
    good = D.good(typed.filter(F.col("member") == L.DEPARTURE.data_member))
    changes = finish_table(good.select(*L.DEPARTURE.names, F.lit(now).cast("timestamp").alias("date_imported")), L.DEPARTURE)
    return M.append_rows(inputs.table("departures"), changes)


def stamp_first_import(spark: SparkSession, sf_dir: str, archive: str | None = None, as_of=None, now=None) -> DataFrame:
    """Each departure key after applying the archive, labelled inserted, reinserted, updated or unchanged."""
    stored, changes, now = _single_archive_departures(spark, sf_dir, archive, as_of, now)
    keys = list(L.DEPARTURE.key)
    events = (
        changes.loads.select(*keys, F.lit(True).alias("l"), F.lit(False).alias("t"))
        .unionByName(changes.tombstones.select(*keys, F.lit(False).alias("l"), F.lit(True).alias("t")))
        .groupBy(*keys)
        .agg(F.max("l").alias("l"), F.max("t").alias("t"))
    )
    existing = stored.select(*keys, "date_imported").join(events, keys, "left")
    loaded = F.coalesce(F.col("l"), F.lit(False))
    removed = F.coalesce(F.col("t"), F.lit(False))
    existing = existing.filter(loaded | ~removed).select(
        *keys,
        F.when(loaded & removed, "reinserted").when(loaded, "updated").otherwise("unchanged").alias("change"),
        F.when(loaded & removed, F.lit(now).cast("timestamp")).otherwise(F.col("date_imported")).alias("date_imported"),
    )
    matched = stored.select(*keys).join(events.select(*keys), keys, "left_semi")
    inserted = events.filter("l").join(matched, keys, "left_anti").select(
        *keys, F.lit("inserted").alias("change"), F.lit(now).cast("timestamp").alias("date_imported")
    )
    return existing.unionByName(inserted)


def archive_change_history(spark: SparkSession, sf_dir: str, as_of=None, now=None) -> DataFrame:
    """Replay all archives in name order; per archive and stored table: inserted, updated, deleted, rows after."""
    inputs = Inputs(spark, sf_dir)
    names = inputs.archives()
    as_of, now = default_clock(names, as_of, now)
    lines = inputs.lines()
    parts = []
    for layout in STORED_LAYOUTS:
        changes = table_changes(lines, layout, names, as_of)
        stored = inputs.table(layout.stored_name)
        hist = M.change_history(stored, changes.loads, changes.tombstones, layout.key)
        per_archive = hist.groupBy("archive").agg(
            F.count_if("inserted").alias("inserted"),
            F.count_if("updated").alias("updated"),
            F.count_if("deleted").alias("deleted"),
        )
        base = stored.count()
        all_archives = spark.createDataFrame([(a,) for a in names], "archive string")
        x = all_archives.join(per_archive, "archive", "left").na.fill(0, ["inserted", "updated", "deleted"])
        w = Window.orderBy("archive").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        x = x.withColumn("rows_after", F.lit(base) + F.sum(F.col("inserted") - F.col("deleted")).over(w))
        parts.append(
            x.select(
                "archive",
                F.lit(layout.stored_name).alias("table_name"),
                F.col("inserted").cast("bigint"),
                F.col("updated").cast("bigint"),
                F.col("deleted").cast("bigint"),
                F.col("rows_after").cast("bigint"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_nightly_import(
    spark: SparkSession, sf_dir: str, feed: int = 0, as_of=None, now=None, force: bool = False, store_root=None
) -> DataFrame:
    """Choose the feed's next export by the ledger, apply it and record the run."""
    inputs = Inputs(spark, sf_dir)
    store = inputs.store("run_nightly_import", store_root)
    ledger = Ledger(spark, inputs, store)
    choice = next_export(inputs.table("export_listing"), ledger.state(), force).filter(F.col("feed") == feed).first()
    archive = choice["filename"] if choice is not None else None
    schema = "feed bigint, filename string, outcome string"
    if archive is None:
        return spark.createDataFrame([(feed, None, "nothing")], schema)
    as_of, now = default_clock([archive], as_of, now)
    try:
        outcome, _ = apply_archive(spark, inputs, store, archive, as_of, now, feed=feed)
    except Exception:
        outcome = "failed"
    return spark.createDataFrame([(feed, archive, outcome)], schema)


def latest_applied(spark: SparkSession, ledger_events: DataFrame, feed: int) -> str | None:
    row = latest_import(ledger_state(ledger_events).filter(F.col("success"))).filter(F.col("feed") == feed).first()
    return row["filename"] if row is not None else None


def not_yet_applied(spark: SparkSession, ledger_events: DataFrame, feed: int, names: Collection[str]) -> list[str]:
    """The archives newer than the feed's last applied one, without any that the ledger records as applied."""
    latest = latest_applied(spark, ledger_events, feed)
    applied = ledger_state(ledger_events).where(F.col("success") & (F.col("feed") == feed) & F.col("filename").isin(list(names)))
    done = {r[0] for r in applied.select("filename").collect()}
    return sorted(n for n in names if n not in done and (latest is None or n > latest))


def apply_arriving_archives(
    spark: SparkSession, inputs: Inputs, store: TableStore, feed: int, as_of, now
):
    """A ``foreachBatch`` function applying newly announced archives once each, in name order.

    A micro-batch holds rows of ``archive`` and ``path``, the folder with all
    of the archive's lines. Archives whose name is not greater than the feed's
    latest successfully applied archive (by the ledger in the store) are
    skipped; the rest of the micro-batch is applied in one pass per table.
    """

    def apply_batch(arrived: DataFrame, batch_id: int) -> None:
        paths = {r["archive"]: r["path"] for r in arrived.collect()}  # one short row for each archive
        pending = not_yet_applied(spark, Ledger(spark, inputs, store).events(), feed, list(paths))
        if pending:
            lines = spark.read.parquet(*sorted({paths[name] for name in pending}))
            apply_archives(spark, inputs, store, pending, as_of, now, feed=feed, lines=lines)

    return apply_batch
