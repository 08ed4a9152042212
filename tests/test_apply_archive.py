"""One archive applied to the stored tables, counted by a plain Python replay of its files."""

from __future__ import annotations

import datetime as dt
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from test_import_replay import decode, file_records
from transitlake import layouts as L
from transitlake.jobs import archive
from transitlake.jobs.common import Inputs

TABLES = (L.STOP, L.DEPARTURE, L.EQUIPMENT)


def replay_archive(folder, name, layout):
    """Stored keys, loaded keys, removed keys, and the numbers of rejected and held-back records."""
    files = {}
    for r in pq.read_table(f"{folder}/export_lines.parquet").to_pylist():
        if r["archive"] == name and r["member"] in (layout.data_member, layout.removed_member):
            text = bytes(r["line"]).decode("latin-1")
            files.setdefault(r["member"], {})[r["ord"]] = text.removesuffix("\r")
    cutoff = dt.datetime.strptime(re.search(r"\d{8}", name).group(0), "%Y%m%d").date() + dt.timedelta(days=4)
    keys = {layout.data_member: set(), layout.removed_member: set()}
    rejected = held = 0
    for member, lines in files.items():
        for _, _, status, text in file_records(lines.items()):
            row, ok = decode(layout, text, member == layout.removed_member) if status in ("whole", "stitched") else (None, False)
            rejected += not ok
            dated = layout.future_column if member == layout.data_member else None
            late = ok and dated and (row[dated] is None or row[dated] > cutoff)
            held += bool(late)
            if ok and not late:
                keys[member].add(tuple(row[k] for k in layout.key))
    stored = pq.read_table(f"{folder}/{layout.stored_name}.parquet").to_pylist() if layout.stored_name else []
    return {tuple(r[k] for k in layout.key) for r in stored}, keys[layout.data_member], keys[layout.removed_member], rejected, held


@pytest.mark.parametrize(("remove", "load"), [(True, True), (True, False), (False, True), (False, False)])
def test_counts_of_an_archive_equal_a_replay(spark, small_dir, scratch, remove, load):
    lines = Inputs(spark, small_dir).lines()
    name = lines.where(lines.member == L.EQUIPMENT.data_member).agg(F.max("archive")).first()[0]
    present = {r[0] for r in lines.where(lines.archive == name).select("member").distinct().collect()}
    expected = {}
    for layout in TABLES:
        if not {layout.data_member, layout.removed_member} & present:
            continue
        stored, loaded, removed, rejected, held = replay_archive(small_dir, name, layout)
        replaced = layout is L.EQUIPMENT
        gone = stored & removed if remove and not replaced else set()
        after = (stored - gone) | (loaded if load else set())
        counted = load or (remove and not replaced)
        expected[layout.table] = (len(loaded) * load, len(gone), rejected * counted, held * load, len(after))
    tables = [layout.table for layout in TABLES]
    found = archive.apply_export_archive(spark, small_dir, name, remove=remove, load=load, tables=tables, store_root=f"{scratch}/store")
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected


def test_departures_are_labelled_by_what_the_archive_did(spark, small_dir):
    name = archive.newest_archive(spark, small_dir)
    stored, loaded, removed, *_ = replay_archive(small_dir, name, L.DEPARTURE)
    labels = {key: "unchanged" for key in stored - removed}
    labels |= {key: "inserted" if key not in stored else "reinserted" if key in removed else "updated" for key in loaded}
    found = archive.stamp_first_import(spark, small_dir, name).collect()
    assert len(found) == len(labels)
    assert {tuple(r[k] for k in L.DEPARTURE.key): r["change"] for r in found} == labels


def test_changes_and_removals_are_counted_for_every_stored_table(spark, small_dir):
    name = archive.newest_archive(spark, small_dir)
    counts, removals = {}, {}
    for layout in archive.STORED_LAYOUTS:
        stored, loaded, removed, *_ = replay_archive(small_dir, name, layout)
        counts[layout.stored_name] = (len(loaded), len(stored & removed))
        removals[layout.stored_name] = (len(stored), len(stored & removed), len(stored - removed))
    assert {r[0]: tuple(r[1:]) for r in archive.count_changes(spark, small_dir, name).collect()} == counts
    assert {r[0]: tuple(r[1:]) for r in archive.apply_removals_only(spark, small_dir, name).collect()} == removals
