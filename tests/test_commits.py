"""One commit for everything a run writes, and merges that touch changed buckets only."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import random
import zipfile

import pytest
from pyspark.sql import functions as F

from transitlake import layouts as L
from transitlake.jobs import archive as A
from transitlake.jobs.common import Inputs
from transitlake.jobs.folder import import_zip_folder
from transitlake.plans import store as S
from transitlake.plans.imports import merge_into_store
from transitlake.sinks.gtfs import write_csv
from transitlake.sources.tables import STORED_TABLES

NOW = dt.datetime(2025, 6, 2)
FIRST, SECOND = "export_20250602.zip", "export_20250605.zip"


def terminals(spark, ids, name):
    rows = [(f"{k:07d}", name, None, None, None, "a.zip") for k in ids]
    return spark.createDataFrame(rows, "terminal_id string, name_fi string, name_se string, lat decimal(9,6), lon decimal(9,6), archive string")


def test_a_merge_writes_only_the_buckets_of_its_keys(spark, scratch):
    rnd = random.Random(3)
    bucketed, whole = (S.TableStore(spark, f"{scratch}/{name}", bucket_rows=rows) for name, rows in (("buckets", 50), ("whole", 10**9)))
    for store in (bucketed, whole):
        merge_into_store(store, L.TERMINAL, terminals(spark, range(1000), "old"), None, NOW)
        merge_into_store(store, L.TERMINAL, terminals(spark, range(1000, 1010), "grown"), None, NOW)  # now the table has buckets
    for turn in range(3):
        loads, gone = rnd.sample(range(1100), 2), rnd.sample(range(1100), 2)
        before = set(bucketed.read("terminals").inputFiles())
        for store in (bucketed, whole):
            merge_into_store(store, L.TERMINAL, terminals(spark, loads, f"new {turn}"), terminals(spark, gone, "").select("terminal_id", "archive"), NOW)
        left = set(bucketed.read("terminals").inputFiles())
        assert 0 < len(before - left) <= 4 and len(before & left) >= len(before) - 4
        assert bucketed.read("terminals").exceptAll(whole.read("terminals")).isEmpty()
        assert bucketed.read("terminals").count() == whole.read("terminals").count()
    files = bucketed.read("terminals").inputFiles()
    merge_into_store(bucketed, L.TERMINAL, terminals(spark, [], ""), None, NOW)
    assert bucketed.read("terminals").inputFiles() == files


@pytest.mark.parametrize("moment", ["before", "after"])
def test_a_run_stopped_at_its_commit_is_applied_once(spark, small_dir, scratch, monkeypatch, moment):
    inputs = Inputs(spark, small_dir)
    store = S.TableStore(spark, scratch, small_dir, STORED_TABLES)
    names = ["routes", "stops"]
    old = {name: store.read(name).count() for name in names}
    publish = S.publish_text

    def stopped(spark, path, text):
        if "stops" not in text:
            return publish(spark, path, text)
        if moment == "after":
            publish(spark, path, text)
        raise KeyboardInterrupt  # made up for the test: the process is ended here

    def pending():
        return A.not_yet_applied(spark, A.Ledger(spark, inputs, store).events(), 0, [FIRST])

    def apply():
        A.apply_archives(spark, inputs, store, pending(), NOW.date(), NOW, tables=["route", "stop"])

    with monkeypatch.context() as patched:
        patched.setattr(S, "publish_text", stopped)
        with pytest.raises(KeyboardInterrupt):
            apply()
    reader = S.TableStore(spark, scratch, small_dir, STORED_TABLES)
    written = [len(reader.versions(name)) for name in names]
    assert written == ([0, 0] if moment == "before" else [1, 1])
    assert pending() == ([FIRST] if moment == "before" else [])
    if moment == "before":
        assert {name: reader.read(name).count() for name in names} == old
        apply()
        assert [len(reader.versions(name)) for name in names] == [1, 1] and pending() == []


def zipped(folder, name, members):
    with zipfile.ZipFile(folder / name, "w") as target:
        for member, text in members.items():
            target.writestr(member, text)


def test_an_empty_equipment_file_empties_the_table(spark, small_dir, tmp_path):
    inputs = Inputs(spark, small_dir)
    store = S.TableStore(spark, f"{tmp_path}/store", small_dir, STORED_TABLES)
    lines = inputs.lines().where((F.col("archive") == FIRST) & (F.col("member") == "kalusto.dat")).orderBy("ord").collect()
    full = b"".join(bytes(r.line) + b"\n" for r in lines)
    counts = []
    for day, members in (("0602", {"kalusto.dat": full}), ("0603", {"readme.txt": b"no equipment\n"}), ("0604", {"kalusto.dat": b""})):
        folder = tmp_path / day
        folder.mkdir()
        zipped(folder, f"export_2025{day}.zip", members)
        outcome = import_zip_folder(spark, str(folder), inputs, store).first().outcome
        counts.append((outcome, store.read("equipment").count()))
    assert [c[0] for c in counts] == ["succeeded"] * 3
    assert counts[0][1] == counts[1][1] > 0 and counts[2][1] == 0


def test_the_ledger_has_nothing_of_archives_after_a_failed_one(spark, small_dir, tmp_path, monkeypatch):
    def full_disk(*args):
        raise OSError("storage is full")  # made up for the test

    monkeypatch.setattr(A, "apply_table", full_disk)
    inputs = Inputs(spark, small_dir)
    store = S.TableStore(spark, f"{tmp_path}/store", small_dir, STORED_TABLES)
    for name in (FIRST, SECOND):
        zipped(tmp_path, name, {"linja3.dat": b"x\n"})
    found = {r.filename: r.outcome for r in import_zip_folder(spark, str(tmp_path), inputs, store).collect()}
    assert found == {FIRST: "failed", SECOND: "pending"}
    events = store.read_appended(A.LEDGER_EVENTS).select("filename", "event").collect()
    assert sorted(map(tuple, events)) == [(FIRST, "failed"), (FIRST, "started")]


def test_csv_values_keep_their_quotes_and_blanks(spark, scratch):
    names = ['Big "Hall", north', " outer blanks ", "plain"]
    write_csv(spark.createDataFrame([(str(k), n) for k, n in enumerate(names)], "id string, name string").coalesce(1), f"{scratch}/stops.txt")
    with open(glob.glob(f"{scratch}/stops.txt/part-*")[0], newline="") as file:
        assert list(csv.reader(file)) == [["id", "name"], *([str(k), n] for k, n in enumerate(names))]
