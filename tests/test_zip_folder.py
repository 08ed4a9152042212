"""Import of a folder of ZIP files: outcomes, ledger, stored tables, a second run and a run that fails."""

from __future__ import annotations

import zipfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from transitlake.jobs import archive as A
from transitlake.jobs.common import Inputs
from transitlake.jobs.folder import import_zip_folder
from transitlake.jobs.imports import import_routes
from transitlake.operators.decode import dedupe_by_key
from transitlake.plans.store import TableStore
from transitlake.sources.tables import STORED_TABLES

#: Two sound archives around a damaged one, after one that was applied long ago.
OLD, FIRST, DAMAGED, SECOND = (f"export_{day}.zip" for day in ("20250528", "20250602", "20250604", "20250605"))


@pytest.fixture
def zips(spark, small_dir, tmp_path):
    lines = spark.read.parquet(f"{small_dir}/export_lines.parquet").where(F.col("archive").isin(OLD, FIRST, SECOND))
    members = defaultdict(list)
    for row in lines.orderBy("archive", "member", "ord").collect():
        members[row.archive, row.member].append(bytes(row.line) + b"\n")
    folder = tmp_path / "zips"
    folder.mkdir()
    for (name, member), rows in members.items():
        with zipfile.ZipFile(folder / name, "a", zipfile.ZIP_DEFLATED) as target:
            target.writestr(member, b"".join(rows))
    whole = (folder / FIRST).read_bytes()
    (folder / DAMAGED).write_bytes(whole[: len(whole) // 2])  # made up for the test: a transfer that broke off
    return str(folder)


def run(spark, zips, small_dir, store, **options):
    result = import_zip_folder(spark, zips, Inputs(spark, small_dir), store, include=["route", "equipment"], **options)
    return {r.filename: r for r in result.collect()}


def test_folder_is_applied_once(spark, zips, small_dir, scratch):
    store = TableStore(spark, f"{scratch}/store", small_dir, STORED_TABLES)
    found = run(spark, zips, small_dir, store)
    assert {n: r.outcome for n, r in found.items()} == {OLD: "skipped", FIRST: "succeeded", DAMAGED: "corrupt", SECOND: "succeeded"}
    routes = store.read("routes")
    expected = import_routes(spark, small_dir, [FIRST, SECOND])
    assert routes.exceptAll(expected.select(*routes.columns)).isEmpty() and routes.count() == expected.count()
    ledger = A.Ledger(spark, Inputs(spark, small_dir), store).state().where(F.col("feed") == 0)
    state = {r.filename: (r.success, r.file_error) for r in ledger.collect()}
    assert state[FIRST] == state[SECOND] == (True, False) and state[DAMAGED][1]
    again = run(spark, zips, small_dir, store)
    assert {r.outcome for r in again.values()} == {"skipped"} and len(store.versions("routes")) == 1


def test_counts_are_those_of_single_archives(spark, zips, small_dir, scratch):
    """A run over both archives counts for each what applying them one after the other counts."""
    found = run(spark, zips, small_dir, TableStore(spark, f"{scratch}/together", small_dir, STORED_TABLES))
    inputs, store = Inputs(spark, small_dir), TableStore(spark, f"{scratch}/single", small_dir, STORED_TABLES)
    as_of, now = A.default_clock([SECOND])
    for name in (FIRST, SECOND):
        _, rows = A.apply_archive(spark, inputs, store, name, as_of, now, tables=["route", "equipment"])
        assert tuple(found[name])[2:] == tuple(sum(row[i] for row in rows) for i in (1, 2, 3))


def test_counts_are_not_worked_out_again_when_read(spark, zips, small_dir, scratch):
    store = TableStore(spark, f"{scratch}/store", small_dir, STORED_TABLES)
    result = import_zip_folder(spark, zips, Inputs(spark, small_dir), store, include=["route"])
    assert "parquet" not in result._jdf.queryExecution().optimizedPlan().toString()


def test_first_records_are_found_by_key_alone(spark):
    rows = spark.createDataFrame([("a", 1, 0, "x"), ("a", 1, 1, "y"), ("a", None, 2, "z"), ("a", None, 3, None)], "archive string, k int, first_ord long, v string")
    first = dedupe_by_key(rows, ["k"])
    assert first.columns == rows.columns
    assert {tuple(r) for r in first.collect()} == {("a", 1, 0, "x"), ("a", None, 2, "z")}
    assert "min_by" not in first.select("archive", "k")._jdf.queryExecution().optimizedPlan().toString()


def test_archives_after_a_failure_stay_pending(spark, zips, small_dir, scratch, monkeypatch):
    apply_table = A.apply_table

    def fail_on_second(store, lines, layout, archives, *args):
        if SECOND in archives:
            raise OSError("storage is full")  # made up for the test
        return apply_table(store, lines, layout, archives, *args)

    monkeypatch.setattr(A, "apply_table", fail_on_second)
    store = TableStore(spark, f"{scratch}/store", small_dir, STORED_TABLES)
    found = run(spark, zips, small_dir, store)
    assert [found[n].outcome for n in (FIRST, DAMAGED, SECOND)] == ["succeeded", "corrupt", "failed"]
    assert found[SECOND].rows_loaded == 0 and len(store.versions("routes")) == 1
