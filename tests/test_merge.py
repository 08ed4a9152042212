"""Applying removals and loads of many archives at once, against replaying them one by one."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from transitlake.operators import keyfilter
from transitlake.operators import merge as M

OLD = dt.datetime(2024, 1, 1)
NOW = dt.datetime(2025, 6, 1)


def replay(store, loads, tombs):
    """Archives in name order; within one, every removal before any load."""
    table = {k: (v, stamp) for k, v, stamp in store}
    for archive in sorted({a for *_, a in loads} | {a for _, a in tombs}):
        for k, a in tombs:
            if a == archive:
                table.pop(k, None)
        for k, v, a in loads:
            if a == archive:
                table[k] = (v, table[k][1] if k in table else NOW)
    return sorted((k, v, s) for k, (v, s) in table.items())


def random_changes(seed):
    rnd = random.Random(seed)
    store = [(k, f"s{k}", OLD) for k in range(0, 30, 2)]
    loads, tombs = [], []
    for archive in ["export_20250101.zip", "export_20250102.zip", "export_20250103.zip"]:
        keys = rnd.sample(range(40), 12)
        loads += [(k, f"{archive[-8:-4]}-{k}", archive) for k in keys]
        tombs += [(k, archive) for k in rnd.sample(range(45), 8)]
    return store, loads, tombs


@pytest.mark.parametrize("seed", [11, 12, 13, 14])
def test_folded_changes_equal_replay(spark, seed):
    store, loads, tombs = random_changes(seed)
    s = spark.createDataFrame(store, "k int, v string, date_imported timestamp")
    ld = spark.createDataFrame(loads, "k int, v string, archive string")
    tb = spark.createDataFrame(tombs, "k int, archive string")
    got = M.apply_changes(s, ld, tb, ["k"], ["k", "v"], NOW).collect()
    assert sorted(tuple(r) for r in got) == replay(store, loads, tombs)


@pytest.mark.parametrize("slots", [2, 1 << 28])
def test_changes_to_a_large_table_equal_replay(spark, slots, monkeypatch):
    monkeypatch.setattr(keyfilter, "LARGE_TABLE", 1)
    monkeypatch.setattr(keyfilter, "MOST_SLOTS", slots)
    test_folded_changes_equal_replay(spark, 15)


@pytest.mark.parametrize("large", [1, 1000])
def test_null_and_repeated_keys(spark, large, monkeypatch):
    """A null key matches no other, and a change applies to every copy of a stored key."""
    monkeypatch.setattr(keyfilter, "LARGE_TABLE", large)
    store = [(None, 1, "a"), (1, 1, "b"), (1, 1, "b"), (2, 1, "c"), (2, 1, "c"), (3, 1, "d"), (3, 1, "d")]
    s = spark.createDataFrame([(*row, OLD) for row in store], "k int, l int, v string, date_imported timestamp")
    loads = spark.createDataFrame([(None, 1, "x", "a.zip"), (1, 1, None, "a.zip"), (4, 1, "y", "a.zip")], "k int, l int, v string, archive string")
    gone = spark.createDataFrame([(None, 1, "a.zip"), (2, 1, "a.zip"), (5, 1, "a.zip")], "k int, l int, archive string")
    found = M.apply_changes(s, loads, gone, ["k", "l"], ["k", "l", "v"], NOW).collect()
    expected = [(None, 1, "a", OLD), (None, 1, "x", NOW), (1, 1, None, OLD), (1, 1, None, OLD), (3, 1, "d", OLD), (3, 1, "d", OLD), (4, 1, "y", NOW)]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_a_merge_reads_a_small_table_once(spark, scratch):
    spark.range(20).selectExpr("id AS k", "id AS v", "current_timestamp() AS date_imported").write.parquet(f"{scratch}/table")
    changes = spark.createDataFrame([(1, 2, "a.zip"), (30, 3, "a.zip")], "k long, v long, archive string")
    merged = M.upsert_by_key(spark.read.parquet(f"{scratch}/table"), changes, ["k"], ["k", "v"], NOW)
    assert merged._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1 and merged.count() == 21


def test_few_stored_rows_are_joined_with_few_changes(spark):
    store = spark.range(100_000).selectExpr("IF(id % 50 = 0, NULL, 'r' || id % 7) AS route", "id")
    changes = store.where("id % 100 = 1")
    hashed = F.xxhash64("route", "id")
    found = keyfilter.key_filter(changes, hashed, changes.count())
    passing = found.passing(store, hashed)
    assert changes.exceptAll(passing).isEmpty() and passing.count() < 10_000
    assert passing.unionAll(found.others(store, hashed)).exceptAll(store).isEmpty()
    assert passing.count() + found.others(store, hashed).count() == 100_000


def test_upsert_and_delete(spark):
    s = spark.createDataFrame([(1, "a", OLD), (2, "b", OLD)], "k int, v string, date_imported timestamp")
    ch = spark.createDataFrame([(2, None, "x.zip"), (3, "c", "x.zip")], "k int, v string, archive string")
    up = sorted(tuple(r) for r in M.upsert_by_key(s, ch, ["k"], ["k", "v"], NOW).collect())
    assert up == [(1, "a", OLD), (2, None, OLD), (3, "c", NOW)]
    tb = spark.createDataFrame([(2,), (2,), (9,)], "k int")
    assert sorted(tuple(r) for r in M.delete_by_key(s, tb, ["k"]).collect()) == [(1, "a", OLD)]


def test_keyless_append_keeps_duplicates(spark):
    s = spark.createDataFrame([(1, "a")], "k int, v string")
    ch = spark.createDataFrame([(1, "a"), (1, "a")], "k int, v string")
    assert M.append_rows(s, ch).count() == 3


@pytest.mark.parametrize("seed", [21, 22])
def test_change_history_equals_replay(spark, seed):
    store, loads, tombs = random_changes(seed)
    present = {k for k, *_ in store}
    expected = []
    for archive in sorted({a for *_, a in loads} | {a for _, a in tombs}):
        t = {k for k, a in tombs if a == archive}
        ld = {k for k, _, a in loads if a == archive}
        for k in sorted(t | ld):
            before = k in present
            deleted = k in t and before
            after_removal = before and k not in t
            expected.append((k, archive, deleted, k in ld and not after_removal, k in ld and after_removal))
            if k in t:
                present.discard(k)
            if k in ld:
                present.add(k)
    s = spark.createDataFrame(store, "k int, v string, date_imported timestamp")
    got = M.change_history(
        s,
        spark.createDataFrame(loads, "k int, v string, archive string"),
        spark.createDataFrame(tombs, "k int, archive string"),
        ["k"],
    ).collect()
    assert sorted(tuple(r) for r in got) == sorted(expected)
