"""Key-by-key differences between two table versions, against a dictionary comparison."""

from __future__ import annotations

import random

import pytest

from transitlake.operators import keyfilter
from transitlake.operators.diff import table_diff, without_equal_rows

SCHEMA = "k1 string, k2 int, a string, b int"
COLUMNS = ["a", "b"]


def brute_diff(old, new):
    """Compare the versions as dictionaries from key to values."""
    o = {(r[0], r[1]): r[2:] for r in old}
    n = {(r[0], r[1]): r[2:] for r in new}
    out = []
    for k in o.keys() | n.keys():
        if k not in o:
            out.append((*k, "inserted", None))
        elif k not in n:
            out.append((*k, "deleted", None))
        elif o[k] != n[k]:
            changed = tuple(c for c, x, y in zip(COLUMNS, o[k], n[k]) if x != y)
            out.append((*k, "updated", changed))
    return out


def random_versions(seed):
    """Two versions with unique keys; null key parts and null values included."""
    rnd = random.Random(seed)
    keys = [(k1, k2) for k1 in ("x", "y", None) for k2 in (1, 2, 3, None)]

    def version():
        rows = []
        for k in rnd.sample(keys, 9):
            rows.append((*k, rnd.choice(["p", "q", None]), rnd.choice([1, 2, None])))
        return rows

    return version(), version()


def as_rows(df):
    return [(r.k1, r.k2, r.change, None if r.changed_columns is None else tuple(r.changed_columns)) for r in df.collect()]


def key_order(row):
    return tuple((v is None, v) for v in row[:2])


@pytest.mark.parametrize("seed", [1, 2, 3, 4, 5])
def test_diff_matches_dictionary_comparison(spark, seed):
    old, new = random_versions(seed)
    got = table_diff(spark.createDataFrame(old, SCHEMA), spark.createDataFrame(new, SCHEMA), ["k1", "k2"], COLUMNS)
    assert sorted(as_rows(got), key=key_order) == sorted(brute_diff(old, new), key=key_order)


@pytest.mark.parametrize("seed", [6, 7])
def test_diff_of_large_versions_matches_dictionary_comparison(spark, seed, monkeypatch):
    monkeypatch.setattr(keyfilter, "LARGE_TABLE", 1)
    test_diff_matches_dictionary_comparison(spark, seed)


def test_rows_equal_in_both_versions_are_not_joined(spark):
    old = spark.range(50_000).selectExpr("'x' AS k1", "CAST(id AS int) AS k2", "'p' AS a", "CAST(NULL AS int) AS b", "CAST(NULL AS string) AS c")
    moved = old.selectExpr("k1", "k2", "IF(k2 % 1000 = 0, NULL, a) AS a", "b", "IF(k2 % 1000 = 0, a, NULL) AS c")
    before, after = without_equal_rows(old, moved, ["k1", "k2"], ["a", "b", "c"])
    assert before.where("k2 % 1000 = 0").count() == after.where("k2 % 1000 = 0").count() == 50
    assert before.count() < 1000 and after.count() < 1000


def test_equal_versions_have_no_difference(spark):
    rows = [("x", 1, None, 2), ("y", None, "p", None)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert table_diff(df, df, ["k1", "k2"], COLUMNS).count() == 0


def test_default_columns_are_the_shared_non_key_columns(spark):
    old = spark.createDataFrame([("x", 1, "p", 1)], SCHEMA)
    new = spark.createDataFrame([("x", 1, "p", 2, "extra")], SCHEMA + ", c string")
    rows = as_rows(table_diff(old, new, ["k1", "k2"]))
    assert rows == [("x", 1, "updated", ("b",))]
