"""Stored copies of the tables: snapshots, compaction, databases, keyed files and layout migration."""

from __future__ import annotations

from collections import Counter

import pytest

from oracle import norm
from transitlake import sinks as S
from transitlake.plans.store import TableStore
from transitlake.sources.tables import read_table


def bag(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def test_a_snapshot_takes_the_place_of_the_last_one(spark, scratch):
    target = f"{scratch}/copy"
    assert S.current_snapshot(spark, target) is None
    S.export_snapshot(spark, {"stops": spark.range(3), "routes": spark.range(4)}, target)
    first = S.current_snapshot(spark, target)
    counts = S.export_snapshot(spark, {"stops": spark.range(5)}, target)
    assert [tuple(r) for r in counts.collect()] == [("stops", 5)]
    assert S.superseded_snapshots(spark, target) == [first]


def test_a_failed_export_leaves_the_last_snapshot_current(spark, scratch):
    target = f"{scratch}/copy"
    S.export_snapshot(spark, {"stops": spark.range(3)}, target)
    broken = spark.range(2).selectExpr("raise_error('disk full') AS id")
    with pytest.raises(Exception, match="disk full"):
        S.export_snapshot(spark, {"stops": spark.range(9), "routes": broken}, target)
    assert [tuple(r) for r in S.read_snapshot_counts(spark, target).collect()] == [("stops", 3)]
    S.export_snapshot(spark, {"stops": spark.range(7)}, target)
    assert [tuple(r) for r in S.read_snapshot_counts(spark, target).collect()] == [("stops", 7)]


def test_no_compacted_file_exceeds_the_target(spark, scratch):
    S.compact_table(spark.range(1000).selectExpr("1 AS k", "id"), f"{scratch}/t", "k", target_rows_per_file=300)
    files = spark.read.parquet(f"{scratch}/t").groupBy("_metadata.file_path").count()
    assert max(r["count"] for r in files.collect()) <= 300


def test_keyed_table_splits_a_frequent_value_read_by_one_task(spark, scratch, monkeypatch):
    monkeypatch.setattr(S, "PART_ROWS", 1000)
    joined = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(joined)
    spark.conf.set(joined, "false")  # else parts as small as these end in one file again
    try:
        rows = spark.range(0, 20_000, 1, 1).selectExpr("IF(id % 10 = 0, NULL, IF(id < 15000, 'trunk', 'r' || id % 7)) AS route", "id")
        out = S.write_keyed_table(rows, f"{scratch}/keyed", "route")
    finally:
        spark.conf.set(joined, before)
    assert sorted(r["id"] for r in out.collect()) == list(range(20_000))
    assert out.exceptAll(rows).isEmpty()
    files = out.where("route = 'trunk'").groupBy("_metadata.file_path").count().collect()
    assert max(r["count"] for r in files) < 13_500 / 2
