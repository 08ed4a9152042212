"""Publication of table versions: all tables of a run together, or none."""

from __future__ import annotations

import datetime as dt

import pytest

from transitlake.functions import is_blank
from transitlake.jobs.common import default_clock
from transitlake.operators import merge as M
from transitlake.operators import repair as R
from transitlake.plans.store import TableStore


@pytest.mark.parametrize("failing", ["stops", "routes", "departures"])
def test_a_failed_run_changes_no_table(spark, scratch, failing):
    store = TableStore(spark, f"{scratch}/store")
    tables = ["stops", "routes", "departures"]
    for table in tables:
        store.write(table, spark.range(1))
    with pytest.raises(ZeroDivisionError), store.together():
        for table in tables:
            store.write(table, spark.range(5))
            assert store.read(table).count() == 5  # the run itself sees what it wrote
            if table == failing:
                1 / 0
    assert [store.read(t).count() for t in tables] == [1, 1, 1]
    with store.together():
        for table in tables:
            store.write(table, spark.range(7))
    assert [TableStore(spark, f"{scratch}/store").read(t).count() for t in tables] == [7, 7, 7]


def test_the_number_of_a_broken_version_is_not_used_again(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    store.write("stops", spark.range(1))
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/store/stops/v=2")
    assert store.read("stops").count() == 1
    assert store.write("stops", spark.range(3)).count() == 3
    assert store.versions("stops") == [1, 3]


def test_rows_are_counted_for_every_version(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    assert store.row_count("stops") == 0
    store.write("stops", spark.range(3))
    with pytest.raises(ZeroDivisionError), store.together():
        store.write("stops", spark.range(5))
        assert store.row_count("stops") == 5
        1 / 0
    assert store.row_count("stops") == 3


def test_removals_without_loads(spark):
    stamp = dt.datetime(2024, 1, 1)
    store = spark.createDataFrame([(1, "a", stamp), (2, "b", stamp)], "k int, v string, date_imported timestamp")
    removed = spark.createDataFrame([(2, "x.zip"), (3, "x.zip")], "k int, archive string")
    assert [r.k for r in M.apply_changes(store, None, removed, ["k"], ["k", "v"], stamp).collect()] == [1]


def test_points_beyond_the_width_of_their_index_keep_their_text(spark):
    rows = spark.range(1, 10_003).selectExpr("'a.zip' AS archive", "'m' AS member", "id AS first_ord", "rpad('route', 24, ' ') || '12345678' || '000099887766554433' AS text")
    last = R.number_points(rows).where("first_ord = 10002").first()
    assert (last.point_index, last.text[32:]) == (10_002, "000099887766554433")


def test_a_next_line_control_is_not_blank(spark):
    rows = spark.createDataFrame([(" \t",), ("",), ("\u0085",), (" \u0085",), (" ",)], "text string")
    assert [r[0] for r in rows.select(is_blank("text")).collect()] == [True, True, False, False, True]


def test_a_clock_needs_a_date():
    with pytest.raises(ValueError, match="as_of"):
        default_clock(["latest.zip"])
