"""All values that a key ever had, against a replay of one archive after another."""

from __future__ import annotations

import random

from transitlake.jobs import imports
from transitlake.operators.merge import value_history


def replay(stored, events, archives):
    """Spans of equal values of each key, from the state after every archive."""
    states, table = [dict(stored)], dict(stored)
    for archive in archives:
        for key in [key for name, key in events["removed"] if name == archive]:
            table.pop(key, None)
        table |= {key: value for name, key, value in events["loaded"] if name == archive}
        states.append(dict(table))
    found = set()
    for key in {key for state in states for key in state}:
        version, since, held = 0, None, None
        for name, state in zip([None, *archives, "end"], [*states, {}]):
            now = (state[key],) if key in state else None
            if now != held and held is not None:
                found.add((key, version, since, None if name == "end" else name, held[0]))
            if now != held and now is not None:
                version, since = version + 1, name
            held = now
        # a span that reaches the last state still holds
    return found


def test_history_matches_replay(spark):
    draw = random.Random(8)
    archives = [f"a{k}" for k in range(6)]
    stored = {key: draw.choice([1, None]) for key in range(6)}
    places = [(archive, key) for archive in archives for key in range(9)]
    loaded = [(*place, draw.choice([1, 2, None])) for place in places if draw.random() < 0.4]
    removed = [place for place in places if draw.random() < 0.3]
    loads = spark.createDataFrame(loaded, "archive string, k int, v int")
    gone = spark.createDataFrame(removed, "archive string, k int")
    found = value_history(spark.createDataFrame(list(stored.items()), "k int, v int"), loads, gone, ["k"], ["k", "v"])
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, replay(stored, {"loaded": loaded, "removed": removed}, archives)))


def test_unchanged_rows_are_not_ordered(spark):
    """They skip the windows, while null, repeated and contradicting keys keep their spans."""
    stored = [(None, 1), (None, 1), (1, 1), (2, 1), (2, 1), (3, 1), (3, 2), (4, None), (5, 1), *((k, k) for k in range(10, 60))]
    loaded = [("a", 1, 2), ("b", None, 3), ("b", 5, 1), ("b", 7, None)]
    loads = spark.createDataFrame(loaded, "archive string, k int, v int")
    gone = spark.createDataFrame([("b", 5), ("c", 1), ("c", 8)], "archive string, k int")
    found = value_history(spark.createDataFrame(stored, "k int, v int"), loads, gone, ["k"], ["k", "v"])
    expected = {(None, 1, None, "b", 1), (None, 2, "b", None, 3), (1, 1, None, "a", 1), (1, 2, "a", "c", 2), (2, 1, None, None, 1)}
    expected |= {(4, 1, None, None, None), (5, 1, None, None, 1), (7, 1, "b", None, None)} | {(k, 1, None, None, k) for k in range(10, 60)}
    rows = [tuple(r) for r in found.collect()]
    assert sorted(repr(r) for r in rows if r[0] != 3) == sorted(map(repr, expected))
    assert sorted((r[1], r[4]) for r in rows if r[0] == 3) in ([(1, 1), (2, 2)], [(1, 2), (2, 1)])  # in either order
    assert "LeftAnti" in found._jdf.queryExecution().optimizedPlan().toString()


def test_departure_history_begins_and_ends_with_the_table(spark, small_dir):
    history = imports.departure_history(spark, small_dir).cache()
    stored = spark.read.parquet(f"{small_dir}/departures.parquet").drop("date_imported")
    for column, table in (("known_from", stored), ("known_to", imports.import_departures(spark, small_dir).drop("date_imported"))):
        held = history.where(f"{column} IS NULL").select(*table.columns)
        assert held.exceptAll(table).isEmpty() and table.exceptAll(held).isEmpty()
    assert history.where("known_from >= known_to").isEmpty()
    history.unpersist()
