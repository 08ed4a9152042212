"""Earliest arrivals against a traveller who tries every single departure."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from transitlake.jobs import service
from transitlake.operators import journeys
from transitlake.operators.timetable import WEEKDAYS

START = 7 * 60
VERSION = "route_id string, direction string, date_begin date, date_end date"


def arrivals(departures, segments, stops, date):
    """Rides every departure that can be caught until no arrival gets earlier."""
    versions = {}
    for s in segments:
        versions.setdefault((s.route_id, s.direction, s.date_begin, s.date_end), {})[s.stop_index] = (s.stop_id, s.duration)
    rides = []
    for d in departures:
        if d.date_begin <= date <= d.date_end and d.day_type == WEEKDAYS[date.weekday()]:
            calls = [call for _, call in sorted(versions.get((d.route_id, d.direction, d.date_begin, d.date_end), {}).items())]
            minute = begun = d.hours * 60 + d.minutes + 1440 * bool(d.is_next_day)
            at = next((k for k, (stop, _) in enumerate(calls) if stop == d.stop_id), len(calls))
            for stop, duration in calls[at + 1 :]:
                if duration is None or duration < 0:
                    break
                minute += duration
                rides.append((d.stop_id, begun, stop, minute))
    terminal = {s.stop_id: s.terminal_id for s in stops if s.terminal_id is not None}
    members = {}
    for stop, name in terminal.items():
        members.setdefault(name, []).append(stop)
    found = set()
    for origin, own in members.items():
        best, changed = dict.fromkeys(own, START), True
        while changed:
            changed = False
            for stop, begun, other, minute in rides:
                if best.get(stop, math.inf) <= begun and minute < best.get(other, math.inf):
                    best |= dict.fromkeys(members.get(terminal.get(other), [other]), minute)
                    changed = True
        found |= {(origin, stop, minute) for stop, minute in best.items()}
    return found


@pytest.mark.parametrize("date", [dt.date(2025, 6, 1), dt.date(2025, 6, 2)])
def test_arrivals_match_single_departures(spark, odd_dir, date):
    tables = [spark.read.parquet(f"{odd_dir}/{name}.parquet").collect() for name in ("departures", "route_segments", "stops")]
    found = service.travel_times_from_terminals(spark, odd_dir, date, START).collect()
    expected = arrivals(*tables, date)
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert any(minute > START for _, _, minute in expected)


def test_arrivals_in_a_dense_network(spark):
    """Random lines that pass stops twice, break off, stand still, and meet at terminals."""
    draw, date = random.Random(5), dt.date(2025, 6, 2)
    names = [f"s{k}" for k in range(30)]
    stops = [(name, draw.choice([None, None, "A", "B", "C"])) for name in names[:25]]
    versions = [(str(k), draw.choice("12"), date, date) for k in range(12)]
    segments = [(*v, k, draw.choice(names), draw.choice([None, -1, 0, *range(1, 9)])) for v in versions for k in range(1, 9)]
    calls = [(*s[:4], s[5]) for s in segments]
    departures = [(*draw.choice(calls), "Ma", draw.randrange(6, 10), draw.randrange(60), draw.random() < 0.1) for _ in range(300)]
    tables = [
        spark.createDataFrame(departures, VERSION + ", stop_id string, day_type string, hours int, minutes int, is_next_day boolean"),
        spark.createDataFrame(segments, VERSION + ", stop_index int, stop_id string, duration int"),
        spark.createDataFrame(stops, "stop_id string, terminal_id string"),
    ]
    found = [tuple(r) for r in journeys.earliest_arrivals(*tables, date, START).collect()]
    expected = arrivals(*[table.collect() for table in tables], date)
    assert len(found) == len(expected) > 60 and set(found) == expected
