"""Timetable history, calendar days, rides between modes, distances to lines and the GTFS feed."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from oracle import compare
from transitlake.jobs import service
from transitlake.operators import access, timetable

D = dt.date
VERSION = "route_id string, direction string, date_begin date, date_end date"


@pytest.mark.parametrize("name", sorted(service.SERVICE_SQL))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_service_question_matches_sql(spark, request, folder, name):
    sf_dir = request.getfixturevalue(folder)
    assert compare(getattr(service, name)(spark, sf_dir), sf_dir, service.SERVICE_SQL[name]) == []


def test_interrupted_version_gives_a_span_before_and_after(spark):
    rows = [
        ("1", "1", D(2025, 1, 1), D(2025, 1, 31), "02"),
        ("1", "1", D(2025, 1, 10), D(2025, 1, 12), "02"),
        ("1", "1", D(2025, 2, 5), D(2025, 2, 1), "02"),  # ends before it begins
    ]
    found = timetable.route_history(spark.createDataFrame(rows, VERSION + ", type string")).orderBy("valid_from").collect()
    assert [(r.valid_from.day, r.valid_to.day, r.date_begin.day) for r in found] == [(1, 9, 1), (10, 12, 10), (13, 31, 1)]


def test_service_follows_exception_and_replacement_days(spark):
    """Monday to Thursday: an ordinary day, an exclusive exception, one that keeps its day type, a replaced morning."""
    departures = spark.createDataFrame(
        [("7", "1", D(2025, 6, 1), D(2025, 6, 30), day, hour, 0, False) for day in ("Ma", "Ti", "Ke", "To", "Su", "E1") for hour in (6, 12)],
        VERSION + ", day_type string, hours int, minutes int, is_next_day boolean",
    )
    exceptions = spark.createDataFrame(
        [(D(2025, 6, 3), "E1", "Ti", 1), (D(2025, 6, 4), "E1", "Ke", None)],
        "date_in_effect date, exception_day_type string, day_type string, exclusive int",
    )
    replacements = spark.createDataFrame(
        [(D(2025, 6, 5), "Su", "01", "To", None, "0900"), (D(2025, 6, 2), "Su", "01", "Pe", None, None)],
        "date_in_effect date, replacing_day_type string, scope string, day_type string, time_begin string, time_end string",
    )
    args = (exceptions, replacements, D(2025, 6, 2), D(2025, 6, 5))
    found = timetable.service_by_day(departures, *args).orderBy("service_date").collect()
    assert [(r.service_date.day, r.departures, r.first_minute, r.last_minute) for r in found] == [
        (2, 2, 360, 720),
        (3, 2, 360, 720),
        (4, 4, 360, 720),
        (5, 2, 360, 720),
    ]
    running = {(r.service_date.day, r.day_type) for r in timetable.running_day_types(*args).collect()}
    assert running == {(2, "Ma"), (3, "E1"), (4, "E1"), (4, "Ke"), (5, "To"), (5, "Su")}


def shortest_minutes(segments, routes, date):
    """Relaxes every single ride until nothing changes."""
    versions, best = {}, {}
    for s in {(r.route_id, r.direction, r.date_begin, r.date_end, r.stop_index, r.stop_id, r.duration) for r in segments}:
        if s[2] <= date <= s[3]:
            versions.setdefault(s[:4], []).append(s[4:])
    modes = {(r.route_id, r.direction, r.date_begin, r.date_end): r.mode for r in routes}
    rides = []
    for key, stops in versions.items():
        stops.sort()
        best |= {(stop, modes[key]): 0 for _, stop, _ in stops if key in modes}
        rides += [(a[1], b[1], b[2]) for a, b in zip(stops, stops[1:]) if b[2] is not None and b[2] >= 0]
    changed = True
    while changed:
        changed = False
        for a, b, minutes in rides:
            for mode in access.MODES:
                if (b, mode) in best and best[b, mode] + minutes < best.get((a, mode), math.inf):
                    best[a, mode], changed = best[b, mode] + minutes, True
    return {(stop, mode, minutes) for (stop, mode), minutes in best.items()}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_minutes_to_each_mode_match_single_rides(spark, request, folder):
    sf_dir = request.getfixturevalue(folder)
    segments = spark.read.parquet(f"{sf_dir}/route_segments.parquet").collect()
    routes = service.timetable.route_types(spark.read.parquet(f"{sf_dir}/routes.parquet"))
    modes = routes.withColumn("mode", access.route_mode("type")).collect()
    found = service.minutes_to_each_mode(spark, sf_dir).collect()
    assert len(found) == len({(r.stop_id, r.mode) for r in found})
    assert {tuple(r) for r in found} == shortest_minutes(segments, modes, service.NETWORK_DATE)


def test_distance_to_line(spark):
    """Beside a piece, beyond an end, a line of one point, and the same line reversed."""
    line = [(24.90, 60.20), (24.94, 60.20), (24.94, 60.25)]
    cases = [(24.92, 60.21, line), (24.92, 60.21, line[::-1]), (24.88, 60.20, line), (24.90, 60.21, line[:1])]
    rows = spark.createDataFrame(cases, "lon double, lat double, geom array<struct<lon: double, lat: double>>")
    found = [r[0] for r in rows.select(access.distance_to_line(rows.lon, rows.lat, rows.geom)).collect()]
    north, west = 1114.2, 1109.4  # metres of 0.01 degrees of latitude and 0.02 of longitude there
    assert found == pytest.approx([1109.4, 1109.4, west, north], rel=0.01)


def test_distance_to_line_works_out_each_angle_once(spark):
    """Metres of a degree take five cosines: once for a piece of the line, once for its nearest place."""
    rows = spark.createDataFrame([], "lon double, lat double, geom array<struct<lon: double, lat: double>>")
    assert str(access.distance_to_line(rows.lon, rows.lat, rows.geom)).lower().count("cos(") <= 10


def test_gtfs_feed_is_whole(spark, small_dir, scratch):
    times = service.export_gtfs_feed(spark, small_dir, f"{scratch}/feed")

    def file(name):
        return spark.read.csv(f"{scratch}/feed/{name}", header=True)

    departures = spark.read.parquet(f"{small_dir}/departures.parquet").count()
    left_out = file("left_out")
    assert times.count() == file("stop_times.txt").count() == departures - left_out.count()
    assert {r[0] for r in left_out.select("reason").distinct().collect()} <= {"unknown stop", "unknown route version"}
    for child, parent, key in [
        ("stop_times", "trips", "trip_id"),
        ("stop_times", "stops", "stop_id"),
        ("trips", "routes", "route_id"),
        ("trips", "calendar", "service_id"),
        ("routes", "agency", "agency_id"),
    ]:
        assert file(f"{child}.txt").join(file(f"{parent}.txt"), key, "left_anti").isEmpty()
        assert file(f"{parent}.txt").count() == file(f"{parent}.txt").select(key).distinct().count()
    trips = times.select("trip_id", *service.timetable.ROUTE_KEY, "day_type", "departure_id", "extra_departure").distinct()
    assert trips.count() == trips.select("trip_id").distinct().count() == file("trips.txt").count()
    assert all(list(row)[1:8].count("1") == 1 for row in file("calendar.txt").collect())


def test_walking_transfers_match_all_pairs(spark):
    """Crowded stops, two at one place, stops across the date line and near the pole."""
    draw = random.Random(4)
    places = [(60.17 + draw.random() / 100, 24.94 + draw.random() / 50) for _ in range(60)]
    places += [places[0], (-17.0, 179.9995), (-17.0, -179.9995), (89.9995, 10.0), (89.9995, -170.0), (None, 24.9)]
    stops = spark.createDataFrame([(f"{k:02}", *place) for k, place in enumerate(places)], "stop_id string, lat double, lon double")
    found = {(int(r.from_stop_id), int(r.to_stop_id)): r.distance_m for r in access.walking_transfers(stops, 300).collect()}

    def distance(a, b):
        """Metres on a sphere of the mean radius, good to half a percent."""
        (p, x), (q, y) = ([math.radians(v) for v in places[k]] for k in (a, b))
        half = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((x - y) / 2) ** 2
        return 2 * 6371008.8 * math.asin(math.sqrt(half))

    for a in range(len(places) - 1):
        for b in range(len(places) - 1):
            metres = distance(a, b)
            if a != b and metres < 297:
                assert found[a, b] == pytest.approx(metres, rel=0.01, abs=1) and found[a, b] == found[b, a]
            elif a == b or metres > 303:
                assert (a, b) not in found
    assert found[0, 60] == 0 and len(places) - 1 not in {stop for pair in found for stop in pair}
