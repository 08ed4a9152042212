"""The SQL functions, called on a small made-up network."""

from __future__ import annotations

import datetime as dt

import pytest

from transitlake.functions.sql import register_transit_functions

D = dt.date
ROUTES = [("1", "1", D(2024, 1, 1), D(2024, 12, 31), "02"), ("1", "1", D(2024, 6, 1), D(2024, 12, 31), "06"), ("2", "1", D(2024, 1, 1), D(2024, 3, 31), None)]
SEGMENTS = [
    ("A", "1", "1", D(2024, 1, 1), D(2024, 12, 31), 1),
    ("B", "1", "1", D(2024, 8, 1), D(2024, 12, 31), 2),
    ("A", "2", "1", D(2024, 1, 1), D(2024, 3, 31), 1),
]


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        ("SELECT route_mode('02'), route_mode('99'), route_mode(NULL)", [("TRAM", "BUS", "BUS")]),
        ("SELECT route_id, stop_index FROM stop_route_segments('A', DATE'2024-02-01')", [("1", 1), ("2", 1)]),
        ("SELECT route_id FROM stop_route_segments('B', DATE'2024-07-31')", []),
        ("SELECT route_id FROM stop_route_segments('B', NULL)", [("1",)]),
        ("SELECT stop_id FROM route_route_segments('1', '1', DATE'2024-01-01', DATE'2024-08-01')", [("A",), ("B",)]),
        ("SELECT stop_id FROM route_route_segments('1', '1', DATE'2024-01-01', DATE'2024-07-31')", [("A",)]),
        ("SELECT type FROM route_segment_route('1', '1', DATE'2024-01-01', DATE'2024-12-31', DATE'2024-05-31')", [("02",)]),
        ("SELECT type FROM route_segment_route('1', '1', DATE'2024-01-01', DATE'2024-12-31', NULL)", [("06",)]),
        ("SELECT type FROM route_segment_route('3', '1', DATE'2024-01-01', DATE'2024-12-31', NULL)", []),
        ("SELECT mode FROM stop_modes('A', DATE'2024-05-31')", [("BUS",), ("TRAM",)]),
    ],
)
def test_sql_functions(spark, query, expected):
    routes = spark.createDataFrame(ROUTES, "route_id string, direction string, date_begin date, date_end date, type string")
    segments = spark.createDataFrame(
        SEGMENTS, "stop_id string, route_id string, direction string, date_begin date, date_end date, stop_index int"
    )
    stops = spark.createDataFrame([("A",), ("B",)], "stop_id string")
    register_transit_functions(spark, {"routes": routes, "route_segments": segments, "stops": stops})
    assert sorted(tuple(r) for r in spark.sql(query).collect()) == expected
