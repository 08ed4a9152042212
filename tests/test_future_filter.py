"""The future-row filter at its boundary: as_of + 4 days is kept, one day later is not.

A null tested date drops the row; layouts without a tested date column
(stops, geometry) keep every row.
"""

from __future__ import annotations

import datetime as dt

from transitlake import layouts as L
from transitlake.operators.decode import filter_future_rows

AS_OF = dt.date(2025, 6, 1)


def test_route_rows_up_to_four_days_ahead_are_kept(spark):
    rows = [
        ("r1", dt.date(2025, 5, 1)),
        ("r2", dt.date(2025, 6, 4)),
        ("r3", dt.date(2025, 6, 5)),
        ("r4", dt.date(2025, 6, 6)),
        ("r5", None),
    ]
    df = spark.createDataFrame(rows, "route_id string, date_begin date")
    kept = sorted(r.route_id for r in filter_future_rows(df, L.ROUTE, AS_OF).collect())
    assert kept == ["r1", "r2", "r3"]


def test_calendar_rows_are_tested_on_their_effective_date(spark):
    rows = [("k1", dt.date(2025, 6, 5)), ("k2", dt.date(2025, 6, 6)), ("k3", None)]
    df = spark.createDataFrame(rows, "scope string, date_in_effect date")
    kept = sorted(r.scope for r in filter_future_rows(df, L.REPLACEMENT_DAYS_CALENDAR, AS_OF).collect())
    assert kept == ["k1"]


def test_layouts_without_a_tested_date_keep_every_row(spark):
    df = spark.createDataFrame([("s1", None), ("s2", dt.date(2030, 1, 1))], "stop_id string, date_begin date")
    assert filter_future_rows(df, L.STOP, AS_OF).count() == 2
    assert filter_future_rows(df, L.GEOMETRY, AS_OF).count() == 2
