"""Geometry points of one route version split over several runs of one archive."""

from __future__ import annotations

import datetime as dt
import tempfile

from transitlake.jobs import records

ARCHIVE = "export_20250603.zip"


def point_line(route: str, index: int, y: int, x: int) -> bytes:
    """One geometry record: route version key, stop, node type, index and grid coordinates."""
    text = "1" + route.ljust(6) + "1" + "20250101" + "20251231" + "1020101" + "P" + str(index).zfill(4)
    return (text + str(y).zfill(7) + str(x).zfill(7)).encode("latin-1")


def write_lines(spark, rows) -> str:
    folder = tempfile.mkdtemp(prefix="geometry-runs-")
    df = spark.createDataFrame(
        [(ARCHIVE, "reittimuoto.dat", o, line) for o, line in rows],
        "archive string, member string, ord bigint, line binary",
    )
    df.write.parquet(f"{folder}/export_lines.parquet")
    return folder


def test_a_key_that_comes_back_is_a_conflict_and_its_last_run_wins(spark):
    # Route 1817A, then 1500, then 1817A again: two runs of 1817A in one archive.
    rows = [
        (0, point_line("1817A", 1, 6682825, 2540546)),
        (1, point_line("1817A", 2, 6682800, 2540500)),
        (2, point_line("1817A", 3, 6682790, 2540480)),
        (3, point_line("1500", 1, 6672000, 2550000)),
        (4, point_line("1500", 2, 6672100, 2550100)),
        (6, point_line("1817A", 7, 6682700, 2540400)),
        (7, point_line("1817A", 8, 6682650, 2540350)),
    ]
    folder = write_lines(spark, rows)
    got = [r.asDict() for r in records.shape_run_conflicts(spark, folder).collect()]
    assert got == [
        {
            "archive": ARCHIVE,
            "route_id": "1817A",
            "direction": "1",
            "date_begin": dt.date(2025, 1, 1),
            "date_end": dt.date(2025, 12, 31),
            "runs": 2,
            "winning_run": 6,
            "points_discarded": 3,
        }
    ]
    lines = {r.route_id: r.points for r in records.route_lines_from_runs(spark, folder).collect()}
    assert lines == {"1817A": 2, "1500": 2}


def test_a_blank_line_inside_a_run_does_not_split_it(spark):
    rows = [
        (0, point_line("1817A", 1, 6682825, 2540546)),
        (1, b" "),
        (2, point_line("1817A", 2, 6682800, 2540500)),
    ]
    folder = write_lines(spark, rows)
    assert records.shape_run_conflicts(spark, folder).count() == 0
