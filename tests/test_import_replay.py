"""The table imports against a plain Python replay of the archives.

The replay reads each member file line by line, rejoins broken records with a
buffer, slices and types the fields, drops rejects and rows dated too far
ahead, keeps the first record per key and applies each archive's removals and
then its loads to a dictionary keyed like the stored table. The Spark import
must end with exactly the same rows.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from oracle import norm
from test_repair import sequential_records
from transitlake import layouts as L
from transitlake.jobs import imports

WHITESPACE = " \t\n\x0b\f\r\xa0"


def blank(text):
    return text.strip(WHITESPACE) == ""


def file_records(lines):
    """sequential_records, with the same blank-line rule as the export fields."""
    kept = [(o, t) for o, t in lines if not blank(t)]
    return sequential_records(kept)


def typed(field, text):
    """(value, failed) of one trimmed field text."""
    if text is None:
        return None, False
    if field.type == L.INTEGER:
        m = re.match(r"[+-]?[0-9]+", text)
        value = int(m.group(0)) if m else None
        if value is not None and not -(2**31) <= value < 2**31:
            value = None
        return value, value is None
    if field.type == L.DECIMAL:
        m = re.match(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)", text)
        value = Decimal(m.group(0)).quantize(Decimal("0.000001"), ROUND_HALF_UP) if m else None
        if value is not None and abs(value) >= 1000:
            value = None
        return value, value is None
    if field.type == L.DATE:
        try:
            value = dt.datetime.strptime(text, "%Y%m%d").date() if len(text) == 8 and text.isdigit() else None
        except ValueError:
            value = None
        return value, value is None
    if field.type == L.BOOLEAN:
        value = {"1": True, "0": False}.get(text)
        return value, value is None
    if field.domain:
        value = text if text in field.domain else None
        return value, value is None
    return text, False


def decode(layout, text, key_only):
    """(row dict, ok) of one record text."""
    keys = set(layout.key)
    required = set(layout.key if key_only else layout.required)
    row, ok = {}, True
    for f, pos in layout.positions():
        if key_only and f.name not in keys:
            continue
        raw = text[pos - 1 : pos - 1 + f.length].strip(WHITESPACE) or None
        if raw is None and f.default is not None:
            raw = f.default
        value, failed = typed(f, raw)
        ok = ok and not failed and not (f.name in required and raw is None)
        row[f.name] = value
    return row, ok


def replay_table(folder, layout):
    lines = pq.read_table(f"{folder}/export_lines.parquet").to_pylist()
    files = {}
    for r in lines:
        if r["member"] in (layout.data_member, layout.removed_member):
            text = bytes(r["line"]).decode("latin-1")
            files.setdefault((r["archive"], r["member"]), {})[r["ord"]] = text[:-1] if text.endswith("\r") else text
    archives = sorted({r["archive"] for r in lines})
    as_of = max(dt.datetime.strptime(re.search(r"\d{8}", a).group(0), "%Y%m%d").date() for a in archives)
    now = dt.datetime.combine(as_of, dt.time(0, 0))
    cutoff = as_of + dt.timedelta(days=4)

    store = {}
    for row in pq.read_table(f"{folder}/{layout.stored_name}.parquet").to_pylist() if layout.stored_name else ():
        store[tuple(row[k] for k in layout.key)] = row
    for archive in archives:
        if layout is L.EQUIPMENT and (archive, layout.data_member) in files:
            store = {}  # this table is replaced as a whole
        for first, _, status, text in file_records(files.get((archive, layout.removed_member), {}).items()):
            if layout is not L.EQUIPMENT and status in ("whole", "stitched"):
                row, ok = decode(layout, text, key_only=True)
                if ok:
                    store.pop(tuple(row[k] for k in layout.key), None)
        seen = set()
        for first, _, status, text in sorted(file_records(files.get((archive, layout.data_member), {}).items())):
            if status not in ("whole", "stitched"):
                continue
            row, ok = decode(layout, text, key_only=False)
            dated = layout.future_column
            if not ok or dated and (row[dated] is None or row[dated] > cutoff):
                continue
            key = tuple(row[k] for k in layout.key)
            if key in seen:
                continue
            seen.add(key)
            stamp = store[key]["date_imported"] if key in store else now
            store[key] = {**row, "date_imported": stamp}
    names = [f.name for f in L.stored_schema(layout).fields]
    for row in store.values():
        if layout.has_point:
            known = row["lon"] is not None and row["lat"] is not None
            row["point"] = (float(row["lon"]), float(row["lat"])) if known else None
    return [tuple(r.get(n) for n in names) for r in store.values()], names


def check_import(spark, sf_dir, layout, job):
    expected, names = replay_table(sf_dir, layout)
    got = job(spark, sf_dir)
    assert got.columns == names
    a = Counter(tuple(norm(v) for v in r) for r in got.collect())
    b = Counter(tuple(norm(v) for v in r) for r in expected)
    assert expected and list((a - b).elements())[:3] == [] and list((b - a).elements())[:3] == []


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_departures_import_equals_replay(spark, request, folder):
    check_import(spark, request.getfixturevalue(folder), L.DEPARTURE, imports.import_departures)


@pytest.mark.parametrize(
    ("layout", "job"),
    [
        (L.STOP, imports.import_stops),
        (L.TERMINAL, imports.import_terminals),
        (L.STOP_AREA, imports.import_stop_areas),
        (L.LINE, imports.import_line_names),
        (L.ROUTE, imports.import_routes),
        (L.ROUTE_SEGMENT, imports.import_route_segments),
        (L.NOTE, imports.import_notes),
        (L.EQUIPMENT, imports.replace_equipment),
        (L.EXCEPTION_DAYS_CALENDAR, imports.import_exception_days_calendar),
        (L.EXCEPTION_DAYS, imports.import_exception_days),
        (L.REPLACEMENT_DAYS_CALENDAR, imports.import_replacement_days_calendar),
    ],
    ids=lambda x: getattr(x, "table", ""),
)
def test_table_import_equals_replay(spark, small_dir, layout, job):
    check_import(spark, small_dir, layout, job)
