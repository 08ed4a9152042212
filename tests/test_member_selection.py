"""Member routing with table selections, against a plain Python statement of the rule.

Lines of a stop data file, a stop removal file, a departure file, a stray
readme and an upper-case name that must not match are routed under several
include/exclude mixes; the result must equal the rule applied row by row.
"""

from __future__ import annotations

from collections import Counter

import pytest

from transitlake.sources.catalog import route_members

LINES = [
    ("a1.zip", "pysakki.dat", 0, b"1"),
    ("a1.zip", "pysakki.dat", 1, b"2"),
    ("a1.zip", "pysakki_removed.dat", 0, b"3"),
    ("a1.zip", "aikat.dat", 0, b"4"),
    ("a1.zip", "AIKAT.dat", 0, b"5"),
    ("a1.zip", "readme.txt", 0, b"6"),
    ("a2.zip", "aikat.dat", 0, b"7"),
    ("a2.zip", "aikat.dat", 1, b"   "),
]

CATALOG = {
    "pysakki.dat": ("stop", "data"),
    "pysakki_removed.dat": ("stop", "tombstone"),
    "aikat.dat": ("departure", "data"),
}


def expected(include, exclude):
    tables = {"stop", "departure"} if include is None else set(include)
    tables -= set(exclude)
    counts = Counter((a, m) for a, m, _, _ in LINES if m in CATALOG and CATALOG[m][0] in tables)
    return sorted((a, m, *CATALOG[m], n) for (a, m), n in counts.items())


@pytest.mark.parametrize(
    "include, exclude",
    [
        (None, ()),
        (["departure"], ()),
        (["departure", "stop"], ["stop"]),
        (None, ["departure"]),
        ([], ()),
        (["stop"], ["stop"]),
    ],
)
def test_selection_follows_the_rule(spark, include, exclude):
    lines = spark.createDataFrame(LINES, "archive string, member string, ord bigint, line binary")
    got = sorted(tuple(r) for r in route_members(lines, include, exclude).collect())
    assert got == expected(include, exclude)
