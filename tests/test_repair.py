"""Line repair against a sequential reading of each file.

The repair runs distributed: files are cut into blocks of ``ord`` values and
values are carried across blocks. A tiny block size makes every small test
file span many blocks, so the carries are exercised; the result must equal a
plain loop over each file's lines in order.
"""

from __future__ import annotations

import random
from collections import Counter

import pytest

from transitlake.operators import repair as R

SCHEMA = "archive string, member string, ord bigint, text string"


def sequential_records(lines, gap=1, filler=" "):
    """Records of one file's (ord, text) lines, read one line at a time."""
    out, buf, blen, first, width = [], [], 0, None, 0
    for o, text in sorted(lines):
        if text.strip(" \t") == "":
            continue
        width = max(width, len(text))
        new_len = len(text) if not buf else blen + gap + len(text)
        buf = buf + [text]
        first = o if first is None else first
        if new_len == width:
            out.append((first, len(buf), "whole" if len(buf) == 1 else "stitched", filler.join(buf)))
        elif new_len > width:
            out.append((first, len(buf), "overshoot", "\n".join(buf)))
        else:
            blen = new_len
            continue
        buf, blen, first = [], 0, None
    if buf:
        out.append((first, len(buf), "dangling", "\n".join(buf)))
    return out


def random_files(seed, files=4, n=40):
    rnd = random.Random(seed)
    rows = []
    for f in range(files):
        archive, member = f"export_2025010{f % 3}.zip", f"m{f}.dat"
        o = rnd.randint(0, 5)
        for _ in range(n):
            kind = rnd.random()
            if kind < 0.1:
                text = " " * rnd.randint(0, 3)
            elif kind < 0.6:
                text = "x" * 9
            else:
                text = "y" * rnd.randint(1, 8)
            rows.append((archive, member, o, text))
            o += rnd.randint(1, 3)
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize(("block_ords", "long_island"), [(4, 1000), (1 << 20, 1000), (4, 1), (1 << 20, 1)])
def test_stitching_equals_sequential_reading(spark, seed, block_ords, long_island):
    rows = random_files(seed)
    got = R.repair_lines(spark.createDataFrame(rows, SCHEMA), block_ords=block_ords, long_island=long_island).collect()
    by_file = {}
    for a, m, o, t in rows:
        by_file.setdefault((a, m), []).append((o, t))
    expected = sorted(
        (a, m, *rec) for (a, m), lines in by_file.items() for rec in sequential_records(lines)
    )
    assert sorted(tuple(r) for r in got) == expected


def test_running_width_is_longest_line_so_far(spark):
    rows = random_files(7, files=2, n=30)
    kept = [r for r in rows if r[3].strip(" \t")]
    got = R.running_width(spark.createDataFrame(kept, SCHEMA), block_ords=3).collect()
    expected = []
    for f in sorted({(a, m) for a, m, _, _ in kept}):
        width = 0
        for a, m, o, t in sorted(r for r in kept if (r[0], r[1]) == f):
            width = max(width, len(t))
            expected.append((a, m, o, t, len(t), width))
    assert sorted((r.archive, r.member, r.ord, r.text, r.length, r.width) for r in got) == sorted(expected)


def test_embedded_break_is_rejoined_with_a_space(spark):
    # A made-up two-field record split after "Tööl" by a line break in the name.
    rows = [
        ("a.zip", "pysakki.dat", 0, "1Kamppi    "),
        ("a.zip", "pysakki.dat", 1, "2Tööl"),
        ("a.zip", "pysakki.dat", 2, "ö 123"),
        ("a.zip", "pysakki.dat", 3, "3Hanken"),
    ]
    got = sorted(tuple(r) for r in R.repair_lines(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [
        ("a.zip", "pysakki.dat", 0, 1, "whole", "1Kamppi    "),
        ("a.zip", "pysakki.dat", 1, 2, "stitched", "2Tööl ö 123"),
        ("a.zip", "pysakki.dat", 3, 1, "dangling", "3Hanken"),
    ]


def test_label_runs_and_renumbering(spark):
    rnd = random.Random(5)
    prefixes = ["A" * 24, "B" * 24]
    rows = []
    for o in range(40):
        p = prefixes[rnd.random() < 0.3]
        rows.append(("a.zip", "reitti.dat", o * 2, 1, "whole", p + "x" * 8 + "9999" + "z"))
    df = spark.createDataFrame(rows, "archive string, member string, first_ord bigint, lines int, status string, text string")
    got = {r.first_ord: r for r in R.renumber_points(df, block_ords=5).collect()}
    position, prev = 0, None
    for _, _, o, _, _, text in rows:
        position = position + 1 if text[:24] == prev else 1
        prev = text[:24]
        assert got[o].point_index == position
        assert got[o].text == text[:32] + str(position).zfill(4) + text[36:]


def test_position_in_group_equals_row_number_with_a_hot_group(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from transitlake.operators.ordered import position_in_group

    rnd = random.Random(9)
    # One group holds most rows, spread over many first-order values; one group key is null.
    rows = [("hot" if rnd.random() < 0.7 else rnd.choice(["a", "b", None]), rnd.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, t int, i int")
    got = position_in_group(df, ["g"], ["t", "i"], "pos")
    expected = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy("t", "i")))
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in expected.collect())


def test_one_over_long_line_does_not_gather_its_file(spark):
    """All lines after a line of 700 characters are short; records then hold several lines each."""
    rnd = random.Random(11)
    lines = [(0, "z" * 700), *((k, "x" * rnd.randint(90, 110)) for k in range(1, 20_000))]
    table = spark.createDataFrame([("a.zip", "m.dat", o, t) for o, t in lines], SCHEMA)
    got = R.repair_lines(table, block_ords=1500).collect()
    assert sorted(tuple(r)[2:] for r in got) == sequential_records(lines)
