"""A new primary key for a table that grew without one."""

from __future__ import annotations

import random
from transitlake.operators.migrate import rekey_table
from transitlake.plans.store import TableStore

SCHEMA = "a string, b int, value string, date_imported int"


def rekeyed(rows):
    """Row by row with dictionaries."""
    earliest = {}
    for *values, stamp in rows:
        earliest[tuple(values)] = min(stamp, earliest.get(tuple(values), stamp))
    keys = [values[:2] for values in earliest]
    reasons = {key: "null key" if None in key else "duplicate key" if keys.count(key) > 1 else None for key in keys}
    return {(*values, stamp, reasons[values[:2]]) for values, stamp in earliest.items()}


def test_rekeyed_rows_match_dictionaries(spark):
    draw = random.Random(3)
    rows = [(draw.choice(["x", "y", "z", None]), draw.choice([1, 2, 3, 4, None]), draw.choice(["p", None]), draw.randrange(9)) for _ in range(40)]
    found = rekey_table(spark.createDataFrame(rows, SCHEMA), ["a", "b"])
    kept = found.where("reason IS NULL").drop("reason")
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, rekeyed(rows)))
    assert kept.exceptAll(rekey_table(kept, ["a", "b"]).where("reason IS NULL").drop("reason")).isEmpty()
