"""Moving stored rows from one layout version to another.

Columns are matched by name, never by position: columns the new layout adds
are filled with their default (or null), dropped columns disappear, and every
kept column is cast to the new type. Rows that break the new layout's rules (a
null in a not-null or key column) are set apart as rejects.

A table can also get a new primary key. Copies of a row become one; rows that
contradict each other under the new key are all set apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.plans.store import materialize


def migrate_table(df: DataFrame, target: T.StructType, required: list[str], defaults: dict | None = None):
    """(migrated, rejected): ``df`` in the column order and types of ``target``."""
    defaults = defaults or {}
    have = set(df.columns)
    cols = []
    for field in target.fields:
        if field.name in have:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    moved = df.select(*cols)
    ok = F.lit(True)
    for name in required:
        ok = ok & F.col(name).isNotNull()
    return moved.filter(ok), moved.filter(~ok)


def rekey_table(rows: DataFrame, key: Sequence[str], stamp: str = "date_imported") -> DataFrame:
    """The rows under a new ``key``, with the ``reason`` why a row cannot stay (null if it can).

    Rows equal in all but ``stamp`` are copies; one stays, with the earliest
    stamp. Of different rows with the same key none is picked: all have the
    reason ``duplicate key``. A row with a null in its key has the reason
    ``null key``. Keys are counted before they are joined back, so a key that
    very many rows share is never in one task.
    """
    values = [c for c in rows.columns if c != stamp]
    merged = materialize(rows.groupBy(*values).agg(F.min(stamp).alias(stamp)).select(*rows.columns))
    shared = merged.groupBy(*key).count().where("count > 1").select(*key, F.lit("duplicate key").alias("_shared"))
    incomplete = F.exists(F.array(*[F.col(c).isNull() for c in key]), lambda missing: missing)
    reason = F.when(incomplete, "null key").otherwise(F.col("_shared"))
    return merged.join(shared, list(key), "left").select(*rows.columns, reason.alias("reason"))
