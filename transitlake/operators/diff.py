"""Row-level differences between two versions of a keyed table.

Both versions are joined once on the key (a full outer join, null-safe on
every key column). The tables keep each key once, so every key meets at most
one row on each side: the join emits one row per key and spreads over as many
shuffle partitions as there are keys, however skewed one key column is.

Most rows of a large table are the same in both versions. There only two hashes
of each row are compared first, and the whole rows of those keys are joined
whose hashes differ or that one version lacks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.operators import keyfilter

INSERTED, DELETED, UPDATED = "inserted", "deleted", "updated"


def row_hash(columns: Sequence[str]) -> Column:
    """Hash of all values. Spark's hash passes over nulls, so their places are hashed too."""
    return F.xxhash64(*[F.isnull(c) for c in columns], *columns)


def without_equal_rows(
    old: DataFrame, new: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Both versions without most keys whose rows are all the same in both."""
    hashed, values = F.xxhash64(*key), row_hash([*key, *columns])
    before = old.select(hashed.alias("_key"), values.alias("_old"))
    after = new.select(hashed.alias("_key"), values.alias("_new"))
    differing = before.join(after, "_key", "full_outer").where(~F.col("_old").eqNullSafe(F.col("_new")))
    found = keyfilter.key_filter(differing, F.col("_key"), old.count() // 4)
    return found.passing(old, hashed), found.passing(new, hashed)


def table_diff(
    old: DataFrame, new: DataFrame, key: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Keys inserted, deleted or updated from ``old`` to ``new``.

    ``columns`` are the value columns compared (null-safe); by default every
    column both versions share outside the key. The result has the key, the
    ``change`` and, for updates, ``changed_columns`` (the names whose values
    differ, in column order; null for inserts and deletes). Unchanged keys
    give no row.
    """
    key = list(key)
    if columns is None:
        columns = [c for c in new.columns if c in old.columns and c not in key]
    columns = list(columns)
    if old.count() >= keyfilter.LARGE_TABLE:
        old, new = without_equal_rows(old, new, key, columns)
    o = old.select(*[F.col(c).alias(f"_o_{c}") for c in key + columns], F.lit(True).alias("_in_old"))
    n = new.select(*[F.col(c).alias(f"_n_{c}") for c in key + columns], F.lit(True).alias("_in_new"))
    cond = None
    for c in key:
        eq = F.col(f"_o_{c}").eqNullSafe(F.col(f"_n_{c}"))
        cond = eq if cond is None else cond & eq
    joined = o.join(n, cond, "full_outer")
    differs = [~F.col(f"_o_{c}").eqNullSafe(F.col(f"_n_{c}")) for c in columns]
    any_diff = F.lit(False)
    for d in differs:
        any_diff = any_diff | d
    change = (
        F.when(F.col("_in_old").isNull(), F.lit(INSERTED))
        .when(F.col("_in_new").isNull(), F.lit(DELETED))
        .when(any_diff, F.lit(UPDATED))
    )
    names = F.filter(
        F.array(*[F.when(d, F.lit(c)) for c, d in zip(columns, differs)]) if columns else F.array().cast("array<string>"),
        lambda x: x.isNotNull(),
    )
    out = joined.select(
        *[F.coalesce(F.col(f"_n_{c}"), F.col(f"_o_{c}")).alias(c) for c in key],
        change.alias("change"),
        F.when(change == F.lit(UPDATED), names).alias("changed_columns"),
    )
    return out.filter(F.col("change").isNotNull())
