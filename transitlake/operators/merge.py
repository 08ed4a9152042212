"""Applying change sets to keyed tables.

An archive carries, per table, a removal file (keys to delete) and a data file
(rows to upsert). Archives apply in name order, and within an archive all
removals run before any load, so a key in both files ends up present.

Rather than replaying archives one by one against the store, the change sets of
any number of archives are folded per key into a single final event: the last
one in (archive, phase) order, where phase 0 is removal and 1 is load. The fold
is a grouped ``max_by``, so partial aggregation shrinks hot keys before the
shuffle. The folded changes are then applied to the store in one pass:

* rows of a large store that no change can concern are told apart where they are
  read (see ``keyfilter``) and go straight to the result, so they are not shuffled;
* one full outer join of the other rows with the folded changes updates and
  deletes the known keys and inserts the new ones.

``date_imported`` is set when a key is inserted, survives updates and is reset
when a removal and a later load re-create the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.operators import keyfilter
from transitlake.plans.store import materialize

REMOVE, LOAD = 0, 1


def change_events(
    loads: DataFrame | None, tombstones: DataFrame | None, keys: Sequence[str], cols: Sequence[str], store: DataFrame
) -> DataFrame:
    """Union of load and removal events: keys, archive, phase and the loaded row.

    Without loads the (null) row has the type of the stored columns.
    """
    row_type = store.select(*cols).schema
    parts = []
    if loads is not None:
        ev = loads.select(*keys, "archive", F.lit(LOAD).alias("phase"), F.struct(*cols).alias("row"))
        row_type = ev.schema["row"].dataType
        parts.append(ev)
    if tombstones is not None:
        null_row = F.lit(None).cast(row_type).alias("row")
        parts.append(tombstones.select(*keys, "archive", F.lit(REMOVE).alias("phase"), null_row))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fold_changes(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key: whether the last event loads it, the loaded row, and whether any removal occurred."""
    last = F.max_by(F.struct("phase", "row"), F.struct("archive", "phase"))
    folded = events.groupBy(*keys).agg(
        last.alias("_last"),
        F.max((F.col("phase") == REMOVE).cast("int")).alias("_removed"),
    )
    return folded.select(
        *keys,
        (F.col("_last.phase") == LOAD).alias("_is_load"),
        F.col("_last.row").alias("_row"),
        (F.col("_removed") == 1).alias("_had_removal"),
        F.lit(True).alias("_changed"),
    )


def apply_folded(
    store: DataFrame,
    folded: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    now,
    stamp: str = "date_imported",
    observation=None,
    stored_rows: int | None = None,
) -> DataFrame:
    """Apply folded changes to a keyed store; returns the new table (``cols`` + ``stamp``).

    ``folded`` is read several times, so it should be materialized. The store is
    counted unless ``stored_rows`` says about how many rows it has.
    With an ``observation``, the write of the result also counts the stored rows
    that end deleted (``rows_deleted``), that a removal hit at any point
    (``rows_removed``, re-loaded ones included) and that are overwritten
    (``rows_updated``).
    """
    now_col = F.lit(now).cast("timestamp")
    untouched = None
    if (store.count() if stored_rows is None else stored_rows) >= keyfilter.LARGE_TABLE:
        types = dict(store.dtypes)
        hashed = F.xxhash64(*[F.col(k).cast(types[k]) for k in keys])
        changed_keys = keyfilter.key_filter(folded, hashed, folded.count())
        store, untouched = changed_keys.passing(store, hashed), changed_keys.others(store, hashed).select(*cols, stamp)
    joined = store.withColumn("_stored", F.lit(True)).join(folded, list(keys), "full_outer")
    stored = F.col("_stored").isNotNull()
    changed = F.coalesce(F.col("_changed"), F.lit(False))
    loaded = changed & F.col("_is_load")
    if observation is not None:
        joined = joined.observe(
            observation,
            F.count_if(stored & changed & ~F.col("_is_load")).alias("rows_deleted"),
            F.count_if(stored & loaded).alias("rows_updated"),
            F.count_if(stored & changed & F.col("_had_removal")).alias("rows_removed"),
        )
    values = {c: F.when(loaded, F.col("_row")[c]).otherwise(F.col(c)).alias(c) for c in cols if c not in keys}
    stamped = F.when(loaded & (~stored | F.col("_had_removal")), now_col).otherwise(F.col(stamp)).alias(stamp)
    merged = joined.filter(~changed | F.col("_is_load")).select(*[values.get(c, c) for c in cols], stamped)
    return merged if untouched is None else merged.unionByName(untouched)


def upsert_by_key(store: DataFrame, changes: DataFrame, keys: Sequence[str], cols: Sequence[str], now) -> DataFrame:
    """Insert new keys and overwrite every supplied column of known keys, nulls included."""
    events = change_events(changes, None, keys, cols, store)
    return apply_folded(store, materialize(fold_changes(events, keys)), keys, cols, now)


def delete_by_key(store: DataFrame, tombstones: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove stored rows whose key a tombstone lists; unknown keys match nothing."""
    return store.join(tombstones.select(*keys).distinct(), list(keys), "left_anti")


def append_rows(store: DataFrame, changes: DataFrame) -> DataFrame:
    """A table without a key takes every change row, duplicates included."""
    return store.unionByName(changes)


def apply_changes(
    store: DataFrame,
    loads: DataFrame | None,
    tombstones: DataFrame | None,
    keys: Sequence[str],
    cols: Sequence[str],
    now,
    observation=None,
) -> DataFrame:
    """Apply removals and loads of any number of archives, in (archive, phase) order."""
    if loads is None and tombstones is None:
        return store
    events = change_events(loads, tombstones, keys, cols, store)
    return apply_folded(store, materialize(fold_changes(events, keys)), keys, cols, now, observation=observation)


def change_history(
    store: DataFrame,
    loads: DataFrame | None,
    tombstones: DataFrame | None,
    keys: Sequence[str],
) -> DataFrame:
    """Per key and archive: whether the archive deleted, inserted or updated the key.

    Presence before an archive is the effect of the key's previous event (a
    load leaves it present, a removal absent), or its presence in the store.
    Output: keys, archive, deleted, inserted, updated (booleans).
    """
    parts = []
    if loads is not None:
        parts.append(loads.select(*keys, "archive", F.lit(False).alias("t"), F.lit(True).alias("l")))
    if tombstones is not None:
        parts.append(tombstones.select(*keys, "archive", F.lit(True).alias("t"), F.lit(False).alias("l")))
    events = parts[0]
    for p in parts[1:]:
        events = events.unionByName(p)
    per_archive = events.groupBy(*keys, "archive").agg(F.max("t").alias("t"), F.max("l").alias("l"))
    stored_keys = store.select(*keys).join(per_archive.select(*keys), list(keys), "left_semi")
    stored_keys = stored_keys.distinct().withColumn("_stored", F.lit(True))
    x = per_archive.join(stored_keys, list(keys), "left")
    w = Window.partitionBy(*keys).orderBy("archive")
    before = F.coalesce(F.lag("l").over(w), F.coalesce(F.col("_stored"), F.lit(False)))
    x = x.withColumn("_before", before)
    mid = F.col("_before") & ~F.col("t")
    return x.select(
        *keys,
        "archive",
        (F.col("t") & F.col("_before")).alias("deleted"),
        (F.col("l") & ~mid).alias("inserted"),
        (F.col("l") & mid).alias("updated"),
    )


def value_history(
    store: DataFrame, loads: DataFrame, tombstones: DataFrame, keys: Sequence[str], cols: Sequence[str]
) -> DataFrame:
    """Every set of values that each key ever had, and from which archive to which it held.

    The table is followed from its stored state through each archive in name
    order. ``version`` numbers the spans of a key; ``known_from`` is null for
    values that were stored, ``known_to`` for those that still hold. An archive
    that removes a key and loads equal values again doesn't end a span. A key
    has few events for each archive, so no window grows with the table.

    Most keys of a large table never change. Their rows are told apart where they
    are read and go straight to the result, so they are not shuffled. Keys that are
    stored more than once take the long way, where equal rows become one span.
    """
    values = [c for c in cols if c not in keys]
    events = change_events(loads, tombstones, keys, values, store)
    types = dict(store.dtypes)
    hashed = F.xxhash64(*[F.col(k).cast(types[k]) for k in keys]).alias("_key")
    repeated = store.groupBy(hashed).count().where("count > 1").select("_key")
    followed = materialize(events.select(hashed).unionAll(repeated))
    found = keyfilter.key_filter(followed, F.col("_key"), followed.count())
    once = [F.lit(1).alias("version"), *[F.lit(None).cast("string").alias(c) for c in ("known_from", "known_to")]]
    unchanged = found.others(store, hashed).select(*keys, *once, *values)
    stored = found.passing(store, hashed).select(
        *keys, F.lit(None).cast("string").alias("archive"), F.lit(LOAD).alias("phase"), F.struct(*values).alias("row")
    )
    by_key = Window.partitionBy(*keys)
    in_order = by_key.orderBy("archive")
    # what an archive loads takes the place of what it removes
    states = stored.unionByName(events).withColumn("next", F.lead("archive").over(by_key.orderBy("archive", "phase")))
    states = states.where(F.coalesce(F.col("next") != F.col("archive"), F.lit(True)))
    states = states.withColumn("before", F.lag("row").over(in_order))
    changes = states.where(~F.col("row").eqNullSafe(F.col("before"))).withColumn("known_to", F.lead("archive").over(in_order))
    spans = changes.where("row IS NOT NULL").withColumn("version", F.row_number().over(in_order))
    spans = spans.select(*keys, "version", F.col("archive").alias("known_from"), "known_to", *[F.col("row")[c].alias(c) for c in values])
    return spans.unionByName(unchanged)
