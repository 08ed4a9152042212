"""Decoding records into typed columns, with every problem kept as a reason.

The steps are whole-table projections of native expressions:

* ``decode_fixed_width`` slices a record by its layout, skipping character 1,
  dropping filler and trimming; a blank field is null;
* ``fill_defaults`` gives blank fields their declared default;
* ``type_fields`` reads numbers by their leading numeric prefix, dates as exactly
  eight characters ``yyyyMMdd``, flags as ``'1'``/``'0'`` and checks coded
  domains, recording a ``cast:<field>`` reason for each failure;
* ``validate`` adds ``null:<field>`` for every required column that is null and
  the stitching status of overshoot and dangling records.

A record without reasons is good. Removal files use the same layout, but only
their key columns matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.functions import date8, decimal_prefix, flag, int_prefix, trim_field
from transitlake.layouts import BOOLEAN, DATE, DECIMAL, INTEGER, Field, Layout

RECORD_META = ("archive", "member", "first_ord", "lines", "status")


def _meta(df: DataFrame) -> list[str]:
    return [c for c in RECORD_META if c in df.columns]


def decode_fixed_width(records: DataFrame, layout: Layout, keep: Sequence[str] | None = None) -> DataFrame:
    """One trimmed text column per named field of the layout; filler is not sliced."""
    keep = list(keep) if keep is not None else _meta(records)
    fields = [
        trim_field(F.substring("text", pos, f.length)).alias(f.name) for f, pos in layout.positions()
    ]
    return records.select(*keep, *fields)


def fill_defaults(decoded: DataFrame, layout: Layout) -> DataFrame:
    """Blank fields take their declared default (the only one is extra_departure 'N')."""
    for f in layout.named:
        if f.default is not None and f.name in decoded.columns:
            decoded = decoded.withColumn(f.name, F.coalesce(F.col(f.name), F.lit(f.default)))
    return decoded


def typed_value(f: Field, text: Column) -> Column:
    """The field's typed value from its text; null when the text does not parse."""
    if f.type == INTEGER:
        return int_prefix(text)
    if f.type == DECIMAL:
        return decimal_prefix(text)
    if f.type == DATE:
        return date8(text)
    if f.type == BOOLEAN:
        return flag(text)
    if f.domain:
        return F.when(text.isin(*f.domain), text)
    return text


def cast_failed(f: Field, text: Column) -> Column:
    """True when the text is present but does not give a value."""
    if f.type == "string" and not f.domain:
        return F.lit(False)
    return text.isNotNull() & typed_value(f, text).isNull()


def _sorted_reasons(parts: list[Column]) -> Column:
    if not parts:
        return F.array().cast("array<string>")
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*parts))))


def type_fields(
    decoded: DataFrame, layout: Layout, key_only: bool = False, extra: Sequence[str] = ()
) -> DataFrame:
    """Typed columns plus ``reasons``: cast and not-null failures, and the stitching status.

    With ``key_only`` (removal files) only key columns are typed and checked.
    ``extra`` columns pass through unchanged.
    """
    meta = _meta(decoded) + list(extra)
    keys = set(layout.key)
    fields = [f for f in layout.named if (f.name in keys or not key_only)]
    required = set(layout.key if key_only else layout.required)
    parts = []
    if "status" in decoded.columns:
        parts.append(F.when(F.col("status").isin("overshoot", "dangling"), F.col("status")))
    for f in fields:
        text = F.col(f.name)
        parts.append(F.when(cast_failed(f, text), F.lit(f"cast:{f.name}")))
        if f.name in required:
            parts.append(F.when(text.isNull(), F.lit(f"null:{f.name}")))
    typed = [typed_value(f, F.col(f.name)).alias(f.name) for f in fields]
    return decoded.select(*meta, *typed, _sorted_reasons(parts).alias("reasons"))


def typed_records(
    records: DataFrame, layout: Layout, key_only: bool = False, extra: Sequence[str] = ()
) -> DataFrame:
    """Decode, fill defaults and type records in one projection chain."""
    decoded = fill_defaults(decode_fixed_width(records, layout, _meta(records) + list(extra)), layout)
    return type_fields(decoded, layout, key_only, extra)


def good(typed: DataFrame) -> DataFrame:
    """Records without any reason, without the reasons column."""
    return typed.filter(F.size("reasons") == 0).drop("reasons")


def rejected(typed: DataFrame) -> DataFrame:
    return typed.filter(F.size("reasons") > 0)


def future_cutoff(as_of, days: int = 4) -> Column:
    return F.date_add(F.lit(as_of).cast("date"), days)


def passes_future_filter(layout: Layout, as_of, days: int = 4) -> Column:
    """Keep rows whose tested date is at most as_of + days; a null date fails.

    Tables without a tested date column (and geometry) always pass.
    """
    column = layout.future_column
    if column is None:
        return F.lit(True)
    return F.coalesce(F.col(column) <= future_cutoff(as_of, days), F.lit(False))


def filter_future_rows(df: DataFrame, layout: Layout, as_of, days: int = 4) -> DataFrame:
    return df.filter(passes_future_filter(layout, as_of, days))


def dedupe_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: str = "first_ord",
    scope: Sequence[str] = ("archive",),
    keep: str = "first",
) -> DataFrame:
    """One row per key within ``scope``: the row with the smallest (or largest) ``order``.

    Implemented as a grouped ``min_by``/``max_by`` so that partial aggregation
    reduces a hot key on the map side before the shuffle. The key itself is taken
    from the groups, so a reader of the keys alone shuffles no other column.
    """
    group = [*scope, *keys]
    rest = [c for c in df.columns if c not in group]
    pick = F.min_by if keep == "first" else F.max_by
    grouped = df.groupBy(*group).agg(pick(F.struct(*rest), F.col(order)).alias("_row"))
    return grouped.select(*[F.col(c) if c in group else F.col("_row")[c].alias(c) for c in df.columns])
