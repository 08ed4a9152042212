"""Positions of rows in a table-wide seeded order, found without putting the table or a hot key into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows are numbered within this many buckets; only one total per bucket (and key) meets in a task.
BUCKETS = 4096


def running_start(rows: DataFrame, amount: Column, order: list[Column], keys: list[str] = (), seed: int = 0) -> DataFrame:
    """Add ``__start``: the sum of ``amount`` over all rows that come before in a seeded order, per ``keys``.

    The order is that of a hash of ``order``, then ``order`` itself, so it does
    not depend on how Spark split the rows. Rows equal in ``order`` must be
    interchangeable. ``amount`` must not be null.
    """
    marked = rows.withColumn("__hash", F.xxhash64(F.lit(seed), *order)).withColumn("__amount", amount)
    marked = marked.withColumn("__bucket", F.shiftrightunsigned("__hash", 52))
    key = [F.coalesce(F.xxhash64(*keys), F.lit(0)) if keys else F.lit(0)]
    marked = marked.withColumn("__key", *key)
    totals = marked.groupBy("__key", "__bucket").agg(F.sum("__amount").alias("__total"))
    before = Window.partitionBy("__key").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__key", "__bucket", F.coalesce(F.sum("__total").over(before), F.lit(0)).alias("__offset"))
    within = Window.partitionBy("__key", "__bucket").orderBy("__hash", *order).rowsBetween(Window.unboundedPreceding, -1)
    numbered = marked.withColumn("__within", F.coalesce(F.sum("__amount").over(within), F.lit(0)))
    found = numbered.join(offsets, ["__key", "__bucket"]).withColumn("__start", (F.col("__offset") + F.col("__within")).cast("long"))
    return found.select(*rows.columns, "__start")
