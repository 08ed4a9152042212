"""Reproducible shuffling of a table into shards by a Feistel permutation of global row numbers."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.llm.ordering import running_start

ROUNDS = 6
#: Steps of cycle walking. A number leaves the range with a chance of about 1/sqrt(rows) a step.
WALK = 24


def permute(number: Column, rows: int, seed: int) -> Column:
    """A seeded permutation of the numbers from 0 to ``rows`` - 1, computed from the number alone.

    The Feistel network works on pairs (left, right) with left below ``a`` and
    right below ``b``, where a x b just exceeds ``rows``. Results outside the
    range are permuted again until they fall into it (cycle walking).
    """
    a = max(1, math.isqrt(rows - 1) + 1) if rows else 1
    b = max(1, -(-rows // a))

    def turn(pair: Column, nth: Column) -> Column:
        left, right = pair["left"], pair["right"]
        moved_left = F.pmod(left + F.pmod(F.xxhash64(F.lit(seed), nth, right), F.lit(a)), F.lit(a))
        moved_right = F.pmod(right + F.pmod(F.xxhash64(F.lit(seed), nth, left), F.lit(b)), F.lit(b))
        even = nth % 2 == 0
        return F.struct(F.when(even, moved_left).otherwise(left).alias("left"), F.when(even, right).otherwise(moved_right).alias("right"))

    def once(value: Column) -> Column:
        first = F.struct((value.cast("long") / b).cast("long").alias("left"), F.pmod(value, F.lit(b)).cast("long").alias("right"))
        rounds = F.array(*[F.lit(k) for k in range(ROUNDS)])
        return F.aggregate(rounds, first, turn, lambda pair: pair["left"] * b + pair["right"])

    steps = F.array(*[F.lit(k) for k in range(min(WALK, a * b - rows))])
    walked = once(number)
    if a * b > rows:
        walked = F.aggregate(steps, walked, lambda value, _: F.when(value < rows, value).otherwise(once(value)))
    return walked


def assign_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Shuffle ``rows`` into ``shards`` shards whose row counts differ by at most one.

    Adds ``row_number`` (the row's number in an order set by its values),
    ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard). Both follow
    from the row number, the number of rows and the seed, so a reader can
    compute where any row lies. The result is the same however the table is
    split. Equal rows are counted and spread like any others; nulls are values;
    an empty table gives an empty result. Input columns with the names of the
    added ones are replaced.
    """
    kept = rows.drop("row_number", "shard", "slot")
    copies = kept.groupBy(*kept.columns).agg(F.count("*").alias("__copies"))
    total = kept.count()
    placed = running_start(copies, F.col("__copies"), [F.col(f"`{c}`") for c in kept.columns], seed=seed)
    each = placed.withColumn("__copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("__copies") - 1)))
    numbered = each.withColumn("row_number", F.col("__start") + F.col("__copy"))
    moved = numbered.withColumn("__place", permute(F.col("row_number"), total, seed))
    checked = F.when(F.col("__place") < total, F.col("__place")).otherwise(F.raise_error(F.lit("cycle walking ended outside the range; choose another seed")))
    moved = moved.withColumn("__place", checked)
    return moved.select(
        *kept.columns,
        "row_number",
        F.pmod("__place", F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col("__place") / shards).cast("long").alias("slot"),
    )
