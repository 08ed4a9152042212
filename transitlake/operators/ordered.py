"""File-order computations that stay distributed.

Several repair steps depend on the order of lines within a member file: the
longest line so far, the previous line, runs of equal keys. A window over a
whole file would put the largest file (the departures) into one task. Instead
every helper here cuts a file into blocks of ``block_ords`` consecutive ``ord``
values, runs the window within each ``(file, block)``, reduces each block to one
summary row, carries values across blocks with a window over the summaries
(one row per block, so tiny), and joins the carry back. The summaries are small
enough for the adaptive planner to broadcast; nothing is forced.

All helpers keep the block column ``_blk`` so that later steps partition the
same way and reuse the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Default block size in ``ord`` units. A block holds at most this many lines.
BLOCK_ORDS = 1 << 20
BLK = "_blk"

_UNBOUNDED = Window.unboundedPreceding
_CURRENT = Window.currentRow


def with_block(df: DataFrame, order: str = "ord", block_ords: int = BLOCK_ORDS) -> DataFrame:
    """Add the block number of each row, unless it is already there."""
    if BLK in df.columns:
        return df
    return df.withColumn(BLK, F.floor(F.col(order) / F.lit(block_ords)).cast("long"))


def _block_window(file_cols: Sequence[str], order: str) -> Window:
    return Window.partitionBy(*file_cols, BLK).orderBy(order)


def _summary_window(file_cols: Sequence[str]) -> Window:
    return Window.partitionBy(*file_cols).orderBy(BLK)


def running_max(
    df: DataFrame,
    file_cols: Sequence[str],
    value: Column,
    out: str,
    order: str = "ord",
    block_ords: int = BLOCK_ORDS,
) -> DataFrame:
    """Add ``out``: the greatest ``value`` over all rows of the file up to and including this one."""
    df = with_block(df.withColumn("_v", value), order, block_ords)
    part = [*file_cols, BLK]
    local = F.max("_v").over(_block_window(file_cols, order).rowsBetween(_UNBOUNDED, _CURRENT))
    df = df.withColumn("_lmax", local)
    summary = df.groupBy(*part).agg(F.max("_v").alias("_bmax"))
    prior = F.max("_bmax").over(_summary_window(file_cols).rowsBetween(_UNBOUNDED, -1))
    summary = summary.select(*part, prior.alias("_pmax"))
    df = df.join(summary, part, "left")
    return df.withColumn(out, F.greatest("_lmax", "_pmax")).drop("_v", "_lmax", "_pmax")


def running_sum(
    df: DataFrame,
    file_cols: Sequence[str],
    value: Column,
    out: str,
    order: str = "ord",
    block_ords: int = BLOCK_ORDS,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows of the file up to and including this one."""
    df = with_block(df.withColumn("_v", value), order, block_ords)
    part = [*file_cols, BLK]
    df = df.withColumn("_lsum", F.sum("_v").over(_block_window(file_cols, order).rowsBetween(_UNBOUNDED, _CURRENT)))
    summary = df.groupBy(*part).agg(F.sum("_v").alias("_bsum"))
    prior = F.coalesce(F.sum("_bsum").over(_summary_window(file_cols).rowsBetween(_UNBOUNDED, -1)), F.lit(0))
    df = df.join(summary.select(*part, prior.alias("_psum")), part, "left")
    return df.withColumn(out, F.col("_lsum") + F.col("_psum")).drop("_v", "_lsum", "_psum")


def previous_values(
    df: DataFrame,
    file_cols: Sequence[str],
    cols: Sequence[str],
    order: str = "ord",
    block_ords: int = BLOCK_ORDS,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<c>`` for each column (the value on the previous row of the file)
    and ``has_prev`` (false on the file's first row)."""
    df = with_block(df, order, block_ords)
    part = [*file_cols, BLK]
    w = _block_window(file_cols, order)
    last = df.groupBy(*part).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_last"))
    last = last.select(*part, F.lag("_last").over(_summary_window(file_cols)).alias("_pblk"))
    df = df.withColumn("_first", F.row_number().over(w) == 1)
    for c in cols:
        df = df.withColumn(prefix + c, F.lag(c).over(w))
    df = df.join(last, part, "left")
    for c in cols:
        df = df.withColumn(
            prefix + c,
            F.when(F.col("_first"), F.col("_pblk")[c]).otherwise(F.col(prefix + c)),
        )
    has_prev = ~F.col("_first") | F.col("_pblk").isNotNull()
    return df.withColumn("has_prev", has_prev).drop("_first", "_pblk")


def segments(
    df: DataFrame,
    file_cols: Sequence[str],
    starts: Column,
    order: str = "ord",
    block_ords: int = BLOCK_ORDS,
    start_out: str = "seg_start",
    pos_out: str = "seg_pos",
) -> DataFrame:
    """Number rows within segments of consecutive rows.

    ``starts`` is true on the first row of each segment (and must be true on the
    first row of every file). Adds ``seg_start`` (the ``order`` value of the
    segment's first row) and ``seg_pos`` (1-based position within the segment).
    """
    df = with_block(df.withColumn("_flag", starts), order, block_ords)
    part = [*file_cols, BLK]
    w = _block_window(file_cols, order)
    running = w.rowsBetween(_UNBOUNDED, _CURRENT)
    df = df.withColumn("_rn", F.row_number().over(w))
    df = df.withColumn("_lstart", F.max(F.when(F.col("_flag"), F.col(order))).over(running))
    df = df.withColumn("_lstart_rn", F.max(F.when(F.col("_flag"), F.col("_rn"))).over(running))

    summary = df.groupBy(*part).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max("_lstart").alias("_bstart"),
        F.max("_lstart_rn").alias("_bstart_rn"),
    )
    has = F.col("_bstart").isNotNull()
    # Rows at the end of the block that belong to its last open segment.
    summary = summary.withColumn(
        "_contrib", F.when(has, F.col("_n") - F.col("_bstart_rn") + 1).otherwise(F.col("_n"))
    )
    sw = _summary_window(file_cols)
    summary = summary.withColumn("_grp", F.sum(has.cast("int")).over(sw.rowsBetween(_UNBOUNDED, _CURRENT)))
    group_w = Window.partitionBy(*file_cols, "_grp").orderBy(BLK).rowsBetween(_UNBOUNDED, _CURRENT)
    summary = summary.withColumn("_carry_out", F.sum("_contrib").over(group_w))
    summary = summary.select(
        *part,
        F.max("_bstart").over(sw.rowsBetween(_UNBOUNDED, -1)).alias("_pstart"),
        F.lag("_carry_out").over(sw).alias("_carry_in"),
    )
    df = df.join(summary, part, "left")
    local = F.col("_lstart").isNotNull()
    df = df.withColumn(start_out, F.coalesce(F.col("_lstart"), F.col("_pstart")))
    df = df.withColumn(
        pos_out,
        F.when(local, F.col("_rn") - F.col("_lstart_rn") + 1)
        .otherwise(F.col("_rn") + F.coalesce(F.col("_carry_in"), F.lit(0)))
        .cast("int"),
    )
    return df.drop("_flag", "_rn", "_lstart", "_lstart_rn", "_pstart", "_carry_in")



def position_in_group(df: DataFrame, group: Sequence[str], order: Sequence[str], out: str) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its group, in ``order``.

    The same numbers as ``row_number`` over a window partitioned by ``group``,
    without putting a whole group into one task. The first order column cuts a
    group into pieces: rows are counted per (group, first order value) with a
    map-side partial aggregation, the counts of the earlier pieces of a group
    are summed over that small table, and ``row_number`` only runs within a
    piece. A hot group thus spreads over as many tasks as it has distinct first
    order values (a stop's departures over the 2,880 minutes of two days).
    """
    head, rest = order[0], list(order[1:])
    piece = [*group, head]
    counts = df.groupBy(*piece).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(*group).orderBy(head).rowsBetween(_UNBOUNDED, -1))
    offsets = counts.select(
        *[F.col(c).alias(f"_p_{c}") for c in piece], F.coalesce(before, F.lit(0)).alias("_before")
    )
    cond = F.lit(True)
    for c in piece:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_p_{c}"))
    joined = df.join(offsets, cond).drop(*[f"_p_{c}" for c in piece])
    local = F.row_number().over(Window.partitionBy(*piece).orderBy(*rest)) if rest else F.lit(1)
    return joined.withColumn(out, (local + F.col("_before")).cast("int")).drop("_before")
