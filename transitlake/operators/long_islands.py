"""Record boundaries in very long runs of short lines, found block by block.

A buffer that starts at a line is emitted at the first later line where the
lengths so far reach the running width. With running sums of the lengths both
sides of that test only grow along the file, so the closing line of a buffer
started at *any* line follows from one ordered pass. Which of these buffers are
real depends on where the one before ended. Each block therefore works out, for
the few lines at which a buffer from an earlier block can end, where the last of
the buffers that follow ends. Chaining these answers gives every block its
first real start, and the blocks then mark their records independently.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.operators.ordered import BLK, running_max, running_sum
from transitlake.plans.store import materialize

#: Closing position of a buffer that the file ends before it is full.
OPEN = (1 << 63) - 1
#: Characters to a line when the running sums are cut into blocks.
LINE_CHARACTERS = 64


def buffer_ends(lines: DataFrame, part: Sequence[str], gap_width: int, block_ords: int) -> DataFrame:
    """``ord`` of every line with ``close``, the line at which a buffer started there is emitted."""
    summed = materialize(running_sum(lines, part, F.col("length") + gap_width, "_sum", block_ords=block_ords))
    # walking down from the greatest sum, the latest closing line seen is the first that suffices
    closing = summed.select(*part, (-2 * (F.col("_sum") - F.col("width")) - 1).alias("_at"), (-F.col("ord")).alias("_close"), F.lit(None).cast("long").alias("ord"))
    starting = summed.select(*part, (-2 * (F.col("_sum") - F.col("length"))).alias("_at"), F.lit(None).cast("long").alias("_close"), "ord")
    found = running_max(closing.unionByName(starting), part, F.col("_close"), "_first", "_at", 2 * LINE_CHARACTERS * block_ords)
    found = found.where("ord IS NOT NULL").select(*part, "ord", F.coalesce(-F.col("_first"), F.lit(OPEN)).alias("close"))
    return materialize(found.withColumn(BLK, F.floor(F.col("ord") / block_ords).cast("long")))


def next_starts(ords: np.ndarray, closes: np.ndarray) -> np.ndarray:
    """Position of the line after each closing line; the number of lines if it lies beyond them."""
    return np.searchsorted(ords, closes, "right")


def block_exits(block: pd.DataFrame) -> pd.DataFrame:
    """For each line where an earlier block's buffer can leave off: where the block's last buffer then ends."""
    block = block.sort_values("ord", ignore_index=True)
    ords, exits = block["ord"].to_numpy(), block["close"].to_numpy().copy()
    following = next_starts(ords, exits)
    for k in range(len(ords) - 1, -1, -1):
        if following[k] < len(ords):
            exits[k] = exits[following[k]]
    entries = int(np.searchsorted(ords, block["_reach"].iloc[0], "right")) + 1
    return block.assign(close=exits).drop(columns="_reach").head(entries)


def chain_blocks(entries: pd.DataFrame) -> pd.DataFrame:
    """The first real start of each block that has one."""
    end, starts = -1, []
    for _, block in entries.sort_values([BLK, "ord"]).groupby(BLK, sort=True):
        after = block[block["ord"] > end]
        if len(after):
            starts.append(after.iloc[:1])
            end = after["close"].iloc[0]
    return pd.concat(starts).rename(columns={"ord": "_entry"}).drop(columns="close")


def mark_starts(block: pd.DataFrame) -> pd.DataFrame:
    """The lines of a block at which a record starts."""
    block = block.sort_values("ord", ignore_index=True)
    ords = block["ord"].to_numpy()
    following = next_starts(ords, block["close"].to_numpy())
    at, starts = int(np.searchsorted(ords, block["_entry"].iloc[0])), []
    while at < len(ords):
        starts.append(at)
        at = following[at]
    return block.iloc[starts].drop(columns=["close", "_entry"])


def record_starts(lines: DataFrame, part: Sequence[str], gap_width: int, block_ords: int) -> DataFrame:
    """``part`` and ``ord`` of the first line of every record. ``lines`` has ``ord``, ``length`` and ``width``."""
    ends = buffer_ends(lines, part, gap_width, block_ords)
    keys = [*part, BLK]
    earlier = Window.partitionBy(*part).orderBy(BLK).rowsBetween(Window.unboundedPreceding, -1)
    reach = ends.groupBy(*keys).agg(F.max("close").alias("_max")).select(*keys, F.coalesce(F.max("_max").over(earlier), F.lit(-1)).alias("_reach"))
    named = ", ".join(f"{name} {kind}" for name, kind in lines.select(*part).dtypes)
    exits = ends.join(reach, keys).groupBy(*keys).applyInPandas(block_exits, f"{named}, ord long, close long, {BLK} long")
    entries = exits.groupBy(*part).applyInPandas(chain_blocks, f"{named}, _entry long, {BLK} long")
    return ends.join(entries, keys).groupBy(*keys).applyInPandas(mark_starts, f"{named}, ord long, {BLK} long").drop(BLK)
