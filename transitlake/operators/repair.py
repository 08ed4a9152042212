"""Repair of physical lines into records.

Export files are fixed width, but a line break typed into a name or text field
splits a record over several physical lines. The repair follows the order of
lines within each member file:

* blank and whitespace-only lines are dropped;
* the expected record width is the longest line seen so far in the file;
* short lines are buffered until their lengths, plus one per break, reach the
  width: equality rejoins them, overshoot emits them unrepaired, and lines left
  at the end of the file are dangling.

A line as long as the running width always empties the buffer, so the buffer
state only matters inside an *island*: a run of short lines plus the full line
that closes it. Nearly all islands are a single full line, which becomes a
``whole`` record without any grouping. The rare islands holding short lines are
gathered and folded with a native ``aggregate``. One over-long line makes all
later lines of its file short; such a long island is never gathered, but cut
into its records by ``long_islands``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.functions import is_blank
from transitlake.operators.long_islands import record_starts
from transitlake.operators.ordered import BLK, BLOCK_ORDS, previous_values, running_max, segments
from transitlake.plans.store import materialize

FILE = ("archive", "member")

#: Record statuses. Overshoot and dangling records are rejects.
WHOLE, STITCHED, OVERSHOOT, DANGLING = "whole", "stitched", "overshoot", "dangling"
GOOD_STATUSES = (WHOLE, STITCHED)

#: Lines from which an island is cut into records without gathering its lines.
LONG_ISLAND = 1000

_RECORD = "struct<first_ord:bigint,lines:int,status:string,text:string>"


def drop_blank_lines(lines: DataFrame, text: str = "text") -> DataFrame:
    """Remove empty and whitespace-only lines."""
    return lines.filter(~is_blank(text))


def running_width(lines: DataFrame, block_ords: int = BLOCK_ORDS) -> DataFrame:
    """Add ``length`` and ``width``: the longest line so far in the file, this one included."""
    with_len = lines.withColumn("length", F.length("text"))
    return running_max(with_len, FILE, F.col("length"), "width", block_ords=block_ords)


def _record(first: Column, n: Column, status: Column, text: Column) -> Column:
    return F.struct(
        first.cast("bigint").alias("first_ord"),
        n.cast("int").alias("lines"),
        status.alias("status"),
        text.alias("text"),
    )


def _fold_island(lines: Column, gap_width: int, filler: str) -> Column:
    """Fold an island's sorted lines into records, exactly as a sequential buffer would."""
    empty_recs = F.array().cast(f"array<{_RECORD}>")
    empty_buf = F.array().cast("array<string>")
    no_ord = F.lit(None).cast("bigint")

    def state(recs, buf, blen, first):
        return F.struct(recs.alias("recs"), buf.alias("buf"), blen.alias("blen"), first.alias("bfirst"))

    def step(acc, x):
        n = F.size(acc["buf"])
        new_len = F.when(n == 0, x["length"]).otherwise(acc["blen"] + gap_width + x["length"])
        new_buf = F.concat(acc["buf"], F.array(x["text"]))
        first = F.coalesce(acc["bfirst"], x["ord"])
        joined = _record(
            first, n + 1, F.when(n == 0, F.lit(WHOLE)).otherwise(F.lit(STITCHED)), F.array_join(new_buf, filler)
        )
        over = _record(first, n + 1, F.lit(OVERSHOOT), F.array_join(new_buf, "\n"))
        return (
            F.when(new_len == x["width"], state(F.concat(acc["recs"], F.array(joined)), empty_buf, F.lit(0), no_ord))
            .when(new_len > x["width"], state(F.concat(acc["recs"], F.array(over)), empty_buf, F.lit(0), no_ord))
            .otherwise(state(acc["recs"], new_buf, new_len, first))
        )

    def finish(acc):
        dangling = _record(acc["bfirst"], F.size(acc["buf"]), F.lit(DANGLING), F.array_join(acc["buf"], "\n"))
        return F.when(F.size(acc["buf"]) == 0, acc["recs"]).otherwise(F.concat(acc["recs"], F.array(dangling)))

    return F.aggregate(lines, state(empty_recs, empty_buf, F.lit(0), no_ord), step, finish)


def stitch_records(
    widths: DataFrame,
    gap_width: int = 1,
    filler: str = " ",
    block_ords: int = BLOCK_ORDS,
    long_island: int = LONG_ISLAND,
) -> DataFrame:
    """Rejoin records split by embedded line breaks.

    ``widths`` holds (archive, member, ord, text, length, width). Each break
    counts ``gap_width`` characters and is replaced by ``filler`` when lines are
    joined. Output: archive, member, first_ord, lines, status, text.
    """
    x = widths.withColumn("_full", F.col("length") == F.col("width"))
    x = previous_values(x, FILE, ["_full"], block_ords=block_ords)
    starts = ~F.col("has_prev") | F.col("prev__full")
    x = x.withColumn("_starts", starts)
    # An island starts after a full line; its id is the ord of its first line.
    # The lines are kept at this point, since each kind of island is read from them.
    x = materialize(running_max(x, FILE, F.when(F.col("_starts"), F.col("ord")), "_island", block_ords=block_ords))

    single = F.col("_full") & F.col("_starts")
    whole = x.filter(single).select(
        *FILE,
        F.col("ord").alias("first_ord"),
        F.lit(1).alias("lines"),
        F.lit(WHOLE).alias("status"),
        "text",
    )
    island = [*FILE, "_island"]
    short_lines = x.filter(~single)
    long = short_lines.groupBy(*island).count().where(F.col("count") > long_island).select(*island)
    if not long.isEmpty():
        whole = whole.unionByName(cut_islands(materialize(short_lines.join(long, island)), gap_width, filler, block_ords))
        short_lines = short_lines.join(long, island, "left_anti")
    islands = (
        short_lines.groupBy(*island)
        .agg(F.sort_array(F.collect_list(F.struct("ord", "length", "width", "text"))).alias("_lines"))
    )
    folded = islands.select(*FILE, F.explode(_fold_island(F.col("_lines"), gap_width, filler)).alias("r"))
    folded = folded.select(*FILE, "r.first_ord", "r.lines", "r.status", "r.text")
    return whole.unionByName(folded)


def cut_islands(lines: DataFrame, gap_width: int, filler: str, block_ords: int) -> DataFrame:
    """The records of long islands; only the lines of one record meet in a group."""
    island = [*FILE, "_island"]
    lines = lines.select(*island, "ord", "length", "width", "text")
    starts = record_starts(lines.drop("text"), island, gap_width, block_ords).withColumn("_first", F.col("ord"))
    marked = running_max(materialize(lines.join(starts, [*island, "ord"], "left")), island, F.col("_first"), "first_ord", block_ords=block_ords)
    records = marked.groupBy(*FILE, "first_ord").agg(
        F.sort_array(F.collect_list(F.struct("ord", "text"))).alias("_lines"),
        (F.sum("length") + gap_width * (F.count("*") - 1)).alias("_length"),
        F.max("width").alias("_width"),
    )
    count, text = F.size("_lines"), F.col("_lines.text")
    full = F.col("_length") == F.col("_width")
    status = F.when(full & (count == 1), WHOLE).when(full, STITCHED).when(F.col("_length") > F.col("_width"), OVERSHOOT).otherwise(DANGLING)
    joined = F.when(full, F.array_join(text, filler)).otherwise(F.array_join(text, "\n"))
    return records.select(*FILE, "first_ord", count.alias("lines"), status.alias("status"), joined.alias("text"))


def repair_lines(
    text_lines: DataFrame,
    gap_width: int = 1,
    filler: str = " ",
    block_ords: int = BLOCK_ORDS,
    long_island: int = LONG_ISLAND,
) -> DataFrame:
    """Blank-line removal, running width and stitching in one plan."""
    kept = drop_blank_lines(text_lines)
    return stitch_records(running_width(kept, block_ords), gap_width, filler, block_ords, long_island)


def good_records(records: DataFrame) -> DataFrame:
    return records.filter(F.col("status").isin(*GOOD_STATUSES))


def label_runs(
    records: DataFrame,
    keys: Sequence[str],
    file_cols: Sequence[str] = FILE,
    order: str = "first_ord",
    block_ords: int = BLOCK_ORDS,
) -> DataFrame:
    """Label runs of consecutive rows with equal ``keys`` (nulls equal nulls).

    A key that reappears later starts a new run. Adds ``run_id`` (the ``order``
    value of the run's first row) and ``run_position`` (1-based).
    """
    x = previous_values(records.drop(BLK) if BLK in records.columns else records, file_cols, list(keys), order, block_ords)
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col("prev_" + k))
    x = segments(x, file_cols, ~F.col("has_prev") | ~same, order, block_ords, "run_id", "run_position")
    return x.drop("has_prev", *[f"prev_{k}" for k in keys], BLK)


#: Characters 33 to 36 hold a geometry point's index; the first 24 identify the route version.
POINT_PREFIX_LENGTH = 24
POINT_INDEX_POSITION = 33
POINT_INDEX_LENGTH = 4


def number_points(records: DataFrame, block_ords: int = BLOCK_ORDS) -> DataFrame:
    """Add ``point_index``, each geometry record's position in its run.

    A run is a maximal sequence of consecutive records of a file whose first 24
    characters are equal.
    """
    x = records.withColumn("_prefix", F.substring("text", 1, POINT_PREFIX_LENGTH))
    x = label_runs(x, ["_prefix"], FILE, "first_ord", block_ords)
    return x.withColumnRenamed("run_position", "point_index").drop("_prefix", "run_id")


def renumber_points(records: DataFrame, block_ords: int = BLOCK_ORDS) -> DataFrame:
    """Overwrite each geometry record's stored index with its position in its run.

    Adds ``point_index`` and rewrites ``text`` with it, left-padded with zeros
    to four characters. From point 10,000 on the index is longer than its field,
    so the text no longer decodes; decode the original and use ``point_index``.
    """
    x = number_points(records, block_ords)
    digits = F.col("point_index").cast("string")
    padded = F.when(F.length(digits) >= POINT_INDEX_LENGTH, digits).otherwise(
        F.lpad(digits, POINT_INDEX_LENGTH, "0")
    )
    return x.withColumn("text", F.overlay("text", padded, POINT_INDEX_POSITION, POINT_INDEX_LENGTH))
