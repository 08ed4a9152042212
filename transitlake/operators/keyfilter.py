"""Sparing rows a shuffle whose key cannot be among some other keys.

A join of a large table with changes to an eighth of it would shuffle every
stored row. A bitmap of the keys' hashes is small enough to send to every task
and tells most of the other rows apart where they are read. A key that is there
always passes; of the others a few pass too, so a join has to follow. The bitmap
never outgrows ``MOST_SLOTS``: with more keys it only lets more rows pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of a table from which its joins with changes are filtered first.
LARGE_TABLE = 100_000
#: Slots for each key, and the most slots of a bitmap (32 MB).
SLOTS_PER_KEY = 16
MOST_SLOTS = 1 << 28


@dataclass
class KeyFilter:
    """The slots, of ``slots`` in all, that some hashes fall in: ``_chunk`` and its ``_bits``."""

    bits: DataFrame
    slots: int

    def _has(self, hashed: Column) -> Column:
        slot = F.pmod(hashed, F.lit(self.slots))
        at = F.bitmap_bit_position(slot)
        byte = F.conv(F.hex(F.substring("_bits", F.shiftright(at, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
        return (F.bitmap_bucket_number(slot) == F.col("_chunk")) & (F.getbit(byte, (at % 8).cast("int")) == 1)

    def passing(self, rows: DataFrame, hashed: Column) -> DataFrame:
        return rows.join(F.broadcast(self.bits), self._has(hashed), "left_semi")

    def others(self, rows: DataFrame, hashed: Column) -> DataFrame:
        return rows.join(F.broadcast(self.bits), self._has(hashed), "left_anti")


def key_filter(rows: DataFrame, hashed: Column, keys: int) -> KeyFilter:
    """The filter that the hashes of ``rows`` pass, for about ``keys`` different ones."""
    slots = min(MOST_SLOTS, max(1, keys) * SLOTS_PER_KEY)
    slot = F.pmod(hashed, F.lit(slots))
    chunks = rows.groupBy(F.bitmap_bucket_number(slot).alias("_chunk"))
    return KeyFilter(chunks.agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("_bits")), slots)
