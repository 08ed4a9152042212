"""Phrases whose words occur together more often than alone, for each language of a corpus.

Frequent phrases are found in two passes. The first counts short hashes of all
phrases, so that no frequent phrase is missed; the second counts exactly the
phrases whose hashes were frequent.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake.llm.text import gram_hashes, hash_spans, mix, utf8_chunks, word_spans

#: Bytes between words, and those of them that also end a piece that no phrase crosses.
ENDS = np.zeros(256, bool)
ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
GAPS = ENDS.copy()
GAPS[[0x20, 0x09]] = True
#: Most bytes of text for each slot of phrase hashes; the hashes of a slot meet in one task.
SLOT_BYTES = 1 << 24
#: Bytes of text whose words are held at once.
CHUNK_BYTES = 1 << 20
#: Hashes that a task holds before it hands them on.
HELD = 1 << 21
#: Bits of the filter that tells the second pass which hashes were frequent: 32 MB at any
#: corpus size. A fuller filter lets more rare phrases through to the exact count, and loses none.
FILTER_BITS = 28
CHUNK_BITS = 19
#: Setting by which Spark removes a query's shuffle files as soon as the query ends.
FILE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Bits that tell a hash from others of its slot. Two phrases that share them only reach the exact count.
LOW_BITS = 26


class Grams:
    """Words of a run of texts as arrays, and the hashes of their phrases."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, langs: pa.Array):
        self.data = data | ((data >= 65) & (data <= 90)).astype(np.uint8) << 5
        self.starts, self.lengths, first = word_spans(self.data, offsets, GAPS)
        self.names = langs.dictionary_encode()
        of_row = np.asarray(self.names.indices)
        rows = np.repeat(np.arange(len(langs)), np.diff(first))
        self.lang = of_row[rows]
        self.piece = np.searchsorted(np.flatnonzero(ENDS[self.data]), self.starts) + rows
        seeds = [int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little") for name in self.names.dictionary.to_pylist()]
        self.seeds = np.array(seeds, np.uint64)
        self.words = hash_spans(self.data, self.starts, self.lengths)

    def hashes(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all phrases of ``size`` words, and their hashes, different for each language."""
        if len(self.words) < size:
            return np.zeros(0, np.intp), np.zeros(0, np.uint64)
        at = np.flatnonzero(self.piece[: len(self.piece) - size + 1] == self.piece[size - 1 :])
        return at, mix(gram_hashes(self.words, size)[at] ^ self.seeds[self.lang[at]])

    def phrases(self, at: np.ndarray, size: int) -> pa.Array:
        """The phrases of ``size`` words that start at the given words, joined by one space."""
        inside = ~GAPS[self.data]
        offsets = np.concatenate(([0], np.cumsum(self.lengths))).astype(np.int64)
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(self.starts), [None, pa.py_buffer(offsets), pa.py_buffer(self.data[inside])])
        parts = [words.take(pa.array(at + k)).cast(pa.large_string()) for k in range(size)]
        return pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())) if size > 1 else parts[0]


def grams_of(batches: Iterator[pa.RecordBatch]) -> Iterator[Grams]:
    for batch in batches:
        for row, data, offsets in utf8_chunks(batch.column("text"), CHUNK_BYTES):
            yield Grams(data, offsets, batch.column("lang").slice(row, len(offsets) - 1))


def shortened(hashes: np.ndarray, slot_bits: int) -> np.ndarray:
    """The first bits of each hash: its slot, and those that tell it from others there."""
    return hashes >> np.uint64(64 - LOW_BITS - slot_bits)


def pack(numbers: np.ndarray) -> bytes:
    """Sorted 32-bit numbers as their steps, the lowest bytes of all steps first: the high ones are zero and compress well."""
    return np.diff(numbers, prepend=np.uint32(0)).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel(), dtype=np.uint32)


def slot_hashes(texts: DataFrame, longest: int, least: int, slot_bits: int) -> DataFrame:
    """The hashes of all phrases by slot. A run of texts repeats a hash ``least`` times at most: more change nothing."""

    def handed_on(held: list[np.ndarray]) -> pa.RecordBatch:
        hashes = np.concatenate(held)
        held.clear()
        hashes.sort()
        needed = np.ones(len(hashes), bool)
        needed[least:] = hashes[least:] != hashes[:-least]
        hashes = hashes[needed]
        ends = np.append(np.searchsorted(hashes, np.arange(1 << slot_bits, dtype=np.uint64) << np.uint64(LOW_BITS)), len(hashes))
        low = hashes.astype(np.uint32) & np.uint32((1 << LOW_BITS) - 1)
        slots = np.flatnonzero(np.diff(ends))
        packed = pa.array([pack(low[ends[slot] : ends[slot + 1]]) for slot in slots], pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(slots, pa.int32()), packed], ["slot", "hashes"])

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for grams in grams_of(batches):
            held += [shortened(grams.hashes(size)[1], slot_bits) for size in range(1, longest + 1)]
            if sum(map(len, held)) > HELD:
                yield handed_on(held)
        if held:
            yield handed_on(held)

    return texts.mapInArrow(listed, "slot int, hashes binary")


@contextmanager
def without_leftovers(spark: SparkSession) -> Iterator[None]:
    """Queries built and run inside leave no shuffle files behind, so that those of one pass are gone before the next."""
    before = spark.conf.get(FILE_CLEANUP)
    spark.conf.set(FILE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(FILE_CLEANUP, before)


def frequent_hashes(hashes: DataFrame, least: int) -> np.ndarray:
    """A filter of all hashes that occur at least ``least`` times."""

    def frequent(slot: pa.Table) -> pa.Table:
        found = np.sort(np.concatenate([unpack(data.as_py()) for data in slot.column("hashes")]))
        found = np.unique(found[least - 1 :][found[least - 1 :] == found[: max(0, len(found) - least + 1)]])
        places = filter_places(np.uint64(slot.column("slot")[0].as_py()) << np.uint64(LOW_BITS) | found.astype(np.uint64))
        return pa.table({"chunk": places >> CHUNK_BITS, "bit": places & (1 << CHUNK_BITS) - 1})

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks: dict[int, np.ndarray] = {}
        for batch in batches:
            of, bits = (np.asarray(batch.column(name)) for name in ("chunk", "bit"))
            for chunk in np.unique(of):
                chunks.setdefault(int(chunk), np.zeros(1 << CHUNK_BITS, bool))[bits[of == chunk]] = True
        for chunk, bits in chunks.items():
            yield pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([np.packbits(bits).tobytes()])], ["chunk", "bits"])

    places = hashes.groupBy("slot").applyInArrow(frequent, "chunk long, bit long")
    found = np.zeros((1 << FILTER_BITS - CHUNK_BITS, 1 << CHUNK_BITS - 3), np.uint8)
    for row in places.repartition(16, "chunk").mapInArrow(packed, "chunk long, bits binary").collect():
        found[row["chunk"]] = np.frombuffer(row["bits"], np.uint8)
    return found.ravel()


def filter_places(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def exact_counts(texts: DataFrame, longest: int, slot_bits: int, wanted: np.ndarray) -> DataFrame:
    """``lang``, ``size``, ``phrase`` and ``n`` of every phrase that the filter lets through.

    The empty phrase of size 0 counts all words of a language.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["lang", "size", "phrase", "n"]
        for grams in grams_of(batches):
            words = np.bincount(grams.lang, minlength=len(grams.seeds))
            yield pa.RecordBatch.from_arrays([grams.names.dictionary, pa.array(np.zeros(len(words), np.int32)), pa.array([""] * len(words), pa.string()), pa.array(words)], names)
            for size in range(1, longest + 1):
                at, hashes = grams.hashes(size)
                places = filter_places(shortened(hashes, slot_bits))
                passed = (wanted[places >> 3] >> (7 - (places & 7)).astype(np.uint8) & 1).astype(bool)
                _, first, n = np.unique(hashes[passed], return_index=True, return_counts=True)
                at = at[passed][first]
                columns = [grams.names.dictionary.take(pa.array(grams.lang[at])), pa.array(np.full(len(at), size, np.int32)), grams.phrases(at, size).cast(pa.string())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(n)], names)

    found = texts.mapInArrow(counted, "lang string, size int, phrase string, n long")
    return found.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(texts: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """All phrases of at most ``longest`` words with ``least`` or more occurrences, and the words of each language."""
    with without_leftovers(texts.sparkSession):
        size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        slot_bits = (size // SLOT_BYTES).bit_length()
        wanted = frequent_hashes(slot_hashes(texts, longest, least, slot_bits), least)
        counts = exact_counts(texts, longest, slot_bits, wanted).where((F.col("size") == 0) | (F.col("n") >= least)).checkpoint()
    return counts.where("size > 0"), counts.where("size = 0").select("lang", "n")


def part(first: Column | str | int, length: Column) -> Column:
    """The phrase of ``length`` of the ``words`` from the ``first`` on."""
    return F.array_join(F.slice("words", first, length), " ")


def collocations(documents: DataFrame, longest: int = 3, least: int = 10, cover: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each ``lang`` by how much their parts belong together.

    A-Z are lower-cased. Words end at blanks and tabs, and no phrase crosses
    ``. , ; : ! ?`` or a line break. ``a`` counts a phrase and must reach ``least``.
    Cut into two parts that occur ``l`` and ``r`` times, a phrase scores
    floor(1000000 * a * a / (l * r)), and its weakest cut counts. A phrase is
    dropped if a longer one with at least ``cover`` percent of its occurrences
    holds it. ``n`` is the number of words of the language. Null texts have no
    words, a null language is ``und``; other columns are ignored, and repeated
    rows count each time.
    """
    texts = documents.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    return scored(*frequent_phrases(texts, longest, least), cover, top)


def scored(counts: DataFrame, words: DataFrame, cover: int, top: int) -> DataFrame:
    """The ranked phrases of each language from the counts of all frequent phrases and of all words."""
    candidates = counts.where("size > 1").withColumnRenamed("n", "a").withColumn("words", F.split("phrase", " "))
    parts = candidates.where("size > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    parts = parts.withColumn("first", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
    holders = parts.groupBy("lang", part("first", F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    left = candidates.join(holders, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * cover))

    cuts = left.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("first"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    for column, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(column), F.col("n").alias(name)), ["lang", column])
    big = {c: F.col(c).cast("decimal(19,0)") for c in "alr"}
    cuts = cuts.withColumn("scaled", big["a"] * big["a"] * F.lit(1000000)).withColumn("parts", big["l"] * big["r"]).withColumn("score", F.expr("scaled div parts"))
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.score", "cut.l", "cut.r")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = weakest.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
