"""Benchmark decontamination by greedy string tiling over shared word sequences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.text import NO_LETTERS, gram_hashes, hash_spans, utf8_chunks, word_spans

#: Bits of the filter of benchmark seeds: 8 MB however large the benchmark is. A fuller filter lets more rows through to the exact join.
FILTER_BITS = 1 << 26


def seed_rows(texts: DataFrame, key: str, shortest: int, known: np.ndarray | None = None) -> DataFrame:
    """``key``, ``position``, ``words`` and the running hash ``seed`` of every ``shortest`` consecutive words.

    Words are runs of letters and digits in lower case, so case, punctuation and
    line breaks don't matter. A text of fewer words is one seed as a whole. With ``known``, a bit table, only seeds whose bit is set are returned.
    """

    def select(seeds: np.ndarray, at: np.ndarray) -> np.ndarray:
        if known is None:
            return at
        slot = (seeds[at] % np.uint64(FILTER_BITS)).astype(np.int64)
        return at[known[slot >> 3] >> (slot & 7).astype(np.uint8) & 1 == 1]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in utf8_chunks(batch.column("__lower")):
                starts, lengths, firsts = word_spans(data, offsets, NO_LETTERS)
                hashes, counts = hash_spans(data, starts, lengths), np.diff(firsts)
                for size in (*np.intersect1d(counts, np.arange(1, shortest)), shortest):
                    seeds = gram_hashes(hashes, size)
                    if size < shortest:
                        at = select(seeds, firsts[:-1][counts == size])
                        rows = np.searchsorted(firsts, at, "right") - 1
                    else:
                        at = select(seeds, np.arange(len(seeds)))
                        rows = np.searchsorted(firsts, at, "right") - 1
                        whole = at + size <= firsts[rows + 1]  # a seed never reaches into the next text
                        at, rows = at[whole], rows[whole]
                    columns = [at - firsts[rows], counts[rows], seeds[at].view(np.int64)]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(key).take(pa.array(rows + first)), *(pa.array(c, pa.int64()) for c in columns)], [key, "position", "words", "seed"]
                    )

    source = texts.select(F.col(key).cast("long").alias(key), F.lower("text").alias("__lower"))
    return source.mapInArrow(cut, f"{key} long, position long, words long, seed long")


def seed_filter(seeds: DataFrame) -> np.ndarray:
    """Bit table of all seeds, put together by Spark from at most FILTER_BITS / 32 words."""
    bit = F.pmod(F.col("seed"), F.lit(FILTER_BITS))
    words = seeds.select((bit / 32).cast("int").alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 32).cast("int")).alias("bits"))
    found = words.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(FILTER_BITS // 32, "<u4")
    table[np.asarray(found.column("word"))] = np.asarray(found.column("bits")).astype(np.uint32)
    return table.view(np.uint8)


def tile(document: np.ndarray, item: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling from shared seeds: (document position, item position, words) of each tile.

    ``document`` and ``item`` hold the positions of each shared seed. Seeds that
    follow each other in both texts form one match. The longest match is marked
    first; what overlaps a marked tile is cut and stands in line again.
    """
    order = np.lexsort((item, item - document))
    document, item = document[order], item[order]
    breaks = np.flatnonzero((np.diff(item - document) != 0) | (np.diff(item) != 1)) + 1
    runs = zip(np.append(0, breaks), np.append(breaks, len(item)), strict=True)
    matches = [(int(b - a) + shortest - 1, int(document[a]), int(item[a])) for a, b in runs]
    by_length: dict[int, list[tuple[int, int]]] = {}
    for length, d, i in matches:
        by_length.setdefault(length, []).append((d, i))
    marked_document, marked_item, tiles = set(), set(), []
    for length in range(max(by_length), shortest - 1, -1):
        for d, i in sorted(by_length.pop(length, [])):
            free = [d + k not in marked_document and i + k not in marked_item for k in range(length)]
            if all(free):
                tiles.append((d, i, length))
                marked_document.update(range(d, d + length))
                marked_item.update(range(i, i + length))
                continue
            start = None
            for k, is_free in enumerate([*free, False]):
                if is_free and start is None:
                    start = k
                elif not is_free and start is not None:
                    if k - start >= shortest:
                        by_length.setdefault(k - start, []).append((d + start, i + start))
                    start = None
    return tiles


def candidate_pairs(hits: DataFrame, items: DataFrame, shortest: int, coverage: float) -> DataFrame:
    """``doc_id`` and ``item_id`` of all pairs that can reach ``coverage``, found by the rarest seeds of each item.

    An item's most frequent seeds are left out as long as their words alone can't
    cover enough of it: whoever holds the item then shares one of the others. So a
    stock phrase of many items and many documents brings no pairs together.
    """

    def choose(found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values(["count", "seed", "item_position"], ascending=[False, True, True])
        words = int(found["item_words"].min())
        size, covered, left_out = min(shortest, words), set(), 0
        for position in found["item_position"]:
            covered.update(range(position, position + size))
            if len(covered) >= coverage * words:
                break
            left_out += 1
        return found[["item_id", "seed"]].iloc[left_out:].drop_duplicates()

    frequency = hits.groupBy("seed").count()
    rare = items.join(frequency, "seed").groupBy("item_id").applyInPandas(choose, "item_id long, seed long")
    return hits.select("doc_id", "seed").join(rare, "seed").select("doc_id", "item_id").distinct()


def find_leaks(documents: DataFrame, benchmark: DataFrame, shortest: int = 5, coverage: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item whose words it holds, in any order of passages.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``. Returns ``doc_id``, ``item_id``, ``covered_words``,
    ``item_words`` and ``coverage`` where tiles of at least ``shortest`` words
    cover at least ``coverage`` of the item. An item of fewer words is held only by
    documents that consist of just these words. Texts without words and null texts
    match nothing. Rows that repeat an id count as one text.
    """
    items = seed_rows(benchmark, "item_id", shortest).withColumnsRenamed({"position": "item_position", "words": "item_words"}).checkpoint()
    known = seed_filter(items)
    hits = seed_rows(documents, "doc_id", shortest, known).drop("words").distinct().checkpoint()
    candidates = candidate_pairs(hits, items, shortest, coverage)
    found = candidates.join(items, "item_id").join(hits, ["doc_id", "seed"]).distinct().checkpoint()

    def cover(key: tuple, hits: pd.DataFrame) -> pd.DataFrame:
        words = int(hits["item_words"].max())
        tiles = tile(hits["position"].to_numpy(), hits["item_position"].to_numpy(), min(shortest, words))
        covered = sum(length for _, _, length in tiles)
        return pd.DataFrame({"doc_id": [key[0]], "item_id": [key[1]], "covered_words": [covered], "item_words": [words], "coverage": [covered / words]})

    # tiles can't cover more than the words under shared seeds: most pairs end here, without leaving the JVM
    pairs = found.groupBy("doc_id", "item_id").agg(
        F.size(F.collect_set("item_position")).alias("__positions"), F.max("item_words").alias("__words")
    )
    likely = pairs.where(F.col("__positions") * shortest >= coverage * F.col("__words")).select("doc_id", "item_id")
    schema = "doc_id long, item_id long, covered_words long, item_words long, coverage double"
    tiled = found.join(likely, ["doc_id", "item_id"]).groupBy("doc_id", "item_id").applyInPandas(cover, schema)
    return tiled.where(F.col("coverage") >= coverage)
