"""Near-duplicate texts by SimHash: fingerprints, links within a bit distance, and their groups."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.llm.components import connected_components

BITS = 64
SEED = 42
#: Shingles whose bits are added up together; bounds the memory for a long text.
BLOCK = 1 << 15


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash: a bit is set if over half of the hashed word shingles have it.

    A-Z are lower-cased and words end at ASCII blanks. A text with fewer words
    than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    hashed = np.fromiter((xxhash.xxh64_intdigest(b" ".join(g), SEED) for g in zip(*(words[k:] for k in range(size)), strict=False)), ">u8")
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(hashed), BLOCK):
        ones += np.unpackbits(hashed[k : k + BLOCK].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashed)).tobytes(), "big")


def add_fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and the signed 64-bit ``fingerprint`` of each whole ``text``."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(hashes, "doc_id long, fingerprint long")


def bit_moments(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for each pair of bits how many have both: 64 x 64 sums from all rows."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS))
        rows = 0
        for batch in batches:
            values = np.asarray(batch.column("fingerprint")).astype(">i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1)[:, ::-1].astype(np.float32)
            both += bits.T @ bits
            rows += len(values)
        pairs = np.arange(BITS * BITS + 1)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(np.append(both.ravel(), rows).astype(np.int64))], ["pair", "n"])

    sums = fingerprints.select("fingerprint").mapInArrow(partial, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    found = np.zeros(BITS * BITS + 1)
    for row in sums.collect():
        found[row["pair"]] = row["n"]
    return int(found[-1]), found[:-1].reshape(BITS, BITS)


def group_bits(rows: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into equal parts so that correlated bits share a part.

    Bits that move together say little about each other; kept in one part,
    they leave the other parts selective.
    """
    share = np.diag(both) / max(rows, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    correlation = np.abs((both / max(rows, 1) - np.outer(share, share)) / np.outer(spread, spread))
    left, groups = set(range(BITS)), []
    for nth in range(parts):
        size = len(left) // (parts - nth)
        group = [max(sorted(left), key=lambda bit: correlation[bit, sorted(left - {bit})].sum() if len(left) > 1 else 0)]
        left -= set(group)
        while len(group) < size:
            group.append(max(sorted(left), key=lambda bit: correlation[bit, group].sum()))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def match_chances(share: np.ndarray, most: int) -> np.ndarray:
    """Chance that two random fingerprints differ in at most 0, 1, ... ``most`` of the given bits."""
    exactly = np.zeros(most + 1)
    exactly[0] = 1
    for differs in 2 * share * (1 - share):
        exactly[1:] = exactly[1:] * (1 - differs) + exactly[:-1] * differs
        exactly[0] *= 1 - differs
    return np.cumsum(exactly)


def plan_search(rows: int, both: np.ndarray, distance: int, parts: int = 2) -> list[tuple[list[int], int]]:
    """Bit groups and the distance to search in each: the cheapest shares that miss no pair.

    Two groups have keys of 32 bits, selective enough for billions of
    fingerprints; more groups look up fewer keys but find many more chance candidates.

    If two fingerprints differ in at most ``distance`` bits, then for group
    distances that add up to ``distance`` - groups + 1, some group differs in no
    more than its own (generalised pigeonhole). A dynamic program shares the
    distances out by estimated cost: the keys to look up for each fingerprint,
    and the candidate pairs expected from the bits' frequencies. A group may get
    -1 and is not searched.
    """
    share = np.diag(both) / max(rows, 1)
    groups = group_bits(rows, both, parts)
    plans = {0: (0.0, [])}  # by the sum of (distance + 1) over the groups so far
    for group in groups:
        chances = match_chances(share[group], distance)
        keys = np.cumsum([math.comb(len(group), k) for k in range(distance + 1)])
        cost = [0.0, *(rows * keys / 2 + rows * (rows - 1) * chances)]
        plans = {
            total: min((plans[total - k][0] + cost[k], [*plans[total - k][1], k - 1]) for k in range(distance + 2) if total - k in plans)
            for total in range(distance + 2)
        }
    return [(group, radius) for group, radius in zip(groups, plans[distance + 1][1], strict=True) if radius >= 0]


def signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def near_masks(group: list[int], radius: int) -> list[int]:
    """All ways to flip at most ``radius`` bits of a group."""
    masks = [0]
    for _ in range(radius):
        masks = sorted({m | 1 << bit for m in masks for bit in group} | set(masks))
    return [signed(m) for m in masks]


def probe_keys(key: Column, part: int, masks: list[int]) -> Column:
    """The keys near ``key`` that it looks up: itself and all smaller ones."""
    near = F.filter(F.transform(F.array(*[F.lit(m) for m in masks]), key.bitwiseXOR), lambda found: found <= key)
    return F.transform(near, lambda found: F.struct(F.lit(part).alias("part"), found.alias("key")))


def near_links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Pairs (``a``, ``b``) of distinct fingerprints that differ in at most ``distance`` bits.

    Each group of bits is probed at its own distance and the pairs found are
    verified on all bits. Of two different keys only the larger one looks up the
    smaller. The plan is built from all fingerprints.
    """
    rows, both = bit_moments(fingerprints)
    probes, index = [], []
    for nth, (group, radius) in enumerate(plan_search(rows, both, distance)):
        key = F.col("fingerprint").bitwiseAND(F.lit(signed(sum(1 << bit for bit in group))))
        probes.append(probe_keys(key, nth, near_masks(group, radius)))
        index.append(F.struct(F.lit(nth).alias("part"), key.alias("key")))
    looked_up = fingerprints.select(F.col("fingerprint").alias("a"), F.explode(F.flatten(F.array(*probes))).alias("probe"))
    stored = fingerprints.select(F.col("fingerprint").alias("b"), F.explode(F.array(*index)).alias("probe"))
    stored, looked_up = (t.select(t.columns[0], F.col("probe.part").alias("part"), F.col("probe.key").alias("key")) for t in (stored, looked_up))
    near = (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    return looked_up.alias("l").join(stored.alias("s"), (F.col("l.part") == F.col("s.part")) & (F.col("l.key") == F.col("s.key")) & near).select("a", "b")


def near_duplicate_groups(documents: DataFrame, shingle: int, distance: int) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    ``component_id`` is the smallest doc_id that a chain of links reaches, the
    document included. Equal texts meet in one fingerprint before any search,
    so copies cost nothing there. Null and blank texts have fingerprint 0 and
    are linked like others. Rows that repeat a doc_id each get a result.
    """
    hashed = add_fingerprints(documents, shingle).checkpoint()
    distinct = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")).checkpoint()
    groups = connected_components(near_links(distinct.select("fingerprint"), distance))
    members = distinct.join(groups, distinct.fingerprint == groups.vertex, "left")
    members = members.select("fingerprint", "first_doc", F.coalesce("component", "fingerprint").alias("component")).checkpoint()
    smallest = members.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = members.join(smallest, "component").select("fingerprint", "component_id")
    return hashed.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
