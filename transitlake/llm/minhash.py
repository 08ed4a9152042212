"""Near-duplicate texts by the share of word shingles they have in common.

Every text gets a similarity sketch, texts that agree on a band of it are
candidates, and candidates are confirmed on their full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.llm.components import connected_components
from transitlake.llm.text import FNV_PRIME, gram_hashes, lower_word_hashes, mix

#: Coordinates of a sketch, and how many of them make up a band. Two sets that share 80% of
#: their shingles miss each other in all 32 bands three times in a million.
COORDINATES, BAND = 160, 5
#: Words of 64 bits that keep four bits of each coordinate, to estimate the similarity of a pair.
DIGEST = COORDINATES // 16
#: Average number of partners of other groups in a bucket up to which its pairs are joined, and up to
#: which they are compared in blocks. The texts of a fuller bucket meet by their rarest shingles instead.
FEW, MANY = 32, 4096
#: Members of a bucket that meet in one task, on either side.
BLOCK = 2048
#: Counters that estimate how many texts hold a shingle; a power of two.
COUNTERS = 1 << 20

ROUND_SEEDS = mix(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64) * FNV_PRIME)
LOW = np.uint64(0xFFFFFFFF)
HALF = np.uint64(32)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """Similarity sketch of a non-empty set of 64-bit hashes: equal coordinates are as frequent as the sets are similar.

    In each round every element falls into one bin, and a bin keeps the
    smallest value of the earliest round that reached it. A large set fills all
    bins in a round or two. After as many rounds as there are bins, each bin
    left takes the smallest value over all elements, so that none stays empty.
    """
    empty = np.iinfo(np.uint64).max
    bins = np.full(COORDINATES, empty)
    step = math.ceil(COORDINATES * (math.log(COORDINATES) + 1) / len(hashes))
    step = max(1, min(step, COORDINATES, (1 << 20) // len(hashes)))
    for first in range(0, COORDINATES, step):
        rounds = np.arange(first, min(first + step, COORDINATES), dtype=np.uint64)[:, None]
        drawn = mix(hashes ^ ROUND_SEEDS[rounds])
        places = ((drawn >> HALF) * np.uint64(COORDINATES)) >> HALF
        np.minimum.at(bins, places.ravel().astype(np.intp), (drawn & LOW | rounds << HALF).ravel())
        if bins.max() < empty:
            return bins
    for place in np.flatnonzero(bins == empty):
        last = COORDINATES + int(place)
        bins[place] = (mix(hashes ^ ROUND_SEEDS[last]) & LOW).min() | np.uint64(last) << HALF
    return bins


def shingle_sets(column: pa.Array, shingle: int) -> Iterator[np.ndarray]:
    """Distinct hashed shingles of each text, sorted; fewer words than a shingle make one, none make none."""
    for words in lower_word_hashes(column):
        yield np.unique(gram_hashes(words, min(shingle, len(words)))) if len(words) else words


def set_hash(hashes: np.ndarray) -> np.ndarray:
    """Signed 64-bit name of a set, whatever the order of its elements."""
    return mix(hashes + FNV_PRIME).sum(keepdims=True).view(np.int64)[0]


def add_sketches(documents: DataFrame, shingle: int) -> DataFrame:
    """For each text the name and size of its shingle set, the keys of its bands and a digest of its sketch."""
    schema = "doc_id long, vertex long, n_shingles long, bands array<long>, digest array<long>"
    places = np.arange(0, 64, 4, dtype=np.uint64)
    spread = FNV_PRIME ** np.arange(BAND, dtype=np.uint64)

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vertices, sizes, bands, digests = [], [], [], []
            for hashes in shingle_sets(batch.column("text"), shingle):
                sizes.append(len(hashes))
                vertices.append(set_hash(hashes) if len(hashes) else None)
                coordinates = mix(sketch(hashes)) if len(hashes) else np.zeros(COORDINATES, np.uint64)
                numbered = (coordinates.reshape(-1, BAND) * spread).sum(1, dtype=np.uint64) + np.arange(COORDINATES // BAND, dtype=np.uint64)
                bands.append(mix(numbered).view(np.int64))
                digests.append(((coordinates & np.uint64(15)).reshape(DIGEST, 16) << places).sum(1, dtype=np.uint64).view(np.int64))
            lists = [pa.array(rows, pa.list_(pa.int64())) for rows in (bands, digests)]
            columns = [batch.column("doc_id"), pa.array(vertices, pa.int64()), pa.array(sizes, pa.int64()), *lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "vertex", "n_shingles", "bands", "digest"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(sketched, schema)


def full_sets(documents: DataFrame, shingle: int) -> DataFrame:
    """``vertex`` and the whole shingle set of each text that has words."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashes in shingle_sets(batch.column("text"), shingle):
                if len(hashes):
                    yield pa.RecordBatch.from_arrays([pa.array([set_hash(hashes)]), pa.array([hashes.view(np.int64)])], ["vertex", "shingles"])

    return documents.select("text").mapInArrow(listed, "vertex long, shingles array<long>").dropDuplicates(["vertex"])


def most_differences(percent: int) -> int:
    """Coordinates in which digests of sets with ``percent`` in common may differ.

    Five and a half standard deviations above the expected number are allowed.
    """
    chance = (1 - percent / 100) * 15 / 16
    return math.ceil(COORDINATES * chance + 5.5 * math.sqrt(COORDINATES * chance * (1 - chance)))


def may_be_near(percent: int) -> Column:
    """Whether sets ``l`` and ``r`` can share ``percent`` of their union, going by their sizes and digests."""
    differ = F.lit(0)
    for k in range(DIGEST):
        bits = F.col("l.digest")[k].bitwiseXOR(F.col("r.digest")[k])
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2)).bitwiseAND(F.lit(0x1111111111111111))
        differ = differ + F.bit_count(bits)
    sizes = F.least("l.n_shingles", "r.n_shingles") * 100 >= F.greatest("l.n_shingles", "r.n_shingles") * percent
    return sizes & (differ <= most_differences(percent))


def near_pairs(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (``a``, ``b``) that may be near by their sketches."""
    left = pairs.join(sketches.alias("l"), F.col("a") == F.col("l.vertex"))
    return left.join(sketches.alias("r"), F.col("b") == F.col("r.vertex")).where(may_be_near(percent)).select("a", "b")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (``a``, ``b``) whose full sets share at least ``percent`` of their union."""
    left, right = (sets.select(F.col("vertex").alias(name), F.col("shingles").alias(f"of_{name}")) for name in "ab")
    both = pairs.join(left, "a").join(right, "b").withColumn("common", F.size(F.array_intersect("of_a", "of_b")).cast("long"))
    return both.where(F.col("common") * 100 >= (F.size("of_a") + F.size("of_b") - F.col("common")) * percent).select("a", "b")


def mixed_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The members of buckets that hold several groups, with their ``component`` and the bucket's ``low``est."""
    placed = members.join(groups, "vertex", "left").withColumn("component", F.coalesce("component", "vertex"))
    ends = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return placed.join(ends.where("low < high").select("key", "low"), "key")


def star_pairs(mixed: DataFrame, seed: int) -> DataFrame:
    """Each member outside a bucket's lowest group with one seeded member of that group: no more pairs than members.

    The first time all buckets prefer the same members, so that a text meets few others.
    """
    rank = F.struct(F.xxhash64(F.lit(seed), F.col("key") if seed else F.lit(0), "vertex"), "vertex")
    centre = mixed.where("component = low").groupBy("key").agg(F.min(rank)["vertex"].alias("b"))
    return mixed.where("component > low").join(centre, "key").select(F.col("vertex").alias("a"), "b").distinct()


def in_blocks(mixed: DataFrame) -> DataFrame:
    """Deal the buckets to blocks so that each member outside a bucket's lowest group meets all members.

    ``asks`` marks the members that meet the others of a block.
    """
    sizes = mixed.groupBy("key").agg(F.count_if(F.col("component") > F.col("low")).alias("asking"), F.count("*").alias("n"))
    blocks = mixed.join(sizes.select("key", *[F.ceil(F.col(c) / BLOCK).cast("int").alias(c) for c in ("asking", "n")]), "key")
    own = F.xxhash64("vertex")
    rows = {"asking": F.pmod(own, "asking").cast("int"), "n": F.pmod(own, "n").cast("int")}
    every = {c: F.explode(F.sequence(F.lit(0), F.col(c) - 1)) for c in rows}
    asks = blocks.where("component > low").select("key", "vertex", "component", rows["asking"].alias("row"), every["n"].alias("column"), F.lit(True).alias("asks"))
    return asks.unionByName(blocks.select("key", "vertex", "component", every["asking"].alias("row"), rows["n"].alias("column"), F.lit(False).alias("asks")))


def possible_members(blocks: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The members of blocks that may be near another group's member there, going by their digests."""
    most = most_differences(percent)

    def found(block: pa.Table) -> pa.Table:
        digests = np.stack(block.column("digest").to_numpy()).view(np.uint64)
        groups, asks, sizes = (block.column(c).to_numpy() for c in ("component", "asks", "n_shingles"))
        possible = np.zeros(len(groups), bool)
        answers = np.flatnonzero(~asks)
        for member in np.flatnonzero(asks):
            bits = digests[answers] ^ digests[member]
            bits |= bits >> np.uint64(1)
            bits |= bits >> np.uint64(2)
            differ = np.bitwise_count(bits & np.uint64(0x1111111111111111)).sum(1)
            near = (differ <= most) & (groups[answers] != groups[member])
            near &= np.minimum(sizes[answers], sizes[member]) * 100 >= np.maximum(sizes[answers], sizes[member]) * percent
            possible[answers[near]] = True
            possible[member] = near.any()
        return block.filter(pa.array(possible)).drop_columns(["digest", "n_shingles"])

    schema = "key long, vertex long, component long, row int, column int, asks boolean"
    told = blocks.join(sketches.select("vertex", "digest", "n_shingles"), "vertex").select("key", "vertex", "component", "row", "column", "asks", "digest", "n_shingles")
    return told.groupBy("key", "row", "column").applyInArrow(found, schema)


def block_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between the members of each block that belong to different groups, from their full sets."""

    def found(block: pa.Table) -> pa.Table:
        lists = block.column("shingles").combine_chunks()
        sizes = np.asarray(lists.value_lengths()).astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        names, codes = np.unique(np.asarray(lists.flatten()), return_inverse=True)
        vertices, groups, asks = (block.column(c).to_numpy() for c in ("vertex", "component", "asks"))
        links = []
        for member in np.flatnonzero(asks):
            has = np.zeros(len(names), np.int64)
            has[codes[starts[member] : starts[member] + sizes[member]]] = 1
            common = np.add.reduceat(has[codes], starts)
            near = (common * 100 >= (sizes + sizes[member] - common) * percent) & (groups != groups[member])
            links += [(vertices[member], other) for other in np.unique(vertices[near])]
        return pa.table({c: pa.array([link[k] for link in links], pa.int64()) for k, c in enumerate("ab")})

    return members.join(sets, "vertex").groupBy("key", "row", "column").applyInArrow(found, "a long, b long")


def rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Buckets (``vertex``, ``key``) in which all sets meet that share at least ``percent`` of their union.

    Such sets have ``percent`` of either one's shingles in common. With all
    shingles in one order, each set therefore holds a common one among its first
    ones, as soon as these are more than the others may lack. The order puts
    rare shingles first, so that a passage of very many texts brings few together;
    the counts behind it are estimates, on which only the time depends.
    """
    place = F.col("shingle").bitwiseAND(F.lit(COUNTERS - 1)).alias("place")
    counted = sets.select(F.explode("shingles").alias("shingle")).groupBy(place).count().toArrow()
    holders = np.zeros(COUNTERS, np.int64)
    holders[counted.column("place").to_numpy()] = counted.column("count").to_numpy()

    def first_ones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = []
            for shingles in batch.column("shingles"):
                hashes = np.asarray(shingles.values)
                order = np.lexsort((hashes, holders[hashes & (COUNTERS - 1)]))
                keys.append(hashes[order[: len(hashes) * (100 - percent) // 100 + 1]])
            yield pa.RecordBatch.from_arrays([batch.column("vertex"), pa.array(keys, pa.list_(pa.int64()))], ["vertex", "keys"])

    return sets.select("vertex", "shingles").mapInArrow(first_ones, "vertex long, keys array<long>").select("vertex", F.explode("keys").alias("key"))


def cross_links(mixed: DataFrame, sketches: DataFrame, sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """All links between different groups that share a bucket.

    The members of crowded buckets (a passage that very many texts have, say)
    are dealt to buckets by their rarest shingles, which loses no link.
    """
    few, many = [], []
    for most in (MANY, float("inf")):
        counts = mixed.groupBy("key", "component").count()
        sizes = counts.groupBy("key").agg(F.sum("count").cast("double").alias("n"), F.sum(F.col("count").cast("double") ** 2).alias("within"))
        partners = F.col("n") - F.col("within") / F.col("n")
        busy = sizes.where(partners > FEW).select("key", (partners > most).alias("crowded")).checkpoint()
        few.append(mixed.join(busy, "key", "left_anti"))
        many.append(mixed.join(busy.where("not crowded").select("key"), "key"))
        crowded = busy.where("crowded").select("key")
        if crowded.isEmpty():
            break
        members = mixed.join(crowded, "key").select("vertex").distinct()
        mixed = mixed_buckets(rare_shingles(sets.join(members, "vertex", "left_semi"), percent), groups).checkpoint()

    part = reduce(DataFrame.unionByName, few).join(sketches.select("vertex", "n_shingles", "digest"), "vertex")
    joined = part.alias("l").join(part.alias("r"), (F.col("l.key") == F.col("r.key")) & (F.col("l.component") < F.col("r.component")) & may_be_near(percent))
    pairs = joined.select(F.col("l.vertex").alias("a"), F.col("r.vertex").alias("b")).distinct()
    possible = possible_members(in_blocks(reduce(DataFrame.unionByName, many)), sketches, percent)
    return confirmed(pairs, sets, percent).unionByName(block_links(possible, sets, percent))


def near_duplicate_groups(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Documents are linked if their sets of word shingles share at least
    ``percent`` of their union. A-Z are lower-cased, words end at ASCII blanks;
    fewer words than a shingle count as one. ``component_id`` is the smallest
    doc_id that a chain of links reaches, the document included, and ``kept``
    marks that document. Null, empty and blank texts have no shingles and are
    linked with nothing. Rows that repeat a doc_id each get a result. Other
    columns are ignored.

    Equal sets meet before any search. In a large group of near copies, members
    are first compared with one member of the bucket's lowest group, round by
    round, which links nearly all of them at a cost in proportion; only members
    of groups that are then still apart are compared with each other.
    """
    hashed = add_sketches(documents, shingle).checkpoint()
    columns = ["n_shingles", "bands", "digest"]
    distinct = hashed.where("vertex is not null").groupBy("vertex").agg(F.min("doc_id").alias("first_doc"), F.first(F.struct(*columns)).alias("sketch"))
    distinct = distinct.select("vertex", "first_doc", "sketch.*").checkpoint()
    keys = distinct.select("vertex", F.explode("bands").alias("key"))
    members = keys.join(keys.groupBy("key").count().where("count > 1"), "key", "left_semi").checkpoint()
    sketches = distinct.drop("bands").join(members.select("vertex").distinct(), "vertex", "left_semi").checkpoint()
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").alias("d")
    wanted = sketches.select("first_doc").distinct()
    sets = full_sets(texts.join(wanted, F.col("d.doc_id").eqNullSafe(F.col("first_doc")), "left_semi"), shingle).checkpoint()

    groups = distinct.select("vertex", F.col("vertex").alias("component")).limit(0)
    found, turn, linking = [], 0, True
    while linking:
        pairs = near_pairs(star_pairs(mixed_buckets(members, groups), turn), sketches, percent).checkpoint()
        found.append(confirmed(pairs, sets, percent).checkpoint())
        linking = found[-1].count() * 100 > pairs.count()
        centres = groups.select(F.col("vertex").alias("b"), "component")
        moved = found[-1].join(centres, "b", "left").select(F.col("a").alias("vertex"), F.coalesce("component", "b").alias("component"))
        groups = groups.unionByName(moved).groupBy("vertex").agg(F.min("component").alias("component")).checkpoint()
        turn += 1
    links = reduce(DataFrame.unionByName, found)
    links = links.unionByName(cross_links(mixed_buckets(members, groups).checkpoint(), sketches, sets, groups, percent))
    groups = connected_components(links)

    joined = distinct.select("vertex", "first_doc").join(groups, "vertex", "left").withColumn("component", F.coalesce("component", "vertex")).checkpoint()
    smallest = joined.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = joined.join(smallest, "component").select("vertex", "component_id")
    result = hashed.select("doc_id", "vertex", "n_shingles").join(named, "vertex", "left")
    component = F.when(F.col("vertex").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
