"""Mixing of sources to target weights in equal-token blocks by Sainte-Lague apportionment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.llm.ordering import running_start

#: Blocks that the whole mix has, about. With n sources the block tables have at most BLOCKS + 3n rows.
BLOCKS = 1 << 16
#: A source is read at most this many times.
REPEATS = 3


def word_count(text: str = "text") -> Column:
    """Words between ASCII blanks; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Add ``target`` to sources (``source``, ``source_size``).

    Weights go to the sources in code-point order, null last, repeating. The
    targets share the total size by weight; none is above REPEATS times its
    source, and what a source can't take is shared again by weight.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    weighed = sources.withColumn("__weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(by_name) - 1) % len(weights) + 1)))
    weighed = weighed.withColumn("__full_at", REPEATS * F.col("source_size") / F.col("__weight"))
    filling = Window.orderBy("__full_at", F.encode("source", "UTF-8").isNull(), F.encode("source", "UTF-8"))
    everything = Window.partitionBy()
    filled = F.coalesce(F.sum(REPEATS * F.col("source_size")).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("__weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    # words per unit of weight if all sources before this one are full; it falls from the first one that holds it
    level = (F.sum("source_size").over(everything) - filled) / open_weight
    leveled = weighed.withColumn("__level", F.when(level <= F.col("__full_at"), level))
    leveled = leveled.withColumn("__level", F.max("__level").over(everything))
    return leveled.select(*sources.columns, F.least(REPEATS * F.col("source_size").cast("double"), F.col("__weight") * F.col("__level")).alias("target"))


def block_quotas(targets: DataFrame, block: int, seats: int, shards: int) -> DataFrame:
    """Hand out ``seats`` blocks to the sources by highest quotients target / (2k + 1).

    Returns one row per block: ``source_id``, ``seat`` (k, from 0) and ``shard``. Blocks go
    to the shards in turn as they are handed out, so every shard gets integer
    quotas in about the same proportions.
    """
    most = F.least(REPEATS * F.ceil(F.col("source_size") / block), F.ceil(F.col("target") / block * 1.01) + 2).cast("int")
    quotients = targets.where("source_size > 0").select("source_id", "target", F.explode(F.sequence(F.lit(0), most - 1)).alias("seat"))
    ranked = quotients.orderBy(F.desc(F.col("target") / (2 * F.col("seat") + 1)), "source_id", "seat").limit(seats)
    turn = Window.orderBy(F.desc(F.col("target") / (2 * F.col("seat") + 1)), "source_id", "seat")
    return ranked.select("source_id", "seat", ((F.row_number().over(turn) - 1) % shards).alias("shard"))


def block_words(targets: DataFrame, block: int, seed: int) -> DataFrame:
    """Words that the mix takes of each block of each source.

    A source's blocks are drawn in seeded order, again from the first one when
    all are drawn, until their words are exactly its rounded target. So only the
    last block drawn can be taken in part, from its start. Returns ``source_id``,
    ``block``, ``draw`` (from 0), ``blocks`` (the source's), ``length`` and
    ``words`` (repeats counted).
    """
    lines = targets.where("source_size > 0").select(
        "source_id", "source_size", F.round("target").cast("long").alias("__wanted"), F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("source_size") - 1) / block))).alias("block")
    )
    lines = lines.withColumn("length", F.least(F.lit(block), F.col("source_size") - F.col("block") * block))
    shuffled = Window.partitionBy("source_id").orderBy(F.xxhash64(F.lit(seed), "source_id", "block"), "block")
    drawn = F.coalesce(F.sum("length").over(shuffled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    lines = lines.withColumn("draw", F.row_number().over(shuffled) - 1).withColumn("__drawn", drawn)
    lines = lines.withColumn("blocks", F.count("*").over(Window.partitionBy("source_id")))
    rounds = F.floor(F.col("__wanted") / F.col("source_size"))
    rest = F.greatest(F.lit(0), F.least("length", F.col("__wanted") - rounds * F.col("source_size") - F.col("__drawn")))
    return lines.select("source_id", "block", "draw", "blocks", "length", (rounds * F.col("length") + rest).alias("words"))


def block_shards(lines: DataFrame, quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Add the shards that get the words of each block of ``block_words``.

    A source's blocks fill its seats in ``quotas`` as they are drawn. What its
    target needs beyond them goes to a seeded shard. ``whole`` counts the times
    that each shard gets the whole block; ``part`` is the shard that gets its
    start, if one does.
    """
    copies = lines.select("*", F.explode(F.sequence(F.lit(0), F.lit(REPEATS - 1))).alias("__copy")).where(F.col("words") > F.col("__copy") * F.col("length"))
    copies = copies.withColumn("seat", (F.col("__copy") * F.col("blocks") + F.col("draw")).cast("int")).join(quotas, ["source_id", "seat"], "left")
    copies = copies.withColumn("shard", F.coalesce("shard", F.pmod(F.xxhash64(F.lit(seed), "source_id", "seat"), F.lit(shards))))
    is_whole = F.col("words") >= (F.col("__copy") + 1) * F.col("length")
    whole = F.array(*[F.count(F.when(is_whole & (F.col("shard") == k), 1)).cast("byte") for k in range(shards)])
    dealt = copies.groupBy("source_id", "block").agg(whole.alias("whole"), F.max(F.when(~is_whole, F.col("shard"))).alias("part"))
    none = F.array_repeat(F.lit(0).cast("byte"), shards)
    return lines.join(dealt, ["source_id", "block"], "left").withColumn("whole", F.coalesce("whole", none))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), shards: int = 16, seed: int = 3) -> DataFrame:
    """Decide how many words of each document (``doc_id``, ``source``, ``size``) the mix takes.

    The documents of a source lie one after another on a line in seeded order;
    the line is cut into equal blocks of words, and blocks are taken in another
    seeded order until the source has its target to the word, each word at most
    REPEATS times. The blocks go to ``shards`` shards by quotas. Adds
    ``source_size``, ``target`` (the source's), ``taken`` (repeats counted) and
    ``shard_words``, the part of ``taken`` that each shard gets. Documents without words take nothing. The result does
    not depend on how the table is split.
    """
    documents = documents.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size")).checkpoint()
    sources = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_id = F.xxhash64(F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")))
    targets = source_targets(sources, weights).withColumn("source_id", source_id).checkpoint()
    total = targets.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    block = max(1, -(-total // BLOCKS))
    quotas = block_quotas(targets, block, max(1, round(total / block)), shards)
    lines = block_shards(block_words(targets, block, seed).checkpoint(), quotas, shards, seed)
    before = Window.partitionBy("source_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    dealt = [F.col("whole")[k] * F.col("length") + F.when(F.col("part") == k, F.col("words") % F.col("length")).otherwise(0) for k in range(shards)]
    lines = lines.withColumn("before", F.array(*[F.coalesce(F.sum(words).over(before), F.lit(0)) for words in dealt])).checkpoint()

    placed = running_start(documents.withColumn("source_id", source_id), F.col("size"), [F.col("doc_id"), F.col("size")], ["source_id"], seed)
    placed = placed.withColumn("__last", F.col("__start") + F.greatest(F.col("size") - 1, F.lit(0)))
    first, last = lines.alias("first"), lines.alias("last")
    on = lambda side, at: (F.col("d.source_id") == F.col(f"{side}.source_id")) & (F.floor(F.col(at) / block) == F.col(f"{side}.block"))
    found = placed.alias("d").join(first, on("first", "d.__start"), "left").join(last, on("last", "d.__last"), "left")

    def up_to(side: str, at: Column, shard: int) -> Column:
        block_of = lambda name: F.col(f"{side}.{name}")
        inside = at - block_of("block") * block
        part = F.when(block_of("part") == shard, F.least(inside, block_of("words") % block_of("length"))).otherwise(0)
        return block_of("before")[shard] + block_of("whole")[shard] * inside + part

    words = [up_to("last", F.col("d.__last") + 1, k) - up_to("first", F.col("d.__start"), k) for k in range(shards)]
    words = F.array(*[F.when(F.col("d.size") > 0, w).otherwise(0).cast("long") for w in words])
    found = found.select("d.doc_id", "d.source_id", "d.size", words.alias("shard_words"))
    found = found.withColumn("taken", F.aggregate("shard_words", F.lit(0).cast("long"), lambda a, b: a + b))
    return found.join(F.broadcast(targets), "source_id").select("doc_id", "source", "size", F.col("source_size").cast("long"), "target", "taken", "shard_words")
