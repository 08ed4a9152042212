"""Pipeline from raw documents to shuffled training shards: filter, deduplicate, decontaminate, mix, shard.

Every stage takes the session, the documents its predecessor kept and the
folder of side tables (``labels``, ``benchmark``), and works on all documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake.llm import decontaminate, mixing, shards, simhash, toxicity
from transitlake.plans.store import work_root

SHARDS = 24


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score reaches the cut of their language."""
    network = toxicity.train_toxicity_network(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    packed = docs.select(F.struct("*").alias("document"), "text", "lang")
    scored = toxicity.score_toxicity(packed, network, keep=["document", "lang"])
    return scored.where(~toxicity.is_toxic(network)).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, once if its id repeats."""
    groups = simhash.near_duplicate_groups(docs, shingle=3, distance=3)
    kept = docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")
    same_id = Window.partitionBy("doc_id").orderBy(F.xxhash64("text"))
    return kept.withColumn("__copy", F.row_number().over(same_id)).where("__copy = 1").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = decontaminate.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights.

    The mix takes a number of words of each document. Documents stay whole: one
    is repeated as often as its words are taken, and a remaining part becomes
    one more copy with a seeded chance of that part's size.
    """
    taken = mixing.mix_sources(docs.select("doc_id", "source", mixing.word_count().alias("size"))).where("size > 0")
    times = taken.groupBy("doc_id").agg((F.sum("taken") / F.sum("size")).alias("__times"))
    chance = F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(1 << 20)) / (1 << 20)
    copies = F.floor(F.col("__times") + chance).cast("int")
    mixed = docs.join(times.select("doc_id", copies.alias("__copies")).where("__copies > 0"), "doc_id")
    return mixed.withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle the documents into shards of equal row counts."""
    return shards.assign_shards(docs, SHARDS, seed=17)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder. Each stage's result is a Parquet table in the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{work_root(spark)}/corpus-{uuid.uuid4()}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
