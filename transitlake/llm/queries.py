"""The corpus operators applied to the tables of a folder, with production parameters."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm import decontaminate, language, minhash, mixing, neighbours, phrases, shards, simhash, substrings, toxicity, warc
from transitlake.plans.store import work_root


def fold(parts: int):
    """The part of a row for held-out checks, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    network = language.train_language_network(documents.where(fold(5) != 0).select("text", "lang"))
    found = language.identify_languages(documents.select("doc_id", "text"), network, keep=["doc_id"])
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score")


def toxicity_network(spark: SparkSession, folder: str) -> toxicity.WordNetwork | None:
    """Network trained on the labelled documents outside the held-out quarter."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where((fold(4) != 2) & F.col("toxic").isNotNull())
    return toxicity.train_toxicity_network(spark.read.parquet(f"{folder}/documents.parquet"), labels)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    scored = toxicity.score_toxicity(documents.select("doc_id", "text"), toxicity_network(spark, folder), keep=["doc_id"])
    return scored.select("doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= toxicity.CUT).cast("int").alias("predicted"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in 24 shuffled shards of equal row counts."""
    text = F.coalesce(F.encode("text", "UTF-8"), F.lit("").cast("binary"))
    documents = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = shards.assign_shards(documents, 24, seed=17)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "row_number")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes, in all and for each shard, that weighs the sources 5, 2, 1, repeating."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", mixing.word_count().alias("size"))
    return mixing.mix_sources(documents).select("doc_id", "size", "source_size", "target", "taken", "source", "shard_words")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates of every document: three-word shingles, at most 3 of 64 bits apart."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    groups = simhash.near_duplicate_groups(documents, shingle=3, distance=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold at least four fifths of a benchmark item, in passages of five words or more."""
    documents, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    return decontaminate.find_leaks(documents, benchmark)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth vector, searched among all."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every document after removing passages of 50 words that an earlier document has."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    cleaned = substrings.remove_repeats(documents, window=50)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives in the shared folder and list its capture as read back.

    The pages carry no capture time; their ids rise in crawl order, so each
    counts as taken that many seconds after the start of the epoch (from the
    start again every 2 ** 31 pages, so that any id gives a date).
    """
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    archives = f"{work_root(spark)}/archives-{uuid.uuid4()}"
    captures = pages.select(F.col("page_id").alias("record_id"), "url", F.timestamp_seconds(F.pmod("page_id", F.lit(1 << 31))).alias("captured"), F.col("html").alias("payload"))
    warc.write_archives(captures, archives)
    found = warc.read_index(spark, archives)
    return found.select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured")


def phrases_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of two or three words of each language whose words belong together most."""
    return phrases.collocations(spark.read.parquet(f"{folder}/documents.parquet"), longest=3, least=10, cover=50, top=2000)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document by shared shingles: four words each, four fifths in common."""
    return minhash.near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), shingle=4, percent=80)
