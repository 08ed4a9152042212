"""Continuous jobs on Structured Streaming.

* ``ingest_archives`` applies export archives as they are announced: a stream
  of small JSON files, each row naming an archive and the folder of its lines,
  read with ``availableNow`` (so a run drains what has arrived and stops) and
  ``foreachBatch``. An archive is announced once all its files are in place, so
  it is always applied whole, however many files it has and wherever a
  micro-batch ends. The stream checkpoint keeps progress across restarts, and
  the ledger recorded in the store skips archives already applied (or older
  than the last one applied), so a replay changes nothing.
* ``maintain_ledger`` keeps the import ledger current while events arrive: a
  streaming aggregation with no watermark (late events are always accepted)
  whose updated rows are merged by key into a new version of the ledger table
  at every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.operators.ledger import ledger_from_partials, ledger_partials
from transitlake.plans.store import TableStore

ARRIVALS_SCHEMA = T.StructType([T.StructField("archive", T.StringType()), T.StructField("path", T.StringType())])

EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("feed", T.LongType()),
        T.StructField("filename", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("duration", T.IntegerType()),
    ]
)


def announce_archive(spark: SparkSession, arrivals: str, archive: str, path: str) -> None:
    """Tell the ingest that all line files of an archive are complete in the folder ``path``."""
    spark.createDataFrame([(archive, path)], ARRIVALS_SCHEMA).coalesce(1).write.mode("append").json(arrivals)


def ingest_archives(
    spark: SparkSession,
    arrivals: str,
    checkpoint: str,
    apply_batch,
    files_per_batch: int | None = None,
) -> None:
    """Drain the folder of announced archives through ``apply_batch(arrived, batch_id)``."""
    reader = spark.readStream.schema(ARRIVALS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (
        reader.json(arrivals)
        .writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


LEDGER_TABLE = "ledger_state"
KEY = ["feed", "filename"]


def merge_ledger_batch(store: TableStore):
    """A ``foreachBatch`` function merging updated ledger rows into the store's ledger table."""

    def merge(updated: DataFrame, batch_id: int) -> None:
        rows = ledger_from_partials(updated)
        current = store.read(LEDGER_TABLE)
        merged = rows if current is None else current.join(rows.select(*KEY), KEY, "left_anti").unionByName(rows)
        store.write(LEDGER_TABLE, merged, cluster_by="feed")

    return merge


def maintain_ledger(
    spark: SparkSession,
    landing: str,
    store: TableStore,
    checkpoint: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Fold the events landing in ``landing`` into the store's ledger table; returns the table."""
    events = (
        spark.readStream.schema(EVENTS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )
    query = (
        ledger_partials(events)
        .writeStream.outputMode("update")
        .foreachBatch(merge_ledger_batch(store))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store.read(LEDGER_TABLE)
