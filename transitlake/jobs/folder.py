"""Importing a folder of export ZIP files into the stored tables and the ledger."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.jobs.archive import Ledger, apply_archives, not_yet_applied
from transitlake.jobs.common import Inputs, default_clock
from transitlake.plans.store import TableStore
from transitlake.sources.archives import scan_export_archives
from transitlake.sources.catalog import selected_members, selected_tables

COUNTS = ("rows_loaded", "rows_deleted", "rows_rejected")


def zip_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the ZIP files in a folder, in name order; their contents are not read."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(folder)
    return sorted(r[0] for r in files.select(F.element_at(F.split("path", "/"), -1)).collect())


def import_zip_folder(
    spark: SparkSession,
    folder: str,
    inputs: Inputs,
    store: TableStore,
    feed: int = 0,
    as_of=None,
    now=None,
    remove: bool = True,
    load: bool = True,
    include: Iterable[str] | None = None,
    exclude: Iterable[str] = (),
) -> DataFrame:
    """Apply the folder's archives in name order and report what became of each.

    Archives not newer than the feed's last applied one are ``skipped`` and
    unreadable ones ``corrupt``. All others are applied in one pass per table
    and published together. If that pass fails, they are applied again one at a
    time, so that those before the faulty one still ``succeeded``, that one has
    ``failed`` and the later ones are ``pending``.
    """
    names = zip_names(spark, folder)
    fresh = not_yet_applied(spark, Ledger(spark, inputs, store).events(), feed, names)
    outcomes = dict.fromkeys(names, "skipped") | dict.fromkeys(fresh, "pending")
    tally: list[DataFrame] = []
    if fresh:
        tables = selected_tables(include, exclude)
        as_of, now = default_clock(fresh, as_of, now)
        unpacked = f"{store.root}/_unpacked/{uuid.uuid4().hex}"
        paths = [f"{folder.rstrip('/')}/{name}" for name in fresh]
        scan_export_archives(spark, paths, selected_members(include, exclude)).write.parquet(unpacked)
        scanned = spark.read.parquet(unpacked)
        # an empty member counts as a blank line, so that its table knows that the member is there
        lines = scanned.where("error IS NULL").drop("error").na.fill(0, ["ord"]).withColumn("line", F.coalesce("line", F.lit(b"")))
        damaged = {r[0] for r in scanned.where("error IS NOT NULL").select("archive").collect()}

        def apply(archives: list[str], counts: list[DataFrame], tentative: bool = False) -> None:
            done, _ = apply_archives(
                spark, inputs, store, archives, as_of, now, remove, load, tables, feed, lines, tally=counts, damaged=damaged, tentative=tentative
            )
            outcomes.update(done)
            tally.extend(counts)

        try:
            apply(fresh, [], tentative=True)
        except Exception:
            for name in fresh:
                try:
                    apply([name], [])
                except Exception:
                    outcomes[name] = "failed"
                    break
    result = spark.createDataFrame(sorted(outcomes.items()), "filename string, outcome string")
    if not tally:
        return result.select("*", *[F.lit(0).cast("long").alias(c) for c in COUNTS])
    counted = reduce(DataFrame.unionByName, tally).groupBy(F.col("archive").alias("filename"))
    sums = counted.agg(*[F.sum(F.when(F.col("what") == c, F.col("rows"))).alias(c) for c in COUNTS])
    return result.join(sums, "filename", "left").na.fill(0, list(COUNTS))
