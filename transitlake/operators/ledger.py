"""The import ledger: events of import runs folded into one state row per archive.

Each feed (one network) logs ``started``, ``succeeded``, ``failed`` and
``corrupt`` events per archive. Applied in time order (ties by event id) they
drive a small state machine; its end state has a closed form, so the fold is a
single grouped aggregation with partial aggregation on the map side:

* ``import_start``: the first ``started`` time (a start never clears it);
* ``import_end`` and ``success``: set by the last event when it is a completion,
  cleared when it is a start;
* ``duration``: copied from the last completion event (null included), 0 before any;
* ``file_error``: a ``corrupt`` event after the last start.

Applying an event twice in a row changes nothing, so events logged twice under
another id need no special handling. All later questions (latest import,
corrupt archives, what to import next) are per-feed reductions of the state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STARTED, SUCCEEDED, FAILED, CORRUPT = "started", "succeeded", "failed", "corrupt"
COMPLETIONS = (SUCCEEDED, FAILED, CORRUPT)

LEDGER_COLUMNS = ("feed", "filename", "import_start", "import_end", "success", "duration", "file_error")


def _at(event: Column | bool) -> Column:
    """Event position (ts, event_id) where ``event`` holds, else null."""
    return F.when(event, F.struct("ts", "event_id"))


def ledger_partials(events: DataFrame) -> DataFrame:
    """The grouped aggregation behind the ledger: one row of partial state per (feed, filename).

    Every aggregate is a plain ``min``/``max``, so the same expression serves
    batch jobs and streaming aggregation with state kept across restarts.
    """
    ev = F.col("event")
    return events.groupBy("feed", "filename").agg(
        F.min(F.when(ev == STARTED, F.col("ts"))).alias("import_start"),
        F.max(F.struct("ts", "event_id", "event")).alias("_last"),
        F.max(F.when(ev.isin(*COMPLETIONS), F.struct("ts", "event_id", "duration"))).alias("_done"),
        F.max(_at(ev == STARTED)).alias("_start"),
        F.max(_at(ev == CORRUPT)).alias("_corrupt"),
    )


def ledger_from_partials(folded: DataFrame) -> DataFrame:
    """Ledger rows from the partial state of ``ledger_partials``."""
    last_done = F.col("_last.event").isin(*COMPLETIONS)
    corrupt_after_start = F.col("_corrupt").isNotNull() & (
        F.col("_start").isNull() | (F.col("_corrupt") > F.col("_start"))
    )
    return folded.select(
        "feed",
        "filename",
        "import_start",
        F.when(last_done, F.col("_last.ts")).alias("import_end"),
        (F.col("_last.event") == SUCCEEDED).alias("success"),
        F.when(F.col("_done").isNull(), F.lit(0)).otherwise(F.col("_done.duration")).cast("int").alias("duration"),
        corrupt_after_start.alias("file_error"),
    )


def ledger_state(events: DataFrame) -> DataFrame:
    """One ledger row per (feed, filename)."""
    return ledger_from_partials(ledger_partials(events))


def latest_import(ledger: DataFrame) -> DataFrame:
    """Per feed, the row with the latest import start among archives not marked corrupt."""
    usable = ledger.filter(~F.col("file_error") & F.col("import_start").isNotNull())
    rest = [c for c in LEDGER_COLUMNS if c != "feed"]
    best = usable.groupBy("feed").agg(
        F.max(F.struct(F.col("import_start").alias("_k1"), F.col("filename").alias("_k2"), *rest)).alias("_b")
    )
    return best.select("feed", *[F.col(f"_b.{c}").alias(c) for c in LEDGER_COLUMNS if c != "feed"])


def corrupt_archives(ledger: DataFrame) -> DataFrame:
    """Archives marked corrupt, ranked per feed latest first (null starts last, ties by name descending)."""
    bad = ledger.filter(F.col("file_error"))
    w = Window.partitionBy("feed").orderBy(F.col("import_start").desc_nulls_last(), F.col("filename").desc())
    return bad.select("feed", "filename", "import_start", F.row_number().over(w).cast("int").alias("rank"))


def archive_names(listing: DataFrame) -> DataFrame:
    """Distinct (feed, name) of listed export archives: names ending in '.zip', case included."""
    return listing.filter(F.col("name").endswith(".zip")).select("feed", "name").distinct()


def next_export(listing: DataFrame, ledger: DataFrame, force: bool = False) -> DataFrame:
    """Per listed feed, the archive to import next, or a null filename.

    The candidate is the greatest listed archive name not marked corrupt. It is
    chosen when ``force`` is set, the feed has no latest import, or the latest
    import is of another archive or did not succeed. Older unseen archives are
    passed over.
    """
    corrupt = ledger.filter(F.col("file_error")).select("feed", F.col("filename").alias("name"))
    candidates = archive_names(listing).join(corrupt, ["feed", "name"], "left_anti")
    best = candidates.groupBy("feed").agg(F.max("name").alias("candidate"))
    feeds = listing.select("feed").distinct()
    latest = latest_import(ledger).select(
        "feed", F.col("filename").alias("latest"), F.col("success").alias("latest_success")
    )
    x = feeds.join(best, "feed", "left").join(latest, "feed", "left")
    take = (
        F.lit(force)
        | F.col("latest").isNull()
        | (F.col("latest") != F.col("candidate"))
        | ~F.col("latest_success")
    )
    return x.select("feed", F.when(F.col("candidate").isNotNull() & take, F.col("candidate")).alias("filename"))


def import_status() -> Column:
    return (
        F.when(F.col("success"), F.lit("succeeded"))
        .when(F.col("import_end").isNull(), F.lit("unfinished"))
        .otherwise(F.lit("failed"))
    )


def classify_imports(ledger: DataFrame) -> DataFrame:
    """Each row's status, and ``retry`` on the feed's latest import when it did not succeed."""
    latest = latest_import(ledger).select("feed", F.col("filename").alias("_latest"))
    x = ledger.withColumn("status", import_status()).join(latest, "feed", "left")
    retry = F.coalesce(F.col("filename") == F.col("_latest"), F.lit(False)) & (F.col("status") != "succeeded")
    return x.select("feed", "filename", "status", retry.alias("retry"))


def last_applied(ledger: DataFrame) -> DataFrame:
    """Per feed, the filename of the successful row with the latest import start."""
    ok = ledger.filter(F.col("success"))
    best = ok.groupBy("feed").agg(F.max(F.struct("import_start", "filename")).alias("_b"))
    return best.select("feed", F.col("_b.filename").alias("last_applied"))


def pending_exports(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per feed, every listed archive after the last applied one, still to apply, numbered in name order."""
    names = archive_names(listing)
    corrupt = ledger.filter(F.col("file_error")).select("feed", F.col("filename").alias("name"))
    succeeded = ledger.filter(F.col("success")).select("feed", F.col("filename").alias("name"))
    x = names.join(corrupt, ["feed", "name"], "left_anti").join(succeeded, ["feed", "name"], "left_anti")
    x = x.join(last_applied(ledger), "feed", "left").filter(
        F.col("last_applied").isNull() | (F.col("name") > F.col("last_applied"))
    )
    w = Window.partitionBy("feed").orderBy("name")
    return x.select("feed", "name", F.row_number().over(w).cast("int").alias("position"))


def feed_import_health(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per feed: archives listed, runs by outcome, corrupt archives and the last success."""
    listed = archive_names(listing).groupBy("feed").agg(F.count(F.lit(1)).alias("listed"))
    status = import_status()
    runs = ledger.groupBy("feed").agg(
        F.count_if(status == "succeeded").alias("succeeded"),
        F.count_if(status == "failed").alias("failed"),
        F.count_if(status == "unfinished").alias("unfinished"),
        F.count_if(F.col("file_error")).alias("corrupt"),
        F.max(F.when(F.col("success"), F.struct("import_end", "filename"))).alias("_last"),
    )
    feeds = listing.select("feed").unionByName(ledger.select("feed")).distinct()
    x = feeds.join(listed, "feed", "left").join(runs, "feed", "left")
    return x.select(
        "feed",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("listed", "succeeded", "failed", "unfinished", "corrupt")],
        F.col("_last.filename").alias("last_success"),
        F.col("_last.import_end").alias("last_success_end"),
    )


def retry_unfinished(ledger: DataFrame) -> DataFrame:
    """Feeds whose latest import never finished, with the archive to retry."""
    return latest_import(ledger).filter(F.col("import_end").isNull()).select("feed", "filename", "import_start")


def passed_over_exports(listing: DataFrame, events: DataFrame) -> DataFrame:
    """When each listed archive was imported, how long it waited, and which newer archive was imported before it.

    ``overtaken_by`` names the first imported of the feed's greater archive
    names, if that happened before the archive's own first import. Removals in
    such an archive may be missing from the tables. The window has one row for
    each archive of a feed, however many events there are.
    """
    done = events.where(F.col("event") == SUCCEEDED).groupBy("feed", F.col("filename").alias("name")).agg(F.min("ts").alias("imported_at"))
    listed = listing.groupBy("feed", "name").agg(F.min("modified").alias("modified"))
    archives = listed.join(done, ["feed", "name"], "full").where(F.col("name").endswith(".zip"))
    greater = Window.partitionBy("feed").orderBy(F.desc("name")).rowsBetween(Window.unboundedPreceding, -1)
    imported = F.when(F.col("imported_at").isNotNull(), F.struct("imported_at", "name"))
    first = archives.withColumn("first", F.min(imported).over(greater)).where("modified IS NOT NULL")
    waited = F.unix_micros("imported_at") - F.unix_micros("modified")
    overtaken = F.col("imported_at").isNull() | (F.col("first.imported_at") < F.col("imported_at"))
    return first.select(
        "feed",
        "name",
        "modified",
        "imported_at",
        ((waited - F.pmod(waited, F.lit(1_000_000))) / 1_000_000).cast("long").alias("wait_seconds"),
        F.when(overtaken, F.col("first.name")).alias("overtaken_by"),
    )
