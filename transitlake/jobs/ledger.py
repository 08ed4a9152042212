"""Jobs over the import ledger and the listing of offered archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitlake.operators import ledger as G
from transitlake.sources.tables import read_table


def _ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    return G.ledger_state(read_table(spark, sf_dir, "import_log"))


def ledger_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One ledger row per (feed, archive) folded from the import events."""
    return _ledger(spark, sf_dir)


def latest_import(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per feed, the latest import among archives not marked corrupt."""
    return G.latest_import(_ledger(spark, sf_dir))


def corrupt_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archives marked corrupt, latest first per feed."""
    return G.corrupt_archives(_ledger(spark, sf_dir))


def next_export(spark: SparkSession, sf_dir: str, force: bool = False) -> DataFrame:
    """Per feed, the archive to import next, or none."""
    return G.next_export(read_table(spark, sf_dir, "export_listing"), _ledger(spark, sf_dir), force)


def classify_imports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each run labelled succeeded, failed or unfinished, with the feed's retry mark."""
    return G.classify_imports(_ledger(spark, sf_dir))


def pending_exports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per feed, the listed archives still to apply after the last applied one."""
    return G.pending_exports(read_table(spark, sf_dir, "export_listing"), _ledger(spark, sf_dir))


def feed_import_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per feed, counts of runs by outcome and the last successful archive."""
    return G.feed_import_health(read_table(spark, sf_dir, "export_listing"), _ledger(spark, sf_dir))


def passed_over_exports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Listed archives with their first import and the newer archive that was imported before them, if any."""
    return G.passed_over_exports(read_table(spark, sf_dir, "export_listing"), read_table(spark, sf_dir, "import_log"))


def retry_unfinished_imports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Feeds whose latest import never finished, with the archive to retry."""
    return G.retry_unfinished(_ledger(spark, sf_dir))


# Reference SQL (DuckDB dialect). The ledger is folded event by event with a
# recursive query, an independent statement of the state machine that the
# jobs compute in closed form.

LEDGER_FOLD_SQL = """
ledger AS (
  WITH RECURSIVE ev AS (
    SELECT feed, filename, event, ts, duration,
           row_number() OVER (PARTITION BY feed, filename ORDER BY ts, event_id) AS n
    FROM import_log
  ),
  fold AS (
    SELECT feed, filename, CAST(0 AS BIGINT) AS n, CAST(NULL AS TIMESTAMPTZ) AS import_start,
           CAST(NULL AS TIMESTAMPTZ) AS import_end, false AS success, 0 AS duration, false AS file_error
    FROM (SELECT DISTINCT feed, filename FROM import_log)
    UNION ALL
    SELECT f.feed, f.filename, e.n,
           CASE WHEN e.event = 'started' THEN coalesce(f.import_start, e.ts) ELSE f.import_start END,
           CASE WHEN e.event = 'started' THEN NULL ELSE e.ts END,
           e.event = 'succeeded',
           CASE WHEN e.event = 'started' THEN f.duration ELSE e.duration END,
           CASE WHEN e.event = 'started' THEN false WHEN e.event = 'corrupt' THEN true ELSE f.file_error END
    FROM fold f JOIN ev e ON e.feed = f.feed AND e.filename = f.filename AND e.n = f.n + 1
  )
  SELECT feed, filename, import_start, import_end, success, CAST(duration AS INTEGER) AS duration, file_error
  FROM (SELECT *, row_number() OVER (PARTITION BY feed, filename ORDER BY n DESC) AS r FROM fold)
  WHERE r = 1
)"""

LATEST_SQL = """
latest AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT *, row_number() OVER (PARTITION BY feed ORDER BY import_start DESC, filename DESC) AS r
    FROM ledger WHERE NOT file_error AND import_start IS NOT NULL
  ) WHERE r = 1
)"""

LEDGER_STATE_SQL = f"WITH {LEDGER_FOLD_SQL} SELECT * FROM ledger"

LATEST_IMPORT_SQL = f"WITH {LEDGER_FOLD_SQL}, {LATEST_SQL} SELECT * FROM latest"

CORRUPT_ARCHIVES_SQL = f"""
WITH {LEDGER_FOLD_SQL}
SELECT feed, filename, import_start,
       CAST(row_number() OVER (PARTITION BY feed ORDER BY import_start DESC NULLS LAST, filename DESC) AS INTEGER) AS rank
FROM ledger WHERE file_error
"""

NEXT_EXPORT_SQL = f"""
WITH {LEDGER_FOLD_SQL}, {LATEST_SQL},
cand AS (
  SELECT l.feed, max(l.name) AS name FROM export_listing l
  WHERE l.name LIKE '%.zip'
    AND NOT EXISTS (SELECT 1 FROM ledger g WHERE g.file_error AND g.feed = l.feed AND g.filename = l.name)
  GROUP BY l.feed
)
SELECT f.feed,
       CASE WHEN c.name IS NOT NULL AND (li.filename IS NULL OR li.filename <> c.name OR NOT li.success)
            THEN c.name END AS filename
FROM (SELECT DISTINCT feed FROM export_listing) f
LEFT JOIN cand c ON c.feed = f.feed
LEFT JOIN latest li ON li.feed = f.feed
"""

_STATUS_SQL = "CASE WHEN success THEN 'succeeded' WHEN import_end IS NULL THEN 'unfinished' ELSE 'failed' END"

CLASSIFY_IMPORTS_SQL = f"""
WITH {LEDGER_FOLD_SQL}, {LATEST_SQL}
SELECT g.feed, g.filename, {_STATUS_SQL.replace("success", "g.success").replace("import_end", "g.import_end")} AS status,
       coalesce(g.filename = li.filename, false) AND NOT g.success AS retry
FROM ledger g LEFT JOIN latest li ON li.feed = g.feed
"""

PENDING_EXPORTS_SQL = f"""
WITH {LEDGER_FOLD_SQL},
last_ok AS (
  SELECT feed, filename FROM (
    SELECT *, row_number() OVER (PARTITION BY feed ORDER BY import_start DESC NULLS LAST, filename DESC) AS r
    FROM ledger WHERE success
  ) WHERE r = 1
),
pending AS (
  SELECT DISTINCT l.feed, l.name FROM export_listing l
  LEFT JOIN last_ok o ON o.feed = l.feed
  WHERE l.name LIKE '%.zip'
    AND (o.filename IS NULL OR l.name > o.filename)
    AND NOT EXISTS (SELECT 1 FROM ledger g WHERE g.feed = l.feed AND g.filename = l.name AND (g.file_error OR g.success))
)
SELECT feed, name, CAST(row_number() OVER (PARTITION BY feed ORDER BY name) AS INTEGER) AS position FROM pending
"""

FEED_IMPORT_HEALTH_SQL = f"""
WITH {LEDGER_FOLD_SQL},
feeds AS (SELECT feed FROM export_listing UNION SELECT feed FROM ledger),
listed AS (SELECT feed, count(DISTINCT name) AS listed FROM export_listing WHERE name LIKE '%.zip' GROUP BY feed),
runs AS (
  SELECT feed,
         count(*) FILTER (WHERE {_STATUS_SQL} = 'succeeded') AS succeeded,
         count(*) FILTER (WHERE {_STATUS_SQL} = 'failed') AS failed,
         count(*) FILTER (WHERE {_STATUS_SQL} = 'unfinished') AS unfinished,
         count(*) FILTER (WHERE file_error) AS corrupt
  FROM ledger GROUP BY feed
),
last_ok AS (
  SELECT feed, filename, import_end FROM (
    SELECT *, row_number() OVER (PARTITION BY feed ORDER BY import_end DESC NULLS LAST, filename DESC) AS r
    FROM ledger WHERE success
  ) WHERE r = 1
)
SELECT f.feed, coalesce(l.listed, 0) AS listed, coalesce(r.succeeded, 0) AS succeeded,
       coalesce(r.failed, 0) AS failed, coalesce(r.unfinished, 0) AS unfinished, coalesce(r.corrupt, 0) AS corrupt,
       o.filename AS last_success, o.import_end AS last_success_end
FROM feeds f
LEFT JOIN listed l ON l.feed = f.feed
LEFT JOIN runs r ON r.feed = f.feed
LEFT JOIN last_ok o ON o.feed = f.feed
"""

RETRY_UNFINISHED_IMPORTS_SQL = f"""
WITH {LEDGER_FOLD_SQL}, {LATEST_SQL}
SELECT feed, filename, import_start FROM latest WHERE import_end IS NULL
"""

PASSED_OVER_EXPORTS_SQL = """
WITH done AS (
  SELECT feed, filename AS name, min(ts) AS imported_at FROM import_log WHERE event = 'succeeded' GROUP BY feed, filename
),
listed AS (SELECT feed, name, min(modified) AS modified FROM export_listing WHERE name LIKE '%.zip' GROUP BY feed, name),
newer AS (
  SELECT l.feed, l.name, d.name AS other, d.imported_at FROM listed l
  JOIN done d ON d.feed = l.feed AND d.name > l.name AND d.name LIKE '%.zip'
  QUALIFY row_number() OVER (PARTITION BY l.feed, l.name ORDER BY d.imported_at, d.name) = 1
)
SELECT l.feed, l.name, l.modified, d.imported_at,
       CAST(floor((epoch_us(d.imported_at) - epoch_us(l.modified)) / 1000000) AS BIGINT) AS wait_seconds,
       CASE WHEN d.imported_at IS NULL OR n.imported_at < d.imported_at THEN n.other END AS overtaken_by
FROM listed l
LEFT JOIN done d ON d.feed = l.feed AND d.name = l.name
LEFT JOIN newer n ON n.feed = l.feed AND n.name = l.name
"""

LEDGER_SQL = {
    "ledger_state": LEDGER_STATE_SQL,
    "ledger_state_stream": LEDGER_STATE_SQL,
    "latest_import": LATEST_IMPORT_SQL,
    "corrupt_archives": CORRUPT_ARCHIVES_SQL,
    "next_export": NEXT_EXPORT_SQL,
    "classify_imports": CLASSIFY_IMPORTS_SQL,
    "pending_exports": PENDING_EXPORTS_SQL,
    "feed_import_health": FEED_IMPORT_HEALTH_SQL,
    "passed_over_exports": PASSED_OVER_EXPORTS_SQL,
    "retry_unfinished_imports": RETRY_UNFINISHED_IMPORTS_SQL,
}
