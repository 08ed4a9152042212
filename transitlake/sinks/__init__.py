"""Writing stored tables: clustered Parquet, snapshots, compaction and relational databases.

* ``write_keyed_table`` stores rows clustered by the table's distribution
  column (a hot value split over several files) and sorted by it within each
  file, so later joins and lookups on that column read few files and skip row
  groups by their min/max statistics.
* ``export_snapshot`` writes one zstd-compressed copy of several tables to any
  Hadoop file system; once complete, it takes the place of the previous copy.
* ``compact_table`` rewrites a table into fewer, larger files clustered by its
  distribution column and refreshes its statistics for the optimizer.
* ``write_jdbc`` writes a table into a relational database in batches over a
  bounded number of connections.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.plans.store import clustered, list_dir, path_exists

#: Rows per database batch and the most connections writing at once.
JDBC_BATCH_ROWS = 2000
JDBC_MAX_CONNECTIONS = 10
#: Most rows of one value of the distribution column that are sorted as one part.
PART_ROWS = 500_000
#: Table in each snapshot that lists its tables; written last.
CONTENTS = "contents"
_SNAPSHOT = re.compile(r"snapshot-(\d+)$")


def write_keyed_table(df: DataFrame, path: str, distribution: str | None, mode: str = "errorifexists") -> DataFrame:
    """Store ``df`` at ``path`` clustered by its distribution column; return it read back.

    The rows of a frequent value are dealt to parts by their hash. The planner
    alone could split them only where the tasks that read them end, so a file
    read by one task would leave the whole value to one sort.
    """
    if distribution is None:
        rows = df
    else:
        counts = df.groupBy(F.col(distribution).alias("_value")).agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).alias("_parts"))
        frequent = F.broadcast(counts.where("_parts > 1"))
        hashed = F.xxhash64(*[c for c, kind in df.dtypes if "map<" not in kind])
        part = F.pmod(hashed, F.coalesce("_parts", F.lit(1))).alias("_part")
        parts = df.join(frequent, F.col(distribution).eqNullSafe(F.col("_value")), "left").select(*df.columns, part)
        rows = parts.hint("rebalance", distribution, "_part").sortWithinPartitions(distribution).drop("_part")
    rows.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def export_snapshot(spark: SparkSession, tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Write every table, zstd-compressed, as the new snapshot under ``target``.

    The copy goes to a new folder ``target/snapshot-<n>``. Its list of tables
    is written last and makes it the current snapshot, so a reader always finds
    one whole copy: the previous one or the new one. A failed export leaves the
    previous one current. Older folders are no longer read; delete those that
    ``superseded_snapshots`` names once no reader is on them. Returns
    (table_name, rows) read back from the new snapshot.
    """
    target = target.rstrip("/")
    numbers = [int(m.group(1)) for m in map(_SNAPSHOT.match, list_dir(spark, target)) if m]
    folder = f"{target}/snapshot-{max(numbers, default=0) + 1:06}"
    for name, df in tables.items():
        df.write.mode("errorifexists").option("compression", "zstd").parquet(f"{folder}/{name}")
    names = spark.createDataFrame([(name,) for name in sorted(tables)], "table_name string")
    names.coalesce(1).write.parquet(f"{folder}/{CONTENTS}")
    return read_snapshot_counts(spark, target)


def complete_snapshots(spark: SparkSession, target: str) -> list[str]:
    """Folders of the complete snapshots, the current one last."""
    target = target.rstrip("/")
    found = sorted((int(m.group(1)), m.group(0)) for m in map(_SNAPSHOT.match, list_dir(spark, target)) if m)
    return [f"{target}/{name}" for _, name in found if path_exists(spark, f"{target}/{name}/{CONTENTS}/_SUCCESS")]


def current_snapshot(spark: SparkSession, target: str) -> str | None:
    return next(reversed(complete_snapshots(spark, target)), None)


def superseded_snapshots(spark: SparkSession, target: str) -> list[str]:
    """Folders of the complete snapshots that a newer one has replaced."""
    return complete_snapshots(spark, target)[:-1]


def read_snapshot_counts(spark: SparkSession, target: str) -> DataFrame:
    folder = current_snapshot(spark, target)
    names = [r[0] for r in spark.read.parquet(f"{folder}/{CONTENTS}").collect()] if folder else []
    rows = [(name, spark.read.parquet(f"{folder}/{name}").count()) for name in sorted(names)]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def compact_table(df: DataFrame, path: str, distribution: str | None, target_rows_per_file: int = 2_000_000) -> DataFrame:
    """Rewrite ``df`` at ``path`` into files of about ``target_rows_per_file`` rows, clustered
    by its distribution column; return it read back. No file exceeds the target, even
    where one hot value fills a whole partition."""
    rows = df.count()
    files = max(1, -(-rows // target_rows_per_file))
    out = clustered(df, distribution, files).write.option("maxRecordsPerFile", target_rows_per_file)
    out.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def refresh_statistics(spark: SparkSession, name: str, path: str, partitioned: bool = False) -> None:
    """Register ``path`` as table ``name`` and compute its table and column statistics."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    if partitioned:
        spark.catalog.recoverPartitions(name)
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS")


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    batch_rows: int = JDBC_BATCH_ROWS,
    connections: int = JDBC_MAX_CONNECTIONS,
    properties: dict | None = None,
) -> None:
    """Replace ``table`` in the database at ``url`` with ``df``.

    Each task holds one connection and sends ``batch_rows`` rows per batch;
    the frame is first cut into at most ``connections`` partitions so the
    database never sees more concurrent writers than that.
    """
    props = dict(properties or {})
    (
        df.coalesce(connections)
        .write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_rows)
        .option("numPartitions", connections)
        .options(**props)
        .mode("overwrite")
        .save()
    )


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    split_by: tuple[str, int, int] | None = None,
    connections: int = JDBC_MAX_CONNECTIONS,
) -> DataFrame:
    """Read a database table, in parallel where ``split_by`` names a numeric column and its usual range.

    The range only sets where the parts are cut: rows outside it and nulls are read too.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**(properties or {}))
    if split_by:
        column, low, high = split_by
        reader = reader.options(partitionColumn=column, lowerBound=low, upperBound=high, numPartitions=connections)
    return reader.load()
