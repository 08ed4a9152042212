"""A versioned table store on any Hadoop file system.

Parquet tables cannot be updated in place, and a plan must never overwrite the
path it reads. Each write of a table therefore goes to a new folder
``<root>/<table>/v=<n>``. A small commit file, ``<root>/_commits/<n>.json``,
names the folders that make up every table, and readers go by the newest one.
It is written last and appears by one rename, so whatever a run wrote becomes
visible at once or not at all, the import ledger included.

Large tables are stored in buckets of a key column. A merge writes only the
buckets that its keys fall in; the next commit takes the others from the folders
they are in.

The work root comes from the session: ``spark.checkpoint.dir``, the shared
folder the cluster names for durable intermediate data, or else the SQL
warehouse folder.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.sources.tables import read_table

_VERSION = re.compile(r"v=(\d+)$")
_COMMIT = re.compile(r"(\d+)\.json$")
BUCKET = "__bucket"
#: Folders of an append-only table from which an append writes them anew as one.
APPENDED = 100


def work_root(spark: SparkSession) -> str:
    """The shared folder for durable intermediate data, as the session names it."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a reliable checkpoint and return it read back.

    Repair steps carry values across blocks of a file by joining each block's
    rows with small per-block summaries of the same input, so every step
    doubles the logical plan. Checkpointing after a few such steps bounds the
    plan and stops upstream work from being recomputed by later branches. The
    checkpoint goes to the shared folder the cluster names in
    ``spark.checkpoint.dir`` (survives the loss of an executor), never to a
    machine-local folder.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        folder = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running imports")
        sc.setCheckpointDir(folder)
    return df.checkpoint(eager=True)


def clustered(df: DataFrame, column: str | None, partitions: int | None = None) -> DataFrame:
    """Rows grouped into partitions by ``column`` and sorted by it within each partition.

    The ``rebalance`` hint hash-partitions by the column like ``repartition``,
    but lets the adaptive planner split a partition that one hot value makes
    too large (a trunk route holds a tenth of the departures) and merge small
    ones, so no task and no file takes a whole hot value. ``partitions`` sets
    the initial number of partitions.
    """
    if column is None:
        return df
    args = (partitions, column) if partitions else (column,)
    return df.hint("rebalance", *args).sortWithinPartitions(column)


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the work root."""
    return f"{work_root(spark)}/transitlake/{job}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(jpath)]


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file of any Hadoop file system."""
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that appears whole or not at all. It must not exist yet."""
    folder, name = path.rsplit("/", 1)
    fs, draft = _fs(spark, f"{folder}/.{name}-{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()
    target = _fs(spark, path)[1]
    if fs.exists(target) or not fs.rename(draft, target):
        raise OSError(f"could not publish {path}")


class TableStore:
    """Tables by name: as the newest commit under ``root`` has them, else from the base folder.

    ``bucket_rows`` is the number of rows from which a table is stored in
    several buckets, and the average size of a bucket. One writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str, base_dir: str | None = None, base_tables=(), bucket_rows: int = 2_000_000):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_dir = base_dir
        self.base_tables = set(base_tables)
        self.bucket_rows = bucket_rows
        self.staged: dict[str, dict] | None = None
        self.counted: dict[tuple[str, ...], int] = {}

    def last_commit(self) -> int:
        return max((int(m.group(1)) for m in map(_COMMIT.match, list_dir(self.spark, f"{self.root}/_commits")) if m), default=0)

    def tables(self) -> dict[str, dict]:
        """What every stored table consists of; inside ``together`` also what was written there."""
        last = self.last_commit()
        found = json.loads(read_text(self.spark, f"{self.root}/_commits/{last:012d}.json")) if last else {}
        return found | (self.staged or {})

    def commit(self, changed: dict[str, dict]) -> None:
        """Make the new states of tables visible, all at once."""
        if self.staged is not None:
            self.staged |= changed
        elif changed:
            publish_text(self.spark, f"{self.root}/_commits/{self.last_commit() + 1:012d}.json", json.dumps(self.tables() | changed))

    @contextmanager
    def together(self) -> Iterator[None]:
        """Publish everything written inside in one commit at the end.

        Until then it is visible through this store alone. If anything fails,
        every table keeps its old version.
        """
        self.staged = {}
        try:
            yield
            staged, self.staged = self.staged, None
            self.commit(staged)
        finally:
            self.staged = None

    def versions(self, table: str) -> list[int]:
        """Numbers of the table's published versions."""
        return self.tables().get(table, {}).get("versions", [])

    def has(self, table: str) -> bool:
        return table in self.tables() or table in self.base_tables

    def read(self, table: str, buckets: Collection[int] | None = None) -> DataFrame | None:
        """The table, or those of its ``buckets`` alone."""
        state = self.tables().get(table)
        if state is None:
            return read_table(self.spark, self.base_dir, table) if table in self.base_tables and self.base_dir else None
        schema = T.StructType.fromJson(state["schema"])
        names = state["folders"] if buckets is None else [n for n in state["folders"] if int(n.rpartition("=")[2]) in buckets]
        paths = [f"{self.root}/{table}/{name}" for name in names]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def row_count(self, table: str) -> int:
        """Number of rows of the table, counted once for each of its versions."""
        version = (table, *self.tables().get(table, {}).get("folders", ()))
        if version not in self.counted:
            current = self.read(table)
            self.counted[version] = 0 if current is None else current.count()
        return self.counted[version]

    def touched_buckets(self, table: str, keys: DataFrame, by: str) -> list[int] | None:
        """Buckets that rows with these keys fall in; None if the table has to be written as a whole.

        That is so while it has no buckets, and once it has outgrown them fourfold.
        """
        state = self.tables().get(table, {})
        if state.get("by") != by or self.row_count(table) > 4 * self.bucket_rows * state["buckets"]:
            return None
        return [r[0] for r in keys.select(bucket_of(by, state["buckets"])).distinct().collect()]

    def write(self, table: str, df: DataFrame, cluster_by: str | None = None, by: str | None = None, buckets: Collection[int] | None = None) -> DataFrame:
        """Write ``df`` as the next version, clustered by ``cluster_by``; return the whole table read back.

        With the key column ``by``, a large table is stored in buckets. ``df``
        may then hold the rows of some ``buckets`` only; the others stay as they are.
        """
        old = self.tables().get(table, {})
        path = self.next_version(table)
        version = path.rpartition("/")[2]
        state = {"schema": df.schema.jsonValue(), "versions": [*old.get("versions", []), int(version[2:])]}
        count = old["buckets"] if buckets is not None else self.bucket_count(table) if by else 1
        if count > 1:
            rows = df.withColumn(BUCKET, bucket_of(by, count)).hint("rebalance", BUCKET)
            order = [BUCKET] if cluster_by is None else [BUCKET, cluster_by]
            rows.sortWithinPartitions(*order).write.partitionBy(BUCKET).parquet(path)
            kept = [name for name in old["folders"] if int(name.rpartition("=")[2]) not in buckets] if buckets is not None else []
            written = [f"{version}/{name}" for name in list_dir(self.spark, path) if name.startswith(f"{BUCKET}=")]
            state |= {"by": by, "buckets": count, "folders": kept + sorted(written)}
        else:
            clustered(df, cluster_by).write.parquet(path)
            state |= {"folders": [version]}
        self.commit({table: state})
        return self.read(table)

    def bucket_count(self, table: str) -> int:
        return 1 + self.row_count(table) // self.bucket_rows

    def next_version(self, table: str) -> str:
        """Folder of the next version. A number is never used again, not even that of a broken write."""
        numbers = [int(m.group(1)) for m in map(_VERSION.match, list_dir(self.spark, f"{self.root}/{table}")) if m]
        return f"{self.root}/{table}/v={max(numbers, default=0) + 1}"

    def adopt(self, table: str, path: str, schema: T.StructType) -> None:
        """Make a folder that ``next_version`` named, and that another writer has filled, the table's version."""
        version = path.rpartition("/")[2]
        self.commit({table: {"schema": schema.jsonValue(), "versions": [*self.versions(table), int(version[2:])], "folders": [version]}})

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to an append-only table (the ledger, the quarantine)."""
        old = self.tables().get(table, {"folders": []})
        path = self.next_version(table)
        if len(old["folders"]) >= APPENDED:  # keeps the number of folders small
            df, old = self.read(table).unionByName(df), {"folders": []}
        df.write.parquet(path)
        self.commit({table: {"schema": df.schema.jsonValue(), "folders": [*old["folders"], path.rpartition("/")[2]]}})

    def read_appended(self, table: str) -> DataFrame | None:
        return self.read(table)


def bucket_of(column: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(buckets)).cast("int").alias(BUCKET)
