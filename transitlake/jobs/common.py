"""Shared pieces of the jobs: inputs, default run clock and the run's store."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from transitlake.plans.store import TableStore, new_run_folder
from transitlake.sources.tables import STORED_TABLES, export_lines, read_table

_ARCHIVE_DATE = re.compile(r"(\d{8})")


def archive_date(name: str) -> dt.date | None:
    """The export date in an archive name such as ``export_20250617.zip``."""
    m = _ARCHIVE_DATE.search(name or "")
    if not m:
        return None
    try:
        return dt.datetime.strptime(m.group(1), "%Y%m%d").date()
    except ValueError:
        return None


def archive_names(lines: DataFrame) -> list[str]:
    """Distinct archive names in name order (one per export, so a short list)."""
    return sorted(r[0] for r in lines.select("archive").distinct().collect())


def default_clock(archives: Sequence[str], as_of=None, now=None):
    """The run clock: ``as_of`` defaults to the export date of the newest archive
    applied, ``now`` to midnight UTC at the start of that day."""
    if as_of is None:
        dates = [d for d in (archive_date(a) for a in archives) if d is not None]
        if not dates:
            raise ValueError(f"no archive name holds a date, so as_of must be given: {list(archives)[:5]}")
        as_of = max(dates)
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    if now is None:
        now = dt.datetime.combine(as_of, dt.time(0, 0))
    if isinstance(now, str):
        now = dt.datetime.fromisoformat(now)
    return as_of, now


class Inputs:
    """The tables of one input folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def lines(self) -> DataFrame:
        return export_lines(self.spark, self.folder)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def archives(self, archives: Sequence[str] | None = None) -> list[str]:
        if archives is not None:
            return sorted(archives)
        return archive_names(self.lines())

    def store(self, job: str, root: str | None = None) -> TableStore:
        return TableStore(
            self.spark, root or new_run_folder(self.spark, job), self.folder, STORED_TABLES
        )
