"""Reading the store and the export lines.

The store is a folder of Parquet tables, one per name. Export archives arrive as
a table of physical lines ``(archive, member, ord, line)``, where ``line`` holds
the ISO-8859-1 bytes of one line without its LF and ``ord`` orders the lines of
a member.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.functions import decode_latin1

#: Names of the stored tables and of the ledger inputs.
STORED_TABLES = ("stops", "terminals", "routes", "route_segments", "departures")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def export_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_lines")


def decode_lines(lines: DataFrame) -> DataFrame:
    """Physical lines as text: ISO-8859-1 decoded, one trailing CR removed.

    Output columns: archive, member, ord, text.
    """
    return lines.select("archive", "member", "ord", decode_latin1("line").alias("text"))


def select_members(lines: DataFrame, members) -> DataFrame:
    """Keep only lines of the given member names; the filter reaches the Parquet scan."""
    return lines.filter(F.col("member").isin(list(members)))


def select_archives(lines: DataFrame, archives) -> DataFrame:
    if archives is None:
        return lines
    return lines.filter(F.col("archive").isin(list(archives)))
