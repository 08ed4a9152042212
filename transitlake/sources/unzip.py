"""Unpacking ZIP archives of any size with Spark.

No task and no value holds an archive. Spark's splittable text source reads the
bytes, cut at line feeds, and neighbouring cuts are put together to chunks of
known position. The directory at an archive's end says where each member lies;
a member's pieces then go to one task, which inflates them in order and keeps
only a few megabytes at a time. The members of an archive are read in parallel,
and members that nobody asked for are not inflated.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Collection, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake.plans.store import materialize

#: Bytes inflated at a time.
BLOCK = 1 << 22
#: The end record of a directory with the longest comment, and the records of a large archive before it.
END_BYTES = 22 + 65535 + 76
#: Signatures of an entry of the directory, its end record, and the end record of a large archive.
ENTRY, END, LARGE_END = b"PK\1\2", b"PK\5\6", b"PK\6\6"
STORED, DEFLATED = 0, 8
#: A field of 32 bits with this value stands in the entry's extra data instead.
ELSEWHERE = 0xFFFFFFFF

MEMBER = "file string, header long, until long, member string, flags int, method int, crc long, packed long, size long, error string"


def archive_chunks(spark: SparkSession, paths: str | Collection[str]) -> DataFrame:
    """The bytes of every archive in chunks: ``file``, ``length`` of the file, ``start`` of the chunk, ``data``."""
    source = spark.read.option("pathGlobFilter", "*.zip").option("lineSep", "\n").text(paths)
    place = [F.col(f"_metadata.{c}").alias(n) for c, n in (("file_path", "file"), ("file_size", "length"), ("file_block_start", "split"))]
    pieces = source.select(*place, F.col("value").cast("binary").alias("piece"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, at = None, 0
        for batch in batches:
            ends = {end for c in ("file", "split") for end in pc.run_end_encode(batch.column(c)).run_ends.to_pylist()}
            first = 0
            for end in sorted(ends):
                file, length, split = (batch.column(c)[first].as_py() for c in ("file", "length", "split"))
                data = b"\n".join(batch.column("piece").slice(first, end - first).to_pylist()) + b"\n"
                at = at if before == (file, split) else 0
                yield pa.RecordBatch.from_pydict({"file": [file], "length": [length], "split": [split], "at": [at], "data": [data]})
                before, at, first = (file, split), at + len(data), end

    # the splits of a file are short of the lines that the split before finished, so their starts are counted
    sizes = pieces.groupBy("file", "split").agg(F.sum(F.length("piece") + 1).alias("bytes"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("file", "split", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("before"))
    chunks = pieces.mapInArrow(join, "file string, length long, split long, at long, data binary").join(starts, ["file", "split"])
    return materialize(chunks.select("file", "length", (F.col("before") + F.col("at")).alias("start"), "data"))


def cut(chunks: DataFrame, ranges: DataFrame, start: str, until: str) -> DataFrame:
    """The parts of the chunks that lie within the ranges (``start`` to ``until``) of their file."""
    end = F.col("start") + F.length("data")
    within = chunks.join(ranges, "file").where((F.col("start") < F.col(until)) & (end > F.col(start)))
    first = F.greatest(F.col("start"), F.col(start))
    data = F.substring("data", (first - F.col("start") + 1).cast("int"), (F.least(end, F.col(until)) - first).cast("int"))
    return within.select(*ranges.columns, first.alias("first"), data.alias("data"))


def find_directory(tail: pa.Table) -> pa.Table:
    """Where the directory of an archive lies, from the chunks at its end."""
    rows = sorted(tail.select(["start", "data"]).to_pylist(), key=itemgetter("start"))
    file, length, start = tail.column("file")[0].as_py(), tail.column("length")[0].as_py(), rows[0]["start"]
    data = b"".join(row["data"] for row in rows)[: length - start]
    at = data.rfind(END, 0, len(data) - 18)
    found = {"file": file, "directory": None, "end": None, "shift": None, "error": "no directory at the end of the archive"}
    if at >= 0:
        size, offset = struct.unpack_from("<2L", data, at + 12)
        if data[at - 20 : at - 16] == b"PK\6\7" and data[at - 76 : at - 72] == LARGE_END:
            at -= 76
            size, offset = struct.unpack_from("<2Q", data, at + 40)
        directory = start + at - size
        if directory >= offset:  # bytes put before an archive shift all its offsets
            found |= {"directory": directory, "end": start + at, "shift": directory - offset, "error": None}
    return pa.Table.from_pylist([found], pa.schema([("file", pa.string()), *((c, pa.int64()) for c in ("directory", "end", "shift")), ("error", pa.string())]))


def list_members(parts: pa.Table) -> pa.Table:
    """One row for each member in the directory of an archive, in the columns of ``MEMBER``."""
    rows = sorted(parts.to_pylist(), key=itemgetter("first"))
    data, found, at = b"".join(row["data"] for row in rows), [], 0
    file, directory, shift = (rows[0][c] for c in ("file", "directory", "shift"))
    while data[at : at + 4] == ENTRY and len(data) >= at + 46:
        flags, method, crc, packed, size, name, extra, comment = struct.unpack_from("<2H4x3L3H", data, at + 8)
        header = struct.unpack_from("<L", data, at + 42)[0]
        name, more = data[at + 46 : at + 46 + name], data[at + 46 + name : at + 46 + name + extra]
        large = large_fields(more)
        size, packed, header = (next(large, value) if value == ELSEWHERE else value for value in (size, packed, header))
        found.append({"file": file, "header": header + shift, "member": member_name(name, flags)})
        found[-1] |= {"flags": flags, "method": method, "crc": crc, "packed": packed, "size": size}
        at += 46 + len(name) + extra + comment
    if at != len(data):
        found = [{"file": file, "error": "damaged directory"}]
    else:
        starts = sorted({row["header"] for row in found})
        ends = dict(zip(starts, [*starts[1:], directory]))
        found = [row | {"until": ends[row["header"]]} for row in found]
    kinds = {"string": pa.string(), "long": pa.int64(), "int": pa.int32()}
    return pa.Table.from_pylist(found, pa.schema([(c, kinds[kind]) for c, kind in map(str.split, MEMBER.split(", "))]))


def member_name(name: bytes, flags: int) -> str:
    return name.decode("utf-8" if flags & 0x800 else "cp437", "replace")


def large_fields(extra: bytes) -> Iterator[int]:
    """The 64-bit numbers in an entry's extra data."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<2H", extra, at)
        if kind == 1:
            yield from (number for (number,) in struct.iter_unpack("<Q", extra[at + 4 : at + 4 + size // 8 * 8]))
        at += 4 + size


def archive_members(chunks: DataFrame) -> DataFrame:
    """The members of every archive, or one row with the ``error`` of an archive without a readable directory."""
    tail = chunks.where(F.col("start") + F.length("data") > F.col("length") - END_BYTES)
    ends = tail.groupBy("file").applyInArrow(find_directory, "file string, directory long, end long, shift long, error string")
    ends = materialize(ends)
    known = ends.where("error IS NULL AND directory < end").drop("error")
    members = cut(chunks, known, "directory", "end").groupBy("file").applyInArrow(list_members, MEMBER)
    failed = ends.where("error IS NOT NULL").select("file", "error")
    return materialize(members.unionByName(failed, allowMissingColumns=True))


def inflated(member: dict, parts: Iterator[bytes]) -> Iterator[bytes]:
    """The content of a member from its stored parts, in blocks. Raises ``ValueError`` if it is damaged."""
    if member["flags"] & 1 or member["method"] not in (STORED, DEFLATED):
        raise ValueError("encrypted" if member["flags"] & 1 else f"packed by unknown method {member['method']}")
    head = b""
    while len(head) < 30 or len(head) < 30 + sum(struct.unpack_from("<2H", head, 26)):
        part = next(parts, None)
        if part is None:
            raise ValueError("cut short")
        head += part
    name = struct.unpack_from("<H", head, 26)[0]
    if head[:4] != b"PK\3\4" or member_name(head[30 : 30 + name], member["flags"]) != member["member"]:
        raise ValueError("no member of this name where the directory has it")
    rest, left = head[30 + sum(struct.unpack_from("<2H", head, 26)) :], member["packed"]
    unpack = zlib.decompressobj(-zlib.MAX_WBITS)
    crc = size = 0
    while rest is not None and left > 0:
        rest = rest[:left]
        left -= len(rest)
        while rest:
            try:
                block, rest = (rest, b"") if member["method"] == STORED else (unpack.decompress(rest, BLOCK), unpack.unconsumed_tail)
            except zlib.error as error:
                raise ValueError(str(error)) from error
            crc, size = zlib.crc32(block, crc), size + len(block)
            yield block
        rest = next(parts, None)
    if member["method"] == DEFLATED:
        block = unpack.flush()
        crc, size = zlib.crc32(block, crc), size + len(block)
        yield block
    if left or (crc, size) != (member["crc"], member["size"]):
        raise ValueError("wrong checksum or size")


def lines_of(blocks: Iterator[bytes]) -> Iterator[list[bytes]]:
    """Lines without their line feed, a list for each block. Nothing follows a last line feed."""
    rest: list[bytes] = []
    for block in blocks:
        first, *others = block.split(b"\n")
        rest.append(first)
        if others:
            yield [b"".join(rest), *others[:-1]]
            rest = [others[-1]]
    if last := b"".join(rest):
        yield [last]


def each_member(parts: DataFrame, read: Callable[[dict, Iterator[bytes]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply ``read`` to every member and its parts in order."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for k in range(batch.num_rows):
                yield batch.slice(k, 1).to_pylist()[0]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in groupby(rows(batches), key=itemgetter("file", "header", "member")):
            first = next(found)
            yield from read(first, (row["data"] for row in chain([first], found)))

    placed = parts.repartition("file", "header", "member").sortWithinPartitions("file", "header", "member", "first")
    return placed.mapInArrow(apply, schema)


def damaged_members(parts: DataFrame) -> DataFrame:
    """``file`` and ``error`` of each member that cannot be inflated in full."""

    def check(member: dict, data: Iterator[bytes]) -> Iterator[pa.RecordBatch]:
        try:
            for _ in inflated(member, data):
                pass
        except ValueError as error:
            yield pa.RecordBatch.from_pydict({"file": [member["file"]], "error": [f"{member['member']}: {error}"]})

    return each_member(parts, check, "file string, error string")


def member_lines(parts: DataFrame, batch_lines: int) -> DataFrame:
    """``file``, ``member``, ``ord`` and ``line`` of each line of the members."""

    def read(member: dict, data: Iterator[bytes]) -> Iterator[pa.RecordBatch]:
        ord_ = 0
        for lines in lines_of(inflated(member, data)):
            for k in range(0, len(lines), batch_lines):
                some = lines[k : k + batch_lines]
                columns = [pa.array([member[c]] * len(some), pa.string()) for c in ("file", "member")]
                columns += [pa.array(range(ord_, ord_ + len(some)), pa.int64()), pa.array(some, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["file", "member", "ord", "line"])
                ord_ += len(some)

    return each_member(parts, read, "file string, member string, ord long, line binary")
