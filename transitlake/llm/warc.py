"""Web archives in WARC format with deduplicated payloads, and a merged index of their captures."""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BREAK = "\r\n"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
INDEX = (
    "url_key string, captured long, record_id long, url string, record_type string, "
    "payload_bytes long, payload_digest string, refers_to long, archive string, offset long"
)


def hex_to_base32(digits: Column) -> Column:
    """A hexadecimal SHA-1 in upper-case base 32: each 5 digits are 4 digits there."""

    def four(nth: Column) -> Column:
        value = F.conv(F.substring(digits, nth * 5 + 1, F.lit(5)), 16, 10).cast("int")
        return F.concat(*[F.substring(F.lit(ALPHABET), F.shiftright(value, k).bitwiseAND(31) + 1, F.lit(1)) for k in (15, 10, 5, 0)])

    return F.array_join(F.transform(F.array(*[F.lit(k) for k in range(8)]), four), "")


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = 32 << 20) -> None:
    """Write one WARC record for each page into gzipped archives of about ``archive_bytes`` (unpacked) under ``folder``.

    ``pages`` has ``record_id``, ``url``, ``captured`` and ``payload`` (text or
    bytes; null counts as empty). Of equal payloads only that with the smallest
    record_id is stored, as a response; the others become revisit records that
    name it. Spark's text writer puts the records out, so the folder may lie in
    any storage that Spark can write, and a failed task leaves nothing behind.
    """
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit("").cast("binary"))
    pages = pages.select(F.col("record_id").cast("long").alias("record_id"), "url", "captured", payload.alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    total = pages.agg(F.coalesce(F.sum(F.length("payload") + 500), F.lit(0))).first()[0]
    archives = max(1, -(-total // archive_bytes))
    ids = pages.select("record_id", "digest")
    first = ids.groupBy("digest").agg(F.min("record_id").alias("first_id"))
    known = ids.distinct().join(first, "digest").repartition(archives, "record_id", "digest")
    placed = pages.repartition(archives, "record_id", "digest").join(known, ["record_id", "digest"])

    is_first = F.col("record_id") == F.col("first_id")
    size = F.length("payload").cast("string")
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(BREAK))
    uri = lambda column: F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}"), line("Content-Type", F.lit("text/html; charset=utf-8")), line("Content-Length", size), F.lit(BREAK))
    clean_url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")
    utc = F.to_utc_timestamp(F.coalesce("captured", F.timestamp_seconds(F.lit(0))), F.current_timezone())
    head = F.concat(
        F.lit(f"WARC/1.1{BREAK}"),
        line("WARC-Type", F.when(is_first, "response").otherwise("revisit")),
        line("WARC-Record-ID", uri("record_id")),
        line("WARC-Target-URI", clean_url),
        line("WARC-Date", F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), hex_to_base32(F.col("digest")))),
        F.when(is_first, "").otherwise(
            F.concat(
                line("WARC-Refers-To", uri("first_id")),
                line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            )
        ),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", (F.length(http) + F.when(is_first, F.length("payload")).otherwise(0)).cast("string")),
        F.lit(BREAK),
    )
    body = F.when(is_first, F.col("payload")).otherwise(F.lit("").cast("binary"))
    record = F.concat(F.encode(head, "UTF-8"), F.encode(http, "UTF-8"), body)
    placed.select(record.cast("string").alias("value")).write.option("lineSep", BREAK * 2).option("compression", "gzip").text(folder)


def url_key(url: str) -> str:
    """Sort key of a URL: host labels from the top level down, then path and query, without scheme, port and fragment."""
    try:
        parts = urlsplit(url.strip().lower())
        host = parts.hostname or ""
    except ValueError:  # such as an unclosed bracket in the host
        return url.strip().lower()
    query = f"?{parts.query}" if parts.query else ""
    return ",".join(reversed(host.removeprefix("www.").split("."))) + ")" + (parts.path or "/") + query


def parse_archive(content: bytes) -> Iterator[dict]:
    """Index entries of the records of one unpacked archive. Lengths and digests of responses are taken from the payloads themselves."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        fields = dict(x.split(": ", 1) for x in content[at:end].decode().split(BREAK)[1:])
        block, length = end + 4, int(fields["Content-Length"])
        http_end = content.index(b"\r\n\r\n", block) + 4
        payload = memoryview(content)[http_end : block + length]
        http = dict(x.split(": ", 1) for x in content[block : http_end - 4].decode().split(BREAK)[1:])
        full = fields["WARC-Type"] == "response"
        number = lambda name: int(fields[name].removeprefix("<urn:page:").removesuffix(">"))
        yield {
            "url_key": url_key(fields["WARC-Target-URI"]),
            "captured": int(datetime.strptime(fields["WARC-Date"], "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=timezone.utc).timestamp()),
            "record_id": number("WARC-Record-ID"),
            "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"],
            "payload_bytes": len(payload) if full else int(http["Content-Length"]),
            "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode() if full else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "refers_to": None if full else number("WARC-Refers-To"),
            "offset": at,
        }
        at = block + length + 4


class LoserTree:
    """Merge of sorted runs: each inner node keeps the loser of its match, the winner goes up.

    Taking the next item replays only the matches on the winner's path.
    """

    def __init__(self, runs: list[Iterator]):
        self.runs, self.size = runs, len(runs)
        self.heads = [next(run, None) for run in runs]
        self.losers = [-1] * max(1, self.size)
        for run in range(self.size):
            self.replay(run)

    def beats(self, a: int, b: int) -> bool:
        """An ended run loses to every other."""
        if self.heads[a] is None or self.heads[b] is None:
            return self.heads[a] is not None
        return self.heads[a] <= self.heads[b]

    def replay(self, run: int) -> None:
        node = (run + self.size) // 2
        while node > 0:
            if self.losers[node] < 0:  # the first to come waits for its opponent
                self.losers[node] = run
                return
            if self.beats(self.losers[node], run):
                self.losers[node], run = run, self.losers[node]
            node //= 2
        self.losers[0] = run

    def __iter__(self) -> Iterator:
        while self.size and self.heads[self.losers[0]] is not None:
            winner = self.losers[0]
            yield self.heads[winner]
            self.heads[winner] = next(self.runs[winner], None)
            self.replay(winner)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Captures of all archives in ``folder``, ordered over the whole table by URL key, time and record id.

    Each archive gives a sorted run. The key range is dealt into parts, and
    within each part the runs are merged.
    """
    schema = spark.createDataFrame([], INDEX).schema

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
                rows = [{**entry, "archive": path.as_py().rsplit("/", 1)[-1]} for entry in parse_archive(gzip.decompress(content.as_py()))]
                if rows:
                    columns = {f.name: [r[f.name] for r in rows] for f in schema.fields}
                    kinds = {"bigint": pa.int64(), "string": pa.string()}
                    yield pa.RecordBatch.from_arrays([pa.array(v, kinds[schema[k].dataType.simpleString()]) for k, v in columns.items()], list(columns))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        table = pa.Table.from_batches(parts).combine_chunks()
        archive = table.column("archive").to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(archive[1:] != archive[:-1]) + 1).tolist(), len(archive)]
        keys = [table.column(c) for c in ("url_key", "captured", "record_id")]

        def run(a: int, b: int) -> Iterator[tuple]:
            return zip(*(k.slice(a, b - a).to_pylist() for k in keys), range(a, b), strict=True)

        order = [entry[-1] for entry in LoserTree([run(a, b) for a, b in zip(edges, edges[1:], strict=False)])]
        yield from table.take(pa.array(order)).combine_chunks().to_batches()

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")
    order = ["url_key", "captured", "record_id"]
    runs = files.mapInArrow(parse, schema).repartitionByRange(*order).sortWithinPartitions("archive", *order)
    return runs.mapInArrow(merge, schema).withColumn("captured", F.timestamp_seconds("captured"))
