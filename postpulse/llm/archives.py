"""Web archives: write pages as WARC records, read them back, and merge the files' capture indexes.

Spark's text writer puts out the archives: a record is one text value, and the two
empty lines that end every record are the writer's line separator.  So archives land
on any file system Spark can write.  A page whose payload equals that of another page
is stored as a revisit record, which names the full record instead of repeating it.

The index of one archive file is a run of captures sorted by URL key and time.
``merge_captures`` deals the runs out by ranges of (URL key, time), so that even one
URL's history can span tasks, and each task merges its pieces of all runs with a loser
tree: one comparison per tree level for each capture.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Payload bytes per archive file, before compression; a file is read whole by one task.
FILE_BYTES = 32 << 20
CRLF = "\r\n"

CAPTURE_SCHEMA = ("url_key string, captured_at string, page_id long, record_type string, refers_to long, "
                  "payload_bytes long, payload_digest string, url string, archive string, record_offset long")


def _record(payload: Column) -> Column:
    """One WARC record without the empty lines that follow it."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.col("payload_bytes"), F.lit(CRLF * 2))
    block = F.when(revisit, http).otherwise(F.concat(http, payload))

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))

    def name(page: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))

    return F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", name(F.col("page_id"))),
        line("WARC-Date", F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        F.when(revisit, F.concat(
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            line("WARC-Refers-To", name(F.col("refers_to"))))).otherwise(F.lit("")),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", F.octet_length(block)), F.lit(CRLF), block)


def write_archives(pages: DataFrame, folder: str, *, revisit_bytes: int = 1000, file_bytes: int = FILE_BYTES) -> None:
    """Write page_id, url, captured_at and html as gzip-compressed WARC files to a new folder.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one with the
    largest id keeps its payload and the others refer to it.  Null html is an empty
    payload, a null URL an empty one, a null time the start of 1970.  A page with a null
    id always keeps its payload; so do all rows that repeat the id that is kept.
    """
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"),
        F.coalesce("captured_at", F.timestamp_seconds(F.lit(0))).alias("captured_at"),
        F.coalesce("html", F.lit("")).alias("html"))
    digested = pages.withColumn("payload_digest", F.sha1(F.encode("html", "UTF-8"))).withColumn(
        "payload_bytes", F.octet_length("html").cast("long"))
    total = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    latest = (digested.filter(F.col("payload_bytes") >= revisit_bytes).groupBy("payload_digest")
              .agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).filter("n > 1"))
    # Decide on ids and digests alone, so that a payload shared by very many pages is never gathered.
    decided = (digested.select("page_id", "payload_digest").join(latest, "payload_digest")
               .filter("page_id <> kept").select("page_id", "payload_digest", F.col("kept").alias("refers_to")).distinct())
    n_files = max(1, -(-total // file_bytes))
    records = (digested.repartition(n_files, "page_id", "payload_digest")
               .join(decided, ["page_id", "payload_digest"], "left").select(_record(F.col("html")).alias("value")))
    records.write.option("lineSep", CRLF * 2).option("compression", "gzip").text(folder)


def url_key(url: str) -> str:
    """Sort-friendly form of a URL: ``com,example,www)/path?query``, in small letters."""
    rest = url.partition("://")[2] or url
    host = rest.split("/", 1)[0].split("?", 1)[0].split("#", 1)[0]
    return f"{','.join(reversed(host.lower().split('.')))}){rest[len(host):].partition('#')[0].lower()}"


def parse_archive(archive: str, content: bytes) -> Iterator[tuple[Any, ...]]:
    """Captures of one gzip-compressed WARC file, in file order; payloads are checked against their digests."""
    with gzip.GzipFile(fileobj=io.BytesIO(content)) as file:
        while True:
            offset = file.tell()
            line = file.readline()
            if not line:
                return
            if line != b"WARC/1.1\r\n":
                raise ValueError(f"{archive}: no record at byte {offset}")
            fields = {}
            while (line := file.readline()) not in (b"\r\n", b""):
                key, _, value = line.decode().rstrip("\r\n").partition(": ")
                fields[key] = value
            block = file.read(int(fields["Content-Length"]))
            if file.read(4) != b"\r\n\r\n":
                raise ValueError(f"{archive}: record at byte {offset} has a wrong length")
            http, _, payload = block.partition(b"\r\n\r\n")
            size = int(http.rpartition(b"Content-Length: ")[2])
            digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
            if fields["WARC-Type"] == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
                raise ValueError(f"{archive}: damaged payload at byte {offset}")
            page, other = (fields.get(f, "")[len("<urn:page:"):-1] for f in ("WARC-Record-ID", "WARC-Refers-To"))
            yield (url_key(fields["WARC-Target-URI"]), fields["WARC-Date"], int(page) if page else None, fields["WARC-Type"],
                   int(other) if other else None, size, digest, fields["WARC-Target-URI"], archive, offset)


def _batch(rows: Sequence[tuple[Any, ...]], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)


_ARROW = pa.schema([(name, pa.int64() if kind == "long" else pa.string())
                    for name, kind in (c.split() for c in CAPTURE_SCHEMA.split(", "))])


def order_key(row: tuple[Any, ...]) -> tuple[Any, ...]:
    """Order of captures: URL key, time, page id (none first), then place in the archives."""
    return row[0], row[1], row[2] is not None, row[2] or 0, row[8], row[9]


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Index of every archive in a folder; each archive's captures form one run in ``order_key`` order."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column("path"), batch.column("content")):
                name = archive.as_py().rpartition("/")[2]
                yield _batch(sorted(parse_archive(name, content.as_py()), key=order_key), _ARROW)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path", "content")
    return files.mapInArrow(index, CAPTURE_SCHEMA)


class LoserTree:
    """Merges sorted runs: every inner node remembers the loser of its match, the winner moves up."""

    def __init__(self, runs: list[list[tuple[Any, ...]]]):
        self.runs, self.at = runs, [0] * len(runs)
        self.losers = [-1] * max(1, len(runs))
        for run in range(len(runs)):
            self._play(run)

    def _before(self, a: int, b: int) -> bool:
        """Whether run a's next capture comes before run b's; finished runs come last."""
        if self.at[a] >= len(self.runs[a]):
            return False
        return self.at[b] >= len(self.runs[b]) or order_key(self.runs[a][self.at[a]]) < order_key(self.runs[b][self.at[b]])

    def _play(self, run: int) -> None:
        node = (run + len(self.runs)) // 2
        while node > 0:
            if self.losers[node] < 0:  # no opponent yet: wait here
                self.losers[node] = run
                return
            if self._before(self.losers[node], run):
                self.losers[node], run = run, self.losers[node]
            node //= 2
        self.losers[0] = run

    def __iter__(self) -> Iterator[tuple[Any, ...]]:
        for _ in range(sum(map(len, self.runs))):
            winner = self.losers[0]
            yield self.runs[winner][self.at[winner]]
            self.at[winner] += 1
            self._play(winner)


def merge_captures(captures: DataFrame, rows_per_task: int = 200_000) -> DataFrame:
    """All captures in global order: by URL key, then time, then page id.

    The rows of partition i come before those of partition i + 1.  A task holds about
    ``rows_per_task`` captures, however many belong to one URL.
    """
    n = max(1, -(-captures.count() // rows_per_task))
    dealt = (captures.repartitionByRange(n, "url_key", "captured_at", "page_id", "archive", "record_offset")
             .sortWithinPartitions("archive", "url_key", "captured_at", F.col("page_id").asc_nulls_first(), "record_offset"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: list[list[tuple[Any, ...]]] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if not runs or runs[-1][-1][8] != row[8]:
                    runs.append([])
                runs[-1].append(row)
        merged: list[tuple[Any, ...]] = []
        for row in LoserTree(runs):
            merged.append(row)
            if len(merged) == 10_000:
                yield _batch(merged, _ARROW)
                merged = []
        if merged:
            yield _batch(merged, _ARROW)

    return dealt.mapInArrow(merge, CAPTURE_SCHEMA)
