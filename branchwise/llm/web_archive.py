"""Web archives (WARC files) of crawled pages, and the index of what they hold.

Each task writes its pages to archive files, one gzip member per record. Reading a file back
gives one run of index entries, sorted by URL key and time. The runs are cut at common borders;
each range of keys then has a slice of every run, and a loser tree merges the slices. The
result lists all captures in one global order, so each page's history stands together.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise import DEFAULT_RUN_TS
from branchwise.llm.corpus import stored
from branchwise.session import fresh_dir
from branchwise.sources.layers import read_table

#: A new archive file begins at either bound, so one file's index entries fit in a task's memory.
FILE_RECORDS = 50_000
FILE_BYTES = 1 << 30
#: Index entries that one task merges, on average.
RANGE_RECORDS = 100_000
READ_BYTES = 1 << 20

IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ENTRY = (
    "url_key string, date string, page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, file string, offset long, length long"
)


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``folder`` (a path, or a URI such as ``hdfs://``) and the path in it."""
    local = re.sub(r"^file:/+", "/", folder)
    return (fs.LocalFileSystem(), local) if local.startswith("/") else fs.FileSystem.from_uri(folder)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def url_key(url: str | None) -> str:
    """The URL with its host's labels reversed and without scheme and fragment, so that a site's pages sort together."""
    if not url:
        return ""
    try:
        parts = urlsplit(url.strip())
        host, port = parts.hostname or "", parts.port
    except ValueError:  # not a URL by the standard: its own text is the key
        return url
    default = {"http": 80, "https": 443}.get(parts.scheme)
    at = f":{port}" if port not in (None, default) else ""
    return ",".join(reversed(host.split("."))) + at + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def record(page_id: int | None, url: str | None, date: str, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the response with the same one."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        # What would end the header line is written as in a URL.
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda c: quote(c[0]), url),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Profile": None if refers_to is None else IDENTICAL,
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def members(stream) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and content of each gzip member of a file, one at a time."""
    data, start = stream.read(READ_BYTES), 0
    while data:
        member, parts, taken = zlib.decompressobj(wbits=31), [], 0
        while not member.eof:
            if not data:
                raise ValueError("the archive file ends inside a record")
            parts.append(member.decompress(data))
            taken += len(data) - len(member.unused_data)
            data = member.unused_data or stream.read(READ_BYTES)
        yield start, taken, b"".join(parts)
        start += taken


def parse(content: bytes) -> dict:
    """What a record says of its capture; a payload that differs from its digest is an error."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and payload_digest(payload) != digest:
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")

    def page(name: str) -> int | None:
        number = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    url = fields.get("WARC-Target-URI")
    return {
        "url_key": url_key(url), "date": fields["WARC-Date"], "page_id": page("WARC-Record-ID"), "url": url,
        "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"),
        # A revisit keeps the HTTP headers of the page, and with them its payload's length.
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload_digest": digest,
    }


def order_key(entry: tuple) -> tuple:
    """Order of captures: URL key, time, page; a missing page comes first."""
    key, date, page_id = entry
    return key, date, -(2**63) if pd.isna(page_id) else int(page_id)


class LoserTree:
    """Merges sorted lists: each inner node keeps the loser of its match, so the next winner costs one path."""

    def __init__(self, runs: list[Iterator[tuple]]):
        self.runs = runs
        self.heads = [self._next(i) for i in range(len(runs))]
        self.losers = [-1] * len(runs)
        for i in range(len(runs)):
            self._play(i)

    def _next(self, run: int) -> tuple:
        # A run that has ended loses against all others.
        return next(((0, *item) for item in self.runs[run]), (1,))

    def _play(self, winner: int) -> None:
        node = (winner + len(self.runs)) // 2
        while node > 0:
            waiting = self.losers[node]
            if waiting < 0:  # first to arrive here while the tree is built
                self.losers[node] = winner
                return
            if (self.heads[waiting], waiting) < (self.heads[winner], winner):
                self.losers[node], winner = winner, waiting
            node //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and len(self.heads[self.losers[0]]) > 1:
            winner = self.losers[0]
            yield self.heads[winner][1:]
            self.heads[winner] = self._next(winner)
            self._play(winner)


def write_archives(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Write a record per row of ``pages`` to new files in ``folder``; returns ``file`` and ``records``.

    ``pages`` has ``page_id``, ``url`` and ``html`` (null: empty). Of rows with equal ``html`` the
    smallest ``page_id`` is stored as a response and the others as revisits of it. ``date`` (ISO,
    UTC) is the capture time. ``folder`` must be one that every executor reaches. Only the files
    named in the result count: a task that is run again writes new ones.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("content", F.unhex(F.sha2(F.col("html").cast("binary"), 256)))
    # Copies are counted in each map task first. Once written, their table is joined by its true size.
    repeated = rows.groupBy("content").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    repeated = stored(repeated.select("content", "first"), "repeated-payloads")
    marked = rows.join(repeated, "content", "left").select(
        "page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = open_folder(folder)
        system.create_dir(path, recursive=True)
        out, name, count = None, "", 0
        for batch in batches:
            for page_id, url, html, first in batch.astype(object).itertuples(index=False):
                if out is None:
                    name, count = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{path}/{name}", compression=None)
                page_id, first = (None if pd.isna(i) else int(i) for i in (page_id, first))
                packer = zlib.compressobj(wbits=31)
                out.write(packer.compress(record(page_id, url, date, html.encode(), first)) + packer.flush())
                count += 1
                if count == FILE_RECORDS or out.tell() >= FILE_BYTES:
                    out.close()
                    out = None
                    yield pd.DataFrame({"file": [name], "records": [count]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"file": [name], "records": [count]})

    return stored(marked.mapInPandas(write, "file string, records long"), "archive-files")


def capture_runs(files: DataFrame, folder: str) -> DataFrame:
    """Read the archive ``files`` of ``folder`` back: one sorted run of index entries per file."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = open_folder(folder)
        for batch in batches:
            for name in batch["file"]:
                with system.open_input_stream(f"{path}/{name}", compression=None) as stream:
                    run = [parse(data) | {"file": name, "offset": at, "length": size} for at, size, data in members(stream)]
                run.sort(key=lambda e: order_key((e["url_key"], e["date"], e["page_id"])))
                yield pd.DataFrame(run).astype({"page_id": "Int64", "refers_to": "Int64"})

    # One task per file: the names are too small for Spark to see the work behind them.
    return stored(files.select("file").repartition(max(1, files.count())).mapInPandas(read, ENTRY), "capture-runs")


def capture_histories(runs: DataFrame) -> DataFrame:
    """Merge the sorted runs into one order of URL key, time and ``page_id``.

    Adds ``part`` and ``place``: the order runs through the places of part 0, then of part 1, and so on.
    A URL with very many captures can span several parts. No runs give an empty table.
    """
    key = ["url_key", "date", "page_id"]
    parts = max(1, -(-runs.count() // RANGE_RECORDS))
    slices = runs.repartitionByRange(parts, *key).sortWithinPartitions("file", *key)

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        entries = pd.concat(batches, ignore_index=True)
        starts = np.flatnonzero(entries["file"].ne(entries["file"].shift()))

        def run(first: int, after: int) -> Iterator[tuple]:
            some = entries.iloc[first:after]
            for place, entry in enumerate(zip(*(some[c] for c in key), strict=True), first):
                yield order_key(entry), place

        merged = LoserTree([run(a, b) for a, b in zip(starts, [*starts[1:], len(entries)], strict=True)])
        yield entries.iloc[[place for _, place in merged]].assign(place=np.arange(len(entries)))

    def merge_any(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for first in batches:  # a range without captures has no batch
            yield from merge(iter([first, *batches]))

    return slices.withColumn("part", F.spark_partition_id()).mapInPandas(merge_any, f"{ENTRY}, part int, place long")


def archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all ``pages``, read the archives back and return every capture in the order of the index."""
    archives = fresh_dir(spark, "archives")
    files = write_archives(read_table(spark, folder, "pages"), archives, DEFAULT_RUN_TS.replace(" ", "T") + "Z")
    return capture_histories(capture_runs(files, archives)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
        "url_key", "date", "part", "place", "file", "offset", "length",
    )
