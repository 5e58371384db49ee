"""Web archives: WARC files with a two-level index of their captures.

An index line names a capture by its URL with the host reversed, so that the pages of a site,
and the sites of a domain, stand together. Lines are sorted and packed into compressed blocks;
a sparse directory holds the first key of each block. A look-up searches the directory, then
one block, and reads just the record's bytes from its archive.

Files are reached through ``pyarrow.fs``, so a folder may be any URI that it supports.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.buffers import batched, pieces

LINES_PER_BLOCK = 2000
END = "\r\n"
RECORD_ID = "urn:uuid:"
SPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # the name space of URLs
LOCATION = "capture_key string, file string, offset long, length long"


def url_key(url: str | None) -> str:
    """A URL with its host reversed: ``http://www.a.org/x?q`` gives ``org,a,www)/x?q``. Null gives ``)``."""
    try:
        parts = urlsplit((url or "").strip())
        host, port = (parts.hostname or ""), parts.port
    except ValueError:  # such as a port that is no number
        return ")" + "".join((url or "").split())
    tail = (parts.path or "/") + ("?" + parts.query if parts.query else "")
    key = ",".join(reversed(host.split("."))) + (f":{port}" if port and port not in (80, 443) else "") + ")" + tail
    return "".join(key.split()) if host else ")" + "".join((url or "").split())


def capture_key(url: str | None, page: int | None) -> str:
    """The key of one capture; captures of one URL are told apart by their page id."""
    return f"{url_key(url)} {'' if page is None else page}"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page: int | None) -> str:
    return f"<{RECORD_ID}{uuid.uuid5(SPACE, f'page:{page}')}>"


def record(url: str | None, page: int | None, payload: bytes, response: int | None, date: str) -> bytes:
    """A compressed WARC record: a response, or a revisit of page ``response`` without its payload."""
    body = b"" if response is not None else payload
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    headers = {
        "WARC-Type": "response" if response is None else "revisit", "WARC-Record-ID": record_id(page),
        "WARC-Date": date, "WARC-Target-URI": " ".join((url or "").split()), "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha1:{digest(payload)}", "X-Page-Id": "" if page is None else str(page),
        "X-Payload-Length": str(len(payload)), "Content-Length": str(len(http) + len(body))}
    if response is not None:
        headers |= {"WARC-Refers-To": record_id(response), "X-Refers-To-Page": str(response),
                    "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "WARC/1.1" + END + "".join(f"{k}: {v}{END}" for k, v in headers.items()) + END
    return gzip.compress(head.encode() + http + body + b"\r\n\r\n", 3, mtime=0)


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """The headers and the payload of a compressed record."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split(END)[1:])
    return headers, rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def choose_responses(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``pages`` with ``response``: the smallest page_id with the same payload, or null if it is the row's own.

    Payloads of fewer than ``least_bytes`` are never shared. Equal rows of one page are all responses.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    # Found on digests, so that payloads move only once, with what is decided about them.
    sums = pages.select("page_id", F.sha1(payload).alias("_sum"), F.octet_length(payload).alias("_size")).where(F.col("_size") >= least_bytes)
    firsts = sums.groupBy("_sum", "_size").agg(F.min("page_id").alias("response"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    repeats = (sums.join(firsts, ["_sum", "_size"]).where(F.col("page_id") > F.col("response"))
               .select("page_id", "response", "_sum"))
    # A page id may stand for several payloads, hence the digest.
    return (pages.withColumn("_sum", F.sha1(payload))
            .join(repeats.distinct(), ["page_id", "_sum"], "left").drop("_sum"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html, response) and say where each is.

    Every task attempt writes an archive of its own, so one that is lost or repeated harms
    nothing: only archives named in the returned rows count. Write those rows out at once.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        store.create_dir(path, recursive=True)
        name, offset, out = f"pages-{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for part in pieces(batch, "html"):
                out = out or store.open_output_stream(f"{path}/{name}", compression=None)
                keys, offsets, lengths = [], [], []
                for row in part.to_pylist():
                    data = record(row["url"], row["page_id"], (row["html"] or "").encode(), row["response"], date)
                    out.write(data)
                    keys.append(capture_key(row["url"], row["page_id"]))
                    offsets.append(offset)
                    lengths.append(len(data))
                    offset += len(data)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array([name] * len(keys)), pa.array(offsets, pa.int64()),
                                                  pa.array(lengths, pa.int64())], names=["capture_key", "file", "offset", "length"])
        if out:
            out.close()

    return batched(pages).select("page_id", "url", "html", "response").mapInArrow(run, LOCATION)


def write_index(locations: DataFrame, folder: str, lines_per_block: int = LINES_PER_BLOCK) -> DataFrame:
    """Sort captures into compressed index blocks, and return the ``first`` and ``last`` key of each index file.

    Beside each file, its sparse directory gives the first key, offset and length of each block.
    Only files named in the returned rows count. Write those rows out at once.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, offset, out = f"captures-{uuid.uuid4().hex}.cdx.gz", 0, None
        lines: list[str] = []
        blocks: list[tuple[str, int, int]] = []
        last = ""

        def close_block() -> None:
            nonlocal offset, out
            if out is None:
                store, path = open_folder(folder)
                store.create_dir(path, recursive=True)
                out = store.open_output_stream(f"{path}/{name}", compression=None)
            data = gzip.compress("\n".join(lines).encode(), 6, mtime=0)
            out.write(data)
            blocks.append((lines[0].split("\t", 1)[0], offset, len(data)))
            offset += len(data)
            lines.clear()

        for batch in batches:
            for row in batch.to_pylist():
                last = row["capture_key"]
                lines.append("\t".join([last, row["file"], str(row["offset"]), str(row["length"])]))
                if len(lines) == lines_per_block:
                    close_block()
        if lines:
            close_block()
        if out:
            out.close()
            store, path = open_folder(folder)
            with store.open_output_stream(f"{path}/{name}.directory", compression=None) as sparse:
                sparse.write(json.dumps(blocks).encode())
            yield pa.RecordBatch.from_arrays([pa.array([blocks[0][0]]), pa.array([last]), pa.array([name])],
                                             names=["first", "last", "file"])

    return (locations.repartitionByRange("capture_key").sortWithinPartitions("capture_key")
            .mapInArrow(run, "first string, last string, file string"))


def build_archive(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) under ``folder`` and return the directory of the index.

    Null URLs and texts are allowed and count as empty. A payload that an earlier page has too
    is written as a revisit of that page.
    """
    spark = pages.sparkSession
    write_archives(choose_responses(pages, least_bytes), folder).write.parquet(f"{folder}/locations")
    write_index(spark.read.parquet(f"{folder}/locations"), folder).write.parquet(f"{folder}/directory")
    return spark.read.parquet(f"{folder}/directory")


class Index:
    """Look-ups in the index files of an archive, given the first and last key of each file."""

    def __init__(self, folder: str, files: list[tuple[str, str, str]]):
        self.store, self.path = open_folder(folder)
        self.files = sorted(files)
        self.firsts, self.lasts = [f[0] for f in self.files], [f[1] for f in self.files]
        self.directory: tuple[int, list, list[str]] = (-1, [], [])
        self.block: tuple[tuple[int, int], list, list[str]] = ((-1, -1), [], [])

    def _blocks(self, file: int) -> tuple[list, list[str]]:
        if self.directory[0] != file:
            with self.store.open_input_stream(f"{self.path}/{self.files[file][2]}.directory", compression=None) as source:
                blocks = json.loads(source.read())
            self.directory = file, blocks, [b[0] for b in blocks]
        return self.directory[1:]

    def _lines(self, file: int, block: int) -> tuple[list, list[str]]:
        if self.block[0] != (file, block):
            _, offset, length = self._blocks(file)[0][block]
            with self.store.open_input_file(f"{self.path}/{self.files[file][2]}") as source:
                text = gzip.decompress(source.read_at(length, offset)).decode()
            lines = [line.split("\t") for line in text.split("\n")]
            self.block = (file, block), lines, [line[0] for line in lines]
        return self.block[1:]

    def find(self, key: str) -> Iterator[tuple[str, str, int, int]]:
        """All captures with this key; equal keys may run on into the next block or file."""
        for file in range(bisect_left(self.lasts, key), bisect_right(self.firsts, key)):
            heads = self._blocks(file)[1]
            for block in range(max(0, bisect_left(heads, key) - 1), bisect_right(heads, key)):
                lines, keys = self._lines(file, block)
                for name, archive, offset, length in lines[bisect_left(keys, key):bisect_right(keys, key)]:
                    yield name, archive, int(offset), int(length)


def look_up(captures: DataFrame, directory: DataFrame, folder: str) -> DataFrame:
    """Where the records of ``captures`` (url, page_id) are; those not archived give no row.

    Captures are sorted first, so that a task opens each index block once. Repeated captures
    are looked up once and give a row for each record that they have.
    """
    # A row for each index file: as many as tasks wrote the index, however many captures it has.
    files = [tuple(f) for f in directory.select("first", "last", "file").collect()]
    types = (pa.string(), pa.string(), pa.int64(), pa.int64())

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([capture_key(r["url"], r["page_id"]) for r in batch.to_pylist()], pa.string())],
                                             names=["capture_key"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index(folder, files)
        for batch in batches:
            found = [hit for key in batch.column("capture_key").to_pylist() for hit in index.find(key)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*found)) or [()] * 4, types)],
                                             names=["capture_key", "file", "offset", "length"])

    return (captures.select("url", "page_id").mapInArrow(name, "capture_key string").distinct()
            .repartitionByRange("capture_key").sortWithinPartitions("capture_key").mapInArrow(find, LOCATION))


def read_records(locations: DataFrame, folder: str) -> DataFrame:
    """The records at ``locations``, read by their byte ranges in the order in which they lie.

    ``payload`` is the record's own, so it is empty for a revisit; ``refers_to`` is the page that has
    it. ``payload_bytes`` and ``payload_digest`` are computed from the payload that a response holds;
    for a revisit they are what its headers say of the full payload.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        name, source = None, None
        for batch in batches:
            rows = []
            for place in batch.select(["file", "offset", "length"]).to_pylist():
                if name != place["file"]:
                    if source:
                        source.close()
                    name, source = place["file"], store.open_input_file(f"{path}/{place['file']}")
                headers, payload = parse(source.read_at(place["length"], place["offset"]))
                page, other = headers["X-Page-Id"], headers.get("X-Refers-To-Page")
                if headers["WARC-Type"] == "revisit":
                    size, sha1 = int(headers["X-Payload-Length"]), headers["WARC-Payload-Digest"].removeprefix("sha1:")
                else:
                    size, sha1 = len(payload), digest(payload)
                rows.append((int(page) if page else None, headers["WARC-Target-URI"], headers["WARC-Type"], size, sha1,
                             int(other) if other else None, payload))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 7, types.values())], names=list(types))
        if source:
            source.close()

    types = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "payload_bytes": pa.int64(),
             "payload_digest": pa.string(), "refers_to": pa.int64(), "payload": pa.binary()}
    return (locations.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
            .mapInArrow(run, "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"))
