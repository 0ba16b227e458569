"""Write pages as WARC archives, and read archives back.

Pages are range-sorted by id, and every task writes the pages of its range to
archives that it closes once they reach a compressed size.  HTTP and WARC
headers and all digests are made anew.  A page whose payload an earlier page
already has becomes a revisit record without a payload.  A task writes under
temporary names and renames each finished archive; the manifest, written after
all tasks have ended, is the commit: readers open only what it lists.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestframe.llm.storage import shared_store

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "manifest"
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _record(kind: str, fields: dict[str, object], block: bytes) -> bytes:
    """One record as a gzip member of its own, so that readers can start at any record."""
    head = {"WARC-Type": kind, **{k: v for k, v in fields.items() if v is not None}, "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def _page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    digest = hashlib.sha256(payload).hexdigest()
    name = lambda page: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page}:{digest}')}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Record-ID": name(page_id), "WARC-Date": date, "WARC-Target-URI": None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha256:{digest}", "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response", "Page-ID": page_id, "Payload-Length": len(payload),
    }
    if refers_to is None:
        return _record("response", fields, block)
    return _record("revisit", fields | {"WARC-Profile": PROFILE, "WARC-Refers-To": name(refers_to), "Refers-To-Page-ID": refers_to}, block)


class _Archives:
    """The archives of one task: a new one is begun when the last has reached its size."""

    def __init__(self, folder: str, part: int, max_bytes: int, date: str):
        self.store, self.folder = shared_store(folder)
        self.part, self.max_bytes, self.date = part, max_bytes, date
        self.done: list[tuple[str, int, int, str]] = []
        self.stream = None

    def add(self, record: bytes) -> None:
        if self.stream is None:
            self.name = f"pages-{self.part:06d}-{len(self.done):05d}.warc.gz"
            self.temporary = f"{self.folder}/.{self.name}.{uuid.uuid4().hex}"
            self.stream, self.size, self.records, self.digest = self.store.open_output_stream(self.temporary, compression=None), 0, -1, hashlib.sha256()
            info = {"WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, self.name)}>", "WARC-Date": self.date, "WARC-Filename": self.name, "Content-Type": "application/warc-fields"}
            self.add(_record("warcinfo", info, b"format: WARC File Format 1.1\r\n"))
        self.stream.write(record)
        self.digest.update(record)
        self.size, self.records = self.size + len(record), self.records + 1
        if self.size >= self.max_bytes:
            self.close()

    def close(self) -> None:
        if self.stream is not None:
            self.stream.close()
            self.store.move(self.temporary, f"{self.folder}/{self.name}")
            self.done.append((self.name, self.records, self.size, self.digest.hexdigest()))
            self.stream = None


def _revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """(page_id, digest, refers_to) of the pages whose payload a page with a smaller id has."""
    digests = pages.where(F.octet_length("html") >= min_bytes).select("page_id", F.sha2("html", 256).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("last > refers_to")
    return digests.join(first.select("digest", "refers_to"), "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to")


def write_archives(pages: DataFrame, folder: str, max_bytes: int = 1 << 30, min_revisit_bytes: int = 100, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write each row of ``pages`` (page_id, url, html) as one record below ``folder``, a new or empty folder.

    ``folder`` is a URI that all executors reach.  A null ``html`` is an empty
    payload and a null ``url`` leaves the target out.  Of pages with equal payloads of at least ``min_revisit_bytes``,
    those with the smallest id are responses and the others revisit it; a null id is
    always a response.  An archive exceeds ``max_bytes`` by one record at most.
    Other columns are not written.  An empty table gives an empty manifest.
    """
    blank = lambda kind: F.lit(None).cast(kind)
    marks = _revisits(pages, min_revisit_bytes).select(F.lit(0).alias("kind"), "page_id", blank("string").alias("url"), "digest", "refers_to")
    marks = marks.distinct().withColumn("html", blank("string"))
    rows = pages.select(F.lit(1).alias("kind"), "page_id", "url", blank("string").alias("digest"), blank("long").alias("refers_to"), "html")
    ordered = marks.unionByName(rows).repartitionByRange("page_id").sortWithinPartitions("page_id", "kind", "url", "html")
    store, path = shared_store(folder)
    store.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archives, at, earlier = _Archives(folder, TaskContext.get().partitionId(), max_bytes, date), None, {}
        for batch in batches:
            for kind, page_id, url, digest, refers_to, html in zip(*(batch[c] for c in ("kind", "page_id", "url", "digest", "refers_to", "html"))):
                page_id = page_id.as_py()
                if page_id != at:
                    at, earlier = page_id, {}
                if kind.as_py() == 0:  # a page's marks come before its rows
                    earlier[digest.as_py()] = refers_to.as_py()
                    continue
                payload = (html.as_py() or "").encode()
                known = earlier.get(hashlib.sha256(payload).hexdigest()) if earlier else None
                archives.add(_page_record(page_id, url.as_py(), payload, known, date))
        archives.close()
        yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(list(zip(*archives.done)) or [()] * 4, (pa.string(), pa.int64(), pa.int64(), pa.string()))], ["file", "records", "bytes", "sha256"])

    ordered.mapInArrow(write, "file string, records long, bytes long, sha256 string").write.parquet(f"{folder}/{MANIFEST}")


def parse_archive(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of each record of a decompressed archive."""
    while line := stream.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        headers = {}
        while (line := stream.readline()) != b"\r\n":
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        block = stream.read(int(headers["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {headers['WARC-Record-ID']} does not end where its length says")
        yield headers, block


def read_archives(spark: SparkSession, folder: str, payloads: bool = False) -> DataFrame:
    """One row per page record of the archives that the manifest below ``folder`` lists.

    Digests of blocks and payloads are computed again and must agree with the headers.  With
    ``payloads``, column ``html`` holds the payload of responses and null for revisits.
    """
    manifest = spark.read.parquet(f"{folder}/{MANIFEST}")
    schema = RECORD + ", html string" * payloads

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = shared_store(folder)
        names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"] + ["html"] * payloads
        types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()] + [pa.string()] * payloads
        batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*rows), types)], names)
        number = lambda text: int(text) if text is not None else None
        for batch in batches:
            for file in batch["file"].to_pylist():
                rows = []
                with store.open_input_stream(f"{path}/{file}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for headers, block in parse_archive(stream):
                        if (kind := headers["WARC-Type"]) == "warcinfo":
                            continue
                        payload, digest = block.partition(b"\r\n\r\n")[2], headers["WARC-Payload-Digest"].removeprefix("sha256:")
                        if headers["WARC-Block-Digest"] != f"sha256:{hashlib.sha256(block).hexdigest()}" or kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                            raise ValueError(f"record {headers['WARC-Record-ID']} of {file} is damaged")
                        size = len(payload) if kind == "response" else int(headers["Payload-Length"])
                        row = (number(headers.get("Page-ID")), headers.get("WARC-Target-URI"), size, digest, kind, number(headers.get("Refers-To-Page-ID")))
                        rows.append(row + ((payload.decode() if kind == "response" else None),) * payloads)
                        if len(rows) >= 500:
                            yield batch_of(rows)
                            rows = []
                if rows:
                    yield batch_of(rows)

    return manifest.select("file").repartition(max(1, manifest.count())).mapInArrow(read, schema)
