"""Web archives with one compressed member per record, and an index of their offsets.

Crawlers often compress a whole archive as a single gzip stream, from which no
record can be read without inflating all before it. ``normalise`` inflates such
a stream once, writes every record as a gzip member of its own, and writes a
sidecar index with each member's offset and length.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.storage import new_folder, open_folder, stored

PIECE = 1 << 20
PAGES_TOGETHER = 50_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NAME = "urn:page:"


def payload_digest(payload: bytes) -> str:
    """SHA-1 of the payload in base 32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One archive record: the whole response, or a revisit that only names the record with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + payload if refers_to is None else http
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{NAME}{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if url is not None:
        safe = "".join(c if c.isprintable() and c != " " else "".join(f"%{b:02X}" for b in c.encode("utf-8", "replace")) for c in url)
        head.append(f"WARC-Target-URI: {safe}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{NAME}{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name; the first line has none."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines) if k}


class _Inflated:
    """Reads from a gzip stream, holding only as much as is asked for. Further members are read on."""

    def __init__(self, source):
        self.source, self.state, self.held = source, zlib.decompressobj(31), b""

    def _more(self) -> bool:
        data = self.state.unconsumed_tail or self.state.unused_data
        if self.state.eof:
            self.state = zlib.decompressobj(31)
        data = data or self.source.read(PIECE)
        if not data:
            return False
        self.held += self.state.decompress(data, PIECE)
        return True

    def until(self, end: bytes) -> bytes:
        """All up to and with ``end``, or what is left."""
        while end not in self.held and self._more():
            pass
        at = self.held.find(end)
        out, self.held = (self.held, b"") if at < 0 else (self.held[: at + len(end)], self.held[at + len(end) :])
        return out

    def take(self, size: int) -> Iterator[bytes]:
        """``size`` bytes in pieces; an archive that ends before that is damaged."""
        while size:
            if not self.held and not self._more():
                raise ValueError("the archive ends within a record")
            piece, self.held = self.held[:size], self.held[size:]
            size -= len(piece)
            if piece:
                yield piece


def normalise(source, target, index) -> int:
    """Copy all records of the gzip stream ``source`` to ``target``, each as its own member; returns their number.

    ``index`` gets a line of JSON per record: its offset, compressed length
    and id. A record is copied in pieces, so its size does not matter.
    """
    inflated, at, count = _Inflated(source), 0, 0
    while (head := inflated.until(b"\r\n\r\n").lstrip(b"\r\n")) != b"":
        about = fields(head[:-4])
        member, length = zlib.compressobj(6, zlib.DEFLATED, 31), 0
        for piece in (head, *inflated.take(int(about["content-length"]) + 4)):
            length += target.write(member.compress(piece)) or 0
        length += target.write(member.flush()) or 0
        index.write(json.dumps({"offset": at, "length": length, "id": about["warc-record-id"]}).encode() + b"\n")
        at, count = at + length, count + 1
    return count


def read_record(member: bytes) -> dict:
    """Page, type, digest, size and payload of one member; a payload that does not match its digest raises an error."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    about = fields(head)
    http, _, body = rest.partition(b"\r\n\r\n")
    number = lambda name: int(x) if (x := about.get(name, "").strip("<>").removeprefix(NAME)) else None
    size, digest = int(fields(http)["content-length"]), about["warc-payload-digest"].removeprefix("sha1:")
    payload = body[:size] if about["warc-type"] == "response" else None
    if payload is not None and payload_digest(payload) != digest:
        raise ValueError(f"the payload of {about['warc-record-id']} does not match its digest")
    return {
        "page_id": number("warc-record-id"),
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": about["warc-type"],
        "refers_to": number("warc-refers-to"),
        "payload": payload,
    }


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write a record per page to archives below ``folder``; returns one row per archive.

    Of pages with equal payloads of at least ``least_bytes`` bytes, that with
    the smallest ``page_id`` is stored whole and the others refer to it. The
    payload is the html in UTF-8, empty if null. A page without a
    ``page_id`` refers to the others' first; if none of them has one, all are
    stored whole. Rows that repeat the first's ``page_id`` are stored whole, too.
    Each task writes one stream, normalises it, and removes the stream.
    Pages with equal payloads are never gathered: they are dealt into parts by
    id and address, and each part learns which page is the first of all.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    part = F.pmod(F.xxhash64("page_id", "url"), F.lit(pages.count() // PAGES_TOGETHER + 1))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("_digest"), part.alias("_part"))
    parts = rows.groupBy("_digest", "_part").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    parts = stored(parts, "payload-digests")
    repeated = parts.groupBy("_digest").agg(F.min("first").alias("first"), F.sum("n").alias("n")).where("n > 1")
    firsts = parts.select("_digest", "_part").join(repeated.select("_digest", "first"), "_digest")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")) & (F.octet_length("html") >= least_bytes), F.col("first"))
    linked = rows.join(firsts, ["_digest", "_part"], "left").select("page_id", "url", "html", refers.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = open_folder(folder)
        name, out, pack = uuid.uuid4().hex, None, zlib.compressobj(1, zlib.DEFLATED, 31)
        for batch in batches:
            for page_id, url, text, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    store.create_dir(top, recursive=True)
                    out = store.open_output_stream(f"{top}/{name}.stream.gz", compression=None)
                out.write(pack.compress(record(page_id, url, text.encode("utf-8", "replace"), first, date)))
        if out is None:
            return
        out.write(pack.flush())
        out.close()
        with (
            store.open_input_stream(f"{top}/{name}.stream.gz", compression=None) as source,
            store.open_output_stream(f"{top}/{name}.warc.gz", compression=None) as target,
            store.open_output_stream(f"{top}/{name}.index", compression=None) as index,
        ):
            count = normalise(source, target, index)
        store.delete_file(f"{top}/{name}.stream.gz")
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([count], pa.int64())], ["archive", "records"])

    return stored(linked.mapInArrow(write, "archive string, records long"), "archive-list")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """One row per record of the listed archives, found through their indexes."""
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = open_folder(folder)
        for batch in batches:
            for name in batch.column("archive").to_pylist():
                with store.open_input_stream(f"{top}/{name}.index", compression=None) as index:
                    entries = [json.loads(line) for line in index.read().splitlines()]
                with store.open_input_file(f"{top}/{name}.warc.gz") as file:
                    found = []
                    for entry in entries:
                        file.seek(entry["offset"])
                        about = read_record(file.read(entry["length"]))
                        found.append([about[c] for c in columns])
                arrays = [pa.array(x, k) for x, k in zip(zip(*found, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, columns)

    spread = archives.select("archive").repartition(archives.sparkSession.sparkContext.defaultParallelism * 4, "archive")
    return spread.mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page, and return what the archives hold."""
    folder = new_folder(spark, "archives")
    return read_archives(write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder), folder)
