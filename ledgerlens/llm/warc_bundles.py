"""WARC archives as seekable Zstandard bundles.

Records are grouped into frames that can be decompressed on their own.  Each
bundle ends in a seek table (the public seekable format: a skippable frame that
lists every frame's compressed and decompressed size), so standard tools can
seek too.  The index maps a record to its bundle, frame and offset in the frame.

Tasks write bundles under fresh names straight into the shared folder.  A task
that runs again writes new ones; the index, written once, names only the bundles
of tasks that succeeded.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import re
import struct
import urllib.parse
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import written
from ledgerlens.session import scratch_path

INDEX_SCHEMA = "page_id long, bundle string, frame_start long, frame_bytes long, record_start long, record_bytes long"
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_NOT_IN_HEADER = re.compile(r"[\x00-\x1f\x7f]|^ +| +$")


def _store(path: str):
    """The file system of a shared folder (local, HDFS or an object store) and the path in it."""
    from pyarrow import fs

    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


class BundleWriter:
    """Writes records into frames of about `frame_bytes` each and ends with the seek table."""

    def __init__(self, folder: str, frame_bytes: int, level: int = 3):
        import zstandard

        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        store, path = _store(self.path)
        self._out, self._packer = store.open_output_stream(path, compression=None), zstandard.ZstdCompressor(level=level)
        self._frame_bytes, self._frame, self._waiting = frame_bytes, bytearray(), []
        self._sizes: list[tuple[int, int]] = []
        self.written = 0

    def add(self, page_id: int | None, record: bytes) -> list[tuple]:
        """Takes a record; returns the index rows of a frame that it filled."""
        self._waiting.append((page_id, len(self._frame), len(record)))
        self._frame += record
        return self._flush() if len(self._frame) >= self._frame_bytes else []

    def _flush(self) -> list[tuple]:
        packed = self._packer.compress(bytes(self._frame))
        self._out.write(packed)
        rows = [(key, self.path, self.written, len(packed), at, n) for key, at, n in self._waiting]
        self._sizes.append((len(packed), len(self._frame)))
        self.written += len(packed)
        self._frame, self._waiting = bytearray(), []
        return rows

    def close(self) -> list[tuple]:
        rows = self._flush() if self._waiting else []
        body = b"".join(struct.pack("<II", *s) for s in self._sizes) + struct.pack("<IBI", len(self._sizes), 0, _SEEKABLE)
        self._out.write(struct.pack("<II", _SKIPPABLE, len(body)) + body)
        self._out.close()
        return rows


def seek_table(data: bytes) -> list[tuple[int, int, int]]:
    """Start, compressed and decompressed size of every frame, read from a bundle's end."""
    frames, _, magic = struct.unpack("<IBI", data[-9:])
    if magic != _SEEKABLE:
        raise ValueError("the bundle has no seek table")
    out, at = [], 0
    for packed, size in struct.iter_unpack("<II", data[-9 - 8 * frames:-9]):
        out.append((at, packed, size))
        at += packed
    return out


def header_value(url: str | None) -> str:
    """The address as it stands, but for control characters and outer spaces, which a header cannot hold."""
    return _NOT_IN_HEADER.sub(lambda m: urllib.parse.quote(m[0]), url or "")


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, date: str, refers_to: int | None,
                refers_to_url: str | None) -> bytes:
    """A response record, or a revisit record that has the headers of the page but not its payload.

    Every record has an id of its own, also where a page occurs twice.  Page ids
    stand in headers of their own; a revisit names its original by address and date.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{uuid.uuid4().urn}>",
            f"WARC-Date: {date}", "WARC-Target-URI: " + header_value(url),
            "WARC-Payload-Digest: sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()]
    if page_id is not None:
        head.append(f"Page-ID: {page_id}")
    if refers_to is not None:
        head += ["WARC-Refers-To-Target-URI: " + header_value(refers_to_url), f"WARC-Refers-To-Date: {date}", f"Refers-To-Page-ID: {refers_to}",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def record_headers(record: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in record.partition(b"\r\n\r\n")[0].decode().split("\r\n")[1:])


def parse_record(record: bytes) -> dict:
    """Address as written, payload (None for a revisit), its full length and digest, and the page referred to."""
    fields, rest = record_headers(record), record.partition(b"\r\n\r\n")[2]
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    given = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    if not revisit and hashlib.sha1(payload).hexdigest() != given:
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    return {"url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"], "payload_digest": given,
            "payload_bytes": int(http.decode().rpartition("Content-Length: ")[2]),
            "refers_to": int(fields["Refers-To-Page-ID"]) if revisit else None, "payload": None if revisit else payload}


def _payload() -> Column:
    return F.encode(F.coalesce("html", F.lit("")), "UTF-8")


def revisits(pages: DataFrame, min_bytes: int = 1_000) -> DataFrame:
    """Pages whose payload of at least `min_bytes` equals that of a page with a larger id: page_id, refers_to, refers_to_url.

    If the page referred to has several rows, the address is the largest of theirs.
    """
    digests = (pages.select("page_id", "url", _payload().alias("p")).where(F.octet_length("p") >= min_bytes)
               .select("page_id", "url", F.sha1("p").alias("digest")))
    shared = (digests.where("page_id is not null").groupBy("digest")
              .agg(F.max(F.struct("page_id", "url")).alias("last"), F.min("page_id").alias("least"))
              .where("least < last.page_id").select("digest", F.col("last.page_id").alias("refers_to"), F.col("last.url").alias("refers_to_url")))
    return digests.drop("url").join(shared, "digest").where("page_id < refers_to").drop("digest").distinct()


def write_bundles(pages: DataFrame, folder: str | None = None, frame_bytes: int = 1 << 20,
                  bundle_bytes: int = 1 << 28, min_revisit_bytes: int = 1_000,
                  fetched: datetime.datetime | None = None) -> DataFrame:
    """Write a record per page (page_id, url, html) and return the index of all records.

    A null html is an empty payload, a null url an empty one.  Repeated rows
    give repeated records, each with an id of its own.  `fetched` (with a time
    zone) is the date of all records, by default the time of the call.  Without `folder` the bundles go to a fresh folder
    under the shared checkpoint folder.
    """
    folder = folder or scratch_path(pages.sparkSession, "warc")
    rows = (pages.select("page_id", "url", _payload().alias("payload"))
            .join(revisits(pages, min_revisit_bytes), "page_id", "left")
            .withColumn("digest", F.sha1("payload")))
    date = (fetched or datetime.datetime.now(datetime.UTC)).astimezone(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    kinds = {"page_id": pa.int64(), "bundle": pa.string()}
    names = [c.split()[0] for c in INDEX_SCHEMA.split(", ")]

    def write(batches):
        _make_folder(folder)
        writer, found = None, []
        for batch in batches:
            for row in batch.to_pylist():
                writer = writer or BundleWriter(folder, frame_bytes)
                found += writer.add(row["page_id"], warc_record(row["page_id"], row["url"], row["payload"], row["digest"],
                                                                date, row["refers_to"], row["refers_to_url"]))
                if writer.written >= bundle_bytes:
                    found += writer.close()
                    writer = None
            yield _batch(found, names, kinds)
            found = []
        if writer:
            yield _batch(writer.close(), names, kinds)

    return written(rows.mapInArrow(write, INDEX_SCHEMA), "warc-index")


def _make_folder(folder: str) -> None:
    store, path = _store(folder)
    store.create_dir(path, recursive=True)


def _batch(rows: list, names: list[str], kinds: dict) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds.get(n, pa.int64())) for c, n in zip(columns, names)], names)


def read_records(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records that the index rows name; only the frames that hold them are read.

    Filter the index first to fetch single records.
    """
    schema = ("page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long"
              + ", payload binary" * with_payload)
    names = [c.split()[0] for c in schema.split(", ")]
    kinds = {n: pa.string() for n in ("url", "record_type", "payload_digest")} | {"payload": pa.binary()}

    def read(batches):
        import zstandard

        unpacker, place, source, frame = zstandard.ZstdDecompressor(), (None, None), None, b""
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["bundle"] != place[0]:
                    store, path = _store(row["bundle"])
                    source = store.open_input_file(path)
                if (row["bundle"], row["frame_start"]) != place:
                    place = (row["bundle"], row["frame_start"])
                    source.seek(row["frame_start"])
                    frame = unpacker.decompress(source.read(row["frame_bytes"]))
                record = parse_record(frame[row["record_start"]:row["record_start"] + row["record_bytes"]])
                record["page_id"] = row["page_id"]
                out.append([record[n] for n in names])
            yield _batch(out, names, kinds)

    return (index.repartition("bundle", "frame_start").sortWithinPartitions("bundle", "frame_start", "record_start")
            .mapInArrow(read, schema))
