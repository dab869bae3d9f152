"""Write pages as WARC archives compressed record by record with Zstandard, and read such archives.

An archive starts with a skippable frame that holds a Zstandard dictionary
trained on the archive's first payloads; each record is a frame of its own.
Pages with equal payloads are stored once: the page with the smallest id is the
response, the others are revisits that refer to it.

Archives live in a folder that all executors share, reached through
``pyarrow.fs``. A task writes files under names of its own and reports them only
when they are complete, so a repeated task leaves at most unreported files.
Reading needs memory for one record at a time.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.session import cut_lineage

DICTIONARY_MAGIC = 0x184D2A5D
SAMPLE_BYTES, DICTIONARY_BYTES = 2_000_000, 32_768
ARCHIVE_BYTES = 256_000_000
READ_BYTES = 1 << 20
DATE_FORMAT = "%Y-%m-%dT%H:%M:%SZ"
DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?", re.ASCII)
RECORD_SCHEMA = ("archive string, position long, record_type string, record_id string, target_uri string, refers_to string, "
                 "payload_digest string, payload_bytes long, payload binary, problem string")


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{sha1_base32(payload)}", "Content-Type: application/http; msgtype=response",
    ]
    if url:
        head.append("WARC-Target-URI: " + " ".join(url.split()))
    if refers_to is None:
        block += payload
    else:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _train(samples: list[bytes]) -> bytes:
    """A dictionary of the samples, or none where they are too few or too alike to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=200, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def _write(records: Iterator[bytes], folder: str) -> Iterator[tuple[str, int]]:
    """Write archives of about ARCHIVE_BYTES of records each; gives path and record count."""
    files, base = fs.FileSystem.from_uri(folder)
    files.create_dir(base, recursive=True)
    record = next(records, None)
    while record is not None:
        samples, size = [], 0
        while record is not None and size < SAMPLE_BYTES:
            samples.append(record)
            size += len(record)
            record = next(records, None)
        dictionary = _train(samples)
        packer = zstandard.ZstdCompressor(level=3, write_checksum=True, write_content_size=True,
                                          dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        name, n = f"{uuid.uuid4().hex}.warc.zst", len(samples)
        with files.open_output_stream(f"{base}/{name}", compression=None) as out:
            out.write(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)
            for sample in samples:
                out.write(packer.compress(sample))
            samples.clear()
            while record is not None and size < ARCHIVE_BYTES:
                out.write(packer.compress(record))
                n, size, record = n + 1, size + len(record), next(records, None)
        yield f"{folder.rstrip('/')}/{name}", n


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, captured: datetime | None = None) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) below ``folder``; returns (archive, records).

    ``folder`` is a URI that every executor reaches. Payloads shorter than
    ``least_bytes`` are always stored in full. A null html is an empty payload,
    a null url leaves its header out. An empty table writes no archive. All
    records are dated ``captured`` (with a time zone), or now if that is not given.
    Ids must be unique: revisits are told from responses by them.
    """
    date = (captured or datetime.now(UTC)).astimezone(UTC).strftime(DATE_FORMAT)
    payload = F.coalesce("html", F.lit(""))
    ids = pages.select("page_id", F.unhex(F.sha1(payload)).alias("digest"), F.octet_length(payload).alias("n")).where(
        F.col("n") >= least_bytes)
    firsts = ids.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("pages")).where("pages > 1")
    revisits = ids.join(firsts, "digest").where("page_id > first").select("page_id", F.col("first").alias("refers_to"))
    marked = pages.select("page_id", "url", "html").join(revisits.distinct(), "page_id", "left")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records = (
            _record(page_id, url, (html or "").encode(), None if pd.isna(first) else int(first), date)
            for pdf in batches for page_id, url, html, first in zip(*(pdf[c] for c in pdf), strict=True)
        )
        for archive, n in _write(records, folder):
            yield pd.DataFrame({"archive": [archive], "records": [n]})

    columns = marked.select("page_id", "url", "html", F.col("refers_to").cast("long"))
    return cut_lineage(columns.mapInPandas(write, "archive string, records long"))


class _Frames:
    """The frames of an archive, one after the other, decoded with the archive's dictionary."""

    def __init__(self, stream):
        self.stream, self.rest = stream, stream.read(READ_BYTES)
        self.dictionary = None

    def _need(self, n: int) -> None:
        while len(self.rest) < n and (more := self.stream.read(max(READ_BYTES, n - len(self.rest)))):
            self.rest += more

    def __iter__(self) -> Iterator[bytes]:
        first = True
        while self.rest or first:
            self._need(8)
            magic, size = struct.unpack("<II", self.rest[:8]) if len(self.rest) >= 8 else (0, 0)
            if magic & 0xFFFFFFF0 == 0x184D2A50:
                self._need(8 + size)
                if len(self.rest) < 8 + size:
                    raise ValueError("skippable frame is cut short")
                body, self.rest = self.rest[8 : 8 + size], self.rest[8 + size :]
                if first and magic == DICTIONARY_MAGIC and body:
                    if body[:4] == zstandard.FRAME_HEADER:
                        body = zstandard.ZstdDecompressor().decompressobj().decompress(body)
                    self.dictionary = zstandard.ZstdCompressionDict(body)
            elif self.rest:
                yield self._frame()
            first = False
            if not self.rest:
                self.rest = self.stream.read(READ_BYTES)

    def _frame(self) -> bytes:
        options = {"dict_data": self.dictionary} if self.dictionary else {}
        unpacker, parts = zstandard.ZstdDecompressor(**options).decompressobj(), []
        while True:
            parts.append(unpacker.decompress(self.rest))
            if unpacker.eof:
                self.rest = unpacker.unused_data
                return b"".join(parts)
            if not (more := self.stream.read(READ_BYTES)):
                raise ValueError("frame is cut short")
            self.rest = more


def parse_record(record: bytes) -> dict:
    """Headers and payload of one record; ``problem`` says what is wrong with it, null if nothing is."""
    head, found, rest = record.partition(b"\r\n\r\n")
    lines = head.decode(errors="replace").split("\r\n")
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
    bare = lambda name: headers.get(name, "").strip("<>") or None
    out = {"record_type": bare("warc-type"), "record_id": bare("warc-record-id"), "target_uri": headers.get("warc-target-uri"),
           "refers_to": bare("warc-refers-to"), "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
           "payload_bytes": None, "payload": None, "problem": None}
    length = headers.get("content-length", "")
    if not found or not lines[0].startswith("WARC/"):
        return out | {"problem": "no WARC header"}
    if not out["record_type"] or not out["record_id"]:
        return out | {"problem": "type or id is missing"}
    if not DATE.fullmatch(headers.get("warc-date", "")):
        return out | {"problem": "date is missing or malformed"}
    if not length.isdecimal() or rest[int(length) :] != b"\r\n\r\n":
        return out | {"problem": "length does not match"}
    block = rest[: int(length)]
    if out["record_type"] not in ("response", "revisit") or not block.startswith(b"HTTP/"):
        return out | {"payload": block, "payload_bytes": len(block)}
    http, _, payload = block.partition(b"\r\n\r\n")
    sizes = [v for k, _, v in (x.partition(b":") for x in http.split(b"\r\n")[1:]) if k.strip().lower() == b"content-length"]
    stated = int(sizes[0]) if sizes and sizes[0].strip().isdigit() else None
    if out["record_type"] == "revisit":
        return out | {"payload_bytes": stated}
    out |= {"payload": payload, "payload_bytes": len(payload)}
    if stated is not None and stated != len(payload):
        return out | {"problem": "payload length does not match"}
    if out["payload_digest"] and out["payload_digest"] != sha1_base32(payload):
        return out | {"problem": "payload digest does not match"}
    return out


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """One row per record of the files that column ``archive`` names, checked; see RECORD_SCHEMA.

    A faulty record has its ``problem`` named. A file that cannot be decoded
    further ends with a row that says so. Revisits have no payload, but their
    payload's length and digest. ``payloads=False`` leaves the payloads out
    after checking them.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for pdf in batches for p in pdf["archive"]):
            rows, size = [], 0
            try:
                files, name = fs.FileSystem.from_uri(path)
                with files.open_input_stream(name, compression=None) as stream:
                    for i, record in enumerate(_Frames(stream)):
                        row = parse_record(record) | {"archive": path, "position": i}
                        rows.append(row if payloads else row | {"payload": None})
                        size += len(record) * payloads + 500
                        if size > 16_000_000:
                            yield pd.DataFrame(rows, columns=names)
                            rows, size = [], 0
            except (OSError, ValueError, zstandard.ZstdError) as error:
                rows.append({"archive": path, "position": -1, "problem": f"cannot read on: {error}"})
            if rows:
                yield pd.DataFrame(rows, columns=names)

    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
    return archives.select("archive").mapInPandas(read, RECORD_SCHEMA)


def archive_round_trip(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``pages`` below ``folder`` and list what the archives hold, one row per page."""
    archives = write_archives(pages, folder)
    records = read_archives(archives.repartition(max(1, archives.count()), "archive"), payloads=False)
    number = lambda c: F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1).cast("long")
    return records.select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("refers_to").isNotNull(), number("refers_to")).alias("refers_to"), "archive", "problem")
