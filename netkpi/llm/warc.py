"""WARC archives of web pages: written one gzip member per record, read back sequentially.

Payloads that occur more than once are stored once: the page with the
smallest id is a ``response`` record, every other page with the same payload a
``revisit`` that refers to it.  The HTTP header in both kinds of record states
the length of the full payload, and ``WARC-Payload-Digest`` its SHA-1.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

READ_BYTES = 1 << 20
ARCHIVE_BYTES = 256 << 20

DATE = "2000-01-01T00:00:00Z"  # a fixed date, so that a repeated task writes the same bytes
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = re.compile(r"<urn:page:(-?\d+|none)>")
RECORD_SCHEMA = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, archive string"


class DamagedArchive(ValueError):
    """A record breaks the format or doesn't match its digest."""


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def page_of(value: str) -> int | None:
    found = RECORD_ID.fullmatch(value)
    if not found:
        raise DamagedArchive(f"no page id in {value!r}")
    return None if found[1] == "none" else int(found[1])


def build_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record as a gzip member of its own; a revisit if ``refers_to`` is given."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": DATE,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url) if url else None,
        "WARC-Refers-To": None if refers_to is None else record_id(refers_to),
        "WARC-Profile": None if refers_to is None else REVISIT_PROFILE,
        "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}",
        "WARC-Block-Digest": f"sha1:{base32_sha1(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


@dataclass
class Record:
    """A record's headers and what was checked while its block went by."""

    headers: dict[str, str]
    http: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None


class MemberStream:
    """Decompressed bytes of one gzip member after another, read in small steps."""

    def __init__(self, raw: BinaryIO):
        self.raw, self.ahead = raw, b""
        self.member = zlib.decompressobj(31)
        self.data = b""

    def next_member(self) -> bool:
        """Go on to the next member; False at the end of the archive."""
        self.member, self.data = zlib.decompressobj(31), b""
        self.ahead = self.ahead or self.raw.read(READ_BYTES)
        return bool(self.ahead)

    def more(self) -> bool:
        """Decompress another step of this member; False at its end."""
        while not self.member.eof:
            self.ahead = self.ahead or self.raw.read(READ_BYTES)
            if not self.ahead:
                raise DamagedArchive("the archive ends inside a record")
            out = self.member.decompress(self.ahead, READ_BYTES)
            self.ahead = self.member.unused_data if self.member.eof else self.member.unconsumed_tail
            if out:
                self.data += out
                return True
        return False

    def until(self, mark: bytes, limit: int = 1 << 20) -> bytes:
        """What comes before ``mark``, which is taken too."""
        while mark not in self.data:
            if len(self.data) > limit or not self.more():
                raise DamagedArchive("a header without an end")
        head, _, self.data = self.data.partition(mark)
        return head

    def take(self, count: int) -> Iterator[bytes]:
        """Exactly ``count`` bytes, in steps."""
        while count:
            if not self.data and not self.more():
                raise DamagedArchive("a record shorter than its content length")
            step, self.data = self.data[:count], self.data[count:]
            count -= len(step)
            yield step


def parse_headers(lines: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])}


def read_records(raw: BinaryIO, with_payload: bool = False) -> Iterator[Record]:
    """All records of one archive in order; block and payload digests are verified on the way.

    Memory holds one step of a record, or one payload if ``with_payload``.
    """
    stream = MemberStream(raw)
    while stream.next_member():
        head = stream.until(b"\r\n\r\n")
        if not head.startswith(b"WARC/"):
            raise DamagedArchive("a record without a version line")
        record = Record(parse_headers(head))
        block_sum, payload_sum = hashlib.sha1(), hashlib.sha1()
        http_head, in_payload, kept = b"", False, []
        for step in stream.take(int(record.headers["content-length"])):
            block_sum.update(step)
            if not in_payload:
                http_head += step
                if b"\r\n\r\n" not in http_head:
                    continue
                lines, _, step = http_head.partition(b"\r\n\r\n")
                record.http, in_payload = parse_headers(lines), True
            payload_sum.update(step)
            if with_payload:
                kept.append(step)
        checks = [("warc-block-digest", block_sum)]
        if record.headers.get("warc-type") == "response":
            checks.append(("warc-payload-digest", payload_sum))
            record.payload = b"".join(kept) if with_payload else None
        for name, total in checks:
            if record.headers.get(name) != f"sha1:{base64.b32encode(total.digest()).decode()}":
                raise DamagedArchive(f"{name} of {record.headers.get('warc-record-id')} doesn't match")
        if b"".join(stream.take(4)) != b"\r\n\r\n" or stream.data or stream.more():
            raise DamagedArchive("a member holds more than its record")
        yield record


def with_first_copies(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with ``refers_to``: the smallest page_id with the same payload, null for that page itself."""
    digested = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha2("html", 256))
    firsts = digested.groupBy("digest").agg(F.min("page_id").alias("first"))
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    return digested.join(firsts, "digest").select("page_id", "url", "html", refers.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each row of ``pages`` and return the archives' names (archive string).

    ``folder`` is a path or URI that all executors share.  Each task writes its
    own archives under a temporary name and renames them when they are
    complete, so a repeated task replaces its own files.  A null html is an empty
    payload, a null url leaves the record without a target, rows with a null or
    repeated page_id are written like any other; only a page_id below a row's
    own makes it a revisit.  Other columns are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        task, number, names, out, temporary, size = TaskContext.get().partitionId(), 0, [], None, "", 0

        def close() -> None:
            out.close()
            name = f"pages-{task:06d}-{number:04d}.warc.gz"
            store.move(temporary, f"{base}/{name}")
            names.append(name)

        for batch in batches:
            for page_id, url, html, refers_to in batch.itertuples(index=False):
                if out is None:
                    temporary, size = f"{base}/.{uuid.uuid4().hex}", 0
                    out = store.open_output_stream(temporary, compression=None)
                record = build_record(None if pd.isna(page_id) else int(page_id), url, html.encode(), None if pd.isna(refers_to) else int(refers_to))
                out.write(record)
                size += len(record)
                if size >= ARCHIVE_BYTES:
                    close()
                    out, number = None, number + 1
        if out is not None:
            close()
        yield pd.DataFrame({"archive": names}, dtype=object)

    # Whole numbers travel as text: a pandas column with nulls would turn large ids into rounded floats.
    ids = [F.col(c).cast("string").alias(c) for c in ("page_id", "refers_to")]
    return with_first_copies(pages).select(ids[0], "url", "html", ids[1]).mapInPandas(run, "archive string")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """One row per record of the named ``archives`` in ``folder``, each archive read by one task from start to end."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch["archive"]:
                rows = []
                with store.open_input_stream(f"{base}/{name}", compression=None) as raw:
                    for record in read_records(raw):
                        h = record.headers
                        refers_to = page_of(h["warc-refers-to"]) if "warc-refers-to" in h else None
                        rows.append((page_of(h["warc-record-id"]), h.get("warc-target-uri"), h["warc-type"], int(record.http["content-length"]), h["warc-payload-digest"].removeprefix("sha1:"), refers_to, name))
                        if len(rows) == 10_000:
                            yield frame(rows)
                            rows = []
                yield frame(rows)

    def frame(rows: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "archive"], dtype=object)
        return out.astype({"page_id": "Int64", "refers_to": "Int64"})

    return archives.mapInPandas(run, RECORD_SCHEMA)
