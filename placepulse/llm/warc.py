"""Web archives in the WARC format: a writer, and a reader that salvages what it can from damaged files.

The reader checks every record: its version line, header, length, end and
digest, and the checksum of the compressed member it stands in.  Where a check
fails, it searches for the next compressed member or version line that starts a
record and goes on from there.  The bytes in between are reported as a gap, so
one damaged record costs no other.

Tasks open files through Arrow's file systems, which work on shared folders,
HDFS and object stores.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import string
import urllib.parse
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tsv import _file_system, _qualified
from .common import stored
from .hot_keys import join_groups

#: A new file is begun beyond this size, so that reading spreads over tasks.
ARCHIVE_BYTES = 64 << 20
CHUNK = 1 << 18
#: A record's header ends within so many bytes.
MOST_HEADER = 1 << 16
#: Read rows that are handed on together, by their payload.
BATCH_BYTES = 16 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: What ids of records start with that stand for a number.
NUMBERED = "<urn:uuid:00000000-0000-0000-"
RECORD_START = re.compile(rb"\x1f\x8b\x08|WARC/\d+\.\d+\r\n")
SCAN_SCHEMA = ("path string, offset long, length long, problem string, record_id string, record_type string, target_uri string, "
               "refers_to string, payload_bytes long, payload_digest string, payload binary")


def record_id(number: Column) -> Column:
    """The id under which :func:`write_archives` stores a number."""
    digits = F.lpad(F.lower(F.hex(number)), 16, "0")
    return F.concat(F.lit(NUMBERED), F.substring(digits, 1, 4), F.lit("-"), F.substring(digits, 5, 12), F.lit(">"))


def record_number(name: Column) -> Column:
    """The number that :func:`record_id` turned into ``name``; null for other names."""
    number = F.conv(F.replace(F.substring(name, 30, 17), F.lit("-"), F.lit("")), 16, -10).cast("long")
    return F.when(F.startswith(name, F.lit(NUMBERED)), number)


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def with_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``pages`` (id, uri, payload) with ``refers_to``, the largest id with the same payload; null for that page itself.

    Payloads of fewer than ``min_bytes`` bytes refer to no other page, and neither do pages without id.  Null payloads
    count as empty ones.  Of repeated rows with the largest id, none refers to another.
    """
    payload = F.coalesce(F.col("payload"), F.lit(""))
    key = F.unhex(F.sha2(payload, 256)).alias("key")
    keyed = stored(pages.where((F.octet_length(payload) >= min_bytes) & F.col("id").isNotNull()).select("id", key), "payload-keys")
    groups = stored(keyed.groupBy("key").agg(F.max("id").alias("refers_to"), F.count(F.lit(1)).alias("copies"))
                    .where("copies > 1"), "repeated-payloads")
    revisits = join_groups(keyed, groups, "key", "copies").where("id < refers_to").select("id", "key", "refers_to").distinct()
    return pages.select("id", "uri", "payload", key).join(revisits.hint("merge"), ["id", "key"], "left").drop("key")


def _record(fields: list[tuple[str, str]], block: bytes) -> bytes:
    """A whole record, compressed as a member of its own."""
    fields = [*fields, ("WARC-Block-Digest", "sha1:" + sha1_base32(block)), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode()) + packer.compress(block) + packer.compress(b"\r\n\r\n") + packer.flush()


def page_record(name: str | None, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """The record of one page; a page that refers to another one keeps its HTTP header, but not its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = [("WARC-Type", "revisit" if refers_to else "response"), ("WARC-Record-ID", name or f"<urn:uuid:{uuid.uuid4()}>"), ("WARC-Date", date),
              ("Content-Type", "application/http;msgtype=response"), ("WARC-Payload-Digest", "sha1:" + sha1_base32(payload))]
    if uri is not None:
        fields.append(("WARC-Target-URI", urllib.parse.quote(uri, safe=string.punctuation)))
    if refers_to:
        fields += [("WARC-Profile", SAME_PAYLOAD), ("WARC-Refers-To", refers_to)]
    return _record(fields, http if refers_to else http + payload)


def write_archives(pages: DataFrame, folder: str, file_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write pages as compressed WARC files into ``folder``; returns ``path``, ``records`` and ``bytes`` of each file.

    ``pages`` has the columns ``id`` (integer), ``uri``, ``payload`` (text) and ``refers_to`` (the id of the page with the
    same payload, or null).  A null payload is written as an empty one, a null ``uri`` not at all, and a page without id
    gets a random one; characters that can't stand in a header are percent-encoded.  Files of task attempts that failed
    are not among those returned.
    """
    target = _qualified(pages.sparkSession, folder)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(record_id(F.col("id")).alias("name"), "uri", F.coalesce(F.col("payload"), F.lit("")).cast("binary").alias("payload"),
                        record_id(F.col("refers_to")).alias("refers_to"))

    def write(batches):
        fs, base = _file_system(target)
        fs.create_dir(base, recursive=True)
        out, done = None, []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None or done[-1][2] >= file_bytes:
                    if out:
                        out.close()
                    path = os.path.join(base, f"pages-{uuid.uuid4().hex}.warc.gz")
                    out = fs.open_output_stream(path, compression=None)
                    done.append([os.path.join(target, os.path.basename(path)), 0, 0])
                record = page_record(*row, date)
                out.write(record)
                done[-1][1] += 1
                done[-1][2] += len(record)
        if out:
            out.close()
            yield pa.RecordBatch.from_pylist([dict(zip(("path", "records", "bytes"), d, strict=True)) for d in done])

    return stored(rows.mapInArrow(write, "path string, records long, bytes long"), "archive-files")


class Damaged(Exception):
    """A failed check: what is wrong, and from which byte of the file on nothing could be read."""


def parse_record(data: bytearray) -> tuple[dict[str, str], bytes, int] | int:
    """Header fields, block and length of the record that ``data`` starts with, or how many bytes it takes at least."""
    end = data.find(b"\r\n\r\n", 0, MOST_HEADER)
    if end < 0:
        if len(data) >= MOST_HEADER:
            raise ValueError("header without end")
        return len(data) + 1
    version, *lines = re.sub(r"\r\n[ \t]+", " ", data[:end].decode("utf-8", "replace")).split("\r\n")
    if not re.fullmatch(r"WARC/\d+\.\d+", version):
        raise ValueError("no version line")
    if any(re.search(r"WARC/\d+\.\d+$", line) for line in lines):
        raise ValueError("header cut short")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("no length")
    length = end + 4 + int(fields["content-length"]) + 4
    if len(data) < length:
        return length
    if data[length - 4:length] != b"\r\n\r\n":
        raise ValueError("wrong length")
    block = bytes(data[end + 4:length - 4])
    method, _, digest = fields.get("warc-block-digest", "").partition(":")
    if method.lower() == "sha1" and digest.upper() not in (sha1_base32(block), hashlib.sha1(block).hexdigest().upper()):
        raise ValueError("wrong digest")
    return fields, block, length


class SalvageReader:
    """The records and gaps of one archive, compressed or not; ``file`` can be read from any position."""

    def __init__(self, file, size: int):
        self.file, self.size = file, size

    def _read(self, at: int, size: int = CHUNK) -> bytes:
        self.file.seek(at)
        return self.file.read(size)

    def __iter__(self) -> Iterator[tuple[int, int, str | None, dict[str, str], bytes]]:
        """Offset and length in the file, then either a problem, or header fields and block."""
        at = 0
        while at < self.size:
            try:
                at = yield from (self._member(at) if self._read(at, 2) == b"\x1f\x8b" else self._plain(at))
            except Damaged as damage:
                problem, begin = damage.args
                at = self._search(begin + 1)
                yield begin, at - begin, problem, {}, b""

    def _plain(self, at: int):
        data, needed = bytearray(), 1
        while True:
            if at + needed > self.size:
                raise Damaged("cut short", at)
            while len(data) < needed:
                data += self._read(at + len(data), max(CHUNK, needed - len(data)))
            try:
                found = parse_record(data)
            except ValueError as error:
                raise Damaged(str(error), at) from None
            if isinstance(found, tuple):
                fields, block, length = found
                yield at, length, None, fields, block
                return at + length
            needed = found

    def _member(self, start: int):
        """The records of a compressed member.  The last one waits for the member's checksum, unless it has a digest."""
        unpacker, data, needed, at, waiting, problem = zlib.decompressobj(31), bytearray(), 1, start, None, None
        while not unpacker.eof and not problem:
            chunk = self._read(at)
            at += len(chunk)
            try:
                data += unpacker.decompress(chunk)
                problem = None if chunk else "cut short"
                while len(data) >= needed:
                    found = parse_record(data)
                    if isinstance(found, int):
                        needed = found
                        continue
                    if waiting:
                        yield waiting
                    fields, block, length = found
                    waiting = (start, at - len(unpacker.unused_data) - start, None, fields, block)
                    del data[:length]
                    needed = 1
            except zlib.error:
                problem = "damaged member"
            except ValueError as error:
                problem = str(error)
        problem = problem or ("cut short" if data else None)
        if waiting and (not problem or "warc-block-digest" in waiting[3]):
            yield waiting
        if problem:
            raise Damaged(problem, start)
        return at - len(unpacker.unused_data)

    def _search(self, at: int) -> int:
        """Where the next record starts, from ``at`` on; the file's end if there is none."""
        while at < self.size:
            for found in RECORD_START.finditer(self._read(at, CHUNK + 16)):
                place = at + found.start()
                if found[0][:1] == b"W":
                    return place
                try:
                    if zlib.decompressobj(31).decompress(self._read(place, 1024), 5) == b"WARC/":
                        return place
                except zlib.error:
                    pass
            at += CHUNK
        return self.size


def _payload(fields: dict[str, str], block: bytes) -> tuple[bytes | None, int]:
    """The payload, null if the record refers to another one for it, and its full length."""
    if not fields.get("content-type", "").replace(" ", "").startswith("application/http"):
        return block, len(block)
    head, _, payload = block.partition(b"\r\n\r\n")
    if fields.get("warc-type") != "revisit":
        return payload, len(payload)
    length = re.search(rb"(?im)^content-length:\s*(\d+)", head)
    return None, int(length[1]) if length else 0


def read_archives(files: DataFrame, keep_payload: bool = True) -> DataFrame:
    """Every record of the archives in column ``path``, and every gap between them.

    Gaps have a ``problem`` and their place in the file, everything else is null.  A damaged compressed member is a gap as
    a whole, also where records in it could be read before the damage and are returned.  Records have no problem; of the others,
    ``record_type``, ``target_uri`` and ``refers_to`` are as written, ``payload_digest`` is the bare base-32 SHA-1, and
    ``payload_bytes`` the length of the full payload, also where a revisit leaves it out.  An archive is read by one task
    from start to end, holding one record at a time; an empty one gives no rows.
    """
    names = [field.split()[0] for field in SCAN_SCHEMA.split(", ")]

    def read(batches):
        for batch in batches:
            for path in batch["path"].to_pylist():
                fs, inner = _file_system(path)
                rows, size = [], 0
                with fs.open_input_file(inner) as file:
                    for offset, length, problem, fields, block in SalvageReader(file, file.size()):
                        if problem:
                            rows.append((path, offset, length, problem, *[None] * 7))
                            continue
                        payload, n_bytes = _payload(fields, block)
                        digest = fields.get("warc-payload-digest", "").rpartition(":")[2] or (None if payload is None else sha1_base32(payload))
                        rows.append((path, offset, length, None, fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-target-uri"),
                                     fields.get("warc-refers-to"), n_bytes, digest, payload if keep_payload else None))
                        size += len(block) if keep_payload else 100
                        if size > BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], schema)

    types = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(name, types[kind]) for name, kind in (field.split() for field in SCAN_SCHEMA.split(", "))])
    return files.select("path").repartition(max(1, files.count())).mapInArrow(read, SCAN_SCHEMA)
