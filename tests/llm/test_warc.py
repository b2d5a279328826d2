"""Archives are written and read back, whole, damaged and uncompressed."""

import base64
import gzip
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from placepulse.llm.warc import SalvageReader, page_record, read_archives, record_id, record_number, with_revisits, write_archives

# Made-up pages: nulls, empty and repeated payloads, odd addresses, text that looks like a record.
PAGES = [(1, "http://a.example/x y\r\nz", "<html>one</html>"), (2, None, None), (3, "http://b.example/ü", "<html>one</html>"), (4, "u", ""),
         (5, "v", "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"), (6, "w", "é漢" * 1000), (7, "w", "<html>one</html>"), (7, "w", "<html>one</html>"),
         (-8, "x", "é漢" * 1000), (None, "y", "<html>one</html>"), (2**62, "z", "last")]


def sha1(payload):
    return base64.b32encode(hashlib.sha1((payload or "").encode()).digest()).decode()


@pytest.fixture
def pages(spark):
    return spark.createDataFrame(PAGES, "id long, uri string, payload string").repartition(2)


@pytest.mark.parametrize("min_bytes", [0, 1, 100])
def test_pages_come_back(spark, pages, tmp_path, min_bytes):
    files = write_archives(with_revisits(pages, min_bytes), str(tmp_path), file_bytes=500)
    assert files.count() > 2 and files.agg(F.sum("records")).first()[0] == len(PAGES)
    back = read_archives(files)
    assert back.where("problem IS NOT NULL").count() == 0
    rows = back.select(record_number(F.col("record_id")), "payload_bytes", "payload_digest", "record_type", record_number(F.col("refers_to"))).collect()
    expected = []
    for number, _, payload in PAGES:
        size = len((payload or "").encode())
        same = max(n for n, _, p in PAGES if n is not None and (p or "") == (payload or ""))
        refers = same if number is not None and number < same and size >= min_bytes else None
        expected.append((number, size, sha1(payload), "revisit" if refers else "response", refers))
    order = lambda r: [(x is None, x or 0) for x in (r[0], r[4])]
    assert sorted(map(tuple, rows), key=order) == sorted(expected, key=order)
    assert {bytes(r.payload).decode() for r in back.where("record_type = 'response'").collect()} == {p or "" for *_, p in PAGES}


def test_record_ids_keep_every_number(spark):
    numbers = [0, 1, -1, 2**63 - 1, -2**63, None]
    rows = spark.createDataFrame([(n,) for n in numbers], "n long").select(record_number(record_id(F.col("n")))).collect()
    assert [r[0] for r in rows] == numbers


def test_no_pages(spark, pages, tmp_path):
    files = write_archives(with_revisits(pages.where("false")), str(tmp_path))
    assert read_archives(files).count() == 0


def salvaged(tmp_path, data):
    path = tmp_path / "a.warc"
    path.write_bytes(data)
    with open(path, "rb") as file:
        return list(SalvageReader(file, len(data)))


def records(n=20):
    rng = random.Random(1)
    return [page_record(f"<urn:{i}>", f"u{i}", rng.randbytes(rng.randrange(3000)), None, "2020-01-01T00:00:00Z") for i in range(n)]


@pytest.mark.parametrize("compressed", [True, False])
def test_damage_costs_only_the_records_it_hits(tmp_path, compressed):
    good = [r if compressed else gzip.decompress(r) for r in records()]
    names = [f"<urn:{i}>" for i in range(len(good))]
    rng = random.Random(2)
    for kind in range(60):
        parts, hit = list(good), rng.randrange(len(good))
        at = rng.randrange(len(parts[hit]))
        if kind % 3 == 0:  # a changed byte
            parts[hit] = parts[hit][:at] + bytes([parts[hit][at] ^ 0x55]) + parts[hit][at + 1:]
        elif kind % 3 == 1:  # a missing end
            parts[hit] = parts[hit][:at]
        else:  # foreign bytes between two records
            parts[hit] += b"\n" + rng.randbytes(at)
        found = salvaged(tmp_path, b"".join(parts))
        back = [f["warc-record-id"] for *_, problem, f, _ in found if not problem]
        lost = set(names) - {n for n in back}
        assert lost <= {names[hit]} and len(back) == len(set(back)), (kind, hit, at)
        reported = any(problem for *_, problem, _, _ in found)
        assert reported or (kind % 3 < 2 and (len(back) == len(parts) or not at)), (kind, hit, at)
        # Every byte belongs to a record or to a gap.
        covered, end = sorted((o, o + n) for o, n, *_ in found), 0
        for begin, until in covered:
            assert begin <= end
            end = max(end, until)
        assert end == sum(map(len, parts))


def test_records_of_one_member_and_foreign_files(tmp_path):
    plain = b"".join(gzip.decompress(r) for r in records())
    assert len([1 for *_, problem, _, _ in salvaged(tmp_path, gzip.compress(plain)) if not problem]) == 20
    assert salvaged(tmp_path, b"") == []
    assert [(o, n) for o, n, *_ in salvaged(tmp_path, b"<html>no archive</html>")] == [(0, 23)]
    endless = b"WARC/1.1\r\nContent-Length: 99999999999999\r\n\r\n" + plain
    found = salvaged(tmp_path, endless)
    assert [problem for *_, problem, _, _ in found][0] == "cut short" and len(found) == 21
