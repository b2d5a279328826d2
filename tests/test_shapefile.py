"""Reading zipped shapefile boundary archives into block rows."""

import io
import struct
import zipfile

import pytest
from pyspark.sql import functions as F

from placepulse.sources.shapefile import ArchiveError, decode_archives, read_archive, read_batches, read_dbf, read_shp

# Outer ring clockwise and hole counter-clockwise, as shapefiles store them.
OUTER_CW = [(0.0, 0.0), (0.0, 2.0), (2.0, 2.0), (2.0, 0.0), (0.0, 0.0)]
HOLE_CCW = [(0.5, 0.5), (1.0, 0.5), (1.0, 1.0), (0.5, 0.5)]


def shp_record(num, rings, shape_type=5):
    pts = [p for r in rings for p in r]
    starts, n = [], 0
    for r in rings:
        starts.append(n)
        n += len(r)
    xs, ys = [p[0] for p in pts], [p[1] for p in pts]
    body = struct.pack("<i4d2i", shape_type, min(xs), min(ys), max(xs), max(ys), len(rings), len(pts))
    body += struct.pack(f"<{len(starts)}i", *starts) + b"".join(struct.pack("<2d", *p) for p in pts)
    if shape_type == 15:  # PolygonZ: z range and values after the points
        body += struct.pack("<2d", 0.0, 0.0) + b"\0" * 8 * len(pts)
    return struct.pack(">2i", num, len(body) // 2) + body


def null_record(num):
    return struct.pack(">2i", num, 2) + struct.pack("<i", 0)


def shp_file(records):
    body = b"".join(records)
    head = struct.pack(">7i", 9994, 0, 0, 0, 0, 0, (100 + len(body)) // 2) + struct.pack("<2i8d", 1000, 5, *[0.0] * 8)
    return head + body


def dbf_file(rows, fields=(("GEOID20", 15), ("ALAND20", 14)), deleted=()):
    rlen = 1 + sum(w for _, w in fields)
    head = struct.pack("<B3BIHH20x", 3, 124, 1, 1, len(rows), 32 + 32 * len(fields) + 1, rlen)
    desc = b"".join(struct.pack("<11sc4xBB14x", n.encode(), b"C", w, 0) for n, w in fields)
    recs = b"".join((b"*" if i in deleted else b" ") + "".join(str(v).ljust(w) for v, (_, w) in zip(row, fields)).encode()
                    for i, row in enumerate(rows))
    return head + desc + b"\r" + recs + b"\x1a"


def zipped(files):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in files.items():
            zf.writestr(name, data)
    return buf.getvalue()


def test_rings_are_reversed_to_counter_clockwise_outer():
    shapes = read_shp(shp_file([shp_record(1, [OUTER_CW, HOLE_CCW])]))
    (outer_x, outer_y), (hole_x, hole_y) = shapes[0]
    assert list(zip(outer_x, outer_y)) == OUTER_CW[::-1]
    assert list(zip(hole_x, hole_y)) == HOLE_CCW[::-1]


def test_polygon_z_and_null_shapes():
    shapes = read_shp(shp_file([shp_record(1, [OUTER_CW], 15), null_record(2)]))
    assert len(shapes) == 2 and shapes[1] is None
    assert list(zip(*shapes[0][0])) == OUTER_CW[::-1]


def test_dbf_text_columns_and_deleted_records():
    df = read_dbf(dbf_file([("010010001001000", "123"), ("010010001001001", "7")], deleted={1}),
                  ["GEOID20", "ALAND20", "MISSING"])
    assert list(df["GEOID20"]) == ["010010001001000", "010010001001001"]
    assert list(df["_deleted"]) == [False, True]
    assert df["MISSING"].isna().all()


def test_archive_keeps_live_records():
    data = zipped({"b.shp": shp_file([shp_record(1, [OUTER_CW]), shp_record(2, [OUTER_CW])]),
                   "b.dbf": dbf_file([("A", "1"), ("B", "2")], deleted={0})})
    rows = read_archive(data, ["GEOID20", "ALAND20"])
    assert list(rows["GEOID20"]) == ["B"]


def test_archives_are_decoded_in_bounded_batches_after_a_full_check(monkeypatch):
    monkeypatch.setattr("placepulse.sources.shapefile.BATCH_BYTES", 1000)
    records = [shp_record(i + 1, [OUTER_CW, HOLE_CCW]) for i in range(100)]
    table = dbf_file([(f"B{i}", i) for i in range(100)], deleted={7})
    frames = list(read_batches(zipped({"b.shp": shp_file(records), "b.dbf": table}), ["GEOID20"]))
    assert max(map(len, frames)) < 10
    assert [g for f in frames for g in f["GEOID20"]] == [f"B{i}" for i in range(100) if i != 7]
    cut = zipped({"b.shp": shp_file(records)[:-9], "b.dbf": table})  # made-up damage at the very end
    with pytest.raises(ArchiveError):
        next(read_batches(cut, ["GEOID20"]))


@pytest.mark.parametrize("data", [
    b"PK\x03\x04 made-up broken bytes",
    zipped({"readme.txt": "no shapes"}),
    zipped({"b.shp": shp_file([shp_record(1, [OUTER_CW])]), "b.dbf": dbf_file([("A", "1"), ("B", "2")])}),
    zipped({"b.shp": b"\x00" * 120, "b.dbf": dbf_file([("A", "1")])}),
])
def test_broken_archives_raise_archive_error(data):
    with pytest.raises(ArchiveError):
        read_archive(data, ["GEOID20"])


def test_decode_reports_broken_archives_without_failing(spark):
    good = zipped({"s.shp": shp_file([shp_record(1, [OUTER_CW, HOLE_CCW])]), "s.dbf": dbf_file([("A", "5")])})
    rows = [("good.zip", bytearray(good)), ("bad.zip", bytearray(b"made-up broken bytes"))]
    out = decode_archives(spark.createDataFrame(rows, "path string, content binary"), ["GEOID20", "ALAND20"])
    got = {r.archive: r for r in out.collect()}
    assert got["good.zip"].error is None and got["good.zip"].GEOID20 == "A"
    assert [(p.x, p.y) for p in got["good.zip"].rings[0]] == OUTER_CW[::-1]
    assert got["bad.zip"].error and got["bad.zip"].rings is None
    assert out.where(F.col("error").isNull()).count() == 1
