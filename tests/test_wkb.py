"""Decoding of well-known-binary polygons into ring arrays."""

import struct

import pytest

from placepulse.sources.wkb import count_undecoded, decode_blocks, decode_polygon

SQUARE = [(0.0, 0.0), (2.0, 0.0), (2.0, 2.0), (0.0, 2.0), (0.0, 0.0)]
HOLE = [(0.5, 0.5), (0.5, 1.0), (1.0, 1.0), (0.5, 0.5)]


def ring_bytes(ring, end="<"):
    return struct.pack(end + "I", len(ring)) + b"".join(struct.pack(end + "dd", x, y) for x, y in ring)


def polygon(rings, end="<"):
    order = 1 if end == "<" else 0
    return bytes([order]) + struct.pack(end + "II", 3, len(rings)) + b"".join(ring_bytes(r, end) for r in rings)


def multipolygon(polys, end="<"):
    order = 1 if end == "<" else 0
    return bytes([order]) + struct.pack(end + "II", 6, len(polys)) + b"".join(polygon(p, end) for p in polys)


def as_rings(dec):
    xs, ys = dec
    return [list(zip(x, y)) for x, y in zip(xs, ys)]


def test_little_and_big_endian_polygons():
    for end in ("<", ">"):
        assert as_rings(decode_polygon(polygon([SQUARE, HOLE], end))) == [SQUARE, HOLE]


def test_multipolygon_rings_in_order():
    far = [(x + 10, y) for x, y in SQUARE]
    assert as_rings(decode_polygon(multipolygon([[SQUARE, HOLE], [far]]))) == [SQUARE, HOLE, far]


@pytest.mark.parametrize("value", [
    b"",
    b"\x02" + b"\x00" * 8,                                   # unknown byte order
    bytes([1]) + struct.pack("<I", 1) + struct.pack("<dd", 1.0, 2.0),   # a point
    polygon([SQUARE])[:-8],                                  # truncated
    polygon([SQUARE]) + b"\x00",                             # trailing byte
    polygon([SQUARE[:-1]]),                                  # ring not closed
    polygon([[(0.0, 0.0), (1.0, 1.0), (0.0, 0.0)]]),         # too few vertices
    polygon([]),                                             # no ring
    polygon([[(0.0, 0.0), (float("nan"), 1.0), (1.0, 1.0), (0.0, 0.0)]]),
])
def test_invalid_values_give_none(value):
    assert decode_polygon(value) is None


def test_decode_column_keeps_rows_and_counts_failures(spark):
    rows = [("a", polygon([SQUARE, HOLE])), ("b", b"junk"), ("c", None), ("d", multipolygon([[SQUARE]]))]
    df = spark.createDataFrame(rows, "GEOID20 string, geometry binary")
    out = decode_blocks(df, "geometry", "rings")
    got = {r.GEOID20: r.rings for r in out.collect()}
    assert [(p.x, p.y) for p in got["a"][0]] == SQUARE
    assert [(p.x, p.y) for p in got["a"][1]] == HOLE
    assert got["b"] is None and got["c"] is None
    assert [(p.x, p.y) for p in got["d"][0]] == SQUARE
    assert count_undecoded(out) == 2
