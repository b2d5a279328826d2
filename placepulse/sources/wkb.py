"""Block geometry stored as well-known binary (WKB).

Boundary files and spatial databases hand polygons over as WKB: a byte-order
flag, a geometry type, then counts and IEEE doubles.  Spark SQL has no
function that reads coordinates out of WKB, so decoding runs in an
Arrow-batched pandas UDF (one numpy read per ring, no per-vertex parsing) and
the x / y arrays are zipped into ring structs back in the JVM.

Polygon (type 3) and MultiPolygon (type 6) are accepted in either byte
order; the rings of a MultiPolygon are returned one polygon after another.
Anything else (other types, truncated or trailing bytes, rings that are not
closed or have fewer than four vertices, non-finite coordinates) decodes to
NULL rings and is counted by :func:`count_undecoded`, never raised.
"""

from __future__ import annotations

import struct

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

POLYGON, MULTIPOLYGON = 3, 6

_COORDS = T.StructType([
    T.StructField("xs", T.ArrayType(T.ArrayType(T.DoubleType()))),
    T.StructField("ys", T.ArrayType(T.ArrayType(T.DoubleType()))),
])


class _Invalid(Exception):
    pass


def _header(buf: bytes, off: int):
    if off + 5 > len(buf):
        raise _Invalid
    order = buf[off]
    if order not in (0, 1):
        raise _Invalid
    end = "<" if order == 1 else ">"
    (gtype,) = struct.unpack_from(end + "I", buf, off + 1)
    return end, gtype, off + 5


def _count(buf: bytes, off: int, end: str):
    if off + 4 > len(buf):
        raise _Invalid
    return struct.unpack_from(end + "I", buf, off)[0], off + 4


def _polygon(buf: bytes, off: int, end: str, xs: list, ys: list) -> int:
    nrings, off = _count(buf, off, end)
    if nrings == 0:
        raise _Invalid
    for _ in range(nrings):
        npts, off = _count(buf, off, end)
        if npts < 4 or off + 16 * npts > len(buf):
            raise _Invalid
        pts = np.frombuffer(buf, dtype=np.dtype(end + "f8"), count=2 * npts, offset=off).astype(np.float64)
        off += 16 * npts
        if not np.isfinite(pts).all() or pts[0] != pts[-2] or pts[1] != pts[-1]:
            raise _Invalid
        xs.append(pts[0::2].tolist())
        ys.append(pts[1::2].tolist())
    return off


def decode_polygon(buf) -> tuple[list, list] | None:
    """(x arrays, y arrays) per ring of one WKB Polygon / MultiPolygon, or None when not valid."""
    if buf is None:
        return None
    buf = bytes(buf)
    xs: list = []
    ys: list = []
    try:
        end, gtype, off = _header(buf, 0)
        if gtype == POLYGON:
            off = _polygon(buf, off, end, xs, ys)
        elif gtype == MULTIPOLYGON:
            nparts, off = _count(buf, off, end)
            if nparts == 0:
                raise _Invalid
            for _ in range(nparts):
                pend, ptype, off = _header(buf, off)
                if ptype != POLYGON:
                    raise _Invalid
                off = _polygon(buf, off, pend, xs, ys)
        else:
            raise _Invalid
        if off != len(buf):
            raise _Invalid
    except (_Invalid, struct.error, ValueError):
        return None
    return xs, ys


@F.pandas_udf(_COORDS)
def _wkb_coords(values: pd.Series) -> pd.DataFrame:
    xs, ys = [], []
    for v in values:
        dec = decode_polygon(v)
        xs.append(None if dec is None else dec[0])
        ys.append(None if dec is None else dec[1])
    return pd.DataFrame({"xs": xs, "ys": ys})


def _zip_rings(coords: Column) -> Column:
    """x / y arrays per ring zipped into ARRAY<ARRAY<STRUCT<x, y>>> (NULL stays NULL)."""
    return F.transform(
        coords["xs"],
        lambda xr, i: F.zip_with(xr, F.element_at(coords["ys"], i + 1),
                                 lambda x, y: F.struct(x.alias("x"), y.alias("y"))))


def decode_blocks(df: DataFrame, wkb_col: str = "geometry", out: str = "rings") -> DataFrame:
    """Replace a WKB column by decoded rings; other columns are kept as they are.

    The UDF result is materialised in its own column first so the zip reads
    it twice without running the decoder twice.
    """
    keep = [c for c in df.columns if c != wkb_col]
    coords = df.select(*keep, _wkb_coords(F.col(wkb_col)).alias("_coords"))
    return coords.select(*keep, _zip_rings(F.col("_coords")).alias(out))


def count_undecoded(decoded: DataFrame, out: str = "rings") -> int:
    """Rows whose geometry could not be decoded (NULL rings)."""
    return decoded.where(F.col(out).isNull()).count()
