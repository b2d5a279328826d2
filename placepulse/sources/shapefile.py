"""Zipped shapefile boundary archives (one archive per state) read into block rows.

Census boundaries are published as one zip per state holding a shapefile:
``.shp`` (polygons), ``.dbf`` (attributes) and helper files.  Archives are
read with Spark's ``binaryFile`` source and decoded by ``mapInPandas``: one
archive is one row, so parallelism is one archive per task, the unit in
which the data is published.  Decoding follows the published ESRI shapefile
layout (big-endian record headers, little-endian shape content) and the
dBase III table layout.  An archive is read twice as a stream: first to check
all of it, then to decode its records in batches of bounded size, so memory
does not grow with the number of blocks in a state.

Shapefiles store outer rings clockwise and holes counter-clockwise; rings
are reversed on reading so that, as in the rest of the library, the outer
ring runs counter-clockwise and each ring is closed.  Polygon, PolygonZ and
PolygonM records are accepted (their x / y part has the same layout).

An archive that cannot be decoded (not a zip, no .shp/.dbf pair, a bad
header, record counts that disagree) yields one row with its error message
and no block rows; it never fails the job.
"""

from __future__ import annotations

import io
import struct
import zipfile
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SHP_FILE_CODE = 9994
POLYGON_TYPES = (5, 15, 25)   # Polygon, PolygonZ, PolygonM
NULL_SHAPE = 0
BATCH_BYTES = 4 << 20         # shape content decoded at once

# Attribute columns of a census block boundary file (2020 names), read as text.
BLOCK_FIELDS = ["GEOID20", "STATEFP20", "COUNTYFP20", "TRACTCE20", "BLOCKCE20",
                "ALAND20", "AWATER20", "INTPTLAT20", "INTPTLON20"]

_RING = T.ArrayType(T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())]))


class ArchiveError(Exception):
    pass


def _shape_records(file):
    """Checked record contents of a .shp stream."""
    head, off = file.read(100), 100
    if len(head) < 100 or struct.unpack_from(">i", head, 0)[0] != SHP_FILE_CODE:
        raise ArchiveError("not a shapefile (.shp header)")
    while len(head := file.read(8)) == 8:
        size = 2 * struct.unpack(">ii", head)[1]
        body = file.read(size) if size >= 4 else b""
        if size < 4 or len(body) < size:
            raise ArchiveError(f"truncated record at byte {off}")
        stype = struct.unpack_from("<i", body, 0)[0]
        if stype in POLYGON_TYPES:
            nparts, npoints = struct.unpack_from("<ii", body, 36)
            if nparts < 1 or npoints < 0 or 44 + 4 * nparts + 16 * npoints > size:
                raise ArchiveError(f"bad polygon record at byte {off}")
        elif stype != NULL_SHAPE:
            raise ArchiveError(f"shape type {stype} is not a polygon")
        yield body
        off += 8 + size


def _polygon(body: bytes) -> list | None:
    """List of (xs, ys) rings of a record, or None for a null shape."""
    if struct.unpack_from("<i", body, 0)[0] == NULL_SHAPE:
        return None
    nparts, npoints = struct.unpack_from("<ii", body, 36)
    starts = np.frombuffer(body, "<i4", nparts, 44).astype(np.int64)
    pts = np.frombuffer(body, "<f8", 2 * npoints, 44 + 4 * nparts)
    bounds = np.append(starts, npoints)
    rings = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        ring = pts[2 * a:2 * b]
        rings.append((ring[0::2][::-1].tolist(), ring[1::2][::-1].tolist()))
    return rings


def read_shp(buf: bytes) -> list:
    """Polygons of a .shp file: per record a list of (xs, ys) rings, or None for a null shape."""
    return [_polygon(body) for body in _shape_records(io.BytesIO(buf))]


class _Table:
    """Records of a dBase III stream, read piece by piece."""

    def __init__(self, file):
        head = file.read(32)
        if len(head) < 32:
            raise ArchiveError("truncated .dbf header")
        self.file = file
        self.count, hlen, rlen = struct.unpack_from("<IHH", head, 4)
        head += file.read(max(0, hlen - 32))
        layout, off, width = [("_flag", "S1")], 32, 1
        while off < hlen - 1 and head[off] != 0x0D:
            name = head[off:off + 11].split(b"\0")[0].decode("ascii", "replace")
            flen = head[off + 16]
            layout.append((name, f"S{flen}"))
            width += flen
            off += 32
        if width != rlen:
            raise ArchiveError("inconsistent .dbf layout")
        self.layout = np.dtype(layout)

    def check(self) -> None:
        """Read to the end, which also verifies the checksum of an archive member."""
        size = 0
        while piece := self.file.read(1 << 20):
            size += len(piece)
        if size < self.count * self.layout.itemsize:
            raise ArchiveError("inconsistent .dbf layout")

    def take(self, n: int, fields) -> pd.DataFrame:
        """Text columns of the next ``n`` records."""
        buf = self.file.read(n * self.layout.itemsize)
        if len(buf) < n * self.layout.itemsize:
            raise ArchiveError("inconsistent .dbf layout")
        rec = np.frombuffer(buf, self.layout, n)
        cols = {"_deleted": rec["_flag"] == b"*"}
        for f in fields:
            if f in self.layout.names:
                cols[f] = np.char.strip(np.char.decode(rec[f], "utf-8", "replace")).astype(object)
            else:
                cols[f] = np.full(n, None, dtype=object)
        return pd.DataFrame(cols)


def read_dbf(buf: bytes, fields) -> pd.DataFrame:
    """Text columns ``fields`` of a dBase III table (deleted records kept, marked in ``_deleted``)."""
    table = _Table(io.BytesIO(buf))
    return table.take(table.count, fields)


#: What reading a damaged, cut, encrypted or unsupported archive member may raise.
DAMAGED = (zipfile.BadZipFile, zlib.error, struct.error, OSError, EOFError, ValueError, IndexError, KeyError,
           NotImplementedError, RuntimeError)


def read_batches(content: bytes, fields):
    """Block rows of every .shp/.dbf pair in one zip archive, in frames of bounded size; all is checked before the first."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        members = {n.lower(): n for n in zf.namelist()}
    except (zipfile.BadZipFile, OSError, ValueError) as exc:
        raise ArchiveError(f"not a readable zip: {exc}")
    stems = sorted(n[:-4] for n in members if n.endswith(".shp") and n[:-4] + ".dbf" in members)
    if not stems:
        raise ArchiveError("no .shp/.dbf pair in archive")
    for stem in stems:
        try:
            with zf.open(members[stem + ".shp"]) as shp, zf.open(members[stem + ".dbf"]) as dbf:
                shapes = sum(1 for _ in _shape_records(shp))
                table = _Table(dbf)
                table.check()
        except DAMAGED as exc:
            raise ArchiveError(f"{stem}: {exc}")
        if shapes != table.count:
            raise ArchiveError(f"{stem}: {shapes} shapes but {table.count} attribute rows")
    for stem in stems:
        with zf.open(members[stem + ".shp"]) as shp, zf.open(members[stem + ".dbf"]) as dbf:
            table, bodies, size = _Table(dbf), [], 0
            for body in _shape_records(shp):
                bodies.append(body)
                size += len(body)
                if size >= BATCH_BYTES:
                    yield _rows(bodies, table, fields)
                    bodies, size = [], 0
            yield _rows(bodies, table, fields)  # an archive may have no records


def _rows(bodies: list[bytes], table: _Table, fields) -> pd.DataFrame:
    attrs = table.take(len(bodies), fields)
    rings = [None if s is None else [[{"x": x, "y": y} for x, y in zip(xs, ys)] for xs, ys in s] for s in map(_polygon, bodies)]
    attrs["rings"] = pd.Series(rings, index=attrs.index, dtype=object)
    return attrs[~attrs["_deleted"]].drop(columns="_deleted")


def read_archive(content: bytes, fields) -> pd.DataFrame:
    """All block rows of one zip archive."""
    return pd.concat(read_batches(content, fields), ignore_index=True)


def _schema(fields) -> T.StructType:
    return T.StructType([T.StructField("archive", T.StringType())]
                        + [T.StructField(f, T.StringType()) for f in fields]
                        + [T.StructField("rings", T.ArrayType(_RING)), T.StructField("error", T.StringType())])


def decode_archives(archives: DataFrame, fields=BLOCK_FIELDS) -> DataFrame:
    """(path, content) rows of zip archives -> block rows plus one error row per broken archive."""
    fields = list(fields)
    schema = _schema(fields)

    def run(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                try:
                    for rows in read_batches(bytes(content), fields):
                        yield rows.assign(archive=path, error=None)[schema.fieldNames()]
                except ArchiveError as exc:
                    rows = pd.DataFrame([{"archive": path, **{f: None for f in fields}, "rings": None,
                                          "error": str(exc)}])
                    yield rows[schema.fieldNames()]

    return archives.select("path", "content").mapInPandas(run, schema)


def read_boundary_archives(spark: SparkSession, path: str, fields=BLOCK_FIELDS,
                           pattern: str = "*.zip") -> DataFrame:
    """Decode every zip archive under ``path`` (see :func:`decode_archives`)."""
    archives = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
                .option("recursiveFileLookup", "true").load(path))
    return decode_archives(archives, fields)


def archive_report(decoded: DataFrame) -> DataFrame:
    """Per archive: block rows read and the error, if any."""
    return decoded.groupBy("archive").agg(
        F.count(F.when(F.col("error").isNull(), F.lit(1))).alias("blocks"),
        F.max("error").alias("error"))
