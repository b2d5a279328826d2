"""Removal of long byte strings that occur more than once in a corpus.

Prefix-free parsing: a rolling hash picks trigger positions from the content
alone, so equal strings are parsed alike wherever they stand.  Every string of
the searched length belongs to one trigger within it.  The strings of a trigger
that begin well before it share a phrase around it, and so do those that begin
close to it; each of these two phrases takes up more than half of its strings.
The dictionary of phrases tells which
triggers can take part in a repeat at all; of these, triggers whose whole
surroundings occur again are settled at once, and only the strings at the edges
of repeats are compared one by one.  Order among different strings is never
needed to find repeats, so classes of equal strings take the place of sorted
suffixes; that keeps every step a grouping by key.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored
from .textbytes import Slab, slabs

#: Bytes that the rolling hash covers.
GRAM = 12
_U64 = np.uint64
_PLACE = _U64((1 << 30) - 1)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` neighbouring values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, _U64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n], forward[width - 1:width - 1 + n])


def _starts(slab: Slab, length: int) -> np.ndarray:
    """All positions of the slab at which a string of ``length`` bytes starts that ends within its text."""
    fits = np.maximum(np.diff(slab.offsets) - length + 1, 0)
    return np.arange(fits.sum()) + np.repeat(slab.offsets[:-1] - np.cumsum(fits) + fits, fits)


def parse(slab: Slab, length: int) -> tuple[np.ndarray, ...]:
    """Phrases of the slab's texts: text number, phrase hash, surroundings hash, first string start and their number.

    The strings of a phrase start at consecutive positions and all contain it; its surroundings are all bytes that
    they cover.
    """
    most = length - length // 4  # bytes of a string before its trigger
    slab.index(fold=False)
    starts = _starts(slab, length)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 5
    places = np.arange(len(slab.data) - GRAM + 1)
    rolled = slab.hashes(places, places + GRAM) & ~_PLACE | places.astype(_U64)  # equal hashes: the first place
    triggers = (_least(rolled, most + 1)[starts] & _PLACE).astype(np.int64)
    texts = np.searchsorted(slab.offsets, starts, "right") - 1
    early = triggers - starts > most // 2  # strings that begin well before their trigger
    cuts = np.flatnonzero(np.append(True, (np.diff(triggers) != 0) | (np.diff(texts) != 0) | (np.diff(early) != 0)))
    number = np.diff(np.append(cuts, len(starts)))
    first, at, early = starts[cuts], triggers[cuts], early[cuts]
    begin = at - np.where(early, most // 2 + 1, 0)
    end = at - np.where(early, most, most // 2) + length
    return (texts[cuts], slab.hashes(begin, end), slab.hashes(first, first + number + length - 1),
            first - slab.offsets[texts[cuts]], number)


def remove_repeats(docs: DataFrame, length: int = 200, text_column: str = "text", id_column: str = "doc_id",
                   keep_text: bool = False) -> DataFrame:
    """One row for each document: id, n_bytes, n_removed, n_spans, kept_sha256 and, with ``keep_text``, kept_bytes.

    Every byte is removed that is covered by a string of ``length`` bytes (of the text in UTF-8) which also starts
    anywhere else, in the same or another document; overlapping occurrences count, and strings are judged on the
    input.  ``n_spans`` counts the maximal removed runs.  Null and empty texts have no bytes.  Ids must be unique
    integers; rows without id are left out, as is a row's exact repeat.  A text may have up to a gigabyte.
    """
    if length < 4 * GRAM:
        raise ValueError(f"repeats of fewer than {4 * GRAM} bytes are not supported")
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL")

    def triggers(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            for slab in slabs(batch["text"]):
                texts, phrase, around, first, number = parse(slab, length)
                yield pa.record_batch([pa.array(ids[slab.first + texts]), pa.array(phrase.view(np.int64)),
                                       pa.array(around.view(np.int64)), pa.array(first << 16 | number)],
                                      names=["id", "phrase", "around", "strings"])

    found = source.mapInArrow(triggers, "id long, phrase long, around long, strings long")
    # The dictionary: phrases that occur again, and whether all their surroundings are equal.
    dictionary = found.groupBy("phrase").agg(F.count("*").alias("n"), F.min("around").alias("low"), F.max("around").alias("high")) \
        .where("n > 1").select("phrase", (F.col("low") == F.col("high")).alias("alike"))
    repeated = stored(found.join(dictionary, "phrase"), "repeated-phrases")
    mixed = repeated.where(~F.col("alike"))
    # Of each different surroundings one occurrence stands for all; only its strings are compared one by one.
    kinds = mixed.groupBy("phrase", "around").agg(F.count("*").alias("n"), F.min(F.struct("id", "strings")).alias("first"))
    marks = mixed.join(kinds, ["phrase", "around"]).select(
        "id", "strings", (F.col("n") > 1).alias("whole"), (F.struct("id", "strings") == F.col("first")).alias("compare"))
    marks = repeated.where("alike").select("id", "strings", F.lit(True).alias("whole"), F.lit(False).alias("compare")).unionByName(marks)
    lists = marks.groupBy("id").agg(
        F.collect_list(F.when(F.col("whole"), F.col("strings"))).alias("whole"),
        F.collect_list(F.when(F.col("compare"), F.col("strings"))).alias("compare"),
        F.collect_list(F.when(~F.col("whole"), F.col("strings"))).alias("open"))
    touched = stored(source.join(lists, "id"), "repeat-texts")

    def positions(packed: np.ndarray) -> np.ndarray:
        first, number = packed >> 16, packed & 0xFFFF
        return np.arange(number.sum()) + np.repeat(first - np.cumsum(number) + number, number)

    def strings(batches, column):
        for batch in batches:
            ids = batch["id"].to_numpy()
            for slab in slabs(batch["text"]):
                slab.index(fold=False)
                for i in range(len(slab)):
                    packed = batch[column][slab.first + i].values.to_numpy()
                    if len(packed):
                        at = positions(packed)
                        hashes = slab.hashes(slab.offsets[i] + at, slab.offsets[i] + at + length)
                        yield pa.record_batch([pa.array(hashes.view(np.int64)), pa.array(np.full(len(at), ids[slab.first + i])),
                                               pa.array(at)], names=["hash", "id", "at"])

    listed = lambda column: touched.where(F.size(column) > 0).select("id", "text", column).mapInArrow(
        partial(strings, column=column), "hash long, id long, at long")
    again = listed("compare").groupBy("hash").count().where("count > 1").select("hash")
    edges = listed("open").join(again, "hash", "left_semi").groupBy("id").agg(F.collect_list("at").alias("edges"))

    schema = f"{id_column} long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept_bytes binary" * keep_text

    def cut(batches):
        for batch in batches:
            out = []
            for slab in slabs(batch["text"]):
                for i in range(len(slab)):
                    row = slab.first + i
                    data = slab.data[slab.offsets[i]:slab.offsets[i + 1]]
                    change = np.zeros(len(data) + 1, np.int64)
                    if "whole" in batch.schema.names and batch["whole"][row].is_valid:
                        packed = batch["whole"][row].values.to_numpy()
                        np.add.at(change, packed >> 16, 1)
                        np.add.at(change, (packed >> 16) + (packed & 0xFFFF) + length - 1, -1)
                        if batch["edges"][row].is_valid:
                            at = batch["edges"][row].values.to_numpy()
                            np.add.at(change, at, 1)
                            np.add.at(change, at + length, -1)
                    gone = np.cumsum(change[:-1]) > 0
                    kept = data[~gone].tobytes()
                    spans = int((gone & ~np.append(False, gone[:-1])).sum())
                    out.append((len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept)[:4 + keep_text])
            columns = [pa.array(x) for x in zip(*out, strict=True)]
            if columns:
                yield pa.record_batch([batch["id"], *columns], names=[x.split()[0] for x in schema.split(", ")])

    # Texts without any repeated phrase stay as they are, and need not be shuffled.
    untouched = source.mapInArrow(cut, schema).join(touched.select(F.col("id").alias(id_column)), id_column, "left_anti")
    return touched.join(edges, "id", "left").select("id", "text", "whole", "edges").mapInArrow(cut, schema).unionByName(untouched)
