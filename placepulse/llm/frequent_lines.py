"""Removal of lines that many documents share (menus, licence lines, boilerplate).

Lines are exploded, normalised and hashed; the distinct documents of each hash
are counted, and the lines whose hash reaches the threshold are dropped from
every document.  Only hashes and positions are shuffled for the counts; the
texts are shuffled once, when the documents meet the positions to drop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import others

BLANKS = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without blanks at its ends and with A-Z in lower case (other letters stay as they are)."""
    line = F.btrim(line, F.lit(BLANKS))
    ascii_only = F.length(line) == F.octet_length(line)
    return F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, _UPPER, _LOWER))


def _hashed(key: Column) -> list[Column]:
    """Two 64-bit hashes; together they tell any number of lines apart."""
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")]


def drop_frequent_lines(docs: DataFrame, min_docs: int = 10, min_length: int = 1,
                        id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with shared lines removed from the text, and the columns ``n_lines`` and ``n_dropped``.

    A line goes, wherever it stands, if its key has at least ``min_length`` characters and occurs in at least
    ``min_docs`` documents; the others are joined again in their order.  A null text counts as one empty line and
    becomes an empty text, as does a text that loses all lines.  Each row counts as a document, so repeated rows
    count as often as they stand there, and null ids do no harm.  Other columns pass unchanged,
    but for those named as the new ones, which are replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    row = [F.col(id_column).alias("_id"), F.xxhash64(text).alias("_hash")]
    lines = F.split(text, "\n", -1)
    keyed = docs.select(*row, F.transform(lines, line_key).alias("keys"))
    frequent = keyed.select(F.explode(F.array_distinct("keys")).alias("key")) \
        .where(F.length("key") >= min_length).select(*_hashed(F.col("key"))) \
        .groupBy("h1", "h2").count().where(F.col("count") >= min_docs).select("h1", "h2")
    drop = keyed.select("_id", "_hash", F.posexplode("keys").alias("at", "key")) \
        .where(F.length("key") >= min_length).select("_id", "_hash", "at", *_hashed(F.col("key"))) \
        .join(frequent, ["h1", "h2"], "left_semi") \
        .groupBy("_id", "_hash").agg(F.collect_set("at").alias("_drop"))
    # The lines are split below the join, so that they are not split again for each position.
    names = others(docs, "n_lines", "n_dropped")
    whole = docs.select(F.struct(*(c for c in names if c != text_column)).alias("_rest"), *(c.alias(f"{n}_d") for c, n in zip(row, ("_id", "_hash"), strict=True)),
                        lines.alias("_lines"))
    joined = whole.join(drop, F.col("_id_d").eqNullSafe(F.col("_id")) & (F.col("_hash_d") == F.col("_hash")), "left")
    places = F.sequence(F.lit(0), F.size("_lines") - 1)
    kept = F.when(F.col("_drop").isNull(), F.array_join("_lines", "\n")).otherwise(
        F.array_join(F.transform(F.array_except(places, "_drop"), lambda i: F.col("_lines")[i]), "\n"))
    columns = [kept.alias(c) if c == text_column else F.col("_rest")[c].alias(c) for c in names]
    return joined.select(*columns, F.size("_lines").cast("long").alias("n_lines"),
                         F.coalesce(F.size("_drop"), F.lit(0)).cast("long").alias("n_dropped"))
