"""How far the sources of a language differ in the words they use.

Each source has a share of every common term, and two sources differ by the
squared distance of their shares over their sum, added up over all terms.  Most
terms are missing from most sources, so the sum starts as if all terms were
missing everywhere, and is corrected where they are not: once for each source
that has a term, and once for each two sources that both have it.

The corrections for two sources come from a frequent-pattern tree.  Each term is
a path of its sources and their shares, in a fixed order of sources.  Terms with
equal beginnings share that part of their path, and a node stands for all terms
that pass it.  So each node meets each of its ancestors once, however many terms
they have in common.

All shares are whole billionths, and all sums are exact.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import stored

#: Letters A-Z in lower case and all bytes of other alphabets; everything else ends a term.
TERM = re.compile(rb"[a-z\x80-\xff]+")
NO_TERM = re.compile(rb"[^a-z\x80-\xff]")
#: Bytes of a text that are looked at together.
PART = 1 << 20
#: Different terms that a task counts before it hands them on.
COUNTED = 300_000
#: Nodes of a tree before its sums are handed on and the next one is begun.
NODES = 1_000_000


def _terms(text: str | None):
    """The terms of a text, in lists for parts of bounded size."""
    data, at = (text or "").encode().lower(), 0
    while at < len(data):
        cut = NO_TERM.search(data, at + PART) if len(data) - at > PART else None
        yield TERM.findall(data, at, cut.start() if cut else len(data))
        at = cut.start() if cut else len(data)


def count_terms(docs: DataFrame) -> DataFrame:
    """``n``, how often each term stands in the texts of a ``lang`` and ``source``, and ``docs``, in how many of them."""
    names = ["lang", "source", "term", "n", "docs"]

    def count(batches):
        counts, documents = {}, {}

        def counted():
            for key, terms in counts.items():
                columns = [[key[0]] * len(terms), [key[1]] * len(terms), [t.decode() for t in terms], [*terms.values()],
                           [*map(documents[key].__getitem__, terms)]]
                yield pa.record_batch([pa.array(c, pa.string() if i < 3 else pa.int64()) for i, c in enumerate(columns)], names=names)
            counts.clear()
            documents.clear()

        for batch in batches:
            for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text")), strict=True):
                n, d = counts.setdefault((lang, source), Counter()), documents.setdefault((lang, source), Counter())
                seen = set()
                for terms in _terms(text):
                    n.update(terms)
                    seen.update(terms)
                d.update(seen)
            if sum(map(len, counts.values())) > COUNTED:
                yield from counted()
        yield from counted()

    counts = docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(10^9 * (count + 2) / (total + 2 * terms)); null without terms.

    Three digits are found at a time, as the product doesn't fit in 64 bits for very large counts.
    """
    size = F.nullif(total + 2 * terms, F.lit(0))
    rest, found = count + 2, F.lit(1).cast("long")
    for place in (1_000_000, 1_000, 1):
        found += F.call_function("div", rest * 1000, size) * place
        rest = rest * 1000 % size
    return found


def distance(p: Column, q: Column) -> Column:
    """floor((p - q)^2 / (p + q))"""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _distances(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


class PatternTree:
    """Terms as paths of (source, share, share of a missing term), with how many terms pass each node."""

    def __init__(self):
        self.nodes: dict[tuple[int, int, int], int] = {}
        self.weights: list[int] = []

    def insert(self, path: list[tuple[int, int]], terms: int) -> None:
        at = -1
        for source, p in path:
            number = self.nodes.setdefault((at, source, p), len(self.weights))
            if number == len(self.weights):
                self.weights.append(0)
            self.weights[number] += terms
            at = number

    def corrections(self, missing: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of sources as rows (ancestor's, node's), and what their distance changes where both have a term.

        ``missing`` holds each source's share of a term it doesn't have.
        """
        parent, source, p = np.array([*self.nodes], np.int64).reshape(-1, 3).T
        weight = np.array(self.weights, np.int64)
        pairs, sums = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        node, above = np.arange(len(parent)), parent
        while len(node):
            node, above = node[above >= 0], above[above >= 0]
            a, b = source[above], source[node]
            change = (_distances(p[above], p[node]) - _distances(p[above], missing[b]) - _distances(missing[a], p[node])
                      + _distances(missing[a], missing[b])) * weight[node]
            found, inverse = np.unique(a * len(missing) + b, return_inverse=True)
            total = np.zeros(len(found), np.int64)
            np.add.at(total, inverse, change)
            pairs.append(found)
            sums.append(total)
            above = parent[above]
        found, inverse = np.unique(np.concatenate(pairs), return_inverse=True)
        total = np.zeros(len(found), np.int64)
        np.add.at(total, inverse, np.concatenate(sums))
        return np.stack((found // len(missing), found % len(missing))), total


def pair_corrections(rows: DataFrame, missing: DataFrame) -> DataFrame:
    """What the distance of sources ``a`` and ``b`` of a ``lang`` changes by terms that both have (``value``).

    ``rows``: ``lang``, ``path`` (array of ``at``, the source's number, and ``p``) and ``terms``, the number of such terms.
    ``missing``: each source's share of missing terms, as an array for each ``lang``.
    """
    shared = rows.sparkSession.sparkContext.broadcast({r.lang: np.array(r.missing, np.int64) for r in missing.toLocalIterator()})

    def run(batches):
        tree, current = PatternTree(), None

        def summed():
            if tree.weights:
                (a, b), value = tree.corrections(shared.value[current])
                yield pa.record_batch([pa.array([current] * len(a), pa.string()), pa.array(a), pa.array(b), pa.array(value)],
                                      names=["lang", "a", "b", "value"])

        for batch in batches:
            paths = batch["path"]
            ends = np.append(0, np.cumsum(paths.value_lengths().to_numpy()))
            steps = [*zip(*(paths.flatten().field(f).to_pylist() for f in ("at", "p")), strict=True)]
            for i, (lang, terms) in enumerate(zip(batch["lang"].to_pylist(), batch["terms"].to_pylist(), strict=True)):
                if lang != current or len(tree.weights) > NODES:
                    yield from summed()
                    tree, current = PatternTree(), lang
                tree.insert(steps[ends[i]:ends[i + 1]], terms)
        yield from summed()

    return rows.mapInArrow(run, "lang string, a long, b long, value long")


def source_divergence(docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """How far each source of a language is from the others, and which terms it uses more than its language.

    ``docs`` has the columns ``text``, ``lang`` and ``source``, whose nulls count as empty texts; others are ignored.  Terms
    are runs of letters, A-Z in lower case, where every character beyond ASCII counts as a letter.  A language keeps
    those that stand in at least ``min_docs`` of its documents; repeated rows are documents of their own.

    Each row is about a ``lang`` and ``source`` that occur together.  With ``part`` = 'pair', ``item`` is another source of the
    language and ``value`` the distance to it, 0 if the language keeps no term.  With ``part`` = 'term', ``item`` is one of the
    ``top_terms`` terms that the source uses more often than its language, and ``value`` that term's distance.  ``rank``
    counts from 1 in each part, the largest value first, ties by item.

    The result has a row for every two sources of a language, so lists of a language's sources are small against it;
    they are broadcast.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    counts = stored(count_terms(docs), "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("n_lang"), F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs)
    kept = stored(counts.drop("docs").join(kept.drop("docs").hint("merge"), ["lang", "term"]), "kept-terms")

    languages = kept.groupBy("lang", "term").agg(F.first("n_lang").alias("n"))         .groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("all_lang"))
    sources = docs.select("lang", "source").distinct()         .join(kept.groupBy("lang", "source").agg(F.sum("n").alias("all")), ["lang", "source"], "left").join(languages, "lang", "left")         .select("lang", "source", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("all", "terms", "all_lang")))
    # Small sources come first: their counts are low and recur, so that many terms share the beginning of their path.
    in_lang = Window.partitionBy("lang").orderBy("all", "source")
    sources = stored(sources.select("*", (F.row_number().over(in_lang) - 1).cast("long").alias("at"),
                                    share(F.lit(0), F.col("all"), F.col("terms")).alias("missing")), "sources")
    small = F.broadcast(sources)

    shares = stored(kept.join(small, ["lang", "source"]).select(
        "lang", "source", "term", "at", "missing", share(F.col("n"), F.col("all"), F.col("terms")).alias("p"),
        share(F.col("n_lang"), F.col("all_lang"), F.col("terms")).alias("q")), "term-shares")

    # All terms as if missing from both sources, then corrected for one source, then for two.
    other = F.broadcast(sources.select("lang", F.col("at").alias("b"), F.col("missing").alias("missing_b")))
    here = sources.select("lang", F.col("at").alias("a"), "missing", "terms").join(other, "lang").where("a < b")
    none = here.select("lang", "a", "b", F.coalesce(F.col("terms") * distance(F.col("missing"), F.col("missing_b")), F.lit(0)).alias("value"))
    one = shares.groupBy("lang", "at", "missing", "p").count().join(other, "lang").where("at <> b").select(
        "lang", F.least("at", "b").alias("a"), F.greatest("at", "b").alias("b"),
        (F.col("count") * (distance(F.col("p"), F.col("missing_b")) - distance(F.col("missing"), F.col("missing_b")))).alias("value"))
    paths = shares.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("at", "p"))).alias("path"))         .where(F.size("path") > 1).groupBy("lang", "path").agg(F.count(F.lit(1)).alias("terms"))
    missing = sources.where("terms > 0").groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("at", "missing"))).alias("s"))         .select("lang", F.col("s.missing").alias("missing"))
    both = pair_corrections(paths.sortWithinPartitions("lang", "path"), missing)
    pairs = none.unionByName(one).unionByName(both).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))

    names = F.broadcast(sources.select("lang", "source", "at"))
    directed = pairs.select("lang", "value", F.explode(F.array(F.struct(F.col("a").alias("at"), F.col("b").alias("to")),
                                                               F.struct(F.col("b").alias("at"), F.col("a").alias("to")))).alias("e"))         .select("lang", "value", "e.at", "e.to").join(names, ["lang", "at"])         .join(names.select("lang", F.col("at").alias("to"), F.col("source").alias("item")), ["lang", "to"])
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), distance(F.col("p"), F.col("q")).alias("value"))
    ranked = [df.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
              for part, df in (("pair", directed), ("term", terms))]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top_terms))
