"""Toxicity by votes of the nearest labelled examples.

Terms (words and the beginnings of words) that tell toxic from clean examples
span the vector space; examples lie in it as TF-IDF vectors in an inverted
index whose lists are cut into blocks that know their largest weight.  A text
finds its exact nearest examples by cosine: blocks are visited by falling upper
bound, until no block can improve the result.  The examples vote with their
similarity as weight, and the voters are returned as evidence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import others
from .textbytes import ALNUM, Slab, slabs

BLOCK = 64
#: Beginnings of words, in bytes, that count as terms beside the whole word, so that inflected forms meet.
BEGINNINGS = (4, 5)
NEIGHBOURS = 15


def _terms(slab: Slab) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of the slab's texts, and the number of the text each stands in."""
    slab.index(fold=True)
    starts, ends, first = slab.words(ALNUM)
    texts = np.repeat(np.arange(len(slab)), np.diff(first))
    hashes, owners = [slab.hashes(starts, ends)], [texts]
    for n in BEGINNINGS:
        long = ends - starts > n
        hashes.append(slab.hashes(starts[long], starts[long] + n) ^ np.uint64(n))
        owners.append(texts[long])
    return np.concatenate(hashes), np.concatenate(owners)


class BlockMaxIndex:
    """Exact nearest examples by cosine over an inverted index with a maximum weight for each term and block."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray):
        """``vectors``: term numbers and weights of each example, of length one."""
        # Examples with the same heaviest term become neighbours, which makes the blocks' bounds tight.
        order = sorted(range(len(ids)), key=lambda i: (int(vectors[i][0][vectors[i][1].argmax()]), ids[i]))
        self.ids = ids[order]
        self.order = np.array(order, int)
        self.blocks = -(-len(order) // BLOCK)
        places = np.repeat(np.arange(len(order)), [len(vectors[i][0]) for i in order])
        weights = np.concatenate([vectors[i][1] for i in order])
        keys = np.concatenate([vectors[i][0] for i in order]).astype(np.int64) * self.blocks + places // BLOCK
        by_key = np.argsort(keys, kind="stable")
        self.places, self.weights = places[by_key] % BLOCK, weights[by_key]
        # An entry is the part of a term's list that lies in one block.
        self.entries, first = np.unique(keys[by_key], return_index=True)
        self.most = np.maximum.reduceat(self.weights, first)
        self.first = np.append(first, len(by_key))

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and cosines of the ``k`` nearest examples with a shared term; ties go to the smaller id."""
        spans = [np.searchsorted(self.entries, (terms.astype(np.int64) + i) * self.blocks) for i in (0, 1)]
        entries = np.concatenate([np.arange(a, b) for a, b in zip(*spans, strict=True)])
        weights = np.repeat(weights, spans[1] - spans[0])
        blocks = self.entries[entries] % self.blocks
        bounds = np.bincount(blocks, self.most[entries] * weights, self.blocks)
        by_block = np.argsort(blocks, kind="stable")
        entries, weights = entries[by_block], weights[by_block]
        cuts = np.searchsorted(blocks[by_block], np.arange(self.blocks + 1))
        found, values = np.zeros(0, int), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(found) == k and bounds[block] * (1 + 1e-6) < values[-1]:
                break
            scores = np.zeros(BLOCK)
            for i in range(cuts[block], cuts[block + 1]):
                part = slice(self.first[entries[i]], self.first[entries[i] + 1])
                scores[self.places[part]] += weights[i] * self.weights[part]
            hit = np.flatnonzero(scores)
            found, values = np.append(found, hit + block * BLOCK), np.append(values, scores[hit])
            best = np.lexsort((self.ids[found], -np.round(values, 12)))[:k]
            found, values = found[best], values[best]
        return self.order[found], values


@dataclass
class VoteModel:
    terms: np.ndarray  # sorted hashes of the terms
    idf: np.ndarray
    index: BlockMaxIndex | None
    ids: np.ndarray
    labels: np.ndarray
    share: float  # of toxic examples among all
    silent: float  # and among those without any term


def _vectors(slab: Slab, terms: np.ndarray, idf: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """TF-IDF vectors of length one (term numbers, weights) by text number, for the texts that have a term."""
    if not len(terms):
        return {}
    hashes, texts = _terms(slab)
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    known = terms[at] == hashes
    if not known.any():
        return {}
    keys, counts = np.unique(texts[known] * len(terms) + at[known], return_counts=True)
    owners, numbers = np.divmod(keys, len(terms))
    cuts = np.flatnonzero(np.diff(owners, prepend=-1))
    out = {}
    for a, b in zip(cuts, np.append(cuts[1:], len(keys)), strict=True):
        weights = (1 + np.log(counts[a:b])) * idf[numbers[a:b]]
        out[int(owners[a])] = numbers[a:b], weights / np.sqrt(weights @ weights)
    return out


def fit_votes(examples: DataFrame, text_column: str = "text", label_column: str = "toxic", id_column: str = "doc_id") -> VoteModel:
    """Choose the terms and index the examples: rows with an id, a text and a 0/1 label, of bounded number.

    A term is chosen if toxic examples have it more often than chance explains, given the number of terms that are
    tried (likelihood ratio against a Bonferroni bound).  Null texts count as empty; rows without label or id are
    left out.
    """
    rows = examples.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"),
                           F.col(label_column).cast("int").alias("label")).dropna(subset=["id", "label"])

    def count(batches):
        for batch in batches:
            labels = batch["label"].to_numpy()
            for slab in slabs(batch["text"]):
                hashes, texts = _terms(slab)
                order = np.lexsort((hashes, texts))
                hashes, texts = hashes[order], texts[order]
                new = np.append(True, (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1]))[:len(hashes)]
                names, inverse = np.unique(hashes[new], return_inverse=True)
                toxic = np.bincount(inverse, labels[slab.first + texts[new]], len(names)).astype(np.int64)
                yield pa.record_batch([pa.array(names.view(np.int64)), pa.array(np.bincount(inverse, minlength=len(names))),
                                       pa.array(toxic)], names=["term", "docs", "toxic"])

    total, ones = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    counted = rows.mapInArrow(count, "term long, docs long, toxic long").groupBy("term") \
        .agg(F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic"))
    share = (ones + 0.5) / (total + 1)
    part = lambda n, p: F.when(n > 0, n * F.log(n / (F.col("docs") * p))).otherwise(0.0)
    ratio = 2 * (part(F.col("toxic"), share) + part(F.col("docs") - F.col("toxic"), 1 - share))
    bound = max(18.0, 2 * float(np.log(10 * max(1, counted.count()))))
    chosen = counted.where((F.col("toxic") > F.col("docs") * share) & (F.col("toxic") > 2) & (ratio > bound)).select("term", "docs").collect()
    chosen = sorted((r.term % (1 << 64), r.docs) for r in chosen)
    terms = np.array([t for t, _ in chosen], np.uint64)
    idf = np.log((1 + total) / (1 + np.array([n for _, n in chosen], float))) + 1

    def vectorise(batches):
        for batch in batches:
            for slab in slabs(batch["text"]):
                found = _vectors(slab, terms, idf)
                at = [found.get(i, ((), ())) for i in range(len(slab))]
                part = batch.slice(slab.first, len(slab))
                yield pa.record_batch([part["id"], part["label"], pa.array([list(t) for t, _ in at], pa.list_(pa.int32())),
                                       pa.array([list(w) for _, w in at], pa.list_(pa.float64()))],
                                      names=["id", "label", "terms", "weights"])

    known = sorted(rows.mapInArrow(vectorise, "id long, label int, terms array<int>, weights array<double>").collect(),
                   key=lambda r: r.id)
    silent = [r.label for r in known if not r.terms]
    voters = [r for r in known if r.terms]
    ids = np.array([r.id for r in voters], np.int64)
    index = BlockMaxIndex([(np.array(r.terms), np.array(r.weights)) for r in voters], ids) if voters else None
    return VoteModel(terms, idf, index, ids, np.array([r.label for r in voters], float), share,
                     (sum(silent) + share) / (len(silent) + 1))


def vote(docs: DataFrame, model: VoteModel, text_column: str = "text", k: int = NEIGHBOURS) -> DataFrame:
    """``docs`` without the text, with ``score`` (0 to 1, probability of being toxic) and ``evidence``.

    The score is the share of toxic examples among the ``k`` nearest, weighted by similarity and drawn towards the
    overall share by one tenth of a vote.  A text without any of the model's terms (null and empty ones too) gets the share among
    the examples that have none either, and no evidence.  Evidence: up to three example ids with similarity, label.
    Columns of ``docs`` with the names of the new ones are replaced; repeated rows are scored each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rest = others(docs, text_column, "score", "evidence")
    source = docs.select(F.col(text_column).alias("score"), *rest)  # the text stands where its score will
    evidence = pa.list_(pa.struct([("id", pa.int64()), ("similarity", pa.float64()), ("label", pa.int32())]))
    voter = T.StructType().add("id", T.LongType()).add("similarity", T.DoubleType()).add("label", T.IntegerType())
    schema = T.StructType([*source.schema[1:], T.StructField("score", T.DoubleType()), T.StructField("evidence", T.ArrayType(voter))])

    def run(batches):
        model, seen = shared.value, {}
        for batch in batches:
            scores, proofs = np.full(batch.num_rows, model.silent), [[] for _ in range(batch.num_rows)]
            for slab in slabs(batch["score"]):
                for i, (terms, weights) in _vectors(slab, model.terms, model.idf).items():
                    key = terms.tobytes() + weights.tobytes()
                    if key not in seen:
                        if len(seen) > 50_000:
                            seen.clear()
                        found, near = model.index.search(terms, weights, k)
                        labels = model.labels[found]
                        seen[key] = ((near @ labels + 0.1 * model.share) / (near.sum() + 0.1),
                                     [{"id": int(model.ids[f]), "similarity": float(s), "label": int(y)}
                                      for f, s, y in zip(found[:3], near, labels, strict=False)])
                    scores[slab.first + i], proofs[slab.first + i] = seen[key]
            yield pa.record_batch([batch[c] for c in rest] + [pa.array(scores), pa.array(proofs, evidence)],
                                  names=[*rest, "score", "evidence"])

    return source.mapInArrow(run, schema)
