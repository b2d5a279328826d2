"""Alignment of the tokens that two tokenizers cut the same texts into.

Texts recur, so they are shuffled by their full text first, and each distinct
one is tokenised and aligned once.  What a pair of tokens counts is the number
of documents that hold it linked: the distinct texts with it, each weighted by
its number of copies.  The measures of a text are then joined to the ids of all
its documents.

Both tokenizers start a new token at a blank that follows another character, so
texts are cut there into words, and a worker aligns each word only once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import stored
from .hot_keys import join_groups

#: A blank at which a new word starts; it belongs to the word, and every text gets one in front.
WORD_START = re.compile(r" (?<=\S )(?!\Z)")
BLANK = "▁"  # stands for a blank in the pieces of a sentencepiece model
#: What follows a token in a word's groups: one of its kind, one of the other kind, another group, or nothing.
SIGNS = (",", "|", ";", "")
#: Characters that are aligned at once.
PART = 1 << 20
#: Words, and links in them, that a worker keeps.
REMEMBERED_WORDS, REMEMBERED_LINKS = 300_000, 4_000_000
#: Pairs that every task gets the counts of: those that make up more than one in so many of all pairs.
FREQUENT_PAIRS = 1 << 18

MEASURES = ["n_a", "n_b", "n_groups", "n_links"]


class Aligner:
    """Aligns texts; ``byte_vocabulary`` is a byte-level ``tokenizer.json``, ``piece_model`` a sentencepiece model."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.first = Tokenizer.from_str(byte_vocabulary)
        self.first.no_truncation()
        self.first.no_padding()
        self.first.encode_special_tokens = True  # strings of special tokens are plain text
        # Printable characters stand for their own byte, those from U+0100 on for the other bytes, in order.
        own = {ord(c) for c in ByteLevel.alphabet() if ord(c) < 256}
        other = [b for b in range(256) if b not in own]
        to_bytes = lambda token: bytes(ord(c) if ord(c) < 256 else other[ord(c) - 256] for c in token)
        special = {t.content for t in self.first.get_added_tokens_decoder().values()}
        self.first_bytes = {i: b"" if t in special else to_bytes(t) for t, i in self.first.get_vocab().items()}

        self.second = SentencePieceProcessor(model_proto=piece_model)
        pieces = [self.second.id_to_piece(i) for i in range(len(self.second))]
        if any(BLANK in p.lstrip(BLANK) for p in pieces):
            raise ValueError("the sentencepiece model joins words, so that texts can't be aligned word by word")
        self.second_bytes = [bytes([int(p[3:-1], 16)]) if self.second.is_byte(i) else p.replace(BLANK, " ").encode()
                             for i, p in enumerate(pieces)]
        self.first_lengths = np.array([len(self.first_bytes[i]) for i in range(len(self.first_bytes))])
        self.second_lengths = np.array([*map(len, self.second_bytes)])
        self.signed = [f"{i}{sign}" for i in range(max(len(self.first_bytes), len(self.second_bytes))) for sign in SIGNS]
        self.signed_lengths = np.array([*map(len, self.signed)])
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.sizes = np.zeros((0, len(MEASURES)), np.int64)  # all zero for words that don't come back whole
        self.links = np.zeros(0, np.int64)

    def pair(self, a, b):
        """One number for a token of either side."""
        return a * len(self.second_bytes) + b

    def align_words(self, a: list[list[int]], b: list[list[int]]) -> tuple[np.ndarray, list[str], np.ndarray]:
        """Measures and groups of each word, and the linked pairs of all words.

        ``a`` and ``b`` hold each word's tokens, whose bytes agree.  Laid end to end, the ends of all tokens cut the words
        into pieces, and each piece lies in one token of either side: a link.
        """
        n_a, n_b = np.array([*map(len, a)]), np.array([*map(len, b)])
        x, y = np.fromiter(chain.from_iterable(a), np.int64), np.fromiter(chain.from_iterable(b), np.int64)
        ends_a, ends_b = np.cumsum(self.first_lengths[x]), np.cumsum(self.second_lengths[y])
        cuts, common = np.union1d(ends_a, ends_b), np.intersect1d(ends_a, ends_b)
        links = self.pair(x[np.searchsorted(ends_a, cuts)], y[np.searchsorted(ends_b, cuts)])
        word_ends = np.append(0, ends_a)[np.cumsum(n_a)]
        n_groups, n_links = (np.diff(np.searchsorted(c, word_ends, "right"), prepend=0) for c in (common, cuts))

        # A group's tokens of the first side come first, each with the sign that follows it.
        in_a, in_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
        signs = np.empty(len(x) + len(y), np.int64)
        signs[np.arange(len(x)) + np.searchsorted(in_b, in_a)] = x * len(SIGNS) + (np.diff(in_a, append=-1) != 0)
        ends_group = 2 * (np.diff(in_b, append=-1) != 0) + np.isin(ends_b, word_ends)
        signs[np.arange(len(y)) + np.searchsorted(in_a, in_b, "right")] = y * len(SIGNS) + ends_group
        text = "".join([self.signed[i] for i in signs.tolist()])
        ends = np.append(0, np.cumsum(self.signed_lengths[signs]))[np.append(0, np.cumsum(n_a + n_b))].tolist()
        groups = [text[i:j] for i, j in zip(ends, ends[1:])]
        return np.stack((n_a, n_b, n_groups, n_links), 1), groups, links

    def _learn(self, words: list[str]) -> None:
        a = [e.ids for e in self.first.encode_batch([" " + w for w in words], add_special_tokens=False)]
        b = self.second.encode(words, num_threads=1)
        join = lambda ids, tokens: b"".join([tokens[i] for i in ids])
        for i, word in enumerate(words):
            if not join(a[i], self.first_bytes) == join(b[i], self.second_bytes) == (" " + word).encode():
                a[i] = b[i] = []
        self.known.update(zip(words, range(len(self.groups), len(self.groups) + len(words)), strict=True))
        sizes, groups, links = self.align_words(a, b)
        self.groups += groups
        self.sizes = np.concatenate((self.sizes, sizes))
        self.links = np.concatenate((self.links, links))

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Measures of each text, digests of their groups, and linked pairs as (text, pair, times), sorted."""
        sizes = np.zeros((len(texts), len(MEASURES)), np.int64)
        broken = np.zeros(len(texts), bool)
        digests = [hashlib.sha256() for _ in texts]
        span = len(self.first_bytes) * len(self.second_bytes)
        found, times = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for numbers, parts in _parts(texts):
            words = [WORD_START.split(part) for part in parts]
            new = set(chain.from_iterable(words)).difference(self.known)
            if len(self.known) + len(new) > REMEMBERED_WORDS or len(self.links) > REMEMBERED_LINKS:
                self._forget()
                new = set(chain.from_iterable(words))
            if new:
                self._learn(list(new))
            at = [[self.known[w] for w in part] for part in words]
            for number, part in zip(numbers, at, strict=True):
                if sizes[number, 0]:
                    digests[number].update(b";")
                digests[number].update(";".join([self.groups[i] for i in part]).encode())
                sizes[number] += self.sizes[part].sum(0)
            owner = np.repeat(numbers, [len(part) for part in at])
            rows = np.fromiter(chain.from_iterable(at), np.int64)
            lengths = self.sizes[:, -1]
            broken[owner[lengths[rows] == 0]] = True
            ends = np.cumsum(lengths[rows])
            inside = np.arange(ends[-1]) - np.repeat(ends - lengths[rows], lengths[rows])
            first = np.cumsum(lengths) - lengths
            links = self.links[np.repeat(first[rows], lengths[rows]) + inside]
            pairs, n = np.unique(np.repeat(owner, lengths[rows]) * span + links, return_counts=True)
            found.append(pairs)
            times.append(n)
        pairs, inverse = np.unique(np.concatenate(found), return_inverse=True)
        n = np.zeros(len(pairs), np.int64)
        np.add.at(n, inverse, np.concatenate(times))
        whole = ~broken[pairs // span]
        sizes[broken] = 0
        names = [d.hexdigest() if s else "" for d, s in zip(digests, sizes[:, 0], strict=True)]
        return sizes, names, (pairs[whole] // span, pairs[whole] % span, n[whole])


def _parts(texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """Texts with their numbers, about ``PART`` characters at a time; longer texts are cut where a word starts."""
    numbers, parts, size = [], [], 0
    for number, text in enumerate(texts):
        at = 0
        while at < len(text):
            cut = WORD_START.search(text, at + PART) if len(text) - at > PART else None
            part = text[at:cut.start() if cut else len(text)]
            numbers.append(number)
            parts.append(part)
            size += len(part)
            at = cut.end() if cut else len(text)
            if size >= PART:
                yield numbers, parts
                numbers, parts, size = [], [], 0
    if parts:
        yield numbers, parts


@lru_cache(1)
def _aligner(byte_vocabulary: str, piece_model: bytes) -> Aligner:
    """This worker's aligner; it outlives a task."""
    return Aligner(byte_vocabulary, piece_model)


def _lists(rows: np.ndarray, n_rows: int, *values: np.ndarray) -> list[pa.Array]:
    """List columns made of values with the (sorted) row number that each belongs to."""
    offsets = pa.array(np.searchsorted(rows, np.arange(n_rows + 1)), pa.int32())
    return [pa.ListArray.from_arrays(offsets, pa.array(v)) for v in values]


def align_distinct_texts(docs: DataFrame, byte_vocabulary: str, piece_model: bytes, text_column: str = "text") -> DataFrame:
    """One row for each distinct text: ``key`` (its SHA-256), ``copies``, measures, and linked ``pairs`` with ``times``."""
    shared = docs.sparkSession.sparkContext.broadcast((byte_vocabulary, piece_model))
    text = F.coalesce(F.col(text_column), F.lit("")).alias("text")
    distinct = docs.select(text).groupBy("text").agg(F.count(F.lit(1)).alias("copies")) \
        .select(text_key(F.col("text")).alias("key"), "copies", "text")
    schema = T.StructType([T.StructField("key", T.BinaryType()), T.StructField("copies", T.LongType()),
                           *(T.StructField(m, T.LongType()) for m in MEASURES), T.StructField("groups_sha256", T.StringType()),
                           T.StructField("pairs", T.ArrayType(T.LongType())), T.StructField("times", T.ArrayType(T.LongType()))])

    def run(batches):
        aligner = _aligner(*shared.value)
        for batch in batches:
            sizes, digests, (rows, pairs, times) = aligner.align(batch["text"].to_pylist())
            yield pa.record_batch([batch["key"], batch["copies"], *(pa.array(s) for s in sizes.T.copy()), pa.array(digests, pa.string()),
                                   *_lists(rows, len(batch), pairs, times)], names=schema.names)

    return stored(distinct.mapInArrow(run, schema), "aligned-texts")


def text_key(text):
    return F.unhex(F.sha2(text, 256))


def count_pairs(aligned: DataFrame) -> DataFrame:
    """Each linked ``pair`` with the number of ``documents`` that hold it."""
    return aligned.select(F.explode("pairs").alias("pair"), "copies").groupBy("pair").agg(F.sum("copies").alias("documents"))


def align_tokenizers(docs: DataFrame, byte_vocabulary: str, piece_model: bytes, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """How the tokens of two tokenizers fit together in every document.

    The first tokenizer encodes a blank and the text, the second adds that blank itself.  Returned for each row of
    ``docs``: its id; ``n_a`` and ``n_b``, the numbers of tokens; ``n_groups``, the parts that the text falls into where
    tokens of both end; ``n_links``, the pairs of tokens that share bytes; ``n_best``, the links whose pair occurs in as
    many documents as any pair of its first token; ``count_sum``, those numbers of documents added up over all links;
    and ``groups_sha256``, a digest of the groups' token ids.

    Null and empty texts have no tokens, and neither have texts that don't come back whole from both tokenizers: their
    numbers are 0 and the digest is empty.  Repeated rows count as documents of their own, and null ids do no harm.
    """
    aligned = align_distinct_texts(docs, byte_vocabulary, piece_model, text_column)
    seconds = _aligner(byte_vocabulary, piece_model).pair(1, 0)
    counts = count_pairs(aligned)
    counts = stored(counts.withColumn("a", F.expr(f"pair div {seconds}")), "token-pairs")
    best = counts.groupBy("a").agg(F.max("documents").alias("most"))  # no more rows than the first vocabulary has tokens
    counts = counts.join(F.broadcast(best), "a").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))

    # Frequent pairs stand in most texts.  They are few, so their counts go to every task; the others are joined.
    total = counts.agg(F.sum("documents")).first()[0] or 0
    frequent = F.col("documents") * FREQUENT_PAIRS > total
    top = counts.where(frequent).orderBy("pair").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast([top[c].to_numpy() for c in ("pair", "documents", "best")])

    def add_up(batches):
        pair, documents, best = shared.value
        for batch in batches:
            pairs, times = (batch[c].flatten().to_numpy() for c in ("pairs", "times"))
            row = np.repeat(np.arange(len(batch)), batch["pairs"].value_lengths().to_numpy())
            at = np.searchsorted(pair, pairs)
            known = np.append(pair, -1)[at] == pairs
            sums = np.zeros((2, len(batch)), np.int64)
            np.add.at(sums[0], row[known], times[known] * best[at[known]])
            np.add.at(sums[1], row[known], times[known] * documents[at[known]])
            yield pa.record_batch([batch["key"], pa.array(sums[0]), pa.array(sums[1]), *_lists(row[~known], len(batch), pairs[~known], times[~known])],
                                  names=["key", "n_best", "count_sum", "pairs", "times"])

    parts = stored(aligned.select("key", "pairs", "times").mapInArrow(
        add_up, "key binary, n_best long, count_sum long, pairs array<long>, times array<long>"), "token-pair-sums")
    rare = parts.select("key", F.explode(F.arrays_zip("pairs", "times")).alias("link")) \
        .select("key", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times")) \
        .join(counts.where(~frequent).hint("merge"), "pair") \
        .select("key", F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best"),
                (F.col("times") * F.col("documents")).alias("count_sum"))
    sums = parts.select("key", "n_best", "count_sum").unionByName(rare) \
        .groupBy("key").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    measures = stored(aligned.drop("pairs", "times").join(sums.hint("merge"), "key"), "text-measures")

    rows = stored(docs.select(id_column, text_key(F.coalesce(F.col(text_column), F.lit(""))).alias("key")), "text-keys")
    return join_groups(rows, measures, "key", "copies") \
        .select(id_column, *MEASURES, "n_best", "count_sum", "groups_sha256")
