"""Language-model score of texts: the marginal probability over all segmentations.

The model is a unigram mixture over words.  A word is drawn whole, with its
share among the words of the training texts, or spelled from the pieces of an
existing subword vocabulary; then the probabilities of all ways to cut it into
pieces are added by a forward recursion in log space.  The vocabulary's own
scores start the piece probabilities, and expectation maximisation fits them to
the corpus.  Words are counted over all texts; frequent words form a table of
bounded size that is broadcast, and rare words, whose number of rows is bounded
by their low counts, are joined.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import stored
from .textbytes import SPACE, Slab, mix, slabs

#: Words that are scored from the broadcast table.
FREQUENT = 200_000
#: Distinct words of a task that fits the piece probabilities.
TASK_WORDS = 50_000
#: Bytes of words whose pieces are held at once; the pieces of a longer word are found part by part.
PART = 1 << 17
_START = np.uint64(0x5851F42D4C957F2D)  # marks pieces that begin a word
_LOW = np.uint64((1 << 20) - 1)
_WORD_MARK = "▁"
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[0x41:0x5B] += 0x20


def _binary(slab: Slab, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The slab's substrings start:end in lower case, as an Arrow array."""
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    data = _FOLDED[slab.data[at]]
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


def read_pieces(path: str) -> tuple[list[bytes], np.ndarray]:
    """Pieces of a SentencePiece vocabulary file and their starting log probabilities.

    Vocabularies of merges score a piece by its rank (0, -1, -2, ...); as frequencies fall about as one over the
    rank, that is its starting probability.  Scores of unigram vocabularies are log probabilities already.
    """
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = np.array([model.get_score(i) for i in plain], float)
    if (scores == np.round(scores)).all():
        scores = -np.log(10 - scores)
    return [model.id_to_piece(i).lower().encode() for i in plain], scores


class Lattice:
    """Adds the probabilities of all segmentations of words into pieces; single bytes make any word possible."""

    def __init__(self, pieces: list[bytes], scores: np.ndarray):
        mark = _WORD_MARK.encode()
        keys: dict[tuple[bool, bytes], float] = {(False, bytes([b])): 1e-7 for b in np.unique(_FOLDED)}
        for piece, p in zip(pieces, np.exp(scores), strict=True):
            initial = piece.startswith(mark)
            key = initial, piece[len(mark):] if initial else piece
            keys[key] = keys.get(key, 0.0) + p
        keys.setdefault((True, b""), 1e-3)  # the mark alone, before a word whose first piece is no initial one
        slab = Slab(0, np.frombuffer(b"".join(k for _, k in keys), np.uint8), np.zeros(1, int))
        slab.index(fold=True)
        ends = np.cumsum([len(k) for _, k in keys])
        starts = np.append(0, ends[:-1])
        hashes = slab.hashes(starts, ends) ^ np.where([i for i, _ in keys], _START, np.uint64(0))
        order = np.argsort(hashes)
        self.hashes, weights = hashes[order], np.array([*keys.values()])[order]
        self.scores = np.log(weights / weights.sum())
        self.longest = max(len(k) for _, k in keys)
        self.lengths = np.array([0, *sorted({len(k) for initial, k in keys if k and not initial})])
        self.alone = int(np.searchsorted(self.hashes, hashes[[*keys].index((True, b""))]))

    def _find(self, hashes: np.ndarray, maybe: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``hashes`` that are pieces, and the numbers of these pieces."""
        at = np.flatnonzero(maybe[hashes & _LOW])
        pieces = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        real = self.hashes[pieces] == hashes[at]
        return at[real], pieces[real]

    def _edges(self, slab: Slab, begin: np.ndarray, place: np.ndarray, maybe: np.ndarray):
        """All pieces that end with one of the bytes ``place`` of words that begin at ``begin``.

        Returns for each piece the index of its last byte in ``place``, its length (0 if it begins a word) and number.
        """
        found = np.full((len(place), len(self.lengths)), -1, np.int32)
        length = place - begin + 1
        for column, n in enumerate(self.lengths[1:], 1):
            fits = np.flatnonzero(length >= n)
            if not len(fits):
                break
            at, pieces = self._find(slab.hashes(place[fits] + 1 - n, place[fits] + 1), maybe)
            found[fits[at], column] = pieces
        fits = np.flatnonzero(length <= self.longest)
        at, pieces = self._find(slab.hashes(begin[fits], place[fits] + 1) ^ _START, maybe)
        found[fits[at], 0] = pieces
        ends, columns = np.nonzero(found >= 0)
        return ends, self.lengths[columns], found[ends, columns]

    def _spell(self, slab: Slab, maybe: np.ndarray, expected: np.ndarray | None) -> np.ndarray:
        """Log probability of each word of the slab.

        ``alpha`` and ``beta`` have a place before each word's first byte and one after every byte; the last place of
        all stands for the beginning of any word, before its mark.
        """
        lengths = np.diff(slab.offsets)
        word = np.repeat(np.arange(len(slab)), lengths)
        depth = np.arange(len(word)) - slab.offsets[word]
        order = np.argsort(depth, kind="stable")  # the first bytes of all words, then the second ones, and so on
        depth = depth[order]
        first, last = slab.offsets[:-1] + np.arange(len(slab)), slab.offsets[1:] + np.arange(len(slab))
        alpha = np.full(len(word) + len(slab) + 1, -np.inf)
        alpha[first], alpha[-1] = self.scores[self.alone], 0

        def part(at: int):
            place = order[at:at + PART]
            ends, length, pieces = self._edges(slab, slab.offsets[word[place]], place, maybe)
            node = place + word[place] + 1
            heads = np.searchsorted(ends, np.arange(len(place)))  # single bytes are pieces, so each place has some
            levels = np.flatnonzero(np.diff(depth[at:at + PART], prepend=-1, append=-1))
            return node, ends, np.where(length > 0, node[ends] - length, len(alpha) - 1), pieces, np.append(heads, len(ends)), levels

        starts = range(0, len(order), PART)
        for at in starts:
            edges = node, ends, source, pieces, heads, levels = part(at)
            score = self.scores[pieces]
            for a, b in zip(levels, levels[1:], strict=False):
                i, j = heads[a], heads[b]
                values = alpha[source[i:j]] + score[i:j]
                top = np.maximum.reduceat(values, heads[a:b] - i)
                alpha[node[a:b]] = top + np.log(np.add.reduceat(np.exp(values - top[ends[i:j] - a]), heads[a:b] - i))
        if expected is not None:
            beta = np.full(len(alpha), -np.inf)
            beta[last] = -alpha[last]  # divides by the word's probability
            for at in reversed(starts):
                node, ends, source, pieces, heads, levels = edges if at == starts[-1] else part(at)
                score = self.scores[pieces]
                for a, b in zip(levels[-2::-1], levels[:0:-1], strict=True):
                    i, j = heads[a], heads[b]
                    values = beta[node[ends[i:j]]] + score[i:j]
                    beta[source[i:j]] = np.logaddexp(beta[source[i:j]], values)  # pieces of one end differ in their source
                expected += np.bincount(pieces, np.exp(alpha[source] + score + beta[node[ends]]), len(expected))
            expected[self.alone] += np.exp(alpha[first] + beta[first]).sum()
        return alpha[last]

    def words(self, column: pa.Array, expected: np.ndarray | None = None) -> np.ndarray:
        """Log probability of each word of a binary column; with ``expected``, adds expected piece counts to it."""
        maybe = np.zeros(int(_LOW) + 1, bool)  # most strings are no pieces, which the low bits of their hashes tell
        maybe[self.hashes & _LOW] = True
        out = np.zeros(len(column))
        for slab in slabs(column, PART):
            slab.index(fold=True)
            out[slab.first:slab.first + len(slab)] = self._spell(slab, maybe, expected)
        return out


@dataclass
class WordModel:
    """Counts of training words, and the table of all words: hash, c (count in training), lm (log10 probability)."""
    tokens: int
    types: int
    texts: int
    words: DataFrame

    @property
    def known_share(self) -> float:
        """Probability that a token is drawn whole; the rest is left to spelling, as in Witten-Bell smoothing."""
        return self.tokens / max(1, self.tokens + self.types)


def _count_words(batches):
    """Distinct words of each run of texts with their counts among training texts."""
    for batch in batches:
        learn = batch["learn"].to_numpy(zero_copy_only=False)
        for slab in slabs(batch["text"], 8 << 20):
            slab.index(fold=True)
            starts, ends, first = slab.words(SPACE == 0)
            if not len(starts):
                continue
            hashes, at, inverse = np.unique(slab.hashes(starts, ends), return_index=True, return_inverse=True)
            weights = np.repeat(learn[slab.first:slab.first + len(slab)], np.diff(first)).astype(float)
            yield pa.record_batch([pa.array(hashes.view(np.int64)), _binary(slab, starts[at], ends[at]),
                                   pa.array(np.bincount(inverse, weights).astype(np.int64))], names=["hash", "word", "c"])


def fit_words(docs: DataFrame, learn: Column, pieces: tuple[list[bytes], np.ndarray], text_column: str = "text",
              rounds: int = 4) -> WordModel:
    """Count the words of all texts and score every distinct word; only rows where ``learn`` holds are learned from."""
    rows = docs.select(F.col(text_column).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    words = stored(rows.mapInArrow(_count_words, "hash long, word binary, c long")
                   .groupBy("hash").agg(F.min("word").alias("word"), F.sum("c").alias("c")), "word-counts")
    texts = rows.where("learn").count()
    total, types = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.when(F.col("c") > 0, 1))).first()
    model = WordModel(total + texts, types + (texts > 0), texts, words)  # each text's end is a token, too
    lattice = Lattice(*pieces)
    # Spelling is for words not seen before, which resemble the many rare words more than the few frequent ones: each
    # distinct word counts once.
    spelled = stored(words.where("c > 0").select("word").repartition(max(12, types // TASK_WORDS), F.xxhash64("word")),
                     "spelled-words")
    for _ in range(rounds):
        def expect(batches, lattice=lattice):
            expected = np.zeros(len(lattice.scores))
            for batch in batches:
                lattice.words(batch["word"], expected)
            used = np.flatnonzero(expected)
            yield pa.record_batch([pa.array(used), pa.array(expected[used])], names=["piece", "n"])

        expected = np.full(len(lattice.scores), 1e-3)
        for piece, n in spelled.mapInArrow(expect, "piece long, n double").groupBy("piece").agg(F.sum("n")).collect():
            expected[piece] += n
        lattice.scores = np.log(expected / expected.sum())
    share, tokens = model.known_share, max(1, model.tokens)

    def score(batches):
        for batch in batches:
            counts = batch["c"].to_numpy()
            spelled = lattice.words(batch["word"])
            with np.errstate(divide="ignore"):
                whole = np.log(share * counts / tokens)
            yield pa.record_batch([batch["hash"], batch["c"], pa.array(np.logaddexp(whole, np.log1p(-share) + spelled) / np.log(10))],
                                  names=["hash", "c", "lm"])

    model.words = stored(words.mapInArrow(score, "hash long, c long, lm double"), "word-scores")
    return model


def score_texts(docs: DataFrame, model: WordModel, text_column: str = "text", id_column: str = "doc_id") -> DataFrame:
    """One row for each document: its id and n_tokens, n_known, train_tokens, base_score, score.

    ``score`` is the model's log10 probability of the text, ``base_score`` that of an add-one unigram model in which
    all unknown words share one class.  Both count the text's end as a token, so null and empty texts have one token.
    Rows with the same id are one document.  ``docs`` must be texts whose words the model has counted.
    """
    table = model.words.where("c > 0").orderBy(F.desc("c"), "hash").limit(FREQUENT).toPandas().sort_values(
        "hash", key=lambda h: h.to_numpy().view(np.uint64))
    shared = docs.sparkSession.sparkContext.broadcast(
        (table["hash"].to_numpy().view(np.uint64), np.log10(table["c"].to_numpy() + 1.0), table["lm"].to_numpy()))
    end_base = float(np.log10(model.texts + 1.0))
    end_score = float(np.log10(max(model.known_share * model.texts / max(1, model.tokens), 1e-9)))
    norm = float(np.log10(model.tokens + model.types + 1.0))

    def run(batches):
        hashes, base, lm = shared.value
        for batch in batches:
            ids = batch["id"]
            for slab in slabs(batch["text"]):
                slab.index(fold=True)
                starts, ends, first = slab.words(SPACE == 0)
                words = slab.hashes(starts, ends)
                owners = np.repeat(np.arange(len(slab)), np.diff(first))
                at = np.minimum(np.searchsorted(hashes, words), max(0, len(hashes) - 1))
                known = hashes[at] == words if len(hashes) else np.zeros(len(words), bool)
                add = lambda values, own=owners[known], n=len(slab): np.bincount(own, values, n)
                # A row for each text with the sums over its frequent words, then one for each of its rare words.
                own, rare = owners[~known], words[~known]
                order = np.lexsort((rare, own))
                own, rare = own[order], rare[order]
                new = np.flatnonzero(np.append(True, (np.diff(own) != 0) | (rare[1:] != rare[:-1]))[:len(rare)])
                own, rare, counts = own[new], rare[new], np.diff(np.append(new, len(rare)))
                whole = len(slab)
                part = ids.slice(slab.first, whole).take(pa.array(np.append(np.arange(whole), own)))
                fill = lambda values, n=len(counts): pa.array(np.append(values, np.zeros(n)))
                yield pa.record_batch([
                    part, pa.array(np.append(mix(np.arange(whole, dtype=np.uint64)), rare).view(np.int64)),
                    pa.array(np.append(np.zeros(whole, int), counts)),
                    pa.array(np.append(np.diff(first) + 1, np.zeros(len(counts), int))),
                    pa.array(np.append(add(None) + (end_base > 0), np.zeros(len(counts))).astype(np.int64)),
                    fill(add(base[at[known]]) + end_base), fill(add(lm[at[known]]) + end_score)],
                    names=["id", "hash", "n", "n_tokens", "n_known", "base", "lm"])

    parts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        run, f"id {docs.schema[id_column].dataType.simpleString()}, hash long, n long, n_tokens long, n_known long, base double, lm double")
    words = model.words.select("hash", "c", F.col("lm").alias("word_lm"))
    joined = parts.join(words, (parts["hash"] == words["hash"]) & (parts["n"] > 0), "left")
    total = lambda own, word: F.sum(F.col(own) + F.col("n") * F.coalesce(word, F.lit(0)))
    return joined.groupBy("id").agg(
        F.sum("n_tokens").alias("n_tokens"), total("n_known", (F.col("c") > 0).cast("int")).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        total("base", F.log10(F.col("c") + 1.0)).alias("base_score"), total("lm", F.col("word_lm")).alias("score")) \
        .select(F.col("id").alias(id_column), "n_tokens", "n_known", "train_tokens",
                (F.col("base_score") - F.col("n_tokens") * norm).alias("base_score"), "score")
