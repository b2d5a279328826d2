"""Search for benchmark items in documents, verbatim or paraphrased, by latent semantic retrieval.

Documents are cut into overlapping passages.  The TF-IDF matrix of all passages
over the benchmark's vocabulary is factored by a randomised SVD: every task
multiplies its passages with a random matrix, and the sums give the leading
directions.  Passages and items are compared by cosine in that latent space;
candidates are confirmed by the longest common subsequence of their words, and
looser matches (paraphrases) only if the item's answer stands in the passage.
Words around a short item can hide it in the latent space, so short items are
also looked up by their rarest words and compared with windows of about their
own length.  Items of fewer than five words have to stand there word for word.

Scripts that put no blanks between words count each character as a word.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .textbytes import ALNUM, Slab, slabs

#: Words of half a passage; each passage shares its halves with its neighbours.
HALF = 24
#: Benchmark items that are searched at once; more are searched in turns.
ITEMS = 5_000
RANK = 128
#: Terms in more than this share of the passages say little and don't count, but for the rarest ones of each item.
COMMON = 0.0005
RAREST = 4
#: Terms in up to so many passages are all about equally rare.
FEW = 20
#: Items of fewer words say too little for a likeness; they match word for word.
LEAST = 5
#: Characters of scripts written without blanks between words; the range in front spares others the lookup of their script.
UNSPACED = r"([\x{E00}-\x{3FFFF}&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]])"


@dataclass
class Items:
    ids: list
    words: list[np.ndarray]  # word hashes of each item
    answers: list[np.ndarray]
    given: list[bool]  # whether the answer was given, or else is a sentence of the item
    terms: np.ndarray  # sorted distinct word hashes


def _spaced(text: Column) -> Column:
    """The text in lower case, with blanks around each character that stands for a word of its own."""
    return F.regexp_replace(F.lower(text), UNSPACED, " $1 ")


def _words(slab: Slab) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of the slab's texts, and where each text's words begin."""
    slab.index(fold=True)
    starts, ends, first = slab.words(ALNUM)
    return slab.hashes(starts, ends), first


def _hashes(texts: list[str | None]) -> list[np.ndarray]:
    out = []
    for slab in slabs(pa.array([t or "" for t in texts], pa.string())):
        words, first = _words(slab)
        out += [words[a:b] for a, b in zip(first, first[1:], strict=False)]
    return out


def _answer(text: str | None) -> str:
    """The part of an item that stands for its answer if none is given: its last or only sentence."""
    parts = [p for p in re.split(r"[.?!]\s|[\n。？！]", text or "") if any(c.isalnum() for c in p)]
    return parts[-1] if parts else ""


def _passages(words: np.ndarray, first: np.ndarray, terms: np.ndarray, usable: np.ndarray):
    """Terms of the passages: half number and term number of each, and the number of each text's first half."""
    halves = np.append(0, np.cumsum(-(-np.diff(first) // HALF)))
    at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
    places = np.flatnonzero((terms[at] == words) & usable[at])
    texts = np.searchsorted(first, places, "right") - 1
    return halves[texts] + (places - first[texts]) // HALF, at[places], halves


def _paired(half: np.ndarray, term: np.ndarray, halves: np.ndarray, size: int):
    """Different terms of each passage with their counts; passage i consists of the halves i and i + 1 of one text."""
    last = np.zeros(halves[-1] + 1, bool)
    last[halves[1:][np.diff(halves) > 0] - 1] = True
    back = np.append(False, last[:-1])[half]  # a text's first half has no passage before it
    back |= np.isin(half, halves[:-1])
    keys = np.append(half, half[~back] - 1) * size + np.append(term, term[~back])
    keys, counts = np.unique(keys, return_counts=True)
    return *np.divmod(keys, size), counts


def _vectors(half: np.ndarray, term: np.ndarray, halves: np.ndarray, weights: np.ndarray, directions: np.ndarray):
    """Projections of all passages with at least two different terms: passage number, projection, and its terms."""
    passage, term, counts = _paired(half, term, halves, len(weights))
    cuts = np.flatnonzero(np.diff(passage, prepend=-1))
    enough = np.diff(np.append(cuts, len(passage))) >= 2
    mask = np.repeat(enough, np.diff(np.append(cuts, len(passage))))
    passage, term, counts = passage[mask], term[mask], counts[mask]
    cuts = np.flatnonzero(np.diff(passage, prepend=-1))
    if not len(cuts):
        return cuts, np.zeros((0, directions.shape[1])), (cuts, term, np.zeros(0))
    values = (1 + np.log(counts)) * weights[term]
    return passage[cuts], np.add.reduceat(directions[term] * values[:, None], cuts), (cuts, term, values)


class ShortItems:
    """Finds the passages that can hold a short item verbatim, whatever stands around it.

    A match lacks a few of the item's words at most, so of its rarest terms, taken two more than that, two are there.
    """

    def __init__(self, words: list[np.ndarray], terms: np.ndarray, counts: np.ndarray, verbatim: float):
        pairs, self.least = [], np.ones(len(words), int)
        for i, w in enumerate(words):
            if len(w) <= HALF + 1:  # lies within one passage wherever it begins
                lacking = len(w) - math.ceil(verbatim * len(w) - 1e-9)
                at = np.unique(np.searchsorted(terms, w))
                rarest = at[np.argsort(counts[at], kind="stable")[:lacking + 2]]
                self.least[i] = max(1, len(rarest) - lacking)
                pairs += [(t, i) for t in rarest]
        term, self.items = np.array(sorted(pairs), int).reshape(-1, 2).T
        self.first = np.searchsorted(term, np.arange(len(terms) + 1))
        self.terms = np.diff(self.first) > 0

    def candidates(self, half: np.ndarray, term: np.ndarray, halves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Passages and the items that each may hold."""
        passage, term, _ = _paired(half, term, halves, len(self.terms))
        many = self.first[term + 1] - self.first[term]
        at = np.arange(many.sum()) + np.repeat(self.first[term] - np.cumsum(many) + many, many)
        keys, hits = np.unique(np.repeat(passage, many) * len(self.least) + self.items[at], return_counts=True)
        passage, item = np.divmod(keys, len(self.least))
        enough = hits >= self.least[item]
        return passage[enough], item[enough]


def closest_window(item: np.ndarray, words: np.ndarray, least: float) -> tuple[int, np.ndarray]:
    """Longest common subsequence with a window of one and a half times the item's length, and that window.

    Windows with fewer than ``least`` words of the item are left out.
    """
    size, member = len(item) * 3 // 2, np.isin(words, item)
    sums = np.append(0, np.cumsum(member))
    starts = np.flatnonzero(member)
    starts = starts[sums[np.minimum(starts + size, len(words))] - sums[starts] >= least]
    return max(((common_subsequence(item, words[s:s + size]), words[s:s + size]) for s in starts), key=lambda x: x[0],
               default=(0, words[:0]))


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, with the rows of the dynamic programme held as bits of an integer."""
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for word in b.tolist():
        match = row & places.get(word, 0)
        row = (row + match | row - match) & full
    return len(a) - row.bit_count()


def _contains(words: np.ndarray, part: np.ndarray) -> bool:
    n = len(words) - len(part) + 1
    return len(part) > 0 and n > 0 and any((words[i:i + len(part)] == part).all() for i in np.flatnonzero(words[:n] == part[0]))


def _telling(words: np.ndarray, part: np.ndarray, rarity: np.ndarray) -> bool:
    """Whether ``words`` hold the telling words of ``part``: half of the sum of their squared rarity, at least."""
    return len(part) > 0 and 2 * rarity[np.isin(part, words)].sum() >= rarity.sum() > 0


def _summed(rows: DataFrame, size: int, width: int) -> np.ndarray:
    """Sum of sparse matrices given as rows (term, values)."""
    out = np.zeros((size, width))
    for term, values in rows.groupBy("term").agg(F.array(*(F.sum(F.col("v")[i]) for i in range(width)))).collect():
        out[term] = values
    return out


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", id_column: str = "doc_id",
                         item_column: str = "item_id", item_text: str = "text", answer_column: str | None = None,
                         cosine: float = 0.4, verbatim: float = 0.8, paraphrase: float = 0.6) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds: ids, ``cosine``, ``common_share``, ``has_answer``.

    ``common_share`` is the share of the item's words in the longest common subsequence with the best passage.  A pair
    is returned if it reaches ``verbatim``, or ``paraphrase`` with the item's answer in the passage: that of
    ``answer_column`` word for word, or else the rarest words of the item's last or only sentence.  Case and punctuation are ignored.  Null or empty texts on either side match
    nothing.  Items of fewer than five words match where all their words stand side by side.  An item id that occurs twice
    stands for each of its texts.  Documents with the same id count as one.
    """
    answer = F.col(answer_column) if answer_column else F.lit(None).cast("string")
    items = benchmark.select(F.col(item_column).alias("item"), _spaced(F.col(item_text)).alias("text"), _spaced(answer).alias("answer")) \
        .where(F.length(F.trim("text")) > 0)
    turns = max(1, math.ceil(items.count() / ITEMS))
    text = _spaced(F.coalesce(F.col(text_column), F.lit("")))
    source = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), text.alias("text"))
    found = None
    for turn in range(turns):  # each turn holds a bounded number of items
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(turns)) == turn).collect()
        part = _search(source, rows, cosine, verbatim, paraphrase, items.schema["item"].dataType.simpleString())
        found = part if found is None else found.unionByName(part)
    return found.groupBy("id", "item").agg(F.max("cosine").alias("cosine"), F.max("common_share").alias("common_share"),
                                           F.max("has_answer").alias("has_answer")) \
        .withColumnsRenamed({"id": id_column, "item": item_column})


def _search(source: DataFrame, rows: list, cosine: float, verbatim: float, paraphrase: float, item_type: str) -> DataFrame:
    schema = f"id {source.schema['id'].dataType.simpleString()}, item {item_type}, cosine double, common_share double, has_answer boolean"
    words, answers = _hashes([r.text for r in rows]), _hashes([r.answer or _answer(r.text) for r in rows])
    some = [i for i, w in enumerate(words) if len(w)]
    if not some:
        return source.sparkSession.createDataFrame([], schema)
    items = Items([rows[i].item for i in some], [words[i] for i in some], [answers[i] for i in some],
                  [bool(rows[i].answer) for i in some], np.unique(np.concatenate([words[i] for i in some])))
    size = len(items.terms)
    shared = source.sparkSession.sparkContext.broadcast(items)

    def frequencies(batches):
        terms, counts, total = shared.value.terms, np.zeros(size), 0
        for batch in batches:
            for slab in slabs(batch["text"]):
                half, term, halves = _passages(*_words(slab), terms, np.ones(size, bool))
                counts += np.bincount(np.unique(half * size + term) % size, minlength=size)
                total += halves[-1]
        yield pa.record_batch([pa.array(np.append(np.arange(size), size)), pa.array([[x] for x in (*counts, float(total))])],
                              names=["term", "v"])

    counted = _summed(source.select("text").mapInArrow(frequencies, "term long, v array<double>"), size + 1, 1)[:, 0]
    counts, total = counted[:-1], max(1.0, counted[-1])
    usable = counts <= max(COMMON * total, FEW)
    for w in items.words:
        at = np.unique(np.searchsorted(items.terms, w)) if len(w) >= LEAST else np.zeros(0, int)
        usable[at[np.argsort(counts[at], kind="stable")[:RAREST]]] = True
    weights = np.log((1 + total) / (1 + counts)) * usable
    usable = weights > 0
    rarity = np.log((FEW + total) / (FEW + counts))
    telling = [None if given else rarity[np.searchsorted(items.terms, np.unique(a))] ** 2
               for a, given in zip(items.answers, items.given, strict=True)]
    short = ShortItems(items.words, items.terms, counts, verbatim)
    rank = min(RANK, size)
    random = np.random.default_rng(11).standard_normal((size, rank))

    def sketch(batches):
        terms, sums = shared.value.terms, np.zeros((size, rank))
        for batch in batches:
            for slab in slabs(batch["text"]):
                half, term, halves = _passages(*_words(slab), terms, usable)
                _, projected, (cuts, term, values) = _vectors(half, term, halves, weights, random)
                if len(cuts):
                    np.add.at(sums, term, np.repeat(projected, np.diff(np.append(cuts, len(term))), axis=0) * values[:, None])
        used = np.flatnonzero(sums.any(1))
        yield pa.record_batch([pa.array(used), pa.array(list(sums[used]), pa.list_(pa.float64()))], names=["term", "v"])

    # With A the passage matrix, sums = A'A @ random; its column space holds A's leading right singular vectors.
    sums = _summed(source.select("text").mapInArrow(sketch, "term long, v array<double>"), size, rank)
    own = np.zeros((len(items.words), size))
    for i, w in enumerate(items.words):
        if len(w) < LEAST:
            continue  # without a place in the latent space
        at, n = np.unique(np.searchsorted(items.terms, w), return_counts=True)
        own[i, at] = (1 + np.log(n)) * weights[at]
    directions = np.linalg.svd(sums + own.T @ (own @ random), full_matrices=False)[0]  # items count as passages, too
    latent = own @ directions
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)
    directions = directions.astype(np.float32)

    def answered(span, i):
        answer = shared.value.answers[i]
        return _contains(span, answer) if telling[i] is None else bool(_telling(span, np.unique(answer), telling[i]))

    def search(batches):
        items = shared.value
        for batch in batches:
            out = []
            for slab in slabs(batch["text"]):
                words, first = _words(slab)
                half, term, halves = _passages(words, first, items.terms, usable | short.terms)
                mine = usable[term]
                passages, projected, _ = _vectors(half[mine], term[mine], halves, weights, directions)
                near = projected @ latent.T / np.maximum(np.linalg.norm(projected, axis=1, keepdims=True), 1e-12)
                for p, i in zip(*np.nonzero(near >= cosine), strict=True):
                    t = int(np.searchsorted(halves, passages[p], "right")) - 1
                    start = first[t] + (passages[p] - halves[t]) * HALF
                    wanted = items.words[i]
                    margin = max(0, len(wanted) - HALF)  # a long item goes beyond the passage
                    span = words[max(first[t], start - margin):min(first[t + 1], start + 2 * HALF + margin)]
                    share = common_subsequence(wanted, span) / len(wanted)
                    if share >= paraphrase:
                        has_answer = answered(span, i)
                        if share >= verbatim or has_answer:
                            out.append((slab.first + t, i, float(near[p, i]), share, has_answer))
                mine = short.terms[term]
                for passage, i in zip(*short.candidates(half[mine], term[mine], halves), strict=True):
                    t = int(np.searchsorted(halves, passage, "right")) - 1
                    start = first[t] + (passage - halves[t]) * HALF
                    wanted = items.words[i]
                    if len(wanted) < LEAST:
                        if _contains(words[start:min(first[t + 1], start + 2 * HALF)], wanted):
                            out.append((slab.first + t, i, 0.0, 1.0, True))
                        continue
                    length, span = closest_window(wanted, words[start:min(first[t + 1], start + 2 * HALF)], paraphrase * len(wanted))
                    share = length / len(wanted)
                    if share >= paraphrase:
                        has_answer = answered(span, i)
                        if share >= verbatim or has_answer:
                            p = int(np.searchsorted(passages, passage))
                            known = p < len(passages) and passages[p] == passage
                            out.append((slab.first + t, i, float(near[p, i]) if known else 0.0, share, has_answer))
            if out:
                texts, which, *rest = zip(*out, strict=True)
                yield pa.record_batch([batch["id"].take(pa.array(texts)), pa.array([items.ids[i] for i in which]),
                                       *map(pa.array, rest)], names=["id", "item", "cosine", "common_share", "has_answer"])

    return source.mapInArrow(search, schema)
