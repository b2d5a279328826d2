"""Byte-pair encoding and decoding of texts with an existing byte-level vocabulary.

A text is split into words by the vocabulary's pattern.  Each distinct word is
encoded over a contiguous array of part boundaries and of the merge ranks of
neighbouring parts: the smallest rank is searched, its boundary deleted, and
the two neighbouring ranks are refreshed, until no rank is left.  Words recur,
so every worker keeps the results of recent words.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import others

WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The same pattern for texts of Latin-1 characters, for the faster engine of the standard library.
_LETTERS, _DIGITS, _BLANKS = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼-¾", r"\t-\r \x85\xa0"
LATIN_WORDS = (rf" ?[{_LETTERS}]+|'(?:[stmd]|re|ve|ll)| ?[{_DIGITS}]+| ?[^{_BLANKS}{_LETTERS}{_DIGITS}]+"
               rf"|[{_BLANKS}]+(?![^{_BLANKS}])|[{_BLANKS}]+")
#: Longer words are merged with a heap, whose cost does not grow with the square of the length.
SHORT = 64
#: Words whose encoding a worker keeps.
REMEMBERED = 400_000
#: Texts whose new words are merged together.
TOGETHER = 1000
#: Fills the arrays of words that are shorter than others.
NO_PART = 1 << 30
NEVER = (1 << 31) - 1


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(other)}


def _without(array: np.ndarray, column: np.ndarray) -> np.ndarray:
    """``array`` without one entry of each row, the one in ``column``."""
    keep = np.arange(array.shape[1]) != column[:, None]
    return array[keep].reshape(len(array), -1)


class BytePairCodec:
    """Encoder and decoder for the contents of a ``tokenizer.json`` with a byte-level BPE model."""

    def __init__(self, definition: str):
        loaded = json.loads(definition)
        alphabet = _byte_alphabet()
        to_bytes = lambda token: bytes(alphabet[c] for c in token)
        model = loaded["model"]
        ids = {to_bytes(token): i for token, i in model["vocab"].items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = [(to_bytes(a), to_bytes(b)) for a, b in merges]
        # A pair's rank is its place among the merges; pairs of ids are sorted for binary search.
        ranked: dict[int, tuple[int, int]] = {}
        for rank, (a, b) in enumerate(pairs):
            ranked.setdefault(ids[a] << 32 | ids[b], (rank, ids[a + b]))
        self.pairs = np.array(sorted(ranked) + [(1 << 63) - 1])
        self.rank, self.joined = np.array([ranked.get(p, (NEVER, -1)) for p in self.pairs.tolist()], np.int32).T.copy()
        self.ranked = ranked
        self.first = np.array([ids[bytes([b])] for b in range(256)], np.int32)
        # Ids are kept as text, as those of a document are hashed in that form.
        special = {t["content"]: t["id"] for t in loaded.get("added_tokens", []) if t["content"]}
        self.special_ids = {token: str(i) for token, i in special.items()}
        self.special = regex.compile("(" + "|".join(regex.escape(t) for t in sorted(special, key=len, reverse=True)) + ")")
        self.pieces = {str(i): b for b, i in ids.items()} | {str(i): t.encode() for t, i in special.items()}
        self.pattern, self.latin_pattern = regex.compile(WORDS), re.compile(LATIN_WORDS)
        self.known = dict(self.special_ids)

    def merge(self, words: list[bytes]) -> list[list[int]]:
        """Ids of each word; words of similar length are merged together, a row of the arrays for each."""
        out: list[list[int]] = [[]] * len(words)
        lengths = np.array([len(w) for w in words])
        for i in np.flatnonzero(lengths > SHORT):
            out[i] = self._merge_long(self.first[np.frombuffer(words[i], np.uint8)].tolist())
        for shorter, width in ((0, 8), (8, 14), (14, 24), (24, SHORT)):
            at = np.flatnonzero((lengths > shorter) & (lengths <= width))
            data = np.frombuffer(b"".join([words[i] for i in at]), np.uint8)
            parts = np.full((len(at), width), NO_PART, np.int32)
            parts[np.arange(width) < lengths[at][:, None]] = self.first[data]
            ranks, joined = self._look_up(parts[:, :-1], parts[:, 1:])
            while len(at):
                i = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(at), int)
                left = ranks[np.arange(len(at)), i] < NEVER if ranks.shape[1] else np.zeros(len(at), bool)
                for row, ids, n in zip(at[~left].tolist(), parts[~left].tolist(), (parts[~left] < NO_PART).sum(1).tolist(),
                                       strict=True):
                    out[row] = ids[:n]
                at, i, parts, ranks, joined = at[left], i[left], parts[left], ranks[left], joined[left]
                if not len(at):
                    break
                rows = np.arange(len(at))
                parts[rows, i] = joined[rows, i]
                # The boundary after part i goes, and with it one column of each array.
                parts, ranks, joined = _without(parts, i + 1), _without(ranks, i), _without(joined, i)
                for near, fits in ((i - 1, i > 0), (i, i < ranks.shape[1])):
                    r, c = rows[fits], near[fits]
                    ranks[r, c], joined[r, c] = self._look_up(parts[r, c], parts[r, c + 1])
        return out

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge rank (or ``NEVER``) and joined id of each pair of neighbouring parts."""
        pairs = left.astype(np.int64) << 32 | right
        found = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[found] == pairs, self.rank[found], np.int32(NEVER)), self.joined[found]

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same merges in the same order, with a heap of the pairs and links between the parts left."""
        n = len(parts)
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        heap = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < n and (found := self.ranked.get(parts[i] << 32 | parts[after[i]])):
                heapq.heappush(heap, (found[0], i, parts[i], parts[after[i]], found[1]))

        for i in range(n - 1):
            offer(i)
        while heap:
            _, i, left, right, joined = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j >= n or parts[j] != right:
                continue
            parts[i], parts[j] = joined, -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [p for p in parts if p >= 0]

    def encode(self, texts: list[str]) -> list[str]:
        """Ids of each text as decimal numbers joined by commas; strings of special tokens get the tokens' ids."""
        found = [self._split_words(text) for text in texts]
        new = list(set().union(*found).difference(self.known))
        if len(self.known) + len(new) > REMEMBERED:
            self.known = dict(self.special_ids)
            new = list(set().union(*found).difference(self.known))
        for word, ids in zip(new, self.merge([w.encode() for w in new]), strict=True):
            self.known[word] = ",".join(map(str, ids))
        known = self.known
        return [",".join([known[w] for w in words]) for words in found]

    def _split_words(self, text: str) -> list[str]:
        try:
            text.encode("latin-1")
            find = self.latin_pattern.findall
        except UnicodeEncodeError:
            find = self.pattern.findall
        if not any(token in text for token in self.special_ids):
            return find(text)
        parts = self.special.split(text)  # texts between special tokens, and at odd places the tokens
        return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else find(part))]

    def decode(self, ids: str) -> str:
        """The text of such ids; bytes that are not valid UTF-8 become replacement characters."""
        return b"".join(map(self.pieces.__getitem__, ids.split(","))).decode("utf-8", "replace") if ids else ""


_codecs: dict[str, BytePairCodec] = {}


def _codec(definition: str) -> BytePairCodec:
    """This worker's codec for a vocabulary; it outlives a task, and only the last one is kept."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = BytePairCodec(definition)
    return _codecs[key]


def read_vocabulary(path: str) -> str:
    """The contents of a vocabulary file; the file has to be where the driver can read it."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_and_decode(docs: DataFrame, definition: str, text_column: str = "text", keep_ids: bool = True) -> DataFrame:
    """``docs`` with the encoded text and what it decodes to.

    Added columns: n_tokens, ids_sha256 (of the decimal ids joined by commas), decoded_sha256 and, with
    ``keep_ids``, token_ids.  A null or empty text has no ids and decodes to an empty text.  The other columns, the
    text included, pass unchanged, but for columns with the names of the new ones, which are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    added = [T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
             T.StructField("decoded_sha256", T.StringType()), T.StructField("token_ids", T.ArrayType(T.IntegerType()))]
    added = added if keep_ids else added[:-1]
    rest = others(docs, *(field.name for field in added))
    source = docs.select(*rest, F.col(text_column).alias("n_tokens"))  # the text stands where its count will
    schema = T.StructType([*source.schema[:-1], *added])

    def run(batches):
        codec = _codec(shared.value)
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            texts = [x or "" for x in batch["n_tokens"].to_pylist()]
            ids = [x for at in range(0, len(texts), TOGETHER) for x in codec.encode(texts[at:at + TOGETHER])]
            columns = batch.columns[:-1] + [
                pa.array([x.count(",") + 1 if x else 0 for x in ids], pa.int64()),
                pa.array([digest(x) for x in ids]), pa.array([digest(codec.decode(x)) for x in ids])]
            if keep_ids:
                columns.append(pa.array([[*map(int, x.split(","))] if x else [] for x in ids], pa.list_(pa.int32())))
            yield pa.record_batch(columns, names=schema.names)

    return source.mapInArrow(run, schema)
