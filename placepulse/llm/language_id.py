"""Language identification with multinomial naive Bayes over hashed character n-grams.

Training counts every n-gram bucket per language over all training texts; the
counts are summed in Spark and give a log-probability matrix of fixed size
(buckets x languages), which is broadcast.  Scoring sums the matrix rows of a
text's n-grams with numpy, a batch of texts at a time.  Many languages are
scored in turns, so that the matrix keeps its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import others, stored

SIZES = (2, 3)
BUCKETS = 1 << 14
#: Languages of one broadcast matrix (64 KB each); more are scored in turns.
TOGETHER = 500
UNKNOWN = "und"
_CHARS = 1 << 19


@dataclass
class LanguageModel:
    languages: list[str]  # sorted
    prior: np.ndarray  # log probability of each language
    counts: DataFrame  # lang, and the n-gram buckets with their numbers
    smoothing: float

    def table(self, first: int) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Up to ``TOGETHER`` languages from number ``first`` on: names, priors, and log probabilities of the buckets."""
        names = self.languages[first:first + TOGETHER]
        table = np.full((len(names), BUCKETS), self.smoothing)
        if names:
            for row in self.counts.where(F.col("lang").between(names[0], names[-1])).collect():
                table[names.index(row.lang), row.buckets] += row.numbers
        return names, self.prior[first:first + TOGETHER], np.log(table / table.sum(1, keepdims=True)).astype(np.float32)


def _grams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
    """Runs of texts: number of the first, where each text's n-grams end, and bucket numbers for each n-gram size.

    N-grams run over code points in lower case, with white space, digits and signs as they stand; a blank is put
    before each text, so that n-grams never span two texts.
    """
    values = pc.utf8_lower(pc.fill_null(texts, "")).to_pylist()
    at = 0
    while at < len(values):
        to, n = at, 0
        while to < len(values) and (to == at or n + len(values[to]) < _CHARS):
            n += len(values[to]) + 1
            to += 1
        run = values[at:to]
        codes = np.frombuffer((" " + " ".join(run) + "  ").encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.cumsum([len(x) + 1 for x in run])
        found = []
        for size in SIZES:
            mixed = np.zeros(ends[-1], np.uint32)
            for j in range(size):
                mixed = mixed * np.uint32(0x01000193) ^ codes[j:j + ends[-1]]
            mixed *= np.uint32(0x9E3779B1)
            found.append((mixed >> np.uint32(18)).astype(np.int64) & (BUCKETS - 1))
        yield at, ends, found
        at = to


def train_language_model(docs: DataFrame, text_column: str = "text", lang_column: str = "lang",
                         smoothing: float = 0.5) -> LanguageModel:
    """Count n-grams per language over all rows of ``docs`` whose text and language are not null."""
    def summed(totals, texts):
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.record_batch({"lang": pa.array([lang] * (len(used) + 1), pa.string()),
                                   "bucket": pa.array(np.append(used, -1), pa.int32()),
                                   "n": pa.array(np.append(total[used], texts[lang]), pa.int64())})

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        texts: dict[str, int] = {}
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                rows = batch["text"].filter(pc.equal(batch["lang"], lang))
                texts[lang] = texts.get(lang, 0) + len(rows)
                total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for _, _, found in _grams(rows):
                    for buckets in found:
                        total += np.bincount(buckets, minlength=BUCKETS)
                if len(totals) >= TOGETHER:
                    yield from summed(totals, texts)
                    totals.clear()
                    texts.clear()
        yield from summed(totals, texts)

    counted = F.col("bucket") >= 0  # the number of texts stands under bucket -1
    rows = stored(docs.where(F.col(text_column).isNotNull() & F.col(lang_column).isNotNull())
                  .select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang"))
                  .mapInArrow(count, "lang string, bucket int, n long")
                  .groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
                  .groupBy("lang").agg(F.sum(F.when(~counted, F.col("n"))).alias("texts"),
                                       F.collect_list(F.when(counted, F.struct("bucket", "n"))).alias("grams"))
                  .select("lang", "texts", F.col("grams.bucket").alias("buckets"), F.col("grams.n").alias("numbers")), "language-counts")
    texts = sorted(rows.select("lang", "texts").collect())
    prior = np.array([n for _, n in texts], float)
    return LanguageModel([lang for lang, _ in texts], np.log(prior / max(1.0, prior.sum())), rows, smoothing)


def identify_language(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """``docs`` without the text, with ``lang_pred`` and ``score``, its probability among the model's languages.

    ``und`` with score 0 stands for null texts, texts without any letter, and everything if the model has seen no
    language.  Equal probabilities go to the language that sorts first.  Columns of ``docs`` with the names of the new
    ones are replaced; repeated rows are scored each.
    """
    letters = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))
    names = others(docs, text_column, "lang_pred", "score")
    scored = docs.select((F.struct(*names) if names else F.lit(0)).alias("rest"), F.when(letters, F.col(text_column)).alias("text"), F.lit(UNKNOWN).alias("lang"),
                         F.lit(float("-inf")).alias("top"), F.lit(0.0).alias("total"))
    for first in range(0, len(model.languages), TOGETHER):
        scored = _compared(stored(scored, "language-turn") if first else scored, *model.table(first))
    return scored.select(*(F.col("rest")[c].alias(c) for c in names), F.col("lang").alias("lang_pred"),
                         F.when(F.col("total") > 0, 1 / F.col("total")).otherwise(0.0).alias("score"))


def _compared(scored: DataFrame, names: list[str], prior: np.ndarray, table: np.ndarray) -> DataFrame:
    """Compare each text's best language so far with further ones.

    ``top`` is the log probability of the best language with the text, and ``total`` the sum over all languages
    relative to it.
    """
    shared = scored.sparkSession.sparkContext.broadcast((names, prior, table))

    def compare(batches):
        names, prior, table = shared.value
        for batch in batches:
            known = pc.is_valid(batch["text"]).to_numpy(zero_copy_only=False)
            langs = np.array(batch["lang"].to_pylist(), object)
            top, total = (batch[c].to_numpy(zero_copy_only=False).copy() for c in ("top", "total"))
            for at, ends, found in _grams(batch["text"]):
                begins, run = np.concatenate(([0], ends[:-1])), slice(at, at + len(ends))
                sums = np.array([sum(np.add.reduceat(row[b], begins, dtype=np.float64) for b in found) for row in table]) + prior[:, None]
                best = sums.argmax(0)
                new = np.maximum(top[run], sums.max(0))
                langs[run] = np.where(known[run] & (sums.max(0) > top[run]), np.array(names, object)[best], langs[run])
                total[run] = np.where(known[run], total[run] * np.exp(top[run] - new) + np.exp(sums - new).sum(0), 0)
                top[run] = new
            yield pa.record_batch([batch["rest"], batch["text"], pa.array(langs, pa.string()), pa.array(top), pa.array(total)],
                                  names=["rest", "text", "lang", "top", "total"])

    return scored.mapInArrow(compare, scored.schema)
