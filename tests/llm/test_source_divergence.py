"""Source divergence against a plain version that compares every two sources term by term."""

import collections
import random
import re

import pytest

from placepulse.llm import source_divergence as module
from placepulse.llm.source_divergence import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plainly_compared(rows, min_docs, top):
    rows = [tuple(v or "" for v in r) for r in rows]
    groups = collections.defaultdict(collections.Counter)
    in_docs = collections.defaultdict(collections.Counter)
    for text, lang, source in rows:
        terms = TERM.findall(text.translate({i: i + 32 for i in range(65, 91)}))
        groups[lang, source].update(terms)
        in_docs[lang].update(set(terms))
    result = set()
    for lang in {r[1] for r in rows}:
        kept = [t for t, n in in_docs[lang].items() if n >= min_docs]
        sources = {s: c for (k, s), c in groups.items() if k == lang}

        def shares(counts):
            size = sum(counts[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // size for t in kept}

        everywhere = shares(sum(sources.values(), collections.Counter()))
        p = {s: shares(c) for s, c in sources.items()}
        f = lambda a, b: (a - b) ** 2 // (a + b)
        for s, counts in sources.items():
            pairs = [(-sum(f(p[s][t], p[o][t]) for t in kept), o.encode(), o) for o in sources if o != s]
            terms = [(-f(p[s][t], everywhere[t]), t.encode(), t) for t in kept if counts[t] and p[s][t] > everywhere[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                result |= {(lang, s, part, item, -value, i) for i, (value, _, item) in enumerate(found, 1)}
    return result


def made_up_documents():
    rng = random.Random(7)
    words = ["The", "the", "été", "Ça", "漢字", "x1y", "a-b", "__", "word", "Ünder", *[f"w{chr(97 + i)}" for i in range(20)]]
    rows = [(" ".join(rng.choices(words, range(len(words), 0, -1), k=rng.randrange(40))), rng.choice(["en", "en", "de", None]),
             rng.choice(["big"] * 9 + ["b", "c", "é", None, ""])) for _ in range(300)]
    return rows + [(None, "en", "silent"), ("", "fr", "a"), ("rare words", "fr", "b"), (None, None, None), ("alone " * 50, "it", "only")] + rows[:5] * 3


@pytest.mark.parametrize(("min_docs", "nodes"), [(10, 1_000_000), (1, 1_000_000), (40, 3)])
def test_agrees_with_plain_version(spark, monkeypatch, min_docs, nodes):
    rows = made_up_documents()
    docs = spark.createDataFrame([(*r, 5) for r in rows], "text string, lang string, source string, term int").repartition(3)
    got = [tuple(r) for r in source_divergence(docs, min_docs, 4).collect()]
    assert len(got) == len(set(got)) and set(got) == plainly_compared(rows, min_docs, 4)


def test_shares_of_very_large_counts(spark):
    numbers = [(3 * 10**14 + 7, 9 * 10**14, 12345), (0, 0, 1), (0, 10, 3)]
    got = [r[0] for r in spark.createDataFrame(numbers, "c long, n long, v long").selectExpr("*")
           .select(module.share(*(module.F.col(c) for c in "cnv"))).collect()]
    assert got == [1 + 10**9 * (c + 2) // (n + 2 * v) for c, n, v in numbers]


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).collect() == []


def test_long_texts_are_cut_between_terms(monkeypatch):
    monkeypatch.setattr(module, "PART", 4)
    text = "Some longer text, été und mehr " * 5
    assert [t for part in module._terms(text) for t in part] == [t.lower().encode() for t in TERM.findall(text)]
