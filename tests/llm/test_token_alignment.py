"""Token alignment against a plain version that encodes whole texts and compares all pairs of tokens."""

import collections
import hashlib
import os
import random

import pytest

from placepulse.llm import token_alignment
from placepulse.llm.hot_keys import join_groups
from placepulse.llm.token_alignment import Aligner, align_tokenizers

# Made-up texts: nulls, empty ones, blanks of all kinds, repeats, special tokens, bytes without a piece of their own.
TEXTS = [None, "", " ", "  ", "a", " a", "a ", "a  ", "a \n b\n\n  c", "one two two", "one two two", "ONE two", "tab\tline\r\n x;\r\n", "<s> a</s>",
         "b<|endoftext|> c", "<0x41> don't", "▁ under ▁score", "漢字かな交じり 文 \U0001f600", "\x85 \xa0 　 x\x1c y", "é" * 40 + " " * 30 + "z",
         "return (x);\n    }\n", "x" * 300, "12 345,678.90", "мир и труд " * 20]


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def plainly_aligned(texts, vocabularies):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_str(vocabularies[0]), SentencePieceProcessor(model_proto=vocabularies[1])
    first.encode_special_tokens = True
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in own]
    byte = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(other)}

    def spans(pieces):
        ends, at = [], 0
        for p in pieces:
            ends.append((at, at + len(p)))
            at += len(p)
        return ends

    found = []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False) if text else None
        b = second.encode(text) if text else []
        x = [bytes(byte[c] for c in t) for t in a.tokens] if text else []
        y = [bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(x) == b"".join(y) == (" " + text).encode():
            found.append(([], [], [], []))
            continue
        x, y = spans(x), spans(y)
        links = [(a.ids[i], b[j]) for i, s in enumerate(x) for j, t in enumerate(y) if s[0] < t[1] and t[0] < s[1]]
        cuts = sorted({e for _, e in x} & {e for _, e in y})
        groups = [",".join(str(a.ids[i]) for i, s in enumerate(x) if lo < s[1] <= hi) + "|" + ",".join(str(b[j]) for j, t in enumerate(y) if lo < t[1] <= hi)
                  for lo, hi in zip([0, *cuts], cuts)]
        found.append((x, y, groups, links))
    counts = collections.Counter(p for *_, links in found for p in set(links))
    most = collections.defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    return [(len(x), len(y), len(groups), len(links), sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for x, y, groups, links in found]


def made_up_texts():
    rng = random.Random(3)
    alphabet = [" ", " ", "  ", "\n", "\t", "a", "The", "ing", "é", "漢", "'s", "9", ".", "▁", "-"]
    return TEXTS + ["".join(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(150)]


@pytest.mark.parametrize("frequent", [1 << 18, 4])
def test_measures_agree_with_whole_texts(spark, vocabularies, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)  # with 4, nearly all pairs are counted by a join
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, pairs int")
    got = {r[0]: tuple(r[1:]) for r in align_tokenizers(docs, *vocabularies).collect()}
    assert [got[i] for i in range(len(texts))] == plainly_aligned(texts, vocabularies)
    assert any(r[0] for r in got.values())


def test_cut_texts_give_the_same(vocabularies, monkeypatch):
    texts = [t or "" for t in made_up_texts()]
    whole = Aligner(*vocabularies).align(texts)
    for name, value in (("PART", 3), ("REMEMBERED_WORDS", 5)):
        monkeypatch.setattr(token_alignment, name, value)
    cut = Aligner(*vocabularies).align(texts)
    assert (whole[0] == cut[0]).all() and whole[1] == cut[1] and all((x == y).all() for x, y in zip(whole[2], cut[2]))


def test_no_documents(spark, vocabularies):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *vocabularies).collect() == []


def test_hot_keys_are_joined_once(spark):
    rows = spark.createDataFrame([(i, 0 if i % 3 else i) for i in range(3000)] + [(-1, None)], "id long, key long")
    groups = rows.where("key IS NOT NULL").groupBy("key").count()
    joined = {r.id: (r.key, r["count"]) for r in join_groups(rows, groups, "key", "count").collect()}
    assert joined == {i: (0, 2001) if i % 3 or not i else (i, 1) for i in range(3000)}
