"""Operators on documents against plain Python versions, on small rows with odd cases among them."""

import collections
import hashlib
import itertools
import math
import os
import re

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from placepulse.llm import ngram_join
from placepulse.llm.bpe import encode_and_decode, read_vocabulary
from placepulse.llm.frequent_lines import drop_frequent_lines
from placepulse.llm.jobs import SHARED_LINES_SQL
from placepulse.llm.latent_retrieval import find_benchmark_items
from placepulse.llm.ngram_join import fragment_keys, similar_documents
from placepulse.llm.repeated_spans import remove_repeats
from placepulse.llm.segment_lattice import Lattice, fit_words, read_pieces, score_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BASE = " ".join(f"word{i * 7 % 97} item{i}" for i in range(60))
# Made-up texts: nulls, empty ones, repeats, near copies, periodic and non-ASCII ones.
TEXTS = [None, "", " \t\n", BASE, BASE, BASE.upper(), BASE + " tail", BASE.replace("item30", "other"), "two words", "Two WORDS",
         "a" * 450, "ab" * 150, "x" * 200, "é" * 150, "ß ñ 漢字 \U0001f600 " * 30, "The quick brown fox. " * 20,
         "k" + "The quick brown fox. " * 12, "one\n\ntwo\n One \nthree", "a<|endoftext|>b  c's", "\x85   x\x1c", *["menu\nline " + str(i) for i in range(12)]]


def fold_case(text):
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string").repartition(3).cache()


def empty(docs):
    return docs.where("false")


def test_fragments_of_similar_sets_agree():
    rng = np.random.default_rng(5)
    pairs = 0
    for percent, _ in itertools.product((80, 90), range(400)):
        left = np.unique(rng.integers(0, 2**63, int(rng.integers(3, 300))).astype(np.uint64))
        cut = rng.integers(0, len(left) * (100 - percent) // percent + 2)
        right = np.union1d(left[cut // 2:], rng.integers(0, 2**63, cut - cut // 2).astype(np.uint64))
        both = len(np.intersect1d(left, right))
        if both < len(np.union1d(left, right)) and 100 * both >= percent * (len(left) + len(right) - both):
            pairs += 1
            # Whichever n-grams count as frequent, similar sets share a key.
            for part in (0, 0.1, 0.5, 1):
                frequent = np.union1d(left, right)
                frequent = frequent[rng.random(len(frequent)) < part]
                assert len(np.intersect1d(fragment_keys(left, percent, frequent), fragment_keys(right, percent, frequent)))
    assert pairs > 300


def test_sets_have_no_more_keys_than_differences_allow():
    rng = np.random.default_rng(7)
    for n in (40, 150, 300, 1000):
        grams = np.unique(rng.integers(0, 2**64, n, dtype=np.uint64))
        # A set belongs to one or two size classes, whose sets differ in at most a quarter of 1.5 and of 1.25 times its n-grams.
        assert len(fragment_keys(grams, 80)) <= 0.25 * (1.5 + 1.25) * n + 2


def test_shared_passages_bring_no_texts_together():
    rng = np.random.default_rng(6)
    passage = rng.integers(0, 2**63, 60).astype(np.uint64)
    sets = [np.union1d(passage, rng.integers(0, 2**63, 400).astype(np.uint64)) for _ in range(300)]
    keys = np.concatenate([np.unique(fragment_keys(s, 80, np.sort(passage))) for s in sets])
    assert len(np.unique(keys)) == len(keys)


def test_frequent_fragments_lose_no_link(spark, docs, monkeypatch):
    plain = {tuple(r) for r in similar_documents(docs, 3, 80).collect()}
    for name, value in (("SAMPLE", 1000), ("PARTS", 3)):
        monkeypatch.setattr(ngram_join, name, value)
    assert {tuple(r) for r in similar_documents(docs, 3, 80).collect()} == plain


@pytest.mark.parametrize(("k", "percent"), [(3, 90), (5, 80)])
def test_similar_documents(docs, k, percent):
    sets = {}
    for i, text in enumerate(TEXTS):
        words = WORD.findall(fold_case(text))
        sets[i] = {tuple(words[j:j + k]) for j in range(max(1, len(words) - k + 1))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:  # smallest label among linked documents, until nothing changes
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                root[a] = root[b] = min(root[a], root[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, k, percent).collect()}
    assert found == {i: (len(sets[i]), root[i]) for i in sets}
    assert similar_documents(empty(docs), k, percent).count() == 0


def test_repeated_spans(docs):
    data = [(t or "").encode() for t in TEXTS]
    seen = collections.Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    expected = {}
    for number, d in enumerate(data):
        gone = [False] * len(d)
        for i in range(len(d) - 199):
            if seen[d[i:i + 200]] > 1:
                gone[i:i + 200] = [True] * 200
        kept = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        runs = sum(1 for value, _ in itertools.groupby(gone) if value)
        expected[number] = (len(d), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    assert {r[0]: tuple(r[1:]) for r in remove_repeats(docs).collect()} == expected
    assert remove_repeats(empty(docs)).count() == 0


def test_frequent_lines_match_sql(docs):
    result = drop_frequent_lines(docs)
    assert result.columns == ["doc_id", "text", "key", "n_lines", "n_dropped"]
    found = {(r.doc_id, r.n_lines, r.n_dropped, r.sha) for r in result.withColumn("sha", F.sha2("text", 256)).collect()}
    connection = duckdb.connect()
    connection.register("documents", docs.toPandas())
    assert found == set(connection.execute(SHARED_LINES_SQL).fetchall())
    assert sum(r[2] for r in found) == 12
    repeated = drop_frequent_lines(docs.sparkSession.createDataFrame([(None, "same\nown")] * 10, "doc_id long, text string"))
    assert {tuple(r) for r in repeated.collect()} == {(None, "", 2, 2)}
    assert drop_frequent_lines(empty(docs)).count() == 0


def test_tokens_match_the_tokenizers_library(docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    for row in encode_and_decode(docs, read_vocabulary(path)).collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == ids and row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()


def test_base_score_of_the_language_model(docs):
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    learn = [i % 3 != 0 for i in range(len(TEXTS))]
    tokens = [[*WORD.findall(fold_case(t)), None] for t in TEXTS]
    counts = collections.Counter(w for words, use in zip(tokens, learn, strict=True) if use for w in words)
    norm = sum(counts.values()) + len(counts) + 1
    found = {r.doc_id: r for r in score_texts(docs, fit_words(docs, F.col("doc_id") % 3 != 0, pieces)).collect()}
    assert len(found) == len(TEXTS)
    for i, words in enumerate(tokens):
        row = found[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), sum(counts.values()))
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / norm) for w in words))
        assert -1e6 < row.score < 0
    assert score_texts(empty(docs), fit_words(empty(docs), F.lit(True), pieces)).count() == 0


def test_all_segmentations_of_long_words_and_pieces_count(monkeypatch):
    # Made-up words and pieces; some words are longer than a part, and some pieces than 16 bytes.
    pieces = ["▁a", "a", "ab", "ba", "▁ab", "漢字", "字", "достоприме", "▁x"]
    lattice = Lattice([p.encode() for p in pieces], np.log(np.arange(1, len(pieces) + 1) / 40))
    chances = {(False, bytes([b])): 1e-7 for b in range(256) if not 65 <= b <= 90} | {(True, b""): 1e-3}
    for i, piece in enumerate(pieces):
        key = piece.startswith("▁"), piece.removeprefix("▁").encode()
        chances[key] = chances.get(key, 0) + (i + 1) / 40
    total = sum(chances.values())

    def score(word):
        sums = [math.log(chances[True, b""] / total)]
        for end in range(1, len(word) + 1):
            ways = [sums[i] + math.log(chances[False, word[i:end]] / total) for i in range(end) if (False, word[i:end]) in chances]
            ways += [math.log(chances[True, word[:end]] / total)] if (True, word[:end]) in chances else []
            sums.append(max(ways) + math.log(sum(math.exp(w - max(ways)) for w in ways)))
        return sums[-1]

    words = [w.encode() for w in ("a", "abab", "ab" * 40, "漢字" * 30, "x" + pieces[7] * 3, "ba" * 24 + "b", pieces[7])]
    counts = []
    for part in (1 << 17, 50):
        monkeypatch.setattr("placepulse.llm.segment_lattice.PART", part)
        counts.append(np.zeros(len(lattice.scores)))
        assert lattice.words(pa.array(words, pa.binary()), counts[-1]) == pytest.approx([score(w) for w in words])
    assert counts[0] == pytest.approx(counts[1])
    # The expected counts are the derivatives of the score by the pieces' log probabilities.
    for i in np.flatnonzero(counts[0] > 0.01):
        scores = lattice.scores
        lattice.scores = scores + 1e-5 * (np.arange(len(scores)) == i)
        changed = lattice.words(pa.array(words, pa.binary())).sum()
        lattice.scores = scores
        assert (changed - lattice.words(pa.array(words, pa.binary())).sum()) / 1e-5 == pytest.approx(counts[0][i], rel=1e-3)


def test_pieces_are_fitted_on_all_words(spark):
    # Made-up words, more than a few tasks take.
    words = [f"{'ab' if i % 7 else 'the'}{i:x}" for i in range(130_000)]
    docs = spark.createDataFrame([(i, " ".join(words[i::50])) for i in range(50)], "doc_id long, text string")
    pieces = [b"ab", b"the", b"0", b"1f", "▁the".encode()], np.log([0.3, 0.2, 0.2, 0.2, 0.1])
    model = fit_words(docs, F.lit(True), pieces, rounds=1)
    lattice, column = Lattice(*pieces), pa.array([w.encode() for w in words], pa.binary())
    expected = np.full(len(lattice.scores), 1e-3)
    lattice.words(column, expected)
    lattice.scores = np.log(expected / expected.sum())
    spelled = np.log1p(-model.known_share) + lattice.words(column)
    scores = np.logaddexp(np.log(model.known_share / model.tokens), spelled) / np.log(10)
    assert model.words.agg(F.sum("lm")).first()[0] == pytest.approx(scores.sum(), rel=1e-9)


def test_benchmark_items_are_found(spark):
    item = "Which river crosses the old town of Lindholm before it meets the northern sea? It is the Varga."
    loose = item.replace("crosses", "runs through").replace("meets", "joins").replace("northern", "cold")
    filler = " ".join(f"filler{i % 50} text{i}" for i in range(200))
    rows = [(1, f"{filler} {item} {filler}"), (2, item.upper()), (3, f"{filler} {loose}"), (4, filler), (5, None), (6, "")]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_benchmark_items(texts, items).collect()} == {(1, 7), (2, 7), (3, 7)}
    assert find_benchmark_items(texts, empty(items)).count() == find_benchmark_items(empty(texts), items).count() == 0


def test_paraphrased_benchmark_items_are_found(spark):
    # Made-up items: of one sentence, and of a question with its answer.  The paraphrases share 60 to 80 % of the words.
    one = "The old lighthouse of Marwick was painted green by seven retired sailors during the winter of the great flood"
    two = "Which metal did the smiths of Torvane melt for the bells of their harbour chapel? They melted blue osmiridium."
    loose = [one.replace("old", "ancient").replace("painted", "coloured").replace("retired", "former").replace("during", "in")
             .replace("great", "big"),
             two.replace("Which", "What").replace("smiths", "workers").replace("melt ", "use ").replace("harbour", "port")
             .replace("They melted", "It was")]
    wrong = loose[1].replace("blue osmiridium", "plain copper")
    filler = " ".join(f"filler{i % 50} text{i} they was the of it" for i in range(200))
    texts = spark.createDataFrame([(i, f"{filler} {t} {filler}") for i, t in enumerate([*loose, wrong])], "doc_id long, text string")
    items = spark.createDataFrame([(0, one), (1, two)], "item_id long, text string")
    found = find_benchmark_items(texts, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1)}
    assert all(0.6 <= r.common_share < 0.8 and r.has_answer for r in found)


def test_short_benchmark_items_are_found_among_words_of_other_items(spark):
    # Made-up words, drawn with falling frequency; items and texts share them.
    rng = np.random.default_rng(3)
    draw = lambda n: " ".join(f"w{int(x)}" for x in 3000 ** rng.random(n))
    items = [draw(5 + i % 6) for i in range(600)]
    texts = [f"{draw(60)} {item} {draw(60)}" for item in items]
    found = find_benchmark_items(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"),
                                 spark.createDataFrame([*enumerate(items)], "item_id long, text string"))
    whole = {r.doc_id for r in found.where("doc_id = item_id and common_share = 1 and has_answer").collect()}
    assert whole == set(range(len(items)))


def test_very_short_and_unspaced_benchmark_items_are_found(spark):
    # Made-up items; the Chinese and Thai ones have no blanks between words.
    items = ["Blue osmiridium bells", "Torvane", "古い灯台は七人の船乗りによって緑色に塗られた", "旧灯塔在大洪水的冬天被七名退休水手涂成了绿色。它是什么颜色？绿色。",
             "ประภาคารเก่าถูกทาสีเขียวในฤดูหนาว"]
    filler = " ".join(f"filler{i % 50} text{i}" for i in range(100))
    texts = [f"{filler} {item} {filler}" for item in items] + [f"{filler} blue bells of osmiridium", "其他" + items[3] + "其他文字", "水手涂成了"]
    found = find_benchmark_items(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"),
                                 spark.createDataFrame([*enumerate(items)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i in range(5)} | {(6, 3)}
