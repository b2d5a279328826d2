"""Trained models on held-out rows, and vector search against brute force."""

import random

import numpy as np
from pyspark.sql import functions as F

from placepulse.llm import language_id
from placepulse.llm.example_votes import BlockMaxIndex, fit_votes, vote
from placepulse.llm.language_id import identify_language, train_language_model
from placepulse.llm.rule_ensemble import fit_rules, text_statistics
from placepulse.llm.vantage_trees import nearest_neighbours


def words(rng, syllables, n=60):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n))


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(3)
    points = rng.integers(-4, 5, (700, 4)).astype(float)  # many equal distances
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(900, None), (901, [0.0] * 4), (902, [1.0, float("nan"), 0.0, 0.0]), (None, [1.0] * 4),
                                                              (5, points[5].tolist()), (903, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0 OR vec_id > 900"), shard_rows=150, block_rows=3)
    result = {}
    for r in found.orderBy("query_id", "rank").collect():
        result.setdefault(r.query_id, []).append((round(r.score, 9), r.vec_id))
    usable = [i for i in range(700) if points[i].any()]
    expected = {q: sorted((round(float(np.linalg.norm(points[q] - points[i])), 9), i) for i in usable if i != q)[:10]
                for q in range(0, 700, 100) if points[q].any()}
    assert result == expected
    assert nearest_neighbours(vectors.where("false"), vectors).count() == 0


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    kinds = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "ei"], "cc": ["ção", "lh", "ou"]}
    rows = [(i, words(rng, kinds[k]), k) for i, k in enumerate(rng.choices([*kinds], k=150))]
    odd = [(900, None, "aa"), (901, "", "bb"), (902, "12 34 !", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify_language(docs, train_language_model(docs.where("doc_id % 3 <> 0"))).collect()}
    assert all(found[i].lang_pred == k and found[i].score > 0.9 for i, _, k in rows)
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i, _, _ in odd)
    untrained = identify_language(docs, train_language_model(docs.where("false")))
    assert {r.lang_pred for r in untrained.collect()} == {"und"}


def test_languages_beyond_one_matrix(spark, monkeypatch):
    # Made-up languages, each with letters of its own.
    rows = [(i, f"{chr(0x4e00 + 3 * i)}{chr(0x4e01 + 3 * i)} " * 5, f"l{i:03}", "clash") for i in range(501)]
    docs = spark.createDataFrame([*rows, (900, None, None, "")], "doc_id long, text string, lang string, score string")
    model = train_language_model(docs)
    found = {r.doc_id: r for r in identify_language(docs, model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang, _ in rows) and found[900].lang_pred == "und"
    monkeypatch.setattr(language_id, "TOGETHER", 10_000)
    for r in identify_language(docs, model).collect():
        assert r.lang_pred == found[r.doc_id].lang_pred and abs(r.score - found[r.doc_id].score) < 1e-9


def test_nearest_examples_against_all_cosines():
    rng = np.random.default_rng(4)
    terms = 6000  # more than a few thousand terms take part
    vectors = []
    for i in range(900):
        number = np.unique((terms * rng.random(12) ** 3).astype(int)) if i % 50 else np.arange(3)  # some are equal
        weight = rng.random(len(number)) + 0.1 if i % 50 else np.ones(3)
        vectors.append((number, weight / np.linalg.norm(weight)))
    dense = np.zeros((900, terms))
    for i, (number, weight) in enumerate(vectors):
        dense[i, number] = weight
    ids = rng.permutation(900)
    index = BlockMaxIndex(vectors, ids)
    for i in range(0, 900, 30):
        found, near = index.search(*vectors[i], 15)
        cosines = np.round(dense @ dense[i], 12)
        expected = [j for j in np.lexsort((ids, -cosines)) if cosines[j] > 0][:15]
        assert found.tolist() == expected and np.allclose(near, cosines[expected])


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(2)
    bad = ["scoundrel", "villain", "rotterish", "rottering"]  # made-up insults
    rows = []
    for i in range(400):
        text, toxic = words(rng, ["na", "re", "lo", "ti", "su"]), i % 4 == 0
        rows.append((i, text + " " + " ".join(rng.sample(bad, 2)) if toxic else text, int(toxic)))
    rows += [(900, None, None), (901, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = {r.doc_id: r for r in vote(docs, fit_votes(docs.where("doc_id % 5 <> 0"))).collect()}
    assert all((found[i].score >= 0.3) == bool(toxic) for i, _, toxic in rows)
    assert found[0].evidence and not found[900].evidence
    assert {r.score for r in vote(docs, fit_votes(docs.where("false"))).collect()} != {None}


def test_quality_of_held_out_texts(spark):
    rng = random.Random(3)
    rows = []
    for i in range(300):
        text = words(rng, ["na", "re", "lo", "ti", "su", "be"])
        rows.append((i, text if i % 3 else text.upper().replace(" ", "!! "), int(i % 3 > 0)))
    docs = spark.createDataFrame(rows + [(900, None, None)], "doc_id long, text string, label int")
    statistics = text_statistics(F.col("text"))
    table = docs.select("doc_id", "label", *(c.alias(n) for n, c in statistics.items())).cache()
    model = fit_rules(table.where("doc_id % 4 <> 1"), [*statistics])
    scored = {r.doc_id: r.score for r in table.select("doc_id", model.score().alias("score")).collect()}
    assert all((scored[i] >= 0.3) == bool(label) for i, _, label in rows) and 0 <= scored[900] <= 1
    one_label = fit_rules(table.where("label = 1"), [*statistics])
    assert not one_label.rules and table.select(one_label.score().alias("s")).first().s > 0.9
