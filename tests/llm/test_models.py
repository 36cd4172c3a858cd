"""Held-out accuracy of the toxicity chain and the language network, and odd rows."""

import random

import numpy as np

from kerbside.llm import language, toxicity
from kerbside.sources.tables import read_table


def test_chain_tells_toxic_texts_it_has_not_seen(spark):
    """Texts and labels are made up for the test; "vile" and "crude" stand for toxic words."""
    random.seed(1)
    plain = [f"plain{i}" for i in range(300)]
    rows = []
    for i in range(600):
        bad, good = i % 5 == 0, i % 2
        words = random.choices(plain, k=40) + ["vile" if i % 3 else "crude"] * bad
        random.shuffle(words)
        rows.append((i, " ".join(words), int(bad), good))
    docs = spark.createDataFrame([(i, text, "x") for i, text, _, _ in rows], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, bad, good) for i, _, bad, good in rows[:400]] + [(401, None, 1)], "doc_id long, toxic int, quality int")
    chain = toxicity.fit_chain(docs, labels)
    assert [len(weights) for weights, _ in chain.models] == [len(chain.words) + k for k in range(3)]
    again = toxicity.fit_chain(docs.repartition(7), labels.repartition(5))
    for (weights, constant), (others, other) in zip(chain.models, again.models):
        assert np.allclose(weights, others) and np.isclose(constant, other)
    found = {row.doc_id: row.is_toxic for row in toxicity.toxicity(docs, chain).collect()}
    assert np.mean([found[i] == bool(bad) for i, _, bad, _ in rows[400:]]) > 0.97
    assert toxicity.keep_clean(docs, chain).columns == docs.columns
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "plain1 " * 40_000 + "vile")], "doc_id long, text string")
    scores = {row.doc_id: row for row in toxicity.toxicity(odd, chain).collect()}
    assert [scores[i].is_toxic for i in (1, 2, 3, 4)] == [False, False, False, True]


def test_chain_without_labels_finds_nothing(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    chain = toxicity.fit_chain(docs, spark.createDataFrame([], "doc_id long, toxic int, quality int"))
    assert [row.is_toxic for row in toxicity.toxicity(docs, chain).collect()] == [False]


def test_languages_of_held_out_documents(spark, medium):
    docs = read_table(spark, medium, "documents")
    model = language.fit_languages(docs.where(~language.is_held_out()))
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "12 34 !?"), (-4, "½ ² Ⅷ ٣")], "doc_id long, text string")
    found = {row.doc_id: row for row in language.languages(docs.select("doc_id", "text").unionByName(odd), model).collect()}
    assert [(found[i].lang_pred, found[i].score) for i in (-1, -2, -3, -4)] == [("und", 0.0)] * 4
    held_out = docs.where(language.is_held_out()).where("text is not null and lang is not null")
    right = [found[row.doc_id].lang_pred == row.lang for row in held_out.select("doc_id", "lang").collect()]
    assert np.mean(right) > 0.95


def test_gradients_equal_small_differences():
    rng = np.random.Generator(np.random.PCG64(3))
    weights = {name: value.astype(np.float64) for name, value in language._start(rng, 3).items()}
    data, target = rng.integers(0, 256, (6, 4)), np.array([0, 1, 2, 1])

    def loss(w):
        p = language._probabilities(w, language._states(w, "f", data), language._states(w, "b", data))
        return -np.log(p[:, np.arange(4), target]).mean()

    grads = language._gradients(weights, data, target)
    for name, at in (("state_zf", (1, 2)), ("state_rb", (0, 3)), ("state_nf", (4, 4)), ("out_b", (2, 1)), ("in_nb", (data[2, 1], 5))):
        moved = {k: v.copy() for k, v in weights.items()}
        moved[name][at] += 1e-2
        up = loss(moved)
        moved[name][at] -= 2e-2
        assert abs((up - loss(moved)) / 2e-2 - grads[name][at]) < 2e-4
