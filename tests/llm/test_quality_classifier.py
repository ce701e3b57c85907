"""Held-out accuracy on made-up good texts and junk, and odd rows."""

import numpy as np

from procurelens.llm import quality_classifier as Q


def test_held_out_accuracy(spark, make_words):
    good = [make_words(i, 60).capitalize() + "." for i in range(300)]
    junk = [make_words(i, 60).replace(" ", "### ") if i % 2 else make_words(i, 60).upper() for i in range(300, 420)]
    rows = list(enumerate(good + junk))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 300)) for i, _ in rows if i % 3], "doc_id long, quality int")
    model = Q.fit(docs, labels)
    scores = {r.doc_id: r.score for r in Q.with_score(docs, model).collect()}
    held_out = [i for i, _ in rows if i % 3 == 0]
    assert np.mean([(scores[i] >= 0.5) == (i < 300) for i in held_out]) > 0.95


def test_sum_of_squares_equals_all_pairs():
    draw = np.random.default_rng(1)
    model = Q.FactorisationMachine(0.3, draw.normal(size=9), draw.normal(size=(9, 4)))
    places, values = np.array([1, 4, 5, 8]), draw.normal(size=4)
    total = 0.3 + model.weights[places] @ values + sum(
        model.factors[a] @ model.factors[b] * x * y for i, (a, x) in enumerate(zip(places, values)) for b, y in list(zip(places, values))[:i])
    assert np.isclose(model.score(places, values), 1 / (1 + np.exp(-total)))


def test_odd_rows_metadata_and_single_class_labels(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(0, 1), (1, 1), (None, 0), (3, None), (9, 7)], "doc_id long, quality int")
    model = Q.fit(odd_docs, labels, metadata=["n_chars"])
    scored = Q.with_score(odd_docs, model, out="quality_score")
    scores = {r.quality_score for r in scored.collect()}
    assert scored.columns == [*odd_docs.columns, "quality_score"] and len(scores) == 1 and 0.5 < scores.pop() < 1
    assert Q.with_score(no_docs, Q.fit(no_docs, labels)).count() == 0
