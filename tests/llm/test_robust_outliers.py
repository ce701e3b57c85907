"""Counts against plain definitions; outliers among made-up texts."""

import re
from collections import Counter

import numpy as np

from procurelens.llm import robust_outliers as R

WORD = r"[^\x20\x09-\x0D]+"


def counts(text):
    text = text or ""
    found, lines = re.findall(WORD, text), [x for x in text.split("\n") if re.search(WORD, x)]
    often = Counter(zip(found, found[1:], found[2:]))
    covered = {i + k for i, w in enumerate(zip(found, found[1:], found[2:])) if often[w] > 1 for k in range(3)}
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
            len(re.findall("[A-Z]", text)))


def test_counts(odd_texts):
    for text in [*odd_texts, "a b c\na b c\n\n \na b c", "A # b|c <d> " * 5]:
        assert R.text_counts(text) == counts(text)


def test_junk_is_rejected_and_clean_texts_stay(spark, make_words):
    clean = [make_words(i, 100 + i % 50) for i in range(240)]
    junk = [make_words(i, 100).replace(" ", "### ") for i in range(300, 330)]
    rows = [(i, t, "en", "a" if i % 5 else None) for i, t in enumerate(clean + junk)]
    found = {r.doc_id: r for r in R.judged(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(found[i].kept == (i < 240) and not found[i].base_failed for i in found) and len(found) == 270


def test_odd_rows(odd_docs, no_docs):
    found = R.judged(odd_docs).collect()
    assert len(found) == odd_docs.count()
    # Too few rows for any estimate: only the plain limits decide.
    assert all(r.base_failed == (r.n_words < 50 or r.n_repeat_words > r.n_words / 2) and r.kept != r.base_failed for r in found)
    assert R.judged(no_docs).count() == 0


def test_estimates_settle_like_plain_steps(spark):
    draw = np.random.default_rng(5)
    size, core = len(R.STATISTICS), 0.75
    pools = {name: draw.normal(0, 1, (n, size)) @ draw.normal(0, 1, (size, size)) for name, n in (("a", 90), ("b", 400))}
    pools["b"][:100] += 40
    rows = [(name, x.tolist()) for name, vectors in pools.items() for x in vectors]
    found = {r.pool: r for r in R.concentrated(spark.createDataFrame(rows, "pool string, x array<double>").repartition(4), core).collect()}
    part = lambda values, share: np.sort(values, axis=0)[int(np.ceil(share * len(values))) - 1]
    floors = np.diag([least ** 2 for _, least in R.STATISTICS.values()])
    for name, x in pools.items():
        centre, covariance, before = part(x, 0.5), np.diag(((part(x, 0.75) - part(x, 0.25)) / 1.349) ** 2) + floors, np.inf
        while True:
            distance = np.einsum("ij,jk,ik->i", x - centre, np.linalg.inv(covariance), x - centre)
            near = x[distance <= part(distance, core)]
            centre, covariance = near.mean(0), np.cov(near.T, bias=True) + floors
            volume = np.linalg.slogdet(covariance)[1]
            if before - volume <= 1e-3:
                break
            before = volume
        assert np.allclose(found[name].centre, centre)
