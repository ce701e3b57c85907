"""Languages of texts and of their parts."""

import itertools
import random

import numpy as np

from procurelens.llm import language_spans as L

# Syllables of two invented languages.
SYLLABLES = {"aa": ["ba", "ko", "ri", "tu"], "bb": ["esh", "lan", "mor", "ind"]}


def sentence(lang: str, seed: int, n: int = 12) -> str:
    draw = random.Random(f"{lang}{seed}")
    return " ".join("".join(draw.choice(SYLLABLES[lang]) for _ in range(draw.randint(1, 3))) for _ in range(n)) + "."


def learned(spark):
    rows = [(sentence(lang, i, 40), lang) for lang in SYLLABLES for i in range(30)] + [("привет мир " * 20, "ru")]
    return L.fit(spark.createDataFrame(rows, "text string, lang string"))


def test_held_out_sentences_and_mixed_texts(spark):
    model = learned(spark)
    assert all(model.label(sentence(lang, i))[0] == lang for lang in SYLLABLES for i in range(100, 140))
    first, second = sentence("aa", 200, 30), sentence("bb", 200, 50)
    lang, score, ends, langs = model.label(f"{first} {second}")
    assert (lang, langs, ends) == ("bb", ["aa", "bb"], [len(first) + 1, len(first) + 1 + len(second)])
    assert 0.5 < score < 1
    # One foreign word is no span of its own.
    assert model.label(f"{first[:-1]} shindmor {sentence('aa', 201, 30)}")[3] == ["aa"]
    # The script alone decides, even for letters never seen.
    assert model.label("щ")[0] == "ru"


def test_best_path_equals_trying_every_path():
    draw = np.random.default_rng(3)
    for columns, rows in itertools.product((1, 2, 3), (1, 2, 6)):
        for scale in (0.5, 3, 12):
            scores = -scale * draw.random((rows, columns))
            total = lambda path: scores[np.arange(rows), list(path)].sum() - 4.0 * np.count_nonzero(np.diff(path))
            best = max(map(total, itertools.product(range(columns), repeat=rows)))
            assert abs(total(L.best_path(scores, 4.0)) - best) < 1e-9


def test_odd_rows(spark, odd_docs, no_docs, odd_texts):
    model = L.fit(odd_docs)
    found = L.with_language(odd_docs, model).select("text", "language.*").collect()
    assert len(found) == odd_docs.count()
    for row in found:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang == "en") == has_letter and (row.lang == "und") == (not has_letter) and 0 <= row.score <= 1
        assert (row.span_ends[-1] == len(row.text)) if has_letter else row.span_ends == []
    assert L.with_language(no_docs, model).count() == 0
    nothing = L.fit(no_docs)
    assert {r[0] for r in L.with_language(odd_docs, nothing).select("language.lang").collect()} == {"und"}


def test_document_query_has_its_columns(spark, small_dir):
    found = L.document_languages(spark, small_dir).toPandas()
    known = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "lang").toPandas().merge(found, on="doc_id")
    assert list(found.columns[:4]) == ["doc_id", "held_out", "lang_pred", "score"] and len(known) == len(found)
    judged = known[known.held_out]
    assert (judged.lang == judged.lang_pred).mean() > 0.95
