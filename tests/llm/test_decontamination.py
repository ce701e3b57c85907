"""The automaton against a search for every window; cleaned texts."""

import random

from procurelens.llm import decontamination as D


def test_matches_equal_a_search_for_every_window():
    draw = random.Random(6)
    for _ in range(1500):
        items = {str(i): [draw.choice("abc") for _ in range(draw.randint(0, 7))] for i in range(draw.randint(0, 4))}
        text = [draw.choice("abcd") for _ in range(draw.randint(0, 14))]
        hit, found = set(), set()
        for name, words in items.items():
            size = min(4, len(words))
            for i in range(len(words) - size + 1 if words else 0):
                for j in range(len(text) - size + 1):
                    if text[j:j + size] == words[i:i + size]:
                        hit |= set(range(j, j + size))
                        found.add(name)
        known = D.SuffixAutomaton([(n, D._words(" ".join(w))) for n, w in items.items()], 4)
        marks, numbers = known.matches(D._words(" ".join(text)))
        assert set(marks.nonzero()[0]) == hit and {known.names[i] for i in numbers} == found


def test_passages_are_cut_and_clean_texts_stay(spark, odd_docs, no_docs, make_words):
    item = make_words(50, 30)
    items = spark.createDataFrame([(1, item), (1, item), (2, None), (3, "…"), (None, "short item here")], "item_id long, text string")
    before, after = make_words(51, 40), make_words(52, 40)
    rows = [(100, f"{before}, {item.upper()}! {after}"), (101, item), (102, before), (103, f"{before} Short, item: here. {after}")]
    docs = odd_docs.unionByName(spark.createDataFrame(rows, "doc_id long, text string"), allowMissingColumns=True)
    found = D.decontaminated(docs, items)
    texts = {r.doc_id: r.text for r in found.collect()}
    assert found.columns == docs.columns and 101 not in texts
    assert texts[100] == f"{before}, ! {after}" and texts[102] == before and texts[103] == f"{before} . {after}"
    assert all(texts[r.doc_id] == r.text for r in odd_docs.where("doc_id is not null").collect())
    assert D.decontaminated(no_docs, items).count() == 0
    assert D.decontaminated(docs, items.limit(0)).count() == docs.count()


def test_a_large_benchmark_is_matched_in_parts(spark, odd_docs, make_words, monkeypatch):
    long, other, short = make_words(60, 90), make_words(61, 30), make_words(62, 5)
    items = spark.createDataFrame([("long", long), ("other", other), ("short", short), ("again", other)], "item_id string, text string")
    clean = make_words(63, 50)
    # Neither item covers half of text 101, both together do.
    rows = [(100, f"{clean} {long} {clean} {clean} {short}"), (101, " ".join([other, *clean.split()[:30], short, *long.split()[35:50]])), (102, clean)]
    docs = odd_docs.unionByName(spark.createDataFrame(rows, "doc_id long, text string"), allowMissingColumns=True)
    key = lambda r: str(tuple(r))
    whole = sorted(D.decontaminated(docs, items).collect(), key=key)
    monkeypatch.setattr(D, "MOST_ITEM_WORDS", 40)
    assert sorted(D.decontaminated(docs, items).collect(), key=key) == whole
    assert {100, 102} <= {r.doc_id for r in whole} and 101 not in {r.doc_id for r in whole}
    found = {r.doc_id: r.matches for r in D.with_matches(docs, items).collect()}
    assert found[100]["items"] == ["long", "short"] and found[100].n_hit == 95
    assert found[101]["items"] == ["again", "long", "other", "short"] and found[101].n_hit == 50
