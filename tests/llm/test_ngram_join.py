"""Near-duplicate groups against a comparison of all pairs."""

import random

import pytest

from procurelens.llm.ngram_join import keep_one_of_each_group, near_duplicate_groups


def shingles(text, width):
    found = (text or "").encode().lower().split()
    return {tuple(found[i:i + width]) for i in range(max(len(found) - width, 0) + 1)} if found else set()


def expected(rows, width, percent):
    """Smallest id reachable, by joining every two rows that link or share an id."""
    sets = [(i, shingles(t, width)) for i, t in rows if i is not None]
    group = {i: i for i, _ in sets}
    for i, a in sets:
        for j, b in sets:
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def edited(text, edits, draw):
    found = text.split()
    for _ in range(edits):
        found[draw.randrange(len(found))] = f"new{draw.random()}"
    return " ".join(found)


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_groups_equal_all_pairs(spark, make_words, width, percent):
    draw = random.Random(3)
    texts = [make_words(i, draw.randint(1, 90)) for i in range(40)]
    copies = [edited(make_words(99, 150), draw.randint(0, 6), draw) for _ in range(60)]
    shared = [make_words(i, 40) + " " + make_words(98, 40) for i in range(200, 215)]
    chain = [" ".join(f"w{k}" for k in range(3 * i, 3 * i + 100)) for i in range(12)]
    rows = list(enumerate(texts + copies + copies[:9] + shared + chain + texts[:5]))
    draw.shuffle(rows)
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), width=width, percent=percent)
    assert {r.doc_id: r.component_id for r in found.collect()} == expected(rows, width, percent)


def test_odd_rows(odd_docs):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    found = near_duplicate_groups(odd_docs).collect()
    assert sorted(map(str, [r.doc_id for r in found])) == sorted(str(i) for i, _ in rows)
    groups = expected(rows, 3, 90)
    assert all(r.component_id == groups[r.doc_id] for r in found if r.doc_id is not None)
    sizes = {i: len(shingles(t, 3)) for i, t in rows}
    assert all(r.n_shingles == sizes[r.doc_id] for r in found)


def test_a_repeated_id_ties_its_texts_together(spark, make_words):
    a, b, c = (make_words(i, 50) for i in (1, 2, 3))
    rows = [(1, a), (5, a), (5, b), (5, c), (7, b), (8, c), (9, make_words(4, 50))]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {1: 1, 5: 1, 7: 1, 8: 1, 9: 9}


def test_one_document_of_each_group_stays(odd_docs):
    kept = keep_one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert 0 in ids and not {1, 2} & set(ids) and {4, 5, 6, 7, 9}.issubset(ids)


def test_repeated_and_missing_ids_keep_one_row_a_group(spark, make_words):
    a, b, c, d = (make_words(i, 50) for i in (1, 2, 3, 4))
    rows = [(1, a), (1, a), (5, a), (5, b), (7, b), (None, c), (None, c), (None, d), (9, d)]
    kept = keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [(1, a), (5, b), (None, c), (9, d)]))


def test_empty_table(no_docs):
    assert near_duplicate_groups(no_docs).count() == 0
