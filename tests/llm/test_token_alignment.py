"""Alignment of two tokenizers against comparing every token with every other."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from procurelens.llm import token_alignment as A
from procurelens.llm.tokens import default_tokenizer

FILES = (default_tokenizer(), A.default_piece_model())


@pytest.fixture(scope="module")
def aligner():
    return A.shared_aligner(*FILES)


def spans(sizes):
    ends = np.cumsum(sizes).tolist()
    return list(zip([0, *ends], ends))


def compared(aligner, text):
    """Ids of both sides, links and groups, by comparing bytes; None without tokens."""
    tokenizer = Tokenizer.from_file(FILES[0])
    tokenizer.encode_special_tokens = True
    a = tokenizer.encode(" " + text, add_special_tokens=False).ids
    b = aligner.second.encode(text)
    if not text or b"".join(aligner.pieces[i] for i in b) != (" " + text).encode():
        return None
    at_a, at_b = spans([len(tokenizer.id_to_token(i)) for i in a]), spans([len(aligner.pieces[i]) for i in b])
    links = sorted((i, j) for i, (s, e) in zip(a, at_a) for j, (t, f) in zip(b, at_b) if s < f and t < e)
    groups, start = [], 0
    for end in sorted({e for _, e in at_a} & {e for _, e in at_b}):
        groups.append("|".join(",".join(str(i) for i, (_, e) in zip(ids, at) if start < e <= end) for ids, at in ((a, at_a), (b, at_b))))
        start = end
    return a, b, links, ";".join(groups)


def aligned(aligner, text):
    found = aligner.align(text)
    if found is None:
        return None
    links = sorted((int(p) >> 32, int(p) & 0xFFFFFFFF) for p in found.pairs)
    return found.a.tolist(), found.b.tolist(), links, found.groups(aligner.written)


@settings(max_examples=60, deadline=None)
@given(st.text(st.sampled_from("aeht s\n\t\r.,!'09é日😀▁<>|\x00\x1c　"), max_size=40))
def test_any_text(text):
    one = A.shared_aligner(*FILES)
    assert aligned(one, text) == compared(one, text)


def test_texts(aligner, make_words):
    for text in ("The <|endoftext|> of <s> it.", "Naïve  café\r\n  end ", " ", make_words(1, 60), "don't\n\n\nstop"):
        assert aligned(aligner, text) == compared(aligner, text)


def test_texts_from_their_words(aligner, make_words, monkeypatch):
    # Made up for the test; the piece model can't give the third text back.
    texts = ["one two\nthree", "two one, one", "one a▁b two", None, "", " two  blanks", "tab\tone", make_words(1, 60), "one"] * 3
    for most in (0, 5, 1000):
        for text, found in zip(texts, A.AlignedWords(aligner, A._pairs, most).values(texts), strict=True):
            whole = aligner.align(text)
            assert (found and b"".join(found)) == (whole and whole.pairs.tobytes())
    read, first = [], aligner.first
    monkeypatch.setattr(aligner, "first", lambda text: read.extend(text.split()) or first(text))
    list(A.AlignedWords(aligner, A._pairs).values(["a frequent word and a rare one", "a frequent word"] * 20))
    assert sorted(read) == ["a", "and", "frequent", "one", "rare", "word"]


def test_places_are_perfect_and_checked():
    keys = np.unique(np.random.default_rng(2).integers(0, 1 << 47, 20_000))
    table = A.PairCounts(keys)
    assert sorted(table.places(keys).tolist()) == list(range(len(keys)))
    assert (table.places(keys[np.isin(keys + 1, keys, invert=True)] + 1) == -1).all()
    assert A.PairCounts(keys[:0]).places(keys[:3]).tolist() == [-1, -1, -1]


@pytest.mark.parametrize("most", [A.MOST_PAIRS, 40])
def test_counts_over_documents(spark, aligner, odd_docs, no_docs, monkeypatch, most):
    monkeypatch.setattr(A, "MOST_PAIRS", most)
    docs = odd_docs.where("length(text) < 1000 or text is null")
    counts = A.pair_counts(docs, *FILES)
    assert (len(counts) > 1) == (most == 40)
    rows = A.with_alignment(docs, counts, *FILES).collect()
    assert len(rows) == docs.count()
    texts = [compared(aligner, r.text or "") for r in rows]
    often = Counter(pair for t in texts if t for pair in set(t[2]))
    best = {}
    for (a, _), n in often.items():
        best[a] = max(n, best.get(a, 0))
    for row, expected in zip(rows, texts):
        x = row.alignment
        if expected is None:
            assert tuple(x) == (0, 0, 0, 0, 0, 0, "")
            continue
        a, b, links, groups = expected
        assert (x.n_a, x.n_b, x.n_links, x.groups, x.n_groups) == (len(a), len(b), len(links), groups, groups.count(";") + 1)
        assert x.count_sum == sum(often[p] for p in links)
        assert x.n_best == sum(often[p] == best[p[0]] for p in links)
    assert A.with_alignment(no_docs, A.pair_counts(no_docs, *FILES), *FILES).count() == 0


@pytest.mark.parametrize("most", [A.MOST_PAIRS, 40])
def test_ids_are_enough_once_texts_are_encoded(spark, odd_docs, monkeypatch, most):
    monkeypatch.setattr(A, "MOST_PAIRS", most)
    docs = odd_docs.where("length(text) < 1000 or text is null").select("doc_id", "text")
    encoded = A.stored(docs.select("doc_id", A.token_ids(docs.text, *FILES).alias("ids")), "token-ids")
    by_ids = A.with_alignment(encoded, A.pair_counts(encoded, *FILES, ids_col="ids"), *FILES, ids_col="ids")
    by_text = A.with_alignment(docs, A.pair_counts(docs, *FILES), *FILES)
    found, expected = (Counter((r.doc_id, r.alignment) for r in rows.collect()) for rows in (by_ids, by_text))
    assert found == expected and found.total() == docs.count()


def test_texts_in_a_row_align_like_each_alone(aligner, make_words, monkeypatch):
    texts = ["one two\nthree", None, "", "aa aa", make_words(1, 60), "日本 é", "one"]
    whole = [found for found in map(aligner.align, texts) if found]
    ids = pa.array([{"first": f.a.astype(aligner.id_type).tobytes(), "second": f.b.astype(aligner.id_type).tobytes()} if f else
                    {"first": b"", "second": b""} for f in map(aligner.align, texts)])
    for size in (1, 40, 1000):
        monkeypatch.setattr(A, "_ID_BYTES_AT_ONCE", size)
        linked = [pairs for found, starts in aligner.align_ids(ids) for pairs in A._pairs(found, starts)]
        assert linked == [found.pairs.tobytes() for found in whole]
