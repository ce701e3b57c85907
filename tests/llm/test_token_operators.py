"""Length totals, the token store and packing against plain encoding."""

import zlib
from collections import Counter

import numpy as np
import pytest

from procurelens.llm import length_histogram, packing, token_store
from procurelens.llm.tokens import default_tokenizer, encoder


def ids_of(text, *end):
    return np.array([*encoder(default_tokenizer()).tokenizer.encode(text or "", add_special_tokens=False).ids, *end], "<u4")


def test_totals_for_every_limit(odd_docs, no_docs):
    lengths = np.array([len(ids_of(r.text)) for r in odd_docs.collect()])
    found = length_histogram.totals_by_limit(length_histogram.length_histogram(odd_docs, default_tokenizer())).collect()
    assert {r.n_tokens: r.documents for r in found} == Counter(lengths.tolist())
    for r in found:
        assert r.kept_tokens == np.minimum(lengths, r.n_tokens).sum() and r.total_tokens == lengths.sum()
        assert r.fitting_documents == (lengths <= r.n_tokens).sum() and r.longer_documents == (lengths > r.n_tokens).sum()
        assert r.fitting_tokens == lengths[lengths <= r.n_tokens].sum() and np.isclose(r.quantile, (lengths <= r.n_tokens).mean())
    assert length_histogram.totals_by_limit(length_histogram.length_histogram(no_docs, default_tokenizer())).count() == 0


@pytest.mark.parametrize("n", [1, 63, 64, 65, 5000, 200_001])
def test_blocks_round_trip(n):
    draw = np.random.default_rng(n)
    ids = np.minimum(draw.zipf(1.3, n), 50_256).astype(np.uint16)
    frequencies = token_store.scaled_frequencies(np.bincount(ids))
    assert frequencies.sum() == 1 << token_store.SCALE
    assert np.array_equal(token_store.decode_block(token_store.encode_block(ids, frequencies), n, frequencies), ids)


def test_store_returns_every_document_in_order(spark, odd_docs, no_docs, tmp_path, monkeypatch):
    monkeypatch.setattr(token_store, "BLOCK_TOKENS", 1000)
    token_store.write_token_store(odd_docs, f"{tmp_path}/store", default_tokenizer())
    found = token_store.read_token_store(spark, f"{tmp_path}/store").orderBy("start").collect()
    expected = sorted(odd_docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id))
    start = 0
    for got, row in zip(found, expected, strict=True):
        assert (got.doc_id, got.start, bytes(got.tokens)) == (row.doc_id, start, ids_of(row.text, 2).tobytes())
        start += len(got.tokens) // 4
    token_store.write_token_store(no_docs, f"{tmp_path}/none", default_tokenizer())
    assert token_store.read_token_store(spark, f"{tmp_path}/none").count() == 0


def test_a_damaged_block_is_found():
    import pyarrow as pa

    segment = token_store._segment(0, 0, [1], [np.arange(500, dtype=np.uint16)], pa.int64())
    row = {c: segment.column(c)[0] for c in segment.schema.names}
    assert next(token_store._documents(row, pa.int64())).num_rows == 1
    row["block_crc32"] = pa.scalar([1])
    with pytest.raises(ValueError, match="damaged"):
        next(token_store._documents(row, pa.int64()))


def test_packing(odd_docs, no_docs):
    capacity = 256
    rows = packing.packed(odd_docs, default_tokenizer(), capacity=capacity, keep_tokens=True).collect()
    by_sequence, texts = {}, Counter(ids_of(r.text, 0).tobytes() for r in odd_docs.collect())
    for r in rows:
        assert r.length == len(r.tokens) // 4 <= capacity and zlib.crc32(r.tokens) == r.ids_crc32
        assert r.length == capacity or r.piece == 0
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in by_sequence.values():
        assert [at for at, _ in sorted(pieces)] == [sum(n for _, n in sorted(pieces)[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= capacity
    assert sum(r.length for r in rows) == sum(len(t) // 4 * n for t, n in texts.items())
    whole = Counter(bytes(r.tokens) for r in rows if r.start == 0 and r.length < capacity)
    assert all(texts[t] == n for t, n in whole.items() if len(t) // 4 < capacity and t in texts)
    assert packing.packed(no_docs, default_tokenizer()).count() == 0


def test_runs_pack_close_to_the_least_number_of_sequences():
    draw = np.random.default_rng(4)
    lengths = Counter(np.clip(draw.lognormal(6, 1, 50_000), 1, 2048).astype(int).tolist())
    runs = packing.best_fit_runs(lengths, 2048)
    least = -(-sum(n * k for n, k in lengths.items()) // 2048)
    assert runs[:, 2].max() < 1.02 * max(least, sum(k for n, k in lengths.items() if n > 1024))
