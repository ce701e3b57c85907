"""Word hashes and token ids against their plain definitions."""

import random

import numpy as np
import pytest

from procurelens.llm.tokens import default_tokenizer, encoder
from procurelens.llm.words import PIECE, shingle_hashes, word_hashes


def test_equal_words_have_equal_hashes_and_others_differ(make_words):
    text = make_words(5, 3000).encode() + b"\tq\x0bqq \n q"
    plain = text.split()
    hashes = word_hashes(text).tolist()
    assert len(hashes) == len(plain)
    assert len(set(zip(plain, hashes))) == len(set(plain)) == len(set(hashes))


def test_pieces_of_long_texts_join_between_words():
    text = b"ab cde " * (PIECE // 4) + b"f" * (PIECE + 5) + b" ab"
    hashes = word_hashes(text)
    assert len(hashes) == len(text.split()) and hashes[0] == hashes[-1] and len(np.unique(hashes)) == 3


@pytest.mark.parametrize("n, shingles", [(0, 0), (1, 1), (2, 1), (3, 1), (5, 3)])
def test_number_of_shingles(n, shingles):
    assert len(shingle_hashes(word_hashes(b" ".join([b"w%d" % i for i in range(n)])), 3)) == shingles


def test_cached_ids_equal_the_tokenizers_own():
    encode, draw = encoder(default_tokenizer()), random.Random(2)
    texts = ["", "a", " a", "a\n", "can't we'll\n's", "<|endoftext|> x", "ça  va\r\nbien", "1\x85 2"]
    texts += ["".join(draw.choice(" \n\tab'sé1.!　\x1c😀") for _ in range(draw.randint(0, 12))) for _ in range(2000)]
    texts += [" ".join("".join(draw.choice("abÉß.,!#'-_`~{1") for _ in range(draw.randint(1, 6))) for _ in range(6)) for _ in range(2000)]
    for text in texts:
        assert encode.ids(text).tolist() == encode.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_a_full_cache_is_bounded(make_words):
    from procurelens.llm.tokens import WordCachingEncoder

    small, whole = WordCachingEncoder(default_tokenizer(), max_words=20), encoder(default_tokenizer())
    for seed in range(12):
        assert small.ids(make_words(seed, 50)).tolist() == whole.ids(make_words(seed, 50)).tolist()
    assert 0 < len(small.known) < 20 + 100
