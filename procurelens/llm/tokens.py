"""Token ids from a byte-level BPE vocabulary, with a cache of whole words.

Encoding repeats most of its work on frequent words. In vocabularies that
split a text before a blank or line end, a word's ids depend only on the
character before it, so the ids of ``" word"`` and ``"\\nword"`` are kept and
texts are put together from them. Texts with other white space, or two blanks
in a row, are encoded whole; the ids are the same either way.
"""

from __future__ import annotations

import os
import re

import numpy as np

# White space other than blanks and line ends.
_OTHER_BLANK = re.compile("[\t\x0b\x0c\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
_PROBE = "One two, don't.\nThree 4 five's élan\nsix"
# Letters that every version of Unicode's tables calls letters.
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz" + "".join(chr(c) for c in range(0xC0, 0x100) if c not in (0xD7, 0xF7))
# Letters, then ASCII punctuation but the apostrophe, which may open a part of its own ('s).
_PLAIN = re.compile(rf"(\n?[{_LETTERS}]+)([!-&(-/:-@\[-`{{-~]*)")
_MOST_ENDINGS = 10_000


def irregular(text: str) -> bool:
    """Whether anything but single blanks and line ends stands between words."""
    return (text[0] in " \n" or text[-1] in " \n" or "  " in text or " \n" in text or "\n " in text or "\n\n" in text
            or _OTHER_BLANK.search(text) is not None)


_encoders: dict[str, "WordCachingEncoder"] = {}


def default_tokenizer() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoder(path: str) -> "WordCachingEncoder":
    """This process's encoder for a vocabulary file; its cache lives as long as the Python worker."""
    if path not in _encoders:
        _encoders[path] = WordCachingEncoder(path)
    return _encoders[path]


class WordCachingEncoder:
    """Text to token ids; control-token names inside a text count as ordinary text.

    ``max_words`` bounds the cache (about 200 bytes a word). The first words to
    fill it are the frequent ones, so a full cache stays as it is, until many
    unknown words show that the texts have changed.
    """

    def __init__(self, path: str, max_words: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.dtype = np.dtype("<u2") if self.tokenizer.get_vocab_size() <= 1 << 16 else np.dtype("<u4")
        self.max_words = max_words
        # A word of letters is never split, so it may go straight to the merges, in the vocabulary's spelling of bytes.
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = str.maketrans({c: spell(c)[0][0] for c in _LETTERS + " \n"})
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = pre_tokenizers.Split(spell("\n")[0][0], "isolated")
        self.known: dict[str, bytes] = {}
        self.endings: dict[str, bytes] = {}
        self.missed = 0
        newline = self._whole("\n")
        self.newline = newline[0] if len(newline) == 1 else None
        self.by_word = self.newline is not None and np.array_equal(self._by_word(_PROBE), self._whole(_PROBE))
        self.known.clear()

    def ids(self, text: str | None) -> np.ndarray:
        """The token ids of a text; none for an empty text or None."""
        if not text:
            return np.empty(0, self.dtype)
        if not self.by_word or irregular(text):
            return self._whole(text)
        return self._by_word(text)

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype)

    def _by_word(self, text: str) -> np.ndarray:
        # The line end put before the text stands for its missing blank; its own id is cut off again.
        words = ("\n" + text).replace("\n", " \n").split(" ")[1:]
        found = list(map(self.known.get, words))
        if None in found:
            gaps = [i for i, x in enumerate(found) if x is None]
            learned = self._learn(list({words[i] for i in gaps}))
            for i in gaps:
                found[i] = learned[words[i]]
        return np.frombuffer(b"".join(found), self.dtype)[1:]

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        """Encode new words. Letters and the punctuation after them are separate parts, so known ones are joined."""
        parts = {w: found.groups() for w in words if (found := _PLAIN.fullmatch(w))}
        new = {letters for letters, _ in parts.values() if letters not in self.known}
        learned = self._cut(list(new), self.merges, self.spelling)
        for word, (letters, ending) in parts.items():
            if ending:
                if ending not in self.endings:
                    if len(self.endings) >= _MOST_ENDINGS:
                        self.endings.clear()
                    self.endings[ending] = self._whole(ending).tobytes()
                learned[word] = (learned.get(letters) or self.known[letters]) + self.endings[ending]
        learned |= self._cut([w for w in words if w not in parts], self.tokenizer, {})
        if len(self.known) < self.max_words:
            self.known.update(learned)
        elif (missed := self.missed + len(learned)) < 10 * self.max_words:
            self.missed = missed
        else:
            self.known, self.missed = learned.copy(), 0
        return learned

    def _cut(self, words: list[str], tokenizer, spelling: dict) -> dict[str, bytes]:
        """Encode words with a line end between them, and cut the ids at the line ends."""
        if not words:
            return {}
        text = "\n".join([w[1:] if w[0] == "\n" else " " + w for w in words]).translate(spelling)
        ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype)
        ends = [*np.flatnonzero(ids == self.newline).tolist(), len(ids)]
        raw, size, start, found = ids.tobytes(), self.dtype.itemsize, 0, {}
        newline = np.array([self.newline], self.dtype).tobytes()
        for word, end in zip(words, ends, strict=True):
            piece = raw[start * size:end * size]
            found[word] = newline + piece if word[0] == "\n" else piece
            start = end + 1
        return found
