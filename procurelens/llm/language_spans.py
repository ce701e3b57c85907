"""Languages of texts, and of their parts where a text mixes several.

A word is a run of letters of one script. Its script leaves only the languages
that use it; among them the word's letter sequences, four letters at a time,
give each language a score. Viterbi's algorithm then labels all words at once:
every change of language costs ``SWITCH``, so a foreign name stays in its
sentence and a foreign paragraph gets a span of its own.

The frequencies of letter sequences are counted over all texts with a known
language, in a fixed number of hashed counters for each language. Any value of
the language column is a language.

Defined cases: a NULL text, or one without a letter, has language ``und``,
score 0 and no spans. Texts in a script that no learned language uses get the
language with the most text. Without any learned language every text is
``und``. Repeated rows and other columns change nothing but the counts.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.sources.tables import read_table

UNDETERMINED = "und"
SEQUENCE_BITS = 16
# What a change of language costs, and the most that one word can say against a language, both in log-odds.
SWITCH = 20.0
MOST_PER_WORD = 8.0
# A language uses a script if at least this share of its words is written in it.
LEAST_SCRIPT_SHARE = 0.01
# Languages whose counters a task holds at once, half a megabyte each.
_COUNTED_AT_ONCE = 64

# Unicode blocks by script; letters outside them count as one further script.
SCRIPTS = {
    "Latin": [(0x0041, 0x024F), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF), (0xFB1D, 0xFB4F)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x2FFFF)],
}
_OTHER = len(SCRIPTS) + 1
_TABLED = 0x30000


@lru_cache
def _script_table() -> np.ndarray:
    """Script number by code point: 0 for anything but letters and the marks on them."""
    table = np.zeros(_TABLED + 1, np.uint8)
    kinds = np.fromiter((unicodedata.category(chr(c))[0] in "LM" for c in range(_TABLED)), bool, _TABLED)
    table[:_TABLED][kinds] = _OTHER
    for number, blocks in enumerate(SCRIPTS.values(), 1):
        for first, last in blocks:
            table[first:last + 1][kinds[first:last + 1]] = number
    return table


@dataclass(frozen=True)
class Words:
    """``start`` and ``end`` of each word in the text, its script, and its letter sequences from ``first`` on."""

    start: np.ndarray
    end: np.ndarray
    script: np.ndarray
    first: np.ndarray
    sequences: np.ndarray


def words_of(text: str) -> Words:
    low = text.lower()
    if len(low) != len(text):  # a few capitals have longer small forms, which would shift the places
        low = "".join([x if len(x := c.lower()) == 1 else c for c in text])
    points = np.frombuffer(low.encode("utf-32-le", "surrogatepass"), np.uint32)
    script = np.zeros(len(points) + 2, np.uint8)
    script[1:-1] = _script_table()[np.minimum(points, _TABLED)]
    changes = script[1:] != script[:-1]
    start = np.flatnonzero(changes[:-1] & (script[1:-1] > 0))
    end = np.flatnonzero(changes[1:] & (script[1:-1] > 0)) + 1
    sizes = end - start
    first = np.cumsum(sizes) - sizes
    letters = points[script[1:-1] > 0]
    place = np.arange(len(letters)) - np.repeat(first, sizes)
    mixed = letters * np.uint32(0x9E3779B1)
    for back, factor in ((1, 0x85EBCA77), (2, 0xC2B2AE3D), (3, 0x27D4EB2F)):
        mixed[back:] += np.where(place[back:] >= back, letters[:-back], 0).astype(np.uint32) * np.uint32(factor)
    # The end of a word tells as much as its beginning.
    mixed[first + sizes - 1] += np.uint32(0x165667B1)
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return Words(start, end, script[1:-1][start], first, mixed >> np.uint32(32 - SEQUENCE_BITS))


@dataclass(frozen=True)
class LanguageModel:
    """``scores`` has a row per letter sequence, ``uses`` a row per script, both a column per language."""

    languages: list[str]
    scores: np.ndarray
    uses: np.ndarray

    def word_scores(self, words: Words) -> np.ndarray:
        """A row per word: 0 for its likeliest language, less for the others."""
        found = np.add.reduceat(self.scores[words.sequences], words.first, axis=0)
        found = np.where(self.uses[words.script], found, -np.inf)
        return np.maximum(found - found.max(1, keepdims=True), -MOST_PER_WORD)

    def label(self, text: str | None) -> tuple[str, float, list[int], list[str]]:
        """Language and score of a text, then where its spans end, and their languages."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, [], []
        words = words_of(text)
        scores = self.word_scores(words)
        path = best_path(scores, SWITCH)
        letters = np.bincount(path, words.end - words.start, len(self.languages))
        main = int(letters.argmax())
        others = np.delete(scores.sum(0), main)
        lead = float(scores[:, main].sum() - others.max()) if len(others) else np.inf
        score = float(letters[main] / letters.sum()) / (1 + np.exp(-np.clip(lead, -30, 30)))
        last = np.append(np.flatnonzero(np.diff(path)), len(path) - 1)
        ends = [*words.start[last[:-1] + 1].tolist(), len(text)]
        return self.languages[main], float(score), ends, [self.languages[i] for i in path[last]]


def best_path(scores: np.ndarray, switch: float) -> np.ndarray:
    """The column for each row that gives the largest sum, less ``switch`` for every change of column."""
    main = int(scores.sum(0).argmax())
    gain = np.zeros((len(scores) + 1, scores.shape[1]))
    np.cumsum(scores - scores[:, [main]], axis=0, out=gain[1:])
    # If no stretch gains half a switch in any other column, no path with a change can win.
    if (gain - np.minimum.accumulate(gain)).max() <= switch / 2:
        return np.full(len(scores), main)
    came = np.empty(scores.shape, np.int32)
    stay, total = np.arange(scores.shape[1]), np.zeros(scores.shape[1])
    for i, row in enumerate(scores):
        best = int(total.argmax())
        changed = total[best] - switch > total
        came[i] = np.where(changed, best, stay)
        total = np.where(changed, total[best] - switch, total) + row
    path = np.empty(len(scores), np.int64)
    at = int(total.argmax())
    for i in range(len(scores) - 1, -1, -1):
        path[i] = at
        at = int(came[i, at])
    return path


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count letter sequences and scripts of every text with a language."""
    known = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()) \
        .select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    counted = known.mapInArrow(_counts, "lang string, place int, n long").groupBy("lang", "place").agg(F.sum("n").alias("n")).toArrow()
    names, places, amounts = counted["lang"].to_pylist(), counted["place"].to_numpy(), counted["n"].to_numpy()
    languages = sorted(set(names))
    number = {name: i for i, name in enumerate(languages)}
    counts = np.zeros(((1 << SEQUENCE_BITS) + _OTHER + 1, len(languages)))
    counts[places, [number[name] for name in names]] = amounts
    sequences, scripts = np.split(counts, [1 << SEQUENCE_BITS])
    # Sequences that a language never showed count as half a sighting.
    likely = np.log(sequences + 0.5) - np.log(sequences.sum(0) + 0.5 * len(sequences))
    uses = scripts >= np.maximum(LEAST_SCRIPT_SHARE * scripts.sum(0), 1)
    if languages:
        uses[~uses.any(1), scripts.sum(0).argmax()] = True
    return LanguageModel(languages, likely.astype(np.float32), uses)


def with_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", out: str = "language") -> DataFrame:
    """``docs`` with the struct ``out``: lang, score (0 to 1), and its spans' ends and languages in order.

    A span begins where the last one ended, the first at 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.label(t) for t in text], columns=["lang", "score", "span_ends", "span_langs"])

    schema = "lang string, score double, span_ends array<int>, span_langs array<string>"
    return docs.withColumn(out, F.pandas_udf(label, schema).asNondeterministic()(F.col(text_col)))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Languages of the documents table; rows whose crc32(doc_id) mod 3 is 1 are held out of learning."""
    docs = read_table(spark, sf_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1)
    model = fit(docs.where(~F.col("held_out")))
    return with_language(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score",
        F.size("language.span_ends").alias("n_spans"))


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    size = (1 << SEQUENCE_BITS) + _OTHER + 1

    def rows() -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            places = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(places), pa.string()), pa.array(places.astype(np.int32)),
                                              pa.array(found[places])], ["lang", "place", "n"])
        counts.clear()

    for batch in batches:
        for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
            words = words_of(text)
            if lang not in counts and len(counts) == _COUNTED_AT_ONCE:
                yield from rows()
            places = np.concatenate([words.sequences, (1 << SEQUENCE_BITS) + words.script.astype(np.uint32)])
            found = counts.setdefault(lang, np.zeros(size, np.int64))
            if len(places) > size // 8:
                found += np.bincount(places, minlength=size)
            else:
                np.add.at(found, places, 1)
    yield from rows()
