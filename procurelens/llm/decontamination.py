"""Removing benchmark items from training texts with a generalised suffix automaton.

The automaton accepts every run of words of every item. Training words stream
through it once; at each word it knows the longest run ending there that some
item contains. Runs of ``window`` words or more are matches, and the state
they end in names the items. An item of fewer words matches as a whole.

Words are compared in lower case, without punctuation. Most training text
never enters the automaton: a match needs a run of known words, and those runs
are found with array operations first.

The automaton is built from the items on the Spark driver and sent to the
executors. A benchmark of more than ``MOST_ITEM_WORDS`` words is split into
parts with an automaton each. Every part but the last takes a pass of its own
over the texts, which keeps only where matches lie and whose they are; the last
pass unites them before anything is counted, cut or dropped.

Defined cases: NULL and empty texts have no words and match nothing, and so do
items without words. Repeated items count once by id. Matches never depend on
a text's other columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.llm.storage import release_memory, stored
from procurelens.llm.words import word_bounds, word_hashes
from procurelens.operators.sizing import broadcast_if_small
from procurelens.sources.tables import read_table

WINDOW = 10
# About 300 MB of automaton in each Python worker.
MOST_ITEM_WORDS = 500_000
# Texts with matches in earlier parts that may be broadcast; beyond it the join shuffles.
MOST_MARKED_BROADCAST = 100_000

# Everything in ASCII but letters and digits stands between words.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


class SuffixAutomaton:
    """States are numbers; state 0 is the empty run. ``longest`` is a state's longest run, ``link`` its longest proper suffix state."""

    def __init__(self, items: Iterable[tuple[str, np.ndarray]], window: int):
        self.window = window
        self.following: list[dict[int, int]] = [{}]
        self.longest, self.link = [0], [-1]
        items = [(name, words.tolist()) for name, words in items if len(words)]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.names = sorted({name for name, _ in items})
        number = {name: i for i, name in enumerate(self.names)}
        self.known = np.unique(np.array([w for _, words in items for w in words], np.uint64))
        self.least = min([window, *(len(words) for _, words in items)])
        # Items by state: those that contain its runs, for full windows; those that end it, for short items.
        self.containing: dict[int, set[int]] = {}
        self.short: dict[int, dict[int, set[int]]] = {}
        for name, words in items:
            state = 0
            for word in words:
                state = self.following[state][word]
                at = state
                while at > 0 and self.longest[at] >= window and number[name] not in self.containing.setdefault(at, set()):
                    self.containing[at].add(number[name])
                    at = self.link[at]
            if len(words) < window:
                self.short.setdefault(state, {}).setdefault(len(words), set()).add(number[name])

    def _extend(self, last: int, word: int) -> int:
        """The state after ``word`` follows the run of ``last``."""
        there = self.following[last].get(word)
        if there is not None and self.longest[there] == self.longest[last] + 1:
            return there
        if there is not None:
            return self._split(last, word, there)
        new = self._state({}, self.longest[last] + 1, 0)
        while last >= 0 and word not in self.following[last]:
            self.following[last][word] = new
            last = self.link[last]
        if last >= 0:
            there = self.following[last][word]
            self.link[new] = there if self.longest[there] == self.longest[last] + 1 else self._split(last, word, there)
        return new

    def _split(self, last: int, word: int, there: int) -> int:
        """Give the shorter runs of state ``there`` a state of their own."""
        part = self._state(dict(self.following[there]), self.longest[last] + 1, self.link[there])
        self.link[there] = part
        while last >= 0 and self.following[last].get(word) == there:
            self.following[last][word] = part
            last = self.link[last]
        return part

    def _state(self, following: dict[int, int], longest: int, link: int) -> int:
        self.following.append(following)
        self.longest.append(longest)
        self.link.append(link)
        return len(self.longest) - 1

    def matches(self, words: np.ndarray) -> tuple[np.ndarray, set[int]]:
        """Which words lie in a match, and the numbers of the items matched."""
        hit, found = np.zeros(len(words) + 1, np.int32), set()
        if not len(self.known) or not len(words):
            return hit[:-1] > 0, found
        place = np.searchsorted(self.known, words)
        known = np.zeros(len(words) + 2, np.int8)
        known[1:-1] = self.known[np.minimum(place, len(self.known) - 1)] == words
        edges = np.flatnonzero(np.diff(known))
        long = edges[1::2] - edges[::2] >= self.least
        for start, end in zip(edges[::2][long].tolist(), edges[1::2][long].tolist()):
            state = length = 0
            for i, word in enumerate(words[start:end].tolist(), start):
                while state and word not in self.following[state]:
                    state = self.link[state]
                    length = self.longest[state]
                if word in self.following[state]:
                    state, length = self.following[state][word], length + 1
                if length >= self.least:
                    reach = self._ending(state, length, found)
                    hit[i + 1 - reach] += 1
                    hit[i + 1] -= 1
        return np.cumsum(hit[:-1]) > 0, found

    def _ending(self, state: int, length: int, found: set[int]) -> int:
        """Add the items matched by a run of ``length`` words that ends in ``state``; words covered, from its end."""
        reach = length if length >= self.window else 0
        full = length >= self.window
        while state:
            if full:
                # The state of the last full window contains the items of every longer run.
                if self.longest[self.link[state]] < self.window:
                    found |= self.containing.get(state, set())
                    full = False
            for size, items in self.short.get(state, {}).items():
                if size <= length:
                    found |= items
                    reach = max(reach, size)
            state = self.link[state] if self.short or full else 0
        return reach


def item_parts(items: DataFrame, id_col: str = "item_id", text_col: str = "text", window: int = WINDOW) -> Iterator[list[tuple[str, np.ndarray]]]:
    """The items' ids and words in lists of at most ``MOST_ITEM_WORDS`` words; one empty list if there are none.

    An item that is longer than a list goes on in the next, from ``window`` - 1
    words before the cut, so that each of its windows is whole in one of them.
    """
    rows = items.where(F.col(text_col).isNotNull()).select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    size = rows.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    most = max(MOST_ITEM_WORDS, window)
    part, held = [], 0
    # The Spark driver holds one partition of the items at a time.
    for row in rows.repartition(1 + size // (20 * most)).toLocalIterator():
        words = _words(row["text"])
        for start in range(0, max(len(words) - window, 0) + 1, most - window + 1):
            piece = words[start:start + most]
            if held + len(piece) > most:
                yield part
                part, held = [], 0
            part.append((row["id"] or "", piece))
            held += len(piece)
    yield part


def with_matches(docs: DataFrame, items: DataFrame, text_col: str = "text", out: str = "matches", cleaned: bool = False,
                 window: int = WINDOW) -> DataFrame:
    """``docs`` with the struct ``out``: n_words, n_hit, items, and with ``cleaned`` the text without its matches."""
    parts = item_parts(items, window=window)
    part, marked = next(parts), []
    for following in parts:
        marked.append(_marked(docs, part, text_col, window))
        part = following
    shared = docs.sparkSession.sparkContext.broadcast(SuffixAutomaton(part, window))

    def match(text: pd.Series, edges: pd.Series, others: pd.Series) -> pd.DataFrame:
        rows = []
        for t, bounds, names in zip(text, edges, others):
            hit, numbers = shared.value.matches(_words(t))
            found = {shared.value.names[i] for i in numbers}
            if bounds is not None:
                found.update(names)
                for start, end in zip(bounds[::2], bounds[1::2]):
                    hit[start:end] = True
            rows.append((len(hit), int(hit.sum()), sorted(found), _without(t, hit) if cleaned else None))
        release_memory()
        return pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "text"])

    schema = "n_words long, n_hit long, items array<string>, text string"
    if marked:
        earlier = stored(reduce(DataFrame.unionByName, marked).groupBy("_name").agg(
            F.flatten(F.collect_list("edges")).alias("_edges"), F.flatten(F.collect_list("items")).alias("_items")), "item-matches")
        rows = docs.withColumn("_name", _name(text_col)).join(broadcast_if_small(earlier, MOST_MARKED_BROADCAST), "_name", "left")
    else:
        rows = docs.withColumn("_edges", F.lit(None).cast("array<int>")).withColumn("_items", F.lit(None).cast("array<string>"))
    found = F.pandas_udf(match, schema).asNondeterministic()(F.col(text_col), "_edges", "_items")
    return rows.withColumn(out, found).select(*docs.columns, out)


def _name(text_col: str) -> F.Column:
    """Equal texts have equal matches, so texts are named by two hashes and need no id."""
    return F.struct(F.xxhash64(text_col), F.hash(text_col), F.length(text_col))


def _marked(docs: DataFrame, part: list[tuple[str, np.ndarray]], text_col: str, window: int) -> DataFrame:
    """``_name, edges, items`` per text that matches an item of ``part``; edges are the word numbers where matches start and end."""
    shared = docs.sparkSession.sparkContext.broadcast(SuffixAutomaton(part, window))

    def mark(text: pd.Series) -> pd.DataFrame:
        rows = []
        for t in text:
            hit, items = shared.value.matches(_words(t))
            rows.append((_edges(hit), [shared.value.names[i] for i in sorted(items)]))
        return pd.DataFrame(rows, columns=["edges", "items"])

    marks = F.pandas_udf(mark, "edges array<int>, items array<string>").asNondeterministic()
    found = docs.select(_name(text_col).alias("_name"), marks(text_col).alias("marks")).select("_name", "marks.*")
    found = stored(found.where(F.size("edges") > 0).dropDuplicates(["_name"]), "item-matches")
    shared.destroy()
    return found


def decontaminated(docs: DataFrame, items: DataFrame, text_col: str = "text", window: int = WINDOW, most_covered: float = 0.5) -> DataFrame:
    """``docs`` with matches cut out of their texts; texts covered by more than ``most_covered`` are dropped."""
    matched = with_matches(docs, items, text_col, "_matches", cleaned=True, window=window)
    return matched.where(F.col("_matches.n_hit") <= most_covered * F.col("_matches.n_words")) \
        .withColumn(text_col, F.col("_matches.text")).select(*docs.columns)


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in the documents table."""
    docs, items = (read_table(spark, sf_dir, x) for x in ("documents", "benchmark"))
    found = with_matches(docs.select("doc_id", "text"), items).select("doc_id", "matches.*")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def _words(text: str | None) -> np.ndarray:
    return word_hashes((text or "").encode().lower(), SEPARATORS)


def _edges(hit: np.ndarray) -> np.ndarray:
    """Where runs of marked words start and end, in turn."""
    return np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))


def _without(text: str | None, hit: np.ndarray) -> str | None:
    """The text without the words marked in ``hit`` and what stands between them."""
    if not hit.any():
        return text
    data = text.encode()
    starts, ends = word_bounds(data, SEPARATORS)
    edges = _edges(hit)
    cuts = [0, *(x for first, last in zip(edges[::2], edges[1::2]) for x in (starts[first], ends[last - 1])), len(data)]
    return b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2])).decode()
