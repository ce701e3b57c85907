"""Which tokens of two tokenizers cover the same bytes, and how often corpus-wide.

Both tokenizers cut a text's bytes. Where both cut at once, a group of tokens
ends; a token of one and a token of the other are linked if they share a byte.
The count of a pair of ids is the number of documents that link it.

Texts are encoded once, word by word: neither tokenizer joins what a single
blank separates, so each task encodes a frequent word once and puts texts
together from its words. The ids of both sides say how the texts align, many
texts at a time, so they are all that later passes read. One pass counts pairs
in each task. The distinct pairs then get a minimal perfect hash: every pair
has a place of its own among as many places as pairs, found without storing a
table of keys and buckets. Tasks add their counts into dense vectors by place,
the vectors are summed in a tree, and the last pass looks counts up by place,
after checking that the pair there is the one meant.

The pairs are limited by the two vocabularies, not by the corpus: a pair's
tokens must have bytes in common. Should they exceed ``MOST_PAIRS``, they are
split by the first tokenizer's id, and each part has a vector, and a pass over
the ids, of its own.

Defined cases: NULL and empty texts have no tokens, nor have texts that a
tokenizer can't give back byte by byte. Names of special tokens inside texts
are ordinary text. Repeated rows count as documents of their own.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.llm.storage import stored
from procurelens.llm.tokens import WordCachingEncoder, default_tokenizer, irregular
from procurelens.llm.words import mix
from procurelens.sources.tables import read_table

# Pairs whose counts a Python worker holds at once, about 20 bytes each.
MOST_PAIRS = 8_000_000
# Links between two additions to a task's counts.
_COUNTED_AT_ONCE = 2_000_000
_COUNTING_TASKS = 64
# Words that a task keeps aligned, at most about 400 bytes each.
_MOST_WORDS = 150_000
# Texts whose new words are aligned together.
_TEXTS_AT_ONCE = 8
# Bytes of ids that are aligned together, unless a single text has more.
_ID_BYTES_AT_ONCE = 200_000

_BLANK_PIECE = "▁"
# How byte-level vocabularies split a text before merging.
_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_piece_model() -> str:
    """The piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def byte_level_encoder(path: str) -> tuple[Callable[[str], Sequence[int]], dict[bytes, int]]:
    """A function from text to ids for a vocabulary file, and the id of each token's bytes.

    If ids follow the order of the merges and words are split in the usual
    way, the ids alone say how to merge, which a faster library makes use of.
    """
    with open(path, encoding="utf-8") as file:
        saved = json.load(file)
    vocabulary, merges = saved["model"]["vocab"], saved["model"]["merges"]
    # Bytes that print stand for themselves, the others for the characters from 256 on, in order.
    printing = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printing)
    byte = {chr(b): b for b in printing} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {x["content"] for x in saved["added_tokens"]}
    tokens = {bytes(map(byte.__getitem__, x)): i for x, i in vocabulary.items() if x not in special}
    joined = (x.replace(" ", "") if isinstance(x, str) else "".join(x) for x in merges)
    usual = saved["normalizer"] is None and saved["pre_tokenizer"] == {
        "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
    if usual and all(vocabulary[x] == 256 + i for i, x in enumerate(joined)):
        from tiktoken import Encoding

        return Encoding("byte-level", pat_str=_PARTS, mergeable_ranks=tokens, special_tokens={}).encode_ordinary, tokens
    return WordCachingEncoder(path, max_words=20_000).ids, tokens


class Aligner:
    """Aligns texts; ``first`` is a byte-level vocabulary file, ``second`` a piece model."""

    def __init__(self, first: str, second: str):
        from sentencepiece import SentencePieceProcessor

        self.first, tokens = byte_level_encoder(first)
        self.first_sizes = np.zeros(max(tokens.values()) + 1, np.int64)
        self.first_sizes[list(tokens.values())] = [len(x) for x in tokens]
        self.second = SentencePieceProcessor(model_file=second)
        pieces = [self.second.id_to_piece(i) for i in range(len(self.second))]
        self.pieces = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace(_BLANK_PIECE, " ").encode()
                       for i, p in enumerate(pieces)]
        self.second_sizes = np.array([len(p) for p in self.pieces])
        # Whether a token starts wherever a blank follows a character that isn't one.
        self.by_word = not any(re.search(r"\S ", x.decode(errors="replace")) for x in (*tokens, *self.pieces))
        self.id_type = np.dtype("<u2" if max(len(self.first_sizes), len(self.pieces)) <= 1 << 16 else "<u4")
        # Every id with each mark that can follow it.
        self.written = [f"{i}{mark}" for i in range(max(len(self.first_sizes), len(self.pieces))) for mark in ",|;"]

    def align(self, text: str | None) -> "Alignment | None":
        """Align a text after a blank, which the piece model adds by itself; None if there are no tokens."""
        if not text:
            return None
        data = b" " + text.encode()
        a, b = self.first(" " + text), self.second.encode(text)
        if b"".join(map(self.pieces.__getitem__, b)) != data:
            return None
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        a_ends, b_ends = np.cumsum(self.first_sizes[a]), np.cumsum(self.second_sizes[b])
        return Alignment(a, b, a_ends, b_ends, data) if a_ends[-1] == len(data) else None

    def align_words(self, words: list[str]) -> "Iterator[tuple[list[str], Alignment | None]]":
        """Align words with a blank before each, all in one go; those without tokens come alone, with None."""
        found = self.align(" ".join(words))
        if found or len(words) == 1:
            yield words, found
        else:
            yield from self.align_words(words[:len(words) // 2])
            yield from self.align_words(words[len(words) // 2:])

    def ids(self, found: "Alignment", starts: np.ndarray) -> Iterator[tuple[bytes, bytes]]:
        """The ids of both sides for each part of an alignment, from the links at which the parts start."""
        return zip(*(_parts(ids.astype(self.id_type), (np.cumsum(ended) - ended)[starts])
                     for ids, ended in ((found.a, found.a_ended), (found.b, found.b_ended))))

    def align_ids(self, ids: pa.StructArray) -> "Iterator[tuple[Alignment, np.ndarray]]":
        """Align texts by the ids of both sides, some at a time, with the first link of each; those without ids are left out."""
        some, size = [], 0
        for sides in zip(*(side.to_pylist() for side in ids.flatten())):
            if sides[0]:
                some.append(sides)
                size += len(sides[0])
            if size > _ID_BYTES_AT_ONCE:
                yield self._in_a_row(some)
                some, size = [], 0
        if some:
            yield self._in_a_row(some)

    def _in_a_row(self, texts: list[tuple[bytes, bytes]]) -> "tuple[Alignment, np.ndarray]":
        # Both sides of a text have equally many bytes, so texts in a row align like one text.
        a, b = (np.frombuffer(b"".join(side), self.id_type).astype(np.int64) for side in zip(*texts))
        a_ends, b_ends = np.cumsum(self.first_sizes[a]), np.cumsum(self.second_sizes[b])
        found = Alignment(a, b, a_ends, b_ends)
        last = np.cumsum([len(x) // self.id_type.itemsize for x, _ in texts]) - 1
        return found, np.searchsorted(found.ends, np.append(0, a_ends[last[:-1]]), "right")


class Alignment:
    """The links of a text, one for each place in ``pairs``, and its groups."""

    def __init__(self, a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray, data: bytes = b""):
        self.a, self.b, self.data = a, b, data
        is_end = np.zeros(a_ends[-1] + 1, np.int8)
        is_end[a_ends] = 1
        is_end[b_ends] += 2
        self.ends = np.flatnonzero(is_end)
        cuts = is_end[self.ends]
        # Between two neighbouring cuts lies one token of each: these are the links.
        self.a_ended, self.b_ended = cuts & 1, cuts >> 1
        self.pairs = a[np.cumsum(self.a_ended) - self.a_ended] << 32 | b[np.cumsum(self.b_ended) - self.b_ended]
        # Where both end, a group does.
        self.group_ended = self.a_ended & self.b_ended

    def starts(self) -> np.ndarray:
        """The first link of each word, for words that were aligned with a blank before each."""
        blanks = np.flatnonzero(np.frombuffer(self.data, np.uint8) == ord(" "))
        return np.searchsorted(self.ends, blanks, "right")

    def groups(self, written: list[str]) -> str:
        """``a1,a2|b1;a3|b2,b3``: the ids of both sides, group by group; ``written`` comes from the aligner."""
        return "".join(self.marked(written))[:-1]

    def marked(self, written: list[str]) -> list[str]:
        """The ids of both sides, group by group, each with the mark after it."""
        group = np.cumsum(self.group_ended) - self.group_ended
        group = np.concatenate([group[self.a_ended > 0], group[self.b_ended > 0]])
        order = np.argsort(group, kind="stable")
        ids, side, group = np.concatenate([self.a, self.b])[order], order >= len(self.a), group[order]
        follows = np.where(np.diff(group, append=-1) != 0, 2, np.diff(side, append=False))
        return list(map(written.__getitem__, (follows + 3 * ids).tolist()))


class PairCounts:
    """Counts of distinct keys by a minimal perfect hash of them.

    Each level has a bit for every place; keys alone at their place stay there,
    the others go on to the next level. A key's place is the number of bits
    set before its own, so ``n`` keys have the places 0 to ``n`` - 1.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, self.before, waiting, placed = [], [0], keys, []
        while len(waiting):
            size = 2 * len(waiting) + 1
            at = self._hashed(waiting, len(self.levels), size)
            alone = np.bincount(at, minlength=size) == 1
            self.levels.append(alone)
            stays = alone[at]
            placed.append(waiting[stays][np.argsort(at[stays])])
            self.before.append(self.before[-1] + int(stays.sum()))
            waiting = waiting[~stays]
        self.ranks = [np.cumsum(level, dtype=np.int32) for level in self.levels]
        self.keys = np.concatenate([np.empty(0, np.int64), *placed])
        self.counts = np.zeros(len(self.keys), np.int64)

    @staticmethod
    def _hashed(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = mix(keys.view(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        return ((mixed >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).view(np.int64)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, -1 for keys that are not among those hashed."""
        found, waiting = np.full(len(keys), -1), np.arange(len(keys))
        for level, (alone, ranks) in enumerate(zip(self.levels, self.ranks)):
            at = self._hashed(keys[waiting], level, len(alone))
            here = alone[at]
            found[waiting[here]] = self.before[level] + ranks[at[here]] - 1
            waiting = waiting[~here]
            if not len(waiting):
                break
        known = found >= 0
        found[known] = np.where(self.keys[found[known]] == keys[known], found[known], -1)
        return found


@lru_cache(2)
def shared_aligner(first: str, second: str) -> Aligner:
    return Aligner(first, second)


class AlignedWords:
    """Texts put together from their words, each aligned once if it is frequent.

    ``learn`` gives a value for each part of an alignment, from the links at
    which the parts start. The first words to fill the memory are the frequent
    ones, so they stay, until many unknown words show that the texts have changed.
    """

    def __init__(self, aligner: Aligner, learn: Callable[[Alignment, np.ndarray], Iterable], most: int = _MOST_WORDS):
        self.aligner, self.learn, self.most = aligner, learn, most
        self.known, self.missed = {}, 0

    def values(self, texts: Iterable[str | None]) -> Iterator[list | None]:
        """For each text the values of its words, or of the whole text if blanks don't part it; None without tokens."""
        for some in batched(texts, _TEXTS_AT_ONCE):
            split = [text.split(" ") if text and self.aligner.by_word and not irregular(text) else None for text in some]
            self._meet(set().union(*filter(None, split)))
            for text, words in zip(some, split):
                if words:
                    values = list(map(self.known.__getitem__, words))
                    yield None if None in values else values
                else:
                    found = self.aligner.align(text)
                    yield list(self.learn(found, np.zeros(1, np.int64))) if found else None

    def _meet(self, words: set[str]) -> None:
        while len(self.known) > self.most:
            self.known.popitem()
        if self.missed > 10 * self.most:
            self.known, self.missed = {}, 0
        new = list(words.difference(self.known))
        self.missed += len(new)
        for some, found in self.aligner.align_words(new) if new else ():
            self.known.update(zip(some, self.learn(found, found.starts()) if found else [None], strict=True))


def _parts(values: np.ndarray, starts: np.ndarray) -> Iterator[bytes]:
    raw, at = values.tobytes(), (values.itemsize * starts).tolist()
    return (raw[start:end] for start, end in zip(at, [*at[1:], len(raw)]))


def _pairs(found: Alignment, starts: np.ndarray) -> Iterator[bytes]:
    return _parts(found.pairs, starts)


def token_ids(text: F.Column, first: str, second: str) -> F.Column:
    """The ids of a text under both tokenizers, as bytes; none on either side if the text has no tokens."""
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = shared_aligner(first, second)
        by_word = AlignedWords(aligner, aligner.ids)
        for texts in batches:
            found = [tuple(map(b"".join, zip(*words))) if words else (b"", b"") for words in by_word.values(text.as_py() for text in texts)]
            yield pa.StructArray.from_arrays([pa.array([ids[side] for ids in found], pa.binary()) for side in (0, 1)], ["first", "second"])

    return F.arrow_udf(encode, "first binary, second binary").asNondeterministic()(text)


def pair_counts(docs: DataFrame, first: str, second: str, text_col: str = "text", ids_col: str | None = None) -> list[PairCounts]:
    """How many documents link each pair of ids, in parts of at most ``MOST_PAIRS`` pairs, split by the first id.

    ``ids_col`` names a column of ``token_ids``, if there is one; texts aren't encoded again then.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, waiting, held = shared_aligner(first, second), [], 0

        def counted() -> pa.RecordBatch:
            pairs, n = np.unique(np.concatenate(waiting), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

        for batch in batches:
            for found, starts in aligner.align_ids(batch.column(0)):
                for linked in _pairs(found, starts):
                    pairs = np.sort(np.frombuffer(linked, np.int64))
                    waiting.append(pairs[np.diff(pairs, prepend=-1) > 0])
                    held += len(waiting[-1])
                if held > _COUNTED_AT_ONCE:
                    yield counted()
                    waiting, held = [], 0
        if held:
            yield counted()

    ids = F.col(ids_col) if ids_col else token_ids(F.col(text_col), first, second)
    counted = stored(docs.select(ids.alias("ids")).mapInArrow(count, "pair long, n long"), "pair-counts")
    distinct = stored(counted.select("pair").distinct(), "pairs")
    parts = -(-distinct.count() // (MOST_PAIRS // 2)) if distinct.count() > MOST_PAIRS else 1
    return [_summed(*(x.where(_part(parts) == i) for x in (counted, distinct))) for i in range(parts)]


def _part(parts: int) -> F.Column:
    return F.pmod(F.hash(F.shiftright("pair", 32)), F.lit(parts))


def _summed(counted: DataFrame, distinct: DataFrame) -> PairCounts:
    """Add the tasks' counts up by place."""
    found = PairCounts(distinct.select("pair").toArrow()["pair"].to_numpy())
    if not len(found.keys):
        return found
    shared = counted.sparkSession.sparkContext.broadcast(found)

    def dense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value.keys), np.int64)
        for batch in batches:
            np.add.at(total, shared.value.places(batch.column("pair").to_numpy()), batch.column("n").to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    vectors = counted.coalesce(_COUNTING_TASKS).mapInArrow(dense, "total binary").rdd.map(lambda row: np.frombuffer(row[0], np.int64))
    found.counts = vectors.treeReduce(lambda a, b: a + b)
    shared.destroy()
    return found


def with_alignment(docs: DataFrame, counts: list[PairCounts], first: str, second: str, text_col: str = "text",
                   out: str = "alignment", ids_col: str | None = None) -> DataFrame:
    """``docs`` with the struct ``out``: n_a, n_b, n_groups, n_links, n_best, count_sum and the groups as text.

    n_best counts the links whose pair is the most frequent one of its first id.
    ``ids_col`` names a column of ``token_ids``, if there is one; texts aren't encoded again then.
    """
    def described(part: PairCounts) -> F.Column:
        return _described(docs, part, first, second)(F.col(ids_col) if ids_col else token_ids(F.col(text_col), first, second))

    if len(counts) == 1:
        return docs.withColumn(out, described(counts[0]))
    # Equal texts have equal links, so texts are named by two hashes and need no id.
    text = F.col(ids_col)["first"] if ids_col else F.col(text_col)
    name = F.struct(F.xxhash64(text), F.hash(text), F.length(text))
    sums = []
    for part in counts:
        found = docs.select(name.alias("_name"), described(part).alias("x")).select("_name", "x.n_best", "x.count_sum")
        sums.append(stored(found.dropDuplicates(["_name"]), "pair-lookups"))
    total = reduce(DataFrame.unionByName, sums).groupBy("_name").agg(F.sum("n_best").alias("_best"), F.sum("count_sum").alias("_sum"))
    rows = docs.withColumn("_name", name).withColumn(out, described(counts[0])).join(total, "_name")
    return rows.withColumn(out, F.col(out).withField("n_best", F.col("_best")).withField("count_sum", F.col("_sum"))).select(*docs.columns, out)


def _described(docs: DataFrame, counts: PairCounts, first: str, second: str) -> Callable:
    shared = docs.sparkSession.sparkContext.broadcast(counts)
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table, aligner = shared.value, shared_aligner(first, second)
        most = np.zeros((int(table.keys.max()) >> 32) + 1 if len(table.keys) else 0, np.int64)
        np.maximum.at(most, table.keys >> 32, table.counts)

        def numbers(found: Alignment, starts: np.ndarray) -> np.ndarray:
            """A row for each text."""
            at = table.places(found.pairs)
            known, best, count = at >= 0, np.zeros(len(at), np.int8), np.zeros(len(at), np.int64)
            count[known] = table.counts[at[known]]
            best[known] = count[known] == most[found.pairs[known] >> 32]
            ended = (found.a_ended, found.b_ended, found.group_ended)
            return np.stack([np.add.reduceat(x, starts, dtype=np.int64) for x in (*ended, np.ones_like(best), best, count)], axis=1)

        for ids in batches:
            rows, groups = np.zeros((len(ids), len(columns)), np.int64), [""] * len(ids)
            texts = iter([i for i, side in enumerate(ids.field("first").to_pylist()) if side])
            for found, starts in aligner.align_ids(ids):
                sums, written = numbers(found, starts), found.marked(aligner.written)
                ends = np.cumsum(sums[:, 0] + sums[:, 1]).tolist()
                for row, start, end in zip(sums, [0, *ends], ends):
                    i = next(texts)
                    rows[i], groups[i] = row, "".join(written[start:end])[:-1]
            yield pa.StructArray.from_arrays([*map(pa.array, rows.T.copy()), pa.array(groups, pa.string())], [*columns, "groups"])

    return F.arrow_udf(describe, ", ".join(f"{x} long" for x in columns) + ", groups string").asNondeterministic()


def document_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents table under the byte-level vocabulary and the piece model."""
    docs, files = read_table(spark, sf_dir, "documents"), (default_tokenizer(), default_piece_model())
    encoded = stored(docs.select("doc_id", token_ids(F.col("text"), *files).alias("ids")), "token-ids")
    found = with_alignment(encoded, pair_counts(encoded, *files, ids_col="ids"), *files, ids_col="ids").select("doc_id", "alignment.*")
    return found.withColumn("groups_sha256", F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))).drop("groups")
