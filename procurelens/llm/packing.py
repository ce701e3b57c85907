"""Packing documents into training sequences of fixed length by bulk-synchronous best fit.

Longer documents are cut into pieces; then pieces and the gaps of open
sequences are matched in supersteps. In each, every piece length looks for its
successor, the smallest gap that holds it. Where several lengths want the same
gaps, rank decides: longer pieces first, equal ones in row order. Filled gaps
shrink, and the next superstep starts. When the longest remaining piece finds
no gap, new sequences open.

Pieces of one length are interchangeable, and so are sequences with equal gaps.
The supersteps therefore run over runs of equal lengths, at most ``capacity``
of them for any number of documents, and finish in a second or two. The
executors cut, count, rank and place the pieces themselves: a piece's rank
within its length leads to the run, and so to the sequence, that takes it.

Defined cases: a NULL or empty text has the end id alone. Repeated rows are
packed as often as they occur. An empty table gives no pieces.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelens.llm.storage import stored
from procurelens.llm.tokens import default_tokenizer, encoder
from procurelens.operators.sizing import broadcast_if_small
from procurelens.sources.tables import read_table

CAPACITY = 2048
END_ID = 0
# Joins a length and a rank into one sortable number.
_RANKS = 1 << 48


def best_fit_runs(lengths: dict[int, int], capacity: int) -> np.ndarray:
    """Where pieces go: rows of length, first rank, first sequence, offset; each row holds until the next one's rank.

    ``lengths`` counts the pieces of each length, 1 to ``capacity``.
    """
    waiting = dict(lengths)
    ranks = dict.fromkeys(lengths, 0)
    gaps: dict[int, list[list[int]]] = {}  # gap: runs of [first sequence, how many]
    runs, opened = [], 0
    while waiting:
        sizes = sorted(gaps)
        free = {g: sum(n for _, n in gaps[g]) for g in sizes}
        for length in sorted(waiting, reverse=True):
            i = bisect.bisect_left(sizes, length)
            if i == len(sizes):
                continue
            gap = sizes[i]
            take = min(free[gap], waiting[length])
            free[gap] -= take
            waiting[length] -= take
            while take:
                first, n = gaps[gap][0]
                n = min(n, take)
                runs.append((length, ranks[length], first, capacity - gap))
                ranks[length] += n
                take -= n
                if gap > length:
                    gaps.setdefault(gap - length, []).append([first, n])
                gaps[gap][0] = [first + n, gaps[gap][0][1] - n]
                if not gaps[gap][0][1]:
                    gaps[gap].pop(0)
            if not waiting[length]:
                del waiting[length]
        gaps = {g: x for g, x in gaps.items() if x}
        if waiting and max(gaps, default=0) < (longest := max(waiting)):
            needed = -(-waiting[longest] // (capacity // longest))
            gaps.setdefault(capacity, []).append([opened, needed])
            opened += needed
    return np.array(sorted(runs), np.int64).reshape(-1, 4)


def packed(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY,
           end_id: int = END_ID, keep_tokens: bool = False) -> DataFrame:
    """One row per piece: ``<id>, piece, start, length, ids_crc32, sequence_id, offset``.

    ``start`` counts the document's ids before the piece, ``offset`` the
    sequence's. ``keep_tokens`` adds ``tokens``, the piece's ids, 32 bits
    each, little-endian.
    """
    pieces = stored(_pieces(docs, tokenizer, id_col, text_col, capacity, end_id, keep_tokens), "pieces")
    counts = stored(pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    runs = best_fit_runs({r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("n")).collect()}, capacity)
    starts = runs[:, 0] * _RANKS + runs[:, 1]
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            run = runs[np.searchsorted(starts, length * _RANKS + rank, side="right") - 1]
            columns = {c: batch.column(c) for c in batch.schema.names if c != "rank"}
            columns |= {"sequence_id": pa.array(run[:, 2] + rank - run[:, 1]), "offset": pa.array(run[:, 3])}
            yield pa.RecordBatch.from_pydict(columns)

    kept = ["id", "piece", "start", "length", "ids_crc32", *["tokens"] * keep_tokens]
    ranked = pieces.join(broadcast_if_small(before), ["length", "part"]).select(*kept, (F.col("nth") + F.col("before")).alias("rank"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranked.schema if f.name != "rank")
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long").withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents table packed into sequences of 2,048 ids."""
    return packed(read_table(spark, sf_dir, "documents"), default_tokenizer())


def _pieces(docs: DataFrame, tokenizer: str, id_col: str, text_col: str, capacity: int, end_id: int, keep_tokens: bool) -> DataFrame:
    """The pieces of every document, each with its number ``nth`` among equal lengths of its task ``part``."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seen = encoder(tokenizer), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows, source = [], []
            for i, text in enumerate(batch.column("text")):
                ids = np.append(encode.ids(text.as_py()), end_id).astype("<u4")
                # Only the first piece may be shorter than the capacity.
                ends = np.arange(len(ids), 0, -capacity)[::-1].tolist()
                for k, (start, end) in enumerate(zip([0, *ends], ends)):
                    raw = ids[start:end].tobytes()
                    rows.append((k, start, end - start, zlib.crc32(raw), part, int(seen[end - start]), raw if keep_tokens else None))
                    seen[end - start] += 1
                    source.append(i)
            columns = [pa.array(x, t) for x, t in zip(zip(*rows), [pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64(), pa.binary()])]
            names = ["piece", "start", "length", "ids_crc32", "part", "nth", "tokens"]
            if rows:
                out = dict(zip(["id", *names], [batch.column("id").take(pa.array(source)), *columns]))
                yield pa.RecordBatch.from_pydict(out if keep_tokens else {k: v for k, v in out.items() if k != "tokens"})

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        cut, f"id {id_type}, piece int, start long, length long, ids_crc32 long, part int, nth long" + ", tokens binary" * keep_tokens)
