"""Token ids on disk, compressed with a static range asymmetric numeral system.

Documents are sorted by id and encoded where they lie. About two million ids
share one table of symbol frequencies and form a segment, a row of the Parquet
folder; Spark's writer commits part files whole, so a lost executor leaves no
broken file. A segment holds independent blocks of whole documents. In a block
up to 2,048 coder states take turns, id i belonging to state i mod states, so
numpy codes one id per state at a time.

Each block keeps its checkpoint (the ids before it, the coder states to start
from) and a CRC-32 of its ids, so blocks decode in parallel, from any place,
and damage is found.

Columns of the folder: ``part`` and ``start`` (ids before the segment within
its part), ``ids`` and ``lengths`` (documents and their numbers of ids),
``frequencies`` (zlib, 32-bit), and per block ``block_documents``,
``block_crc32`` and ``blocks``.

A block is a 32-bit number of states, the states (64-bit), then 32-bit words
in reading order; all numbers are little-endian.

Defined cases: a NULL or empty text has the end id alone. Rows that repeat an
id follow each other, in any order. NULL ids come first. An empty table gives
an empty folder.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelens.llm.tokens import default_tokenizer, encoder
from procurelens.session import run_dir
from procurelens.sources.tables import read_table

END_ID = 2
SEGMENT_TOKENS = 1 << 21
BLOCK_TOKENS = 1 << 19
MOST_STATES = 2048
# Frequencies of a table sum to 2**SCALE; states stay in 2**31 .. 2**63.
SCALE = 20
_LOW, _WORD, _SCALE = np.uint64(1 << 31), np.uint64(32), np.uint64(SCALE)


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to sum to 2**SCALE; every symbol that occurs keeps at least 1."""
    used = counts > 0
    scaled = np.where(used, 1 + counts * ((1 << SCALE) - int(used.sum())) // max(int(counts.sum()), 1), 0)
    scaled[np.argmax(counts)] += (1 << SCALE) - int(scaled.sum())
    return scaled.astype(np.uint64)


def encode_block(ids: np.ndarray, frequencies: np.ndarray) -> bytes:
    states = int(np.clip(len(ids) // 64, 1, MOST_STATES))
    before = np.cumsum(frequencies) - frequencies
    state, words = np.full(states, _LOW), []
    for start in range((len(ids) - 1) // states * states, -1, -states):
        symbols = ids[start:start + states]
        now, often = state[:len(symbols)], frequencies[symbols]
        full = now >= often << np.uint64(63 - SCALE)
        words.append(now[full].astype("<u4"))
        now[full] >>= _WORD
        rounds, rest = np.divmod(now, often)
        now[:] = (rounds << _SCALE) + rest + before[symbols]
    return b"".join([np.array([states], "<u4").tobytes(), state.astype("<u8").tobytes(), *[x.tobytes() for x in reversed(words)]])


def decode_block(block: bytes, n_ids: int, frequencies: np.ndarray) -> np.ndarray:
    states = int(np.frombuffer(block, "<u4", 1)[0])
    state = np.frombuffer(block, "<u8", states, 4).astype(np.uint64)
    words, at = np.frombuffer(block, "<u4", offset=4 + 8 * states), 0
    before = np.cumsum(frequencies) - frequencies
    symbol_at = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies.astype(np.int64))
    ids = np.empty(n_ids, np.uint32)
    for start in range(0, n_ids, states):
        now = state[:min(states, n_ids - start)]
        slot = now & np.uint64((1 << SCALE) - 1)
        symbols = ids[start:start + states] = symbol_at[slot]
        now[:] = frequencies[symbols] * (now >> _SCALE) + slot - before[symbols]
        low = np.flatnonzero(now < _LOW)
        now[low] = (now[low] << _WORD) | words[at:at + len(low)]
        at += len(low)
    return ids


def write_token_store(docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = END_ID) -> None:
    """Encode every whole text, end it with ``end_id`` and write the ids in ascending document order."""
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = (f"part int, start long, ids array<{id_type}>, lengths array<int>, frequencies binary, "
              "block_documents array<int>, block_crc32 array<long>, blocks array<binary>")

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, start = encoder(tokenizer), TaskContext.get().partitionId(), 0
        end = np.array([end_id], encode.dtype)
        names, texts, held = [], [], 0
        for batch in batches:
            for name, text in zip(batch.column("id"), batch.column("text")):
                names.append(name.as_py())
                texts.append(np.concatenate([encode.ids(text.as_py()), end]))
                held += len(texts[-1])
                if held >= SEGMENT_TOKENS:
                    yield _segment(part, start, names, texts, batch.schema.field("id").type)
                    names, texts, start, held = [], [], start + held, 0
        if names:
            yield _segment(part, start, names, texts, batch.schema.field("id").type)

    docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).repartitionByRange("id") \
        .sortWithinPartitions("id").mapInArrow(segments, schema).write.parquet(path)


def read_token_store(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """``<id>, start, tokens``: per document the number of ids before it and its ids, 32 bits each, little-endian."""
    segments = spark.read.parquet(path)
    id_type = segments.schema["ids"].dataType.elementType.simpleString()
    # A row per task of the writer.
    parts = segments.select("part", F.aggregate("lengths", F.lit(0).cast("long"), lambda n, x: n + x).alias("n")) \
        .groupBy("part").agg(F.sum("n").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield from _documents({c: batch.column(c)[i] for c in batch.schema.names}, batch.schema.field("ids").type.value_type)

    return segments.mapInArrow(documents, f"part int, id {id_type}, start long, tokens binary") \
        .join(F.broadcast(parts), "part") \
        .select(F.col("id").alias(id_col), (F.col("start") + F.col("before")).alias("start"), "tokens")


def document_token_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents table as token ids, read it back and return each document's place and checksum."""
    path = run_dir(spark, "token-store")
    write_token_store(read_table(spark, sf_dir, "documents"), path, default_tokenizer())
    return read_token_store(spark, path).select(
        "doc_id", "start", (F.length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))


def _segment(part: int, start: int, names: list, texts: list[np.ndarray], id_type: pa.DataType) -> pa.RecordBatch:
    lengths = np.array([len(x) for x in texts])
    frequencies = scaled_frequencies(np.bincount(np.concatenate(texts)))
    block_of = (np.cumsum(lengths) - lengths) // BLOCK_TOKENS
    sizes = np.unique(block_of, return_counts=True)[1]
    blocks, sums, first = [], [], 0
    for size in sizes:
        ids = np.concatenate(texts[first:first + size])
        blocks.append(encode_block(ids, frequencies))
        sums.append(zlib.crc32(ids.astype("<u4").tobytes()))
        first += size
    table = zlib.compress(frequencies.astype("<u4").tobytes(), 1)
    columns = {"part": pa.array([part], pa.int32()), "start": pa.array([start], pa.int64()),
               "ids": pa.array([names], pa.list_(id_type)), "lengths": pa.array([lengths], pa.list_(pa.int32())),
               "frequencies": pa.array([table], pa.binary()), "block_documents": pa.array([sizes], pa.list_(pa.int32())),
               "block_crc32": pa.array([sums], pa.list_(pa.int64())), "blocks": pa.array([blocks], pa.list_(pa.binary()))}
    return pa.RecordBatch.from_pydict(columns)


def _documents(row: dict[str, pa.Scalar], id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """The documents of a segment, a batch per block."""
    frequencies = np.frombuffer(zlib.decompress(row["frequencies"].as_py()), "<u4").astype(np.uint64)
    names, lengths = row["ids"].values, row["lengths"].values.to_numpy()
    starts, first = row["start"].as_py() + np.cumsum(lengths) - lengths, 0
    for size, crc, block in zip(row["block_documents"].as_py(), row["block_crc32"].as_py(), row["blocks"].values):
        own = lengths[first:first + size]
        raw = decode_block(block.as_py(), int(own.sum()), frequencies).astype("<u4").tobytes()
        if zlib.crc32(raw) != crc:
            raise ValueError(f"token block of part {row['part']} is damaged: its checksum differs")
        ends = 4 * np.cumsum(own)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(size, row["part"].as_py()), pa.int32()), names.slice(first, size), pa.array(starts[first:first + size]),
             pa.array([raw[b - 4 * n:b] for b, n in zip(ends.tolist(), own.tolist())], pa.binary())],
            ["part", "id", "start", "tokens"])
        first += size
