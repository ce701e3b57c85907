"""Shards built from a fixed number of virtual slots.

A record's id hashes to one of ``slots`` virtual slots for good. The bytes of
each slot are summed, and a small table maps slots to shards. The table is
versioned: when shards are added or drift apart, a new version moves as few
slots as it needs, and only their records move.

A slot holds a few thousandths of the records at most, whatever the ids'
sources or contents, because ids are hashed one by one. Only the slot table,
of fixed size, is handled on the Spark driver.

Defined cases: a NULL text has no bytes but the record's own overhead. NULL
ids share one slot. Repeated ids share a slot and keep their own places.
"""

from __future__ import annotations

import heapq
from collections import Counter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelens.llm.storage import stored
from procurelens.session import run_dir
from procurelens.sources.tables import read_table

SLOTS = 4096
RECORD_OVERHEAD = 8


def with_slot(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS) -> DataFrame:
    """``docs`` with ``virtual_slot`` and ``size``, the UTF-8 bytes of the text and a fixed overhead."""
    size = F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)).cast("long") + RECORD_OVERHEAD
    return docs.withColumn("virtual_slot", F.pmod(F.xxhash64(F.col(id_col)), F.lit(slots)).cast("int")).withColumn("size", size)


def slot_sizes(records: DataFrame) -> dict[int, tuple[int, int]]:
    """Bytes and rows of every slot that has records; at most one entry per slot."""
    rows = records.groupBy("virtual_slot").agg(F.sum("size"), F.count(F.lit(1))).collect()
    return {r[0]: (r[1], r[2]) for r in rows}


def assign(sizes: dict[int, int], shards: int, current: dict[int, int] | None = None, tolerance: float = 0.01,
           slots: int = SLOTS) -> dict[int, int]:
    """Slot to shard, with near-equal bytes. Slots without records have a shard too, for records to come.

    Without a current map, the largest slots are placed first, each on the
    lightest shard. With one, slots leave only removed shards and shards more
    than ``tolerance`` above the mean, and go to the lightest shard.
    """
    sizes = dict.fromkeys(range(slots), 0) | sizes
    placed = {s: x for s, x in (current or {}).items() if x < shards}
    load = [0] * shards
    for slot, shard in placed.items():
        load[shard] += sizes.get(slot, 0)
    most = (1 + tolerance) * sum(sizes.values()) / shards
    for slot in sorted(placed, key=lambda s: (-sizes.get(s, 0), s)):
        shard = placed[slot]
        if load[shard] > most and load[shard] - sizes.get(slot, 0) > min(load):
            load[shard] -= sizes.get(slot, 0)
            del placed[slot]
    held = Counter(placed.values())
    # Of equally light shards the one with fewer slots comes first, so empty slots spread.
    lightest = [(b, held[shard], shard) for shard, b in enumerate(load)]
    heapq.heapify(lightest)
    for slot in sorted(sizes.keys() - placed.keys(), key=lambda s: (-sizes[s], s)):
        size, n, shard = heapq.heappop(lightest)
        placed[slot] = shard
        heapq.heappush(lightest, (size + sizes[slot], n + 1, shard))
    return placed


def save_map(spark: SparkSession, path: str, slot_map: dict[int, int]) -> int:
    """Append the map as the next version of the table at ``path``; returns its number."""
    version = latest_version(spark, path) + 1
    rows = [(version, slot, shard) for slot, shard in sorted(slot_map.items())]
    spark.createDataFrame(rows, "version int, virtual_slot int, shard int").coalesce(1).write.mode("append").parquet(path)
    return version


def latest_version(spark: SparkSession, path: str) -> int:
    """Number of the newest saved map; 0 if there is none."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return 0
    return spark.read.parquet(path).agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]


def read_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """``virtual_slot, shard`` of one version, the newest by default."""
    version = latest_version(spark, path) if version is None else version
    return spark.read.parquet(path).where(F.col("version") == version).select("virtual_slot", "shard")


def sharded(records: DataFrame, slot_map: DataFrame, order: list[str]) -> DataFrame:
    """``records`` with ``shard`` and ``place``, the row's number in its shard, without gaps from 0.

    Rows are numbered inside their virtual slot; a shard's slots follow each
    other. So no task orders a whole shard.
    """
    counts = records.groupBy("virtual_slot").agg(F.count(F.lit(1)).alias("_n")).join(slot_map, "virtual_slot")
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("virtual_slot", "shard", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("virtual_slot").orderBy(*order)
    return records.withColumn("_row", F.row_number().over(within)).join(F.broadcast(offsets), "virtual_slot") \
        .withColumn("place", F.col("_before") + F.col("_row") - 1).drop("_before", "_row")


def document_shards(spark: SparkSession, sf_dir: str, shards: int = 24) -> DataFrame:
    """The documents table over 24 shards of near-equal bytes."""
    docs = with_slot(read_table(spark, sf_dir, "documents"))
    records = stored(docs.select("doc_id", "virtual_slot", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")),
                     "shard-records")
    sizes = {slot: x[0] for slot, x in slot_sizes(records).items()}
    maps = run_dir(spark, "shard-maps")
    save_map(spark, maps, assign(sizes, shards))
    return sharded(records, read_map(spark, maps), ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
