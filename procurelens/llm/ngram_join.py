"""Near-duplicate texts by an exact Jaccard join on word n-grams.

Two texts link when their sets of word shingles overlap by ``percent`` of
their union. Only texts that share one of their rarest shingles can link, so
candidates come from an equality join on a short, rare-first prefix of each
set; length, positional and suffix filters thin them, and each remaining pair
is verified once on the whole texts.

Copies and groups of near copies never expand into all their pairs:

- texts with equal shingle sets count as one class, joined once;
- in each prefix shingle's bucket every class first meets only the bucket's
  hub, the class with the fewest rarer shingles, which an edited copy's
  original tends to be;
- afterwards only classes outside their hub's component meet the rest of the
  bucket, so no link between two components is lost.

Shingle frequencies are counted over all texts in ``2**frequency_bits``
hashed counters. They decide only the order in which shingles count as rare,
which any fixed order leaves exact.

Defined cases: a text of fewer words than a shingle is one shingle; a NULL,
empty or blank text has no shingle and links with nothing. Rows that repeat
an id count as one document with several texts. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.llm.storage import release_memory, stored
from procurelens.llm.words import mix, shingle_hashes, word_hashes
from procurelens.operators.components import components_of_links
from procurelens.operators.sizing import broadcast_if_small
from procurelens.sources.tables import read_table

# Ids of candidate texts that may be broadcast to pick their rows; beyond it the join shuffles.
BROADCAST_IDS = 2_000_000
# Hash ranges in which the suffix filter compares how many shingles two sets hold.
RANGES = 16
# Shingles counted between two additions to a task's counters.
_COUNTED_AT_ONCE = 2_000_000


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles, A-Z in lower case."""
    return np.unique(shingle_hashes(word_hashes((text or "").encode().lower()), width))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3,
                          percent: int = 90, frequency_bits: int = 20) -> DataFrame:
    """``<id>, n_shingles, component_id``: one row per row of ``docs``.

    component_id is the smallest id reachable through links of at least
    ``percent`` / 100 Jaccard similarity, the row's own id included.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rarity = _rarity(texts, width, frequency_bits)
    sets = stored(_describe(texts, rarity, width, percent, frequency_bits), "ngram-sets")
    same = ["n_shingles", "sum_a", "sum_b"]
    classes = stored(sets.where("n_shingles > 0 and id is not null").groupBy(*same)
                     .agg(F.min(F.struct("id", "prefix", "ranges")).alias("first"))
                     .select(*same, F.col("first.id").alias("rep"), "first.prefix", "first.ranges"), "ngram-classes")
    members = stored(sets.select("id", *same).join(classes.select(*same, "rep"), same, "left")
                     .select("id", "n_shingles", "rep"), "ngram-members")
    repeated = members.groupBy("id").agg(F.min("rep").alias("first"), F.max("rep").alias("last")).where("first < last")
    links = _links(classes, texts, width, percent).unionByName(
        members.join(repeated, "id", "left_semi").select(F.col("id").alias("a"), F.col("rep").alias("b")))
    groups = components_of_links(links).withColumnRenamed("id", "rep")
    return members.join(groups, "rep", "left").select(
        F.col("id").alias(id_col), F.col("n_shingles").cast("long").alias("n_shingles"),
        F.coalesce("group_id", "rep", "id").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                           percent: int = 80) -> DataFrame:
    """One row of each near-duplicate group of ``docs``, one with the smallest id; all columns unchanged.

    Here rows are grouped by their texts alone: rows that share an id, or have none, are documents of their own.
    """
    rows, key = docs, id_col
    n_rows, n_ids = docs.agg(F.count(F.lit(1)), F.count_distinct(id_col)).first()
    if n_ids < n_rows:
        # Numbers in the order of the ids, fixed by storing them; the random part spreads the rows of one id.
        ordered = docs.withColumn("_tie", F.rand(1)).orderBy(F.col(id_col).asc_nulls_last(), "_tie")
        rows, key = stored(ordered.withColumn("_row", F.monotonically_increasing_id()), "ngram-rows"), "_row"
    dropped = near_duplicate_groups(rows, key, text_col, width, percent) \
        .where(F.col("component_id") != F.col(key)).select(F.col(key).alias("_dropped"))
    dropped = stored(dropped, "ngram-dropped")
    return rows.join(broadcast_if_small(dropped, BROADCAST_IDS), F.col(key) == F.col("_dropped"), "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table: three-word shingles, similarity of 0.9 or more."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def _rarity(texts: DataFrame, width: int, bits: int) -> np.ndarray:
    """A rank per hashed counter, low for rare shingles: a byte each, a fixed size for any corpus."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, waiting, held = np.zeros(1 << bits, np.int64), [], 0
        for batch in batches:
            for text in batch.column(0):
                waiting.append(shingle_set(text.as_py(), width) >> np.uint64(64 - bits))
                held += len(waiting[-1])
                if held > _COUNTED_AT_ONCE:
                    counts += np.bincount(np.concatenate(waiting).astype(np.int64), minlength=len(counts))
                    waiting, held = [], 0
        if held:
            counts += np.bincount(np.concatenate(waiting).astype(np.int64), minlength=len(counts))
        slots = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(counts[slots])], ["slot", "n"])
        release_memory()

    totals = texts.select("text").mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    rank = np.zeros(1 << bits, np.uint8)
    rank[totals["slot"].to_numpy()] = np.minimum(4 * np.log2(totals["n"].to_numpy()), 255).astype(np.uint8)
    return rank


def _describe(texts: DataFrame, rarity: np.ndarray, width: int, percent: int, bits: int) -> DataFrame:
    """Per text: set size, two sums that name the set, its rarest shingles in order, and counts by hash range."""
    id_type = texts.schema["id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums_a, sums_b, prefixes, ranges = [], [], [], [], []
            for text in batch.column("text"):
                found = shingle_set(text.as_py(), width)
                n = len(found)
                sizes.append(n)
                sums_a.append(int(np.add.reduce(found).astype(np.int64)) if n else 0)
                sums_b.append(int(np.add.reduce(mix(found)).astype(np.int64)) if n else 0)
                order = np.lexsort((found, rarity[found >> np.uint64(64 - bits)]))
                length = n - -(-percent * n // 100) + 1 if n else 0
                prefixes.append(found[order[:length]].view(np.int64))
                ranges.append(np.bincount((found >> np.uint64(60)).astype(np.int64), minlength=RANGES))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int32()), pa.array(sums_a, pa.int64()), pa.array(sums_b, pa.int64()),
                 pa.array(prefixes, pa.list_(pa.int64())), pa.array(ranges, pa.list_(pa.int32()))],
                ["id", "n_shingles", "sum_a", "sum_b", "prefix", "ranges"])
        release_memory()

    return texts.mapInArrow(describe, f"id {id_type}, n_shingles int, sum_a long, sum_b long, "
                                      "prefix array<long>, ranges array<int>")


def _links(classes: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Verified links between classes, enough to connect every two classes that links connect."""
    posts = classes.select("rep", F.col("n_shingles").alias("n"), F.posexplode("prefix").alias("pos", "shingle"))
    hubs = stored(posts.groupBy("shingle").agg(F.min(F.struct("pos", "n", "rep")).alias("hub"), F.count(F.lit(1)).alias("size"))
                  .where("size > 1").select("shingle", F.col("hub.pos").alias("hub_pos"), F.col("hub.n").alias("hub_n"),
                                            F.col("hub.rep").alias("hub")), "ngram-hubs")
    shared = stored(posts.join(hubs, "shingle"), "ngram-shared")
    to_hub = shared.where(F.col("rep") != F.col("hub")).where(_may_link("n", "pos", "hub_n", "hub_pos", percent)) \
        .select(F.least("rep", "hub").alias("a"), F.greatest("rep", "hub").alias("b")).distinct()
    first = _verified(to_hub, classes, texts, width, percent)

    groups = components_of_links(first)
    label = lambda name, out: groups.select(F.col("id").alias(name), F.col("group_id").alias(out))
    labelled = shared.join(label("rep", "own"), "rep", "left").join(label("hub", "hubs"), "hub", "left") \
        .withColumn("own", F.coalesce("own", "rep")).withColumn("hubs", F.coalesce("hubs", "hub"))
    labelled = stored(labelled.select("shingle", "rep", "n", "pos", "own", "hubs"), "ngram-labelled")
    strays = labelled.where("own != hubs").select("shingle", F.col("rep").alias("stray"), F.col("n").alias("stray_n"),
                                                  F.col("pos").alias("stray_pos"), F.col("own").alias("stray_own"))
    # Two strays of one bucket would meet twice; the smaller one keeps the pair.
    once = (F.col("own") == F.col("hubs")) | (F.col("stray") < F.col("rep"))
    rest = labelled.join(strays, "shingle").where((F.col("own") != F.col("stray_own")) & once) \
        .where(_may_link("n", "pos", "stray_n", "stray_pos", percent)) \
        .select(F.least("rep", "stray").alias("a"), F.greatest("rep", "stray").alias("b")).distinct() \
        .join(to_hub, ["a", "b"], "left_anti")
    return first.unionByName(_verified(rest, classes, texts, width, percent))


def _may_link(n: str, pos: str, other_n: str, other_pos: str, percent: int) -> F.Column:
    """Length and positional filter: sizes are close enough, and enough shingles follow the shared one.

    At the first shingle that two sets share, at most the rest of the shorter
    remainder can still overlap.
    """
    small, large = F.least(n, other_n), F.greatest(n, other_n)
    left = F.least(F.col(n) - F.col(pos), F.col(other_n) - F.col(other_pos))
    return (100 * small >= percent * large) & ((100 + percent) * left >= percent * (F.col(n) + F.col(other_n)))


def _verified(pairs: DataFrame, classes: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose whole texts reach the similarity."""
    ranges = lambda name: classes.select(F.col("rep").alias(name), F.col("ranges").alias(f"{name}_ranges"),
                                         F.col("n_shingles").alias(f"{name}_n"))
    # Suffix filter: in each hash range at most the smaller count can overlap.
    most = F.aggregate(F.zip_with("a_ranges", "b_ranges", lambda x, y: F.least(x, y)), F.lit(0), lambda total, x: total + x)
    pairs = stored(pairs.join(ranges("a"), "a").join(ranges("b"), "b")
                   .where((100 + percent) * most >= percent * (F.col("a_n") + F.col("b_n"))).select("a", "b"), "ngram-pairs")
    wanted = stored(pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id"))).distinct(), "ngram-ids")
    # A repeated id may come with other texts; the class it represents has the one whose set was described.
    known = stored(texts.where("id is not null and text is not null")
                   .join(broadcast_if_small(wanted, BROADCAST_IDS), "id", "left_semi"), "ngram-texts")
    sides = pairs.join(known.select(F.col("id").alias("a"), F.col("text").alias("a_text")), "a") \
        .join(known.select(F.col("id").alias("b"), F.col("text").alias("b_text")), "b")
    id_type = texts.schema["id"].dataType.simpleString()

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch.column("a_text"), batch.column("b_text")):
                one, other = shingle_set(a.as_py(), width), shingle_set(b.as_py(), width)
                both = len(np.intersect1d(one, other, assume_unique=True))
                linked.append(both > 0 and 100 * both >= percent * (len(one) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))
        release_memory()

    return stored(sides.mapInArrow(verify, f"a {id_type}, b {id_type}"), "ngram-links")
