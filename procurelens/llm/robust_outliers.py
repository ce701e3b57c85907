"""Quality rules: plain limits, then robust multivariate outliers per language and source.

Each text is reduced to a few counts. Texts that break a plain limit fail.
The others become vectors of transformed statistics, and every group of one
language and source gets a minimum-covariance-determinant estimate: the mean
and covariance of the ``core`` share of its rows that lie closest together.
Junk, up to the remaining share, can't pull such an estimate towards itself.
Texts far from their group's centre by Mahalanobis distance are rejected.

The estimate starts from medians and quartile ranges and is improved by
concentration steps: measure all rows, keep the closest, estimate anew. Each
step is two aggregations over all rows of the small statistics table, with
partial results, so a group may hold any share of the rows.

Defined cases: a NULL, empty or blank text has no words and fails. A NULL
language or source is a group value like any other. Groups of fewer than
``least_rows`` rows are pooled by language, and pools that are still small are
pooled together; a last pool that is small too rejects nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.llm.storage import stored
from procurelens.llm.words import BLANKS, shingle_hashes, word_hashes
from procurelens.operators.sizing import broadcast_if_small
from procurelens.sources.tables import read_table

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals")
def _ratio(part: str, whole: str) -> F.Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


# Statistic, and the least standard deviation it is given: smaller differences never make an outlier.
STATISTICS = {
    "word_length": (lambda: F.log1p(_ratio("word_chars", "n_words")), 0.1),
    "symbols": (lambda: F.sqrt(_ratio("n_symbols", "word_chars")), 0.05),
    "dup_lines": (lambda: F.sqrt(_ratio("n_dup_lines", "n_words")), 0.05),
    "repeat_words": (lambda: F.sqrt(_ratio("n_repeat_words", "n_words")), 0.1),
    "capitals": (lambda: F.sqrt(_ratio("n_capitals", "word_chars")), 0.1),
}
# Median of the chi-squared distribution with as many degrees of freedom as statistics.
_MEDIAN_DISTANCE = 4.351
MOST_GROUPS_BROADCAST = 100_000
_SYMBOLS = list(b"#*$%&|<>")


def text_counts(text: str | None) -> tuple[int, ...]:
    """The numbers named in COUNTS, of a whole text."""
    data = (text or "").encode()
    raw, words = np.frombuffer(data, np.uint8), word_hashes(data)
    # A code point has one byte that is not a continuation byte.
    characters = int((~BLANKS[raw] & (raw & 0xC0 != 0x80)).sum())
    lines = [x for x in data.split(b"\n") if x.strip()]
    repeated = 0
    if len(words) >= 3:
        _, which, often = np.unique(shingle_hashes(words, 3), return_inverse=True, return_counts=True)
        covered = np.zeros(len(words), bool)
        for i in range(3):
            covered[i:len(words) - 2 + i] |= often[which] > 1
        repeated = int(covered.sum())
    often = np.bincount(raw, minlength=256)
    return (len(words), characters, int(often[_SYMBOLS].sum()), len(lines) - len(set(lines)), repeated,
            int(often[ord("A"):ord("Z") + 1].sum()))


def with_counts(docs: DataFrame, text_col: str = "text", out: str = "counts") -> DataFrame:
    """``docs`` with the struct ``out`` of the numbers named in COUNTS."""
    def count(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_counts(t) for t in text], columns=COUNTS, dtype="int64")

    schema = ", ".join(f"{c} long" for c in COUNTS)
    return docs.withColumn(out, F.pandas_udf(count, schema).asNondeterministic()(F.col(text_col)))


def judged(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
           least_words: int = 50, most_repeated: float = 0.5, core: float = 0.75, cutoff: float = 36.0,
           least_rows: int = 50) -> DataFrame:
    """``<id>``, the counts, ``base_failed``, ``distance`` (squared; NULL if not measured) and ``kept`` per row of ``docs``.

    Of normally distributed texts, one in a million lies beyond the default cutoff.
    """
    rows = with_counts(docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"),
                                   F.col(text_col).alias("text"))).select("id", "lang", "source", "counts.*")
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    rows = stored(rows.withColumn("base_failed", failed), "text-counts")
    passed = rows.where(~F.col("base_failed"))
    groups = _groups(passed, least_rows)
    vectors = stored(_in_groups(passed, groups).where("pool is not null").select(
        "pool", F.array(*[f() for f, _ in STATISTICS.values()]).alias("x")), "text-vectors")
    centres = concentrated(vectors, core)
    measured = _in_groups(rows, groups).join(broadcast_if_small(centres, MOST_GROUPS_BROADCAST), "pool", "left") \
        .withColumn("x", F.array(*[f() for f, _ in STATISTICS.values()]))
    distance = F.when(~F.col("base_failed"), _distance())
    return measured.select(F.col("id").alias(id_col), *COUNTS, "base_failed", distance.alias("distance"),
                           (~F.col("base_failed") & (F.coalesce(distance, F.lit(0.0)) <= cutoff)).alias("kept"))


def concentrated(vectors: DataFrame, core: float) -> DataFrame:
    """``pool, centre, precision``: the robust estimate of each pool of vectors ``x``.

    A pool takes steps until its determinant's logarithm falls by no more than
    a thousandth. Each step can only lower it, so every pool settles.
    """
    quartiles = lambda i: F.percentile_approx(F.col("x")[i], F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.lit(1000))
    size = len(STATISTICS)
    start = vectors.groupBy("pool").agg(*[quartiles(i).alias(f"q{i}") for i in range(size)])
    pairs = list(combinations_with_replacement(range(size), 2))
    spread = lambda i: F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, 2)
    moments = start.select("pool", F.array(*[F.col(f"q{i}")[1] for i in range(size)]).alias("centre"),
                           F.array(*[spread(i) if i == j else F.lit(0.0) for i, j in pairs]).alias("covariance"))
    going, settled, first = stored(_inverted(moments), "outlier-centres"), [], True
    while not going.isEmpty():
        measured = vectors.join(broadcast_if_small(going, MOST_GROUPS_BROADCAST), "pool").select("pool", "x", _distance().alias("d"))
        limits = measured.groupBy("pool").agg(F.percentile_approx("d", F.lit(core), F.lit(1000)).alias("limit"))
        closest = measured.join(broadcast_if_small(limits, MOST_GROUPS_BROADCAST), "pool").where(F.col("d") <= F.col("limit"))
        moments = closest.groupBy("pool").agg(
            F.array(*[F.avg(F.col("x")[i]) for i in range(size)]).alias("centre"),
            F.array(*[F.covar_pop(F.col("x")[i], F.col("x")[j]) for i, j in pairs]).alias("covariance"))
        # The first estimate comes from quartiles, so its determinant can't be compared.
        falls = F.lit(True) if first else F.coalesce(F.col("before") - F.col("log_determinant") > 1e-3, F.lit(False))
        step = stored(_inverted(moments).join(going.select("pool", F.col("log_determinant").alias("before")), "pool")
                      .withColumn("falls", falls).drop("before"), "outlier-centres")
        settled.append(step.where("not falls").drop("falls"))
        going, first = step.where("falls").drop("falls"), False
    centres = reduce(DataFrame.unionByName, settled) if settled else going
    # The closest rows spread less than all: stretch the estimate until the median distance is that of normal data.
    medians = vectors.join(broadcast_if_small(centres, MOST_GROUPS_BROADCAST), "pool").select("pool", _distance().alias("d")) \
        .groupBy("pool").agg(F.percentile_approx("d", F.lit(0.5), F.lit(1000)).alias("d"))
    stretch = F.greatest(F.lit(1.0), F.col("d") / _MEDIAN_DISTANCE)
    return stored(centres.join(medians, "pool").select("pool", "centre", F.transform("precision", lambda p: p / stretch).alias("precision")),
                  "outlier-centres")


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdicts for the documents table."""
    return judged(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def _groups(rows: DataFrame, least_rows: int) -> DataFrame:
    """``lang, source, pool``: the pool whose estimate judges a group; NULL if even the last pool is small."""
    sizes = stored(rows.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n")), "outlier-groups")
    own = sizes.withColumn("pool", F.when(F.col("n") >= least_rows, F.to_json(F.struct("lang", "source"))))
    by_lang = own.where("pool is null").groupBy("lang").agg(F.sum("n").alias("pooled"))
    some = own.join(by_lang.withColumnRenamed("lang", "_lang"), F.col("lang").eqNullSafe(F.col("_lang")), "left").withColumn(
        "pool", F.coalesce("pool", F.when(F.col("pooled") >= least_rows, F.to_json(F.struct("lang")))))
    rest = some.where("pool is null").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("left_over"))
    return stored(some.join(F.broadcast(rest)).select(
        "lang", "source", F.coalesce("pool", F.when(F.col("left_over") >= least_rows, F.lit("rest"))).alias("pool")), "outlier-pools")


def _in_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    named = groups.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), "pool")
    return rows.join(broadcast_if_small(named, MOST_GROUPS_BROADCAST), F.col("lang").eqNullSafe(F.col("_lang"))
                     & F.col("source").eqNullSafe(F.col("_source")), "left").drop("_lang", "_source")


def _distance() -> F.Column:
    """Squared Mahalanobis distance of ``x`` from ``centre``; ``precision`` holds the inverse covariance by rows."""
    size = len(STATISTICS)
    off = lambda i: F.col("x")[i] - F.col("centre")[i]
    return reduce(lambda a, b: a + b, [F.col("precision")[i * size + j] * off(i) * off(j) for i in range(size) for j in range(size)])


def _inverted(moments: DataFrame) -> DataFrame:
    """Invert each pool's covariance, given as its upper triangle, after raising small variances to their floors."""
    floors = np.array([least ** 2 for _, least in STATISTICS.values()])

    def invert(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            upper = np.triu_indices(len(floors))
            rows = []
            for pool, centre, triangle in zip(frame["pool"], frame["centre"], frame["covariance"]):
                covariance = np.zeros((len(floors), len(floors)))
                covariance[upper] = triangle
                covariance = covariance + np.triu(covariance, 1).T + np.diag(floors)
                rows.append((pool, centre, np.linalg.inv(covariance).ravel(), np.linalg.slogdet(covariance)[1]))
            yield pd.DataFrame(rows, columns=["pool", "centre", "precision", "log_determinant"])

    return moments.mapInPandas(invert, "pool string, centre array<double>, precision array<double>, log_determinant double")
