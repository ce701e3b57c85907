"""Text quality scores from a factorisation machine.

A text is a sparse vector: its distinct words hashed into ``2**WORD_BITS``
weights, a few statistics of its structure, and chosen numeric metadata. The
machine adds to a linear model the pairwise interactions of all features,
kept in low rank: feature i has a factor vector v_i, and a pair counts as
<v_i, v_j> x_i x_j. Half of (sum of v_i x_i)**2 less the sum of (v_i x_i)**2
gives all pairs at once, so a text is scored in time linear in its features.

Fitting uses at most ``training_rows`` labelled texts, chosen by a hash of the
id over all labelled rows. Their features, not their texts, go to the Spark
driver: at most 2**WORD_BITS small numbers a row. Scoring runs on every row.

Defined cases: NULL, empty and blank texts have only statistics of zero and
get a score like any other. NULL metadata counts as 0. If the labels hold one
class or none, every score is the smoothed share of good labels.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.llm.storage import release_memory
from procurelens.llm.words import word_hashes
from procurelens.sources.tables import read_table

WORD_BITS = 14
TRAINING_ROWS = 8_000
GOOD = 0.7

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LOWER = (_BYTES >= 97) & (_BYTES <= 122)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_BLANK = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_OTHER = (_BYTES > 32) & (_BYTES < 127) & ~_UPPER & ~_LOWER & ~_DIGIT
STATISTICS = 10


@dataclass(frozen=True)
class FactorisationMachine:
    """``factors`` and ``weights`` hold a row per hashed word, then per statistic, then per metadata column."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    metadata: tuple[str, ...] = ()

    def score(self, places: np.ndarray, values: np.ndarray) -> float:
        scaled = self.factors[places] * values[:, None]
        pairs = 0.5 * (np.square(scaled.sum(0)) - np.square(scaled).sum(0)).sum()
        return float(_sigmoid(self.bias + self.weights[places] @ values + pairs))


def features(text: str | None, metadata: Sequence[float] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of a text's features."""
    data = (text or "").encode()
    hashes = word_hashes(data.lower())
    words = np.unique(hashes >> np.uint64(64 - WORD_BITS)).astype(np.int32)
    values = np.concatenate([np.full(len(words), 1 / np.sqrt(max(len(words), 1))), _statistics(data, hashes),
                             np.sign(metadata) * np.log1p(np.abs(metadata)) / 10])
    places = np.concatenate([words, (1 << WORD_BITS) + np.arange(len(values) - len(words), dtype=np.int32)])
    return places.astype(np.int32), values.astype(np.float32)


def _statistics(data: bytes, words: np.ndarray) -> np.ndarray:
    """Shares and scaled sizes, each about 0 to 1."""
    if not len(words):
        return np.zeros(STATISTICS)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    upper, lower, digit, other, blank = (counts[x].sum() for x in (_UPPER, _LOWER, _DIGIT, _OTHER, _BLANK))
    solid = max(len(data) - blank, 1)
    lines = [x for x in data.split(b"\n") if x.strip()]
    n = len(words)
    return np.array([1, upper / max(upper + lower, 1), digit / solid, other / solid, min(counts[list(b"#*$%&|<>")].sum() / n, 1),
                     min(counts[33] / n, 1), 1 - len(np.unique(words)) / n, 1 - len(set(lines)) / max(len(lines), 1),
                     np.log1p(n) / 10, min(solid / n / 20, 1)])


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
        metadata: Sequence[str] = (), training_rows: int = TRAINING_ROWS, rank: int = 8) -> FactorisationMachine:
    """Learn from labelled rows; ``labels`` has an id and a label of 0 or 1, other values are ignored."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")) \
        .where("id is not null and label in (0, 1)").distinct()
    share = min(1.0, training_rows / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in metadata]).cast("array<double>").alias("more"))
    # The hash keeps about training_rows labels, so the broadcast side is small at any size of input.
    rows = texts.join(F.broadcast(chosen), "id").select("label", "text", "more").mapInArrow(
        _feature_rows, "label int, places array<int>, amounts array<float>").toArrow()
    label = rows["label"].to_numpy().astype(np.float32)
    size = (1 << WORD_BITS) + STATISTICS + len(metadata)
    if len(set(label.tolist())) < 2:
        share_good = (label.sum() + 1) / (len(label) + 2)
        return FactorisationMachine(float(np.log(share_good / (1 - share_good))), np.zeros(size, np.float32),
                                    np.zeros((size, rank), np.float32), tuple(metadata))
    return _train([np.asarray(x, np.int32) for x in rows["places"].to_pylist()],
                  [np.asarray(x, np.float32) for x in rows["amounts"].to_pylist()], label, size, rank, tuple(metadata))


def with_score(docs: DataFrame, model: FactorisationMachine, text_col: str = "text", out: str = "score") -> DataFrame:
    """``docs`` with the column ``out``: the probability that a text is good, 0 to 1."""
    def score(text: pd.Series, more: pd.Series) -> pd.Series:
        scores = pd.Series([model.score(*features(t, m)) for t, m in zip(text, more)], dtype="float64")
        release_memory()
        return scores

    more = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in model.metadata]).cast("array<double>")
    # Non-deterministic by name only: else a filter on the score would compute it twice.
    return docs.withColumn(out, F.pandas_udf(score, "double").asNondeterministic()(F.col(text_col), more))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality scores of the documents table; rows whose crc32(doc_id) mod 4 is 2 are held out of learning."""
    docs, labels = (read_table(spark, sf_dir, x) for x in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit(docs, labels.where(~held_out))
    scored = with_score(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [features(t.as_py(), m.as_py()) for t, m in zip(batch.column("text"), batch.column("more"))]
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array([x[0] for x in rows], pa.list_(pa.int32())),
                                          pa.array([x[1] for x in rows], pa.list_(pa.float32()))], ["label", "places", "amounts"])


def _train(places: list, values: list, label: np.ndarray, size: int, rank: int, metadata: tuple, steps: int = 300,
           batch: int = 256, step: float = 0.05, decay: float = 1e-4) -> FactorisationMachine:
    """Adagrad on the logistic loss."""
    random = np.random.default_rng(7)
    weights, bias = np.zeros(size, np.float32), 0.0
    factors = random.normal(0, 0.05, (size, rank)).astype(np.float32)
    squares_w, squares_f, squares_b = np.full(size, 1e-4, np.float32), np.full((size, rank), 1e-4, np.float32), 1e-4
    for _ in range(-(-steps // -(-len(label) // batch))):
        order = random.permutation(len(label))
        for chosen in np.split(order, range(batch, len(order), batch)):
            at = np.concatenate([places[i] for i in chosen])
            x = np.concatenate([values[i] for i in chosen])[:, None]
            lengths = np.array([len(places[i]) for i in chosen])
            first, row = np.cumsum(lengths) - lengths, np.repeat(np.arange(len(chosen)), lengths)
            scaled = factors[at] * x
            total = np.add.reduceat(scaled, first)
            pairs = 0.5 * (np.square(total) - np.add.reduceat(np.square(scaled), first)).sum(1)
            linear = np.add.reduceat(weights[at] * x[:, 0], first)
            error = ((_sigmoid(bias + linear + pairs) - label[chosen]) / len(chosen)).astype(np.float32)
            by_row = error[row][:, None]
            slope_f = np.stack([np.bincount(at, g, size) for g in (by_row * x * (total[row] - scaled)).T], 1) + decay * factors
            slope_w = np.bincount(at, by_row[:, 0] * x[:, 0], size) + decay * weights
            squares_f += slope_f ** 2
            squares_w += slope_w ** 2
            squares_b += error.sum() ** 2
            factors -= (step * slope_f / np.sqrt(squares_f)).astype(np.float32)
            weights -= (step * slope_w / np.sqrt(squares_w)).astype(np.float32)
            bias -= float(step * error.sum() / np.sqrt(squares_b))
    return FactorisationMachine(bias, weights, factors, metadata)
