"""Clusters of vectors around centroids, exact, with few distances computed.

Vectors are turned into whole numbers, so that sums, distances and ties are
exact and no order of execution can change a result. Each vector keeps what its
last comparisons told: the distance to its own centroid, and for every other
centroid a distance that it was at least away. Centroids of all rounds are kept
too. A stored bound is loosened by the length of the straight line from where
the centroid stood at that comparison to where it stands now, which is never
longer than the way it took. Only where loosened bounds can't settle which
centroid is nearest are distances computed anew.

Centroids are updated from the vectors that changed their cluster. Each round
is stored, so a lost executor repeats a part of one round.

Defined cases: a NULL vector, one of another size, or with a component that is
NULL, not finite, or too large for exact sums is left out. Fewer vectors than
clusters give as many clusters as vectors; no vectors give no rows. Rows that
repeat an id are vectors of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.llm.storage import stored
from procurelens.sources.tables import read_table

# Squared distances of vectors of up to 128 such components fit 64 bits.
MOST_COMPONENT = 1 << 26


@dataclass(frozen=True)
class Clusters:
    """``rows``: id, cluster and squared distance of each vector; ``centroids``: a row of whole numbers per cluster."""

    rows: DataFrame
    centroids: np.ndarray


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, size: int, scale: int) -> DataFrame:
    """``id, x``: components times ``scale``, rounded down, of the vectors that can be clustered."""
    component = lambda x: x.cast("double") * scale
    usable = (F.size(vector_col) == size) & F.forall(vector_col, lambda x: F.coalesce(F.abs(component(x)) < MOST_COMPONENT, F.lit(False)))
    return vectors.where(F.coalesce(usable, F.lit(False))).select(
        F.col(id_col).alias("id"), F.transform(vector_col, lambda x: F.floor(component(x)).cast("int")).alias("x"))


def clustered(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", size: int = 64, clusters: int = 16,
              rounds: int = 3, scale: int = 64, seed: int = 1) -> Clusters:
    """Cluster in ``rounds`` rounds of assigning vectors and moving centroids, then assign once more.

    The first centroids are the vectors whose ids, after the seed, have the
    smallest SHA-256. Of centroids equally near the one with the smaller
    number counts; one without vectors stays where it is.
    """
    whole = whole_vectors(vectors, id_col, vector_col, size, scale)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    first = whole.orderBy(drawn, "x").limit(clusters).select("x").collect()
    history = [np.array([row[0] for row in first], np.int64).reshape(len(first), size)]
    unknown = F.array().cast("array<int>")
    state = whole.select("id", "x", F.lit(-1).alias("cluster"), F.lit(-1).alias("before"), F.lit(0).cast("long").alias("distance"),
                         unknown.alias("away"), unknown.alias("seen"))
    sums, counts = np.zeros(history[0].shape, np.int64), np.zeros(len(first), np.int64)
    for _ in range(rounds if len(first) else 0):
        state = stored(_assigned(state, history), "clusters")
        moved = _moved(state, len(first), size)
        if not len(moved["cluster"]):
            break
        at = moved["cluster"].to_numpy()
        counts[at] += moved["n"].to_numpy()
        sums[at] += np.array(moved["total"].to_pylist(), np.int64)
        centroids = history[-1].copy()
        filled = counts > 0
        centroids[filled] = sums[filled] // counts[filled, None]
        history.append(centroids)
    last = stored(_assigned(state, history, measure=True), "clusters")
    return Clusters(last.select(F.col("id").alias(id_col), "cluster", "distance"), history[-1])


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The embeddings table in 16 clusters, with each cluster's and the whole table's sum of squared distances."""
    found = clustered(read_table(spark, sf_dir, "embeddings"))
    names = [F.sha2(F.lit(",".join(map(str, row.tolist()))).cast("binary"), 256) for row in found.centroids]
    by_cluster = found.rows.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    totals = by_cluster.select("cluster", "cluster_inertia").toArrow()  # one row per cluster
    inertia = F.lit(sum(totals["cluster_inertia"].to_pylist())).cast("long")
    name = F.get(F.array(*names), F.col("cluster")) if names else F.lit(None).cast("string")
    sums = spark.createDataFrame(totals)
    return found.rows.join(F.broadcast(sums), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", inertia.alias("inertia"), name.alias("centroid_sha256"))


def _assigned(state: DataFrame, history: list[np.ndarray], measure: bool = False) -> DataFrame:
    """The state after each vector went to its nearest centroid; ``measure`` also brings all distances up to date."""
    centroids, now = history[-1], len(history) - 1
    # How far each centroid stands from where it stood in every earlier round.
    drift = np.array([np.sqrt(np.square((centroids - old).astype(float)).sum(1)) for old in history])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("x"), batch.num_rows)
            before = batch.column("cluster").to_numpy()
            if now == 0 or before[0] < 0:
                exact = squared_distances(x, centroids)
                away, seen = np.sqrt(exact).astype(np.int32), np.full(exact.shape, now, np.int32)
                cluster = exact.argmin(1)
                distance = exact[np.arange(len(x)), cluster]
            else:
                away, seen = (_matrix(batch.column(c), batch.num_rows).astype(np.int32) for c in ("away", "seen"))
                cluster, distance = _checked(x, centroids, drift, now, before, batch.column("distance").to_numpy(), away, seen, measure)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("x"), pa.array(cluster, pa.int32()), pa.array(before, pa.int32()),
                 pa.array(distance, pa.int64()), _lists(away), _lists(seen)],
                ["id", "x", "cluster", "before", "distance", "away", "seen"])

    return state.mapInArrow(assign, f"id {state.schema['id'].dataType.simpleString()}, x array<int>, cluster int, before int, "
                                    "distance long, away array<int>, seen array<int>")


def _checked(x, centroids, drift, now, before, distance, away, seen, measure) -> tuple[np.ndarray, np.ndarray]:
    """Clusters and distances of vectors with stored bounds; ``away`` and ``seen`` take what is computed anew.

    ``distance`` belongs to the round in ``seen`` of the vector's own centroid.
    A hair is added to every comparison, so rounding never hides a tie.
    """
    rows, columns = np.arange(len(x)), np.arange(len(centroids))
    least = away - drift[seen, columns] - 1e-6
    least[rows, before] = np.inf
    most = np.sqrt(distance) * (1 + 1e-12) + drift[seen[rows, before], before] + 1e-6
    unsettled = rows if measure else np.flatnonzero(least.min(1) <= most)
    own = np.square(x[unsettled] - centroids[before[unsettled]]).sum(1)
    distance, cluster = distance.copy(), before.copy()
    distance[unsettled] = own
    away[unsettled, before[unsettled]], seen[unsettled, before[unsettled]] = np.sqrt(own), now
    # With its own distance known, only centroids that may still be as near are measured.
    at, other = np.nonzero(least[unsettled] <= np.sqrt(own)[:, None] * (1 + 1e-12) + 1e-6)
    at = unsettled[at]
    exact = np.square(x[at] - centroids[other]).sum(1)
    away[at, other], seen[at, other] = np.sqrt(exact), now
    # The nearest of each vector, ties to the smaller number: the last written wins, so the best come last.
    order = np.lexsort((-other, -exact))
    nearest, closest = np.full(len(x), -1), np.zeros(len(x), np.int64)
    nearest[at[order]], closest[at[order]] = other[order], exact[order]
    better = (nearest >= 0) & ((closest < distance) | ((closest == distance) & (nearest < before)))
    cluster[better], distance[better] = nearest[better], closest[better]
    return cluster, distance


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Whole-number squared distances of all vectors from all centroids."""
    return np.stack([np.square(x - c).sum(1) for c in centroids], 1)


def _moved(state: DataFrame, clusters: int, size: int) -> pa.Table:
    """``cluster, n, total``: what each cluster gained in the last round, less what it lost; a few rows per task."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = np.zeros(clusters, np.int64), np.zeros((clusters, size), np.int64)
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("x"), batch.num_rows)
                for column, sign in (("cluster", 1), ("before", -1)):
                    at = batch.column(column).to_numpy()
                    for cluster in np.unique(at[at >= 0]):
                        n[cluster] += sign * (at == cluster).sum()
                        total[cluster] += sign * x[at == cluster].sum(0)
        touched = np.flatnonzero((n != 0) | total.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(touched, pa.int32()), pa.array(n[touched]), pa.array(list(total[touched]), pa.list_(pa.int64()))],
                                         ["cluster", "n", "total"])

    parts = state.where("cluster != before").mapInArrow(count, "cluster int, n long, total array<long>")
    return parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i]) for i in range(size)]).alias("total")).toArrow()


def _matrix(column: pa.ListArray, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1).astype(np.int64)


def _lists(values: np.ndarray) -> pa.ListArray:
    width = values.shape[1]
    return pa.ListArray.from_arrays(np.arange(0, values.size + 1, width, dtype=np.int32), pa.array(values.ravel(), pa.int32()))
