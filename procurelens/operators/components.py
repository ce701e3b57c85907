"""Connected components of ids that share keys or links.

Links are contracted with alternating star steps: every node hands its larger
neighbours to the smallest node it knows (large star), then every node joins
its smaller neighbours to the smallest of them (small star). Edges only move
towards smaller ids, so the links end as one star per component, around its
smallest id. A chain of n ids takes about log(n) rounds. Rounds go on until
the links stop changing; there is no cap. Each round is checkpointed to the
shared folder, so lineage stays short and a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.session import shared_dir


def components_of_links(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``id, group_id`` for every id that has a link to another id; group_id is the smallest id reachable."""
    shared_dir(links.sparkSession)
    a, b = F.col(left), F.col(right)
    edges = links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")) \
        .distinct().checkpoint(eager=True)
    before = None
    while (state := _fingerprint(edges)) != before:
        before = state
        edges = _small_star(_large_star(edges)).checkpoint(eager=True)
    centres = edges.select(F.col("v").alias("id"), F.col("v").alias("group_id")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("group_id")).unionByName(centres)


def connected_components(memberships: DataFrame, id_col: str = "id", key_col: str = "key") -> DataFrame:
    """``id, group_id`` where group_id is the smallest id connected to it through shared keys.

    Each id of a key is linked to the key's smallest id, so the links number
    at most the memberships. Rows with a NULL key link nothing.
    """
    rows = memberships.select(F.col(id_col).alias("id"), F.col(key_col).alias("key"))
    keyed = rows.where(F.col("key").isNotNull()).distinct()
    links = keyed.join(keyed.groupBy("key").agg(F.min("id").alias("first")), "key").select("id", "first")
    groups = components_of_links(links, "id", "first")
    return rows.select("id").distinct().join(groups, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("group_id", "id").alias("group_id"))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))")).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(smallest, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    edges = edges.distinct()
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(smallest, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct()
