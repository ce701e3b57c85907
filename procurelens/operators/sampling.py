"""Exact stratified sampling without gathering any stratum in one place.

Every row gets a reproducible uniform key from a hash of the seed and its
values. A stratum of n rows needs its q smallest keys. Rows are first thinned
with a per-stratum Bernoulli threshold set well above q/n, so only about q
rows per stratum reach the ranking window; strata where thinning left fewer
than q rows (very rare) are ranked in full instead. The result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def uniform_key(seed: int, columns: list[str]):
    """Reproducible uniform value in [0, 1) from the seed and the row's values."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    return (F.abs(h % F.lit(2 ** 53))).cast("double") / F.lit(float(2 ** 53))


def stratified_sample(df: DataFrame, stratum: str, fraction: float, seed: int) -> DataFrame:
    """Exactly min(n, max(1, ceil(fraction·n))) rows of each stratum, drawn uniformly."""
    cols = df.columns
    keyed = df.withColumn("_u", uniform_key(seed, cols))
    sizes = df.groupBy(stratum).agg(F.count(F.lit(1)).alias("_n"))
    q = F.least(F.col("_n"), F.greatest(F.lit(1), F.ceil(F.col("_n") * F.lit(fraction)))).cast("long")
    # Keep probability: quota plus six standard deviations plus a margin of 10 rows.
    keep_p = F.least(F.lit(1.0), (q + F.lit(6.0) * F.sqrt(q.cast("double")) + F.lit(10.0)) / F.col("_n"))
    quotas = sizes.select(stratum, q.alias("_q"), keep_p.alias("_p"))
    joined = keyed.join(quotas, stratum)
    thinned = joined.where(F.col("_u") < F.col("_p"))
    survivors = thinned.groupBy(stratum).agg(F.count(F.lit(1)).alias("_s"))
    short = survivors.join(quotas, stratum, "right").where(F.coalesce("_s", F.lit(0)) < F.col("_q")).select(stratum)
    full = joined.join(short, stratum, "left_semi")
    pool = thinned.join(short, stratum, "left_anti").unionByName(full)
    w = Window.partitionBy(stratum).orderBy("_u")
    ranked = pool.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= F.col("_q"))
    return ranked.select(*cols)
