"""Latest-version selection: one row per key.

A row-number window with a ``rank = 1`` filter is planned with a partial
per-partition group limit before the shuffle, so a key repeated millions of
times is reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, latest: str, tie_breakers: list[str] | None = None) -> DataFrame:
    """Per ``key``: greatest ``latest`` (NULL as earliest), then smallest tie-breakers (NULLs last).

    Tie-breakers default to the other columns in table order, so identical
    rows collapse to one.
    """
    ties = tie_breakers if tie_breakers is not None else [c for c in df.columns if c not in (key, latest)]
    order = [F.col(latest).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in ties]
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
