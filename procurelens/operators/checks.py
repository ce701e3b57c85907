"""Checks printed after a run: row counts, coverage and short previews.

Previews are top-n queries (planned as a bounded TakeOrderedAndProject), so
no table is sorted or collected whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_counts(relations: list[tuple[str, DataFrame]]) -> DataFrame:
    """One row per named relation with its row count (0 when empty)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("relation"), "row_count")
             for name, df in relations]
    return reduce(DataFrame.unionByName, parts)


def preview(df: DataFrame, order: list[str], n: int = 10) -> DataFrame:
    """First ``n`` rows by ``order`` ascending, NULLs last."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(n)


def top_by_magnitude(df: DataFrame, column: str, tie_breakers: list[str], n: int = 10) -> DataFrame:
    """First ``n`` rows by |column| descending (NULLs last), then the tie-breakers ascending."""
    return df.orderBy(F.abs(F.col(column)).desc_nulls_last(),
                      *[F.col(c).asc_nulls_last() for c in tie_breakers]).limit(n)
