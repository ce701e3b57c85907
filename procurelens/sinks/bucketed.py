"""Stored tables that are joined again and again without moving their rows.

Both sides are divided by the same keys into the same number of buckets when
they are written. A later join or total on those keys reads matching buckets
together and needs no shuffle.

Defined cases: rows with a NULL key can never match and are left out, so they
don't pile up in one bucket. Equal rows are all kept.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def store_bucketed(df: DataFrame, name: str, keys: Sequence[str], buckets: int, path: str) -> DataFrame:
    """Store ``df`` at ``path`` as the new table ``name``, one sorted file for each bucket; fails if the name is taken."""
    whole = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    whole.repartition(buckets, *keys).write.format("parquet").bucketBy(buckets, *keys).sortBy(*keys).option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)
