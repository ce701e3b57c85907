"""Size-checked broadcasting.

A side is broadcast only after counting it, so a dimension that grows with
the data falls back to a shuffled join instead of overwhelming executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a broadcast side may hold: narrow key/value rows, a few tens of MB at most.
DEFAULT_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                       bound: DataFrame | int | None = None) -> DataFrame:
    """Broadcast hint when ``df`` has at most ``max_rows`` rows, else ``df`` unchanged.

    ``bound`` is a cheaper upper bound on the row count: a number, or a
    DataFrame with at least as many rows (such as the raw input ``df`` is
    derived from, whose Parquet row count comes from file metadata).
    """
    if isinstance(bound, int):
        n = bound
    else:
        n = (bound if bound is not None else df).limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
