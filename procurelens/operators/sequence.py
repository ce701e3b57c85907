"""Order-dependent values within groups, without a group in one task.

A plain window over ``partitionBy(key)`` sends every row of a key to one task,
so a key holding a third of the rows becomes a third of the job in one task.
Here rows are range-partitioned on (key, order), which splits a hot key into
consecutive slices on different tasks. Values are found inside each slice, and
a small table with one row per (slice, key) carries them over from earlier
slices.

Range limits come from a random sample, so cutting the rows twice would give
two different sets of slices. The sliced rows are therefore stored once, with
their slice number, and everything else reads them from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurelens.session import run_dir


def _sliced(df: DataFrame, partitions: int | None, *order) -> DataFrame:
    """``df`` in range slices of ``order``, numbered in ``_slice`` and stored."""
    cut = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    path = run_dir(df.sparkSession, "slices")
    cut.withColumn("_slice", F.spark_partition_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _with_carry(rows: DataFrame, carry: DataFrame, key: str) -> DataFrame:
    """Join per-(slice, key) values to the rows of that slice and key."""
    named = carry.withColumnRenamed("_slice", "_c_slice").withColumnRenamed(key, "_c_key")
    return rows.join(named, (F.col("_slice") == F.col("_c_slice")) & F.col(key).eqNullSafe(F.col("_c_key")), "left") \
        .drop("_c_slice", "_c_key")


def lag_in_order(df: DataFrame, key: str, order: list[str], value: str, out: str,
                 partitions: int | None = None) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same ``key`` in ``order``.

    The order columns must make rows of a key unique; the first row of a key
    gets NULL.
    """
    sliced = _sliced(df, partitions, key, *order)
    within = Window.partitionBy("_slice", key).orderBy(*order)
    lagged = sliced.withColumn(out, F.lag(value).over(within)).withColumn("_pos", F.row_number().over(within))
    edges = sliced.groupBy("_slice", key).agg(
        F.max(F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))).alias("_last"))
    before = Window.partitionBy(key).orderBy("_slice")
    carry = edges.select("_slice", key, F.lag(F.col("_last._v")).over(before).alias("_carry"))
    return _with_carry(lagged, carry, key) \
        .withColumn(out, F.when(F.col("_pos") == 1, F.col("_carry")).otherwise(F.col(out))).drop("_slice", "_pos", "_carry")


def latest_in_order(df: DataFrame, key: str, order: list[str], value: str, out: str,
                    partitions: int | None = None) -> DataFrame:
    """Add ``out``: the latest ``value`` that is not NULL among the earlier rows of the same ``key`` and the row itself."""
    sliced = _sliced(df, partitions, key, *order)
    within = Window.partitionBy("_slice", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    found = sliced.withColumn(out, F.last(value, ignorenulls=True).over(within))
    latest = F.max(F.when(F.col(value).isNotNull(), F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))))
    edges = sliced.groupBy("_slice", key).agg(latest.alias("_last"))
    before = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = edges.select("_slice", key, F.last(F.col("_last._v"), ignorenulls=True).over(before).alias("_carry"))
    return _with_carry(found, carry, key).withColumn(out, F.coalesce(out, "_carry")).drop("_slice", "_carry")


def rank_descending(df: DataFrame, key: str, value: str, out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out``: 1 plus the number of rows of the same ``key`` with a strictly larger ``value``.

    Equal values always share a slice. A row's rank is its rank inside the
    slice plus the number of rows of its key in earlier slices. NULL keys form
    one group; NULL values rank last.
    """
    order = F.col(value).desc_nulls_last()
    sliced = _sliced(df, partitions, F.col(key), order)
    ranked = sliced.withColumn("_r", F.rank().over(Window.partitionBy("_slice", key).orderBy(order)))
    sizes = sliced.groupBy("_slice", key).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = sizes.select("_slice", key, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    return _with_carry(ranked, carry, key).withColumn(out, (F.col("_r") + F.col("_off")).cast("int")) \
        .drop("_slice", "_r", "_off")


def total_in_order(df: DataFrame, key: str, order: list[str], value: str, out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the earlier rows of the same ``key`` and the row itself."""
    sliced = _sliced(df, partitions, key, *order)
    within = Window.partitionBy("_slice", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = sliced.groupBy("_slice", key).agg(F.sum(value).alias("_sum")).select("_slice", key, F.sum("_sum").over(earlier).alias("_before"))
    totalled = _with_carry(sliced.withColumn(out, F.sum(value).over(within)), carry, key)
    return totalled.withColumn(out, F.coalesce(F.col(out) + F.col("_before"), out)).drop("_slice", "_before")
