"""The sliced previous-row lookup equals a plain window lag, also for one hot key."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from procurelens.operators.sequence import lag_in_order
from procurelens.plans import analytics

from helpers import canon


def _plain(df):
    w = Window.partitionBy("k").orderBy("d", "i")
    return df.withColumn("prev", F.lag("v").over(w))


def test_hot_key_split_over_slices(spark):
    rng = random.Random(5)
    # Made-up rows for the test: one key with most rows, a few small keys, NULL values.
    rows = [(1, rng.randint(0, 50), i, rng.choice([None, 1.0, 2.0, 3.0])) for i in range(3000)]
    rows += [(k, rng.randint(0, 50), 10000 + i, float(i)) for k in range(2, 40) for i in range(rng.randint(1, 5))]
    df = spark.createDataFrame(rows, "k long, d int, i long, v double")
    got = lag_in_order(df, "k", ["d", "i"], "v", "prev", partitions=13)
    assert canon(got.select("k", "d", "i", "v", "prev").collect()) == canon(_plain(df).collect())


def test_price_changes_match_window_version(spark, small_dir):
    d = analytics.po_line_dedup(spark, small_dir).where(
        F.col("stock_item_id").isNotNull() & F.col("order_date").isNotNull()
        & F.col("expected_unit_price_per_outer").isNotNull())
    w = Window.partitionBy("stock_item_id").orderBy("order_date", "purchase_order_line_id")
    p = F.col("expected_unit_price_per_outer")
    brute = d.select("stock_item_id", "purchase_order_line_id", "order_date", F.lag(p).over(w).alias("previous_price"),
                     p.alias("price")).where(F.col("previous_price").isNotNull()
                                             & (F.col("price") != F.col("previous_price")))
    got = analytics.stock_item_price_changes(spark, small_dir).drop("change_ratio")
    assert canon(got.collect()) == canon(brute.collect())


def test_rank_matches_window_rank_with_hot_and_null_keys(spark):
    from procurelens.operators.sequence import rank_descending
    rng = random.Random(9)
    # Made-up rows for the test: one key with most rows, a NULL key, tied values.
    rows = [(1, float(rng.randint(0, 200))) for _ in range(2500)]
    rows += [(None, float(rng.randint(0, 5))) for _ in range(40)] + [(k, float(k % 3)) for k in range(2, 60)]
    df = spark.createDataFrame(rows, "k long, v double").withColumn("id", F.monotonically_increasing_id())
    df = df.checkpoint(eager=True)
    expected = df.withColumn("r", F.rank().over(Window.partitionBy("k").orderBy(F.col("v").desc())).cast("int"))
    got = rank_descending(df, "k", "v", "r", partitions=11)
    assert canon(got.select("k", "v", "id", "r").collect()) == canon(expected.select("k", "v", "id", "r").collect())


def test_many_rows_over_several_partitions(spark):
    """Enough rows for the range limits to come from a sample of them."""
    from procurelens.operators.sequence import latest_in_order, rank_descending
    rows = spark.range(0, 400_000, 1, 8).select(
        F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id") % 50).alias("k"), (F.xxhash64("id") % 1000).cast("int").alias("d"),
        F.col("id").alias("i"), (F.xxhash64("id", F.lit(1)) % 100_000).cast("double").alias("v")).withColumn(
        "some", F.when(F.col("v") % 7 == 0, F.col("v")))
    order = Window.partitionBy("k").orderBy("d", "i")
    plain = rows.withColumn("prev", F.lag("v").over(order)).withColumn("r", F.rank().over(Window.partitionBy("k").orderBy(F.col("v").desc()))) \
        .withColumn("latest", F.last("some", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    sums = lambda df, c: df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("i", F.col(c).cast("double")))).first()
    assert sums(lag_in_order(rows, "k", ["d", "i"], "v", "prev"), "prev") == sums(plain, "prev")
    assert sums(rank_descending(rows, "k", "v", "r"), "r") == sums(plain, "r")
    assert sums(latest_in_order(rows, "k", ["d", "i"], "some", "latest"), "latest") == sums(plain, "latest")
