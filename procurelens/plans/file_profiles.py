"""Noticing odd purchase-order files when they are loaded.

Each loaded file leaves a profile: how many lines it has, and a quantile sketch
of their prices and of their quantities. Sketches merge, so the usual values of
all earlier files are known without reading one of their lines again. A file is
odd where its middle value lies far from the usual middle, for instance because
its prices are in another currency or ten times too high.

Far means a rank that differs by more than ``LEAST_SHIFT`` and by more than
chance explains in a file of that many lines, so short files aren't odd by luck.

Defined cases: NULL values don't count. A file without values, and one with no
file before it, is never odd; its ``shift`` is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelens.plans import stages
from procurelens.session import run_dir
from procurelens.sinks.tables import append_table, read_or_empty, replace_table

MEASURES = {"price": "expected_unit_price_per_outer", "quantity": "ordered_outers"}
PROFILE_SCHEMA = "file_name string, line_count bigint, " + ", ".join(f"{m} binary" for m in MEASURES)
LEAST_SHIFT = 0.15
# How many standard deviations of a file's middle rank are still chance.
CHANCE = 4
PERCENTILES = [i / 100 for i in range(1, 100)]


def file_profiles(lines: DataFrame) -> DataFrame:
    """One row per file of typed PO lines, with a sketch for each measure."""
    return lines.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count("*").alias("line_count"), *[F.kll_sketch_agg_double(F.col(c).cast("double")).alias(m) for m, c in MEASURES.items()])


def judged(profiles: DataFrame) -> DataFrame:
    """One row per file and measure; the column ``usual_<measure>`` holds the merged sketch of earlier files."""
    def verdict(measure: str) -> F.Column:
        own, usual = F.col(measure), F.col(f"usual_{measure}")
        has = lambda sketch: F.coalesce(F.kll_sketch_get_n_double(sketch) > 0, F.lit(False))
        quantile = lambda sketch, ranks: F.when(has(sketch), F.kll_sketch_get_quantile_double(sketch, ranks))
        value, percentiles = quantile(own, F.lit(0.5)), quantile(usual, F.lit(PERCENTILES))
        rank = lambda test: F.size(F.filter(percentiles, test)) / len(PERCENTILES)
        # Equal values share a span of ranks: only what lies outside it is a shift.
        shift = F.when(value.isNotNull() & percentiles.isNotNull(),
                       F.greatest(rank(lambda x: x < value) - 0.5, 0.5 - rank(lambda x: x <= value), F.lit(0.0)))
        return F.struct(F.lit(measure).alias("measure"), F.kll_sketch_get_n_double(own).alias("value_count"), value.alias("middle"),
                        quantile(usual, F.lit(0.5)).alias("usual_middle"), shift.alias("shift"))

    chance = CHANCE * 0.5 / F.sqrt("value_count")
    return profiles.select("file_name", "line_count", F.explode(F.array(*map(verdict, MEASURES))).alias("one")) \
        .select("file_name", "line_count", "one.*") \
        .withColumn("is_odd", F.coalesce(F.col("shift") > F.greatest(F.lit(LEAST_SHIFT), chance), F.lit(False)))


def record_load(lines: DataFrame, history: str) -> DataFrame:
    """Judge newly loaded files by the profiles stored at ``history``, then add theirs; a file loaded again is judged but not added."""
    spark = lines.sparkSession
    new = replace_table(file_profiles(lines), run_dir(spark, "file_profiles"))
    known = read_or_empty(spark, history, PROFILE_SCHEMA)
    # One row of a few kilobytes, whatever the number of files.
    usual = known.join(new.select("file_name"), "file_name", "left_anti").agg(*[F.kll_merge_agg_double(m).alias(m) for m in MEASURES]).first()
    found = replace_table(judged(new.select("*", *[F.lit(usual[m]).cast("binary").alias(f"usual_{m}") for m in MEASURES])),
                          run_dir(spark, "odd_files"))
    append_table(new.join(known.select("file_name"), "file_name", "left_anti"), history)
    return found


def po_file_oddities(spark: SparkSession, folder: str) -> DataFrame:
    """Every PO file against all files of earlier filing months."""
    month = F.regexp_extract("file_name", r"po_(\d{6})", 1)
    profiles = replace_table(file_profiles(stages.po_lines(spark, folder)).withColumn("month", month), run_dir(spark, "file_profiles"))
    monthly = profiles.groupBy("month").agg(*[F.kll_merge_agg_double(m).alias(m) for m in MEASURES])
    # One row a month: a single task holds them all.
    before = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    usual = monthly.select("month", *[F.kll_merge_agg_double(m).over(before).alias(f"usual_{m}") for m in MEASURES])
    return judged(profiles.join(usual, "month"))
