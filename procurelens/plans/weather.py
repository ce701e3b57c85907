"""Weather at supplier locations and the quality of the weather series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelens.operators.nearest import nearest_k
from procurelens.operators.sizing import broadcast_if_small
from procurelens.plans import stages as S
from procurelens.session import run_dir
from procurelens.sinks.tables import replace_table
from procurelens.sources import weather as wx
from procurelens.sources.catalog import find_relations
from procurelens.sources.tables import STATION_INDEX, WEATHER_DAILY, read_table


def zip_weather(spark: SparkSession, folder: str) -> DataFrame:
    return S.zip_weather(S.zip_station_nearest(spark, folder), S.weather_series(spark, folder))


def supplier_zip_weather(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Daily highs of each supplier ZIP's nearest station, written as the ZIP weather table."""
    target = target or run_dir(spark, "supplier_zip_weather")
    return replace_table(zip_weather(spark, folder), f"{target}/supplier_zip_code_weather")


def zip_weather_by_name(spark: SparkSession, folder: str, namespaces: Sequence[str], station_index: str = "weather_stations",
                        series: str = "weather_series", target: str | None = None) -> tuple[dict[str, tuple[str, str]], DataFrame]:
    """The ZIP weather table from shared weather tables, found by name in the first of ``namespaces`` that has them.

    Returns where each was found, and the stored table. A missing name fails
    the job before anything is written.
    """
    found = find_relations(spark, [station_index, series], namespaces)
    table = lambda name: spark.table(".".join(f"`{part}`" for part in found[name]))
    highs = wx.conformed_series(table(series))
    nearest = nearest_k(S.supplier_geocode(spark, folder), S.located(table(station_index)), k=1, key="zip", site_key="station_id",
                        lat="zip_lat", lon="zip_lon")
    target = target or run_dir(spark, "zip_weather_by_name")
    nearest = replace_table(nearest.select("zip", "station_id"), f"{target}/zip_station_nearest")
    return found, replace_table(S.zip_weather(nearest, highs), f"{target}/supplier_zip_code_weather")


def date_coverage(df: DataFrame, column: str) -> DataFrame:
    return df.agg(F.min(column).alias("first_date"), F.max(column).alias("last_date"),
                  F.count(F.lit(1)).alias("row_count"))


def weather_date_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return date_coverage(zip_weather(spark, folder), "wx_date")


def zip_weather_monthly(spark: SparkSession, folder: str) -> DataFrame:
    w = zip_weather(spark, folder)
    return w.groupBy("zip", F.trunc("wx_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("obs_count"), F.avg("high_temp").alias("avg_high"),
        F.min("high_temp").alias("min_high"), F.max("high_temp").alias("max_high"))


def station_data_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per station of the series: volume, distinct and repeated days, NULL highs, span, gaps."""
    w = read_table(spark, folder, WEATHER_DAILY).select("station_id", "observation_date", "tmax")
    per_day = w.where(F.col("observation_date").isNotNull()).groupBy("station_id", "observation_date").agg(
        F.count(F.lit(1)).alias("_n"))
    days = per_day.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("day_count"), F.count_if(F.col("_n") > 1).alias("repeated_days"),
        F.min("observation_date").alias("first_date"), F.max("observation_date").alias("last_date"))
    rows = w.groupBy("station_id").agg(F.count(F.lit(1)).alias("row_count"),
                                       F.count_if(F.col("tmax").isNull()).alias("null_tmax_rows"))
    index = read_table(spark, folder, STATION_INDEX).select("station_id").distinct().withColumn("in_index", F.lit(True))
    out = rows.join(days, "station_id", "left").join(broadcast_if_small(index), "station_id", "left")
    return out.select(
        "station_id", "row_count", F.coalesce("day_count", F.lit(0)).alias("day_count"),
        F.coalesce("repeated_days", F.lit(0)).alias("repeated_days"), "null_tmax_rows", "first_date", "last_date",
        (F.datediff("last_date", "first_date") + 1 - F.col("day_count")).cast("bigint").alias("missing_days"),
        F.coalesce("in_index", F.lit(False)).alias("in_index"))


def weather_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Maximal runs of missing days inside each station's observed period."""
    w = read_table(spark, folder, WEATHER_DAILY)
    days = w.where(F.col("observation_date").isNotNull()).select("station_id", "observation_date").distinct()
    prev = F.lag("observation_date").over(Window.partitionBy("station_id").orderBy("observation_date"))
    d = days.withColumn("_prev", prev).where(F.datediff("observation_date", "_prev") > 1)
    return d.select("station_id", F.date_add("_prev", 1).alias("gap_start"),
                    F.date_sub("observation_date", 1).alias("gap_end"),
                    (F.datediff("observation_date", "_prev") - 1).cast("int").alias("gap_days"))
