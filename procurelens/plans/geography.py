"""Supplier locations: ZIP normalization, geocoding and nearest weather stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.functions import text as T
from procurelens.operators.nearest import nearest_k, nearest_on_day
from procurelens.operators.sizing import broadcast_if_small
from procurelens.plans import stages as S
from procurelens.session import shared_dir
from procurelens.sources.tables import WEATHER_DAILY, read_table


def supplier_zip5(spark: SparkSession, folder: str) -> DataFrame:
    return S.supplier_zip5(S.suppliers(spark, folder))


def supplier_distinct_zips(spark: SparkSession, folder: str) -> DataFrame:
    return S.distinct_zips(S.suppliers(spark, folder))


def zip_centroids(spark: SparkSession, folder: str) -> DataFrame:
    return S.zip_centroids(S.gazetteer(spark, folder))


def supplier_geocode(spark: SparkSession, folder: str) -> DataFrame:
    return S.supplier_geocode(spark, folder)


def zip_station_nearest(spark: SparkSession, folder: str) -> DataFrame:
    return S.zip_station_nearest(spark, folder)


def k_nearest_stations(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The k nearest stations of every geocoded supplier ZIP, as fallbacks."""
    return S.zip_station_ranks(spark, folder, k).select("zip", "rank", "station_id", "dist_km")


# Stations of a ZIP that are looked through first for a day's high.
NEAR_STATIONS = 8
# Distance bands in km: (label, lower bound inclusive), ascending.
DISTANCE_BANDS = [("0-10", 0.0), ("10-25", 10.0), ("25-50", 25.0), ("50-100", 50.0), ("100-500", 100.0),
                  ("500+", 500.0)]


def nearest_distance_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many supplier ZIPs lie in each band of distance to their nearest station."""
    d = F.col("dist_km")
    band = F.when(d.isNull(), F.lit("unknown"))
    for (label, _), (_, upper) in zip(DISTANCE_BANDS, DISTANCE_BANDS[1:] + [("", None)]):
        band = band.when(d < upper, F.lit(label)) if upper is not None else band.otherwise(F.lit(label))
    near = S.zip_station_nearest(spark, folder)
    return near.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("zip_count"), F.max(d).alias("max_km"))


def _centroid_zips(spark: SparkSession, folder: str) -> DataFrame:
    return S.zip_centroids(S.gazetteer(spark, folder)).select("zip").distinct()


def supplier_zip_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Supplier postal codes counted by cleanliness, with how many of each geocode."""
    rows = S.suppliers(spark, folder)
    code = F.col("postalpostalcode")
    category = (F.when(code.isNull(), F.lit("null"))
                .when(F.regexp_replace(code, r"^\s+|\s+$", "") == "", F.lit("blank"))
                .when(~code.rlike("[0-9]"), F.lit("no_digits"))
                .when(code.rlike("^[0-9]{5}$"), F.lit("zip5"))
                .when(code.rlike("^[0-9]{5}-[0-9]{4}$"), F.lit("zip_plus_4"))
                .when(code.rlike("^[0-9]{1,4}$"), F.lit("short"))
                .otherwise(F.lit("other")))
    zip5 = F.when(code.isNotNull() & (F.trim(code) != ""), T.zip5(code))
    tagged = rows.select(category.alias("category"), zip5.alias("zip"))
    known = broadcast_if_small(_centroid_zips(spark, folder).withColumn("_known", F.lit(True)))
    j = tagged.join(known, "zip", "left")
    geocoded = F.count_if(F.col("_known").isNotNull() & ~F.col("category").isin("null", "blank"))
    return j.groupBy("category").agg(F.count(F.lit(1)).alias("row_count"), geocoded.alias("geocoded"))


def supplier_geocode_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Supplier rows whose postal code cannot be placed on the map, with the first reason."""
    rows = S.suppliers(spark, folder).select("supplierid", "postalpostalcode")
    code = F.col("postalpostalcode")
    cents = S.zip_centroids(S.gazetteer(spark, folder))
    located = cents.groupBy("zip").agg(
        F.max(F.col("zip_lat").isNotNull() & F.col("zip_lon").isNotNull()).alias("_has_point"))
    z = F.when(code.isNotNull() & (F.trim(code) != "") & code.rlike("[0-9]"), T.zip5(code))
    j = rows.withColumn("zip", z).join(broadcast_if_small(located), "zip", "left")
    reason = (F.when(code.isNull() | (F.trim(code) == ""), F.lit("no_code"))
              .when(~code.rlike("[0-9]"), F.lit("no_digits"))
              .when(F.col("_has_point").isNull(), F.lit("unknown_zip"))
              .when(~F.col("_has_point"), F.lit("no_centroid")))
    return j.select("supplierid", "postalpostalcode", F.col("zip").alias("zip5"), reason.alias("reason")) \
            .where(F.col("reason").isNotNull())


def nearest_station_with_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per supplier ZIP and invoice day, the nearest station that reported a high that day."""
    recon = S.reconciliation(spark, folder).select("supplier_id", "transaction_date").distinct()
    zips = S.supplier_zip5(S.suppliers(spark, folder))
    return nearest_report(spark, folder, recon.join(zips, "supplier_id").select(F.col("zip5").alias("zip"), F.col("transaction_date").alias("wx_date")))


def nearest_report(spark: SparkSession, folder: str, days: DataFrame) -> DataFrame:
    """For each ``zip, wx_date`` of ``days``, the nearest station that reported a high that day.

    Nearly always that is one of the few nearest stations of the ZIP, so only
    the highs of those are looked through. Where none of them reported, the ZIP
    meets all stations that did, in growing neighbourhoods.
    """
    shared_dir(spark)
    geo = S.supplier_geocode(spark, folder).where(F.col("zip_lat").isNotNull() & F.col("zip_lon").isNotNull())
    series = read_table(spark, folder, WEATHER_DAILY).where(F.col("tmax").isNotNull() & F.col("observation_date").isNotNull()) \
        .select("station_id", F.col("observation_date").alias("wx_date"), "tmax")
    stations = S.stations(spark, folder).where(F.col("lat").isNotNull() & F.col("lon").isNotNull()) \
        .join(series.select("station_id").distinct(), "station_id", "left_semi")
    wanted = days.distinct().join(broadcast_if_small(geo.select("zip").distinct()), "zip", "left_semi").checkpoint(eager=True)
    near = nearest_k(geo.join(wanted.select("zip").distinct(), "zip", "left_semi"), stations, NEAR_STATIONS, key="zip",
                     site_key="station_id", lat="zip_lat", lon="zip_lon").where("dist_km is not null").checkpoint(eager=True)
    highs = series.join(broadcast_if_small(near.select("station_id").distinct()), "station_id", "left_semi") \
        .join(broadcast_if_small(wanted.select("wx_date").distinct()), "wx_date", "left_semi") \
        .groupBy("station_id", "wx_date").agg(F.max("tmax").alias("high_temp"))
    first = highs.join(broadcast_if_small(near.select("station_id", "zip", "rank")), "station_id") \
        .groupBy("zip", "wx_date").agg(F.min("rank").alias("rank"), F.min_by("high_temp", "rank").alias("high_temp"))
    found = wanted.join(first, ["zip", "wx_date"], "left").checkpoint(eager=True)
    columns = ["zip", "wx_date", "station_id", "dist_km", "high_temp"]
    best = found.join(broadcast_if_small(near), ["zip", "rank"]).select(*columns)
    rest = found.where("rank is null").select("zip", "wx_date")
    if rest.isEmpty():
        return best
    return best.unionByName(_report_from_afar(rest, geo, stations, series).select(*columns))


def _report_from_afar(days: DataFrame, geo: DataFrame, stations: DataFrame, series: DataFrame) -> DataFrame:
    """The nearest report of each of ``days`` among all stations; days without any report give no row."""
    highs = series.join(broadcast_if_small(days.select("wx_date").distinct()), "wx_date", "left_semi") \
        .groupBy("station_id", "wx_date").agg(F.max("tmax").alias("high_temp"))
    reports = highs.join(broadcast_if_small(stations), "station_id").select(
        F.col("station_id").alias("_site"), F.col("wx_date").alias("_day"), F.col("lat").alias("_slat"),
        F.col("lon").alias("_slon"), "high_temp").checkpoint(eager=True)
    points = days.join(broadcast_if_small(geo), "zip").select(
        F.col("zip").alias("_key"), F.col("wx_date").alias("_day"), F.col("zip_lat").alias("_lat"),
        F.col("zip_lon").alias("_lon")).join(reports.select("_day").distinct(), "_day", "left_semi").checkpoint(eager=True)
    if points.isEmpty():
        return points.sparkSession.createDataFrame([], "zip string, wx_date date, station_id string, dist_km double, high_temp double")
    high = reports.select("_site", "_day", "high_temp").distinct()
    return nearest_on_day(points, reports.drop("high_temp"), max(stations.count(), 1)).join(high, ["_site", "_day"]).select(
        F.col("_key").alias("zip"), F.col("_day").alias("wx_date"), F.col("_site").alias("station_id"),
        F.col("dist").alias("dist_km"), "high_temp")
