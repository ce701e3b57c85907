"""Intermediate relations of the procurement job, built from a folder of input tables.

Each function takes the session and the folder holding the raw input tables
and returns a lazy DataFrame; queries compose them and Catalyst prunes what
a query does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.functions import text as T
from procurelens.functions import values as V
from procurelens.functions.geo import coordinate_or_null
from procurelens.operators.nearest import nearest_k
from procurelens.operators.reconcile import reconcile
from procurelens.operators.sizing import broadcast_if_small
from procurelens.session import run_dir, shared_dir
from procurelens.sinks.tables import replace_table
from procurelens.sources import gazetteer as gz
from procurelens.sources import invoices as inv
from procurelens.sources import po_csv as po
from procurelens.sources import suppliers as sup
from procurelens.sources import weather as wx
from procurelens.sources.tables import (INVOICE_XML, PO_CSV, STATION_INDEX, SUPPLIER_CASE, WEATHER_DAILY,
                                        ZCTA_LINES, read_table)


def invoice_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, INVOICE_XML)


def typed_invoices(spark: SparkSession, folder: str, money_scale: int = 4, keep=()) -> DataFrame:
    return inv.load_invoices(invoice_documents(spark, folder), money_scale, keep=keep)


def po_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PO_CSV)


def parsed_po(spark: SparkSession, folder: str) -> DataFrame:
    """Every PO record classified and typed, stored once as Parquet in a fresh run folder.

    Later filters on the status then read stored rows, with column pruning
    and the status filter pushed into the scan, instead of repeating the
    field-by-field parse inside each filter.
    """
    return replace_table(po.parse_records(po_records(spark, folder)), f"{run_dir(spark, 'po_parsed')}/parsed")


def po_lines(spark: SparkSession, folder: str) -> DataFrame:
    return po.accepted_lines(parsed_po(spark, folder))


def gazetteer(spark: SparkSession, folder: str) -> DataFrame:
    """Typed gazetteer, stored in the shared folder once per call.

    The gazetteer is a fixed reference list (one row per ZIP area), so
    storing it is cheap; it also runs the full malformed-value check exactly
    once, instead of letting later filters repeat the parse row by row.
    """
    shared_dir(spark)
    return gz.load_gazetteer(read_table(spark, folder, ZCTA_LINES)).checkpoint(eager=True)


def supplier_source(spark: SparkSession, folder: str) -> DataFrame:
    """The supplier table as the database holds it."""
    return read_table(spark, folder, SUPPLIER_CASE)


def suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Supplier rows as the CSV round trip loads them.

    The round trip is lossless except for the delimited-file rules (strings
    trimmed of spaces, null tokens to NULL), so those rules are applied
    directly here; ``supplier_extract_load`` performs the real export.
    """
    src = supplier_source(spark, folder)
    cols = []
    for c, t in sup.SUPPLIER_FIELDS:
        if t == "string":
            cols.append(V.clean_field(F.col(c)).alias(c))
        else:
            cols.append(F.col(c).cast(t).alias(c))
    return src.select(*cols)


def supplier_zip5(supplier_rows: DataFrame) -> DataFrame:
    """``supplier_id, zip5`` for rows whose postal code is not NULL or blank."""
    code = F.col("postalpostalcode")
    return supplier_rows.where(code.isNotNull() & (F.trim(code) != "")).select(
        F.col("supplierid").alias("supplier_id"), T.zip5(code).alias("zip5"))


def distinct_zips(supplier_rows: DataFrame) -> DataFrame:
    """Distinct ZIP5 of postal codes holding at least one ASCII digit."""
    code = F.col("postalpostalcode")
    return supplier_rows.where(code.isNotNull() & code.rlike("[0-9]")).select(T.zip5(code).alias("zip")).distinct()


def zip_centroids(gazetteer_rows: DataFrame) -> DataFrame:
    """``zip, zip_lat, zip_lon`` with leading zeros restored (cut to five characters)."""
    z = gazetteer_rows.where(F.col("zcta5").isNotNull())
    return z.select(F.lpad(F.trim("zcta5"), 5, "0").alias("zip"),
                    F.col("centroid_lat").alias("zip_lat"), F.col("centroid_lon").alias("zip_lon"))


def geocode(zips: DataFrame, centroids: DataFrame, centroid_bound: DataFrame | None = None) -> DataFrame:
    """Distinct supplier ZIPs with their centroid rows (inner join).

    ``centroid_bound`` bounds the centroid count cheaply (the raw gazetteer).
    """
    return zips.join(broadcast_if_small(centroids, bound=centroid_bound), "zip").select("zip", "zip_lat", "zip_lon")


def stations(spark: SparkSession, folder: str) -> DataFrame:
    return located(read_table(spark, folder, STATION_INDEX))


def located(station_index: DataFrame) -> DataFrame:
    """Located stations (both coordinate texts present), coordinates parsed or NULL."""
    s = station_index.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return s.select("station_id", coordinate_or_null(F.col("latitude")).alias("lat"),
                    coordinate_or_null(F.col("longitude")).alias("lon"))


def supplier_geocode(spark: SparkSession, folder: str) -> DataFrame:
    return geocode(distinct_zips(suppliers(spark, folder)), zip_centroids(gazetteer(spark, folder)),
                   centroid_bound=read_table(spark, folder, ZCTA_LINES))


def zip_station_ranks(spark: SparkSession, folder: str, k: int = 1) -> DataFrame:
    geo = supplier_geocode(spark, folder)
    return nearest_k(geo, stations(spark, folder), k=k, key="zip", site_key="station_id",
                     lat="zip_lat", lon="zip_lon")


def zip_station_nearest(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest station per supplier ZIP, kept in the shared folder: it is small and reused."""
    shared_dir(spark)
    return zip_station_ranks(spark, folder, 1).select("zip", "station_id", "dist_km").checkpoint(eager=True)


def weather_series(spark: SparkSession, folder: str) -> DataFrame:
    """``station_id, wx_date, high`` with the date and high columns found by candidates."""
    return wx.conformed_series(read_table(spark, folder, WEATHER_DAILY))


def zip_weather(nearest: DataFrame, series: DataFrame) -> DataFrame:
    """Daily highs of each ZIP's nearest station; NULL highs dropped, repeats kept."""
    obs = series.where(F.col("high").isNotNull())
    return obs.join(broadcast_if_small(nearest.select("zip", "station_id"), bound=nearest), "station_id").select(
        "zip", "wx_date", F.col("high").alias("high_temp"))


def reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile(typed_invoices(spark, folder), po_lines(spark, folder))


def final_table(recon: DataFrame, zip5: DataFrame, weather: DataFrame) -> DataFrame:
    """Reconciled invoices with the supplier's ZIP and that day's high; all joins inner.

    The reconciliation takes its suppliers' ZIPs first and then meets the
    weather on (ZIP, day), so no table of suppliers by days is ever built.
    """
    zips = zip5.select("supplier_id", F.col("zip5").alias("zip_code"))
    highs = weather.select(F.col("zip").alias("zip_code"), F.col("wx_date").alias("transaction_date"), "high_temp")
    j = recon.join(broadcast_if_small(zips), "supplier_id").join(highs, ["zip_code", "transaction_date"])
    return j.select("purchase_order_id", "supplier_id", "zip_code", F.col("transaction_date").alias("wx_date"),
                    "po_total_amount", "amount_excluding_tax", "invoiced_vs_quoted", "high_temp")


def final_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    sup_rows = suppliers(spark, folder)
    weather = zip_weather(zip_station_nearest(spark, folder), weather_series(spark, folder)).checkpoint(eager=True)
    return final_table(reconciliation(spark, folder), supplier_zip5(sup_rows), weather)


def first_by_distance(df: DataFrame, keys: list[str], dist: str = "dist_km", site: str = "station_id") -> DataFrame:
    """Per key group, the row with the smallest distance, ties to the smallest site id.

    A min over a struct is a combinable aggregate, so hot groups are reduced
    map-side before the shuffle.
    """
    others = [c for c in df.columns if c not in keys and c not in (dist, site)]
    best = F.min(F.struct(F.col(dist), F.col(site), *[F.col(c) for c in others])).alias("_best")
    return df.where(F.col(dist).isNotNull()).groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in (dist, site, *others)])
