"""The whole procurement weather job.

Loads all six inputs, then builds and writes the reconciliation, ZIP weather
and final tables. Every load writes its table and every later step reads the
stored table, which keeps lineage short and lets a lost executor recompute
only from the last stored step. Each run rebuilds every table in full, so a
rerun on the same inputs leaves every table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procurelens.operators.reconcile import reconcile
from procurelens.plans import loads
from procurelens.plans import stages as S
from procurelens.session import run_dir, shared_dir
from procurelens.sinks.tables import replace_table
from procurelens.sources import weather as wx
from procurelens.sources.tables import WEATHER_DAILY, read_table
from procurelens.operators.nearest import nearest_k


def run_refresh(spark: SparkSession, folder: str, target: str, money_scale: int = 4) -> dict[str, DataFrame]:
    """Run the job into ``target``; returns every stored table by name."""
    shared_dir(spark)
    series_raw = read_table(spark, folder, WEATHER_DAILY)
    wx.bind_columns(series_raw)  # fails before any result table is written
    out = {}
    out["invoices"] = loads.invoice_xml_load(spark, folder, money_scale, target=f"{target}/invoices")
    out["po_lines"] = loads.po_csv_load(spark, folder, target=f"{target}/po")
    out["gazetteer"] = loads.gazetteer_load(spark, folder, target=f"{target}/gazetteer")
    out["suppliers"] = loads.supplier_extract_load(spark, folder, target=f"{target}/suppliers")

    out["reconciliation"] = replace_table(reconcile(out["invoices"], out["po_lines"]),
                                          f"{target}/purchase_orders_and_invoices")
    zip5 = S.supplier_zip5(out["suppliers"])
    geo = S.geocode(S.distinct_zips(out["suppliers"]), S.zip_centroids(out["gazetteer"]))
    nearest = nearest_k(geo, S.stations(spark, folder), k=1, key="zip", site_key="station_id",
                        lat="zip_lat", lon="zip_lon").select("zip", "station_id", "dist_km")
    out["zip_station_nearest"] = replace_table(nearest, f"{target}/zip_station_nearest")
    weather = S.zip_weather(out["zip_station_nearest"], wx.conformed_series(series_raw))
    out["zip_weather"] = replace_table(weather, f"{target}/supplier_zip_code_weather")
    final = S.final_table(out["reconciliation"], zip5, out["zip_weather"])
    out["final"] = replace_table(final, f"{target}/final_po_inv_supplier_weather")
    return out


def procurement_weather_refresh(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Run the whole job and return the final table."""
    target = target or run_dir(spark, "procurement_weather_refresh")
    return run_refresh(spark, folder, target)["final"]
