"""Invoices with the facts of their day: the supplier's place then, and the weather there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.functions import text as T
from procurelens.operators.reconcile import RECONCILIATION_COLUMNS
from procurelens.operators.versions import in_force
from procurelens.plans import stages as S
from procurelens.plans.analytics import reconciliation_deduplicated
from procurelens.plans.geography import nearest_report
from procurelens.session import run_dir
from procurelens.sinks.tables import replace_table


def invoice_weather_facts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """One row per reconciled invoice, none lost or multiplied, with the supplier's ZIP valid on the transaction day
    and the high at the nearest station that reported one; NULL where a link is missing.
    """
    target = target or run_dir(spark, "invoice_weather_facts")
    code = F.col("postalpostalcode")
    placed = in_force(reconciliation_deduplicated(spark, folder), S.suppliers(spark, folder).withColumnRenamed("supplierid", "supplier_id"),
                      "supplier_id", "transaction_date", "validfrom", ["postalpostalcode"])
    # Stored once: the days are looked up first and joined afterwards.
    placed = replace_table(placed.select(*RECONCILIATION_COLUMNS, F.when(F.trim(code) != "", T.zip5(code)).alias("zip_code")), f"{target}/_placed")
    days = placed.select(F.col("zip_code").alias("zip"), F.col("transaction_date").alias("wx_date")).dropna()
    highs = nearest_report(spark, folder, days).withColumnsRenamed({"zip": "zip_code", "wx_date": "transaction_date"})
    return replace_table(placed.join(highs, ["zip_code", "transaction_date"], "left").select(
        *RECONCILIATION_COLUMNS, "zip_code", "station_id", "dist_km", "high_temp"), f"{target}/invoice_weather_facts")
