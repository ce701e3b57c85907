"""What is owed and delivered: order balances, payments due, and delays of deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.operators.sizing import broadcast_if_small
from procurelens.plans import stages as S
from procurelens.plans.analytics import invoice_dedup_latest, po_line_dedup, supplier_latest_version
from procurelens.sources.tables import WEATHER_DAILY, read_table

_ORDER = ["purchase_order_id", "supplier_id"]


def purchase_order_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Per purchase order and supplier, the value received minus everything invoiced; resent rows count once."""
    lines = po_line_dedup(spark, folder).dropna(subset=_ORDER).groupBy(*_ORDER).agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("po_amount").alias("received_value"))
    invoices = invoice_dedup_latest(spark, folder).dropna(subset=_ORDER).groupBy(*_ORDER).agg(
        F.count(F.lit(1)).alias("invoice_count"), F.round(F.sum("amount_excluding_tax"), 2).alias("invoiced_value"),
        F.max("transaction_date").alias("last_invoice_date"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    value = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(28,2)").alias(c)
    both = lines.join(invoices, _ORDER, "full").select(
        *_ORDER, count("line_count"), value("received_value"), count("invoice_count"), value("invoiced_value"), "last_invoice_date")
    balance = (F.col("received_value") - F.col("invoiced_value")).cast("decimal(28,2)")
    return both.select(*both.columns[:-1], balance.alias("balance"), "last_invoice_date")


def supplier_payments_due(spark: SparkSession, folder: str) -> DataFrame:
    """Open invoice balances by supplier and the week (its Monday) in which they fall due.

    Balances without a known date or payment terms have no week, but are counted.
    """
    days = invoice_dedup_latest(spark, folder).where("outstanding_balance != 0").groupBy("supplier_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("outstanding_balance").alias("due"))
    terms = supplier_latest_version(spark, folder).select(F.col("supplierid").alias("supplier_id"), "paymentdays")
    week = F.trunc(F.date_add("transaction_date", F.col("paymentdays")), "week")
    return days.join(broadcast_if_small(terms), "supplier_id", "left").groupBy("supplier_id", week.alias("due_week")).agg(
        F.sum("n").alias("invoice_count"), F.sum("due").cast("decimal(28,4)").alias("amount_due"))


def delivery_delay_by_rain(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Days from order to last receipt, by the number of rainy days at the supplier in the week after ordering.

    Lines are counted per supplier and order day before they meet the weather.
    ``rainy_days`` is NULL where the supplier has no station or its station
    reported nothing that week.
    """
    delay = F.datediff("last_receipt_date", "order_date")
    orders = po_line_dedup(spark, folder).dropna(subset=["order_date", "last_receipt_date"]).groupBy("supplier_id", "order_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum(delay).alias("total"), F.max(delay).alias("longest"))
    zips = S.supplier_zip5(supplier_latest_version(spark, folder))
    stations = zips.join(S.zip_station_nearest(spark, folder), F.col("zip5") == F.col("zip")).select("supplier_id", "station_id")
    placed = orders.join(broadcast_if_small(stations), "supplier_id", "left")

    reported = read_table(spark, folder, WEATHER_DAILY).where("prcp is not null").groupBy(
        "station_id", F.col("observation_date").cast("date").alias("day")).agg(F.max((F.col("prcp") > 0).cast("int")).alias("rain"))
    weeks = placed.where("station_id is not null").select("station_id", "order_date").distinct().withColumn(
        "day", F.explode(F.sequence("order_date", F.date_add("order_date", days - 1))))
    rain = weeks.join(reported, ["station_id", "day"]).groupBy("station_id", "order_date").agg(F.sum("rain").cast("int").alias("rainy_days"))
    return placed.join(rain, ["station_id", "order_date"], "left").groupBy("rainy_days").agg(
        F.sum("n").alias("line_count"), (F.sum("total") / F.sum("n")).alias("avg_delay_days"), F.max("longest").alias("max_delay_days"))
