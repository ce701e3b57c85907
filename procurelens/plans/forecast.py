"""Budgeting: what each supplier will probably be paid for in the coming months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.plans.analytics import monthly_po_spend

# How fast a forecast follows recent months; 0 is the plain mean of all months.
FOLLOW = (0.0, 0.1, 0.2, 0.4)
# Another factor than 0 must have had a squared error this much smaller, or it only follows noise.
CLEARLY_BETTER = 0.8


def _smoothed(series: Column, follow: float) -> Column:
    """``error, level``: squared error of the forecasts one month ahead, and the level after the last month."""
    start = F.struct(F.lit(0.0).alias("error"), F.lit(0.0).alias("level"), F.lit(0).alias("n"))

    def step(s: Column, spend: Column) -> Column:
        missed = spend - s["level"]
        return F.struct((s["error"] + F.when(s["n"] > 0, missed * missed).otherwise(0.0)).alias("error"),
                        (s["level"] + missed * F.greatest(F.lit(follow), 1.0 / (s["n"] + 1))).alias("level"),
                        (s["n"] + 1).alias("n"))

    return F.aggregate(series, start, step)


def forecast_spend(spend: DataFrame, start: dt.date, horizon: int = 3) -> DataFrame:
    """Forecast ``po_spend`` per supplier for ``horizon`` months from ``start``, beside what was really spent.

    Exponential smoothing of each supplier's months before ``start``, counting
    months without orders as 0. The factor is the one that would have
    forecast the supplier's own past best. ``spend`` holds one row per
    ``supplier_id`` and ``order_month``; a supplier is one row of monthly sums
    here, however many orders it has.
    """
    first_target = start.year * 12 + start.month
    month = F.year("order_month") * 12 + F.month("order_month")
    suppliers = spend.dropna(subset=["supplier_id", "order_month"]).groupBy("supplier_id").agg(
        F.map_from_entries(F.collect_list(F.struct(month, "po_spend"))).alias("spend"), F.min(month).alias("first")) \
        .where(F.col("first") < first_target)
    spent = lambda m: F.coalesce(F.try_element_at("spend", m), F.lit(0))
    series = F.transform(F.sequence("first", F.lit(first_target - 1)), lambda m: spent(m).cast("double"))
    fits = []
    for follow in FOLLOW:
        fit = _smoothed(F.col("series"), follow)
        fits.append(F.struct((fit["error"] * (CLEARLY_BETTER if follow == 0 else 1.0)).alias("error"),
                             F.lit(follow).alias("follow"), fit["level"].alias("level")))
    best = suppliers.withColumn("series", series).select(
        "supplier_id", "spend", F.greatest(F.array_min(F.array(*fits))["level"], F.lit(0.0)).alias("forecast_spend"))
    return best.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1)))).select(
        "supplier_id", F.add_months(F.lit(start), F.col("ahead")).alias("target_month"), "forecast_spend",
        spent(F.col("ahead") + first_target).cast("decimal(28,2)").alias("actual_spend"))


def supplier_spend_forecast(spark: SparkSession, folder: str, start: dt.date = dt.date(2024, 10, 1), horizon: int = 3) -> DataFrame:
    """Each supplier's monthly purchase order spend in the quarter from ``start``, forecast from the months before."""
    return forecast_spend(monthly_po_spend(spark, folder), start, horizon)
