"""The spend forecast: its error beside a plain mean, and that it sees the past only."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from procurelens.plans import analytics, forecast

START = dt.date(2024, 10, 1)


def _months(a: dt.date, b: dt.date) -> int:
    return (b.year - a.year) * 12 + b.month - a.month


def test_error_stays_near_the_plain_mean(spark, small_dir):
    history = {}
    for r in analytics.monthly_po_spend(spark, small_dir).dropna(subset=["supplier_id", "order_month"]).collect():
        if r.order_month < START:
            history.setdefault(r.supplier_id, []).append((r.order_month, float(r.po_spend or 0)))
    mean = {s: sum(v for _, v in rows) / _months(min(rows)[0], START) for s, rows in history.items()}
    got = forecast.supplier_spend_forecast(spark, small_dir).collect()
    assert len(got) == 3 * len(mean) and all(r.forecast_spend >= 0 for r in got)
    error = sum((r.forecast_spend - float(r.actual_spend)) ** 2 for r in got)
    assert error <= 1.1 * sum((mean[r.supplier_id] - float(r.actual_spend)) ** 2 for r in got)


def test_follows_a_lasting_change_and_ignores_target_months(spark):
    def forecasts(in_october):
        rows = [(1, dt.date(2023, m, 1), 100) for m in range(1, 13)] + [(1, dt.date(2024, m, 1), 1000) for m in range(1, 10)]
        rows += [(1, START, in_october), (2, dt.date(2024, 8, 1), 50), (3, START, 9), (4, dt.date(2024, 1, 1), -90), (None, START, 1)]
        spend = spark.createDataFrame(rows, "supplier_id bigint, order_month date, po_spend bigint") \
            .withColumn("po_spend", F.col("po_spend").cast("decimal(28,2)"))
        return {(r.supplier_id, r.target_month): (r.forecast_spend, r.actual_spend) for r in forecast.forecast_spend(spend, START).collect()}

    a, b = forecasts(5), forecasts(70000)
    assert {k: f for k, (f, _) in a.items()} == {k: f for k, (f, _) in b.items()}
    assert {s for s, _ in a} == {1, 2, 4}
    assert a[1, START][0] > 900 and a[2, START] == (25.0, 0) and a[4, START][0] == 0
    assert b[1, START][1] == 70000 and b[1, dt.date(2024, 12, 1)][1] == 0
