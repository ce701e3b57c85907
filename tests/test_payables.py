"""Balances, payments and delays against plain-Python recomputations; publishing by name."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from procurelens.plans import analytics, payables, publish
from procurelens.plans import stages as S
from procurelens.sources.tables import read_table

from helpers import canon


def test_order_balance(spark, odd_dir):
    orders = {}
    for r in analytics.po_line_dedup(spark, odd_dir).collect():
        if None not in (r.purchase_order_id, r.supplier_id):
            o = orders.setdefault((r.purchase_order_id, r.supplier_id), [0, Decimal(0), 0, Decimal(0), None])
            o[0], o[1] = o[0] + 1, o[1] + r.po_amount
    for r in analytics.invoice_dedup_latest(spark, odd_dir).collect():
        if None not in (r.purchase_order_id, r.supplier_id):
            o = orders.setdefault((r.purchase_order_id, r.supplier_id), [0, Decimal(0), 0, Decimal(0), None])
            o[2], o[3] = o[2] + 1, o[3] + (r.amount_excluding_tax or 0)
            o[4] = max(filter(None, (o[4], r.transaction_date)), default=None)
    cents = lambda x: x.quantize(Decimal("0.01"), ROUND_HALF_UP)
    expected = [(*k, n, cents(v), m, cents(w), cents(v) - cents(w), last) for k, (n, v, m, w, last) in orders.items()]
    assert canon(payables.purchase_order_balance(spark, odd_dir).collect()) == canon(expected)


def test_payments_due(spark, odd_dir):
    terms = {r.supplierid: r.paymentdays for r in analytics.supplier_latest_version(spark, odd_dir).collect()}
    weeks = {}
    for r in analytics.invoice_dedup_latest(spark, odd_dir).collect():
        if r.outstanding_balance:
            days, week = terms.get(r.supplier_id), None
            if days is not None and r.transaction_date is not None:
                due = r.transaction_date + dt.timedelta(days)
                week = due - dt.timedelta(due.weekday())
            w = weeks.setdefault((r.supplier_id, week), [0, Decimal(0)])
            w[0], w[1] = w[0] + 1, w[1] + r.outstanding_balance
    assert canon(payables.supplier_payments_due(spark, odd_dir).collect()) == canon([(*k, *v) for k, v in weeks.items()])


def test_delay_by_rain(spark, odd_dir):
    nearest = {r.zip: r.station_id for r in S.zip_station_nearest(spark, odd_dir).collect()}
    zips = {r.supplier_id: r.zip5 for r in S.supplier_zip5(analytics.supplier_latest_version(spark, odd_dir)).collect()}
    rain = {}
    for r in read_table(spark, odd_dir, "weather_daily").where("prcp is not null").collect():
        rain[r.station_id, r.observation_date] = rain.get((r.station_id, r.observation_date), False) or r.prcp > 0
    delays = {}
    for r in analytics.po_line_dedup(spark, odd_dir).collect():
        if None not in (r.order_date, r.last_receipt_date):
            station = nearest.get(zips.get(r.supplier_id))
            week = [rain[key] for i in range(7) if (key := (station, r.order_date + dt.timedelta(i))) in rain]
            delays.setdefault(sum(week) if week else None, []).append((r.last_receipt_date - r.order_date).days)
    expected = [(k, len(x), sum(x) / len(x), max(x)) for k, x in delays.items()]
    assert canon(payables.delivery_delay_by_rain(spark, odd_dir).collect()) == canon(expected)


def test_published_names_follow_the_latest_version(spark, odd_dir, tmp_path):
    listed = {r.relation: r for r in publish.published_results(spark, odd_dir, "published_test").collect()}
    assert len(listed) == 11
    suppliers = S.suppliers(spark, odd_dir)
    for name, expected in {"supplier_zip5": S.supplier_zip5(suppliers), "supplier_distinct_zips": S.distinct_zips(suppliers),
                           "zip_centroids": S.zip_centroids(S.gazetteer(spark, odd_dir)), "po_lines": S.po_lines(spark, odd_dir)}.items():
        got = spark.table(f"published_test.{name}")
        assert got.columns == expected.columns == listed[name]["columns"]
        assert canon(got.collect()) == canon(expected.collect()) and listed[name].row_count == expected.count()
    for name, folder in publish.TABLES.items():
        spark.table(f"published_test.{name}").limit(1).write.parquet(f"{tmp_path}/{folder}")
    publish.publish(spark, str(tmp_path), "published_test")
    assert all(spark.table(f"published_test.{name}").count() == 1 for name in publish.TABLES)
    assert spark.table("published_test.supplier_zip5").count() <= 1
