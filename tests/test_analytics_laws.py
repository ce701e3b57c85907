"""Laws and plain-Python recomputations for the analytics queries."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from procurelens.operators.reconcile import reconcile
from procurelens.plans import analytics
from procurelens.plans import stages as S
from procurelens.sources import invoices as inv

from helpers import canon


def test_unmatched_plus_matched_invoices_cover_every_row(spark, odd_dir):
    invs = S.typed_invoices(spark, odd_dir).where(F.col("supplier_transaction_id").isNotNull())
    lines = S.po_lines(spark, odd_dir)
    keys = {(r.purchase_order_id, r.supplier_id) for r in lines.select("purchase_order_id", "supplier_id").collect()}
    pos = {r.purchase_order_id for r in lines.select("purchase_order_id").collect()}
    expected = []
    for r in invs.collect():
        if r.purchase_order_id is not None and r.supplier_id is not None and (r.purchase_order_id, r.supplier_id) in keys:
            continue
        reason = ("no_po_id" if r.purchase_order_id is None else "no_supplier_id" if r.supplier_id is None
                  else "unknown_po" if r.purchase_order_id not in pos else "other_supplier")
        expected.append((r.supplier_transaction_id, r.supplier_id, r.purchase_order_id, r.transaction_date,
                         r.amount_excluding_tax, reason))
    assert canon(analytics.invoices_without_po_match(spark, odd_dir).collect()) == canon(expected)


def test_variance_summary_counts_add_up(spark, small_dir):
    s = analytics.supplier_variance_summary(spark, small_dir)
    assert s.where(F.col("overbilled") + F.col("underbilled") + F.col("exact_matches") != F.col("invoice_rows")).count() == 0
    assert s.agg(F.sum("invoice_rows")).first()[0] == S.reconciliation(spark, small_dir).count()


def test_late_documents_match_python(spark, small_dir):
    docs = S.invoice_documents(spark, small_dir)
    rows = inv.load_invoices(docs, keep=("doc_id",)).where(F.col("transaction_date").isNotNull())
    last = {r.doc_id: r.d for r in rows.groupBy("doc_id").agg(F.max("transaction_date").alias("d")).collect()}
    expected = []
    for r in docs.select("doc_id", "file_name", "received_at").collect():
        if r.doc_id in last:
            lag = (r.received_at.date() - last[r.doc_id]).days
            if lag > 14:
                expected.append((r.doc_id, r.file_name, last[r.doc_id], r.received_at.date(), lag))
    assert canon(analytics.late_invoice_documents(spark, small_dir).collect()) == canon(expected)


def test_late_filed_lines_match_python(spark, small_dir):
    expected = []
    for r in S.po_lines(spark, small_dir).where(F.col("order_date").isNotNull()).collect():
        m = re.search(r"po_([0-9]{6})", r.source_file.rsplit("/", 1)[-1])
        late = int(m.group(1)[:4]) * 12 + int(m.group(1)[4:]) - (r.order_date.year * 12 + r.order_date.month)
        if late >= 1:
            expected.append((r.source_file, r.purchase_order_line_id, r.purchase_order_id, r.order_date, late))
    assert canon(analytics.po_late_filed_lines(spark, small_dir).collect()) == canon(expected)


def test_pos_without_invoice_match_python(spark, odd_dir):
    invoiced = {(r.purchase_order_id, r.supplier_id)
                for r in S.typed_invoices(spark, odd_dir).select("purchase_order_id", "supplier_id").collect()}
    groups = {}
    for r in S.po_lines(spark, odd_dir).collect():
        if r.purchase_order_id is None or r.supplier_id is None:
            continue
        g = groups.setdefault((r.purchase_order_id, r.supplier_id), [0, 0, None])
        g[0] += 1
        g[1] += r.po_amount
        if r.order_date is not None:
            g[2] = r.order_date if g[2] is None else min(g[2], r.order_date)
    expected = [(k[0], k[1], g[0], g[1], g[2]) for k, g in groups.items() if k not in invoiced]
    assert canon(analytics.pos_without_invoice(spark, odd_dir).collect()) == canon(expected)


def test_reconciliation_of_unique_invoices_uses_each_once(spark, small_dir):
    dedup = analytics.reconciliation_deduplicated(spark, small_dir)
    assert dedup.count() == dedup.select("supplier_transaction_id").distinct().count()
    unique_inv = analytics.invoice_dedup_latest(spark, small_dir)
    assert dedup.count() <= unique_inv.count()
    assert reconcile(unique_inv, analytics.po_line_dedup(spark, small_dir)).count() == dedup.count()


def test_correlation_of_suppliers_whose_highs_or_variances_never_change(spark):
    rows = [(1, 20.0, float(i)) for i in range(10)] + [(2, float(i), 5.0) for i in range(10)] \
        + [(3, float(i), 2.0 * i) for i in range(10)] + [(4, float(i), -3.0 * i) for i in range(10)] + [(5, 1.0, 1.0)] * 9
    final = spark.createDataFrame(rows, "supplier_id long, high_temp double, invoiced_vs_quoted double")
    got = {r.supplier_id: r.correlation for r in analytics.temperature_correlation(final).collect()}
    assert got.keys() == {1, 2, 3, 4} and got[1] is None and got[2] is None
    assert abs(got[3] - 1) < 1e-9 and abs(got[4] + 1) < 1e-9
