"""Payments of received goods, against taking from two queues in a plain loop."""

from __future__ import annotations

import datetime as dt

from procurelens.plans import allocation, analytics

from helpers import canon


def test_equals_a_plain_loop(spark, odd_dir):
    lines = analytics.po_line_dedup(spark, odd_dir).checkpoint()
    invoices = analytics.invoice_dedup_latest(spark, odd_dir).checkpoint()
    orders = {}
    for side, rows, amount, day, item in ((0, lines, "po_amount", "last_receipt_date", "purchase_order_line_id"),
                                          (1, invoices, "amount_excluding_tax", "transaction_date", "supplier_transaction_id")):
        for r in rows.collect():
            if None not in (r.purchase_order_id, r.supplier_id, r[amount]) and r[amount] > 0:
                queues = orders.setdefault((r.purchase_order_id, r.supplier_id), ([], []))
                queues[side].append([r[day] or dt.date.max, r[item], r[amount]])
    expected = []
    for order, queues in orders.items():
        goods, bills = map(sorted, queues)
        while goods or bills:
            part = min(q[0][2] for q in (goods, bills) if q)
            expected.append((*order, *(q[0][1] if q else None for q in (goods, bills)), f"{part:.4f}"))
            for q in (goods, bills):
                if q:
                    q[0][2] -= part
                    if not q[0][2]:
                        q.pop(0)
    assert len(expected) > 1000
    assert canon(allocation.allocate(lines, invoices).collect()) == canon(expected)
