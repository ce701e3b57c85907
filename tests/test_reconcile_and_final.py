"""Reconciliation and the final table on a hand-sized case, plus plan and rerun properties."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from procurelens.operators.nearest import nearest_k
from procurelens.operators.reconcile import reconcile
from procurelens.plans import stages as S
from procurelens.plans.refresh import run_refresh

from helpers import canon

PO = [(1, 10, 3, "1.1150"), (1, 10, 1, "0.0050"), (1, 10, None, "9.0000"), (1, 20, 5, "2.0000"),
      (2, 20, 2, "180.2500"), (3, 30, 1, "7.0000"), (4, 10, 1, "5.0000")]
INVOICES = [(100, 10, 1, "2024-01-02", "3.40"), (101, 20, 2, "2024-01-02", "360.50"),
            (102, 20, 2, "2024-01-03", None), (103, 30, 3, "2024-01-02", "7.00"),
            (104, 10, None, "2024-01-02", "-3.40"), (105, 10, 4, "2024-01-02", "5.00"),
            (105, 10, 4, "2024-01-02", "5.00")]


def _frames(spark):
    po = spark.createDataFrame(PO, "purchase_order_id long, supplier_id long, received_outers int, p string") \
        .withColumn("expected_unit_price_per_outer", F.col("p").cast("decimal(18,4)"))
    from procurelens.sources.po_csv import line_amount
    po = po.withColumn("po_amount", line_amount(F.col("received_outers"), F.col("expected_unit_price_per_outer")))
    inv = spark.createDataFrame(INVOICES, "supplier_transaction_id long, supplier_id long, purchase_order_id long, "
                                          "d string, a string") \
        .select("supplier_transaction_id", "supplier_id", "purchase_order_id",
                F.col("d").cast("date").alias("transaction_date"),
                F.col("a").cast("decimal(18,4)").alias("amount_excluding_tax"))
    return inv, po


def test_golden_reconciliation(spark):
    inv, po = _frames(spark)
    got = {r.supplier_transaction_id: (str(r.po_total_amount), None if r.amount_excluding_tax is None
                                       else str(r.amount_excluding_tax), str(r.invoiced_vs_quoted))
           for r in reconcile(inv, po).collect()}
    assert got == {100: ("3.36", "3.40", "-0.04"), 101: ("360.50", "360.50", "0.00"),
                   102: ("360.50", None, "360.50"), 103: ("7.00", "7.00", "0.00"), 105: ("10.00", "5.00", "5.00")}


def test_preaggregated_equals_join_then_group(spark, small_dir):
    inv, lines = S.typed_invoices(spark, small_dir), S.po_lines(spark, small_dir)
    keys = ["supplier_transaction_id", "supplier_id", "purchase_order_id", "transaction_date", "amount_excluding_tax"]
    j = inv.alias("i").join(lines.alias("m"), (F.col("i.purchase_order_id") == F.col("m.purchase_order_id"))
                            & (F.col("i.supplier_id") == F.col("m.supplier_id")))
    s = F.sum("m.po_amount")
    brute = j.groupBy(*[F.col(f"i.{k}") for k in keys]).agg(
        s.cast("decimal(18,2)").alias("po_total_amount"),
        F.round(F.col("i.amount_excluding_tax"), 2).cast("decimal(18,2)").alias("amt"),
        F.round(s - F.coalesce(F.col("i.amount_excluding_tax"), F.lit(Decimal(0))), 2).cast("decimal(18,2)")
        .alias("invoiced_vs_quoted"))
    brute = brute.select("supplier_transaction_id", "supplier_id", "purchase_order_id", "transaction_date",
                         "po_total_amount", F.col("amt").alias("amount_excluding_tax"), "invoiced_vs_quoted")
    assert canon(reconcile(inv, lines).collect()) == canon(brute.collect())


def test_reconcile_plan_has_no_python_and_no_pairs(spark, small_dir):
    plan = reconcile(S.typed_invoices(spark, small_dir).checkpoint(eager=True), S.po_lines(spark, small_dir))._jdf \
        .queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_golden_nearest_stations(spark):
    centroids = spark.createDataFrame([("00601", 18.18, -66.75), ("02139", 42.36, -71.10)],
                                      "zip string, lat double, lon double")
    stations = spark.createDataFrame([("A", 18.0, -66.0), ("B", 42.0, -71.0), ("C", 42.0, -71.0),
                                      ("D", None, -71.10), ("E", None, -66.75)],
                                     "station_id string, lat double, lon double")
    got = {r.zip: (r.station_id, round(r.dist_km, 3)) for r in nearest_k(centroids, stations).collect()}
    assert got == {"00601": ("A", 81.761), "02139": ("B", 40.869)}


def test_refresh_rerun_leaves_tables_unchanged(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    target = str(tmp_path / "job")
    first = {k: canon(v.collect()) for k, v in run_refresh(spark, folder, target).items()}
    second = {k: canon(v.collect()) for k, v in run_refresh(spark, folder, target).items()}
    assert first == second
    assert len(first["final"]) == len(canon(S.final_from_folder(spark, folder).collect()))


def _invoice_doc(rows):
    # Made-up invoice document for the test.
    parts = []
    for tid, sid, po, d, amount in rows:
        amt = "" if amount is None else f"<AmountExcludingTax>{amount}</AmountExcludingTax>"
        po_el = "" if po is None else f"<PurchaseOrderID>{po}</PurchaseOrderID>"
        parts.append(f"<row><SupplierTransactionID>{tid}</SupplierTransactionID><SupplierID>{sid}</SupplierID>"
                     f"{po_el}<TransactionDate>{d}</TransactionDate>{amt}</row>")
    return "<SupplierTransactions>" + "".join(parts) + "</SupplierTransactions>"


def test_golden_reconciliation_at_both_money_scales(spark):
    from procurelens.sources import invoices as inv_src
    _, po = _frames(spark)
    docs = spark.createDataFrame([(1, _invoice_doc(INVOICES))], "doc_id long, doc string")
    expected = {
        4: {100: ("3.36", "3.40", "-0.04"), 101: ("360.50", "360.50", "0.00"), 102: ("360.50", None, "360.50"),
            103: ("7.00", "7.00", "0.00"), 105: ("10.00", "5.00", "5.00")},
        0: {100: ("3.36", "3.00", "0.36"), 101: ("360.50", "361.00", "-0.50"), 102: ("360.50", None, "360.50"),
            103: ("7.00", "7.00", "0.00"), 105: ("10.00", "5.00", "5.00")},
    }
    for scale, want in expected.items():
        typed = inv_src.load_invoices(docs, money_scale=scale)
        got = {r.supplier_transaction_id: (str(r.po_total_amount), None if r.amount_excluding_tax is None
                                           else str(r.amount_excluding_tax), str(r.invoiced_vs_quoted))
               for r in reconcile(typed, po).collect()}
        assert got == want, scale
