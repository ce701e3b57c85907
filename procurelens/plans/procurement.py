"""Reconciliation, the final weather-enriched table and the checks printed after a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.operators import checks
from procurelens.plans import stages as S
from procurelens.session import run_dir
from procurelens.sinks.tables import replace_table


def po_invoice_reconciliation(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Per invoice group, value received on its PO and the difference; written in full."""
    target = target or run_dir(spark, "po_invoice_reconciliation")
    return replace_table(S.reconciliation(spark, folder), f"{target}/purchase_orders_and_invoices")


def final_po_invoice_weather(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Reconciled invoices with supplier ZIP and that day's high temperature; written in full."""
    target = target or run_dir(spark, "final_po_invoice_weather")
    return replace_table(S.final_from_folder(spark, folder), f"{target}/final_po_inv_supplier_weather")


def load_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the main relations of a run."""
    from procurelens.plans.weather import zip_weather

    relations = [
        ("invoices", S.typed_invoices(spark, folder)),
        ("po_lines", S.po_lines(spark, folder)),
        ("gazetteer", S.gazetteer(spark, folder)),
        ("suppliers", S.suppliers(spark, folder)),
        ("reconciliation", S.reconciliation(spark, folder)),
        ("zip_weather", zip_weather(spark, folder)),
        ("final", S.final_from_folder(spark, folder)),
    ]
    return checks.row_counts(relations)


def invoice_preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """First typed invoices by transaction id."""
    inv = S.typed_invoices(spark, folder).where(F.col("supplier_transaction_id").isNotNull())
    cols = ["supplier_transaction_id", "supplier_id", "transaction_amount", "transaction_date"]
    return checks.preview(inv.select(*cols), cols, n)


def reconciliation_top_po(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Reconciliation rows with the largest absolute PO ids."""
    cols = ["supplier_transaction_id", "purchase_order_id", "po_total_amount", "amount_excluding_tax",
            "invoiced_vs_quoted", "transaction_date"]
    rec = S.reconciliation(spark, folder).select(*cols)
    return checks.top_by_magnitude(rec, "purchase_order_id",
                                   ["supplier_transaction_id", "po_total_amount", "amount_excluding_tax",
                                    "invoiced_vs_quoted", "transaction_date"], n)


def final_preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    fin = S.final_from_folder(spark, folder)
    return checks.preview(fin, fin.columns, n)
