"""Invoice-to-purchase-order reconciliation.

Each invoice group (the five invoice columns, NULLs grouping together) is
set against the value received on its PO: the sum of ``po_amount`` over all
PO lines with the same purchase order and supplier. ``n`` identical invoice
rows give one row carrying ``n`` times that total.

Plan: both sides are aggregated before the join. PO lines collapse to one
row per (PO, supplier) with map-side partial sums, and invoices collapse to
one row per group with a count, so the join moves one row per key instead
of every line-invoice pair. Invoices are hash-partitioned on the join key
before grouping; the group key contains the join key, so the aggregate and
the join share that one exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JOIN_KEYS = ["purchase_order_id", "supplier_id"]
GROUP_KEYS = ["supplier_transaction_id", "supplier_id", "purchase_order_id", "transaction_date",
              "amount_excluding_tax"]
RECONCILIATION_COLUMNS = ["supplier_transaction_id", "supplier_id", "purchase_order_id", "transaction_date",
                          "po_total_amount", "amount_excluding_tax", "invoiced_vs_quoted"]


def po_totals(po_lines: DataFrame) -> DataFrame:
    """Sum of ``po_amount`` per (purchase_order_id, supplier_id); NULL keys never match."""
    return (po_lines.where(F.col("purchase_order_id").isNotNull() & F.col("supplier_id").isNotNull())
            .groupBy(*JOIN_KEYS).agg(F.sum("po_amount").alias("_po_sum")))


def invoice_groups(invoices: DataFrame) -> DataFrame:
    """Row count per invoice group; groups are counted where they are read before any shuffle."""
    return invoices.where(F.col("purchase_order_id").isNotNull() & F.col("supplier_id").isNotNull()) \
        .groupBy(*GROUP_KEYS).agg(F.count(F.lit(1)).alias("_n"))


def settle(groups: DataFrame, totals: DataFrame, sum_col: str = "_po_sum", n_col: str = "_n",
           keep: Sequence[str] = ()) -> DataFrame:
    """Reconciliation columns from invoice groups joined to PO totals; ``keep`` names further columns of the groups."""
    n = F.col(n_col).cast("decimal(20,0)")
    total = (F.col(sum_col) * n).cast("decimal(38,2)")
    amount = F.col("amount_excluding_tax")
    zero = F.lit(0).cast("decimal(18,4)")
    return groups.join(totals, JOIN_KEYS).select(
        *keep, "supplier_transaction_id", "supplier_id", "purchase_order_id", "transaction_date",
        total.cast("decimal(18,2)").alias("po_total_amount"),
        F.round(amount, 2).cast("decimal(18,2)").alias("amount_excluding_tax"),
        F.round(total - F.coalesce(amount, zero), 2).cast("decimal(18,2)").alias("invoiced_vs_quoted"),
    )


def reconcile(invoices: DataFrame, po_lines: DataFrame) -> DataFrame:
    """Per invoice group: PO total, invoice amount in cents and PO total minus invoice."""
    return settle(invoice_groups(invoices), po_totals(po_lines))


def reconcile_unique(invoices: DataFrame, po_lines: DataFrame) -> DataFrame:
    """Reconciliation of invoices already unique by transaction id (no group collapse)."""
    inv = invoices.select(*GROUP_KEYS).withColumn("_n", F.lit(1))
    return settle(inv, po_totals(po_lines))
