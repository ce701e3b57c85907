"""Which received goods each invoice pays for.

On each purchase order, received lines and invoices stand in two queues, oldest
first, and each is laid out along the money it is worth. Every place where a
line or an invoice begins cuts the money into stretches; a stretch belongs to
the line and the invoice that began last. So lines and invoices are never
joined with each other, and an order with very many of both is cut into slices
on several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.operators.sequence import lag_in_order, latest_in_order, total_in_order
from procurelens.plans.analytics import invoice_dedup_latest, po_line_dedup

MONEY = "decimal(28,4)"


def allocate(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """``purchase_order_id, supplier_id, purchase_order_line_id, supplier_transaction_id, amount``.

    What remains of a line or an invoice when the other queue is empty has a
    NULL in place of the other's id. Rows without an amount above 0, or
    without an order and a supplier, take no part. NULL dates come last.
    """
    def queue(rows: DataFrame, kind: int, amount: str, day: str, item: str) -> DataFrame:
        whole = rows.where((F.col(amount) > 0) & F.col("purchase_order_id").isNotNull() & F.col("supplier_id").isNotNull())
        return whole.select(F.struct("purchase_order_id", "supplier_id", F.lit(kind).alias("kind")).alias("queue"),
                            F.col(day).isNull().alias("undated"), F.col(day).alias("day"), F.col(item).alias("item"), F.col(amount).cast(MONEY).alias("worth"))

    queued = queue(lines, 0, "po_amount", "last_receipt_date", "purchase_order_line_id").unionByName(
        queue(invoices, 1, "amount_excluding_tax", "transaction_date", "supplier_transaction_id"))
    laid = total_in_order(queued, "queue", ["undated", "day", "item"], "worth", "end").select(
        F.struct("queue.purchase_order_id", "queue.supplier_id").alias("order"), F.col("queue.kind").alias("kind"), "item",
        F.col("end").cast(MONEY).alias("end"), (F.col("end") - F.col("worth")).cast(MONEY).alias("at"))
    # At its end a queue goes on without an item.
    ends = laid.groupBy("order", "kind").agg(F.max("end").alias("at")).withColumn("item", F.lit(None).cast("long"))
    begins = laid.drop("end").unionByName(ends)
    holder = lambda kind: F.max(F.when(F.col("kind") == kind, F.struct("item")))
    cuts = begins.groupBy("order", "at").agg(holder(0).alias("line"), holder(1).alias("invoice"))
    held = latest_in_order(latest_in_order(cuts, "order", ["at"], "line", "line_held"), "order", ["at"], "invoice", "invoice_held")
    held = held.select("order", "at", F.struct("at", "line_held", "invoice_held").alias("stretch"))
    # A stretch reaches from one cut to the next, where its amount is known.
    found = lag_in_order(held, "order", ["at"], "stretch", "before").where("before is not null")
    return found.select("order.*", F.col("before.line_held.item").alias("purchase_order_line_id"),
                        F.col("before.invoice_held.item").alias("supplier_transaction_id"), (F.col("at") - F.col("before.at")).cast("decimal(20,4)").alias("amount"))


def invoice_receipt_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """The received lines that each invoice pays for, without repeated lines and invoices."""
    return allocate(po_line_dedup(spark, folder), invoice_dedup_latest(spark, folder))
