"""The reconciliation kept up to date as new files arrive.

Each run loads only files that no earlier run has loaded, and keeps their
invoice groups and purchase order totals in a folder of its own. Only purchase
orders that the new files mention are reconciled again, from the groups and
totals of all runs; the rows of all others are taken over from the last table.

A run counts once its line is in the table of runs, which is written last. So a
run that fails changes nothing, and readers of the last table aren't disturbed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.operators.reconcile import (GROUP_KEYS, JOIN_KEYS, RECONCILIATION_COLUMNS, invoice_groups, po_totals, settle)
from procurelens.operators.sizing import broadcast_if_small
from procurelens.session import run_dir
from procurelens.sinks.tables import append_table, read_or_empty, replace_table
from procurelens.sources import invoices as inv
from procurelens.sources import po_csv as po

RUNS_SCHEMA = "run int, folder string"
CHANGES_SCHEMA = ("supplier_transaction_id bigint, supplier_id bigint, purchase_order_id bigint, transaction_date date, "
                  "amount_excluding_tax decimal(18,4), change string, previous_po_total decimal(18,2), po_total_amount decimal(18,2)")
_FILES_SCHEMA = "kind string, file string"
# The amount at full precision tells invoice groups apart.
_STORED = [*RECONCILIATION_COLUMNS, "exact_amount"]


def _runs(spark: SparkSession, target: str) -> list[str]:
    """Folders of the finished runs, oldest first."""
    return [r.folder for r in read_or_empty(spark, f"{target}/runs", RUNS_SCHEMA).orderBy("run").collect()]


def current_reconciliation(spark: SparkSession, target: str) -> DataFrame:
    """The reconciliation of all files loaded so far."""
    return spark.read.parquet(f"{_runs(spark, target)[-1]}/reconciliation").select(*RECONCILIATION_COLUMNS)


def update_reconciliation(documents: DataFrame, records: DataFrame, target: str) -> DataFrame:
    """Load what is new among invoice documents and PO records, and return which invoice groups are new or changed.

    Documents are known by ``doc_id``, PO files by ``file_name``; a PO file
    must be complete when it is first seen. Without new files nothing is
    written and no change reported.
    """
    spark = documents.sparkSession
    runs = _runs(spark, target)
    seen = spark.read.parquet(*[f"{r}/files" for r in runs]) if runs else spark.createDataFrame([], _FILES_SCHEMA)
    files = documents.select(F.lit("invoices").alias("kind"), F.col("doc_id").cast("string").alias("file")).unionByName(
        records.select(F.lit("orders").alias("kind"), F.col("file_name").alias("file")).distinct())
    folder = run_dir(spark, "reconciliation-update")
    new = replace_table(files.join(seen, ["kind", "file"], "left_anti"), f"{folder}/files")
    if new.isEmpty():
        return spark.createDataFrame([], CHANGES_SCHEMA)

    fresh = lambda df, kind, name: df.join(broadcast_if_small(new.where(F.col("kind") == kind).select(F.col("file").alias("_file"))),
                                           F.col(name).cast("string") == F.col("_file"), "left_semi")
    replace_table(invoice_groups(inv.load_invoices(fresh(documents, "invoices", "doc_id"))), f"{folder}/groups")
    parsed = replace_table(po.parse_records(fresh(records, "orders", "file_name")), f"{folder}/lines")
    replace_table(po_totals(po.accepted_lines(parsed)), f"{folder}/totals")

    part = lambda name, *folders: spark.read.parquet(*[f"{f}/{name}" for f in folders])
    touched = replace_table(part("groups", folder).select(*JOIN_KEYS).unionByName(part("totals", folder).select(*JOIN_KEYS)).distinct(),
                            f"{folder}/touched")
    mentioned = broadcast_if_small(touched)
    groups = part("groups", *runs, folder).join(mentioned, JOIN_KEYS, "left_semi").groupBy(*GROUP_KEYS).agg(F.sum("_n").alias("_n"))
    totals = part("totals", *runs, folder).join(mentioned, JOIN_KEYS, "left_semi").groupBy(*JOIN_KEYS).agg(F.sum("_po_sum").alias("_po_sum"))
    again = replace_table(settle(groups.withColumn("exact_amount", F.col("amount_excluding_tax")), totals, keep=["exact_amount"]).select(*_STORED),
                          f"{folder}/again")
    last = part("reconciliation", runs[-1]) if runs else again.limit(0)
    replace_table(last.join(mentioned, JOIN_KEYS, "left_anti").select(*_STORED).unionByName(again), f"{folder}/reconciliation")
    changes = replace_table(_changes(last.join(mentioned, JOIN_KEYS, "left_semi"), again), f"{folder}/changes")
    append_table(spark.createDataFrame([(len(runs) + 1, folder)], RUNS_SCHEMA).coalesce(1), f"{target}/runs")
    return changes


def _changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Invoice groups of ``after`` that ``before`` lacks or has with another total; grouping treats NULLs as equal."""
    keys = ["supplier_transaction_id", "supplier_id", "purchase_order_id", "transaction_date", "exact_amount"]
    sides = before.select(*keys, "po_total_amount", F.lit(True).alias("old")).unionByName(
        after.select(*keys, "po_total_amount", F.lit(False).alias("old")))
    was, total = F.col("was"), F.col("po_total_amount")
    both = sides.groupBy(*keys).agg(F.max("old").alias("was"), F.max(F.when(F.col("old"), total)).alias("previous_po_total"),
                                    F.max(F.when(~F.col("old"), total)).alias("po_total_amount"))
    return both.where(~was | ~F.col("previous_po_total").eqNullSafe(total)).select(
        *keys[:-1], F.col("exact_amount").alias("amount_excluding_tax"), F.when(was, "changed").otherwise("new").alias("change"),
        "previous_po_total", "po_total_amount")
