"""Procurement analytics over the loaded tables: billing checks, spend, dedup and scoring."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelens.functions import text as T
from procurelens.operators.components import connected_components
from procurelens.operators.dedup import latest_per_key
from procurelens.operators.reconcile import reconcile_unique
from procurelens.operators.sampling import stratified_sample
from procurelens.operators.sequence import lag_in_order, rank_descending
from procurelens.plans import stages as S
from procurelens.sources import invoices as inv
from procurelens.sources import po_csv as po
from procurelens.sources import suppliers as sup


def _zero2():
    return F.lit(0).cast("decimal(18,2)")


def _recon(spark, folder):
    return S.reconciliation(spark, folder)


# ---------------------------------------------------------------- reconciliation views

def supplier_variance_summary(spark: SparkSession, folder: str) -> DataFrame:
    r = _recon(spark, folder)
    v = F.col("invoiced_vs_quoted")
    return r.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("invoice_rows"),
        F.sum("po_total_amount").cast("decimal(28,2)").alias("po_total"),
        F.sum(F.coalesce(F.col("amount_excluding_tax"), _zero2())).cast("decimal(28,2)").alias("invoiced"),
        F.sum(v).cast("decimal(28,2)").alias("variance"),
        F.count_if(v < 0).alias("overbilled"),
        F.count_if(v > 0).alias("underbilled"),
        F.count_if(v == 0).alias("exact_matches"))


def overbilled_invoices(spark: SparkSession, folder: str, threshold: float = 0.0) -> DataFrame:
    r = _recon(spark, folder)
    over = (-F.col("invoiced_vs_quoted")).cast("decimal(18,2)")
    t = F.lit(threshold).cast("decimal(18,2)")
    return r.where(F.col("invoiced_vs_quoted") < -t).select(
        *r.columns, over.alias("overbilled_amount"),
        F.when(F.col("po_total_amount") != 0, over.cast("double") / F.col("po_total_amount").cast("double"))
        .alias("overbilled_ratio"))


def invoices_without_po_match(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice rows that match no PO line on (PO, supplier), with the reason."""
    invs = S.typed_invoices(spark, folder).where(F.col("supplier_transaction_id").isNotNull())
    lines = S.po_lines(spark, folder)
    keys = lines.select("purchase_order_id", "supplier_id").distinct().withColumn("_key_hit", F.lit(True))
    pos = lines.select("purchase_order_id").distinct().withColumn("_po_hit", F.lit(True))
    j = invs.join(keys, ["purchase_order_id", "supplier_id"], "left").join(pos, "purchase_order_id", "left")
    reason = (F.when(F.col("purchase_order_id").isNull(), F.lit("no_po_id"))
              .when(F.col("supplier_id").isNull(), F.lit("no_supplier_id"))
              .when(F.col("_po_hit").isNull(), F.lit("unknown_po"))
              .otherwise(F.lit("other_supplier")))
    return j.where(F.col("_key_hit").isNull()).select(
        "supplier_transaction_id", "supplier_id", "purchase_order_id", "transaction_date", "amount_excluding_tax",
        reason.alias("reason"))


def pos_without_invoice(spark: SparkSession, folder: str) -> DataFrame:
    lines = S.po_lines(spark, folder).where(F.col("purchase_order_id").isNotNull() & F.col("supplier_id").isNotNull())
    invs = S.typed_invoices(spark, folder).select("purchase_order_id", "supplier_id").distinct()
    per_po = lines.groupBy("purchase_order_id", "supplier_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("po_amount").cast("decimal(28,2)").alias("po_total"),
        F.min("order_date").alias("first_order_date"))
    return per_po.join(invs, ["purchase_order_id", "supplier_id"], "left_anti")


def duplicate_invoice_numbers(spark: SparkSession, folder: str) -> DataFrame:
    invs = S.typed_invoices(spark, folder).where(
        F.col("supplier_id").isNotNull() & F.col("supplier_invoice_number").isNotNull())
    g = invs.groupBy("supplier_id", "supplier_invoice_number").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("supplier_transaction_id").alias("transaction_count"),
        F.sum("amount_excluding_tax").cast("decimal(28,4)").alias("total_amount"),
        F.min("transaction_date").alias("first_date"), F.max("transaction_date").alias("last_date"))
    return g.where(F.col("row_count") > 1)


def invoice_amount_consistency(spark: SparkSession, folder: str) -> DataFrame:
    i = S.typed_invoices(spark, folder)
    a, t, tot = F.col("amount_excluding_tax"), F.col("tax_amount"), F.col("transaction_amount")
    diff = (tot - a - t).cast("decimal(20,4)")
    return i.where(a.isNotNull() & t.isNotNull() & tot.isNotNull() & (diff != 0)).select(
        "supplier_transaction_id", "supplier_id", "amount_excluding_tax", "tax_amount", "transaction_amount",
        diff.alias("difference"))


# Age buckets in days: (label, upper bound inclusive); the last is open.
AGE_BUCKETS = [("0-30", 30), ("31-60", 60), ("61-90", 90), ("91+", None)]


def outstanding_balance_aging(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    i = S.typed_invoices(spark, folder)
    asof = F.lit(as_of)
    age = F.datediff(asof, F.col("transaction_date"))
    bucket = None
    for label, upper in AGE_BUCKETS:
        if upper is None:
            bucket = bucket.otherwise(F.lit(label))
        else:
            bucket = F.when(age <= upper, F.lit(label)) if bucket is None else bucket.when(age <= upper, F.lit(label))
    rows = i.where((F.col("outstanding_balance") > 0) & (F.col("transaction_date") <= asof))
    return rows.groupBy("supplier_id", bucket.alias("age_bucket")).agg(
        F.count(F.lit(1)).alias("invoice_rows"),
        F.sum("outstanding_balance").cast("decimal(28,4)").alias("outstanding"))


def supplier_payment_lag(spark: SparkSession, folder: str) -> DataFrame:
    i = S.typed_invoices(spark, folder).where(
        F.col("is_finalized") & F.col("transaction_date").isNotNull() & F.col("finalization_date").isNotNull())
    lag = F.datediff("finalization_date", "transaction_date")
    return i.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("finalized_rows"), F.avg(lag).cast("double").alias("avg_lag_days"),
        F.min(lag).cast("int").alias("min_lag_days"), F.max(lag).cast("int").alias("max_lag_days"))


def monthly_po_spend(spark: SparkSession, folder: str) -> DataFrame:
    lines = S.po_lines(spark, folder)
    return lines.groupBy("supplier_id", F.trunc("order_date", "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("po_amount").cast("decimal(28,2)").alias("po_spend"))


def po_receipt_shortfall(spark: SparkSession, folder: str) -> DataFrame:
    lines = S.po_lines(spark, folder)
    o, r = F.col("ordered_outers").cast("long"), F.col("received_outers").cast("long")
    short = lines.where(o.isNotNull() & r.isNotNull() & (r < o))
    gap = o - r
    value = gap.cast("decimal(20,0)") * F.coalesce(F.col("expected_unit_price_per_outer"), F.lit(0).cast("decimal(18,4)"))
    return short.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("short_lines"), F.sum(gap).alias("short_outers"),
        F.round(F.sum(value), 2).cast("decimal(28,2)").alias("short_value"))


def supplier_monthly_invoiced_running(spark: SparkSession, folder: str) -> DataFrame:
    i = S.typed_invoices(spark, folder).where(F.col("supplier_id").isNotNull() & F.col("transaction_date").isNotNull())
    m = i.groupBy("supplier_id", F.trunc("transaction_date", "month").alias("month")).agg(
        F.sum(F.coalesce("amount_excluding_tax", F.lit(0).cast("decimal(18,4)"))).cast("decimal(28,4)").alias("invoiced"))
    w = Window.partitionBy("supplier_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return m.withColumn("running_invoiced", F.sum("invoiced").over(w).cast("decimal(38,4)"))


def supplier_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    rows = S.suppliers(spark, folder)
    return latest_per_key(rows, "supplierid", "validfrom").select(*sup.SUPPLIER_COLUMNS)


def supplier_variance_rank(spark: SparkSession, folder: str) -> DataFrame:
    summ = supplier_variance_summary(spark, folder)
    latest = supplier_latest_version(spark, folder).select(
        F.col("supplierid").alias("supplier_id"), F.col("suppliercategoryid").alias("category_id"))
    j = summ.join(latest, "supplier_id").select("supplier_id", "category_id",
                                                F.abs("variance").cast("decimal(28,2)").alias("abs_variance"))
    return rank_descending(j, "category_id", "abs_variance", "variance_rank")


def weather_variance_by_temp_band(spark: SparkSession, folder: str) -> DataFrame:
    fin = S.final_from_folder(spark, folder)
    band = (F.floor(F.col("high_temp") / 5) * 5).cast("double")
    g = fin.groupBy(band.alias("band_low")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("invoiced_vs_quoted").cast("decimal(28,2)").alias("total_variance"),
        F.count_if(F.col("invoiced_vs_quoted") < 0).alias("overbilled_rows"))
    return g.select("band_low", "row_count", "total_variance",
                    (F.col("total_variance").cast("double") / F.col("row_count")).alias("avg_variance"),
                    "overbilled_rows")


def invoice_dedup_latest(spark: SparkSession, folder: str) -> DataFrame:
    i = S.typed_invoices(spark, folder).where(F.col("supplier_transaction_id").isNotNull())
    return latest_per_key(i, "supplier_transaction_id", "last_edited_when").select(*inv.INVOICE_COLUMNS)


def po_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    lines = S.po_lines(spark, folder).where(F.col("purchase_order_line_id").isNotNull())
    ties = ["source_file"] + [c for c in po.PO_LINE_COLUMNS
                              if c not in ("purchase_order_line_id", "last_edited_when", "source_file")]
    return latest_per_key(lines, "purchase_order_line_id", "last_edited_when", ties).select(*po.PO_LINE_COLUMNS)


def reconciliation_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile_unique(invoice_dedup_latest(spark, folder), po_line_dedup(spark, folder))


def late_invoice_documents(spark: SparkSession, folder: str, max_days: int = 14) -> DataFrame:
    docs = S.invoice_documents(spark, folder)
    rows = inv.load_invoices(docs, keep=("doc_id",)).where(F.col("transaction_date").isNotNull())
    last = rows.groupBy("doc_id").agg(F.max("transaction_date").alias("last_transaction_date"))
    j = docs.select("doc_id", "file_name", F.to_date("received_at").alias("received_date")).join(last, "doc_id")
    lag = F.datediff("received_date", "last_transaction_date").cast("int")
    return j.select("doc_id", "file_name", "last_transaction_date", "received_date", lag.alias("lag_days")) \
            .where(F.col("lag_days") > max_days)


def po_late_filed_lines(spark: SparkSession, folder: str) -> DataFrame:
    lines = S.po_lines(spark, folder).where(F.col("order_date").isNotNull())
    ym = F.regexp_extract(F.regexp_extract(F.col("source_file"), r"([^/]*)$", 1), r"po_([0-9]{6})", 1)
    file_idx = ym.substr(1, 4).cast("int") * 12 + ym.substr(5, 2).cast("int")
    order_idx = F.year("order_date") * 12 + F.month("order_date")
    late = (file_idx - order_idx).cast("int")
    return lines.where(ym != "").select("source_file", "purchase_order_line_id", "purchase_order_id", "order_date",
                                        late.alias("months_late")).where(F.col("months_late") >= 1)


def supplier_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    latest = supplier_latest_version(spark, folder)
    code = F.col("postalpostalcode")
    base = latest.select(F.col("supplierid").alias("supplier_id"), F.trim("suppliername").alias("supplier_name"),
                         F.when(code.isNotNull() & (F.trim(code) != ""), T.zip5(code)).alias("zip5"))
    spend = S.po_lines(spark, folder).groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("po_lines"), F.sum("po_amount").cast("decimal(28,2)").alias("po_spend"))
    invs = S.typed_invoices(spark, folder).groupBy("supplier_id").agg(F.count(F.lit(1)).alias("invoice_rows"))
    var = _recon(spark, folder).groupBy("supplier_id").agg(F.sum("invoiced_vs_quoted").cast("decimal(28,2)")
                                                           .alias("variance"))
    lag = supplier_payment_lag(spark, folder).select("supplier_id", "avg_lag_days")
    j = base.join(spend, "supplier_id", "left").join(invs, "supplier_id", "left") \
            .join(var, "supplier_id", "left").join(lag, "supplier_id", "left")
    zero28 = F.lit(0).cast("decimal(28,2)")
    return j.select("supplier_id", "supplier_name", "zip5",
                    F.coalesce("po_lines", F.lit(0)).cast("bigint").alias("po_lines"),
                    F.coalesce("po_spend", zero28).alias("po_spend"),
                    F.coalesce("invoice_rows", F.lit(0)).cast("bigint").alias("invoice_rows"),
                    F.coalesce("variance", zero28).alias("variance"), "avg_lag_days")


def temperature_correlation(final: DataFrame, min_rows: int = 10) -> DataFrame:
    """Per supplier with enough rows, how the variance goes with the day's high; NULL where either never changes."""
    x, y = F.col("high_temp"), F.col("invoiced_vs_quoted").cast("double")
    # Not ``corr``: it divides by zero for a supplier whose highs are all equal, which fails the query.
    g = final.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("row_count"), F.covar_pop(x, y).alias("_xy"),
                                         F.stddev_pop(x).alias("_sx"), F.stddev_pop(y).alias("_sy"))
    return g.where(F.col("row_count") >= min_rows).select(
        "supplier_id", "row_count",
        F.when((F.col("_sx") > 0) & (F.col("_sy") > 0), F.col("_xy") / F.col("_sx") / F.col("_sy")).alias("correlation"))


def variance_temperature_correlation(spark: SparkSession, folder: str, min_rows: int = 10) -> DataFrame:
    return temperature_correlation(S.final_from_folder(spark, folder), min_rows)


def stock_item_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of a stock item's unit price from one PO line to the next.

    The previous price comes from ``lag_in_order``, which splits a heavily
    ordered stock item over many tasks instead of one.
    """
    d = po_line_dedup(spark, folder).where(F.col("stock_item_id").isNotNull() & F.col("order_date").isNotNull()
                                           & F.col("expected_unit_price_per_outer").isNotNull())
    p = F.col("expected_unit_price_per_outer")
    c = lag_in_order(d.select("stock_item_id", "purchase_order_line_id", "order_date", p.alias("price")),
                     "stock_item_id", ["order_date", "purchase_order_line_id"], "price", "previous_price")
    c = c.where(F.col("previous_price").isNotNull() & (F.col("price") != F.col("previous_price")))
    ratio = F.when(F.col("previous_price") != 0,
                   (F.col("price") - F.col("previous_price")).cast("double") / F.col("previous_price").cast("double"))
    return c.select("stock_item_id", "purchase_order_line_id", "order_date", "previous_price", "price",
                    ratio.alias("change_ratio"))


# ---------------------------------------------------------------- approximate aggregates

def approx_distinct_suppliers_monthly(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    lines = S.po_lines(spark, folder).where(F.col("supplier_id").isNotNull() & F.col("order_date").isNotNull())
    return lines.groupBy(F.trunc("order_date", "month").alias("order_month")).agg(
        F.approx_count_distinct("supplier_id", rsd).alias("supplier_estimate"))


def approx_invoice_amount_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    i = S.typed_invoices(spark, folder).where(F.col("supplier_id").isNotNull()
                                              & F.col("amount_excluding_tax").isNotNull())
    q = F.percentile_approx("amount_excluding_tax", [0.5, 0.9], accuracy)
    g = i.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("row_count"), q.alias("_q"))
    return g.select("supplier_id", "row_count", F.col("_q")[0].cast("decimal(18,4)").alias("p50"),
                    F.col("_q")[1].cast("decimal(18,4)").alias("p90"))


def approx_top_stock_items(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Stock items with the largest received totals.

    Totals are exact: one combinable sum per item, reduced map-side, then a
    bounded top-k. Exact totals meet any error bound.
    """
    lines = S.po_lines(spark, folder).where(F.col("stock_item_id").isNotNull() & F.col("received_outers").isNotNull())
    totals = lines.groupBy("stock_item_id").agg(F.sum("received_outers").cast("bigint").alias("estimated_total"))
    return totals.orderBy(F.col("estimated_total").desc(), F.col("stock_item_id").asc()).limit(k)


def audit_sample_by_supplier(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    return stratified_sample(_recon(spark, folder), "supplier_id", fraction, seed)


def supplier_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Supplier ids linked through a shared phone number or website host, grouped transitively."""
    rows = S.suppliers(spark, folder)
    phone = T.phone_key(F.col("phonenumber"))
    host = T.host_key(F.col("websiteurl"))
    members = rows.select("supplierid", F.concat(F.lit("p:"), phone).alias("key")).unionByName(
        rows.select("supplierid", F.concat(F.lit("h:"), host).alias("key")))
    ids = rows.select("supplierid").distinct()
    members = members.unionByName(ids.select("supplierid", F.lit(None).cast("string").alias("key")))
    groups = connected_components(members, "supplierid", "key")
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select("supplierid", "group_id", "group_size")
