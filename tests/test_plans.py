"""Plan shape of every batch query: no Python but the XML parser, no Cartesian products.

Everything else runs as JVM expressions inside Spark's own operators; joins are
equi-joins (hash or sort-merge), never nested loops over all pairs.
"""

from __future__ import annotations

import re

import pytest

from procurelens.plans import analytics, geography, loads, procurement, weather

QUERIES = [
    loads.invoice_xml_shred, loads.invoice_xml_quarantine, loads.po_csv_rejects, loads.csv_schema_inference,
    loads.po_header_drift, loads.po_files_by_pattern,
    procurement.invoice_preview, procurement.reconciliation_top_po, procurement.final_preview,
    geography.supplier_zip5, geography.supplier_distinct_zips, geography.zip_centroids, geography.supplier_geocode,
    geography.zip_station_nearest, geography.k_nearest_stations, geography.nearest_distance_distribution,
    geography.supplier_zip_quality, geography.supplier_geocode_failures, geography.nearest_station_with_data,
    weather.weather_date_coverage, weather.zip_weather_monthly, weather.station_data_quality, weather.weather_gaps,
    analytics.supplier_variance_summary, analytics.overbilled_invoices, analytics.invoices_without_po_match,
    analytics.pos_without_invoice, analytics.duplicate_invoice_numbers, analytics.invoice_amount_consistency,
    analytics.outstanding_balance_aging, analytics.supplier_payment_lag, analytics.monthly_po_spend,
    analytics.po_receipt_shortfall, analytics.supplier_monthly_invoiced_running, analytics.supplier_variance_rank,
    analytics.weather_variance_by_temp_band, analytics.supplier_latest_version, analytics.invoice_dedup_latest,
    analytics.po_line_dedup, analytics.reconciliation_deduplicated, analytics.late_invoice_documents,
    analytics.po_late_filed_lines, analytics.supplier_scorecard, analytics.variance_temperature_correlation,
    analytics.stock_item_price_changes, analytics.approx_distinct_suppliers_monthly,
    analytics.approx_invoice_amount_quantiles, analytics.approx_top_stock_items, analytics.audit_sample_by_supplier,
    
]
FORBIDDEN = ("BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plan_stays_in_the_jvm_without_pairs(spark, data_root, query):
    df = query(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan]
    assert set(re.findall(r"ArrowEvalPython \[(\w+)", plan)) <= {"parse_xml_documents"}
