"""Facts joined to versions, results kept up to date, and tables found by name."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from procurelens.operators.versions import in_force
from procurelens.plans import analytics, facts, geography, publish, updates, weather
from procurelens.plans import stages as S
from procurelens.sources.catalog import MissingRelation, find_relations

from helpers import canon

FIRST = dt.datetime(1, 1, 1)


def version_on(versions: list, day: dt.date | None, since: str):
    """The version in force, by looking at each; equal ones by their other columns, NULLs last."""
    ranked = sorted(versions, key=lambda v: [(x is None, x) for name, x in v.asDict().items() if name != since])
    starts = {v: v[since] or FIRST for v in ranked}
    begun = [v for v in ranked if day is not None and (v[since] is None or starts[v].date() <= day)]
    return max(begun, key=lambda v: starts[v]) if begun else min(ranked, key=lambda v: starts[v])


def test_versions_in_force(spark):
    at = lambda day, hour=0: dt.datetime(2024, 1, day, hour)
    history = [(1, "a", at(5, 9)), (1, "b", at(5, 17)), (1, "c", at(9)), (1, "c", at(9)), (1, "b2", at(9)), (2, "x", None), (2, "y", at(7)), (None, "z", None)]
    days = [None, *(dt.date(2024, 1, d) for d in (1, 4, 5, 8, 9, 30))]
    versions = spark.createDataFrame(history, "id long, name string, since timestamp_ntz")
    rows = spark.createDataFrame([(k, d) for k in (1, 2, 3, None) for d in days], "id long, day date")
    held = {k: [v for v in versions.collect() if v.id == k] for k in (1, 2)}
    expected = [(k, d, version_on(held[k], d, "since").name if k in held else None) for k in (1, 2, 3, None) for d in days]
    assert canon(in_force(rows, versions, "id", "day", "since", ["name"]).collect()) == canon(expected)


def test_invoice_facts(spark, odd_dir):
    reconciled = analytics.reconciliation_deduplicated(spark, odd_dir).collect()
    suppliers = {}
    for row in S.suppliers(spark, odd_dir).collect():
        suppliers.setdefault(row.supplierid, []).append(row)
    highs = {(r.zip, r.wx_date): (r.station_id, r.dist_km, r.high_temp) for r in geography.nearest_station_with_data(spark, odd_dir).collect()}
    expected = []
    for row in reconciled:
        code = version_on(suppliers[row.supplier_id], row.transaction_date, "validfrom").postalpostalcode if row.supplier_id in suppliers else None
        place = None
        if code is not None and code.strip(" "):
            place = "".join(c for c in code if c in "0123456789")[:5].rjust(5, "0")
        expected.append((*row, place, *highs.get((place, row.transaction_date), (None, None, None))))
    found = facts.invoice_weather_facts(spark, odd_dir).collect()
    assert len(found) == len(reconciled) and any(r.high_temp for r in found)
    assert canon(found) == canon(expected)


def test_update_equals_full_rebuild(spark, odd_dir, tmp_path):
    documents, records = S.invoice_documents(spark, odd_dir), S.po_records(spark, odd_dir)
    early_documents, early_records = documents.where("received_at < '2024-07-01'"), records.where("crc32(file_name) % 2 = 0")
    target = str(tmp_path)
    invoices = S.typed_invoices(spark, odd_dir, keep=["received_at"]).checkpoint()
    lines = S.po_lines(spark, odd_dir)
    early = invoices.where("received_at < '2024-07-01'"), lines.where("crc32(source_file) % 2 = 0")

    def exact(invoices, lines):
        """Totals by invoice group with the exact amount."""
        groups, values = {}, {}
        for r in lines.where("purchase_order_id is not null and supplier_id is not null").collect():
            values[r.purchase_order_id, r.supplier_id] = values.get((r.purchase_order_id, r.supplier_id), 0) + r.po_amount
        for r in invoices.collect():
            if (value := values.get((r.purchase_order_id, r.supplier_id))) is not None:
                key = (r.supplier_transaction_id, r.supplier_id, r.purchase_order_id, r.transaction_date, r.amount_excluding_tax)
                groups[key] = groups.get(key, 0) + value
        return groups

    before, after = exact(*early), exact(invoices, lines)

    first = updates.update_reconciliation(early_documents, early_records, target)
    assert {r.change for r in first.collect()} == {"new"} and first.count() == len(before)
    assert canon(updates.current_reconciliation(spark, target).collect()) == canon(S.reconcile(*early).collect())

    found = updates.update_reconciliation(documents, records, target).collect()
    expected = [(*k, "changed" if k in before else "new", before.get(k), total) for k, total in after.items() if k not in before or before[k] != total]
    assert canon(found) == canon(expected) and {r.change for r in found} == {"new", "changed"}
    rebuilt = canon(S.reconciliation(spark, odd_dir).collect())
    assert canon(updates.current_reconciliation(spark, target).collect()) == rebuilt
    assert updates.update_reconciliation(documents, records, target).isEmpty()
    assert canon(updates.current_reconciliation(spark, target).collect()) == rebuilt


def test_first_namespace_with_the_name_wins(spark, odd_dir):
    for space in ("found_one", "found_two"):
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {space}")
    spark.sql(f"CREATE OR REPLACE VIEW found_one.weather_series AS SELECT * FROM parquet.`{odd_dir}/weather_daily.parquet`")
    for space in ("found_one", "found_two"):
        spark.sql(f"CREATE OR REPLACE VIEW {space}.weather_stations AS SELECT * FROM parquet.`{odd_dir}/station_index.parquet`")
    spark.range(1).createOrReplaceTempView("weather_elsewhere")
    spaces = ["found_none", "found_two", "found_one"]
    assert find_relations(spark, ["WEATHER_stations", "weather_series"], spaces) == {
        "WEATHER_stations": ("found_two", "weather_stations"), "weather_series": ("found_one", "weather_series")}
    with pytest.raises(MissingRelation, match="weather_elsewhere"):
        find_relations(spark, ["weather_series", "weather_elsewhere"], spaces)
    _, table = weather.zip_weather_by_name(spark, odd_dir, spaces)
    assert canon(table.collect()) == canon(weather.zip_weather(spark, odd_dir).collect())


def test_published_table_takes_new_columns(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(publish, "TABLES", {"results": "results"})
    monkeypatch.setattr(publish, "VIEWS", {})
    for version, columns in enumerate((["id"], ["id", "id AS more"], ["id"])):
        spark.range(version + 1).selectExpr(*columns).write.parquet(f"{tmp_path}/{version}/results")
        publish.publish(spark, f"{tmp_path}/{version}", "published_versions")
        table = spark.table("published_versions.results")
        assert (len(table.columns), table.count()) == (len(columns), version + 1)
        assert spark.read.parquet(f"{tmp_path}/0/results").count() == 1
