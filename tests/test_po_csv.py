"""PO CSV records: binding by header, rejects and audit against a plain Python parser."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from procurelens.plans import loads
from procurelens.sources import po_csv as po
from procurelens.sources.tables import read_table

from helpers import canon, parse_po


@pytest.mark.parametrize("folder_fixture", ["small_dir", "odd_dir"])
def test_lines_and_rejects_match_python_parser(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    records = read_table(spark, folder, "po_csv")
    lines, rejects = parse_po([tuple(r) for r in records.select("file_name", "record_no", "record").collect()])
    parsed = po.parse_records(records)
    assert canon(po.accepted_lines(parsed).collect()) == canon(lines)
    assert canon(po.rejected_records(parsed).collect()) == canon(rejects)
    # Every input row is a header, a blank record, an accepted line or a reject.
    counts = {r.status: r["count"] for r in parsed.groupBy("status").count().collect()}
    assert sum(counts.values()) == records.count()


# Made-up PO files for the test: reordered, recased, padded, quoted, missing and extra headers.
FILES = [
    ("a.csv", 1, 'PurchaseOrderLineID,PurchaseOrderID,SupplierID,ReceivedOuters,ExpectedUnitPricePerOuter'),
    ("a.csv", 2, '1,10,4," 3 ",1.1150'),
    ("a.csv", 3, '2,10,4,abc,1.0'),
    ("a.csv", 4, '3,10,4,1'),
    ("a.csv", 5, ''),
    ("b.csv", 1, ' "expectedunitpriceperouter" ,RECEIVEDOUTERS,supplierid,purchaseorderid,Notes,Description'),
    ("b.csv", 2, '0.0050,1,4,10,"x, y","say ""hi""\nsecond line"'),
    ("b.csv", 3, '12,50,1,4,10,n,d'),
    ("b.csv", 4, '\\N,NULL,4,10,,'),
]


def test_header_binding_and_rules(spark):
    records = spark.createDataFrame(FILES, "file_name string, record_no long, record string")
    parsed = po.parse_records(records)
    lines = {(r.source_file, r.expected_unit_price_per_outer is None): r for r in po.accepted_lines(parsed).collect()}
    a = lines[("a.csv", False)]
    assert a.received_outers == 3 and str(a.po_amount) == "3.35" and a.description is None
    b = [r for r in po.accepted_lines(parsed).collect() if r.source_file == "b.csv"]
    assert len(b) == 2
    quoted = next(r for r in b if r.description is not None)
    assert quoted.description == 'say "hi"\nsecond line' and str(quoted.po_amount) == "0.01"
    nulls = next(r for r in b if r.description is None)
    assert nulls.received_outers is None and str(nulls.po_amount) == "0.00"
    rejects = {(r.file_name, r.record_no): r.reason for r in po.rejected_records(parsed).collect()}
    assert rejects == {("a.csv", 3): "bad_value", ("a.csv", 4): "field_count", ("b.csv", 3): "field_count"}
    drift = {r.file_name: r for r in po.header_drift(records).collect()}
    assert drift["b.csv"].extra_columns == ["Notes"] and drift["b.csv"].reordered and drift["b.csv"].recased
    assert "OrderDate" in drift["a.csv"].missing_columns and not drift["a.csv"].reordered


def test_schema_inference_keeps_leading_zeros(spark):
    rows = [("z.csv", 1, "Zip,Amount,Day,Id"), ("z.csv", 2, "00601,1.5,2024-01-02,7"),
            ("z.csv", 3, "02139,-12.25,2024-02-29,-3"), ("y.csv", 1, "id,other"), ("y.csv", 2, "8,")]
    records = spark.createDataFrame(rows, "file_name string, record_no long, record string")
    got = {r.column_name: r for r in po.infer_schema(records).collect()}
    assert got["zip"].data_type == "string"
    assert got["amount"].data_type == "decimal(4,2)"
    assert got["day"].data_type == "date"
    assert got["id"].data_type == "bigint" and got["id"].file_count == 2 and not got["id"].nullable
    assert got["other"].data_type == "string" and got["other"].nullable
    assert got["zip"].nullable and got["id"].position == 1


def test_audit_and_summary(spark, small_dir, tmp_path):
    target = str(tmp_path / "po")
    n_lines = loads.po_csv_load(spark, small_dir, target=target).count()
    loads.po_csv_load(spark, small_dir, target=target)
    history = spark.read.parquet(f"{target}/load_history")
    records = read_table(spark, small_dir, "po_csv")
    n_files = records.select("file_name").distinct().count()
    assert history.count() == 2 * n_files
    assert history.agg(F.sum("row_count")).first()[0] == 2 * n_lines
    summary = loads.po_load_summary(spark, small_dir, target=str(tmp_path / "s")).first()
    assert summary.files_loaded == n_files and summary.total_row_count == n_lines


def test_files_by_pattern_and_glob(spark, small_dir):
    regex = loads.po_files_by_pattern(spark, small_dir)
    names = {r.source_file for r in regex.select("source_file").distinct().collect()}
    assert names and all(n.startswith("po_monthly/po_2024") and n[18:20] <= "06" for n in names)
    glob = loads.po_files_by_pattern(spark, small_dir, glob="po_monthly/po_20240[1-6]_*.csv")
    assert canon(glob.collect()) == canon(regex.collect())
    assert loads.po_files_by_pattern(spark, small_dir, pattern="nothing").count() == 0


def test_backfill_equals_load(spark, small_dir, tmp_path):
    filled = loads.po_amount_backfill(spark, small_dir, target=str(tmp_path / "b"))
    assert canon(filled.collect()) == canon(loads.po_csv_load(spark, small_dir, target=str(tmp_path / "l")).collect())
