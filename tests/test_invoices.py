"""Invoice XML: well-formedness, shredding and typing against a plain Python parser."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from procurelens.plans import loads
from procurelens.sources import invoices as inv
from procurelens.sources.tables import read_table

from helpers import canon, parse_xml, type_invoice


@pytest.mark.parametrize("folder_fixture", ["small_dir", "odd_dir"])
def test_quarantine_and_shred_match_python_parser(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    docs = read_table(spark, folder, "invoice_xml")
    local = docs.select("doc_id", "doc").collect()
    expected_bad = sorted(r.doc_id for r in local if parse_xml(r.doc) is None)
    got_bad = sorted(r.doc_id for r in inv.quarantine(docs).collect())
    assert got_bad == expected_bad
    expected = []
    for r in local:
        rows = parse_xml(r.doc)
        for i, vals in enumerate(rows or []):
            expected.append([r.doc_id, i + 1, *vals])
    got = inv.shred(docs).collect()
    assert canon(got) == canon(expected)


@pytest.mark.parametrize("folder_fixture", ["small_dir", "odd_dir"])
def test_typed_invoices_match_python_typing(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    docs = read_table(spark, folder, "invoice_xml")
    expected = []
    for r in docs.select("doc").collect():
        for vals in parse_xml(r.doc) or []:
            if vals[0] is not None:
                expected.append(type_invoice(vals))
    got = inv.load_invoices(docs).collect()
    assert canon(got) == canon(expected)


# Made-up documents for the test: dirty values of each kind.
EDGE_DOC = """<?xml version="1.0"?>
<root>
  <row><SupplierTransactionID>101</SupplierTransactionID><SupplierID> 20 </SupplierID>
       <SupplierInvoiceNumber>007</SupplierInvoiceNumber><TransactionDate>1/2/2013</TransactionDate>
       <AmountExcludingTax>360.50</AmountExcludingTax><IsFinalized>1</IsFinalized>
       <LastEditedWhen>2024-01-07 09:00:00.1234567</LastEditedWhen></row>
  <row><SupplierTransactionID/><SupplierID>abc</SupplierID><TransactionDate>2013</TransactionDate>
       <AmountExcludingTax>-360.50</AmountExcludingTax><IsFinalized>2</IsFinalized>
       <LastEditedWhen>2024-01-07T09:00:00</LastEditedWhen></row>
  <row><SupplierID>9</SupplierID></row>
  <row><SupplierTransactionID>1234567890123456789012345</SupplierTransactionID>
       <TransactionDate>2013-02-30</TransactionDate><IsFinalized>true</IsFinalized>
       <SupplierInvoiceNumber> A&amp;B </SupplierInvoiceNumber></row>
</root>"""


def test_edge_values(spark):
    docs = spark.createDataFrame([(1, EDGE_DOC), (2, "<root><row><SupplierTransactionID>1</Supp")],
                                 "doc_id long, doc string")
    rows = inv.load_invoices(docs).collect()
    assert len(rows) == 3
    first = next(r for r in rows if r.supplier_transaction_id == 101)
    empty_id = next(r for r in rows if r.amount_excluding_tax is not None and r.amount_excluding_tax < 0)
    big = next(r for r in rows if r.supplier_invoice_number == "A&B")
    assert empty_id.supplier_transaction_id is None and empty_id.supplier_id is None
    assert empty_id.transaction_date is None and str(empty_id.amount_excluding_tax) == "-360.5000"
    assert empty_id.is_finalized is False and empty_id.last_edited_when is None
    assert first.supplier_id == 20 and first.supplier_invoice_number == "007"
    assert str(first.transaction_date) == "2013-01-02" and str(first.amount_excluding_tax) == "360.5000"
    assert first.is_finalized is True and first.last_edited_when.microsecond == 123456
    assert big.supplier_transaction_id is None
    assert big.transaction_date is None and big.is_finalized is None
    whole = inv.load_invoices(docs, money_scale=0).where(F.col("supplier_transaction_id") == 101).first()
    assert str(whole.amount_excluding_tax) == "361.0000"


def test_load_fails_on_malformed_when_asked(spark, small_dir, tmp_path):
    with pytest.raises(loads.MalformedDocuments):
        loads.invoice_xml_load(spark, small_dir, on_error="fail", target=str(tmp_path / "t"))
    assert not (tmp_path / "t" / "supplier_invoice_data").exists()


def test_element_names_match_exactly(spark):
    # Made-up document for the test: recased element names and a repeated element.
    doc = ("<root><row><SupplierTransactionID>1</SupplierTransactionID><supplierid>5</supplierid>"
           "<SupplierID>7</SupplierID><SupplierID>8</SupplierID></row>"
           "<ROW><SupplierTransactionID>2</SupplierTransactionID></ROW></root>")
    docs = spark.createDataFrame([(1, doc)], "doc_id long, doc string")
    rows = inv.shred(docs).collect()
    assert [(r.row_pos, r.supplier_transaction_id, r.supplier_id) for r in rows] == [(1, "1", "7")]


# Made-up documents for the test: odd but well-formed, and broken ones that look well-formed.
ROW = "<row><SupplierTransactionID>1</SupplierTransactionID></row>"
WELL_FORMED = [
    f"<root>{ROW}</root><!-- end --><?done now?>", f"<root>{ROW}</root>" + "\n" * 600, f"<données>{ROW}</données>",
    f"﻿<?xml version='1.0'?><root>{ROW}</root>", f"<!--{'-x' * 100_000}--><root>{ROW}</root>",
    f"<?note a > b?><root>{ROW}</root>", f"<!DOCTYPE root [<!ELEMENT root ANY>]><root>{ROW}</root>",
]
BROKEN = [f"<root>{ROW}</root><root/>", f"<root>{ROW}</root> x", f"<root>{ROW}", "", " ", None, "<root>&nothing;</root>"]


def test_the_parser_decides_what_is_well_formed(spark):
    docs = spark.createDataFrame(list(enumerate(WELL_FORMED + BROKEN)), "doc_id long, doc string")
    assert sorted(r.doc_id for r in inv.shred(docs).collect()) == list(range(len(WELL_FORMED)))
    bad = inv.quarantine(docs, keep=("doc_id",)).collect()
    assert sorted(r.doc_id for r in bad) == list(range(len(WELL_FORMED), len(WELL_FORMED + BROKEN)))


def test_text_in_cdata_stays_as_it_is(spark):
    doc = "<root><row><SupplierInvoiceNumber><![CDATA[<supplierid>5</supplierid>]]></SupplierInvoiceNumber></row></root>"
    row = inv.shred(spark.createDataFrame([(1, doc)], "doc_id long, doc string")).first()
    assert row.supplier_invoice_number == "<supplierid>5</supplierid>"


def test_a_failed_load_writes_nothing(spark, small_dir, tmp_path):
    with pytest.raises(loads.MalformedDocuments):
        loads.invoice_xml_load(spark, small_dir, on_error="fail", target=str(tmp_path / "t"))
    assert not (tmp_path / "t").exists()
