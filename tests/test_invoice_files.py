"""Invoice files read in small blocks by many tasks, against parsing each file in one go."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest

from procurelens.plans import loads
from procurelens.sources.invoice_files import read_invoice_files
from procurelens.sources.invoices import INVOICE_ELEMENTS, parse_xml_documents


def _row(i, more=""):
    return f"<row><SupplierTransactionID>{i}</SupplierTransactionID><AmountExcludingTax>{i}.5</AmountExcludingTax>{more}</row>"


ROWS = "\n".join(_row(i) for i in range(60))
# Made up for the test, several of them broken on purpose.
FILES = {
    "plain": f"<?xml version='1.0' encoding='UTF-8'?>\n<all>{ROWS}</all>\n",
    "broken_at_its_end": f"<all>{ROWS}</al>",
    "cut": f"<all>{ROWS}",
    "two_roots": f"<all>{ROWS}</all><all/>",
    "comment": f"<all>{_row(1)}<!-- {ROWS} -->{_row(2)}</all>",
    "section": f"<all><note><![CDATA[{ROWS}]]></note>{_row(3)}</all>",
    "nested": f"<all><batch>{ROWS}</batch>{_row(4)}<row>{_row(5)}<SupplierID>7</SupplierID></row></all>",
    "root_named_row": f"<row>{ROWS}</row>",
    "root_named_row_cut": f"<row>{ROWS}",
    "namespace": f"<all xmlns='urn:x'>{ROWS}</all>",
    "entity": f"<!DOCTYPE all [<!ENTITY who 'Ann'>]><all>{ROWS}{_row(6, '<SupplierInvoiceNumber>&who;</SupplierInvoiceNumber>')}</all>",
    "unknown_entity": f"<all>{ROWS}{_row(7, '&who;')}</all>",
    "quotes": f"<all>{_row(8, '<SupplierInvoiceNumber>Zoë&apos;s &amp; \"A\" > B</SupplierInvoiceNumber>')}<row/>{ROWS}</all>",
    "no_rows": "<all/>",
    "text": "not XML",
    "empty": "",
}


@pytest.mark.parametrize("block", ["2500", "128m"])
def test_files_equal_whole_documents(spark, tmp_path, block):
    for name, text in FILES.items():
        (tmp_path / f"{name}.xml").write_text(text, encoding="utf-8")
    whole = dict(zip(FILES, parse_xml_documents(pa.array(FILES.values())).to_pylist()))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        rows, malformed = read_invoice_files(spark, str(tmp_path))
        found = Counter(tuple(r)[1:] + (r.file_name.rsplit("/", 1)[1],) for r in rows.collect())
        bad = {r.file_name.rsplit("/", 1)[1] for r in malformed.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert bad == {f"{name}.xml" for name, rows in whole.items() if rows is None and FILES[name]}
    assert found == Counter(tuple(r[e] for e, _ in INVOICE_ELEMENTS) + (f"{name}.xml",) for name, rows in whole.items() for r in rows or ())


def test_folder_load_types_and_quarantines(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name in ("plain", "cut"):
        (tmp_path / "in" / f"{name}.xml").write_text(FILES[name])
    loaded = loads.invoice_folder_load(spark, str(tmp_path / "in"), target=str(tmp_path / "out"))
    assert sorted((r.supplier_transaction_id, float(r.amount_excluding_tax), r.source_file) for r in loaded.collect()) == \
        [(i, i + 0.5, "plain.xml") for i in range(60)]
    assert [r.file_name.endswith("/cut.xml") for r in spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()] == [True]
