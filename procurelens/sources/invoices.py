"""Supplier transaction XML documents: shredding, quarantine and typing.

Each input row carries one whole XML document. An XML parser reads it once, on
the executors, in Arrow batches: it finds the ``<row>`` children of the root and
decides whether the document is well-formed. Documents that are not are set
aside instead of loaded. Element names match exactly, case included.
"""

from __future__ import annotations

from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.functions import values as V
from procurelens.sources.tables import spread

# The child elements of a <row>, in document order, with their column names.
INVOICE_ELEMENTS = [
    ("SupplierTransactionID", "supplier_transaction_id"),
    ("SupplierID", "supplier_id"),
    ("TransactionTypeID", "transaction_type_id"),
    ("PurchaseOrderID", "purchase_order_id"),
    ("PaymentMethodID", "payment_method_id"),
    ("SupplierInvoiceNumber", "supplier_invoice_number"),
    ("TransactionDate", "transaction_date"),
    ("AmountExcludingTax", "amount_excluding_tax"),
    ("TaxAmount", "tax_amount"),
    ("TransactionAmount", "transaction_amount"),
    ("OutstandingBalance", "outstanding_balance"),
    ("FinalizationDate", "finalization_date"),
    ("IsFinalized", "is_finalized"),
    ("LastEditedBy", "last_edited_by"),
    ("LastEditedWhen", "last_edited_when"),
]
INVOICE_COLUMNS = [c for _, c in INVOICE_ELEMENTS]

ID_COLUMNS = ["supplier_transaction_id", "supplier_id", "transaction_type_id", "purchase_order_id",
              "payment_method_id", "last_edited_by"]
MONEY_COLUMNS = ["amount_excluding_tax", "tax_amount", "transaction_amount", "outstanding_balance"]
DATE_COLUMNS = ["transaction_date", "finalization_date"]

TYPED_INVOICE_SCHEMA = (
    "supplier_transaction_id bigint, supplier_id bigint, transaction_type_id bigint, "
    "purchase_order_id bigint, payment_method_id bigint, supplier_invoice_number string, "
    "transaction_date date, amount_excluding_tax decimal(18,4), tax_amount decimal(18,4), "
    "transaction_amount decimal(18,4), outstanding_balance decimal(18,4), finalization_date date, "
    "is_finalized boolean, last_edited_by bigint, last_edited_when timestamp_ntz"
)

ROW_TYPE = pa.struct([(e, pa.string()) for e, _ in INVOICE_ELEMENTS])


def _rows_of(doc: str | None) -> list[dict] | None:
    """Element texts of the root's direct ``<row>`` children; None if the document is not well-formed."""
    if doc is None:
        return None
    try:
        root = ElementTree.fromstring(doc.removeprefix("\ufeff"))
    except (ElementTree.ParseError, ValueError):
        return None
    return [row_texts(row) for row in root.iterfind("row")]


def row_texts(row: ElementTree.Element) -> dict[str, str]:
    """Texts of a row's known elements by name."""
    texts = {}
    for child in row:
        # Of a repeated element the first one counts.
        if child.tag in _KNOWN and child.tag not in texts:
            texts[child.tag] = "".join(child.itertext())
    return texts


_KNOWN = frozenset(e for e, _ in INVOICE_ELEMENTS)


def parse_xml_documents(docs: pa.Array) -> pa.Array:
    return pa.array([_rows_of(d.as_py()) for d in docs], pa.list_(ROW_TYPE))


def parse_documents(docs: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Add ``_rows`` (array of row structs) and ``well_formed`` to each document row.

    An XML parser on the executors decides whether a document is well-formed
    and reads its rows in the same pass.
    """
    schema = "array<struct<" + ", ".join(f"{e}: string" for e, _ in INVOICE_ELEMENTS) + ">>"
    # Non-deterministic by name only: else a filter on the outcome would parse every document twice.
    parse = F.arrow_udf(parse_xml_documents, schema).asNondeterministic()
    if not docs.isStreaming:
        docs = spread(docs)
    return docs.withColumn("_rows", parse(F.col(doc_col))).withColumn("well_formed", F.col("_rows").isNotNull())


def quarantine(docs: DataFrame, keep=("doc_id", "file_name", "received_at"), doc_col: str = "doc") -> DataFrame:
    """Documents that are not well-formed XML."""
    return parse_documents(docs.select(*keep, doc_col), doc_col).where(~F.col("well_formed")).select(*keep)


def shred(docs: DataFrame, keep=("doc_id",), doc_col: str = "doc") -> DataFrame:
    """One row per direct ``<row>`` child of each well-formed document, texts untouched.

    ``row_pos`` numbers the rows from 1 in document order.
    """
    parsed = parse_documents(docs.select(*keep, doc_col), doc_col).where(F.col("well_formed"))
    exploded = parsed.select(*keep, F.posexplode("_rows").alias("_pos", "_r"))
    return exploded.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("row_pos"),
        *[F.col("_r")[e].alias(c) for e, c in INVOICE_ELEMENTS],
    )


def type_invoices(raw: DataFrame, money_scale: int = 4, keep=()) -> DataFrame:
    """Typed 15-column invoice rows from shredded element texts.

    Rows without a SupplierTransactionID element are dropped (an empty one is
    kept). Each field is trimmed; empty means NULL; text that is not a valid
    value becomes NULL.
    """
    present = raw.where(F.col("supplier_transaction_id").isNotNull())
    t = {c: V.blank_to_null(V.trim_whitespace(F.col(c))) for c in INVOICE_COLUMNS}
    cols = []
    for c in INVOICE_COLUMNS:
        if c in ID_COLUMNS:
            e = V.id_or_null(t[c])
        elif c in MONEY_COLUMNS:
            e = V.money_or_null(t[c], scale=money_scale)
        elif c in DATE_COLUMNS:
            e = V.date_or_null(t[c])
        elif c == "is_finalized":
            e = V.flag_or_null(t[c])
        elif c == "last_edited_when":
            e = V.timestamp_ntz_or_null(t[c])
        else:
            e = t[c]
        cols.append(e.alias(c))
    return present.select(*cols, *keep)


def load_invoices(docs: DataFrame, money_scale: int = 4, keep=()) -> DataFrame:
    """Typed invoice rows of every well-formed document (``keep`` carries document columns)."""
    return type_invoices(shred(docs, keep=tuple(keep) or ("doc_id",)), money_scale,
                         keep=tuple(keep))
