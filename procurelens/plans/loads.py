"""Loading jobs: raw uploads in, typed tables out.

Each job takes the session and the folder of raw input tables, writes what
it loads under ``target`` (by default a fresh folder inside the session's
shared folder) and returns the stored rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.plans import stages as S
from procurelens.session import run_dir
from procurelens.sinks.tables import (LOAD_HISTORY_SCHEMA, add_column, append_table, load_summary, read_or_empty,
                                      replace_table, update_column)
from procurelens.sources import files, invoice_files
from procurelens.sources import invoices as inv
from procurelens.sources import po_csv as po
from procurelens.sources import suppliers as sup
from procurelens.sources import weather as wx
from procurelens.sources.tables import WEATHER_DAILY, read_table, select_files


class MalformedDocuments(ValueError):
    pass


def stage_documents(docs: DataFrame, path: str) -> DataFrame:
    """Parse every document once and store the parse beside the load."""
    parsed = inv.parse_documents(docs.select("doc_id", "file_name", "received_at", "doc")).drop("doc")
    return replace_table(parsed, path)


def invoices_from_staged(staged: DataFrame, money_scale: int = 4, keep=()) -> DataFrame:
    rows = staged.where(F.col("well_formed")).select(
        "doc_id", *[k for k in keep if k != "doc_id"], F.posexplode("_rows").alias("_pos", "_r"))
    raw = rows.select(*dict.fromkeys(("doc_id", *keep)),
                      *[F.col("_r")[e].alias(c) for e, c in inv.INVOICE_ELEMENTS])
    return inv.type_invoices(raw, money_scale, keep=tuple(keep))


def invoice_xml_load(spark: SparkSession, folder: str, money_scale: int = 4, on_error: str = "quarantine",
                     target: str | None = None) -> DataFrame:
    """Typed invoice table from the uploaded XML files; malformed files set aside.

    With ``on_error='fail'`` any malformed document aborts the load before
    anything is written.
    """
    target = target or run_dir(spark, "invoice_xml_load")
    docs = S.invoice_documents(spark, folder)
    if on_error == "fail":
        n, first = inv.quarantine(docs).agg(F.count(F.lit(1)), F.min("doc_id")).first()
        if n:
            raise MalformedDocuments(f"{n} malformed invoice documents, the first is {first}; invoice_xml_quarantine lists them")
    staged = stage_documents(docs, f"{target}/_parsed")
    if on_error != "fail":
        replace_table(staged.where(~F.col("well_formed")).select("doc_id", "file_name", "received_at"), f"{target}/quarantine")
    return replace_table(invoices_from_staged(staged, money_scale), f"{target}/supplier_invoice_data")


def invoice_folder_load(spark: SparkSession, path: str, money_scale: int = 4, target: str | None = None) -> DataFrame:
    """Typed invoice table from a folder of XML files of any size; ``source_file`` is the file's name without its folder.

    Files that are not well-formed give no rows; ``quarantine`` beside the table lists them.
    """
    target = target or run_dir(spark, "invoice_folder_load")
    rows, malformed = invoice_files.read_invoice_files(spark, path, glob="*.xml")
    replace_table(malformed, f"{target}/quarantine")
    named = rows.withColumn("source_file", F.regexp_extract("file_name", r"([^/]+)$", 1))
    return replace_table(inv.type_invoices(named, money_scale, keep=("source_file",)), f"{target}/supplier_invoice_data")


def invoice_xml_shred(spark: SparkSession, folder: str) -> DataFrame:
    """Raw element texts of every ``<row>`` of every well-formed document."""
    return inv.shred(S.invoice_documents(spark, folder), keep=("doc_id",))


def invoice_xml_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded documents that are not well-formed XML."""
    return inv.quarantine(S.invoice_documents(spark, folder))


def _po_load(spark: SparkSession, records: DataFrame, target: str, table_name: str = "po_monthly",
             history: str | None = None) -> DataFrame:
    parsed = replace_table(po.parse_records(records), f"{target}/_parsed")
    replace_table(po.rejected_records(parsed), f"{target}/rejects")
    append_table(po.load_audit(parsed, table_name), history or f"{target}/load_history")
    return replace_table(po.accepted_lines(parsed), f"{target}/{table_name}")


def po_csv_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Typed PO line table from all monthly CSV files, bound by header name."""
    target = target or run_dir(spark, "po_csv_load")
    return _po_load(spark, S.po_records(spark, folder), target)


def po_folder_load(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Typed PO line table from a folder of CSV files of any size; ``source_file`` is the file's name without its folder."""
    records = files.read_csv_records(spark, path, glob="*.csv")
    return _po_load(spark, records.withColumn("file_name", F.regexp_extract("file_name", r"([^/]+)$", 1)),
                    target or run_dir(spark, "po_folder_load"))


def po_csv_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Records the PO load rejects, with the reason."""
    return po.rejected_records(S.parsed_po(spark, folder))


def po_load_audit(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Per-file load history of one PO load, appended to the persistent history."""
    target = target or run_dir(spark, "po_load_audit")
    _po_load(spark, S.po_records(spark, folder), target)
    history = spark.read.parquet(f"{target}/load_history")
    return history.select("table_name", "file_name", "row_count", "rejected_count", "loaded_at")


def po_load_summary(spark: SparkSession, folder: str, since: dt.datetime | None = None,
                    table_name: str = "po_monthly", target: str | None = None) -> DataFrame:
    """Files and rows loaded since a cut-off (default one year before now), from the history."""
    target = target or run_dir(spark, "po_load_summary")
    _po_load(spark, S.po_records(spark, folder), target)
    history = read_or_empty(spark, f"{target}/load_history", LOAD_HISTORY_SCHEMA)
    cutoff = F.lit(since) if since is not None else F.expr("current_timestamp() - INTERVAL 1 YEAR")
    return load_summary(history, table_name, cutoff)


def csv_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    return po.infer_schema(S.po_records(spark, folder))


def po_header_drift(spark: SparkSession, folder: str) -> DataFrame:
    return po.header_drift(S.po_records(spark, folder))


# Default file choice: the first half-year of 2024.
DEFAULT_PO_PATTERN = r"po_monthly/po_2024(0[1-6])_.*\.csv"


def po_files_by_pattern(spark: SparkSession, folder: str, pattern: str = DEFAULT_PO_PATTERN,
                        glob: str | None = None, path: str | None = None) -> DataFrame:
    """PO lines of the files whose name matches a regex (or a glob, or an exact path)."""
    records = S.po_records(spark, folder)
    if glob is not None or path is not None:
        chosen = select_files(records, glob=glob, path=path)
    else:
        chosen = select_files(records, regex=pattern)
    return po.load_po_lines(chosen)


def po_amount_backfill(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store PO lines without ``po_amount``, add the column, then fill it in every row.

    The fill rewrites the table into a new version folder and returns it;
    a second fill over the result reproduces it exactly.
    """
    target = target or run_dir(spark, "po_amount_backfill")
    lines = S.po_lines(spark, folder).drop("po_amount")
    stored = replace_table(lines, f"{target}/v1")
    added = replace_table(add_column(stored, "po_amount", "decimal(18,2)"), f"{target}/v2")
    amount = po.line_amount(F.col("received_outers"), F.col("expected_unit_price_per_outer"))
    return update_column(added, "po_amount", amount, f"{target}/v3").select(*po.PO_LINE_COLUMNS)


def gazetteer_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Typed gazetteer table; a malformed area value fails the load."""
    target = target or run_dir(spark, "gazetteer_load")
    return replace_table(S.gazetteer(spark, folder), f"{target}/zcta_2021")


def supplier_extract_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Supplier table moved from the database through a CSV export with a header."""
    target = target or run_dir(spark, "supplier_extract_load")
    good, rejects = sup.extract_and_load(spark, S.supplier_source(spark, folder), f"{target}/export")
    replace_table(rejects, f"{target}/rejects")
    return replace_table(good, f"{target}/supplier_case")


def weather_column_binding(spark: SparkSession, folder: str) -> DataFrame:
    """The weather series' date and daily-high columns, found among candidate names."""
    return wx.column_binding(spark, read_table(spark, folder, WEATHER_DAILY))
