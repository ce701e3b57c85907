"""Monthly purchase-order CSV files, loaded by header name.

Input rows are CSV records keyed by ``(file_name, record_no)``; record 1 of
each file is its header. Every file binds its columns by its own header, so
reordered, recased, padded, quoted, missing or extra header names never
shift values into the wrong column. Headers are one small row per file and
are broadcast (after a size check) to the records, so records are never
shuffled to be typed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelens.functions import text as T
from procurelens.functions import values as V
from procurelens.operators.sizing import broadcast_if_small
from procurelens.sources.tables import spread

# Header names of the PO files in canonical order, with column names and types.
PO_FIELDS = [
    ("PurchaseOrderLineID", "purchase_order_line_id", "bigint"),
    ("PurchaseOrderID", "purchase_order_id", "bigint"),
    ("SupplierID", "supplier_id", "bigint"),
    ("StockItemID", "stock_item_id", "bigint"),
    ("Description", "description", "string"),
    ("OrderedOuters", "ordered_outers", "int"),
    ("ReceivedOuters", "received_outers", "int"),
    ("ExpectedUnitPricePerOuter", "expected_unit_price_per_outer", "decimal(18,4)"),
    ("OrderDate", "order_date", "date"),
    ("LastReceiptDate", "last_receipt_date", "date"),
    ("IsOrderLineFinalized", "is_order_line_finalized", "boolean"),
    ("LastEditedWhen", "last_edited_when", "timestamp_ntz"),
]
CANONICAL_HEADER = [h for h, _, _ in PO_FIELDS]
PO_LINE_COLUMNS = [c for _, c, _ in PO_FIELDS] + ["po_amount", "source_file"]
PO_LINE_SCHEMA = (
    "purchase_order_line_id bigint, purchase_order_id bigint, supplier_id bigint, stock_item_id bigint, "
    "description string, ordered_outers int, received_outers int, expected_unit_price_per_outer decimal(18,4), "
    "order_date date, last_receipt_date date, is_order_line_finalized boolean, last_edited_when timestamp_ntz, "
    "po_amount decimal(18,2), source_file string"
)

HEADER, BLANK, ACCEPTED, FIELD_COUNT, BAD_VALUE = "header", "blank", "accepted", "field_count", "bad_value"


def header_names(record: Column) -> Column:
    """Trimmed, unquoted names of a header record."""
    return F.transform(T.split_csv_record(record), T.unquote_field)


def file_headers(records: DataFrame) -> DataFrame:
    """One row per file: its header names, their count and each known column's position (0 if absent)."""
    h = records.where(F.col("record_no") == 1).select(
        "file_name", header_names(F.col("record")).alias("names"))
    lower = F.transform(F.col("names"), F.lower)
    return h.select(
        "file_name", "names",
        F.size("names").alias("n_header"),
        *[F.array_position(lower, hn.lower()).cast("int").alias(f"pos_{c}") for hn, c, _ in PO_FIELDS],
    )


_WHOLE = r"^[+-]?[0-9]+$"
_PRICE = r"^[+-]?([0-9]+(\.[0-9]{0,4})?|\.[0-9]{1,4})$"


def _typed(v: Column, sql_type: str) -> Column:
    """The typed value of cleaned text, NULL when the text is not a valid value.

    Each cast sits behind the exact shape its type allows, so a non-NULL
    text with a NULL typed value is a bad value.
    """
    if sql_type in ("bigint", "int"):
        return F.when(v.rlike(_WHOLE), v.try_cast(sql_type))
    if sql_type.startswith("decimal"):
        return F.when(v.rlike(_PRICE), v.try_cast(sql_type))
    if sql_type == "date":
        return F.when(v.rlike(V.ISO_DATE), v.try_cast("date"))
    if sql_type == "timestamp_ntz":
        return V.timestamp_ntz_or_null(v)
    if sql_type == "boolean":
        return V.flag_or_null(v)
    return v


_CHECKED = ("bigint", "int", "decimal(18,4)", "date", "timestamp_ntz")


def line_amount(received: Column, price: Column) -> Column:
    """Received outers × unit price, NULL as 0, rounded half away from zero to cents."""
    zero_q = F.lit(0).cast("int")
    zero_p = F.lit(0).cast("decimal(18,4)")
    return F.round(F.coalesce(received, zero_q).cast("decimal(10,0)") * F.coalesce(price, zero_p), 2) \
        .cast("decimal(18,2)")


def parse_records(records: DataFrame, max_broadcast_files: int = 500_000) -> DataFrame:
    """Classify and type every record.

    Output: ``file_name, record_no, record, status`` plus the typed PO line
    columns (NULL unless accepted). ``status`` is header, blank, accepted,
    field_count or bad_value; ``record`` keeps the text of rejected records
    only.
    """
    headers = broadcast_if_small(file_headers(records).drop("names"), max_broadcast_files)
    # Split before the join: filters on the status then stay above the join
    # instead of being pushed down with the split inlined into every field.
    split = spread(records).withColumn("_fields", T.split_csv_record(F.col("record")))
    body = split.join(headers, "file_name", "left")
    raw = {}
    for _, c, _ in PO_FIELDS:
        pos = F.col(f"pos_{c}")
        raw[c] = F.when(pos > 0, V.null_if_token(T.unquote_field(F.get(F.col("_fields"), pos - 1))))
    body = body.select("file_name", "record_no", "record", "n_header", "_fields",
                       *[raw[c].alias(f"_raw_{c}") for _, c, _ in PO_FIELDS])
    typed = body.select("file_name", "record_no", "record", "n_header", F.size("_fields").alias("_n"),
                        *[F.col(f"_raw_{c}") for _, c, t in PO_FIELDS if t in _CHECKED],
                        *[_typed(F.col(f"_raw_{c}"), t).alias(c) for _, c, t in PO_FIELDS])
    bad = F.lit(False)
    for _, c, t in PO_FIELDS:
        if t in _CHECKED:
            bad = bad | (F.col(f"_raw_{c}").isNotNull() & F.col(c).isNull())
    status = (F.when(F.col("record_no") == 1, F.lit(HEADER))
              .when(F.trim(F.col("record")) == "", F.lit(BLANK))
              .when(F.col("n_header").isNull() | (F.col("_n") != F.col("n_header")), F.lit(FIELD_COUNT))
              .when(bad, F.lit(BAD_VALUE))
              .otherwise(F.lit(ACCEPTED)))
    staged = typed.select("file_name", "record_no", "record", status.alias("status"), *[c for _, c, _ in PO_FIELDS])
    # The record text is kept for rejects only; accepted lines carry typed values.
    keep_text = F.col("status").isin(FIELD_COUNT, BAD_VALUE)
    out = staged.withColumn("record", F.when(keep_text, F.col("record")))
    return out.withColumn("po_amount", line_amount(F.col("received_outers"), F.col("expected_unit_price_per_outer"))) \
              .withColumn("source_file", F.col("file_name"))


def accepted_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") == ACCEPTED).select(*PO_LINE_COLUMNS)


def rejected_records(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status").isin(FIELD_COUNT, BAD_VALUE)).select(
        "file_name", "record_no", "record", F.col("status").alias("reason"))


def load_po_lines(records: DataFrame) -> DataFrame:
    """Typed PO lines of every accepted record, with ``po_amount`` and ``source_file``."""
    return accepted_lines(parse_records(records))


def load_audit(parsed: DataFrame, table_name: str = "po_monthly", loaded_at: Column | None = None) -> DataFrame:
    """One load-history row per file: accepted and rejected record counts."""
    st = F.col("status")
    return parsed.groupBy("file_name").agg(
        F.count_if(st == ACCEPTED).alias("row_count"),
        F.count_if(st.isin(FIELD_COUNT, BAD_VALUE)).alias("rejected_count"),
    ).select(F.lit(table_name).alias("table_name"), "file_name", "row_count", "rejected_count",
             (loaded_at if loaded_at is not None else F.current_timestamp()).alias("loaded_at"))


def header_drift(records: DataFrame) -> DataFrame:
    """Per file, how its header departs from the canonical twelve columns."""
    canon = F.array(*[F.lit(h) for h in CANONICAL_HEADER])
    canon_lower = F.array(*[F.lit(h.lower()) for h in CANONICAL_HEADER])
    h = records.where(F.col("record_no") == 1).select(
        "file_name", header_names(F.col("record")).alias("names"))
    names = F.col("names")
    lower = F.transform(names, F.lower)
    matched_idx = F.transform(F.filter(names, lambda n: F.array_contains(canon_lower, F.lower(n))),
                              lambda n: F.array_position(canon_lower, F.lower(n)))
    return h.select(
        "file_name",
        F.size(names).cast("int").alias("column_count"),
        F.array_sort(F.filter(canon, lambda c: ~F.array_contains(lower, F.lower(c)))).alias("missing_columns"),
        F.array_sort(F.filter(names, lambda n: ~F.array_contains(canon_lower, F.lower(n)))).alias("extra_columns"),
        (matched_idx != F.array_sort(matched_idx)).alias("reordered"),
        F.exists(names, lambda n: F.array_contains(canon_lower, F.lower(n)) & ~F.array_contains(canon, n))
        .alias("recased"),
    )


_BIGINT_TEXT = r"^-?(0|[1-9][0-9]*)$"
_DECIMAL_TEXT = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?$"


def infer_schema(records: DataFrame, max_broadcast_files: int = 500_000) -> DataFrame:
    """One inferred column type per header name across all files.

    Values are the cleaned non-NULL fields of records whose field count
    equals their header's. A type is chosen only if it accepts every value:
    bigint, then decimal(p,s), date, timestamp, else string.
    """
    headers = records.where(F.col("record_no") == 1).select(
        "file_name", header_names(F.col("record")).alias("names"))
    header_cols = headers.select(
        "file_name", F.size("names").alias("n_header"),
        F.posexplode("names").alias("pos", "column_name")
    ).withColumn("column_name", F.lower("column_name"))
    n_files = records.select("file_name").distinct().count()
    per_file = header_cols.groupBy("column_name").agg(
        F.count_distinct("file_name").alias("file_count"),
        F.min(F.struct("file_name", "pos")).alias("_first"),
    )
    body = records.where((F.col("record_no") > 1) & (F.trim("record") != "")).select(
        "file_name", T.split_csv_record(F.col("record")).alias("_fields"))
    sized = body.join(broadcast_if_small(headers.select("file_name", F.size("names").alias("n_header")),
                                         max_broadcast_files), "file_name")
    good = sized.where(F.size("_fields") == F.col("n_header"))
    cells = good.select("file_name", F.posexplode("_fields").alias("pos", "raw")).select(
        "file_name", "pos", V.null_if_token(T.unquote_field(F.col("raw"))).alias("v"))
    cells = cells.join(broadcast_if_small(header_cols.select("file_name", "pos", "column_name"),
                                          max_broadcast_files * 16), ["file_name", "pos"])
    v = F.col("v")
    int_digits = F.length(F.regexp_extract(v, r"^-?([0-9]*)", 1))
    scale = F.length(F.regexp_extract(v, r"\.([0-9]+)$", 1))
    stats = cells.groupBy("column_name").agg(
        F.count_if(v.isNull()).alias("_nulls"),
        F.count(v).alias("_values"),
        F.bool_and(F.when(v.isNotNull(), v.rlike(_BIGINT_TEXT) & v.try_cast("bigint").isNotNull())).alias("_all_bigint"),
        F.bool_and(F.when(v.isNotNull(), v.rlike(_DECIMAL_TEXT))).alias("_all_decimal"),
        F.max(F.when(v.rlike(_DECIMAL_TEXT), int_digits)).alias("_int_digits"),
        F.max(F.when(v.rlike(_DECIMAL_TEXT), scale)).alias("_scale"),
        F.bool_and(F.when(v.isNotNull(), V.is_valid_iso_date(v))).alias("_all_date"),
        F.bool_and(F.when(v.isNotNull(), V.is_valid_timestamp(v))).alias("_all_ts"),
    )
    out = per_file.join(stats, "column_name", "left")
    has_values = F.coalesce(F.col("_values"), F.lit(0)) > 0
    precision = F.col("_int_digits") + F.col("_scale")
    data_type = (F.when(~has_values, F.lit("string"))
                 .when(F.col("_all_bigint"), F.lit("bigint"))
                 .when(F.col("_all_decimal") & (precision <= 38),
                       F.format_string("decimal(%d,%d)", precision, F.col("_scale")))
                 .when(F.col("_all_date"), F.lit("date"))
                 .when(F.col("_all_ts"), F.lit("timestamp"))
                 .otherwise(F.lit("string")))
    return out.select(
        "column_name",
        data_type.alias("data_type"),
        ((F.coalesce(F.col("_nulls"), F.lit(0)) > 0) | (F.col("file_count") < F.lit(n_files))).alias("nullable"),
        F.col("file_count").cast("bigint").alias("file_count"),
        (F.col("_first.pos") + 1).cast("int").alias("position"),
    )
