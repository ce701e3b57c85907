"""Reading the raw input tables.

Inputs arrive as Parquet tables in one folder, one ``<name>.parquet`` per
table. The uploaded files themselves (invoice XML documents, PO CSV records,
gazetteer lines) are rows of these tables, keyed by their file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INVOICE_XML = "invoice_xml"
PO_CSV = "po_csv"
SUPPLIER_CASE = "supplier_case"
ZCTA_LINES = "zcta_lines"
STATION_INDEX = "station_index"
WEATHER_DAILY = "weather_daily"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over the cluster when a scan yields fewer partitions than cores.

    Parsing a document or a CSV record is heavy per row, and a table stored
    as one large row group scans as one partition. Large inputs scan into
    far more partitions than cores and are returned unchanged, so no shuffle
    is added where the data is big.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def select_files(df: DataFrame, column: str = "file_name", regex: str | None = None,
                 glob: str | None = None, path: str | None = None) -> DataFrame:
    """Keep rows whose file name matches a whole-name regex, a glob or an exact path."""
    c = F.col(column)
    if regex is not None:
        return df.where(c.rlike(f"^(?:{regex})$"))
    if glob is not None:
        return df.where(c.rlike(glob_to_regex(glob)))
    if path is not None:
        return df.where(c == path)
    return df


def glob_to_regex(glob: str) -> str:
    """Translate a path glob (``*``, ``?``, ``[...]``, ``{a,b}``) to an anchored regex.

    ``*`` and ``?`` do not cross ``/``, as in file-system globs.
    """
    out, i, depth = [], 0, 0
    while i < len(glob):
        ch = glob[i]
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        elif ch == "[":
            j = glob.find("]", i + 1)
            if j < 0:
                out.append(r"\[")
            else:
                body = glob[i + 1:j]
                if body.startswith("!"):
                    body = "^" + body[1:]
                out.append(f"[{body}]")
                i = j
        elif ch == "{":
            out.append("(?:")
            depth += 1
        elif ch == "}" and depth:
            out.append(")")
            depth -= 1
        elif ch == "," and depth:
            out.append("|")
        else:
            out.append("\\" + ch if ch in r".^$+()|\\" else ch)
        i += 1
    return "^" + "".join(out) + "$"
