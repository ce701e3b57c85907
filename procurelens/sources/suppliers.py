"""Supplier records from a relational database, moved through a CSV export.

The job reads the database table in parallel (``read_jdbc``), exports it as
CSV files with a header row (``export_csv``) and loads those files back by
header name with the delimited-file rules (``load_supplier_csv``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.functions import values as V

# Supplier columns and their types.
SUPPLIER_FIELDS = [
    ("supplierid", "bigint"),
    ("suppliername", "string"),
    ("suppliercategoryid", "bigint"),
    ("phonenumber", "string"),
    ("websiteurl", "string"),
    ("postalpostalcode", "string"),
    ("deliverypostalcode", "string"),
    ("paymentdays", "int"),
    ("validfrom", "timestamp_ntz"),
]
SUPPLIER_COLUMNS = [c for c, _ in SUPPLIER_FIELDS]
SUPPLIER_SCHEMA = ", ".join(f"{c} {t}" for c, t in SUPPLIER_FIELDS)

_TS_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Whole table over JDBC, split into ``num_partitions`` range reads when a column is given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header; quotes are doubled, spaces and microseconds kept."""
    out = df.select([F.date_format(c, _TS_TEXT).alias(c) if t.startswith("timestamp") else F.col(c)
                     for c, t in df.dtypes])
    (out.write.mode("overwrite").options(**_CSV_OPTIONS).option("emptyValue", '""')
     .option("nullValue", "").csv(path))


def load_supplier_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(typed supplier rows, rejected records) from exported CSV files.

    All files of one export share one header, so binding the header's names
    case-insensitively to the supplier columns binds every file by name.
    """
    raw = spark.read.options(**_CSV_OPTIONS).csv(path)
    by_lower = {c.strip().lower(): c for c in raw.columns}
    missing = [c for c in SUPPLIER_COLUMNS if c not in by_lower]
    if missing:
        raise ValueError(f"supplier export lacks columns {missing}")
    schema = ", ".join(f"`{c}` string" for c in raw.columns) + ", _corrupt_record string"
    raw = (spark.read.options(**_CSV_OPTIONS).option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", "_corrupt_record").schema(schema).csv(path))
    cleaned = {c: V.clean_field(F.col(f"`{by_lower[c]}`")) for c in SUPPLIER_COLUMNS}
    bad = F.col("_corrupt_record").isNotNull()
    typed = {}
    for c, t in SUPPLIER_FIELDS:
        v = cleaned[c]
        if t in ("bigint", "int"):
            typed[c] = v.try_cast(t)
            bad = bad | (v.isNotNull() & ~V.is_valid_whole(v, t))
        elif t == "timestamp_ntz":
            typed[c] = V.timestamp_ntz_or_null(v)
            bad = bad | (v.isNotNull() & typed[c].isNull())
        else:
            typed[c] = v
    staged = raw.select(bad.alias("_bad"), F.col("_corrupt_record"),
                        *[typed[c].alias(c) for c in SUPPLIER_COLUMNS])
    good = staged.where(~F.col("_bad")).select(*SUPPLIER_COLUMNS)
    rejects = staged.where(F.col("_bad")).select(F.coalesce("_corrupt_record", F.to_json(
        F.struct(*SUPPLIER_COLUMNS))).alias("record"), F.lit("bad_value").alias("reason"))
    return good, rejects


def extract_and_load(spark: SparkSession, source: DataFrame, export_path: str) -> tuple[DataFrame, DataFrame]:
    """Export ``source`` (the database table read in parallel) to CSV and load it back typed."""
    export_csv(source.select(*SUPPLIER_COLUMNS), export_path)
    return load_supplier_csv(spark, export_path)
