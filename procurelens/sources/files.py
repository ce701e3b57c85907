"""Uploaded files on disk, read into the row shapes the loaders take.

XML documents and the gazetteer are read whole, a file per row. CSV files may
be of any size: many tasks read one file, and records that cross from one block
to the next are put together again. No file passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelens.operators.sizing import broadcast_if_small
from procurelens.session import run_dir
from procurelens.sinks.tables import replace_table


def _whole_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    reader = spark.read
    if glob is not None:
        reader = reader.option("pathGlobFilter", glob)
    return reader.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        F.col("value").alias("text"))


def read_documents(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """One row per file: ``doc_id`` (a hash of the path), ``file_name``, ``received_at``, ``doc``."""
    files = _whole_files(spark, path, glob)
    return files.select(F.xxhash64("file_name").alias("doc_id"), "file_name", "received_at",
                        F.col("text").alias("doc"))


def _numbered_lines(files: DataFrame) -> DataFrame:
    """``file_name, line_no, line`` with line ends (LF or CRLF) removed; a final line end adds no line."""
    body = F.regexp_replace(F.col("text"), r"\r?\n\z", "")
    return files.select("file_name", F.posexplode(F.split(body, r"\r?\n", -1)).alias("_i", "line")).select(
        "file_name", (F.col("_i") + 1).cast("bigint").alias("line_no"), "line")


def read_lines(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """One row per line of every file: ``file_name, line_no, line`` (for unquoted formats)."""
    return _numbered_lines(_whole_files(spark, path, glob))


def read_csv_records(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """One row per CSV record of every file: ``file_name, record_no, record``.

    A record continues onto the next line while it holds an odd number of
    double quotes, so quoted fields may contain line ends. Large files are read
    in blocks by many tasks. Whether a block begins inside a quoted field
    follows from the quotes of the blocks before it, so every block counts its
    records for both cases and a row per block settles which one holds.
    A field whose quote is never closed reaches to the end of its file.
    """
    reader = spark.read.option("lineSep", "\n")
    if glob is not None:
        reader = reader.option("pathGlobFilter", glob)
    lines = reader.text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
    block = Window.partitionBy("file_name", "block").orderBy("at")
    before, so_far = block.rowsBetween(Window.unboundedPreceding, -1), block.rowsBetween(Window.unboundedPreceding, 0)
    odd = (F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))) % 2
    # ``inside`` and ``closed``: the line lies inside a quoted field, and the lines so far that don't, if the block begins outside of one.
    marked = lines.withColumn("odd", odd).withColumn("inside", F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2) \
        .withColumn("closed", F.sum(1 - F.col("inside")).over(so_far)).withColumn("nth", F.row_number().over(block))
    marked = replace_table(marked, run_dir(spark, "csv-lines"))

    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = marked.groupBy("file_name", "block").agg(F.sum("odd").alias("odds"), F.max("closed").alias("closed"), F.max("nth").alias("lines")) \
        .withColumn("begins_inside", F.coalesce(F.sum("odds").over(earlier), F.lit(0)) % 2) \
        .withColumn("records", F.when(F.col("begins_inside") == 0, F.col("closed")).otherwise(F.col("lines") - F.col("closed"))) \
        .select("file_name", "block", "begins_inside", F.coalesce(F.sum("records").over(earlier), F.lit(0)).alias("records_before"))
    begins_outside = F.col("begins_inside") == 0
    numbered = marked.join(broadcast_if_small(blocks), ["file_name", "block"]).select(
        "file_name", "block", "at", "line",
        (F.col("records_before") + F.when(begins_outside, F.col("closed")).otherwise(F.col("nth") - F.col("closed"))).alias("record_no"),
        ((F.col("inside") == F.col("begins_inside")) & (F.col("odd") == 0)).alias("whole"))
    # Only records of several lines need to be put together.
    joined = numbered.where("not whole").groupBy("file_name", "record_no").agg(
        F.array_sort(F.collect_list(F.struct("block", "at", "line"))).alias("parts")).select(
        "file_name", "record_no", F.array_join(F.transform("parts", lambda p: p["line"]), "\n").alias("record"))
    records = numbered.where("whole").select("file_name", "record_no", F.col("line").alias("record")).unionByName(joined)
    return records.select("file_name", F.col("record_no").cast("bigint"), F.regexp_replace("record", r"\r\z", "").alias("record"))
