"""Writing result tables.

Results are stored as Parquet folders. A replaced table is rewritten in full
from its inputs, so rerunning a job on the same inputs reproduces it. Load
history is append-only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the stored rows."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The stored table, or no rows of ``schema`` when nothing was stored yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:  # the folder does not exist yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def add_column(df: DataFrame, name: str, sql_type: str) -> DataFrame:
    """The table with a new typed column, NULL in every existing row."""
    return df.withColumn(name, F.lit(None).cast(sql_type))


LOAD_HISTORY_SCHEMA = "table_name string, file_name string, row_count bigint, rejected_count bigint, loaded_at timestamp"


def load_summary(history: DataFrame, table_name: str, since) -> DataFrame:
    """Distinct files and total rows loaded into ``table_name`` at or after ``since``."""
    h = history.where((F.col("table_name") == table_name) & (F.col("loaded_at") >= since))
    return h.agg(F.count_distinct("file_name").alias("files_loaded"),
                 F.sum("row_count").cast("bigint").alias("total_row_count"))


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Make ``df`` queryable from SQL under ``name``, replacing an earlier view of that name."""
    df.createOrReplaceTempView(name)
    return df


def update_column(stored: DataFrame, name: str, value, new_path: str) -> DataFrame:
    """Recompute ``name`` in every row of a stored table and store the result at ``new_path``.

    Parquet files are never rewritten in place: the new version goes to a
    new folder, since a table cannot be overwritten while it is being read.
    """
    return replace_table(stored.withColumn(name, value), new_path)
