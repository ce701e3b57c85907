"""Writing intermediate results to the session's shared folder."""

from __future__ import annotations

import ctypes

import pyarrow as pa
from pyspark.sql import DataFrame

from procurelens.session import run_dir


# Texts are long: 1,000 rows already make Arrow batches of several megabytes, held by the JVM and Python at once.
MOST_ROWS_PER_BATCH = 1000
# A writer holds a whole row group, and so does a reader; Parquet's own 128 MB of text would be most of a task's memory.
ROW_GROUP_BYTES = 16 << 20
_ROWS_PER_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet into a fresh shared folder and read back, so later steps don't recompute it."""
    spark, path = df.sparkSession, run_dir(df.sparkSession, job)
    before = spark.conf.get(_ROWS_PER_BATCH)
    spark.conf.set(_ROWS_PER_BATCH, MOST_ROWS_PER_BATCH)
    try:
        df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    finally:
        spark.conf.set(_ROWS_PER_BATCH, before)
    return spark.read.schema(df.schema).parquet(path)


def release_memory() -> None:
    """Give memory that this Python worker no longer uses back to the system.

    Workers live on between stages, and what they keep is missing there.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim is not None:
        trim(0)
