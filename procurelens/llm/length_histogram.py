"""Token totals of a corpus for every context limit, from an exact length histogram.

Documents are encoded once and counted by their number of tokens. Running
sums over the histogram, from the shortest and from the longest end, then give
for every limit how many documents fit, how many tokens remain when longer
documents are cut there, and each length's place among the quantiles.

The histogram has a row per distinct length, far fewer than documents. Its
running sums are taken inside blocks of lengths, then shifted by the sums of
the other blocks, so they need no single task over all lengths.

Defined cases: a NULL or empty text has length 0. An empty table has an empty
histogram.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelens.llm.storage import stored
from procurelens.llm.tokens import default_tokenizer, encoder
from procurelens.sources.tables import read_table

_BLOCK = 4096


def with_token_count(docs: DataFrame, tokenizer: str, text_col: str = "text", out: str = "n_tokens") -> DataFrame:
    """``docs`` with the column ``out``: the number of token ids of the whole text."""
    def count(text: pd.Series) -> pd.Series:
        encode = encoder(tokenizer).ids
        return pd.Series([len(encode(t)) for t in text], dtype="int64")

    return docs.withColumn(out, F.pandas_udf(count, "long").asNondeterministic()(F.col(text_col)))


def length_histogram(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """``n_tokens, documents``: how many documents have each length."""
    return with_token_count(docs.select(F.col(text_col).alias("text")), tokenizer) \
        .groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents"))


def totals_by_limit(histogram: DataFrame) -> DataFrame:
    """One row per length, read as a context limit.

    ``documents`` have exactly this length, ``fitting_documents`` this or
    less, ``longer_documents`` more. ``fitting_tokens`` are the tokens of
    those that fit, ``kept_tokens`` of all when longer ones are cut at the
    limit, ``total_tokens`` of all uncut. ``quantile`` is the share of
    documents that fit: the p-quantile of lengths is the first row where it
    reaches p.
    """
    cells = histogram.withColumn("block", F.floor(F.col("n_tokens") / _BLOCK)) \
        .withColumn("tokens", F.col("n_tokens") * F.col("documents"))
    blocks = cells.groupBy("block").agg(F.sum("documents").alias("block_documents"), F.sum("tokens").alias("block_tokens"))
    # A row per 4,096 lengths: the longest document alone bounds how many.
    before, every = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1), \
        Window.orderBy("block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    shifts = blocks.select("block", *[F.coalesce(F.sum(f"block_{x}").over(before), F.lit(0)).alias(f"{x}_before")
                                      for x in ("documents", "tokens")],
                           *[F.sum(f"block_{x}").over(every).alias(f"all_{x}") for x in ("documents", "tokens")])
    within = Window.partitionBy("block").orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    fitting = cells.withColumn("d", F.sum("documents").over(within)).withColumn("t", F.sum("tokens").over(within)) \
        .join(shifts, "block") \
        .withColumn("fitting_documents", F.col("d") + F.col("documents_before")) \
        .withColumn("fitting_tokens", F.col("t") + F.col("tokens_before"))
    longer = F.col("all_documents") - F.col("fitting_documents")
    return fitting.select(
        "n_tokens", "documents", "fitting_documents", longer.alias("longer_documents"), "fitting_tokens",
        (F.col("fitting_tokens") + longer * F.col("n_tokens")).alias("kept_tokens"),
        F.col("all_tokens").alias("total_tokens"), (F.col("fitting_documents") / F.col("all_documents")).alias("quantile"))


def document_token_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token totals of the documents table for every context limit."""
    docs = read_table(spark, sf_dir, "documents")
    return totals_by_limit(stored(length_histogram(docs, default_tokenizer()), "length-histogram"))
