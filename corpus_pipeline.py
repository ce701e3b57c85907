"""From raw documents to packed training sequences, in five stages.

Each stage reads what its predecessor kept and writes Parquet for the next, so
a failed run loses one stage's work at most. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.llm import decontamination, ngram_join, packing, quality_classifier, secret_scan
from procurelens.llm.storage import stored
from procurelens.llm.tokens import default_tokenizer
from procurelens.sources.tables import read_table

# Below even odds a document is taken for junk.
LEAST_QUALITY = 0.5


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality_classifier.fit(docs, read_table(spark, sf_dir, "labels"))
    return quality_classifier.with_score(docs, model, out="_score").where(F.col("_score") >= LEAST_QUALITY).select(*docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates: five-word shingles, similarity of 0.8 or more."""
    return ngram_join.keep_one_of_each_group(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts; drop texts that are mostly benchmark."""
    return _measured(decontamination.decontaminated(docs, read_table(spark, sf_dir, "benchmark")))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    return _measured(secret_scan.redacted(docs, path_col="source"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 2,048 token ids, one row per piece."""
    return packing.packed(docs, default_tokenizer(), keep_tokens=True)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_distinct),
    ("benchmark decontamination", remove_benchmark),
    ("secret scans", remove_secrets),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


def _measured(docs: DataFrame) -> DataFrame:
    """``n_chars`` follows the changed text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
