"""The stages one after another, on the smallest tables."""

import corpus_pipeline
from procurelens.sources.tables import read_table


def test_every_stage_works_on_what_is_left(spark, data_root):
    folder = f"{data_root}/sf0.001"
    documents = read_table(spark, folder, "documents")
    pieces = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "piece", "length", "sequence_id", "offset"} <= set(pieces.columns)
    kept = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    known = {r.doc_id for r in documents.select("doc_id").collect()}
    assert kept < known and len(kept) > 0.5 * len(known)
    filled = pieces.groupBy("sequence_id").sum("length").toPandas()["sum(length)"]
    assert filled.max() <= 2048 and filled.mean() > 0.9 * 2048
