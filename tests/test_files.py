"""Reading real files from disk: an exact round trip of the stored uploads."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from procurelens.sources import files
from procurelens.sources.tables import read_table

from helpers import canon


def _write_files(rows, folder, join="\n", trailing="\n"):
    by_file = {}
    for name, no, text in rows:
        by_file.setdefault(name, []).append((no, text))
    for name, parts in by_file.items():
        out = os.path.join(folder, os.path.basename(name))
        with open(out, "w", encoding="utf-8", newline="") as fh:
            fh.write(join.join(t for _, t in sorted(parts)) + trailing)
    return by_file


def test_csv_records_round_trip(spark, small_dir, tmp_path):
    records = read_table(spark, small_dir, "po_csv").collect()
    _write_files([(r.file_name, r.record_no, r.record) for r in records], str(tmp_path))
    got = files.read_csv_records(spark, str(tmp_path), glob="*.csv").withColumn(
        "file_name", F.regexp_extract("file_name", r"([^/]+)$", 1))
    expected = [(os.path.basename(r.file_name), r.record_no, r.record) for r in records]
    assert canon(got.collect()) == canon(expected)


def test_lines_round_trip_with_crlf(spark, small_dir, tmp_path):
    lines = read_table(spark, small_dir, "zcta_lines").collect()
    _write_files([("zcta.txt", r.line_no, r.line) for r in lines], str(tmp_path), join="\r\n", trailing="\r\n")
    got = files.read_lines(spark, str(tmp_path)).select("line_no", "line")
    assert canon(got.collect()) == canon([(r.line_no, r.line) for r in lines])


def test_documents_keep_whole_text(spark, small_dir, tmp_path):
    docs = read_table(spark, small_dir, "invoice_xml").collect()
    for r in docs:
        with open(tmp_path / os.path.basename(r.file_name), "w", encoding="utf-8", newline="") as fh:
            fh.write(r.doc)
    got = files.read_documents(spark, str(tmp_path), glob="*.xml")
    assert sorted(r.doc for r in got.collect()) == sorted(r.doc for r in docs)
    assert got.select("doc_id").distinct().count() == len(docs)


def test_csv_records_cross_blocks(spark, tmp_path):
    """Files cut into blocks of 64 bytes, with quoted fields that begin, end or lie in any of them; texts are made up."""
    files_of = {f"f{k}.csv": ["a,b"] + [f'{i},"line {i}\n' + "more, text\n" * (i * k % 13) + '""end"""' if i % 3 else f"{i},plain" for i in range(60)]
                for k in range(3)}
    _write_files([(name, i, r) for name, rows in files_of.items() for i, r in enumerate(rows)], str(tmp_path))
    settings = {"spark.sql.files.maxPartitionBytes": "64", "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = files.read_csv_records(spark, str(tmp_path))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    got = got.select(F.regexp_extract("file_name", r"([^/]+)$", 1), "record_no", "record").collect()
    assert canon(got) == canon([(name, i + 1, r) for name, rows in files_of.items() for i, r in enumerate(rows)])
