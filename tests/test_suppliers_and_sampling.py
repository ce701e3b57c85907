"""Supplier export round trip, duplicate groups and the stratified sample."""

from __future__ import annotations

import math
import re

from pyspark.sql import functions as F

from procurelens.operators.sampling import stratified_sample
from procurelens.plans import analytics, loads
from procurelens.plans import stages as S

from helpers import canon


def test_csv_round_trip_equals_loading_rules(spark, odd_dir, tmp_path):
    loaded = loads.supplier_extract_load(spark, odd_dir, target=str(tmp_path / "sup"))
    assert canon(loaded.collect()) == canon(S.suppliers(spark, odd_dir).collect())
    assert spark.read.parquet(str(tmp_path / "sup" / "rejects")).count() == 0


def test_round_trip_keeps_awkward_values(spark, tmp_path):
    # Made-up supplier rows for the test: commas, quotes, newlines, padding and null tokens.
    rows = [(1, ' Acme, "Quoted"\nLine ', 2, "\\N", "http://a.example", " 01234 ", "\t9", 30, None),
            (2, "NULL", None, "", None, None, "x", None, None)]
    src = spark.createDataFrame(rows, S.sup.SUPPLIER_SCHEMA.replace("timestamp_ntz", "timestamp_ntz"))
    src = src.withColumn("validfrom", F.lit("2024-01-02 03:04:05.123456").cast("timestamp_ntz"))
    good, rejects = S.sup.extract_and_load(spark, src, str(tmp_path / "exp"))
    got = {r.supplierid: r for r in good.collect()}
    assert got[1].suppliername == 'Acme, "Quoted"\nLine' and got[1].phonenumber is None
    assert got[1].postalpostalcode == "01234" and got[1].deliverypostalcode == "\t9"
    assert got[1].validfrom.microsecond == 123456
    assert got[2].suppliername is None and got[2].phonenumber is None and got[2].deliverypostalcode == "x"
    assert rejects.count() == 0


def _keys(row):
    out = []
    digits = re.sub("[^0-9]", "", row.phonenumber or "")
    if len(digits) >= 7:
        out.append("p" + digits)
    url = row.websiteurl
    if url is not None:
        rest = url.split("://", 1)[1] if "://" in url else url
        host = rest.split("/", 1)[0].lower()
        host = host[4:] if host.startswith("www.") else host
        if host:
            out.append("h" + host)
    return out


def test_duplicate_groups_match_union_find(spark, odd_dir):
    rows = S.suppliers(spark, odd_dir).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    by_key = {}
    for r in rows:
        find(r.supplierid)
        for k in _keys(r):
            by_key.setdefault(k, []).append(r.supplierid)
    for ids in by_key.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for i in parent:
        groups.setdefault(find(i), set()).add(i)
    expected = [(i, min(g), len(g)) for g in groups.values() for i in g]
    assert canon(analytics.supplier_duplicate_groups(spark, odd_dir).collect()) == canon(expected)


def test_stratified_sample_sizes_and_reproducibility(spark):
    # Made-up strata for the test: one hot stratum holding most rows.
    rows = [(s, i) for s, n in (("hot", 5000), ("a", 1), ("b", 7), ("c", 250)) for i in range(n)]
    df = spark.createDataFrame(rows, "s string, i long")
    one = stratified_sample(df, "s", 0.01, seed=3)
    counts = {r.s: r["count"] for r in one.groupBy("s").count().collect()}
    assert counts == {"hot": 50, "a": 1, "b": 1, "c": math.ceil(2.5)}
    assert canon(one.collect()) == canon(stratified_sample(df, "s", 0.01, seed=3).collect())
    assert one.join(df, ["s", "i"], "left_anti").count() == 0
