"""Splitting CSV records that hold very many quotes. The records are made up for the test."""

from pyspark.sql import functions as F

from procurelens.functions.text import split_csv_record

from helpers import split_record


def test_quotes(spark):
    long = '1,"' + 'a""b,' * 100_000 + '",2'
    records = [long, '"a,b",c', 'a,"b', '"",,""', '"a""",b', "", ",", 'a"b,c"d,e', 'x,"y\n,z"']
    df = spark.createDataFrame(list(enumerate(records)), "i long, record string")
    got = {r.i: r.fields for r in df.select("i", split_csv_record(F.col("record")).alias("fields")).collect()}
    assert got == {i: split_record(r) for i, r in enumerate(records)} and len(got[0]) == 3
