"""The supplier extract over JDBC, against an in-process in-memory Derby database."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from procurelens.plans import stages as S
from procurelens.sources import suppliers as sup

from helpers import canon


def test_parallel_jdbc_extract_export_and_load(spark, odd_dir, tmp_path):
    url = f"jdbc:derby:memory:suppliers_{uuid.uuid4().hex[:8]};create=true"
    source = S.supplier_source(spark, odd_dir)
    source.select(*[F.col(c).cast(t) if t != "timestamp_ntz" else F.col(c).cast("timestamp").alias(c)
                    for c, t in sup.SUPPLIER_FIELDS]).write.jdbc(url, "supplier_case", mode="overwrite")
    bounds = source.agg(F.min("supplierid"), F.max("supplierid")).first()
    table = sup.read_jdbc(spark, url, "supplier_case", partition_column="supplierid",
                          lower_bound=bounds[0], upper_bound=bounds[1], num_partitions=4)
    assert table.rdd.getNumPartitions() == 4
    table = table.select(*[F.col(c.upper()).alias(c) if c.upper() in table.columns else F.col(c)
                           for c, _ in sup.SUPPLIER_FIELDS])
    good, rejects = sup.extract_and_load(spark, table, str(tmp_path / "export"))
    assert rejects.count() == 0
    assert canon(good.collect()) == canon(S.suppliers(spark, odd_dir).collect())
