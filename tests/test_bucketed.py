"""Reconciliation over tables that were stored in buckets."""

import re
import uuid

import pytest

from helpers import canon
from procurelens.operators.reconcile import JOIN_KEYS, reconcile
from procurelens.plans import stages
from procurelens.sinks.bucketed import store_bucketed


@pytest.fixture
def no_broadcasts(spark):
    """Small tables would be broadcast, which hides whether the join needs a shuffle."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_bucketed_tables_reconcile_without_a_shuffle(spark, odd_dir, tmp_path, no_broadcasts):
    invoices, lines = stages.typed_invoices(spark, odd_dir), stages.po_lines(spark, odd_dir)
    name = f"t{uuid.uuid4().hex}"
    kept = [store_bucketed(df, f"{name}_{part}", JOIN_KEYS, 4, str(tmp_path / part)) for part, df in (("invoices", invoices), ("lines", lines))]
    found = reconcile(*kept)
    assert not re.search(r"\bExchange\b", found._jdf.queryExecution().executedPlan().toString())
    assert canon(found.collect()) == canon(reconcile(invoices, lines).collect()) != []
    assert kept[0].count() == invoices.dropna(subset=JOIN_KEYS).count() < invoices.count()


def test_a_taken_name_is_not_replaced(spark, tmp_path):
    name, rows = f"t{uuid.uuid4().hex}", spark.createDataFrame([(1, "a"), (1, "a"), (None, "b")], "id int, value string")
    assert store_bucketed(rows, name, ["id"], 2, str(tmp_path / "a")).count() == 2
    with pytest.raises(Exception, match="already exists"):
        store_bucketed(rows, name, ["id"], 2, str(tmp_path / "b"))
    assert spark.table(name).count() == 2
