"""Odd purchase-order files, found from sketches of the files before them."""

import random
from decimal import Decimal
from statistics import median

from procurelens.plans import file_profiles as P

LINES = "source_file string, expected_unit_price_per_outer decimal(18,4), ordered_outers int"


def made_up_file(name, factor=1, n=400):
    chance = random.Random(name)
    return [(name, Decimal(round(factor * 10 ** chance.uniform(0, 2), 4)).quantize(Decimal("0.0001")), chance.choice([1, 5, 5, 5, 10])) for _ in range(n)]


def test_a_file_with_tenfold_prices_is_odd(spark, tmp_path):
    history = str(tmp_path / "history")
    load = lambda rows: {(r.file_name, r.measure): r for r in P.record_load(spark.createDataFrame(rows, LINES), history).collect()}
    first = load([row for i in range(5) for row in made_up_file(f"a{i}")])
    assert len(first) == 10 and not any(r.is_odd or r.shift is not None for r in first.values())
    high = made_up_file("high", 10)
    rows = made_up_file("usual") + high + made_up_file("short", 10, 3) + [("empty", None, None)]
    for _ in range(2):  # the second load brings nothing new
        found = load(rows)
        assert {k for k, r in found.items() if r.is_odd} == {("high", "price")}
        assert found["empty", "price"].shift is None and found["empty", "price"].value_count == 0
        assert abs(found["high", "price"].middle / float(median(r[1] for r in high)) - 1) < 0.15
        assert spark.read.parquet(history).count() == 9


def test_no_files(spark, tmp_path):
    assert P.record_load(spark.createDataFrame([], LINES), str(tmp_path / "history")).count() == 0


def test_each_month_is_judged_by_earlier_ones(spark, odd_dir):
    found = P.po_file_oddities(spark, odd_dir).collect()
    months = {r.file_name: r.file_name.split("po_")[-1][:6] for r in found}
    assert len(found) == 2 * len(months)
    assert all((r.usual_middle is None) == (months[r.file_name] == min(months.values())) for r in found if r.measure == "price")
