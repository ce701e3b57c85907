"""Connected components: long chains, hubs, NULL keys."""

from procurelens.operators.components import components_of_links, connected_components


def test_a_long_chain_is_one_component(spark):
    chain = [(i, i + 1) for i in range(1000)] + [(5000, 4000), (7, 7), (None, 3)]
    found = {r.id: r.group_id for r in components_of_links(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1001)}, 4000: 4000, 5000: 4000}


def test_shared_keys_connect(spark):
    rows = [(i, "hub") for i in range(10, 400)] + [(9, "x"), (10, "x"), (3, None), (2, None), (500, "alone")]
    found = {r.id: r.group_id for r in connected_components(spark.createDataFrame(rows, "id long, key string")).collect()}
    assert found == {**{i: 9 for i in range(9, 400)}, 3: 3, 2: 2, 500: 500}
