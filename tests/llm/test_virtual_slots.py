"""Slot maps, their versions and places in shards."""

import random

from procurelens.llm import virtual_slots as V


def test_new_shards_take_slots_and_others_keep_theirs():
    draw = random.Random(5)
    sizes = {s: draw.randint(50, 150) for s in range(4096)}
    old = V.assign(sizes, 24)
    new = V.assign(sizes, 25, old)
    load = [sum(sizes[s] for s in new if new[s] == shard) for shard in range(25)]
    moved = [s for s in sizes if new[s] != old[s]]
    assert max(load) < 1.02 * sum(load) / 25 and len(moved) < 1.2 * 4096 / 25
    assert all(new[s] == 24 for s in moved)
    assert V.assign(sizes, 24, old) == old


def test_versions(spark, tmp_path):
    path = f"{tmp_path}/maps"
    assert V.latest_version(spark, path) == 0
    assert [V.save_map(spark, path, m) for m in ({1: 0, 2: 1}, {1: 1, 2: 1})] == [1, 2]
    assert {tuple(r) for r in V.read_map(spark, path).collect()} == {(1, 1), (2, 1)}
    assert {tuple(r) for r in V.read_map(spark, path, 1).collect()} == {(1, 0), (2, 1)}


def test_places_have_no_gaps(spark, odd_docs, no_docs, tmp_path):
    for docs in (odd_docs, no_docs):
        records = V.with_slot(docs)
        slots = V.assign({s: b for s, (b, _) in V.slot_sizes(records).items()}, 3)
        shards = {}
        for r in V.sharded(records, spark.createDataFrame(list(slots.items()), "virtual_slot int, shard int"), ["doc_id"]).collect():
            assert r.size == len((r.text or "").encode()) + 8
            shards.setdefault(r.shard, []).append(r.place)
        assert all(sorted(x) == list(range(len(x))) for x in shards.values())
        assert sum(map(len, shards.values())) == docs.count()


def test_a_saved_map_places_all_later_rows(spark, tmp_path):
    docs = lambda n: V.with_slot(spark.range(n).selectExpr("id AS doc_id", "repeat('x', id % 50) AS text"))
    sizes = lambda records: {s: b for s, (b, _) in V.slot_sizes(records).items()}
    first = V.assign(sizes(docs(300)), 5)
    V.save_map(spark, f"{tmp_path}/maps", first)
    later = docs(9000)
    placed = V.sharded(later, V.read_map(spark, f"{tmp_path}/maps"), ["doc_id"])
    assert placed.count() == 9000 and placed.where("shard is null").count() == 0
    V.save_map(spark, f"{tmp_path}/maps", V.assign(sizes(later), 6, first))
    grown = {r.shard: r["count"] for r in V.sharded(later, V.read_map(spark, f"{tmp_path}/maps"), ["doc_id"]).groupBy("shard").count().collect()}
    assert sum(grown.values()) == 9000 and len(grown) == 6 and min(grown.values()) > 1000
