"""Shards by virtual slots: equal sizes, gapless places, few moves, readable earlier versions."""

from collections import defaultdict

from basketry.llm.sharding import SLOTS, begin_slot_map, read_slot_map, rebalance, shard_records


def records(spark, n):
    """Sizes from 1 to about 1000, one record as large as a shard's fair part, and rows without an id, repeated or without a size."""
    rows = [(i, 1 + i * i % 997, "own") for i in range(n)] + [(-1, n * 30, "own"), (None, 5, "a"), (None, 5, "a"), (7, None, "b")]
    return spark.createDataFrame(rows, "doc_id long, size long, place string").withColumnRenamed("place", "shard").repartition(5)


def by_shard(rows):
    found = defaultdict(list)
    for r in rows:
        found[r.shard].append(r)
    return found


def test_shards_are_even_and_stay(spark, scratch):
    path = f"{scratch}/map"
    begin_slot_map(spark, path, 16)
    first = shard_records(records(spark, 20_000), path, shards=16).collect()
    assert len(first) == 20_004
    shards = by_shard(first)
    assert sorted(shards) == list(range(16))
    loads = [sum(r["size"] or 0 for r in rows) for rows in shards.values()]
    assert max(loads) - min(loads) < 0.01 * max(loads)
    for rows in shards.values():
        assert sorted(r.place for r in rows) == list(range(len(rows)))

    again = shard_records(records(spark, 20_000), path, shards=16).collect()
    key = lambda r: (r.doc_id is None, r.doc_id or 0, r["size"] or 0, r.place)
    assert sorted(again, key=key) == sorted(first, key=key)

    old = read_slot_map(spark, path)
    grown = shard_records(records(spark, 20_000), path, shards=17).collect()
    new = read_slot_map(spark, path)
    assert {r.shard for r in grown} == set(range(17))
    assert sum(new[s] != old[s] for s in old) < SLOTS / 4
    assert read_slot_map(spark, path, version=0) == {s: s % 16 for s in range(SLOTS)}
    assert {r.shard for r in shard_records(records(spark, 20_000), path, shards=3).collect()} == {0, 1, 2}


def test_no_records(spark, scratch):
    begin_slot_map(spark, f"{scratch}/map", 16)
    assert shard_records(records(spark, 0).limit(0), f"{scratch}/map").count() == 0


def test_a_balanced_map_is_left_alone():
    assert rebalance({0: 0, 1: 1}, {0: 5, 1: 5}, 2) == {}
    assert rebalance({0: 0, 1: 0}, {0: 5, 1: 5}, 2) == {1: 1}
