"""Best-fit packing against a plain version, and the shards of small made-up corpora."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from perrong.llm.sharding import pack, pack_evenly, shard_documents

SCHEMA = "doc_id long, text string"


def fullest_fitting(sizes: list[int], capacity: int) -> list[int]:
    """The shard of each size, found by looking at every shard."""
    rooms, chosen = [], []
    for size in sizes:
        fitting = [(room, i) for i, room in enumerate(rooms) if room >= size]
        if not fitting:
            rooms.append(max(capacity, size))
            fitting = [(rooms[-1], len(rooms) - 1)]
        i = min(fitting)[1]
        rooms[i] -= size
        chosen.append(i)
    return chosen


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 9), max_size=25), st.integers(1, 100))
def test_packing_is_best_fit(counts, capacity):
    sizes = sorted(counts.items(), reverse=True)
    got = [shard for _, n, shard in pack(sizes, capacity) for _ in range(n)]
    assert got == fullest_fitting([size for size, n in sizes for _ in range(n)], capacity)


def test_even_packing_sets_large_groups_apart():
    runs = pack_evenly([(1000, 1), (10, 20), (1, 50)], 6)
    filled = {}
    for size, n, shard in runs:
        filled[shard] = filled.get(shard, 0) + size * n
    assert sorted(filled.values()) == [50, 50, 50, 50, 50, 1000]


def placed(spark, rows, **how):
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("shard", F.lit("clash")).withColumn("size", F.lit("clash"))
    return shard_documents(docs, **how)


def test_shards_are_even_and_keep_copies_together(spark):
    rng = random.Random(3)
    rows = [(i, "é" * rng.choice([0, 1, 7, 90, 400]) + str(rng.randrange(500))) for i in range(900)]
    rows += [(1000 + i, "a copy") for i in range(100)] + [(2000, None), (2001, ""), (None, "x"), (None, "x")]
    df = placed(spark, rows, shards=7)
    got = df.collect()
    assert sorted(got, key=str) == sorted(placed(spark, rows, shards=7).collect(), key=str)
    text = dict(rows)
    assert len(got) == len(rows) and all(r["size"] == len((text[r["doc_id"]] or "").encode()) + 8 for r in got)
    shards_of, sizes, slots = {}, {}, {}
    for r in got:
        shards_of.setdefault(text[r["doc_id"]] or "", set()).add(r["shard"])
        sizes[r["shard"]] = sizes.get(r["shard"], 0) + r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(len(s) == 1 for s in shards_of.values())
    assert sorted(sizes) == list(range(7)) and max(sizes.values()) - min(sizes.values()) < 0.01 * max(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_of_a_given_capacity(spark):
    rows = [(i, "x" * 92) for i in range(3)] + [(9, "y" * 42), (10, "z" * 43)]
    got = placed(spark, rows, capacity=399).collect()
    size_of = {}
    for r in got:
        size_of[r["shard"]] = size_of.get(r["shard"], 0) + r["size"]
    assert sorted(size_of.values()) == [50, 351]  # the three copies are one group
    assert placed(spark, [], shards=3).collect() == []
