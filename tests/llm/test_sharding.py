import random
from itertools import combinations

from pyspark.sql import functions as F

from nestframe.llm.sharding import assign_shards, cut_points, smallest_capacity, stored_size
from tests.llm.corpus import SCHEMA, documents


def _parts(sizes, cuts):
    bounds = [0, *cuts, len(sizes)]
    return [sum(sizes[a:b]) for a, b in zip(bounds, bounds[1:])]


def test_capacity_is_the_smallest_possible():
    rng = random.Random(1)
    for _ in range(200):
        sizes = [rng.choice([0, 1, 2, 5, 30]) for _ in range(rng.randint(0, 9))]
        shards = rng.randint(1, 4)
        best = min(max(_parts(sizes, sorted(c))) for c in combinations([i for i in range(len(sizes) + 1) for _ in range(shards)], shards - 1))
        assert smallest_capacity(sizes, shards) == best
        cuts = cut_points(sizes, shards)
        assert len(cuts) == shards - 1 and cuts == sorted(cuts) and max(_parts(sizes, cuts)) == best


def test_a_large_group_leaves_no_shard_empty():
    sizes = [10] * 50 + [400] + [10] * 50
    assert min(_parts(sizes, cut_points(sizes, 6))) > 0


def test_shards_are_even_whole_and_gapless(spark):
    rows = documents(count=3000) + documents(count=3000)[:2]
    got = assign_shards(spark.createDataFrame(rows, SCHEMA).where(F.length("text") < 5000), 4, stored_size("text")).collect()
    by = {}
    for r in got:
        by.setdefault(r.shard, []).append(r)
    sizes = [sum(len((r.text or "").encode()) + 8 for r in part) for part in by.values()]
    assert sorted(by) == [0, 1, 2, 3] and max(sizes) < 1.05 * min(sizes)
    assert all(sorted(r.slot for r in part) == list(range(len(part))) for part in by.values())
    shards = {}
    for r in got:
        assert shards.setdefault(r.text or "", r.shard) == r.shard


def test_odd_rows_and_empty_tables(spark):
    rows = documents()
    assert assign_shards(spark.createDataFrame(rows, SCHEMA), 24, stored_size("text")).count() == len(rows)
    assert assign_shards(spark.createDataFrame([], SCHEMA), 24, stored_size("text")).count() == 0
