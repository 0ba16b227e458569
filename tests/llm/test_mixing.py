import re

import pytest
from pyspark.sql import functions as F

from nestframe.llm.mixing import plan_mix, training_order, word_count
from tests.llm.corpus import SCHEMA, documents

SCHEDULES = [[(0, 6), (1, 4)], [(0, 2), (1, 2)], [(0, 0.5), (0.5, 1), (1, 1.5)]]


def _targets(sizes, weights, repeats):
    """Share the total by weight again and again until no source exceeds its limit."""
    fixed = {}
    while True:
        left = sum(sizes.values()) - sum(fixed.values())
        free = {s: w for s, w in weights.items() if s not in fixed}
        shares = {s: left * w / sum(free.values()) for s, w in free.items()}
        over = {s: repeats * sizes[s] for s in free if shares[s] > repeats * sizes[s]}
        if not over:
            return {**fixed, **shares}
        fixed.update(over)


def test_sources_meet_their_targets(spark):
    rows = documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    plan = plan_mix(docs, word_count("text"), SCHEDULES).collect()
    assert len(plan) == len(rows)
    count = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    sizes = {s: sum(count(r[1]) for r in rows if r[3] == s) for s in {r[3] for r in rows}}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = _targets(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 3)
    for source in order:
        mine = [r for r in plan if r.source == source]
        assert {r.source_size for r in mine} == {sizes[source]}
        assert mine[0].target == pytest.approx(want[source])
        assert abs(sum(r.taken for r in mine) - want[source]) <= max(r.size for r in mine) / 2 + 1
        assert all(r.taken == r.size * r.copies == r.size * len(r.positions) <= 3 * r.size for r in mine)


def test_positions_follow_the_schedule(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "a").otherwise("b").alias("source"))
    plan = plan_mix(docs, F.lit(10).cast("long"), [[(0, 2), (1, 0)], [(0, 1), (1, 1)]])
    order = training_order(plan)
    positions = [r.position for r in order.collect()]
    assert positions == sorted(positions) and len(positions) == pytest.approx(4000, abs=2)
    early = {r.source: r["n"] for r in order.where("position < 0.5").groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert early["a"] == pytest.approx(1500, abs=3)  # three quarters of a falling line's area
    assert early["b"] == pytest.approx(1000, abs=3)


def test_equal_whatever_the_partitioning(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    plans = [sorted(map(str, plan_mix(docs.repartition(n), word_count("text"), SCHEDULES).collect())) for n in (1, 7)]
    assert plans[0] == plans[1]


def test_repeated_rows_and_empty_tables(spark):
    rows = documents()[:3] * 2 + [(None, "one two", None, None, "k")]
    assert plan_mix(spark.createDataFrame(rows, SCHEMA), word_count("text"), SCHEDULES).count() == 7
    assert plan_mix(spark.createDataFrame([], SCHEMA), word_count("text"), SCHEDULES).count() == 0
