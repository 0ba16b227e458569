import math

import pytest
from pyspark.sql import functions as F

from nestframe import jobs
from nestframe.operators.sampling import alias_cells, draw_weighted
from nestframe.plans.checks import constraint_violation_summary
from nestframe.plans.generate import generate_registry
from nestframe.plans.university import University
from nestframe.session import scratch_dir


@pytest.mark.parametrize("weights", [[1], [1, 1, 1], [5, 0.1, 0.1, 3], [1 / r**2 for r in range(1, 500)], [1e-9, 1e9]])
def test_cells_add_up_to_the_weights(weights):
    share, beyond = alias_cells(weights)
    got = [0.0] * len(weights)
    for i, (s, b) in enumerate(zip(share, beyond)):
        assert 0 <= s <= 1
        got[i] += s
        got[b] += 1 - s
    assert got == pytest.approx([w * len(weights) / sum(weights) for w in weights], abs=1e-9)


def test_draws_follow_the_weights_on_any_layout(spark):
    """Made-up items over several blocks, some of which are never drawn."""
    weights = {i: (0.0 if i % 7 == 0 else 1 / i) for i in range(1, 200)}
    items = spark.createDataFrame(list(weights.items()), "item long, weight double")
    draw = lambda parts: draw_weighted(spark.range(60_000).repartition(parts), "id", items.repartition(parts), "item", "weight", 7, "test", block_items=16)
    once = draw(3).collect()
    assert sorted(once) == sorted(draw(8).collect()) and len(once) == 60_000
    counts = dict(draw(8).groupBy("item").count().collect())
    for item, weight in weights.items():
        expected = 60_000 * weight / sum(weights.values())
        assert abs(counts.get(item, 0) - expected) <= 6 * math.sqrt(expected) + 6 * (weight > 0)


@pytest.mark.parametrize("size, skew", [(1000, 1), (10, 0), (300, 2.5)])
def test_registry_is_valid_and_popular_courses_are_drawn_more(spark, odd, size, skew):
    departments, out = University.read(spark, odd).departments.where("length(department_code) <= 10"), scratch_dir(spark, "registry-test")
    counts = {r.course_id: r.enrollments for r in generate_registry(spark, departments, out, size, skew).collect()}
    assert set(counts) == set(range(1, 20 * size + 1)) and sum(counts.values()) == 200 * size
    total = sum(r**-skew for r in counts)
    for course, n in counts.items():
        m = 200 * size * course**-skew / total
        assert abs(n - m) <= 6 * math.sqrt(m) + 6, course
    made = University.read(spark, out)
    assert constraint_violation_summary(made).agg(F.sum("violations")).first()[0] == 0
    assert [made.table(t).count() for t in ("students", "instructors", "enrollments", "teaching_assignments")] == [100 * size, 20 * size, 200 * size, 50 * size]


def test_registry_job_repeats(spark, odd):
    first = jobs.generate_registry(spark, odd, size=5).collect()
    assert sorted(jobs.generate_registry(spark, odd, size=5).collect()) == sorted(first)
